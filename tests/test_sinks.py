"""List files, the delivery manifest, month publishing and backfill restarts."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import date

from cohortcast.config import CHANNELS, REGIONS
from cohortcast.plans import backfill_jobs, campaign_jobs
from cohortcast.sinks import lists as sink

from conftest import data_dir

MONTH = date(2026, 7, 1)


def _lists(spark, rows):
    return spark.createDataFrame(rows, "campaign_month date, region string, channel string, member_id string")


def test_lists_replace_only_their_own_folder(spark):
    root = tempfile.mkdtemp(prefix="lists-")
    old = _lists(spark, [(MONTH, "Brussels", "eBox", "1"), (MONTH, "Brussels", "eBox", "2"),
                         (date(2026, 6, 1), "Brussels", "eBox", "9")])
    sink.write_send_lists(old, root, [MONTH, date(2026, 6, 1)], ["Brussels"], ["eBox"])
    new = _lists(spark, [(MONTH, "Brussels", "eBox", "3"), (MONTH, "Wallonie", "Paper", "4")])
    written = sink.write_send_lists(new, root, [MONTH], [r.name for r in REGIONS], list(CHANNELS))
    assert len(written) == 4
    got = {(r.list_name, r.member_id) for r in sink.read_send_lists(spark, root).collect()}
    assert got == {("Brussels_eBox_Send_07_2026", "3"), ("Wallonie_Paper_Send_07_2026", "4"),
                   ("Brussels_eBox_Send_06_2026", "9")}
    # Every file starts with the header; an empty list is a header-only file.
    for path in glob.glob(os.path.join(root, "*", "part-*")):
        with open(path) as f:
            first = f.readline().strip()
        assert first in ("member_id", "")
    empty = glob.glob(os.path.join(root, "Brussels_Paper_Send_07_2026", "part-*.csv"))
    assert empty and any(open(p).read().strip() == "member_id" for p in empty)


def test_manifest_tells_empty_from_missing(spark):
    root = tempfile.mkdtemp(prefix="manifest-")
    rows = _lists(spark, [(MONTH, "Brussels", "eBox", "1"), (MONTH, "Brussels", "eBox", "2")])
    sink.write_send_lists(rows, root, [MONTH], ["Brussels"], list(CHANNELS))
    got = {(r.region, r.channel): (r.present, r.members) for r in
           sink.delivery_manifest(spark, root, MONTH, [r.name for r in REGIONS], list(CHANNELS)).collect()}
    assert got == {("Brussels", "eBox"): (True, 2), ("Brussels", "Paper"): (True, 0),
                   ("Wallonie", "eBox"): (False, None), ("Wallonie", "Paper"): (False, None)}


def test_publishing_replaces_only_that_month(spark):
    location = tempfile.mkdtemp(prefix="published-")
    july = _lists(spark, [(MONTH, "Brussels", "eBox", "1")])
    june = _lists(spark, [(date(2026, 6, 1), "Brussels", "Paper", "2")])
    sink.publish_month(june, location, date(2026, 6, 1))
    sink.publish_month(july, location, MONTH)
    sink.publish_month(_lists(spark, [(MONTH, "Wallonie", "eBox", "3")]), location, MONTH)
    got = {tuple(r) for r in sink.read_published(spark, location).collect()}
    assert got == {(date(2026, 6, 1), "Brussels", "Paper", "2"), (MONTH, "Wallonie", "eBox", "3")}
    sink.publish_month(_lists(spark, []), location, MONTH)
    got = {tuple(r) for r in sink.read_published(spark, location).collect()}
    assert got == {(date(2026, 6, 1), "Brussels", "Paper", "2")}


def test_campaign_run_writes_the_rows_it_returns(spark):
    folder = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="campaign-")
    stored, summary = campaign_jobs.run_campaign(spark, folder, root)
    back = sink.parse_list_names(sink.read_send_lists(spark, root)).select("region", "channel", "member_id")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, stored.collect()))
    expected = sorted(map(tuple, campaign_jobs.campaign_send_list_rows(spark, folder).collect()))
    assert sorted(map(tuple, stored.collect())) == expected
    assert summary.count() == 2


def test_backfill_restart_redoes_only_missing_months(spark):
    folder = data_dir("sf0.001")
    dates = [date(2026, 5, 15), date(2026, 6, 15), date(2026, 7, 15)]
    full_root = tempfile.mkdtemp(prefix="backfill-full-")
    full = sorted(map(tuple, backfill_jobs.backfill_lists(spark, folder, full_root, dates, run_id="full").collect()))
    # A run stopped after its first month: only May is written.
    part_root = tempfile.mkdtemp(prefix="backfill-part-")
    backfill_jobs.backfill_lists(spark, folder, part_root, dates[:1], run_id="fix")
    may = os.path.join(part_root, "Brussels_Paper_Send_05_2026", "_SUCCESS")
    stamp = os.path.getmtime(may)
    resumed = sorted(map(tuple, backfill_jobs.backfill_lists(spark, folder, part_root, dates, run_id="fix").collect()))
    assert resumed == full
    assert os.path.getmtime(may) == stamp
    backfill_jobs.backfill_lists(spark, folder, part_root, dates[:1])  # another run replaces what is there
    assert os.path.getmtime(may) > stamp
    single = sorted(map(tuple, campaign_jobs.campaign_send_list_rows(spark, folder, "2026-07-15").collect()))
    july = sorted((r, c, m) for (mo, r, c, m) in full if mo == date(2026, 7, 1))
    assert july == single


def test_runs_replace_lists_and_leave_their_summary(spark):
    folder, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="region-")
    stale = _lists(spark, [(MONTH, "Brussels", "eBox", "1")])
    sink.write_send_lists(stale, root, [MONTH], ["Brussels"], ["eBox"])
    rows = campaign_jobs.brussels_send_lists(spark, folder, output_root=root)
    written = sink.parse_list_names(sink.read_send_lists(spark, root)).select("channel", "member_id")
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, rows.collect()))
    summary = spark.read.option("header", True).csv(f"{root}/Brussels_Summary_07_2026").collect()
    assert len(summary) == 1 and int(summary[0]["ebox_send"]) == rows.where("channel = 'eBox'").count()
    manifest = campaign_jobs.delivery_manifest(spark, folder, output_root=root).collect()
    assert {r.region for r in manifest if r.present} == {"Brussels"} and len(manifest) == 4
