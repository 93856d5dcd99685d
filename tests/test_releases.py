"""A month's lists are replaced as a whole or not at all."""

from __future__ import annotations

from datetime import date

import pytest

from cohortcast.plans import campaign_jobs
from cohortcast.sinks import lists as sink
from cohortcast.sinks import releases

from conftest import data_dir

JUNE, JULY, REGIONS = date(2026, 6, 1), date(2026, 7, 1), ["Brussels", "Wallonie"]


def _lists(spark, *rows):
    return spark.createDataFrame(list(rows), "campaign_month date, region string, channel string, member_id string")


def _found(spark, root, month):
    return {tuple(r) for r in releases.read_lists_in_force(spark, root, month, REGIONS).collect()}


def test_replacement_is_whole_and_leaves_other_months(spark, tmp_path):
    root = str(tmp_path)
    assert _found(spark, root, JULY) == set()
    old = _lists(spark, (JULY, "Brussels", "eBox", "1"), (JUNE, "Brussels", "eBox", "9"))
    sink.write_send_lists(old, root, [JUNE, JULY], REGIONS, ["eBox", "Paper"])
    for member in ("2", "3"):
        releases.replace_send_lists(_lists(spark, (JULY, "Wallonie", "Paper", member)), root, JULY, REGIONS)
        assert _found(spark, root, JULY) == {("Wallonie_Paper_Send_07_2026", member)}
    assert _found(spark, root, JUNE) == {("Brussels_eBox_Send_06_2026", "9")}
    folder = releases.lists_root(spark, root, JULY)
    manifest = sink.delivery_manifest(spark, folder, JULY, REGIONS, ["eBox", "Paper"]).collect()
    assert [r.members for r in manifest if r.present] and sum(r.members for r in manifest) == 1 and all(r.present for r in manifest)


def test_an_error_keeps_the_earlier_lists_and_reaches_the_caller(spark, tmp_path):
    root = str(tmp_path)
    releases.replace_send_lists(_lists(spark, (JULY, "Brussels", "eBox", "1")), root, JULY, REGIONS)
    with pytest.raises(RuntimeError, match="halfway"):
        with releases.new_release(spark, root, JULY) as folder:
            sink.write_send_lists(_lists(spark, (JULY, "Brussels", "eBox", "2")), folder, [JULY], ["Brussels"], ["eBox"])
            raise RuntimeError("halfway")
    assert _found(spark, root, JULY) == {("Brussels_eBox_Send_07_2026", "1")}


def test_a_campaign_run_can_replace_its_lists(spark, tmp_path):
    run = campaign_jobs.campaign_run(spark, data_dir("odd"))
    lists, _ = campaign_jobs.replace_campaign(run, str(tmp_path))
    want = {(sink.list_name(r.region, r.channel, JULY), r.member_id) for r in lists.collect()}
    assert want and _found(spark, str(tmp_path), JULY) == want
