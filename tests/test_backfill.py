"""Many months in one plan give what each month's own run gives."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cohortcast.config import RunSpec
from cohortcast.functions.ids import canonical_id
from cohortcast.functions.periods import RunSet
from cohortcast.operators.campaign import CampaignRun
from cohortcast.plans import backfill_jobs, campaign_jobs, insight_jobs
from cohortcast.sources.tables import CampaignTables, read_table

from conftest import data_dir

MONTHS = [date(2024, 2, 15), date(2025, 12, 15), date(2027, 1, 15)]


def test_history_equals_single_runs(spark):
    folder = data_dir("odd")
    run = backfill_jobs.backfill_run(spark, folder, MONTHS)
    hist = {(r.campaign_month, r.region): tuple(r)[2:] for r in run.validation_summary().collect()}
    lists = {}
    for r in run.send_lists().collect():
        lists.setdefault(r.campaign_month, set()).add((r.region, r.channel, r.member_id))
    for as_of in MONTHS:
        month = date(as_of.year, as_of.month, 1)
        for r in campaign_jobs.campaign_validation_summary(spark, folder, as_of).collect():
            assert hist[(month, r.region)] == tuple(r)[1:]
        single = {tuple(r) for r in campaign_jobs.campaign_send_list_rows(spark, folder, as_of).collect()}
        assert lists.get(month, set()) == single


def test_repeat_recipients_follow_the_lists(spark):
    folder = data_dir("sf0.001")
    run = backfill_jobs.backfill_run(spark, folder, backfill_jobs.span_run_dates())
    paper = {}
    for r in run.send_lists().where("channel = 'Paper'").collect():
        paper.setdefault((r.campaign_month, r.region), set()).add(r.member_id)
    rows = backfill_jobs.repeat_paper_recipients(spark, folder).collect()
    assert len(rows) == 35 * 2
    for r in rows:
        m = r.campaign_month
        prev = date(m.year - 1, 12, 1) if m.month == 1 else date(m.year, m.month - 1, 1)
        now, before = paper.get((m, r.region), set()), paper.get((prev, r.region), set())
        assert (r.paper, r.repeats) == (len(now), len(now & before))


def test_stage_counts_of_several_months_equal_single_runs(spark):
    folder = data_dir("odd")
    run = backfill_jobs.backfill_run(spark, folder, MONTHS[1:])
    counts = {tuple(r) for r in run.stage_counts().collect()}
    for as_of in MONTHS[1:]:
        single = campaign_jobs.campaign_stage_counts(spark, folder, as_of).collect()
        assert {(date(as_of.year, as_of.month, 1), *r) for r in single} <= counts


def single_runs(spark, folder, known_only=False):
    """(campaign month, run) of each month by itself, optionally from the rows that were there on the run day."""
    for as_of in MONTHS:
        tables = CampaignTables.load(spark, folder)
        if known_only:
            tables = tables.replacing(mailbox=tables.mailbox.where(F.col("loaded_ts") < F.lit(as_of)),
                                      signals=tables.signals.where(F.col("created_ts") < F.lit(as_of)))
        yield date(as_of.year, as_of.month, 1), CampaignRun(tables, RunSet(as_of), RunSpec(campaign_jobs.CAMPAIGN))


def test_list_changes_equal_runs_on_earlier_data(spark):
    folder = data_dir("sf0.001")
    new, old = ({tuple(r) for _, run in single_runs(spark, folder, known) for r in run.send_lists().collect()}
                for known in (False, True))
    expected = {(*r, "added") for r in new - old} | {(*r, "removed") for r in old - new}
    rows = [tuple(r) for r in backfill_jobs.backfill_run(spark, folder, MONTHS).list_changes().collect()]
    assert set(rows) == expected and len(rows) == len(expected)
    assert {r[-1] for r in rows} == {"added", "removed"}


def test_reminder_gaps_name_the_furthest_point(spark):
    folder = data_dir("odd")
    listed, reached = set(), {}
    for _, run in single_runs(spark, folder):
        listed |= {r.member_id for r in run.send_lists().collect()}
        for rule in run.spec.regions:
            for point, rows in enumerate((run.population(rule), run.matched(rule), run.base(rule),
                                          run.base(rule).where("birth_month between 1 and 12"))):
                for r in rows.collect():
                    reached[r.member_id] = max(point, reached.get(r.member_id, 0))
    names = ("not_eligible", "not_in_base", "no_birth_month", "missed_month")
    expected = sorted((m, names[p]) for m, p in reached.items() if m not in listed)
    assert sorted(map(tuple, backfill_jobs.backfill_run(spark, folder, MONTHS).reminder_gaps().collect())) == expected


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_outcomes_belong_to_the_latest_run_with_the_member(spark, name):
    folder = data_dir(name)
    lists = {month: {tuple(r)[-3:] for r in run.send_lists().collect()} for month, run in single_runs(spark, folder)}
    expected = {(month, region, channel): Counter(entries=sum(e[:2] == (region, channel) for e in lists[month]))
                for month in lists for region in ("Brussels", "Wallonie") for channel in ("eBox", "Paper")}
    outcomes = read_table(spark, folder, "reminder_outcomes").withColumn("member_id", canonical_id("member_id"))
    for r in outcomes.where("member_id is not null").collect():
        for as_of in reversed(MONTHS):
            month = date(as_of.year, as_of.month, 1)
            regions = [e[0] for e in lists[month] if e[1:] == (r.channel, r.member_id)]
            if regions and datetime(as_of.year, as_of.month, as_of.day) <= r.outcome_ts:
                for region in regions:
                    expected[month, region, r.channel].update(["outcomes", (r.kind or "").strip().upper()])
                break
    names = ("entries", "outcomes", "RETURNED_POST", "CHANNEL_CHANGE", "COMPLAINT", "QUESTION")
    rows = backfill_jobs.outcomes_by_run(spark, folder, MONTHS).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rows} == {k: tuple(n[c] for c in names) for k, n in expected.items()}
    assert len(rows) == 12 and (name == "odd" or sum(r.outcomes for r in rows) > 0)


def test_lookback_scenarios_equal_runs_with_that_setting(spark):
    folder = data_dir("sf0.01")
    got = {(r.lookback_months, r.region): tuple(r)[2:] for r in insight_jobs.lookback_scenarios(spark, folder).collect()}
    assert len(got) == 12 and len(set(got.values())) > 2
    for months in (3, 18, 30):
        settings = replace(campaign_jobs.CAMPAIGN, lookback_months=months)
        run = campaign_jobs.campaign_run(spark, folder, settings=settings)
        for r in run.validation_summary().collect():
            assert got[months, r.region] == (r.ebox_send, r.paper_send, r.no_ebox)
