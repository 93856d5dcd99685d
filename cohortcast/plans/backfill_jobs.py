"""Many campaign months in one job: backfill, monthly history, late changes, gaps and repeats.

All months are planned together on a ``Timeline``, which holds one row per member
with a bit per month. One job therefore costs one scan of each table, not one per month.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.config import CHANNELS, REGIONS, CampaignSettings, RunSpec
from cohortcast.functions.periods import RunSet, list_name, monthly_run_dates
from cohortcast.operators.timeline import Timeline
from cohortcast.plans.campaign_jobs import CAMPAIGN, run_root
from cohortcast.sinks.lists import (list_paths, list_written, mark_month, materialize, month_marked, parse_list_names,
                                    read_lists, write_send_lists)
from cohortcast.sources.tables import CampaignTables, read_table

# Run dates of the data span: the 15th of every month from February 2024 to January 2027.
SPAN_FIRST = date(2024, 2, 15)
SPAN_LAST = date(2027, 1, 15)
# Months whose lists are written side by side.
MONTHS_AT_ONCE = 3


def span_run_dates(first: date = SPAN_FIRST, last: date = SPAN_LAST) -> list[date]:
    return monthly_run_dates(first, last, day=first.day)


def backfill_run(spark: SparkSession, data_dir: str, run_dates: list[date] | None = None, unread_scope: str = "all",
                 settings: CampaignSettings = CAMPAIGN) -> Timeline:
    """The stages of all run dates (default: every month of the data span) over the tables in ``data_dir``."""
    tables = CampaignTables.load(spark, data_dir)
    return Timeline(tables, RunSet(run_dates or span_run_dates(), settings.lookback_months),
                    RunSpec(settings=settings, unread_scope=unread_scope))


def _names(month: date) -> list[str]:
    return [list_name(r.name, c, month) for r in REGIONS for c in CHANNELS]


def backfill_lists(spark: SparkSession, data_dir: str, output_root: str,
                   run_dates: list[date] | None = None, run_id: str | None = None) -> DataFrame:
    """Write the lists of every run date under ``output_root``; return all of them read back.

    Earlier lists of the same months are replaced. To resume a backfill that was
    stopped, give both calls the same ``run_id``: months that this run has already
    written are kept. Output: campaign_month, region, channel, member_id.
    """
    run_id = run_id or uuid.uuid4().hex
    run_dates = run_dates or span_run_dates()
    months = {d: date(d.year, d.month, 1) for d in run_dates}
    pending = [d for d in run_dates if not month_marked(spark, output_root, run_id, months[d])
               or not all(list_written(spark, output_root, n) for n in _names(months[d]))]
    if pending:
        run = backfill_run(spark, data_dir, pending)
        stored = materialize(run.send_lists(), "backfill-lists", ("campaign_month", "region", "channel"))

        def write_month(month: date) -> None:
            write_send_lists(stored, output_root, [month], [r.name for r in REGIONS], list(CHANNELS))
            mark_month(spark, output_root, run_id, month)

        with ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
            list(pool.map(write_month, (months[d] for d in pending)))
    rows = read_lists(spark, list_paths(output_root, [n for d in run_dates for n in _names(months[d])]))
    return parse_list_names(rows).select("campaign_month", "region", "channel", "member_id")


def campaign_backfill_lists(spark: SparkSession, data_dir: str, output_root: str | None = None,
                            run_id: str | None = None) -> DataFrame:
    """Rebuild the lists of every campaign month of the data span in one job."""
    return backfill_lists(spark, data_dir, output_root or run_root(spark, "backfill"), run_id=run_id)


def monthly_campaign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts of every monthly run of the data span, per campaign month and region."""
    return backfill_run(spark, data_dir).validation_summary()


def backfill_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and ids after each stage of every monthly run of the data span: shows in which month members were lost."""
    return backfill_run(spark, data_dir).stage_counts()


def backfill_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries that the backfilled lists add or drop against the lists as the data stood on each run day.

    What differs are mailbox documents loaded and opt-outs given on or after the run day.
    Output: campaign_month, region, channel, member_id, change ('added' or 'removed').
    """
    return backfill_run(spark, data_dir).list_changes()


def yearly_reminder_gaps(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """Targeted members who get no reminder in a whole year of monthly runs: member_id, reason.

    ``reason`` is the furthest point that the member reached in any run: not_eligible, not_in_base (opted out
    or living elsewhere), no_birth_month, or missed_month (never in the base when their birth month was due).
    """
    return backfill_run(spark, data_dir, span_run_dates(date(year, 1, 15), date(year, 12, 15))).reminder_gaps()


def repeat_paper_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and month, paper-list members who were also on the previous month's paper list.

    Output: campaign_month, region, paper, repeats (months after the first of the span).
    """
    return backfill_run(spark, data_dir).repeated_paper()


def outcomes_by_run(spark: SparkSession, data_dir: str, run_dates: list[date] | None = None) -> DataFrame:
    """Returned post, channel requests, complaints and questions after each monthly run, per send list: judges both channels."""
    return backfill_run(spark, data_dir, run_dates).outcomes(read_table(spark, data_dir, "reminder_outcomes"))
