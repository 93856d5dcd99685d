"""Jobs around the month's lists, each a function of (spark, data_dir): see ``operators.followup``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortcast.functions.periods import RunSet, add_months, run_calendar
from cohortcast.operators import followup
from cohortcast.plans.campaign_jobs import CAMPAIGN, RUN_DATE, campaign_run
from cohortcast.sources.tables import read_table


def reader_churn(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE, previous: date | str | None = None) -> DataFrame:
    """Base members who fall back to paper because they stopped reading since the ``previous`` run (a month earlier)."""
    run = campaign_run(spark, data_dir, as_of)
    earlier = previous or add_months(run_calendar(as_of).as_of, -1)
    return followup.lapsed_readers(run, RunSet(earlier, CAMPAIGN.lookback_months))


def undelivered_reminder_gaps(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE) -> DataFrame:
    """Members whose eBox reminder never arrived and who get nothing this month either."""
    return followup.undelivered_reminders(campaign_run(spark, data_dir, as_of))


def send_list_warnings(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE) -> DataFrame:
    """List entries to look at before mailing, by what came back after earlier reminders."""
    return followup.list_warnings(campaign_run(spark, data_dir, as_of), read_table(spark, data_dir, "reminder_outcomes"))


def paper_print_file(spark: SparkSession, data_dir: str, as_of: date | str = RUN_DATE) -> DataFrame:
    """The month's paper letters with the language, postcode and remark of the target workbooks."""
    return followup.print_file(campaign_run(spark, data_dir, as_of))
