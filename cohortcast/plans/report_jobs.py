"""The sign-off record of a monthly run: what it should have written against what its folder holds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.config import CHANNELS, EBOX, PAPER, CampaignSettings
from cohortcast.operators.campaign import SUMMARY_METRICS, CampaignRun
from cohortcast.plans.campaign_jobs import CAMPAIGN, RUN_DATE, campaign_run
from cohortcast.sinks.lists import (LIST_SCHEMA, delivery_manifest, list_paths, materialize, parse_list_names, read_lists,
                                    write_report)

CHECKS = ("no_null_ids", "no_repeats", "cohort_split", "paper_bounds")


def _written_rows(spark: SparkSession, root: str, manifest: DataFrame) -> DataFrame:
    """Rows of the lists that are there: region, channel, member_id."""
    found = [r["list_name"] for r in manifest.where("present").collect()]  # at most one row per region and channel
    if not found:
        return spark.createDataFrame([], LIST_SCHEMA).select(F.lit("").alias("region"), F.lit("").alias("channel"), "member_id")
    return parse_list_names(read_lists(spark, list_paths(root, found))).select("region", "channel", "member_id")


def run_report(run: CampaignRun, root: str) -> DataFrame:
    """One row per region of a one-month run: its validation counts, the rows written and the checks on them.

    A missing list has NULL as its number of rows and fails every check of its region. ``cohort_split``: each
    base member born in the data month is on a list, and on both only after leaving last month's reminder
    unread. ``ready``: all checks hold and both lists are as long as they should be.
    """
    spark, month = run.spark, run.runs.first.campaign_month
    manifest = delivery_manifest(spark, root, month, [r.name for r in run.spec.regions], list(CHANNELS))
    lengths = manifest.groupBy("region").agg(
        F.every("present").alias("complete"),
        *(F.max(F.when(F.col("channel") == c, F.col("members"))).alias(f"{c.lower()}_written") for c in CHANNELS))
    on = lambda channel: F.count_if(F.col("channel") == channel)
    written = _written_rows(spark, root, manifest).groupBy("region", "member_id").agg(on(EBOX).alias("e"), on(PAPER).alias("p"))
    due = run.cohort_all.select("region", "member_id", F.lit(True).alias("due"))
    unread = run.unread.select("member_id", F.lit(True).alias("unread"))
    e, p = F.coalesce("e", F.lit(0)), F.coalesce("p", F.lit(0))
    split = (e + p > 0) & ((e == 0) | (p == 0) | F.col("unread").isNotNull())
    checks = written.join(due, ["region", "member_id"], "full").join(unread, "member_id", "left").groupBy("region").agg(
        (F.count_if(F.col("member_id").isNull()) == 0).alias("no_null_ids"),
        (F.count_if(F.col("member_id").isNotNull() & (F.greatest(e, p) > 1)) == 0).alias("no_repeats"),
        (F.count_if(F.col("due") & ~split) == 0).alias("cohort_split"))
    rows = run.validation_summary().join(lengths, "region").join(checks, "region", "left")
    bounds = F.col("paper_written").between(F.greatest("no_ebox", "not_read"), F.col("no_ebox") + F.col("not_read"))
    rows = rows.withColumn("paper_bounds", bounds)
    # A region without a written row and without a due member breaks no rule.
    rows = rows.withColumns({c: F.col("complete") & F.coalesce(c, F.lit(True)) for c in CHECKS})
    ready = F.lit(True)
    for check in CHECKS:
        ready = ready & F.col(check)
    as_long = (F.col("ebox_written") == F.col("ebox_send")) & (F.col("paper_written") == F.col("paper_send"))
    return rows.select("campaign_month", "region", *SUMMARY_METRICS, "ebox_written", "paper_written", *CHECKS,
                       F.coalesce(ready & as_long, F.lit(False)).alias("ready"))


def campaign_run_report(spark: SparkSession, data_dir: str, output_root: str, as_of: date | str = RUN_DATE,
                        settings: CampaignSettings = CAMPAIGN) -> DataFrame:
    """The report of the run whose lists are under ``output_root``; it is kept there beside them."""
    run = campaign_run(spark, data_dir, as_of, settings=settings)
    report = materialize(run_report(run, output_root), "run-report")
    write_report(report, output_root, run.runs.first.campaign_month)
    return report
