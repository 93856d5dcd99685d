"""Jobs around the month's lists and the mailbox digest against brute-force SQL; the digest over many deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortcast.functions.periods import RunSet
from cohortcast.operators.digest import readers_from, unread_from
from cohortcast.plans import campaign_jobs, followup_jobs, stream_jobs
from cohortcast.plans import followup_sql as sql
from cohortcast.sources.tables import read_table
from cohortcast.streaming import feeds

from conftest import data_dir, duck_for, rows_of_duck, rows_of_spark

PAIRS = [
    (stream_jobs.mailbox_member_digest, sql.MAILBOX_MEMBER_DIGEST_SQL),
    (followup_jobs.reader_churn, sql.READER_CHURN_SQL),
    (followup_jobs.undelivered_reminder_gaps, sql.UNDELIVERED_REMINDER_GAPS_SQL),
    (followup_jobs.send_list_warnings, sql.SEND_LIST_WARNINGS_SQL),
    (followup_jobs.paper_print_file, sql.PAPER_PRINT_FILE_SQL),
]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,reference", PAIRS, ids=[job.__name__ for job, _ in PAIRS])
def test_job_matches_reference_sql(spark, name, job, reference):
    df = job(spark, data_dir(name))
    assert rows_of_spark(df) == rows_of_duck(duck_for(data_dir(name)), reference, df.columns)


def test_digest_takes_deliveries_in_any_order_and_twice(spark, tmp_path):
    """Twelve deliveries in falling order of time, one of them twice, give the digest of the whole mailbox in one log part."""
    mailbox = read_table(spark, data_dir("odd"), "mailbox")
    parts = mailbox.withColumn("part", F.pmod(F.hash("document_id"), F.lit(12)))
    feed = f"{tmp_path}/feed/mailbox.parquet"
    for part in [*range(11, -1, -1), 5]:
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(feed)
    stream = feeds.read_feed(spark, feed, "mailbox", max_files_per_trigger=1)
    paths = feeds.StreamPaths.under(f"{tmp_path}/digest")
    digest = feeds.member_digest(stream, paths, campaign_jobs.CAMPAIGN)
    whole = rows_of_spark(stream_jobs.mailbox_member_digest(spark, data_dir("odd")))
    assert rows_of_spark(digest) == whole
    assert feeds.read_log(spark, paths, digest.schema).count() == len(whole)
    # A later call without new documents changes nothing.
    assert rows_of_spark(feeds.member_digest(stream, paths, campaign_jobs.CAMPAIGN)) == whole


def test_digest_serves_every_run_without_the_mailbox(spark):
    folder = data_dir("odd")
    digest = stream_jobs.mailbox_member_digest(spark, folder)
    for as_of in ("2025-03-15", "2026-07-15"):
        runs = RunSet(as_of)
        assert rows_of_spark(readers_from(digest, runs)) == rows_of_spark(campaign_jobs.active_ebox_readers(spark, folder, as_of))
        assert rows_of_spark(unread_from(digest, runs).select("member_id")) == rows_of_spark(
            campaign_jobs.unread_reminder_recipients(spark, folder, as_of))
    lists = campaign_jobs.campaign_run(spark, folder, mailbox_digest=digest).send_lists().drop("campaign_month")
    assert "notify_status" not in lists._jdf.queryExecution().executedPlan().toString()
    assert rows_of_spark(lists) == rows_of_spark(campaign_jobs.campaign_send_list_rows(spark, folder))
