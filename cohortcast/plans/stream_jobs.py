"""Streaming job entry points, each a function of (spark, data_dir).

Each job reads its table's files in ``data_dir`` as a stream, consumes what has
arrived, and returns its exactly-once sink as a table. Progress and output live
under ``root`` (default: a fresh folder in the shared folder); calling a job
again with the same ``root`` resumes from its checkpoint.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortcast.plans.campaign_jobs import CAMPAIGN, RUN_DATE, run_root
from cohortcast.streaming import feeds


def _paths(spark: SparkSession, root: str | None, label: str) -> feeds.StreamPaths:
    return feeds.StreamPaths.under(root or run_root(spark, label))


def _mailbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.read_feed(spark, feeds.feed_path(data_dir, "mailbox"), "mailbox")


def readers_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                   as_of: date | str = RUN_DATE) -> DataFrame:
    """Active eBox readers maintained from the mailbox feed."""
    as_of = date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return feeds.readers_stream(_mailbox(spark, data_dir), _paths(spark, root, "readers-stream"), as_of, CAMPAIGN)


def unread_reminders_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                            as_of: date | str = RUN_DATE) -> DataFrame:
    """Unread reminders of the data month collected from the mailbox feed."""
    as_of = date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return feeds.unread_reminders_stream(_mailbox(spark, data_dir), _paths(spark, root, "unread-stream"),
                                         as_of, CAMPAIGN)


def mailbox_member_digest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """What the mailbox says about each member, kept up to date from newly delivered documents only.

    ``campaign_jobs.campaign_run`` takes it in place of the mailbox.
    """
    return feeds.member_digest(_mailbox(spark, data_dir), _paths(spark, root, "member-digest"), CAMPAIGN)


def opt_out_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The campaign's opt-out set maintained from the signal feed."""
    signals = feeds.read_feed(spark, feeds.feed_path(data_dir, "signals"), "signals")
    return feeds.opt_out_stream(signals, _paths(spark, root, "opt-out-stream"), CAMPAIGN)


def mailbox_dedup_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each mailbox document once, although the feed repeats some."""
    return feeds.dedup_stream(_mailbox(spark, data_dir), _paths(spark, root, "dedup-stream"))


def daily_volume_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live daily received and read counts; a day closes a week after it ends."""
    return feeds.daily_volume_stream(_mailbox(spark, data_dir), _paths(spark, root, "daily-stream"))


def new_readers_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per day, members reading an inbox document for the first time."""
    return feeds.new_readers_stream(_mailbox(spark, data_dir), _paths(spark, root, "new-readers-stream"),
                                    CAMPAIGN)
