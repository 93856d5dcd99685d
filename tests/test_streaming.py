"""Streaming jobs end where their batch counterparts do, and resume from their checkpoints."""

from __future__ import annotations

import os
import shutil
import tempfile

from cohortcast.operators import mailbox_stats
from cohortcast.plans import campaign_jobs, stream_jobs
from cohortcast.sources.tables import CampaignTables

from conftest import data_dir


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_member_sets_equal_batch(spark):
    folder = data_dir("odd")
    assert _rows(stream_jobs.readers_stream(spark, folder)) == _rows(campaign_jobs.active_ebox_readers(spark, folder))
    assert _rows(stream_jobs.unread_reminders_stream(spark, folder)) == _rows(
        campaign_jobs.unread_reminder_recipients(spark, folder))
    assert _rows(stream_jobs.opt_out_stream(spark, folder)) == _rows(campaign_jobs.opt_out_ids(spark, folder))


def test_dedup_stream_gives_distinct_rows(spark):
    folder = data_dir("odd")
    mailbox = CampaignTables.load(spark, folder).mailbox
    assert _rows(stream_jobs.mailbox_dedup_stream(spark, folder)) == _rows(mailbox.distinct())


def test_restart_resumes_without_repeats(spark):
    """Two arrivals of files: the second run processes only the new file."""
    src = data_dir("odd")
    feed = tempfile.mkdtemp(prefix="feed-")
    root = tempfile.mkdtemp(prefix="stream-")
    table = CampaignTables.load(spark, src).mailbox
    first, second = table.where("loaded_ts < '2025-06-01'"), table.where("loaded_ts >= '2025-06-01'")
    staging = tempfile.mkdtemp(prefix="staging-")
    first.coalesce(1).write.parquet(os.path.join(staging, "a"))
    second.coalesce(1).write.parquet(os.path.join(staging, "b"))
    feed_dir = os.path.join(feed, "mailbox.parquet")
    os.makedirs(feed_dir)
    for part in ("a", "b")[:1]:
        for f in os.listdir(os.path.join(staging, part)):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(staging, part, f), os.path.join(feed_dir, f"{part}-{f}"))
    stream_jobs.mailbox_dedup_stream(spark, feed, root=root)
    for f in os.listdir(os.path.join(staging, "b")):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(staging, "b", f), os.path.join(feed_dir, f"b-{f}"))
    out = stream_jobs.mailbox_dedup_stream(spark, feed, root=root)
    assert _rows(out) == _rows(table.distinct())


def test_daily_volume_stream_matches_rule(spark):
    folder = data_dir("odd")
    mailbox = CampaignTables.load(spark, folder).mailbox
    on_time = mailbox.where("loaded_ts < cast(date_add(to_date(received_ts), 8) as timestamp_ntz)")
    assert _rows(stream_jobs.daily_volume_stream(spark, folder)) == _rows(mailbox_stats.daily_volume(on_time))


def test_new_readers_stream_matches_batch(spark):
    folder = data_dir("odd")
    mailbox = CampaignTables.load(spark, folder).mailbox
    from pyspark.sql import functions as F
    from cohortcast.functions.ids import canonical_id
    from cohortcast.operators.mailbox import inbox_reads
    first = (mailbox.where(inbox_reads(mailbox, campaign_jobs.CAMPAIGN))
             .select(canonical_id("recipient_id").alias("m"), "loaded_ts").where("m is not null")
             .groupBy("m").agg(F.min("loaded_ts").alias("t"))
             .groupBy(F.to_date("t").alias("day")).agg(F.count(F.lit(1)).alias("new_readers")))
    assert _rows(stream_jobs.new_readers_stream(spark, folder)) == _rows(first)


def test_one_log_serves_successive_months(spark):
    """A stream resumed for a later run gives that run's members, not those of the first."""
    folder = data_dir("sf0.01")
    for stream, batch in ((stream_jobs.readers_stream, campaign_jobs.active_ebox_readers),
                          (stream_jobs.unread_reminders_stream, campaign_jobs.unread_reminder_recipients)):
        root = tempfile.mkdtemp(prefix="months-")
        found = []
        for as_of in ("2025-07-15", "2026-06-15", "2026-07-15"):
            found.append(_rows(stream(spark, folder, root=root, as_of=as_of)))
            assert found[-1] == _rows(batch(spark, folder, as_of=as_of))
        assert found[0] != found[-1]


def test_copies_in_a_later_file_are_dropped(spark):
    """Every document arrives a second time with a later file."""
    mailbox = CampaignTables.load(spark, data_dir("odd")).mailbox
    feed, root = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="stream-")
    for _ in range(2):
        mailbox.coalesce(1).write.mode("append").parquet(os.path.join(feed, "mailbox.parquet"))
        assert _rows(stream_jobs.mailbox_dedup_stream(spark, feed, root=root)) == _rows(mailbox.distinct())


def test_member_set_stream_resumes_without_repeats(spark):
    """Signals arrive in two files; the second run adds only keys not kept before."""
    src = data_dir("odd")
    signals = CampaignTables.load(spark, src).signals
    staging = tempfile.mkdtemp(prefix="signals-")
    feed = tempfile.mkdtemp(prefix="signal-feed-")
    root = tempfile.mkdtemp(prefix="opt-out-stream-")
    feed_dir = os.path.join(feed, "signals.parquet")
    os.makedirs(feed_dir)
    halves = {"a": signals.where("created_ts < '2024-01-01'"), "b": signals.where("created_ts >= '2024-01-01'")}
    for part, df in halves.items():
        df.coalesce(1).write.parquet(os.path.join(staging, part))
    def arrive(part):
        for f in os.listdir(os.path.join(staging, part)):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(staging, part, f), os.path.join(feed_dir, f"{part}-{f}"))
    arrive("a")
    first = _rows(stream_jobs.opt_out_stream(spark, feed, root=root))
    arrive("b")
    both = _rows(stream_jobs.opt_out_stream(spark, feed, root=root))
    assert set(first) <= set(both) and len(both) == len(set(both))
    assert both == _rows(campaign_jobs.opt_out_ids(spark, src))
