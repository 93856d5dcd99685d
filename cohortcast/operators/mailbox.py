"""Mailbox-derived member sets: active eBox readers and unread reminders.

Both are computed once per job and shared by every region. Filters are on
stored columns so Parquet push-down prunes row groups before any id cleaning
runs; ids are cleaned map-side and the distinct combines map-side, so the
collective account that receives a tenth of all documents is one partial row
per task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.config import CampaignSettings
from cohortcast.functions.ids import canonical_id
from cohortcast.functions.periods import RunSet, date_lit, ts_lit

# Read dates on or after this day are placeholders for "never read".
NEVER_READ = datetime(9999, 1, 1)


def recipient_ids(mailbox: DataFrame) -> DataFrame:
    """Every distinct raw recipient text with its canonical id and document rows.

    Output: recipient_id, member_id, documents.
    """
    return (mailbox.where(F.col("recipient_id").isNotNull())
            .groupBy("recipient_id").agg(F.count(F.lit(1)).alias("documents"))
            .select("recipient_id", canonical_id("recipient_id").alias("member_id"), "documents"))


def inbox_reads(mailbox: DataFrame, settings: CampaignSettings) -> Column:
    """Predicate of a read inbox document of the campaign's organisation (any name)."""
    return ((F.col("org") == settings.org) & (F.col("is_read") == 1)
            & (F.col("channel") == settings.inbox_channel)
            & (F.col("read_ts") < ts_lit(NEVER_READ)))


def reader_last_reads(mailbox: DataFrame, runs: RunSet, settings: CampaignSettings) -> DataFrame:
    """Per canonical id, its latest qualifying read since the earliest look-back start.

    A member is an active reader for a run when ``last_read >= lookback_start``
    of that run; reads after the run date count too (the window has no upper
    bound besides the never-read placeholder). Output: member_id, last_read.
    """
    since = min(c.lookback_start for c in runs.calendars)
    rows = mailbox.where(inbox_reads(mailbox, settings) & (F.col("read_ts") >= ts_lit(since)))
    ids = rows.select(canonical_id("recipient_id").alias("member_id"), "read_ts")
    return (ids.where(F.col("member_id").isNotNull())
            .groupBy("member_id").agg(F.max("read_ts").alias("last_read")))


def active_readers(mailbox: DataFrame, runs: RunSet, settings: CampaignSettings) -> DataFrame:
    """Distinct canonical ids with a qualifying read in a one-run plan. Output: member_id."""
    if not runs.single:
        raise ValueError("active_readers is per run; use reader_last_reads for several runs")
    since = runs.first.lookback_start
    rows = mailbox.where(inbox_reads(mailbox, settings) & (F.col("read_ts") >= ts_lit(since)))
    ids = rows.select(canonical_id("recipient_id").alias("member_id"))
    return ids.where(F.col("member_id").isNotNull()).distinct()


def _end_of_month_second(ts: Column) -> Column:
    last = F.last_day(F.to_date(ts))
    return F.make_timestamp_ntz(F.year(last), F.month(last), F.dayofmonth(last),
                                F.lit(23), F.lit(59), F.lit(59))


def left_unread(settings: CampaignSettings) -> Column:
    """Predicate of a delivered, unread campaign reminder (any channel) that belongs to a month.

    A month ends at 23:59:59; a time within the last second after it belongs to no month.
    """
    received = F.col("received_ts")
    return ((F.col("org") == settings.org) & (F.col("is_read") == 0)
            & (F.col("notify_status") == "DELIVERED")
            & F.col("doc_name").startswith(settings.reminder_prefix)
            & (received <= _end_of_month_second(received)))


def unread_reminders(mailbox: DataFrame, runs: RunSet, settings: CampaignSettings) -> DataFrame:
    """Ids that left the campaign reminder of each run's data month unread.

    Delivered, unread documents of the organisation whose name starts with the
    reminder prefix, received from the data month's first day 00:00:00 to its
    last day 23:59:59 inclusive (a time within the last second after 23:59:59
    belongs to no month). Any channel. Output: campaign_month, member_id.
    """
    lo = min(c.data_start for c in runs.calendars)
    hi = max(c.data_end for c in runs.calendars)
    received = F.col("received_ts")
    rows = mailbox.where(left_unread(settings) & (received >= ts_lit(lo)) & (received <= ts_lit(hi)))
    month = F.add_months(F.trunc(F.to_date(received), "month"), 1)
    if runs.single:
        tagged = rows.select(runs.month_col().alias("campaign_month"),
                             canonical_id("recipient_id").alias("member_id"))
    else:
        tagged = (rows.select(month.alias("campaign_month"), canonical_id("recipient_id").alias("member_id"))
                  .where(F.col("campaign_month").isin(*[date_lit(m) for m in runs.campaign_months])))
    return tagged.where(F.col("member_id").isNotNull()).distinct()


def unread_reminder_months(mailbox: DataFrame, first_data_month: datetime | None, last_data_end: datetime,
                           settings: CampaignSettings) -> DataFrame:
    """Distinct (data month, canonical id) of unread reminders over a span of months.

    ``first_data_month`` None reaches back to the start of the history.
    Output: data_month (date, first day), member_id.
    """
    received = F.col("received_ts")
    cond = left_unread(settings) & (received <= ts_lit(last_data_end))
    if first_data_month is not None:
        cond = cond & (received >= ts_lit(first_data_month))
    rows = mailbox.where(cond)
    return (rows.select(F.trunc(F.to_date(received), "month").alias("data_month"),
                        canonical_id("recipient_id").alias("member_id"))
            .where(F.col("member_id").isNotNull()).distinct())
