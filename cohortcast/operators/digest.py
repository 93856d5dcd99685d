"""One small record per member of what the mailbox says about them.

A record holds the member's latest inbox read and the months whose reminder they
left unread: all that monthly runs ask of the mailbox. Records combine in any order
and any number of times, so new documents, late ones and repeats are added to stored
records without going back to the documents before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.config import CampaignSettings
from cohortcast.functions.ids import canonical_id
from cohortcast.functions.periods import RunSet, date_lit, ts_lit
from cohortcast.operators.mailbox import inbox_reads, left_unread


def document_records(mailbox: DataFrame, settings: CampaignSettings) -> DataFrame:
    """A record per document that counts: member_id, last_read_ts, unread_months."""
    read, unread = inbox_reads(mailbox, settings), left_unread(settings)
    month = F.trunc(F.to_date("received_ts"), "month")
    return (mailbox.where(read | unread)
            .select(canonical_id("recipient_id").alias("member_id"), F.when(read, F.col("read_ts")).alias("last_read_ts"),
                    F.when(unread, F.array(month)).otherwise(F.array().cast("array<date>")).alias("unread_months"))
            .where(F.col("member_id").isNotNull()))


def combine_records(records: DataFrame) -> DataFrame:
    """One record per member. A member's documents are first combined per month, so no group holds them all."""
    monthly = (records.select("member_id", "last_read_ts", F.explode_outer("unread_months").alias("month"))
               .groupBy("member_id", "month").agg(F.max("last_read_ts").alias("last_read_ts")))
    return monthly.groupBy("member_id").agg(F.max("last_read_ts").alias("last_read_ts"),
                                            F.sort_array(F.collect_list("month")).alias("unread_months"))


def readers_from(digest: DataFrame, runs: RunSet) -> DataFrame:
    """As ``CampaignRun.readers``: the run's reader ids or, for several runs, each id's latest read."""
    since = min(c.lookback_start for c in runs.calendars)
    found = digest.where(F.col("last_read_ts") >= ts_lit(since))
    return found.select("member_id") if runs.single else found.select("member_id", F.col("last_read_ts").alias("last_read"))


def unread_from(digest: DataFrame, runs: RunSet) -> DataFrame:
    """As ``CampaignRun.unread``: campaign_month, member_id."""
    rows = digest.select(F.explode("unread_months").alias("month"), "member_id")
    return (rows.select(F.add_months("month", 1).alias("campaign_month"), "member_id")
            .where(F.col("campaign_month").isin(*[date_lit(m) for m in runs.campaign_months])))
