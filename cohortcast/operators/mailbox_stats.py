"""Mailbox health reports: volumes, read latency, reminder read rates, heavy recipients.

The mailbox feed repeats about one document in a hundred (copies carry the same
values), so every report counts *distinct documents*: the columns a report
needs plus ``document_id`` are de-duplicated first, which combines map-side and
shuffles on the document id, never on a skewed recipient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.config import CampaignSettings
from cohortcast.functions.ids import canonical_id
from cohortcast.functions.periods import ts_lit
from cohortcast.operators.mailbox import NEVER_READ

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def distinct_documents(mailbox: DataFrame, *cols: str | Column) -> DataFrame:
    """One row per document with the given columns (copies of a document are equal)."""
    return mailbox.select("document_id", *cols).distinct()


def delay_micros(start: str, end: str) -> Column:
    """Microseconds from ``start`` to ``end`` (wall-clock timestamps, no time zone)."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end))


def status_breakdown(mailbox: DataFrame) -> DataFrame:
    """Distinct documents per org, channel, notification status and read flag (as stored)."""
    docs = distinct_documents(mailbox, "org", "channel", "notify_status", "is_read")
    return (docs.groupBy("org", "channel", "notify_status", "is_read")
            .agg(F.count(F.lit(1)).alias("documents")))


def daily_volume(mailbox: DataFrame) -> DataFrame:
    """Per received day and org: documents received and read."""
    docs = distinct_documents(mailbox, F.to_date("received_ts").alias("day"), "org", "is_read")
    return (docs.groupBy("day", "org")
            .agg(F.count(F.lit(1)).alias("received"), F.count_if(F.col("is_read") == 1).alias("read")))


def read_delays(mailbox: DataFrame, settings: CampaignSettings | None = None) -> DataFrame:
    """Distinct read documents with a real read time not before delivery: document_id, org, received_ts, hours."""
    cond = ((F.col("is_read") == 1) & F.col("read_ts").isNotNull() & (F.col("read_ts") < ts_lit(NEVER_READ))
            & (F.col("read_ts") >= F.col("received_ts")))
    if settings is not None:
        cond = cond & (F.col("org") == settings.org) & (F.col("channel") == settings.inbox_channel)
    docs = mailbox.where(cond).select("document_id", "org", "received_ts", "read_ts").distinct()
    return docs.select("document_id", "org", "received_ts",
                       (delay_micros("received_ts", "read_ts") / F.lit(MICROS_PER_HOUR)).alias("hours"))


def exact_rank_values(df: DataFrame, keys: list[str], value: str, q: float,
                      accuracy: int = 10_000) -> DataFrame:
    """Per group, its size, extremes and the value at rank ``ceil(q*n)`` of the ascending order, all exact.

    A group is never gathered into one task: an approximate percentile (whose
    rank error is at most n/accuracy) brackets the target rank. Rows below the
    bracket become one count, and equal values inside it (about 4n/accuracy
    rows besides ties) are counted before they are ranked. The groups
    themselves must be few. Output: keys..., n, lowest, value_at_rank, highest.
    """
    lo_q, hi_q = max(0.0, q - 2.0 / accuracy), min(1.0, q + 2.0 / accuracy)
    v = F.col(value)
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min(v).alias("lowest"), F.max(v).alias("highest"),
        F.percentile_approx(v, F.lit(lo_q), F.lit(accuracy)).alias("_lo"),
        F.percentile_approx(v, F.lit(hi_q), F.lit(accuracy)).alias("_hi"))
    counted = (df.select(*keys, v.alias("_v")).join(F.broadcast(stats.select(*keys, "_lo", "_hi")), keys)
               .where(F.col("_v") <= F.col("_hi"))
               .groupBy(*keys, F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("value_at_rank"))
               .agg(F.count(F.lit(1)).alias("_rows")))
    upto = F.sum("_rows").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("value_at_rank"))
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    target = F.greatest(F.ceil(F.lit(q) * F.col("n")), F.lit(1))
    return (counted.withColumn("_upto", upto).join(stats, keys)
            .where((F.col("_upto") >= target) & (F.col("_upto") - F.col("_rows") < target))
            .select(*keys, "n", "lowest", "value_at_rank", "highest"))


def read_latency_by_month(mailbox: DataFrame, settings: CampaignSettings) -> DataFrame:
    """Per month of delivery: documents, min, lower-median and max hours to read (exact)."""
    delays = read_delays(mailbox, settings).select(F.trunc(F.to_date("received_ts"), "month").alias("month"), "hours")
    return exact_rank_values(delays, ["month"], "hours", 0.5).select(
        "month", F.col("n").alias("documents"), F.col("lowest").alias("min_hours"),
        F.col("value_at_rank").alias("median_hours"), F.col("highest").alias("max_hours"))


def reminder_read_rate(mailbox: DataFrame, settings: CampaignSettings, within_days: int = 30) -> DataFrame:
    """Per month of delivery: delivered campaign reminders, those read within ``within_days``, and the rate."""
    docs = (mailbox.where((F.col("org") == settings.org)
                          & F.col("doc_name").startswith(settings.reminder_prefix)
                          & (F.col("notify_status") == "DELIVERED"))
            .select("document_id", "received_ts", "read_ts", "is_read").distinct())
    lag = delay_micros("received_ts", "read_ts")
    in_time = ((F.col("is_read") == 1) & (F.col("read_ts") < ts_lit(NEVER_READ))
               & (lag >= 0) & (lag <= F.lit(within_days * MICROS_PER_DAY)))
    out = (docs.groupBy(F.trunc(F.to_date("received_ts"), "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("delivered"), F.count_if(in_time).alias("read_30d")))
    return out.withColumn("rate", F.col("read_30d") / F.col("delivered"))


def duplicate_documents(mailbox: DataFrame) -> DataFrame:
    """Documents stored more than once: document_id, copies."""
    return (mailbox.groupBy("document_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_arrivals(mailbox: DataFrame, late_days: int = 7) -> DataFrame:
    """Per month of delivery: documents, those loaded more than ``late_days`` after delivery, largest lag in days."""
    docs = mailbox.select("document_id", "received_ts", "loaded_ts").distinct()
    lag = delay_micros("received_ts", "loaded_ts")
    out = (docs.groupBy(F.trunc(F.to_date("received_ts"), "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("documents"),
                F.count_if(lag > F.lit(late_days * MICROS_PER_DAY)).alias("late"),
                F.max(lag).alias("_max")))
    return out.select("month", "documents", "late",
                      F.floor(F.col("_max") / F.lit(MICROS_PER_DAY)).cast("int").alias("max_lag_days"))


def documents_per_recipient(mailbox: DataFrame) -> DataFrame:
    """Distinct documents per canonical recipient id (NULL ids dropped): member_id, documents."""
    docs = mailbox.select("document_id", canonical_id("recipient_id").alias("member_id")).distinct()
    return (docs.where(F.col("member_id").isNotNull())
            .groupBy("member_id").agg(F.count(F.lit(1)).alias("documents")))


def top_recipients(mailbox: DataFrame, k: int = 20) -> DataFrame:
    """Recipients ranked by documents, keeping every rank <= k (ties at place k included).

    rank = 1 + number of recipients with strictly more documents. Recipients
    are counted per document count; the k largest counts come from a
    per-partition top-k (no global sort), their ranks from a cumulative sum
    over those k rows, and the recipients are picked by an equi-join on the
    kept counts (a table of at most k rows).
    """
    counts = documents_per_recipient(mailbox)
    per_value = counts.groupBy("documents").agg(F.count(F.lit(1)).alias("_c"))
    top = per_value.orderBy(F.desc("documents")).limit(k)
    w = Window.orderBy(F.desc("documents")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (top.select("documents", (F.coalesce(F.sum("_c").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
             .where(F.col("rank") <= k))
    return counts.join(F.broadcast(ranks), "documents").select("member_id", "documents", "rank")


def approx_distinct_readers_by_month(mailbox: DataFrame, settings: CampaignSettings, rsd: float = 0.01) -> DataFrame:
    """Per month of reading: estimated distinct canonical readers (HyperLogLog++, relative error ``rsd``)."""
    rows = mailbox.where((F.col("org") == settings.org) & (F.col("channel") == settings.inbox_channel)
                         & (F.col("is_read") == 1) & (F.col("read_ts") < ts_lit(NEVER_READ)))
    ids = rows.select(F.trunc(F.to_date("read_ts"), "month").alias("month"),
                      canonical_id("recipient_id").alias("member_id")).where(F.col("member_id").isNotNull())
    return (ids.groupBy("month").agg(F.approx_count_distinct("member_id", rsd).cast("double")
                                     .alias("readers_estimate")))


def approx_latency_quantiles(mailbox: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per org: exact n and approximate p50, p90, p99 hours to read (rank error <= n/accuracy)."""
    delays = read_delays(mailbox)
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    out = delays.groupBy("org").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("org", "n", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"),
                      F.col("_q")[2].alias("p99_hours"))


def heavy_recipients(mailbox: DataFrame, report_share: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """Recipients holding an outsized share of mailbox rows, without counting every recipient.

    One pass with a frequent-items sketch, whose counts are off by at most about
    2/``tracked`` of the rows; at most 1/``report_share`` ids can reach the
    share. Output: member_id, share_estimate.
    """
    ids = mailbox.select(canonical_id("recipient_id").alias("member_id")).where(F.col("member_id").isNotNull())
    most = int(2 / report_share)
    found = ids.agg(F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(member_id, {most}, {tracked})").alias("top"))
    return (found.select("rows", F.explode("top").alias("t"))
            .select(F.col("t.item").alias("member_id"), (F.col("t.count") / F.col("rows")).alias("share_estimate"))
            .where(F.col("share_estimate") >= report_share))
