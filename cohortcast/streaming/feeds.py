"""Incremental versions of the campaign's mailbox and signal stages.

The tables arrive as files; each job reads them with Structured Streaming, keeps
its progress in a checkpoint folder and writes an exactly-once sink, so a
restart after a stop resumes where it left off without losing or repeating
rows. ``availableNow`` processes everything that has arrived and then stops,
which is how a scheduled run consumes the feed; a long-running deployment
uses a processing-time trigger instead.

Member sets need no state: every micro-batch is combined as a batch and logged
once (see ``drain_log``), with what decides whether a member counts for a month,
so one log serves all later runs and a recipient with a large share of the feed
is one row per task.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast import schemas
from cohortcast.config import CampaignSettings
from cohortcast.functions.ids import canonical_id, opt_out_key
from cohortcast.functions.periods import date_lit, run_calendar, ts_lit
from cohortcast.operators.digest import combine_records, document_records
from cohortcast.operators.mailbox import inbox_reads, left_unread
from cohortcast.sinks.lists import file_names
from cohortcast.sources.tables import cast_to


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and writes its result."""

    checkpoint: str
    sink: str

    @classmethod
    def under(cls, root: str) -> "StreamPaths":
        return cls(checkpoint=f"{root.rstrip('/')}/_checkpoint", sink=f"{root.rstrip('/')}/output")


def read_feed(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files as a stream, with its declared schema (files are taken in arrival order)."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if _is_file(spark, path):
        # A table stored as one file is read as a one-file pattern under its folder,
        # which is the base path, so no partition columns are inferred.
        folder, name_ = path.rsplit("/", 1)
        reader = reader.option("basePath", folder)
        path = f"{folder}/{{{name_}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return cast_to(reader.parquet(path), schemas.TABLES[name])


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile())


def feed_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir}/{name}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


# A log with more parts than this is merged into one.
MOST_PARTS = 8


def drain_log(stream: DataFrame, paths: StreamPaths, combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run ``stream`` to the end of its input, logging ``combine`` of every micro-batch; return the whole log.

    ``combine`` keeps the columns and may be applied to its own results. Batches are
    written under ``batch=<id>``; a replayed batch overwrites its own folder. Once the
    input is drained, more than ``MOST_PARTS`` parts are merged, so the log stays at
    about one row per key however many batches it took. It may hold a key once per
    part, so readers combine it once more.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        combine(batch).write.mode("overwrite").parquet(f"{paths.sink}/batch={epoch}")

    drain_batches(stream, paths, "append", write)
    merge_log(stream.sparkSession, paths, stream.schema, combine)
    return read_log(stream.sparkSession, paths, stream.schema)


def _log_parts(spark: SparkSession, paths: StreamPaths) -> list[tuple[int, str]]:
    """What makes up the log, as (last batch, folder): its latest complete merge and the batches after that."""
    def numbered(folder: str, prefix: str) -> list[tuple[int, str]]:
        return sorted((int(n.removeprefix(prefix)), f"{folder}/{n}") for n in file_names(spark, folder) if n.startswith(prefix))

    merged = [part for part in numbered(f"{paths.sink}_merged", "upto=") if "_SUCCESS" in file_names(spark, part[1])][-1:]
    return merged + [part for part in numbered(paths.sink, "batch=") if not merged or part[0] > merged[0][0]]


def merge_log(spark: SparkSession, paths: StreamPaths, schema: T.StructType, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Merge the log's parts into one if there are many. Parts that went into a merge are no longer read, but stay."""
    parts = _log_parts(spark, paths)
    if len(parts) > MOST_PARTS:
        combine(read_log(spark, paths, schema)).write.mode("overwrite").parquet(f"{paths.sink}_merged/upto={parts[-1][0]}")


def read_log(spark: SparkSession, paths: StreamPaths, schema: T.StructType) -> DataFrame:
    """The log as it stands; no rows before its first batch."""
    parts = [path for _, path in _log_parts(spark, paths)]
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def _kept(spark: SparkSession, paths: StreamPaths, schema: T.StructType) -> DataFrame:
    """What the sink holds; no rows before its first batch."""
    if not _exists(spark, paths.sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(paths.sink).select(*schema.names)


def drain_batches(stream: DataFrame, paths: StreamPaths, output_mode: str, handler) -> None:
    """Run ``stream`` to the end of the available input, handing each micro-batch to ``handler``."""
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", paths.checkpoint)
             .foreachBatch(handler).trigger(availableNow=True).start())
    query.awaitTermination()


# -- member sets ------------------------------------------------------------------

def readers_stream(mailbox: DataFrame, paths: StreamPaths, as_of: date, settings: CampaignSettings) -> DataFrame:
    """Active eBox readers for ``as_of``, kept up to date as mailbox rows arrive. Output: member_id.

    The log keeps latest reads, so a member drops out once their last one is
    older than the look-back of a later run.
    """
    since = run_calendar(as_of, settings.lookback_months).lookback_start
    reads = (mailbox.where(inbox_reads(mailbox, settings))
             .select(canonical_id("recipient_id").alias("member_id"), F.col("read_ts").alias("last_read"))
             .where(F.col("member_id").isNotNull()))
    log = drain_log(reads, paths, lambda batch: batch.groupBy("member_id").agg(F.max("last_read").alias("last_read")))
    return log.where(F.col("last_read") >= ts_lit(since)).select("member_id").distinct()


def unread_reminders_stream(mailbox: DataFrame, paths: StreamPaths, as_of: date,
                            settings: CampaignSettings) -> DataFrame:
    """Recipients who left the data month's reminder unread, collected as rows arrive. Output: member_id.

    The log keeps the month of each reminder, so every run takes its own.
    """
    cal = run_calendar(as_of, settings.lookback_months)
    ids = (mailbox.where(left_unread(settings))
           .select(F.trunc(F.to_date("received_ts"), "month").alias("data_month"),
                   canonical_id("recipient_id").alias("member_id"))
           .where(F.col("member_id").isNotNull()))
    log = drain_log(ids, paths, DataFrame.distinct)
    return log.where(F.col("data_month") == date_lit(cal.data_month)).select("member_id").distinct()


def member_digest(mailbox: DataFrame, paths: StreamPaths, settings: CampaignSettings) -> DataFrame:
    """The stored mailbox digest brought up to date from the documents that arrived since the last call.

    Output: member_id, last_read_ts, unread_months (see ``operators.digest``).
    """
    return combine_records(drain_log(document_records(mailbox, settings), paths, combine_records))


def opt_out_stream(signals: DataFrame, paths: StreamPaths, settings: CampaignSettings) -> DataFrame:
    """The campaign's opt-out keys, maintained from the signal feed. Output: member_key.

    A later withdrawal does not remove a key once it opted out.
    """
    keys = (signals.where((F.col("signal_id") == settings.opt_out_signal) & (F.col("inactive") == 0))
            .select(opt_out_key("target_id").alias("member_key")))
    return drain_log(keys, paths, DataFrame.distinct).distinct()


def dedup_stream(mailbox: DataFrame, paths: StreamPaths) -> DataFrame:
    """Each mailbox document delivered once downstream although the feed repeats some.

    Copies of a document are equal in all columns, the load time included, so a
    batch is compared only with what earlier batches kept of the same load days.
    No state grows with the history, however late a copy arrives.
    """
    stored = T.StructType([*mailbox.schema.fields, T.StructField("batch", T.LongType()),
                           T.StructField("load_day", T.DateType())])
    same = ["load_day", "document_id"]

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("load_day", F.to_date("loaded_ts"))
        new = rows.dropDuplicates(["document_id"])
        if _exists(spark, paths.sink):
            days = F.broadcast(rows.select("load_day").distinct())  # one row per calendar day
            seen = (spark.read.schema(stored).parquet(paths.sink).where(F.col("batch") < epoch)
                    .join(days, "load_day", "left_semi").select(*same))
            new = new.join(seen, same, "left_anti").select(*rows.columns)
        new.write.mode("overwrite").partitionBy("load_day").parquet(f"{paths.sink}/batch={epoch}")

    drain_batches(mailbox, paths, "append", write)
    return _kept(mailbox.sparkSession, paths, mailbox.schema)


# -- aggregates --------------------------------------------------------------------

DAY_CLOSE = "8 days"   # a received day closes at the end of the day plus 7 days


def daily_volume_stream(mailbox: DataFrame, paths: StreamPaths) -> DataFrame:
    """Received and read documents per day and org; rows loaded after their day closes are dropped.

    A row counts for its received day only if it was loaded before the day's
    end plus 7 days. Copies of a document are loaded together and dropped with a
    watermark on the load time, so a wrong delivery date never makes others late.
    The (day, org) counts are small and written whole at every micro-batch.
    Output: day, org, received, read.
    """
    day = F.to_date("received_ts")
    on_time = F.col("loaded_ts") < F.date_add(day, 8).cast("timestamp_ntz")
    # Watermarks need a zoned timestamp; it only decides when state expires.
    docs = (mailbox.where(on_time)
            .withColumn("loaded_at", F.col("loaded_ts").cast("timestamp"))
            .withWatermark("loaded_at", DAY_CLOSE)
            .dropDuplicatesWithinWatermark(["document_id"]))
    counts = (docs.groupBy(day.alias("day"), "org")
              .agg(F.count(F.lit(1)).alias("received"), F.count_if(F.col("is_read") == 1).alias("read")))

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(paths.sink)

    drain_batches(counts, paths, "complete", write)
    spark = mailbox.sparkSession
    return spark.read.parquet(paths.sink).select(
        "day", "org", F.col("received").cast("bigint"), F.col("read").cast("bigint"))


def new_readers_stream(mailbox: DataFrame, paths: StreamPaths, settings: CampaignSettings) -> DataFrame:
    """Per day, members whose first qualifying read (by load time) falls on it; order of arrival does not matter.

    The log keeps each member's earliest load time per micro-batch; the daily
    counts are taken from the earliest of them. Output: day, new_readers.
    """
    reads = (mailbox.where(inbox_reads(mailbox, settings))
             .select(canonical_id("recipient_id").alias("member_id"), F.col("loaded_ts").alias("first_loaded"))
             .where(F.col("member_id").isNotNull()))
    log = drain_log(reads, paths, lambda batch: batch.groupBy("member_id").agg(F.min("first_loaded").alias("first_loaded")))
    return (log.groupBy("member_id").agg(F.min("first_loaded").alias("first_loaded"))
            .groupBy(F.to_date("first_loaded").alias("day")).agg(F.count(F.lit(1)).alias("new_readers")))
