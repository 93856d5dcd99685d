"""Writing, publishing and checking send lists.

Each list (one region, channel and campaign month) is its own folder of CSV
files with the single header ``member_id``, named ``{Region}_{Channel}_Send_{MM}_{YYYY}``.
Writing a list overwrites only that folder: an old list of the same name is
replaced, lists of other months are untouched, and an empty list still leaves
a header-only file, so an empty list is never mistaken for a missing one.

Before writing, the lists are computed once and stored as a Parquet table in
the shared folder (``spark.checkpoint.dir``); each list's write then reads its
slice of that table instead of re-running the campaign plan, and a lost
executor only re-reads stored files.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.functions.periods import date_lit, list_name
from cohortcast.session import scratch_path

LIST_SCHEMA = T.StructType([T.StructField("member_id", T.StringType(), True)])
# Parallel list writes submitted from the driver (each is its own Spark job).
WRITE_THREADS = 8


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def materialize(df: DataFrame, label: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Store ``df`` as Parquet under the shared folder and return the stored table.

    Cuts the lineage: later actions read the files instead of recomputing. With
    ``partition_by``, a later filter on those columns reads only its own folders;
    rows are gathered by them first, large partitions being split over several files.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "cohortcast", f"{label}-{uuid.uuid4().hex}")
    if partition_by:
        df.hint("rebalance", *map(F.col, partition_by)).write.partitionBy(*partition_by).parquet(path)
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _file_system(spark: SparkSession, path: str):
    """(file system, path) of a path in any store that Spark can reach."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _fs_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _file_system(spark, path)
    fs.create(hadoop_path, True).close()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``; none if there is no such folder."""
    fs, path = _file_system(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []


def _month_mark(root: str, run_id: str, month: date) -> str:
    return _join(root, "_runs", run_id, month.isoformat())


def mark_month(spark: SparkSession, root: str, run_id: str, month: date) -> None:
    """Note that the run ``run_id`` has written all lists of ``month`` under ``root``."""
    touch(spark, _month_mark(root, run_id, month))


def month_marked(spark: SparkSession, root: str, run_id: str, month: date) -> bool:
    return _fs_exists(spark, _month_mark(root, run_id, month))


def list_written(spark: SparkSession, root: str, name: str) -> bool:
    """True when the list folder holds a completed write (its commit marker)."""
    return _fs_exists(spark, _join(root, name, "_SUCCESS"))


def write_list(members: DataFrame, path: str) -> None:
    """Write one list folder as CSV with header ``member_id``, replacing what was there."""
    (members.select(F.col("member_id").cast("string"))
     .write.mode("overwrite").option("header", True).csv(path))


def expected_lists(months: list[date], regions: list[str], channels: list[str]) -> list[tuple[date, str, str, str]]:
    """(campaign_month, region, channel, list_name) of every list a run must produce."""
    return [(m, r, c, list_name(r, c, m)) for m in months for r in regions for c in channels]


def write_send_lists(lists: DataFrame, root: str, months: list[date], regions: list[str],
                     channels: list[str]) -> list[str]:
    """Write every expected list of ``lists`` (campaign_month, region, channel, member_id).

    ``lists`` should be a stored table (see ``materialize``): every list reads
    its own slice. Returns the names written.
    """
    todo = expected_lists(months, regions, channels)

    def one(item):
        month, region, channel, name = item
        rows = lists.where((F.col("campaign_month") == date_lit(month)) & (F.col("region") == region)
                           & (F.col("channel") == channel))
        write_list(rows, _join(root, name))
        return name

    with ThreadPoolExecutor(max_workers=min(WRITE_THREADS, max(1, len(todo)))) as pool:
        return list(pool.map(one, todo))


def write_summaries(summary: DataFrame, root: str, months: list[date], regions: list[str]) -> None:
    """Write each region's validation counts beside its lists, as ``{Region}_Summary_{MM}_{YYYY}``."""
    for month in months:
        for region in regions:
            rows = summary.where((F.col("campaign_month") == date_lit(month)) & (F.col("region") == region))
            path = _join(root, f"{region}_Summary_{month.month:02d}_{month.year}")
            rows.drop("campaign_month").write.mode("overwrite").option("header", True).csv(path)


def write_report(report: DataFrame, root: str, month: date) -> None:
    """Keep a run's report with its lists, as ``Report_{MM}_{YYYY}``."""
    report.write.mode("overwrite").option("header", True).csv(_join(root, f"Report_{month.month:02d}_{month.year}"))


def list_paths(root: str, names: list[str]) -> list[str]:
    return [_join(root, name) for name in names]


LIST_NAME_PATTERN = r"^(.+)_(eBox|Paper)_Send_([0-9]{2})_([0-9]{4})$"


def read_lists(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rows of the list folders at ``paths``: list_name, member_id (header-only lists give no rows)."""
    return (spark.read.schema(LIST_SCHEMA).option("header", True).csv(paths)
            .select(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2).alias("list_name"), "member_id"))


def read_send_lists(spark: SparkSession, root: str, pattern: str = "*_Send_*") -> DataFrame:
    """Read back every list folder under ``root``: list_name, member_id."""
    return read_lists(spark, _join(root, pattern))


def parse_list_names(df: DataFrame) -> DataFrame:
    """Add campaign_month, region and channel parsed from ``list_name``."""
    name = F.col("list_name")
    month = F.make_date(F.regexp_extract(name, LIST_NAME_PATTERN, 4).cast("int"),
                        F.regexp_extract(name, LIST_NAME_PATTERN, 3).cast("int"), F.lit(1))
    return df.select(month.alias("campaign_month"),
                     F.regexp_extract(name, LIST_NAME_PATTERN, 1).alias("region"),
                     F.regexp_extract(name, LIST_NAME_PATTERN, 2).alias("channel"),
                     *[c for c in df.columns])


def delivery_manifest(spark: SparkSession, root: str, month: date, regions: list[str],
                      channels: list[str]) -> DataFrame:
    """Each expected list of ``month``: region, channel, list_name, present, members.

    ``present`` comes from the list's commit marker, so a header-only list is
    present with 0 members and a missing list has NULL members, never 0.
    """
    expected = expected_lists([month], regions, channels)
    present = {name: list_written(spark, root, name) for _, _, _, name in expected}
    grid = spark.createDataFrame(
        [(r, c, name, present[name]) for _, r, c, name in expected],
        "region string, channel string, list_name string, present boolean")
    found = [name for name, ok in present.items() if ok]
    if found:
        rows = read_lists(spark, list_paths(root, found)).groupBy("list_name").agg(F.count(F.lit(1)).alias("n"))
        grid = grid.join(rows, "list_name", "left")
    else:
        grid = grid.withColumn("n", F.lit(None).cast("bigint"))
    members = F.when(F.col("present"), F.coalesce(F.col("n"), F.lit(0))).cast("bigint")
    return grid.select("region", "channel", "list_name", "present", members.alias("members"))


def publish_month(lists: DataFrame, location: str, month: date) -> str:
    """Publish one month's list rows (region, channel, member_id) as a table partition.

    The month is its own ``campaign_month=YYYY-MM-DD`` folder under ``location``,
    overwritten as a whole, so publishing again replaces that month only (an
    empty month replaces old rows with none) and other months stay.
    """
    path = _join(location, f"campaign_month={month.isoformat()}")
    (lists.select("region", "channel", "member_id")
     .write.mode("overwrite").parquet(path))
    return path


def read_published(spark: SparkSession, location: str) -> DataFrame:
    """Read a published table: campaign_month, region, channel, member_id."""
    schema = T.StructType([T.StructField("region", T.StringType()), T.StructField("channel", T.StringType()),
                           T.StructField("member_id", T.StringType()),
                           T.StructField("campaign_month", T.DateType())])
    return (spark.read.schema(schema).parquet(location)
            .select("campaign_month", "region", "channel", "member_id"))


def publish_table(df: DataFrame, uri: str, fmt: str = "parquet", mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> str:
    """Publish ``df`` as a table at ``uri`` on any Hadoop file system (object stores with their connector)."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(uri)
    return uri
