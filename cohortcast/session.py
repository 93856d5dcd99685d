"""Spark session helpers.

The library never forces cluster settings on a session it did not create. It
only reads two things from the session it is given: the shared folder named by
``spark.checkpoint.dir`` (used for lineage cuts and job outputs) and nothing
else. ``local_session`` builds a session for laptops and tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings a local session starts with. AQE re-plans joins and coalesces
# shuffle partitions at run time; the time zone is pinned so that wall-clock
# timestamps never move.
LOCAL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "cohortcast",
                  memory: str = "8g") -> SparkSession:
    """A local SparkSession with the library's defaults (tests, laptops)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", memory)
    for key, value in LOCAL_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_shared_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this must be set (HDFS, S3, ABFS ... any Hadoop file system
    every executor can reach). A local session without one gets a fresh
    temporary folder, which is only safe because everything runs on one host.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: cohortcast needs a shared folder on the cluster "
            "for lineage cuts and outputs")
    return ensure_shared_dir(spark)


def ensure_shared_dir(spark: SparkSession) -> str:
    """Set a checkpoint folder on a local session that has none; return it."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return value.rstrip("/")
    if not _is_local(spark):
        return shared_dir(spark)
    folder = tempfile.mkdtemp(prefix="cohortcast-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for a job's own outputs."""
    return os.path.join(shared_dir(spark), *parts) if "://" not in shared_dir(spark) \
        else "/".join([shared_dir(spark), *parts])
