"""Stored objects read as whole UTF-8 texts, one row per object.

Works on any Hadoop file system path or glob (local, HDFS, object stores with
their connector); objects are read by the binary-file source, many in
parallel. File scans skip zero-length files, so the scanned texts are joined
to the source's file listing (which Spark's file index already holds on the
driver) and an empty object still gives a row, with empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _same_form(path: str) -> F.Column:
    """One spelling per path: a URI with an empty authority ('file:///x') written as 'file:/x'."""
    return F.regexp_replace(F.col(path), r"^([A-Za-z][A-Za-z0-9+.-]*):///", "$1:/")


def scan_text_objects(spark: SparkSession, uri: str | list[str]) -> DataFrame:
    """Every object under ``uri`` (path, glob or list): object_path, object_name, bytes, text."""
    files = spark.read.format("binaryFile").load(uri)
    listing = spark.createDataFrame([(p,) for p in files.inputFiles()], "path string")
    listing = listing.select(_same_form("path").alias("object_path"))
    texts = files.select(_same_form("path").alias("object_path"), F.col("length").alias("bytes"),
                         F.decode(F.col("content"), "UTF-8").alias("text"))
    joined = listing.join(texts, "object_path", "left")
    return joined.select("object_path", F.element_at(F.split(F.col("object_path"), "/"), -1).alias("object_name"),
                         F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
                         F.coalesce(F.col("text"), F.lit("")).alias("text"))
