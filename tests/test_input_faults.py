"""Inputs that used to lose rows or stop a run: odd line ends in ids, other column types, cells without positions."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from cohortcast.functions.ids import canonical_id
from cohortcast.sources.tables import read_table
from conftest import data_dir


def test_ids_before_unusual_line_ends_are_not_numbers(spark):
    rows = spark.createDataFrame([("12\u2028",), ("12\u0085",), ("1.5\u2028",), ("12",)], "id string")
    assert [r[0] for r in rows.select(canonical_id("id")).collect()] == [None, None, None, "12"]


def test_stored_types_are_cast_and_missing_columns_fail(spark, tmp_path):
    signals = read_table(spark, data_dir("sf0.001"), "signals")
    signals.withColumn("inactive", F.col("inactive").cast("bigint")).write.parquet(str(tmp_path / "wide/signals.parquet"))
    assert read_table(spark, str(tmp_path / "wide"), "signals").where("inactive = 0").count() == \
        signals.where("inactive = 0").count() > 0
    signals.withColumnRenamed("inactive", "off").write.parquet(str(tmp_path / "other/signals.parquet"))
    with pytest.raises(ValueError, match="inactive"):
        read_table(spark, str(tmp_path / "other"), "signals")
