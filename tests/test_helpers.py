"""Small helpers: pieced ids, lenient numbers, narrow integers, table populations and generic publishing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import types as T

from cohortcast.functions.ids import coerce_numeric, flatten_id, narrow_int
from cohortcast.operators.population import normalize_headers, population_from_table, target_population
from cohortcast.sinks.lists import publish_table


def test_flatten_id_joins_pieces_or_casts(spark):
    pieces = spark.createDataFrame([(["100", "00", "137 "],), ([" 42"],)], "x array<string>")
    assert [r[0] for r in pieces.select(flatten_id("x", pieces.schema["x"].dataType)).collect()] == [
        "10000137", "42"]
    numbers = spark.createDataFrame([(7,), (None,)], "x int")
    assert [r[0] for r in numbers.select(flatten_id("x", T.IntegerType())).collect()] == ["7", None]


def test_coerce_numeric_guards_junk(spark):
    df = spark.createDataFrame([(" 12 ",), ("12d",), ("1e3",), ("n/a",), (None,)], "x string")
    assert [r[0] for r in df.select(coerce_numeric("x")).collect()] == [12.0, None, 1000.0, None, None]


def test_narrow_int(spark):
    df = spark.createDataFrame([(12,)], "x int")
    assert df.select(narrow_int("x").alias("y")).schema["y"].dataType == T.ShortType()
    assert df.select(narrow_int("x", "tinyint").alias("y")).schema["y"].dataType == T.ByteType()
    with pytest.raises(ValueError):
        narrow_int("x", "bigint")


def test_population_from_csv_with_lower_case_header(spark):
    folder = tempfile.mkdtemp(prefix="pop-")
    path = os.path.join(folder, "wal_extra.csv")
    with open(path, "w") as f:
        f.write("lang, exid ,remark\nFR,10000000137.0,x\nNL, 010000000274,y\nDE,n/a,z\nFR,10000000137,dup\n")
    df = spark.read.option("header", True).csv(path)
    assert normalize_headers(df).columns == ["LANG", "EXID", "REMARK"]
    ids = population_from_table(df, "wal", "wal_extra.csv")
    got = sorted(r.member_id for r in target_population(ids, "wal").collect())
    assert got == ["10000000137", "10000000274"]


def test_publish_table_round_trip(spark):
    uri = os.path.join(tempfile.mkdtemp(prefix="table-"), "t")
    df = spark.createDataFrame([("Brussels", "eBox", "1"), ("Wallonie", "Paper", "2")],
                               "region string, channel string, member_id string")
    publish_table(df, uri, partition_by=["region"])
    back = spark.read.parquet(uri).select("region", "channel", "member_id")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
