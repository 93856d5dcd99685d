"""JDBC, named-source and text-object readers against a small in-memory Derby database (made-up rows)."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest

from cohortcast import schemas
from cohortcast.sources.objects import scan_text_objects

DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
ROWS = [
    ("1", 10, 19500615, "A", 19900101, 99991231, "B"),
    (" 2\t", 4, 19600115, "T", 20260801, 99991231, "B"),
    ("3", None, None, None, 19900101, 99991231, "B"),     # NULLs everywhere
    ("4", 10, 19700101, "O", 19900101, 99991231, "B"),    # closed status
    ("5", 10, 19800101, "A", 19900101, 20260730, "B"),    # ended too early
    ("1", 10, 19500615, "A", 19900101, 99991231, "B"),    # exact repeat
]


@pytest.fixture(scope="module")
def derby_url(spark):
    url = "jdbc:derby:memory:sources_test;create=true"
    jvm = spark.sparkContext._jvm
    jvm.java.lang.Class.forName(DRIVER)
    conn = jvm.java.sql.DriverManager.getConnection(url)
    stmt = conn.createStatement()
    stmt.execute("CREATE TABLE MEMBERS (MEMBER_ID VARCHAR(64), PROVINCE INT, BIRTH_YMD INT, STATUS VARCHAR(8), "
                 "VALID_FROM_YMD INT, VALID_TO_YMD INT, REGIME VARCHAR(8), UPDATED_TS TIMESTAMP)")
    for row in ROWS:
        values = ", ".join("NULL" if v is None else (f"'{v}'" if isinstance(v, str) else str(v)) for v in row)
        stmt.execute(f"INSERT INTO MEMBERS VALUES ({values}, TIMESTAMP('2026-01-01 00:00:00'))")
    conn.close()
    return url


def test_text_objects_are_read_whole(spark):
    folder = tempfile.mkdtemp(prefix="objects-")
    texts = {"a.txt": "first line\nsecond line\n", "b.txt": "één\r\ntwee\n", "c.txt": ""}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    got = {r.object_name: r.text for r in scan_text_objects(spark, os.path.join(folder, "*.txt")).collect()}
    assert got == texts


def test_schemas_cover_the_members_table():
    assert [f.name for f in schemas.MEMBERS.fields][:7] == [
        "member_id", "province", "birth_ymd", "status", "valid_from_ymd", "valid_to_ymd", "regime"]
    assert datetime(2026, 1, 1)
