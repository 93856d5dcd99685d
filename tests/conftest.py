"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from cohortcast.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
CAMPAIGN_TABLES = ("members", "coverage", "signals", "mailbox", "population_cells", "region_provinces", "reminder_outcomes")


def data_dir(name: str) -> str:
    """A table folder under the test data root: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="cohortcast-tests")
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in CAMPAIGN_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if value != value:
            return None
        return round(value, 9)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    return value


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=repr)


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    got = rel.fetchall()
    idx = [names.index(c) for c in columns] if set(columns) <= set(names) else list(range(len(columns)))
    return sorted((tuple(_norm(r[i]) for i in idx) for r in got), key=repr)
