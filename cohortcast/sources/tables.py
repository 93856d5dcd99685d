"""Read the campaign's input tables with their declared schemas.

Each table is one Parquet dataset (a file or a folder of files). Columns are
cast once to the declared type at entry; the cast of a column to its own type
is a no-op, so column pruning and filter push-down still reach the scan.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast import schemas


def _path(root: str, name: str) -> str:
    single = os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root}/{name}.parquet"
    return single


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with the stored types, cast once to the declared ones; a missing column fails."""
    return cast_to(spark.read.parquet(_path(root, name)), schema or schemas.TABLES[name])


def cast_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns, cast to its types (missing columns fail loudly)."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


Table = DataFrame | Callable[[], DataFrame]


class CampaignTables:
    """The campaign's inputs: members, coverage, signals, mailbox, population_cells.

    Each is a DataFrame, or a function that gives one and is called on first use, so
    that a job opens only the tables it reads.
    """

    NAMES = ("members", "coverage", "signals", "mailbox", "population_cells")

    def __init__(self, members: Table, coverage: Table, signals: Table, mailbox: Table, population_cells: Table):
        self._tables = dict(zip(self.NAMES, (members, coverage, signals, mailbox, population_cells)))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in self.NAMES:
            raise AttributeError(name)
        if callable(found := self._tables[name]):
            found = self._tables[name] = found()
        return found

    def replacing(self, **tables: DataFrame) -> "CampaignTables":
        return CampaignTables(**(self._tables | tables))

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "CampaignTables":
        return cls(**{name: partial(read_table, spark, root, name) for name in cls.NAMES})


def region_provinces(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "region_provinces")
