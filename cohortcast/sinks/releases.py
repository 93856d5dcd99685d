"""Replace all of a month's send lists at once.

The lists of a month are written to a folder of their own, ``_releases/{YYYY-MM}/{id}``
under the output folder, laid out like any run's. Only when that is complete does an
empty marker file put it in force. Creating one file either happens or does not on
every file system, so a reader that asks ``lists_root`` finds the old lists or the new
ones, never a mixture, and a run that breaks off leaves nothing that shows. Earlier
releases stay, as somebody may still be reading them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortcast.config import CHANNELS
from cohortcast.sinks.lists import (expected_lists, file_names, list_paths, list_written, read_lists, touch,
                                    write_send_lists)


def _releases(root: str, month: date) -> str:
    return f"{root.rstrip('/')}/_releases/{month:%Y-%m}"


def _in_force(spark: SparkSession, root: str, month: date) -> list[str]:
    """Markers of the month's releases, the latest last: ``{number}.{id}``."""
    return sorted(file_names(spark, f"{_releases(root, month)}/_in_force"))


@contextmanager
def new_release(spark: SparkSession, root: str, month: date) -> Iterator[str]:
    """A fresh folder for all lists of ``month``; they replace the earlier ones when the block ends without an error."""
    release = uuid.uuid4().hex
    yield f"{_releases(root, month)}/{release}"
    earlier = _in_force(spark, root, month)
    number = int(earlier[-1].split(".")[0]) + 1 if earlier else 1
    touch(spark, f"{_releases(root, month)}/_in_force/{number:08d}.{release}")


def lists_root(spark: SparkSession, root: str, month: date) -> str:
    """The folder that holds the month's lists in force: its latest release, or ``root`` itself where there is none."""
    releases = _in_force(spark, root, month)
    return f"{_releases(root, month)}/{releases[-1].split('.')[1]}" if releases else root


def replace_send_lists(lists: DataFrame, root: str, month: date, regions: list[str]) -> None:
    """Replace the month's lists under ``root`` by those of ``lists`` (see ``write_send_lists``), all or none."""
    with new_release(lists.sparkSession, root, month) as folder:
        write_send_lists(lists, folder, [month], regions, list(CHANNELS))


def read_lists_in_force(spark: SparkSession, root: str, month: date, regions: list[str]) -> DataFrame:
    """Rows of the month's lists in force: list_name, member_id."""
    folder = lists_root(spark, root, month)
    names = [name for *_, name in expected_lists([month], regions, list(CHANNELS)) if list_written(spark, folder, name)]
    if not names:
        return spark.createDataFrame([], "list_name string, member_id string")
    return read_lists(spark, list_paths(folder, names))
