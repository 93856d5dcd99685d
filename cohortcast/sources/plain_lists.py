"""Target lists that arrive as comma-separated text with a header line, one folder per region.

Files of one folder may differ in their columns, so each file's header is read first: a
short read of one record per file, of which a campaign has some dozens. Files with the id
column in the same place are then read together. Cells may hold commas, quotes and line ends.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.ids import WHITE_SPACE_CHARS, canonical_id
from cohortcast.operators.population import ID_HEADER

CSV = {"multiLine": True, "quote": '"', "escape": '"', "inferSchema": False}
TARGETS = "pop_folder string, pop_file string, member_id string"


def _id_position(spark: SparkSession, path: str, header: str) -> int | None:
    first = spark.read.options(**CSV).csv(path).head(1)
    names = [(name or "").strip(WHITE_SPACE_CHARS).upper() for name in first[0]] if first else []
    return names.index(header) if header in names else None


def read_plain_lists(spark: SparkSession, root: str, folders: list[str], header: str = ID_HEADER) -> tuple[DataFrame, list[str]]:
    """The ids of all list files in ``folders`` under ``root``, and the files that have no id column.

    Ids are read as text, so no digit is lost. Output: pop_folder, pop_file, member_id (NULL when unreadable).
    """
    files = [(folder, unquote(path)) for folder in folders
             for path in spark.read.format("binaryFile").load(f"{root.rstrip('/')}/{folder}").inputFiles()]
    with ThreadPoolExecutor(8) as pool:
        positions = list(pool.map(lambda file: _id_position(spark, file[1], header), files))
    together = defaultdict(list)
    for (folder, path), position in zip(files, positions):
        together[folder, position].append(path)
    # File names arrive encoded as in an address, except that a plus sign stands for itself.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    frames = [spark.createDataFrame([], TARGETS)]
    for (folder, position), paths in together.items():
        if position is not None:
            schema = ", ".join(f"c{i} string" for i in range(position + 1))
            frames.append(spark.read.schema(schema).options(**CSV, header=True).csv(paths).select(
                F.lit(folder).alias("pop_folder"), name.alias("pop_file"),
                canonical_id(f"c{position}").alias("member_id")))
    return reduce(DataFrame.unionAll, frames), [path for (_, path), position in zip(files, positions) if position is None]
