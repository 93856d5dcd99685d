"""Small helpers that the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from cohortcast.session import scratch_path

# Bytes that separate words when only letters, digits and non-ASCII text make
# words; A-Z map to a-z, every other ASCII byte to a blank.
WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32
                   for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters, as UTF-8."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split() if text else []


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, or a variant that no column of ``df`` has (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_text_columns(df: DataFrame, text_col: str, fields: Sequence[tuple[str, T.DataType]],
                      make: Callable[[], Callable[[list], Sequence[list]]]) -> DataFrame:
    """``df`` with columns computed from its text, batch by batch, rows kept in place.

    ``make`` runs once per task and returns a function from a list of texts to
    one list of values per field. Only the text goes through Python, so null or
    repeated keys need no join to find their way back. A column of ``df`` with the
    name of a computed one is replaced.
    """
    types = [to_arrow_type(t) for _, t in fields]
    names = [n for n, _ in fields]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = make()
        for texts in batches:
            for start in range(0, len(texts), 512):
                made = compute(texts.slice(start, 512).to_pylist())
                yield pa.StructArray.from_arrays([pa.array(v, t) for v, t in zip(made, types, strict=True)], names)

    # Not deterministic to the optimizer, so that no filter on the result is computed a second time.
    computed = F.arrow_udf(run, T.StructType([T.StructField(n, t) for n, t in fields])).asNondeterministic()
    held = fresh_name(df, "computed")
    kept = [c for c in df.columns if c.lower() not in {n.lower() for n in names}]
    return df.withColumn(held, computed(text_col)).select(*kept, *(F.col(held)[n].alias(n) for n in names))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, which also cuts its lineage."""
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, "corpus", f"{label}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
