"""Compresses vectors to one byte for each part, by codebooks learned in exact integers.

Each vector is cut into equal parts; a part's code is its nearest codebook entry.
A few fixed pivots save most of the comparisons: the distances from every part to
the pivots are computed once and stored. By the triangle inequality, the distances
of a part and an entry to the same pivot differ by no more than their own distance.
So each round measures only the entries to the pivots, tries the entry of least
bound first, and compares exactly just those whose bound can still win.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.llm.columns import stored

LARGEST = 1 << 28  # of an integer component, so that squared distances fit 64 bits
BLOCK = 1024  # parts compared at once
SLACK = 1e-5  # relative rounding of stored distances, with room to spare


@dataclass
class Codebook:
    """Entries of one part position and the fixed pivots that its distances are bounded by."""

    entries: np.ndarray
    pivots: np.ndarray

    def __post_init__(self) -> None:
        self.near = pivot_distances(self.entries, self.pivots)

    def nearest(self, parts: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) of the nearest entry of each part, ties to the lower entry."""
        bound = np.zeros((len(parts), len(self.entries)), np.float32)
        for pivot in range(len(self.pivots)):
            np.maximum(bound, np.abs(near[:, pivot, None] - self.near[None, :, pivot]), out=bound)
        rows = np.arange(len(parts))
        first = bound.argmin(1)
        best = squares(parts - self.entries[first])
        reach = np.sqrt(best) + SLACK * (1 + near.max(1) + np.sqrt(best))
        exact = np.full(bound.shape, np.iinfo(np.int64).max)
        exact[rows, first] = best
        i, j = np.nonzero(bound <= reach[:, None])
        exact[i, j] = squares(parts[i] - self.entries[j])
        found = exact.argmin(1)
        return found, exact[rows, found]


def squares(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(squares(points - p)) for p in pivots], 1).astype(np.float32)


def spread_points(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the points: the first, then always the one farthest from those chosen."""
    chosen, gap = [points[0]], squares(points - points[0])
    while len(chosen) < count and gap.max() > 0:
        chosen.append(points[gap.argmax()])
        gap = np.minimum(gap, squares(points - chosen[-1]))
    return np.array(chosen)


def _blocks(batches: Iterator[pa.RecordBatch], books: list[Codebook]) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Blocks of rows, each with the (parts, entries, squared distances) of every part position."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            block = batch.slice(at, BLOCK)
            cut = block.column("parts").flatten().to_numpy().reshape(block.num_rows, len(books), -1).astype(np.int64)
            near = block.column("near").flatten().to_numpy().reshape(block.num_rows, -1)
            starts = np.cumsum([0, *(len(b.pivots) for b in books)])
            yield block, [(cut[:, p], *book.nearest(cut[:, p], near[:, starts[p]:starts[p + 1]]))
                          for p, book in enumerate(books)]


def _moved(rows: DataFrame, books: list[Codebook]) -> list[Codebook]:
    """Each entry replaced by the mean of its parts, rounded down; unused entries stay."""
    size = books[0].entries.shape[1]
    shared = rows.sparkSession.sparkContext.broadcast(books)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        sums = np.zeros((len(books), len(books[0].entries), size + 1), np.int64)
        for _, found in _blocks(batches, books):
            for p, (cut, entries, _) in enumerate(found):
                np.add.at(sums[p], entries, np.pad(cut, ((0, 0), (0, 1)), constant_values=1))
        part, entry = np.nonzero(sums[:, :, -1])
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
                                         ["part", "entry", "sums"])

    totals = rows.select("parts", "near").mapInArrow(add, "part long, entry long, sums array<long>") \
        .groupBy("part", "entry").agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(size + 1))).alias("sums"))
    entries = [b.entries.copy() for b in books]
    for part, entry, sums in totals.collect():  # at most one row for each entry
        entries[part][entry] = np.array(sums[:-1]) // sums[-1]
    return [Codebook(e, b.pivots) for e, b in zip(entries, books)]


def codebook_digest(books: list[Codebook]) -> str:
    """SHA-256 of all components as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for b in books for x in b.entries.ravel().tolist()).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = (),
                     parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                     pivots: int = 8) -> tuple[DataFrame, list[Codebook]]:
    """(id, *keep, code, error) of every vector, and the codebooks, one for each part position.

    A component x counts as the integer floor(``scale`` * x). ``code`` has two hex
    digits for each part, ``error`` is the squared distance to the entries. The
    codebooks start as the vectors of the smallest ids.

    Vectors that are null or empty, hold null, non-finite or huge components
    (2**28 and more once scaled), or differ in length from the vector of smallest id
    take no part. Rows with the same id are coded each by itself; a null id comes last.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hex digits, so there can be 1 to 256 entries")
    raw = vectors.select(F.col(id_col).alias("id"), *(F.col(c).alias(f"keep_{c}") for c in keep),
                         F.transform(vector_col, lambda x: x.cast("double") * scale).alias("parts"))
    fits = F.forall("parts", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))  # NaN is above all
    whole = raw.where(fits & (F.size("parts") > 0)).withColumn("parts", F.transform("parts", lambda x: F.floor(x).cast("int")))
    start = whole.orderBy(F.asc_nulls_last("id"), "parts").select("parts").limit(1).collect()
    width = len(start[0][0]) if start else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    whole = whole.where(F.size("parts") == width)
    start = whole.orderBy(F.asc_nulls_last("id"), "parts").select("parts").limit(entries).collect()
    first = np.array([r[0] for r in start], np.int64).reshape(len(start), parts, width // parts)
    books = [Codebook(first[:, p], spread_points(first[:, p], pivots)) for p in range(parts)] if len(start) else []
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = batch.column("parts").flatten().to_numpy().reshape(batch.num_rows, parts, -1).astype(np.int64)
            near = np.concatenate([pivot_distances(cut[:, p], b.pivots) for p, b in enumerate(shared.value)], 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(near), pa.list_(pa.float32()))],
                                             [*batch.schema.names, "near"])

    near = T.StructField("near", T.ArrayType(T.FloatType()))
    rows = stored(whole.mapInArrow(measure, T.StructType([*whole.schema.fields, near])), "vector-parts")
    for _ in range(rounds if books else 0):
        books = _moved(rows, books)
    final = vectors.sparkSession.sparkContext.broadcast(books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found in _blocks(batches, final.value):
            codes = np.stack([entry for _, entry, _ in found], 1).astype(np.uint8)
            errors = sum(error for _, _, error in found)
            yield pa.RecordBatch.from_arrays([*block.columns[:-2], pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)],
                                             [*block.schema.names[:-2], "code", "error"])

    fields = [f for f in rows.schema.fields if f.name not in ("parts", "near")]
    coded = rows.mapInArrow(code, T.StructType([*fields, T.StructField("code", T.StringType()),
                                                T.StructField("error", T.LongType())]))
    return coded.select(F.col("id").alias(id_col), *(F.col(f"keep_{c}").alias(c) for c in keep), "code", "error"), books
