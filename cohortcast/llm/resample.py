"""Draws the documents that look most like a target collection.

Words and word pairs fall into hashed buckets. An array holds, for each bucket, how
much more common it is in the target than in the corpus; a document's weight is the
mean over its features. Keyed noise on the weights turns "take the highest" into a
weighted draw without replacement.

The highest are found by parallel sorting by regular sampling: every partition sorts
its own rows, evenly spaced rows of all these runs give the borders of equal
segments, each segment is sorted by itself, and the sizes of the segments before it
turn positions into exact ranks. No task ever sees more than about a segment.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.llm.columns import stored, with_text_columns, words_of

BUCKETS = 10_000
SEGMENT_ROWS = 16_384
MOST_SEGMENTS = 4096  # bounds what the driver and every task hold of the borders
SAMPLES = 64  # sampled rows for each segment


def features(text: str | None) -> np.ndarray:
    """The bucket of every word and of every two words in a row, repeats included."""
    words = words_of(text)
    single = list(map(crc32, words))
    pairs = map(crc32, (b" " + w for w in words[1:]), single)
    return np.array([*single, *pairs], np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket. ``texts`` has one column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(features(text.as_py()), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, rounded down."""
    s, t = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t)))
                     for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def ranked(rows: DataFrame, score: str, key: str, quota: int, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``rows`` with the column ``rank``: 1 for the highest score, ties to the smaller key, null after ``quota``.

    Rows that are alike in both get different ranks. Neither column may be null.
    """
    runs = stored(rows.sortWithinPartitions(F.desc(score), key).withColumn("place", F.monotonically_increasing_id()),
                  "sorted-runs")
    total = runs.count()
    segments = max(1, min(MOST_SEGMENTS, -(-total // segment_rows)))
    step = max(1, total // (segments * SAMPLES))
    inside = F.col("place").bitwiseAND((1 << 33) - 1)  # position in its run
    regular = runs.where(inside % step == step // 2).select(-F.col(score), key, "place")
    found = sorted(map(tuple, regular.collect())) if segments > 1 else []
    borders = [found[len(found) * i // segments] for i in range(1, segments)] if found else []
    names = runs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, keys, places = (batch.column(c).to_pylist() for c in (score, key, "place"))
            segment = [bisect_right(borders, (-s, k, p)) for s, k, p in zip(scores, keys, places)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment, pa.int32())], [*names, "segment"])

    exchanged = stored(runs.mapInArrow(cut, T.StructType([*runs.schema.fields, T.StructField("segment", T.IntegerType())])),
                       "segments")
    sizes = {r["segment"]: r["count"] for r in exchanged.groupBy("segment").count().collect()}
    before = list(accumulate((sizes.get(i, 0) for i in range(segments)), initial=0))
    offsets = rows.sparkSession.createDataFrame(list(enumerate(before[:-1])), "segment int, before long")
    placed = exchanged.join(F.broadcast(offsets), "segment")  # at most MOST_SEGMENTS rows
    order = Window.partitionBy("segment").orderBy(F.desc(score), key, "place")
    rank = F.col("before") + F.row_number().over(order)
    top = placed.where(F.col("before") < quota).withColumn("rank", F.when(rank <= quota, rank))
    rest = placed.where(F.col("before") >= quota).withColumn("rank", F.lit(None).cast("long"))
    return top.unionByName(rest).select(*rows.columns, "rank")


def importance_ranks(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     target_text_col: str = "text", percent: int = 25, least_words: int = 20, seed: int = 7,
                     segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """(id, n_features, weight, score, rank) of every document; those drawn have a rank.

    ``percent`` of the documents with at least ``least_words`` words are drawn.
    Null and wordless texts have no features and weight 0. A document without an
    id has no score and is never drawn. Rows with the same id are drawn each by
    itself. Other columns of ``docs`` play no part.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(texts.select("text")), bucket_counts(target.select(target_text_col)))

    def weigh(batch: list[str | None]) -> tuple[list[int], list[int]]:
        found = [features(text) for text in batch]
        return [len(f) for f in found], [int(gains[f].sum()) // max(1, len(f)) for f in found]

    weighed = with_text_columns(texts, "text", [("n_features", T.LongType()), ("weight", T.LongType())], lambda: weigh)
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    scored = stored(weighed.select("id", "n_features", "weight", (F.col("weight") + noise).alias("score")), "weighed")
    # w words make w - 1 pairs
    eligible = (F.col("n_features") >= 2 * least_words - 1) & F.col("id").isNotNull()
    quota = percent * scored.where(eligible).count() // 100
    drawn = ranked(scored.where(eligible), "score", "id", quota, segment_rows)
    others = scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(others).withColumnRenamed("id", id_col)
