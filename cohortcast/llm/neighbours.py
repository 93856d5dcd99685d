"""Approximate nearest neighbours with learned partitions.

A bounded sample of the vectors gives a neighbour graph, which is cut into parts
of equal size with few edges between them. A linear classifier learns which parts
a vector's neighbours lie in. It files every row under its most probable part,
and sends each query to its most probable parts, where inner products in double
precision rank every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.llm.columns import stored

CELL_ROWS = 8192  # rows and queries that one task compares at once
CELL_QUERIES = 2048


@dataclass
class Router:
    """Chances of each part, by a softmax over the vector's direction."""

    weights: np.ndarray
    bias: np.ndarray

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        logits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ self.weights + self.bias
        e = np.exp(logits - logits.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k rows of largest inner product with each row, itself left out."""
    out = np.empty((len(vectors), k), np.int64)
    for at in range(0, len(vectors), 1024):
        scores = vectors[at:at + 1024] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        out[at:at + 1024] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return out


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """A part per row: equal halves along main directions first, then moves that cut fewer graph edges."""
    part = np.zeros(len(vectors), np.int64)
    todo = [(np.arange(len(vectors)), 0, parts)]
    while todo:
        rows, first, count = todo.pop()
        if count == 1:
            part[rows] = first
            continue
        centred = vectors[rows] - vectors[rows].mean(0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = rows[np.argsort(centred @ direction, kind="stable")]
        left = count // 2
        cut = len(rows) * left // count
        todo += [(order[:cut], first, left), (order[cut:], first + left, count - left)]
    most, least = int(1.15 * len(vectors) / parts) + 1, int(0.8 * len(vectors) / parts)
    sizes = np.bincount(part, minlength=parts)
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts), np.int32)
        np.add.at(votes, (np.repeat(np.arange(len(vectors)), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(votes, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        gain = votes.max(1) - votes[np.arange(len(vectors)), part]
        moved = 0
        for row in np.argsort(-gain, kind="stable"):
            target = int(votes[row].argmax())
            if gain[row] <= 0:
                break
            if sizes[target] < most and sizes[part[row]] > least:
                sizes[part[row]] -= 1
                sizes[target] += 1
                part[row] = target
                moved += 1
        if not moved:
            break
    return part


def train_router(vectors: np.ndarray, graph: np.ndarray, part: np.ndarray, parts: int, epochs: int = 30,
                 seed: int = 3) -> Router:
    """Learn the share of each part among a vector's neighbours and itself, by mini-batch gradient descent."""
    rng = np.random.default_rng(seed)
    wanted = np.zeros((len(vectors), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(vectors)), graph.shape[1]), part[graph].ravel()), 1.0)
    wanted[np.arange(len(vectors)), part] += 3
    wanted /= wanted.sum(1, keepdims=True)
    router = Router(np.zeros((vectors.shape[1], parts)), np.zeros(parts))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    steps = np.zeros_like(router.weights), np.zeros_like(router.bias)
    for epoch in range(epochs):
        speed = 8.0 * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(len(vectors)), max(1, len(vectors) // 128)):
            wrong = (router.chances(vectors[rows]) - wanted[rows]) / len(rows)
            steps = 0.9 * steps[0] + unit[rows].T @ wrong, 0.9 * steps[1] + wrong.sum(0)
            router.weights -= speed * steps[0]
            router.bias -= speed * steps[1]
    return router


def usable(vector: str, size: int) -> Column:
    """Vectors of the given size without null or non-finite components that aren't all zero."""
    return F.expr(f"{vector} is not null and size({vector}) = {size} and exists({vector}, x -> x <> 0) and "
                  f"forall({vector}, x -> x is not null and x = x and abs(x) < double('infinity'))")


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    flat = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def nearest_in_cell(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                    k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, row id, score) of each query's k best rows; equal scores go to the smaller id."""
    scores = queries @ rows.T
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    found = []
    for q in range(len(queries)):
        floor = np.partition(scores[q], -k)[-k] if len(ids) > k else -np.inf
        near = np.flatnonzero((scores[q] >= floor - 1e-9) & (scores[q] > -np.inf))
        exact = (rows[near] * queries[q]).sum(1)  # equal rows get equal scores, wherever they stand
        best = np.lexsort((ids[near], -exact))[:k]
        found.append((np.full(len(best), query_ids[q]), ids[near][best], exact[best]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, int),) * 2 + (np.empty(0),)


def nearest_neighbours(vectors: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 20, sample: int = 8000, part_rows: int = 2000, most_parts: int = 512,
                       mass: float = 0.93) -> DataFrame:
    """(query_id, rank, id, score): the k rows of largest inner product found for each row where ``queries`` holds.

    The router learns from about ``sample`` rows. There is one part for each
    ``part_rows`` rows, up to ``most_parts``; a query visits parts until they
    hold ``mass`` of its probability, and more than k rows in any case. Vectors that are null, zero, of unusual length, or hold
    null or non-finite components take no part.
    """
    named = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"), F.coalesce(queries, F.lit(False))
                           .alias("asks")).where("id is not null")
    common = named.where("size(v) > 0").groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").head()
    size = common["size"] if common else 1
    named = named.where(usable("v", size))
    total = named.count()
    parts = max(1, min(most_parts, total // part_rows))
    router = Router(np.zeros((size, 1)), np.zeros(1))
    if parts > 1:
        rate = min(1.0, sample / total)
        some = named.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(rate * (1 << 20))).orderBy("id") \
            .select("v").toArrow().column(0)
        learned = np.unique(_matrix(some, size), axis=0)  # copies would only vote for themselves
        parts = max(1, min(parts, len(learned) // 40))
        if parts > 1:
            graph = neighbour_graph(learned, 15)
            router = train_router(learned, graph, balanced_parts(learned, graph, parts), parts)
    shared = vectors.sparkSession.sparkContext.broadcast(router)

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = shared.value.chances(_matrix(batch.column(1), size))
            order = np.argsort(-chances, axis=1, kind="stable")
            before = np.cumsum(np.take_along_axis(chances, order, 1), 1) - np.take_along_axis(chances, order, 1)
            probes = (before < mass).sum(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(order[:, 0], pa.int32()), pa.array(list(order.astype(np.int32))),
                 pa.array(probes, pa.int32())], ["id", "v", "asks", "part", "ranked", "probes"])

    schema = T.StructType([*named.schema.fields, T.StructField("part", T.IntegerType()),
                           T.StructField("ranked", T.ArrayType(T.IntegerType())),
                           T.StructField("probes", T.IntegerType())])
    index = stored(named.mapInArrow(filed, schema), "vector-parts")
    held = {r["part"]: r["count"] for r in index.groupBy("part").count().collect()}
    routed = index.where("asks").withColumn("sizes", F.array(*(F.lit(held.get(p, 0)) for p in range(parts)))) \
        .select("id", "v", F.expr("""filter(ranked, (p, i) -> i < probes or aggregate(slice(ranked, 1, i), 0L,
            (a, q) -> a + sizes[q]) <= """ + str(k) + ")").alias("parts")) \
        .select("id", "v", F.explode("parts").alias("part"))
    routed = stored(routed, "routed-queries")
    asked = {r["part"]: r["count"] for r in routed.groupBy("part").count().collect()}
    spread = lambda counts, most: F.array(*(F.lit(-(-counts.get(p, 0) // most) or 1) for p in range(parts)))
    row_cells, query_cells = spread(held, CELL_ROWS), spread(asked, CELL_QUERIES)
    own = lambda cells: F.pmod(F.xxhash64("id"), F.element_at(cells, F.col("part") + 1)).cast("int")
    every = lambda cells: F.explode(F.sequence(F.lit(0), F.element_at(cells, F.col("part") + 1) - 1))
    rows = index.select("part", own(row_cells).alias("row_cell"), every(query_cells).alias("query_cell"), "id", "v")
    asks = routed.select("part", own(query_cells).alias("query_cell"), every(row_cells).alias("row_cell"), "id", "v")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = [t.column("id").to_numpy() for t in (left, right)]
        found = nearest_in_cell(ids[0], _matrix(left.column("v"), size), ids[1], _matrix(right.column("v"), size), k) \
            if len(ids[0]) and len(ids[1]) else (np.empty(0, int), np.empty(0, int), np.empty(0))
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "id": pa.array(found[1], pa.int64()),
                         "score": pa.array(found[2], pa.float64())})

    cell = ["part", "row_cell", "query_cell"]
    found = asks.groupBy(*cell).cogroup(rows.groupBy(*cell)).applyInArrow(compare, "query_id long, id long, score double")
    # at most k rows from each cell that a query visited
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct(
        (-F.col("score")).alias("away"), "id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("hit.id").alias(id_col),
        (-F.col("hit.away")).alias("score"))
