"""Toxicity scores from the nearest labelled examples, with the examples as evidence.

Documents are vectors of TF-IDF weights over every word of the examples; words
that tell toxic examples from clean ones weigh more. A score is the
distance-weighted vote of the nearest examples by exact cosine, calibrated on the
examples themselves (each one scored without its own vote). The examples sit in
a block-max inverted index, so a document is compared only with examples that share
words with it and may still be among the nearest.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import InitVar, dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.llm.columns import fresh_name, stored, with_text_columns, words_of

EVIDENCE = T.ArrayType(T.StructType([T.StructField("example", T.StringType()),
                                     T.StructField("similarity", T.DoubleType()),
                                     T.StructField("toxic", T.IntegerType())]))
NEAREST = 15
SHOWN = 5
EMPHASIS = 3.0  # of telling words; without it, what a text is about outweighs its tone


BLOCK = 128  # examples that share one upper bound for each term
LONG = 16  # terms in more than one of so many examples have their weights in a table instead of a list
TOGETHER = 128  # texts whose terms in the table are compared at once


def joined(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all ranges one after another, and the size of each range."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()), sizes


@dataclass
class ExampleIndex:
    """Labelled vectors in an inverted index with the greatest weight of each term in each block of examples.

    Those weights bound the cosines of a whole block. The block of highest bound is
    compared exactly, then only those whose bound reaches the nearest found there.
    """

    terms: dict[bytes, int]
    weights: np.ndarray  # of each term
    vectors: InitVar[list[tuple[np.ndarray, np.ndarray]]]  # terms and weights of each example
    ids: list[str]
    toxic: np.ndarray
    share: np.ndarray  # rows of the whole training table that one example stands for

    def __post_init__(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        terms = np.concatenate([np.zeros(0, np.int64), *(t for t, _ in vectors)])
        values = np.concatenate([np.zeros(0), *(w for _, w in vectors)])
        rows = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        self.blocks = -(-len(vectors) // BLOCK)
        long = np.flatnonzero(np.bincount(terms, minlength=len(self.terms)) * LONG > len(vectors))
        self.slots = np.full(len(self.terms), -1)  # of the terms in the table
        self.slots[long] = np.arange(len(long))
        table, slot = np.zeros((len(long), self.blocks * BLOCK)), self.slots[terms]
        table[slot[slot >= 0], rows[slot >= 0]] = values[slot >= 0]
        self.table = table

        listed = np.flatnonzero(slot < 0)
        listed = listed[np.argsort(terms[listed], kind="stable")]
        terms, self.rows, self.values = terms[listed], rows[listed], values[listed]
        block = self.rows // BLOCK
        first = np.flatnonzero((np.diff(terms, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
        self.most = np.maximum.reduceat(self.values, first) if len(first) else np.zeros(0)
        self.block, self.pieces = block[first], np.append(first, len(terms))  # pieces[i]: where the postings of a block start
        self.starts = np.searchsorted(terms[first], np.arange(len(self.terms) + 1))

    def vector(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Terms and unit-length TF-IDF weights of the words the index knows."""
        found = np.sort(np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words)))
        found = found[np.searchsorted(found, 0):]
        first = np.flatnonzero(np.diff(found, prepend=-1))
        terms = found[first]
        raw = (1 + np.log(np.diff(first, append=len(found)))) * self.weights[terms]
        return terms, raw / math.sqrt(raw @ raw) if len(raw) else raw

    def begun(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What the terms in the table add to the cosine of each vector with each example."""
        queries = np.zeros((len(vectors), len(self.table)))
        for query, (terms, weights) in zip(queries, vectors):
            slots = self.slots[terms]
            query[slots[slots >= 0]] = weights[slots >= 0]
        return queries @ self.table

    def nearest(self, vector: tuple[np.ndarray, np.ndarray], begun: np.ndarray, without: int = -1) -> list[tuple[float, int]]:
        """(cosine, example row) of the nearest examples, nearest first, ties to the smaller row.

        ``begun`` is the vector's row of the method of that name.
        """
        terms, weights = vector
        if not len(terms) or not self.blocks:
            return []
        listed = self.slots[terms] < 0
        at, sizes = joined(self.starts[terms[listed]], self.starts[terms[listed] + 1])
        each, block = np.repeat(weights[listed], sizes), self.block[at]
        begun = begun.reshape(self.blocks, BLOCK)
        bounds = np.bincount(block, each * self.most[at], self.blocks) + begun.max(1)
        scores, floor, lead = np.zeros(begun.shape), 0.0, bounds.argmax()
        for chosen in (np.arange(self.blocks) == lead, np.arange(self.blocks) != lead):
            chosen &= bounds + 1e-9 >= floor
            mine = at[chosen[block]]
            postings, sizes = joined(self.pieces[mine], self.pieces[mine + 1])
            scores += np.bincount(self.rows[postings], np.repeat(each[chosen[block]], sizes) * self.values[postings],
                                  scores.size).reshape(scores.shape)
            scores[chosen] += begun[chosen]
            if without >= 0:
                scores.flat[without] = 0
            floor = np.partition(scores.ravel(), -NEAREST)[-NEAREST]
        rows = np.flatnonzero(scores.ravel() >= max(floor - 1e-9, 1e-12))
        cosines = scores.flat[rows].round(12)
        first = np.argsort(-cosines, kind="stable")[:NEAREST]
        return list(zip(cosines[first].tolist(), rows[first].tolist()))

    def vote(self, found: list[tuple[float, int]]) -> float:
        weights = [s * self.share[row] for s, row in found]
        return sum(w * self.toxic[row] for w, (_, row) in zip(weights, found)) / sum(weights)


@dataclass
class ToxicityModel:
    index: ExampleIndex
    steps: tuple[list[float], list[float]]  # votes and the share of toxic rows at each
    unknown: float  # share of toxic rows among those without any word

    def score(self, texts: list[str | None]) -> Iterator[tuple[float, list[tuple[float, int]]]]:
        """The score of each text and the examples that it rests on."""
        for start in range(0, len(texts), TOGETHER):
            vectors = [self.index.vector(words_of(t)) for t in texts[start:start + TOGETHER]]
            for vector, begun in zip(vectors, self.index.begun(vectors)):
                found = self.index.nearest(vector, begun)
                yield float(np.interp(self.index.vote(found), *self.steps)) if found else self.unknown, found

    def evidence(self, found: list[tuple[float, int]]) -> list[dict]:
        return [{"example": self.index.ids[row], "similarity": min(1.0, s), "toxic": int(self.index.toxic[row])}
                for s, row in found[:SHOWN]]


def rising_steps(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[list[float], list[float]]:
    """The best fit of labels by votes that never falls: pools neighbours while they are out of order."""
    pools: list[list[float]] = []
    for i in np.argsort(votes, kind="stable"):
        pools.append([votes[i] * weights[i], labels[i] * weights[i], weights[i]])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return [float(v / w) for v, _, w in pools], [float(y / w) for _, y, w in pools]


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", per_class: int = 2000) -> ToxicityModel:
    """Learn from labelled documents.

    The examples are at most ``per_class`` labelled documents of each class,
    chosen by a hash of their id; the terms are all their words. Words that are at
    least three times as common in one class weigh more. Document frequencies are counted over all of ``docs``. Labels
    other than 0 and 1 are left out.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")) \
        .where("id is not null and toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = [F.xxhash64("id"), "id"]
    chosen = known.where("toxic = 1").orderBy(*order).limit(per_class) \
        .unionByName(known.where("toxic = 0").orderBy(*order).limit(per_class))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    examples = stored(texts.join(F.broadcast(chosen), "id"), "examples")  # two bounded samples
    n = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    terms, weights = _term_weights(texts, examples) if n.get(0) and n.get(1) else ({}, np.zeros(0))

    index = ExampleIndex(terms, weights, [], [], np.zeros(0), np.zeros(0))
    shared = examples.sparkSession.sparkContext.broadcast(index)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [shared.value.vector(words_of(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.string()), batch.column(2),
                                              pa.array([t.tobytes() for t, _ in made], pa.binary()),
                                              pa.array([w.tobytes() for _, w in made], pa.binary())],
                                             ["id", "toxic", "terms", "weights"])

    rows = examples.mapInArrow(vectors, "id string, toxic int, terms binary, weights binary").collect()
    rows = [(r["toxic"], r["id"], np.frombuffer(r["terms"], np.int64), np.frombuffer(r["weights"])) for r in rows]
    heaviest = lambda r: r[2][r[3].argmax()] if len(r[2]) else -1
    rows.sort(key=lambda r: (r[0], heaviest(r), r[1]))  # blocks of like examples have tight bounds
    share = {k: sizes[k] / n[k] for k in n}
    weigh = np.array([share[r[0]] for r in rows])
    toxic = np.array([r[0] for r in rows])
    blank = np.array([not len(r[2]) for r in rows], bool)
    unknown = float((weigh * toxic)[blank].sum() / weigh[blank].sum()) if blank.any() else 0.0
    vectors_known = [r[2:] for r in rows if len(r[2])]
    index = ExampleIndex(terms, weights, vectors_known, [r[1] for r in rows if len(r[2])], toxic[~blank], weigh[~blank])
    votes = []
    for start in range(0, len(vectors_known), TOGETHER):
        some = vectors_known[start:start + TOGETHER]
        for i, (vector, begun) in enumerate(zip(some, index.begun(some)), start):
            if found := index.nearest(vector, begun, without=i):
                votes.append((index.vote(found), i))
    at = [i for _, i in votes]
    steps = rising_steps(np.array([v for v, _ in votes]), index.toxic[at], index.share[at]) if votes else ([0, 1], [0, 1])
    return ToxicityModel(index, steps, unknown)


def sketch(text: str | None) -> int:
    """A number that copies and most near copies of a text share: the least hash of three words in a row."""
    words = words_of(text)
    return min((xxhash.xxh32_intdigest(b" ".join(words[i:i + 3])) for i in range(max(1, len(words) - 2))))


def _term_weights(texts: DataFrame, examples: DataFrame) -> tuple[dict[bytes, int], np.ndarray]:
    """The words of the examples, numbered, and their inverse document frequencies.

    Words that tell the classes apart weigh more. For that, copies count once, else
    the words of a text that was copied often would look telling.
    """
    sketched = with_text_columns(examples, "text", [("sketch", T.LongType())],
                                 lambda: lambda texts: ([sketch(t) for t in texts],))
    single = stored(sketched.groupBy("sketch", "toxic").agg(F.min_by("text", "id").alias("text"))
                    .select("sketch", "text", "toxic"), "distinct-examples")
    n = {r["toxic"]: r["count"] for r in single.groupBy("toxic").count().collect()}

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(w, y) for t, y in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
                     for w in set(words_of(t))]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in pairs], pa.binary()),
                                              pa.array([y for _, y in pairs], pa.int32())], ["term", "toxic"])

    in_toxic, in_clean = F.sum("toxic"), F.count("*") - F.sum("toxic")
    rates = F.abs(F.log((F.col("t") + 0.5) / (n[1] + 1)) - F.log((F.col("c") + 0.5) / (n[0] + 1)))
    spread = F.abs(F.col("t") / n[1] - F.col("c") / n[0])
    common = (F.col("t") + F.col("c")) / (n[0] + n[1])
    sure = spread / F.sqrt(common * (1 - common) * (1 / n[0] + 1 / n[1]) + 1e-12)
    telling = (single.mapInArrow(terms, "term binary, toxic int").groupBy("term")
               .agg(in_toxic.alias("t"), in_clean.alias("c"))
               .where((rates >= math.log(3)) & (sure >= 5)).collect())
    words = examples.select("id", "text", "toxic").mapInArrow(terms, "term binary, toxic int").select("term").distinct()
    wanted = {w: i for i, w in enumerate(sorted(words.toArrow().column(0).to_pylist()))}
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, seen, rows = shared.value, Counter(), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(filter(wanted.__contains__, set(words_of(text))))
            rows += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([-1, *(wanted[w] for w in seen)], pa.int32()),
                                          pa.array([rows, *seen.values()], pa.int64())], ["term", "docs"])

    found = texts.select("text").mapInArrow(frequencies, "term int, docs long").groupBy("term").agg(F.sum("docs")).toArrow()
    counts = np.zeros(len(wanted) + 1)  # the last one, also known as -1, holds the number of texts
    counts[found.column(0).to_numpy()] = found.column(1).to_numpy()
    weights = 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))
    weights[[wanted[bytes(r["term"])] for r in telling]] *= EMPHASIS
    return wanted, weights


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_name: str = "score",
                  evidence_name: str | None = "evidence") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 and the nearest examples behind it (unless ``evidence_name`` is None).

    Null and empty texts, and texts without a word of any example, get the share of toxic
    documents among such examples and no evidence. Columns of ``docs`` with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(texts: list[str | None]) -> list[list]:
        scored = list(shared.value.score(texts))
        scores = [score for score, _ in scored]
        return [scores, [shared.value.evidence(found) for _, found in scored]] if evidence_name else [scores]

    fields = [(score_name, T.DoubleType()), (evidence_name, EVIDENCE)]
    return with_text_columns(docs, text_col, fields if evidence_name else fields[:1], lambda: judge)


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose toxicity score is below ``limit``; null and empty texts are scored like any other."""
    score = fresh_name(docs, "toxicity")
    return with_toxicity(docs, model, text_col, score, None).where(F.col(score) < limit).drop(score)
