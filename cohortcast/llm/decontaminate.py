"""Benchmark decontamination by winnowing.

A window of ``span`` words holds several runs of ``gram`` words; each window keeps
the smallest hash among them. Two texts that share a whole window therefore keep
the same hash, so joining the kept hashes finds every shared window. Each hit is
then extended word by word along its alignment, which removes chance hits and
gives the exact words that the texts share.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.columns import stored

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
MOST_BROADCAST_ROWS = 1_000_000  # of at most three numbers each


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case; null has none."""
    text = F.coalesce(text, F.lit(""))
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)) \
        .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.filter(F.split(lowered, SEPARATORS, -1), lambda w: w != "")


def kept_hashes(found: str, span: int, gram: int) -> Column:
    """Distinct smallest hashes of the windows of ``span`` words in the array column ``found``."""
    runs = f"transform(sequence(0, size({found}) - {gram}), i -> xxhash64(" \
        + ", ".join(f"{found}[i + {j}]" for j in range(gram)) + "))"
    if span > gram:
        wide = span - gram + 1
        # h is an array with one element, so that the hashes are computed once per text
        runs = f"flatten(transform(array({runs}), h -> transform(sequence(1, size(h) - {wide - 1}), " \
            f"i -> array_min(slice(h, i, {wide})))))"
    return F.expr(f"if(size({found}) < {span}, array(), array_distinct({runs}))")


def small(df: DataFrame) -> DataFrame:
    """``df``, which holds numbers only, marked for broadcast if it is counted to be small enough, else as it is."""
    return F.broadcast(df) if df.limit(MOST_BROADCAST_ROWS + 1).count() <= MOST_BROADCAST_ROWS else df


def _extended(doc: str, hit: str, span: int) -> str:
    """SQL for the document positions of the words in windows that the document shares with the hit's item.

    For each hash hit of the item, every place of those words in the document
    gives an alignment; along it all windows are compared.
    """
    wide = f"least({span}, size({hit}.words))"
    return f"""
        array_distinct(flatten(transform(
          array_distinct(flatten(transform({hit}.runs, r -> transform(
            filter(sequence(0, size({doc}) - 1), p -> {doc}[p] = {hit}.words[r.at]
                   and slice({doc}, p + 1, r.gram) = slice({hit}.words, r.at + 1, r.gram)),
            p -> p - r.at)))),
          d -> flatten(transform(
            filter(sequence(0, size({hit}.words) - {wide}), s -> d + s >= 0 and d + s + {wide} <= size({doc})
                   and slice({doc}, d + s + 1, {wide}) = slice({hit}.words, s + 1, {wide})),
            s -> sequence(d + s, d + s + {wide} - 1))))))"""


def overlap_with_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           item_col: str = "item_id", item_text_col: str = "text", span: int = 13,
                           gram: int = 7) -> DataFrame:
    """(id, n_words, n_hit, items): per document, its words and those inside windows shared with benchmark items.

    A window is ``span`` consecutive words of an item; an item of fewer words,
    but not none, is one window. ``items`` lists the ids, as text and sorted, of
    the items with such a window. Null and wordless texts share nothing; several
    rows of one document id are judged each on its own text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = stored(benchmark.select(F.col(item_col).cast("string").alias("item"),
                                    words(F.col(item_text_col)).alias("words"))
                   .where("size(words) > 0 and item is not null").distinct()
                   .withColumn("entry", F.xxhash64("item", "words")), "benchmark")
    lengths = sorted(r[0] for r in items.select(F.least(F.size("words"), F.lit(span))).distinct().collect())
    shapes = [(n, gram if n == span else n) for n in lengths]  # at most one per word count up to span

    def runs(wide: int, run: int) -> DataFrame:
        of_shape = items.where(F.size("words") >= span if wide == span else F.size("words") == wide)
        kept = of_shape.withColumn("hash", F.explode(kept_hashes("words", wide, run)))
        at = F.expr(f"filter(sequence(0, size(words) - {run}), i -> hash = xxhash64("
                    + ", ".join(f"words[i + {j}]" for j in range(run)) + "))")
        return kept.select("hash", "entry", F.explode(F.transform(at, lambda i: F.struct(i.alias("at"), F.lit(run).alias("gram")))).alias("run"))

    kept = F.array_distinct(F.concat(*(kept_hashes("words", *s) for s in shapes))) if shapes else \
        F.array().cast("array<bigint>")
    prints = stored(rows.select("id", F.xxhash64("text").alias("version"), words(F.col("text")).alias("words"))
                    .select("id", "version", F.size("words").cast("long").alias("n_words"), kept.alias("hashes")),
                    "fingerprints")
    if not shapes:
        return prints.select(F.col("id").alias(id_col), "n_words", F.lit(0).cast("long").alias("n_hit"),
                             F.array().cast("array<string>").alias("items"))
    marks = stored(reduce(DataFrame.unionByName, (runs(*s) for s in shapes)), "benchmark-fingerprints")
    known = small(marks.select("hash").distinct())
    hits = prints.select("id", "version", F.explode("hashes").alias("hash")).join(known, "hash", "left_semi")
    matched = stored(hits.distinct().join(small(marks), "hash")
                     .groupBy("id", "version", "entry").agg(F.collect_set("run").alias("runs"))
                     .join(items, "entry").groupBy("id", "version")
                     .agg(F.collect_list(F.struct("item", "words", "runs")).alias("hits")), "benchmark-matches")
    texts = rows.withColumn("version", F.xxhash64("text"))
    # Matches grow with the documents, so they are not broadcast: each text is shuffled once to meet its own.
    judged = matched.hint("merge").join(texts, [F.equal_null(matched["id"], texts["id"]), matched["version"] == texts["version"]]) \
        .select(matched["id"], matched["version"], "hits", words(F.col("text")).alias("doc")) \
        .select("id", "version", F.expr(f"transform(hits, hit -> struct(hit.item as item, "
                                        f"{_extended('doc', 'hit', span)} as places))").alias("found"))
    # Stored, as a caller's filter on the counts would else be pushed down and cut the text into words for every comparison.
    shared = stored(judged.select(
        "id", "version",
        F.size(F.array_distinct(F.flatten("found.places"))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.filter("found", lambda x: F.size(x["places"]) > 0)["item"])).alias("items"))
        .dropDuplicates(["id", "version"]), "benchmark-overlap")
    return prints.alias("p").join(shared.alias("s"), [F.equal_null("p.id", "s.id"), F.col("p.version") == F.col("s.version")],
                                  "left") \
        .select(F.col("p.id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"))
