"""Corpus jobs: each applies one operator to the tables of a folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm import (bpe, codes, decontaminate, language, licenses, neighbours, repeats, resample, simhash, surrogates,
                            toxicity, urls)
from cohortcast.llm.columns import stored


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A stable share of the rows, by the key's checksum."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def tokenizer_text(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names, unless another is given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded: its token count and digests of ids and decoded text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    coded = bpe.encode_texts(docs, tokenizer_text())
    return coded.select("doc_id", F.expr("cast(octet_length(token_ids) div 4 as bigint)").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.withColumnRenamed("component", "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from three of four folds."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    model = language.fit_language(docs, learn=~held_out)
    found = language.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from four of five folds of the labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels").where(~held_out))
    found = toxicity.with_toxicity(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def contaminated() -> Column:
    """A document with at least one shared word in twenty."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that also stand in benchmark items, and whether it counts as contaminated."""
    found = decontaminate.overlap_with_benchmark(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names or grants."""
    return licenses.scan_licenses(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key="cohortcast")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings by inner product of every twentieth one."""
    return neighbours.nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once strings of 100 bytes that occur earlier are removed."""
    found = repeats.without_repeats(table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark, with ranks for the quarter that a weighted draw takes."""
    return resample.importance_ranks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as a code of four bytes, with its error and that of all embeddings with its label."""
    coded, books = codes.compress_vectors(table(spark, data_dir, "embeddings"), keep=("label",))
    coded = stored(coded, "vector-codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(decontaminate.small(totals), F.equal_null("label", "of")) \
        .select("vec_id", "code", "error", "label_error", F.lit(codes.codebook_digest(books)).alias("codebooks_sha256"))


# Which top-level domains and language sections to read, from the general to the particular.
URL_RULES = (urls.Rule(urls.ALLOW, "com"), urls.Rule(urls.BLOCK, "example.com", "/en/"),
             urls.Rule(urls.ALLOW, "www.example.com", "/en/"), urls.Rule(urls.BLOCK, "net", "/es/"),
             urls.Rule(urls.BLOCK, "net", "/fr/"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address judged by the rules and, where none fits, by the classifier."""
    return urls.judge_urls(table(spark, data_dir, "pages"), URL_RULES)
