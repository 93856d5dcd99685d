"""Cleans a document corpus for language-model training, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all that the one before it
kept. The folder ``data_dir`` holds the labelled examples and the benchmark. All
stages but the last return the columns of the documents; the last adds the tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.llm import bpe, decontaminate, jobs, simhash, surrogates, toxicity
from cohortcast.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose nearest labelled examples are mostly toxic."""
    model = toxicity.fit_toxicity(docs, jobs.table(spark, data_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document of smallest id of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, shingle=3, radius=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which one word in twenty or more stands in benchmark items."""
    found = decontaminate.overlap_with_benchmark(docs, jobs.table(spark, data_dir, "benchmark"))
    bad = found.where(jobs.contaminated()).select(F.col("doc_id").alias("contaminated_id")).distinct()
    return docs.join(bad, docs["doc_id"] == bad["contaminated_id"], "left_anti")


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts surrogates in place of personal data and counts the characters anew."""
    made = surrogates.replace_personal_data(docs, key="corpus", count_name="personal_data_count")
    return made.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds each text's token ids and their number, and keeps the text as decoded from them."""
    coded = bpe.encode_texts(docs, jobs.tokenizer_text(), ids_name="token_bytes", decoded_name="decoded_text")
    return coded.select(*(F.col("decoded_text").alias(c) if c == "text" else c for c in docs.columns),
                        F.col("token_bytes").alias("token_ids"),
                        F.expr("cast(octet_length(token_bytes) div 4 as bigint)").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents; each one's result is written as Parquet before the next reads it."""
    docs = jobs.table(spark, data_dir, "documents")
    folder = scratch_path(spark, "corpus", f"pipeline-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
