"""Cleaning of a text corpus for language-model training, in five stages.

Each stage takes a session, the documents that the stage before it kept, and the folder of input tables,
and returns the documents that go on; the last one returns their tokens. `run` writes each result as
Parquet in shared storage and reads it again, so a lost executor costs no finished stage.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import bpe, decontamination, neardup, secrets, toxicity
from marketlake.llm.storage import stored
from marketlake.sources.raw import read_raw


#: Texts that a Python worker gets at once. A worker keeps the memory of its largest batch.
BATCH_TEXTS = 1000


def in_small_batches(stage):
    """Let the session hand texts to Python workers in batches of bounded number, from this stage on."""
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_TEXTS)
        return stage(spark, docs, sf_dir)
    return run_stage


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labels, doesn't reject."""
    model = toxicity.learn_toxicity(docs, read_raw(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < toxicity.TOXIC_FROM)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    return neardup.keep_one_each(docs)


@in_small_batches
def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand in the benchmark."""
    return with_length(docs, decontamination.remove_passages(docs, read_raw(spark, sf_dir, "benchmark")))


@in_small_batches
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which secrets are replaced by the name of their kind."""
    return with_length(docs, secrets.redact_secrets(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


@in_small_batches
def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, number of tokens and token ids of every document."""
    ids = bpe.encode_texts(F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return docs.select("doc_id", ids.alias("ids")).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def with_length(before: DataFrame, after: DataFrame) -> DataFrame:
    """Bring the column n_chars, where the documents have it, in line with their new texts."""
    return after.withColumn("n_chars", F.length("text").cast(before.schema["n_chars"].dataType)) if "n_chars" in before.columns else after


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secrets", redact_secrets),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs = read_raw(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
