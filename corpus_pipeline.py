"""Prepares a corpus for training: from raw documents to token ids, in five stages.

Each stage reads what the one before it has written, so a stopped run can go on from the last whole stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bpe import encode_documents, read_ranks
from ledgerline.llm.decontamination import find_leaks
from ledgerline.llm.lines import remove_repeated_lines
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.toxicity import drop_toxic, fit_on_labels
from ledgerline.session import fresh_dir


def without_toxic_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity network, fitted on the labelled ones, does not reject."""
    return drop_toxic(docs, fit_on_labels(docs, spark.read.parquet(f"{root}/labels.parquet")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without lines that stand earlier in the corpus; a document that loses all its text goes."""
    removed = "removed" + "_" * max(map(len, docs.columns))  # longer than any column, so none of them
    left = remove_repeated_lines(docs, removed=removed).where((F.col(removed) == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each group of near duplicates, and all documents without one."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def as_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text that they decode to."""
    return encode_documents(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark items", without_benchmark_items),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below `root` and return the token ids."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
