"""Cleaning of a text corpus for training a language model.

Five stages, each with one job of ``wavelake.llm``: toxic documents go, one document of each
group of near-duplicates stays, passages repeated from earlier documents are cut, documents
that give away benchmark questions go, and what remains is tokenized. Each stage's result is
stored before the next one reads it. The first one numbers the rows, as ids may be missing or
repeated; the number is stored with them.

    corpus_pipeline.run(spark, "s3://bucket/corpus").write.parquet(...)

The corpus folder holds the tables documents, labels and benchmark.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm import bpe, decontamination, graph, simhash, substring_dedup, toxicity

ROW_KEY = "row_key"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without those that the classifier rejects. It learns from labelled
    documents of the whole corpus, also from those that an earlier stage may have dropped. Adds the
    number of each row."""
    sample = toxicity.labelled_sample(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return toxicity.without_toxic(docs, sample).withColumn(ROW_KEY, F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of smallest id of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, ROW_KEY)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return substring_dedup.without_repeated_passages(docs, ROW_KEY)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, _table(spark, folder, "benchmark"), ROW_KEY)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to, for whoever checks them."""
    return bpe.decode(bpe.encode(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``."""
    docs = _table(spark, sf_dir, "documents")
    folder = f"{graph.shared_folder(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
