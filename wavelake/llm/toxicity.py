"""Toxic documents by a chain of linear classifiers.

The categories are kinds of toxic language, found by grouping the texts that are labelled
toxic, and last whether a text is toxic at all. Each has a logistic regression over the words of a text and the
probabilities of all earlier categories. In training, those come from models that have not
seen the document (out of fold), as they would be overconfident otherwise. The models are
fitted on a bounded sample of labelled documents; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.words import LETTERS, Words, hash_spans, mix, split_words, text_chunks

SAMPLE_ROWS, FEATURES, FOLDS = 10_000, 256, 3
_PREFIX_BYTES = 4
KINDS = 3
CATEGORIES = [*(f"kind_{k + 1}" for k in range(KINDS)), "toxic"]


def _features(words: Words) -> np.ndarray:
    """Two hashes for each word: of the word, and of its first bytes, which inflected forms share."""
    prefix = hash_spans(words.data, words.start, np.minimum(words.end, words.start + _PREFIX_BYTES), 1)
    return np.concatenate([hash_spans(words.data, words.start, words.end), mix(prefix)]).view(np.int64)


@dataclass
class ChainModel:
    """``features``: sorted hashes; ``weights``: for each category, of the features, of the
    earlier categories' probabilities, and the intercept."""

    categories: list[str]
    features: np.ndarray
    weights: list[np.ndarray]

    def matrix(self, texts: pa.Array) -> np.ndarray:
        """Which features each text has, as zeros and ones."""
        words = split_words(texts, LETTERS)
        out = np.zeros((len(texts), len(self.features)))
        if len(self.features) and len(words):
            found = _features(words)
            at = np.searchsorted(self.features, found).clip(max=len(self.features) - 1)
            hit = np.flatnonzero(self.features[at] == found)
            out[words.text[hit % len(words)], at[hit]] = 1
        return out

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """A column for each category."""
        known = self.matrix(texts)
        for weights in self.weights:
            known = np.column_stack([known, _predict(known, weights)])
        return known[:, len(self.features) :]


def _predict(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(rows @ weights[:-1] + weights[-1], -30, 30)))


def _fit(rows: np.ndarray, labels: np.ndarray, counts: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method, in which each row counts as so many; the intercept,
    last, is hardly held back. Without any rows, the probability is near 0."""
    if not len(rows):
        return np.r_[np.zeros(rows.shape[1]), -30.0]
    rows = np.column_stack([rows, np.ones(len(rows))])
    penalty = np.r_[np.full(rows.shape[1] - 1, ridge), 1e-3]
    weights = np.zeros(rows.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (counts * (p - labels)) + penalty * weights
        curve = (rows * (counts * p * (1 - p))[:, None]).T @ rows + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _kinds(rows: np.ndarray, n: int) -> np.ndarray:
    """The kind of toxic language of each row, 0 up to ``n``: rows that share many telling features
    are of one kind. The commonest comes first."""
    if not len(rows):
        return np.zeros(0, np.int64)
    rows = rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1)
    centres = rows[:1]
    while len(centres) < min(n, len(rows)):
        centres = np.vstack([centres, rows[np.argmin((rows @ centres.T).max(axis=1))]])
    for _ in range(20):
        kind = np.argmax(rows @ centres.T, axis=1)
        sums = np.array([rows[kind == k].sum(axis=0) for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    place = np.argsort(np.argsort(-np.bincount(kind, minlength=n), kind="stable"), kind="stable")
    return place[kind]


def _telling_features(sample: DataFrame, n: int) -> np.ndarray:
    """The ``n`` features whose shares among toxic and other documents differ most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            words = split_words(batch["text"], LETTERS)
            pairs = np.unique(np.stack([_features(words), np.tile(words.text, 2)]), axis=1) if len(words) else np.zeros((2, 0), np.int64)
            features, group = np.unique(pairs[0], return_inverse=True)
            hit = np.bincount(group, batch["label"].to_numpy()[pairs[1]], len(features)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(features), pa.array(np.bincount(group, minlength=len(features))), pa.array(hit)], ["feature", "docs", "hits"])

    counts = sample.select("text", F.col("toxic").cast("double").alias("label")).mapInArrow(run, "feature long, docs long, hits long")
    total, hits = sample.agg(F.count("*"), F.coalesce(F.sum(F.col("toxic").cast("long")), F.lit(0))).first()
    if not 0 < hits < total:
        return np.zeros(0, np.int64)
    with_it, without = F.col("hits") / hits, (F.col("docs") - F.col("hits")) / (total - hits)
    spread = F.sqrt((with_it + 1 / hits) / hits + (without + 1 / total) / (total - hits))
    best = counts.groupBy("feature").agg(F.sum("docs").alias("docs"), F.sum("hits").alias("hits")).where("docs >= 3")
    return np.sort([r.feature for r in best.orderBy(F.abs((with_it - without) / spread).desc(), "feature").select("feature").limit(n).collect()]).astype(np.int64)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """About ``rows`` labelled documents at most (``doc_id``, ``text``, ``toxic``, 0 or 1), half of them
    toxic if there are enough, and how many documents each stands for (``weight``).

    Ids are drawn from the labels alone, by a hash, so that only the chosen texts are moved. Rows
    without an id, a text or a label are left out. Of labels that disagree the worse counts, of texts
    that share an id the first in alphabetical order.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max((F.col("toxic") != 0).cast("int")).alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    rate = F.when(F.col("toxic") == 1, min(1.0, rows / 2 / sizes.get(1, 1))).otherwise(min(1.0, rows / 2 / sizes.get(0, 1)))
    chosen = known.withColumn("rate", rate).where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("rate") * (1 << 30))
    # So few rows by their rate that they always fit into every executor.
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    return texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic"), (1 / F.first("rate")).alias("weight"))


def fit_chain(sample: DataFrame, features: int = FEATURES, folds: int = FOLDS) -> ChainModel:
    """Fit on the rows of ``labelled_sample``. The kinds of toxic language are learned from the toxic
    texts themselves. A category that all rows or none have gets its share as a constant
    probability."""
    sample = sample.repartition(16, "doc_id").persist()
    model = ChainModel(CATEGORIES, _telling_features(sample, features), [])
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            known = [np.packbits(x > 0).tobytes() for x in shared.value.matrix(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["toxic"], batch["weight"], pa.array(known, pa.binary())], ["toxic", "weight", "known"])

    found = sample.mapInArrow(run, "toxic int, weight double, known binary").toPandas().sort_values(["known", "toxic"])
    sample.unpersist()
    n = len(model.features)
    known = np.array([np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x in found["known"]], float).reshape(len(found), n)
    toxic, weight = found["toxic"].to_numpy(float), found["weight"].to_numpy(float)
    counts = weight / weight.mean() if len(found) else weight
    kind = np.full(len(found), -1)
    kind[toxic > 0] = _kinds(known[toxic > 0], KINDS)
    fold = np.arange(len(found)) % folds
    for labels in (*((kind == k).astype(float) for k in range(KINDS)), toxic):
        model.weights.append(_fit(known, labels, counts))
        unseen = np.zeros(len(found))
        for k in range(folds):
            inside = fold != k
            unseen[~inside] = _predict(known[~inside], _fit(known[inside], labels[inside], counts[inside]))
        known = np.column_stack([known, unseen])
    return model


def score(docs: DataFrame, model: ChainModel) -> DataFrame:
    """``doc_id`` and the probability of each category for every row; a null text has no words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            columns = shared.value.probabilities(batch["text"]).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], ["doc_id", *model.categories])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"`{c}` double" for c in model.categories))


def without_toxic(docs: DataFrame, sample: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents, same columns, whose probability to be toxic is below ``threshold``. Each row
    is judged by its own text, whatever its ``doc_id``."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_chain(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            yield batch.filter(pa.array(shared.value.probabilities(batch["text"])[:, -1] < threshold))

    return docs.mapInArrow(run, docs.schema)


def toxicity(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Probability of each kind of toxic language for every document, and whether it is rejected."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scores = score(docs, fit_chain(labelled_sample(docs, labels)))
    return scores.withColumnRenamed("toxic", "toxic_probability").withColumn("is_toxic", F.col("toxic_probability") >= threshold)
