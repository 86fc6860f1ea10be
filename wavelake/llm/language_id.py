"""Language of texts from several kinds of evidence.

A letter model gives the likelihood of a text in each language. For pages, the language that
the markup declares and the suffix of the address add to it, as far as they are found to go
with the language of the text; and so does the mix of languages on the same host. A host with
few pages leans on its domain, and that on the whole corpus. By Bayes' rule the logarithms add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.graph import cut_lineage
from wavelake.llm.url_filter import host_of
from wavelake.llm.words import LOWER, split_words, text_chunks

#: Texts of each language that the letter model is fitted on, about, and bits of a letter group's number.
LANGUAGE_TEXTS, GRAM_BITS = 1_000, 16
#: Letter groups overlap, so each counts for a third; what a parent group's mix weighs, in texts.
_GRAM_WEIGHT, _PARENT_TEXTS = 1 / 3, 20.0
EVIDENCE = ("declared", "suffix", "domain", "host")


def _grams(data: np.ndarray) -> np.ndarray:
    """A number for every three consecutive bytes."""
    wide = data.astype(np.uint32)
    return ((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)


def labelled_texts(labelled: DataFrame, texts: int = LANGUAGE_TEXTS) -> DataFrame:
    """About ``texts`` different ones (``text``, ``lang``) of every language, or all that a rarer language has.

    Texts are drawn by their hash, so only the chosen ones are moved, and copies count once.
    """
    known = labelled.select("text", "lang").dropna().withColumn("place", F.xxhash64("text"))
    sizes = known.select("lang", "place").distinct().groupBy("lang").agg((F.lit(float(texts)) / F.count("*")).alias("rate"))
    chosen = known.join(F.broadcast(sizes), "lang").where(F.pmod("place", F.lit(1 << 30)) < F.col("rate") * (1 << 30))  # a row for each language
    return chosen.groupBy("lang", "place").agg(F.min("text").alias("text")).select("text", "lang")


def letter_model(labelled: DataFrame, texts: int = LANGUAGE_TEXTS) -> tuple[list[str], np.ndarray]:
    """All languages of ``labelled``, and the log probability of each three-byte group in each of
    them, from about ``texts`` texts of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in text_chunks(batches):
            words = split_words(batch["text"], LOWER)
            for lang, begin, end in zip(batch["lang"].to_pylist(), words.offsets, words.offsets[1:], strict=False):
                if end - begin > 2:
                    counts[lang] = counts.get(lang, 0) + np.bincount(_grams(words.data[begin:end]), minlength=1 << GRAM_BITS)
        for lang, n in counts.items():
            yield pa.RecordBatch.from_pydict({"lang": [lang], "counts": [n.astype("<i8").tobytes()]})

    total: dict[str, np.ndarray] = {}
    for x in labelled_texts(labelled, texts).repartition(8).mapInArrow(run, "lang string, counts binary").toLocalIterator():
        total[x.lang] = total.get(x.lang, 0) + np.frombuffer(x.counts, "<i8")
    langs = sorted(total)
    if not langs:
        return [], np.zeros((0, 1 << GRAM_BITS), np.float32)
    counts = np.array([total[x] for x in langs]) + 0.5
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _text_evidence(records: DataFrame, langs: list[str], grams: np.ndarray) -> DataFrame:
    """Adds ``likelihood``, the log likelihood of the text in each language."""
    shared = records.sparkSession.sparkContext.broadcast(grams)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            words = split_words(batch["text"], LOWER)
            found = np.zeros(len(words.data), np.int64)
            inside = np.zeros(len(words.data), bool)
            if len(words.data) > 2:
                found[:-2] = _grams(words.data)
                inside[:-2] = True
                for back in (1, 2):  # groups that reach into the next text
                    inside[np.maximum(words.offsets[1:] - back, 0)[np.diff(words.offsets) > 0]] = False
            sums = [np.diff(np.r_[0.0, np.cumsum(np.where(inside, row[found], 0), dtype=np.float64)][words.offsets]) for row in shared.value]
            likelihood = pa.FixedSizeListArray.from_arrays(pa.array(np.column_stack(sums).ravel() * _GRAM_WEIGHT), len(langs)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch[c] for c in ("key", *EVIDENCE)] + [likelihood], ["key", *EVIDENCE, "likelihood"])

    columns = f"key {records.schema['key'].dataType.simpleString()}, " + ", ".join(f"{c} string" for c in EVIDENCE)
    return records.select("text", "key", *EVIDENCE).mapInArrow(run, f"{columns}, likelihood array<double>")


def _normalised(logs: Column) -> Column:
    """Probabilities from an array of logarithms."""
    powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def identify_languages(records: DataFrame, labelled: DataFrame) -> DataFrame:
    """``key``, ``language``, its ``probability`` and ``text_language``, by the text alone.

    ``records`` has ``key``, ``text`` and strings that may be null: ``declared`` language,
    address ``suffix``, ``domain`` and ``host``. Null evidence says nothing; a record without
    any gets the most common language. ``labelled`` has texts with their ``lang``; without a
    single one, all languages are null.
    """
    langs, grams = letter_model(labelled)
    if not langs:
        return records.select("key", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"), F.lit(None).cast("string").alias("text_language"))
    n = range(len(langs))
    rows = cut_lineage(_text_evidence(records, langs, grams).withColumn("by_text", _normalised(F.col("likelihood"))))
    sums = F.array(*[F.sum(F.get("by_text", F.lit(i))) for i in n])
    total = [x + 1 for x in rows.agg(sums.alias("s")).first().s or [0] * len(langs)] if rows.take(1) else [1.0] * len(langs)
    share = F.array(*[F.lit(x / sum(total)) for x in total])
    for column in ("declared", "suffix"):  # how often the languages go with this value
        seen = rows.where(F.col(column).isNotNull()).groupBy(column).agg(sums.alias("seen"))
        logs = F.array(*[F.log((F.get("seen", F.lit(i)) + 1) / (total[i] + 1)) for i in n])
        rows = rows.join(seen.select(column, logs.alias(f"{column}_logs")), column, "left")
    domains = rows.where("domain IS NOT NULL").groupBy("domain").agg(sums.alias("seen"))
    hosts = rows.where("host IS NOT NULL").groupBy("host").agg(sums.alias("host_seen"))
    rows = rows.join(domains.withColumnRenamed("seen", "domain_seen"), "domain", "left").join(hosts, "host", "left")

    def mix(seen: str, parent: Column) -> Column:
        """The mix of languages in a group, the record itself left out, with its parent's."""
        others = F.zip_with(seen, "by_text", lambda a, b: F.greatest(a - b, F.lit(0.0)))
        size = F.aggregate(others, F.lit(_PARENT_TEXTS), lambda a, b: a + b)
        return F.coalesce(F.zip_with(others, parent, lambda a, b: (a + _PARENT_TEXTS * b) / size), parent)

    rows = rows.withColumn("prior", mix("domain_seen", share)).withColumn("prior", mix("host_seen", F.col("prior")))
    fused = F.array(*[F.get("likelihood", F.lit(i)) + F.log(F.get("prior", F.lit(i))) + sum((F.coalesce(F.get(f"{c}_logs", F.lit(i)), F.lit(0.0)) for c in ("declared", "suffix")), F.lit(0.0)) for i in n])
    rows = rows.withColumn("fused", fused).withColumn("probabilities", _normalised(F.col("fused")))
    names = F.array(*map(F.lit, langs))
    best = lambda c: F.get(names, (F.array_position(c, F.array_max(c)) - 1).cast("int"))
    return rows.select("key", best(F.col("probabilities")).alias("language"), F.array_max("probabilities").alias("probability"), best(F.col("by_text")).alias("text_language"))


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page and document. A document has no markup or address; its source
    stands for the host. ``page_id`` or ``doc_id`` is null."""
    pages, docs = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("pages", "documents"))
    host, none = host_of(F.col("url")), F.lit(None).cast("string")
    page = pages.select(
        F.struct(F.col("page_id").cast("long").alias("page_id"), F.lit(None).cast("long").alias("doc_id")).alias("key"),
        F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ").alias("text"),
        F.nullif(F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*\blang=["']?([a-z]+)""", 1)), F.lit("")).alias("declared"),
        F.nullif(F.regexp_extract(host, r"([^.]+)$", 1), F.lit("")).alias("suffix"),
        F.nullif(F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1), F.lit("")).alias("domain"),
        F.nullif(host, F.lit("")).alias("host"),
    )
    own = docs.select(
        F.struct(F.lit(None).cast("long").alias("page_id"), F.col("doc_id").cast("long").alias("doc_id")).alias("key"),
        "text", none.alias("declared"), none.alias("suffix"), none.alias("domain"), F.col("source").alias("host"),
    )
    return identify_languages(page.unionByName(own), docs).select("key.page_id", "key.doc_id", "language", "probability", "text_language")
