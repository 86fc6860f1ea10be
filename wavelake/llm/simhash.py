"""Near-duplicate documents by SimHash.

A text's fingerprint has 64 bits: bit b is the majority vote of bit b over the hashes of
all its word shingles. Similar texts differ in few bits. Fingerprints are cut into blocks;
two that differ in at most k of them agree on the rest (the pigeonhole principle), so an
equality join on every choice of agreeing blocks finds every close pair without comparing
all pairs. The Hamming distance of the candidates is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.graph import connected_components, cut_lineage
from wavelake.llm.words import LOWER, Words, split_words, text_chunks

BLOCKS = 6


def _shingle_hashes(words: Words, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 (seed 42) of every shingle of words joined by one space, and the
    text that each belongs to. A text of fewer words is one shingle."""
    size = words.end - words.start
    ends = np.cumsum(size + 1) - 1
    joined = np.full(int(ends[-1]) + 1 if len(ends) else 0, 0x20, np.uint8)
    inside = np.ones(len(joined), bool)
    inside[ends] = False
    of_word = np.zeros(len(words.data) + 1, np.int8)
    of_word[words.start] += 1
    of_word[words.end] -= 1
    joined[inside] = words.data[np.cumsum(of_word[:-1]).astype(bool)]
    first, last = words.first[:-1], words.first[1:] - 1
    whole = np.flatnonzero(words.text[: len(words) - shingle + 1] == words.text[shingle - 1 :]) if len(words) >= shingle else np.zeros(0, np.int64)
    short = (last >= first) & (last - first + 1 < shingle)
    begin = np.concatenate([whole, first[short]])
    stop = np.concatenate([whole + shingle - 1, last[short]])
    order = np.argsort(begin, kind="stable")
    begin, stop = begin[order], stop[order]
    raw, digest = joined.tobytes(), xxhash.xxh64_intdigest
    spans = zip((ends - size)[begin].tolist(), ends[stop].tolist(), strict=True)
    return np.fromiter((digest(raw[a:b], 42) for a, b in spans), np.uint64, len(begin)), words.text[begin]


def _majority(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Per text, the bits that more than half of its hashes have; 0 without hashes."""
    out = np.zeros(texts, np.uint64)
    if len(hashes):
        begin = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        half = np.diff(np.r_[begin, len(text)])
        for bit in np.arange(64, dtype=np.uint64):
            votes = np.add.reduceat((hashes >> bit) & np.uint64(1), begin, dtype=np.int64)
            out[text[begin]] |= (2 * votes > half).astype(np.uint64) << bit
    return out


def simhash(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3) -> DataFrame:
    """``id_column`` and the 64-bit ``fingerprint`` (a long) of every row.

    A null text counts as empty, and a text without words has fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            hashes, text = _shingle_hashes(split_words(batch["text"], LOWER), shingle)
            prints = _majority(hashes, text, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long").withColumnRenamed("id", id_column)


def _block_keys(fingerprint: Column, blocks: int, max_distance: int) -> Column:
    """One key for each choice of blocks that close fingerprints may agree on."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    chosen = [sum(x) for x in combinations(masks, blocks - max_distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    return F.array(*[F.struct(F.lit(i).alias("choice"), fingerprint.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])


def close_pairs(prints: DataFrame, max_distance: int = 3, blocks: int = BLOCKS) -> DataFrame:
    """Pairs ``a < b`` of different fingerprints that differ in at most ``max_distance`` bits.

    ``blocks`` must exceed ``max_distance``. More blocks make keys longer, and so more
    selective, but also more numerous: with 6 blocks and 3 bits, 20 keys of 32 bits.
    """
    keys = prints.select("fingerprint").distinct().select("fingerprint", F.explode(_block_keys(F.col("fingerprint"), blocks, max_distance)).alias("key"))
    left = keys.select(F.col("fingerprint").alias("a"), "key.choice", "key.bits")
    right = keys.select(F.col("fingerprint").alias("b"), "key.choice", "key.bits")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return left.join(right, ["choice", "bits"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, max_distance: int = 3
) -> DataFrame:
    """Every document with its ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id that links lead to, the own one included. Equal
    fingerprints are one node, so any number of copies costs one row in the search. Texts
    without words share fingerprint 0. Rows with a null id are returned, and take part as
    links; repeated rows are returned as often as they are given.
    """
    prints = cut_lineage(simhash(docs, id_column, text_column, shingle))
    component = connected_components(close_pairs(prints, max_distance), "a", "b")
    nodes = prints.groupBy("fingerprint").agg(F.min(id_column).alias("lowest"))
    labelled = nodes.join(component, nodes["fingerprint"] == component["node"], "left").select("fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("lowest").alias("component_id"))
    ids = labelled.join(smallest, "component").select("fingerprint", "component_id")
    text = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return prints.join(ids, "fingerprint").select(id_column, text.alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """The documents without those that have a near-duplicate of smaller ``doc_id`` in their group.

    ``key`` is a stored column that tells rows apart. If ids are missing or repeated, it decides
    between equal ones; a row without an id only stays if no row of its group has one.
    """
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.col(key).alias("key"))
    found = near_duplicates(docs.select(rank.alias("rank"), "text"), "rank", shingle=shingle, max_distance=max_distance)
    return docs.join(found.where("rank > component_id").select(F.col("rank.key").alias(key)), key, "left_anti").select(docs.columns)


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, so that one of each can be kept."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
