"""Removal of word passages that a document repeats from an earlier one.

A window is a run of consecutive words. Most windows of a corpus occur once, so grouping
all of them would shuffle the corpus many times over. A first pass therefore counts windows
in count-min sketches, one for each stretch of a partition, which are added up. A sketch can
overestimate a count but never underestimates it: a window that it counts once occurs once.
A second pass groups exactly the windows that seem repeated, and finds the smallest document
of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelake.llm.graph import cut_lineage
from wavelake.llm.words import Words, hash_spans, hash_windows, mix, split_words, text_chunks

WINDOW = 13
#: Size of the sketch: rows, and the bits of a cell's number in a row, which leave a cell for
#: every byte and a half of text up to a limit. Merged, a cell is one bit ("twice or more"), so the
#: sketch has 128 MB at most. A fuller sketch sends more windows to the exact pass; it changes no
#: result.
SKETCH_ROWS, MOST_CELL_BITS, BLOCK_BITS = 2, 29, 24
_STRETCH = 1 << 21


def _windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, a 64-bit hash and a second, independent 32-bit hash of every window."""
    hashes = hash_spans(words.data, words.start, words.end)
    at, key = hash_windows(words, hashes, width)
    return at, key, (hash_windows(words, mix(hashes + np.uint64(1)), width)[1] >> np.uint64(32)).view(np.int64)


def _cells(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mix(keys + np.uint64(row + 1)) >> np.uint64(64 - bits)).astype(np.uint32)


def _packed(cells: np.ndarray) -> bytes:
    """Sorted cell numbers as compressed differences, byte by byte of the numbers."""
    return pa.compress(np.ascontiguousarray(np.diff(cells, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T), "zstd", asbytes=True)


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, n * 4, "zstd"), np.uint8).reshape(4, n)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.uint32)


def _partition_sketches(width: int, bits: int):
    def stretch(keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for row in range(SKETCH_ROWS):
            cells = np.sort(_cells(np.concatenate(keys), row, bits))
            cells = cells[np.r_[True, True, cells[2:] != cells[:-2]][: len(cells)]]  # a count of two says enough
            blocks, begin = np.unique(cells >> np.uint32(BLOCK_BITS), return_index=True)
            parts = np.split(cells & np.uint32((1 << BLOCK_BITS) - 1), begin[1:])
            yield pa.RecordBatch.from_pydict(
                {"sketch_row": pa.array([row] * len(blocks), pa.int32()), "block": pa.array(blocks.astype(np.int32)), "n": pa.array([len(x) for x in parts], pa.int32()), "cells": pa.array([_packed(x) for x in parts], pa.binary())}
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = [], 0
        for batch in text_chunks(batches):
            words = split_words(batch["text"])
            keys.append(hash_windows(words, hash_spans(words.data, words.start, words.end), width)[1])
            n += len(keys[-1])
            if n >= _STRETCH:
                yield from stretch(keys)
                keys, n = [], 0
        if n:
            yield from stretch(keys)

    return run


def _merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sketches of one block after another, and keep which cells reach two."""
    key, counts = None, np.zeros(0, np.uint8)

    def merged() -> pa.RecordBatch:
        bits = pa.compress(np.packbits(counts > 1, bitorder="little"), "zstd", asbytes=True)
        return pa.RecordBatch.from_pydict({"sketch_row": pa.array([key[0]], pa.int32()), "block": pa.array([key[1]], pa.int32()), "bits": pa.array([bits], pa.binary())})

    for batch in batches:
        for row, block, n, cells in zip(*(batch[c].to_pylist() for c in ("sketch_row", "block", "n", "cells")), strict=True):
            if key != (row, block):
                if key:
                    yield merged()
                key, counts = (row, block), np.zeros(1 << BLOCK_BITS, np.uint8)
            cells = _unpacked(cells, n)
            twice = cells[1:][cells[1:] == cells[:-1]]
            counts[cells] += counts[cells] < 2
            counts[twice] = 2
    if key:
        yield merged()


def repeated_window_sketch(docs: DataFrame, width: int = WINDOW) -> Broadcast:
    """For each sketch row and block, compressed, one bit per cell: whether its windows may
    occur twice or more."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(int(size / 1.5).bit_length(), BLOCK_BITS), MOST_CELL_BITS)
    sketches = docs.mapInArrow(_partition_sketches(width, bits), "sketch_row int, block int, n int, cells binary")
    merged = sketches.repartition("sketch_row", "block").sortWithinPartitions("sketch_row", "block").mapInArrow(_merge_sketches, "sketch_row int, block int, bits binary")
    return docs.sparkSession.sparkContext.broadcast({"bits": bits} | {(x.sketch_row, x.block): bytes(x.bits) for x in merged.toLocalIterator()})


def _sketch_bits(sketch: Broadcast) -> np.ndarray:
    bits = np.zeros((SKETCH_ROWS, 1 << (sketch.value["bits"] - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), np.uint8)
    for place, packed in ((k, v) for k, v in sketch.value.items() if k != "bits"):
        bits[place] = np.frombuffer(pa.decompress(packed, bits.shape[2], "zstd"), np.uint8)
    return bits.reshape(SKETCH_ROWS, -1)


def _maybe_repeated(keys: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    out = np.ones(len(keys), bool)
    for row, bits in enumerate(sketch):
        cells = _cells(keys, row, (8 * len(bits)).bit_length() - 1)
        out &= (bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 > 0
    return out


def _candidates(width: int, sketch: Broadcast):
    """Windows that may be repeated, with their place. Of equal windows in one chunk, only
    that of the smallest document needs comparing with the rest of the corpus; the others are
    marked as repeats here and keyed by document, so no window gathers all its copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = _sketch_bits(sketch)
        for batch in text_chunks(batches):
            words = split_words(batch["text"])
            at, key, check = _windows(words, width)
            chosen = np.flatnonzero(_maybe_repeated(key, bits))
            at, key, check = at[chosen], key[chosen].view(np.int64), check[chosen]
            text = words.text[at]
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)[text]
            order = np.lexsort((ids, check, key))
            sorted_key, sorted_check = key[order], check[order]
            new = np.r_[True, (sorted_key[1:] != sorted_key[:-1]) | (sorted_check[1:] != sorted_check[:-1])][: len(key)]
            known = np.zeros(len(key), bool)
            known[order] = ids[order] > ids[order[new]][np.cumsum(new) - 1]
            place = at - words.first[text]
            key = np.where(known, mix(ids.astype(np.uint64)).view(np.int64), key)
            yield pa.RecordBatch.from_pydict({"key": key, "check": np.where(known, -1, check), "doc_id": ids, "place": place})

    return run


def _cut(width: int):
    """Drop the words that the windows at ``places`` cover, each with the white space after it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            words = split_words(batch["text"])
            places = batch["places"]
            text = np.repeat(np.arange(len(places)), places.value_lengths().fill_null(0).to_numpy())
            begin = words.first[text] + places.flatten().to_numpy()
            begin = begin[begin + width <= words.first[text + 1]]
            steps = np.zeros(len(words) + 1, np.int64)
            np.add.at(steps, begin, 1)
            np.add.at(steps, begin + width, -1)
            gone = np.cumsum(steps[:-1]) > 0
            removed = np.bincount(words.text[gone], minlength=batch.num_rows)
            stop = np.append(words.start[1:], len(words.data))
            stop = np.minimum(stop, words.offsets[words.text + 1])
            edges = np.zeros(len(words.data) + 1, np.int8)
            edges[words.start[gone]] += 1
            edges[stop[gone]] -= 1
            keep = np.cumsum(edges[:-1], dtype=np.int8) == 0
            offsets = np.r_[0, np.cumsum(keep)][words.offsets]
            kept = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[keep]))
            counts = [pa.array(x.astype(np.int64)) for x in (words.counts, removed)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], kept.cast(pa.string()), batch["row"], *counts], ["doc_id", "text", "row", "n_words", "n_removed"])

    return run


def remove_repeated_passages(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """``doc_id``, the ``text`` that is left, ``n_words`` before, ``n_removed``, and ``row``,
    a struct of the other columns.

    A word goes if a window of ``width`` words covers it whose word sequence also starts in a
    document with a smaller integer ``doc_id``. Windows are judged on the given texts. White
    space between the words that stay is kept. A null text counts as empty. A row with a null
    ``doc_id`` neither loses words nor makes others lose them. Rows that share a ``doc_id``
    count as copies of one document: what goes from one goes from the same place in all.
    """
    others = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")]
    row = F.struct(*others) if others else F.lit(True)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), row.alias("row"))
    known = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    sketch = repeated_window_sketch(known.select("text"), width)
    windows = known.mapInArrow(_candidates(width, sketch), "key long, check long, doc_id long, place long")
    first = F.min("doc_id").over(Window.partitionBy("key", "check"))
    repeats = windows.withColumn("first", first).where("check = -1 OR doc_id > first")
    places = repeats.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    schema = f"doc_id long, text string, row {docs.schema['row'].dataType.simpleString()}, n_words long, n_removed long"
    return docs.join(places, "doc_id", "left").mapInArrow(_cut(width), schema)


_BEYOND_IDS = 1 << 62
_BROADCAST_IDS = 1_000_000


def _numbered(key: str) -> Column:
    """A number for each row that ascends by ``doc_id``. Rows without an integer id, or with one
    that an earlier row has too, come after all others, by ``key``."""
    own = F.expr("try_cast(doc_id AS bigint)")
    return F.when((own < _BEYOND_IDS) & F.coalesce(F.col("first") == F.col(key), F.lit(True)), own).otherwise(F.lit(_BEYOND_IDS) + F.col(key))


def without_repeated_passages(docs: DataFrame, key: str) -> DataFrame:
    """The documents, same columns, without the passages that they repeat from earlier ones.

    ``key`` is a stored column of numbers that tells rows apart. Each row is judged by its own
    text: documents are in the order of their integer ``doc_id``, and rows without one, or with that
    of an earlier row, follow by ``key``. Documents of which nothing is left go; ``n_chars``, if there, is
    counted anew.
    """
    shared = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(key).alias("first"), F.count("*").alias("n")).where("n > 1").select("doc_id", "first")
    shared = cut_lineage(shared)
    n = shared.count()
    rows = docs.select("doc_id", "text", key, F.struct(*docs.columns).dropFields("text").alias("own"))
    rows = rows.join(F.broadcast(shared) if n <= _BROADCAST_IDS else shared, "doc_id", "left")
    numbered = rows.select(_numbered(key).alias("doc_id"), "text", "own")
    left = remove_repeated_passages(numbered).where("n_removed = 0 OR n_removed < n_words")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[new.get(c, F.col("row.own")[c]).alias(c) for c in docs.columns])


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier documents, with a digest of what is left."""
    left = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
