"""Quality of texts by simple counts and by how much of them repeats within the text.

The suffixes of a text, by words, are sorted by doubling: once they are ordered by their first
k words, the order of the suffixes k words further on orders them by 2k. Neighbours in that
order have the longest common prefixes, and these are the maximal repeated substrings. A text
is rejected if their spans cover too much of it, or if one is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.words import Words, hash_spans, mix, split_words, text_chunks

#: A repeat counts from 8 words on. At most a quarter of a text's words may be in repeats, and
#: none may be longer than 50 words.
REPEAT_WORDS, COVERED_SHARE, LONGEST_WORDS = 8, 0.25, 50
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")


def repeat_lengths(words: Words) -> np.ndarray:
    """For each word, the length of the longest word sequence that starts there and occurs
    again in the same text."""
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    key = mix(hash_spans(words.data, words.start, words.end) + words.text.astype(np.uint64))  # per text, so suffixes meet their own text's only
    order = np.argsort(key)
    rank = np.empty(n + 1, np.int64)
    rank[order] = _group_starts(key[order])
    rank[n] = -1
    ends = words.first[words.text + 1]
    levels, width = [rank.copy()], 1
    tied = _tied(order, rank)
    while len(tied):
        further = np.where(tied + width < ends[tied], tied + width, n)
        key = rank[tied] * (n + 1) + rank[further] + 1
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        whole = _group_starts(rank[tied])
        rank[tied] = rank[tied] + _group_starts(key) - whole
        levels.append(rank.copy())
        width *= 2
        tied = _tied(tied, rank)
    suffixes = np.argsort(rank[:n])
    a, b = suffixes[:-1], suffixes[1:]
    same = words.text[a] == words.text[b]
    a, b = a[same], b[same]
    common = np.zeros(len(a), np.int64)
    for level in reversed(range(len(levels))):
        inside = np.maximum(a, b) + common + (1 << level) <= ends[a]
        equal = levels[level][np.minimum(a + common, n)] == levels[level][np.minimum(b + common, n)]
        common += (inside & equal).astype(np.int64) << level
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def _group_starts(keys: np.ndarray) -> np.ndarray:
    """For sorted keys, the place of the first equal one."""
    new = np.r_[True, keys[1:] != keys[:-1]]
    return np.flatnonzero(new)[np.cumsum(new) - 1]


def _tied(order: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Of suffixes in order, those whose rank another one shares."""
    equal = rank[order[1:]] == rank[order[:-1]]
    return order[np.r_[equal, False] | np.r_[False, equal]]


def _repeated_lines(words: Words) -> np.ndarray:
    """Per text, the lines that hold a word and equal an earlier line of the text."""
    breaks = np.flatnonzero(words.data == 0x0A)
    start = np.sort(np.concatenate([words.offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([breaks, words.offsets[1:]]))
    full = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[full], end[full]
    text = np.searchsorted(words.offsets, start, side="right") - 1
    lines = mix(hash_spans(words.data, start, end) + text.astype(np.uint64))
    _, first = np.unique(lines, return_index=True)
    texts = len(words.offsets) - 1
    return np.bincount(text, minlength=texts) - np.bincount(text[first], minlength=texts)


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][offsets])


def quality_counts(docs: DataFrame, repeat_words: int = REPEAT_WORDS) -> DataFrame:
    """``doc_id`` and the columns of ``COUNTS`` (longs) for every row.

    ``word_chars`` counts characters in words; ``n_repeat_words`` the words in repeats of at
    least ``repeat_words`` words, the first occurrence included; ``longest_repeat`` is in words.
    A null text counts as empty: all are 0. Equality of words and lines is that of 64-bit hashes.
    """
    symbol = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            words = split_words(batch["text"])
            repeats = repeat_lengths(words)
            long = np.flatnonzero(repeats >= repeat_words)
            steps = np.bincount(long, minlength=len(words) + 1) - np.bincount(long + repeats[long], minlength=len(words) + 1)
            longest = np.zeros(batch.num_rows, np.int64)
            np.maximum.at(longest, words.text, repeats)
            edges = np.zeros(len(words.data) + 1, np.int8)
            edges[words.start] += 1
            edges[words.end] -= 1
            in_word = np.cumsum(edges[:-1], dtype=np.int8) > 0
            columns = [
                words.counts,
                _sums(in_word & (words.data & 0xC0 != 0x80), words.offsets),
                _sums(symbol[words.data], words.offsets),
                _repeated_lines(words),
                _sums(np.cumsum(steps[:-1]) > 0, words.first),
                longest,
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(x.astype(np.int64)) for x in columns)], ["doc_id", *COUNTS])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS))


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth keeping: long enough, and not made of repeats."""
    counts = quality_counts(spark.read.parquet(f"{folder}/documents.parquet"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    repetitive = (F.col("n_repeat_words") > COVERED_SHARE * F.col("n_words")) | (F.col("longest_repeat") > LONGEST_WORDS)
    return counts.select("doc_id", *COUNTS[:5], failed.alias("base_failed"), (~failed & ~repetitive).alias("kept"), "longest_repeat")
