"""Licences named or quoted in documents.

Texts are lower-cased and reduced to words. Wherever a text has enough word pairs of a licence
within the length of that licence, the passage is compared with it by the Dice coefficient of
their word pairs. Two sets can only reach a coefficient if their sizes are similar, which rules
out most licences for a passage beforehand. Words of its own, such as a holder's name, may
stand anywhere in the passage.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wavelake.llm.licence_texts import LICENCE_TEXTS
from wavelake.llm.words import LETTERS, Words, hash_spans, hash_windows, split_words, text_chunks

LEAST_DICE = 0.8
_BITMAP_BITS = 16


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every two consecutive words of a text."""
    return hash_windows(words, hash_spans(words.data, words.start, words.end), 2)


class Templates:
    """Word pairs of the licence texts."""

    def __init__(self, texts: Mapping[str, Sequence[str]]):
        self.names = [name for name, versions in texts.items() for _ in versions]
        words = split_words(pa.array([x for versions in texts.values() for x in versions]), LETTERS)
        at, pairs = _pairs(words)
        self.pairs = [np.unique(pairs[words.text[at] == i]) for i in range(len(self.names))]
        self.lengths = np.bincount(words.text[at], minlength=len(self.names))
        self.all = np.unique(pairs)
        self.bitmap = np.zeros(1 << _BITMAP_BITS, bool)
        self.bitmap[self.all >> np.uint64(64 - _BITMAP_BITS)] = True
        self.has = np.array([np.isin(self.all, x) for x in self.pairs])

    def known(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the pairs that some licence text has, and which of ``all`` they are."""
        maybe = np.flatnonzero(self.bitmap[pairs >> np.uint64(64 - _BITMAP_BITS)])
        which = np.searchsorted(self.all, pairs[maybe]).clip(0, len(self.all) - 1)
        same = self.all[which] == pairs[maybe]
        return maybe[same], which[same]

    def matches(self, pairs: np.ndarray, text: np.ndarray, least: float) -> list[tuple[int, int, float, str]]:
        """First and last pair, Dice coefficient and licence of the best matches that do not
        overlap. ``text`` tells which text each pair is from."""
        places, which = self.known(pairs)
        apart = places + text[places] * int(self.lengths.max(initial=0))  # no passage reaches into the next text
        found = []
        for name, template, has, length in zip(self.names, self.pairs, self.has, self.lengths.tolist(), strict=True):
            own = np.flatnonzero(has[which])
            count = np.searchsorted(apart[own], apart[own] + length) - np.arange(len(own))
            for i in np.flatnonzero(count >= length * least / (2 - least)):  # fewer could not reach it
                first, last = int(places[own[i]]), int(places[own[i + count[i] - 1]])
                part = np.unique(pairs[first : last + 1])
                dice = 2 * len(np.intersect1d(part, template, assume_unique=True)) / (len(part) + len(template))
                if dice >= least:
                    found.append((first, last, dice, name))
        best: list[tuple[int, int, float, str]] = []
        for x in sorted(found, key=lambda x: (-x[2], x[0] - x[1], x[0], x[3])):
            after = bisect_left(best, x)
            if (after == len(best) or best[after][0] > x[1]) and (not after or best[after - 1][1] < x[0]):
                insort(best, x)
        return best


def find_licences(docs: DataFrame, texts: Mapping[str, Sequence[str]] = LICENCE_TEXTS, least: float = LEAST_DICE) -> DataFrame:
    """One row per licence passage of a document: ``doc_id``, ``licence``, ``dice``, and its place
    as ``first_word`` and ``n_words``, counting words of letters and digits.

    Null texts have none, repeated rows have theirs each, and an empty table gives no rows. Of
    overlapping matches, the most similar counts, then the longest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Templates(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = shared.value
        for batch in text_chunks(batches):
            words = split_words(batch["text"], LETTERS)
            at, pairs = _pairs(words)
            rows = []
            for begin, end, dice, name in templates.matches(pairs, words.text[at], least):
                text = words.text[at[begin]]
                rows.append((text, name, dice, at[begin] - words.first[text], end - begin + 2))
            text, name, dice, first, size = zip(*rows, strict=True) if rows else [[]] * 5
            columns = [batch["doc_id"].take(pa.array(text, pa.int64())), pa.array(name, pa.string()), pa.array(dice, pa.float64()), pa.array(first, pa.int64()), pa.array(size, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "licence", "dice", "first_word", "n_words"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, licence string, dice double, first_word long, n_words long")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence text or notice in the documents, to decide what may be trained on."""
    return find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
