"""Words of many texts at once, as NumPy arrays over an Arrow batch.

A word is a run of characters other than space, tab, newline, vertical tab, form feed
and carriage return. These are single bytes that never occur inside a longer UTF-8
character, so words are found on the raw bytes of a whole batch, without a Python loop
over texts. Batches are cut to a few megabytes of text, which bounds the memory of a
task however long its partition is; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

CHUNK_BYTES = 2 << 20
_LONG_WORD = 128
_ODD_1, _ODD_2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Byte maps: A-Z in lower case, and also every other ASCII sign but letters and digits as a space.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LETTERS = LOWER.copy()
LETTERS[[b for b in range(128) if not chr(b).isalnum() and not _IS_SPACE[b]]] = 0x20


@dataclass
class Words:
    """``data`` holds the texts' bytes; word i is ``data[start[i]:end[i]]`` and belongs to
    text ``text[i]``; the words of text t are ``first[t]`` up to ``first[t + 1]``, and its
    bytes ``offsets[t]`` up to ``offsets[t + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``CHUNK_BYTES`` of text, or of one longer text."""
    for batch in batches:
        sizes = np.diff(_buffers(batch[column])[1])
        ends = np.cumsum(sizes)
        low = 0
        while low < len(sizes):
            before = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, side="right")))
            yield batch.slice(low, high - low)
            low = high


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each begins. A null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, byte_map: np.ndarray | None = None) -> Words:
    """Find the words of every text of an Arrow string array, after replacing each byte b by
    ``byte_map[b]``, if given."""
    data, offsets = _buffers(texts)
    if byte_map is not None:
        data = byte_map[data]
    word = ~_IS_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    begins[edges] = word[edges]  # a word ends where its text does
    ends = word.copy()
    ends[:-1] &= ~word[1:] | begins[1:]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(data, offsets, start, end, text, first)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    h = (h ^ (h >> np.uint64(32))) * _ODD_2
    h = (h ^ (h >> np.uint64(32))) * _ODD_2
    return h ^ (h >> np.uint64(32))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each span of bytes: eight bytes of all spans at a time."""
    size = end - start
    out = mix(size.astype(np.uint64) + np.uint64(seed) * _ODD_1 + _ODD_1)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    rows, at, left = None, start, size
    for _ in range(_LONG_WORD // 8):
        cut = np.uint64(8) * (np.uint64(8) - np.minimum(left, 8).astype(np.uint64))
        piece = (eights[at] << cut) if len(at) else np.zeros(0, np.uint64)
        if rows is None:
            out = mix((out ^ piece) * _ODD_1)
            rows = np.flatnonzero(left > 8)
        else:
            out[rows] = mix((out[rows] ^ piece) * _ODD_1)
            rows = rows[left > 8]
        if not len(rows):
            return out
        at, left = at[left > 8] + 8, left[left > 8] - 8
    for i in rows:
        out[i] = xxhash.xxh3_64_intdigest(data[start[i] : end[i]].tobytes(), seed)
    return out


def hash_windows(words: Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``width`` consecutive words of one text."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    whole = np.flatnonzero(words.text[:n] == words.text[width - 1 :])
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= _ODD_1
        out += hashes[k : k + n]
    return whole, mix(out[whole])
