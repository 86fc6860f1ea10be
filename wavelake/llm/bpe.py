"""Byte-pair encoding of texts to token ids, and decoding.

Within a piece, a segment tree over the ranks of adjacent pairs has the lowest rank, leftmost
first, at its root. A merge changes at most three pairs, so it updates three leaves and the
nodes above them. The trees of many pieces of similar length are rows of one array and advance
together, one merge each at a time, until no root holds a merge.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.bpe_vocabulary import BpeVocabulary, read_vocabulary
from wavelake.llm.words import text_chunks

_REMEMBERED = 500_000
_CELLS_AT_ONCE = 1 << 15
_NONE = np.int64(1) << 62


class PieceEncoder:
    """Ids of pieces as little-endian unsigned 32-bit integers; remembers recent pieces."""

    def __init__(self, vocabulary: BpeVocabulary):
        self.known: dict[str, bytes] = {"": b""}
        self.byte_ids = np.array(vocabulary.byte_ids, np.int64)
        pairs = np.array([(a << 32 | b, rank, merged) for (a, b), (rank, merged) in vocabulary.merges.items()], np.int64).reshape(-1, 3)
        self.pairs = pairs[np.argsort(pairs[:, 0])]
        self.pairs = np.vstack([self.pairs, [_NONE, _NONE, -1]])
        self.result = np.full(len(pairs) + 1, -1, np.int64)
        self.result[pairs[:, 1]] = pairs[:, 2]

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode the pieces that are not known yet, those of similar length together."""
        if len(self.known) > _REMEMBERED:
            self.known = {"": b""}
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        for piece in set(pieces) - self.known.keys():
            raw = piece.encode()
            by_size.setdefault((len(raw) - 1).bit_length(), []).append((piece, raw))
        for power, some in by_size.items():
            rows = max(1, _CELLS_AT_ONCE >> power)
            for at in range(0, len(some), rows):
                self._encode(some[at : at + rows], 1 << power)

    def _ranks(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """Leaf values: rank and place of the merge of two ids; without one, above all others."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs[:, 0], pair)
        hit = (self.pairs[at, 0] == pair) & (left >= 0) & (right >= 0)
        return np.where(hit, self.pairs[at, 1] * width + place, _NONE)

    def _encode(self, some: list[tuple[str, bytes]], width: int) -> None:
        """``width``: a power of two, at least the length of each piece."""
        size = np.array([len(raw) for _, raw in some])
        inside = np.arange(width) < size[:, None]
        ids = np.full((len(some), width + 1), -1, np.int64)  # the last column stands for "no neighbour"
        ids[:, :width][inside] = self.byte_ids[np.frombuffer(b"".join(raw for _, raw in some), np.uint8)]
        after = np.minimum(np.arange(1, width + 2), width) + np.zeros((len(some), 1), np.int64)
        before = np.where(np.arange(width + 1) > 0, np.arange(-1, width), width) + np.zeros((len(some), 1), np.int64)
        tree = np.full((len(some), 2 * width), _NONE)
        tree[:, width:] = self._ranks(ids[:, :width], ids[:, 1:], np.arange(width), width)
        level = width // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2
        # One row after another, so that a place in an array is a single number.
        flat_ids, flat_after, flat_before, flat_tree = ids.ravel(), after.ravel(), before.ravel(), tree.ravel()
        rows = np.arange(len(some))
        while len(rows := rows[(top := flat_tree[rows * 2 * width + 1]) < _NONE]):
            rank, i = np.divmod(top[top < _NONE], width)
            row, trees = rows * (width + 1), rows * 2 * width
            j = flat_after[row + i]
            k, h = flat_after[row + j], flat_before[row + i]
            merged = self.result[rank]
            flat_ids[row + i], flat_ids[row + j] = merged, -1
            flat_after[row + i], flat_before[row + k] = k, i
            flat_tree[trees + width + j] = _NONE
            flat_tree[trees + width + i] = self._ranks(merged, flat_ids[row + k], i, width)
            left = np.where(h < width, h, j)  # without a left neighbour, the leaf that is empty anyway
            flat_tree[trees + width + left] = self._ranks(flat_ids[row + h], merged, h, width)
            nodes = [width + i, width + j, width + left]
            for _ in range(width.bit_length() - 1):
                nodes = [x >> 1 for x in nodes]
                for node in nodes:
                    below = trees + 2 * node
                    flat_tree[trees + node] = np.minimum(flat_tree[below], flat_tree[below + 1])
        left = ids[:, :width] >= 0
        raw, ends = ids[:, :width][left].astype("<u4").tobytes(), np.cumsum(left.sum(axis=1)) * 4
        begin = 0
        for (piece, _), end in zip(some, ends.tolist(), strict=True):
            self.known[piece] = raw[begin:end]
            begin = end


def encode(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", vocabulary: BpeVocabulary | None = None) -> DataFrame:
    """``id_column``, ``n_tokens`` and ``ids`` of every row; ids are packed as little-endian
    unsigned 32-bit integers, the form in which training reads them.

    A null text counts as empty and has no ids. Strings of special tokens in a text become
    those tokens; none are added. ``vocabulary`` is by default that of ``read_vocabulary()``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(shared.value)
        for batch in text_chunks(batches):
            texts = []
            for text in batch["text"].to_pylist():
                parts = []
                for part, special in shared.value.parts(text or ""):
                    parts += [special.to_bytes(4, "little")] if special is not None else shared.value.pieces(part)
                texts.append(parts)
            encoder.learn(piece for parts in texts for part in parts if isinstance(part, list) for piece in part)
            known = encoder.known.__getitem__
            ids = [b"".join(part if isinstance(part, bytes) else b"".join(map(known, part)) for part in parts) for parts in texts]
            counts = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], counts, pa.array(ids, pa.binary())], ["id", "n_tokens", "ids"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, ids binary").withColumnRenamed("id", id_column)


def decode(tokens: DataFrame, vocabulary: BpeVocabulary | None = None) -> DataFrame:
    """``tokens`` with the ``text`` of its packed ``ids``, special tokens included.

    Bytes that are no UTF-8, as after a cut inside a character, become U+FFFD. Null ids give
    an empty text.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = shared.value.token_bytes.__getitem__
        for batch in text_chunks(batches, "ids"):
            texts = [b"".join(map(token_bytes, np.frombuffer(x or b"", "<u4").tolist())).decode("utf-8", "replace") for x in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return tokens.drop("text").mapInArrow(run, tokens.drop("text").schema.add("text", "string"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to, to compare
    tokenized copies of a corpus."""
    both = decode(encode(spark.read.parquet(f"{folder}/documents.parquet")))
    return both.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
