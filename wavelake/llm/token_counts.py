"""Token counts of texts under a byte-pair tokenizer, without building the tokens.

The symbols of a piece form a linked list, and a heap holds its adjacent pairs by merge rank
and place. Merging the lowest pair again and again leaves as many tokens as there were bytes,
less the merges. Pieces recur, so each worker remembers the counts of recent ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.bpe_vocabulary import BpeVocabulary, read_vocabulary
from wavelake.llm.words import text_chunks

_REMEMBERED = 500_000


class PieceCounts(dict):
    """Number of tokens by piece, worked out when it is first asked for."""

    def __init__(self, vocabulary: BpeVocabulary):
        self.byte_ids, self.merges = vocabulary.byte_ids, vocabulary.merges

    def __missing__(self, piece: str) -> int:
        merges = self.merges
        ids = [self.byte_ids[b] for b in piece.encode()]
        size = len(ids)
        heap = [rule[0] * size + i for i, pair in enumerate(zip(ids, ids[1:], strict=False)) if (rule := merges.get(pair))]
        heapify(heap)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        merged = 0
        while heap:
            rank, i = divmod(heappop(heap), size)
            j = after[i]
            if ids[i] is None or j == size:
                continue
            rule = merges.get((ids[i], ids[j]))
            if not rule or rule[0] != rank:
                continue  # a neighbour has changed since
            merged += 1
            ids[i], ids[j] = rule[1], None
            k = after[i] = after[j]
            if k < size:
                before[k] = i
                if rule := merges.get((ids[i], ids[k])):
                    heappush(heap, rule[0] * size + i)
            h = before[i]
            if h >= 0 and (rule := merges.get((ids[h], ids[i]))):
                heappush(heap, rule[0] * size + h)
        self[piece] = size - merged
        return size - merged


def count_tokens(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", vocabulary: BpeVocabulary | None = None) -> DataFrame:
    """``id_column``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    A null text counts as empty. Special tokens are counted where a text holds their strings,
    and none are added. ``vocabulary`` is by default that of ``read_vocabulary()``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(shared.value)
        for batch in text_chunks(batches):
            totals = []
            for text in batch["text"].to_pylist():
                total = 0
                for part, special in shared.value.parts(text):
                    total += 1 if special is not None else sum(sum(map(counts.__getitem__, pieces)) for pieces in shared.value.pieces(part))
                totals.append(total)
                if len(counts) > _REMEMBERED:
                    counts.clear()
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_bytes"], pa.array(totals, pa.int64())], ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(text_column, F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, folder: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet")).withColumn("over_limit", F.col("n_tokens") > limit)
