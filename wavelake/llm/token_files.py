"""Token ids of a corpus as flat binary files, from which training reads by memory map.

A folder holds, for each partition of the corpus, three files of little-endian integers:
``.tokens`` (16 bits if the vocabulary allows, else 32), ``.offsets`` (64 bits; where each
document begins in that file, and the end of the last) and ``.documents`` (64 bits; ids).
``files.json`` lists them in order, with the number of tokens before each: token t of the
corpus is found without reading anything else.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from urllib.parse import urlparse
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wavelake.llm.graph import cut_lineage, shared_folder
from wavelake.llm.words import text_chunks

NO_ID = -(1 << 63)
_REMEMBERED = 1_000_000
_LISTING = "files.json"


def _file_system(folder: str) -> tuple[pa.fs.FileSystem, str]:
    """Local and mounted folders are memory-mapped; others are read through Arrow."""
    url = urlparse(folder)
    return (pa.fs.LocalFileSystem(use_mmap=True), url.path) if url.scheme in ("", "file") else pa.fs.FileSystem.from_uri(folder)


class WordIds(dict):
    """Packed token ids by word, where words are parted by ASCII white space.

    The tokenizer must treat all white space alike and drop it, so that no token spans two
    words. Then a text's ids are those of its words, and a recurring word is encoded once.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        stated = json.loads(tokenizer)
        suffix = stated["model"].get("end_of_word_suffix")
        self.ignores_case = '"Lowercase"' in json.dumps(stated.get("normalizer"))
        self.special = [x["content"].lower().encode() for x in stated["added_tokens"]]
        size = max(self.tokenizer.get_vocab().values()) + 1
        self.ends = np.zeros(size, bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True

    def split(self, text: bytes) -> list[bytes]:
        """The words of a text, in lower case where that makes no difference to the tokenizer."""
        if self.ignores_case and text.isascii():
            lower = text.lower()
            if not any(x in lower for x in self.special):
                return lower.split()
        return text.split()

    def learn(self, words: Iterable[bytes]) -> None:
        if len(self) > _REMEMBERED:
            self.clear()
        new = [x.decode() for x in set(words) - self.keys()]
        plain = [x for x in new if x.isalpha()]
        # Words of letters alone are encoded as one text and parted at the tokens that end a word.
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, np.int64)
        stops = np.flatnonzero(self.ends[ids]) + 1
        if len(stops) == len(plain):
            packed, width = ids.astype(self.type).tobytes(), self.type.itemsize
            begins = [0, *(stops * width).tolist()]
            self.update((x.encode(), packed[a:b]) for x, a, b in zip(plain, begins, begins[1:]))
            new = [x for x in new if not x.isalpha()]
        for x, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self[x.encode()] = np.array(found.ids, self.type).tobytes()


@lru_cache(1)
def _known_words(tokenizer: str) -> WordIds:
    """One memory of words for all tasks that a worker process runs, one after another."""
    return WordIds(tokenizer)


def _write(folder: str, tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known, (files, path), name = _known_words(tokenizer), _file_system(folder), uuid4().hex
        end, documents, sizes = known.type.type(end_id).tobytes(), [], []
        with files.open_output_stream(f"{path}/{name}.tokens") as out:
            for batch in text_chunks(batches):
                texts = [known.split(x or b"") for x in batch["text"].cast(pa.binary()).to_pylist()]
                known.learn(word for words in texts for word in words)
                for words in texts:
                    ids = b"".join(map(known.__getitem__, words)) + end
                    out.write(ids)
                    sizes.append(len(ids) // known.type.itemsize)
                documents.append(batch["doc_id"].fill_null(NO_ID).to_numpy())
        if sizes:
            offsets = np.cumsum([0, *sizes], dtype="<i8")
            for kind, numbers in (("offsets", offsets), ("documents", np.concatenate(documents).astype("<i8"))):
                with files.open_output_stream(f"{path}/{name}.{kind}") as out:
                    out.write(numbers.tobytes())
            yield pa.RecordBatch.from_pydict({"name": [name], "type": [known.type.str], "n_documents": [len(sizes)], "n_tokens": [int(offsets[-1])]})

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write the token ids of all ``docs``, in ascending order of ``doc_id``, to the new ``folder``.

    ``tokenizer`` is the text of a tokenizer's JSON file. ``end_id`` follows each document; no
    other special tokens are added. A null text counts as empty. Ids are integers; null ones come
    first, as ``NO_ID``, and equal ones keep the order in which they are read. Each attempt
    of a task writes files of its own, and only those of the attempt that succeeded are listed.
    """
    files, path = _file_system(folder)
    files.create_dir(path)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.monotonically_increasing_id().alias("place"))
    dealt = rows.repartitionByRange("doc_id", "place").sortWithinPartitions("doc_id", "place").select("doc_id", "text")
    written = cut_lineage(dealt.mapInArrow(_write(folder, tokenizer, end_id), "name string, type string, n_documents long, n_tokens long").withColumn("place", F.monotonically_increasing_id()))
    listing, start = [], 0
    for x in written.orderBy("place").collect():  # one row for each file
        listing.append({"name": x["name"], "type": x["type"], "n_documents": x["n_documents"], "start": start})
        start += x["n_tokens"]
    with files.open_output_stream(f"{path}/{_LISTING}") as out:
        out.write(json.dumps(listing, indent=1).encode())


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids`` (packed
    unsigned 32-bit integers) of every document in ``folder``."""
    files, path = _file_system(folder)
    with files.open_input_file(f"{path}/{_LISTING}") as listing:
        listed = [(x["name"], x["type"], x["start"]) for x in json.loads(listing.read())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _file_system(folder)
        for name, width, start in (x.values() for batch in batches for x in batch.to_pylist()):
            tokens, offsets, documents = (files.open_input_file(f"{path}/{name}.{kind}") for kind in ("tokens", "offsets", "documents"))
            offsets, documents = np.frombuffer(offsets.read(), "<i8"), np.frombuffer(documents.read(), "<i8")
            size, low = np.dtype(width).itemsize, 0
            while low < len(documents):
                high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + (1 << 20), side="right")) - 1)
                ids = np.frombuffer(tokens.read_at(int(offsets[high] - offsets[low]) * size, int(offsets[low]) * size), width).astype("<u4")
                inside = (offsets[low : high + 1] - offsets[low]) * 4
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), high - low, [None, pa.py_buffer(inside), pa.py_buffer(ids)])
                names = pa.array(documents[low:high], mask=documents[low:high] == NO_ID)
                yield pa.RecordBatch.from_arrays([names, pa.array(start + offsets[low:high]), pa.array(np.diff(offsets[low : high + 1])), packed.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"])
                low = high

    rows = spark.createDataFrame(listed, "name string, type string, start long").repartition(max(1, len(listed)))
    return rows.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def tokenized_corpus(spark: SparkSession, folder: str, end_id: int = 1) -> DataFrame:
    """Write the token files of all documents, and tell from them where each document lies, with a
    checksum of its ids. The tokenizer ``word_bpe_49k.json`` is in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    files = f"{shared_folder(spark)}/tokens-{uuid4().hex}"
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), files, tokenizer, end_id)
    return read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
