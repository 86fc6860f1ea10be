"""Token files: compared with the tokenizer's own ids, on made-up texts."""

import os
import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from wavelake.llm.token_files import tokenized_corpus

TEXTS = [
    None, "", " \t\n ", "it's dogs'.  He'll 'go' 12,345!", "a b c\x1cd\x85e​f", "<|startoftext|> x<|endoftext|>y <|EndOfText|>",
    "é ́a ≠ İstanbul ΑΣ ΣΑΣ ß ſ ﬁ Ⅷ ² 가", "日本 語🙂🙂 नमस्ते", "x" * 5000, "word " * 3000, "\x00 � nul",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_files_hold_the_tokenizers_ids_in_order(spark, tmp_path, tokenizer):
    made = random.Random(3)
    signs = "aäÄbB cC  .,'sS\n\t-9é́Σ<|>"
    texts = TEXTS + ["".join(made.choices(signs, k=made.randrange(60))) for _ in range(400)]
    rows = [((i * 37) % len(texts) * 10 - 50, text, "clash") for i, text in enumerate(texts)]
    rows += [(7, "same id", ""), (7, "another text", ""), (None, "no id", "")]
    spark.createDataFrame(rows, "doc_id long, text string, name string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = tokenized_corpus(spark, str(tmp_path)).collect()
    expected = {}
    for i, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.setdefault(i, []).append((len(ids), crc32(ids.tobytes())))
    got, start = {}, 0
    for x in sorted(found, key=lambda x: x.start):
        got.setdefault(x.doc_id, []).append((x.n_tokens, x.ids_crc32))
        assert x.start == start
        start += x.n_tokens
    assert list(got) == sorted(got, key=lambda i: (i is not None, i))
    assert {i: sorted(x) for i, x in got.items()} == {i: sorted(x) for i, x in expected.items()}


def test_no_documents(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert tokenized_corpus(spark, str(tmp_path)).count() == 0
