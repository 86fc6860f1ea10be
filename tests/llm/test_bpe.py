import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from wavelake.llm.bpe import decode, encode
from wavelake.llm.token_counts import count_tokens

MORE = ["a<|endoftext|>b  c <|endoftext|>", "don't I'LL  we've\n\n x", "a\x1cb \x85 c\u3000d\u200be \xa0f", "ª º µ ²³ ½", "aaaaaaaaaabbbbbb" * 90, " \u0301a e\u0301"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_same_ids_texts_and_counts_as_the_tokenizer(spark, odd_docs, odd_rows, no_docs, library):
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(MORE, 40)), "doc_id long, text string"))
    texts = {r[0]: r[1] or "" for r in odd_rows if r[0] is not None} | dict(enumerate(MORE, 40))
    want = {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    got = decode(encode(docs)).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id for r in got} == set(texts)
    for r in got:
        assert np.frombuffer(r.ids, "<u4").tolist() == want[r.doc_id] and r.n_tokens == len(want[r.doc_id])
        assert r.text == texts[r.doc_id]
    counts = count_tokens(docs).where("doc_id IS NOT NULL").collect()
    assert {(r.doc_id, r.n_tokens, r.n_bytes) for r in counts} == {(i, len(want[i]), len(t.encode())) for i, t in texts.items()}
    assert decode(encode(no_docs)).count() == count_tokens(no_docs).count() == 0


def test_ids_cut_inside_a_character_decode_like_the_tokenizer(spark, library):
    ids = library.encode("🙂🙂", add_special_tokens=False).ids[:-1]
    row = spark.createDataFrame([(1, bytearray(np.array(ids, "<u4").tobytes())), (2, None)], "doc_id long, ids binary")
    assert {r.doc_id: r.text for r in decode(row).collect()} == {1: library.decode(ids, skip_special_tokens=False), 2: ""}
