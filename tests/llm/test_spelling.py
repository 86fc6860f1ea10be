"""Spelling variants: compared with a plain version that tries every edit, on made-up texts."""

import random
import re
from zlib import crc32

import pytest

from wavelake.llm import spelling

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))


def slow_variants(rows, damage, letters=5, times_seen=3):
    seen = {}
    for i, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{i}:{word}".encode())
            if i is not None and h % damage == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            seen[word] = seen.get(word, 0) + 1
    seen = {w: n for w, n in seen.items() if len(w) >= letters and n >= times_seen}
    near = {}
    for w in seen:
        cuts = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        edits = {a + b[1:] for a, b in cuts if b} | {a + c + b[k:] for a, b in cuts for c in LETTERS for k in (0, 1) if len(b) >= k}
        near[w] = [x for x in edits - {w} if x in seen]
    best = {w: min(near[w], key=lambda x: (-seen[x], x), default=None) for w in seen}
    form = {w: x if x and seen[x] >= 2 * seen[w] else None for w, x in best.items()}
    out = set()
    for w in seen:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, seen[w], len(near[w]), form[w] and seen[form[w]]))
    return out


@pytest.mark.parametrize(("damage", "signs"), [(7, "abAé×"), (97, "etaoinÀà")])
def test_variants_equal_plain_version(spark, tmp_path, monkeypatch, odd_rows, damage, signs):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 16)  # many small blocks, searched in parts
    made = random.Random(damage)
    words = ["".join(made.choices(signs, k=made.randrange(3, 9))) for _ in range(300)] + ["q" * 30, "q" * 31, "w" * 300, "w" * 301]
    texts = [" ,.\n-1".join(made.choices(words, weights=[1 / (1 + i % 40) for i in range(len(words))], k=60)) for _ in range(120)]
    rows = [(100 + i, text, *[None] * 6) for i, text in enumerate(texts)] + odd_rows
    rows.append((None, "ooooo " * 3 + "oooooz " * 7 + "ooooozy " * 20, *[None] * 6))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, word string, n string, root string").write.parquet(f"{tmp_path}/documents.parquet")
    found = spelling.spelling_variants(spark, str(tmp_path), damage).collect()
    expected = slow_variants(rows, damage)
    assert len(found) == len(expected) > 50 and {tuple(x) for x in found} == expected
    assert any(x.form and x.root != x.form for x in found)


def test_no_documents(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert spelling.spelling_variants(spark, str(tmp_path)).count() == 0
