"""Merkle manifest: compared with a plain recursive version on made-up rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from wavelake.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def root_and_siblings(leaves):
    """The root, and for each leaf the digests beside its path, from the leaf up."""
    paths, beside, nodes = [[i] for i in range(len(leaves))], [[] for _ in leaves], leaves
    while len(nodes) > 1:
        for path, out in zip(paths, beside):
            run = path[-1] // 8
            out += [nodes[i] for i in range(run * 8, min(run * 8 + 8, len(nodes))) if i != path[-1]]
            path.append(run)
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], beside


def manifest(rows):
    """(doc_id, leaf, subroot, root, proof digest) of every row of (doc_id, source, lang, n_chars, text)."""
    first = lambda x: (x is not None, x if x is not None else 0)
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append((first(row[0]), leaf(*row), row[0]))
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    built = {lang: root_and_siblings([x[1] for x in sorted(trees[lang])]) for lang in order}
    root, above = root_and_siblings([built[lang][0] for lang in order])
    return [(i, x, built[lang][0], root, digest(*own, *up)) for lang, up in zip(order, above) for (_, x, i), own in zip(sorted(trees[lang]), built[lang][1])]


def made_up(n, langs):
    return [((i * 7919) % n, f"s{i % 3}", langs[i * i % len(langs)], i, None if i % 11 == 0 else f"Text {i} É" * (i % 5)) for i in range(n)]


@pytest.mark.parametrize("rows", [made_up(1, ["en"]), made_up(9, ["en"]), made_up(700, ["en", "en", None, "", "fr", "é"]), made_up(300, [f"l{i}" for i in range(70)])])
def test_manifest_equals_plain_version(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(merkle, "_BLOCK_BITS", 5)  # many small blocks
    rows = [*rows, *rows[:3], (None, None, None, None, None), (None, None, None, None, "x")]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").withColumn("root", F.lit("clash")).write.parquet(f"{tmp_path}/documents.parquet")
    found = merkle.dataset_manifest(spark, str(tmp_path)).collect()
    assert sorted(map(str, ((x.doc_id, x.leaf, x.subroot, x.root, x.proof_sha256) for x in found))) == sorted(map(str, manifest(rows)))
    by_id = {}
    for row in rows:
        by_id.setdefault(row[0], []).append(row[4])
    for x in found:
        if len(by_id[x.doc_id]) == 1:
            from zlib import crc32

            text = by_id[x.doc_id][0]
            altered = crc32(str(x.doc_id).encode()) % 3 == 0 and text and text != "".join(c.lower() if c.isascii() else c for c in text)
            assert x.verified == (not altered) and x.verified == (x.folded_root == x.root)


def test_no_documents(spark, odd_docs, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert merkle.dataset_manifest(spark, str(tmp_path)).count() == 0


def test_missing_nodes_are_those_outside_that_do_not_follow():
    assert merkle.missing_nodes(0, 64, 64) == []
    assert merkle.missing_nodes(3, 9, 20) == [(0, i) for i in (0, 1, 2, *range(9, 16))] + [(1, 2)]
