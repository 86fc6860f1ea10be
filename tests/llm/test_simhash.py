import random
import re

import xxhash

from wavelake.llm.graph import connected_components
from wavelake.llm.simhash import close_pairs, keep_one_per_group, near_duplicates


def slow_fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_all_pairs(spark, odd_docs, odd_rows):
    got = near_duplicates(odd_docs).collect()
    prints = {(r[0], slow_fingerprint(r[1])) for r in odd_rows}
    assert len(got) == len(odd_rows)
    assert {(r.doc_id, int(r.fingerprint, 16)) for r in got} == prints
    groups = {i: i for i, _ in prints if i is not None}
    for _ in groups:
        for a, x in prints:
            for b, y in prints:
                if None not in (a, b) and (x ^ y).bit_count() <= 3:
                    groups[a] = min(groups[a], groups[b])
    assert all(r.component_id == groups[r.doc_id] for r in got if r.doc_id is not None)


def test_close_pairs_lose_none(spark):
    made = random.Random(1)
    some = {made.getrandbits(64) for _ in range(200)}
    some |= {x ^ sum(1 << b for b in made.sample(range(64), k)) for x in list(some) for k in (1, 2, 3, 4)}
    signed = [x - (1 << 64) if x >> 63 else x for x in some]
    got = {(r.a, r.b) for r in close_pairs(spark.createDataFrame([(x,) for x in signed], "fingerprint long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(300, 301), (301, 302), (302, 300), (5, 5), (None, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    want = {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 260)]} | {300: 300, 301: 300, 302: 300}
    assert got == want


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").distinct().collect()) == [0, 3, 4, 5, 7, 8, 9]
    assert keep_one_per_group(no_docs).count() == 0
