from wavelake.llm.licence_texts import LICENCE_TEXTS
from wavelake.llm.licences import find_licences


def test_quoted_changed_and_adjacent_licences(spark, odd_docs, no_docs):
    mit = LICENCE_TEXTS["MIT"][2]
    texts = [
        (30, f"Own words first. {mit.upper()} And after."),
        (31, "See below.\nReleased under the MIT License.\nLicensed under the Apache License, Version 2.0."),
        (32, mit.replace("software", "program", 3)),
        (33, "This work is licensed under the GNU General Public License, version 2."),
        (34, "The licence of the public house was under review, the general said."),
    ]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    got = {(r.doc_id, r.licence): r.dice for r in find_licences(docs).collect()}
    assert set(got) == {(30, "MIT"), (31, "MIT"), (31, "Apache-2.0"), (32, "MIT"), (33, "GPL-2.0")}
    assert got[30, "MIT"] == 1 and 0.8 <= got[32, "MIT"] < 1
    assert find_licences(no_docs).count() == 0


def test_holders_of_long_names_and_related_licences(spark):
    bsd = LICENCE_TEXTS["BSD-3-Clause"][1].replace("the copyright holder nor", "the University of California, Berkeley nor")
    texts = [(1, f"Own words of a file. {bsd} More of them.")]
    related = ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
    texts += [(2 + i, f"A file. {LICENCE_TEXTS[name][-1]} See the licence.") for i, name in enumerate(related)]
    got = find_licences(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)).collect()
    assert [(r.doc_id, r.licence) for r in sorted(got)] == [(1, "BSD-3-Clause"), *((2 + i, name) for i, name in enumerate(related))]
    assert all(r.dice == 1 for r in got if r.doc_id > 1) and min(r.first_word for r in got) == 2
