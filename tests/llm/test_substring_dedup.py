import re

from pyspark.sql import functions as F

from wavelake.llm.substring_dedup import remove_repeated_passages, without_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow(rows, width=13):
    first = {}
    for doc, text in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - width + 1):
            key = tuple(words[i : i + width])
            first[key] = min(first.get(key, doc), doc)
    out = {}
    for doc, text in rows:
        words = WORD.findall(text or "")
        gone = {j for i in range(len(words) - width + 1) if first[tuple(words[i : i + width])] < doc for j in range(i, i + width)}
        out[doc] = (len(words), len(gone), [w for j, w in enumerate(words) if j not in gone])
    return out


def test_same_as_comparing_all_windows(spark, odd_docs, odd_rows):
    passage = " ".join(f"p{i}" for i in range(30))
    more = [(20, f"start {passage} end"), (21, f"{passage}\n\nother words"), (22, f"a b\t{passage} {passage} c"), (23, " ".join(passage.split()[5:18])), (24, " ".join(passage.split()[5:17]))]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    want = slow({r[0]: r[1] for r in odd_rows if r[0] is not None}.items() | dict(more).items())
    got = remove_repeated_passages(docs).collect()
    assert len(got) == len(odd_rows) + len(more)
    for r in got:
        if r.doc_id is not None:
            assert (r.n_words, r.n_removed, WORD.findall(r.text)) == want[r.doc_id]
        else:
            assert r.n_removed == 0


def test_white_space_of_kept_words_and_other_columns_stay(odd_docs, no_docs):
    left = without_repeated_passages(odd_docs.withColumn("key", F.monotonically_increasing_id()), "key").drop("key")
    assert left.columns == odd_docs.columns
    kept = {r.doc_id: r for r in left.collect()}
    assert kept[9].text == "a a a a " * 40 and kept[9].words == "w"
    assert 10 not in kept and 6 not in kept
    assert without_repeated_passages(no_docs.withColumn("key", F.lit(1)), "key").count() == 0


def test_rows_are_judged_by_their_own_text_whatever_their_id(spark):
    passage, *own = (" ".join(f"{x}{i}" for i in range(20)) for x in "pabcd")
    rows = [(1, 9, f"{own[0]} {passage}"), (2, 9, own[1]), (3, None, f"{own[2]} {passage}"), (4, 5, f"{passage} {own[3]}")]
    for kind in ("long", "string"):
        docs = spark.createDataFrame(rows, "key long, doc_id long, text string").withColumn("doc_id", F.col("doc_id").cast(kind))
        left = {r.key: r.text.strip() for r in without_repeated_passages(docs, "key").collect()}
        assert left == {1: own[0], 2: own[1], 3: own[2], 4: rows[3][2]}
