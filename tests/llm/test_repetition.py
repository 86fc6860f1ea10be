import random
import re
from collections import Counter

from wavelake.llm.repetition import quality_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow(text, width=8):
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + width]) for i in range(len(words) - width + 1))
    covered = {j for i in range(len(words) - width + 1) if windows[tuple(words[i : i + width])] > 1 for j in range(i, i + width)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        repeated += bool(WORD.search(line)) and line in seen
        seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered)


def test_same_counts_as_comparing_all_windows(spark, odd_docs, odd_rows, no_docs):
    made = random.Random(3)
    texts = ["".join(made.choice(["a ", "b ", "c# ", "é\n", "a b\n"]) for _ in range(n)) for n in range(0, 200, 7)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 50)), "doc_id long, text string"))
    want = {r[0]: slow(r[1] or "") for r in odd_rows if r[0] is not None} | {i: slow(t) for i, t in enumerate(texts, 50)}
    got = {r.doc_id: tuple(r)[1:6] for r in quality_counts(docs).collect() if r.doc_id is not None}
    assert got == want
    assert quality_counts(no_docs).count() == 0


def test_longest_repeat_may_overlap_itself(spark):
    texts = [(1, "a " * 10), (2, "x y z q x y z"), (3, "x y z"), (4, "x y z")]
    got = {r.doc_id: r.longest_repeat for r in quality_counts(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == {1: 9, 2: 3, 3: 0, 4: 0}
