from wavelake.llm.decontamination import find_leaks, without_leaks

# Made-up questions.
ASKED = "When old Sam buys 5 apples for 2 euros and then sells 5 apples to Joe, how much is left?"
ITEMS = [(1, ASKED), (2, None), (3, ""), (1, ASKED), (4, "too short to tell"), (None, "null ids of items are not reported by the search at all")]


def test_finds_questions_with_other_values_and_checks_that_they_agree(spark, odd_docs, no_docs):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    texts = [
        (30, f"Before. {ASKED} After."),
        (31, "When old Tim buys 7 apples for 3 dollars and then sells 7 apples to Ann, how much is left?"),
        (32, "When old Tim buys 7 apples for 3 dollars and then sells 8 apples to Ann, how much is left?"),
        (33, "Nothing of the kind, only that someone buys 5 apples and is happy with them all day long."),
    ]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(texts, "doc_id long, text string"))
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs, items).collect()}
    assert set(found) == {(30, 1), (31, 1)}
    assert found[30, 1].n_changed == 0 and found[31, 1].n_changed >= 4
    kept = without_leaks(docs, items)
    assert kept.count() == docs.count() - 2 and kept.columns == docs.columns
    assert find_leaks(no_docs, items).count() == 0 and find_leaks(docs, items.limit(0)).count() == 0


def test_items_of_one_template_are_each_checked_against_their_own_values(spark):
    # Made-up questions that differ in one number.
    asked = "A trader has 5 crates of pears in the old barn behind the mill and then gets another {} crates of pears from the farm."
    items = spark.createDataFrame([(1, asked.format(5)), (2, asked.format(7)), (3, asked.format(7))], "item_id long, text string")
    docs = spark.createDataFrame([(10, f"Before. {asked.format(7)} After."), (11, asked.format(5))], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_changed for r in find_leaks(docs, items).collect()}
    assert {k for k, changed in found.items() if not changed} == {(10, 2), (10, 3), (11, 1)}
    assert (10, 1) not in found and without_leaks(docs, items).count() == 0


def test_finds_exact_copies_of_questions_dense_in_names_and_numbers(spark):
    # Made-up questions.
    names = "Who wrote The Lord of the Rings, The Hobbit and The Silmarillion in England?"
    sums = "Add 12 and 7 and 31 and 5 and 64 and 9 and 18."
    items = spark.createDataFrame([(1, names), (2, sums)], "item_id long, text string")
    texts = [(10, f"They asked: {names} Nobody knew."), (11, f"First task. {sums}"), (12, "Add 13 and 8 and 32 and 6 and 65 and 10 and 19.")]
    found = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.n_changed) for r in found} == {(10, 1, 0), (11, 2, 0)}


def test_a_shared_opening_is_no_leak_but_most_of_a_question_or_a_long_run_is(spark):
    # Made-up questions.
    short = "Which of the following is the best example of a chemical change that takes place in a kitchen?"
    long = " ".join(f"{a}{b}" for a in "bcdfghjklm" for b in ("ale", "ine", "ost", "urn", "ead", "oil"))
    items = spark.createDataFrame([(1, short), (2, long)], "item_id long, text string")
    texts = [
        (10, "We asked which of the following is the best example of good writing, and nobody in the room could say."),
        (11, f"Before. {short} After."),
        (12, short.replace("chemical change that", "chemical change which")),
        (13, short.replace("best example", "very best example")),
        (14, "Then " + " ".join(long.split()[20:46]) + " and no more."),
        (15, "Then " + " ".join(long.split()[20:30]) + " and no more."),
        (16, " ".join(short.split()[1:]) + " After."),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(11, 1), (12, 1), (13, 1), (14, 2), (16, 1)}
    assert {r.doc_id for r in without_leaks(docs, items).collect()} == {10, 15}


def test_short_questions_are_found_as_a_whole(spark):
    # Made-up questions; the last one is an everyday phrase.
    items = [(1, "What is the capital city of France?"), (2, "Who wrote Don Quixote?"), (3, "of the town")]
    texts = [
        (10, "They asked: what is the capital city of France? Paris. What is the capital city of France?"),
        (11, "What is the capital city of Spain, and who wrote Don Quixote"),
        (12, "The capital city of France is the largest of the towns. Who wrote it?"),
        (13, "The end of the town"),
        (14, None),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.n_windows) for r in found} == {(10, 1, 2), (11, 2, 1)}
