"""Made-up rows that every corpus job has to take: nulls, empty and very long texts, repeated
rows, and columns whose names a job also uses itself."""

import random

import pytest

ODD_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, row string, words string"


@pytest.fixture(scope="session")
def odd_rows():
    letters = random.Random(5)
    long_text = " ".join("".join(letters.choices("abcdefg", k=4)) for _ in range(60_000))
    texts = [None, "", " \n\t ", "one", "one two", long_text, long_text, "x" * 5000, "é 日本 🙂 <|endoftext|> it's 12.5 km", "a a a a " * 40, "a a a a " * 40]
    rows = [(i, t, None, None, None, "f", None, "w") for i, t in enumerate(texts)]
    return [*rows, rows[5], rows[5], (None, "one two", "en", "s", 7, None, "r", None), (None, None, None, None, None, None, None, None)]


@pytest.fixture()
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, ODD_SCHEMA)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], ODD_SCHEMA)
