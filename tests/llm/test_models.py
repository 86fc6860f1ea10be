"""Held-out accuracy of the trained models, and their answers to odd rows."""

from pyspark.sql import functions as F

from wavelake.llm.language_id import EVIDENCE, identify_languages, labelled_texts
from wavelake.llm.toxicity import fit_chain, labelled_sample, score, without_toxic


def test_toxic_documents_not_seen_in_training(spark, medium, odd_docs, no_docs):
    docs, labels = (spark.read.parquet(f"{medium}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_chain(labelled_sample(docs, labels.where("doc_id % 4 > 0"), 600))
    scores = score(docs.where("doc_id % 4 = 0"), model).withColumnRenamed("toxic", "p").join(labels, "doc_id").toPandas()
    assert ((scores.p >= 0.5) == (scores.toxic == 1)).mean() > 0.93
    assert not ((scores.p >= 0.5) & (scores.toxic == 0)).any()
    assert score(odd_docs, model).where("toxic < 0.5").count() == odd_docs.count()
    assert without_toxic(odd_docs, labelled_sample(docs, labels.limit(0))).count() == odd_docs.count()
    assert without_toxic(no_docs, labelled_sample(odd_docs, labels)).columns == no_docs.columns


def test_languages_of_texts_and_of_pages_without_one(spark, medium, odd_docs, no_docs):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    none = [F.lit(None).cast("string").alias(c) for c in EVIDENCE]
    unseen = docs.where("doc_id % 4 = 0 AND n_chars > 100")
    got = identify_languages(unseen.select(F.col("doc_id").alias("key"), "text", *none), docs.where("doc_id % 4 > 0"))
    assert got.join(docs, got.key == docs.doc_id).where("language = lang").count() > 0.97 * unseen.count()
    french = docs.where("lang = 'fr'").limit(60).select("doc_id", "text", F.lit("fr").alias("declared"), F.lit("fr").alias("suffix"), F.lit("x.fr").alias("domain"), F.lit("a.x.fr").alias("host"))
    empty = spark.createDataFrame([(-1, None, "fr", "fr", "x.fr", "a.x.fr"), (-2, "", None, None, "x.fr", "new.x.fr")], "doc_id long, text string, declared string, suffix string, domain string, host string")
    answers = {r.key: r.language for r in identify_languages(french.union(empty).withColumnRenamed("doc_id", "key"), docs).collect()}
    assert answers[-1] == answers[-2] == "fr"
    odd = odd_docs.select(F.col("doc_id").alias("key"), "text", *none)
    assert identify_languages(odd, docs).where("language IS NOT NULL").count() == odd.count()
    assert identify_languages(odd.limit(0), docs).count() == identify_languages(odd, docs.limit(0)).where("language IS NOT NULL").count() == 0


def test_rare_languages_are_learned_and_copies_count_once(spark):
    # Made-up texts: 20 of 20,000 are in the language "la", and a third are copies of one text.
    rows = spark.range(20_000).selectExpr(
        "CASE WHEN id < 20 THEN concat('gallia est omnis divisa in partes tres ', id) WHEN id % 3 = 0 THEN 'one and the same words' ELSE concat('these are the words of number ', id) END AS text",
        "CASE WHEN id < 20 THEN 'la' ELSE 'en' END AS lang",
    )
    sample = labelled_texts(rows, 100)
    sizes = {r.lang: r["count"] for r in sample.groupBy("lang").count().collect()}
    assert sizes["la"] == 20 and 50 < sizes["en"] < 200 and sample.distinct().count() == sample.count()
    asked = spark.createDataFrame([("x", "omnis divisa in partes"), ("y", "the words of these")], "key string, text string")
    got = identify_languages(asked.select("*", *[F.lit(None).cast("string").alias(c) for c in EVIDENCE]), rows).collect()
    assert {r.key: r.text_language for r in got} == {"x": "la", "y": "en"}
