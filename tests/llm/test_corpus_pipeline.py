import corpus_pipeline
from wavelake.llm.graph import cut_lineage


def test_stages_drop_rows_without_an_id_and_repeated_rows(spark, medium):
    docs, labels, benchmark = (spark.read.parquet(f"{medium}/{name}.parquet") for name in ("documents", "labels", "benchmark"))
    labelled = docs.join(labels, "doc_id").where("n_chars > 300").orderBy("doc_id")
    toxic, clean = (labelled.where(f"toxic = {x}").first().text for x in (1, 0))
    leaked = benchmark.where("length(text) > 100").orderBy("item_id").first().text
    rows = [(None, toxic), (7, clean), (7, clean), (None, clean), (None, leaked), (None, None)]
    left = spark.createDataFrame(rows, "doc_id long, text string")
    counts = []
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_benchmark_leaks):
        left = cut_lineage(stage(spark, left, medium))
        counts.append(left.count())
    assert counts == [5, 3, 2]
    assert {(r.doc_id, r.text) for r in left.collect()} == {(7, clean), (None, None)}


def test_all_stages(spark, tmp_path, medium, odd_docs):
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{medium}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    passage = " ".join(f"w{i}" for i in range(60))
    docs = spark.read.parquet(f"{medium}/documents.parquet").where("doc_id < 300").select(odd_docs.columns[:5])
    more = [(10**6 + i, f"{' '.join(f'{x}{k}' for k in range(90))} {passage}", "en", "made up", 1) for i, x in enumerate("abc")]
    docs.union(odd_docs.select(docs.columns)).union(spark.createDataFrame(more, docs.schema)).write.parquet(f"{tmp_path}/documents.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    left = {r.doc_id: r.text for r in tokens.where("doc_id >= 1000000").collect()}
    assert [passage in left[10**6 + i] for i in range(3)] == [True, False, False]
    assert 0 < tokens.count() < docs.count() + 15 and tokens.where("n_tokens > 0 AND text = ''").count() == 0
