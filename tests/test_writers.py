"""Round trips of the writers on small made-up frames, and their file layout."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from helpers import assert_same_rows
from wavelake.plans import layouts
from wavelake.sinks import writers
from wavelake.sources.tables import read_csv


def _frame(spark):
    # Made-up students across partitions, including names that need escaping in paths.
    rows = [(2000 + 3 * (i % 3), ["Alvania", "Veltria", "Wenland"][i % 3], ["Alvania", "Veltria: Northern community", "Wenland: Highmoor, Brynn"][i % 3], f"u{i}", float(i) if i % 4 else None) for i in range(60)]
    return spark.createDataFrame(rows, "cycle int, country string, region string, student_uid string, escs double")


def test_partitioned_round_trip_and_layout(spark):
    df = _frame(spark)
    path = tempfile.mkdtemp(prefix="wl-part-") + "/out"
    writers.write_partitioned(df, path, rows_per_file=7)
    back = spark.read.parquet(path)
    assert dict(back.dtypes)["cycle"] == "int"
    assert_same_rows(back.select(*df.columns).collect(), df.collect())
    level1 = sorted(os.listdir(path))
    assert all(n.startswith("cycle=") for n in level1 if not n.startswith(("_", ".")))
    counts = {(r["cycle"], r["country"], r["region"]): r["rows"] for r in writers.partition_rows(spark, path).collect()}
    assert sum(counts.values()) == 60 and len(counts) == 3


def test_single_csv_with_na_and_order(spark):
    df = _frame(spark).select("country", "region", "cycle", "escs")
    path = tempfile.mkdtemp(prefix="wl-csv-") + "/out"
    writers.write_single_csv(df, path, ("country", "escs"))
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    text = open(os.path.join(path, files[0])).read().splitlines()
    assert text[0] == "country,region,cycle,escs" and any(line.endswith(",NA") for line in text)
    back = read_csv(spark, path, df.schema)
    assert_same_rows(back.collect(), df.collect())


def test_delta_encoding_in_footers(spark):
    df = _frame(spark).withColumn("i", (F.col("cycle") % 7).cast("int"))
    path = tempfile.mkdtemp(prefix="wl-delta-") + "/out"
    writers.write_delta_encoded(df, path, ["student_uid", "i"])
    enc = {r["column"]: r["encodings"] for r in writers.footer_encodings(spark, path).collect()}
    assert "DELTA_BYTE_ARRAY" in enc["student_uid"] and "DELTA_BINARY_PACKED" in enc["i"]
    assert "DICTIONARY" not in enc["student_uid"]
    assert_same_rows(spark.read.parquet(path).select(*df.columns).collect(), df.collect())


def test_wide_rows_make_more_files(spark, monkeypatch):
    # 20 rows of 5 columns in each folder, where a file may have 50 values.
    monkeypatch.setattr(writers, "TASK_VALUES", 50)
    df = _frame(spark)
    path = tempfile.mkdtemp(prefix="wl-wide-") + "/out"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else small files are joined again
    try:
        for write in (writers.write_partitioned, writers.overwrite_partitions):
            write(df, path)
            back = spark.read.parquet(path)
            assert_same_rows(back.select(*df.columns).collect(), df.collect())
            assert len(back.inputFiles()) > 3
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_scores_are_stored_without_dictionaries(spark):
    df = _frame(spark)
    path = tempfile.mkdtemp(prefix="wl-plain-") + "/out"
    assert_same_rows(layouts.materialize(spark, path, lambda: df).collect(), df.collect())
    by_dictionary = {r["column"]: "DICTIONARY" in r["encodings"] for r in writers.footer_encodings(spark, path).collect()}
    assert by_dictionary["country"] and not by_dictionary["escs"]
