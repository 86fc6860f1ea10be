"""Steps that publishing jobs do beside returning rows."""

from __future__ import annotations

from wavelake.operators import occupation
from wavelake.plans import jobs


def test_sentinel_table_is_stored(spark, small):
    rows = jobs.split_sentinels(spark, small)
    stored = spark.read.parquet(jobs.survey(spark, small).layout_path("sentinels"))
    assert stored.count() == rows.count() > 0
    meaning = dict.fromkeys(("7", "97", "9997"), "not applicable") | dict.fromkeys(("9", "99", "9999"), "system missing") | {"No Response": "non response", "Invalid": "invalid"}
    assert all(r.reason == meaning[r.code] for r in stored.select("code", "reason").distinct().collect())


def test_index_keys_with_differing_rows_are_reported_and_exact_repeats_are_not(spark, small):
    # Made-up re-issued rows: one key with two values, one repeated exactly.
    rows = [(1, "ALV", 1, 2, 0.1, None, None), (1, "ALV", 1, 2, 0.2, None, None), (1, "ALV", 1, 3, 0.3, None, None), (1, "ALV", 1, 3, 0.3, None, None)]
    trend = spark.createDataFrame(rows, "nth_cycle int, cnt string, schoolid int, studentid int, escs_trend double, hisei_trend double, homepos_trend double")
    assert [tuple(r) for r in occupation.ambiguous_trend_keys(trend).collect()] == [(1, "ALV", "00001", "00002")]
    jobs.merge_backports(spark, small)
    assert spark.read.parquet(jobs.survey(spark, small).layout_path("ambiguous_index_keys")).columns == ["nth_cycle", "cnt", "school", "student"]
