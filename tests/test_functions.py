"""Hand-worked cases for the column helpers and small operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from wavelake.functions import ordinal_max, pad_zero, repeatable_uniform, round_share, slash_key, tail
from wavelake.operators import demographics, grade, stats
from wavelake.operators.calibration import fit_by_cycle


def test_pad_never_truncates(spark):
    df = spark.createDataFrame([("42",), ("1234567",), (None,)], "x string")
    assert [r[0] for r in df.select(pad_zero("x", 5)).collect()] == ["00042", "1234567", None]


def test_tail_keeps_short_values(spark):
    df = spark.createDataFrame([("5604567",), ("12",)], "x string")
    assert [r[0] for r in df.select(tail("x", 5)).collect()] == ["04567", "12"]


def test_slash_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None)], "x string, y string")
    assert [r[0] for r in df.select(slash_key("x", "y")).collect()] == ["a/b", None]


def test_round_share_rounds_halves_up(spark):
    df = spark.createDataFrame([(2, 3), (1, 8), (0, 0), (57, 200)], "k long, n long")
    assert [r[0] for r in df.select(round_share("k", "n")).collect()] == [0.67, 0.13, 0.0, 0.29]


def test_ordinal_max_uses_level_order(spark):
    df = spark.createDataFrame(
        [("ISCED 5B", "ISCED 5A, 6"), ("None", "ISCED 1"), (None, "ISCED 2"), (None, None), ("junk", "ISCED 3B, C")],
        "m string, f string",
    )
    got = [r[0] for r in df.select(ordinal_max("m", "f")).collect()]
    assert got == ["ISCED 5A, 6", "ISCED 1", "ISCED 2", None, "ISCED 3B, C"]


def test_immigrant_generation_three_valued(spark):
    t, f = "<Country of Test>", "Another country"
    rows = [(t, t, f), (f, t, f), (t, f, f), (f, f, f), (t, t, None), (t, f, None)]
    df = spark.createDataFrame(rows, "birthplace_self string, birthplace_mother string, birthplace_father string")
    got = [r[0] for r in df.select(demographics.derived_generation()).collect()]
    assert got == ["Native", "Second-Generation", "Second-Generation", "First-Generation", "Native", None]


def test_group_mode_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [("a", "u1", 10.0), ("a", "u2", 9.0), ("a", "u3", 9.0), ("a", "u4", 10.0), ("a", "u5", 8.0),
         ("b", "u6", None), ("b", "u7", None), ("b", "u8", 9.0)],
        "g string, uid string, grade double",
    )
    got = {r["g"]: (r["mode"], r["n_mode"]) for r in grade.group_mode(df, ["g"], "grade", "uid").collect()}
    assert got == {"a": (10.0, 2), "b": (None, 2)}


def test_weighted_mean_skips_missing_values(spark):
    df = spark.createDataFrame([("a", 10.0, 1.0), ("a", 20.0, 3.0), ("a", None, 5.0)], "g string, x double, w double")
    row = stats.weighted_mean(df, ["g"], "x", "w").collect()[0]
    assert row["mean"] == 17.5 and row["n"] == 2 and row["weight_sum"] == 4.0


def test_weighted_mean_null_weight_gives_null(spark):
    df = spark.createDataFrame([("a", 10.0, None), ("a", 20.0, 3.0)], "g string, x double, w double")
    row = stats.weighted_mean(df, ["g"], "x", "w").collect()[0]
    assert row["mean"] is None and row["weight_sum"] is None and row["n"] == 2


def test_quantiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 4.0), (1, 10.0), (1, None)], "cycle int, x double")
    got = sorted((r["p"], round(r["value"], 9)) for r in stats.quantiles(df, ["cycle"], "x", (0.1, 0.5, 0.9)).collect())
    assert got == [(0.1, 1.3), (0.5, 3.0), (0.9, 8.2)]


def test_linear_and_offset_fit(spark):
    df = spark.createDataFrame([("escs", 2000, float(p), float(c)) for p, c in [(1, 1), (2, 3), (3, 2), (4, 6)]], "index string, cycle int, prev double, curr double")
    rows = {r["cycle"]: r for r in fit_by_cycle(df).collect()}
    for r in rows.values():
        assert abs(r["slope"] - 1.4) < 1e-9 and abs(r["intercept"] + 0.5) < 1e-9
        assert abs(r["r"] ** 2 - 0.7) < 1e-9 and abs(r["sigma"] - 1.449138) < 1e-6
        assert abs(r["offset"] - 0.5) < 1e-9 and abs(r["offset_sigma"] - 1.290994) < 1e-6
    assert set(rows) == {2000, None}


def test_repeatable_uniform_is_stable_and_in_range(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("k"))
    a = [r[0] for r in df.select(repeatable_uniform(2024, F.lit("math"), "k")).collect()]
    b = [r[0] for r in df.repartition(7).orderBy("k").select(repeatable_uniform(2024, F.lit("math"), "k")).collect()]
    assert all(0 <= x < 1 for x in a)
    assert sorted(a) == sorted(b)


def test_group_quantiles_equal_numpy_on_hot_tied_and_null_groups(spark):
    rng = np.random.default_rng(3)
    groups = {
        "hot": rng.normal(size=5000).tolist(),
        "tied": [1.0] * 700 + [2.0] * 300 + [9.5],
        None: rng.integers(0, 20, 150).astype(float).tolist(),
        "single": [4.0],
        "empty": [None, None],
    }
    df = spark.createDataFrame([(k, x) for k, xs in groups.items() for x in xs + [None]], "country string, x double")
    probs = (0.0, 0.1, 0.5, 0.9, 1.0)
    got = {r.country: r.q for r in stats.group_quantiles(df, ["country"], "x", probs).collect()}
    assert set(got) == {"hot", "tied", None, "single"}
    for country, q in got.items():
        assert np.allclose(q, np.quantile(groups[country], probs), atol=1e-12)
    summary = {r.country: r for r in stats.summary_stats(df, ["country"], "x").collect()}
    assert summary["empty"].median is None and summary["empty"].n_null == 3
    assert np.isclose(summary[None].q3, np.quantile(groups[None], 0.75))
