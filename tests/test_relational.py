"""Generic relational helpers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wavelake.operators.relational import left_join_null_safe, mask_and_fill, rename_by_rules, select_by_pattern, sort_rows


def _df(spark):
    return spark.createDataFrame([(1, "a", 2.0, 3.0, "x")], "cycle int, Country_ISO string, PV1MATH double, w_fstr1 double, school_id string")


def test_select_by_pattern_ignores_case_and_checks_all_of(spark):
    df = _df(spark)
    assert select_by_pattern(df, starts_with=["pv"], ends_with=["_iso"]).columns == ["Country_ISO", "PV1MATH"]
    assert select_by_pattern(df, matches=[r"^w_fstr\d+$"], drop=True).columns == ["cycle", "Country_ISO", "PV1MATH", "school_id"]
    assert select_by_pattern(df, any_of=["cycle", "absent"]).columns == ["cycle"]
    with pytest.raises(ValueError):
        select_by_pattern(df, all_of=["absent"])


def test_rename_by_rules_first_match_wins(spark):
    df = rename_by_rules(_df(spark), {"cycle": "year"}, [(r"^w_fstr(\d+)$", r"w_literacy_student_r\1"), (r"^w_", "weight_")])
    assert df.columns == ["year", "Country_ISO", "PV1MATH", "w_literacy_student_r1", "school_id"]


def test_null_keys_match_in_left_join(spark):
    left = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    right = spark.createDataFrame([("a", 10), (None, 20)], "k string, w int")
    got = sorted((r["v"], r["w"]) for r in left_join_null_safe(left, right, ["k"]).collect())
    assert got == [(1, 10), (2, 20)]


def test_sort_puts_nulls_last(spark):
    df = spark.createDataFrame([(None,), (2,), (1,)], "x int")
    assert [r[0] for r in sort_rows(df, ["x"]).collect()] == [1, 2, None]


def test_mask_then_fill(spark):
    df = spark.createDataFrame([(9997.0, 1.0), (5.0, 2.0), (None, 3.0)], "x double, y double")
    got = [r[0] for r in df.select(mask_and_fill("x", mask=F.col("x") == 9997, fill=F.col("y"))).collect()]
    assert got == [1.0, 5.0, 3.0]
