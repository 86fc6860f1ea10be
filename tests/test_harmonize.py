"""Harmonized layouts: keys, row counts and coverage laws on the survey copies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wavelake.plans import harmonize, jobs


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_one_row_per_student(spark, folder):
    wide = jobs.survey(spark, folder).wide
    n, uids = wide.agg(F.count(F.lit(1)), F.count_distinct("student_uid")).first()
    assert n == uids
    assert wide.where(F.col("student_uid").isNull()).count() == 0


def test_every_raw_record_is_represented(spark, folder):
    s = jobs.survey(spark, folder)
    raw_uids = s.records.select("student_uid").distinct().count()
    assert s.wide.count() == raw_uids


def test_resent_records_replace_earlier_ones(spark, folder):
    clashes = jobs.check_unique(spark, folder).where("distinct_rows > 1").collect()
    wide = jobs.survey(spark, folder).wide
    for row in clashes:
        assert wide.where(F.col("student_uid") == row["student_uid"]).count() == 1


def test_coverage_laws(spark, folder):
    s = jobs.survey(spark, folder)
    cov = s.coverage
    grid = jobs.entity_grid(spark, folder)
    assert cov.count() == grid.count()
    measured = [c for c in cov.columns if c not in ("cycle", "country", "economy", "region")]
    bad = cov.where(F.greatest(*[F.col(c) for c in measured]) > 1).count() + cov.where(F.least(*[F.col(c) for c in measured]) < 0).count()
    assert bad == 0


def test_rollup_country_cell_counts_whole_country(spark, folder):
    rollup = jobs.coverage_rollup(spark, folder)
    wide = jobs.survey(spark, folder).wide
    cells = {(r["cycle"], r["country"]): r["nth_cycle"] for r in rollup.where("economy = country and region = country").collect()}
    present = {(r["cycle"], r["country"]) for r in wide.select("cycle", "country").distinct().collect()}
    for key, value in cells.items():
        assert value == (1.0 if key in present else 0.0)


def test_long_layout_has_m_rows_per_student(spark, folder):
    s = jobs.survey(spark, folder)
    checks = {r["check"]: r for r in jobs.check_row_counts(spark, folder).collect()}
    assert checks["long_rows"]["passed"] and checks["merge_rows"]["passed"] and checks["uid_unique"]["passed"]
    assert s.long.where(F.col("i") > F.when(F.col("cycle") >= 2015, 10).otherwise(5)).count() == 0


def test_backports_never_multiply_students(spark, folder):
    merged = jobs.merge_backports(spark, folder)
    assert merged.count() == merged.select("student_uid").distinct().count()


def test_population_sample_rows_match_areas(spark, folder):
    pop = jobs.population_sample(spark, folder)
    areas = jobs.add_parent_rows(spark, folder)
    assert pop.count() == areas.count()


def test_measures_are_joined_and_stored_without_sorting_them(spark, small):
    s = jobs.survey(spark, small)
    students = harmonize.harmonize_students(spark, small, s.lookups, base=harmonize.one_per_student(s.records))
    plan = harmonize.attach_measures(spark, small, s.lookups, students)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin [_delivery" in plan and "SortMergeJoin [_delivery" not in plan
    stored = spark.read.parquet(s.built_path("wide"))
    assert not any("cycle=" in file for file in stored.inputFiles())


def test_measured_students_are_those_of_the_wide_layout(spark, folder):
    s = jobs.survey(spark, folder)
    columns = ["record_key", "student_uid", "escs", "f_math", "pv1math", "pv10math", "w_math_student_final", "w_science_student_r80"]
    some, whole = s.measured_students(["math"]), s.keyed_wide.select(columns)
    assert "pv1science" not in some.columns
    assert some.select(columns).exceptAll(whole).isEmpty() and whole.exceptAll(some.select(columns)).isEmpty()
