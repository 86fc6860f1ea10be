"""Areas, column origins, score trends and calibration fits on rows worked out by hand."""

from __future__ import annotations

import math

import pytest
from helpers import assert_same_rows
from pyspark.sql import functions as F

from wavelake.operators import areas, calibration, origins
from wavelake.plans import estimation, jobs

AREAS = "cycle int, country string, economy string, region string"


def test_levels_of_areas(spark):
    rows = [(2012, "A", "A", "A"), (2012, "A", "A", "north"), (2012, "A", "isle", "isle"), (2012, "A", "isle", "A"), (2012, "A", "isle", "cape"), (2012, "B", "B", None), (2012, None, None, None)]
    table = spark.createDataFrame([*rows, rows[0]], AREAS)
    level = lambda name: {tuple(r) for r in areas.filter_entity_level(table, name).collect()}
    assert level("country") == {rows[0], rows[1], rows[5]}
    assert level("economy") == {rows[2], rows[3], rows[4]}
    assert level("region") == {rows[1], rows[4]}
    with pytest.raises(ValueError):
        areas.filter_entity_level(table, "school")


def test_population_coverage_counts_a_country_with_all_its_areas(spark):
    students = [(2012, "A", "A", "north", 10.0), (2012, "A", "A", "north", None), (2012, "A", "isle", "isle", 5.0), (2012, "A", "A", "A", 1.0), (2015, "A", "A", None, None), (2012, None, None, None, 2.0)]
    wide = spark.createDataFrame(students, f"{AREAS}, w_literacy_student_final double")
    sample = [(2012, "A", "A", "A", 32.0, 9.0, 8.0, 0.5), (2012, "A", "A", "north", 0.0, None, None, None), (2012, "A", "isle", "isle", None, 1.0, 1.0, 1.0), (2015, "A", "A", None, 10.0, None, None, None), (2015, "A", "A", "A", 10.0, None, None, None), (2012, None, None, None, 4.0, None, None, None)]
    table = spark.createDataFrame(sample, f"{AREAS}, pop_15yo_total double, participating_students double, weighted_participants double, coverage_index_3 double")
    expected = [
        (2012, "A", "A", "A", 4, 16.0, 9.0, 8.0, 0.5, 0.5), (2012, "A", "A", "north", 2, 10.0, None, None, None, None), (2012, "A", "isle", "isle", 1, 5.0, 1.0, 1.0, None, 1.0),
        (2015, "A", "A", None, 1, None, None, None, None, None), (2015, "A", "A", "A", 1, None, None, None, None, None), (2012, None, None, None, 1, 2.0, None, None, 0.5, None),
    ]
    assert_same_rows(areas.population_coverage(wide, table).collect(), expected)


def test_population_coverage_of_a_survey(spark, small):
    rows = jobs.population_coverage(spark, small).collect()
    assert len(rows) == jobs.population_sample(spark, small).count()
    whole = {(r.cycle, r.country): r.students for r in rows if r.country == r.economy == r.region}
    assert all(r.students <= whole[r.cycle, r.country] for r in rows) and sum(whole.values()) == jobs.survey(spark, small).wide.count()


def test_original_names_follow_the_cycle():
    name = origins.original_name
    assert name("immigrant_generation", 2000) == "st16q01, st16q02, st16q03" and name("immigrant_generation", 2003) == "immig"
    assert [name("highest_isei", c) for c in (2009, 2012, 2022)] == ["hisei", "hisei_trend", "hisei"]
    assert [name("escs", c) for c in (2009, 2018, 2022)] == ["escs_trend", "escs_trend", "escs"]
    assert [name("grade_lead", c) for c in (2000, 2009, 2012)] == ["st02q01", "st01q01", "grade"]


@pytest.mark.parametrize("name", ["small", "odd"])
def test_kept_values_are_among_the_delivered(spark, name, request):
    folder = request.getfixturevalue(name)
    rows = jobs.column_origins(spark, folder).collect()
    assert all(0 <= r.kept <= r.delivered <= r.students for r in rows)
    sizes = {r.cycle: r["count"] for r in jobs.survey(spark, folder).wide.groupBy("cycle").count().collect()}
    assert len(rows) == 9 * len(sizes) and all(r.students == sizes[r.cycle] for r in rows)
    # Sentinel codes are delivered but not kept; ages of 2012 are stored as they are.
    students = jobs.students(spark, folder).where("cycle = 2022")
    sentinels = students.where("hisei = 9997").count()
    isei = next(r for r in rows if r.cycle == 2022 and r.column == "highest_isei")
    assert isei.delivered - isei.kept == sentinels
    assert isei.delivered == students.where("hisei IS NOT NULL").count()


def test_score_changes_skip_missed_and_unlinked_cycles(spark):
    means = [("A", "math", 2000, 400.0, 1.0), ("A", "math", 2003, 500.0, 3.0), ("A", "math", 2009, 510.0, 4.0), ("A", "math", 2012, None, 1.0), ("A", "math", 2015, 505.0, None), ("A", "read", 2003, 1.0, 0.0), ("B", "math", 2009, 1.0, 1.0), (None, "math", 2003, 1.0, 1.0), (None, "math", 2006, 1.0, 1.0)]
    catalog = [(s, c, s != "math" or c >= 2003) for s in ("math", "read") for c in range(2000, 2023)]
    got = estimation.score_changes(spark.createDataFrame(means, "area string, scale string, cycle int, estimate double, se double"), spark.createDataFrame(catalog, "scale string, cycle int, is_linked boolean"))
    expected = [("A", "math", 2009, 2003, 10.0, 5.0, 10 - 5 * 1.959964, 10 + 5 * 1.959964), ("A", "math", 2015, 2009, -5.0, None, None, None)]
    assert_same_rows(got.collect(), expected)


def test_score_changes_of_a_survey_add_up(spark, small):
    linked = jobs.domain_catalog(spark, small).where("is_linked").select("cycle", "scale")
    means = estimation.country_mean_scores(spark, small).join(linked, ["cycle", "scale"]).where("area IS NOT NULL AND estimate IS NOT NULL")
    ends = means.groupBy("area", "scale").agg((F.max_by("estimate", "cycle") - F.min_by("estimate", "cycle")).alias("total"), F.count("*").alias("n"))
    total = {(r.area, r.scale): (r.total, r.n) for r in ends.collect()}
    trends = estimation.score_trends(spark, small).groupBy("area", "scale").agg(F.sum("change").alias("total"), F.count("*").alias("n")).collect()
    assert trends and all(math.isclose(r.total, total[r.area, r.scale][0], abs_tol=1e-6) and r.n == total[r.area, r.scale][1] - 1 for r in trends)


def test_calibration_of_equal_delivered_values_has_no_line(spark):
    pairs = [("escs", 2000, 1.0, float(y)) for y in (1, 2, 4)] + [("escs", 2003, float(x), y) for x, y in zip((1, 2, 3, 4), (1.0, 3.0, 2.0, 6.0), strict=True)]
    rows = {(r["index"], r.cycle): r for r in calibration.fit_by_cycle(spark.createDataFrame(pairs, "index string, cycle int, prev double, curr double")).collect()}
    flat, line = rows["escs", 2000], rows["escs", 2003]
    assert (flat.n, flat.slope, flat.intercept, flat.se_slope, flat.r, flat.sigma, flat.sigma_ratio) == (3, *[None] * 6)
    assert math.isclose(flat.offset, 4 / 3)
    assert [round(x, 6) for x in (line.slope, line.intercept, line.r**2, line.sigma, line.offset, line.offset_sigma)] == [1.4, -0.5, 0.7, 1.449138, 0.5, 1.290994]
