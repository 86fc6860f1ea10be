"""Regressions with categories, score gaps and ranks against NumPy on made-up students."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wavelake.operators.percentiles import percentile_statistics
from wavelake.plans import estimation, score_reports

GENERATIONS = ("Native", "First-Generation", "Second-Generation")


@pytest.fixture(scope="module")
def students():
    # Made-up students of 2012 (five draws): country B has no second generation, in C all are native.
    rng = np.random.default_rng(7)
    rows = []
    for k in range(360):
        country = "ABC"[k % 3]
        sex = None if k == 9 else ("Female", "Male")[int(rng.integers(2))]
        generation = GENERATIONS[int(rng.integers({"A": 3, "B": 2, "C": 1}[country]))]
        home, escs = bool(rng.integers(2)), float(rng.normal())
        base = 500 + 30 * escs + 20 * (sex == "Male") - 25 * (generation != "Native") + 8 * home
        draws = [float(base + rng.normal(0, 40)) for _ in range(5)]
        if k % 50 == 4:
            draws[2] = None
        rows.append((2012, country, sex, generation, home, escs, draws, [float(x) for x in rng.uniform(1, 3, 81)]))
    return rows


def _wide(spark, rows):
    schema = "cycle int, country string, sex string, immigrant_generation string, speaks_test_language_at_home boolean, escs double, y array<double>, w array<double>"
    names = ["final", *[f"r{r}" for r in range(1, 81)]]
    df = spark.createDataFrame(rows, schema)
    scores = [F.get("y", F.lit(k)).alias(f"pv{k + 1}math") for k in range(10)]
    return df.select("*", *scores, *[F.get("w", F.lit(r)).alias(f"w_math_student_{x}") for r, x in enumerate(names)]).drop("y", "w")


def _pooled(theta):
    """Estimate, sampling and imputation variance of an array of draws by weights."""
    return theta[:, 0].mean(), ((theta[:, 1:] - theta[:, :1]) ** 2).sum(axis=1).mean() / 20, theta[:, 0].var(ddof=1)


def test_gaps_equal_differences_of_weighted_means(spark, students):
    got = {(r.country, r.gap): r for r in score_reports.gaps_between_groups(_wide(spark, students), ["math"]).collect()}
    assert ("C", "immigrant_generation") not in got and len(got) == 8
    for (country, gap), r in got.items():
        place, first = {"sex": (2, "Female"), "immigrant_generation": (3, "Native"), "speaks_test_language_at_home": (4, True)}[gap]
        mine = [s for s in students if s[1] == country and s[place] is not None]
        theta = np.empty((5, 81))
        for k in range(5):
            y, w, one = (np.array(x) for x in zip(*[(s[6][k], s[7], s[place] == first) for s in mine if s[6][k] is not None]))
            mean = lambda side: (w[side] * y[side, None]).sum(axis=0) / w[side].sum(axis=0)
            theta[k] = mean(one) - mean(~one)
        assert np.allclose((r.difference, r.sampling_variance, r.imputation_variance), _pooled(theta))
        assert (r.n_first, r.n_second) == (sum(s[place] == first for s in mine), sum(s[place] != first for s in mine))


def _design(rows, generations):
    return np.array([[1, s[5], s[2] == "Male", s[5] * (s[2] == "Male"), *[s[3] == g for g in generations], not s[4]] for s in rows], dtype=float)


def test_adjusted_gaps_equal_numpy_with_the_levels_of_each_country(spark, students):
    got = {(r.country, r.term): r for r in score_reports.adjusted_gaps(_wide(spark, students)).collect()}
    for country, generations in {"A": GENERATIONS[1:], "B": GENERATIONS[1:2], "C": ()}.items():
        names = ["intercept", "escs", "sex=Male", "escs*sex=Male", *[f"immigrant_generation={g}" for g in generations], "speaks_test_language_at_home=false"]
        assert {t for c, t in got if c == country} == set(names)
        mine = [s for s in students if s[1] == country and s[2] is not None]
        theta = np.empty((len(names), 5, 81))
        for k in range(5):
            fitted = [s for s in mine if s[6][k] is not None]
            x, y = _design(fitted, generations), np.array([s[6][k] for s in fitted])
            for r in range(81):
                w = np.array([s[7][r] for s in fitted])
                theta[:, k, r] = np.linalg.solve(x.T @ (w[:, None] * x), x.T @ (w * y))
        for name, of_term in zip(names, theta):
            r = got[country, name]
            assert np.allclose((r.estimate, r.sampling_variance, r.imputation_variance), _pooled(of_term)) and (r.m, r.n) == (5, len(mine))


def test_adjusted_gaps_without_a_single_solution_are_null(spark, students):
    none_native = [s for s in students if s[1] == "A" and s[3] != "Native"]
    few = [(*s[:1], "D", *s[2:]) for s in students if s[1] == "A"][:4]
    got = score_reports.adjusted_gaps(_wide(spark, none_native + few)).collect()
    assert {r.country for r in got} == {"A", "D"} and all(r.estimate is None and r.se is None for r in got)


def test_replicate_fits_take_categories_and_products(spark, students):
    rows = _wide(spark, students).where("country = 'A'").withColumns({"i": F.lit(1), "math": F.col("pv1math")})
    fits = estimation.replicate_fits(rows, ["cycle", "country"], "math", ["escs * sex"], "math").collect()
    got = {(r.term, r.replicate): r.estimate for r in fits}
    mine = [s for s in students if s[1] == "A" and s[2] is not None]
    x, y = _design(mine, ())[:, :4], np.array([s[6][0] for s in mine])
    for r in range(81):
        w = np.array([s[7][r] for s in mine])
        b = np.linalg.solve(x.T @ (w[:, None] * x), x.T @ (w * y))
        assert np.allclose([got[t, r] for t in ("intercept", "escs", "sex=Male", "escs*sex=Male")], b)


def test_ranks_and_their_ranges(spark):
    rows = [(2018, "math", "A", 520.0, 2.0), (2018, "math", "B", 518.0, 2.0), (2018, "math", "C", 518.0, 0.1), (2018, "math", "D", 400.0, 2.0), (2018, "math", "E", None, 1.0), (2022, "math", "A", 500.0, 1.0)]
    got = score_reports.ranked(spark.createDataFrame(rows, "cycle int, scale string, area string, estimate double, se double"))
    found = {(r.cycle, r.area): (r.countries, r.position, r.best_position, r.worst_position) for r in got.collect()}
    assert found == {(2018, "A"): (4, 1, 1, 3), (2018, "B"): (4, 2, 1, 3), (2018, "C"): (4, 2, 1, 3), (2018, "D"): (4, 4, 4, 4), (2022, "A"): (1, 1, 1, 1)}


def test_score_changes_split_into_composition_and_performance(spark):
    # Made-up students: natives score 500 then 520, others 400 both times; their share goes from 1/4 to 1/2.
    native, other, late = ("Native", True, "ISCED 3"), ("First-Generation", None, "ISCED 3"), ("Native", False, None)
    rows = [(2003, "A", *native, 3.0, 500.0), (2003, "A", *other, 1.0, 400.0), (2009, "A", *native, 1.0, 510.0), (2009, "A", *native, 1.0, 530.0)]
    rows += [(2009, "A", *other, 2.0, 400.0), (2009, "A", *late, 1.0, 900.0), (2006, "A", *native, 0.0, 1.0), (2003, "B", *native, 1.0, 1.0), (2006, "B", *late, 1.0, 2.0), (2000, "A", *native, 1.0, 1.0)]
    wide = spark.createDataFrame(rows, "cycle int, country string, immigrant_generation string, speaks_test_language_at_home boolean, highest_isced string, w_math_student_final double, y double")
    wide = wide.select("*", *[F.when(F.lit(k < 3), F.col("y") + k - 2).alias(f"pv{k}math") for k in range(1, 11)]).withColumn("pv1math", F.col("y") + 1).withColumn("pv2math", F.col("y") - 1)
    catalog = spark.createDataFrame([(c, "math", c > 2000) for c in (2000, 2003, 2006, 2009)], "cycle int, scale string, is_linked boolean")
    got = {(r.country, r.cycle): r[3:] for r in score_reports.change_parts(wide, catalog, ["math"]).collect()}
    assert set(got) == {("A", 2009), ("B", 2006)} and got["B", 2006] == (2003, None, None, None, 0.0)
    assert np.allclose(got["A", 2009], (2003, 460 - 475, -0.25 * 510 + 0.25 * 400, 0.625 * 20, 0.8))


def test_percentiles_equal_those_of_sorted_students(spark, students):
    no_fourth_draw = [(*s[:1], "D", *s[2:6], [*s[6][:3], None, s[6][4]], s[7]) for s in students[:30]]
    got = {(r.country, r.measure): r for r in percentile_statistics(_wide(spark, students + no_fourth_draw), ["math"], (10, 50, 90)).collect()}
    assert len(got) == 16 and all(got["D", m].estimate is None and got["D", m].n_students == 30 for m in ("p10", "p50", "p90", "p90-p10"))
    for country in "ABC":
        theta = {p: np.empty((5, 81)) for p in (10, 50, 90)}
        for k in range(5):
            mine = sorted((s[6][k], s[7]) for s in students if s[1] == country and s[6][k] is not None)
            y, w = np.array([m[0] for m in mine]), np.cumsum([m[1] for m in mine], axis=0)
            for p in theta:
                theta[p][k] = y[(w < w[-1] * p / 100).sum(axis=0)]
        for name, values in {**{f"p{p}": t for p, t in theta.items()}, "p90-p10": theta[90] - theta[10]}.items():
            r = got[country, name]
            assert np.allclose((r.estimate, r.sampling_variance, r.imputation_variance), _pooled(values)) and r.n_students == 120
