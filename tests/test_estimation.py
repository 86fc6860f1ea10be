"""Replicate-weight regression and pooling against a NumPy computation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from wavelake import presets
from wavelake.plans import estimation


def _made_up_rows(spark, n=60):
    # Made-up scores, an index and 81 weight sets for two imputations.
    rng = np.random.default_rng(5)
    rows = []
    for i in (1, 2):
        for k in range(n):
            x = float(rng.normal())
            y = float(500 + 30 * x + rng.normal(scale=15))
            w = [float(1 + k % 3)] + [float((1 + k % 3) * (0.5 if (k + r) % 2 else 1.5)) for r in range(1, 81)]
            rows.append((2022, "A", i, y, x, *w))
    cols = "cycle int, country string, i int, math double, escs double, w_math_student_final double, " + ", ".join(f"w_math_student_r{r} double" for r in range(1, 81))
    return spark.createDataFrame(rows, cols), rows


def _numpy_fit(rows, i, r):
    sel = [row for row in rows if row[2] == i]
    y = np.array([row[3] for row in sel])
    x = np.column_stack([np.ones(len(sel)), [row[4] for row in sel]])
    w = np.array([row[5 + r] for row in sel])
    return np.linalg.solve(x.T @ (w[:, None] * x), x.T @ (w * y))


def test_closed_form_matches_numpy(spark):
    df, rows = _made_up_rows(spark)
    fits = estimation.replicate_fits(df, ["cycle", "country"], "math", ["escs"], "math")
    got = {(r["i"], r["replicate"], r["term"]): r["estimate"] for r in fits.collect()}
    for i in (1, 2):
        for r in (0, 1, 40, 80):
            b = _numpy_fit(rows, i, r)
            assert abs(got[(i, r, "intercept")] - b[0]) < 1e-8 and abs(got[(i, r, "escs")] - b[1]) < 1e-8


def test_batch_solver_matches_closed_form(spark):
    df, _ = _made_up_rows(spark)
    df = df.withColumn("escs2", F.col("escs") * F.col("escs"))
    three = estimation.replicate_fits(df, ["cycle", "country"], "math", ["escs", "escs2"], "math")
    assert three.where("term = 'escs2'").count() == 2 * 81
    two = estimation.replicate_fits(df.withColumn("escs2", F.lit(0.0)), ["cycle", "country"], "math", ["escs", "escs2"], "math")
    assert two.where(F.col("estimate").isNull()).count() == 3 * 2 * 81


def test_pool_follows_fay_and_rubin(spark):
    df, rows = _made_up_rows(spark)
    fits = estimation.replicate_fits(df, ["cycle", "country"], "math", ["escs"], "math")
    pooled = {r["term"]: r for r in estimation.pool(fits, ["cycle", "country"]).collect()}
    thetas, us = [], []
    for i in (1, 2):
        t0 = _numpy_fit(rows, i, 0)[1]
        reps = [_numpy_fit(rows, i, r)[1] for r in range(1, 81)]
        thetas.append(t0)
        us.append(sum((t - t0) ** 2 for t in reps) / (presets.REPLICATES * (1 - presets.FAY_FACTOR) ** 2))
    est = np.mean(thetas)
    total = np.mean(us) + 1.5 * np.var(thetas, ddof=1)
    row = pooled["escs"]
    assert row["m"] == 2
    assert abs(row["estimate"] - est) < 1e-8 and abs(row["total_variance"] - total) < 1e-6
    assert abs(row["ci_high"] - (est + 1.959964 * np.sqrt(total))) < 1e-6


def test_share_of_variance_between_schools(spark):
    # Made-up scores: two schools apart by 100 points, one country with a single school, one with equal scores.
    rng = np.random.default_rng(4)
    rows = [(2015, "A", f"s{i % 2}", float(1 + i % 3), 450.0 + 100 * (i % 2) + float(rng.normal(0, 30))) for i in range(60)]
    rows += [(2015, "B", "t", 1.0, 480.0), (2015, "B", "t", 1.0, 520.0), (2015, "C", "u", 1.0, 500.1), (2015, "C", "v", 3.0, 500.1), (2015, "A", None, 1.0, 0.0)]
    wide = spark.createDataFrame(rows, "cycle int, country string, school_uid string, w double, y double")
    none = F.lit(None).cast("double")
    wide = wide.select("*", F.col("w").alias("w_math_student_final"), *[(F.col("y") if k < 3 else none).alias(f"pv{k}math") for k in range(1, 11)])
    got = {r.country: r for r in estimation.school_variance(wide, ("math",)).collect()}
    w, y, s = (np.array([r[i] for r in rows[:60]]) for i in (3, 4, 2))
    mean = (w * y).sum() / w.sum()
    by_school = np.array([(w * y)[s == x].sum() / w[s == x].sum() for x in s])
    total, between = (w * (y - mean) ** 2).sum() / w.sum(), (w * (by_school - mean) ** 2).sum() / w.sum()
    assert abs(got["A"].total_variance - total) < 1e-6 and abs(got["A"].between_share - between / total) < 1e-9
    assert (got["A"].schools, got["A"].n_students) == (2, 60)
    assert (got["B"].between_variance, got["B"].between_share, got["B"].total_variance) == (0, 0, 400)
    assert (got["C"].total_variance, got["C"].between_share) == (0, None)


def test_score_sums_match_a_plain_computation(spark):
    # Made-up students; some lack a score, a weight or a country.
    rng = np.random.default_rng(3)
    scores, weights = [f"pv{k}math" for k in range(1, 11)], ["w_math_student_final", *[f"w_math_student_r{r}" for r in range(1, 81)]]
    rows = [(2000 + 3 * (n % 2), ("A", None)[n % 3 == 0], *[None if rng.random() < 0.3 else float(rng.integers(1, 600)) for _ in range(91)]) for n in range(40)]
    wide = spark.createDataFrame(rows, "cycle int, country string, " + ", ".join(f"{c} double" for c in (*scores, *weights))).repartition(3)
    sums = estimation.score_sums(wide, "country", [{"scale": "math", "domain": "math"}])
    assert "MapInArrow" in sums._jdf.queryExecution().executedPlan().toString()  # students are summed before anything is shuffled
    got = {(x.cycle, x.area, x.k): x for x in sums.collect()}
    assert len(got) == 40
    for (cycle, area, k), found in got.items():
        own = [x for x in rows if x[:2] == (cycle, area) and x[1 + k] is not None]
        assert found.scale == "math" and found._n == sum(x[12] is not None for x in own)
        for r in range(81):
            assert np.isclose(found[f"_sx{r}"], sum(x[1 + k] * x[12 + r] for x in own if x[12 + r] is not None))
            assert np.isclose(found[f"_sw{r}"], sum(x[12 + r] for x in own if x[12 + r] is not None))
