"""Imputation invariants: observed cells kept, gaps filled from observed values, repeatable."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from wavelake.operators import impute, mice
from wavelake.plans import imputation, jobs


def _made_up_group(seed: int = 0, n: int = 120) -> pd.DataFrame:
    # Made-up students for the test: scores related to an index, with gaps.
    rng = np.random.default_rng(seed)
    escs = rng.normal(size=n)
    score = 500 + 40 * escs + rng.normal(scale=20, size=n)
    sex = rng.choice(["Female", "Male"], size=n).astype(object)
    flag = rng.random(n) < 0.7
    df = pd.DataFrame({"student_uid": [f"u{i:04d}" for i in range(n)], "i": 1, "math": score, "escs": escs, "sex": sex, "speaks_test_language_at_home": flag.astype(object)})
    for col, share in (("math", 0.3), ("escs", 0.2), ("sex", 0.1), ("speaks_test_language_at_home", 0.15)):
        mask = rng.random(n) < share
        df.loc[mask, col] = None
    return df


KINDS = {"math": "number", "escs": "number", "sex": "category", "speaks_test_language_at_home": "boolean"}


def _impute(spark, pdf: pd.DataFrame, plans: dict[str, list[str]] | None = None, **options) -> pd.DataFrame:
    """Impute a group, or one for each value of a column ``country``. ``plans`` are the chosen columns by economy."""
    columns = [c for c in pdf if c in KINDS]
    plans = plans or {"A": columns}
    pdf = pdf.assign(cycle=2003, country=pdf.get("country", "A"), economy=pdf.get("economy", "A"), region=None)
    kinds = {"number": "double", "category": "string", "boolean": "boolean"}
    names = ["student_uid", "i", "cycle", "country", "economy", "region", *columns]
    schema = "student_uid string, i int, cycle int, country string, economy string, region string, " + ", ".join(f"{c} {kinds[KINDS[c]]}" for c in columns)
    values = pdf[names].astype(object).where(pdf[names].notna(), None)
    rows = spark.createDataFrame(list(values.itertuples(index=False, name=None)), schema)
    places = [(2003, country, economy, None, chosen) for country in pdf.country.unique() for economy, chosen in plans.items()]
    plan = spark.createDataFrame(places, "cycle int, country string, economy string, region string, imputed array<string>")
    rows = rows.repartition(options.pop("partitions", 2))
    return impute.impute_groups(rows, plan, columns, **options).toPandas().set_index("student_uid").loc[pdf.student_uid].reset_index()


def test_observed_unchanged_and_gaps_filled_from_observed(spark):
    pdf = _made_up_group()
    out = _impute(spark, pdf)
    for c in KINDS:
        observed = pdf[c].notna()
        assert out.loc[observed, c].tolist() == pdf.loc[observed, c].tolist()
        assert out[c].notna().all()
        assert set(out.loc[~observed, c]) <= set(pdf.loc[observed, c])
    assert set(out["speaks_test_language_at_home"]) <= {True, False}


def test_repeatable_for_a_seed(spark):
    pdf = _made_up_group()
    first = _impute(spark, pdf, seed=7)
    pd.testing.assert_frame_equal(first, _impute(spark, pdf, seed=7, partitions=5))
    assert (first.math != _impute(spark, pdf, seed=8).math).any()


def test_all_missing_column_stays_missing(spark):
    pdf = _made_up_group()
    pdf["escs"] = None
    out = _impute(spark, pdf)
    assert out["escs"].isna().all() and out["math"].notna().all()


def test_single_row_group(spark):
    assert len(_impute(spark, _made_up_group(n=1))) == 1


def test_coefficients_from_sums_of_parts_are_those_of_all_rows():
    pdf = _made_up_group(n=500)[["math", "escs"]].astype(float)
    known = pdf.dropna()
    equations = mice.Equations({c: (known[c].mean(), known[c].std(ddof=0)) for c in known}, {})
    sums = sum(equations.cross_products(part, np.arange(len(part))) for part in (known[:100], known[100:]))
    best = equations.solve(sums, np.random.default_rng(0))[equations.width : -1, equations.places["math"]]
    assert np.allclose(best[[0, 2], 0], [0, known.corr().iloc[0, 1]], atol=1e-4)


def test_less_bias_than_complete_cases_in_a_group_of_many_parts(spark):
    # Made-up data where missingness depends on the index: complete cases are biased.
    rng = np.random.default_rng(3)
    n = 30_000
    escs = rng.normal(size=n)
    score = 500 + 50 * escs + rng.normal(scale=10, size=n)
    df = pd.DataFrame({"student_uid": [str(i) for i in range(n)], "i": 1, "math": score, "escs": escs})
    df.loc[(escs > 0.3) & (rng.random(n) < 0.7), "math"] = np.nan
    out = _impute(spark, df, part_rows=8_000)
    gaps = df.math.isna()
    assert abs(out.math.mean() - score.mean()) < abs(df.math.mean() - score.mean()) / 20
    assert abs(out.math[gaps].std() - score[gaps].std()) < 1.5 and np.corrcoef(out.math[gaps], escs[gaps])[0, 1] > 0.9
    assert set(out.math[gaps]) <= set(df.math.dropna()) and (out._status == "ok").all()


def test_each_row_follows_the_plan_of_its_economy(spark):
    pdf = _made_up_group(n=200)
    pdf["economy"] = ["A", "B"] * 100
    out = _impute(spark, pdf, {"A": ["math", "escs"], "B": ["math", "sex"]})
    a, b = out[pdf.economy == "A"], out[pdf.economy == "B"]
    assert a[["math", "escs"]].notna().all().all() and b[["math", "sex"]].notna().all().all()
    assert a.sex.isna().sum() == pdf.sex[pdf.economy == "A"].isna().sum() > 0
    assert b.escs.isna().sum() == pdf.escs[pdf.economy == "B"].isna().sum() > 0


def test_failed_group_stays_unimputed_as_a_whole(spark):
    pdf = pd.concat([_made_up_group(n=300).assign(country=c) for c in ("A", "B")], ignore_index=True)
    pdf["student_uid"] = pdf.country + pdf.student_uid
    pdf.loc[5, "escs"] = float("inf")
    out = _impute(spark, pdf, part_rows=50)
    bad, good = out[pdf.country == "A"], out[pdf.country == "B"]
    assert (bad._status == "failed").all() and bad._message.str.contains("finite").all()
    assert (bad[list(KINDS)].isna() == pdf.loc[pdf.country == "A", list(KINDS)].isna()).all().all()
    assert (good._status == "ok").all() and good[list(KINDS)].notna().all().all()


def test_plan_threshold_in_whole_percent(spark):
    cov = spark.createDataFrame(
        [(2003, "A", "A", "A", 0.50, 0.49)], "cycle int, country string, economy string, region string, escs double, age double"
    )
    for c in ("grade_lead", "sex", "immigrant_generation", "speaks_test_language_at_home", "mothers_isced", "fathers_isced", "highest_isei"):
        cov = cov.withColumn(c, __import__("pyspark.sql.functions", fromlist=["lit"]).lit(1.0))
    plan = impute.imputation_plan(cov, cov.select("cycle", "country", "economy", "region"), 50).collect()[0]
    assert "escs" in plan["imputed"] and "age" in plan["skipped"]
    assert plan["imputed"] == sorted(plan["imputed"])


def test_large_group_is_many_parts_with_the_same_laws(spark):
    # Made-up group in which one row alone has an index value, imputed in parts of 40 rows.
    pdf = _made_up_group(n=400)
    pdf["escs"] = [0.5 if i == 17 else None for i in range(len(pdf))]
    parts = _impute(spark, pdf[["student_uid", "i", "math", "escs", "sex"]], shared_values=50, part_rows=40).set_index("student_uid")
    assert len(parts) == 400 and parts[["math", "escs", "sex"]].notna().all().all() and (parts._status == "ok").all()
    known = pdf.set_index("student_uid")
    seen = known.math.notna()
    assert (parts.math[known.index][seen] == known.math[seen].astype(float)).all()
    assert set(parts.math) <= set(known.math.dropna()) and set(parts.escs) == {0.5}


@pytest.fixture(scope="module")
def imputed(spark, small):
    from wavelake.plans import jobs

    s = jobs.survey(spark, small)
    return s, s.imputed, s.long


def test_imputed_layout_keys_and_observed_cells(imputed):
    from pyspark.sql import functions as F

    _, imp, long = imputed
    assert imp.count() == long.count()
    joined = imp.alias("a").join(long.alias("b"), ["student_uid", "i"])
    for c in ("math", "escs", "age", "sex"):
        changed = joined.where(F.col(f"b.{c}").isNotNull() & ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).count()
        assert changed == 0, c


def test_imputation_does_not_depend_on_partitioning(spark, imputed):
    from wavelake.plans import imputation

    s, _, _ = imputed
    rows = imputation._model_rows(s)
    model = [c for c in imputation.MODEL_COLUMNS]
    a = impute.impute_groups(rows, imputation.plan_table(s), model, key="record_key").select("record_key", "i", "math", "escs", "sex")
    b = impute.impute_groups(rows.repartition(3), imputation.plan_table(s), model, key="record_key").select("record_key", "i", "math", "escs", "sex")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_every_group_reported_once(imputed):
    s, _, _ = imputed
    status = s.impute_status
    assert status.count() == status.select("cycle", "country", "region").distinct().count()


def test_donor_draws_match_brute_force_quantiles(spark):
    # Made-up donors and recipients; the draw is the donors' linear quantile at u.
    rng = np.random.default_rng(11)
    donors = [(float(v),) for v in rng.integers(0, 400, size=500)]
    recipients = [(f"r{i}", i % 3) for i in range(60)]
    d = spark.createDataFrame(donors, "x double")
    rc = spark.createDataFrame(recipients, "student_uid string, bin int")
    bins = ((None, 30.0), (30.0, 119.0), (119.0, None))
    got = impute.donor_bin_draws(rc, d, "x", bins, spread=8).select("student_uid", "bin", "x_drawn").collect()
    from wavelake.functions import repeatable_uniform
    from pyspark.sql import functions as F

    us = {r["student_uid"]: r["u"] for r in rc.select("student_uid", repeatable_uniform(1, F.lit("donor-bin"), F.col("student_uid")).alias("u")).collect()}
    values = np.array([v for (v,) in donors])
    members = [np.sort(values[values <= 30]), np.sort(values[(values > 30) & (values <= 119)]), np.sort(values[values > 119])]
    for row in got:
        arr = members[row["bin"]]
        h = (len(arr) - 1) * us[row["student_uid"]]
        lo, hi = int(np.floor(h)), int(np.ceil(h))
        assert abs(row["x_drawn"] - (arr[lo] + (h - lo) * (arr[hi] - arr[lo]))) < 1e-9


def test_replicate_weights_are_those_of_the_student_and_not_stored_for_each_draw(spark, small):
    s = jobs.survey(spark, small)
    assert not [c for c in s.keyed_imputed.columns if c.startswith("w_student_r")]
    whole = imputation.with_replicate_weights(s.keyed_imputed, s.keyed_wide).select("record_key", "w_student_r1", "w_student_r80")
    own = s.keyed_wide.select("record_key", "w_literacy_student_r1", "w_literacy_student_r80")
    assert whole.count() == s.long.count() and whole.distinct().exceptAll(own).isEmpty()


def test_imputation_needs_no_stored_wide_rows(spark, small):
    s = jobs.survey(spark, small)
    read = [*imputation._model_rows(s).inputFiles(), *imputation.plan_table(s).inputFiles()]
    assert read and not any("/wide/" in file for file in read)
