"""Estimation with replicate weights and plausible values / imputations.

Weighted least squares per (group, imputation, replicate) reduces to sums: the
cross-products XᵀWX and XᵀWy. The 81 weight sets are exploded inside the scan's
pipeline and summed with partial aggregation, so only one small row per (group,
imputation, replicate) is shuffled; the tiny normal equations are then solved per
row. Variances follow Fay's balanced repeated replication (factor 0.5, 80
replicates) and Rubin's rules for combining imputations.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavelake import presets
from wavelake.operators.design import Term, absent_terms, model_terms, variables
from wavelake.plans import jobs

Z_95 = 1.959964
BRR_DENOMINATOR = presets.REPLICATES * (1 - presets.FAY_FACTOR) ** 2
#: Scores are centred on about their mean before squaring, for precision.
SCORE_CENTRE = 500.0
#: Smallest eigenvalue of the normal equations, with terms of unit length, that has a single solution.
SINGULAR = 1e-10


def _weights_array(domain: str) -> F.Column:
    return F.array(
        F.col(f"w_{domain}_student_final"), *[F.col(f"w_{domain}_student_r{r}") for r in range(1, presets.REPLICATES + 1)]
    )


def regression_sums(rows: DataFrame, groups: Sequence[str], outcome: str, predictors: Sequence[str], terms: Sequence[Term], domain: str) -> DataFrame:
    """Σ w·xᵢxⱼ and Σ w·xᵢy per (groups, i, replicate), x being the intercept and the ``terms`` of the
    predictors. ``absent`` lists the terms whose levels the group does not have."""
    levels = [j for j, t in enumerate(terms, 1) if t.has_levels is not None]
    base = rows.dropna(subset=[outcome, *variables(predictors)]).select(
        *groups, "i", F.col(outcome).cast("double").alias("_y"), F.lit(1.0).alias("_x0"), *[t.value.alias(f"_x{j}") for j, t in enumerate(terms, 1)],
        *[terms[j - 1].has_levels.alias(f"_has{j}") for j in levels], F.posexplode(_weights_array(domain)).alias("replicate", "_w")
    ).where(F.col("_w").isNotNull())
    k = len(terms) + 1
    aggs = [F.count(F.lit(1)).alias("n"), absent_terms(terms, lambda j: F.bool_or(f"_has{j}"))]
    for a in range(k):
        for b in range(a, k):
            aggs.append(F.sum(F.col("_w") * F.col(f"_x{a}") * F.col(f"_x{b}")).alias(f"_xx{a}_{b}"))
        aggs.append(F.sum(F.col("_w") * F.col(f"_x{a}") * F.col("_y")).alias(f"_xy{a}"))
    return base.groupBy(*groups, "i", "replicate").agg(*aggs)


def _closed_form(sums: DataFrame, groups: Sequence[str], terms: Sequence[str]) -> DataFrame:
    """Solve 1x1 and 2x2 systems as column expressions (no Python)."""
    keys = [*groups, "i", F.col("replicate").cast("int").alias("replicate")]
    if len(terms) == 1:
        beta = [F.try_divide(F.col("_xy0"), F.col("_xx0_0"))]
    else:
        det = F.col("_xx0_0") * F.col("_xx1_1") - F.col("_xx0_1") * F.col("_xx0_1")
        scale = F.abs(F.col("_xx0_0") * F.col("_xx1_1"))
        singular = (det == 0) | (F.abs(det) <= F.lit(1e-12) * scale)
        b0 = (F.col("_xx1_1") * F.col("_xy0") - F.col("_xx0_1") * F.col("_xy1")) / det
        b1 = (F.col("_xx0_0") * F.col("_xy1") - F.col("_xx0_1") * F.col("_xy0")) / det
        beta = [F.when(~singular, b0), F.when(~singular, b1)]
    entries = F.array(*[F.struct(F.lit(t).alias("term"), b.cast("double").alias("estimate")) for t, b in zip(terms, beta)])
    return sums.select(*keys, F.inline(entries), F.col("n").cast("long").alias("n"))


def solve_sums(sums: DataFrame, groups: Sequence[str], terms: Sequence[str]) -> DataFrame:
    """Solve the normal equations of each row; a singular system gives NULL estimates.

    One or two terms are solved in closed form on the JVM; larger systems are solved
    in vectorized NumPy batches (one small k x k system per row).
    """
    k = len(terms)
    if k <= 2:
        return _closed_form(sums, groups, terms)
    schema = T.StructType(
        [sums.schema[g] for g in groups]
        + [T.StructField("i", T.IntegerType()), T.StructField("replicate", T.IntegerType()), T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()), T.StructField("n", T.LongType())]
    )
    names = [f.name for f in schema.fields]

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = len(pdf)
            xtx = np.empty((rows, k, k))
            xty = np.empty((rows, k))
            for a in range(k):
                xty[:, a] = pdf[f"_xy{a}"].to_numpy(dtype=float)
                for b in range(a, k):
                    xtx[:, a, b] = xtx[:, b, a] = pdf[f"_xx{a}_{b}"].to_numpy(dtype=float)
            # Terms of unit length, so that one tolerance fits all units and weights.
            size = np.sqrt(np.einsum("rkk->rk", xtx))
            ok = np.isfinite(size).all(axis=1) & (size > 0).all(axis=1)
            scaled = xtx[ok] / (size[ok][:, :, None] * size[ok][:, None, :])
            ok[ok] = regular = np.linalg.eigvalsh(scaled)[:, 0] > SINGULAR
            beta = np.full((rows, k), np.nan)
            beta[ok] = np.linalg.solve(scaled[regular], (xty[ok] / size[ok])[..., None])[..., 0] / size[ok]
            out = pd.DataFrame({g: np.repeat(pdf[g].to_numpy(), k) for g in groups})
            out["i"] = np.repeat(pdf["i"].to_numpy(dtype=int), k)
            out["replicate"] = np.repeat(pdf["replicate"].to_numpy(dtype=int), k)
            out["term"] = np.tile(np.array(terms, dtype=object), rows)
            est = beta.reshape(-1)
            out["estimate"] = pd.Series(est).where(~np.isnan(est), None)
            out["n"] = np.repeat(pdf["n"].to_numpy(dtype=int), k)
            yield out[names]

    return sums.mapInPandas(solve, schema)


def solve_present(sums: DataFrame, groups: Sequence[str], terms: Sequence[str]) -> DataFrame:
    """``solve_sums`` without the ``absent`` terms of each row; ``n_terms`` counts those that are left."""
    # An absent term has only zeros, so with 1 on its diagonal it leaves the others as they are.
    diagonal = {f"_xx{j}_{j}": F.when(F.array_contains("absent", t), 1.0).otherwise(F.col(f"_xx{j}_{j}")) for j, t in enumerate(terms)}
    ready = sums.withColumns(diagonal | {"n_terms": len(terms) - F.size("absent"), "absent": F.array_join("absent", "\n")})
    fits = solve_sums(ready, [*groups, "n_terms", "absent"], terms)
    return fits.where(~F.array_contains(F.split("absent", "\n"), F.col("term"))).drop("absent")


def replicate_fits(rows: DataFrame, groups: Sequence[str], outcome: str, predictors: Sequence[str], domain: str) -> DataFrame:
    """Coefficients per group, imputation and weight set. Predictors may be categories, and products
    such as ``"escs * sex"``; a level that a group does not have gives it no term."""
    terms = model_terms(rows, predictors, presets.FIRST_LEVELS)
    names = ["intercept", *[t.name for t in terms]]
    sums = regression_sums(rows, groups, outcome, predictors, terms, domain)
    return solve_present(sums, groups, names).drop("n_terms")


def pool(fits: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Combine replicate and imputation estimates (Fay BRR, then Rubin's rules).

    The estimates of an imputation, one per weight set, are gathered in one array, so the
    fits are computed once. A NULL estimate makes the pooled statistics NULL.
    """
    keys = [*groups, "term"]
    replicate = F.col("replicate") > 0
    per_i = fits.groupBy(*keys, "i").agg(
        F.max(F.when(~replicate, F.col("estimate"))).alias("_theta"),
        F.collect_list(F.when(replicate, F.col("estimate"))).alias("_reps"),
        F.bool_or(F.col("estimate").isNull()).cast("int").alias("_null_rep"),
    )
    per_i = per_i.withColumn("_ss", F.aggregate("_reps", F.lit(0.0), lambda total, x: total + (x - F.col("_theta")) ** 2))
    pooled = per_i.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("m"),
        F.avg("_theta").alias("_est"),
        F.avg(F.col("_ss") / F.lit(BRR_DENOMINATOR)).alias("_samp"),
        F.var_samp("_theta").alias("_imp"),
        F.max((F.col("_theta").isNull() | (F.col("_null_rep") == 1)).cast("int")).alias("_bad"),
    )
    ok = F.col("_bad") == 0
    imp = F.when(F.col("m") > 1, F.col("_imp")).otherwise(F.lit(0.0))
    total = F.col("_samp") + (F.lit(1.0) + F.lit(1.0) / F.col("m")) * imp
    se = F.sqrt(total)
    return pooled.select(
        *keys,
        "m",
        F.when(ok, F.col("_est")).alias("estimate"),
        F.when(ok, F.col("_samp")).alias("sampling_variance"),
        F.when(ok, imp).alias("imputation_variance"),
        F.when(ok, total).alias("total_variance"),
        F.when(ok, se).alias("se"),
        F.when(ok, F.col("_est") - Z_95 * se).alias("ci_low"),
        F.when(ok, F.col("_est") + Z_95 * se).alias("ci_high"),
    )


def _imputed_with_weights(spark: SparkSession, folder: str, domain: str) -> DataFrame:
    s = jobs.survey(spark, folder)
    weights = s.keyed_wide.select("record_key", f"w_{domain}_student_final", *[f"w_{domain}_student_r{r}" for r in range(1, presets.REPLICATES + 1)])
    return s.keyed_imputed.drop("w_student_final", "f").join(weights, "record_key")


def replicate_regression(spark: SparkSession, folder: str, outcome: str = "math", predictors: Sequence[str] = ("escs",), domain: str = "math", groups: Sequence[str] = ("cycle", "country")) -> DataFrame:
    """WLS of outcome on predictors per group, imputation and replicate weight (0 = final)."""
    rows = _imputed_with_weights(spark, folder, domain)
    return replicate_fits(rows, list(groups), outcome, list(predictors), domain)


def pool_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled estimates of the default regression per (cycle, country, term)."""
    return pool(replicate_regression(spark, folder), ["cycle", "country"])


def math_escs_gradient(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled slope of math on the socio-economic index per cycle and country."""
    pooled = pool_estimates(spark, folder).where(F.col("term") == "escs")
    return pooled.select("cycle", "country", "m", F.col("estimate").alias("slope"), "se", "ci_low", "ci_high")


def score_sums(wide: DataFrame, level: str, scales: Sequence[Mapping]) -> DataFrame:
    """Per cycle, area, scale and draw ``k``: Σ w·score and Σ w for the final and each replicate weight r,
    as ``_sx{r}`` and ``_sw{r}``, and the students with a score and a final weight, as ``_n``.

    A task multiplies the matrix of its students' scores by that of their weights, so it returns one row
    per area and draw, and these are all that is shuffled.
    """
    sets = range(presets.REPLICATES + 1)
    weights = {d: [f"w_{d}_student_final", *[f"w_{d}_student_r{r}" for r in sets[1:]]] for d in {sc["domain"] for sc in scales}}
    draws = {d: [(sc["scale"], k) for sc in scales if sc["domain"] == d for k in range(1, presets.MAX_PLAUSIBLE_VALUES + 1)] for d in weights}
    needed = [*[w for d in weights for w in weights[d]], *[f"pv{k}{scale}" for d in draws for scale, k in draws[d]]]
    rows = wide.select("cycle", F.col(level).alias("area"), *[F.col(c).cast("double") for c in dict.fromkeys(needed)])
    sums = [f"{name}{r}" for name in ("_sx", "_sw") for r in sets]
    schema = "cycle int, area string, scale string, k int, _n long, " + ", ".join(f"{c} double" for c in sums)

    def matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Values with 0 for NULL, and where there are values."""
        found = [batch.column(c) for c in columns]
        return np.column_stack([c.fill_null(0.0).to_numpy(zero_copy_only=False) for c in found]), np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in found])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple, np.ndarray] = {}
        for batch in batches:
            areas = pd.DataFrame({"cycle": batch.column("cycle").to_pandas(), "area": batch.column("area").to_pandas()}).groupby(["cycle", "area"], dropna=False, sort=False).indices
            for d in weights:
                (w, weighted), (y, scored) = matrix(batch, weights[d]), matrix(batch, [f"pv{k}{scale}" for scale, k in draws[d]])
                for (cycle, area), at in areas.items():
                    own = scored[at].astype(float)
                    found = np.hstack([own.sum(axis=0)[:, None], own.T @ weighted[at, :1], y[at].T @ w[at], own.T @ w[at]])
                    key = (int(cycle), area if isinstance(area, str) else None, d)
                    total[key] = total[key] + found if key in total else found
        for (cycle, area, d), found in total.items():
            there = np.flatnonzero(found[:, 0])
            keys = [pa.array([cycle] * len(there), pa.int32()), pa.array([area] * len(there), pa.string()), pa.array([draws[d][j][0] for j in there], pa.string()), pa.array([draws[d][j][1] for j in there], pa.int32())]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(found[there, 1].astype(np.int64)), *[pa.array(c) for c in found[there, 2:].T]], names=["cycle", "area", "scale", "k", "_n", *sums])

    return rows.mapInArrow(add_up, schema).groupBy("cycle", "area", "scale", "k").agg(*[F.sum(c).alias(c) for c in ("_n", *sums)])


def country_mean_scores(spark: SparkSession, folder: str, level: str = "country") -> DataFrame:
    """Mean score per cycle, area and scale over plausible values, with BRR and between-draw variance.

    Expressions are built as SQL text, which keeps planning cheap.
    """
    s = jobs.survey(spark, folder)
    per_k = score_sums(s.wide, level, jobs.harmonize.scale_rows(s.lookups))
    theta = [f"try_divide(_sx{r}, _sw{r})" for r in range(presets.REPLICATES + 1)]
    ss = " + ".join(f"pow({t} - {theta[0]}, 2)" for t in theta[1:])
    per_k = per_k.selectExpr(
        "cycle", "area", "scale", "k", f"{theta[0]} AS _t0", f"({ss}) / {BRR_DENOMINATOR} AS _u", "CASE WHEN k = 1 THEN _n END AS _n1"
    )
    m = F.when(F.col("cycle") >= 2015, F.lit(10)).otherwise(F.lit(5))
    out = per_k.groupBy("cycle", "area", "scale").agg(
        F.avg("_t0").alias("estimate"), F.avg("_u").alias("sampling_variance"), F.var_samp("_t0").alias("imputation_variance"), F.max("_n1").alias("n_students")
    )
    out = out.where(F.col("n_students") > 0).withColumn("m", m.cast("int"))
    total = F.col("sampling_variance") + (F.lit(1.0) + F.lit(1.0) / F.col("m")) * F.col("imputation_variance")
    return out.select(
        "cycle", "area", "scale", "m", F.col("n_students").cast("long").alias("n_students"), "estimate", "sampling_variance", "imputation_variance", total.alias("total_variance"), F.sqrt(total).alias("se")
    )


def score_changes(means: DataFrame, catalog: DataFrame) -> DataFrame:
    """Change of each area's mean score on a scale since the last cycle that had one.

    ``means`` has the rows of ``country_mean_scores``, ``catalog`` those of the scale catalogue. Only
    cycles in which the scale is linked to the others are compared; a cycle that the area missed
    is passed over. Both tables have one row per area, scale and cycle, however many students.
    """
    linked = catalog.where("is_linked").select("cycle", "scale")
    known = means.join(linked, ["cycle", "scale"]).where("area IS NOT NULL AND estimate IS NOT NULL")
    earlier = F.lag(F.struct("cycle", "estimate", "se")).over(Window.partitionBy("area", "scale").orderBy("cycle"))
    change = F.col("estimate") - F.col("earlier.estimate")
    se = F.sqrt(F.col("se") ** 2 + F.col("earlier.se") ** 2)
    compared = known.withColumn("earlier", earlier).where("earlier IS NOT NULL")
    compared = compared.select("area", "scale", "cycle", F.col("earlier.cycle").alias("previous_cycle"), change.alias("change"), se.alias("se"))
    return compared.withColumns({"ci_low": F.col("change") - Z_95 * F.col("se"), "ci_high": F.col("change") + Z_95 * F.col("se")})


def score_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Change of each country's mean scores since its previous comparable cycle."""
    return score_changes(country_mean_scores(spark, folder), jobs.domain_catalog(spark, folder))


def school_variance(wide: DataFrame, domains: tuple[str, ...] = ("literacy", "math", "science")) -> DataFrame:
    """Share of the score variance between schools, per cycle, country and domain.

    Students with a school, a positive weight and a score count. Each draw is one row, summed by
    school before anything is shuffled; the results are means over the draws.
    """
    draws = [
        F.struct(F.lit(d).alias("domain"), F.lit(k).alias("k"), F.col(f"w_{d}_student_final").cast("double").alias("w"), (F.col(f"pv{k}{d}").cast("double") - SCORE_CENTRE).alias("y"))
        for d in domains
        for k in range(1, 11)
    ]
    rows = wide.where("school_uid IS NOT NULL").select("cycle", "country", "school_uid", F.inline(F.array(*draws))).where("w > 0 AND y IS NOT NULL")
    groups = ["cycle", "country", "domain"]
    used = wide.where("school_uid IS NOT NULL").select(
        "cycle", "country", "school_uid", F.explode(F.array(*[F.when((F.col(f"w_{d}_student_final") > 0) & F.coalesce(*[F.col(f"pv{k}{d}") for k in range(1, 11)]).isNotNull(), d) for d in domains])).alias("domain")
    ).where("domain IS NOT NULL").groupBy(*groups, "school_uid").count().groupBy(*groups).agg(F.count("*").alias("schools"), F.sum("count").alias("n_students"))
    schools = rows.groupBy(*groups, "k", "school_uid").agg(
        F.sum("w").alias("w"), F.sum(F.col("w") * F.col("y")).alias("wy"), F.sum(F.col("w") * F.col("y") ** 2).alias("wyy"), F.min("y").alias("low"), F.max("y").alias("high")
    )
    mean = F.sum("wy") / F.sum("w")
    draw = schools.groupBy(*groups, "k").agg(
        F.when(F.min("low") == F.max("high"), 0.0).otherwise(F.sum("wyy") / F.sum("w") - mean**2).alias("total"),
        F.when((F.count("*") == 1) | (F.min("low") == F.max("high")), 0.0).otherwise(F.greatest(F.sum(F.col("wy") ** 2 / F.col("w")) / F.sum("w") - mean**2, F.lit(0.0))).alias("between"),
    )
    share = F.when(F.col("total") > 0, F.least(F.col("between") / F.col("total"), F.lit(1.0)))
    means = draw.groupBy(*groups).agg(F.avg("total").alias("total_variance"), F.avg("between").alias("between_variance"), F.avg(share).alias("between_share"))
    same = (used["cycle"] == means["cycle"]) & used["country"].eqNullSafe(means["country"]) & (used["domain"] == means["domain"])
    return used.join(means, same).select(*[used[c] for c in groups], "schools", "n_students", "total_variance", "between_variance", "between_share")


def school_level_variance(spark: SparkSession, folder: str) -> DataFrame:
    """How much it matters for scores which school a student attends."""
    return school_variance(jobs.survey(spark, folder).wide)
