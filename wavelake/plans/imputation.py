"""Imputation jobs: plan, impute per group, re-derive, and check against the other layouts.

The imputed layout keeps one weight set (the literacy weights, renamed
``w_student_final``, ``w_student_r{k}`` and ``f``); the replicate weights are joined
where they are needed. The rest is built from three parts:
the Python imputation (keys and model columns only), the student attributes (joined
on ``record_key``, one row per student, so the join moves the narrow side of each
pair), and the re-derived covariates. None of them needs the wide layout to be stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake import presets
from wavelake.operators import education, impute, reshape, stats
from wavelake.plans import harmonize, jobs
from wavelake.plans.layouts import Survey, materialize

SCALES_IN_LONG = ("literacy", "literacy_retrieve", "math", "math_content_shape", "math_content_change", "science", "science_explain")
MODEL_COLUMNS = (
    "literacy",
    "math",
    "math_content_shape",
    "math_content_change",
    "science",
    *presets.IMPUTATION_COVARIATES,
)
IMPUTED_OUTPUT = (
    "student_uid",
    "i",
    "literacy",
    "literacy_retrieve",
    "math",
    "math_content_shape",
    "math_content_change",
    "science",
    "science_explain",
    "grade_lead",
    "age",
    "sex",
    "immigrant_generation",
    "speaks_test_language_at_home",
    "mothers_isced",
    "fathers_isced",
    "highest_isei",
    "escs",
)


def plan_table(s: Survey, quality: int = 50) -> DataFrame:
    populated = s.students.select("cycle", "country", "economy", "region").distinct()
    return impute.imputation_plan(s.coverage, populated, quality)


def _model_rows(s: Survey) -> DataFrame:
    scales = [c for c in SCALES_IN_LONG if c in s.scales]
    cols = ["record_key", "i", "cycle", "country", "economy", "region", *scales, *presets.IMPUTATION_COVARIATES]
    scores = [f"pv{k}{scale}" for scale in scales for k in range(1, presets.MAX_PLAUSIBLE_VALUES + 1)]
    students = s.measured_students(scales).select(*[c for c in cols if c not in ("i", *scales)], *scores)
    return reshape.pivot_plausible_values(students, scales).select(*cols)


def imputed_rows(s: Survey) -> DataFrame:
    """Imputation output per (student, draw) with each group's status (materialized)."""
    model = [c for c in MODEL_COLUMNS if c in s.scales or c in presets.IMPUTATION_COVARIATES]

    def build() -> DataFrame:
        # Sorted by area, so that a task sums few areas; a large one is still dealt over many tasks.
        ordered = lambda: _model_rows(s).repartitionByRange(*impute.GROUP_KEYS, "record_key").sortWithinPartitions(*impute.GROUP_KEYS)
        return impute.impute_groups(materialize(s.spark, s.layout_path("model_rows"), ordered), plan_table(s), model, key="record_key")

    return materialize(s.spark, s.layout_path("imputed_rows"), build)


def imputed_layout(s: Survey) -> DataFrame:
    """The imputed long layout with re-derived covariates and the final literacy weight."""
    rows = imputed_rows(s).drop("_status", "_message", "cycle", "country", "economy", "region")
    attrs = s.students.select(
        "record_key",
        *harmonize.KEY_COLUMNS,
        F.col("w_literacy_student_final").alias("w_student_final"),
        F.col("f_literacy").alias("f"),
    )
    joined = attrs.join(rows, "record_key")
    rederived = impute.rederive(joined, education.years_by_level(s.lookups), harmonize.donor_medians(jobs.students(s.spark, s.folder)))
    cols = [
        "record_key",
        *harmonize.KEY_COLUMNS,
        "i",
        *harmonize.COVARIATE_COLUMNS,
        *[c for c in SCALES_IN_LONG if c in s.scales],
        "w_student_final",
        "f",
    ]
    return rederived.select(*cols)


def with_replicate_weights(imputed: DataFrame, wide: DataFrame) -> DataFrame:
    """``imputed`` rows with the replicate literacy weights of their students in ``wide``, by ``record_key``."""
    names = [f"w_student_r{r}" for r in range(1, presets.REPLICATES + 1)]
    weights = wide.select("record_key", *[F.col(f"w_literacy_student_r{r}").alias(name) for r, name in enumerate(names, 1)])
    own = [c for c in imputed.columns if c != "f"]
    # Students are looked up in memory, so that their draws are not sorted.
    return imputed.join(weights.hint("shuffle_hash"), "record_key").select(*own, *names, "f")


def status_layout(s: Survey) -> DataFrame:
    rows = imputed_rows(s)
    return rows.groupBy(*impute.GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.when(F.bool_or(F.col("_status") == "failed"), "failed").otherwise("ok").alias("status"),
        F.first("_message", ignorenulls=True).alias("message"),
    )


def imputation_plan(spark: SparkSession, folder: str, quality: int = 50) -> DataFrame:
    """Per cycle and area: columns to impute and columns skipped for low coverage."""
    return plan_table(jobs.survey(spark, folder), quality)


def impute_chained(spark: SparkSession, folder: str) -> DataFrame:
    """One chained-equation imputation per (cycle, country, region) of the long layout."""
    s = jobs.survey(spark, folder)
    return s.keyed_imputed.select(*IMPUTED_OUTPUT)


def impute_isolated(spark: SparkSession, folder: str) -> DataFrame:
    """Status of each group's imputation; a failed group's rows are kept unimputed."""
    return jobs.survey(spark, folder).impute_status.select("cycle", "country", "region", "rows", "status", "message")


def rederive_covariates(spark: SparkSession, folder: str) -> DataFrame:
    """Covariates derived from imputed ones, recomputed on the imputed layout."""
    return jobs.survey(spark, folder).keyed_imputed.select(
        "student_uid", "i", "grade_lag", "highest_isced", "parental_education", "parental_education_by_country"
    )


def imputation_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, row ratio, weighted mean and quantiles of escs per layout and area."""
    s = jobs.survey(spark, folder)
    keys = ["cycle", "country", "region"]
    layouts = {
        "wide": s.wide.select(*keys, "escs", F.col("w_literacy_student_final").alias("_w")),
        "long": s.long_of(["math"], [*keys, "escs", "w_literacy_student_final"]).select(*keys, "escs", F.col("w_literacy_student_final").alias("_w")),
        "imputed": s.keyed_imputed.select(*keys, "escs", F.col("w_student_final").alias("_w")),
    }
    wide_rows = s.wide.groupBy(*keys).agg(F.count(F.lit(1)).alias("_wide_rows"))
    out = None
    for name, df in layouts.items():
        counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
        means = stats.weighted_mean(df, keys, "escs", "_w").select(*keys, F.col("mean").alias("mean_escs"))
        qs = df.where(F.col("escs").isNotNull()).groupBy(*keys).agg(F.percentile("escs", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9))).alias("_q"))
        part = (
            counts.join(means, [counts[k].eqNullSafe(means[k]) for k in keys], "left")
            .select(*[counts[k] for k in keys], "rows", "mean_escs")
        )
        part = part.join(qs, [part[k].eqNullSafe(qs[k]) for k in keys], "left").select(*[part[k] for k in keys], "rows", "mean_escs", "_q")
        part = part.join(wide_rows, [part[k].eqNullSafe(wide_rows[k]) for k in keys], "left").select(
            F.lit(name).alias("layout"),
            *[part[k] for k in keys],
            "rows",
            (F.col("rows") / F.col("_wide_rows")).alias("row_ratio"),
            "mean_escs",
            F.col("_q")[0].alias("q10"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q90"),
        )
        out = part if out is None else out.unionByName(part)
    return out
