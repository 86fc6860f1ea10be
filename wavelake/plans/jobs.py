"""Survey jobs: each takes a Spark session and a survey folder and returns a DataFrame.

A survey folder holds the raw deliveries (``wave_2000``, ``wave_records``), the
re-issued indices (``index_trend``) and the lookup sheets. Jobs read the survey's
materialized layouts (see ``layouts.Survey``), so the harmonization runs once per
source and code version, and each job plans against pruned Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.functions import ordinal_max
from wavelake.operators import (
    areas,
    calibration,
    catalog,
    checks,
    coverage as cov,
    demographics,
    education,
    grade,
    identifiers,
    occupation,
    origins,
    reshape,
    sampling,
    sentinels,
    stats,
)
from wavelake.plans import harmonize
from wavelake.plans.layouts import materialize, Survey
from wavelake.sources import tables
from wavelake.sources.waves import select_aliased as _select_aliased
from wavelake.sources.waves import read_deliveries, stack_waves as _stack_waves

RAW_KEYS = ("cycle", "economy_iso", "school_oid", "student_oid")


def survey(spark: SparkSession, folder: str) -> Survey:
    return Survey.open(spark, folder)


def students(spark: SparkSession, folder: str) -> DataFrame:
    """One narrow record per student with row-wise covariates (raw items kept)."""
    s = survey(spark, folder)
    return harmonize.add_covariates(harmonize.one_per_student(s.records))


# Raw records: one row per delivered record, repeats kept.


def select_aliased(spark: SparkSession, folder: str) -> DataFrame:
    parts = [_select_aliased(df, cycles) for df, cycles in read_deliveries(spark, folder).values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stack_waves(spark: SparkSession, folder: str) -> DataFrame:
    return _stack_waves(read_deliveries(spark, folder))


def resolve_country(spark: SparkSession, folder: str) -> DataFrame:
    r = survey(spark, folder).records
    return r.select("cycle", "nth_cycle", "economy_iso", "country_iso", "country", "economy", "school_oid", "student_oid")


def normalize_ids(spark: SparkSession, folder: str) -> DataFrame:
    r = survey(spark, folder).records
    return r.select(*RAW_KEYS, "stratum_id", "school_id", "student_id", "stratum")


def resolve_subnation(spark: SparkSession, folder: str) -> DataFrame:
    return survey(spark, folder).records.select("cycle", "country_iso", "subnatio", "stratum", "subnation")


def harmonize_regions(spark: SparkSession, folder: str) -> DataFrame:
    s = survey(spark, folder)
    r = identifiers.harmonize_regions(s.records.drop("region"), s.lookups)
    return r.select("cycle", "subnation", "stratum", "lang_of_test", "region")


def _rule_regions(spark: SparkSession, folder: str) -> DataFrame:
    s = survey(spark, folder)
    return identifiers.harmonize_regions(s.records.select("cycle", "country_iso", "country", "economy", "subnation", "stratum", "lang_of_test"), s.lookups)


def region_fallback(spark: SparkSession, folder: str) -> DataFrame:
    return survey(spark, folder).records.select("cycle", "country_iso", "country", "economy", "region")


def count_distinct_with_null(spark: SparkSession, folder: str) -> DataFrame:
    return identifiers.region_counts(_rule_regions(spark, folder))


def build_uids(spark: SparkSession, folder: str) -> DataFrame:
    return survey(spark, folder).records.select(
        "cycle", "region_iso", "country_uid", "economy_uid", "region_uid", "stratum_uid", "school_uid", "student_uid"
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_unique(survey(spark, folder).records)


def rescale_by_wave(spark: SparkSession, folder: str) -> DataFrame:
    r = survey(spark, folder).records
    return r.select(*RAW_KEYS, demographics.rescaled_age().alias("age"))


def relabel_levels(spark: SparkSession, folder: str) -> DataFrame:
    r = survey(spark, folder).records
    return r.select(*RAW_KEYS, demographics.relabeled_sex().alias("sex"), demographics.relabeled_immigration().alias("immigrant_generation"))


def immigrant_generation(spark: SparkSession, folder: str) -> DataFrame:
    r = survey(spark, folder).records.where(F.col("cycle") == 2000)
    return r.select(*RAW_KEYS, demographics.derived_generation().alias("immigrant_generation"))


def recode_boolean(spark: SparkSession, folder: str) -> DataFrame:
    r = survey(spark, folder).records
    return r.select(*RAW_KEYS, demographics.speaks_test_language().alias("speaks_test_language_at_home"))


def decode_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    r = survey(spark, folder).records
    return r.select(*RAW_KEYS, education.decoded_isced("misced").alias("mothers_isced"), education.decoded_isced("fisced").alias("fathers_isced"))


def ordinal_max_levels(spark: SparkSession, folder: str) -> DataFrame:
    r = survey(spark, folder).records
    m, f = education.decoded_isced("misced"), education.decoded_isced("fisced")
    return r.select(*RAW_KEYS, ordinal_max(m, f).alias("highest_isced"))


def split_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Sentinel codes of the raw records, stored as a table beside the wide layout."""
    s = survey(spark, folder)
    return materialize(spark, s.layout_path("sentinels"), lambda: sentinels.split_sentinels(s.records))


# Student level.


def group_mode(spark: SparkSession, folder: str) -> DataFrame:
    return grade.modal_grades(students(spark, folder))


def relative_grade(spark: SparkSession, folder: str) -> DataFrame:
    return survey(spark, folder).wide.select("student_uid", "cycle", "grade_lead", "grade_lag")


def group_median(spark: SparkSession, folder: str) -> DataFrame:
    return harmonize.donor_medians(students(spark, folder))


def level_to_years(spark: SparkSession, folder: str) -> DataFrame:
    return survey(spark, folder).wide.select("student_uid", "highest_isced", "parental_education")


def backfill_from_wave(spark: SparkSession, folder: str) -> DataFrame:
    return survey(spark, folder).wide.select("student_uid", "cycle", "parental_education_by_country")


def ambiguous_index_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of re-issued indices that differing rows share, stored as a report; they match no student."""
    s = survey(spark, folder)
    return materialize(spark, s.layout_path("ambiguous_index_keys"), lambda: occupation.ambiguous_trend_keys(s.table("index_trend")))


def merge_backports(spark: SparkSession, folder: str) -> DataFrame:
    ambiguous_index_keys(spark, folder)
    return survey(spark, folder).wide.select("student_uid", "cycle", "highest_isei", "escs")


def apply_calibration(spark: SparkSession, folder: str) -> DataFrame:
    s = survey(spark, folder)
    return occupation.calibrated_indices(students(spark, folder), s.table("index_trend"))


def anti_join_orphans(spark: SparkSession, folder: str) -> DataFrame:
    s = survey(spark, folder)
    return occupation.orphan_trend_rows(s.table("index_trend"), s.wide)


def weighted_fraction(spark: SparkSession, folder: str) -> DataFrame:
    return survey(spark, folder).wide.select("student_uid", "stratum_uid", "f_literacy", "f_math", "f_science")


def filter_fraction(spark: SparkSession, folder: str, p: float = 0.5, domain: str = "literacy") -> DataFrame:
    w = survey(spark, folder).wide
    return sampling.filter_fraction(w, p, domain).select("student_uid", "stratum_uid", F.col(f"f_{domain}").alias("f"))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["escs", "highest_isei", "grade_lead", "sex", "immigrant_generation"]
    return survey(spark, folder).wide.select("student_uid", *cols).dropna(subset=cols)


def denormalize_levels(spark: SparkSession, folder: str) -> DataFrame:
    return stats.denormalize_levels(survey(spark, folder).wide)


def codebook(spark: SparkSession, folder: str) -> DataFrame:
    return stats.codebook(survey(spark, folder).wide)


def column_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Which delivered column each background column comes from, and how many values survived."""
    return origins.column_origins(survey(spark, folder).noted_wide)


# Areas and metadata.


def participation(spark: SparkSession, folder: str) -> DataFrame:
    return areas.participation(survey(spark, folder).wide)


def add_parent_rows(spark: SparkSession, folder: str) -> DataFrame:
    return areas.add_parent_rows(participation(spark, folder))


def filter_entity_level(spark: SparkSession, folder: str, level: str = "country") -> DataFrame:
    return areas.filter_entity_level(survey(spark, folder).wide, level)


def entity_grid(spark: SparkSession, folder: str) -> DataFrame:
    return cov.entity_grid(survey(spark, folder).wide)


def coverage(spark: SparkSession, folder: str) -> DataFrame:
    return survey(spark, folder).coverage


def coverage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return cov.coverage(survey(spark, folder).wide, rollup=True)


def group_min(spark: SparkSession, folder: str) -> DataFrame:
    return cov.group_min(survey(spark, folder).coverage)


def coverage_all_cycles_subset(spark: SparkSession, folder: str, variable: str = "speaks_test_language_at_home", threshold: float = 0.5) -> DataFrame:
    s = survey(spark, folder)
    return cov.coverage_all_cycles_subset(s.wide, s.coverage, variable, threshold)


def coverage_k_cycles_subset(spark: SparkSession, folder: str, variable: str = "speaks_test_language_at_home", threshold: float = 0.5, k: int = 6) -> DataFrame:
    s = survey(spark, folder)
    return cov.coverage_k_cycles_subset(s.wide, s.coverage, variable, threshold, k)


def member_subset(spark: SparkSession, folder: str, organization: str = "Northern Trade Council", year: int = 2000) -> DataFrame:
    s = survey(spark, folder)
    return cov.member_subset(s.wide, s.lookups.memberships, organization, year)


def two_level_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    return areas.two_level_aggregate(survey(spark, folder).wide)


def domain_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.domain_catalog(survey(spark, folder).lookups)


def population_sample(spark: SparkSession, folder: str) -> DataFrame:
    s = survey(spark, folder)
    return areas.population_sample(add_parent_rows(spark, folder), s.lookups.population_sheet)


def population_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered students and weights of each area against the published population."""
    return areas.population_coverage(survey(spark, folder).wide, population_sample(spark, folder))


def unpivot(spark: SparkSession, folder: str) -> DataFrame:
    lk = survey(spark, folder).lookups
    return reshape.unpivot_cycles(lk.subnations.drop("_pos"), ["country_iso", "region_iso", "subnation"], "subnatio")


def scan_lookups(spark: SparkSession, folder: str) -> DataFrame:
    return tables.scan_lookups(spark, folder)


# Statistics.


def weighted_mean(spark: SparkSession, folder: str) -> DataFrame:
    w = survey(spark, folder).wide
    out = stats.weighted_mean(w, ["cycle", "country_iso"], "escs", "w_literacy_student_final")
    return out.select("cycle", "country_iso", F.col("mean").alias("mean_escs"), "n", "weight_sum")


def quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return stats.quantiles(survey(spark, folder).wide, ["cycle"], "escs", (0.1, 0.5, 0.9))


def binned_proportions(spark: SparkSession, folder: str) -> DataFrame:
    return stats.binned_proportions(survey(spark, folder).wide, ["cycle"], "highest_isei", (10, 30, 50, 70, 100))


def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.summary_stats(survey(spark, folder).wide, ["cycle"], "escs")


def compare_versions_table(spark: SparkSession, folder: str) -> DataFrame:
    s = survey(spark, folder)
    return calibration.compare_versions(s.records, s.table("index_trend"))


def _fits(spark: SparkSession, folder: str) -> DataFrame:
    return calibration.fit_by_cycle(calibration.calibration_pairs(compare_versions_table(spark, folder)))


def fit_linear(spark: SparkSession, folder: str) -> DataFrame:
    return _fits(spark, folder).select("index", "cycle", "n", "intercept", "slope", "se_intercept", "se_slope", "r", "sigma")


def fit_offset(spark: SparkSession, folder: str) -> DataFrame:
    return _fits(spark, folder).select("index", "cycle", "n", "offset", "offset_sigma", "sigma_ratio")


def head_per_group(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    aligned = compare_versions_table(spark, folder).dropna(subset=["escs_prev", "escs_curr", "hisei_prev", "hisei_curr"])
    top = stats.head_per_group(aligned, ["cycle"], ["cnt", "school", "student", "escs_prev", "escs_curr", "hisei_prev", "hisei_curr"], n)
    return top.select("cycle", "rank", "cnt", "school", "student", "escs_prev", "escs_curr", "hisei_prev", "hisei_curr")


def nth_per_group(spark: SparkSession, folder: str, cycle: int = 2000, country: str = "Alvania", region: str | None = None, n: int = 1) -> DataFrame:
    region = country if region is None else region
    long = survey(spark, folder).long_of(["literacy", "math", "science"], ["country", "region", "student_uid", "escs", "grade_lead"])
    area = long.where((F.col("cycle") == cycle) & (F.col("country") == country) & (F.col("region") == region))
    picked = stats.head_per_group(area, ["i"], ["student_uid"], n).where(F.col("rank") == n)
    return picked.select("i", "student_uid", "literacy", "math", "science", "escs", "grade_lead")


def check_row_counts(spark: SparkSession, folder: str, limit: int = 5_000_000) -> DataFrame:
    s = survey(spark, folder)
    wide = s.wide
    m = F.when(F.col("cycle") >= 2015, F.lit(10)).otherwise(F.lit(5))
    wide_stats = wide.agg(
        F.count(F.lit(1)).alias("rows"), F.sum(m).alias("long_expected"), F.count_distinct("student_uid").alias("uids")
    )
    long_rows = s.long_of(["math"], ["student_uid"]).agg(F.count(F.lit(1)).alias("long_rows"))
    merged = occupation.merge_backports(wide.select("student_uid", "cycle", "nth_cycle", "economy_iso", "school_oid", "student_oid", F.lit(None).cast("double").alias("hisei"), "escs"), s.table("index_trend"))
    merge_rows = merged.agg(F.count(F.lit(1)).alias("merge_rows"))
    parts = wide_stats.unionByName(long_rows, allowMissingColumns=True).unionByName(merge_rows, allowMissingColumns=True)
    counts = parts.agg(*[F.max(c).alias(c) for c in parts.columns])
    return checks.check_table(
        counts,
        {
            "wide_ceiling": ("rows", F.lit(limit), F.col("rows") <= limit),
            "long_rows": ("long_rows", F.col("long_expected"), F.col("long_rows") == F.col("long_expected")),
            "merge_rows": ("merge_rows", F.col("rows"), F.col("merge_rows") == F.col("rows")),
            "uid_unique": ("rows", F.col("uids"), F.col("rows") == F.col("uids")),
        },
    )


def flagship_math_by_country(spark: SparkSession, folder: str, threshold: float = 0.5, k: int = 6) -> DataFrame:
    """Weighted mean math score per cycle and country over all plausible values, for
    countries whose home-language coverage reaches the threshold in at least k cycles."""
    s = survey(spark, folder)
    kept = cov.countries_meeting_k(s.coverage, "speaks_test_language_at_home", threshold, k)
    weight = F.col("w_math_student_final")
    students = cov.students_of(s.wide, kept).where(weight.isNotNull())
    draws = [F.array(*[F.col(f"pv{i}math") for i in range(1, n + 1)]) for n in (5, 10)]
    scores = F.filter(F.when(F.col("cycle") >= 2015, draws[1]).otherwise(draws[0]), lambda x: x.isNotNull())
    usable = students.select("cycle", "country", "student_uid", weight.alias("w"), scores.alias("scores")).where(F.size("scores") > 0)
    total = F.aggregate("scores", F.lit(0.0), lambda a, x: a + x)
    return usable.groupBy("cycle", "country").agg(
        F.try_divide(F.sum(F.col("w") * total), F.sum(F.col("w") * F.size("scores"))).alias("mean_math"),
        F.count("student_uid").alias("n_students"),  # the wide layout has one row per student
        F.sum(F.size("scores").cast("long")).alias("n_draws"),
    )

