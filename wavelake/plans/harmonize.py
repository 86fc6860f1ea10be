"""Build the harmonized wide dataset: one row per student, all cycles.

Stages, in order (each a DataFrame -> DataFrame step, one lazy plan):

1. canonical names per cycle, deliveries stacked (one scan per delivery);
2. identifiers: country, economy, subnation, region rules, fallback, nested keys;
3. one record per ``student_uid``: exact repeats collapse and a re-sent record
   replaces the earlier delivery (the only full-width shuffle, keyed by student);
4. covariates: age, sex, immigration, home language, parental education;
5. grade relative to the modal grade (small aggregate, broadcast back);
6. 2000's parental schooling from 2003 medians (small aggregate, broadcast back);
7. occupation and socio-economic indices from re-issued files (joined on their key);
8. cumulative weight shares for nested subsamples (a narrow table, joined once).

A student whose economy is in no lookup sheet has no ``student_uid``. ``record_key``
identifies these students too, and joins one layout with another. ``delivered`` notes which
original values a student had. Neither is published.

``stages`` runs them one at a time instead, stores each result and checks it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelake import presets
from wavelake.operators import demographics, education, grade, identifiers, occupation, origins, sampling
from wavelake.sources.tables import Lookups, read_table
from wavelake.sources.waves import LOCATOR, RECORD_META, canonical_records, measure_records, read_deliveries

KEY_COLUMNS = (
    "cycle",
    "nth_cycle",
    "country",
    "economy",
    "region",
    "stratum",
    "country_iso",
    "economy_iso",
    "region_iso",
    "stratum_id",
    "school_id",
    "student_id",
    "school_oid",
    "student_oid",
    "country_uid",
    "economy_uid",
    "region_uid",
    "stratum_uid",
    "school_uid",
    "student_uid",
)
COVARIATE_COLUMNS = (
    "grade_lead",
    "grade_lag",
    "age",
    "sex",
    "immigrant_generation",
    "speaks_test_language_at_home",
    "mothers_isced",
    "fathers_isced",
    "highest_isced",
    "highest_isei",
    "escs",
    "parental_education",
    "parental_education_by_country",
)


def scale_rows(lk: Lookups) -> list[dict]:
    """Scale catalogue rows (first listing of each scale), as dicts."""
    seen, out = set(), []
    for r in lk.settings("domain_suffixes"):
        if r["scale"] not in seen:
            seen.add(r["scale"])
            out.append(r.asDict())
    return out


def pv_columns(lk: Lookups) -> list[str]:
    return [f"pv{k}{s['scale']}" for s in scale_rows(lk) for k in range(1, presets.MAX_PLAUSIBLE_VALUES + 1)]


def weight_columns(domains=presets.DOMAINS) -> list[str]:
    out = []
    for d in domains:
        out.append(f"w_{d}_student_final")
        out += [f"w_{d}_student_r{r}" for r in range(1, presets.REPLICATES + 1)]
    return out


def fraction_columns(domains=presets.DOMAINS) -> list[str]:
    return [f"f_{d}" for d in domains]


def student_columns() -> list[str]:
    """Columns of the wide dataset that are no scores or replicate weights."""
    return [*KEY_COLUMNS, *COVARIATE_COLUMNS, *[f"w_{d}_student_final" for d in presets.DOMAINS], *fraction_columns()]


def wide_columns(lk: Lookups) -> list[str]:
    """Column order of the wide dataset."""
    return [*KEY_COLUMNS, *COVARIATE_COLUMNS, *pv_columns(lk), *weight_columns(), *fraction_columns()]


def identified_records(spark: SparkSession, folder: str, lk: Lookups) -> DataFrame:
    """All raw records (repeats kept) under canonical names with harmonized identifiers."""
    deliveries = read_deliveries(spark, folder, with_order=True)
    return identifiers.identify(canonical_records(deliveries), lk)


def one_per_student(records: DataFrame) -> DataFrame:
    """One record per ``student_uid``, the latest delivered one, with its ``record_key``.

    Exact repeats collapse; a re-sent record with the same ids supersedes the earlier
    delivery. Records without a ``student_uid`` are kept, with exact repeats removed.
    """
    key = F.coalesce(F.col("student_uid"), F.concat(F.lit("#"), F.col("_digest")))
    w = Window.partitionBy("record_key").orderBy(F.col("_delivery").desc(), F.col("_file").desc(), F.col("_row").desc())
    return (
        records.withColumn("record_key", key)
        .withColumn("_n", F.row_number().over(w))
        .where("_n = 1")
        .drop("_n")
    )


def add_covariates(students: DataFrame) -> DataFrame:
    """Row-wise covariates (no shuffle)."""
    return students.withColumns(
        {
            "age": demographics.rescaled_age(),
            "sex": demographics.relabeled_sex(),
            "immigrant_generation": demographics.immigrant_generation(),
            "speaks_test_language_at_home": demographics.speaks_test_language(),
            "mothers_isced": education.decoded_isced("misced"),
            "fathers_isced": education.decoded_isced("fisced"),
        }
    ).withColumn("highest_isced", education.highest_isced())


def donor_medians(students: DataFrame) -> DataFrame:
    """Median parental schooling of the donor cycle per area and level."""
    donor = students.where(F.col("cycle") == presets.PARED_DONOR_CYCLE).select(
        "country", "economy", "region", "highest_isced", education.clean_pared().alias("pared")
    )
    return education.group_median(donor)


def harmonize(spark: SparkSession, folder: str, lk: Lookups | None = None) -> DataFrame:
    """The wide dataset from the raw deliveries and lookup sheets in ``folder``."""
    lk = Lookups(spark, folder) if lk is None else lk
    students = harmonize_students(spark, folder, lk)
    return attach_measures(spark, folder, lk, students).drop("record_key", "delivered")


def harmonize_students(spark: SparkSession, folder: str, lk: Lookups, base: DataFrame | None = None) -> DataFrame:
    """Student-level harmonization on narrow rows (identifiers, covariates, final weights).

    Every side table (modal grades, donor medians, re-issued indices, weight shares) is computed from the same ``base`` and joined once, so the plan is a star
    around one student table instead of a chain that repeats its lineage.
    """
    if base is None:
        base = one_per_student(identified_records(spark, folder, lk))
    base = add_covariates(base.withColumn("delivered", origins.delivered_items()))
    modes = grade.modal_grades(base)
    medians = donor_medians(base)
    fractions = sampling.weighted_fractions(base, key="record_key")
    students = grade.relative_grade(base, modes)
    students = education.backfill_from_wave(students, medians)
    students = education.level_to_years(students, lk)
    students = occupation.match_trend(students, read_table(spark, folder, "index_trend"))
    students = students.withColumn("delivered", origins.with_reissued()).withColumns(occupation.index_columns())
    return students.join(fractions, "record_key", "left")


def with_measures(spark: SparkSession, folder: str, students: DataFrame, scales: Sequence[Mapping]) -> DataFrame:
    """``students`` with the plausible values on ``scales`` and the replicate weights of each one's chosen record.

    The join looks students up in memory, so that the hundreds of measures are not sorted.
    """
    measures = measure_records(read_deliveries(spark, folder, with_order=True), scales)
    return students.hint("shuffle_hash").join(measures, list(LOCATOR), "left")


def attach_measures(spark: SparkSession, folder: str, lk: Lookups, students: DataFrame) -> DataFrame:
    """The wide dataset from its students and all measures."""
    return with_measures(spark, folder, students, scale_rows(lk)).select("record_key", "delivered", *wide_columns(lk))
