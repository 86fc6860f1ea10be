"""Occupation and socio-economic indices on the latest scale.

Re-issued indices arrive keyed by cycle number, economy code and the last five
digits of the school and student ids. Both sides are normalized to that key. The
re-issued side is reduced to one row per key in a single aggregation (min and max
of the whole row agree only when the key's rows are exact repeats), so ambiguous
keys match nothing instead of multiplying students. Students are joined on that key
itself, so those without a ``student_uid`` get their indices too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelake import presets
from wavelake.functions import pad_zero, tail

TREND_COLUMNS = ("nth_cycle", "cnt", "schoolid", "studentid", "escs_trend", "hisei_trend", "homepos_trend")


def student_backport_key(school_oid: str = "school_oid", student_oid: str = "student_oid") -> list[Column]:
    """Key columns of a student: last five characters of the raw ids."""
    w = presets.BACKPORT_ID_WIDTH
    return [tail(school_oid, w).alias("_k_school"), tail(student_oid, w).alias("_k_student")]


def trend_backport_key(schoolid: str = "schoolid", studentid: str = "studentid") -> list[Column]:
    """Key columns of a re-issued row: ids left-padded with zeros to five (never cut)."""
    w = presets.BACKPORT_ID_WIDTH
    return [pad_zero(F.col(schoolid).cast("string"), w).alias("_k_school"), pad_zero(F.col(studentid).cast("string"), w).alias("_k_student")]


def keyed_trend(trend: DataFrame) -> DataFrame:
    """Re-issued rows by key with ``_ambiguous`` set when a key has differing rows."""
    row = F.struct(*[F.col(c) for c in TREND_COLUMNS])
    keyed = trend.select(
        F.col("nth_cycle").cast("int").alias("_k_nth"),
        F.col("cnt").alias("_k_cnt"),
        *trend_backport_key(),
        row.alias("_row"),
    )
    agg = keyed.groupBy("_k_nth", "_k_cnt", "_k_school", "_k_student").agg(
        F.min("_row").alias("_lo"), F.max("_row").alias("_hi")
    )
    return agg.select(
        "_k_nth",
        "_k_cnt",
        "_k_school",
        "_k_student",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_ambiguous"),
        F.col("_lo.escs_trend").alias("escs_trend"),
        F.col("_lo.hisei_trend").alias("hisei_trend"),
        F.col("_lo.homepos_trend").alias("homepos_trend"),
    )


def unique_trend(trend: DataFrame) -> DataFrame:
    """Re-issued rows whose key is unambiguous: one row per key."""
    return keyed_trend(trend).where(~F.col("_ambiguous")).drop("_ambiguous")


def ambiguous_trend_keys(trend: DataFrame) -> DataFrame:
    """Keys of the re-issued table carried by differing rows (reported, never matched)."""
    return keyed_trend(trend).where(F.col("_ambiguous")).select(
        F.col("_k_nth").alias("nth_cycle"), F.col("_k_cnt").alias("cnt"), F.col("_k_school").alias("school"), F.col("_k_student").alias("student")
    )


def match_trend(students: DataFrame, trend: DataFrame) -> DataFrame:
    """``students`` with the re-issued ``escs_trend`` and ``hisei_trend`` (NULL when unmatched)."""
    on = ["_k_nth", "_k_cnt", "_k_school", "_k_student"]
    keyed = students.select("*", F.col("nth_cycle").alias("_k_nth"), F.col("economy_iso").alias("_k_cnt"), *student_backport_key())
    return keyed.join(unique_trend(trend).drop("homepos_trend"), on, "left").drop(*on)


def clean_hisei(hisei: str = "hisei") -> Column:
    return F.when(F.col(hisei) != F.lit(presets.HISEI_SENTINEL), F.col(hisei))


def index_columns(hisei: str = "hisei", escs: str = "escs") -> dict[str, Column]:
    """``highest_isei`` and ``escs`` per cycle from their source (after the match)."""
    h = {"calibrated": clean_hisei(hisei) + F.lit(presets.HISEI_OFFSET), "trend": F.col("hisei_trend"), "delivered": clean_hisei(hisei)}
    e = {"calibrated": F.col("escs_trend") + F.lit(presets.ESCS_OFFSET), "trend": F.col("escs_trend"), "delivered": F.col(escs)}
    hisei_expr = escs_expr = None
    for cycle, source in presets.INDEX_SOURCE.items():
        cond = F.col("cycle") == F.lit(cycle)
        hisei_expr = F.when(cond, h[source]) if hisei_expr is None else hisei_expr.when(cond, h[source])
        escs_expr = F.when(cond, e[source]) if escs_expr is None else escs_expr.when(cond, e[source])
    return {"highest_isei": hisei_expr, "escs": escs_expr}


def merge_backports(students: DataFrame, trend: DataFrame) -> DataFrame:
    """Attach ``highest_isei`` and ``escs`` on the latest scale; rows never multiply.

    ``students`` carries the delivered ``hisei`` and ``escs``; they are replaced.
    """
    return match_trend(students, trend).withColumns(index_columns()).drop("escs_trend", "hisei_trend")


def calibrated_indices(students: DataFrame, trend: DataFrame) -> DataFrame:
    """For calibrated cycles: delivered hisei and re-issued escs shifted by the offsets."""
    calibrated = [c for c, s in presets.INDEX_SOURCE.items() if s == "calibrated"]
    subset = students.where(F.col("cycle").isin(*calibrated))
    return match_trend(subset, trend).select(
        "student_uid",
        "cycle",
        (clean_hisei() + F.lit(presets.HISEI_OFFSET)).alias("hisei_calibrated"),
        (F.col("escs_trend") + F.lit(presets.ESCS_OFFSET)).alias("escs_calibrated"),
    )


def orphan_trend_rows(trend: DataFrame, students: DataFrame) -> DataFrame:
    """Distinct re-issued rows that match no harmonized student."""
    keys = students.select(
        F.col("nth_cycle").alias("_k_nth"), F.col("economy_iso").alias("_k_cnt"), *student_backport_key()
    )
    rows = trend.select(*TREND_COLUMNS).distinct()
    keyed = rows.select("*", F.col("nth_cycle").alias("_k_nth"), F.col("cnt").alias("_k_cnt"), *trend_backport_key())
    on = ["_k_nth", "_k_cnt", "_k_school", "_k_student"]
    return keyed.join(keys, on, "left_anti").select(*TREND_COLUMNS)
