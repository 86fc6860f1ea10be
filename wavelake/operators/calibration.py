"""Calibrating delivered indices against their re-issued versions.

Delivered and re-issued rows are aligned on (cycle, economy code, school, student),
ids compared as their last five characters padded to five. Exact repeats are found
by record digest (narrow), so no step shuffles whole raw rows. The aligned table
keeps unmatched rows of both sides; a key with several rows in it (differing rows
on either side) is left out of the fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelake import presets
from wavelake.functions import pad_zero, tail
from wavelake.operators import identifiers, stats

ALIGNED_COLUMNS = ("cycle", "cnt", "school", "student", "escs_prev", "escs_curr", "hisei_prev", "hisei_curr")
INDICES = ("escs", "hisei")


def _short_id(c) -> object:
    w = presets.BACKPORT_ID_WIDTH
    return pad_zero(tail(F.col(c).cast("string"), w), w)


def delivered_side(records: DataFrame, cycles=(2000, 2003, 2006, 2009, 2012, 2015, 2018)) -> DataFrame:
    """Distinct delivered records (exact repeats once) with their short key and indices."""
    subset = records.where(F.col("cycle").isin(*cycles))
    distinct = subset.groupBy("_digest").agg(
        F.first("cycle").alias("cycle"),
        F.first("cnt").alias("cnt"),
        F.first("cntschid").alias("_school"),
        F.first("cntstuid").alias("_student"),
        F.first("escs").alias("escs_prev"),
        F.first("hisei").alias("_hisei"),
    )
    return distinct.select(
        "cycle",
        "cnt",
        _short_id("_school").alias("school"),
        _short_id("_student").alias("student"),
        "escs_prev",
        F.when(F.col("_hisei") != F.lit(presets.HISEI_SENTINEL), F.col("_hisei")).alias("hisei_prev"),
    )


def reissued_side(trend: DataFrame) -> DataFrame:
    """Distinct re-issued rows with the cycle year and short key."""
    rows = trend.select("nth_cycle", "cnt", "schoolid", "studentid", "escs_trend", "hisei_trend", "homepos_trend").distinct()
    return rows.select(
        identifiers.cycle_of_nth("nth_cycle").alias("cycle"),
        "cnt",
        _short_id("schoolid").alias("school"),
        _short_id("studentid").alias("student"),
        F.col("escs_trend").alias("escs_curr"),
        F.col("hisei_trend").alias("hisei_curr"),
    )


def compare_versions(records: DataFrame, trend: DataFrame) -> DataFrame:
    """Full outer alignment of delivered and re-issued indices; one row per pair or unmatched row."""
    d = delivered_side(records).alias("d")
    t = reissued_side(trend).alias("t")
    keys = ["cycle", "cnt", "school", "student"]
    cond = None
    for k in keys:
        c = F.col(f"d.{k}") == F.col(f"t.{k}")
        cond = c if cond is None else cond & c
    joined = d.join(t, cond, "full")
    return joined.select(
        *[F.coalesce(F.col(f"d.{k}"), F.col(f"t.{k}")).alias(k) for k in keys],
        F.col("d.escs_prev"),
        F.col("t.escs_curr"),
        F.col("d.hisei_prev"),
        F.col("t.hisei_curr"),
    )


def calibration_pairs(aligned: DataFrame) -> DataFrame:
    """(index, cycle, prev, curr) for keys with exactly one aligned row and both values."""
    keys = ["cycle", "cnt", "school", "student"]
    once = aligned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.first(c).alias(c) for c in ("escs_prev", "escs_curr", "hisei_prev", "hisei_curr")],
    ).where("_n = 1")
    stacked = once.select(
        "cycle",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(ix).alias("index"), F.col(f"{ix}_prev").alias("prev"), F.col(f"{ix}_curr").alias("curr"))
                    for ix in INDICES
                ]
            )
        ).alias("_p"),
    ).select("_p.index", "cycle", "_p.prev", "_p.curr")
    return stacked.where(F.col("prev").isNotNull() & F.col("curr").isNotNull())


def fit_by_cycle(pairs: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Linear and offset fits of curr on prev per (index, cycle), plus all cycles (cycle NULL)."""
    agg = pairs.rollup("index", "cycle").agg(
        *stats.linear_fit_columns("curr", "prev"),
        *stats.offset_fit_columns("curr", "prev"),
        F.grouping_id().alias("_gid"),
    ).where((F.col("_gid") < 3) & (F.col("n") >= min_pairs))
    return agg.select(
        "index",
        F.col("cycle").cast("int").alias("cycle"),
        F.col("n").cast("long").alias("n"),
        *stats.linear_fit_results(),
        "offset",
        "offset_sigma",
    ).withColumn("sigma_ratio", F.try_divide(F.col("offset_sigma"), F.col("sigma")))
