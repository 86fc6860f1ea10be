"""Parental education: ordered ISCED levels, years of schooling, and 2000's backfill.

Medians are exact (``percentile`` keeps a value -> count map per group and merges
partial maps, so memory is bounded by distinct values, not rows). The tables they
produce have one row per area and level, and are joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelake import presets
from wavelake.functions import ISCED_LEVELS, ordinal_label, ordinal_max
from wavelake.sources.tables import Lookups


def decoded_isced(raw: str, coded_cycles=presets.CODED_ISCED_CYCLES) -> Column:
    """Level label: codes 0-6 by position in coded cycles, exact labels elsewhere."""
    code = F.when(F.col(raw).rlike("^[0-6]$"), F.col(raw).cast("int"))
    from_code = ordinal_label(code + 1)
    from_label = F.when(F.col(raw).isin(*ISCED_LEVELS), F.col(raw))
    return F.when(F.col("cycle").isin(*coded_cycles), from_code).otherwise(from_label)


def highest_isced(mother: str = "mothers_isced", father: str = "fathers_isced") -> Column:
    """The higher parental level by ISCED order; NULLs skipped."""
    return ordinal_max(mother, father)


def clean_pared(pared: str = "pared") -> Column:
    """Years of parental schooling with the sentinel as NULL."""
    return F.when(F.col(pared) != F.lit(presets.PARED_SENTINEL), F.col(pared))


def group_median(students: DataFrame, keys=("country", "economy", "region", "highest_isced"), value: str = "pared") -> DataFrame:
    """Exact median of ``value`` per key (NULL keys form groups; NULL values skipped)."""
    return students.groupBy(*keys).agg(F.median(value).alias(f"{value}_median"))


def years_by_level(lk: Lookups) -> DataFrame:
    """Median years of schooling per ISCED level across the countries of the sheet."""
    sheet = lk.isced_years
    aggs = [F.median(col).alias(level) for level, col in presets.ISCED_YEAR_COLUMNS.items()]
    wide = sheet.agg(*aggs)
    return wide.unpivot([], list(presets.ISCED_YEAR_COLUMNS), "level", "years").select(
        F.col("level").alias("_y_level"), F.col("years").alias("_y_years")
    )


def level_to_years(df: DataFrame, lk: Lookups, level: str = "highest_isced", out: str = "parental_education") -> DataFrame:
    """Add years of schooling for the level (one row per level, broadcast)."""
    years = F.broadcast(years_by_level(lk))
    return df.join(years, F.col(level) == F.col("_y_level"), "left").withColumn(out, F.col("_y_years")).drop(
        "_y_level", "_y_years"
    )


def backfill_from_wave(students: DataFrame, medians: DataFrame, out: str = "parental_education_by_country") -> DataFrame:
    """Recipient cycles take the donor-cycle median of the same area and level; others keep pared.

    ``medians`` is the donor table (one row per area and level), joined null-safe by broadcast.
    """
    m = medians.select(
        F.col("country").alias("_m_country"),
        F.col("economy").alias("_m_economy"),
        F.col("region").alias("_m_region"),
        F.col("highest_isced").alias("_m_level"),
        F.col("pared_median").alias("_m_median"),
    )
    recipient = F.col("cycle").isin(*presets.PARED_RECIPIENT_CYCLES)
    cond = (
        recipient
        & F.col("country").eqNullSafe(F.col("_m_country"))
        & F.col("economy").eqNullSafe(F.col("_m_economy"))
        & F.col("region").eqNullSafe(F.col("_m_region"))
        & F.col("highest_isced").eqNullSafe(F.col("_m_level"))
    )
    joined = students.join(F.broadcast(m), cond, "left")
    value = F.when(recipient, F.col("_m_median")).otherwise(clean_pared())
    return joined.withColumn(out, value).drop("_m_country", "_m_economy", "_m_region", "_m_level", "_m_median")
