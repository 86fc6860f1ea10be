"""Grade relative to the modal grade of 15-year-olds in each country and cycle.

The mode is computed as counts per (cycle, country, grade) with partial aggregation,
so a country with a third of all students still shuffles only a few rows per task;
the resulting table has one row per cycle and country and is joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavelake import presets


def absolute_grade(grade: str = "grade") -> Column:
    """The delivered grade of cycles that report absolute grades, sentinels as NULL."""
    absolute = F.col("cycle").isin(*presets.ABSOLUTE_GRADE_CYCLES)
    return F.when(absolute & ~F.col(grade).isin(*presets.GRADE_SENTINELS), F.col(grade))


def group_mode(df: DataFrame, keys: list[str], value: str, tiebreak: str) -> DataFrame:
    """Most common value per key, NULL included as a value.

    Ties go to the value whose smallest ``tiebreak`` (byte-wise) is smallest.
    Returns keys, ``mode`` and ``n_mode``.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n_mode"), F.min(tiebreak).alias("_first"))
    w = Window.partitionBy(*keys).orderBy(F.col("n_mode").desc(), F.col("_first").asc_nulls_last())
    return (
        counts.withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .select(*keys, F.col(value).alias("mode"), "n_mode")
    )


def modal_grades(students: DataFrame) -> DataFrame:
    """Modal absolute grade per (cycle, country) for cycles reporting absolute grades."""
    absolute = students.where(F.col("cycle").isin(*presets.ABSOLUTE_GRADE_CYCLES)).select(
        "cycle", "country", "student_uid", absolute_grade().alias("abs_grade")
    )
    return group_mode(absolute, ["cycle", "country"], "abs_grade", "student_uid").select(
        "cycle", "country", F.col("mode").alias("modal_grade"), F.col("n_mode").alias("n_modal")
    )


def relative_grade(students: DataFrame, modes: DataFrame | None = None) -> DataFrame:
    """Add ``grade_lead`` (grade minus the modal grade, or the delivered relative grade)
    and ``grade_lag`` = 0 - grade_lead."""
    modes = modal_grades(students) if modes is None else modes
    m = modes.select(F.col("cycle").alias("_g_cycle"), F.col("country").alias("_g_country"), F.col("modal_grade").alias("_g_mode"))
    cond = (F.col("cycle") == F.col("_g_cycle")) & F.col("country").eqNullSafe(F.col("_g_country"))
    joined = students.join(F.broadcast(m), cond, "left")
    absolute = F.col("cycle").isin(*presets.ABSOLUTE_GRADE_CYCLES)
    lead = F.when(absolute, absolute_grade() - F.col("_g_mode")).otherwise(F.col("grade"))
    return joined.withColumn("grade_lead", lead).withColumn("grade_lag", F.lit(0.0) - F.col("grade_lead")).drop(
        "_g_cycle", "_g_country", "_g_mode"
    )
