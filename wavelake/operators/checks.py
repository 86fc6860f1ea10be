"""Data checks that run as Spark jobs and return pass/fail or clash tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(records: DataFrame, key: str = "student_uid") -> DataFrame:
    """Keys carried by more than one record: record count and distinct record count."""
    return (
        records.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_digest").alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


def check_table(counts: DataFrame, checks: Mapping[str, tuple[str, Column, Column]]) -> DataFrame:
    """One row (check, value, expected, passed) per check of a one-row table of counts, which
    is worked out once for all of them. A check names the column that it looks at, what is
    expected, and whether that holds."""
    rows = [
        F.struct(
            F.lit(name).alias("check"),
            F.col(value).cast("double").alias("value"),
            expected.cast("double").alias("expected"),
            passed.cast("boolean").alias("passed"),
        )
        for name, (value, expected, passed) in checks.items()
    ]
    return counts.select(F.inline(F.array(*rows)))
