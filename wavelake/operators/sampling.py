"""Nested weighted subsamples: cumulative weight shares over a repeatable random order.

``f`` is a row's inclusive running share of its stratum's weight, over an order
drawn from an md5 uniform of (seed, domain, student). Keeping rows with f <= p
gives nested subsamples holding at most share p of each stratum's weight.

A stratum can be large, so the running sum is split: the uniform also picks one of
``buckets`` sub-ranges, running sums are computed inside each (stratum, bucket), and
bucket totals are prefix-summed per stratum. A hot stratum therefore spreads over
many tasks instead of one sorted partition. Sums are accumulated in one fixed order,
so the largest share of a stratum is exactly 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavelake import presets
from wavelake.functions import repeatable_uniform

DEFAULT_SEED = 2024
DEFAULT_BUCKETS = 64


def _cumulative_shares(base: DataFrame, buckets: int) -> DataFrame:
    """Shares for rows ``_key, _grp, _stratum, _w, _u``: returns ``_key, _grp, _f``."""
    valid = base.where(F.col("_w").isNotNull()).withColumn("_b", F.floor(F.col("_u") * buckets).cast("int"))
    inner = Window.partitionBy("_grp", "_stratum", "_b").orderBy("_u", "_key")
    running = valid.withColumns(
        {
            "_run": F.sum("_w").over(inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_bucket_total": F.sum("_w").over(inner.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        }
    )
    totals = running.groupBy("_grp", "_stratum", "_b").agg(F.first("_bucket_total").alias("_t"))
    outer = Window.partitionBy("_grp", "_stratum").orderBy("_b")
    prefix = totals.select(
        F.col("_grp").alias("_p_grp"),
        F.col("_stratum").alias("_p_stratum"),
        F.col("_b").alias("_p_b"),
        F.coalesce(F.sum("_t").over(outer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("_before"),
        F.sum("_t").over(outer.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"),
    )
    cond = (
        (F.col("_grp") == F.col("_p_grp"))
        & F.col("_stratum").eqNullSafe(F.col("_p_stratum"))
        & (F.col("_b") == F.col("_p_b"))
    )
    shares = running.join(prefix, cond, "inner").select(
        "_key", "_grp", F.try_divide(F.col("_before") + F.col("_run"), F.col("_total")).alias("_f")
    )
    nulls = base.where(F.col("_w").isNull()).select("_key", "_grp", F.lit(None).cast("double").alias("_f"))
    return shares.unionByName(nulls)


def weighted_fractions(
    df: DataFrame,
    domains: Sequence[str] = presets.DOMAINS,
    *,
    seed: int = DEFAULT_SEED,
    stratum: str = "stratum_uid",
    key: str = "student_uid",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """``f_{domain}`` per domain, each over its own random order; one row per non-NULL key.

    The domains are stacked (one row per student and domain) so that all three
    orders are computed in the same window stages, then turned back into columns.
    Rows with a NULL weight get NULL and add nothing to sums; NULL strata are one group.
    """
    stacked = df.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"),
        F.col(stratum).alias("_stratum"),
        F.explode(
            F.array(*[F.struct(F.lit(d).alias("_grp"), F.col(f"w_{d}_student_final").cast("double").alias("_w")) for d in domains])
        ).alias("_d"),
    ).select("_key", "_stratum", "_d._grp", "_d._w")
    base = stacked.withColumn("_u", repeatable_uniform(seed, F.col("_grp"), F.col("_key")))
    shares = _cumulative_shares(base, buckets)
    return shares.groupBy("_key").agg(
        *[F.max(F.when(F.col("_grp") == d, F.col("_f"))).alias(f"f_{d}") for d in domains]
    ).withColumnRenamed("_key", key)


def filter_fraction(df: DataFrame, p: float, domain: str = "literacy") -> DataFrame:
    """Rows whose cumulative share ``f_{domain}`` is at most p (NULL dropped)."""
    if not 0 < p <= 1:
        raise ValueError("p must lie in (0, 1]")
    return df.where(F.col(f"f_{domain}") <= F.lit(p))
