"""Participating areas: which countries, economies and regions took part when.

Everything here aggregates to one row per area (and cycle): a few hundred rows
however many students there are, so joins against these tables broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelake.sources.tables import POPULATION_STATISTICS

AREA_KEYS = ("cycle", "country", "economy", "region")


def participation(wide: DataFrame) -> DataFrame:
    """Distinct (cycle, country_iso, country, economy, region) with student counts."""
    keys = ["cycle", "country_iso", "country", "economy", "region"]
    return wide.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_students"))


def add_parent_rows(areas: DataFrame) -> DataFrame:
    """Areas plus a whole-country area for each area below the country level."""
    base = areas.select(*AREA_KEYS)
    parents = base.where((F.col("country") != F.col("economy")) | (F.col("country") != F.col("region"))).select(
        "cycle", "country", F.col("country").alias("economy"), F.col("country").alias("region")
    )
    return base.unionByName(parents).distinct()


def filter_entity_level(areas: DataFrame, level: str) -> DataFrame:
    """Areas at one level: 'country' (with each region that it is sampled by), 'economy' (separate
    economies) or 'region' (neither the country nor the economy itself)."""
    conds = {
        "country": F.col("economy") == F.col("country"),
        "economy": F.col("economy") != F.col("country"),
        "region": (F.col("region") != F.col("country")) & (F.col("region") != F.col("economy")),
    }
    if level not in conds:
        raise ValueError(f"level must be one of {sorted(conds)}")
    return areas.select(*AREA_KEYS).distinct().where(conds[level])


def join_one_to_one(left: DataFrame, right: DataFrame, keys: Sequence[str], *, how: str = "left", what: str = "rows") -> DataFrame:
    """Null-safe keyed join that fails when a key on either side matches more than once.

    The check runs inside the job (``raise_error`` on a matched duplicate key), so the
    data is read once and no result is collected to check it.
    """
    lk = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nl"))
    rk = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nr"))
    l, r = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        c = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        cond = c if cond is None else cond & c
    joined = l.join(r, cond, how)
    counts = lk.alias("_a").join(rk.alias("_b"), [F.col(f"_a.{k}").eqNullSafe(F.col(f"_b.{k}")) for k in keys], "inner").select(
        *[F.col(f"_a.{k}").alias(f"_c_{k}") for k in keys], "_nl", "_nr"
    )
    guard_cond = None
    for k in keys:
        c = F.col(f"_l.{k}").eqNullSafe(F.col(f"_c_{k}"))
        guard_cond = c if guard_cond is None else guard_cond & c
    guarded = joined.join(counts, guard_cond, "left")
    message = F.lit(f"{what}: a key matches more than once")
    check = F.when((F.col("_nl") > 1) | (F.col("_nr") > 1), F.raise_error(message))
    cols = [F.col(f"_l.{k}").alias(k) for k in keys]
    cols += [F.col(f"_l.{c}") for c in left.columns if c not in keys]
    cols += [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return guarded.where(check.isNull()).select(*cols)


def population_sample(areas: DataFrame, sheet: DataFrame) -> DataFrame:
    """Published population and sample statistics for every area (one-to-one match)."""
    stats = sheet.select(*AREA_KEYS, *POPULATION_STATISTICS)
    matched = join_one_to_one(areas.select(*AREA_KEYS), stats, AREA_KEYS, what="population sheet")
    return matched.select(
        *AREA_KEYS,
        *[
            (F.when(F.col("cycle") != 2006, F.col(s)) if s == "weighted_exclusions" else F.col(s)).alias(s)
            for s in POPULATION_STATISTICS
        ],
        F.col("coverage_index_3").isNotNull().alias("has_coverage_statistics"),
    )


def population_coverage(wide: DataFrame, sample: DataFrame) -> DataFrame:
    """Students and weights of each area of ``sample``, with the published figures beside them.

    A whole-country area counts all students of the country, any other only its own; both sums
    come from one pass over ``wide``. ``coverage`` is the share of the population that the
    weights stand for.
    """
    cube = wide.groupingSets([["cycle", "country"], list(AREA_KEYS)], *AREA_KEYS).agg(
        (F.grouping("economy") == 1).alias("whole"), F.count("*").alias("students"), F.sum("w_literacy_student_final").alias("weight_total")
    )
    counted = cube.select(*[F.when(F.col("whole") & F.lit(k in ("economy", "region")), F.col("country")).otherwise(F.col(k)).alias(f"of_{k}") for k in AREA_KEYS], "whole", "students", "weight_total")
    area_is_whole = F.coalesce((F.col("economy") == F.col("country")) & (F.col("region") == F.col("country")), F.lit(False))
    same = area_is_whole == F.col("whole")
    for k in AREA_KEYS:
        same &= F.col(k).eqNullSafe(F.col(f"of_{k}"))
    return sample.join(counted, same, "left").select(
        *AREA_KEYS,
        F.coalesce("students", F.lit(0)).cast("long").alias("students"),
        "weight_total",
        F.col("participating_students").alias("published_students"),
        F.col("weighted_participants").alias("published_weight"),
        F.try_divide("weight_total", "pop_15yo_total").alias("coverage"),
        F.col("coverage_index_3").alias("published_coverage"),
    )


def two_level_aggregate(wide: DataFrame) -> DataFrame:
    """Students per (country, region), then per country: regions, smallest and largest count."""
    per_region = wide.groupBy("country", "region").agg(F.count(F.lit(1)).alias("_n"))
    return per_region.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_regions"), F.min("_n").alias("min_students"), F.max("_n").alias("max_students")
    )
