"""Coverage: the share of non-missing values per cycle and area, and subsets by it.

Counts are aggregated per cell first (partial aggregation, one small row per cell),
then joined to the entity grid so that cells of areas that missed a cycle are kept
with zero coverage. The grid is built by exploding the cycle list, not by a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavelake import CYCLES
from wavelake.functions import round_share

CELL_KEYS = ("cycle", "country", "economy", "region")
EXCLUDED_PREFIXES = ("pv", "w_", "f_")
EXCLUDED_SUFFIXES = ("_id", "_uid", "_iso")


def measured_columns(df: DataFrame) -> list[str]:
    """Columns whose coverage is measured: not cell keys, plausible values, weights,
    shares, or ids, uids and codes."""
    return [
        c
        for c in df.columns
        if c not in CELL_KEYS and not c.startswith(EXCLUDED_PREFIXES) and not c.endswith(EXCLUDED_SUFFIXES)
    ]


def entity_grid(wide: DataFrame, cycles: Sequence[int] = CYCLES) -> DataFrame:
    """Every country, and every separate economy or region, for every cycle."""
    entities = wide.select("country", "economy", "region").distinct()
    countries = entities.select(
        "country", F.col("country").alias("economy"), F.col("country").alias("region"), F.lit("country").alias("level")
    ).distinct()
    regions = entities.where((F.col("country") != F.col("economy")) | (F.col("country") != F.col("region"))).withColumn(
        "level", F.lit("region")
    )
    grid = countries.unionByName(regions)
    return grid.select(
        F.explode(F.array(*[F.lit(c) for c in cycles])).alias("cycle"), "country", "economy", "region", "level"
    )


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def _shares(grid: DataFrame, counts: DataFrame, measured: Sequence[str], keys: Sequence[str] = CELL_KEYS) -> DataFrame:
    g = grid.alias("g")
    c = counts.alias("c")
    joined = g.join(c, _null_safe_on(g, c, keys), "left")
    n = F.coalesce(F.col("c._n"), F.lit(0))
    return joined.select(
        *[F.col(f"g.{k}").alias(k) for k in CELL_KEYS],
        *[round_share(F.coalesce(F.col(f"c._k_{m}"), F.lit(0)), n).alias(m) for m in measured],
    )


def _cell_counts(wide: DataFrame, keys: Sequence[str], measured: Sequence[str]) -> DataFrame:
    return wide.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), *[F.count(m).alias(f"_k_{m}") for m in measured])


def coverage(wide: DataFrame, *, rollup: bool = False, grid: DataFrame | None = None) -> DataFrame:
    """Share of non-NULL values of each measured column per grid cell; empty cells 0.

    By default a country cell holds only students whose economy and region equal the
    country. With ``rollup`` a country cell holds every student of that country.
    """
    measured = measured_columns(wide)
    grid = entity_grid(wide) if grid is None else grid
    grid = grid.select(*CELL_KEYS, "level")
    if not rollup:
        return _shares(grid.drop("level"), _cell_counts(wide, CELL_KEYS, measured), measured)
    cells = _shares(grid.where("level = 'region'").drop("level"), _cell_counts(wide, CELL_KEYS, measured), measured)
    whole = _cell_counts(wide, ("cycle", "country"), measured)
    countries = _shares(grid.where("level = 'country'").drop("level"), whole, measured, ("cycle", "country"))
    return countries.unionByName(cells)


def group_min(cov: DataFrame, by: str = "country") -> DataFrame:
    """Replace each measured value by the minimum over rows of the same ``by``."""
    w = Window.partitionBy(by)
    measured = [c for c in cov.columns if c not in CELL_KEYS]
    return cov.select(*CELL_KEYS, *[F.min(c).over(w).alias(c) for c in measured])


def countries_meeting_all(cov: DataFrame, variable: str, threshold: float) -> DataFrame:
    """Countries whose every coverage row has ``variable`` >= threshold."""
    return cov.groupBy("country").agg(F.min(variable).alias("_min")).where(F.col("_min") >= F.lit(threshold)).select("country")


def countries_meeting_k(cov: DataFrame, variable: str, threshold: float, k: int) -> DataFrame:
    """Countries whose regions each pass the threshold in at least k coverage rows.

    Passing rows are counted per (country, region); a region that never passes does
    not lower its country's minimum.
    """
    passing = cov.where(F.col(variable) >= F.lit(threshold)).groupBy("country", "region").agg(F.count(F.lit(1)).alias("_n"))
    return passing.groupBy("country").agg(F.min("_n").alias("_min")).where(F.col("_min") >= F.lit(k)).select("country")


def students_of(wide: DataFrame, countries: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Students of the listed countries (semi join; countries are few, so broadcast)."""
    keys = ["country", *extra_keys]
    return wide.join(F.broadcast(countries.select(*keys).distinct()), keys, "left_semi")


def coverage_all_cycles_subset(wide: DataFrame, cov: DataFrame, variable: str = "speaks_test_language_at_home", threshold: float = 0.5) -> DataFrame:
    kept = countries_meeting_all(cov, variable, threshold)
    cells = cov.select("country", "cycle").distinct().join(kept, "country", "left_semi")
    return students_of(wide, cells, ("cycle",)).select("student_uid", "cycle", "country")


def coverage_k_cycles_subset(wide: DataFrame, cov: DataFrame, variable: str = "speaks_test_language_at_home", threshold: float = 0.5, k: int = 6) -> DataFrame:
    kept = countries_meeting_k(cov, variable, threshold, k)
    return students_of(wide, kept).select("student_uid", "cycle", "country")


def member_subset(wide: DataFrame, memberships: DataFrame, organization: str = "Northern Trade Council", year: int = 2000) -> DataFrame:
    """Students of countries that are current members of ``organization`` since ``year`` or earlier."""
    members = (
        memberships.where((F.col("organization") == F.lit(organization)) & (F.col("since") <= F.lit(year)) & F.col("until").isNull())
        .select("country_iso")
        .distinct()
    )
    cols = ["student_uid", "cycle", "country", "country_iso", *[f"pv{k}math" for k in range(1, 11)], "w_math_student_final"]
    return wide.join(members, "country_iso", "left_semi").select(*cols)
