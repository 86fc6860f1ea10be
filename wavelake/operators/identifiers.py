"""Harmonized identifiers: country, economy, region and nested keys.

All record-level steps are narrow: lookup sheets are joined on their codes, by broadcast
as long as they are small, and the only aggregate (regions per country, for the fallback
rule) has one row per country code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavelake import CYCLES, presets
from wavelake.functions import digits_only, pad_zero, slash_key, tail
from wavelake.operators.reshape import unpivot_cycles
from wavelake.sources.tables import Lookups


def area_codes(lk: Lookups) -> DataFrame:
    """Per raw economy code: its country code, country name and economy name.

    Countries are country-sheet codes that are not separate economies. An economy's
    country is the parent of its first listing; names come from first listings.
    """
    countries = lk.country_names.groupBy("iso_alpha_3").agg(F.min_by("name", "_pos").alias("country_name"))
    listed = F.min_by(F.struct("country", "name"), "_pos").alias("listed")
    economies = lk.economies.where("economy IS NOT NULL").groupBy("economy").agg(listed).select("economy", F.col("listed.country").alias("parent"), F.col("listed.name").alias("own_name"))
    whole = countries.where("iso_alpha_3 IS NOT NULL").join(economies, F.col("iso_alpha_3") == F.col("economy"), "left_anti")
    parts = economies.join(countries, F.col("parent") == F.col("iso_alpha_3"), "left")
    return whole.selectExpr("iso_alpha_3 AS code", "iso_alpha_3 AS country_iso", "country_name AS country", "country_name AS economy").unionByName(
        parts.selectExpr("economy AS code", "parent AS country_iso", "country_name AS country", "coalesce(own_name, country_name) AS economy")
    )


def nth_cycle(cycle: Column | str = "cycle") -> Column:
    """1-based position of the cycle year among the survey's cycles."""
    c = F.col(cycle) if isinstance(cycle, str) else cycle
    return F.nullif(F.array_position(F.array(*[F.lit(y) for y in CYCLES]), c), F.lit(0)).cast("int")


def cycle_of_nth(nth: Column | str) -> Column:
    """Cycle year at a 1-based position."""
    c = F.col(nth) if isinstance(nth, str) else nth
    return F.try_element_at(F.array(*[F.lit(y) for y in CYCLES]), c.cast("int"))


def resolve_country(records: DataFrame, lk: Lookups) -> DataFrame:
    """Add ``nth_cycle``, ``country_iso``, ``country`` and ``economy`` from ``economy_iso``."""
    codes = area_codes(lk).alias("_codes")
    out = records.alias("_r").join(codes, F.col("_r.economy_iso") == F.col("_codes.code"), "left")
    keep = [F.col(f"_r.{c}") for c in records.columns if c not in ("country_iso", "country", "economy", "nth_cycle")]
    return out.select(
        *keep,
        nth_cycle(F.col("_r.cycle")).alias("nth_cycle"),
        F.col("_codes.country_iso").alias("country_iso"),
        F.col("_codes.country").alias("country"),
        F.coalesce(F.col("_codes.economy"), F.col("_codes.country")).alias("economy"),
    )


def _apply_steps(c: Column, steps: Sequence[tuple]) -> Column:
    for step in steps:
        if step[0] == "digits":
            c = digits_only(c)
        elif step[0] == "tail":
            c = tail(c, step[1])
        elif step[0] == "pad":
            c = pad_zero(c, step[1])
        else:
            raise ValueError(f"unknown id step {step!r}")
    return c


def _by_cycle(rules: dict[int, list], source: Column) -> Column:
    """A CASE over cycles, grouping cycles that share the same steps."""
    groups: dict[tuple, list[int]] = {}
    for cycle, steps in rules.items():
        groups.setdefault(tuple(tuple(s) for s in steps), []).append(cycle)
    expr = None
    for steps, cycles in groups.items():
        cond = F.col("cycle").isin(cycles)
        value = _apply_steps(source, steps)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def normalize_ids(records: DataFrame, rules: dict = presets.ID_RULES) -> DataFrame:
    """Per-cycle clean, cut and pad of stratum, school and student ids.

    Reads the raw ``stratum_id`` (raw stratum code), ``cntschid`` and ``cntstuid``;
    keeps the raw school and student ids as ``school_oid`` and ``student_oid`` (and
    the raw stratum code and name as ``raw_stratum_id`` and ``raw_stratum``), and
    fills a missing stratum name from the economy code and the school id's prefix.
    """
    raw_stratum = F.col("stratum_id")
    filled = F.coalesce(
        F.col("stratum"),
        F.concat(F.col("economy_id"), F.lit(": "), F.substring(F.col("cntschid"), 1, 2)),
    )
    return records.withColumns(
        {
            "raw_stratum_id": raw_stratum,
            "raw_stratum": F.col("stratum"),
            "stratum_id": _by_cycle(rules["stratum_id"], raw_stratum),
            "school_id": _by_cycle(rules["school_id"], F.col("cntschid")),
            "student_id": _by_cycle(rules["student_id"], F.col("cntstuid")),
            "stratum": filled,
            "school_oid": F.col("cntschid"),
            "student_oid": F.col("cntstuid"),
        }
    )


def subnation_codes(lk: Lookups) -> DataFrame:
    """The sub-national sheet as one row per (country, cycle, raw code), first listing wins."""
    codes = unpivot_cycles(lk.subnations, ["country_iso", "subnation", "_pos"], "_s_code").where("_s_code IS NOT NULL")
    return codes.groupBy(F.col("country_iso").alias("_s_country"), F.col("cycle").alias("_s_cycle"), "_s_code").agg(F.min_by("subnation", "_pos").alias("_s_name"))


def resolve_subnation(records: DataFrame, lk: Lookups, prefixes=presets.STRATUM_SUBNATION_PREFIXES) -> DataFrame:
    """Name the sub-national area from the raw code, then correct it by stratum prefix."""
    codes = subnation_codes(lk)
    joined = records.drop("subnation").join(
        codes,
        (F.col("country_iso") == F.col("_s_country"))
        & (F.col("cycle") == F.col("_s_cycle"))
        & (F.col("subnatio") == F.col("_s_code")),
        "left",
    )
    name = F.col("_s_name")
    for prefix, subnation in prefixes:
        name = F.when(F.coalesce(F.col("stratum").startswith(prefix), F.lit(False)), F.lit(subnation)).otherwise(name)
    return joined.withColumn("subnation", name).drop("_s_country", "_s_cycle", "_s_code", "_s_name")


def region_rule_expression(lk: Lookups) -> Column:
    """Compile the ordered first-match region rules into one CASE expression. ``_listed_for``
    holds the regions whose list has the record's stratum."""
    rules = sorted(lk.settings("region_rules"), key=lambda r: r["rule_order"])
    expr = None
    for rule in rules:
        cond = F.coalesce(F.col("subnation") == F.lit(rule["subnation"]), F.lit(False))
        if rule["only_cycle"] is not None:
            cond = cond & (F.col("cycle") == F.lit(rule["only_cycle"]))
        if rule["except_cycle"] is not None:
            cond = cond & (F.col("cycle") != F.lit(rule["except_cycle"]))
        if rule["excluded_strata_of"] is not None:
            cond = cond & ~F.coalesce(F.array_contains("_listed_for", rule["excluded_strata_of"]), F.lit(False))
        if rule["test_language_not"] is not None:
            cond = cond & F.coalesce(F.col("lang_of_test") != F.lit(rule["test_language_not"]), F.lit(False))
        value = F.lit(rule["region"]) if rule["region"] is not None else F.col("subnation")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None).cast("string")


def harmonize_regions(records: DataFrame, lk: Lookups) -> DataFrame:
    """Map sub-national areas to regions comparable across cycles (first matching rule)."""
    lists = lk.strata_lists.where("region IS NOT NULL AND stratum IS NOT NULL").groupBy(F.col("stratum").alias("_listed")).agg(F.collect_set("region").alias("_listed_for"))
    joined = records.join(lists, F.col("stratum") == F.col("_listed"), "left")
    return joined.withColumn("region", region_rule_expression(lk).cast("string")).drop("_listed", "_listed_for")


def count_distinct_with_null(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Distinct values of ``value`` per key, NULL counted as one value when present."""
    return df.groupBy(*keys).agg(
        (F.count_distinct(value) + F.max(F.col(value).isNull().cast("int"))).alias(name)
    )


def region_counts(records: DataFrame) -> DataFrame:
    """Distinct harmonized regions per country code (NULL region counts as one)."""
    return count_distinct_with_null(records.select("country_iso", "region"), ["country_iso"], "region", "n_regions")


def region_fallback(records: DataFrame, counts: DataFrame | None = None, suffix: str = presets.REST_OF_COUNTRY_SUFFIX) -> DataFrame:
    """Fill regions the rules left open.

    A country with a single region value over all cycles gets ``region = economy``;
    otherwise a NULL region becomes '<country>: rest of the country'.
    ``counts`` has one row per country code, so it is broadcast.
    """
    counts = region_counts(records) if counts is None else counts
    c = counts.select(F.col("country_iso").alias("_f_iso"), F.col("n_regions").alias("_f_n"))
    joined = records.join(F.broadcast(c), records.country_iso.eqNullSafe(c._f_iso), "left")
    region = (
        F.when(F.col("_f_n") == 1, F.col("economy"))
        .when(F.col("region").isNull(), F.concat(F.col("country"), F.lit(suffix)))
        .otherwise(F.col("region"))
    )
    return joined.withColumn("region", region).drop("_f_iso", "_f_n")


def region_codes(lk: Lookups) -> DataFrame:
    """Region name -> region code, from sheet rows with code, country and name set."""
    named = lk.subnations.where("country_iso IS NOT NULL AND region_iso IS NOT NULL AND subnation IS NOT NULL")
    return named.groupBy(F.col("subnation").alias("_g_name")).agg(F.min_by("region_iso", "_pos").alias("_g_iso"))


def build_uids(records: DataFrame, lk: Lookups) -> DataFrame:
    """Add ``region_iso`` and six nested '/'-joined keys; a NULL part nulls deeper keys."""
    codes = region_codes(lk)
    joined = records.drop("region_iso").join(codes, F.col("region") == F.col("_g_name"), "left")
    region_iso = F.coalesce(F.col("_g_iso"), F.col("economy_iso"))
    country_uid = slash_key("cycle", "country_iso")
    economy_uid = slash_key(country_uid, "economy_iso")
    region_uid = slash_key(economy_uid, region_iso)
    stratum_uid = slash_key(region_uid, "stratum_id")
    school_uid = slash_key(stratum_uid, "school_id")
    student_uid = slash_key(school_uid, "student_id")
    return joined.withColumns(
        {
            "region_iso": region_iso,
            "country_uid": country_uid,
            "economy_uid": economy_uid,
            "region_uid": region_uid,
            "stratum_uid": stratum_uid,
            "school_uid": school_uid,
            "student_uid": student_uid,
        }
    ).drop("_g_name", "_g_iso")


def identify(records: DataFrame, lk: Lookups) -> DataFrame:
    """All identifier steps on stacked raw records, in order.

    The region-count aggregate reads a narrow projection of the same records, so the
    scan is pruned to the few identifier columns it needs.
    """
    located = resolve_subnation(normalize_ids(resolve_country(records, lk)), lk)
    regioned = harmonize_regions(located, lk)
    counts = region_counts(regioned)
    return build_uids(region_fallback(regioned, counts), lk)
