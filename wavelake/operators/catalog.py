"""The scale catalogue: which scales each cycle tested, with weights and status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelake import CYCLES, presets
from wavelake.operators.reshape import unpivot_cycles
from wavelake.sources.tables import Lookups


def domain_catalog(lk: Lookups) -> DataFrame:
    """One row per (cycle, scale) tested: weight names, major and link status, draws, replicates."""
    sheet = lk.domain_suffixes
    columns = ["domain", "subdomain", *[f"c{c}" for c in CYCLES]]
    scales = sheet.groupBy("scale").agg(F.min_by(F.struct(*columns), "_pos").alias("first")).select("scale", "first.*")
    tested = unpivot_cycles(scales, ["domain", "subdomain", "scale"], "suffix")
    tested = tested.where(F.col("suffix").isNotNull())
    major = None
    for cycle, domain in presets.MAJOR_DOMAIN.items():
        cond = (F.col("cycle") == cycle) & (F.col("domain") == domain)
        major = cond if major is None else major | cond
    linked = F.col("scale").isin(*presets.ALWAYS_LINKED_SCALES)
    for domain, since in presets.LINKED_FROM.items():
        linked = linked | ((F.col("domain") == domain) & (F.col("cycle") >= since))
    return tested.select(
        "cycle",
        "domain",
        "subdomain",
        "scale",
        F.concat(F.lit("w_"), F.col("domain"), F.lit("_student_final")).alias("final_weights"),
        F.concat(F.lit("w_"), F.col("domain"), F.lit("_student_r")).alias("replicate_weights"),
        F.coalesce(major, F.lit(False)).alias("is_major"),
        F.coalesce(linked, F.lit(False)).alias("is_linked"),
        F.when(F.col("cycle") >= 2015, F.lit(10)).otherwise(F.lit(5)).alias("pvs"),
        F.lit(presets.REPLICATES).alias("rws"),
    )
