"""How much of what was delivered survives harmonization, for each background column.

Whether a student's original value was delivered is noted before it is harmonized and carried
along with the student, so that one aggregation counts delivered and kept values alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelake import CYCLES, presets
from wavelake.sources.waves import raw_name

BIRTHPLACES = ("birthplace_self", "birthplace_mother", "birthplace_father")
#: Harmonized columns, and the delivered items under their canonical names. Of several, any counts.
ITEMS = {
    "sex": ("gender",),
    "age": ("age",),
    "mothers_isced": ("misced",),
    "fathers_isced": ("fisced",),
    "immigrant_generation": ("immig", *BIRTHPLACES),
    "speaks_test_language_at_home": ("language_at_home",),
    "grade_lead": ("grade",),
    "highest_isei": ("hisei",),
    "escs": ("escs",),
}


def original_name(column: str, cycle: int) -> str:
    """Name of the delivered column, or columns, that ``column`` comes from in a cycle."""
    source = presets.INDEX_SOURCE[cycle]
    if column == "highest_isei" and source == "trend" or column == "escs" and source != "delivered":
        return {"highest_isei": "hisei_trend", "escs": "escs_trend"}[column]
    names = [raw_name(presets.COVARIATE_ALIASES[item], cycle) for item in ITEMS[column]]
    return ", ".join(n for n in names if n)


def delivered_items() -> Column:
    """For each column, whether its original value is there, sentinel codes included."""
    return F.struct(*[F.coalesce(*[F.col(i).cast("string") for i in items]).isNotNull().alias(column) for column, items in ITEMS.items()])


def with_reissued(delivered: str = "delivered") -> Column:
    """The same, after re-issued indices took the place of delivered ones in their cycles."""
    source = {s: F.col("cycle").isin(*[c for c in CYCLES if presets.INDEX_SOURCE[c] == s]) for s in ("trend", "delivered")}
    items = F.col(delivered)
    isei = F.when(source["trend"], F.col("hisei_trend").isNotNull()).otherwise(items["highest_isei"])
    escs = F.when(source["delivered"], items["escs"]).otherwise(F.col("escs_trend").isNotNull())
    return items.withField("highest_isei", isei).withField("escs", escs)


def column_origins(students: DataFrame) -> DataFrame:
    """Per cycle and column: original name, students, delivered and kept values. ``students`` has
    the harmonized columns and the struct ``delivered``."""
    counts = [F.count("*").alias("students")]
    for c in ITEMS:
        counts += [F.count_if(F.col("delivered")[c]).alias(f"delivered_{c}"), F.count(c).alias(f"kept_{c}")]
    rows = []
    for c in ITEMS:
        names = F.create_map(*[F.lit(x) for cycle in CYCLES for x in (cycle, original_name(c, cycle))])
        rows.append(F.struct(F.lit(c).alias("column"), names[F.col("cycle")].alias("original_name"), "students", F.col(f"delivered_{c}").alias("delivered"), F.col(f"kept_{c}").alias("kept")))
    return students.groupBy("cycle").agg(*counts).select("cycle", F.inline(F.array(*rows)))
