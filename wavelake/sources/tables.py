"""Readers for raw deliveries and lookup sheets.

Raw deliveries grow with the survey and are read lazily, with the delivery order
(file and row position) kept as columns so that later steps can prefer re-sent
records. Lookup sheets are reference tables with declared types. They are usually small,
and Spark then broadcasts them by itself; larger ones are joined by a shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CYCLE_CODE_COLUMNS = ", ".join(f"c{c} string" for c in (2000, 2003, 2006, 2009, 2012, 2015, 2018, 2022))
_POPULATION_STATISTICS = (
    "pop_15yo_total",
    "pop_15yo_enrolled",
    "target_population",
    "school_level_exclusions",
    "target_after_school_exclusions",
    "school_exclusion_rate",
    "participating_students",
    "weighted_participants",
    "within_school_exclusions",
    "weighted_exclusions",
    "ineligible_students",
    "weighted_ineligible",
    "overall_exclusion_rate",
    "coverage_index_1",
    "coverage_index_2",
    "coverage_index_3",
    "school_response_before",
    "school_response_after",
    "student_response_rate",
    "schools_sampled",
    "schools_participating",
    "students_sampled",
    "students_assessed",
)
POPULATION_STATISTICS = _POPULATION_STATISTICS

LOOKUP_SCHEMAS = {
    "country_names": "iso_alpha_3 string, name string, official_name string, bloc_name string",
    "economies": "economy string, name string, country string",
    "subnations": f"country_iso string, region_iso string, subnation string, {_CYCLE_CODE_COLUMNS}",
    "strata_lists": "cycle int, region string, stratum string",
    "region_rules": (
        "rule_order bigint, subnation string, only_cycle int, except_cycle int, "
        "excluded_strata_of string, test_language_not string, region string"
    ),
    "domain_suffixes": f"domain string, subdomain string, scale string, {_CYCLE_CODE_COLUMNS}",
    "isced_years": (
        "country_iso string, isced_1 double, isced_2 double, isced_3bc double, "
        "isced_3a_4 double, isced_5b double, isced_5a_6 double"
    ),
    "memberships": "country_iso string, organization string, since int, until int",
    "population_sheet": "cycle int, country string, economy string, region string, "
    + ", ".join(f"{s} double" for s in _POPULATION_STATISTICS),
}
"""Declared column types of every lookup sheet."""

MISSING_TEXT = ("", "NA")


def table_path(folder: str, name: str) -> str:
    """Path of a table in a folder: ``name.parquet`` when present, else ``name.csv``."""
    base = folder.rstrip("/")
    parquet = f"{base}/{name}.parquet"
    csv = f"{base}/{name}.csv"
    if "://" not in base and not os.path.exists(parquet) and os.path.exists(csv):
        return csv
    return parquet


def read_table(spark: SparkSession, folder: str, name: str, *, with_order: bool = False) -> DataFrame:
    """Read one Parquet table lazily; optionally keep its delivery order.

    ``_file`` and ``_row`` (file path and row position within it) identify where each
    record sits in the delivery, which breaks ties toward later deliveries.
    """
    df = spark.read.parquet(table_path(folder, name))
    if with_order:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )
    return df


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Read a CSV file with a header and declared types; empty and NA text are NULL."""
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", "NA")
        .option("emptyValue", None)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df


def _declared(df: DataFrame, schema: str) -> DataFrame:
    """Cast to the declared types and turn empty or 'NA' text into NULL."""
    struct = T._parse_datatype_string(schema)
    missing = [f.name for f in struct.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"lookup sheet lacks declared columns {missing}")
    cols = []
    for f in struct.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType) or isinstance(df.schema[f.name].dataType, T.StringType):
            c = F.when(c.cast("string").isin(*MISSING_TEXT), F.lit(None)).otherwise(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    carry = [c for c in ("_file", "_row") if c in df.columns]
    return df.select(*cols, *carry)


class Lookups:
    """The reference sheets of a survey, each a DataFrame under its name.

    A sheet has a ``_pos`` column, its rows' place in the file, so that "first listed wins"
    rules are explicit. Sheets are read and joined like any other table, whatever their size.
    """

    def __init__(self, spark: SparkSession, folder: str, names: Sequence[str] = tuple(LOOKUP_SCHEMAS)):
        self.spark = spark
        self.frames = {name: _read_sheet(spark, folder, name) for name in names}
        self._settings: dict[str, list[Row]] = {}

    def __getattr__(self, name: str) -> DataFrame:
        frames = self.__dict__.get("frames", {})
        if name in frames:
            return frames[name]
        raise AttributeError(name)

    def settings(self, name: str) -> list[Row]:
        """Rows, in order, of a sheet that says which expressions and columns a job has."""
        if name not in self._settings:
            self._settings[name] = self.frames[name].orderBy("_pos").drop("_pos").collect()
        return self._settings[name]


def _read_sheet(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = LOOKUP_SCHEMAS[name]
    path = table_path(folder, name)
    if path.endswith(".csv"):
        raw = read_csv(spark, path, schema).select("*", F.col("_metadata.file_path").alias("_file"))
        raw = raw.withColumn("_row", F.monotonically_increasing_id())
    else:
        raw = read_table(spark, folder, name, with_order=True)
    return _declared(raw, schema).select("*", F.struct("_file", "_row").alias("_pos")).drop("_file", "_row")


def scan_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """One row per lookup sheet: its name, rows and declared columns."""
    parts = [
        sheet.agg(F.lit(name).alias("table"), F.count("*").alias("rows"), F.lit(len(sheet.columns) - 1).alias("columns"))
        for name, sheet in Lookups(spark, folder).frames.items()
    ]
    return reduce(DataFrame.unionByName, parts)
