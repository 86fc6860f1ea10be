"""What each new version of a shipment of student records added, dropped and corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelake.sources.tables import table_path

STUDENT = ("cycle", "cnt", "schoolid", "stidstd")
VALUES = ("hisei", "escs")


def version_changes(deliveries: DataFrame) -> DataFrame:
    """One row per ``shipment`` and ``version`` but its lowest: students ``added``, ``dropped``, ``corrected``
    and ``unchanged`` since the next lower version that is there.

    A record sent twice counts once. A student is corrected if the values of all their records differ,
    whatever their order, file and line. Each version of a student is read once and stands both for
    itself and for what the next version is compared with, so versions are not joined with each other.
    """
    versions = deliveries.select("shipment", "version").distinct()
    order = Window.partitionBy("shipment").orderBy("version")
    versions = versions.select("shipment", "version", F.lag("version").over(order).alias("before"), F.lead("version").over(order).alias("after"))
    counted = deliveries.distinct().groupBy("shipment", "version", *STUDENT, *VALUES).agg(F.count("*").alias("times"))
    held = counted.groupBy("shipment", "version", *STUDENT).agg(F.sort_array(F.collect_list(F.struct(*VALUES, "times"))).alias("held"))
    roles = F.array(
        F.struct(F.col("version").alias("of"), F.col("before"), F.col("held").alias("now")),
        F.struct(F.col("after").alias("of"), F.col("version").alias("before"), F.lit(None).alias("now")),
    )
    was = F.when(F.col("of") != F.col("version"), F.col("held"))
    compared = held.join(versions, ["shipment", "version"]).select("shipment", "version", *STUDENT, "held", F.inline(roles))
    compared = compared.where("of IS NOT NULL AND before IS NOT NULL").withColumn("was", was)
    students = compared.groupBy("shipment", "of", "before", *STUDENT).agg(F.max("now").alias("now"), F.max("was").alias("was"))
    count = lambda condition: F.count_if(F.expr(condition))
    return students.groupBy("shipment", F.col("of").alias("version"), F.col("before").alias("previous_version")).agg(
        count("was IS NULL").alias("added"), count("now IS NULL").alias("dropped"), count("now != was").alias("corrected"), count("now = was").alias("unchanged")
    )


def delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of each re-delivered shipment, for review before it replaces published data."""
    return version_changes(spark.read.parquet(table_path(folder, "deliveries")))
