"""Land student records from the files in which they arrive, with Structured Streaming.

An economy delivers its records of a cycle as a shipment, and may deliver it anew as a later
version, which replaces the earlier ones as a whole. The files of a version arrive apart, late
or twice. So arriving records are only added, each micro-batch to a folder of its own number,
which a repeated batch overwrites. Which records count is decided when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wavelake.plans.layouts import scratch_path
from wavelake.sources.tables import table_path


def land_files(spark: SparkSession, incoming: str, destination: str, checkpoint: str, *, once: bool = True) -> StreamingQuery:
    """Add records of the Parquet files at ``incoming`` that are new since the last start with
    this ``checkpoint``. With ``once``, take what is there and stop; else go on every minute."""

    def add(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").option("compression", "zstd").parquet(f"{destination}/batch={number}")

    stream = spark.readStream.schema(spark.read.parquet(incoming).schema).parquet(incoming)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()


def versioned_records(arrived: DataFrame) -> DataFrame:
    """Each distinct record once, with ``counts``: whether its version is its shipment's last."""
    latest = arrived.groupBy("shipment").agg(F.max("version").alias("_latest"))
    return arrived.distinct().join(latest, "shipment").withColumn("counts", F.col("version") == F.col("_latest")).drop("_latest")


def land_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Land all deliveries, store the records that count apart from those that were replaced
    (folders ``counts=true`` and ``counts=false``), and summarize them by cycle."""
    work = scratch_path(spark, "deliveries")
    files = table_path(folder, "deliveries").replace(".parquet", "[.]parquet")  # as a pattern, one file may be streamed like a folder
    land_files(spark, files, f"{work}/arrived", f"{work}/progress").awaitTermination()
    records = versioned_records(spark.read.parquet(f"{work}/arrived").drop("batch"))
    records.write.partitionBy("counts").option("compression", "zstd").parquet(f"{work}/records")
    stored, counts = spark.read.parquet(f"{work}/records"), F.col("counts").cast("boolean")
    return stored.groupBy("cycle").agg(
        F.count_if(counts).alias("rows"),
        F.count_distinct(F.when(counts, F.col("shipment"))).alias("shipments"),
        F.count_if(~counts).alias("replaced"),
    )
