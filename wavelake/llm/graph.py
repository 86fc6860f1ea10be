"""Connected components of a distributed list of links, and cutting of lineage."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``, which all machines of a cluster see. Only a session
    without that setting, as on one machine, gets a folder of its own."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="wavelake-"))
    return context.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared folder and read it from there, so that a lost executor costs
    a read, not a recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Smallest reachable node of every linked node: columns ``node``, ``component``.

    Alternates two steps until nothing changes: each node hands its smallest neighbour to
    its larger neighbours, then to its smaller ones. Trees become stars in a number of
    rounds that grows with the logarithm of their size, and the number of links never
    grows. A node with very many neighbours is aggregated before the shuffle and is never
    gathered in one place. Links with a null end, and of a node with itself, are ignored.
    """
    ends = links.select(F.col(left).alias("x"), F.col(right).alias("y")).where("x != y")
    stars = cut_lineage(ends.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct())
    seen = None
    while (state := _digest(stars)) != seen:
        seen = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        outer = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = outer.groupBy("a").agg(F.min("b").alias("low"))
        inner = outer.join(lowest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        stars = cut_lineage(inner.distinct())
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
