"""Places of rows in a global order, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavelake.llm.graph import cut_lineage


def with_positions(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """The stored rows with ``position``, from 0 among rows of equal ``group`` columns, the
    ``size`` of the group, and ``place``, which ascends over all rows.

    Nulls come first and are equal to each other in ``group``. Rows are dealt out by range and
    counted there; a prefix sum over the ranges does the rest. Equal rows keep the order in
    which they were read and may lie in several ranges, so no group is gathered in one task.
    ``rows`` must not have columns of these three names.
    """
    keys = [*group, *order, "place"]
    dealt = rows.withColumn("place", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    stored = cut_lineage(dealt.withColumn("place", F.monotonically_increasing_id())).withColumn("range", F.shiftright("place", 33))
    same = Window.partitionBy(*group)
    spans = stored.groupBy(*group, "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    spans = spans.select(*[F.col(c).alias(f"of_{c}") for c in group], F.col("range").alias("of_range"), "first", (F.sum("n").over(same.orderBy("range")) - F.col("n")).alias("before"), F.sum("n").over(same).alias("size"))
    matches = F.col("range") == F.col("of_range")
    for c in group:
        matches &= F.col(c).eqNullSafe(F.col(f"of_{c}"))
    position = F.col("before") + F.col("place") - F.col("first")
    return stored.join(spans, matches).select(*rows.columns, "place", position.alias("position"), "size")
