"""Weighted percentiles of scores for every plausible value and replicate weight.

Weights are summed in narrow bins of scores first. The sums tell in which bin each percentile lies,
and only students in those bins are sorted, each percentile by itself, so that no group is ever sorted
as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavelake import presets
from wavelake.operators.draws import draw_statistics, draws_in, scores_of, weights_of

#: Width of a bin in points; a cycle's scores spread over some hundreds.
BIN = 4.0


def percentile_statistics(wide: DataFrame, domains: Sequence[str], percents: Sequence[int]) -> DataFrame:
    """Percentiles per cycle, country and domain, and the distance of the last from the first.

    The p-th percentile is the smallest score that students with at least p % of the weight do not
    exceed. A figure that needs a draw or weight set without students is NULL.
    """
    groups = ["cycle", "country", "domain"]
    scores = F.array(*[F.struct(F.lit(d).alias("domain"), scores_of(d).alias("scores"), weights_of(d).alias("weights")) for d in domains])
    students = wide.where("country IS NOT NULL").select("cycle", "country", F.inline(scores)).select(*groups, "weights", F.posexplode("scores").alias("i", "y"))
    students = students.where(F.col("y").isNotNull() & (F.col("i") < draws_in())).withColumns({"i": F.col("i") + 1, "bin": F.floor(F.col("y") / BIN)})
    weight = lambda r: F.get("weights", F.lit(r))
    sums = F.array(*[F.coalesce(F.sum(F.when(weight(r) > 0, weight(r))), F.lit(0.0)) for r in range(presets.REPLICATES + 1)])
    bins = students.groupBy(*groups, "i", "bin").agg(F.count_if(weight(0) > 0).alias("n"), sums.alias("sums"))

    of_set = Window.partitionBy(*groups, "i", "replicate")
    ends = bins.select(*groups, "i", "bin", F.posexplode("sums").alias("replicate", "w")).withColumns({"end": F.sum("w").over(of_set.orderBy("bin")), "total": F.sum("w").over(of_set)})
    ends = ends.withColumn("before", F.lag("end", 1, 0.0).over(of_set.orderBy("bin"))).withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
    target = F.col("total") * F.col("percent") / 100
    wanted = ends.where((F.col("total") > 0) & (F.col("before") < target) & (target <= F.col("end")))
    wanted = wanted.groupBy(*groups, "i", "bin").agg(F.collect_list(F.struct("replicate", "percent", (target - F.col("before")).alias("rest"))).alias("wanted"))

    near = students.join(wanted, [*groups, "i", "bin"]).select(*groups, "i", "y", "weights", F.inline("wanted")).withColumn("w", F.get("weights", F.col("replicate"))).where("w > 0")
    reached = F.sum("w").over(Window.partitionBy(*groups, "i", "replicate", "percent").orderBy("y")) >= F.col("rest")
    found = near.withColumn("reached", reached).groupBy(*groups, "i", "replicate", "percent")
    # Where the whole bin is needed, rounding may leave the sum just below.
    found = found.agg(F.coalesce(F.min(F.when(F.col("reached"), F.col("y"))), F.max("y")).alias("y"))

    one = {f"p{p}": F.max(F.when(F.col("percent") == p, F.col("y"))) for p in percents}
    low, high = f"p{percents[0]}", f"p{percents[-1]}"
    wide_found = found.groupBy(*groups, "i", "replicate").agg(*[c.alias(name) for name, c in one.items()]).withColumn(f"{high}-{low}", F.col(high) - F.col(low))
    names = [*one, f"{high}-{low}"]
    measures = wide_found.select(*groups, "i", "replicate", F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"`{m}`").alias("estimate")) for m in names])), F.lit(0).cast("long").alias("n"))
    # A row for each draw there should be, so that a missing one shows.
    counted = bins.where("i = 1").groupBy(*groups).agg(F.sum("n").alias("n")).where("n > 0")
    due = counted.select(*groups, "n", F.explode(F.sequence(F.lit(1), draws_in())).alias("i")).select("*", F.lit(0).alias("replicate"), F.lit(None).cast("double").alias("estimate"), F.explode(F.array(*map(F.lit, names))).alias("measure"))
    out = draw_statistics(measures.unionByName(due), [*groups, "measure"]).where("n > 0")
    return out.select(*groups, "measure", F.col("n").alias("n_students"), "estimate", "sampling_variance", "imputation_variance", "se")
