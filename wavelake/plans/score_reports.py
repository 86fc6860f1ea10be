"""Reports on scores: gaps between groups of students, and the ranks of countries.

All standard errors follow from the plausible values and the replicate weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelake import presets
from wavelake.operators.design import model_terms, variables
from wavelake.operators.draws import draw_statistics, draw_sums, scores_of, weights_of
from wavelake.operators.percentiles import percentile_statistics
from wavelake.plans import estimation, jobs

#: For each gap, the condition of its first group; students with a value outside it are in the second.
GAPS = {
    "sex": "sex = 'Female'",
    "immigrant_generation": "immigrant_generation = 'Native'",
    "speaks_test_language_at_home": "speaks_test_language_at_home",
}
#: Students with equal values here are of one group when score changes are explained.
BACKGROUND = ("immigrant_generation", "speaks_test_language_at_home", "highest_isced")
ADJUSTED_FOR = ("escs * sex", "immigrant_generation", "speaks_test_language_at_home")


def gaps_between_groups(wide: DataFrame, domains: Sequence[str] = presets.DOMAINS) -> DataFrame:
    """Mean score of the first group of each of ``GAPS`` minus that of the second, per cycle, country and domain.

    Students are summed by the combination of their groups, of which there are few; each gap then adds up
    the combinations that it needs.
    """
    scores = F.array(*[F.struct(F.lit(d).alias("domain"), scores_of(d).alias("scores"), weights_of(d).alias("weights")) for d in domains])
    rows = wide.where("country IS NOT NULL").select("cycle", "country", *[F.expr(first).alias(gap) for gap, first in GAPS.items()], F.inline(scores))
    groups = ["cycle", "country", "domain"]
    sides = F.array(*[F.struct(F.lit(gap).alias("gap"), F.col(gap).alias("is_first")) for gap in GAPS])
    sums = draw_sums(rows, [*groups, *GAPS]).select(*groups, "i", "replicate", "n", "_xx0_0", "_xy0", F.inline(sides)).where("is_first IS NOT NULL")
    side = lambda c, first: F.sum(F.when(F.col("is_first") == first, F.col(c)))
    mean = lambda first: F.try_divide(side("_xy0", first), side("_xx0_0", first))
    n = F.struct(F.coalesce(side("n", True), F.lit(0)).alias("first"), F.coalesce(side("n", False), F.lit(0)).alias("second"))
    gaps = sums.groupBy(*groups, "gap", "i", "replicate").agg((mean(True) - mean(False)).alias("estimate"), n.alias("n"))
    out = draw_statistics(gaps, [*groups, "gap"]).where("n.first > 0 AND n.second > 0")
    return out.select(*groups, "gap", F.col("n.first").alias("n_first"), F.col("n.second").alias("n_second"), F.col("estimate").alias("difference"), "sampling_variance", "imputation_variance", "se")


def score_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Score gaps by sex, immigration and home language, per cycle and country."""
    return gaps_between_groups(jobs.survey(spark, folder).wide)


def adjusted_gaps(wide: DataFrame, outcome: str = "math", predictors: Sequence[str] = ADJUSTED_FOR, domain: str = "math") -> DataFrame:
    """Weighted regression of a score on ``predictors`` per cycle and country, pooled over its draws.

    A level that a country does not have gives it no term. Where the rest has no single solution, or
    no more students than terms, the statistics are NULL.
    """
    complete = wide.where("country IS NOT NULL").dropna(subset=variables(predictors))
    terms = model_terms(complete, predictors, presets.FIRST_LEVELS)
    groups = ["cycle", "country"]
    rows = complete.select(*groups, *variables(predictors), scores_of(outcome).alias("scores"), weights_of(domain).alias("weights"))
    fits = estimation.solve_present(draw_sums(rows, groups, terms), groups, ["intercept", *[t.name for t in terms]])
    pooled = draw_statistics(fits, [*groups, "term", "n_terms"]).where("n > 0")
    solved = F.col("se").isNotNull() & (F.col("n") > F.col("n_terms"))
    figures = [F.when(solved, F.col(c)).alias(c) for c in ("estimate", "sampling_variance", "imputation_variance", "se")]
    return pooled.select(*groups, "term", "m", "n", *figures)


def adjusted_score_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in math that remain between students of equal socio-economic status and background."""
    return adjusted_gaps(jobs.survey(spark, folder).wide)


def change_parts(wide: DataFrame, catalog: DataFrame, domains: Sequence[str] = presets.DOMAINS) -> DataFrame:
    """Each country's score change since its last comparable cycle, split in two: ``composition`` is
    due to other shares of the groups of ``BACKGROUND``, ``performance`` to other scores within them.

    Only groups with students in both cycles are compared; ``compared_share`` is their share of the later
    one, and if it is 0 the other figures are NULL. Students are summed by group first, so all that
    follows has one row per country, cycle and group.
    """
    draws = lambda d: F.array_compact(scores_of(d))
    mean = lambda d: F.try_divide(F.aggregate(draws(d), F.lit(0.0), lambda total, y: total + y), F.size(draws(d)))
    scores = F.array(*[F.struct(F.lit(d).alias("domain"), mean(d).alias("y"), F.col(f"w_{d}_student_final").cast("double").alias("w")) for d in domains])
    students = wide.where("country IS NOT NULL").select("cycle", "country", F.struct(*BACKGROUND).alias("cell"), F.inline(scores)).where("y IS NOT NULL AND w > 0")
    linked = catalog.where("is_linked").select("cycle", F.col("scale").alias("domain")).distinct()
    cells = students.groupBy("country", "domain", "cycle", "cell").agg(F.sum("w").alias("w"), F.sum(F.col("w") * F.col("y")).alias("wy")).join(linked, ["domain", "cycle"])
    areas = cells.groupBy("country", "domain", "cycle").agg(F.collect_list(F.struct("cell", "w", (F.col("wy") / F.col("w")).alias("q"))).alias("cells"))
    before = F.lag(F.struct("cycle", "cells")).over(Window.partitionBy("country", "domain").orderBy("cycle"))
    pairs = areas.withColumn("before", before).where("before IS NOT NULL")
    keys = ["country", "domain", "cycle", "previous_cycle"]
    sides = [pairs.select("country", "domain", "cycle", F.col("before.cycle").alias("previous_cycle"), F.lit(side).alias("side"), F.inline(c)) for side, c in enumerate(("before.cells", "cells"))]
    of = lambda c, side: F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{c}{side}")
    both = sides[0].unionByName(sides[1]).groupBy(*keys, "cell").agg(*[of(c, side) for c in ("w", "q") for side in (0, 1)])
    compared = F.col("w0").isNotNull() & F.col("w1").isNotNull()
    total = lambda side: F.sum(F.when(compared, F.col(f"w{side}"))).over(Window.partitionBy(*keys))
    shares = both.withColumns({"p0": F.when(compared, F.col("w0") / total(0)), "p1": F.when(compared, F.col("w1") / total(1))})
    return shares.groupBy(*keys).agg(
        F.expr("sum(p1 * q1) - sum(p0 * q0)").alias("change"), F.expr("sum((p1 - p0) * (q1 + q0) / 2)").alias("composition"),
        F.expr("sum((p1 + p0) * (q1 - q0) / 2)").alias("performance"), (F.coalesce(F.sum(F.when(compared, F.col("w1"))), F.lit(0.0)) / F.sum("w1")).alias("compared_share"),
    )


def trend_composition(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each country's score change comes from a changed student population."""
    return change_parts(jobs.survey(spark, folder).wide, jobs.domain_catalog(spark, folder))


def score_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """How far weak and strong students lie apart, per cycle, country and domain."""
    return percentile_statistics(jobs.survey(spark, folder).wide, presets.DOMAINS, (10, 25, 50, 75, 90))


def ranked(means: DataFrame) -> DataFrame:
    """Position of each area by mean score in its cycle and scale, and the range of positions that the
    standard errors allow. ``means`` has one row per area, cycle and scale, so an area is compared with
    a list as long as the list of areas."""
    known = means.where("area IS NOT NULL AND estimate IS NOT NULL AND se IS NOT NULL").select("cycle", "scale", "area", "estimate", "se")
    others = known.groupBy("cycle", "scale").agg(F.collect_list(F.struct("estimate", "se")).alias("others"))
    margin = lambda o: estimation.Z_95 * F.sqrt(F.col("se") ** 2 + o["se"] ** 2)
    count = lambda condition: F.size(F.filter("others", condition)).cast("long")
    return known.join(others, ["cycle", "scale"]).select(
        "cycle", "scale", "area", F.size("others").cast("long").alias("countries"), "estimate", "se",
        (1 + count(lambda o: o["estimate"] > F.col("estimate"))).alias("position"),
        (1 + count(lambda o: o["estimate"] - F.col("estimate") > margin(o))).alias("best_position"),
        (F.size("others") - count(lambda o: F.col("estimate") - o["estimate"] > margin(o))).alias("worst_position"),
    )


def rank_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Countries ranked by mean score, with the ranks that the uncertainty of the scores allows."""
    return ranked(estimation.country_mean_scores(spark, folder))
