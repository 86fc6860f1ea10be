"""Statistics over plausible values and replicate weights, from sums.

A student has up to ten draws of each score and 81 weights. Sums over students are taken for all
draws at once, with one row per student and weight that is summed before anything is shuffled; what
remains is one small row per group, draw and weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelake import presets
from wavelake.operators.design import Term, absent_terms

DRAWS = presets.MAX_PLAUSIBLE_VALUES
BRR_DENOMINATOR = presets.REPLICATES * (1 - presets.FAY_FACTOR) ** 2


def weights_of(domain: str) -> Column:
    """The final weight, then the replicate weights of a domain."""
    return F.array(*[F.col(f"w_{domain}_student_{r}").cast("double") for r in ("final", *[f"r{r}" for r in range(1, presets.REPLICATES + 1)])])


def scores_of(scale: str) -> Column:
    return F.array(*[F.col(f"pv{k}{scale}").cast("double") for k in range(1, DRAWS + 1)])


def draws_in(cycle: str = "cycle") -> Column:
    """How many draws a cycle has."""
    return F.when(F.col(cycle) >= 2015, F.lit(DRAWS)).otherwise(F.lit(5))


def draw_sums(rows: DataFrame, groups: Sequence[str], terms: Sequence[Term] = (), scores: str = "scores", weights: str = "weights") -> DataFrame:
    """Weighted sums per group, draw ``i`` and ``replicate`` (0 is the final weight).

    ``rows`` has ``cycle`` among the ``groups``, and the arrays ``scores`` and ``weights``. With 1 as
    term 0, ``_xx{a}_{b}`` sums products of terms and ``_xy{a}`` those of terms and score, over the
    ``n`` students who have both score and weight; both are NULL if there is none. ``absent`` lists the
    terms whose levels no row of the group has.
    """
    xs = range(len(terms) + 1)
    pairs = [(a, b) for a in xs for b in xs if a <= b]
    levels = [a for a, t in enumerate(terms, 1) if t.has_levels is not None]
    seen = sum(F.when(F.get(scores, F.lit(k)).isNotNull(), F.lit(1 << k)).otherwise(0) for k in range(DRAWS))
    base = rows.select(
        *groups, seen.alias("_seen"), F.lit(1.0).alias("_x0"), *[t.value.alias(f"_x{a}") for a, t in enumerate(terms, 1)],
        *[terms[a - 1].has_levels.alias(f"_has{a}") for a in levels],
        *[F.get(scores, F.lit(k)).alias(f"_y{k}") for k in range(DRAWS)], F.posexplode(weights).alias("replicate", "_w"),
    )
    x, w = (lambda a: F.col(f"_x{a}")), F.col("_w")
    by_seen = base.groupBy(*groups, "_seen", "replicate").agg(
        F.count("_w").alias("n"),
        *[F.sum(w * x(a) * x(b)).alias(f"_xx{a}_{b}") for a, b in pairs],
        *[F.sum(w * x(a) * F.col(f"_y{k}")).alias(f"_xy{a}_{k}") for a in xs for k in range(DRAWS)],
        *[F.bool_or(f"_has{a}").alias(f"_has{a}") for a in levels],
    )
    # Students with the same draws missing were summed together, so each draw now picks its sums.
    each = by_seen.withColumn("i", F.explode(F.sequence(F.lit(1), draws_in())))
    scored = F.getbit(F.col("_seen"), F.col("i") - 1) == 1
    xy = lambda a: F.get(F.array(*[F.col(f"_xy{a}_{k}") for k in range(DRAWS)]), F.col("i") - 1)
    return each.groupBy(*groups, "i", "replicate").agg(
        F.coalesce(F.sum(F.when(scored, F.col("n"))), F.lit(0)).alias("n"),
        *[F.sum(F.when(scored, F.col(f"_xx{a}_{b}"))).alias(f"_xx{a}_{b}") for a, b in pairs],
        *[F.sum(F.when(scored, xy(a))).alias(f"_xy{a}") for a in xs],
        absent_terms(terms, lambda a: F.bool_or(f"_has{a}")),
    )


def draw_statistics(values: DataFrame, keys: Sequence[str], value: str = "estimate") -> DataFrame:
    """``estimate``, its variances and ``se`` per key from one ``value`` for each draw ``i`` and ``replicate``.

    Replicates give the sampling variance, draws the imputation variance. A figure that needs a
    missing value is NULL. ``m`` is the number of draws and ``n`` that of the first, with its final weight.
    """
    final = F.col("replicate") == 0
    of_draw = values.groupBy(*keys, "i").agg(
        F.max(F.when(final, F.col(value))).alias("_t"),
        F.collect_list(F.when(~final, F.col(value))).alias("_reps"),  # one for each replicate weight
        F.max(F.when(final & (F.col("i") == 1), F.col("n"))).alias("n"),
    )
    squares = F.aggregate("_reps", F.lit(0.0), lambda total, x: total + (x - F.col("_t")) ** 2)
    of_draw = of_draw.withColumn("_u", F.when(F.size("_reps") == presets.REPLICATES, squares / BRR_DENOMINATOR))
    whole = lambda c, figure: F.when(F.count(c) == F.count("*"), figure)
    out = of_draw.groupBy(*keys).agg(
        F.count("*").cast("int").alias("m"), F.max("n").alias("n"), whole("_t", F.avg("_t")).alias("estimate"),
        whole("_u", F.avg("_u")).alias("sampling_variance"), whole("_t", F.var_samp("_t")).alias("imputation_variance"),
    )
    return out.withColumn("se", F.sqrt(F.col("sampling_variance") + (1 + 1 / F.col("m")) * F.col("imputation_variance")))
