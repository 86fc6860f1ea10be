"""Imputation of the long layout, group by group, and what surrounds it.

- ``imputation_plan``: per coverage cell, the columns to impute and those skipped
  for low coverage (a small table, broadcast to the rows).
- ``impute_groups``: imputation by chained equations, separately per (cycle, country,
  region). In each sweep, Spark sums the cross-products of the columns over all rows of
  an area; the coefficients that follow from them are a small matrix per area. At last
  every gap gets the value of an observed row with a close prediction. For that, the rows
  of an area are dealt into parts by a hash of the student, so a country holding a third
  of all students is many bounded tasks with one model. Draws are seeded from the seed and
  the row, so results repeat and do not depend on partitioning. An area that fails is
  returned unimputed as a whole, with its error message; others are not affected.
- ``rederive``: covariates that are functions of imputed ones, recomputed.
- ``donor_bin_draws``: replace a binned answer by a draw from a donor distribution.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add, and_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavelake import presets
from wavelake.functions import ordinal_max, repeatable_uniform
from wavelake.operators import mice

GROUP_KEYS = ("cycle", "country", "region")
DEFAULT_SEED = 1
#: Rows of a part, and how many observed values of each column all parts of an area have besides
#: their own: every part can then fill columns that few rows observe.
PART_ROWS = 100_000
SHARED_VALUES = 1_000


def candidate_columns(cycle: int) -> tuple[list[str], list[str]]:
    """Outcomes (always imputed) and covariates (imputed with enough coverage) of a cycle."""
    outcomes = list(presets.OUTCOME_SCALES) + list(presets.OUTCOME_SCALES_BY_CYCLE.get(cycle, ()))
    return outcomes, list(presets.IMPUTATION_COVARIATES)


def imputation_plan(cov: DataFrame, populated: DataFrame, quality: int = 50) -> DataFrame:
    """Per populated coverage cell: sorted arrays of imputed and skipped columns.

    A covariate is imputed when its cell coverage, in whole percent, is at least
    ``quality``. ``populated`` lists the (cycle, country, economy, region) cells
    that have students.
    """
    keys = ["cycle", "country", "economy", "region"]
    cells = cov.join(F.broadcast(populated.select(*keys).distinct()), [cov[k].eqNullSafe(populated[k]) for k in keys], "left_semi")
    covariates = list(presets.IMPUTATION_COVARIATES)
    passes = [F.when(F.round(F.col(c) * 100) >= F.lit(quality), F.lit(c)) for c in covariates]
    fails = [F.when(~(F.round(F.col(c) * 100) >= F.lit(quality)), F.lit(c)) for c in covariates]
    outcome_expr = F.array(*[F.lit(o) for o in presets.OUTCOME_SCALES])
    for cycle, extra in presets.OUTCOME_SCALES_BY_CYCLE.items():
        outcome_expr = F.when(F.col("cycle") == cycle, F.array(*[F.lit(o) for o in (*presets.OUTCOME_SCALES, *extra)])).otherwise(outcome_expr)
    imputed = F.array_sort(F.concat(outcome_expr, F.filter(F.array(*passes), lambda x: x.isNotNull())))
    skipped = F.array_sort(F.filter(F.array(*fails), lambda x: x.isNotNull()))
    return cells.select(*keys, imputed.alias("imputed"), skipped.alias("skipped"))


def _seed(seed: int, area: str, sweep: int) -> int:
    return int.from_bytes(hashlib.sha256(repr((seed, area, sweep)).encode()).digest()[:8], "little")


def _start_equations(rows: DataFrame, model: Sequence[str]) -> dict[str, mice.Equations]:
    """Means and labels of the columns that some row of an area has and some plan chooses, by area."""
    labelled = {*presets.BOOLEAN_COVARIATES, *presets.CATEGORICAL_COVARIATES}
    known = [F.sort_array(F.collect_set(c)).alias(c) if c in labelled else F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("deviation")).alias(c) for c in model]
    out = {}
    # One row for each area, however many students there are.
    for r in rows.groupBy("_area").agg(F.bit_or("_chosen").alias("_chosen"), *known).toLocalIterator():
        chosen = [c for place, c in enumerate(model) if r._chosen >> place & 1]
        numbers = {c: (r[c].mean, r[c].deviation) for c in chosen if c not in labelled and r[c].mean is not None}
        out[r._area] = mice.Equations(numbers, {c: r[c] for c in chosen if c in labelled and r[c]})
    return out


def _add_sweep(rows: DataFrame, equations: dict[str, mice.Equations], failed: dict[str, str], seed: int, sweep: int) -> None:
    """Fit each area's columns on each other, over all of its rows. Areas that fail move to ``failed``."""
    shared = rows.sparkSession.sparkContext.broadcast(equations)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        errors: dict[str, str] = {}
        for batch in batches:
            for area, own in batch.groupby("_area", sort=False):
                if area in shared.value and shared.value[area].places and area not in errors:
                    try:
                        sums[area] = sums.get(area, 0) + shared.value[area].cross_products(own, own["_row"].to_numpy())
                    except Exception as error:
                        errors[area] = f"{type(error).__name__}: {error}"
        yield pd.DataFrame({"_area": list(sums), "found": [x.tobytes() for x in sums.values()], "message": None}, dtype=object)
        yield pd.DataFrame({"_area": list(errors), "found": None, "message": list(errors.values())}, dtype=object)

    def solve(key: tuple[str], parts: pd.DataFrame) -> pd.DataFrame:
        found, message = None, next(iter(parts["message"].dropna()), None)
        if message is None:
            own = shared.value[key[0]]
            try:
                sums = np.sum([np.frombuffer(x) for x in parts["found"]], axis=0).reshape(-1, own.width, own.width)
                found = own.solve(sums, np.random.default_rng(_seed(seed, key[0], sweep))).tobytes()
            except Exception as error:
                message = f"{type(error).__name__}: {error}"
        return pd.DataFrame({"_area": [key[0]], "found": [found], "message": [message]}, dtype=object)

    schema = "_area string, found binary, message string"
    for r in rows.mapInPandas(add_up, schema).groupBy("_area").applyInPandas(solve, schema).collect():
        if r.message is None:
            equations[r._area].sweeps.append(np.frombuffer(r.found).reshape(-1, equations[r._area].width))
        else:
            failed[r._area] = r.message
            del equations[r._area]


def impute_groups(
    rows: DataFrame,
    plan: DataFrame,
    model_columns: Sequence[str],
    *,
    seed: int = DEFAULT_SEED,
    part_rows: int = PART_ROWS,
    shared_values: int = SHARED_VALUES,
    sweeps: int = mice.SWEEPS,
    key: str = "student_uid",
) -> DataFrame:
    """Impute ``model_columns`` of long ``rows`` per (cycle, country, region).

    ``rows`` carries the student's ``key``, ``i``, the group keys, ``economy`` and the model
    columns. They are read once per sweep, so they should be stored, best in the order of the
    group keys. Each row gets the columns that ``plan`` chooses for its own cycle, country, economy
    and region; a column that no row of the group has stays NULL. Returns the same columns
    (observed cells unchanged) plus ``_status`` ('ok' or 'failed') and ``_message``.
    """
    keys = ["cycle", "country", "economy", "region"]
    model, columns = list(model_columns), rows.columns
    # The columns chosen for a row are the bits of one number, as each row carries it to its task.
    bits = [F.when(F.array_contains("imputed", c), F.lit(1 << place)).otherwise(0).cast("long") for place, c in enumerate(model)]
    p = plan.select(*[F.col(k).alias(f"_p_{k}") for k in keys], reduce(add, bits).alias("_chosen"))
    placed = rows.select("*", F.to_json(F.struct(*GROUP_KEYS)).alias("_area"), F.xxhash64(F.lit(seed), key, "i").alias("_row"))
    planned = placed.join(F.broadcast(p), reduce(and_, [F.col(k).eqNullSafe(F.col(f"_p_{k}")) for k in keys]), "left")
    planned = planned.withColumn("_chosen", F.coalesce("_chosen", F.lit(0).cast("long"))).drop(*[f"_p_{k}" for k in keys])
    equations, failed = _start_equations(planned, model), {}
    for sweep in range(sweeps):
        _add_sweep(placed.select("_area", "_row", *model), equations, failed, seed, sweep)
    shared = rows.sparkSession.sparkContext.broadcast((equations, failed))

    sizes = placed.groupBy("_area").agg(F.ceil(F.count("*") / part_rows).cast("int").alias("_parts"), F.struct(*[F.count(c).alias(c) for c in model]).alias("_observed"))
    # The fewer rows observe a column, the more of them go to all parts.
    needed = F.greatest(F.lit(0.0), *[F.when(F.col(c).isNotNull(), F.lit(float(shared_values)) / F.col("_observed")[c]) for c in model])
    everywhere = (F.col("_parts") > 1) & (F.pmod(F.xxhash64("_row"), F.lit(2**52)) / 2**52 < needed)
    dealt = (
        planned.join(F.broadcast(sizes), "_area")
        .withColumn("_own", F.pmod(F.xxhash64(key), F.col("_parts")).cast("int"))
        .withColumn("_part", F.explode(F.when(everywhere, F.sequence(F.lit(0), F.col("_parts") - 1)).otherwise(F.array("_own"))))
        .drop("_parts", "_observed")
    )
    schema = T.StructType([*rows.schema.fields, T.StructField("_status", T.StringType()), T.StructField("_message", T.StringType())])

    def run(place: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("_row" if part["_row"].is_unique else ["_row", key, "i"], kind="stable").reset_index(drop=True)
        own, (equations, failed) = (part["_own"] == part["_part"]).to_numpy(), shared.value
        if place[0] in equations:
            wanted = {c: own & (part["_chosen"].to_numpy() >> model.index(c) & 1 == 1) for c in equations[place[0]].places}
            part = equations[place[0]].complete(part, part["_row"].to_numpy(), wanted)
        return part.loc[own, columns].assign(_status="failed" if place[0] in failed else "ok", _message=failed.get(place[0]))

    return dealt.groupBy("_area", "_part").applyInPandas(run, schema)


def rederive(rows: DataFrame, years: DataFrame, donor_medians: DataFrame) -> DataFrame:
    """Recompute grade_lag, highest_isced and both years-of-schooling columns.

    ``years`` maps a level to years (one row per level); ``donor_medians`` is the
    donor-cycle table per (country, economy, region, level). For every cycle, the
    by-country years come from the donor row with the same economy, region and level
    (NULL matches NULL; of several rows the one with the smallest country).
    """
    y = years.select(F.col("_y_level").alias("_lv"), F.col("_y_years").alias("_yrs"))
    w = Window.partitionBy("economy", "region", "highest_isced").orderBy(F.col("country").asc_nulls_last())
    d = (
        donor_medians.withColumn("_n", F.row_number().over(w))
        .where("_n = 1")
        .select(F.col("economy").alias("_d_e"), F.col("region").alias("_d_r"), F.col("highest_isced").alias("_d_l"), F.col("pared_median").alias("_d_m"))
    )
    base = rows.withColumns(
        {"grade_lag": F.lit(0.0) - F.col("grade_lead"), "highest_isced": ordinal_max("mothers_isced", "fathers_isced")}
    )
    with_years = base.join(F.broadcast(y), F.col("highest_isced") == F.col("_lv"), "left")
    cond = F.col("economy").eqNullSafe(F.col("_d_e")) & F.col("region").eqNullSafe(F.col("_d_r")) & F.col("highest_isced").eqNullSafe(F.col("_d_l"))
    joined = with_years.join(F.broadcast(d), cond, "left")
    return joined.withColumns({"parental_education": F.col("_yrs"), "parental_education_by_country": F.col("_d_m")}).drop(
        "_lv", "_yrs", "_d_e", "_d_r", "_d_l", "_d_m"
    )


def _donor_ranks(donors: DataFrame, spread: int) -> DataFrame:
    """0-based rank of each donor value within its bin, computed without one task per bin.

    Approximate quantiles cut each bin into ``spread`` ordered sub-ranges; ranks are
    counted inside each sub-range (one window partition each) and offset by the sizes
    of the lower sub-ranges, so a bin holding most donors is ranked by many tasks.
    """
    probs = F.array(*[F.lit(q / spread) for q in range(1, spread)])
    bounds = donors.groupBy("bin").agg(F.percentile_approx("_v", probs, 10000).alias("_bounds"))
    placed = donors.join(F.broadcast(bounds), "bin").withColumn(
        "_sub", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col("_v")))
    ).drop("_bounds")
    sizes = placed.groupBy("bin", "_sub").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.partitionBy("bin").orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_size")
    within = placed.withColumn("_within", F.row_number().over(Window.partitionBy("bin", "_sub").orderBy("_v")) - 1)
    return within.join(offsets, ["bin", "_sub"]).select("bin", "_v", (F.col("_offset") + F.col("_within")).alias("_rank"))


def donor_bin_draws(
    recipients: DataFrame,
    donors: DataFrame,
    value: str,
    bins: Sequence[tuple[float | None, float | None]],
    *,
    key: str = "student_uid",
    seed: int = 1,
    spread: int = 32,
) -> DataFrame:
    """Replace each recipient's binned answer by a draw from the donors' values in its bin.

    ``recipients`` carry ``key`` and ``bin`` (an index into ``bins``); ``donors`` carry
    ``value``. Bins are (lower, upper] with None for an open end. The draw is the
    donors' empirical quantile at a repeatable uniform u, interpolated between order
    statistics at h = (n - 1)u, found by equi-joins on the two neighbouring ranks.
    """
    cond = None
    for i, (lo, hi) in enumerate(bins):
        c = F.lit(True)
        if lo is not None:
            c = c & (F.col(value) > F.lit(lo))
        if hi is not None:
            c = c & (F.col(value) <= F.lit(hi))
        cond = F.when(c, F.lit(i)) if cond is None else cond.when(c, F.lit(i))
    d = donors.where(F.col(value).isNotNull()).select(cond.alias("bin"), F.col(value).alias("_v")).where(F.col("bin").isNotNull())
    ranked = _donor_ranks(d, spread)
    counts = d.groupBy("bin").agg(F.count(F.lit(1)).alias("_n"))
    u = repeatable_uniform(seed, F.lit("donor-bin"), F.col(key))
    r = recipients.join(F.broadcast(counts), "bin", "left").withColumn("_h", (F.col("_n") - 1) * u)
    r = r.withColumns({"_lo": F.floor("_h").cast("long"), "_hi": F.ceil("_h").cast("long")})
    lo = ranked.select(F.col("bin").alias("_b1"), F.col("_rank").alias("_r1"), F.col("_v").alias("_v1"))
    hi = ranked.select(F.col("bin").alias("_b2"), F.col("_rank").alias("_r2"), F.col("_v").alias("_v2"))
    j = r.join(lo, (F.col("bin") == F.col("_b1")) & (F.col("_lo") == F.col("_r1")), "left").join(
        hi, (F.col("bin") == F.col("_b2")) & (F.col("_hi") == F.col("_r2")), "left"
    )
    drawn = F.col("_v1") + (F.col("_h") - F.col("_lo")) * (F.col("_v2") - F.col("_v1"))
    return j.withColumn(f"{value}_drawn", drawn).drop("_n", "_h", "_lo", "_hi", "_b1", "_r1", "_v1", "_b2", "_r2", "_v2")
