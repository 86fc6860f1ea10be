"""Descriptive statistics over the wide dataset.

Exact quantiles and medians use ``percentile``, which keeps one value -> count map
per group and merges partial maps across tasks: memory follows distinct values, and
a hot group is pre-aggregated on every executor before the shuffle. Interpolation is
linear between order statistics (position (n - 1)p), the usual sample quantile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def weighted_mean(df: DataFrame, keys: Sequence[str], value: str, weight: str) -> DataFrame:
    """Σ w·x / Σ w over rows with non-NULL x, per key; NULL if such a row lacks a weight.

    Returns keys, ``mean``, ``n`` (rows with x) and ``weight_sum``.
    """
    has_x = F.col(value).isNotNull()
    w_x = F.when(has_x, F.col(weight))
    missing_w = F.max(F.when(has_x & F.col(weight).isNull(), F.lit(1)).otherwise(F.lit(0)))
    agg = df.groupBy(*keys).agg(
        F.sum(F.col(weight) * F.col(value)).alias("_swx"),
        F.sum(w_x).alias("_sw"),
        F.count(value).alias("n"),
        missing_w.alias("_miss"),
    ).where(F.col("n") > 0)
    clean = F.col("_miss") == 0
    return agg.select(
        *keys,
        F.when(clean, F.try_divide(F.col("_swx"), F.col("_sw"))).alias("mean"),
        "n",
        F.when(clean, F.col("_sw")).alias("weight_sum"),
    )


def group_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], ranges: int = 64) -> DataFrame:
    """Exact interpolated quantiles: ``keys`` and ``q``, an array in the order of ``probs``.

    Equal values are counted once. Approximate quantiles then cut each group into ``ranges``
    of similar size, and their row counts tell which of them hold the wanted ranks. Only those
    are sorted, each by its own task, so a group of any size is never gathered in one place.
    NULL keys form a group; groups without a value are left out.
    """
    values = df.where(F.col(value).isNotNull()).groupBy(F.struct(*keys).alias("_group"), F.col(value).cast("double").alias("_v")).agg(F.count("*").alias("_n"))
    steps = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    cuts = values.groupBy("_group").agg(F.percentile_approx("_v", steps).alias("_cuts"))
    placed = values.join(cuts, "_group").select("_group", "_v", "_n", F.size(F.filter("_cuts", lambda c: c < F.col("_v"))).alias("_range"))
    group = Window.partitionBy("_group")
    sizes = placed.groupBy("_group", "_range").agg(F.sum("_n").alias("_size"))
    sizes = sizes.select("_group", "_range", "_size", (F.sum("_size").over(group.orderBy("_range")) - F.col("_size")).alias("_before"), F.sum("_size").over(group).alias("_total"))
    position = [(F.col("_total") - 1) * F.lit(float(p)) for p in probs]
    wanted = F.array(*[f(x) for x in position for f in (F.floor, F.ceil)])
    needed = sizes.where(F.exists(wanted, lambda r: (r >= F.col("_before")) & (r < F.col("_before") + F.col("_size")))).drop("_size")
    end = F.col("_before") + F.sum("_n").over(Window.partitionBy("_group", "_range").orderBy("_v"))
    ranked = placed.join(needed, ["_group", "_range"]).withColumn("_end", end)

    def at(rank):
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_n")), F.col("_v")))

    ends = [F.struct(at(F.floor(x)).alias("low"), at(F.ceil(x)).alias("high"), F.max(x - F.floor(x)).alias("part")) for x in position]
    between = F.transform("_ends", lambda e: F.when(e["low"] == e["high"], e["low"]).otherwise(e["low"] + e["part"] * (e["high"] - e["low"])))
    return ranked.groupBy("_group").agg(F.array(*ends).alias("_ends")).select("_group.*", between.alias("q"))


def quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Exact interpolated quantiles per key: one row per (key, p); empty groups left out."""
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("q").alias("value"))
    return group_quantiles(df, keys, value, probs).select(*keys, F.inline(pairs))


def binned_proportions(df: DataFrame, keys: Sequence[str], value: str, breaks: Sequence[float]) -> DataFrame:
    """Counts and shares in left-closed bins [b_i, b_i+1); NULL and out-of-range values left out."""
    label = None
    for lo, hi in zip(breaks[:-1], breaks[1:]):
        cond = (F.col(value) >= F.lit(lo)) & (F.col(value) < F.lit(hi))
        text = F.lit(f"[{_num(lo)},{_num(hi)})")
        label = F.when(cond, text) if label is None else label.when(cond, text)
    binned = df.select(*keys, label.alias("bin")).where(F.col("bin").isNotNull())
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*keys))
    return counts.select(*keys, "bin", "n", (F.col("n") / total).alias("share"))


def _num(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else str(x)


def summary_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """n, NULL count, minimum, quartiles, maximum, mean and sample sd per key."""
    q = group_quantiles(df, keys, value, (0.25, 0.5, 0.75)).select(F.struct(*keys).alias("_group"), "q")
    agg = df.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.sum(F.col(value).isNull().cast("long")).alias("n_null"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("_sd"),
    )
    return agg.withColumn("_group", F.struct(*keys)).join(q, "_group", "left").select(
        *keys,
        "n",
        "n_null",
        "minimum",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
        "maximum",
        "mean",
        F.when(F.col("n") >= 2, F.col("_sd")).alias("sd"),
    )


def linear_fit_columns(y: str, x: str) -> list[Column]:
    """Aggregates for least squares y on x: n, intercept, slope, standard errors, r, sigma."""
    return [
        F.regr_count(y, x).alias("n"),
        F.regr_intercept(y, x).alias("_a"),
        F.regr_slope(y, x).alias("_b"),
        F.regr_sxx(y, x).alias("_sxx"),
        F.regr_syy(y, x).alias("_syy"),
        F.regr_sxy(y, x).alias("_sxy"),
        F.regr_avgx(y, x).alias("_mx"),
    ]


def linear_fit_results() -> list[Column]:
    n = F.col("n").cast("double")
    rss = F.col("_syy") - F.try_divide(F.col("_sxy") * F.col("_sxy"), F.col("_sxx"))  # NULL where all x are equal
    sigma = F.sqrt(F.try_divide(F.when(rss > 0, rss).when(rss <= 0, 0.0), n - 2))
    r2 = F.try_divide(F.col("_sxy") * F.col("_sxy"), F.col("_sxx") * F.col("_syy"))
    return [
        F.col("_a").alias("intercept"),
        F.col("_b").alias("slope"),
        (sigma * F.sqrt(F.lit(1.0) / n + F.try_divide(F.col("_mx") * F.col("_mx"), F.col("_sxx")))).alias("se_intercept"),
        F.try_divide(sigma, F.sqrt(F.col("_sxx"))).alias("se_slope"),
        F.sqrt(r2).alias("r"),
        sigma.alias("sigma"),
    ]


def offset_fit_columns(y: str, x: str) -> list[Column]:
    d = F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), F.col(y) - F.col(x))
    return [F.avg(d).alias("offset"), F.stddev_samp(d).alias("offset_sigma")]


NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def codebook(df: DataFrame) -> DataFrame:
    """One row per column: type, rows, non-NULL count and numeric range.

    One global aggregation computes every column's count, minimum and maximum (a
    single pass over the data); it is written as SQL text so that planning stays cheap
    for tables with hundreds of columns.
    """
    aggs = ["count(1) AS _rows"]
    entries = []
    for i, f in enumerate(df.schema.fields):
        isnum = isinstance(f.dataType, NUMERIC_TYPES)
        aggs.append(f"count({_q(f.name)}) AS _n{i}")
        if isnum:
            aggs.append(f"CAST(min({_q(f.name)}) AS DOUBLE) AS _lo{i}")
            aggs.append(f"CAST(max({_q(f.name)}) AS DOUBLE) AS _hi{i}")
        lo = f"_lo{i}" if isnum else "CAST(NULL AS DOUBLE)"
        hi = f"_hi{i}" if isnum else "CAST(NULL AS DOUBLE)"
        entries.append(
            f"named_struct('column', {_lit(f.name)}, 'data_type', {_lit(f.dataType.simpleString())}, "
            f"'rows', _rows, 'non_null', _n{i}, 'min_value', {lo}, 'max_value', {hi})"
        )
    row = df.selectExpr(*aggs)
    return row.selectExpr(f"inline(array({', '.join(entries)}))")


def group_means(df: DataFrame, key: str, values: Sequence[str], count_name: str, names: Sequence[str]) -> DataFrame:
    """Per key: row count and unweighted means of ``values`` (NULL skipped)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name), *[F.avg(v).alias(n) for v, n in zip(values, names)])


def denormalize_levels(wide: DataFrame, level_uid: str = "school_uid") -> DataFrame:
    """Attach school aggregates to each student (many-to-one; rows never multiply)."""
    schools = group_means(wide, level_uid, ["escs", "highest_isei"], "school_students", ["school_mean_escs", "school_mean_isei"])
    s = schools.withColumnRenamed(level_uid, "_lvl")
    joined = wide.join(s, wide[level_uid].eqNullSafe(s["_lvl"]), "left")
    return joined.select("student_uid", level_uid, "school_students", "school_mean_escs", "school_mean_isei")


def head_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int) -> DataFrame:
    """The first n rows of each group by ``order`` (ascending), with ``rank`` 1..n."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
