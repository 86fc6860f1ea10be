"""Reshaping: plausible values wide to long, and per-cycle columns to rows.

The long layout is a generator over each row (``inline`` of an array of structs),
so it adds no shuffle and keeps the input's partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelake import CYCLES, presets


def pivot_plausible_values(wide: DataFrame, scales: Sequence[str], m: int = presets.MAX_PLAUSIBLE_VALUES) -> DataFrame:
    """One row per student and draw ``i`` (1..m of its cycle), a column per scale.

    Every other column repeats. Draws beyond the cycle's count are dropped, even
    when every score of a kept draw is NULL.
    """
    pv = {f"pv{k}{s}" for k in range(1, m + 1) for s in scales}
    others = [c for c in wide.columns if c not in pv]
    draws = F.array(
        *[
            F.struct(F.lit(k).alias("i"), *[F.col(f"pv{k}{s}").alias(s) for s in scales])
            for k in range(1, m + 1)
        ]
    )
    n_draws = F.when(F.col("cycle") >= 2015, F.lit(10)).otherwise(F.lit(5))
    kept = F.filter(draws, lambda d: d["i"] <= n_draws)
    return wide.select(*others, F.inline(kept))


def unpivot_cycles(df: DataFrame, ids: Sequence[str], value: str, cycles: Sequence[int] = CYCLES) -> DataFrame:
    """Turn ``c{year}`` columns into rows (ids, cycle, value), NULL values kept."""
    long = df.unpivot(list(ids), [f"c{c}" for c in cycles], "_col", value)
    return long.select(*ids, F.substring("_col", 2, 4).cast("int").alias("cycle"), value)
