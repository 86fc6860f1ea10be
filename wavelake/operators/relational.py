"""Generic relational helpers with survey-analysis semantics.

- ``select_by_pattern``: pick or drop columns by name pattern (case-insensitive);
  ``all_of`` fails on absent names, ``any_of`` skips them.
- ``rename_by_rules``: bulk renames by map, or by ordered first-match replacements.
- ``left_join_null_safe``: a left join in which missing keys match each other.
- ``sort_rows``: ascending multi-key sort with NULLs last.
- ``mask_and_fill``: blank known-bad values, then fill gaps from a constant or column.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_by_pattern(
    df: DataFrame,
    *,
    starts_with: Sequence[str] = (),
    ends_with: Sequence[str] = (),
    matches: Sequence[str] = (),
    all_of: Sequence[str] = (),
    any_of: Sequence[str] = (),
    drop: bool = False,
) -> DataFrame:
    """Columns matching any of the patterns, in table order (or all others with ``drop``)."""
    missing = [c for c in all_of if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    lowered = {c: c.lower() for c in df.columns}
    chosen = []
    for c in df.columns:
        low = lowered[c]
        hit = (
            any(low.startswith(p.lower()) for p in starts_with)
            or any(low.endswith(p.lower()) for p in ends_with)
            or any(re.search(p, c, re.IGNORECASE) for p in matches)
            or c in all_of
            or c in any_of
        )
        if hit != drop:
            chosen.append(c)
    return df.select(*[F.col(f"`{c}`") for c in chosen])


def rename_by_rules(df: DataFrame, mapping: Mapping[str, str] | None = None, replacements: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Rename by an explicit map, then by the first matching (pattern, replacement) rule."""
    names = []
    for c in df.columns:
        new = (mapping or {}).get(c, c)
        if new == c:
            for pattern, repl in replacements:
                if re.search(pattern, c):
                    new = re.sub(pattern, repl, c)
                    break
        names.append(new)
    return df.toDF(*names)


def left_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys`` where NULL keys match NULL keys; key columns appear once."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort on ``keys`` with NULLs last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def mask_and_fill(column: str, *, mask: Column | None = None, fill: Column | object | None = None) -> Column:
    """``column`` with masked cells set to NULL, then gaps filled from ``fill``."""
    c = F.col(column)
    if mask is not None:
        c = F.when(~F.coalesce(mask, F.lit(False)), c)
    if fill is not None:
        c = F.coalesce(c, fill if isinstance(fill, Column) else F.lit(fill))
    return c.alias(column)
