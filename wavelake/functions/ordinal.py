"""Ordered categories stored as strings.

Spark strings have no level order, so an ordered category is a label plus an
explicit level list; comparisons go through the label's 1-based position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven ISCED education levels, lowest first (not alphabetical order).
ISCED_LEVELS = (
    "None",
    "ISCED 1",
    "ISCED 2",
    "ISCED 3B, C",
    "ISCED 3A, ISCED 4",
    "ISCED 5B",
    "ISCED 5A, 6",
)


def _levels_array(levels: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in levels])


def ordinal_rank(c: Column | str, levels: Sequence[str] = ISCED_LEVELS) -> Column:
    """1-based position of the label in ``levels``; NULL when absent or NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.array_position(_levels_array(levels), c), F.lit(0)).cast("int")


def ordinal_label(rank: Column, levels: Sequence[str] = ISCED_LEVELS) -> Column:
    """Label at a 1-based position; NULL for NULL or out-of-range positions."""
    return F.try_element_at(_levels_array(levels), rank.cast("int"))


def ordinal_max(*cols: Column | str, levels: Sequence[str] = ISCED_LEVELS) -> Column:
    """Highest level by order, skipping NULL and unknown labels."""
    return ordinal_label(F.greatest(*[ordinal_rank(c, levels) for c in cols]), levels)
