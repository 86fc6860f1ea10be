"""Model terms of a regression: numbers, categories and their products.

A predictor is a column, or several joined by ``*``, which stand for themselves and for their
products. A category or boolean gives one 0/1 term for each level but the first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import combinations, product
from operator import and_, mul
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelake.operators.stats import NUMERIC_TYPES

#: A column with more levels is no category, but a key or a free text.
MOST_LEVELS = 50


class Term(NamedTuple):
    name: str
    value: Column
    #: Whether a row has the levels that the term is about; None for terms of numbers only.
    has_levels: Column | None = None


def absent_terms(terms: Sequence[Term], has: Callable[[int], Column]) -> Column:
    """Names of the terms whose levels are not there; ``has`` tells it by the place of a term, from 1."""
    absent = [F.when(~has(a), F.lit(t.name)) for a, t in enumerate(terms, 1) if t.has_levels is not None]
    return F.array_compact(F.array(*absent).cast("array<string>")).alias("absent")


def variables(predictors: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(v.strip() for p in predictors for v in p.split("*")))


def _levels(rows: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """The levels of each column in order, found by one aggregation."""
    if not columns:
        return {}
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in columns])
    found = rows.select(F.inline(pairs)).where("level IS NOT NULL").distinct().limit(MOST_LEVELS * len(columns) + 1).collect()
    levels = {c: sorted(r.level for r in found if r.column == c) for c in columns}
    for c in columns:
        if len(levels[c]) > MOST_LEVELS:
            raise ValueError(f"{c} has more than {MOST_LEVELS} levels, too many for a category")
    return levels


def model_terms(rows: DataFrame, predictors: Sequence[str], first: Mapping[str, str] | None = None) -> list[Term]:
    """Terms of ``predictors``, such as ``["escs * sex", "age"]``, without the intercept.

    ``first`` names the level that others are compared with; else it is true for booleans and the
    smallest text for categories.
    """
    types = {v: rows.schema[v].dataType for v in variables(predictors)}
    levels = _levels(rows, [v for v, t in types.items() if not isinstance(t, NUMERIC_TYPES)])

    def of(variable: str) -> list[Term]:
        if variable not in levels:
            return [Term(variable, F.col(variable).cast("double"))]
        known = levels[variable]
        base = (first or {}).get(variable) or ("true" if types[variable].typeName() == "boolean" else min(known, default=""))
        is_level = {x: F.col(variable).cast("string") == x for x in known if x != base}
        return [Term(f"{variable}={x}", c.cast("double"), c) for x, c in is_level.items()]

    terms: dict[str, Term] = {}
    for predictor in predictors:
        parts = [v.strip() for v in predictor.split("*")]
        for size in range(1, len(parts) + 1):
            for chosen in combinations(parts, size):
                for factors in product(*map(of, chosen)):
                    conditions = [t.has_levels for t in factors if t.has_levels is not None]
                    name = "*".join(t.name for t in factors)
                    terms.setdefault(name, Term(name, reduce(mul, [t.value for t in factors]), reduce(and_, conditions) if conditions else None))
    return list(terms.values())
