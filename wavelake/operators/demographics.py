"""Demographic covariates: age unit, sex, immigration background, home language.

All are row-wise column expressions switching on ``cycle``; none needs a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavelake import CYCLES, presets


def _case_by_cycle(values: dict[int, Column], default: Column | None = None) -> Column:
    expr = None
    for cycle, value in values.items():
        cond = F.col("cycle") == F.lit(cycle)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if default is not None:
        expr = default if expr is None else expr.otherwise(default)
    return expr


def rescaled_age(age: str = "age") -> Column:
    """Age in years: sentinels become NULL, then 2000's months are divided by 12."""
    clean = F.when(~F.col(age).isin(*presets.AGE_SENTINELS), F.col(age))
    divided = {c: clean / F.lit(d) for c, d in presets.AGE_DIVISOR.items()}
    return _case_by_cycle(divided, clean)


def _code_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])


def relabeled_sex(gender: str = "gender") -> Column:
    """Sex labels: coded cycles map their codes; other cycles keep the label."""
    coded = {c: F.try_element_at(_code_map(m), F.col(gender)) for c, m in presets.SEX_CODES.items()}
    return _case_by_cycle(coded, F.col(gender))


def relabeled_immigration(immig: str = "immig") -> Column:
    """Immigration category for cycles that deliver it (codes or labels); else NULL."""
    coded = {c: F.try_element_at(_code_map(m), F.col(immig)) for c, m in presets.IMMIGRATION_CODES.items()}
    labelled = F.when(F.col(immig).isin(*presets.IMMIGRATION_LABELS), F.col(immig))
    label_cycles = [c for c in CYCLES if c not in presets.IMMIGRATION_CODES and presets.COVARIATE_ALIASES["immig"].get(c, "immig") is not None]
    values = dict(coded)
    for c in label_cycles:
        values[c] = labelled
    return _case_by_cycle(values, F.lit(None).cast("string"))


def _native(c: str) -> Column:
    """True for the native answer, false for the foreign one, NULL otherwise."""
    return F.when(F.col(c) == presets.BIRTHPLACE_NATIVE, F.lit(True)).when(
        F.col(c) == presets.BIRTHPLACE_FOREIGN, F.lit(False)
    )


def derived_generation(self_col: str = "birthplace_self", mother: str = "birthplace_mother", father: str = "birthplace_father") -> Column:
    """Immigration category from birthplaces, three-valued.

    score = student native + (mother native OR father native); OR is true if either
    is true, so a native student with one native parent and one unknown is Native.
    """
    parent = _native(mother) | _native(father)
    score = _native(self_col).cast("int") + parent.cast("int")
    labels = F.array(*[F.lit(x) for x in presets.GENERATION_BY_SCORE])
    return F.try_element_at(labels, score + 1)


def immigrant_generation(derived_cycles=(2000,)) -> Column:
    """Immigration category: derived from birthplaces where so delivered, else relabeled."""
    return _case_by_cycle({c: derived_generation() for c in derived_cycles}, relabeled_immigration())


def speaks_test_language(item: str = "language_at_home") -> Column:
    """True when the cycle's home-language answer is its test-language label."""
    by_cycle = {c: F.col(item) == F.lit(label) for c, (_, label) in presets.HOME_LANGUAGE.items()}
    return _case_by_cycle(by_cycle)
