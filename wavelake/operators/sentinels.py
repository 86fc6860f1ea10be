"""Sentinel codes: values that stand for a reason a value is missing.

Deliveries store "not applicable", "system missing", "non response" and "invalid"
as codes inside the measures. The harmonized data holds NULL there; this table keeps
the codes and their reasons, one row per distinct record and affected column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelake import presets
from wavelake.functions import whole_number_text


def _checks() -> list:
    """(raw column name, canonical column, cycles or None for all, {code: reason}, numeric?)."""
    grade_cycles = {}
    for cycle, item in presets.GRADE_ITEM.items():
        grade_cycles.setdefault(item, []).append(cycle)
    out = []
    for raw, codes in presets.NUMERIC_SENTINELS.items():
        if raw in grade_cycles:
            out.append((raw, "grade", grade_cycles[raw], codes, True))
        else:
            out.append((raw, raw, None, codes, True))
    for raw in ("misced", "fisced"):
        out.append((raw, raw, list(presets.CODED_ISCED_CYCLES), {whole: r for whole, r in presets.CODED_ISCED_SENTINELS.items()}, "coded"))
        out.append((raw, raw, None, presets.LABEL_SENTINELS, False))
    return out


def split_sentinels(records: DataFrame) -> DataFrame:
    """One row per distinct raw record and column holding a sentinel code."""
    distinct = records.groupBy("_digest").agg(
        *[F.first(c).alias(c) for c in ("cycle", "economy_iso", "cntschid", "cntstuid", "age", "hisei", "grade", "pared", "misced", "fisced")]
    )
    entries = []
    for raw, canonical, cycles, codes, kind in _checks():
        for code, reason in codes.items():
            if kind is True:
                hit = F.col(canonical) == F.lit(float(code))
                text = whole_number_text(F.col(canonical))
            elif kind == "coded":
                hit = F.col(canonical) == F.lit(str(int(code)))
                text = F.col(canonical)
            else:
                hit = F.col(canonical) == F.lit(code)
                text = F.col(canonical)
            if cycles is not None:
                hit = hit & F.col("cycle").isin(*cycles)
            entries.append(F.when(hit, F.struct(F.lit(raw).alias("column"), text.alias("code"), F.lit(reason).alias("reason"))))
    found = distinct.select(
        "cycle",
        "economy_iso",
        F.col("cntschid").alias("school_oid"),
        F.col("cntstuid").alias("student_oid"),
        F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("_s"),
    )
    return found.select("cycle", "economy_iso", "school_oid", "student_oid", "_s.column", "_s.code", "_s.reason")
