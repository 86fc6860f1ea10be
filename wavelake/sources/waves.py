"""Raw deliveries under canonical names.

Each delivery holds one or more cycles in its own raw naming. The alias presets say,
per canonical column and cycle, which raw column holds it. A delivery is projected in
one ``select`` whose expressions switch on ``cycle`` (one scan, no per-cycle union),
and deliveries are then stacked by name. Plausible values and weights get their
canonical names the same way, so a wide table never goes through a ``withColumn``
loop.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake import presets
from wavelake.functions import whole_number_text
from wavelake.sources.tables import read_table

IDENTIFIER_COLUMNS = tuple(presets.IDENTIFIER_ALIASES)
STACKED_COLUMNS = (
    ("cycle", "int"),
    *((c, "string") for c in IDENTIFIER_COLUMNS),
    ("language_at_home", "string"),
    ("grade", "double"),
    ("age", "double"),
    ("gender", "string"),
    ("birthplace_self", "string"),
    ("birthplace_mother", "string"),
    ("birthplace_father", "string"),
    ("immig", "string"),
    ("misced", "string"),
    ("fisced", "string"),
    ("pared", "double"),
    ("hisei", "double"),
    ("escs", "double"),
)
"""Canonical columns of stacked raw records and their types."""


def raw_name(aliases: Mapping, cycle: int) -> str | None:
    return aliases[cycle] if cycle in aliases else aliases.get("default")


def _types(df: DataFrame) -> dict[str, str]:
    """Column name -> type name of a delivery."""
    return {f.name: f.dataType.typeName() for f in df.schema.fields}


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _aliased_sql(types: Mapping[str, str], canonical: str, aliases: Mapping, cycles: Sequence[int], dtype: str) -> str:
    """SQL text of one canonical column over the cycles a delivery holds, cast to ``dtype``.

    Built as text and parsed once on the JVM, which keeps planning of wide projections
    (hundreds of columns) cheap.
    """
    by_cycle: dict[str | None, list[int]] = {}
    for c in cycles:
        raw = raw_name(aliases, c)
        if raw is not None and raw not in types:
            raise ValueError(f"column {raw!r} for {canonical!r} in cycle {c} is absent from the delivery")
        by_cycle.setdefault(raw, []).append(c)

    def typed(raw: str | None) -> str:
        if raw is None:
            return f"CAST(NULL AS {dtype})"
        src = _q(raw)
        if dtype == "string" and types[raw] in ("double", "float"):
            return f"CASE WHEN {src} = floor({src}) THEN CAST(CAST({src} AS BIGINT) AS STRING) ELSE CAST({src} AS STRING) END"
        return f"CAST({src} AS {dtype})"

    if len(by_cycle) == 1:
        return f"{typed(next(iter(by_cycle)))} AS {_q(canonical)}"
    branches = " ".join(
        f"WHEN cycle IN ({', '.join(str(c) for c in cs)}) THEN {typed(raw)}" for raw, cs in by_cycle.items()
    )
    return f"CASE {branches} END AS {_q(canonical)}"


def _alias_table() -> dict[str, Mapping]:
    return {**presets.IDENTIFIER_ALIASES, **presets.COVARIATE_ALIASES}


def select_aliased(delivery: DataFrame, cycles: Sequence[int]) -> DataFrame:
    """Identifier columns of one delivery under canonical names, values unchanged."""
    types = _types(delivery)
    cols = ["CAST(cycle AS INT) AS cycle"]
    cols += [_aliased_sql(types, c, presets.IDENTIFIER_ALIASES[c], cycles, "string") for c in IDENTIFIER_COLUMNS]
    return delivery.selectExpr(*cols)


def _stacked_sql(delivery: DataFrame, cycles: Sequence[int]) -> list[str]:
    aliases = _alias_table()
    types = _types(delivery)
    cols = ["CAST(cycle AS INT) AS cycle"]
    for name, dtype in STACKED_COLUMNS[1:]:
        cols.append(_aliased_sql(types, name, aliases[name], cycles, dtype))
    return cols


def final_weight_sql(delivery: DataFrame, cycles: Sequence[int]) -> list[str]:
    """Canonical final weights ``w_{domain}_student_final``."""
    types = _types(delivery)
    cols = []
    for domain in presets.DOMAINS:
        final = {c: presets.raw_weight_columns(c, domain)[0] for c in cycles}
        cols.append(_aliased_sql(types, f"w_{domain}_student_final", final, cycles, "double"))
    return cols


def measure_sql(delivery: DataFrame, cycles: Sequence[int], scales: Sequence[Mapping]) -> list[str]:
    """Canonical plausible values ``pv{k}{scale}`` and replicate weights.

    ``scales`` are domain_suffixes rows: ``scale`` and the raw suffix per cycle ``c{year}``.
    Draws beyond a cycle's count, and scales a cycle did not test, are NULL.
    """
    types = _types(delivery)
    cols: list[str] = []
    for sc in scales:
        for k in range(1, presets.MAX_PLAUSIBLE_VALUES + 1):
            aliases = {}
            for c in cycles:
                suffix = sc.get(f"c{c}")
                aliases[c] = f"pv{k}{suffix}" if suffix is not None and k <= presets.plausible_values(c) else None
            cols.append(_aliased_sql(types, f"pv{k}{sc['scale']}", aliases, cycles, "double"))
    for domain in presets.DOMAINS:
        for r in range(presets.REPLICATES):
            rep = {c: presets.raw_weight_columns(c, domain)[1][r] for c in cycles}
            cols.append(_aliased_sql(types, f"w_{domain}_student_r{r + 1}", rep, cycles, "double"))
    return cols


def stack_waves(deliveries: Mapping[str, tuple[DataFrame, Sequence[int]]]) -> DataFrame:
    """Stack deliveries by canonical name with explicit types (identifiers and covariates)."""
    parts = [df.selectExpr(*_stacked_sql(df, cycles)) for df, cycles in deliveries.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LOCATOR = ("_delivery", "_file", "_row")
RECORD_META = (*LOCATOR, "_digest")
"""Columns that locate a raw record: delivery index, file path and row within the file."""


def _locator_sql(i: int, df: DataFrame) -> list[str]:
    types = _types(df)
    return [
        f"{i} AS _delivery",
        "_file" if "_file" in types else "CAST(NULL AS STRING) AS _file",
        "_row" if "_row" in types else "CAST(NULL AS BIGINT) AS _row",
    ]


def record_digest_sql(df: DataFrame) -> str:
    """SQL of a digest of the whole raw record (every delivered column): equal for exact repeats.

    Two hashes, each of every other column, as different students differ in both. Writing the
    hundreds of numbers out as text would take longer than all else that is done with a record.
    """
    raw = [_q(c) for c in _types(df) if c not in ("_file", "_row")]
    # A hash passes over NULLs, so it also takes in which values are NULL.
    halves = [", ".join(f"{c}, isnull({c})" for c in half) for half in (raw[::2], raw[1::2])]
    return "concat_ws(':', " + ", ".join(f"hex(xxhash64({half}))" for half in halves if half) + ")"


def canonical_records(deliveries: Mapping[str, tuple[DataFrame, Sequence[int]]]) -> DataFrame:
    """Stacked raw records: identifiers, covariates, final weights and the record locator.

    The wide measures (plausible values, replicate weights) stay out of this table so
    that identifier and student-level steps plan and shuffle narrow rows; they are
    attached once, by locator, with ``measure_records``. ``_digest`` fingerprints the
    whole raw record, so exact repeats can be found without shuffling full rows.
    """
    parts = []
    for i, (df, cycles) in enumerate(deliveries.values()):
        digest = f"concat('{i}:', {record_digest_sql(df)}) AS _digest"
        cols = _stacked_sql(df, cycles) + final_weight_sql(df, cycles) + _locator_sql(i, df) + [digest]
        parts.append(df.selectExpr(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def measure_records(deliveries: Mapping[str, tuple[DataFrame, Sequence[int]]], scales: Sequence[Mapping]) -> DataFrame:
    """Per raw record: its locator and canonical plausible values and replicate weights."""
    parts = []
    for i, (df, cycles) in enumerate(deliveries.values()):
        parts.append(df.selectExpr(*_locator_sql(i, df), *measure_sql(df, cycles, scales)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_deliveries(spark: SparkSession, folder: str, *, with_order: bool = False) -> dict[str, tuple[DataFrame, tuple[int, ...]]]:
    """The raw deliveries of a survey folder, each with the cycles it holds."""
    return {
        name: (read_table(spark, folder, name, with_order=with_order), cycles)
        for name, cycles in presets.DELIVERIES.items()
    }
