"""Scalar column helpers with survey-data semantics.

Each helper returns a native ``Column`` so it stays inside whole-stage codegen.
The semantics follow how survey analysts expect identifiers and shares to behave:
padding never truncates, keys with a missing part are missing, and shares round
exact halves up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_zero(c: Column | str, width: int) -> Column:
    """Left-pad with zeros up to ``width``; a longer value is kept whole (never cut)."""
    c = _col(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def tail(c: Column | str, n: int) -> Column:
    """The last ``n`` characters, or the whole value when it is shorter."""
    return F.right(_col(c), F.lit(n))


def digits_only(c: Column | str) -> Column:
    """Keep only the ASCII digits 0-9."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def slash_key(*parts: Column | str) -> Column:
    """Join parts with '/'; any NULL part makes the key NULL (unlike concat_ws)."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit("/"))
        cols.append(_col(p).cast("string"))
    return F.concat(*cols)


def round_share(k: Column | str, n: Column | str) -> Column:
    """k / n rounded to two decimals with exact halves rounded up; 0 when n is 0.

    Computed on integers, (200k + n) div 2n, so 2 of 3 gives 0.67 and 1 of 8
    (0.125) gives 0.13 regardless of floating-point representation.
    """
    k, n = _col(k).cast("long"), _col(n).cast("long")
    hundredths = F.floor((F.lit(200) * k + n) / (F.lit(2) * n))
    return F.when(n > 0, hundredths / F.lit(100.0)).otherwise(F.lit(0.0))


def whole_number_text(c: Column | str) -> Column:
    """Render a number as text; whole values lose their '.0' (3.0 -> '3')."""
    c = _col(c)
    return F.when(c == F.floor(c), c.cast("long").cast("string")).otherwise(c.cast("string"))


def is_whole_number_text(c: Column | str) -> Column:
    """True when text is an optionally signed run of digits."""
    return F.coalesce(_col(c).rlike(r"^-?[0-9]+$"), F.lit(False))


def repeatable_uniform(seed: int, salt: Column | str, key: Column | str) -> Column:
    """A uniform in [0, 1) from an md5 of (seed, salt, key).

    Unlike ``rand(seed)`` it depends only on the row's key, not on partitioning or
    task order, so re-runs and retried tasks draw the same values. The first 13 hex
    digits (52 bits) of the digest are divided by 2**52.
    """
    text = F.concat_ws("|", F.lit(str(seed)), _col(salt).cast("string"), _col(key).cast("string"))
    bits = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")
    return bits / F.lit(float(2**52))
