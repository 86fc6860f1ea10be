"""Comparison helpers for tests: order-insensitive multiset equality of results."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(actual, expected):
    a, e = as_multiset(actual), as_multiset(expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
