"""Order-insensitive comparison of query results, with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Row

REL_TOL = 1e-9


def normalize(value):
    """Rows, dicts and lists become tuples; floats stay floats."""
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, str(value))
    if isinstance(value, float):
        return (2, round(value, 6))
    if isinstance(value, int):
        return (2, value)
    if isinstance(value, tuple):
        return (3, tuple(_sort_key(v) for v in value))
    return (4, str(value))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def canonical(rows) -> list[tuple]:
    return sorted((normalize(r) for r in rows), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    a, e = canonical(actual), canonical(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert _close(x, y), f"row {i}: {x!r} != {y!r}"
