"""Column-level building blocks.

Everything here composes Spark built-in functions, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exact event type name of a pass; spellings like 'pass' or 'Pass ' are
# other types.
PASS_TYPE = "Pass"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_id_from_path(path: str | Column, extension: str = ".json") -> Column:
    """Text match id of a landed events file.

    The feed carries the id only in the file name: the last ``/`` segment with
    every occurrence of ``extension`` removed. The result stays text, so
    leading zeros and any other characters survive.
    """
    last = F.element_at(F.split(_col(path), "/"), -1)
    return F.replace(last, F.lit(extension), F.lit(""))


def completed_pass(type_name: str | Column = "type.name",
                   outcome: str | Column = "pass.outcome") -> Column:
    """True for events whose type is exactly ``Pass`` and whose outcome is null.

    A present outcome with a null name is a failed pass; the whole struct
    has to be null.
    """
    return (_col(type_name) == F.lit(PASS_TYPE)) & _col(outcome).isNull()


def all_not_null(*cols: str | Column) -> Column:
    return reduce(lambda a, b: a & b, [_col(c).isNotNull() for c in cols])


def any_null(*cols: str | Column) -> Column:
    return reduce(lambda a, b: a | b, [_col(c).isNull() for c in cols])


def same_row(left: list[Column], right: list[Column]) -> Column:
    """Null-safe equality of two column lists (null equals null)."""
    return reduce(lambda a, b: a & b, [lc.eqNullSafe(rc) for lc, rc in zip(left, right)])


def round_half_even(c: str | Column, digits: int = 3) -> Column:
    """Round to ``digits`` decimals, ties to even."""
    return F.bround(_col(c), digits)
