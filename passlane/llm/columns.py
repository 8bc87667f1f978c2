"""Column helpers for array work inside Spark's own functions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once per row and hand it to ``use``, also for use inside lambdas."""
    return F.transform(F.array(value), use)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave all other letters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
