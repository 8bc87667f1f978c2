"""Column expressions shared by the operators; all are JVM-side built-ins."""

from passlane.functions.columns import (
    all_not_null,
    any_null,
    completed_pass,
    match_id_from_path,
    round_half_even,
    same_row,
)

__all__ = [
    "all_not_null",
    "any_null",
    "completed_pass",
    "match_id_from_path",
    "round_half_even",
    "same_row",
]
