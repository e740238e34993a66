"""Column expressions: blank handling, parent choice, NULL-safe comparison, stored dates."""

from dimhistory.functions.columns import (
    blank_as_null,
    day,
    differs,
    format_stored_date,
    format_stored_end,
    is_open,
    nearest_parent,
    nearest_parent_level,
    parse_stored_date,
    parse_stored_end,
    same,
)

__all__ = [
    "blank_as_null",
    "day",
    "differs",
    "format_stored_date",
    "format_stored_end",
    "is_open",
    "nearest_parent",
    "nearest_parent_level",
    "parse_stored_date",
    "parse_stored_end",
    "same",
]
