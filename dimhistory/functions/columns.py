"""Column expressions shared by the dictionary and history operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimhistory import model


def blank_as_null(c: Column | str) -> Column:
    """Empty text becomes NULL; every other value, padding included, is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(c, F.lit(""))


def nearest_parent(levels=model.PARENT_SEARCH_LEVELS) -> Column:
    """Id of the nearest ancestor: the first non-blank ancestor column, deepest first."""
    return F.coalesce(*[blank_as_null(model.ancestor_column(lv)) for lv in levels])


def nearest_parent_level(levels=model.PARENT_SEARCH_LEVELS) -> Column:
    """Level of the ancestor column that :func:`nearest_parent` takes its id from."""
    expr = None
    for lv in levels:
        cond = blank_as_null(model.ancestor_column(lv)).isNotNull()
        expr = F.when(cond, F.lit(lv)) if expr is None else expr.when(cond, F.lit(lv))
    return expr.otherwise(F.lit(None).cast("int"))


def same(a: Column, b: Column) -> Column:
    """Equality in which NULL equals NULL and differs from any value."""
    return a.eqNullSafe(b)


def differs(a: Column, b: Column) -> Column:
    """Negation of :func:`same`; never NULL."""
    return ~a.eqNullSafe(b)


def parse_stored_date(c: Column | str) -> Column:
    """A stored day written ``yyyy-MM-dd`` or ``dd-MM-yyyy``; NULL for anything else."""
    c = blank_as_null(c)
    return F.coalesce(
        F.try_to_date(c, model.ISO_DATE_FORMAT),
        F.try_to_date(c, model.DAY_FIRST_DATE_FORMAT),
    )


def parse_stored_end(c: Column | str) -> Column:
    """A stored last valid day; either spelling of the open end gives 9999-12-31."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin(*model.OPEN_END_SPELLINGS), F.lit(model.OPEN_END)).otherwise(
        parse_stored_date(c)
    )


def format_stored_date(c: Column | str) -> Column:
    """A day as stored: ``yyyy-MM-dd``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, model.ISO_DATE_FORMAT)


def format_stored_end(c: Column | str) -> Column:
    """A last valid day as stored: the open end as ``31-12-9999``, else ``yyyy-MM-dd``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(model.OPEN_END), F.lit(model.OPEN_END_TEXT)).otherwise(
        format_stored_date(c)
    )


def is_open(valid_to: Column | str = model.VALID_TO) -> Column:
    """True for the current version of a key."""
    c = F.col(valid_to) if isinstance(valid_to, str) else valid_to
    return c == F.lit(model.OPEN_END)


def day(value) -> Column:
    """A date literal."""
    return F.lit(model.as_date(value))
