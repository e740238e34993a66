"""The stored history: typed versions in memory, text at rest.

Inside the library a history is typed (``model.HISTORY_DDL``): LEVEL is an
integer and the interval ends are dates, the open end being 9999-12-31.  At
rest it is text: dates ``yyyy-MM-dd``, the open end ``31-12-9999``.  The two
conversions here are exact inverses on every typed history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory import model
from dimhistory.functions import (
    blank_as_null,
    format_stored_date,
    format_stored_end,
    is_open,
    parse_stored_date,
    parse_stored_end,
)


def _by_name(df: DataFrame, name: str):
    lower = {c.lower(): c for c in df.columns}
    return F.col(lower[name.lower()])


def parse_history(text: DataFrame) -> DataFrame:
    """Typed versions from stored text; one row per stored row.

    Empty text is NULL in every column; other text is kept exactly.  A date
    that is no valid calendar day in either stored form becomes NULL, which
    history validation reports.
    """
    return text.select(
        blank_as_null(_by_name(text, model.KEY)).alias(model.KEY),
        blank_as_null(_by_name(text, model.PARENT)).alias(model.PARENT),
        blank_as_null(_by_name(text, model.NAME)).alias(model.NAME),
        blank_as_null(_by_name(text, model.LEVEL)).try_cast("int").alias(model.LEVEL),
        parse_stored_date(_by_name(text, model.VALID_FROM)).alias(model.VALID_FROM),
        parse_stored_end(_by_name(text, model.VALID_TO)).alias(model.VALID_TO),
    )


def format_history(history: DataFrame) -> DataFrame:
    """Stored text of a typed history: the inverse of :func:`parse_history`."""
    return history.select(
        F.col(model.KEY),
        F.col(model.PARENT),
        F.col(model.NAME),
        F.col(model.LEVEL).cast("string").alias(model.LEVEL),
        format_stored_date(model.VALID_FROM).alias(model.VALID_FROM),
        format_stored_end(model.VALID_TO).alias(model.VALID_TO),
    )


def read_history_table(spark: SparkSession, folder: str, table: str = "boundary_history") -> DataFrame:
    """Stored history text held as a Parquet table, parsed."""
    return parse_history(spark.read.parquet(f"{folder}/{table}.parquet"))


def read_history_text_table(spark: SparkSession, folder: str, table: str = "boundary_history") -> DataFrame:
    """Stored history text held as a Parquet table, with the history's column names, unparsed."""
    raw = spark.read.parquet(f"{folder}/{table}.parquet")
    return raw.select(*[_by_name(raw, n).alias(n) for n in model.HISTORY_COLUMNS])


def open_versions(history: DataFrame) -> DataFrame:
    """The current dictionary: versions whose last valid day is the open end."""
    return history.filter(is_open(model.VALID_TO))


def closed_versions(history: DataFrame) -> DataFrame:
    """Every version whose end is not the open end, a missing end included.

    A merge passes them through untouched; one with a missing end is thereby
    seen by the merge's checks and refused, never silently dropped.
    """
    return history.filter(~F.col(model.VALID_TO).eqNullSafe(F.lit(model.OPEN_END)))
