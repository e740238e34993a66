"""Inputs of the reports and jobs when the deliveries and history are Parquet tables.

A folder holds ``extract_files`` (the delivery catalog), ``boundary_extract``
(the delivered lines), ``boundary_history`` (the stored history as text) and
optionally ``boundary_history_legacy`` (a history left by an older job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimhistory.operators import scd2
from dimhistory.operators.hierarchy import build_snapshot
from dimhistory.sources.deliveries import Deliveries, read_delivery_tables
from dimhistory.sources.history import open_versions, read_history_table, read_history_text_table

# The daily run the reports describe, the day the as-of report looks back to, and one to compare it with.
REPORT_RUN_DATE = "2024-03-01"
AS_OF_DAY = "2023-06-30"
LATER_DAY = "2023-12-31"

HISTORY_TABLE = "boundary_history"
LEGACY_HISTORY_TABLE = "boundary_history_legacy"


def deliveries(spark: SparkSession, folder: str) -> Deliveries:
    return read_delivery_tables(spark, folder)


def history(spark: SparkSession, folder: str, table: str = HISTORY_TABLE) -> DataFrame:
    """The stored history, parsed into typed versions."""
    return read_history_table(spark, folder, table)


def history_text(spark: SparkSession, folder: str, table: str = HISTORY_TABLE) -> DataFrame:
    """The stored history as text, with the history's column names."""
    return read_history_text_table(spark, folder, table)


def snapshot(spark: SparkSession, folder: str, run_date=REPORT_RUN_DATE, pick: str = "latest") -> DataFrame:
    return build_snapshot(deliveries(spark, folder), run_date, pick=pick)


def classified(spark: SparkSession, folder: str, run_date=REPORT_RUN_DATE) -> DataFrame:
    """Snapshot keys paired with open versions, each with its change class."""
    return scd2.classify(snapshot(spark, folder, run_date), open_versions(history(spark, folder)))
