"""Delivered level extracts: the file catalog and the lines of every file.

A delivery is one level file for one extract date.  A file may be delivered
more than once for the same date and level; the one delivered last counts.
The catalog (one row per delivered file) is small metadata that grows with the
number of days and levels, never with the number of units.  The lines grow
with the data and are only ever filtered, projected and joined on Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory import model
from dimhistory.functions import blank_as_null

FILE_COLUMNS = ("delivery_id", "extract_date", "file_level", "file_name", "delivered_at", "header")
LINE_COLUMNS = ("delivery_id", model.KEY, model.NAME) + model.ANCESTOR_COLUMNS

# A date never has more chosen files than there are delivered levels; anything
# larger means the catalog is not a per-level catalog and must not be collected.
_MAX_FILES_PER_DATE = len(model.DELIVERED_LEVELS)


@dataclass(frozen=True)
class Deliveries:
    """The delivery catalog and the delivered lines.

    ``files``: delivery_id, extract_date, file_level, file_name, delivered_at, header.
    ``lines``: delivery_id, OSM_ID, NAME and the ancestor columns ADMIN_L2D to
    ADMIN_L10D, as delivered text (empty text not yet turned into NULL).
    """

    files: DataFrame
    lines: DataFrame


def _canonical_lines(df: DataFrame) -> DataFrame:
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[c.lower()]).alias(c) for c in LINE_COLUMNS])


def read_delivery_tables(
    spark: SparkSession,
    folder: str,
    files_table: str = "extract_files",
    lines_table: str = "boundary_extract",
) -> Deliveries:
    """Deliveries stored as two Parquet tables: the file catalog and the file lines."""
    files = spark.read.parquet(f"{folder}/{files_table}.parquet").select(*FILE_COLUMNS)
    lines = _canonical_lines(spark.read.parquet(f"{folder}/{lines_table}.parquet"))
    return Deliveries(files, lines)


def rank_deliveries(files: DataFrame) -> DataFrame:
    """Number the deliveries of each (extract_date, file_level), latest first.

    The latest ``delivered_at`` wins; on equal times the larger ``delivery_id``.
    Adds ``delivery_rank`` (1 = the file that counts).
    """
    w = Window.partitionBy("extract_date", "file_level").orderBy(
        F.col("delivered_at").desc(), F.col("delivery_id").desc()
    )
    return files.withColumn("delivery_rank", F.row_number().over(w))


def chosen_files(files: DataFrame, levels=None) -> DataFrame:
    """The file that counts for each extract date and level."""
    ranked = rank_deliveries(files).filter(F.col("delivery_rank") == 1).drop("delivery_rank")
    if levels is not None:
        ranked = ranked.filter(F.col("file_level").isin(*levels))
    return ranked


def earliest_files(files: DataFrame, levels=None) -> DataFrame:
    """The first-delivered file of each extract date and level."""
    w = Window.partitionBy("extract_date", "file_level").orderBy(
        F.col("delivered_at").asc(), F.col("delivery_id").asc()
    )
    first = files.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")
    if levels is not None:
        first = first.filter(F.col("file_level").isin(*levels))
    return first


class MissingLevelFile(RuntimeError):
    """A loaded level has no delivered file for the run date."""


def files_for_date(
    files: DataFrame,
    run_date,
    levels=model.LOADED_LEVELS,
    pick: str = "latest",
    require_all: bool = True,
) -> list[tuple[int, int]]:
    """(delivery_id, level) of the files that make the snapshot of ``run_date``.

    Only catalog rows are fetched, at most one per level, so the list is bounded
    by the number of levels.  A loaded level without any file raises
    :class:`MissingLevelFile` when ``require_all`` is set.
    """
    run_date = model.as_date(run_date)
    chooser = chosen_files if pick == "latest" else earliest_files
    rows = (
        chooser(files.filter(F.col("extract_date") == F.lit(run_date)), levels)
        .select("delivery_id", "file_level")
        .limit(_MAX_FILES_PER_DATE + 1)
        .collect()
    )
    if len(rows) > _MAX_FILES_PER_DATE:
        raise ValueError("the delivery catalog has more than one file per level and date")
    found = {int(r.file_level): int(r.delivery_id) for r in rows}
    missing = [lv for lv in levels if lv not in found]
    if missing and require_all:
        raise MissingLevelFile(f"no extract file for levels {missing} on {run_date}")
    return sorted((did, lv) for lv, did in found.items())


def lines_of(lines: DataFrame, chosen: list[tuple[int, int]]) -> DataFrame:
    """The lines of the chosen files, tagged with their file's level as ``file_level``.

    The delivery ids become an ``IN`` filter that reaches the Parquet scan, so
    only the row groups of the chosen files are read.
    """
    if not chosen:
        return lines.limit(0).withColumn("file_level", F.lit(None).cast("int"))
    level_of = None
    for did, lv in chosen:
        cond = F.col("delivery_id") == F.lit(did)
        level_of = F.when(cond, F.lit(lv)) if level_of is None else level_of.when(cond, F.lit(lv))
    ids = [did for did, _ in chosen]
    return lines.filter(F.col("delivery_id").isin(*ids)).withColumn("file_level", level_of)


# Up to this many file ids are pushed into the scan of the lines as an IN list.
MAX_PUSHED_FILE_IDS = 10_000


def lines_in_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of the files listed in ``files`` (a catalog subset).

    The catalog holds one row per delivered file, so its ids are fetched and
    pushed into the scan as an ``IN`` filter, letting the reader skip the row
    groups of every other file.  Past ``MAX_PUSHED_FILE_IDS`` ids the lines are
    semi-joined to the catalog instead.
    """
    ids = [r[0] for r in files.select("delivery_id").distinct().limit(MAX_PUSHED_FILE_IDS + 1).collect()]
    if len(ids) > MAX_PUSHED_FILE_IDS:
        return lines.join(files.select("delivery_id").distinct(), "delivery_id", "left_semi")
    if not ids:
        return lines.limit(0)
    return lines.filter(F.col("delivery_id").isin(*ids))


def lines_with_files(deliveries: Deliveries, files: DataFrame | None = None) -> DataFrame:
    """Lines joined to their catalog row (extract_date, file_level, file_name, delivered_at).

    The catalog has one row per delivered file (days x levels, not the data);
    it is broadcast after its size is checked.
    """
    files = deliveries.files if files is None else files
    catalog = files.select("delivery_id", "extract_date", "file_level", "file_name", "delivered_at")
    return deliveries.lines.join(catalog, "delivery_id")


def clean_text(df: DataFrame, columns) -> DataFrame:
    """Turn empty text into NULL in ``columns``."""
    return df.withColumns({c: blank_as_null(c) for c in columns})
