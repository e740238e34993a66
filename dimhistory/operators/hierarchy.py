"""Flatten level extracts into the parent-child dictionary.

Every line of a level file becomes one dictionary row: its key, its nearest
loaded ancestor as parent, its name and the file's level.  The snapshot of a
day stacks the files that count for that day.  All of it is projection over
the delivered lines; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory import model
from dimhistory.functions import blank_as_null, day, nearest_parent, nearest_parent_level
from dimhistory.sources.deliveries import Deliveries, chosen_files, files_for_date, lines_in_files, lines_of


def dictionary_rows(lines: DataFrame, level_column: str = "file_level") -> DataFrame:
    """OSM_ID, PAR_OSM_ID, NAME, LEVEL of delivered lines tagged with their file's level.

    Empty text is NULL; everything else is kept exactly.  A line that names
    itself in its own level's column becomes its own parent.
    """
    return lines.select(
        blank_as_null(model.KEY).alias(model.KEY),
        nearest_parent().alias(model.PARENT),
        blank_as_null(model.NAME).alias(model.NAME),
        F.col(level_column).cast("int").alias(model.LEVEL),
    )


def stamp_open(rows: DataFrame, run_date) -> DataFrame:
    """Give dictionary rows the interval [run_date, open end]."""
    return rows.select(
        *model.SNAPSHOT_COLUMNS,
        day(run_date).alias(model.VALID_FROM),
        F.lit(model.OPEN_END).alias(model.VALID_TO),
    )


def build_snapshot(
    deliveries: Deliveries,
    run_date,
    levels=model.LOADED_LEVELS,
    pick: str = "latest",
    require_all: bool = True,
) -> DataFrame:
    """The complete dictionary on ``run_date``: the counted file of every loaded level.

    ``pick="earliest"`` uses the first delivery of each level instead, which is
    what a run made before a re-delivery arrived saw.  A loaded level without a
    file fails; a header-only file simply contributes no rows.
    """
    chosen = files_for_date(deliveries.files, run_date, levels, pick=pick, require_all=require_all)
    return dictionary_rows(lines_of(deliveries.lines, chosen))


def load_level(deliveries: Deliveries, level: int, run_date) -> DataFrame:
    """Dictionary rows of one level file for ``run_date``, stamped open from that day."""
    chosen = files_for_date(deliveries.files, run_date, (level,), require_all=True)
    return stamp_open(dictionary_rows(lines_of(deliveries.lines, chosen)), run_date)


def resolve_parent(lines: DataFrame) -> DataFrame:
    """Nearest loaded ancestor of every delivered line, and the level it came from."""
    return lines.select(
        F.col("delivery_id"),
        blank_as_null(model.KEY).alias("osm_id"),
        nearest_parent().alias("par_osm_id"),
        nearest_parent_level().alias("parent_level"),
    )


def build_snapshots(deliveries: Deliveries, levels=model.LOADED_LEVELS) -> DataFrame:
    """The snapshot of every extract date at once, with an ``extract_date`` column.

    The counted files come from the catalog (one row per delivered file), which
    is broadcast to the lines; no line is shuffled.
    """
    chosen = chosen_files(deliveries.files, levels).select("delivery_id", "extract_date", "file_level")
    tagged = lines_in_files(deliveries.lines, chosen).join(chosen, "delivery_id")
    return tagged.select(
        F.col("extract_date"),
        blank_as_null(model.KEY).alias(model.KEY),
        nearest_parent().alias(model.PARENT),
        blank_as_null(model.NAME).alias(model.NAME),
        F.col("file_level").cast("int").alias(model.LEVEL),
    )
