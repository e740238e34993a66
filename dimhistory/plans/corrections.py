"""Correcting a published history: undoing bad refreshes and catching up with late deliveries.

``rollback_csv``
    Undo every refresh after a day, from the history's own rows.
``correct_csv``
    Bring the history to what it would be had every delivery come in time, and report each row corrected.

Both replace the target through the staged, verified publish, so a complete history can be recovered
at every moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory import model
from dimhistory.functions import day
from dimhistory.operators.validation import require_none
from dimhistory.plans.jobs import replay, replay_steps
from dimhistory.plans.publish import publish_csv, recover_csv_target, run_id, stage, verify_write
from dimhistory.session import FileSystem
from dimhistory.sources.deliveries import Deliveries
from dimhistory.sources.history_io import read_history_csv

CORRECTION_COLUMNS = (*model.HISTORY_COLUMNS, "action", "copies")


def rolled_back(history: DataFrame, last_day) -> DataFrame:
    """``history`` as it was after the refresh of ``last_day``: one projection, nothing is shuffled.

    Versions that began later are gone, versions that ended later are open again, all others stay.
    """
    until = day(last_day)
    kept = history.filter(F.col(model.VALID_FROM) <= until)
    return kept.withColumn(
        model.VALID_TO, F.when(F.col(model.VALID_TO) > until, F.lit(model.OPEN_END)).otherwise(F.col(model.VALID_TO))
    )


def undecided_ends(history: DataFrame, last_day) -> DataFrame:
    """Units with a version that ended on ``last_day`` and another that began the day after.

    A refresh on the day after closes a changed unit's version on ``last_day``, exactly as a deletion on
    ``last_day`` does, so the rows do not tell whether that version was open in between.
    """
    until = day(last_day)
    near = history.filter((F.col(model.VALID_TO) == until) | (F.col(model.VALID_FROM) == F.date_add(until, 1)))
    units = near.groupBy(model.KEY).agg(
        F.bool_or(F.col(model.VALID_TO) == until).alias("ended"), F.bool_or(F.col(model.VALID_FROM) > until).alias("began")
    )
    return units.filter("ended AND began").select(model.KEY)


def rollback_csv(spark: SparkSession, target: str, last_day) -> DataFrame:
    """Undo every refresh after ``last_day`` in the CSV history at ``target``; returns the target, parsed.

    Neither deliveries nor older copies are read.  A rollback that the rows cannot decide (see
    :func:`undecided_ends`) is refused and leaves the target as it was; replay the deliveries instead.
    """
    recover_csv_target(spark, target)
    stored, staged = stage(read_history_csv(spark, target), spark)
    try:
        require_none(undecided_ends(stored, last_day), f"rollback to {last_day}: units changed the day after")
        return publish_csv(spark, rolled_back(stored, last_day), target)
    finally:
        FileSystem(spark, staged).delete(staged)


def corrections(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """Rows to 'remove' from and to 'add' to ``published`` to get ``corrected``, with their number of copies."""
    differing = verify_write(corrected, published)
    action = F.when(F.col("side") == "missing", "add").otherwise("remove")
    return differing.select(*model.HISTORY_COLUMNS, action.alias("action"), F.col("count").alias("copies"))


def correct_csv(spark: SparkSession, target: str, deliveries: Deliveries, first_history: DataFrame, state_dir: str) -> DataFrame:
    """Correct the CSV history at ``target`` for deliveries that came late; returns the corrections.

    ``first_history`` is the history before the first delivered day, and ``state_dir`` the folder in which
    :func:`~dimhistory.plans.jobs.replay` keeps its steps: days before the first one with a new file are
    taken from there, and only that day and later ones are merged again.  A snapshot or history that a
    merge refuses fails the job before the target is touched.

    The corrections are stored under ``state_dir`` before the target is replaced.  A run repeated after a
    stop, with the same deliveries, finishes the replacement and returns those same corrections.
    """
    recover_csv_target(spark, target)
    corrected, _ = replay(spark, deliveries, first_history, state_dir)
    fs, steps = FileSystem(spark, state_dir), replay_steps(deliveries)
    marker = f"{state_dir}/corrected/{steps[-1][1] if steps else 'none'}"
    if not fs.exists(marker):
        report = f"{state_dir}/corrections/{run_id()}"
        corrections(read_history_csv(spark, target), corrected).write.parquet(report)
        fs.write_text(marker, report)
    publish_csv(spark, corrected, target)
    return spark.read.parquet(fs.read_text(marker).strip())
