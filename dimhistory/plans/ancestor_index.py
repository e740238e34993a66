"""A stored table of all unit and ancestor pairs, kept in step with the delivered days.

The table is a log: each extract date adds a folder with the entries it adds and removes, and what is
already stored is never rewritten.  A region's units are then found by one filter on ``ancestor_id``,
without walking the hierarchy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.operators.ancestry_history import index_changes
from dimhistory.operators.hierarchy import build_snapshots
from dimhistory.plans.jobs import replay_steps
from dimhistory.plans.publish import run_id
from dimhistory.session import FileSystem
from dimhistory.sources.deliveries import Deliveries

INDEX_DDL = "extract_date date, OSM_ID string, ancestor_id string, distance int, action string"
_ENTRY = ("OSM_ID", "ancestor_id", "distance")


def refresh_ancestor_index(spark: SparkSession, deliveries: Deliveries, index_dir: str) -> DataFrame:
    """Bring the index below ``index_dir`` up to the last extract date; returns all changes stored so far.

    Each date compares its snapshot with the one before it.  A date is finished once its marker names its
    folder, so a run after a stop goes on with the next date.  A delivery that arrives late changes the marks
    of its own date and all later ones, which are then done again.
    """
    fs, attempt, paths, previous = FileSystem(spark, index_dir), run_id(), [], None
    for day, tag in replay_steps(deliveries):
        marker = f"{index_dir}/done/{day}-{tag}"
        if not fs.exists(marker):
            files = deliveries.files.filter(F.col("extract_date").isin(*[d for d in (previous, day) if d]))
            changes = index_changes(build_snapshots(Deliveries(files, deliveries.lines)), files)
            path = f"{index_dir}/changes/{day}-{attempt}"
            changes.filter(F.col("extract_date") == F.lit(day)).write.parquet(path)
            fs.write_text(marker, path)
        paths.append(fs.read_text(marker).strip())
        previous = day
    return spark.read.schema(INDEX_DDL).parquet(*paths) if paths else spark.createDataFrame([], INDEX_DDL)


def index_on(changes: DataFrame, day) -> DataFrame:
    """The entries (OSM_ID, ancestor_id, distance) of the index after ``day``, from its changes."""
    net = F.sum(F.when(F.col("action") == "add", 1).otherwise(-1))
    return changes.filter(F.col("extract_date") <= F.lit(day).cast("date")).groupBy(*_ENTRY).agg(net.alias("n")).filter("n > 0").select(*_ENTRY)
