"""Merge deliveries into the history as their files arrive, with restart from a checkpoint.

The stream reads the delivery catalog (one row per delivered file).  Each
micro-batch's arrivals are applied in ``delivered_at`` order:

* a file of a level that is not loaded changes nothing;
* a date is merged as soon as every loaded level has a file for it, using the
  latest file of each level that has arrived so far;
* a later file for the date merged last (a re-delivery) merges that date
  again; the same-day rule replaces the versions the first merge opened;
* a file for a date older than the last merged date is refused as stale;
* a snapshot with NULL or repeated keys is refused and the date waits for a
  re-delivery.

State lives under ``state_dir``.  A closed version never changes, so a merge
only reads the open versions: it writes the still-open rows and the rows it
closed as a new Parquet folder, partitioned on ``is_open``.  Every micro-batch
leaves a marker naming the open versions and the closed parts it ended with,
so a micro-batch replayed after a restart is recognised and skipped.  The
history is the stored closed versions, every merge's closed rows and the last
open rows.  Nothing is overwritten or deleted.  The line content of a file is
read from the lines table when its date is merged; only catalog rows
(metadata, bounded by the micro-batch size) reach the driver.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory import model
from dimhistory.functions import is_open
from dimhistory.operators import scd2
from dimhistory.operators.hierarchy import build_snapshot
from dimhistory.operators.validation import history_refusals, require_none, snapshot_findings
from dimhistory.plans.publish import run_id
from dimhistory.session import FileSystem
from dimhistory.sources.deliveries import FILE_COLUMNS, Deliveries
from dimhistory.sources.history import closed_versions, format_history, open_versions

log = logging.getLogger(__name__)

_CATALOG_DDL = (
    "delivery_id bigint, extract_date date, file_level int, file_name string, delivered_at timestamp, header string"
)
_EVENT_DDL = "batch_id bigint, delivery_id bigint, extract_date date, action string"


class RefreshStream:
    """Applies catalog micro-batches to a history kept under ``state_dir``."""

    def __init__(self, spark: SparkSession, lines: DataFrame, initial_history: DataFrame, state_dir: str):
        self.spark = spark
        self.lines = lines
        self.initial_history = initial_history.select(*model.HISTORY_COLUMNS)
        self.state_dir = state_dir
        self.fs = FileSystem(spark, state_dir)

    # -- state ---------------------------------------------------------------------------

    def _marker(self, batch_id: int) -> str:
        return f"{self.state_dir}/batches/batch={batch_id:010d}"

    def _last_state(self) -> dict:
        markers = self.fs.glob(f"{self.state_dir}/batches/batch=*")
        if not markers:
            return {"merges": [], "last_date": None, "catalogs": []}
        return json.loads(self.fs.read_text(markers[-1]))

    def _read_merge(self, path: str) -> DataFrame:
        return self.spark.read.schema(f"{model.HISTORY_DDL}, is_open boolean").parquet(path)

    def _open_after(self, merges: list) -> DataFrame:
        if not merges:
            return open_versions(self.initial_history)
        return self._read_merge(merges[-1]).filter(F.col("is_open")).select(*model.HISTORY_COLUMNS)

    def history(self) -> DataFrame:
        """The history after the last applied micro-batch."""
        merges = self._last_state()["merges"]
        out = self._open_after(merges).unionByName(closed_versions(self.initial_history))
        for path in merges:
            out = out.unionByName(self._read_merge(path).filter(~F.col("is_open")).select(*model.HISTORY_COLUMNS))
        return out

    def events(self) -> DataFrame:
        paths = self.fs.glob(f"{self.state_dir}/events/*")
        if not paths:
            return self.spark.createDataFrame([], _EVENT_DDL)
        return self.spark.read.parquet(*paths)

    # -- one micro-batch ---------------------------------------------------------------------

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.fs.exists(self._marker(batch_id)):
            return
        state = self._last_state()
        attempt = run_id()
        known = (
            self.spark.read.parquet(*state["catalogs"]).select(*FILE_COLUMNS)
            if state["catalogs"]
            else self.spark.createDataFrame([], _CATALOG_DDL)
        )
        arrivals = batch.select(*FILE_COLUMNS).orderBy("delivered_at", "delivery_id").collect()
        merges = list(state["merges"])
        last_date = model.as_date(state["last_date"]) if state["last_date"] else None
        events = []
        for i, a in enumerate(arrivals):
            action = self._consider(a, last_date)
            if action == "consider":
                catalog = known.unionByName(self.spark.createDataFrame(arrivals[: i + 1], _CATALOG_DDL))
                present = {
                    r.file_level
                    for r in catalog.filter(F.col("extract_date") == F.lit(a.extract_date))
                    .select("file_level").distinct().collect()
                }
                if not set(model.LOADED_LEVELS) <= present:
                    action = "waiting"
                else:
                    snapshot = build_snapshot(Deliveries(catalog, self.lines), a.extract_date)
                    if snapshot_findings(snapshot).limit(1).collect():
                        action = "rejected"
                    else:
                        if not merges:
                            require_none(
                                history_refusals(format_history(self.initial_history), a.extract_date),
                                "stored history",
                            )
                        current_open = scd2.guarded(self._open_after(merges), a.extract_date)
                        classified = scd2.classify_unique(snapshot, current_open)
                        emitted = scd2.merge_classified(classified, current_open.limit(0), a.extract_date)
                        path = f"{self.state_dir}/merges/batch={batch_id:010d}-{i:04d}-{attempt}"
                        emitted.withColumn("is_open", is_open(model.VALID_TO)).write.partitionBy("is_open").parquet(path)
                        merges.append(path)
                        last_date = a.extract_date
                        action = "merged"
            events.append((batch_id, a.delivery_id, a.extract_date, action))
            log.info("delivery %s of %s: %s", a.delivery_id, a.extract_date, action)
        catalogs = list(state["catalogs"])
        if arrivals:
            catalog_path = f"{self.state_dir}/catalog/batch={batch_id:010d}-{attempt}"
            self.spark.createDataFrame(arrivals, _CATALOG_DDL).write.parquet(catalog_path)
            catalogs.append(catalog_path)
            self.spark.createDataFrame(events, _EVENT_DDL).write.parquet(
                f"{self.state_dir}/events/batch={batch_id:010d}-{attempt}"
            )
        marker = {
            "merges": merges,
            "last_date": last_date.isoformat() if last_date else None,
            "catalogs": catalogs,
        }
        self.fs.write_text(self._marker(batch_id), json.dumps(marker))

    @staticmethod
    def _consider(arrival, last_date) -> str:
        if arrival.file_level not in model.LOADED_LEVELS:
            return "not_loaded"
        if last_date is not None and arrival.extract_date < last_date:
            return "stale"
        return "consider"


def start_refresh_stream(
    catalog_stream: DataFrame,
    refresher: RefreshStream,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start applying the catalog stream; returns the StreamingQuery."""
    writer = catalog_stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(refresher.apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()
