"""Streaming jobs over a folder of tables, run until the arrived data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimhistory.plans import inputs
from dimhistory.session import scratch_path
from dimhistory.streaming.delivery_quality import delivery_quality, read_table_stream, start_delivery_quality
from dimhistory.streaming.refresh_stream import RefreshStream, start_refresh_stream

#: Bytes of files that one micro-batch of the quality counts takes.
QUALITY_BATCH_BYTES = 1 << 30

DELIVERY_QUALITY_STREAM_SQL = """
WITH per_key AS (
  SELECT delivery_id, nullif(osm_id, '') AS k, count(*) AS n FROM boundary_extract GROUP BY 1, 2)
SELECT delivery_id, sum(n) AS lines,
       coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS blank_keys,
       count(k) AS distinct_keys,
       coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND n >= 2), 0) AS repeated_key_lines
FROM per_key GROUP BY delivery_id"""


def delivery_quality_stream(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Line and key counts per delivered file over the extract lines read as a stream.

    Started again with the same ``state_dir``, the stream resumes from its
    checkpoint and counts no line twice.
    """
    state_dir = state_dir or scratch_path(spark, "delivery-quality")
    lines = read_table_stream(spark, folder, "boundary_extract", max_bytes_per_trigger=QUALITY_BATCH_BYTES)
    query = start_delivery_quality(lines, f"{state_dir}/counters", f"{state_dir}/checkpoint")
    query.awaitTermination()
    return delivery_quality(spark, f"{state_dir}/counters")


def refresh_stream(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """The stored history after merging the deliveries in the order their files arrived."""
    state_dir = state_dir or scratch_path(spark, "refresh-stream")
    refresher = RefreshStream(
        spark, inputs.deliveries(spark, folder).lines, inputs.history(spark, folder), f"{state_dir}/state"
    )
    query = start_refresh_stream(read_table_stream(spark, folder, "extract_files"), refresher, f"{state_dir}/checkpoint")
    query.awaitTermination()
    return refresher.history()
