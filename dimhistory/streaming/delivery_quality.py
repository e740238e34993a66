"""Running line and key counts per delivered file, over extract lines read as a stream.

Each micro-batch counts its own lines per (delivery, key) and appends the counts
to a Parquet folder tagged with the batch id; readers add the batches up, so
distinct keys and repeated-key lines are exact.  The stream keeps no state: what
a batch costs depends on its own lines, not on all the keys seen before.  A batch
that is replayed after a restart writes the same counts again, and readers take
each batch once.  Nothing is ever counted twice and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory import model
from dimhistory.functions import blank_as_null
from dimhistory.session import FileSystem


def key_counts(lines: DataFrame) -> DataFrame:
    """Lines per (delivery_id, key); blank keys count under a NULL key."""
    by_lower = {c.lower(): c for c in lines.columns}
    key = blank_as_null(F.col(by_lower[model.KEY.lower()]))
    return lines.groupBy(F.col(by_lower["delivery_id"]).alias("delivery_id"), key.alias("_key")).agg(
        F.count(F.lit(1)).alias("_n")
    )


def start_delivery_quality(
    lines: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the stream; returns the StreamingQuery.

    ``available_now`` processes what has arrived and stops; otherwise the
    query keeps running with ``processing_time`` triggers.
    """

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        key_counts(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(output_dir)

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(append_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def delivery_quality(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per delivery: lines, blank_keys, distinct_keys, repeated_key_lines, from the stream's output."""
    counters = spark.read.parquet(output_dir)
    once = counters.groupBy("delivery_id", "_key", "batch_id").agg(F.max("_n").alias("_n"))
    total = once.groupBy("delivery_id", "_key").agg(F.sum("_n").alias("_n"))
    return total.groupBy("delivery_id").agg(
        F.sum("_n").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("blank_keys"),
        F.count("_key").cast("bigint").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("_key").isNotNull() & (F.col("_n") >= 2), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("repeated_key_lines"),
    )


def read_table_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int = 1, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet table of a folder (one file, or a folder of part files) read as a stream of its files.

    A micro-batch takes ``max_files_per_trigger`` files or, where their order does not matter, as many as
    ``max_bytes_per_trigger`` allows, so that many small files do not make as many batches.
    """
    path = f"{folder}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger is None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if FileSystem(spark, path).is_dir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
