"""Intermediate tables of one run, kept in the folder that driver and executors share."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from dimhistory.session import FileSystem, scratch_path


def stored(df: DataFrame, purpose: str, release: bool = True) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    The copy cuts the lineage and survives the loss of an executor.  A run uses a new folder.
    The shuffle files behind the copy are then needed no more; Spark deletes them once the driver
    has collected the plan that made them, which would otherwise happen late.  ``release`` makes it
    happen now; loops over small tables leave it to the next large one.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    if release:
        df.sparkSession.sparkContext._jvm.System.gc()
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    out.stored_at = path
    return out


def dealt(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """``df`` stored in buckets of ``key``, so that later joins on ``key`` move only their other side.

    The catalog holds the table only until its plan is made; the files stay in the shared folder.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    name = "dealt_" + re.sub(r"\W", "_", path.rsplit("/", 1)[-1])
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", path).format("parquet").saveAsTable(name)
    out = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    spark.sparkContext._jvm.System.gc()
    out.stored_at = path
    return out


def discard(table: DataFrame) -> None:
    """Delete the copy that :func:`stored` made; nothing may read the table afterwards."""
    FileSystem(table.sparkSession, table.stored_at).delete(table.stored_at)
