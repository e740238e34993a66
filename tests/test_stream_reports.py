"""Streaming jobs: exact counts, no double counting on restart, arrival-order merges."""

import datetime as dt
import tempfile

from dimhistory.plans import merge_reports as mr
from dimhistory.plans import stream_reports as st
from dimhistory.streaming.delivery_quality import delivery_quality, start_delivery_quality
from tests.compare import assert_same, duckdb_rows, spark_rows


def test_delivery_quality_matches_sql(spark, sf001):
    assert_same(st.delivery_quality_stream(spark, sf001), sf001, st.DELIVERY_QUALITY_STREAM_SQL)


def test_delivery_quality_on_odd_rows(spark, data_root):
    folder = f"{data_root}/odd"
    assert_same(st.delivery_quality_stream(spark, folder), folder, st.DELIVERY_QUALITY_STREAM_SQL)


def test_restart_counts_no_line_twice(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/boundary_extract.parquet")
    source = tempfile.mkdtemp(prefix="lines-")
    state = tempfile.mkdtemp(prefix="state-")
    ids = sorted(r[0] for r in lines.select("delivery_id").distinct().collect())
    half = len(ids) // 2
    lines.filter(lines.delivery_id.isin(ids[:half])).write.parquet(f"{source}/a")
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1)
    q = start_delivery_quality(stream.parquet(f"{source}/a"), f"{state}/out", f"{state}/ckpt")
    q.awaitTermination()
    # more files arrive; the stream is started again from its checkpoint
    lines.filter(lines.delivery_id.isin(ids[half:])).write.parquet(f"{source}/a", mode="append")
    q = start_delivery_quality(stream.parquet(f"{source}/a"), f"{state}/out", f"{state}/ckpt")
    q.awaitTermination()
    # and once more with nothing new
    q = start_delivery_quality(stream.parquet(f"{source}/a"), f"{state}/out", f"{state}/ckpt")
    q.awaitTermination()
    assert spark_rows(delivery_quality(spark, f"{state}/out")) == duckdb_rows(sf001, st.DELIVERY_QUALITY_STREAM_SQL)


def test_small_files_share_a_batch_and_keep_no_state(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/boundary_extract.parquet")
    lines.repartition(6).write.parquet(f"{tmp_path}/boundary_extract.parquet")
    counted = st.delivery_quality_stream(spark, str(tmp_path), f"{tmp_path}/state")
    assert spark_rows(counted) == duckdb_rows(sf001, st.DELIVERY_QUALITY_STREAM_SQL)
    assert len([p for p in (tmp_path / "state/checkpoint/commits").iterdir() if p.name.isdigit()]) == 1
    assert not (tmp_path / "state/checkpoint/state").exists()


def _snapshot(folder, day, rank_sql):
    sql = mr.HIERARCHY_SNAPSHOT_SQL.replace("2024-03-01", day).replace(
        "ORDER BY delivered_at DESC, delivery_id DESC", rank_sql
    )
    return list(duckdb_rows(folder, sql).elements())


def test_refresh_stream_restarts_from_its_checkpoint(spark, sf001, tmp_path):
    from dimhistory.plans import inputs
    from dimhistory.streaming.refresh_stream import RefreshStream, start_refresh_stream

    catalog = spark.read.parquet(f"{sf001}/extract_files.parquet")
    rows = catalog.orderBy("delivered_at", "delivery_id").collect()
    arrivals = str(tmp_path / "arrivals")

    def arrive(batch):
        for r in batch:  # one file per delivered file, in arrival order
            spark.createDataFrame([r], catalog.schema).write.mode("append").parquet(arrivals)

    def run(state, checkpoint):
        refresher = RefreshStream(spark, inputs.deliveries(spark, sf001).lines, inputs.history(spark, sf001), state)
        stream = spark.readStream.schema(catalog.schema).option("maxFilesPerTrigger", 4).parquet(arrivals)
        start_refresh_stream(stream, refresher, checkpoint).awaitTermination()
        return refresher

    arrive(rows[:11])
    run(str(tmp_path / "state"), str(tmp_path / "ckpt"))
    arrive(rows[11:])
    resumed = run(str(tmp_path / "state"), str(tmp_path / "ckpt")).history()
    assert spark_rows(resumed) == spark_rows(st.refresh_stream(spark, sf001))
