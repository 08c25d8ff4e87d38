"""Streaming behaviour: watermark edges, late drops, running totals, restart after failure."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordertide.config import new_run_dir
from ordertide.functions.decode import ingest_orders
from ordertide.operators.aggregates import customer_totals
from ordertide.operators.changelog import customer_changelog_latest, window_changelog_latest
from ordertide.schema import ORDER_SCHEMA
from ordertide.sources.topic import LandedTopic
from ordertide.streaming.jobs import customer_totals_stream, start, windowed_revenue_stream
from ordertide.streaming.replay import ArrivalReplay
from ordertide.streaming.sinks import ChangelogFolderSink
from tests.conftest import data_dir


def t(m: int, s: int, ms: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 0, m, s, ms * 1000)


# Made-up arrivals: (step, event time, amount); one customer and region.
STEPS = [
    ("s0", t(0, 10), "10"), ("s0", t(0, 59, 999), "20"), ("s0", t(1, 0), "40"), ("s0", t(1, 4, 999), "80"),
    ("s1", t(0, 30), "1"),    # behind the watermark, but its window is open: counts
    ("s2", t(1, 5), "160"),   # watermark reaches 00:01:00: window 00:00 closes
    ("s3", t(0, 40), "2"),    # late: dropped
    ("s4", t(0, 50), "4"),    # late: dropped
    ("s5", t(10, 0), "320"),  # closes 00:01; 00:10 stays open
]


@pytest.fixture()
def scripted(spark):
    rows = [(f"o-{i}", "c-1", "p-100", Decimal(a), "north", ts, step) for i, (step, ts, a) in enumerate(STEPS)]
    schema = StructType(ORDER_SCHEMA.fields + [StructField("step", StringType())])
    df = spark.createDataFrame(rows, schema)
    run = new_run_dir(spark, "scripted_arrivals")
    replay = ArrivalReplay.stage_by(df, F.col("step"), f"{run}/arrivals")
    return df, replay, run


def test_windows_close_once_and_late_rows_drop(spark, scripted):
    _, replay, run = scripted
    sink = ChangelogFolderSink(f"{run}/windows", ("window_start", "window_end", "region"))

    def build(stream):
        return sink.writer(windowed_revenue_stream(stream), "append")

    replay.run(spark, build, f"{run}/checkpoint", f"{run}/feed", slots=("s0", "s1"))
    assert spark.read.parquet(sink.folder).count() == 0  # 1 ms short of closing
    replay.run(spark, build, f"{run}/checkpoint", f"{run}/feed", slots=("s2",))
    first = [tuple(r) for r in window_changelog_latest(sink.records(spark)).collect()]
    assert first == [(t(0, 0), t(1, 0), "north", 3, Decimal("31.00"))]
    replay.run(spark, build, f"{run}/checkpoint", f"{run}/feed", slots=("s3", "s4", "s5"))
    final = sorted(tuple(r) for r in window_changelog_latest(sink.records(spark)).collect())
    assert final == [
        (t(0, 0), t(1, 0), "north", 3, Decimal("31.00")),
        (t(1, 0), t(2, 0), "north", 3, Decimal("280.00")),
    ]
    emitted = spark.read.parquet(sink.folder).groupBy("msg_key").count().where("count > 1").count()
    assert emitted == 0  # each window emitted once


def test_running_totals_drop_nothing(spark, scripted):
    _, replay, run = scripted
    sink = ChangelogFolderSink(f"{run}/totals", ("customer_id",))

    def orders_as_totals(stream):
        totals = stream.groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("amount").cast("decimal(18,2)").alias("total_amount"),
            F.max("event_time").alias("last_event_time"),
        )
        return sink.writer(totals, "update")

    replay.run(spark, orders_as_totals, f"{run}/checkpoint2", f"{run}/feed2")
    rows = [tuple(r) for r in customer_changelog_latest(sink.records(spark)).collect()]
    assert rows == [("c-1", 9, Decimal("637.00"), t(10, 0))]


def test_restart_after_failure_loses_and_repeats_nothing(spark):
    base = data_dir("sf0.01")
    run = new_run_dir(spark, "restart_after_failure")
    # The topic split into several files, read one per batch, so the job takes several batches.
    topic = spark.read.parquet(f"{base}/order_messages.parquet")
    topic.repartition(6, "log_partition").write.parquet(f"{run}/topic")
    source = LandedTopic(f"{run}/topic", max_files_per_trigger=1)
    sink = ChangelogFolderSink(f"{run}/totals", ("customer_id",))

    class Crash(Exception):
        pass

    def write_then_fail(rows, batch_id):
        sink.write_batch(rows, batch_id)
        if batch_id == 2:
            raise Crash("made-up failure after the sink write, before the batch commits")

    failing = customer_totals_stream(source.read_stream(spark)).writeStream.outputMode("update")
    query = start(failing.foreachBatch(write_then_fail), f"{run}/checkpoint")
    with pytest.raises(Exception):
        query.awaitTermination()
    resumed = sink.writer(customer_totals_stream(source.read_stream(spark)), "update")
    start(resumed, f"{run}/checkpoint").awaitTermination()

    got = customer_changelog_latest(sink.records(spark))
    want = customer_totals(ingest_orders(topic))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.read.parquet(sink.folder).select("batch_id").distinct().count() >= 3


def test_print_sink_prints_every_row_in_full(spark):
    from ordertide.streaming.sinks import PrintSink, print_lines

    # Made-up rows for the test: a long value, a NULL and a non-ASCII one.
    long_text = "x" * 5000
    df = spark.createDataFrame([("a", long_text), ("b", None), ("ø", "c")], "k string, v string")
    lines = sorted(r.line for r in print_lines(df).collect())
    assert lines == sorted([f"+I[a, {long_text}]", "+I[b, null]", "+I[ø, c]"])
    # Lines go to the executors' standard output, which the test process does not capture.
    assert PrintSink().print_rows(df.repartition(2)) == 3


def test_live_query_keeps_up_with_files_landing(spark):
    base = data_dir("sf0.001")
    run = new_run_dir(spark, "live_query")
    topic = spark.read.parquet(f"{base}/order_messages.parquet")
    parts = topic.randomSplit([1.0, 1.0, 1.0], seed=11)
    sink = ChangelogFolderSink(f"{run}/totals", ("customer_id",))
    parts[0].write.parquet(f"{run}/topic/part=0")
    stream = LandedTopic(f"{run}/topic").read_stream(spark)
    query = start(sink.writer(customer_totals_stream(stream), "update"), f"{run}/checkpoint",
                  available_now=False, processing_time="1 second")
    try:
        query.processAllAvailable()
        for i, part in enumerate(parts[1:], start=1):
            part.write.parquet(f"{run}/topic/part={i}")
            query.processAllAvailable()
    finally:
        query.stop()
    got = customer_changelog_latest(sink.records(spark))
    want = customer_totals(ingest_orders(topic))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("sink_kind", ["raw_table", "json_files"])
def test_file_sinks_resume_without_loss_or_repeats(spark, sink_kind):
    from ordertide.schema import ORDER_SCHEMA as SCHEMA
    from ordertide.streaming.jobs import orders_stream, run_to_end
    from ordertide.streaming.sinks import JsonFilesSink, ParquetTableSink

    base = data_dir("sf0.001")
    run = new_run_dir(spark, f"resume_{sink_kind}")
    topic = spark.read.parquet(f"{base}/order_messages.parquet")
    first, second = topic.randomSplit([1.0, 1.0], seed=5)
    source = LandedTopic(f"{run}/topic")

    def job():
        records = source.read_stream(spark)
        if sink_kind == "raw_table":
            return ParquetTableSink(f"{run}/out").writer(records)
        return JsonFilesSink(f"{run}/out").writer(orders_stream(records))

    first.write.parquet(f"{run}/topic/part=0")
    run_to_end(job(), f"{run}/checkpoint")
    run_to_end(job(), f"{run}/checkpoint")  # a restart with nothing new adds nothing
    second.write.parquet(f"{run}/topic/part=1")
    run_to_end(job(), f"{run}/checkpoint")

    if sink_kind == "raw_table":
        got, want = spark.read.parquet(f"{run}/out"), topic
    else:
        got, want = JsonFilesSink(f"{run}/out").read(spark, SCHEMA), ingest_orders(topic)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_empty_topic_gives_empty_tables(spark):
    import os

    run = new_run_dir(spark, "empty_topic")
    os.makedirs(f"{run}/topic", exist_ok=True)
    sink = ChangelogFolderSink(f"{run}/totals", ("customer_id",))
    stream = LandedTopic(f"{run}/topic").read_stream(spark)
    start(sink.writer(customer_totals_stream(stream), "update"), f"{run}/checkpoint").awaitTermination()
    assert customer_changelog_latest(sink.records(spark)).count() == 0


def test_clustered_staging_keeps_every_row(spark):
    base = data_dir("sf0.001")
    events = spark.read.parquet(f"{base}/order_events.parquet").orderBy("customer_id")  # not in arrival order
    run = new_run_dir(spark, "clustered_staging")
    replay = ArrivalReplay.stage(events, "ingest_time", "1 hour", f"{run}/arrivals", cluster=True)
    staged = spark.read.parquet(f"{run}/arrivals").drop("arrival_slot")
    assert staged.count() == events.count() and staged.exceptAll(events).count() == 0
    assert len(replay.slots) == events.select(F.date_trunc("hour", "ingest_time")).distinct().count()
