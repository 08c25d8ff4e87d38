"""Event-time jobs replayed in hourly arrival batches over whole tables."""

from __future__ import annotations

import time

import pytest

from ordertide.config import new_run_dir
from ordertide.plans import streaming as jobs
from ordertide.streaming import replay
from tests.conftest import data_dir
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_orders_per_minute_stream_matches_duckdb_sql(spark, scale):
    base = data_dir(scale)
    assert_same_rows(jobs.orders_per_minute_stream(spark, base), base, jobs.ORDERS_PER_MINUTE_STREAM_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_revenue_by_region_window_job_matches_duckdb_sql(spark, scale):
    base = data_dir(scale)
    assert_same_rows(jobs.revenue_by_region_window_job(spark, base), base,
                     jobs.REVENUE_BY_REGION_WINDOW_JOB_SQL)


@pytest.mark.parametrize("job,sql", [
    (jobs.orders_per_minute_stream, jobs.ORDERS_PER_MINUTE_STREAM_SQL),
    (jobs.revenue_by_region_window_job, jobs.REVENUE_BY_REGION_WINDOW_JOB_SQL),
], ids=["orders_per_minute_stream", "revenue_by_region_window_job"])
def test_interrupted_replay_resumes_in_its_run_folder(spark, monkeypatch, job, sql):
    base, run, batches = data_dir("odd"), new_run_dir(spark, "interrupted_replay"), []

    def start_and_stop(*args, **kwargs):
        query = start(*args, **kwargs)
        while query.isActive and not (query.lastProgress and query.lastProgress["batchId"] >= 1):
            time.sleep(0.05)
        assert query.isActive
        query.stop()
        raise InterruptedError("made-up stop in the middle of the history")

    def start_and_count(*args, **kwargs):
        query = start(*args, **kwargs)
        query.awaitTermination()
        batches.append([p["batchId"] for p in query.recentProgress if p["numInputRows"]])
        return query

    start = replay.start
    monkeypatch.setattr(replay, "start", start_and_stop)
    with pytest.raises(InterruptedError):
        job(spark, base, run)
    monkeypatch.setattr(replay, "start", start_and_count)
    assert_same_rows(job(spark, base, run), base, sql)
    assert min(batches[0]) > 1  # goes on where it stopped
    assert_same_rows(job(spark, base, run), base, sql)
    assert batches[1] == []


def test_slots_of_several_files_and_file_systems_without_times(spark, monkeypatch):
    base = data_dir("sf0.001")
    landed = new_run_dir(spark, "landed_in_parts")
    events = spark.read.parquet(f"{base}/order_events.parquet")
    events.union(events.limit(0)).repartition(4).write.parquet(f"{landed}/order_events.parquet")
    history = spark.read.parquet(f"{landed}/order_events.parquet").select("ingest_time", "event_time")
    paced = replay.PacedReplay.open_or_stage(history.where("ingest_time < '2026-03-02 03:00:00'").repartition(12), "ingest_time", landed)
    _, slots = replay._files_by_slot(spark, paced.folder)
    assert paced.files > 1 and {len(slot) for slot in slots} == {paced.files} and paced.in_order
    monkeypatch.setattr(replay, "_put_in_order", lambda *_: False)
    assert_same_rows(jobs.orders_per_minute_stream(spark, landed), base, jobs.ORDERS_PER_MINUTE_STREAM_SQL)
