"""Streaming jobs on tables that are folders of several files, on empty topics, and after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordertide.config import new_run_dir
from ordertide.plans import steps, streaming
from tests.conftest import data_dir
from tests.helpers import normalized

JOBS = [
    streaming.orders_by_customer_job, streaming.order_counts_by_region_job, streaming.high_value_orders_job,
    streaming.filesystem_sink_job, streaming.customer_totals_history_plus_stream, streaming.land_raw_topic,
    streaming.print_debug_job, steps.sink_upsert_window, steps.table_insert_select,
]


@pytest.fixture(scope="module")
def folders(spark) -> str:
    base = new_run_dir(spark, "folder_tables")
    for name in ("order_messages", "order_events"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.fixture(scope="module")
def no_rows(spark) -> str:
    base = new_run_dir(spark, "empty_tables")
    for name in ("order_messages", "order_events"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_folder_gives_the_rows_of_a_single_file(spark, folders, job):
    got, want = normalized(job(spark, folders).collect()), normalized(job(spark, data_dir("sf0.001")).collect())
    assert want and got == want


@pytest.mark.parametrize("job", [*JOBS, streaming.customer_totals_snapshot_resume], ids=lambda job: job.__name__)
def test_empty_topic_gives_no_rows(spark, no_rows, job):
    assert job(spark, no_rows).collect() == []


@pytest.mark.parametrize("side", ["before", "after"])
def test_planned_stop_with_records_on_one_side_only(spark, side):
    base = new_run_dir(spark, f"one_side_{side}")
    early = F.col("log_time") < F.to_timestamp(F.lit(streaming.SNAPSHOT_INSTANT))
    topic = spark.read.parquet(f"{data_dir('sf0.001')}/order_messages.parquet")
    topic.where(early if side == "before" else ~early).write.parquet(f"{base}/order_messages.parquet")
    rows = streaming.customer_totals_snapshot_resume(spark, base)
    phases = {r[0]: r[1] for r in rows.groupBy("phase").count().collect()}
    assert phases["final"] > 0
    assert phases.get("snapshot", 0) == (phases["final"] if side == "before" else 0)


def test_job_resumes_in_its_run_folder(spark):
    base, run = new_run_dir(spark, "growing_topic"), new_run_dir(spark, "resumed_job")
    topic = spark.read.parquet(f"{data_dir('sf0.001')}/order_messages.parquet")
    topic.where("log_partition < 3").write.parquet(f"{base}/order_messages.parquet")
    streaming.orders_by_customer_job(spark, base, run).collect()
    topic.where("log_partition >= 3").write.mode("append").parquet(f"{base}/order_messages.parquet")
    resumed = streaming.orders_by_customer_job(spark, base, run)
    assert normalized(resumed.collect()) == normalized(streaming.orders_by_customer_job(spark, base).collect())
    assert spark.read.parquet(f"{run}/orders_by_customer").select("batch_id").distinct().count() == 2
