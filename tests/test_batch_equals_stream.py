"""Any split or order of the topic gives the same per-customer table, streamed or in batch."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordertide.config import new_run_dir
from ordertide.functions.decode import ingest_orders
from ordertide.operators.aggregates import customer_totals
from ordertide.operators.changelog import customer_changelog_latest
from ordertide.sources.topic import LandedTopic
from ordertide.streaming.jobs import customer_totals_stream, run_to_end
from ordertide.streaming.sinks import ChangelogFolderSink
from tests.conftest import data_dir


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=st.integers(min_value=1, max_value=5), seed=st.integers(min_value=0, max_value=10_000))
def test_streamed_totals_equal_batch_totals(spark, files, seed):
    topic = spark.read.parquet(f"{data_dir('sf0.001')}/order_messages.parquet")
    run = new_run_dir(spark, "batch_equals_stream")
    shuffled = topic.withColumn("part", F.pmod(F.xxhash64(F.lit(seed), "log_partition", "log_offset"), F.lit(files)))
    shuffled.repartition(files, "part").drop("part").write.parquet(f"{run}/topic")
    sink = ChangelogFolderSink(f"{run}/totals", ("customer_id",))
    stream = LandedTopic(f"{run}/topic", max_files_per_trigger=1).read_stream(spark)
    run_to_end(sink.writer(customer_totals_stream(stream), "update"), f"{run}/checkpoint")
    streamed = customer_changelog_latest(sink.records(spark))
    batched = customer_totals(ingest_orders(topic))
    assert streamed.exceptAll(batched).count() == 0 and batched.exceptAll(streamed).count() == 0
