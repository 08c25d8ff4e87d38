from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordertide.config import new_run_dir
from ordertide.plans.tables import VersionedTable, create_table_if_not_exists, drop_table_if_exists, insert_into
from ordertide.schema import CUSTOMER_TOTALS_SCHEMA


def test_declare_insert_drop_keeps_the_files(spark):
    location = f"{new_run_dir(spark, 'table_lifecycle')}/totals"
    assert create_table_if_not_exists(spark, "lifecycle_totals", CUSTOMER_TOTALS_SCHEMA, location)
    assert not create_table_if_not_exists(spark, "lifecycle_totals", CUSTOMER_TOTALS_SCHEMA, location)
    rows = spark.createDataFrame([("c-1", 2, None, None)], CUSTOMER_TOTALS_SCHEMA)  # a made-up totals row
    insert_into(rows, "lifecycle_totals")
    insert_into(rows, "lifecycle_totals")
    assert spark.table("lifecycle_totals").count() == 2
    assert drop_table_if_exists(spark, "lifecycle_totals")
    assert not drop_table_if_exists(spark, "lifecycle_totals")
    assert not spark.catalog.tableExists("lifecycle_totals")
    assert spark.read.schema(CUSTOMER_TOTALS_SCHEMA).parquet(location).count() == 2


def test_sql_over_a_streaming_view(spark):
    from ordertide.config import new_run_dir
    from ordertide.functions.decode import ingest_orders
    from ordertide.operators.aggregates import customer_totals
    from ordertide.operators.changelog import customer_changelog_latest
    from ordertide.plans.tables import declare_view_if_not_exists
    from ordertide.sources.topic import landed_topic
    from ordertide.streaming.jobs import run_to_end, topic_orders
    from ordertide.streaming.sinks import ChangelogFolderSink
    from tests.conftest import data_dir

    base = data_dir("sf0.001")
    orders = topic_orders(landed_topic(base, "order_messages").read_stream(spark))
    assert declare_view_if_not_exists(orders, "orders_raw_stream")
    assert not declare_view_if_not_exists(orders, "orders_raw_stream")
    totals = spark.sql("""
        SELECT customer_id, COUNT(*) AS order_count, CAST(SUM(amount) AS DECIMAL(18, 2)) AS total_amount,
               MAX(event_time) AS last_event_time
        FROM orders_raw_stream GROUP BY customer_id
    """)
    assert totals.isStreaming
    run = new_run_dir(spark, "sql_over_stream")
    sink = ChangelogFolderSink(f"{run}/totals", ("customer_id",))
    run_to_end(sink.writer(totals, "update"), f"{run}/checkpoint")
    spark.catalog.dropTempView("orders_raw_stream")
    got = customer_changelog_latest(sink.records(spark))
    want = customer_totals(ingest_orders(spark.read.parquet(f"{base}/order_messages.parquet")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_managed_table_is_not_dropped(spark):
    spark.range(3).write.saveAsTable("owned_rows")
    with pytest.raises(ValueError, match="managed"):
        drop_table_if_exists(spark, "owned_rows")
    assert spark.table("owned_rows").count() == 3
    spark.sql("DROP TABLE owned_rows")


def test_versioned_table_commits_after_a_failed_write(spark):
    table = VersionedTable(spark, "retried_totals", new_run_dir(spark, "retried_totals"))
    with pytest.raises(Exception, match="made up"):
        table.commit(spark.range(4).select(F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("made up"))).alias("id")))
    assert table.commit(spark.range(2)).count() == 2
    assert table.commit(spark.range(5)).count() == 5 and table.version == 1
