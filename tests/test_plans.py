"""Physical plans: pushdown, pruning, one parse per message, no Python, no needless shuffle."""

from __future__ import annotations

from ordertide.functions.decode import ingest_orders
from ordertide.plans import batch, changelog
from ordertide.sources.tables import topic_records
from tests.conftest import data_dir

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_high_value_filter_reaches_the_scan(spark):
    plan = executed_plan(batch.high_value_orders(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(amount), GreaterThanOrEqual(amount,100.00)]" in plan
    assert "ReadSchema: struct<order_id:string,customer_id:string,amount:decimal(10,2),event_time:timestamp>" in plan
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_customer_totals_prune_columns_and_combine_before_the_shuffle(spark):
    plan = executed_plan(batch.orders_by_customer(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<customer_id:string,amount:decimal(10,2),event_time:timestamp>" in plan
    assert "partial_count(1)" in plan and "partial_sum(amount" in plan and "partial_max(event_time" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_ingest_parses_each_message_once_without_shuffle(spark):
    df = ingest_orders(topic_records(spark, data_dir("sf0.01"), "order_messages"), keep=("log_offset",))
    plan = executed_plan(df)
    assert plan.count("from_json(StructField(order_id") == 1
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_late_report_broadcasts_only_the_per_batch_watermarks(spark):
    plan = executed_plan(batch.late_orders_report(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan  # the orders themselves stay where they are


def test_changelog_reduction_combines_per_task(spark):
    plan = executed_plan(changelog.customer_changelog_latest(spark, data_dir("sf0.01")))
    assert "partial_max_by" in plan
    assert "SortAggregate" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_reconcile_joins_on_the_aggregation_partitioning(spark):
    from ordertide.plans import maintenance

    df = maintenance.reconcile_customer_totals(spark, data_dir("sf0.01"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "SortMergeJoin [join_key" in final
    assert final.count("Exchange hashpartitioning") == 2  # one per aggregation, none for the join


def test_streaming_totals_combine_before_the_state_store(spark, capsys):
    from ordertide.config import new_run_dir
    from ordertide.sources.topic import landed_topic
    from ordertide.streaming.jobs import customer_totals_stream, start
    from ordertide.streaming.sinks import ChangelogFolderSink

    run = new_run_dir(spark, "streaming_plan")
    sink = ChangelogFolderSink(f"{run}/totals", ("customer_id",))
    records = landed_topic(data_dir("sf0.001"), "order_messages").read_stream(spark)
    query = start(sink.writer(customer_totals_stream(records), "update"), f"{run}/checkpoint")
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "partial_count(1)" in plan
    assert plan.index("partial_count(1)") > plan.index("StateStoreSave")  # the partial aggregate feeds the store
    assert not any(node in plan for node in PYTHON_NODES)
