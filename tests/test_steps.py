from __future__ import annotations

import pytest

from ordertide.plans import steps, streaming
from tests.conftest import data_dir
from tests.helpers import assert_same_rows

CASES = [
    (steps.project_orders, steps.PROJECT_ORDERS_SQL),
    (steps.project_order_summary, steps.PROJECT_ORDER_SUMMARY_SQL),
    (steps.order_count_by_customer, steps.ORDER_COUNT_BY_CUSTOMER_SQL),
    (steps.spend_by_customer, steps.SPEND_BY_CUSTOMER_SQL),
    (steps.last_event_by_customer, steps.LAST_EVENT_BY_CUSTOMER_SQL),
    (steps.event_time_minus_delay, steps.EVENT_TIME_MINUS_DELAY_SQL),
    (steps.tumble_assign, steps.TUMBLE_ASSIGN_SQL),
    (steps.stream_watermark_out_of_order, steps.WATERMARK_BY_ARRIVAL_SQL),
    (steps.stream_checkpoint_resume, streaming.ORDERS_BY_CUSTOMER_JOB_SQL),
    (steps.sink_upsert_window, steps.ONE_ARRIVAL_WINDOW_REVENUE_SQL),
    (steps.table_create_if_not_exists, streaming.LAND_RAW_TOPIC_SQL),
    (steps.table_insert_select, streaming.TOPIC_ORDERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_step_matches_duckdb_sql(spark, query, sql, scale):
    base = data_dir(scale)
    assert_same_rows(query(spark, base), base, sql)


def test_table_jobs_leave_no_definitions(spark, odd):
    before = {t.name for t in spark.catalog.listTables()}
    assert steps.table_create_if_not_exists(spark, odd).count() and steps.table_insert_select(spark, odd).count()
    assert {t.name for t in spark.catalog.listTables()} == before
