from __future__ import annotations

import pytest

from ordertide.plans import streaming as jobs
from tests.conftest import data_dir
from tests.helpers import assert_same_rows

CASES = [
    (jobs.orders_by_customer_job, jobs.ORDERS_BY_CUSTOMER_JOB_SQL),
    (jobs.order_counts_by_region_job, jobs.ORDER_COUNTS_BY_REGION_JOB_SQL),
    (jobs.high_value_orders_job, jobs.HIGH_VALUE_ORDERS_JOB_SQL),
    (jobs.filesystem_sink_job, jobs.TOPIC_ORDERS_SQL),
    (jobs.print_debug_job, jobs.TOPIC_ORDERS_SQL),
    (jobs.land_raw_topic, jobs.LAND_RAW_TOPIC_SQL),
    (jobs.customer_totals_history_plus_stream, jobs.HISTORY_PLUS_STREAM_SQL),
    (jobs.customer_totals_snapshot_resume, jobs.SNAPSHOT_RESUME_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_sql(spark, query, sql):
    base = data_dir("sf0.01")
    assert_same_rows(query(spark, base), base, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_sql_on_odd_rows(spark, query, sql):
    base = data_dir("odd")
    assert_same_rows(query(spark, base), base, sql)


def test_cleanup_drops_definitions_and_keeps_data(spark):
    rows = {r.table_name: r for r in jobs.cleanup_job(spark, data_dir("sf0.001")).collect()}
    assert set(rows) == {"orders_raw", "orders_by_customer"}
    for r in rows.values():
        assert r.dropped and not r.still_defined and r.rows_kept > 0
    assert not spark.catalog.tableExists("orders_raw")
