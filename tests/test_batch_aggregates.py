from __future__ import annotations

import pytest

from ordertide.operators import aggregates, filters
from ordertide.plans import batch
from tests.helpers import assert_same_rows

CASES = [
    (batch.orders_by_customer, aggregates.CUSTOMER_TOTALS_SQL),
    (batch.high_value_orders, filters.HIGH_VALUE_ORDERS_SQL),
    (batch.revenue_by_region_window, aggregates.WINDOW_REVENUE_BY_REGION_SQL),
    (batch.order_counts_by_region, aggregates.REGION_TOTALS_SQL),
    (batch.orders_per_minute, aggregates.ORDERS_PER_MINUTE_SQL),
    (batch.revenue_per_hour, aggregates.REVENUE_PER_HOUR_SQL),
    (batch.events_per_5_minutes, aggregates.EVENTS_PER_5_MINUTES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


def test_customer_count_law(spark, sf001):
    totals = batch.orders_by_customer(spark, sf001)
    events = spark.read.parquet(f"{sf001}/order_events.parquet")
    assert totals.agg({"order_count": "sum"}).first()[0] == events.count()
