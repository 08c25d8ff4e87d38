"""Totals as of a past moment, delivery lag and hourly trends."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ordertide.operators import history, trends
from ordertide.plans import batch
from ordertide.plans import changelog as changelog_jobs
from tests.conftest import data_dir
from tests.helpers import assert_same_rows

CASES = [
    (batch.enrich_orders_with_customer_totals, history.ORDERS_WITH_TOTALS_SQL),
    (batch.delivery_lag_by_hour, trends.DELIVERY_LAG_SQL),
    (batch.hourly_activity_trend_by_region, trends.ACTIVITY_TREND_SQL),
    (changelog_jobs.customer_totals_validity_periods, history.VALIDITY_PERIODS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, query, sql, scale):
    base = data_dir(scale)
    assert_same_rows(query(spark, base), base, sql)


def at(minute: int) -> dt.datetime:
    return dt.datetime(2026, 3, 2, 10) + dt.timedelta(minutes=minute)


@pytest.mark.parametrize("size", ["1 minute", "7 minutes", "1 day"])
def test_totals_in_force_do_not_depend_on_the_slices(spark, size):
    # Made-up upsert records of one customer: offsets out of time order, a deletion, equal times.
    found = [(3, 5), (1, 7), (5, 9), (6, 9), (7, 30), (8, 41), (2, 60)]  # (offset, minute)
    records = spark.createDataFrame(
        [(0, o, at(m), '{"customer_id":"c-1"}', None if o == 7 else f'{{"customer_id":"c-1","order_count":{o}}}') for o, m in found],
        "log_partition int, log_offset long, log_time timestamp, msg_key string, msg_value string")
    orders = spark.createDataFrame([(str(m), "c-1", at(m)) for m in range(70)] + [("x", None, at(1)), ("y", "c-1", None), ("z", "c-2", at(9))],
                                   "order_id string, customer_id string, event_time timestamp").withColumn("amount", F.lit(1).cast("decimal(10,2)"))
    got = {r.order_id: r.known_order_count for r in history.with_totals_at_event_time(orders, records, size).collect()}
    want = {str(m): max((o for o, t in found if t <= m), default=None) for m in range(70)} | {"x": None, "y": None, "z": None}
    assert got == {k: None if v == 7 else v for k, v in want.items()}
    periods = [tuple(r)[1:4] for r in history.validity_periods(records, size).orderBy("valid_from").collect()]
    assert periods == [(at(5), at(9), 3), (at(9), at(30), 6), (at(41), None, 8)]


def test_percentiles_of_one_crowded_hour(spark):
    # Made-up lags: most rows share a few values, some are negative, all arrive in one hour.
    lags = [-1500, -1, 0, 0, 0, 999, 1000, 1001] + [2000] * 90 + [5000, 5001, 70000]
    arrival = at(0)
    orders = spark.createDataFrame([(arrival, arrival - dt.timedelta(milliseconds=n)) for n in lags] + [(arrival, None)],
                                   "ingest_time timestamp, event_time timestamp")
    row, ordered = trends.delivery_lag(orders).first(), sorted(lags)
    smallest = [next(v for i, v in enumerate(ordered, 1) if 100 * i >= p * len(ordered)) for p in (50, 95, 99)]
    assert tuple(row)[1:] == (len(lags) + 1, 1, 2, 2, *smallest, 70000)
