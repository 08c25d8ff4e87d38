"""Results worked out by hand for a few made-up orders and messages."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ordertide.operators import aggregates, changelog, filters, merge, quality
from ordertide.schema import ORDER_SCHEMA


def at(hour: int, minute: int, second: int = 0, ms: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, 2, hour, minute, second, ms * 1000)


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame([
        ("o-1", "c-1", "p-1", D("99.99"), "north", at(10, 0)),
        ("o-2", "c-1", "p-2", D("100.00"), "north", at(10, 0, 59, 999)),
        ("o-3", "c-2", "p-1", None, "north", at(10, 1)),
        ("o-4", None, "p-3", D("0.01"), None, at(11, 0)),
        ("o-4", None, "p-3", D("0.01"), None, at(11, 0)),
        ("o-5", "c-2", "p-1", D("250.50"), "south", None),
    ], ORDER_SCHEMA)


def rows(df) -> set:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_totals_per_customer_and_region(orders):
    assert rows(aggregates.customer_totals(orders)) == {
        ("c-1", 2, D("199.99"), at(10, 0, 59, 999)), ("c-2", 2, D("250.50"), at(10, 1)), (None, 2, D("0.02"), at(11, 0))}
    assert rows(aggregates.region_totals(orders)) == {("north", 3, D("199.99")), ("south", 1, D("250.50")), (None, 2, D("0.02"))}


def test_windows_start_at_full_minutes_and_skip_orders_without_a_time(orders):
    timed = orders.where("event_time IS NOT NULL")
    assert rows(aggregates.window_revenue_by_region(timed, "1 minute")) == {
        (at(10, 0), at(10, 1), "north", 2, D("199.99")), (at(10, 1), at(10, 2), "north", 1, None), (at(11, 0), at(11, 1), None, 2, D("0.02"))}


def test_high_value_threshold_is_inclusive(orders):
    assert {r[0] for r in rows(filters.high_value_orders(orders))} == {"o-2", "o-5"}


def test_hourly_rollup_adds_minutes(spark):
    windows = spark.createDataFrame([
        (at(10, 0), at(10, 1), "north", 2, D("5.00")), (at(10, 59), at(11, 0), "north", 1, None), (at(11, 0), at(11, 1), "north", 4, D("1.00")),
    ], "window_start timestamp, window_end timestamp, region string, order_count bigint, total_amount decimal(18,2)")
    assert rows(changelog.hourly_rollup(windows)) == {(at(10, 0), "north", 3, D("5.00")), (at(11, 0), "north", 4, D("1.00"))}


def test_window_merge_adds_matching_windows_and_inserts_others(spark, orders):
    old = spark.createDataFrame([
        (at(10, 0), at(10, 1), "north", 1, D("0.01")), (at(11, 0), at(11, 1), None, 1, None), (at(9, 0), at(9, 1), "west", 7, D("7.00")),
    ], "window_start timestamp, window_end timestamp, region string, order_count bigint, total_amount decimal(18,2)")
    assert rows(merge.merge_window_revenue(old, orders)) == {
        (at(10, 0), at(10, 1), "north", 3, D("200.00")), (at(10, 1), at(10, 2), "north", 1, None),
        (at(11, 0), at(11, 1), None, 3, D("0.02")), (at(9, 0), at(9, 1), "west", 7, D("7.00"))}


def test_reconcile_lists_differing_and_missing_customers(spark):
    schema = "customer_id string, order_count bigint, total_amount decimal(18,2), last_event_time timestamp"
    sink = spark.createDataFrame([("same", 1, None, None), ("off", 2, D("1.00"), None), (None, 3, D("3.00"), at(10, 0))], schema)
    again = spark.createDataFrame([("same", 1, None, None), ("off", 2, D("1.01"), None), (None, 3, D("3.00"), at(10, 0)), ("new", 1, None, None)], schema)
    assert rows(merge.reconcile_customer_totals(sink, again)) == {
        ("off", 2, D("1.00"), None, 2, D("1.01"), None), ("new", None, None, None, 1, None, None)}


def test_quality_counts_per_hour(spark):
    messages = [(at(10, 5), '{"order_id":"o-1","event_time":"2026-03-02T10:00:00Z"}'), (at(10, 6), '{"order_id":"o-2","event_time":"soon"}'),
                (at(10, 59), "{"), (at(11, 0), None)]
    records = spark.createDataFrame(messages, "log_time timestamp, msg_value string")
    assert rows(quality.ingest_quality(records)) == {(at(10, 0), 3, 2, 1, 1), (at(11, 0), 1, 0, 1, 0)}
