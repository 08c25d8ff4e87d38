from __future__ import annotations

import datetime as dt

import pytest

from ordertide.operators import lateness
from ordertide.plans import batch
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_orders_match_duckdb_sql(spark, scale):
    from tests.conftest import data_dir

    base = data_dir(scale)
    assert_same_rows(batch.late_orders_report(spark, base), base, lateness.LATE_ORDERS_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_orders_by_window_match_duckdb_sql(spark, scale):
    from tests.conftest import data_dir

    base = data_dir(scale)
    assert_same_rows(batch.late_orders_by_window(spark, base), base, lateness.LATE_ORDERS_BY_WINDOW_SQL)


def test_scripted_arrivals(spark):
    # Made-up arrivals: one hourly batch per step; all times on 2024-01-01 UTC.
    t = lambda h, m, s, ms=0: dt.datetime(2024, 1, 1, h, m, s, ms * 1000)
    rows = [
        ("a", t(0, 0, 10), t(1, 0, 0)), ("b", t(0, 0, 59, 999), t(1, 0, 1)),
        ("c", t(0, 1, 0), t(1, 0, 2)), ("d", t(0, 1, 4, 999), t(1, 0, 3)),
        ("e", t(0, 0, 30), t(2, 0, 0)),  # behind the watermark, window still open: kept
        ("f", t(0, 1, 5), t(3, 0, 0)),
        ("g", t(0, 0, 40), t(4, 0, 0)),  # window [00:00, 00:01) closed at watermark 00:01:00: late
        ("h", None, t(4, 0, 1)),  # no event time: never late
    ]
    df = spark.createDataFrame(rows, "order_id string, event_time timestamp, ingest_time timestamp")
    df = df.selectExpr("*", "'c-001' AS customer_id", "CAST(1.00 AS DECIMAL(10,2)) AS amount", "'north' AS region")
    late = {r.order_id: r.watermark for r in lateness.late_orders_report(df).collect()}
    assert late == {"g": t(0, 1, 0)}
