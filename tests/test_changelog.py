from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ordertide.operators import changelog
from ordertide.plans import changelog as jobs
from tests.helpers import assert_same_rows

CASES = [
    (jobs.customer_changelog_latest, changelog.CUSTOMER_CHANGELOG_LATEST_SQL),
    (jobs.window_changelog_latest, changelog.WINDOW_CHANGELOG_LATEST_SQL),
    (jobs.hourly_revenue_from_window_changelog, changelog.HOURLY_REVENUE_FROM_WINDOWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, query, sql, scale):
    from tests.conftest import data_dir

    base = data_dir(scale)
    assert_same_rows(query(spark, base), base, sql)


def test_customer_changelog_rules(spark):
    # Made-up upsert records: spacing variants of one key, a deletion, a
    # truncated value that must be ignored, a null customer key, a re-send and a key without the customer.
    records = [
        (0, 1, '{"customer_id":"c-1"}', '{"customer_id":"c-1","order_count":1,"total_amount":5.00,"last_event_time":"2026-03-02 10:00:00.000"}'),
        (0, 2, '{"customer_id": "c-1"}', '{"customer_id":"c-1","order_count":2,"total_amount":7.50,"last_event_time":"2026-03-02 10:05:00.000"}'),
        (0, 3, '{"customer_id":"c-1"}', '{"customer_id":"c-1","order_count":3,'),
        (0, 4, '{"customer_id":"c-2"}', '{"customer_id":"c-2","order_count":1,"total_amount":null}'),
        (0, 5, '{"customer_id":"c-2"}', None),
        (1, 1, '{"customer_id":null}', '{"customer_id":null,"order_count":4,"total_amount":"1.005","last_event_time":"2026-03-02T10:00:00.000Z"}'),
        (1, 2, '{"customer_id":null}', '{"customer_id":null,"order_count":4,"total_amount":"1.005","last_event_time":"2026-03-02T10:00:00.000Z"}'),
        (1, 4, '{"other":1}', '{"customer_id":null,"order_count":8}'),
        (1, 3, 'not a key', '{"customer_id":"c-9","order_count":1}'),
    ]
    df = spark.createDataFrame(records, "log_partition int, log_offset long, msg_key string, msg_value string")
    got = {r.customer_id: tuple(r)[1:] for r in changelog.customer_changelog_latest(df).collect()}
    assert got == {
        "c-1": (2, Decimal("7.50"), dt.datetime(2026, 3, 2, 10, 5)),
        None: (4, Decimal("1.01"), dt.datetime(2026, 3, 2, 10, 0)),
    }


def test_window_keys_decode_both_time_spellings(spark):
    # Made-up window upsert records: one window written in two time formats.
    records = [
        (0, 1, '{"window_start":"2026-03-02 10:01:00","window_end":"2026-03-02 10:02:00","region":"north"}',
         '{"order_count":1,"total_amount":10.00}'),
        (0, 2, '{"window_start":"2026-03-02T10:01:00.000Z","window_end":"2026-03-02T10:02:00.000Z","region":"north"}',
         '{"order_count":2,"total_amount":20.00}'),
        (0, 3, '{"window_start":"bad","window_end":"2026-03-02T10:02:00.000Z","region":"north"}',
         '{"order_count":9,"total_amount":90.00}'),
    ]
    df = spark.createDataFrame(records, "log_partition int, log_offset long, msg_key string, msg_value string")
    rows = changelog.window_changelog_latest(df).collect()
    assert [tuple(r) for r in rows] == [
        (dt.datetime(2026, 3, 2, 10, 1), dt.datetime(2026, 3, 2, 10, 2), "north", 2, Decimal("20.00"))
    ]
