from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ordertide.operators import merge
from ordertide.plans import maintenance
from ordertide.plans.tables import VersionedTable
from tests.conftest import data_dir
from tests.helpers import assert_same_rows

CASES = [
    (maintenance.merge_customer_totals, merge.MERGE_CUSTOMER_TOTALS_SQL),
    (maintenance.merge_window_revenue, merge.MERGE_WINDOW_REVENUE_SQL),
    (maintenance.reconcile_customer_totals, merge.RECONCILE_CUSTOMER_TOTALS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, query, sql, scale):
    base = data_dir(scale)
    assert_same_rows(query(spark, base), base, sql)


def test_merge_rules(spark):
    # Made-up totals and orders for the test, with NULL keys and NULL amounts.
    existing = spark.createDataFrame(
        [("c-1", 2, Decimal("10.00"), dt.datetime(2026, 3, 2, 10)),
         ("c-2", 1, None, dt.datetime(2026, 3, 2, 9)),
         (None, 1, Decimal("1.00"), None)],
        "customer_id string, order_count bigint, total_amount decimal(18,2), last_event_time timestamp",
    )
    new = spark.createDataFrame(
        [("c-1", Decimal("5.00"), dt.datetime(2026, 3, 2, 8)),
         ("c-3", None, None),
         (None, Decimal("2.00"), dt.datetime(2026, 3, 2, 7))],
        "customer_id string, amount decimal(10,2), event_time timestamp",
    )
    got = {r.customer_id: tuple(r)[1:] for r in merge.merge_customer_totals(existing, new).collect()}
    assert got == {
        "c-1": (3, Decimal("15.00"), dt.datetime(2026, 3, 2, 10)),
        "c-2": (1, None, dt.datetime(2026, 3, 2, 9)),
        "c-3": (1, None, None),
        None: (2, Decimal("3.00"), dt.datetime(2026, 3, 2, 7)),
    }


def test_versioned_table_switches_whole_versions(spark):
    from ordertide.config import new_run_dir

    table = VersionedTable(spark, "versioned_probe", new_run_dir(spark, "versioned_probe"))
    first = table.commit(spark.range(3))
    assert first.count() == 3
    second = table.commit(spark.range(5).where("id >= 3"))
    assert sorted(r.id for r in second.collect()) == [3, 4]
    assert sorted(r.id for r in spark.table("versioned_probe").collect()) == [3, 4]
    again = VersionedTable(spark, "versioned_probe", table.root)  # a later job over the same table
    assert again.version == 1
    assert again.commit(spark.range(1)).count() == 1 and again.version == 2


@pytest.mark.parametrize("job", [maintenance.merge_customer_totals, maintenance.merge_window_revenue], ids=lambda job: job.__name__)
def test_merge_updates_a_named_table_and_leaves_no_other(spark, job):
    base, name = data_dir("sf0.001"), f"kept_{job.__name__}"
    before = {t.name for t in spark.catalog.listTables()}
    once = job(spark, base).agg({"order_count": "sum"}).first()[0]
    assert {t.name for t in spark.catalog.listTables()} == before
    assert job(spark, base, name).agg({"order_count": "sum"}).first()[0] == once
    events = spark.read.parquet(f"{base}/order_events.parquet")
    added = events.count() if job is maintenance.merge_customer_totals else events.where("event_time IS NOT NULL").count()
    assert job(spark, base, name).agg({"order_count": "sum"}).first()[0] == once + added
    assert spark.table(name).agg({"order_count": "sum"}).first()[0] == once + added


def test_merge_refuses_a_table_without_versions(spark):
    from ordertide.config import new_run_dir

    folder = new_run_dir(spark, "plain_table")
    spark.range(2).write.parquet(folder)
    spark.sql(f"CREATE TABLE plain_totals (id bigint) USING parquet LOCATION '{folder}'")
    with pytest.raises(ValueError):
        maintenance.merge_customer_totals(spark, data_dir("sf0.001"), "plain_totals")
    assert spark.table("plain_totals").count() == 2
