from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordertide.functions.decode import decode_order_messages
from ordertide.operators import quality
from ordertide.plans import ingest
from tests.helpers import assert_same_rows

# Made-up messages for the test: good, dirty and broken order messages.
MESSAGES = [
    ('{"order_id":"a","event_time":"2026-03-10T13:00:15.123Z"}', "ok", ("a", None, None, None, None, dt.datetime(2026, 3, 10, 13, 0, 15, 123000))),
    ('{"order_id":"b","event_time":"2026-03-10 13:00:15.123"}', "ok", ("b", None, None, None, None, dt.datetime(2026, 3, 10, 13, 0, 15, 123000))),
    ('{"order_id":"c","event_time":"2026-03-10T14:00:15.123456+01:00"}', "ok", ("c", None, None, None, None, dt.datetime(2026, 3, 10, 13, 0, 15, 123000))),
    ('{"order_id":"d","amount":99.995}', "ok", ("d", None, None, Decimal("100.00"), None, None)),
    ('{"order_id":"e","amount":"12.30"}', "ok", ("e", None, None, Decimal("12.30"), None, None)),
    ('{"order_id":"f","amount":"abc","region":"x"}', "ok", ("f", None, None, None, "x", None)),
    ('{"order_id":"g","amount":100000000.00}', "ok", ("g", None, None, None, None, None)),
    ('{"order_id":"h","event_time":"nope","amount":5}', "ok", ("h", None, None, Decimal("5.00"), None, None)),
    ('{"order_id":7,"extra":1}', "ok", ("7", None, None, None, None, None)),
    ('{"order_id":1e2,"customer_id": -0 ,"product_id":1.50,"region":2.5E+3,"amount":1e2}', "ok", ("1e2", "-0", "1.50", Decimal("100.00"), "2.5E+3", None)),
    ('{"order_id":"\\"region\\":1.50,","region":0.10}', "ok", ('"region":1.50,', None, None, None, "0.10", None)),
    ('{"order_id":01.5}', "not_json", None),
    ('{"order_id":1.}', "not_json", None),
    ("{}", "ok", (None, None, None, None, None, None)),
    ('  {"order_id":" c‐001 "}\n', "ok", (" c‐001 ", None, None, None, None, None)),
    ('{"amount":"abc"}', "no_fields", None),
    ('{"event_time":"yesterday"}', "no_fields", None),
    ('{"order_id":"i","amount":', "not_json", None),
    ("{'order_id':'j'}", "not_json", None),
    ('{"order_id":"l","event_time":"2026-03-10T13:00:15"}', "ok", ("l", None, None, None, None, None)),
    ('{"order_id":"m","event_time":"2026-03-10 13:00:15+01:00"}', "ok", ("m", None, None, None, None, None)),
    ('{"order_id":"n","event_time":"2026-03-10 13:00:15\\n"}', "ok", ("n", None, None, None, None, None)),
    ('{"a":1} trailing', "not_json", None),
    ('{"order_id":"o"}] trailing', "not_json", None),
    ('{"order_id":"p"}]', "not_json", None),
    ('{"a":1}{"b":2}', "not_json", None),
    ('{"amount":NaN}', "not_json", None),
    ("not json", "not_json", None),
    ('[{"order_id":"k"}]', "not_object", None),
    ("null", "not_object", None),
    ("42", "not_object", None),
    ('"text"', "not_object", None),
    ("", "empty", None),
    ("   ", "empty", None),
    (None, "empty", None),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(i, m) for i, (m, _, _) in enumerate(MESSAGES)]
    df = spark.createDataFrame(rows, "log_offset long, msg_value string")
    return {r.log_offset: r for r in decode_order_messages(df).collect()}


@pytest.mark.parametrize("i", range(len(MESSAGES)))
def test_message_outcome(decoded, i):
    message, status, fields = MESSAGES[i]
    row = decoded[i]
    assert row.ingest_status == status, message
    if fields is not None:
        got = (row.order_id, row.customer_id, row.product_id, row.amount, row.region, row.event_time)
        assert got == fields


JOBS = [
    (ingest.ingest_orders_json, quality.INGEST_ORDERS_JSON_SQL),
    (ingest.quarantine_malformed_messages, quality.QUARANTINE_SQL),
    (ingest.ingest_quality_summary, quality.INGEST_QUALITY_SQL),
]


@pytest.mark.parametrize("query,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, query, sql, scale):
    from tests.conftest import data_dir

    base = data_dir(scale)
    assert_same_rows(query(spark, base), base, sql)


def test_kept_and_quarantined_partition_the_topic(spark, odd):
    kept = ingest.ingest_orders_json(spark, odd).select("log_partition", "log_offset")
    rejected = ingest.quarantine_malformed_messages(spark, odd).select("log_partition", "log_offset")
    records = spark.read.parquet(f"{odd}/order_messages.parquet").select("log_partition", "log_offset")
    assert kept.join(rejected, ["log_partition", "log_offset"]).count() == 0
    both = kept.unionAll(rejected)
    assert both.subtract(records).count() == 0
    assert records.distinct().subtract(both).count() == 0
    assert both.count() == records.count()


def test_ingest_plan_stays_in_the_jvm(spark, sf001):
    from ordertide.functions.decode import ingest_orders
    from ordertide.sources.tables import topic_records

    df = ingest_orders(topic_records(spark, sf001, "order_messages"), keep=("log_partition", "log_offset"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan  # decoding is stateless: no shuffle
    assert "ReadSchema: struct<log_partition:int,log_offset:bigint,msg_value:string>" in plan
