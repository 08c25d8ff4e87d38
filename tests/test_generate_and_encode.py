from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordertide.functions.decode import ingest_orders
from ordertide.functions.encode import encode_orders
from ordertide.plans import batch
from ordertide.schema import ORDER_COLUMNS
from ordertide.sources import generate
from tests.conftest import data_dir


def test_generated_orders_do_not_depend_on_partitioning(spark):
    one = generate.generate_orders(spark, 5000, seed=3, partitions=1)
    many = generate.generate_orders(spark, 5000, seed=3, partitions=7)
    assert one.subtract(many).count() == 0 and many.subtract(one).count() == 0
    stats = one.agg(
        F.min("amount"), F.max("amount"), F.countDistinct("customer_id"), F.countDistinct("region"),
        F.countDistinct("product_id"), F.min(F.length("order_id")), F.max(F.length("order_id")),
    ).first()
    assert Decimal("5.00") <= stats[0] and stats[1] <= Decimal("250.00")
    assert (stats[2], stats[3], stats[4], stats[5], stats[6]) == (5, 4, 4, 10, 10)


def test_generated_stream_matches_table(spark):
    stream = generate.generate_order_stream(spark, 50, seed=3)
    query = stream.writeStream.format("memory").queryName("generated_orders").trigger(availableNow=True).start()
    query.awaitTermination()
    got = spark.table("generated_orders")
    assert got.count() == 50
    assert got.subtract(generate.generate_orders(spark, 50, seed=3)).count() == 0


def test_encoded_orders_decode_to_the_same_rows(spark):
    base = data_dir("odd")
    events = spark.read.parquet(f"{base}/order_events.parquet").select(*ORDER_COLUMNS)
    messages = batch.encode_orders_json(spark, base).withColumnRenamed("value", "msg_value")
    decoded = ingest_orders(messages)
    assert decoded.count() == events.count()
    assert decoded.exceptAll(events).count() == 0 and events.exceptAll(decoded).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_encoded_text_matches_duckdb_sql(spark, scale):
    from ordertide.functions.encode import ENCODE_ORDERS_JSON_SQL
    from tests.helpers import assert_same_rows

    base = data_dir(scale)
    assert_same_rows(batch.encode_orders_json(spark, base), base, ENCODE_ORDERS_JSON_SQL)


def test_message_format(spark):
    # Made-up order rows for the test, with NULLs, a negative amount and non-ASCII text.
    rows = [("o-1", "c‐001 ", None, Decimal("-3.00"), "nørth \"x\"", dt.datetime(2026, 3, 10, 13, 0, 15, 100000)),
            (None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, product_id string, "
                                     "amount decimal(10,2), region string, event_time timestamp")
    values = [r.value for r in encode_orders(df).collect()]
    assert values[0] == ('{"order_id":"o-1","customer_id":"c‐001 ","product_id":null,"amount":-3.00,'
                         '"region":"nørth \\"x\\"","event_time":"2026-03-10T13:00:15.100Z"}')
    assert list(json.loads(values[1])) == list(ORDER_COLUMNS)
    assert all(v is None for v in json.loads(values[1]).values())


def test_kafka_records_take_the_topic_record_shape(spark):
    from ordertide.schema import TOPIC_RECORD_SCHEMA
    from ordertide.sources.topic import _from_kafka_columns

    # Made-up rows shaped like Spark's Kafka source output (key and value are bytes).
    rows = [(bytearray(b'{"customer_id":"c-1"}'), bytearray(b'{"order_id":"o-1"}'), "orders", 2, 41,
             dt.datetime(2026, 3, 2, 10, 0, 0, 123000), 0),
            (None, None, "orders", 0, 7, dt.datetime(2026, 3, 2, 10, 0, 1), 0)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                     "timestamp timestamp, timestampType int")
    records = _from_kafka_columns(df)
    assert records.schema == TOPIC_RECORD_SCHEMA
    got = sorted(tuple(r) for r in records.collect())
    assert got == [(0, 7, dt.datetime(2026, 3, 2, 10, 0, 1), None, None),
                   (2, 41, dt.datetime(2026, 3, 2, 10, 0, 0, 123000), '{"customer_id":"c-1"}', '{"order_id":"o-1"}')]


def test_kafka_reader_options():
    from ordertide.sources.topic import KafkaTopic

    opts = KafkaTopic("broker:9092", "orders_raw", group_id_prefix="orders-by-customer",
                      max_offsets_per_trigger=50000, min_partitions=64).stream_options()
    assert opts["subscribe"] == "orders_raw" and opts["startingOffsets"] == "earliest"
    assert opts["groupIdPrefix"] == "orders-by-customer" and opts["maxOffsetsPerTrigger"] == "50000"
    assert opts["minPartitions"] == "64"
