"""Declared schemas and the job defaults.

The order table is declared once here and applied on read; nothing is inferred.
Every column is nullable: keys identify rows for upserts but are not enforced.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

# Column order of an order event, as producers send it and sinks write it.
ORDER_COLUMNS = ("order_id", "customer_id", "product_id", "amount", "region", "event_time")

# Those of them that hold text.
TEXT_COLUMNS = ("order_id", "customer_id", "product_id", "region")

AMOUNT_TYPE = T.DecimalType(10, 2)
TOTAL_TYPE = T.DecimalType(18, 2)

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("region", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

# A record as a topic reader returns it (partition, offset, broker time, key, value).
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("log_time", T.TimestampType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
    ]
)
TOPIC_COLUMNS = tuple(f.name for f in TOPIC_RECORD_SCHEMA.fields)

CUSTOMER_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("total_amount", TOTAL_TYPE),
        T.StructField("last_event_time", T.TimestampType()),
    ]
)

REGION_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("total_amount", TOTAL_TYPE),
    ]
)

WINDOW_REVENUE_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("region", T.StringType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("total_amount", TOTAL_TYPE),
    ]
)

# Defaults of the order jobs.
HIGH_VALUE_THRESHOLD = Decimal("100.00")  # inclusive lower bound of a high-value order
WATERMARK_DELAY = "5 seconds"  # tolerated event-time disorder
REVENUE_WINDOW = "1 minute"  # tumbling window of the regional revenue job
ARRIVAL_BATCH = "1 hour"  # arrival slice used when replaying recorded history
