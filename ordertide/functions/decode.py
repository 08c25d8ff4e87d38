"""Typed ingest of JSON order messages, tolerant of bad records.

Each message is parsed once against the declared six-field schema.  A record
is kept when its value is one strict JSON object; its fields then convert one
by one (a bad amount or time becomes NULL).  Everything else is classified
with the reason it was set aside, so bad input can be inspected, not lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.json_values import (
    CORRUPT_FIELD,
    STRICT_TIMESTAMP_TEXT,
    is_blank,
    is_single_json_text,
    is_strict_json,
    parse_text_fields,
    to_decimal,
    to_event_time,
)
from ordertide.schema import ORDER_COLUMNS, TEXT_COLUMNS

STATUS = "ingest_status"
KEPT = "ok"
# Reasons a record is set aside, in the order they are tested.
REASON_EMPTY = "empty"  # NULL or only white space
REASON_NOT_JSON = "not_json"  # not valid standard JSON
REASON_NOT_OBJECT = "not_object"  # valid JSON, but not an object
REASON_NO_FIELDS = "no_fields"  # object whose fields all failed to convert or were absent

_RAW = "_order_text"


def _typed_order_columns(raw: Column) -> list[Column]:
    return [
        raw["order_id"].alias("order_id"),
        raw["customer_id"].alias("customer_id"),
        raw["product_id"].alias("product_id"),
        to_decimal(raw["amount"], 10, 2).alias("amount"),
        raw["region"].alias("region"),
        to_event_time(raw["event_time"], STRICT_TIMESTAMP_TEXT).alias("event_time"),
    ]


def decode_order_messages(records: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add the six typed order columns and ``ingest_status`` to each record.

    ``ingest_status`` is ``'ok'`` for a kept record, else the reason it is dropped.
    Works on batch and streaming input; the JSON text is parsed once per record.
    """
    value = F.col(value_col)
    # explode(array(x)) keeps later filters from re-evaluating the parse.
    parsed = records.select(
        "*", F.explode(F.array(parse_text_fields(value, ORDER_COLUMNS, exact=TEXT_COLUMNS))).alias(_RAW)
    )
    raw = F.col(_RAW)
    typed = parsed.select(*records.columns, *_typed_order_columns(raw), raw)

    is_object = raw.isNotNull() & raw[CORRUPT_FIELD].isNull() & is_single_json_text(value)
    all_null = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in ORDER_COLUMNS])
    conversion_failed = raw["amount"].isNotNull() | raw["event_time"].isNotNull()
    # Kept records are tested first: most records are kept, and a kept record
    # is never blank, so the remaining tests run on rejected records only.
    status = (
        F.when(is_object & ~(all_null & conversion_failed), F.lit(KEPT))
        .when(is_object, F.lit(REASON_NO_FIELDS))
        .when(is_blank(value), F.lit(REASON_EMPTY))
        .when(~is_strict_json(value), F.lit(REASON_NOT_JSON))
        .otherwise(F.lit(REASON_NOT_OBJECT))
    )
    return typed.withColumn(STATUS, status).drop(_RAW)


def ingest_orders(records: DataFrame, value_col: str = "msg_value", keep: tuple[str, ...] = ()) -> DataFrame:
    """The typed orders of a stream or table of order messages; bad records are skipped.

    ``keep`` names record columns (for example the topic partition and offset)
    carried in front of the six order columns.
    """
    decoded = decode_order_messages(records, value_col)
    return decoded.where(F.col(STATUS) == KEPT).select(*keep, *ORDER_COLUMNS)


def rejected_records(records: DataFrame, value_col: str = "msg_value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Records that typed ingest drops, with the ``reason`` for each."""
    decoded = decode_order_messages(records, value_col)
    return decoded.where(F.col(STATUS) != KEPT).select(
        *keep, F.col(STATUS).alias("reason")
    )
