"""Reduce an upsert (compacted-key) topic to its current table.

Keys are decoded, so two spellings of one key (extra spaces, another time
format) are one key.  Per key the record with the greatest offset wins; a NULL
value there is a deletion.  The reduction is a ``max_by`` aggregate, which Spark
combines per partition before the shuffle, so a key with millions of updates
costs one row per map task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.json_values import (
    CORRUPT_FIELD,
    is_single_json_text,
    parse_text_fields,
    to_decimal,
    to_event_time,
    to_long,
)
from ordertide.functions.keys import JOIN_COLUMNS, key_from_join_columns, null_safe_key
from ordertide.schema import TEXT_COLUMNS, TOTAL_TYPE

CUSTOMER_KEY_FIELDS = ("customer_id",)
CUSTOMER_VALUE_FIELDS = ("customer_id", "order_count", "total_amount", "last_event_time")
WINDOW_KEY_FIELDS = ("window_start", "window_end", "region")
WINDOW_VALUE_FIELDS = ("window_start", "window_end", "region", "order_count", "total_amount")

# Check SQL (DuckDB): the current per-customer totals held by the upsert topic.
CUSTOMER_CHANGELOG_LATEST_SQL = """
WITH rec AS (
  SELECT log_offset, msg_key, msg_value,
         coalesce(json_valid(msg_key), false) AS key_ok,
         coalesce(json_valid(msg_value), false) AS value_ok
  FROM customer_upserts
), decoded AS (
  SELECT log_offset, msg_value,
         json_extract_string(msg_key, '$."customer_id"') AS customer_id
  FROM rec
  WHERE key_ok AND json_type(msg_key) = 'OBJECT'
    AND (msg_value IS NULL OR (value_ok AND (CASE WHEN value_ok THEN json_type(msg_value) END) = 'OBJECT'))
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY log_offset DESC) AS rn FROM decoded
)
SELECT customer_id,
       TRY_CAST(json_extract_string(msg_value, '$."order_count"') AS BIGINT) AS order_count,
       TRY_CAST(round(TRY_CAST(json_extract_string(msg_value, '$."total_amount"') AS DECIMAL(38,18)), 2)
                AS DECIMAL(18,2)) AS total_amount,
       timezone('UTC', date_trunc('millisecond', TRY_CAST(
           CASE WHEN regexp_matches(json_extract_string(msg_value, '$."last_event_time"'), '(Z|[+-]\\d{2}:\\d{2})$')
                THEN json_extract_string(msg_value, '$."last_event_time"')
                ELSE json_extract_string(msg_value, '$."last_event_time"') || 'Z' END AS TIMESTAMPTZ))) AS last_event_time
FROM ranked WHERE rn = 1 AND msg_value IS NOT NULL
"""

# Check SQL (DuckDB): the current per-minute regional revenue held by the upsert topic.
WINDOW_CHANGELOG_LATEST_SQL_BODY = """
WITH rec AS (
  SELECT log_offset, msg_key, msg_value,
         coalesce(json_valid(msg_key), false) AS key_ok,
         coalesce(json_valid(msg_value), false) AS value_ok
  FROM window_upserts
), keyed AS (
  SELECT log_offset, msg_value,
         json_extract_string(msg_key, '$."window_start"') AS ws_text,
         json_extract_string(msg_key, '$."window_end"') AS we_text,
         json_extract_string(msg_key, '$."region"') AS region
  FROM rec
  WHERE key_ok AND json_type(msg_key) = 'OBJECT'
    AND (msg_value IS NULL OR (value_ok AND (CASE WHEN value_ok THEN json_type(msg_value) END) = 'OBJECT'))
), decoded AS (
  SELECT log_offset, msg_value, region,
         date_trunc('millisecond', TRY_CAST(CASE WHEN regexp_matches(ws_text, '(Z|[+-]\\d{2}:\\d{2})$')
              THEN ws_text ELSE ws_text || 'Z' END AS TIMESTAMPTZ)) AS window_start,
         date_trunc('millisecond', TRY_CAST(CASE WHEN regexp_matches(we_text, '(Z|[+-]\\d{2}:\\d{2})$')
              THEN we_text ELSE we_text || 'Z' END AS TIMESTAMPTZ)) AS window_end
  FROM keyed
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start, window_end, region ORDER BY log_offset DESC) AS rn
  FROM decoded WHERE window_start IS NOT NULL AND window_end IS NOT NULL
), current_windows AS (
  SELECT timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end, region,
         TRY_CAST(json_extract_string(msg_value, '$."order_count"') AS BIGINT) AS order_count,
         TRY_CAST(round(TRY_CAST(json_extract_string(msg_value, '$."total_amount"') AS DECIMAL(38,18)), 2)
                  AS DECIMAL(18,2)) AS total_amount
  FROM ranked WHERE rn = 1 AND msg_value IS NOT NULL
)
"""

WINDOW_CHANGELOG_LATEST_SQL = WINDOW_CHANGELOG_LATEST_SQL_BODY + "SELECT * FROM current_windows"

HOURLY_REVENUE_FROM_WINDOWS_SQL = WINDOW_CHANGELOG_LATEST_SQL_BODY + """
SELECT date_trunc('hour', window_start) AS hour_start, region,
       SUM(order_count) AS order_count, CAST(SUM(total_amount) AS DECIMAL(18,2)) AS total_amount
FROM current_windows GROUP BY ALL
"""

# Check SQL (DuckDB): the records of both upsert topics that compaction keeps.
SURVIVING_RECORDS_SQL = """
WITH rec AS (
  SELECT 'customer_upserts' AS topic, * FROM customer_upserts UNION ALL SELECT 'window_upserts', * FROM window_upserts
), usable AS (
  SELECT *, json_extract_string(msg_key, ['$."customer_id"', '$."window_start"', '$."window_end"', '$."region"']) AS k
  FROM rec WHERE (CASE WHEN json_valid(msg_key) THEN json_type(msg_key) END) = 'OBJECT'
    AND (msg_value IS NULL OR (CASE WHEN json_valid(msg_value) THEN json_type(msg_value) END) = 'OBJECT')
), timed AS (
  SELECT *, date_trunc('millisecond', TRY_CAST(k[2] || CASE WHEN regexp_matches(k[2], '(Z|[+-]\\d{2}:\\d{2})$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)) AS s,
         date_trunc('millisecond', TRY_CAST(k[3] || CASE WHEN regexp_matches(k[3], '(Z|[+-]\\d{2}:\\d{2})$') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)) AS e
  FROM usable
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, CASE WHEN topic = 'customer_upserts' THEN [k[1]] ELSE [s::VARCHAR, e::VARCHAR, k[4]] END
                               ORDER BY log_offset DESC, log_partition DESC) AS place
  FROM timed WHERE topic = 'customer_upserts' OR (s IS NOT NULL AND e IS NOT NULL)
)
SELECT topic, log_partition, log_offset, timezone('UTC', log_time) AS log_time, msg_key, msg_value
FROM ranked WHERE place = 1 AND msg_value IS NOT NULL
"""


def _is_object(parsed: Column, text: Column) -> Column:
    return parsed.isNotNull() & parsed[CORRUPT_FIELD].isNull() & is_single_json_text(text)


KeyDecoder = Callable[[Column], tuple[list[Column], tuple[str, ...]]]


RECORD_ORDER = ("log_offset", "log_partition")


def decoded_records(records: DataFrame, key_fields: tuple[str, ...], value_fields: tuple[str, ...],
                    decode_key: KeyDecoder, keep: tuple[str, ...] = ("log_offset",)) -> DataFrame:
    """The usable records of an upsert topic with typed keys and values, and whether each is a deletion (``deleted``).

    ``decode_key`` maps the key's parsed text fields to ``(columns, required)``:
    the typed key columns, and the names among them that must not be NULL (a
    record whose key lacks one is skipped).  Records are skipped too if their key or
    non-NULL value is not a JSON object, or if the key has none of ``key_fields``.
    ``keep`` names record columns carried in front.
    """
    key = parse_text_fields(F.col("msg_key"), key_fields, exact=[name for name in key_fields if name in TEXT_COLUMNS])
    value = parse_text_fields(F.col("msg_value"), value_fields)
    parsed = records.select(
        *keep,
        F.explode(F.array(F.struct(key.alias("k"), value.alias("v"), F.col("msg_value").alias("text"),
                                   F.col("msg_key").alias("key_text")))).alias("r"),
    )
    # A key that is NULL in every field may name them, or be the key of something else.
    named = F.arrays_overlap(F.json_object_keys("r.key_text"), F.array(*map(F.lit, key_fields)))
    usable = parsed.where(
        _is_object(F.col("r.k"), F.col("r.key_text"))
        & (F.col("r.text").isNull() | _is_object(F.col("r.v"), F.col("r.text")))
        & (F.coalesce(*(F.col("r.k")[name] for name in key_fields)).isNotNull() | named)
    )
    key_columns, required = decode_key(F.col("r.k"))
    typed = [VALUE_TYPES[name](F.col("r.v")[name]).alias(name) for name in value_fields if name in VALUE_TYPES]
    keyed = usable.select(*keep, *key_columns, *typed, F.col("r.text").isNull().alias("deleted"))
    for name in required:
        keyed = keyed.where(F.col(name).isNotNull())
    return keyed


def latest_values(records: DataFrame, key_fields: tuple[str, ...], value_fields: tuple[str, ...],
                  decode_key: KeyDecoder) -> DataFrame:
    """Current value per decoded key of an upsert topic, deletions removed.

    Returns the typed key columns and the typed ``value_fields``; see
    ``decoded_records`` for what is read.
    """
    keyed = decoded_records(records, key_fields, value_fields, decode_key)
    values = [name for name in value_fields if name in VALUE_TYPES]
    names = [c for c in keyed.columns if c not in ("log_offset", "deleted", *values)]
    # One reduction per column: numbers, times and flags fit a hash aggregate, which needs no sort.
    latest = keyed.groupBy(*names).agg(*(F.max_by(name, "log_offset").alias(name) for name in ("deleted", *values)))
    return latest.where("NOT deleted").select(*names, *values)


def surviving_records(records: DataFrame, key_fields: tuple[str, ...], value_fields: tuple[str, ...],
                      decode_key: KeyDecoder) -> DataFrame:
    """The one record per decoded key that still counts, unchanged; none for a key whose latest record deletes it.

    Reading what is left gives the same current table as reading all ``records``.  Which
    record wins is decided on numbers alone; the winners' texts are fetched in a second step.
    """
    keyed = decoded_records(records, key_fields, value_fields, decode_key, keep=RECORD_ORDER)
    names = [c for c in keyed.columns if c not in (*RECORD_ORDER, "deleted", *VALUE_TYPES)]
    place = F.struct(*RECORD_ORDER, "deleted")
    latest = keyed.groupBy(*names).agg(F.max(place).alias("latest")).where("NOT latest.deleted")
    return records.join(latest.select("latest.log_offset", "latest.log_partition"), list(RECORD_ORDER), "left_semi").select(*records.columns)


# How the value fields of upsert topics are read; fields not listed repeat the key.
VALUE_TYPES = {
    "order_count": to_long,
    "total_amount": lambda text: to_decimal(text, 18, 2),
    "last_event_time": to_event_time,
}


def _window_key(k: Column):
    return [
        to_event_time(k["window_start"]).alias("window_start"),
        to_event_time(k["window_end"]).alias("window_end"),
        k["region"].alias("region"),
    ], ("window_start", "window_end")


def _customer_join_key(k: Column):
    return null_safe_key(k["customer_id"]), ()


def customer_changelog_keyed(records: DataFrame) -> DataFrame:
    """``customer_changelog_latest`` with the two join columns in front, partitioned by them."""
    latest = latest_values(records, CUSTOMER_KEY_FIELDS, CUSTOMER_VALUE_FIELDS, _customer_join_key)
    return latest.select(*JOIN_COLUMNS, key_from_join_columns("customer_id"), "order_count", "total_amount", "last_event_time")


def customer_changelog_latest(records: DataFrame) -> DataFrame:
    """The per-customer totals table that an upsert topic currently holds."""
    return customer_changelog_keyed(records).drop(*JOIN_COLUMNS)


def window_changelog_latest(records: DataFrame) -> DataFrame:
    """The per-window regional revenue table that an upsert topic currently holds."""
    return latest_values(records, WINDOW_KEY_FIELDS, WINDOW_VALUE_FIELDS, _window_key)


def hourly_rollup(windows: DataFrame) -> DataFrame:
    """Roll per-window regional revenue up to hours: sums of counts and revenue per hour and region."""
    return windows.groupBy(
        F.window("window_start", "1 hour").start.alias("hour_start"), "region"
    ).agg(
        F.sum("order_count").alias("order_count"),
        F.sum("total_amount").cast(TOTAL_TYPE).alias("total_amount"),
    )


REGION_KEY_FIELDS = ("region",)
REGION_VALUE_FIELDS = ("region", "order_count", "total_amount")


def _region_key(k: Column):
    return [k["region"].alias("region")], ()


def region_changelog_latest(records: DataFrame) -> DataFrame:
    """The per-region running totals table that an upsert topic currently holds."""
    return latest_values(records, REGION_KEY_FIELDS, REGION_VALUE_FIELDS, _region_key)


def surviving_customer_records(records: DataFrame) -> DataFrame:
    """``surviving_records`` of the per-customer totals topic."""
    return surviving_records(records, CUSTOMER_KEY_FIELDS, CUSTOMER_VALUE_FIELDS, _customer_join_key)


def surviving_window_records(records: DataFrame) -> DataFrame:
    """``surviving_records`` of the per-window regional revenue topic."""
    return surviving_records(records, WINDOW_KEY_FIELDS, WINDOW_VALUE_FIELDS, _window_key)


def customer_versions(records: DataFrame) -> DataFrame:
    """Every usable record of the per-customer totals topic: record order, time, customer, values, ``deleted``."""
    def customer(k: Column):
        return [k["customer_id"].alias("customer_id")], ()

    return decoded_records(records, CUSTOMER_KEY_FIELDS, CUSTOMER_VALUE_FIELDS, customer, keep=(*RECORD_ORDER, "log_time"))
