"""Input-quality metrics of typed ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.decode import KEPT, STATUS, decode_order_messages

# Check SQL (DuckDB) for the typed ingest of the order topic: strict JSON
# objects only, fields matched by exact name, amount rounded half up to cents,
# event time read as UTC and truncated to milliseconds.
INGESTED_ORDERS_SQL = """
WITH raw AS (
  SELECT log_partition, log_offset, log_time, msg_value,
         msg_value IS NULL OR regexp_full_match(msg_value, '\\s*') AS blank,
         coalesce(json_valid(msg_value), false) AS valid
  FROM order_messages
), obj AS (
  SELECT *,
         valid AND (CASE WHEN valid THEN json_type(msg_value) END) = 'OBJECT' AS is_object,
         CASE WHEN valid THEN json_extract_string(msg_value, '$."order_id"') END AS order_id,
         CASE WHEN valid THEN json_extract_string(msg_value, '$."customer_id"') END AS customer_id,
         CASE WHEN valid THEN json_extract_string(msg_value, '$."product_id"') END AS product_id,
         CASE WHEN valid THEN json_extract_string(msg_value, '$."amount"') END AS amount_text,
         CASE WHEN valid THEN json_extract_string(msg_value, '$."region"') END AS region,
         CASE WHEN valid THEN json_extract_string(msg_value, '$."event_time"') END AS time_text
  FROM raw
), typed AS (
  SELECT *,
         TRY_CAST(round(TRY_CAST(amount_text AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS amount,
         CASE WHEN regexp_full_match(time_text,
                 '\\d{4}-\\d{2}-\\d{2}(T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})| \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?)')
              THEN date_trunc('millisecond', TRY_CAST(
                   CASE WHEN regexp_matches(time_text, '(Z|[+-]\\d{2}:\\d{2})$') THEN time_text
                        ELSE time_text || 'Z' END AS TIMESTAMPTZ)) END AS event_time
  FROM obj
), classified AS (
  SELECT *,
         CASE WHEN blank THEN 'empty'
              WHEN is_object AND NOT (coalesce(order_id, customer_id, product_id, region) IS NULL
                                      AND amount IS NULL AND event_time IS NULL
                                      AND (amount_text IS NOT NULL OR time_text IS NOT NULL)) THEN 'ok'
              WHEN is_object THEN 'no_fields'
              WHEN NOT valid THEN 'not_json'
              ELSE 'not_object' END AS status
  FROM typed
)
"""

INGEST_ORDERS_JSON_SQL = INGESTED_ORDERS_SQL + """
SELECT log_partition, log_offset, order_id, customer_id, product_id, amount, region,
       timezone('UTC', event_time) AS event_time
FROM classified WHERE status = 'ok'
"""

QUARANTINE_SQL = INGESTED_ORDERS_SQL + """
SELECT log_partition, log_offset, timezone('UTC', log_time) AS log_time, msg_value, status AS reason
FROM classified WHERE status <> 'ok'
"""

INGEST_QUALITY_SQL = INGESTED_ORDERS_SQL + """
SELECT make_timestamp((epoch_ms(log_time) // 3600000) * 3600000 * 1000) AS hour_start,
       COUNT(*) AS records,
       COUNT(*) FILTER (WHERE status = 'ok') AS kept,
       COUNT(*) FILTER (WHERE status <> 'ok') AS dropped,
       COUNT(*) FILTER (WHERE status = 'ok' AND event_time IS NULL) AS null_event_time
FROM classified GROUP BY ALL
"""


def ingest_quality(records: DataFrame, time_col: str = "log_time", size: str = "1 hour") -> DataFrame:
    """Records received, decoded and dropped per ``size`` of broker time, plus kept rows lacking an event time."""
    decoded = decode_order_messages(records.select(time_col, "msg_value"))
    kept = F.col(STATUS) == KEPT
    hourly = decoded.groupBy(F.window(time_col, size).alias("window")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(kept, 1)).alias("kept"),
        F.count(F.when(~kept, 1)).alias("dropped"),
        F.count(F.when(kept & F.col("event_time").isNull(), 1)).alias("null_event_time"),
    )
    return hourly.select(
        F.col("window.start").alias("hour_start"), "records", "kept", "dropped", "null_event_time"
    )
