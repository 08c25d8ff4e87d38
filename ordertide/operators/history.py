"""Per-customer totals as they stood at a past moment, from the versions an upsert topic still holds.

The version in force at a moment is the latest record (by offset) among those written
up to then.  A customer with a third of all orders must not become one task, so time is
cut into slices.  Each slice of a customer is worked through on its own, starting from
the version carried over from the slices before it; what is carried is one row per
customer and slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.keys import JOIN_COLUMNS, key_from_join_columns, null_safe_key
from ordertide.operators.changelog import customer_versions

TIME_SLICE = "1 hour"

_DECODED_VERSIONS_SQL = """
SELECT log_offset, log_partition, log_time, json_extract_string(msg_key, '$."customer_id"') AS customer_id, msg_value IS NULL AS deleted,
       TRY_CAST(json_extract_string(msg_value, '$."order_count"') AS BIGINT) AS order_count,
       TRY_CAST(round(TRY_CAST(json_extract_string(msg_value, '$."total_amount"') AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) AS total_amount,
       timezone('UTC', date_trunc('millisecond', TRY_CAST(
           CASE WHEN regexp_matches(json_extract_string(msg_value, '$."last_event_time"'), '(Z|[+-]\\d{2}:\\d{2})$')
                THEN json_extract_string(msg_value, '$."last_event_time"')
                ELSE json_extract_string(msg_value, '$."last_event_time"') || 'Z' END AS TIMESTAMPTZ))) AS last_event_time
FROM customer_upserts
WHERE coalesce(json_valid(msg_key), false) AND json_type(msg_key) = 'OBJECT'
  AND (msg_value IS NULL OR (json_valid(msg_value) AND (CASE WHEN json_valid(msg_value) THEN json_type(msg_value) END) = 'OBJECT'))
"""

# Check SQL (DuckDB): every order with its customer's totals at the time of the order.
ORDERS_WITH_TOTALS_SQL = f"""
WITH v AS ({_DECODED_VERSIONS_SQL}), o AS (SELECT row_number() OVER () AS n, * FROM order_events),
found AS (
  SELECT n, max_by(struct_pack(t := v.log_time, d := v.deleted, c := v.order_count, a := v.total_amount),
                   v.log_offset * 1000 + v.log_partition) AS version
  FROM o JOIN v ON o.customer_id = v.customer_id AND v.log_time <= o.event_time GROUP BY n
)
SELECT order_id, customer_id, amount, timezone('UTC', event_time) AS event_time,
       CASE WHEN NOT version.d THEN timezone('UTC', version.t) END AS totals_time,
       CASE WHEN NOT version.d THEN version.c END AS known_order_count,
       CASE WHEN NOT version.d THEN version.a END AS known_total_amount
FROM o LEFT JOIN found USING (n)
"""

# Check SQL (DuckDB): periods in which a customer's totals stayed the same.
VALIDITY_PERIODS_SQL = f"""
WITH v AS ({_DECODED_VERSIONS_SQL}), ranked AS (
  SELECT *, max(log_offset * 1000 + log_partition) OVER (PARTITION BY customer_id ORDER BY log_time) AS best,
         log_offset * 1000 + log_partition AS place FROM v
), changes AS (
  SELECT *, lag(struct_pack(d := deleted, c := order_count, a := total_amount, t := last_event_time)) OVER w AS earlier
  FROM ranked WHERE place = best WINDOW w AS (PARTITION BY customer_id ORDER BY log_time, place)
), starts AS (
  SELECT *, lead(log_time) OVER (PARTITION BY customer_id ORDER BY log_time, place) AS ends
  FROM changes
  WHERE earlier IS NULL OR earlier IS DISTINCT FROM struct_pack(d := deleted, c := order_count, a := total_amount, t := last_event_time)
)
SELECT customer_id, timezone('UTC', log_time) AS valid_from, timezone('UTC', ends) AS valid_to, order_count, total_amount, last_event_time
FROM starts WHERE NOT deleted
"""


def _slice(time: Column, size: str) -> Column:
    return F.window(time, size).start.alias("slice")


def _carried(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Per key and slice, the latest ``version`` of all earlier slices."""
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    latest = rows.groupBy(*keys, "slice").agg(F.max("version").alias("version"))
    return latest.select(*keys, "slice", F.max("version").over(earlier).alias("carried"))


def with_totals_at_event_time(orders: DataFrame, records: DataFrame, size: str = TIME_SLICE) -> DataFrame:
    """Every order with the totals its customer had when it happened.

    ``records`` is the per-customer upsert topic.  A version counts if it was written at
    or before the order's event time; later ones never matter.  ``totals_time``,
    ``known_order_count`` and ``known_total_amount`` are NULL if there is no such version, if
    it is a deletion, or if the order lacks a customer or an event time.
    """
    orders = orders.select("order_id", "customer_id", "amount", "event_time")
    placed = F.col("customer_id").isNotNull() & F.col("event_time").isNotNull()
    version = F.struct("log_offset", "log_partition", "log_time", "deleted", "order_count", "total_amount")
    versions = customer_versions(records).where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("log_time").alias("at"), _slice(F.col("log_time"), size), version.alias("version"))
    asked = orders.where(placed).select(
        "customer_id", F.col("event_time").alias("at"), _slice(F.col("event_time"), size), F.struct("order_id", "amount").alias("order"))
    rows = versions.unionByName(asked, allowMissingColumns=True)
    # At equal times versions come first: they are known to the order.
    so_far = Window.partitionBy("customer_id", "slice").orderBy("at", F.col("order").isNotNull())
    in_force = F.greatest("carried", F.max("version").over(so_far.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    found = rows.join(_carried(rows, ("customer_id",)), ["customer_id", "slice"]).withColumn("known", in_force).where("order IS NOT NULL")

    def value(name: str) -> Column:
        return F.when(~F.col("known.deleted"), F.col(f"known.{name}"))

    matched = found.select("order.order_id", "customer_id", "order.amount", F.col("at").alias("event_time"), value("log_time").alias("totals_time"),
                           value("order_count").alias("known_order_count"), value("total_amount").alias("known_total_amount"))
    return matched.unionByName(orders.where(~placed), allowMissingColumns=True)


def validity_periods(records: DataFrame, size: str = TIME_SLICE) -> DataFrame:
    """The history of each customer's totals: one row per longest period in which they stayed the same.

    ``valid_from`` is inclusive, ``valid_to`` exclusive and NULL while the period lasts.  While
    a deletion is in force there is no row.
    """
    values = F.struct("deleted", "order_count", "total_amount", "last_event_time").alias("totals")
    versions = customer_versions(records).select(
        *null_safe_key(F.col("customer_id")), _slice(F.col("log_time"), size), "log_time",
        F.struct("log_offset", "log_partition", values).alias("version"))
    keys = (*JOIN_COLUMNS, "slice")
    # One version per moment, and only those that are the latest so far.
    at_once = versions.groupBy(*keys, "log_time").agg(F.max("version").alias("version"))
    before = F.max("version").over(Window.partitionBy(*keys).orderBy("log_time").rowsBetween(Window.unboundedPreceding, -1))
    known = at_once.join(_carried(versions, JOIN_COLUMNS), list(keys)).withColumn("earlier", F.greatest("carried", before))
    changes = known.where(F.col("earlier").isNull() | ((F.col("version") > F.col("earlier"))
                                                       & ~F.col("version.totals").eqNullSafe(F.col("earlier.totals"))))
    # The next change is in this slice, or the first of a later one.
    firsts = changes.groupBy(*keys).agg(F.min("log_time").alias("first"))
    later = F.min("first").over(Window.partitionBy(*JOIN_COLUMNS).orderBy("slice").rowsBetween(1, Window.unboundedFollowing))
    following = F.lead("log_time").over(Window.partitionBy(*keys).orderBy("log_time"))
    periods = changes.join(firsts.select(*keys, later.alias("later")), list(keys)).withColumn("valid_to", F.coalesce(following, "later"))
    return periods.where("NOT version.totals.deleted").select(
        key_from_join_columns("customer_id"), F.col("log_time").alias("valid_from"), "valid_to",
        *(f"version.totals.{c}" for c in ("order_count", "total_amount", "last_event_time")))
