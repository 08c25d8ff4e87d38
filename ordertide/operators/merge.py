"""Merge new orders into existing totals tables, and reconcile two totals tables.

New orders are aggregated per key first, so the join sees at most one row
per key on each side: a hot customer costs one row, not its order history.
Keys match exactly, NULL matching NULL: both sides carry the key as a pair
of never-NULL columns (``ordertide.functions.keys``), so the full outer join
is a plain equi-join that reuses the partitioning of the aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.keys import JOIN_COLUMNS, JOIN_KEY, key_from_join_columns, null_safe_key, with_join_key
from ordertide.operators.aggregates import customer_totals_keyed, tumbling_window
from ordertide.operators.changelog import CUSTOMER_CHANGELOG_LATEST_SQL, WINDOW_CHANGELOG_LATEST_SQL
from ordertide.operators.quality import INGESTED_ORDERS_SQL
from ordertide.schema import REVENUE_WINDOW, TOTAL_TYPE

CUSTOMER_VALUES = ("order_count", "total_amount", "last_event_time")

# Check SQL (DuckDB): per-customer totals of the upsert topic merged with the landed orders.
MERGE_CUSTOMER_TOTALS_SQL = f"""
WITH e AS ({CUSTOMER_CHANGELOG_LATEST_SQL}),
n AS (SELECT customer_id, COUNT(*) AS order_count, SUM(amount) AS total_amount,
             timezone('UTC', MAX(event_time)) AS last_event_time
      FROM order_events GROUP BY customer_id)
SELECT CASE WHEN n.order_count IS NOT NULL THEN n.customer_id ELSE e.customer_id END AS customer_id,
       CASE WHEN n.order_count IS NOT NULL THEN coalesce(e.order_count, 0) + n.order_count
            ELSE e.order_count END AS order_count,
       CASE WHEN e.total_amount IS NULL AND n.total_amount IS NULL THEN NULL
            ELSE CAST(coalesce(e.total_amount, 0) + coalesce(n.total_amount, 0) AS DECIMAL(18,2)) END AS total_amount,
       greatest(e.last_event_time, n.last_event_time) AS last_event_time
FROM e FULL OUTER JOIN n ON e.customer_id IS NOT DISTINCT FROM n.customer_id
"""

# Check SQL (DuckDB): per-minute regional revenue of the upsert topic merged with the landed orders.
MERGE_WINDOW_REVENUE_SQL = f"""
WITH e AS ({WINDOW_CHANGELOG_LATEST_SQL}),
n AS (SELECT make_timestamp((epoch_ms(event_time) // 60000) * 60000 * 1000) AS window_start,
             make_timestamp((epoch_ms(event_time) // 60000 + 1) * 60000 * 1000) AS window_end,
             region, COUNT(*) AS order_count, SUM(amount) AS total_amount
      FROM order_events WHERE event_time IS NOT NULL GROUP BY ALL)
SELECT CASE WHEN n.order_count IS NOT NULL THEN n.window_start ELSE e.window_start END AS window_start,
       CASE WHEN n.order_count IS NOT NULL THEN n.window_end ELSE e.window_end END AS window_end,
       CASE WHEN n.order_count IS NOT NULL THEN n.region ELSE e.region END AS region,
       coalesce(e.order_count, 0) + coalesce(n.order_count, 0) AS order_count,
       CASE WHEN e.total_amount IS NULL AND n.total_amount IS NULL THEN NULL
            ELSE CAST(coalesce(e.total_amount, 0) + coalesce(n.total_amount, 0) AS DECIMAL(18,2)) END AS total_amount
FROM e FULL OUTER JOIN n ON e.window_start IS NOT DISTINCT FROM n.window_start
  AND e.window_end IS NOT DISTINCT FROM n.window_end AND e.region IS NOT DISTINCT FROM n.region
"""

# Check SQL (DuckDB): customers whose upserted totals disagree with totals recomputed from the topic.
RECONCILE_CUSTOMER_TOTALS_SQL = f"""
WITH s AS (SELECT TRUE AS present, * FROM ({CUSTOMER_CHANGELOG_LATEST_SQL})),
r AS (
  SELECT TRUE AS present, * FROM (
  {INGESTED_ORDERS_SQL}
  SELECT customer_id, COUNT(*) AS order_count, CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount,
         timezone('UTC', MAX(event_time)) AS last_event_time
  FROM classified WHERE status = 'ok' GROUP BY customer_id)
)
SELECT CASE WHEN s.present THEN s.customer_id ELSE r.customer_id END AS customer_id,
       s.order_count AS sink_order_count, s.total_amount AS sink_total_amount,
       s.last_event_time AS sink_last_event_time,
       r.order_count AS recomputed_order_count, r.total_amount AS recomputed_total_amount,
       r.last_event_time AS recomputed_last_event_time
FROM s FULL OUTER JOIN r ON s.customer_id IS NOT DISTINCT FROM r.customer_id
WHERE s.present IS NULL OR r.present IS NULL
   OR s.order_count IS DISTINCT FROM r.order_count OR s.total_amount IS DISTINCT FROM r.total_amount
   OR s.last_event_time IS DISTINCT FROM r.last_event_time
"""


def _add_counts(existing: Column, new: Column) -> Column:
    return F.coalesce(existing, F.lit(0)) + F.coalesce(new, F.lit(0))


def _add_amounts(existing: Column, new: Column) -> Column:
    """Sum of the non-NULL values among both sides; NULL if both are NULL."""
    total = F.coalesce(existing, F.lit(0)) + F.coalesce(new, F.lit(0))
    return F.when(existing.isNull() & new.isNull(), F.lit(None)).otherwise(total).cast(TOTAL_TYPE)


def merge_customer_totals(existing: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Existing per-customer totals updated with ``new_orders``; new customers inserted.

    Counts add, spend adds over non-NULL values, the latest event time is the
    greater one.  Customers with no new orders keep their row unchanged.
    """
    keyed = existing if JOIN_KEY in existing.columns else with_join_key(existing, "customer_id")
    return merge_keyed_customer_totals(keyed, new_orders).drop(*JOIN_COLUMNS)


def merge_keyed_customer_totals(existing: DataFrame, new_orders: DataFrame, sides: bool = False) -> DataFrame:
    """``merge_customer_totals`` for an existing table that carries the join columns of ``customer_id``.

    With ``sides``, ``existed`` and ``new_orders`` tell whether a customer was in the table and
    how many new orders it has.  The new orders are aggregated by the same columns, so the join needs no
    further shuffle on that side (nor on the existing side if it comes
    straight from an aggregation by them).
    """
    new = customer_totals_keyed(new_orders).select(
        *JOIN_COLUMNS, *[F.col(v).alias(f"n_{v}") for v in CUSTOMER_VALUES]
    )
    old = existing.select(*JOIN_COLUMNS, F.lit(True).alias("existed"), *[F.col(v).alias(f"e_{v}") for v in CUSTOMER_VALUES])
    joined = old.join(new, list(JOIN_COLUMNS), "full_outer")
    has_new = F.col("n_order_count").isNotNull()
    return joined.select(
        *JOIN_COLUMNS,
        key_from_join_columns("customer_id"),
        F.when(has_new, _add_counts(F.col("e_order_count"), F.col("n_order_count")))
        .otherwise(F.col("e_order_count")).alias("order_count"),
        _add_amounts(F.col("e_total_amount"), F.col("n_total_amount")).alias("total_amount"),
        F.greatest(F.col("e_last_event_time"), F.col("n_last_event_time")).alias("last_event_time"),
        *([F.coalesce("existed", F.lit(False)).alias("existed"), F.coalesce("n_order_count", F.lit(0)).alias("new_orders")] if sides else []),
    )


def merge_window_revenue(existing: DataFrame, new_orders: DataFrame, size: str = REVENUE_WINDOW) -> DataFrame:
    """Existing per-window regional revenue updated with ``new_orders``; new windows inserted.

    New orders without an event time are left out; lateness plays no part.
    Both sides are keyed by window start, window end and the NULL-safe pair
    of ``region``; the new orders are aggregated by exactly those columns, so
    their side of the join needs no further shuffle.
    """
    window = tumbling_window(size)
    new = (
        new_orders.where(F.col("event_time").isNotNull())
        .select(window.start.alias("window_start"), window.end.alias("window_end"),
                *null_safe_key(F.col("region")), "amount")
        .groupBy("window_start", "window_end", *JOIN_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_order_count"), F.sum("amount").alias("n_total_amount"))
    )
    old = with_join_key(existing, "region").select(
        "window_start", "window_end", *JOIN_COLUMNS,
        F.col("order_count").alias("e_order_count"), F.col("total_amount").alias("e_total_amount"),
    )
    keys = ["window_start", "window_end", *JOIN_COLUMNS]
    joined = old.join(new, keys, "full_outer")
    return joined.select(
        "window_start", "window_end", key_from_join_columns("region"),
        _add_counts(F.col("e_order_count"), F.col("n_order_count")).alias("order_count"),
        _add_amounts(F.col("e_total_amount"), F.col("n_total_amount")).alias("total_amount"),
    )


def reconcile_customer_totals(sink: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Customers whose totals differ between ``sink`` and ``recomputed``, or who are on one side only.

    Values compare with NULL equal to NULL; a side where the customer is absent
    shows NULLs.  Sides that carry the join columns of ``customer_id`` (as the
    keyed aggregates do) are joined without a further shuffle.
    """
    sides = []
    for df, prefix in ((sink, "sink"), (recomputed, "recomputed")):
        keyed = df if JOIN_KEY in df.columns else with_join_key(df, "customer_id")
        sides.append(keyed.select(*JOIN_COLUMNS, F.lit(True).alias(f"in_{prefix}"),
                                  *[F.col(v).alias(f"{prefix}_{v}") for v in CUSTOMER_VALUES]))
    joined = sides[0].join(sides[1], list(JOIN_COLUMNS), "full_outer")
    agree = F.col("in_sink").isNotNull() & F.col("in_recomputed").isNotNull()
    for v in CUSTOMER_VALUES:
        agree = agree & F.col(f"sink_{v}").eqNullSafe(F.col(f"recomputed_{v}"))
    return joined.where(~agree).select(
        key_from_join_columns("customer_id"),
        *[f"sink_{v}" for v in CUSTOMER_VALUES],
        *[f"recomputed_{v}" for v in CUSTOMER_VALUES],
    )


# Check SQL (DuckDB): one line per day of landed orders, merged one after the other into a totals table.
DAILY_LOADS_SQL = """
WITH o AS (SELECT epoch_ms(ingest_time) // 86400000 AS day, customer_id, amount FROM order_events),
first AS (SELECT customer_id, MIN(day) AS first_day FROM o GROUP BY customer_id),
c AS (SELECT o.day, o.customer_id, first_day, COUNT(*) AS n, SUM(amount) AS a
      FROM o JOIN first ON o.customer_id IS NOT DISTINCT FROM first.customer_id GROUP BY ALL),
d AS (SELECT day, SUM(n) AS n, COUNT(*) FILTER (WHERE day = first_day) AS inserted, COUNT(*) FILTER (WHERE day > first_day) AS updated,
             SUM(a) AS a FROM c GROUP BY day)
SELECT CAST(make_timestamp(day * 86400000 * 1000) AS DATE) AS load_date, n::BIGINT AS new_orders, inserted AS inserted_customers,
       updated AS updated_customers, (SUM(inserted) OVER w)::BIGINT AS table_customers, (SUM(n) OVER w)::BIGINT AS table_orders,
       CAST(SUM(a) OVER w AS DECIMAL(18,2)) AS table_amount
FROM d WINDOW w AS (ORDER BY day)
"""


def corrected_windows(published: DataFrame, correct: DataFrame) -> DataFrame:
    """The rows of ``correct`` that ``published`` lacks or shows with another count or amount.

    Both hold windowed revenue per region.  The published values follow the correct
    ones, NULL if the window was not published.
    """
    values = ("order_count", "total_amount")
    keys = ["window_start", "window_end", *JOIN_COLUMNS]
    shown = with_join_key(published, "region").select(*keys, F.lit(True).alias("shown"), *(F.col(v).alias(f"published_{v}") for v in values))
    joined = with_join_key(correct, "region").join(shown, keys, "left")
    same = F.col("shown") & F.col("order_count").eqNullSafe(F.col("published_order_count")) & F.col("total_amount").eqNullSafe(
        F.col("published_total_amount"))
    return joined.where(~F.coalesce(same, F.lit(False))).select(*correct.columns, *(f"published_{v}" for v in values))


def changed_customers(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Customers whose totals in ``later`` are new or differ from ``earlier``, with the values before and after."""
    old = with_join_key(earlier, "customer_id").select(*JOIN_COLUMNS, F.lit(True).alias("known"), *(F.col(v).alias(f"previous_{v}") for v in CUSTOMER_VALUES))
    joined = with_join_key(later, "customer_id").join(old, list(JOIN_COLUMNS), "left")
    same = F.col("known").isNotNull()
    for v in CUSTOMER_VALUES:
        same = same & F.col(v).eqNullSafe(F.col(f"previous_{v}"))
    return joined.where(~same).select("customer_id", *(f"previous_{v}" for v in CUSTOMER_VALUES), *CUSTOMER_VALUES)
