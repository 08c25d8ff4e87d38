"""Hourly metrics of the order stream: how late orders arrive, and how each region's activity moves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.keys import JOIN_COLUMNS, key_from_join_columns, null_safe_key
from ordertide.schema import TOTAL_TYPE

WATERMARK_DELAY_MS = 5000
# Lags are looked for in steps of this many milliseconds first.
LAG_STEP_MS = 1000

# Check SQL (DuckDB): delivery lag of landed orders per hour of arrival.
DELIVERY_LAG_SQL = """
WITH l AS (SELECT epoch_ms(ingest_time) // 3600000 AS hour, epoch_ms(ingest_time) - epoch_ms(event_time) AS lag FROM order_events)
SELECT make_timestamp(hour * 3600000 * 1000) AS hour_start, COUNT(*) AS orders, COUNT(*) FILTER (WHERE lag IS NULL) AS untimed_orders,
       COUNT(*) FILTER (WHERE lag < 0) AS future_orders, COUNT(*) FILTER (WHERE lag > 5000) AS over_delay_orders,
       quantile_disc(lag, 0.5) AS p50_lag_ms, quantile_disc(lag, 0.95) AS p95_lag_ms, quantile_disc(lag, 0.99) AS p99_lag_ms,
       MAX(lag) AS max_lag_ms
FROM l GROUP BY hour
"""

# Check SQL (DuckDB): orders and revenue per region and hour, silent hours included, beside two earlier hours.
ACTIVITY_TREND_SQL = """
WITH h AS (
  SELECT epoch_ms(event_time) // 3600000 AS hour, region, COUNT(*) AS n, SUM(amount) AS a FROM order_events WHERE event_time IS NOT NULL GROUP BY ALL
), grid AS (
  SELECT region, unnest(range(MIN(hour), (SELECT MAX(hour) + 1 FROM h))) AS hour FROM h GROUP BY region
), filled AS (
  SELECT grid.hour, grid.region, coalesce(n, 0) AS n, CAST(coalesce(a, 0) AS DECIMAL(18,2)) AS a
  FROM grid LEFT JOIN h ON grid.hour = h.hour AND grid.region IS NOT DISTINCT FROM h.region
)
SELECT make_timestamp(hour * 3600000 * 1000) AS hour_start, region, n AS order_count, a AS total_amount,
       lag(n) OVER w AS previous_order_count, lag(a) OVER w AS previous_total_amount,
       lag(n, 24) OVER w AS day_before_order_count, lag(a, 24) OVER w AS day_before_total_amount
FROM filled WINDOW w AS (PARTITION BY region ORDER BY hour)
"""


def delivery_lag(orders: DataFrame, percents: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """How far orders arrive behind their event time, per hour of arrival, with exact percentiles.

    A percentile is the smallest lag that at least that share of the hour's lags does not
    exceed.  Orders are counted per lag before anything is ordered.  Running sums over
    coarse steps tell in which step a percentile lies, and only that step's lags are
    ordered, so an hour with most of the orders never meets in one task.
    """
    lag = F.unix_millis("ingest_time") - F.unix_millis("event_time")
    counts = orders.select(F.window("ingest_time", "1 hour").start.alias("hour_start"), lag.alias("lag")).groupBy("hour_start", "lag").agg(
        F.count(F.lit(1)).alias("n"))

    def orders_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    hours = counts.groupBy("hour_start").agg(
        F.sum("n").alias("orders"), orders_where(F.col("lag").isNull()).alias("untimed_orders"),
        orders_where(F.col("lag") < 0).alias("future_orders"), orders_where(F.col("lag") > WATERMARK_DELAY_MS).alias("over_delay_orders"),
        F.max("lag").alias("max_lag_ms"))

    timed = counts.where(F.col("lag").isNotNull()).withColumn("step", F.floor(F.col("lag") / LAG_STEP_MS))
    in_hour = Window.partitionBy("hour_start")
    steps = timed.groupBy("hour_start", "step").agg(F.sum("n").alias("in_step")).select(
        "hour_start", "step", "in_step", F.sum("in_step").over(in_hour).alias("timed"),
        (F.sum("in_step").over(in_hour.orderBy("step")) - F.col("in_step")).alias("before"))
    wanted = F.filter(F.lit(list(percents)), lambda p: (100 * F.col("before") < p * F.col("timed"))
                      & (100 * (F.col("before") + F.col("in_step")) >= p * F.col("timed")))
    near = timed.join(steps.withColumn("wanted", wanted).where(F.size("wanted") > 0), ["hour_start", "step"])
    up_to = F.col("before") + F.sum("n").over(Window.partitionBy("hour_start", "step").orderBy("lag"))
    reached = near.withColumn("up_to", up_to).select("hour_start", "lag", "up_to", "timed", F.explode("wanted").alias("p")).where(
        100 * F.col("up_to") >= F.col("p") * F.col("timed"))
    found = reached.groupBy("hour_start").agg(*(F.min(F.when(F.col("p") == p, F.col("lag"))).alias(f"p{p}_lag_ms") for p in percents))
    return hours.join(found, "hour_start", "left").select(
        "hour_start", "orders", "untimed_orders", "future_orders", "over_delay_orders", *(f"p{p}_lag_ms" for p in percents), "max_lag_ms")


def activity_trend(orders: DataFrame) -> DataFrame:
    """Each region's orders and revenue per hour, beside the hour before and the same hour a day earlier.

    Every region has a row for each hour from its first order to the last order of all,
    so one that falls silent shows zeros.  Earlier values are NULL before its first hour.
    """
    hourly = orders.where(F.col("event_time").isNotNull()).groupBy(
        *null_safe_key(F.col("region")), F.window("event_time", "1 hour").start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("a"))
    # From here on there is one row per region and hour.
    spans = hourly.groupBy(*JOIN_COLUMNS).agg(F.min("hour_start").alias("first"))
    last = hourly.agg(F.max("hour_start")).scalar()
    hours = spans.select(*JOIN_COLUMNS, F.explode(F.sequence("first", last, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    filled = hours.join(hourly, [*JOIN_COLUMNS, "hour_start"], "left").select(
        *JOIN_COLUMNS, "hour_start", F.coalesce("n", F.lit(0)).cast("long").alias("order_count"),
        F.coalesce("a", F.lit(0)).cast(TOTAL_TYPE).alias("total_amount"))
    by_hour = Window.partitionBy(*JOIN_COLUMNS).orderBy("hour_start")
    earlier = [F.lag(c, hours).over(by_hour).alias(f"{name}_{c}") for name, hours in (("previous", 1), ("day_before", 24))
               for c in ("order_count", "total_amount")]
    return filled.select("hour_start", key_from_join_columns("region"), "order_count", "total_amount", *earlier)
