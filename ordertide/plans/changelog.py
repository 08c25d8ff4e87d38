"""Jobs that read back upsert topics: current tables and their roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.config import new_run_dir, prepare_session
from ordertide.operators.changelog import (
    customer_changelog_latest as reduce_customer_changelog,
    hourly_rollup,
    surviving_customer_records,
    surviving_window_records,
    window_changelog_latest as reduce_window_changelog,
)
from ordertide.operators.history import validity_periods
from ordertide.plans.ingest import write_table
from ordertide.sources.tables import topic_records

CUSTOMER_TOPIC = "customer_upserts"
WINDOW_TOPIC = "window_upserts"


def customer_changelog_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current per-customer totals held by the customer upsert topic."""
    prepare_session(spark)
    return reduce_customer_changelog(topic_records(spark, base_dir, CUSTOMER_TOPIC))


def window_changelog_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current per-minute regional revenue held by the window upsert topic."""
    prepare_session(spark)
    return reduce_window_changelog(topic_records(spark, base_dir, WINDOW_TOPIC))


def hourly_revenue_from_window_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly revenue per region, rolled up from the current per-minute table of the upsert topic."""
    prepare_session(spark)
    return hourly_rollup(reduce_window_changelog(topic_records(spark, base_dir, WINDOW_TOPIC)))


def compact_upsert_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write both upsert topics with only the record per key that still counts, and return what was written.

    Each compacted topic is a new folder, which Spark marks complete in one step when all
    of it is there; readers keep the full topic until then.  Upsert topics that this library's own
    jobs write are compacted in place of their older batches by ``ChangelogFolderSink.compact``.
    """
    prepare_session(spark)
    run = new_run_dir(spark, "compact_upsert_topics")
    written = [write_table(survivors(topic_records(spark, base_dir, topic)), f"{run}/{topic}").select(F.lit(topic).alias("topic"), "*")
               for topic, survivors in ((CUSTOMER_TOPIC, surviving_customer_records), (WINDOW_TOPIC, surviving_window_records))]
    return written[0].unionByName(written[1])


def customer_totals_validity_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the history of each customer's totals, with the period in which they held, to a table.

    Run it before the topic is compacted, which removes the old versions.
    """
    prepare_session(spark)
    periods = validity_periods(topic_records(spark, base_dir, CUSTOMER_TOPIC))
    return write_table(periods, f"{new_run_dir(spark, 'customer_totals_history')}/periods")
