"""Daily loads, compaction, the archive of distinct orders and corrections of published windows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordertide.config import new_run_dir
from ordertide.operators import changelog, merge
from ordertide.plans import batch, maintenance, streaming
from ordertide.plans import changelog as changelog_jobs
from ordertide.plans.tables import VersionedTable
from ordertide.sources.topic import LandedTopic
from ordertide.streaming.sinks import ChangelogFolderSink
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, normalized

CASES = [
    (changelog_jobs.compact_upsert_topics, changelog.SURVIVING_RECORDS_SQL),
    (maintenance.daily_customer_totals_load, merge.DAILY_LOADS_SQL),
    (streaming.deduplicated_order_archive_job, streaming.DEDUPLICATED_ORDERS_SQL),
    (streaming.customer_totals_changes_between_snapshots, streaming.SNAPSHOT_CHANGES_SQL),
    (streaming.late_window_corrections_job, streaming.WINDOW_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, query, sql):
    base = data_dir("odd")
    assert_same_rows(query(spark, base), base, sql)


def test_failed_load_is_taken_up_again_and_counts_once(spark, monkeypatch):
    base, name, commit, done = data_dir("sf0.001"), "kept_daily_totals", VersionedTable.commit, []

    def fail_in_third(self, *args, **kwargs):
        if len(done) == 2:
            raise OSError("made-up failure between two loads")
        done.append(commit(self, *args, **kwargs))
        return done[-1]

    monkeypatch.setattr(VersionedTable, "commit", fail_in_third)
    with pytest.raises(OSError):
        maintenance.daily_customer_totals_load(spark, base, name)
    monkeypatch.setattr(VersionedTable, "commit", commit)
    for _ in range(2):  # goes on after the failure, then finds nothing to do
        assert_same_rows(maintenance.daily_customer_totals_load(spark, base, name), base, merge.DAILY_LOADS_SQL)
        totals = batch.orders_by_customer(spark, base)
        assert normalized(spark.table(name).select(*totals.columns).collect()) == normalized(totals.collect())


def test_compacting_again_changes_nothing(spark):
    for topic, survivors, current in (
            ("customer_upserts", changelog.surviving_customer_records, changelog.customer_changelog_latest),
            ("window_upserts", changelog.surviving_window_records, changelog.window_changelog_latest)):
        full = spark.read.parquet(f"{data_dir('odd')}/{topic}.parquet")
        once = survivors(full)
        assert normalized(survivors(once).collect()) == normalized(once.collect())
        assert normalized(current(once).collect()) == normalized(current(full).collect())


def test_upsert_folder_keeps_its_table_through_amendments_and_compaction(spark):
    sink = ChangelogFolderSink(f"{new_run_dir(spark, 'upsert_folder')}/totals", ("customer_id",))

    def rows(**counts):
        return spark.createDataFrame(list(counts.items()), "customer_id string, order_count long")

    def table():
        return {r.customer_id: r.order_count for r in changelog.customer_changelog_latest(sink.records(spark)).collect()}

    sink.write_batch(rows(a=1, b=1), 0)
    sink.amend(rows(a=10))
    sink.amend(rows(b=20))
    assert table() == {"a": 10, "b": 20}
    sink.write_batch(rows(b=2, c=2), 1)
    assert table() == {"a": 10, "b": 2, "c": 2}
    assert sink.compact(spark, changelog.surviving_customer_records)
    assert table() == {"a": 10, "b": 2, "c": 2} and sink.records(spark).count() == 4
    assert not sink.compact(spark, changelog.surviving_customer_records)
    sink.write_batch(rows(a=3), 2)
    assert sink.compact(spark, changelog.surviving_customer_records)
    assert table() == {"a": 3, "b": 2, "c": 2} and len(sink.batches.superseded(spark)) == 5


def test_archive_keeps_an_order_once_over_batches_and_restarts(spark, monkeypatch):
    base, run = new_run_dir(spark, "growing_archive_topic"), new_run_dir(spark, "archive")
    topic = spark.read.parquet(f"{data_dir('odd')}/order_messages.parquet")
    again = topic.withColumn("log_offset", F.col("log_offset") + 10**9)  # every record sent a second time
    monkeypatch.setattr(streaming, "landed_topic", lambda b, n: LandedTopic(f"{b}/{n}.parquet", max_files_per_trigger=1))
    topic.repartition(3).write.parquet(f"{base}/order_messages.parquet")
    first = normalized(streaming.deduplicated_order_archive_job(spark, base, run).collect())
    assert normalized(streaming.deduplicated_order_archive_job(spark, base, run).collect()) == first
    again.repartition(2).write.mode("append").parquet(f"{base}/order_messages.parquet")
    doubled = streaming.deduplicated_order_archive_job(spark, base, run).withColumn("deliveries", (F.col("deliveries") / 2).cast("long"))
    assert normalized(doubled.collect()) == first


def test_corrections_complete_the_published_windows(spark):
    base, run = data_dir("odd"), new_run_dir(spark, "corrected_windows")
    corrections = streaming.late_window_corrections_job(spark, base, run)
    assert corrections.count() > 0
    assert streaming.late_window_corrections_job(spark, base, run).count() == 0
