from __future__ import annotations

from ordertide.config import new_run_dir, prepare_session, shared_root


def test_shared_root_comes_from_the_session(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert shared_root(spark) == root.rstrip("/")
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first.startswith(f"{root.rstrip('/')}/job/run-") and first != second


def test_sessions_run_in_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    prepare_session(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_command_line_finds_jobs_by_name():
    import pytest

    from ordertide.__main__ import find_job
    from ordertide.plans import batch, streaming

    assert find_job("orders_by_customer") is batch.orders_by_customer
    assert find_job("revenue_by_region_window_job") is streaming.revenue_by_region_window_job
    with pytest.raises(SystemExit):
        find_job("prepare_session")  # imported helpers are not jobs
