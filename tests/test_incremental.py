"""The incremental daily-country table: resume after a stop, idempotent re-runs, exact result."""

from __future__ import annotations

import os

import pytest

from loglens.operators import incremental
from loglens.plans import traffic, traffic_sql
from oracle import compare


def test_stop_resume_and_rerun(spark, small_tables, scratch, monkeypatch):
    root = os.path.join(scratch, "daily")
    real_merge = incremental.merge_batches
    calls = {"n": 0}

    def failing_merge(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 4:
            raise RuntimeError("stopped")
        return real_merge(*args, **kwargs)

    monkeypatch.setattr(incremental, "merge_batches", failing_merge)
    with pytest.raises(RuntimeError, match="stopped"):
        traffic.daily_country_counts_incremental(spark, small_tables, root=root, merges=6)
    committed_before = incremental.committed_batches(spark, root)
    assert committed_before

    monkeypatch.setattr(incremental, "merge_batches", real_merge)
    table = traffic.daily_country_counts_incremental(spark, small_tables, root=root, merges=6)
    ok, msg = compare(table, small_tables, traffic_sql.DAILY_COUNTRY_COUNTS_INCREMENTAL_SQL)
    assert ok, msg

    commits = spark.read.parquet(os.path.join(root, "commits")).count()
    again = traffic.daily_country_counts_incremental(spark, small_tables, root=root, merges=6)
    assert spark.read.parquet(os.path.join(root, "commits")).count() == commits
    ok, msg = compare(again, small_tables, traffic_sql.DAILY_COUNTRY_COUNTS_INCREMENTAL_SQL)
    assert ok, msg


def test_lines_that_reach_a_merged_day_later_are_added(spark, scratch):
    """Log lines made up for the test."""
    import datetime as dt

    def lines(*numbers, day=5):
        text = '192.0.2.1 - - [05/Mar/2021:12:00:00 +0000] "GET /wiki/A HTTP/1.1" 200 512 "-" "probe/1.0"'
        return spark.createDataFrame([("/logs/a", n, text, None, day and dt.datetime(2021, 3, day, 13)) for n in numbers],
                                     "path string, line_no bigint, line string, host string, received_at timestamp")

    geo = spark.createDataFrame([("/geo", 1, "192.0.2.1\tFreedonia")], "path string, line_no bigint, line string")
    logs = lines(1, 2, 3)
    for more, n in [(lines(), 3), (lines(4, 5), 5), (lines(6, day=None), 6), (lines(7, day=None), 7), (lines(), 7)]:
        logs = logs.union(more)
        table = traffic.merged_daily_counts(logs, geo, 1, os.path.join(scratch, "daily"), merges=2).collect()
        assert [(r.country, r.n) for r in table] == [("Freedonia", n)]
