"""Streams of a few log lines, all made up for the test."""

from __future__ import annotations

import datetime as dt

from loglens.streaming import traffic as ws


def line(minute: int, page: str = "A") -> str:
    return f'192.0.2.1 - - [05/Mar/2021:12:{minute:02d}:00 +0000] "GET /wiki/{page} HTTP/1.1" 200 512 "-" "probe/1.0"'


def deliver(spark, folder, rows):
    """Rows of (line_no, line, hour of delivery or None for backfill)."""
    spark.createDataFrame([("/logs/a", n, text, None, hour and dt.datetime(2021, 3, 5, hour)) for n, text, hour in rows],
                          ws.ACCESS_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def run(start, spark, folder, scratch):
    query = start(ws.line_stream(spark, f"{folder}", None), f"{scratch}/checkpoint", f"{scratch}/sink", available_now=True)
    query.awaitTermination()
    assert query.exception() is None


def test_lines_delivered_after_backfill_are_kept(spark, scratch):
    feed = f"{scratch}/feed"
    for rows in [
        [(1, line(0), 13), (1, line(0), 13)],
        [(2, line(1), None)],
        [(3, line(2), 16), (2, line(1), None)],  # the archive line again, after a restart
        [(4, line(3), 19)],
    ]:
        deliver(spark, feed, rows)
        run(ws.start_request_table, spark, feed, scratch)
    assert sorted(r.line_no for r in spark.read.parquet(f"{scratch}/sink").collect()) == [1, 2, 3, 4]


def test_a_batch_adds_few_files_to_a_day(spark, scratch):
    feed = f"{scratch}/feed"
    deliver(spark, feed, [(n, line(n % 60), 13) for n in range(200)])
    run(lambda stream, *at, **how: ws.start_request_table(stream, *at, files_per_day=2, **how), spark, feed, scratch)
    table = spark.read.parquet(f"{scratch}/sink")
    assert table.count() == 200
    assert len(table.inputFiles()) <= 2


def test_malformed_lines_are_quarantined_once(spark, scratch):
    feed = f"{scratch}/feed"
    for rows in [[(1, "broken", 13), (2, line(1), 13)], [(3, "broken too", None)], [(3, "broken too", None), (4, "", 16)]]:
        deliver(spark, feed, rows)
        run(ws.start_quarantine_malformed, spark, feed, scratch)
    assert sorted(r.line_no for r in spark.read.parquet(f"{scratch}/sink").collect()) == [1, 3, 4]


def test_request_exactly_at_the_watermark_counts(spark, scratch):
    feed = f"{scratch}/feed"
    for rows in [[(1, line(10), 13)], [(2, line(11), 13)], [(3, line(1), 13)]]:
        deliver(spark, feed, rows)
        run(ws.start_requests_per_minute, spark, feed, scratch)
    counts = {r.window_start.minute: r.n for r in ws.requests_per_minute_result(spark, f"{scratch}/sink").collect()}
    assert counts == {10: 1, 11: 1, 1: 1}


def test_late_lines_count_on_their_own_day(spark, scratch):
    feed, lookup = f"{scratch}/feed", spark.createDataFrame([("192.0.2.1", "Norway")], "ip string, country string")
    other_day, unknown = line(0).replace("05/Mar", "01/Jan"), line(2).replace("192.0.2.1", "192.0.2.9")
    for rows in [[(1, line(1), 13), (2, unknown, 13)], [(3, other_day, 20), (1, line(1), 13)], [(4, other_day, None), (5, line(3), None)]]:
        deliver(spark, feed, rows)
        run(lambda stream, *at, **how: ws.start_daily_country_counts(stream, lookup, *at, **how), spark, feed, scratch)
    got = sorted((str(r.log_date), r.country, r.n) for r in ws.daily_country_counts_result(spark, f"{scratch}/sink").collect())
    assert got == [("2021-01-01", "Norway", 2), ("2021-03-05", "Norway", 2), ("2021-03-05", "n/a", 1)]


def test_sessions_equal_the_batch_result(spark, scratch):
    feed, minutes = f"{scratch}/feed", [0, 5, 35, 36]
    deliver(spark, feed, [(n, line(m), 13) for n, m in enumerate(minutes)] + [(0, line(0), 13)])
    run(ws.start_visitor_sessions, spark, feed, scratch)
    # A later request moves the watermark past the session, which a silence of exactly 30 minutes keeps open.
    later = line(0).replace("05/Mar", "06/Mar")
    deliver(spark, feed, [(9, later, 14)])
    run(ws.start_visitor_sessions, spark, feed, scratch)
    (got,) = spark.read.parquet(f"{scratch}/sink").collect()
    assert (got.session_start.minute, got.session_end.minute, got.n, got.pages) == (0, 36, 4, 1)
