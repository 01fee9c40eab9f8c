"""Model jobs checked against brute-force recomputations on the smallest tables."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from loglens.functions.text import words_of
from loglens.plans import models, traffic
from loglens.plans.traffic import distinct_requests, valid_lines
from loglens.sources.lines import read_table
from loglens.streaming.traffic import ACCESS_LINE_SCHEMA


def test_visitor_clusters_cover_every_address(spark, small_tables):
    got = models.visitor_clusters(spark, small_tables, k=3).collect()
    ips = {r.ip for r in distinct_requests(valid_lines(read_table(spark, small_tables, "access_lines"), "ip")).collect()}
    assert {r.ip for r in got} == ips and len(got) == len(ips)
    assert all(0 <= r.cluster < 3 and 0.0 <= r.error_share <= 1.0 for r in got)


def test_outage_is_an_anomaly(spark):
    first = dt.date(2021, 3, 1)
    days = [(first + dt.timedelta(k), 1000 + k % 5) for k in range(70) if k != 66]
    got = models.anomalies(spark.createDataFrame(days, "log_date date, n bigint")).filter("is_anomaly").collect()
    assert [(r.log_date, r.n) for r in got] == [(first + dt.timedelta(66), 0)]


def test_traffic_anomaly_days_match_pandas(spark, small_tables):
    got = models.traffic_anomaly_days(spark, small_tables, weeks=4).toPandas().sort_values("log_date")
    daily = traffic.requests_by_day(spark, small_tables).toPandas().sort_values("log_date")
    every_day = pd.date_range(daily["log_date"].min(), daily["log_date"].max()).date
    daily = daily.set_index("log_date").reindex(every_day, fill_value=0).rename_axis("log_date").reset_index()
    assert len(got) == len(daily)
    daily["dow"] = pd.to_datetime(daily["log_date"]).dt.dayofweek
    for _, g in daily.groupby("dow"):
        prev = g["n"].shift(1).rolling(4, min_periods=1)
        exp, sd, k = prev.mean(), prev.std(), g["n"].shift(1).rolling(4, min_periods=1).count()
        for i, row in enumerate(g.itertuples()):
            mine = got[got["log_date"] == row.log_date].iloc[0]
            if i == 0:
                assert pd.isna(mine["expected"])
                continue
            assert math.isclose(mine["expected"], exp.iloc[i], rel_tol=1e-9)
            if k.iloc[i] >= 3 and sd.iloc[i] > 0:
                assert math.isclose(mine["z"], (row.n - exp.iloc[i]) / sd.iloc[i], rel_tol=1e-9)
            else:
                assert pd.isna(mine["z"]) and not mine["is_anomaly"]


def test_monthly_count_forecast_continues_the_series(spark, small_tables):
    got = models.monthly_count_forecast(spark, small_tables, horizon=12).collect()
    assert len(got) == 12 and all(r.forecast > 0 for r in got)
    months = [r.month for r in got]
    y, m = int(months[0][:4]), int(months[0][5:])
    for text in months[1:]:
        m += 1
        if m == 13:
            y, m = y + 1, 1
        assert text == f"{y:04d}-{m:02d}"


def test_book_topics_are_distributions(spark, small_tables):
    got = models.book_topics(spark, small_tables, k=3).collect()
    paths = {r.path for r in read_table(spark, small_tables, "book_lines").select("path").distinct().collect()}
    assert {r.path for r in got} == paths
    assert all(len(r.topics) == 3 and abs(sum(r.topics) - 1.0) < 1e-6 for r in got)


def test_word_embeddings_cover_exactly_the_frequent_words(spark, small_tables):
    got = models.word_embeddings(spark, small_tables, size=8, min_count=5).collect()
    lines = read_table(spark, small_tables, "book_lines").select(
        F.filter(words_of(F.col("text")), lambda w: w != "").alias("w"))
    counts = {}
    for r in lines.collect():
        for w in r.w:
            counts[w] = counts.get(w, 0) + 1
    assert {r.word for r in got} == {w for w, c in counts.items() if c >= 5}
    assert all(len(r.vector) == 8 for r in got)


def test_visitor_features_count_requests_once_in_bounded_tasks(spark, monkeypatch):
    # The log lines are made up for the test.
    monkeypatch.setattr(traffic, "LINES_PER_TASK", 2)
    made_up = [(1, "01", "/wiki/A", 200), (1, "01", "/wiki/A", 200), (2, "01", "/wiki/A", 404), (3, "23", "/wiki/B", 200), (4, "23", "/robots.txt", 500)]
    rows = [("/logs/a", n, f'192.0.2.1 - - [05/Mar/2021:{hour}:00:00 +0000] "GET {url} HTTP/1.1" {status} 512 "-" "probe/1.0"', None, None)
            for n, hour, url, status in made_up]
    found = models.visitor_features(spark.createDataFrame(rows, ACCESS_LINE_SCHEMA))
    assert [tuple(r) for r in found.collect()] == [("192.0.2.1", 4, 2, 2, 0.5)]
    assert ", 3), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
