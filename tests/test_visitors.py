"""Related pages with busy readers, the published log, and crawlers that pose as browsers."""

from __future__ import annotations

import glob
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loglens.plans import traffic, visitors
from loglens.sources.lines import read_table
from loglens.streaming.traffic import ACCESS_LINE_SCHEMA


def related_by_brute_force(reads, top):
    readers = defaultdict(set)
    for ip, page in reads:
        readers[page].add(ip)
    found = []
    for page, mine in readers.items():
        rated = sorted(((len(mine & other) / len(mine | other), name, len(mine & other)) for name, other in readers.items()
                        if name != page and mine & other), reverse=True)
        found += [(page, k, name, shared, similarity) for k, (similarity, name, shared) in enumerate(rated[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("busiest,block", [(0, 3), (1, 4), (3, 1000), (6, 2)])
def test_related_pages_with_readers_of_everything(spark, busiest, block):
    r = random.Random(busiest)
    pages = [f"P{k}" for k in range(60)]
    reads = {(f"reader{k}", p) for k in range(40) for p in r.sample(pages, r.choice([1, 1, 2, 5, 20]))}
    reads |= {("all", p) for p in pages} | {("most", p) for p in pages[:45]} | {("most", "É"), ("alone", "only one reader")}
    table = spark.createDataFrame(sorted(reads), "ip string, page string")
    got = visitors.pages_with_shared_readers(table, top=5, busiest=busiest, block=block)
    assert sorted(map(tuple, got.collect())) == related_by_brute_force(reads, 5)


def test_no_reads(spark):
    assert visitors.pages_with_shared_readers(spark.createDataFrame([], "ip string, page string")).count() == 0


def test_published_log_hides_addresses_and_the_secret(spark, small_tables, scratch):
    secret = "made-up secret of this test"
    logs, geo = (read_table(spark, small_tables, t) for t in ("access_lines", "geo_lines"))
    table = visitors.publishable_requests(logs, geo, secret)
    plan = table._jdf.queryExecution().toString()
    assert secret not in plan
    table.write.parquet(f"{scratch}/published")
    published = spark.read.parquet(f"{scratch}/published")
    assert published.columns == ["visitor", "hour", "country", "page", "status", "bytes"]
    requests = traffic.distinct_requests(traffic.valid_lines(logs, "ip"))
    assert published.count() == requests.count()
    visitors_then = {r.visitor for r in published.select("visitor").distinct().collect()}
    assert len(visitors_then) == requests.select("ip").distinct().count()
    again = visitors.publishable_requests(logs, geo, secret).select("visitor").distinct().collect()
    assert {r.visitor for r in again} == visitors_then
    other = visitors.publishable_requests(logs, geo, "another").select("visitor").distinct().collect()
    assert not {r.visitor for r in other} & visitors_then
    assert published.filter(F.col("page").rlike("[0-9]+[.][0-9]+[.][0-9]+[.][0-9]")).isEmpty()
    for file in glob.glob(f"{scratch}/published/*"):
        with open(file, "rb") as handle:
            assert secret.encode() not in handle.read()


def test_secret_is_not_in_the_event_log(small_tables, scratch):
    """A session of its own writes an event log while the job runs."""
    import os
    import subprocess
    import sys

    code = f"""
from loglens.session import build_session
spark = build_session("local[2]", conf={{"spark.eventLog.enabled": "true", "spark.eventLog.dir": "file://{scratch}", "spark.eventLog.compress": "false"}})
from loglens.plans import visitors
visitors.publish_access_log(spark, {small_tables!r}).write.format("noop").mode("overwrite").save()
spark.stop()
"""
    secret = "made-up-secret-for-the-event-log"
    subprocess.run([sys.executable, "-c", code], check=True, timeout=300, cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                   env={**os.environ, visitors.SECRET_VARIABLE: secret})
    logged = b"".join(open(f, "rb").read() for f in glob.glob(f"{scratch}/**/*", recursive=True) if os.path.isfile(f))
    assert len(logged) > 10_000 and secret.encode() not in logged


def test_crawlers_that_pose_as_browsers_are_found(spark):
    """Made-up visitors: people read a few pages by day and follow links, crawlers fetch many without a referrer."""
    r = random.Random(4)
    rows = []
    for k in range(240):
        crawls, declares = k % 3 == 0, k % 6 == 0
        agent = "examplebot/1.0" if declares else "Browser/5.0"
        for i in range(r.randrange(60, 90) if crawls else r.randrange(3, 30)):
            hour = r.randrange(24) if crawls else r.randrange(9, 22)
            page, ref = (f"Page{r.randrange(5000)}", "-") if crawls else (f"Page{r.randrange(20)}", "http://example.org/wiki/A")
            rows.append((f"log{k}", i, f'10.0.{k // 200}.{k % 200} - - [{1 + i % 20:02d}/Mar/2021:{hour:02d}:{r.randrange(60):02d}:00 +0000] '
                                       f'"GET /wiki/{page} HTTP/1.1" 200 {r.randrange(500, 9000)} "{ref}" "{agent}"'))
    logs = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    behaviour = visitors.visitor_behaviour(logs)
    scored = visitors.score_crawlers(behaviour)
    hidden = {f"10.0.{k // 200}.{k % 200}" for k in range(240) if k % 3 == 0 and k % 6}
    undeclared = scored.filter(~F.col("declared")).orderBy(F.desc("score")).limit(len(hidden)).collect()
    assert len(hidden & {row.ip for row in undeclared}) >= 0.9 * len(hidden)
    assert undeclared[0].held_out_auc > 0.7
    assert visitors.score_crawlers(behaviour.filter("declared")) is None
    assert visitors.score_crawlers(behaviour.limit(0)) is None


def test_tasks_grow_with_the_log(spark, monkeypatch):
    # The log lines are made up for the test.
    monkeypatch.setattr(traffic, "LINES_PER_TASK", 3)
    rows = [("/logs/a", n, f'192.0.2.{n} - - [05/Mar/2021:12:00:00 +0000] "GET /wiki/A HTTP/1.1" 200 512 "-" "probe/1.0"', None, None) for n in range(10)]
    behaviour = visitors.visitor_behaviour(spark.createDataFrame(rows, ACCESS_LINE_SCHEMA))
    assert ", 4), REPARTITION_BY_NUM" in behaviour._jdf.queryExecution().executedPlan().toString()
    assert behaviour.count() == 10
