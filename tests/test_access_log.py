"""Parsing of single access-log lines. All lines here are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loglens.operators import access_log as al

BASE = '192.0.2.1 - - [05/Mar/2021:23:30:00 -0800] "GET /wiki/Main_Page HTTP/1.1" 200 512 "-" "probe/1.0"'


def parse(spark, *lines):
    df = spark.createDataFrame([(f"/logs/a", i + 1, line) for i, line in enumerate(lines)],
                               "path string, line_no bigint, line string")
    return [r.asDict() for r in al.parse_access_log(df).orderBy("line_no").collect()]


def test_base_line(spark):
    (r,) = parse(spark, BASE)
    assert r["is_valid"]
    assert r["ip"] == "192.0.2.1"
    assert r["ts_iso"] == "2021-03-05T23:30:00-08:00"
    assert r["log_date"] == dt.date(2021, 3, 5)
    assert r["log_time"] == "23:30:00-08:00"
    assert r["ts"] == dt.datetime(2021, 3, 6, 7, 30, 0)
    assert r["page"] == "Main_Page"
    assert r["status"] == 200
    assert r["url"] == "/wiki/Main_Page"
    assert r["referrer"] == "-" and r["agent"] == "probe/1.0"


def test_trailing_space_keeps_referrer_and_agent_apart(spark):
    (r,) = parse(spark, BASE + " ")
    assert r["is_valid"] and r["referrer"] == "-" and r["agent"] == "probe/1.0"
    assert r["line"].endswith(" ")


@pytest.mark.parametrize("url,page", [
    ("/about.html", None),
    ("/wiki/Help:Links/A%20B", "Help:Links/A%20B"),
    ("/w/index.php?title=Help:Index&amp;feed=rss", "Help:Index"),
    ("/w/index.php?action=edit&title=X", None),
    ("/wiki/index.php?title=X", "X"),
    ("/wiki/", ""),
    ("/wiki/Main_Page?x=1", "Main_Page?x=1"),
])
def test_page_titles(spark, url, page):
    (r,) = parse(spark, BASE.replace("/wiki/Main_Page", url))
    assert r["is_valid"]
    assert r["page"] == page


def test_unauthorised_dash_bytes_empty_referrer(spark):
    line = '192.0.2.1 - - [05/Mar/2021:23:30:00 -0800] "GET /about.html HTTP/1.1" 401 - "" "probe/1.0"'
    (r,) = parse(spark, line)
    assert r["status"] == 401 and r["referrer"] == "" and r["page"] is None


def test_request_without_protocol_has_empty_url(spark):
    (r,) = parse(spark, BASE.replace("GET /wiki/Main_Page HTTP/1.1", "GET /wiki/Main_Page"))
    assert r["is_valid"] and r["url"] == "" and r["page"] is None


def test_quotes_inside_agent_are_removed(spark):
    (r,) = parse(spark, BASE.replace('"probe/1.0"', '"a "b" c"'))
    assert r["agent"] == "a b c"


def test_byte_count_then_two_spaces_is_valid_without_referrer(spark):
    line = '192.0.2.1 - - [05/Mar/2021:23:30:00 -0800] "GET /wiki/Main_Page HTTP/1.1" 200 512  '
    (r,) = parse(spark, line)
    assert r["is_valid"] and r["referrer"] is None and r["agent"] is None


@pytest.mark.parametrize("line", [
    '192.0.2.1 - - [05/Mar/2021:23:30:00 -0800] "GET /wiki/Main_Page HTTP/1.1" 200 512',
    '2001:db8::1 - - [05/Mar/2021:23:30:00 -0800] "GET /wiki/Main_Page HTTP/1.1" 200 512 "-" "x"',
    'crawler.example.net - - [05/Mar/2021:23:30:00 -0800] "GET / HTTP/1.1" 200 512 "-" "x"',
    '192.0.2.1 - - [31/Feb/2021:23:30:00 -0800] "GET /wiki/Main_Page HTTP/1.1" 200 512 "-" "x"',
    '192.0.2.1 - - [05/Mar/2021:24:30:00 -0800] "GET /wiki/Main_Page HTTP/1.1" 200 512 "-" "x"',
    "",
    "\u0016\u0003\u0001\u0000¥\u0001",
    '192.0.2.1 - - [05/Mar/2021:23:3',
])
def test_malformed(spark, line):
    (r,) = parse(spark, line)
    assert not r["is_valid"]
    assert r["ip"] is None and r["ts"] is None and r["page"] is None


def test_offsets_keep_local_text_and_exact_instant(spark):
    a = '192.0.2.1 - - [05/Mar/2021:01:30:00 -0700] "GET /wiki/Main_Page HTTP/1.1" 200 1 "-" "x"'
    b = '192.0.2.1 - - [05/Mar/2021:01:10:00 -0800] "GET /wiki/Main_Page HTTP/1.1" 200 1 "-" "x"'
    ra, rb = parse(spark, a, b)
    assert rb["ts_iso"] < ra["ts_iso"]
    assert ra["ts"] < rb["ts"]
    (z,) = parse(spark, a.replace("-0700", "+0000"))
    assert z["ts_iso"] == "2021-03-05T01:30:00+00:00"


def test_client_in_parentheses_kept_verbatim(spark):
    (r,) = parse(spark, BASE.replace("192.0.2.1", "(192.0.2.1)"))
    assert r["is_valid"] and r["ip"] == "(192.0.2.1)"


def test_line_with_nul_character_takes_the_exact_path(spark):
    (r,) = parse(spark, BASE.replace("probe/1.0", "pro\u0000be"))
    assert r["is_valid"] and r["agent"] == "pro\u0000be" and r["page"] == "Main_Page"


def test_split_malformed_partitions_rows(spark):
    df = spark.createDataFrame([("p", 1, BASE), ("p", 2, "junk")], "path string, line_no bigint, line string")
    good, bad = al.split_malformed(al.parse_access_log(df))
    assert [r.line_no for r in good.collect()] == [1]
    assert [r.line_no for r in bad.collect()] == [2]


def test_require_well_formed_quotes_the_bad_line(spark):
    df = spark.createDataFrame([("p", 1, BASE), ("p", 2, "bad line 42")], "path string, line_no bigint, line string")
    checked = al.parse_access_log(df, on_error="fail").filter(F.col("page") == "nothing")
    with pytest.raises(Exception, match="bad line 42"):
        checked.collect()


def test_request_table_collapses_copies(spark):
    rows = [("p", 1, BASE, "h", None), ("p", 1, BASE, "h", None), ("p", 2, BASE, "h", None), ("p", 3, "x", "h", None)]
    df = spark.createDataFrame(rows, "path string, line_no bigint, line string, host string, received_at timestamp")
    table = al.request_table(df)
    assert sorted(r.line_no for r in table.collect()) == [1, 2]
    assert table.columns == al.REQUEST_COLUMNS
    assert [r.line_no for r in al.malformed_lines(df).collect()] == [3]


def test_fail_mode_checks_every_line_whatever_filters_follow(spark):
    df = spark.createDataFrame([("p", 1, BASE), ("p", 2, "bad line 43")], "path string, line_no bigint, line string")
    parsed = al.parse_access_log(df, on_error="fail")
    with pytest.raises(Exception, match="bad line 43"):
        parsed.filter(F.col("is_valid") & (F.col("page") == "nothing")).collect()
    ok = spark.createDataFrame([("p", 1, BASE)], "path string, line_no bigint, line string")
    assert al.parse_access_log(ok, on_error="fail").filter("is_valid").count() == 1


@pytest.mark.parametrize("quote", ['"', '\\"'])
def test_quotes_inside_request_and_referrer(spark, quote):
    line = ('192.0.2.1 - - [05/Mar/2021:23:30:00 -0800] "GET /wiki/A?x=' + quote + 'y' + quote + ' HTTP/1.1" 200 512 '
            '"http://example.org/' + quote + 'a' + quote + '/b" "probe ' + quote + 'x' + quote + '"')
    (r,) = parse(spark, line)
    assert r["is_valid"] and r["status"] == 200 and r["byte_token"] == "512"
    assert r["request"] == f"GET /wiki/A?x={quote}y{quote} HTTP/1.1"
    assert r["referrer"] == f"http://example.org/{quote}a{quote}/b"
    assert r["agent"] == f"probe {quote}x{quote}".replace('"', "")


def test_line_of_many_quotes_is_read_in_linear_time(spark):
    lines = [BASE.replace("Main_Page", '" x ' * 200_000), BASE.replace('"-"', '"' + '" x' * 200_000)]
    assert all(r["is_valid"] for r in parse(spark, *lines))


START = "192.0.2.1 - - [05/Mar/2021:23:30:00 -0800] "


@pytest.mark.parametrize("rest,asked,status,referrer,agent", [
    ('"GET /a" 200 5 x HTTP/1.1" 404 12 "-" "ua"', 'GET /a" 200 5 x HTTP/1.1', 404, "-", "ua"),
    ('"GET /a" 200 5  b" 404 12 "-" "ua"', 'GET /a" 200 5  b', 404, "-", "ua"),
    ('"GET /a HTTP/1.1" 200 5 "http://x/?q="a"b" ', "GET /a HTTP/1.1", 200, 'http://x/?q="a"b', None),
    ('"GET /a HTTP/1.1" 200 5 "ref" x" ', "GET /a HTTP/1.1", 200, 'ref" x', None),
    ('"GET /a HTTP/1.1" 200 5 "ref" "open', "GET /a HTTP/1.1", 200, "ref", None),
    ('"GET /a HTTP/1.1" 200 5 "" "', "GET /a HTTP/1.1", 200, "", None),
    ('"GET /a HTTP/1.1" 200 5  "ua"', "GET /a HTTP/1.1", 200, None, "ua"),
])
def test_fields_end_at_the_last_quote_that_fits(spark, rest, asked, status, referrer, agent):
    """Both the Spark parse and the DuckDB statement read such lines alike."""
    import duckdb

    from loglens.plans.traffic_sql import INGEST_ACCESS_LOG_SQL

    (r,) = parse(spark, START + rest)
    assert (r["request"], r["status"], r["referrer"], r["agent"]) == (asked, status, referrer, agent)
    con = duckdb.connect()
    con.execute("CREATE TABLE access_lines AS SELECT 'p' path, 1 line_no, ? line, 'h' host, now() received_at", [START + rest])
    con.execute("CREATE TABLE geo_lines AS SELECT 'g' path, 1 line_no, '' line")
    cur = con.execute(f"SELECT request, status, referrer, agent FROM ({INGEST_ACCESS_LOG_SQL})")
    assert cur.fetchall() == [(asked, status, referrer, agent)]


@pytest.mark.parametrize("part", ['" 1 2 x ', '" 1 2 "', '" 1 2 " ', '" "', '" 1 ', '"'])
def test_repeated_quotes_are_read_in_linear_time(spark, part):
    """Many near fits of the line's end, with and without an end that does fit."""
    import time

    began = time.time()
    parse(spark, START + '"GET ' + part * 200_000, START + '"GET ' + part * 200_000 + '" 200 5 "-" "ua"')
    assert time.time() - began < 20
