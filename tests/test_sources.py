"""Text-file sources and the key/value text sink, through real files."""

from __future__ import annotations

import json
import os

from loglens.sources.kv_text import kv_lines, read_kv_text, write_kv_text
from loglens.sources.lines import label_by_source, read_table, read_text_lines, route_by_source


def test_text_lines_get_exact_line_numbers(spark, small_tables, scratch):
    books = read_table(spark, small_tables, "book_lines")
    expected = {}
    for r in books.collect():
        expected.setdefault(r.path, {})[r.line_no] = r.text
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    for i, (path, lines) in enumerate(sorted(expected.items())):
        with open(os.path.join(folder, f"book{i}.txt"), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines[k] for k in sorted(lines)) + "\n")
    # Small splits force several splits per file.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, folder, line_col="text").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.path), {})[r.line_no] = r.text
    for i, (path, lines) in enumerate(sorted(expected.items())):
        assert by_file[f"book{i}.txt"] == lines


def test_route_and_label(spark):
    df = spark.createDataFrame([("/x/ips_to_country.txt", 1, "a"), ("/x/access.log", 1, "b")],
                               "path string, line_no bigint, line string")
    lookup, logs = route_by_source(df)
    assert [r.line for r in lookup.collect()] == ["a"] and [r.line for r in logs.collect()] == ["b"]
    assert sorted((r.side, r.line) for r in label_by_source(df).collect()) == [("log", "b"), ("lookup", "a")]


def test_kv_text_round_trip(spark, scratch):
    # Made-up country names, with quotes, tabs and non-ASCII text to exercise escaping.
    rows = [('Côte "Verte"', 3), ("", 1), ("Tab\there", 2), ("Ærland", 10)]
    df = spark.createDataFrame(rows, "country string, n bigint")
    out = os.path.join(scratch, "kv")
    write_kv_text(df, out, "country", ["n"])
    lines = [r.line for r in read_kv_text(spark, out).collect()]
    parsed = sorted((json.loads(k), json.loads(v)) for k, v in (ln.split("\t", 1) for ln in lines))
    assert parsed == sorted(rows)
    multi = kv_lines(spark.createDataFrame([("a\"b", 3, "x")], "k string, a int, b string"), "k", ["a", "b"]).first()
    k, v = multi.line.split("\t")
    assert json.loads(k) == 'a"b' and json.loads(v) == [3, "x"]
