"""Results that are run again: the geolocation run, the revision table and the word index."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loglens import cli
from loglens.operators.versions import read_if_there, replace_version
from loglens.plans import books, geolocation_run, revisions, traffic
from loglens.sources.lines import read_table


def rows(df):
    return sorted(map(repr, df.collect()))


def test_a_second_run_gives_the_same_report_and_agrees_with_the_audit(spark, small_tables, scratch):
    first = rows(geolocation_run.geolocation_run_report(spark, small_tables, scratch))
    assert rows(geolocation_run.geolocation_run_report(spark, small_tables, scratch)) == first
    requests, rejected, lookup_rejected, report = geolocation_run.run_results(spark, scratch)
    assert rows(requests) == rows(traffic.geolocate_requests(spark, small_tables).select(requests.columns))
    assert rejected.count() == traffic.quarantine_malformed_lines(spark, small_tables).count()
    audit = traffic.join_audit(spark, small_tables).first()
    log = report.filter("kind = 'log'").agg(F.sum("lines"), F.sum(F.col("lines") - F.col("rejected")), F.sum("unmatched")).first()
    assert tuple(log) == (audit.log_lines, audit.valid_rows, audit.unmatched_rows)
    lookup = report.filter("kind = 'lookup'").agg(F.sum("lines"), F.sum("rejected")).first()
    assert tuple(lookup) == (audit.lookup_rows, lookup_rejected.count())


def test_a_run_that_stops_leaves_the_old_result(spark, small_tables, scratch):
    before = rows(geolocation_run.geolocation_run_report(spark, small_tables, scratch))

    def stops(folder):
        spark.range(3).write.parquet(f"{folder}/report")
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        replace_version(spark, scratch, stops)
    assert rows(geolocation_run.run_results(spark, scratch)[3]) == before


def test_only_a_missing_table_counts_as_none(spark, scratch):
    assert read_if_there(spark, f"{scratch}/nothing", "a int") is None
    with pytest.raises(Exception):
        read_if_there(spark, scratch, "no schema at all !")


def test_revision_table_is_the_same_whatever_the_order_of_its_files(spark, small_tables, scratch):
    dump = read_table(spark, small_tables, "revision_lines")
    # An earlier file that repeats revisions of the others with another title, made up for this test.
    repeats = dump.filter("line_no % 7 = 0").select(F.lit("/a/first").alias("path"), "line_no", F.regexp_replace("line", "\t[^\t]*\t([0-9]+)$", "\tearlier\t$1").alias("line"))
    want = revisions.store_revisions(dump.union(repeats), f"{scratch}/once")
    for part in [dump.filter("line_no % 2 = 0"), dump, repeats, dump.filter("line_no < 50")]:
        table = revisions.store_revisions(part, f"{scratch}/parts")
    assert rows(table) == rows(want) and table.filter("title = 'earlier'").count() > 0
    assert rows(revisions.stored_rejects(spark, f"{scratch}/parts")) == rows(revisions.stored_rejects(spark, f"{scratch}/once"))


def test_fields_of_odd_revision_lines(spark):
    lines = ["1\t2\t 2005-01-02 03:04:05 \t10.0.0.255\tA B\t7", "2\tx\t2005-01-02T03:04:05Z\t10.0.0.256\t\t8\r", "3\t4\t2005-02-30\t1.2.3\tT\t9\tsummary\tmore",
             "4\t5\t2005-02-03\tme\tT\t99999999999999999999", "99999999999999999999\t1\t\t\t\t", "5\r\t1\t\t\t\t", "6\t1\t\t\t", "rev_id\tpage_id\tts\tc\tt\tb", ""]
    table, rejects = revisions.typed_revisions(spark.createDataFrame([("p", i, line) for i, line in enumerate(lines)], "path string, line_no bigint, line string"))
    got = [(r.rev_id, r.page_id, r.stamp, r.anonymous, r.bytes, r.summary) for r in table.select("*", F.col("ts").cast("string").alias("stamp")).collect()]
    assert got == [(1, 2, "2005-01-02 03:04:05", True, 7, None), (2, None, "2005-01-02 03:04:05", False, None, None),
                   (3, 4, None, False, 9, "summary"), (4, 5, "2005-02-03 00:00:00", False, None, None)]
    assert rejects.count() == 5


def test_finding_a_word_reads_little_of_the_index(spark, small_tables, scratch):
    corpus = read_table(spark, small_tables, "book_lines")
    books.write_word_index(corpus, f"{scratch}/index", files=16)
    word = books.word_counts_of(corpus, keep_empty=False).orderBy("n", "word").first().word
    may_hold = total = 0
    for file in glob.glob(f"{scratch}/index/*.parquet"):
        meta = pq.read_metadata(file)
        for k in range(meta.num_row_groups):
            stats = meta.row_group(k).column(0).statistics
            total += meta.row_group(k).total_byte_size
            may_hold += meta.row_group(k).total_byte_size if stats.min <= word <= stats.max else 0
    assert 0 < may_hold < total / 8
    found = books.find_word(spark, f"{scratch}/index", word)
    assert "EqualTo(word" in found._jdf.queryExecution().executedPlan().toString()
    assert rows(found) == rows(books.word_postings(corpus).filter(F.col("word") == word))


def test_stored_results_from_text_files(spark, scratch, tmp_path):
    for name, text in {"log": "not a log line\n", "lookup": "10.0.0.1\tX\nno tab\n", "dump": "1\t2\t2005-01-01\tme\tT\t3\nbad\n", "books": "One two, one\n"}.items():
        (tmp_path / name).write_text(text)
    for _ in range(2):
        cli.main(["geolocation_run_report", "--logs", str(tmp_path / "log"), "--lookup", str(tmp_path / "lookup"), "--out", f"{scratch}/run"])
        cli.main(["ingest_revision_dump", "--dump", str(tmp_path / "dump"), "--out", f"{scratch}/revisions"])
    report = geolocation_run.run_results(spark, f"{scratch}/run")[3]
    assert {(r.kind, r.lines, r.rejected, r.unmatched) for r in report.collect()} == {("log", 1, 1, 0), ("lookup", 2, 1, None)}
    assert revisions.stored_rejects(spark, f"{scratch}/revisions").count() == 1
    cli.main(["word_index", "--books", str(tmp_path / "books"), "--out", f"{scratch}/index"])
    assert [(r.n, r.line_nos) for r in books.find_word(spark, f"{scratch}/index", "one").collect()] == [(2, [1])]
