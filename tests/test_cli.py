"""The command-line runner over real text files: results equal the table-based jobs."""

from __future__ import annotations

import json
import os

import pytest

from loglens import cli
from loglens.plans import books, revisions, traffic
from loglens.sources.lines import read_table


def write_text_files(spark, tables, name, folder, text_col="line"):
    """One text file per source file of a line table, lines in line order (copies written once)."""
    os.makedirs(folder, exist_ok=True)
    rows = read_table(spark, tables, name).select("path", "line_no", text_col).distinct().collect()
    files = {}
    for r in rows:
        files.setdefault(r.path, {})[r.line_no] = r[text_col]
    for i, (path, lines) in enumerate(sorted(files.items())):
        base = os.path.basename(path) or f"part{i}"
        with open(os.path.join(folder, f"{i:04d}-{base}.txt"), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(lines[k] + "\n" for k in sorted(lines)))
    return folder


def read_result(out):
    lines = []
    for f in sorted(os.listdir(os.path.join(out, "result"))):
        if f.startswith("part-"):
            with open(os.path.join(out, "result", f), encoding="utf-8") as fh:
                lines += [ln.rstrip("\n") for ln in fh if ln.strip()]
    return [(json.loads(k), json.loads(v)) for k, v in (ln.split("\t", 1) for ln in lines)]


@pytest.fixture(scope="module")
def text_inputs(spark, small_tables, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("text-inputs"))
    return {
        "logs": write_text_files(spark, small_tables, "access_lines", f"{root}/logs"),
        "lookup": write_text_files(spark, small_tables, "geo_lines", f"{root}/geo/ips_to_country"),
        "dump": write_text_files(spark, small_tables, "revision_lines", f"{root}/dump"),
        "books": write_text_files(spark, small_tables, "book_lines", f"{root}/books", "text"),
        "root": root,
    }


def test_top_countries_from_text_files(spark, small_tables, text_inputs, tmp_path):
    out = str(tmp_path / "top")
    cli.main(["top_countries", "--logs", text_inputs["logs"], "--lookup", text_inputs["lookup"], "--out", out])
    want = [(r.country, r.n) for r in traffic.top_countries(spark, small_tables).orderBy("rank").collect()]
    assert read_result(out) == want
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert rejects.count() == traffic.quarantine_malformed_lines(spark, small_tables).count()


def test_mixed_input_routing_and_page_hits(spark, small_tables, text_inputs, tmp_path):
    out = str(tmp_path / "hits")
    cli.main(["page_hits_by_country", "--input", text_inputs["logs"], text_inputs["lookup"], "--out", out])
    want = [(r.country, r.n) for r in traffic.page_hits_by_country(spark, small_tables).orderBy("rank").collect()]
    assert read_result(out) == want


def test_monthly_counts_and_top_words(spark, small_tables, text_inputs, tmp_path):
    out = str(tmp_path / "months")
    cli.main(["monthly_counts", "--dump", text_inputs["dump"], "--out", out])
    assert read_result(out) == [(r.month, r.n) for r in revisions.monthly_counts(spark, small_tables).collect()]
    out = str(tmp_path / "words")
    cli.main(["top_words", "--books", text_inputs["books"], "--out", out])
    assert read_result(out) == [(r.word, r.n) for r in books.top_words(spark, small_tables).orderBy("rank").collect()]


def test_fail_on_malformed_quotes_line(spark, text_inputs, tmp_path):
    with pytest.raises(Exception, match="not in the access-log format"):
        cli.main(["requests_by_country", "--logs", text_inputs["logs"], "--lookup", text_inputs["lookup"],
                  "--out", str(tmp_path / "fail"), "--on-error", "fail"])


def test_fail_mode_for_hit_jobs(spark, text_inputs, tmp_path):
    with pytest.raises(Exception, match="not in the access-log format"):
        cli.main(["first_page_hits", "--logs", text_inputs["logs"], "--out", str(tmp_path / "f1"), "--on-error", "fail"])


def test_ingest_completes_a_table_that_a_stopped_run_left(spark, small_tables, text_inputs, tmp_path):
    whole, part = str(tmp_path / "whole"), str(tmp_path / "part")
    args = ["ingest_access_log", "--logs", text_inputs["logs"], "--out"]
    cli.main([*args, whole])
    want = spark.read.parquet(f"{whole}/requests")
    want.filter("line_no % 3 = 0").write.partitionBy("log_date").parquet(f"{part}/requests")
    for _ in range(2):
        cli.main([*args, part])
        got = spark.read.parquet(f"{part}/requests").select(want.columns)
        assert got.count() == want.count() and got.exceptAll(want).isEmpty()
    assert spark.read.parquet(f"{part}/rejects").count() == spark.read.parquet(f"{whole}/rejects").count()


def test_join_audit_and_lookup_rejects(spark, small_tables, text_inputs, tmp_path):
    out = str(tmp_path / "audit")
    cli.main(["join_audit", "--logs", text_inputs["logs"], "--lookup", text_inputs["lookup"], "--out", out])
    want = traffic.join_audit(spark, small_tables).first()
    ((log_lines, values),) = read_result(out)
    assert (log_lines, values[1:]) == (want.log_lines, [want.valid_rows, want.unmatched_rows])
    assert spark.read.parquet(f"{out}/lookup_rejects").count() > 0
