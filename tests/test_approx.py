"""Sketch-based jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import os

import pytest

from loglens.plans import books, traffic
from loglens.plans.traffic import distinct_requests, valid_lines
from loglens.sources.lines import read_table
from pyspark.sql import functions as F

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_words(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    est = books.approx_distinct_words(spark, tables).first()
    exact = books.word_counts(spark, tables)
    assert est.tokens == exact.agg(F.sum("n")).first()[0]
    assert abs(est.words - exact.count()) <= 0.02 * exact.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_visitors(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    est = {r.country: (r.visitors, r.n) for r in traffic.approx_distinct_visitors_by_country(spark, tables).collect()}
    exact = {r.country: (r.visitors, r.n) for r in traffic.distinct_visitors_by_country(spark, tables).collect()}
    assert set(est) == set(exact)
    for c, (v, n) in exact.items():
        assert est[c][1] == n and abs(est[c][0] - v) <= 0.05 * v


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_top_pages(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    got = {r.page: r.n for r in traffic.approx_top_pages(spark, tables).collect()}
    exact = {r.page: r.n for r in traffic.bytes_served_by_page(spark, tables).collect()}
    total = sum(exact.values())
    assert len(got) <= 100
    for page, n in exact.items():
        if n > 0.01 * total:
            assert page in got
    for page, n in got.items():
        assert abs(n - exact[page]) <= 0.001 * total


@pytest.mark.parametrize("folder", FOLDERS)
def test_response_size_percentiles_ranks(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    reqs = distinct_requests(valid_lines(read_table(spark, tables, "access_lines"), "status", "byte_token",
                                         where=F.col("byte_token").rlike("^[0-9]+$")))
    sizes = {}
    for r in reqs.collect():
        sizes.setdefault(r.status, []).append(int(r.byte_token))
    for r in traffic.response_size_percentiles(spark, tables).collect():
        vals = sorted(sizes[r.status])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
