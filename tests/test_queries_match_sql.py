"""Every job with a DuckDB statement of its result returns exactly that result.

Runs on the smallest tables and on the small table copy with nulls, repeated rows and repeated
keys; set LOGLENS_TEST_SF=sf0.01 to run on larger tables as well.
"""

from __future__ import annotations

import os

import pytest

from loglens.plans import (addresses, addresses_sql, books, books_sql, geolocation_run, geolocation_run_sql, pages, pages_sql,
                           paragraphs, paragraphs_sql, revisions, revisions_sql, traffic, traffic_sql, visitors, visitors_sql)
from oracle import compare

MODULES = [(traffic, traffic_sql), (revisions, revisions_sql), (books, books_sql),
           (visitors, visitors_sql), (geolocation_run, geolocation_run_sql), (addresses, addresses_sql),
           (pages, pages_sql), (paragraphs, paragraphs_sql)]
CASES = []
for plan_mod, sql_mod in MODULES:
    for const, sql in vars(sql_mod).items():
        if const.endswith("_SQL"):
            name = const[:-4].lower()
            CASES.append((name, getattr(plan_mod, name), sql))

FOLDERS = ["sf0.001", "odd"] + ([os.environ["LOGLENS_TEST_SF"]] if os.environ.get("LOGLENS_TEST_SF") else [])


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, name, job, sql):
    tables = os.path.join(data_dir, folder)
    ok, msg = compare(job(spark, tables), tables, sql)
    assert ok, f"{name} on {folder}: {msg}"
