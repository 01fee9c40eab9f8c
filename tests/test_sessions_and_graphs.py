"""Sessionization and graph algorithms against brute-force versions on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from loglens.operators.graph import connected_components, pagerank
from loglens.operators.sessions import sessions


def expected_sessions(rows, gap):
    by_key = {}
    for k, t, p in rows:
        by_key.setdefault(k, []).append((t, p))
    res = set()
    for k, evs in by_key.items():
        evs.sort(key=lambda e: e[0])
        groups, cur = [], [evs[0]]
        for e in evs[1:]:
            if (e[0] - cur[-1][0]).total_seconds() > gap:
                groups.append(cur)
                cur = [e]
            else:
                cur.append(e)
        groups.append(cur)
        for g in groups:
            res.add((k, g[0][0], g[-1][0], len(g), len({p for _, p in g if p is not None})))
    return res


@pytest.mark.parametrize("bucket", [60, 600, 3600, 86400])
def test_sessions_match_brute_force_across_bucket_sizes(spark, bucket):
    rnd = random.Random(7)
    t0 = dt.datetime(2021, 1, 1)
    rows = []
    # One hot key with a long continuous session, and sparse keys with gaps around the threshold.
    for i in range(400):
        rows.append(("hot", t0 + dt.timedelta(seconds=i * 300), f"p{i % 7}"))
    for k in range(20):
        t = t0
        for _ in range(rnd.randint(1, 15)):
            t = t + dt.timedelta(seconds=rnd.choice([0, 1, 1799, 1800, 1801, 5000, 90000]))
            rows.append((f"k{k}", t, rnd.choice(["a", "b", None])))
    df = spark.createDataFrame(rows, "ip string, ts timestamp, page string")
    got = {(r.ip, r.session_start, r.session_end, r.n, r.pages)
           for r in sessions(df, "ip", "ts", 1800, bucket_seconds=bucket, distinct_col="page").collect()}
    assert got == expected_sessions(rows, 1800)


def test_pagerank_matches_dense_power_iteration(spark):
    rnd = random.Random(3)
    nodes = [f"n{i}" for i in range(30)]
    edges = {}
    for _ in range(80):
        a, b = rnd.choice(nodes[:25]), rnd.choice(nodes)
        edges[(a, b)] = edges.get((a, b), 0) + rnd.randint(1, 5)
    edges[("n0", "n0")] = 2
    df = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], "src string, dst string, n bigint")
    got = {r.node: r.pagerank for r in pagerank(df, weight="n", block=5).collect()}
    present = sorted({a for a, _ in edges} | {b for _, b in edges})
    idx = {p: i for i, p in enumerate(present)}
    n = len(present)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for (a, b), w in edges.items():
        m[idx[b], idx[a]] += w
        out[idx[a]] += w
    p = m / np.where(out == 0, 1, out)
    x = np.full(n, 1.0 / n)
    for _ in range(2000):
        x = 0.15 / n + 0.85 * (p @ x + x[out == 0].sum() / n)
    assert set(got) == set(present)
    assert max(abs(got[k] - x[idx[k]]) for k in present) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_match_union_find(spark):
    pairs = [("b", "a"), ("c", "b"), ("x", "y"), ("y", "z"), ("q", "q"), ("m", "n"), ("n", "c")]
    df = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "m": "a", "n": "a", "x": "x", "y": "x", "z": "x", "q": "q"}


def test_components_of_a_long_chain_take_few_rounds(spark):
    n = 200
    pairs = [(i, i + 1) for i in range(n)] + [(1000, 1001)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "src long, dst long")).collect()}
    assert got == {**{i: 0 for i in range(n + 1)}, 1000: 1000, 1001: 1000}
