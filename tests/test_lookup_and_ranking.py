"""Lookup loading, the joins, and the ranking operators. Addresses and names are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from loglens.operators import lookup as lk
from loglens.operators.ranking import count_by, sort_by_count, top_n_by_count

GEO = [
    "192.0.2.1\tAlpha",
    "192.0.2.2\t",
    "192.0.2.3\tBeta\textra",
    "192.0.2.4",
    "192.0.2.5\tAlpha",
    "192.0.2.5\tGamma",
    " 192.0.2.6\tDelta",
    "192.0.2.7\tEps \r",
]


def geo_df(spark):
    return spark.createDataFrame([("/geo/top_to_country.txt", i + 1, s) for i, s in enumerate(GEO)],
                                 "path string, line_no bigint, line string")


def as_dict(df):
    return {r.ip: r.country for r in df.collect()}


def test_lenient_lookup(spark):
    got = as_dict(lk.load_lookup(geo_df(spark)))
    assert got == {"192.0.2.1": "Alpha", "192.0.2.2": "", "192.0.2.3": "Beta", "192.0.2.5": "Gamma",
                   " 192.0.2.6": "Delta", "192.0.2.7": "Eps \r"}


def test_strict_lookup(spark):
    got = as_dict(lk.load_lookup_strict(geo_df(spark)))
    assert got == {"192.0.2.1": "Alpha", "192.0.2.5": "Gamma", "192.0.2.6": "Delta", "192.0.2.7": "Eps"}


def test_rejects_and_conflicts(spark):
    rejects = {r.line: r.reason for r in lk.lookup_rejects(geo_df(spark)).collect()}
    assert rejects == {"192.0.2.2\t": "blank_country", "192.0.2.3\tBeta\textra": "extra_fields", "192.0.2.4": "no_tab"}
    (c,) = lk.lookup_conflicts(geo_df(spark)).collect()
    assert c.ip == "192.0.2.5" and c.countries == ["Alpha", "Gamma"] and c.chosen == "Gamma"


def test_geolocate_modes(spark):
    reqs = spark.createDataFrame([("192.0.2.1",), ("192.0.2.2",), ("192.0.2.9",), ("(192.0.2.1)",)], "ip string")
    lookup = lk.load_lookup(geo_df(spark))
    left = {r.ip: r.country for r in lk.geolocate(reqs, lookup, "left", lookup_line_count=8).collect()}
    assert left == {"192.0.2.1": "Alpha", "192.0.2.2": "", "192.0.2.9": "n/a", "(192.0.2.1)": "n/a"}
    inner = lk.geolocate(reqs, lookup, "inner", lookup_line_count=8)
    assert sorted(r.ip for r in inner.collect()) == ["192.0.2.1", "192.0.2.2"]
    anti = lk.geolocate(reqs, lookup, "left_anti", lookup_line_count=None)
    assert sorted(r.ip for r in anti.collect()) == ["(192.0.2.1)", "192.0.2.9"]


def test_broadcast_only_within_bound(spark):
    reqs = spark.range(10).select(F.col("id").cast("string").alias("ip"))
    lookup = lk.load_lookup(geo_df(spark))
    small = lk.geolocate(reqs, lookup, "inner", lookup_line_count=8)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    unknown = lk.geolocate(reqs, lookup, "inner", lookup_line_count=None, broadcast_max_rows=0)
    assert "broadcast" not in unknown._jdf.queryExecution().logical().toString().lower()


def test_top_n_ties_go_to_greater_key(spark):
    df = spark.createDataFrame([("Alpha", 5), ("Beta", 5), ("Gamma", 1)], "country string, n bigint")
    top = top_n_by_count(df, "country", 1).collect()
    assert [(r.rank, r.country) for r in top] == [(1, "Beta")]


def test_sort_by_count_numeric_and_text(spark):
    df = spark.createDataFrame([("a", 8), ("b", 1), ("c", 105), ("d", 11)], "country string, n bigint")
    num = [r.n for r in sort_by_count(df, "country").orderBy("rank").collect()]
    txt = [r.n for r in sort_by_count(df, "country", order="text").orderBy("rank").collect()]
    assert num == [1, 8, 11, 105] and txt == [1, 105, 11, 8]


def test_fewer_rows_than_n(spark):
    df = count_by(spark.createDataFrame([("x",)], "k string"), "k")
    assert top_n_by_count(df, "k", 10).count() == 1
    assert top_n_by_count(df.filter("false"), "k", 10).count() == 0


def test_head_rows_ordered_and_short(spark):
    from loglens.operators.ranking import head_rows

    df = spark.createDataFrame([("b", 2), ("a", 1), ("c", 3)], "k string, v int")
    assert [r.k for r in head_rows(df, 2, order=["k"]).collect()] == ["a", "b"]
    assert head_rows(df, 10).count() == 3


def test_on_error_fail_and_drop(spark):
    import pytest

    from loglens.plans.revisions import month_counts
    from loglens.plans.traffic import valid_lines

    good = '192.0.2.1 - - [05/Mar/2021:23:30:00 -0800] "GET /wiki/Main_Page HTTP/1.1" 200 512 "-" "x"'
    logs = spark.createDataFrame([("p", 1, good), ("p", 2, "broken line 7")], "path string, line_no bigint, line string")
    assert valid_lines(logs, "ip").count() == 1
    with pytest.raises(Exception, match="broken line 7"):
        valid_lines(logs, "ip", where=F.col("page") == "nothing", on_error="fail").collect()
    dump = spark.createDataFrame([("d", 1, "1\t2\t2006-01-02 10:00:00"), ("d", 2, "rev_id\tpage_id\ttimestamp")],
                                 "path string, line_no bigint, line string")
    assert [(r.month, r.n) for r in month_counts(dump).collect()] == [("2006-01", 1)]
    with pytest.raises(Exception, match="unreadable dump line"):
        month_counts(dump, on_error="fail").collect()


def test_earliest_n_keeps_duplicates_and_orders(spark):
    from loglens.operators.ranking import earliest_n

    df = spark.createDataFrame([("t2", "b"), ("t1", "z"), ("t1", "a"), ("t1", "a"), ("t3", "c")], "ts string, line string")
    got = [(r.rank, r.ts, r.line) for r in earliest_n(df, ["ts", "line"], 3).orderBy("rank").collect()]
    assert got == [(1, "t1", "a"), (2, "t1", "a"), (3, "t1", "z")]


def test_earliest_n_per_group(spark):
    from loglens.operators.ranking import earliest_n_per_group

    rows = [("A", i, f"l{i}") for i in range(5)] + [("B", 9, "x")]
    df = spark.createDataFrame(rows, "country string, ts int, line string")
    got = sorted((r.country, r.rank, r.ts) for r in earliest_n_per_group(df, ["country"], ["ts"], 2).collect())
    assert got == [("A", 1, 0), ("A", 2, 1), ("B", 1, 9)]


def test_sort_by_key_and_union(spark):
    from loglens.operators.ranking import sort_by_key
    from loglens.sources.lines import union_inputs

    a = spark.createDataFrame([("2004-03", 1), ("2003-12", 2)], "month string, n bigint")
    b = spark.createDataFrame([(3, "2004-01")], "n bigint, month string")
    both = union_inputs(a, b, a.limit(1))
    assert both.count() == 4
    assert [r.month for r in sort_by_key(both, "month").collect()] == ["2003-12", "2004-01", "2004-03", "2004-03"]


def test_shuffle_join_path_equals_broadcast_path(spark, small_tables):
    from loglens.plans.traffic import distinct_requests, valid_lines
    from loglens.sources.lines import read_table

    logs = read_table(spark, small_tables, "access_lines")
    geo = read_table(spark, small_tables, "geo_lines")
    reqs = distinct_requests(valid_lines(logs, "ip"))
    lookup = lk.load_lookup(geo)
    for how in ("left", "inner", "left_anti"):
        small = lk.geolocate(reqs, lookup, how, lookup_line_count=geo.count())
        big = lk.geolocate(reqs, lookup, how, lookup_line_count=geo.count(), broadcast_max_rows=0)
        assert sorted(map(tuple, small.collect())) == sorted(map(tuple, big.collect())), how


def test_bucketed_distinct_estimate_with_a_hot_key(spark):
    from loglens.operators.ranking import approx_distinct_by

    # Made-up rows: one group holds a third of all rows, over few distinct values.
    rows = [("hot", f"v{i % 40}") for i in range(6000)] + [(f"g{i % 7}", f"w{i}") for i in range(12000)]
    df = spark.createDataFrame(rows, "k string, v string")
    got = {r.k: (r.distinct, r.n) for r in approx_distinct_by(df, ["k"], "v", buckets=64, rsd=0.02).collect()}
    exact = {}
    for k, v in rows:
        exact.setdefault(k, set()).add(v)
    for k, vals in exact.items():
        assert got[k][1] == sum(1 for kk, _ in rows if kk == k)
        assert abs(got[k][0] - len(vals)) <= 0.05 * len(vals)


def test_shuffled_lookup_join_spreads_a_hot_address(spark):
    rows = spark.range(20_000).select(F.col("id").alias("line_no"), F.when(F.col("id") % 2 == 0, "hot").otherwise(
        F.col("id").cast("string")).alias("ip"))
    table = spark.createDataFrame([("hot", "Freedonia"), ("1", "Sylvania")], "ip string, country string")
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        for how, n in [("left", 20_000), ("inner", 10_001), ("left_anti", 9_999)]:
            assert lk.geolocate(rows, table, how).count() == n
        joined = lk.geolocate(rows, table, "inner").withColumn("task", F.spark_partition_id())
        most = joined.groupBy("task").count().agg(F.max("count")).first()[0]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert most < 5_000
