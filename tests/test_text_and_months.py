"""Word and month rules on made-up lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from loglens.functions.text import day_of_stamp, month_of_stamp, words_of


def test_words(spark):
    df = spark.createDataFrame([("The the, 42 -- Über\tcafé  x y\r",)], "text string")
    (row,) = df.select(words_of(F.col("text")).alias("w")).collect()
    assert row.w == ["the", "the", "", "", "über", "cafe", "xy"]


def test_empty_and_blank_lines_have_no_tokens(spark):
    df = spark.createDataFrame([("",), ("   \t ",)], "text string")
    assert [r.w for r in df.select(words_of(F.col("text")).alias("w")).collect()] == [[], []]


def test_months_and_days(spark):
    stamps = ["2021-03-05 10:00:00", "2021-03-05", "2021-13-40", "unknown", " 2021-03-05", "2006-05-01T10:00:00Z"]
    df = spark.createDataFrame([(s,) for s in stamps], "s string")
    got = [(r.m, r.d) for r in df.select(month_of_stamp(F.col("s")).alias("m"), day_of_stamp(F.col("s")).alias("d")).collect()]
    assert got == [("2021-03", "2021-03-05"), ("2021-03", "2021-03-05"), ("2021-13", "2021-13-40"),
                   (None, None), (None, None), ("2006-05", "2006-05-01")]


def test_vocabulary_overlap_every_pair(spark):
    from loglens.plans.books import vocabulary_overlap

    # Made-up books: b and c share nothing, d has no letters at all.
    rows = [("a", 1, "the cat sat"), ("a", 2, "on the mat"), ("b", 1, "The dog"), ("c", 1, "zebra"),
            ("d", 1, "42 -- 7")]
    books = spark.createDataFrame(rows, "path string, line_no bigint, text string")
    got = {(r.path_a, r.path_b): (r.shared, r.jaccard) for r in vocabulary_overlap(books).collect()}
    sets = {"a": {"the", "cat", "sat", "on", "mat"}, "b": {"the", "dog"}, "c": {"zebra"}, "d": set()}
    want = {}
    for x in sorted(sets):
        for y in sorted(sets):
            if x < y:
                inter, union = len(sets[x] & sets[y]), len(sets[x] | sets[y])
                want[(x, y)] = (inter, inter / union if union else None)
    assert got == want


def test_tsv_field(spark):
    from loglens.functions.text import tsv_field

    df = spark.createDataFrame([("a\tb\tc",), ("a\tb",), ("",)], "line string")
    assert [r.f for r in df.select(tsv_field(F.col("line"), 2).alias("f")).collect()] == ["c", None, None]


def test_month_field_index_and_keep_empty(spark):
    from loglens.plans.books import word_counts_of
    from loglens.plans.revisions import month_counts, month_rejects

    dump = spark.createDataFrame([("d", 1, "2006-02-01\tx"), ("d", 2, "x\t2007-03-04 10:00:00"), ("d", 3, "x")],
                                 "path string, line_no bigint, line string")
    assert [(r.month, r.n) for r in month_counts(dump, index=0).collect()] == [("2006-02", 1)]
    assert [(r.month, r.n) for r in month_counts(dump, index=1).collect()] == [("2007-03", 1)]
    assert {(r.line_no, r.reason) for r in month_rejects(dump, index=1).collect()} == {(1, "date"), (3, "fields")}
    books = spark.createDataFrame([("b", 1, "A 1 a")], "path string, line_no bigint, text string")
    assert {(r.word, r.n) for r in word_counts_of(books).collect()} == {("a", 2), ("", 1)}
    assert {(r.word, r.n) for r in word_counts_of(books, keep_empty=False).collect()} == {("a", 2)}


def test_lower_casing_is_per_character(spark):
    row = spark.createDataFrame([("ΟΔΟΣ Straße ÀB",)], "text string").select(words_of("text").alias("w")).first()
    assert row.w == ["οδοσ", "straße", "àb"]
