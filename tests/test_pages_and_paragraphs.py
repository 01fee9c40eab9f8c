"""Suggested titles, cache sizes and paragraphs against plain versions; all titles, keys and lines are made up."""

from __future__ import annotations

import random
from collections import OrderedDict

import numpy as np
import pytest

from loglens.plans import pages, paragraphs


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_closest_titles_misses_none(spark):
    r = random.Random(7)
    existing = sorted({"".join(r.choice("abé😀") for _ in range(r.randrange(1, 12))) for _ in range(150)})
    wanted = sorted({"".join(r.choice("abé😀") for _ in range(r.randrange(1, 13))) for _ in range(250)} - set(existing))
    got = pages.closest_titles(spark.createDataFrame([(w,) for w in wanted], "page string"),
                               spark.createDataFrame([(t,) for t in existing], "title string"))
    expected = []
    for page in wanted:
        distance, title = max((-edits(page, t), t) for t in existing)
        if -distance <= 2:
            expected.append((page, title, -distance))
    assert sorted(map(tuple, got.collect())) == expected


def hits_of_cache(keys: list[str], size: int) -> int:
    held, hits = OrderedDict(), 0
    for key in keys:
        if key in held:
            hits += 1
            held.move_to_end(key)
        else:
            if len(held) == size:
                held.popitem(last=False)
            held[key] = True
    return hits


def test_smaller_before():
    r = np.random.default_rng(3)
    for n in (0, 1, 2, 3, 17, 64, 200):
        values = r.integers(0, 40, n)
        assert pages.smaller_before(values).tolist() == [int((values[:i] < values[i]).sum()) for i in range(n)]


@pytest.mark.parametrize("views,block", [(400, 16), (401, 7), (60, 1000), (1, 5)])
def test_cache_hits_equal_a_cache(spark, views, block):
    r = random.Random(views)
    keys = [r.choice(["hot", f"u{r.randrange(40)}", f"u{r.randrange(5)}"]) for _ in range(views)]
    table = spark.createDataFrame([(key, i) for i, key in enumerate(keys, 1)], "url string, position bigint")
    got = {row.size: row.hits for row in pages.cache_hits(table, "url", block).collect()}
    assert got == {size: hits_of_cache(keys, size) for size in got}
    assert max(got) >= len(set(keys)) and (max(got) == 1 or max(got) // 2 < len(set(keys)))


def test_no_views(spark):
    assert pages.cache_hits(spark.createDataFrame([], "url string, position bigint"), "url").isEmpty()


def test_positions_follow_the_order(spark):
    values = random.Random(1).sample(range(10_000), 3000)
    table = spark.createDataFrame([(v,) for v in values], "v int").repartition(7)
    got = pages.numbered(table, "v").collect()
    assert sorted((row.position, row.v) for row in got) == list(enumerate(sorted(values), 1))


BOOK = ["notice", " *** START OF THIS BOOK", "", "CHAPTER 1\r", "one\r", " two   words ", "　", "three", "CHAPTER 2", "four", "five", "six",
        "CHAPTER  3", "", "CHAPTER 4", "", "", "seven", "*** END OF THIS BOOK", "licence", "*** START OF THIS BOOK", "more"]


@pytest.mark.parametrize("block", [1, 2, 3, 5, 1000])
def test_paragraphs_run_on_over_blocks(spark, block):
    rows = [("book", n, text) for n, text in enumerate(BOOK, 1)] + [("plain", 3, "a"), ("plain", 9, "b"), ("nothing", 1, " ")]
    got = paragraphs.paragraphs(spark.createDataFrame(rows, "path string, line_no bigint, text string"), block)
    assert sorted(map(tuple, got.collect())) == [
        ("book", 1, "1", 5, 6, "one two words"), ("book", 2, "1", 8, 8, "three"), ("book", 3, "2", 10, 13, "four five six CHAPTER 3"),
        ("book", 4, "4", 18, 18, "seven"), ("plain", 1, None, 3, 9, "a b")]


def test_a_second_run_replaces_the_paragraphs(spark, small_tables, scratch):
    first = paragraphs.ingest_book_corpus(spark, small_tables, f"{scratch}/table").collect()
    again = paragraphs.ingest_book_corpus(spark, small_tables, f"{scratch}/table").collect()
    assert first and sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
