"""Keeping a wiki's pages within reach: redirects for titles that miss, and the size of a cache in front of it."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators import access_log as al
from loglens.operators.ranking import count_by
from loglens.plans.revisions import first_lines, typed_revisions
from loglens.plans.traffic import distinct_requests, valid_lines
from loglens.session import materialize
from loglens.sources.lines import read_table

# --- titles that visitors mistype ------------------------------------------------------------------------

# Single-character edits between a title and its suggestion.
MOST_EDITS = 2


def _piece_keys(text: Column, length: Column, shifts: tuple[Column, Column], pieces: tuple[Column, Column], parts: int) -> Column:
    """A key of two of the ``parts`` pieces that a title of ``length`` characters is cut into, each read from ``text`` as many
    characters further right as ``shifts`` say. NULL where a piece would leave the text."""
    cuts, fits = [], F.lit(True)
    for piece, shift in zip(pieces, shifts):
        start = F.floor(piece * length / parts)
        size = F.floor((piece + 1) * length / parts) - start
        fits = fits & (start + shift >= 0) & (start + shift + size <= F.length(text))
        cuts.append(F.substring(text, (start + shift + 1).cast("int"), size.cast("int")))
    return F.when(fits & (length > 0), F.xxhash64(length.cast("int"), *[p.cast("int") for p in pieces], *cuts))


def closest_titles(wanted: DataFrame, existing: DataFrame, most: int = MOST_EDITS) -> DataFrame:
    """``page, suggestion, distance`` for each ``page`` of ``wanted`` that has a ``title`` of ``existing`` within ``most`` edits:
    the closest one, ties to the greater title. Both hold distinct texts.

    A title is cut into ``most + 2`` pieces. So many edits leave at least two of them as they are, moved by no more
    characters than edits could insert or delete. Titles meet where two pieces agree, which half a title in common
    rarely does by chance, and only those that meet are compared in full.
    """
    parts = most + 2
    pairs = list(combinations(range(parts), 2))
    # Length difference and shifts of the two pieces that so many insertions and deletions can cause.
    reach = range(-most, most + 1)
    moves = [(d, a, b) for d in reach for a in reach for b in reach if abs(a) + abs(b - a) + abs(d - b) <= most]
    as_they_are = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in pairs])
    moved = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip("ijdab", (*pair, *move))]) for pair in pairs for move in moves])

    def keyed(texts: DataFrame, name: str, options: Column, length: Column, shifts: tuple[Column, Column]) -> DataFrame:
        each = texts.select(name, F.explode(options).alias("o"))
        key = _piece_keys(F.col(name), length, shifts, (F.col("o.i"), F.col("o.j")), parts)
        return each.select(name, key.alias("key")).filter("key is not null").distinct()

    titles = keyed(existing, "title", as_they_are, F.length("title"), (F.lit(0), F.lit(0)))
    pages = keyed(wanted, "page", moved, F.length("page") - F.col("o.d"), (F.col("o.a"), F.col("o.b")))
    near = pages.join(titles, "key").select("page", "title", F.levenshtein("page", "title", most).alias("distance")).filter("distance >= 0")
    best = near.groupBy("page").agg(F.max(F.struct(-F.col("distance"), "title")).alias("best"))
    return best.select("page", F.col("best.title").alias("suggestion"), (-F.col("best.col1")).alias("distance"))


def missing_page_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested titles that the dump lacks, with their requests and the existing title that was most likely meant."""
    revisions = first_lines(typed_revisions(read_table(spark, tables_dir, "revision_lines"))[0])
    existing = revisions.select(F.translate("title", " ", "_").alias("title")).filter("title != ''").distinct()
    page = F.substring_index("page", "?", 1)
    lines = valid_lines(read_table(spark, tables_dir, "access_lines"), "page", where=(page != "") & ~page.startswith("Special:"))
    requests = count_by(distinct_requests(lines.select(*al.KEY, page.alias("page"))), "page", name="requests")
    missing = materialize(requests.join(existing.select(F.col("title").alias("page")), "page", "left_anti"))
    return missing.join(closest_titles(missing.select("page"), existing), "page", "left").select("page", "requests", "suggestion", "distance")


# --- how large a cache should be -------------------------------------------------------------------------

# Views whose order one task compares at once. The grid of blocks has (views / block)² / 2 cells.
VIEWS_PER_BLOCK = 1 << 20


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds ``position``, from 1 in the given order, which must leave no ties. Tasks sort and number ranges of their own."""
    ranges = materialize(rows.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    task = F.shiftrightunsigned("_id", 33)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    sizes = ranges.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n")).select(
        "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return ranges.withColumn("_task", task).join(F.broadcast(sizes), "_task").withColumn("position", F.col("_before") + within + 1).drop(
        "_id", "_task", "_before")


def smaller_before(values: np.ndarray) -> np.ndarray:
    """For each value, how many smaller ones stand before it."""
    n = len(values)
    counts = np.zeros(n, np.int64)
    at = np.lexsort((-np.arange(n), values))  # places by value; of equal values, the last comes first
    for bit in range(max(n - 1, 0).bit_length() - 1, -1, -1):
        # Within each stretch of 2^(bit+1) places, those in its first half count for those in its second.
        stretch = at >> bit + 1
        at = at[np.argsort(stretch, kind="stable")]
        second = (at >> bit & 1).astype(bool)
        firsts = np.cumsum(~second)
        counts[at[second]] += firsts[second] - (at[second] >> bit + 1 << bit)
    return counts


def reuse_distances(views: DataFrame, key: str, block: int = VIEWS_PER_BLOCK) -> DataFrame:
    """``bits, n``: views by how many different other keys were viewed since the same key's last view, in binary digits of
    that number; -1 for the first view of a key. ``views`` has the key and ``position`` (from 1, without gaps).

    The number is that of earlier views whose own last view lies before this one's, less the position of this one's.
    Views are points (position, last position), cut into blocks along both. Points in earlier blocks both ways are
    counted as whole blocks; those that share a block, one way or the other, in one task for each block.
    """
    of_block = views.select(key, "position", F.floor((F.col("position") - 1) / block).alias("t"))
    within = of_block.withColumn("last", F.lag("position").over(Window.partitionBy(key, "t").orderBy("position")))
    # A key's first view in a block follows its last one in an earlier block: one row per key and block.
    ends = of_block.groupBy(key, "t").agg(F.min("position").alias("position"), F.max("position").alias("end")).select(
        "t", "position", F.lag("end", 1, 0).over(Window.partitionBy(key).orderBy("t")).alias("last"))
    points = materialize(within.filter("last is not null").select("t", "position", "last").union(ends.select("t", "position", "last")).withColumn(
        "p", F.when(F.col("last") > 0, F.floor((F.col("last") - 1) / block)).otherwise(-1)))

    cells = points.groupBy("t", "p").agg(F.count(F.lit(1)).alias("n"))
    grid = points.select("t").distinct().select("t", F.explode(F.expr("sequence(-1L, t)")).alias("p")).join(cells, ["t", "p"], "left").fillna(0)
    lower = Window.partitionBy("t").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("p").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    # Blocks of positions before p hold smaller last positions only, so the grid leaves them out and all their views count.
    whole = grid.withColumn("n", F.coalesce(F.sum("n").over(lower), F.lit(0))).withColumn(
        "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)) + F.greatest("p", F.lit(0)) * block)

    def same_last_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("last")
        return rows.assign(n=smaller_before(rows["t"].to_numpy()))

    def same_block(rows: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        last, n = rows["last"].to_numpy(), rows["n"].to_numpy()
        others = n + smaller_before(last) + rows["p"].map(blocks.set_index("p")["n"]).to_numpy() - last
        bits = np.where(last > 0, np.frexp(others.astype(float))[1], -1)
        found, counts = np.unique(bits, return_counts=True)
        return pd.DataFrame({"bits": found, "n": counts})

    shape = "t bigint, position bigint, last bigint, p bigint, n bigint"
    again = points.filter("p >= 0").groupBy("p").applyInPandas(same_last_block, shape)
    first = points.filter("p < 0").withColumn("n", F.lit(0).cast("bigint")).select(*again.columns)
    counted = again.union(first).groupBy("t").cogroup(whole.groupBy("t")).applyInPandas(same_block, "bits int, n bigint")
    return counted.groupBy("bits").agg(F.sum("n").alias("n"))


def cache_hits(views: DataFrame, key: str, block: int = VIEWS_PER_BLOCK) -> DataFrame:
    """``size, hits, share`` of caches that drop what was viewed longest ago, for sizes 1, 2, 4 ... up to all keys."""
    per_bits = reuse_distances(views, key, block)  # at most 65 rows
    total = per_bits.agg(F.sum("n").alias("views"), F.sum(F.when(F.col("bits") < 0, F.col("n"))).alias("keys"),
                         F.collect_list(F.struct("bits", "n")).alias("counts")).filter("views > 0")
    sizes = total.select("views", "counts", F.explode(F.expr("sequence(0, if(keys = 1, 0, length(bin(keys - 1))))")).alias("k"))
    hits = F.expr("aggregate(filter(counts, c -> c.bits between 0 and k), 0L, (sum, c) -> sum + c.n)")
    return sizes.select(F.expr("shiftleft(1L, k)").alias("size"), hits.alias("hits"), (hits / F.col("views")).alias("share"))


def page_cache_sizing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of past page views that caches of different sizes would have answered."""
    where = F.col("request").startswith("GET ") & (F.col("url") != "")
    views = distinct_requests(valid_lines(read_table(spark, tables_dir, "access_lines"), "ts", "url", where=where))
    return cache_hits(numbered(views, "ts", *al.KEY).select("url", "position"), "url")
