"""Near-duplicate embeddings by an inverted multi-index.

The first and the second half of the vectors each have a codebook of their own; pairs of code words
are the cells of a grid. Every vector is stored in its nearest cell and looks for partners in the
cells nearest to it, in the order of their distance, as many as it takes to reach the target
recall. What it meets there is checked by the exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.graph import connected_components
from loglens.session import materialize

# The codebooks are fitted on at most this many vectors, chosen by a hash.
FIT_VECTORS = 10_000
# Vectors per cell that the grid is laid out for, most code words per half, and stored vectors
# that one task holds at once.
PER_CELL, MOST_WORDS, BLOCK = 1_000, 256, 4_096


class MultiIndex:
    """Two codebooks and the number of cells to visit."""

    def __init__(self, sample: np.ndarray, words: int, threshold: float, recall: float):
        rng = np.random.default_rng(0)
        self.half = sample.shape[1] // 2
        self.books = [self._fit(part, words, rng) for part in (sample[:, :self.half], sample[:, self.half:])]
        self.words = len(self.books[0])
        self.visits = self.words ** 2
        # Partners exactly at the threshold, in random directions: the hardest ones to find.
        side = rng.normal(size=sample.shape)
        side -= (side * sample).sum(1, keepdims=True) * sample
        side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-300)
        partners = self.cells(threshold * sample + np.sqrt(1 - threshold ** 2) * side, 1)[:, 0]
        found = (self.cells(sample, self.visits) == partners[:, None]).argmax(1)
        self.visits = int(np.quantile(found, recall, method="higher")) + 1

    @staticmethod
    def _fit(x: np.ndarray, words: int, rng: np.random.Generator) -> np.ndarray:
        book = x[rng.choice(len(x), min(words, len(x)), replace=False)]
        for _ in range(12):
            nearest = ((book ** 2).sum(1) - 2 * x @ book.T).argmin(1)
            sums, n = np.zeros_like(book), np.bincount(nearest, minlength=len(book))
            np.add.at(sums, nearest, x)
            book = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], book)
        return book

    def cells(self, x: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest cells of each row, nearest first.

        With each half's words in order of distance, a cell of ranks (i, j) has (i + 1)(j + 1) - 1
        cells before it, so only cells where that is below ``count`` come into question.
        """
        count = min(count, self.words ** 2)
        parts = [(b ** 2).sum(1) - 2 * p @ b.T for b, p in zip(self.books, (x[:, :self.half], x[:, self.half:]))]
        order = [np.argsort(d, axis=1, kind="stable") for d in parts]
        near = [np.take_along_axis(d, o, 1) for d, o in zip(parts, order)]
        i, j = np.array([(i, j) for i in range(self.words) for j in range(min(self.words, count // (i + 1)))]).T
        first = np.argsort(near[0][:, i] + near[1][:, j], axis=1, kind="stable")[:, :count]
        return np.take_along_axis(order[0][:, i], first, 1) * self.words + np.take_along_axis(order[1][:, j], first, 1)


def _unit(vectors: pa.Array, dims: int | None = None) -> np.ndarray:
    """Rows of length 1 in double precision; with ``dims``, cut or padded to that many columns."""
    x = np.array(vectors.to_pylist(), np.float64)
    x /= np.abs(x).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return x if dims in (None, x.shape[1]) else np.pad(x, ((0, 0), (0, max(0, dims - x.shape[1]))))[:, :dims]


def _compare(threshold: float):
    """Checks visitors against the vectors stored in each block, which come first in the rows.

    Gives ``vid, links`` (copies linked, to be summed) and ``vid, other``: links that connect all
    that is connected, not all pairs.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here = None
        ids = vectors = copies = links = group = calls = None

        def out(vid, links, other) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(vid, pa.int64()), pa.array(links, pa.int64()),
                                               pa.array(other, pa.int64())], ["vid", "links", "other"])

        for batch in batches:
            block = batch.column(0).to_numpy()  # a number for each label, vector length, cell and block
            visitor = batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.r_[True, (np.diff(block) != 0) | np.diff(visitor), True])
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                vid, n, cells, x = (*(part[c].to_numpy() for c in ("vid", "copies", "cell")), _unit(part["embedding"]))
                if not visitor[a]:
                    own = np.array(part["cells"].to_pylist())
                    if here == block[a]:  # the block began in the batch before
                        ids, copies, vectors, calls = np.r_[ids, vid], np.r_[copies, n], np.r_[vectors, x], np.r_[calls, own]
                        links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
                        continue
                    if here is not None and links.any():
                        yield out(ids, links, [None] * len(ids))
                    here, ids, copies, vectors, calls = block[a], vid, n, x, own
                    links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
                    continue
                if here != block[a]:
                    continue  # nothing is stored in this cell
                for k in range(0, len(vid), 1024):
                    v, nv = vid[k:k + 1024], n[k:k + 1024]
                    near = x[k:k + 1024] @ vectors.T >= threshold
                    # A pair counts once, though each vector may visit the other: in a shared cell
                    # where the smaller vid visits, else where the one from the lower cell does.
                    for home in np.unique(cells[k:k + 1024]):
                        who = np.flatnonzero(cells[k:k + 1024] == home)
                        if home == calls[0, 0]:
                            near[who] &= v[who, None] < ids[None]
                        elif home > calls[0, 0]:
                            near[who] &= ~(calls == home).any(1)[None]
                    links += nv @ near
                    found = np.flatnonzero(near.any(1))
                    other = []
                    for row in found:
                        met, first = np.unique(group[near[row]], return_index=True)
                        other += [(v[row], ids[near[row]][f]) for f in first]
                        if len(met) > 1:
                            group[np.isin(group, met)] = met[0]
                    if len(found):
                        yield out(v[found], near[found] @ copies, [None] * len(found))
                        yield out([p for p, _ in other], [None] * len(other), [q for _, q in other])
        if here is not None and links.any():
            yield out(ids, links, [None] * len(ids))

    return work


def near_duplicate_vectors(rows: DataFrame, threshold: float = 0.93, recall: float = 0.99, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``<id_col>, n_links, component_id, kept`` for every row.

    Vectors of the same label are linked if their cosine is at least ``threshold``. ``n_links``
    counts the other rows linked directly; ``component_id`` is the smallest id that can be reached
    over links, and ``kept`` marks the row that has it. ``recall`` is the expected share of links
    found among those exactly at the threshold, the hardest ones; copies are always found.

    A null label, a vector that is null, empty or all zeros, and one with a null, NaN or infinite
    component link with nothing. Vectors of different length link with nothing either. Repeated
    rows and ids count one by one. A null id is never a ``component_id`` unless its group has no
    other; it is not ``kept``. Other columns are ignored; an empty table gives no rows.
    """
    spark = rows.sparkSession
    rows = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("embedding"))
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.col("label").isNotNull() & (F.size("embedding") > 0) & ~bad & F.exists("embedding", lambda v: v != 0)
    distinct = materialize(rows.filter(usable).groupBy("label", "embedding").agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id")).withColumn("vid", F.monotonically_increasing_id()))
    count = distinct.count()
    plain = F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept")
    if not count:
        return rows.select(*plain)

    share = min(1.0, 1.2 * FIT_VECTORS / count)
    picked = distinct.filter(F.pmod(F.xxhash64("vid"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    sample = [r.embedding for r in picked.select("embedding").limit(FIT_VECTORS).collect()] or [distinct.first().embedding]
    dims = max(map(len, sample))
    fitted = np.concatenate([_unit(pa.array(list(g)), dims) for _, g in groupby(sorted(sample, key=len), len)])
    words = int(min(MOST_WORDS, np.ceil(np.sqrt(count / PER_CELL))))
    index = spark.sparkContext.broadcast(MultiIndex(fitted, words, threshold, recall))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid = index.value
        for batch in batches:
            lengths = np.array([len(v) for v in batch["embedding"]])
            for size in np.unique(lengths):
                part = batch.filter(pa.array(lengths == size))
                cells = grid.cells(_unit(part["embedding"], dims), grid.visits)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(cells.astype(np.int32)), pa.list_(pa.int32()))],
                                                 [*part.schema.names, "cells"])

    item = distinct.select("vid", "label", "copies", "embedding")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in item.schema)
    placed = item.mapInArrow(assign, f"{kinds}, cells array<int>").withColumn("dims", F.size("embedding"))
    placed = materialize(placed)
    place = ["label", "dims", "cell"]
    stored = placed.withColumn("cell", F.col("cells")[0])
    # Cells with more vectors than a task should hold are split into blocks, all of them visited.
    crowded = materialize(stored.groupBy(*place).count().filter(F.col("count") > BLOCK)
                          .select(*place, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    stored = stored.join(crowded, place, "left").select(
        *place, F.pmod(F.xxhash64("vid"), blocks).cast("int").alias("block"), F.lit(False).alias("visitor"),
        "vid", "copies", F.col("cell").alias("home"), "cells", "embedding")
    visits = placed.withColumn("home", F.col("cells")[0]).withColumn("cell", F.explode("cells")).join(crowded, place, "left").select(
        *place, F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.lit(True).alias("visitor"),
        "vid", "copies", "home", F.lit(None).cast("array<int>").alias("cells"), "embedding")
    met = stored.union(visits).select(F.xxhash64(*place, "block").alias("place"), "visitor", "vid", "copies", F.col("home").alias("cell"), "cells", "embedding")
    met = met.repartition("place").sortWithinPartitions("place", "visitor")
    found = materialize(met.mapInArrow(_compare(threshold), "vid long, links long, other long"))
    return _with_groups(rows, distinct, found, id_col)


def _with_groups(rows: DataFrame, distinct: DataFrame, found: DataFrame, id_col: str) -> DataFrame:
    groups = connected_components(found.filter("other is not null").select("vid", "other"), "vid", "other")
    links = found.filter("links is not null").groupBy("vid").agg(F.sum("links").alias("links"))
    firsts = groups.join(distinct, groups.node == distinct.vid).groupBy("component").agg(F.min("first_id").alias("low"))
    low = groups.join(firsts, "component").select(F.col("node").alias("vid"), "low")
    known = materialize(distinct.join(links, "vid", "left").join(low, "vid", "left").select(
        "label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("low", "first_id").alias("low")))
    component = F.coalesce("low", "id")
    return rows.join(known, ["label", "embedding"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of at least 0.93."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
