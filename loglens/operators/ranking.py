"""Counting, ranking, top-k and ordered-preview operators.

Counts use Spark's two-phase aggregation (a partial count in every task before the shuffle), so a
key holding a third of all rows still moves one row per task. Global top-k uses ``orderBy().limit()``,
which Spark runs as a per-task top-k followed by a merge of at most k rows per task
(``TakeOrderedAndProject``), never a full sort. Top-k per group uses a ``row_number`` window whose
limit Spark pushes below the shuffle (``WindowGroupLimit``), so each task forwards at most k rows
per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """Rows per key combination (NULL and '' are ordinary keys)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _desc_all(cols: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).desc() for c in cols]


def top_n(df: DataFrame, order: Sequence[str | Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The ``n`` largest rows by ``order`` (all descending, so ties go to the greater key), with a
    1-based ``rank``. Spark merges per-task top-n lists; the numbering runs on at most n rows."""
    top = df.orderBy(*_desc_all(order)).limit(n)
    return with_position(top, _desc_all(order), rank_col)


def top_n_by_count(df: DataFrame, key: str | Sequence[str], n: int = 10, count_col: str = "n") -> DataFrame:
    """The ``n`` largest (count, key) pairs: larger count first, ties to the greater key."""
    keys = [key] if isinstance(key, str) else list(key)
    return top_n(df, [count_col, *keys], n).select("rank", *keys, count_col)


def earliest_n(df: DataFrame, order: Sequence[str | Column], n: int = 50, rank_col: str = "rank") -> DataFrame:
    """The ``n`` smallest rows by ``order`` ascending, duplicates kept, with a 1-based ``rank``."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return with_position(df.orderBy(*cols).limit(n), cols, rank_col)


def with_position(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number rows 1..N in ``order``. Only for small, already-limited or grouped results: the
    window has no partition key and runs in one task."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int, rank_col: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """Per group of ``keys``, the ``n`` first rows by ``order`` (descending by default), ranked 1..n."""
    cols = _desc_all(order) if descending else [F.col(c) if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys).orderBy(*cols)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= n)


def earliest_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int = 50) -> DataFrame:
    """Per group, the ``n`` smallest rows by ``order`` ascending, ranked 1..n."""
    return top_n_per_group(df, keys, order, n, descending=False)


def sort_by_count(df: DataFrame, key: str, order: str = "numeric", count_col: str = "n") -> DataFrame:
    """Rank every group ascending by (count, key). ``order="text"`` compares the count as its
    decimal text, the order a text-keyed sort gives (1, 105, 11, 8)."""
    count_key = F.col(count_col) if order == "numeric" else F.col(count_col).cast("string")
    return with_position(df, [count_key, F.col(key)])


def head_rows(df: DataFrame, n: int = 50, order: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order`` the n smallest by it, so the preview is repeatable."""
    if order:
        return df.orderBy(*[F.col(c) if isinstance(c, str) else c for c in order]).limit(n)
    return df.limit(n)


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Range-partitioned total sort by ``key`` (chronological for yyyy-MM months)."""
    return df.orderBy(key)


def approx_distinct_by(df: DataFrame, keys: list[str], col: str, buckets: int = 256, rsd: float = 0.05,
                       name: str = "distinct") -> DataFrame:
    """Estimated number of distinct ``col`` values per group of ``keys``, plus the exact row count.

    Values are hashed into ``buckets`` disjoint buckets; each bucket keeps a small HyperLogLog++
    sketch (relative error ``rsd``) and the bucket estimates are summed. Independent bucket errors
    average out, so the sum's relative error is about ``rsd / sqrt(buckets)`` while every task
    emits at most one small sketch per (group, bucket) and no group funnels into one buffer.
    """
    bucket = F.pmod(F.xxhash64(F.col(col)), F.lit(buckets))
    per_bucket = df.groupBy(*keys, bucket.alias("_bucket")).agg(
        F.approx_count_distinct(col, rsd).alias("_d"), F.count(F.lit(1)).alias("_n"))
    return per_bucket.groupBy(*keys).agg(
        F.sum("_d").cast("bigint").alias(name), F.sum("_n").cast("bigint").alias("n"))
