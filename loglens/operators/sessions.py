"""Gap-based sessionization that stays balanced when one key holds a large share of all rows.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to one task; a crawler
address with a third of the log would then sort a third of the data in one task. Instead:

1. Rows are windowed per ``(key, time bucket)`` (an hour by default), so a hot key is spread over
   as many tasks as it has buckets. Within a bucket, a new *local* session starts at the first row
   and after every gap above the threshold.
2. A small summary (one row per key and bucket: first and last instant, number of local sessions,
   start of the last local session) is windowed per key. From it, each bucket learns whether its
   first local session continues the previous bucket's last session, and the start of the session
   carried in. The summary has at most (keys x buckets) rows, far fewer than the input.
3. Every row gets its global session start; sessions are aggregated with partial aggregation, so
   even a session holding millions of rows moves one row per task per aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import materialize


def in_sessions(df: DataFrame, key: str, ts: str, *payload: str, gap_seconds: int = 1800, bucket_seconds: int = 3600) -> DataFrame:
    """Rows with the session they belong to: ``_k`` (the key), ``_ts``, ``_us`` (the instant in microseconds), the
    ``payload`` columns and ``_start``, the session's first instant in microseconds.

    A session starts whenever the gap to the key's previous row exceeds ``gap_seconds`` (equal instants never split).
    """
    gap = gap_seconds * 1_000_000
    rows = df.select(
        F.col(key).alias("_k"),
        F.col(ts).alias("_ts"),
        F.unix_micros(F.col(ts)).alias("_us"),
        *payload,
    ).withColumn("_b", F.floor(F.col("_us") / (bucket_seconds * 1_000_000)))

    in_bucket = Window.partitionBy("_k", "_b").orderBy("_us")
    prev = F.lag("_us").over(in_bucket)
    starts = rows.withColumn("_new", (prev.isNull() | ((F.col("_us") - prev) > gap)).cast("int"))
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = starts.withColumn("_sid", F.sum("_new").over(running)).withColumn(
        "_local_start", F.max(F.when(F.col("_new") == 1, F.col("_us"))).over(running)
    )

    local = materialize(local)  # used twice below
    summary = local.groupBy("_k", "_b").agg(
        F.min("_us").alias("_first"),
        F.max("_us").alias("_last"),
        F.max("_sid").alias("_nsess"),
        F.max(F.when(F.col("_new") == 1, F.col("_us"))).alias("_last_start"),
    )
    by_key = Window.partitionBy("_k").orderBy("_b")
    upto = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_last = F.lag("_last").over(by_key)
    summary = summary.withColumn(
        "_cont", prev_last.isNotNull() & ((F.col("_first") - prev_last) <= gap)
    ).withColumn(
        # A bucket resets the carried session unless it is one local session continuing the last.
        "_reset_value",
        F.when(~(F.col("_cont") & (F.col("_nsess") == 1)),
               F.when(F.col("_nsess") == 1, F.col("_first")).otherwise(F.col("_last_start"))),
    ).withColumn(
        # Start of the session that is open at the end of this bucket.
        "_anchor", F.last("_reset_value", ignorenulls=True).over(upto)
    ).withColumn(
        # Start of the session holding this bucket's first row.
        "_first_start", F.when(F.col("_cont"), F.lag("_anchor").over(by_key)).otherwise(F.col("_first"))
    ).select("_k", "_b", "_first_start")

    return local.join(summary, ["_k", "_b"]).select("_k", "_ts", "_us", *payload, F.when(
        F.col("_sid") == 1, F.col("_first_start")).otherwise(F.col("_local_start")).alias("_start"))


def sessions(
    df: DataFrame,
    key: str,
    ts: str,
    gap_seconds: int = 1800,
    bucket_seconds: int = 3600,
    distinct_col: str | None = None,
) -> DataFrame:
    """Sessions per ``key`` as in :func:`in_sessions`: ``key, session_start, session_end, n`` and, with
    ``distinct_col``, ``pages``: the number of distinct non-NULL values of that column in the session."""
    payload = [distinct_col] if distinct_col else []
    tagged = in_sessions(df, key, ts, *payload, gap_seconds=gap_seconds, bucket_seconds=bucket_seconds)
    aggs = [
        F.min("_ts").alias("session_start"),
        F.max("_ts").alias("session_end"),
        F.count(F.lit(1)).alias("n"),
    ]
    if distinct_col:
        aggs.append(F.count_distinct(distinct_col).alias("pages"))
    return tagged.groupBy(F.col("_k").alias(key), "_start").agg(*aggs).drop("_start")
