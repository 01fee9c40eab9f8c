"""Batch-by-batch merge of log deliveries into a stored table of daily request counts per country.

Storage under one root folder, append-only:

* ``keys/attempt=.../log_month=.../``: the ``(path, line_no, log_date, country)`` of every counted
  request, partitioned by merge attempt and local month, so a merge reads only committed attempts
  and the months its batch touches (both pruned from the folder names);
* ``counts/<attempt>/``: the whole counts table ``(log_date, country, n)`` after that merge (one
  row per day and country, small);
* ``commits/``: one row per merged delivery batch naming the attempt that merged it and the number
  of lines that the batch had then.

A merge counts only requests whose key is not stored yet, writes the new keys and the new counts
table under a fresh attempt id, and then appends its commit rows. Readers use committed attempts
only, so a merge that stopped half-way is invisible and simply runs again. A batch is skipped only
while it has no more lines than when it was merged; one that has grown since is merged again, which
adds just the new requests. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "batch string, attempt string, lines bigint"
COUNT_SCHEMA = "log_date date, country string, n bigint"


def _commits(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(f"{root}/commits")
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)


def committed_batches(spark: SparkSession, root: str) -> dict[str, int]:
    """Delivery batches already merged, with their number of lines then (one small row per batch)."""
    return {r.batch: r.lines for r in _commits(spark, root).groupBy("batch").agg(F.max("lines").alias("lines")).collect()}


def _attempts(spark: SparkSession, root: str) -> list[str]:
    return sorted({r.attempt for r in _commits(spark, root).select("attempt").distinct().collect()})


def stored_counts(spark: SparkSession, root: str) -> DataFrame:
    """The stored table after the last committed merge."""
    commits = _commits(spark, root)
    if not commits.take(1):
        return spark.createDataFrame([], COUNT_SCHEMA)
    order = commits.withColumn("_seq", F.element_at(F.split("attempt", "-"), 1).cast("long"))
    last = order.orderBy(F.col("_seq").desc()).first().attempt
    return spark.read.schema(COUNT_SCHEMA).parquet(f"{root}/counts/{last}")


def merge_batches(
    spark: SparkSession,
    root: str,
    requests: DataFrame,
    batches: Mapping[str, int],
    seq: int,
    attempts: Sequence[str],
) -> str:
    """Merge the requests of ``batches`` (names and numbers of lines; columns path, line_no, log_date, country, one row per key
    within these batches) into the stored table; ``attempts`` are the committed attempts so far,
    oldest first. Returns the new attempt id once it is committed."""
    batch = requests.select("path", "line_no", "log_date", "country").cache()
    try:
        month = F.date_format("log_date", "yyyy-MM")
        months = [r.m for r in batch.select(month.alias("m")).distinct().collect()]
        fresh = batch
        if attempts and months:
            stored = spark.read.parquet(f"{root}/keys").filter(
                F.col("attempt").isin(list(attempts)) & F.col("log_month").isin(months)).select("path", "line_no")
            fresh = batch.join(stored, ["path", "line_no"], "left_anti")
        attempt = f"{seq:09d}-{uuid.uuid4().hex}"
        # Rows of a month go to few files, but a large month is split over many tasks.
        fresh.withColumn("log_month", month).hint("rebalance", F.col("log_month")).write.partitionBy("log_month").parquet(
            f"{root}/keys/attempt={attempt}")
        delta = spark.read.parquet(f"{root}/keys/attempt={attempt}").groupBy("log_date", "country").agg(
            F.count(F.lit(1)).alias("n"))
        previous = (spark.read.schema(COUNT_SCHEMA).parquet(f"{root}/counts/{attempts[-1]}") if attempts
                    else spark.createDataFrame([], COUNT_SCHEMA))
        table = (
            previous.unionByName(delta.select("log_date", "country", "n"))
            .groupBy("log_date", "country")
            .agg(F.sum("n").cast("bigint").alias("n"))
        )
        table.write.parquet(f"{root}/counts/{attempt}")
    finally:
        batch.unpersist()
    spark.createDataFrame([(b, attempt, n) for b, n in batches.items()], COMMIT_SCHEMA).coalesce(1).write.mode(
        "append").parquet(f"{root}/commits")
    return attempt


def run_incremental(
    spark: SparkSession,
    root: str,
    batches: Mapping[str, int],
    requests_of: Callable[[Sequence[str]], DataFrame],
    batches_per_merge: int = 1,
) -> DataFrame:
    """Merge every batch that is new or has more lines than when it was merged, in order,
    ``batches_per_merge`` at a time (a backlog can be merged in fewer, larger jobs), and return the
    stored table. ``batches`` maps each batch to its number of lines."""
    done = committed_batches(spark, root)
    pending = [b for b, n in batches.items() if n > done.get(b, 0)]
    attempts = _attempts(spark, root)
    for i in range(0, len(pending), batches_per_merge):
        group = {b: batches[b] for b in pending[i:i + batches_per_merge]}
        attempts.append(merge_batches(spark, root, requests_of(group), group, len(attempts) + 1, attempts))
    return stored_counts(spark, root)
