"""Append-only changelog sink for streaming aggregates and bounded state tables.

Each micro-batch appends the rows it changed, tagged with its ``batch_id``. The current table is,
per key, the row of the greatest batch. Re-running a batch after a failure appends the same rows
again under the same ``batch_id``; readers collapse such repeats, so the sink is exactly-once
without ever deleting or overwriting files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def append_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Append one micro-batch's changed rows to the changelog at ``path``."""
    batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The current table: for each key, the rows written by the greatest batch (duplicates from a
    re-run batch collapsed)."""
    reader = spark.read.schema(schema) if schema else spark.read
    log = reader.parquet(path)
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    return (
        log.withColumn("_last", F.max("batch_id").over(w))
        .filter(F.col("batch_id") == F.col("_last"))
        .drop("_last", "batch_id")
        .distinct()
    )


def write_snapshot(state: DataFrame, batch_id: int, path: str) -> None:
    """Store the whole (small) state table after ``batch_id`` as ``batch_id=<id>/attempt=<uuid>``.

    A re-run of the batch writes another attempt with the same rows; readers collapse them.
    """
    import uuid

    state.write.parquet(f"{path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def snapshot_of(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """The state stored after ``batch_id`` (only that batch's folder is read), or ``None``."""
    try:
        snap = spark.read.parquet(f"{path}/batch_id={batch_id}")
    except AnalysisException:
        return None
    return snap.drop("attempt").distinct()


def latest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The state stored by the greatest batch (below ``before`` when given); ``None`` when nothing
    was written yet. Micro-batch ids are consecutive, so a running query asks for
    :func:`snapshot_of` the previous id directly and this full listing is only a fallback."""
    try:
        log = spark.read.parquet(path)
    except AnalysisException:
        return None
    if before is not None:
        log = log.filter(F.col("batch_id") < before)
    last = log.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return log.filter(F.col("batch_id") == last).drop("batch_id", "attempt").distinct()
