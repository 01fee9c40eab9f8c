"""Structured Streaming monthly counts over the revision dump read as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from loglens.plans.revisions import month_rejects, with_month
from loglens.streaming.changelog import append_batch, latest_rows

# Schema of the raw revision-line table.
REVISION_LINE_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])


def revision_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = 1) -> DataFrame:
    reader = spark.readStream.schema(REVISION_LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def start_monthly_counts(stream: DataFrame, checkpoint: str, sink: str,
                         available_now: bool = False) -> StreamingQuery:
    """Records per month, kept current in an update-mode changelog."""
    counts = (
        with_month(stream.select("line")).filter(F.col("month").isNotNull())
        .groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    )
    w = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.foreachBatch(lambda batch, batch_id: append_batch(batch, batch_id, sink)).start()


def start_month_rejects(stream: DataFrame, checkpoint: str, sink: str,
                        available_now: bool = False) -> StreamingQuery:
    """Append every unreadable dump line, with its reason, to a Parquet folder (exactly-once)."""
    w = month_rejects(stream).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.format("parquet").option("path", sink).start()


def monthly_counts_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_rows(spark, sink, ["month"]).select("month", "n").orderBy("month")
