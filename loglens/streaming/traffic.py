"""Structured Streaming jobs over the access log as it is delivered.

The stream is the raw access-line table arriving in delivery order. Redelivered copies of a line
are identical in every column, including the delivery time ``received_at``, so keeping one copy
needs state only until the watermark on the delivery time passes: ``dropDuplicatesWithinWatermark``
keyed by ``(path, line_no)`` holds a key for the watermark delay and then forgets it. Archive
backfill rows have no delivery time and may arrive at any point; they do not move the watermark, and
their keys stay in state, which therefore holds as many keys as the archive has lines.

Every query checkpoints its progress and state; restarting it with the same checkpoint folder
resumes after the last committed micro-batch. Sinks are either Spark's exactly-once file sink or
the append-only changelog in :mod:`loglens.streaming.changelog`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from loglens.operators import access_log as al
from loglens.operators import lookup as lk
from loglens.streaming.changelog import append_batch, latest_rows, latest_snapshot, snapshot_of, write_snapshot

# Schema of the raw access-line table.
ACCESS_LINE_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
    StructField("host", StringType()),
    StructField("received_at", TimestampType()),
])

KEY = al.KEY


def line_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Stream the Parquet files of access lines that land in ``folder``, oldest first."""
    reader = spark.readStream.schema(ACCESS_LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def deduplicated(stream: DataFrame, delay: str = "1 hour") -> DataFrame:
    """One row per ``(path, line_no)``: copies share their delivery time, so state is kept only
    until the delivery-time watermark moves ``delay`` past it. Backfill rows, which have none, are
    told apart by their key alone."""
    shipped = stream.filter(F.col("received_at").isNotNull()).withWatermark("received_at", delay)
    backfill = stream.filter(F.col("received_at").isNull())
    return shipped.dropDuplicatesWithinWatermark(KEY).union(backfill.dropDuplicates(KEY))


def _writer(df: DataFrame, checkpoint: str, mode: str, trigger_once: bool):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if trigger_once else w


def start_requests_by_country(stream: DataFrame, lookup: DataFrame, checkpoint: str, sink: str,
                              available_now: bool = False, lookup_line_count: int | None = None) -> StreamingQuery:
    """Requests per lenient-lookup country, kept current as lines arrive (update-mode changelog).

    The static lookup is broadcast to the stream only when ``lookup_line_count`` (the lookup
    file's line count) is within the broadcast bound; otherwise each micro-batch joins by shuffle.
    """
    reqs = al.parse_access_log(deduplicated(stream).select(*KEY, "line")).filter("is_valid")
    matched = lk.geolocate(reqs, lookup, "inner", lookup_line_count=lookup_line_count)
    counts = matched.groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    return _writer(counts, checkpoint, "update", available_now).foreachBatch(
        lambda batch, batch_id: append_batch(batch, batch_id, sink)).start()


def requests_by_country_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_rows(spark, sink, ["country"]).select("country", "n")


def start_daily_country_counts(stream: DataFrame, lookup: DataFrame, checkpoint: str, sink: str,
                               available_now: bool = False, lookup_line_count: int | None = None) -> StreamingQuery:
    """Requests per local day and lenient-lookup country ('n/a' without one), kept current as lines arrive.

    No watermark closes a day: a late or backfilled line still counts on its own. State holds one number per day and
    country, besides the keys that :func:`deduplicated` keeps.
    """
    reqs = al.parse_access_log(deduplicated(stream).select(*KEY, "line")).filter("is_valid").select("ip", "log_date", *KEY)
    located = lk.geolocate(reqs, lookup, "left", lookup_line_count=lookup_line_count)
    counts = located.groupBy("log_date", "country").agg(F.count(F.lit(1)).alias("n"))
    return _writer(counts, checkpoint, "update", available_now).foreachBatch(
        lambda batch, batch_id: append_batch(batch, batch_id, sink)).start()


def daily_country_counts_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_rows(spark, sink, ["log_date", "country"]).select("log_date", "country", "n")


def start_requests_per_minute(stream: DataFrame, checkpoint: str, sink: str, delay: str = "10 minutes",
                              available_now: bool = False) -> StreamingQuery:
    """Requests per one-minute event-time window, with a ``delay`` watermark on the instant ``ts``.

    Copies share ``ts``, so de-duplicating within the same watermark is exact for every request
    that is counted; requests older than the watermark are dropped as late. Spark treats an event
    time equal to the watermark as late, so the delay is one millisecond (its resolution) longer than ``delay``:
    a request exactly ``delay`` older than the newest earlier one still counts.
    """
    reqs = al.parse_access_log(stream.select(*KEY, "line")).filter("is_valid").select(*KEY, "ts")
    counts = (
        reqs.withWatermark("ts", f"{delay} 1 millisecond")
        .dropDuplicatesWithinWatermark(KEY)
        .groupBy(F.window("ts", "1 minute"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("window.start").alias("window_start"), "n")
    )
    return _writer(counts, checkpoint, "update", available_now).foreachBatch(
        lambda batch, batch_id: append_batch(batch, batch_id, sink)).start()


def requests_per_minute_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_rows(spark, sink, ["window_start"]).select("window_start", "n")


def start_first_page_hits(stream: DataFrame, checkpoint: str, state: str, page: str = "Main_Page",
                          n: int = 50, available_now: bool = False) -> StreamingQuery:
    """Maintain the ``n`` earliest hits on ``page`` by (ts_iso, line).

    Each micro-batch takes its own first ``n`` distinct hits (a per-task top-n before any shuffle),
    merges them with the previous batch's table of ``n`` rows and stores the new table under its
    batch id. The state is at most ``n`` rows per batch, whatever the stream's size, and a re-run
    batch reads the same previous table and writes the same rows.
    """
    from loglens.plans.traffic import first_distinct

    hits = al.parse_access_log(stream.select(*KEY, "line")).filter(
        F.col("is_valid") & al.hit_filter(page)).select(*KEY, "ts_iso", "line")
    cols = [*KEY, "ts_iso", "line"]

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cand = first_distinct(batch, ["ts_iso", "line"], n).select(*cols)
        prev = snapshot_of(spark, state, batch_id - 1) if batch_id > 0 else None
        if prev is None and batch_id > 0:
            prev = latest_snapshot(spark, state, before=batch_id)
        if prev is not None:
            cand = cand.unionByName(prev.select(*cols))
        write_snapshot(first_distinct(cand, ["ts_iso", "line"], n).select("rank", *cols), batch_id, state)

    return _writer(hits, checkpoint, "append", available_now).foreachBatch(merge).start()


def first_page_hits_result(spark: SparkSession, state: str) -> DataFrame:
    snap = latest_snapshot(spark, state)
    if snap is None:
        return spark.createDataFrame([], "rank int, ts_iso string, line string")
    return snap.select("rank", "ts_iso", "line")


def start_quarantine_malformed(stream: DataFrame, checkpoint: str, sink: str,
                               available_now: bool = False) -> StreamingQuery:
    """Append each malformed line once to a Parquet quarantine folder (exactly-once file sink)."""
    bad = deduplicated(al.parse_access_log(stream).filter(~F.col("is_valid")).select(*al.RAW_COLUMNS))
    return _writer(bad, checkpoint, "append", available_now).format("parquet").option("path", sink).start()


def start_request_table(stream: DataFrame, checkpoint: str, sink: str, available_now: bool = False,
                        files_per_day: int = 2) -> StreamingQuery:
    """Append each valid request once to a Parquet request table partitioned by ``log_date``.

    The requests of a day are dealt over ``files_per_day`` tasks, so a micro-batch adds at most so many files to
    a day, however many tasks it has; raise it for a log whose single days are large.

    A request is written in the batch that brings it, so no empty batch follows one with data: keys behind the
    watermark leave the state with the next data instead.
    """
    reqs = al.parse_access_log(deduplicated(stream)).filter("is_valid").select(*al.REQUEST_COLUMNS)
    dealt = reqs.repartition("log_date", F.pmod(F.xxhash64(*KEY), F.lit(files_per_day)))
    writer = _writer(dealt, checkpoint, "append", available_now).format("parquet").option("path", sink).partitionBy("log_date")
    conf, empty_batches = stream.sparkSession.conf, "spark.sql.streaming.noDataMicroBatches.enabled"
    before = conf.get(empty_batches)
    conf.set(empty_batches, "false")  # a query keeps the settings it is started with
    try:
        return writer.start()
    finally:
        conf.set(empty_batches, before)


def start_visitor_sessions(stream: DataFrame, checkpoint: str, sink: str, gap: str = "30 minutes",
                           delay: str = "1 hour", available_now: bool = False) -> StreamingQuery:
    """Gap-based visitor sessions per ip with an event-time watermark; each session is appended
    to a Parquet folder once the watermark has passed its end.

    A one-microsecond extension of the gap makes a silence of exactly the gap keep the session
    open, as in the batch sessionizer. ``pages`` estimates the distinct pages of the session with a
    fixed-size HyperLogLog sketch (about 5% error), so the state per open session stays small even
    for a crawler that visits every page.
    """
    reqs = al.parse_access_log(stream.select(*KEY, "line")).filter("is_valid").select(*KEY, "ip", "ts", "page")
    sessions = (
        reqs.withWatermark("ts", delay)
        .dropDuplicatesWithinWatermark(KEY)
        .groupBy(F.session_window("ts", f"{gap} 1 microsecond"), "ip")
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            F.count(F.lit(1)).alias("n"),
            F.approx_count_distinct("page", 0.05).alias("pages"),
        )
        .select("ip", "session_start", "session_end", "n", "pages")
    )
    return _writer(sessions, checkpoint, "append", available_now).format("parquet").option("path", sink).start()


def lenient_lookup(geo_lines: DataFrame) -> DataFrame:
    """The static lookup joined to the stream."""
    return lk.load_lookup(geo_lines)
