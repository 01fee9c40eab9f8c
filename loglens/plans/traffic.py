"""Web-log jobs: parsing, geolocation, counts and rankings over the access log.

Each job comes in two forms: a function over DataFrames (``logs`` is the raw access-line table,
``geo`` the raw lookup-line table), and a function of ``(spark, tables_dir)`` with the job's own
name that reads the Parquet line tables from a folder and returns the result.

Plan shape shared by the jobs: one scan of the log with every parsed field computed by one regular
expression per line, filters applied before any shuffle, the lookup broadcast behind a size bound,
and one de-duplicating shuffle on ``(path, line_no)`` carrying only the fields the job needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.logline import digits_to_long, referrer_host, search_term, title_after_prefix
from loglens.operators import access_log as al
from loglens.operators import lookup as lk
from loglens.operators.ranking import count_by, sort_by_count, top_n_by_count
from loglens.sources.lines import read_table

MAIN_PAGE = "Main_Page"
KEY = al.KEY
# Log lines that a task groups in memory at once, where a job deals them out by the log's size.
LINES_PER_TASK = 100_000


# --------------------------------------------------------------------------------------------
# building blocks
# --------------------------------------------------------------------------------------------

def valid_lines(logs: DataFrame, *fields: str, where: Column | None = None, on_error: str = "drop") -> DataFrame:
    """Valid parsed lines with ``(path, line_no)`` and ``fields``; copies NOT yet collapsed.

    ``where`` is applied before any shuffle; it may use parsed fields. ``on_error="drop"`` skips
    malformed lines; ``"fail"`` fails the job on the first one, quoting it, before ``where`` can
    discard it.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    raw = [c for c in al.RAW_COLUMNS if c in fields or c in KEY or c == "line"]
    parsed = al.parse_access_log(logs.select(*raw), on_error="fail" if on_error == "fail" else "keep")
    cond = F.col("is_valid") if where is None else (F.col("is_valid") & where)
    return parsed.filter(cond).select(*KEY, *[f for f in fields if f not in KEY])


def tasks_for(logs: DataFrame) -> int:
    """How many tasks the raw table ``logs`` needs so that none groups more than about ``LINES_PER_TASK`` lines."""
    return max(1, -(-logs.count() // LINES_PER_TASK))


def distinct_requests(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Collapse redelivered copies: one row per ``(path, line_no)``.

    Copies are identical in every column, so every column derived from them is too; a hash
    ``distinct`` over the key and the derived columns is exact and needs no per-row buffers.
    With ``tasks`` (see :func:`tasks_for`) the lines are dealt over so many first: the memory of a task then does
    not grow with the log, neither here nor in a grouping that follows.
    """
    return (df.repartition(tasks, *KEY) if tasks else df).distinct()


def first_distinct(df: DataFrame, order: list[str], n: int, partition: list[str] | None = None) -> DataFrame:
    """The ``n`` smallest distinct requests by ``order`` (per ``partition`` group), ranked 1..n.

    Copies of one ``(path, line_no)`` share a ``dense_rank``; Spark evaluates the ``<= n`` filter
    inside each task before the shuffle, so at most n distinct requests per task (per group) move.
    The copies left among those few rows are then collapsed.
    """
    part = partition or []
    w = Window.partitionBy(*part).orderBy(*[F.col(c) for c in order + KEY])
    limited = df.withColumn("_dr", F.dense_rank().over(w)).filter(F.col("_dr") <= n)
    deduped = limited.distinct()
    ranked = Window.partitionBy(*part).orderBy(*[F.col(c) for c in order + KEY])
    return deduped.withColumn("rank", F.row_number().over(ranked).cast("int")).drop("_dr")


def lookup_bound(geo: DataFrame) -> int:
    """Line count of the lookup file: an upper bound on the loaded lookup's row count."""
    return geo.count()


def _lookup(geo: DataFrame, strict: bool) -> DataFrame:
    return lk.load_lookup_strict(geo) if strict else lk.load_lookup(geo)


# --------------------------------------------------------------------------------------------
# jobs over DataFrames
# --------------------------------------------------------------------------------------------

def geolocated(logs: DataFrame, geo: DataFrame, lookup_rows: int | None = None, *fields: str,
               on_error: str = "drop") -> DataFrame:
    """Every request with ``country``: the lenient lookup's value, or 'n/a' when unknown.
    ``on_error`` as in :func:`valid_lines`."""
    reqs = distinct_requests(valid_lines(logs, "ip", *fields, on_error=on_error))
    return lk.geolocate(reqs, _lookup(geo, False), "left", lookup_line_count=lookup_rows)


def country_counts(logs: DataFrame, geo: DataFrame, lookup_rows: int | None = None, on_error: str = "drop") -> DataFrame:
    """Requests per matched country (lenient lookup); unmatched requests are left out."""
    matched = lk.geolocate(valid_lines(logs, "ip", on_error=on_error), _lookup(geo, False), "inner",
                           lookup_line_count=lookup_rows)
    return count_by(distinct_requests(matched.select(*KEY, "country")), "country")


def main_page_hits_with_country(logs: DataFrame, geo: DataFrame, page: str, lookup_rows: int | None,
                                *fields: str, on_error: str = "drop") -> DataFrame:
    """Hits on ``page`` whose ip has a strict lookup row, with its country (copies not collapsed)."""
    hits = valid_lines(logs, "ip", *fields, where=al.hit_filter(page), on_error=on_error)
    return lk.geolocate(hits, _lookup(geo, True), "inner", lookup_line_count=lookup_rows)


def page_hits_per_country(logs: DataFrame, geo: DataFrame, page: str = MAIN_PAGE,
                          lookup_rows: int | None = None, order: str = "numeric", on_error: str = "drop") -> DataFrame:
    """Hits on ``page`` per strict-lookup country, ranked ascending by (n, country)."""
    hits = main_page_hits_with_country(logs, geo, page, lookup_rows, on_error=on_error)
    counts = count_by(distinct_requests(hits.select(*KEY, "country")), "country")
    return sort_by_count(counts, "country", order=order).select("rank", "country", "n")


def audit(logs: DataFrame, geo: DataFrame, lookup_rows: int | None = None) -> DataFrame:
    """One row: lookup_rows, log_lines, valid_rows, unmatched_rows of the log-to-lookup join.

    Both inputs are reduced to one-row aggregates and combined by a union and a sum.
    """
    parsed = al.parse_access_log(logs.select(*KEY, "line")).select(*KEY, "ip", "is_valid").distinct()
    hits = lk.load_lookup(geo).select("ip", F.lit("hit").alias("country"))
    joined = lk.geolocate(parsed, hits, "left", default="", lookup_line_count=lookup_rows).withColumn(
        "_hit", F.when(F.col("country") == "hit", F.lit(True)))
    log_side = joined.agg(
        F.lit(0).cast("bigint").alias("lookup_rows"),
        F.count(F.lit(1)).alias("log_lines"),
        F.count_if(F.col("is_valid")).alias("valid_rows"),
        F.count_if(F.col("is_valid") & F.col("_hit").isNull()).alias("unmatched_rows"),
    )
    geo_side = geo.agg(
        F.count(F.lit(1)).alias("lookup_rows"),
        F.lit(0).cast("bigint").alias("log_lines"),
        F.lit(0).cast("bigint").alias("valid_rows"),
        F.lit(0).cast("bigint").alias("unmatched_rows"),
    )
    both = log_side.unionByName(geo_side)
    return both.agg(*[F.sum(c).cast("bigint").alias(c) for c in ["lookup_rows", "log_lines", "valid_rows", "unmatched_rows"]])


def sessionize_requests(logs: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    from loglens.operators.sessions import sessions
    reqs = distinct_requests(valid_lines(logs, "ip", "ts", "page"))
    return sessions(reqs, "ip", "ts", gap_seconds=gap_seconds, distinct_col="page")


# --------------------------------------------------------------------------------------------
# jobs over a folder of tables, one per query name
# --------------------------------------------------------------------------------------------

def _logs(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "access_lines")


def _geo(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "geo_lines")


def _logs_geo(spark: SparkSession, d: str) -> tuple[DataFrame, DataFrame, int]:
    geo = _geo(spark, d)
    return _logs(spark, d), geo, lookup_bound(geo)


def ingest_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request table: one row per valid (path, line_no) with every parsed field."""
    return al.request_table(_logs(spark, tables_dir))


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed log line, once per (path, line_no), raw columns only."""
    return al.malformed_lines(_logs(spark, tables_dir))


def geolocate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with its lenient-lookup country or 'n/a'."""
    logs, geo, bound = _logs_geo(spark, tables_dir)
    return geolocated(logs, geo, bound, "line").select("path", "line_no", "ip", "country", "line")


def require_well_formed_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As geolocate_requests, but the job fails, quoting a line, if any log line is malformed."""
    logs, geo, bound = _logs_geo(spark, tables_dir)
    reqs = distinct_requests(valid_lines(logs, "ip", "line", on_error="fail"))
    return lk.geolocate(reqs, lk.load_lookup(geo), "left", lookup_line_count=bound).select(
        "path", "line_no", "ip", "country", "line")


def requests_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per matched country (lenient lookup), counting requests, not visitors."""
    return country_counts(*_logs_geo(spark, tables_dir))


def top_countries(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` countries with the most requests; ties go to the greater country."""
    return top_n_by_count(country_counts(*_logs_geo(spark, tables_dir)), "country", n)


def earliest_page_hits(logs: DataFrame, page: str = MAIN_PAGE, n: int = 50, on_error: str = "drop") -> DataFrame:
    """The ``n`` earliest hits on ``page`` by (ts_iso, line) compared as text, ranked 1..n."""
    hits = valid_lines(logs, "ts_iso", "line", where=al.hit_filter(page), on_error=on_error)
    return first_distinct(hits, ["ts_iso", "line"], n).select("rank", "ts_iso", "line")


def earliest_geolocated_hits(logs: DataFrame, geo: DataFrame, page: str = MAIN_PAGE, n: int = 50,
                             lookup_rows: int | None = None, on_error: str = "drop") -> DataFrame:
    """The ``n`` earliest hits on ``page`` whose ip has a strict-lookup country, by
    (ts_iso, country, line); the join comes before the limit."""
    hits = main_page_hits_with_country(logs, geo, page, lookup_rows, "ts_iso", "line", on_error=on_error)
    return first_distinct(hits, ["ts_iso", "country", "line"], n).select("rank", "ts_iso", "country", "line")


def first_page_hits(spark: SparkSession, tables_dir: str, page: str = MAIN_PAGE, n: int = 50) -> DataFrame:
    """The ``n`` earliest hits on ``page`` by (ts_iso, line) compared as text."""
    return earliest_page_hits(_logs(spark, tables_dir), page, n)


def first_geolocated_hits(spark: SparkSession, tables_dir: str, page: str = MAIN_PAGE, n: int = 50) -> DataFrame:
    """The ``n`` earliest hits on ``page`` that have a strict-lookup country; join before limit."""
    logs, geo, bound = _logs_geo(spark, tables_dir)
    return earliest_geolocated_hits(logs, geo, page, n, bound)


def earliest_hits_per_country(spark: SparkSession, tables_dir: str, page: str = MAIN_PAGE, n: int = 50) -> DataFrame:
    """Per strict-lookup country, the ``n`` earliest hits on ``page`` by (ts_iso, line)."""
    logs, geo, bound = _logs_geo(spark, tables_dir)
    hits = main_page_hits_with_country(logs, geo, page, bound, "ts_iso", "line")
    return first_distinct(hits, ["ts_iso", "line"], n, partition=["country"]).select(
        "country", "rank", "ts_iso", "line")


def page_hits_by_country(spark: SparkSession, tables_dir: str, page: str = MAIN_PAGE) -> DataFrame:
    """Hits on ``page`` per strict-lookup country, ranked ascending by (n, country)."""
    logs, geo, bound = _logs_geo(spark, tables_dir)
    return page_hits_per_country(logs, geo, page, bound, order="numeric")


def page_hits_by_country_text_order(spark: SparkSession, tables_dir: str, page: str = MAIN_PAGE) -> DataFrame:
    """As page_hits_by_country, ranked by the count's decimal text, then country."""
    logs, geo, bound = _logs_geo(spark, tables_dir)
    return page_hits_per_country(logs, geo, page, bound, order="text")


def geolocated_preview(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` geolocated requests with the smallest (ip, line) pairs."""
    logs, geo, bound = _logs_geo(spark, tables_dir)
    lines = valid_lines(logs, "ip", "line")
    located = lk.geolocate(lines, lk.load_lookup(geo), "left", lookup_line_count=bound)
    return first_distinct(located, ["ip", "line"], n).select("rank", "ip", "country", "line")


def unmatched_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose ip has no lenient lookup row."""
    logs, geo, bound = _logs_geo(spark, tables_dir)
    lines = valid_lines(logs, "ip", "line")
    missing = lk.geolocate(lines, lk.load_lookup(geo), "left_anti", lookup_line_count=bound)
    return distinct_requests(missing).select("path", "line_no", "ip", "line")


def join_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of join sizes: lookup_rows, log_lines, valid_rows, unmatched_rows."""
    return audit(*_logs_geo(spark, tables_dir))


def requests_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per HTTP status."""
    reqs = distinct_requests(valid_lines(_logs(spark, tables_dir), "status"))
    return count_by(reqs, "status")


def requests_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per local calendar day (the line's own offset)."""
    reqs = distinct_requests(valid_lines(_logs(spark, tables_dir), "log_date"))
    return count_by(reqs, "log_date")


def page_hits_by_day(spark: SparkSession, tables_dir: str, page: str = MAIN_PAGE) -> DataFrame:
    """Daily hits on ``page`` (local date)."""
    hits = valid_lines(_logs(spark, tables_dir), "log_date", where=al.hit_filter(page))
    return count_by(distinct_requests(hits), "log_date")


def hits_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per local hour of day (0-23)."""
    reqs = distinct_requests(valid_lines(_logs(spark, tables_dir), "log_time"))
    return count_by(reqs.select(F.substring("log_time", 1, 2).cast("int").alias("hour")), "hour")


def requests_by_country_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per (country, local month); country as in geolocate_requests."""
    logs, geo, bound = _logs_geo(spark, tables_dir)
    located = geolocated(logs, geo, bound, "log_date")
    return count_by(located.select("country", F.date_format("log_date", "yyyy-MM").alias("month")), "country", "month")


def distinct_visitors_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: distinct client addresses and requests."""
    logs, geo, bound = _logs_geo(spark, tables_dir)
    located = geolocated(logs, geo, bound)
    return located.groupBy("country").agg(
        F.count_distinct("ip").alias("visitors"), F.count(F.lit(1)).alias("n"))


def approx_distinct_visitors_by_country(spark: SparkSession, tables_dir: str, buckets: int = 64) -> DataFrame:
    """Per country: estimated distinct addresses and the exact request count.

    HyperLogLog++ sketches over ``buckets`` hash buckets of the address are summed per country
    (relative error 0.02 per bucket, about 0.25% for the sum); sketches merge across tasks, so no
    per-ip shuffle is needed.
    """
    from loglens.operators.ranking import approx_distinct_by

    logs, geo, bound = _logs_geo(spark, tables_dir)
    located = geolocated(logs, geo, bound)
    return approx_distinct_by(located, ["country"], "ip", buckets=buckets, rsd=0.02, name="visitors").select(
        "country", "visitors", "n")


def top_pages(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most requested pages (NULL pages left out)."""
    reqs = distinct_requests(valid_lines(_logs(spark, tables_dir), "page", where=F.col("page").isNotNull()))
    return top_n_by_count(count_by(reqs, "page"), "page", n)


def approx_top_pages(spark: SparkSession, tables_dir: str, max_rows: int = 100) -> DataFrame:
    """Heaviest pages: every page above 1% of page requests, at most ``max_rows`` rows.

    Counting per page is a partially-aggregated count, so hot pages cost one row per task; the
    count is exact, which meets any error bound, and at most 99 pages can each hold over 1%.
    """
    reqs = distinct_requests(valid_lines(_logs(spark, tables_dir), "page", where=F.col("page").isNotNull()))
    return count_by(reqs, "page").orderBy(F.col("n").desc(), F.col("page").desc()).limit(max_rows)


def top_pages_per_country(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Per country (as in geolocate_requests), the ``n`` most requested pages."""
    logs, geo, bound = _logs_geo(spark, tables_dir)
    lines = valid_lines(logs, "ip", "page", where=F.col("page").isNotNull())
    located = lk.geolocate(lines, lk.load_lookup(geo), "left", lookup_line_count=bound)
    counts = count_by(distinct_requests(located.select(*KEY, "country", "page")), "country", "page")
    w = Window.partitionBy("country").orderBy(F.col("n").desc(), F.col("page").desc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n).select(
        "country", "rank", "page", "n")


def top_ips(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The ``n`` busiest client addresses."""
    reqs = distinct_requests(valid_lines(_logs(spark, tables_dir), "ip"))
    return top_n_by_count(count_by(reqs, "ip"), "ip", n)


def top_unmatched_ips(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The ``n`` busiest client addresses missing from the lenient lookup."""
    logs, geo, bound = _logs_geo(spark, tables_dir)
    missing = lk.geolocate(valid_lines(logs, "ip"), lk.load_lookup(geo), "left_anti", lookup_line_count=bound)
    return top_n_by_count(count_by(distinct_requests(missing), "ip"), "ip", n)


def page_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: earliest instant, smallest local ISO stamp, and request count."""
    reqs = distinct_requests(valid_lines(_logs(spark, tables_dir), "page", "ts", "ts_iso",
                                         where=F.col("page").isNotNull()))
    return reqs.groupBy("page").agg(
        F.min("ts").alias("first_ts"), F.min("ts_iso").alias("first_ts_iso"), F.count(F.lit(1)).alias("n"))


def error_rate_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: requests, those with status >= 400, and their share."""
    reqs = distinct_requests(valid_lines(_logs(spark, tables_dir), "page", "status",
                                         where=F.col("page").isNotNull()))
    agg = reqs.groupBy("page").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") >= 400).alias("n_error"))
    return agg.withColumn("error_rate", F.col("n_error").cast("double") / F.col("n"))


def bytes_served_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: requests and the sum of all-digit byte counts."""
    reqs = distinct_requests(valid_lines(_logs(spark, tables_dir), "page", "byte_token",
                                         where=F.col("page").isNotNull()))
    return reqs.groupBy("page").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(digits_to_long(F.col("byte_token"))), F.lit(0)).cast("bigint").alias("bytes"))


def response_size_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per status: exact count and approximate 50/90/99th percentiles of all-digit byte counts.

    ``percentile_approx`` keeps a mergeable quantile summary per task (rank error 1/accuracy).
    """
    reqs = distinct_requests(valid_lines(_logs(spark, tables_dir), "status", "byte_token",
                                         where=F.col("byte_token").rlike("^[0-9]+$")))
    q = F.percentile_approx(digits_to_long(F.col("byte_token")), [0.5, 0.9, 0.99], accuracy)
    return reqs.groupBy("status").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "status", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def top_referrer_hosts(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` hosts referring the most requests."""
    host = referrer_host(F.col("referrer"))
    lines = valid_lines(_logs(spark, tables_dir), "referrer", where=host.isNotNull())
    hosts = distinct_requests(lines.select(*KEY, host.alias("referrer_host")))
    return top_n_by_count(count_by(hosts, "referrer_host"), "referrer_host", n)


def referral_edges(logs: DataFrame) -> DataFrame:
    """Page-to-page moves: (src_page from the referrer, dst_page) with request counts."""
    src = title_after_prefix(F.col("referrer"))
    lines = valid_lines(logs, "referrer", "page", where=src.isNotNull() & F.col("page").isNotNull())
    edges = distinct_requests(lines.select(*KEY, src.alias("src_page"), F.col("page").alias("dst_page")))
    return count_by(edges, "src_page", "dst_page")


def internal_referral_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose referrer is a wiki page, counted per (src_page, dst_page)."""
    return referral_edges(_logs(spark, tables_dir))


def top_user_agents(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent agent strings (NULL agents are one group, lowest in ties)."""
    reqs = distinct_requests(valid_lines(_logs(spark, tables_dir), "agent"))
    return top_n_by_count(count_by(reqs, "agent"), "agent", n)


def top_search_terms(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent on-site search terms."""
    lines = valid_lines(_logs(spark, tables_dir), "url", where=F.instr(F.col("url"), "search=") > 0)
    terms = distinct_requests(lines.select(*KEY, search_term(F.col("url")).alias("term")))
    return top_n_by_count(count_by(terms, "term"), "term", n)


def duplicate_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(path, line_no) delivered more than once, valid or not, with the copy count.

    Copies are identical, so grouping on the line as well gives the same groups while keeping the
    aggregation hash-based (no per-group string buffer).
    """
    logs = _logs(spark, tables_dir)
    return (logs.groupBy(*KEY, "line").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1).select("path", "line_no", "line", "copies"))


def late_arrivals(spark: SparkSession, tables_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Requests delivered more than ``threshold_seconds`` after their logged instant."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    lines = valid_lines(_logs(spark, tables_dir), "ts", "received_at",
                        where=F.col("received_at").isNotNull() & (delay_us > threshold_seconds * 1_000_000))
    return distinct_requests(lines).select(
        "path", "line_no", "ts", "received_at",
        F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_seconds"))


def requests_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web server (NULL for backfill): distinct lines, valid and invalid ones."""
    logs = _logs(spark, tables_dir)
    lines = al.parse_access_log(logs.select(*KEY, "line", "host")).select(*KEY, "host", "is_valid").distinct()
    return lines.groupBy("host").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_valid").alias("valid"),
        F.count_if(~F.col("is_valid")).alias("invalid"))


def visitor_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Per ip, visits separated by more than ``gap_seconds`` of silence."""
    return sessionize_requests(_logs(spark, tables_dir), gap_seconds).select(
        "ip", "session_start", "session_end", "n", "pages")


def session_stats_by_country(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Per country: sessions, mean requests per session and mean session length in seconds."""
    logs, geo, bound = _logs_geo(spark, tables_dir)
    sess = sessionize_requests(logs, gap_seconds)
    located = lk.geolocate(sess, lk.load_lookup(geo), "left", lookup_line_count=bound)
    length = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000
    return located.groupBy("country").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(F.col("n").cast("double")).alias("avg_requests"),
        F.avg(length.cast("double")).alias("avg_seconds"))


def export_kv_text(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write requests_by_country as key/value text lines and return the lines read back."""
    from loglens.session import new_work_dir
    from loglens.sources.kv_text import read_kv_text, write_kv_text
    out = output_dir or new_work_dir(spark, "export_kv_text")
    write_kv_text(requests_by_country(spark, tables_dir), out, "country", ["n"])
    return read_kv_text(spark, out)


def route_mixed_input(spark: SparkSession, tables_dir: str, marker: str = "to_country") -> DataFrame:
    """Rows of the log and lookup tables read together, each tagged 'lookup' or 'log' by path."""
    from loglens.sources.lines import label_by_source, union_inputs
    cols = ["path", "line_no", "line"]
    mixed = union_inputs(_logs(spark, tables_dir).select(*cols), _geo(spark, tables_dir).select(*cols))
    return label_by_source(mixed, marker)


def load_geo_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lenient lookup: one country per ip."""
    return lk.load_lookup(_geo(spark, tables_dir))


def load_geo_lookup_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict lookup: clean two-field lines only, one country per ip."""
    return lk.load_lookup_strict(_geo(spark, tables_dir))


def geo_lookup_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup lines the strict loader drops, with the reason."""
    return lk.lookup_rejects(_geo(spark, tables_dir))


def geo_lookup_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses the lookup maps to several countries, with the country kept."""
    return lk.lookup_conflicts(_geo(spark, tables_dir))



def referral_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of wiki pages over the weighted page-to-page referral graph."""
    from loglens.operators.graph import pagerank
    from loglens.session import ensure_rdd_checkpoint_dir
    ensure_rdd_checkpoint_dir(spark)
    edges = referral_edges(_logs(spark, tables_dir)).checkpoint()
    ranks = pagerank(edges, "src_page", "dst_page", weight="n")
    return ranks.select(F.col("node").alias("page"), "pagerank")


def referral_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected clusters of the referral graph, each page labelled by its smallest page."""
    from loglens.operators.graph import connected_components
    from loglens.session import ensure_rdd_checkpoint_dir
    ensure_rdd_checkpoint_dir(spark)
    edges = referral_edges(_logs(spark, tables_dir)).checkpoint()
    comps = connected_components(edges, "src_page", "dst_page")
    return comps.select(F.col("node").alias("page"), "component")


BACKFILL_BATCH = "backfill"


def daily_country_counts_incremental(spark: SparkSession, tables_dir: str, root: str | None = None,
                                     merges: int = 8) -> DataFrame:
    """Requests per (local day, country), kept in a stored table merged delivery batch by batch.

    A delivery batch is one UTC day of ``received_at``; backfill rows (no delivery time) are the
    last batch. A backlog is merged in at most ``merges`` groups of consecutive days; each merge
    counts only requests not stored yet, so copies that span batches count once, a re-run resumes
    after the last committed batch, and lines that reach a merged day later are added by the next
    run. ``root`` is the stored table's folder (a new one under the checkpoint root by default).
    """
    from loglens.session import new_work_dir

    logs, geo, bound = _logs_geo(spark, tables_dir)
    store = root or new_work_dir(spark, "daily_country_counts")
    return merged_daily_counts(logs, geo, bound, store, merges)


def merged_daily_counts(logs: DataFrame, geo: DataFrame, lookup_rows: int | None, root: str, merges: int) -> DataFrame:
    """Bring the table stored at ``root`` up to date with ``logs`` and return it."""
    import datetime as dt
    import math

    from loglens.operators.incremental import run_incremental

    spark, lookup = logs.sparkSession, lk.load_lookup(geo)
    per_day = logs.groupBy(F.to_date("received_at").alias("day")).count().orderBy(F.col("day").asc_nulls_last())
    batches = {r.day.isoformat() if r.day else BACKFILL_BATCH: r["count"] for r in per_day.collect()}

    def requests_of(group):
        cond = F.lit(False)
        dated = [dt.date.fromisoformat(b) for b in group if b != BACKFILL_BATCH]
        if dated:
            lo = dt.datetime.combine(min(dated), dt.time())
            hi = dt.datetime.combine(max(dated) + dt.timedelta(days=1), dt.time())
            cond = cond | ((F.col("received_at") >= F.lit(lo)) & (F.col("received_at") < F.lit(hi))
                           & F.to_date("received_at").isin(dated))
        if BACKFILL_BATCH in group:
            cond = cond | F.col("received_at").isNull()
        lines = valid_lines(logs.filter(cond), "ip", "log_date")
        located = lk.geolocate(lines, lookup, "left", lookup_line_count=lookup_rows)
        return distinct_requests(located.select(*KEY, "log_date", "country"))

    per_merge = max(1, math.ceil(len(batches) / max(1, merges)))
    return run_incremental(spark, root, batches, requests_of, per_merge)


# Agent text that marks a self-declared crawler (case-insensitive).
CRAWLER_AGENT_PATTERN = "(?i)(bot|crawler|spider|slurp)"


def crawler_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local day: requests, requests whose agent names itself a crawler (bot, crawler, spider
    or slurp, any case), and their share. Absent agents count as not crawling."""
    crawler = F.coalesce(F.col("agent").rlike(CRAWLER_AGENT_PATTERN), F.lit(False))
    lines = valid_lines(_logs(spark, tables_dir), "log_date", "agent")
    reqs = distinct_requests(lines.select(*KEY, "log_date", crawler.alias("crawler")))
    agg = reqs.groupBy("log_date").agg(F.count(F.lit(1)).alias("n"), F.count_if("crawler").alias("n_crawler"))
    return agg.withColumn("crawler_share", F.col("n_crawler").cast("double") / F.col("n"))


def page_edit_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wiki page: revisions in the dump and hits in the log, side by side.

    Dump titles use spaces and URL titles underscores, so a dump title is matched to the page
    with its spaces written as underscores. Revisions count distinct rev_id; hits count requests.
    Pages present on one side only have 0 on the other. Both sides are aggregated before the
    (full outer) join, so the join moves one row per page and side.
    """
    from loglens.plans.revisions import _records, revision_rows

    revs = revision_rows(_records(spark, tables_dir)).select(
        "rev_id", F.translate("title", " ", "_").alias("page")).distinct()
    edits = revs.groupBy("page").agg(F.count(F.lit(1)).alias("revisions"))
    hits = count_by(distinct_requests(valid_lines(_logs(spark, tables_dir), "page",
                                                  where=F.col("page").isNotNull())), "page", name="hits")
    return edits.join(hits, "page", "full").select(
        "page", F.coalesce("revisions", F.lit(0)).alias("revisions"), F.coalesce("hits", F.lit(0)).alias("hits"))


def referrer_search_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search words that brought visitors to each page: the ``q`` parameter of the referrer URL
    (after ``?q=`` or ``&q=``, up to the next ``&``), '+' read as a space, lower-cased, split on
    spaces; percent escapes stay as written. One row per (page, keyword) with n requests; requests
    with no page are left out."""
    has_q = F.col("referrer").rlike("[?&]q=")
    query = F.lower(F.translate(F.regexp_extract("referrer", "[?&]q=([^&]*)", 1), "+", " "))
    lines = valid_lines(_logs(spark, tables_dir), "referrer", "page", where=has_q & F.col("page").isNotNull())
    reqs = distinct_requests(lines.select(*KEY, "page", query.alias("query")))
    words = reqs.select("page", F.explode(F.split("query", " ", -1)).alias("keyword")).filter(F.col("keyword") != "")
    return count_by(words, "page", "keyword")
