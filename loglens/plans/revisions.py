"""Revision-dump jobs: monthly and daily record counts, rejects, and per-page / per-editor rankings.

The dump is a table of tab-separated lines ``rev_id, page_id, timestamp, contributor, title, bytes``
(with a header and dirty lines mixed in). Counts are partial aggregations keyed by month or day,
so the hot recent months cost one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.text import day_of_stamp, month_of_stamp, tsv_fields
from loglens.operators.ranking import count_by, top_n_by_count
from loglens.operators.versions import current_version, replace_version
from loglens.session import new_work_dir
from loglens.sources.lines import read_table


def with_month(records: DataFrame, index: int = 2) -> DataFrame:
    """Add ``_nf`` (field count) and ``month`` from the ``index``-th (0-based) tab-separated field
    (NULL when the line has too few fields or the field has no readable month)."""
    parts = tsv_fields(F.col("line"))
    return records.withColumn("_f", parts).withColumn("_nf", F.size("_f")).withColumn(
        "month", F.when(F.col("_nf") > index, month_of_stamp(F.get("_f", index)))
    )


def month_counts(records: DataFrame, on_error: str = "drop", index: int = 2) -> DataFrame:
    """Records per month of the third field, in month order; every readable line counts.

    ``on_error="drop"`` leaves unreadable lines out (see :func:`month_rejects`); ``"fail"`` fails
    the job on the first one, quoting it.
    """
    months = with_month(records.select("line"), index)
    if on_error == "fail":
        months = months.filter(F.when(F.col("month").isNotNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("unreadable dump line: "), F.col("line")))))
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return count_by(months.filter(F.col("month").isNotNull()), "month").orderBy("month")


def month_rejects(records: DataFrame, index: int = 2) -> DataFrame:
    """Lines the monthly count cannot read: reason 'fields' (too few fields) or 'date' (no dash)."""
    m = with_month(records, index)
    reason = F.when(F.col("_nf") <= index, F.lit("fields")).otherwise(F.lit("date"))
    return m.filter(F.col("month").isNull()).select("path", "line_no", "line", reason.alias("reason"))


def revision_rows(records: DataFrame) -> DataFrame:
    """Revision rows: six or more fields and an all-digit rev_id (repeats not yet collapsed)."""
    parts = tsv_fields(F.col("line"))
    return (
        records.select(parts.alias("_f"))
        .filter((F.size("_f") >= 6) & F.get("_f", 0).rlike("^[0-9]+$"))
        .select(
            F.get("_f", 0).alias("rev_id"),
            F.get("_f", 2).alias("timestamp"),
            F.get("_f", 3).alias("contributor"),
            F.get("_f", 4).alias("title"),
        )
    )


def _records(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "revision_lines")


def monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump records per month (yyyy-MM of the third field), in month order."""
    return month_counts(_records(spark, tables_dir))


def revision_month_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines without a readable month, with the reason."""
    return month_rejects(_records(spark, tables_dir))


def monthly_counts_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts with the running total in month order (one row per month, so the
    unpartitioned window runs over a few hundred rows)."""
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return month_counts(_records(spark, tables_dir)).withColumn("cumulative", F.sum("n").over(w))


def monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts with the previous listed month's count and the change."""
    w = Window.orderBy("month")
    counts = month_counts(_records(spark, tables_dir))
    return counts.withColumn("prev_n", F.lag("n").over(w)).withColumn("change", F.col("n") - F.col("prev_n"))


def daily_revision_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump records per day (first ten characters of a dddd-dd-dd stamp)."""
    parts = tsv_fields(F.col("line"))
    days = _records(spark, tables_dir).select(
        F.when(F.size(parts) >= 3, day_of_stamp(F.get(parts, 2))).alias("day")
    ).filter(F.col("day").isNotNull())
    return count_by(days, "day")


def top_edited_pages(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` titles with the most distinct revisions."""
    revs = revision_rows(_records(spark, tables_dir)).select("rev_id", "title").distinct()
    return top_n_by_count(count_by(revs, "title"), "title", n)


def top_editors(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` contributors with the most distinct revisions."""
    revs = revision_rows(_records(spark, tables_dir)).select("rev_id", "contributor").distinct()
    return top_n_by_count(count_by(revs, "contributor"), "contributor", n)


def active_editors_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: distinct contributors and distinct revisions."""
    revs = revision_rows(_records(spark, tables_dir)).withColumn("month", month_of_stamp(F.col("timestamp")))
    return revs.filter(F.col("month").isNotNull()).groupBy("month").agg(
        F.count_distinct("contributor").alias("editors"), F.count_distinct("rev_id").alias("revisions"))


# --------------------------------------------------------------------------------------------
# the typed revision table
# --------------------------------------------------------------------------------------------

REVISION_SCHEMA = ("rev_id bigint, page_id bigint, ts timestamp, contributor string, anonymous boolean, title string, "
                   "bytes bigint, summary string, path string, line_no bigint")
# Four groups of one to three digits, each at most 255.
_ADDRESS_PART = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
ADDRESS_PATTERN = rf"^{_ADDRESS_PART}(?:\.{_ADDRESS_PART}){{3}}\z"
_STAMP_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?: ([0-9:]{8})|T([0-9:]{8})Z)?\z"


def _whole_number(text: Column) -> Column:
    """Text of ASCII digits only as a number, NULL if it is anything else or does not fit."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def _instant(stamp: Column) -> Column:
    """A dump stamp as an instant in UTC: a date alone, or with a time after a space or between T and Z."""
    bare = F.trim(stamp)
    time = F.concat(F.regexp_extract(bare, _STAMP_PATTERN, 2), F.regexp_extract(bare, _STAMP_PATTERN, 3))
    full = F.concat(F.regexp_extract(bare, _STAMP_PATTERN, 1), F.lit(" "), F.when(time == "", "00:00:00").otherwise(time), F.lit(" +0000"))
    return F.try_to_timestamp(full, F.lit("yyyy-MM-dd HH:mm:ss Z"))


def typed_revisions(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(revisions with typed fields, raw lines that are none); repeated ``rev_id`` are not collapsed yet."""
    split = records.select("path", "line_no", "line", tsv_fields(F.col("line")).alias("_f"))
    rev_id = F.when(F.size("_f") >= 6, _whole_number(F.get("_f", 0)))
    marked = split.withColumn("rev_id", rev_id)
    revisions = marked.filter(F.col("rev_id").isNotNull()).select(
        "rev_id", _whole_number(F.get("_f", 1)).alias("page_id"), _instant(F.get("_f", 2)).alias("ts"),
        F.get("_f", 3).alias("contributor"), F.get("_f", 3).rlike(ADDRESS_PATTERN).alias("anonymous"), F.get("_f", 4).alias("title"),
        _whole_number(F.get("_f", 5)).alias("bytes"), F.get("_f", 6).alias("summary"), "path", "line_no")
    return revisions, marked.filter(F.col("rev_id").isNull()).select("path", "line_no", "line")


def first_lines(revisions: DataFrame) -> DataFrame:
    """One row per ``rev_id``: that of the smallest path, then line."""
    rest = [c for c in revisions.columns if c not in ("rev_id", "path", "line_no")]
    least = F.min(F.struct("path", "line_no", *rest)).alias("_r")
    return revisions.groupBy("rev_id").agg(least).select("rev_id", "_r.*").select(*revisions.columns)


def store_revisions(records: DataFrame, root: str) -> DataFrame:
    """Merge dump lines into the revision table at ``root`` and return it; unusable lines go beside it.

    Which line wins depends on the lines alone, so files can come in any order, again, or after a stop, and the
    table ends the same. Each merge writes a new version of the table.
    """
    spark = records.sparkSession
    revisions, rejects = typed_revisions(records)
    current = current_version(spark, root)
    if current:
        revisions = revisions.union(spark.read.schema(REVISION_SCHEMA).parquet(f"{current[1]}/revisions"))
        rejects = rejects.union(spark.read.schema("path string, line_no bigint, line string").parquet(f"{current[1]}/rejects"))

    def write(folder: str) -> None:
        first_lines(revisions).write.parquet(f"{folder}/revisions")
        rejects.distinct().write.parquet(f"{folder}/rejects")

    return spark.read.schema(REVISION_SCHEMA).parquet(f"{replace_version(spark, root, write)}/revisions")


def stored_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Dump lines that the table at ``root`` could not take, with their file and line."""
    current = current_version(spark, root)
    if current is None:
        raise FileNotFoundError(f"no revision table at {root}")
    return spark.read.parquet(f"{current[1]}/rejects")


def ingest_revision_dump(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The dump as a typed table, one row per revision."""
    return store_revisions(_records(spark, tables_dir), root or new_work_dir(spark, "revisions"))


def wiki_size_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages and their total text size at the end of every month."""
    return size_by_month(first_lines(typed_revisions(_records(spark, tables_dir))[0]))


def size_by_month(revisions: DataFrame) -> DataFrame:
    """Per UTC month from the first revision's to the last's: ``new_pages``, ``pages`` so far and ``total_bytes``.

    Each page is reduced to its last revision of each month it was edited in, and those to the change since the
    edited month before. A total is the running sum of all changes, so no page appears in months without edits.
    """
    usable = revisions.filter(F.col("page_id").isNotNull() & F.col("ts").isNotNull() & F.col("bytes").isNotNull())
    month = F.date_trunc("month", F.to_utc_timestamp("ts", F.current_timezone())).cast("date")
    last = usable.groupBy("page_id", month.alias("month")).agg(F.max(F.struct("ts", "rev_id", "bytes")).alias("last"))
    before = F.lag("last.bytes").over(Window.partitionBy("page_id").orderBy("month"))
    changes = last.select("month", before.isNull().alias("is_new"), (F.col("last.bytes") - F.coalesce(before, F.lit(0))).alias("change"))
    per_month = changes.groupBy("month").agg(F.count_if("is_new").alias("new_pages"), F.sum("change").alias("change"))
    every_month = per_month.agg(F.min("month").alias("a"), F.max("month").alias("b")).filter("a is not null").select(
        F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per month
    filled = every_month.join(per_month, "month", "left").select(
        "month", F.coalesce("new_pages", F.lit(0)).alias("new_pages"), F.coalesce("change", F.lit(0)).alias("change"))
    return filled.select(F.date_format("month", "yyyy-MM").alias("month"), "new_pages", F.sum("new_pages").over(so_far).alias("pages"),
                         F.sum("change").over(so_far).alias("total_bytes"))
