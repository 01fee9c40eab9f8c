"""Books as paragraphs: raw lines without the archive's notices, joined and numbered, each with its chapter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators.versions import replace_version
from loglens.session import new_work_dir
from loglens.sources.lines import read_table

BODY_STARTS, BODY_ENDS = "*** START OF", "*** END OF"
HEADING_PATTERN = r"^CHAPTER ([0-9]+)\z"
PARAGRAPH_SCHEMA = "path string, paragraph_no bigint, chapter string, first_line bigint, last_line bigint, text string"
# Line numbers that one task goes through in order.
LINES_PER_BLOCK = 1 << 16

_SPACES = r"\p{IsWhite_Space}+"


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, rf"^{_SPACES}|{_SPACES}\z", "")


def body_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, text`` (trimmed) after a book's first start notice and before the next end notice; a missing notice
    leaves nothing out."""
    trimmed = lines.select("path", "line_no", _trimmed(F.col("text")).alias("text"))
    notices = trimmed.filter(F.col("text").startswith(BODY_STARTS) | F.col("text").startswith(BODY_ENDS))
    start = notices.groupBy("path").agg(F.min(F.when(F.col("text").startswith(BODY_STARTS), F.col("line_no"))).alias("start"))
    after = F.col("text").startswith(BODY_ENDS) & (F.col("start").isNull() | (F.col("line_no") > F.col("start")))
    # One row for each book with a notice.
    bounds = notices.join(start, "path").groupBy("path", "start").agg(F.min(F.when(after, F.col("line_no"))).alias("end"))
    inside = (F.col("start").isNull() | (F.col("line_no") > F.col("start"))) & (F.col("end").isNull() | (F.col("line_no") < F.col("end")))
    return trimmed.join(bounds, "path", "left").filter(inside).select("path", "line_no", "text")


def paragraphs(lines: DataFrame, block: int = LINES_PER_BLOCK) -> DataFrame:
    """One row per paragraph of ``path, line_no, text``: unbroken lines that are neither empty nor chapter headings.

    Books are cut into blocks of lines, so that a long one keeps many tasks busy. A block counts its paragraphs by
    itself; what came before it (paragraphs so far, last heading, whether one is still open) is added from one row
    for each block. Text of a paragraph is put together in one task.
    """
    heading = F.regexp_extract("text", HEADING_PATTERN, 1)
    marked = body_lines(lines).select("path", "line_no", "text", F.floor(F.col("line_no") / block).alias("b"),
                                      F.when(heading != "", heading).alias("heading"), ((F.col("text") != "") & (heading == "")).alias("inside"))
    order = Window.partitionBy("path", "b").orderBy("line_no")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begins = F.col("inside") & ~F.coalesce(F.lag("inside").over(order), F.lit(False))
    counted = marked.withColumn("begins", begins.cast("long")).select(
        "*", F.sum("begins").over(so_far).alias("k"), F.last("heading", ignorenulls=True).over(so_far).alias("own_chapter"))

    blocks = marked.withColumn("begins", begins.cast("long")).groupBy("path", "b").agg(
        F.sum("begins").alias("n"), F.min(F.struct("line_no", "inside"))["inside"].alias("opens"),
        F.max(F.struct("line_no", "inside"))["inside"].alias("stays_open"),
        F.max(F.when(F.col("heading").isNotNull(), F.struct("line_no", "heading")))["heading"].alias("last_heading"))
    in_book = Window.partitionBy("path").orderBy("b")
    before = in_book.rowsBetween(Window.unboundedPreceding, -1)
    # A paragraph that runs on into the next block was counted there as well.
    runs_on = (F.col("opens") & F.coalesce(F.lag("stays_open").over(in_book), F.lit(False))).cast("long")
    known = blocks.withColumn("runs_on", runs_on).select(
        "path", "b", (F.coalesce(F.sum(F.col("n") - F.col("runs_on")).over(before), F.lit(0)) - F.col("runs_on")).alias("earlier"),
        F.last("last_heading", ignorenulls=True).over(before).alias("chapter_before"))
    placed = counted.filter("inside").join(known, ["path", "b"]).select(
        "path", (F.col("earlier") + F.col("k")).alias("paragraph_no"), F.coalesce("own_chapter", "chapter_before").alias("chapter"),
        "line_no", F.regexp_replace("text", _SPACES, " ").alias("text"))
    whole = placed.groupBy("path", "paragraph_no").agg(
        F.max("chapter").alias("chapter"), F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"),
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("lines"))
    return whole.select("path", "paragraph_no", "chapter", "first_line", "last_line", F.array_join("lines.text", " ").alias("text"))


def ingest_book_corpus(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The books as a stored table of paragraphs. A run replaces the table at ``root`` once it is complete."""
    lines = read_table(spark, tables_dir, "book_lines")
    folder = replace_version(spark, root or new_work_dir(spark, "paragraphs"), paragraphs(lines).write.parquet)
    return spark.read.schema(PARAGRAPH_SCHEMA).parquet(folder)
