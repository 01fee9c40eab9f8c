"""Line-table sources: the Parquet line tables, raw text files with exact line numbers, and routing.

Every input is a table of text lines ``(path, line_no, line)``: the file a line came from, its
1-based position in that file and its text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# Schemas of the line tables, so reading them needs no footer-inspection job.
LINE_TABLE_SCHEMAS = {
    "access_lines": "path string, line_no bigint, line string, host string, received_at timestamp",
    "geo_lines": "path string, line_no bigint, line string",
    "revision_lines": "path string, line_no bigint, line string",
    "book_lines": "path string, line_no bigint, text string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a tables folder (``<tables_dir>/<name>.parquet``)."""
    reader = spark.read
    if name in LINE_TABLE_SCHEMAS:
        reader = reader.schema(LINE_TABLE_SCHEMAS[name])
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_text_lines(
    spark: SparkSession, paths: str | Sequence[str], line_col: str = "line", keep_cr: bool = True
) -> DataFrame:
    """Text files as ``(path, line_no, <line_col>)`` with exact 1-based line numbers per file.

    Files are split across tasks as usual. Within one split, lines arrive in file order, so a line's
    number is the number of lines in the file's earlier splits plus its index in its own split. The
    per-split line counts form a small table (one row per split) whose running sums give each
    split's offset; no file is ever funnelled through a single task.

    ``keep_cr=True`` splits on LF only, so a CRLF file keeps the trailing CR in each line.
    """
    reader = spark.read.option("lineSep", "\n") if keep_cr else spark.read
    raw = reader.text(list(paths) if not isinstance(paths, str) else paths)
    lines = raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias(line_col),
    )
    splits = lines.groupBy("path", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    offsets = splits.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("path", "_split", "_first", "_offset")
    return lines.join(offsets, ["path", "_split"]).select(
        "path",
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias("line_no"),
        line_col,
    )


def route_by_source(lines: DataFrame, marker: str = "to_country") -> tuple[DataFrame, DataFrame]:
    """Split a mixed scan into (lookup rows, log rows): a row is a lookup row when its path
    contains ``marker`` (case-sensitive)."""
    is_lookup = F.col("path").contains(marker)
    return lines.filter(is_lookup), lines.filter(~is_lookup)


def label_by_source(lines: DataFrame, marker: str = "to_country") -> DataFrame:
    """Tag every row of a mixed scan with ``side`` = 'lookup' or 'log' (same rule as
    :func:`route_by_source`), keeping all rows."""
    side = F.when(F.col("path").contains(marker), F.lit("lookup")).otherwise(F.lit("log"))
    return lines.select(side.alias("side"), "path", "line_no", "line")


def union_inputs(*dfs: DataFrame) -> DataFrame:
    """Several inputs as one dataset, duplicates kept, columns matched by name."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
