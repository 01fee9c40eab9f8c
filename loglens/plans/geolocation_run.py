"""Geolocate raw log files and account for every input file in the same run.

A run parses the log once and stores each distinct line with its outcome: ``located``, ``unmatched`` (its address has no
lookup row) or ``rejected`` (not in the log format). The report counts those stored outcomes per file, so it
always agrees with the results beside it. A rerun replaces results and report together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import access_log as al
from loglens.operators import lookup as lk
from loglens.operators.versions import current_version, replace_version
from loglens.session import new_work_dir
from loglens.sources.lines import read_table


def run_geolocation(logs: DataFrame, geo: DataFrame, root: str) -> str:
    """Write one run over raw log and lookup lines below ``root`` and return its folder, which holds ``lines``
    (partitioned by outcome), ``lookup_rejects`` (lookup lines without a tab) and ``report``."""
    spark = logs.sparkSession

    def write(folder: str) -> None:
        parsed = al.parse_access_log(logs.select(*al.KEY, "line")).select(*al.KEY, "ip", "line", "is_valid").distinct()
        located = lk.geolocate(parsed, lk.load_lookup(geo), "left", default=None, lookup_line_count=geo.count())
        outcome = (F.when(~F.col("is_valid"), "rejected").when(F.col("country").isNull(), "unmatched").otherwise("located"))
        located.select(*al.KEY, "ip", "country", "line", outcome.alias("outcome")).write.partitionBy("outcome").parquet(f"{folder}/lines")
        lookup_lines = geo.select(*al.KEY, "line").distinct()
        lookup_lines.filter(F.instr("line", "\t") == 0).write.parquet(f"{folder}/lookup_rejects")
        schema = "path string, line_no bigint, ip string, country string, line string, outcome string"
        log_side = spark.read.schema(schema).parquet(f"{folder}/lines").groupBy("path").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(F.col("outcome") == "rejected").alias("rejected"),
            F.count_if(F.col("outcome") == "unmatched").alias("unmatched"))
        lookup_side = lookup_lines.groupBy("path").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(F.instr("line", "\t") == 0).alias("rejected"),
            F.lit(None).cast("bigint").alias("unmatched"))
        report = log_side.select(F.lit("log").alias("kind"), "*").union(lookup_side.select(F.lit("lookup").alias("kind"), "*"))
        report.write.parquet(f"{folder}/report")

    return replace_version(spark, root, write)


def run_results(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(geolocated requests, rejected log lines, rejected lookup lines, report) of the last complete run at ``root``."""
    current = current_version(spark, root)
    if current is None:
        raise FileNotFoundError(f"no complete run at {root}")
    folder = current[1]
    lines = spark.read.schema("path string, line_no bigint, ip string, country string, line string, outcome string").parquet(f"{folder}/lines")
    requests = lines.filter(F.col("outcome") != "rejected").select(
        *al.KEY, "ip", F.coalesce("country", F.lit("n/a")).alias("country"), "line")
    rejected = lines.filter(F.col("outcome") == "rejected").select(*al.KEY, "line")
    return requests, rejected, spark.read.parquet(f"{folder}/lookup_rejects"), spark.read.parquet(f"{folder}/report")


def geolocation_run_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per input file: ``kind`` (log or lookup), lines, rejected lines and requests without a lookup row."""
    root = root or new_work_dir(spark, "geolocation_run")
    run_geolocation(read_table(spark, tables_dir, "access_lines"), read_table(spark, tables_dir, "geo_lines"), root)
    return run_results(spark, root)[3]
