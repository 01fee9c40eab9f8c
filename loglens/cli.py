"""Run a job over raw text files and write its result as key/value text lines.

    python -m loglens.cli top_countries --logs /logs/2013/ --lookup /geo/ips_to_country.txt \\
        --out /results/top_countries

Inputs are files or folders of text lines; each line keeps its file and 1-based line number. Log
jobs also write the lines they could not parse to ``<out>/rejects`` (Parquet), and the dump job
writes its unreadable lines there; rejected lookup lines go to ``<out>/lookup_rejects``. ``--on-error fail`` makes log jobs fail on the first malformed
line instead, quoting it. ``--input`` with ``--marker`` reads one mixed set of paths and routes each
file to the lookup or the log by whether its path contains the marker. The output folder must not
exist yet, except for ``ingest_access_log``: it adds the requests that its table does not hold, so it
can be run again after a stop, or with more log files.

Some jobs keep a result of their own kind at ``--out`` and can be run again there:

* ``geolocation_run_report`` geolocates the log and reports each input file; a rerun replaces both.
* ``ingest_revision_dump`` merges dump files into a typed revision table.
* ``word_index`` writes a search index of the books, ``publish_access_log`` the log without personal data (the secret
  for its pseudonyms comes from the environment variable LOGLENS_PSEUDONYM_SECRET); their folder must be new.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import access_log as al
from loglens.operators import lookup as lk
from loglens.operators.ranking import top_n_by_count
from loglens.operators.versions import read_if_there
from loglens.plans import books, geolocation_run, revisions, traffic, visitors
from loglens.sources.kv_text import write_kv_text
from loglens.sources.lines import read_text_lines, route_by_source

# Output shape of each job: (key column, value columns).
KV_SHAPES = {
    "geolocate_requests": ("ip", ["country", "line"]),
    "requests_by_country": ("country", ["n"]),
    "top_countries": ("country", ["n"]),
    "first_page_hits": ("ts_iso", ["line"]),
    "first_geolocated_hits": ("ts_iso", ["country", "line"]),
    "page_hits_by_country": ("country", ["n"]),
    "join_audit": ("log_lines", ["lookup_rows", "valid_rows", "unmatched_rows"]),
    "monthly_counts": ("month", ["n"]),
    "top_words": ("word", ["n"]),
}
OWN_RESULT_JOBS = {"geolocation_run_report", "ingest_revision_dump", "word_index", "publish_access_log"}
LOG_JOBS = {"geolocate_requests", "requests_by_country", "top_countries", "first_page_hits",
            "first_geolocated_hits", "page_hits_by_country", "join_audit", "ingest_access_log"}


def as_access_lines(lines: DataFrame) -> DataFrame:
    """Text-file lines in the shape of the access-line table (no host or delivery time)."""
    return lines.select("path", "line_no", "line", F.lit(None).cast("string").alias("host"),
                        F.lit(None).cast("timestamp").alias("received_at"))


def add_missing(rows: DataFrame, path: str, partition: str | None = None) -> None:
    """Append to the Parquet table at ``path`` those ``rows`` whose ``(path, line_no)`` it lacks.

    With ``partition``, rows are grouped by that column first, so that a day makes few files; a
    large day is still written by many tasks.
    """
    stored = read_if_there(rows.sparkSession, path, "path string, line_no bigint")
    if stored is not None:
        rows = rows.join(stored, al.KEY, "left_anti")
    if partition:
        rows.hint("rebalance", F.col(partition)).write.partitionBy(partition).mode("append").parquet(path)
    else:
        rows.write.mode("append").parquet(path)


def keep_result(job: str, out: str, logs: DataFrame | None, geo: DataFrame | None, dump: DataFrame | None,
                corpus: DataFrame | None) -> None:
    """Run one of the jobs whose result is a folder of its own kind."""
    if job == "geolocation_run_report":
        geolocation_run.run_geolocation(logs, geo, out)
    elif job == "ingest_revision_dump":
        revisions.store_revisions(dump, out)
    elif job == "word_index":
        books.write_word_index(corpus, out)
    else:
        visitors.publishable_requests(logs, geo, os.environ[visitors.SECRET_VARIABLE]).write.parquet(out)


def run_job(job: str, logs: DataFrame | None, geo: DataFrame | None, dump: DataFrame | None,
            corpus: DataFrame | None, on_error: str = "drop") -> DataFrame:
    """The job's result over raw-line DataFrames, ordered for output when it has a rank."""
    bound = traffic.lookup_bound(geo) if geo is not None else None
    if job == "geolocate_requests":
        return traffic.geolocated(logs, geo, bound, "line", on_error=on_error).orderBy("ip", "line")
    if job == "requests_by_country":
        return traffic.country_counts(logs, geo, bound, on_error=on_error).orderBy("country")
    if job == "top_countries":
        return top_n_by_count(traffic.country_counts(logs, geo, bound, on_error=on_error), "country", 10).orderBy("rank")
    if job == "first_page_hits":
        return traffic.earliest_page_hits(logs, on_error=on_error).orderBy("rank")
    if job == "first_geolocated_hits":
        return traffic.earliest_geolocated_hits(logs, geo, lookup_rows=bound, on_error=on_error).orderBy("rank")
    if job == "page_hits_by_country":
        return traffic.page_hits_per_country(logs, geo, lookup_rows=bound, on_error=on_error).orderBy("rank")
    if job == "join_audit":
        return traffic.audit(logs, geo, bound)
    if job == "monthly_counts":
        return revisions.month_counts(dump)
    if job == "top_words":
        return top_n_by_count(books.word_counts_of(corpus), "word", 10).orderBy("rank")
    if job == "ingest_access_log":
        if on_error == "fail":
            al.parse_access_log(logs.select(*al.KEY, "line"), on_error="fail").filter("is_valid").count()
        return al.request_table(logs)
    raise ValueError(f"unknown job {job!r}")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loglens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(set(KV_SHAPES) | {"ingest_access_log"} | OWN_RESULT_JOBS))
    parser.add_argument("--logs", nargs="*", default=[])
    parser.add_argument("--lookup", nargs="*", default=[])
    parser.add_argument("--input", nargs="*", default=[], help="mixed log and lookup files")
    parser.add_argument("--marker", default="to_country")
    parser.add_argument("--dump", nargs="*", default=[])
    parser.add_argument("--books", nargs="*", default=[])
    parser.add_argument("--out", required=True)
    parser.add_argument("--on-error", choices=["drop", "fail"], default="drop")
    args = parser.parse_args(argv)

    from loglens.session import build_session

    spark: SparkSession = build_session(app_name=f"loglens-{args.job}")
    logs = as_access_lines(read_text_lines(spark, args.logs)) if args.logs else None
    geo = read_text_lines(spark, args.lookup) if args.lookup else None
    if args.input:
        lookup_rows, log_rows = route_by_source(read_text_lines(spark, args.input), args.marker)
        geo, logs = lookup_rows, as_access_lines(log_rows)
    dump = read_text_lines(spark, args.dump) if args.dump else None
    corpus = read_text_lines(spark, args.books, line_col="text") if args.books else None

    if args.job in OWN_RESULT_JOBS:
        keep_result(args.job, args.out, logs, geo, dump, corpus)
        return
    result = run_job(args.job, logs, geo, dump, corpus, args.on_error)
    if args.job == "ingest_access_log":
        add_missing(result, f"{args.out}/requests", "log_date")
        add_missing(al.malformed_lines(logs), f"{args.out}/rejects")
        return
    key, values = KV_SHAPES[args.job]
    write_kv_text(result, f"{args.out}/result", key, values)
    if args.job in LOG_JOBS and logs is not None:
        al.malformed_lines(logs).write.parquet(f"{args.out}/rejects")
    if geo is not None:
        lk.lookup_rejects(geo).write.parquet(f"{args.out}/lookup_rejects")
    if args.job == "monthly_counts":
        revisions.month_rejects(dump).write.parquet(f"{args.out}/rejects")


if __name__ == "__main__":
    main()
