"""Access-log operators: parse, split off malformed lines, fail on them, and build the request table.

Rows of the raw table are ``(path, line_no, line, host, received_at)``; ``(path, line_no)`` names a
logged line, and the shipper may deliver the same line more than once. A *request* is a valid line,
counted once per ``(path, line_no)``.

Scale notes: collapsing redelivered copies needs one shuffle on ``(path, line_no)``, a key with no
skew. Jobs that only need a few parsed fields parse first and shuffle just those fields plus the key
(:func:`requests`); the full request table shuffles the raw row and parses after the shuffle
(:func:`request_table`), which moves fewer bytes than shuffling every parsed column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.logline import (
    fields_from_parts,
    fields_of_rewrite,
    line_rewrite,
    stamp_instant,
    title_after_prefix,
)

KEY = ["path", "line_no"]
RAW_COLUMNS = ["path", "line_no", "line", "host", "received_at"]

# Column order of the typed request table.
REQUEST_COLUMNS = [
    "path", "line_no", "line", "host", "received_at", "ip", "ts_raw", "request", "status",
    "referrer", "agent", "url", "ts", "ts_iso", "log_date", "log_time", "page",
]


def parse_access_log(lines: DataFrame, line_col: str = "line", on_error: str = "keep") -> DataFrame:
    """Add the parsed fields and ``is_valid`` to each raw line; rows are neither dropped nor merged.

    The line rewrite (the one regex match), the field array and the stamp's instant are each
    produced by a one-element ``inline`` generator. The optimizer never pushes a filter on
    generated columns below a generator, so a later ``filter(is_valid)`` or page filter cannot copy
    the regex or the stamp parse into an earlier filter: each is computed exactly once per line,
    and each stage stays inside generated code. A line whose stamp is not a real date-time gets a
    NULL field array, so every derived field of a malformed line is NULL without a per-field test
    (per-field tests would hide shared sub-expressions from common-subexpression elimination).
    The page title is taken from the url in its own projection, so the url is computed once.

    ``on_error="fail"`` raises on the first malformed line, quoting it, while the stamp generator
    runs: no later filter, whatever its order, can drop the line before the check sees it.
    """
    cols = lines.columns
    if on_error not in ("keep", "fail"):
        raise ValueError("on_error must be 'keep' or 'fail'")

    def one(col: Column, name: str) -> Column:
        return F.inline(F.array(F.struct(col.alias(name))))

    line = F.col(line_col)
    rewritten = lines.select(*cols, one(line_rewrite(line), "_rw"))
    split = rewritten.select(*cols, one(fields_of_rewrite(F.col("_rw"), line), "_p"))
    ts = stamp_instant(F.get(F.col("_p"), 2))
    if on_error == "fail":
        ts = F.when(ts.isNotNull(), ts).otherwise(
            F.raise_error(F.concat(F.lit("not in the access-log format: "), line)).cast("timestamp"))
    stamped = split.select(*cols, "_p", one(ts, "_ts"))
    parts = F.when(F.col("_ts").isNotNull(), F.col("_p"))
    fields = stamped.select(*cols, *fields_from_parts(parts, F.col("_ts")))
    return fields.select("*", title_after_prefix(F.col("url")).alias("page"))


def split_malformed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, malformed rows) of a parsed table."""
    return parsed.filter(F.col("is_valid")), parsed.filter(~F.col("is_valid"))


def requests(lines: DataFrame, *fields: str) -> DataFrame:
    """Valid requests with the chosen parsed or raw fields, one row per ``(path, line_no)``.

    Parsing happens before the de-duplicating shuffle so only the key and the requested fields
    cross the network. Copies are identical in every column, so a ``distinct`` over the key and
    the derived fields collapses them; it runs as a hash aggregate with no per-row buffers.
    """
    wanted = [c for c in fields if c not in KEY]
    parsed = parse_access_log(lines.select(*sorted(set(KEY + ["line"] + [c for c in wanted if c in RAW_COLUMNS]))))
    return parsed.filter(F.col("is_valid")).select(*KEY, *wanted).distinct()


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One raw row per ``(path, line_no)``: collapse the shipper's redelivered copies (which are
    identical in every column, so a hash ``distinct`` suffices)."""
    return lines.select(*RAW_COLUMNS).distinct()


def request_table(lines: DataFrame) -> DataFrame:
    """The typed request table: one row per valid ``(path, line_no)`` with every parsed field."""
    parsed = parse_access_log(distinct_lines(lines))
    return parsed.filter(F.col("is_valid")).select(*REQUEST_COLUMNS)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Raw rows whose line is malformed, one per ``(path, line_no)``."""
    parsed = parse_access_log(lines.select(*RAW_COLUMNS))
    return parsed.filter(~F.col("is_valid")).select(*RAW_COLUMNS).distinct()


def hit_filter(page: str) -> Column:
    """Exact, case-sensitive page match (any method or status)."""
    return F.col("page") == F.lit(page)
