"""Column expressions for Apache combined-format access-log lines.

Everything here is a built-in Spark expression, so parsing runs inside whole-stage code generation
with no Python in the data path. A line is matched by ONE regular expression that rewrites it into
NUL-separated fields; a single ``split`` then yields every field. Lines that themselves contain a NUL
character take a slower path with one ``regexp_extract`` per field, so the result never depends on
the separator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted line shape, anchored at the start of the line (text after the agent is ignored):
#   client ident user [dd/MMM/yyyy:HH:mm:ss +hhmm] "request" status bytes "referrer" "agent"
# client is digits, dots or parentheses. Request and referrer may hold quotes themselves: the request
# ends at the last quote after which the rest still fits, the referrer at the first quote that the
# agent's opening quote follows, or else at the last quote before a space. The agent runs from its
# opening quote to the last quote of the line. Referrer and agent are optional but the single spaces
# around them are not, so a line that ends right after the byte count is rejected. The match stays
# linear in the line length: seen from the end of the line, only the last quotes before a space can
# open a rest that fails, and every earlier one finds its referrer's end at once.
# Groups: 1 client, 2 stamp, 3 request, 4 status, 5 byte token, 6 quoted referrer (with quotes),
# 7 or 8 referrer text, 9 quoted agent (with quotes).
LOG_LINE_PATTERN = (
    r"(?s)^([0-9.()]++) [^ ]++ [^ ]++ "
    r"\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "
    r'"(.*)" ([0-9]++) ([^ ]++) '
    r'((?:"(.*?)"(?= ")|"(.*)"(?= ))?) ((?:".*")?)'
)
# The groups that make up each field; of several, at most one took part in the match.
_FIELD_GROUPS = [(1,), (2,), (3,), (4,), (5,), (6,), (7, 8), (9,)]
_SEP = "\u0000"

# Parse format of the bracketed stamp; the offset keeps the instant exact.
STAMP_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Month abbreviations in calendar order, used to turn the stamp's month name into a number.
_MONTHS = "janfebmaraprmayjunjulaugsepoctnovdec"


def line_rewrite(line: Column) -> Column:
    """The line rewritten by the one regex match into NUL-separated fields (NUL first), or the
    unchanged line when it does not match."""
    replacement = _SEP + _SEP.join("".join(f"${g}" for g in groups) for groups in _FIELD_GROUPS)
    return F.regexp_replace(line, F.lit(LOG_LINE_PATTERN + ".*$"), F.lit(replacement))


def fields_of_rewrite(rewritten: Column, line: Column) -> Column:
    """Array of the captured fields (index 1..8, index 0 is empty), or NULL when the line does not
    match. A line that itself contains a NUL character is matched again field by field, so the
    result never depends on the separator. ``rewritten`` must be a column computed once."""
    has_sep = F.instr(line, _SEP) > 0
    slow = F.array(F.lit(""), *[F.concat(*[F.regexp_extract(line, LOG_LINE_PATTERN, g) for g in groups])
                                for groups in _FIELD_GROUPS])
    return (
        F.when(~has_sep & rewritten.startswith(_SEP), F.split(rewritten, _SEP, -1))
        .when(has_sep & line.rlike(LOG_LINE_PATTERN), slow)
    )


def stamp_to_iso(ts_raw: Column) -> tuple[Column, Column, Column]:
    """(ts_iso, log_date, log_time) built from the stamp text, so the line's own offset is kept.

    ``ts_iso`` is yyyy-MM-ddTHH:mm:ss+hh:mm; ``log_time`` is HH:mm:ss+hh:mm. Only text operations
    and a never-failing cast are used, so malformed stamps give NULL or junk, never an error; callers
    keep these only for stamps that parsed as a real instant.
    """
    month = ((F.instr(F.lit(_MONTHS), F.lower(F.substring(ts_raw, 4, 3))) + 2) / 3).cast("int")
    ymd = F.concat(
        F.substring(ts_raw, 8, 4), F.lit("-"), F.lpad(month.cast("string"), 2, "0"), F.lit("-"),
        F.substring(ts_raw, 1, 2),
    )
    offset = F.concat(F.substring(ts_raw, 22, 3), F.lit(":"), F.substring(ts_raw, 25, 2))
    log_time = F.concat(F.substring(ts_raw, 13, 8), offset)
    ts_iso = F.concat(ymd, F.lit("T"), log_time)
    return ts_iso, ymd.try_cast("date"), log_time


def title_after_prefix(text: Column) -> Column:
    """Wiki page title in ``text``: after the first 'index.php?title=', else after the first '/wiki/',
    up to a space or '&' (possibly empty); NULL when neither marker occurs. No URL decoding."""
    def cut(marker: str) -> Column:
        start = F.instr(text, marker) + len(marker)
        rest = F.substring(text, start, 1 << 30)
        return F.substring_index(F.substring_index(rest, "&", 1), " ", 1)

    return (
        F.when(F.instr(text, "index.php?title=") > 0, cut("index.php?title="))
        .when(F.instr(text, "/wiki/") > 0, cut("/wiki/"))
    )


def request_url(request: Column) -> Column:
    """Second single-space token of the request when it has three or more tokens, else ''.

    (Three or more tokens means at least two spaces, so the token is the text between the first
    and the second space.)"""
    return F.regexp_extract(request, r"^[^ ]*+ ([^ ]*+) ", 1)


def stamp_instant(ts_raw: Column) -> Column:
    """The instant of a bracketed stamp, or NULL when it is not a real date-time."""
    return F.try_to_timestamp(ts_raw, F.lit(STAMP_FORMAT))


def fields_from_parts(parts: Column, ts: Column) -> list[Column]:
    """Parsed columns from the field array of a valid line (NULL array for a malformed line) and
    the stamp's instant. Every field is NULL for a malformed line because the array is.

    Returns: is_valid, ip, ts_raw, request, status, byte_token, referrer, agent, url, ts, ts_iso,
    log_date, log_time. The page title is derived from ``url`` in a following projection
    (:func:`title_after_prefix`), so the url is computed once.
    """
    ts_raw = F.get(parts, 2)
    ts_iso, log_date, log_time = stamp_to_iso(ts_raw)
    request = F.get(parts, 3)
    return [
        parts.isNotNull().alias("is_valid"),
        F.get(parts, 1).alias("ip"),
        ts_raw.alias("ts_raw"),
        request.alias("request"),
        F.get(parts, 4).try_cast("int").alias("status"),
        F.get(parts, 5).alias("byte_token"),
        F.when(F.get(parts, 6) != "", F.get(parts, 7)).alias("referrer"),
        F.when(F.get(parts, 8) != "", F.translate(F.get(parts, 8), '"', "")).alias("agent"),
        request_url(request).alias("url"),
        ts.alias("ts"),
        ts_iso.alias("ts_iso"),
        log_date.alias("log_date"),
        log_time.alias("log_time"),
    ]


def referrer_host(referrer: Column) -> Column:
    """Lower-cased host of a referrer URL: after the first '://' up to '/', '?', ':' or the end.
    NULL for NULL, '', '-' or a referrer without '://'."""
    after = F.substring(referrer, F.instr(referrer, "://") + 3, 1 << 30)
    host = F.regexp_extract(after, r"^([^/?:]*)", 1)
    return F.when(F.instr(referrer, "://") > 0, F.lower(host))


def search_term(url: Column) -> Column:
    """On-site search term: url text after the first 'search=' up to '&' or the end, '+' read as a
    space, lower-cased; percent escapes are kept. NULL when the url has no 'search='."""
    start = F.instr(url, "search=")
    raw = F.substring_index(F.substring(url, start + 7, 1 << 30), "&", 1)
    return F.when(start > 0, F.lower(F.translate(raw, "+", " ")))


def digits_to_long(token: Column) -> Column:
    """The byte-count token as a number when it is all digits, else NULL ('-' counts nothing)."""
    return F.when(token.rlike("^[0-9]+$"), token.try_cast("bigint"))
