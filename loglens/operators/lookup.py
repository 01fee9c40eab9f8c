"""IP-to-country lookup: loading (lenient and strict), rejects, conflicts and the joins to requests.

The lookup file is one ``ip<TAB>country`` line per address. Matching is exact text equality of the
address. Each loader reduces the file to one country per address (the greatest in code-point
order), so a repeated address can never multiply request rows.

Join strategy: the lookup is broadcast only when its raw line count is within
``broadcast_max_rows`` (the count is a bound on the loaded table, which has at most one row per
line). Beyond that both sides are shuffled, with each address spread over ``SPREAD`` tasks
(:func:`spread_join`), so that one crawler's requests do not all meet in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast the lookup when it has at most this many lines (about 100 bytes each).
BROADCAST_MAX_ROWS = 2_000_000

# Tasks among which a shuffled join spreads the rows of each key.
SPREAD = 16

# Leading/trailing ASCII whitespace removed by the strict loader: space, tab, LF, CR, VT, FF.
_ASCII_SPACE = r"[ \t\n\r\x0B\f]"


def _fields(line_col: str = "line"):
    return F.split(F.col(line_col), "\t", -1)


def lookup_entries(geo_lines: DataFrame) -> DataFrame:
    """Lenient lookup rows before one country is chosen per ip: lines with a tab, ip = field 1,
    country = field 2 exactly as written (may be empty; further fields ignored)."""
    parts = _fields()
    return (
        geo_lines.select(parts.alias("_f"))
        .filter(F.size("_f") >= 2)
        .select(F.get("_f", 0).alias("ip"), F.get("_f", 1).alias("country"))
    )


def load_lookup(geo_lines: DataFrame) -> DataFrame:
    """Lenient lookup ``ip, country``: one row per ip, the greatest country when repeated."""
    return lookup_entries(geo_lines).groupBy("ip").agg(F.max("country").alias("country"))


def _strict_parts(geo_lines: DataFrame) -> DataFrame:
    stripped = F.regexp_replace(
        F.col("line"), f"^{_ASCII_SPACE}+|{_ASCII_SPACE}+$", ""
    )
    return geo_lines.withColumn("_f", F.split(stripped, "\t", -1))


def load_lookup_strict(geo_lines: DataFrame) -> DataFrame:
    """Strict lookup ``ip, country``: outer ASCII whitespace stripped, exactly two tab-separated
    fields, one row per ip with the greatest country when repeated."""
    return (
        _strict_parts(geo_lines)
        .filter(F.size("_f") == 2)
        .select(F.get("_f", 0).alias("ip"), F.get("_f", 1).alias("country"))
        .groupBy("ip")
        .agg(F.max("country").alias("country"))
    )


def lookup_rejects(geo_lines: DataFrame) -> DataFrame:
    """Lines the strict loader drops, with ``reason``: blank_country, no_tab or extra_fields."""
    parts = _strict_parts(geo_lines)
    reason = (
        F.when(F.size("_f") >= 3, F.lit("extra_fields"))
        .when(F.instr(F.col("line"), "\t") > 0, F.lit("blank_country"))
        .otherwise(F.lit("no_tab"))
    )
    return parts.filter(F.size("_f") != 2).select("path", "line_no", "line", reason.alias("reason"))


def lookup_conflicts(geo_lines: DataFrame) -> DataFrame:
    """Addresses mapped to two or more distinct countries: sorted distinct ``countries`` and the
    ``chosen`` (greatest) one. The per-ip sets are bounded by the number of distinct countries."""
    return (
        lookup_entries(geo_lines)
        .dropDuplicates(["ip", "country"])
        .groupBy("ip")
        .agg(F.array_sort(F.collect_list("country")).alias("countries"), F.max("country").alias("chosen"))
        .filter(F.size("countries") >= 2)
    )


def spread_join(rows: DataFrame, keyed: DataFrame, key: str, how: str = "inner", spread: int = SPREAD) -> DataFrame:
    """Join ``rows`` to ``keyed`` (one row per key) with the rows of each key dealt over ``spread``
    tasks by a hash of their values, and ``keyed`` repeated for each.

    Both shuffles feed the join directly, so adaptive execution can split what is still uneven.
    Equal rows stay together; give them a column that tells them apart where they are many.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(spread)).cast("int"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
    return dealt.join(keyed.select("*", parts.alias("_part")), [key, "_part"], how).drop("_part")


def geolocate(
    requests: DataFrame,
    lookup: DataFrame,
    how: str = "left",
    default: str | None = "n/a",
    lookup_line_count: int | None = None,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Attach ``country`` to requests by exact ip.

    ``how="left"``: unmatched requests get ``default`` (None: no country); ``"inner"``: they are dropped;
    ``"left_anti"``: only unmatched requests are returned (no country column).
    ``lookup_line_count`` is the lookup file's line count, the size bound that allows a broadcast.
    """
    side = lookup.select("ip") if how == "left_anti" else lookup.select("ip", "country")
    if lookup_line_count is not None and lookup_line_count <= broadcast_max_rows:
        joined = requests.join(F.broadcast(side), "ip", how)
    else:
        joined = spread_join(requests, side, "ip", how)
    if how == "left":
        joined = joined.withColumn("country", F.coalesce(F.col("country"), F.lit(default)))
    return joined
