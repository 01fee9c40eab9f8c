"""Where addresses are: countries of anonymous editors, and estimates for addresses that the lookup lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import lookup as lk
from loglens.operators.ranking import count_by
from loglens.plans.revisions import ADDRESS_PATTERN, first_lines, typed_revisions
from loglens.plans.traffic import distinct_requests, lookup_bound, valid_lines
from loglens.sources.lines import read_table

# Networks are compared from this many leading bits to all 32.
SHORTEST_PREFIX = 8
# There are fewer than 2^17 networks of up to 16 bits, so a table of them can be broadcast; a longer one holds at
# most 2^15 addresses, so none is a hot key.
LONGEST_BROADCAST_PREFIX = 16


def anonymous_edits(records: DataFrame, geo: DataFrame, lookup_rows: int | None = None) -> DataFrame:
    """Per country of the editor's address: ``edits``, distinct ``addresses`` and distinct ``pages``; 'n/a' where the
    lookup has no such address."""
    edits = first_lines(typed_revisions(records)[0]).filter("anonymous").select("rev_id", F.col("contributor").alias("ip"), "page_id")
    located = lk.geolocate(edits, lk.load_lookup(geo), "left", lookup_line_count=lookup_rows)
    return located.groupBy("country").agg(
        F.count(F.lit(1)).alias("edits"), F.count_distinct("ip").alias("addresses"), F.count_distinct("page_id").alias("pages"))


def anonymous_edits_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisions, addresses and pages of anonymous wiki edits per country."""
    geo = read_table(spark, tables_dir, "geo_lines")
    return anonymous_edits(read_table(spark, tables_dir, "revision_lines"), geo, lookup_bound(geo))


def address_bits(ip: Column) -> Column:
    """The 32 bits of an address as a number."""
    return sum((F.get(F.split(ip, "[.]"), i).cast("bigint") * (1 << 24 - 8 * i) for i in range(4)), F.lit(0))


def _networks(addresses: DataFrame) -> DataFrame:
    """Each row once for every network around its ``bits``: adds ``prefix`` (length) and ``network`` (leading bits)."""
    prefixes = addresses.withColumn("prefix", F.explode(F.sequence(F.lit(SHORTEST_PREFIX), F.lit(32))))
    return prefixes.withColumn("network", F.expr("shiftright(bits, 32 - prefix)")).drop("bits")


def nearest_countries(addresses: DataFrame, lookup: DataFrame) -> DataFrame:
    """Adds ``country, prefix, known, agreeing`` to ``ip, requests``: the most frequent country in the smallest network
    around the address that holds any of the lookup's, with the numbers of addresses known there and of those that agree."""
    counts = lookup.filter(F.col("ip").rlike(ADDRESS_PATTERN)).groupBy(address_bits(F.col("ip")).alias("bits"), "country").agg(
        F.count(F.lit(1)).alias("n"))
    per_country = _networks(counts).groupBy("prefix", "network", "country").agg(F.sum("n").alias("n"))
    known = per_country.groupBy("prefix", "network").agg(F.sum("n").alias("known"), F.max(F.struct("n", "country")).alias("most"))
    wanted = _networks(addresses.withColumn("bits", address_bits(F.col("ip"))))
    small, large = F.col("prefix") > LONGEST_BROADCAST_PREFIX, F.col("prefix") <= LONGEST_BROADCAST_PREFIX
    on = ["prefix", "network"]
    found = wanted.filter(small).join(known.filter(small), on).union(wanted.filter(large).join(F.broadcast(known.filter(large)), on))
    found = found.select("ip", "requests", "prefix", "known", F.col("most.country").alias("country"), F.col("most.n").alias("agreeing"))
    nothing = addresses.select("ip", "requests", F.lit(None).cast("int").alias("prefix"), F.lit(0).cast("bigint").alias("known"),
                               F.lit("n/a").alias("country"), F.lit(0).cast("bigint").alias("agreeing"))
    # Null is the smallest prefix.
    best = found.union(nothing).groupBy("ip", "requests").agg(F.max(F.struct("prefix", "known", "country", "agreeing")).alias("best"))
    return best.select("ip", "best.country", "best.prefix", "best.known", "best.agreeing", "requests")


def estimate_missing_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A country for every requesting address that the strict lookup lacks, from the nearest network with known ones."""
    geo = read_table(spark, tables_dir, "geo_lines")
    lookup = lk.load_lookup_strict(geo)
    lines = valid_lines(read_table(spark, tables_dir, "access_lines"), "ip", where=F.col("ip").rlike(ADDRESS_PATTERN))
    requests = count_by(distinct_requests(lines), "ip", name="requests")
    return nearest_countries(lk.geolocate(requests, lookup, "left_anti", lookup_line_count=lookup_bound(geo)), lookup)
