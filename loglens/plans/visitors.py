"""What visitors do on the wiki: pages they read together, searches they follow up, months in which they return,
crawlers among them, and a request log that can be published without their addresses."""

from __future__ import annotations

import hashlib
import hmac
import os
import secrets

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.logline import digits_to_long, search_term
from loglens.operators import access_log as al
from loglens.operators import lookup as lk
from loglens.operators.sessions import in_sessions
from loglens.plans.traffic import CRAWLER_AGENT_PATTERN, distinct_requests, geolocated, tasks_for, valid_lines
from loglens.session import materialize
from loglens.sources.lines import read_table

# Readers with the most pages, whose pages are compared by groups instead of pair by pair.
BUSIEST_READERS = 6
# Pages of one reader that a task pairs with as many others.
PAGES_PER_BLOCK = 256


def _content_page(page: Column) -> Column:
    """True for a title that names a page of the wiki's own content."""
    return page.isNotNull() & (page != "") & ~page.startswith("Special:")


def _is_crawler(agent: Column) -> Column:
    return F.coalesce(agent.rlike(CRAWLER_AGENT_PATTERN), F.lit(False))


# --- pages with the same readers -------------------------------------------------------------------------

def page_reads(logs: DataFrame) -> DataFrame:
    """Distinct ``ip, page`` of successful requests for content pages by visitors that don't call themselves crawlers."""
    page = F.substring_index("page", "?", 1)
    lines = valid_lines(logs, "ip", "page", where=(F.col("status") == 200) & _content_page(page) & ~_is_crawler(F.col("agent")))
    return lines.select("ip", page.alias("page")).distinct()


def pages_with_shared_readers(reads: DataFrame, top: int = 10, busiest: int = BUSIEST_READERS, block: int = PAGES_PER_BLOCK) -> DataFrame:
    """For each page the ``top`` pages of greatest reader overlap (shared readers by readers of either); ties go to the
    greater page. ``reads`` holds distinct (ip, page).

    A reader of d pages links d² pairs. Two ways keep that in bounds, both exact:

    * The ``busiest`` readers never make pairs. A page notes which of them read it, as bits. Among pages with equal bits
      and no other shared reader, those with the fewest readers overlap most with any given page, so the first
      ``top + 1`` of each group are all that can be among its best.
    * The pages of every other reader are dealt into blocks, and each two blocks meet in a task of their own.
    """
    reads = materialize(reads)
    busy = [r.ip for r in reads.groupBy("ip").count().orderBy(F.desc("count"), "ip").limit(busiest).collect()]
    bits = sum((F.when(F.col("ip") == ip, 1 << i).otherwise(0) for i, ip in enumerate(busy)), F.lit(0))
    pages = materialize(reads.groupBy("page").agg(F.count(F.lit(1)).alias("readers"), F.sum(bits).alias("busy")))

    quiet = reads.filter(~F.col("ip").isin(busy))
    sizes = quiet.groupBy("ip").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).filter(F.col("blocks") > 0)
    dealt = lk.spread_join(lk.spread_join(quiet, sizes, "ip"), pages, "page").withColumn("own", F.pmod(F.hash("page"), F.col("blocks")))
    meeting = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    lists = meeting.groupBy("ip", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.collect_list(F.struct("page", "readers", "busy", "own")).alias("read"))
    pairs = lists.filter(F.size("read") > 1).select("i", "j", "read", F.explode("read").alias("a")).select("i", "j", "a", F.explode("read").alias("b"))
    pairs = pairs.filter((F.col("a.page") < F.col("b.page")) & ((F.col("i") == F.col("j")) | (F.col("a.own") != F.col("b.own"))))
    side = ["page", "readers", "busy"]
    counted = pairs.groupBy(*[F.col(f"{x}.{c}").alias(f"{x}_{c}") for x in "ab" for c in side]).agg(F.count(F.lit(1)).alias("quiet"))

    of_group = Window.partitionBy("busy").orderBy("readers", F.desc("page"))
    first = pages.filter("busy > 0").withColumn("k", F.row_number().over(of_group)).filter(F.col("k") <= top + 1)
    each_bit = F.explode(F.expr(f"filter(sequence(0, {max(busiest - 1, 0)}), i -> (busy & shiftleft(1L, i)) != 0)")).alias("bit")
    left = pages.filter("busy > 0").select(*[F.col(c).alias(f"a_{c}") for c in side], F.col("busy").alias("busy")).select("*", each_bit)
    right = first.select(*[F.col(c).alias(f"b_{c}") for c in side], "busy").select("*", each_bit)
    # At most (top + 1) pages of 2^busiest groups.
    by_group = left.drop("busy").join(F.broadcast(right.drop("busy")), "bit").filter(F.col("a_page") != F.col("b_page")).drop("bit").distinct()

    swapped = [F.col(f"{y}_{c}").alias(f"{x}_{c}") for x, y in ("ab", "ba") for c in side]
    both = counted.union(counted.select(*swapped, "quiet")).unionByName(by_group.withColumn("quiet", F.lit(0).cast("bigint")))
    known = both.groupBy(*[f"{x}_{c}" for x in "ab" for c in side]).agg(F.sum("quiet").alias("quiet"))
    shared = (F.col("quiet") + F.bit_count(F.col("a_busy").bitwiseAND(F.col("b_busy")))).alias("shared")
    rated = known.select(F.col("a_page").alias("page"), F.col("b_page").alias("related_page"), "a_readers", "b_readers", shared).filter("shared > 0").select(
        "page", "related_page", "shared", (F.col("shared") / (F.col("a_readers") + F.col("b_readers") - F.col("shared"))).alias("similarity"))
    best = Window.partitionBy("page").orderBy(F.desc("similarity"), F.desc("related_page"))
    return rated.withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= top).select(
        "page", "rank", "related_page", "shared", "similarity")


def related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every wiki page, the ten pages that most share its readers."""
    return pages_with_shared_readers(page_reads(read_table(spark, tables_dir, "access_lines")))


# --- searches --------------------------------------------------------------------------------------------

def followed_searches(logs: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Per on-site search term: ``searches``, those ``followed`` by a content page later in the same visit, and their share.

    A search is followed if the visit's last content page comes after it, so a visit needs to be known by that one
    instant only.
    """
    lines = valid_lines(logs, "ip", "ts", "url", "page")
    requests = distinct_requests(lines.select(*al.KEY, "ip", "ts", search_term(F.col("url")).alias("term"), _content_page(F.col("page")).alias("opens")))
    visits = in_sessions(requests, "ip", "ts", "term", "opens", gap_seconds=gap_seconds).select(
        F.struct("_k", "_start").alias("visit"), "_us", "term", "opens")
    last = visits.groupBy("visit").agg(F.max(F.when(F.col("opens"), F.col("_us"))).alias("last"), F.count("term").alias("n")).filter("n > 0")
    searches = visits.filter(F.col("term").isNotNull()).groupBy("visit", "term", "_us").agg(F.count(F.lit(1)).alias("times"))
    found = lk.spread_join(searches, last.select("visit", "last"), "visit")
    counts = found.groupBy("term").agg(F.sum("times").alias("searches"),
                                       F.sum(F.when(F.col("last") > F.col("_us"), F.col("times")).otherwise(0)).alias("followed"))
    return counts.withColumn("share", F.col("followed") / F.col("searches"))


def search_follow_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search term, how often visitors go on to open a wiki page."""
    return followed_searches(read_table(spark, tables_dir, "access_lines"))


# --- returning visitors ----------------------------------------------------------------------------------

def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the visitors first seen in a month (``cohort``), how many have requests in each later one."""
    lines = valid_lines(read_table(spark, tables_dir, "access_lines"), "ip", "log_date")
    months = lines.select("ip", F.date_format("log_date", "yyyy-MM").alias("month")).distinct()
    seen = months.groupBy("ip").agg(F.collect_list("month").alias("months"))  # as many as the log has months
    counts = seen.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("visitors"))
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("visitors"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("share", F.col("visitors") / size)


def active_visitors(visits: DataFrame, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per calendar day of ``ip, log_date``: distinct visitors in the periods of so many days that end with it, and new ones.

    A visitor counts from each day with a request until the period has passed or the next such day takes over. So
    every active day of a visitor adds one where this begins and takes one away where it ends, and a running sum over
    the days gives all counts, however long the periods are.
    """
    days = Window.partitionBy("ip").orderBy("log_date")
    active = visits.select("ip", "log_date").distinct().select(
        "log_date", F.lead("log_date").over(days).alias("following"), F.lag("log_date").over(days).isNull().cast("int").alias("is_new"))
    zero = {f"visitors_{p}d": F.lit(0) for p in periods} | {"new_visitors": F.lit(0)}

    def change(day: Column, **counts: Column) -> Column:
        return F.struct(day.alias("log_date"), *[c.alias(name) for name, c in (zero | counts).items()])

    begins = change(F.col("log_date"), **{f"visitors_{p}d": F.lit(1) for p in periods}, new_visitors=F.col("is_new"))
    ends = [change(F.least(F.date_add("log_date", p), "following"), **{f"visitors_{p}d": F.lit(-1)}) for p in periods]
    changes = active.select(F.explode(F.array(begins, *ends)).alias("c"), F.col("log_date").alias("day")).groupBy("c.log_date").agg(
        F.max("day").alias("day"), *[F.sum(f"c.{name}").alias(name) for name in zero])
    every_day = changes.agg(F.min("log_date").alias("a"), F.max("day").alias("b")).filter("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("log_date"))
    so_far = Window.orderBy("log_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per day
    filled = every_day.join(changes.drop("day"), "log_date", "left").fillna(0)
    return filled.select("log_date", *[F.sum(f"visitors_{p}d").over(so_far).alias(f"visitors_{p}d") for p in periods], "new_visitors")


def rolling_active_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every day the distinct addresses of that day, of the last 7 and of the last 30 days."""
    return active_visitors(valid_lines(read_table(spark, tables_dir, "access_lines"), "ip", "log_date"))


# --- the log without personal data -----------------------------------------------------------------------

SECRET_VARIABLE = "LOGLENS_PSEUDONYM_SECRET"
_ADDRESS_INSIDE = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"


def pseudonyms(secret: str):
    """A column function that turns addresses into keyed hashes (HMAC-SHA256).

    The secret travels inside the function that tasks run, never as a value in a plan, so it shows up neither in
    plan texts nor in event logs. Without it, trying all addresses does not lead to anyone's pseudonym.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()

    @F.pandas_udf("string")
    def pseudonym(addresses: pd.Series) -> pd.Series:
        codes, distinct = pd.factorize(addresses)
        hashed = [hmac.new(key, ip.encode(), hashlib.sha256).hexdigest() for ip in distinct]
        return pd.Series(pd.Categorical.from_codes(codes, hashed).astype(object))

    return pseudonym


def publishable_requests(logs: DataFrame, geo: DataFrame, secret: str) -> DataFrame:
    """One row per request with only ``visitor`` (a pseudonym), ``hour``, ``country``, ``page``, ``status`` and ``bytes``."""
    requests = geolocated(logs, geo, geo.count(), "ts", "page", "status", "byte_token")
    page = F.substring_index("page", "?", 1)
    return requests.select(
        pseudonyms(secret)("ip").alias("visitor"), F.timestamp_micros(F.floor(F.unix_micros("ts") / 3_600_000_000) * 3_600_000_000).alias("hour"),
        "country", F.when(~page.rlike(_ADDRESS_INSIDE), page).alias("page"), "status", digits_to_long(F.col("byte_token")).alias("bytes"))


def publish_access_log(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """The request log for research. The secret comes from the environment variable LOGLENS_PSEUDONYM_SECRET if none is
    given; without either it is drawn at random, and pseudonyms of other runs can't be linked to these."""
    secret = secret or os.environ.get(SECRET_VARIABLE) or secrets.token_hex(32)
    return publishable_requests(read_table(spark, tables_dir, "access_lines"), read_table(spark, tables_dir, "geo_lines"), secret)


# --- crawlers that pose as browsers ----------------------------------------------------------------------

BEHAVIOUR = ["requests", "per_hour", "page_share", "variety", "no_referrer", "errors", "tools", "night", "small"]


def visitor_behaviour(logs: DataFrame) -> DataFrame:
    """How each address requests pages (``BEHAVIOUR``), and whether most of its requests declare a crawler. What the agent
    says is no part of the behaviour."""
    lines = valid_lines(logs, "ip", "ts", "log_time", "page", "url", "status", "referrer", "agent", "byte_token")
    requests = distinct_requests(lines.select(
        *al.KEY, "ip", F.floor(F.unix_micros("ts") / 3_600_000_000).alias("hour"), "page", _is_crawler(F.col("agent")).alias("declared"),
        F.coalesce(F.col("referrer").isin("", "-"), F.lit(True)).alias("direct"), (F.col("status") >= 400).alias("failed"),
        F.col("url").rlike("action=|oldid=|Special:|robots").alias("tool"), (F.substring("log_time", 1, 2).cast("int") < 6).alias("late"),
        (F.coalesce(digits_to_long(F.col("byte_token")), F.lit(0)) < 1000).alias("little")), tasks_for(logs))

    def share(flag: str) -> Column:
        return F.count_if(flag) / F.count(F.lit(1))

    return requests.groupBy("ip").agg(
        F.count(F.lit(1)).alias("n"), F.log1p(F.count(F.lit(1))).alias("requests"),
        F.log1p(F.count(F.lit(1)) / F.approx_count_distinct("hour")).alias("per_hour"), (F.count("page") / F.count(F.lit(1))).alias("page_share"),
        (F.approx_count_distinct("page") / F.count(F.lit(1))).alias("variety"), share("direct").alias("no_referrer"), share("failed").alias("errors"),
        share("tool").alias("tools"), share("late").alias("night"), share("little").alias("small"), (share("declared") > 0.5).alias("declared"))


def score_crawlers(behaviour: DataFrame, parts: int = 3) -> DataFrame | None:
    """Each address with ``score``, how much it behaves like self-declared crawlers, and ``held_out_auc``, how well such
    scores tell declared crawlers from others. None unless there are both.

    Every address is scored by a model that was fitted without it: addresses are dealt into ``parts``, and each part
    is left out once.
    """
    rows = VectorAssembler(inputCols=BEHAVIOUR, outputCol="raw").transform(behaviour).select(
        "ip", "n", "declared", "raw", F.col("declared").cast("double").alias("label"), F.pmod(F.xxhash64("ip"), F.lit(parts)).alias("part"))
    rows = materialize(StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(rows).transform(rows).drop("raw")) if rows.take(1) else rows
    balance = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(balance) < 2:
        return None
    weighted = rows.withColumn("weight", F.when(F.col("label") == 1, 0.5 / balance[1.0]).otherwise(0.5 / balance[0.0]) * sum(balance.values()))
    scored = None
    for part in range(parts):
        train = weighted.filter(F.col("part") != part)
        if train.select("label").distinct().count() < 2:
            train = weighted
        model = LogisticRegression(weightCol="weight", regParam=0.01).fit(train)
        mine = model.transform(weighted.filter(F.col("part") == part)).select(
            "ip", "n", "declared", "label", vector_to_array("probability")[1].alias("score"))
        scored = mine if scored is None else scored.union(mine)
    scored = materialize(scored)
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    return scored.drop("label").withColumn("held_out_auc", F.lit(float(auc)))


def undeclared_crawlers(spark: SparkSession, tables_dir: str, reached_by: float = 0.5) -> DataFrame:
    """Addresses that don't declare a crawler but score at least as high as the ``reached_by`` highest share of those that do:
    ``ip``, ``requests``, ``score`` and ``held_out_auc``, the quality of the scores."""
    # The log is read and parsed once; fitting passes over the addresses many times.
    scored = score_crawlers(materialize(visitor_behaviour(read_table(spark, tables_dir, "access_lines"))))
    if scored is None:
        return spark.createDataFrame([], "ip string, requests bigint, score double, held_out_auc double")
    (line,) = scored.filter("declared").agg(F.percentile_approx("score", 1 - reached_by)).first()
    return scored.filter(~F.col("declared") & (F.col("score") >= line)).select("ip", F.col("n").alias("requests"), "score", "held_out_auc")
