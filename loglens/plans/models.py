"""Model-based jobs on the log, the dump and the corpus, built on Spark MLlib.

Features are computed with partially aggregated ``groupBy`` passes over the tables; the models are
MLlib's distributed estimators (KMeans, LDA, Word2Vec, LinearRegression), so nothing is collected to
the Spark driver beyond model parameters.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler, Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.functions.text import words_of
from loglens.plans import books as bk
from loglens.plans import revisions as rv
from loglens.plans import traffic as wl


def visitor_features(logs: DataFrame) -> DataFrame:
    """``ip, n, pages, hours, error_share``: requests, distinct pages, distinct local hours of the day and error share.

    Requests are added up per address and page first, so pages need no distinct count of their own; the hours are
    24 bits of one number.
    """
    tasks = wl.tasks_for(logs)
    reqs = wl.distinct_requests(wl.valid_lines(logs, "ip", "page", "log_time", "status"), tasks)
    hour = F.expr("shiftleft(1, cast(substring(log_time, 1, 2) as int))")
    per_page = reqs.select("ip", "page", hour.alias("hour"), (F.col("status") >= 400).alias("failed")).repartition(
        tasks, "ip", "page").groupBy("ip", "page").agg(
        F.count(F.lit(1)).alias("n"), F.bit_or("hour").alias("hours"), F.count_if("failed").alias("failed"))
    return per_page.groupBy("ip").agg(
        F.sum("n").alias("n"), F.count("page").alias("pages"), F.bit_count(F.bit_or("hours")).cast("bigint").alias("hours"),
        (F.sum("failed") / F.sum("n")).alias("error_share"))


def visitor_clusters(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster client addresses by behaviour: request volume, distinct pages, distinct local hours
    and error share (counts on a log scale, all standardised), with k-means.

    Returns ``ip, cluster, n, pages, hours, error_share``.
    """
    feats = visitor_features(wl._logs(spark, tables_dir))
    scaled_in = feats.select(
        "*", F.log1p("n").alias("_ln"), F.log1p("pages").alias("_lp"), F.col("hours").cast("double").alias("_h"))
    # The estimators pass over the features many times; keep the one-row-per-ip table cached.
    scaled_in = scaled_in.cache()
    vec = VectorAssembler(inputCols=["_ln", "_lp", "_h", "error_share"], outputCol="_raw").transform(scaled_in)
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(vec)
    data = scaler.transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    return model.transform(data).select(
        "ip", F.col("cluster").cast("int").alias("cluster"), "n", "pages", "hours", "error_share")


def traffic_anomaly_days(spark: SparkSession, tables_dir: str, weeks: int = 8, threshold: float = 3.0) -> DataFrame:
    """Flag days whose request count departs from a weekly seasonal baseline.

    The baseline of a day is the mean and standard deviation of the same weekday over the previous
    ``weeks`` weeks; ``z`` is the day's distance from it in standard deviations. Days without
    enough history have NULL ``z`` and are not flagged. Days without any request between the first
    and the last count as 0, so an outage is a day of its own. Returns
    ``log_date, n, expected, z, is_anomaly``.
    """
    return anomalies(wl.requests_by_day(spark, tables_dir), weeks, threshold)


def anomalies(seen: DataFrame, weeks: int = 8, threshold: float = 3.0) -> DataFrame:
    """See :func:`traffic_anomaly_days`; ``seen`` has ``log_date, n`` of days with requests."""
    days = seen.agg(F.explode(F.sequence(F.min("log_date"), F.max("log_date"))).alias("log_date"))
    daily = days.join(seen, "log_date", "left").select("log_date", F.coalesce("n", F.lit(0)).alias("n"))
    w = Window.partitionBy(F.dayofweek("log_date")).orderBy("log_date").rowsBetween(-weeks, -1)
    base = daily.withColumn("expected", F.avg("n").over(w)).withColumn("_sd", F.stddev("n").over(w)).withColumn(
        "_k", F.count("n").over(w))
    z = F.when((F.col("_k") >= 3) & (F.col("_sd") > 0), (F.col("n") - F.col("expected")) / F.col("_sd"))
    return base.select("log_date", "n", "expected", z.alias("z")).withColumn(
        "is_anomaly", F.coalesce(F.abs(F.col("z")) > threshold, F.lit(False)))


def monthly_count_forecast(spark: SparkSession, tables_dir: str, horizon: int = 12) -> DataFrame:
    """Forecast the next ``horizon`` months of dump record counts.

    A linear regression of log(count) on the month index (trend) and month-of-year indicators
    (season) is fitted to the monthly series; months are ordered by their yyyy-MM text and only
    calendar months 01-12 are used. Returns ``month, forecast``.
    """
    counts = rv.month_counts(rv._records(spark, tables_dir)).filter(
        F.col("month").rlike("^[0-9]{4}-(0[1-9]|1[0-2])$"))
    idx = (F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int") - 1)
    series = counts.select("month", idx.alias("t"), F.log("n").alias("y"))

    def features(df: DataFrame) -> DataFrame:
        moy = [(F.col("t") % 12 == m).cast("double").alias(f"_m{m}") for m in range(1, 12)]
        df = df.select("*", *moy)
        return VectorAssembler(inputCols=["t"] + [f"_m{m}" for m in range(1, 12)], outputCol="features").transform(df)

    model = LinearRegression(featuresCol="features", labelCol="y", regParam=0.0).fit(features(series))
    last = series.agg(F.max("t").alias("t0"))
    future = last.select(F.explode(F.sequence(F.col("t0") + 1, F.col("t0") + horizon)).alias("t"))
    future = future.select(
        F.concat(F.lpad((F.floor(F.col("t") / 12)).cast("string"), 4, "0"), F.lit("-"),
                 F.lpad((F.col("t") % 12 + 1).cast("string"), 2, "0")).alias("month"),
        F.col("t").cast("double").alias("t"))
    pred = model.transform(features(future))
    return pred.select("month", F.exp("prediction").alias("forecast")).orderBy("month")


def book_topics(spark: SparkSession, tables_dir: str, k: int = 5, features: int = 4096, seed: int = 7) -> DataFrame:
    """Topic mixture of every book from an LDA model over all its words.

    Words are hashed into ``features`` counts, so a book's vector has the same length however large
    the corpus's vocabulary; every round uses every book. Returns ``path, topics``.
    """
    counts = bk.word_counts_per_book(spark, tables_dir).filter(F.col("word") != "")
    hashed = counts.groupBy("path", F.pmod(F.xxhash64("word"), F.lit(features)).alias("idx")).agg(F.sum("n").alias("n"))
    per_book = hashed.groupBy("path").agg(
        F.map_from_entries(F.collect_list(F.struct("idx", F.col("n").cast("double")))).alias("_m"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(features - 1)), lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0)))
    docs = per_book.select("path", array_to_vector(dense).alias("features")).cache()
    model = LDA(k=k, maxIter=30, seed=seed, featuresCol="features", subsamplingRate=1.0).fit(docs)
    return model.transform(docs).select("path", vector_to_array("topicDistribution").alias("topics"))


def word_embeddings(spark: SparkSession, tables_dir: str, size: int = 32, min_count: int = 5,
                    seed: int = 7) -> DataFrame:
    """A vector per word occurring at least ``min_count`` times, learned by Word2Vec with each line's
    non-empty words as one sentence. Returns ``word, vector``."""
    lines = bk._books(spark, tables_dir).select(
        F.filter(words_of(F.col("text")), lambda w: w != "").alias("words")).filter(F.size("words") > 0)
    model = Word2Vec(vectorSize=size, minCount=min_count, seed=seed, inputCol="words", outputCol="v",
                     maxIter=1, numPartitions=spark.sparkContext.defaultParallelism).fit(lines)
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))
