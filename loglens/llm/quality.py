"""Document selection by an ordinal quality model.

Raters grade some documents on a scale. The model gives every text one score, the sum of weights of
its words, their beginnings and shapes, and cuts the scale of scores at ordered thresholds: the probability of a
grade of at least k is logistic(score - threshold k). So all grades share one set of weights, and
each document gets an expected grade and the probability of reaching any grade.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 18
# The model is fitted on at most this many rated documents, chosen by a hash of their ids.
FIT_DOCUMENTS = 15_000
CACHED_WORDS = 300_000
# Letters of word beginnings: one stem may come with many endings, each of them rare.
BEGINNINGS = 4, 6
# How far from chance a feature has to be, in standard deviations: the choices, strictest first, and
# the share of ratings held out to choose by. Up to so many ratings are held out in turns.
CUT_OFFS, HELD_OUT, FEW_RATINGS = (6.0, 5.0, 4.0, 3.0), 4, 3_000
SHAPES = [(re.compile(p), r) for p, r in ((r"[^\W\d_]*[a-zß-öø-ÿ][^\W\d_]*", "a"), (r"[^\W\d_]{2,}", "A"), (r"\d+", "0"))]
_known: dict[str, tuple[int, ...]] = {}


def word_features(word: str) -> tuple[int, ...]:
    """Numbers of the word without its punctuation, of its beginnings, and of its shape (case, digits, punctuation)."""
    shape = word
    for pattern, mark in SHAPES:
        shape = pattern.sub(mark, shape)
    bare = re.sub(r"[\W_]+", "", word).lower()
    return (_number(f"w{bare}"), _number(f"s{shape[:12]}"), *(_number(f"b{k}{bare[:k]}") for k in BEGINNINGS if len(bare) >= k))


def _number(feature: str) -> int:
    return zlib.crc32(feature.encode("utf-8", "replace")) % FEATURES


def text_features(text: str | None, known: dict[str, tuple[int, ...]] = _known, weights: np.ndarray | None = None) -> list[int]:
    """Numbers of all different features of a text; none for an empty one.

    Besides those of words, texts of some length have one for how fast their vocabulary grows.
    With ``weights``, word features without a weight are left out; ``known`` keeps the others by word.
    """
    words = (text or "").split()
    different = set(words)
    found: set[int] = set()
    if len(words) >= 20:
        found.add(_number(f"v{round(20 * math.log(len(different)) / math.log(len(words)))}"))
    for word in different:
        features = known.get(word)
        if features is None:
            if len(known) >= CACHED_WORDS:
                known.clear()
            features = word_features(word)
            if weights is not None:
                features = tuple(f for f in features if weights[f])
            if len(word) <= 40:
                known[word] = features
        found.update(features)
    return sorted(found)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def telling(doc: np.ndarray, feature: np.ndarray, grades: np.ndarray, levels: int, least: float | np.ndarray) -> np.ndarray:
    """Features that some grade's documents have more or less often than chance explains: by at
    least ``least`` standard deviations, for all or for each feature. The others would only add noise to long texts' scores."""
    n = len(grades)
    count = np.bincount(feature, minlength=FEATURES)
    most = np.zeros(FEATURES)
    for k in range(levels):
        excess = (grades == k) - np.mean(grades == k)
        spread = np.sqrt(np.maximum(count * (1 - count / n) * excess.var(), 1))
        most = np.maximum(most, np.abs(np.bincount(feature, excess[doc], minlength=FEATURES)) / spread)
    return most >= least


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray, levels: int, penalty: float = 1e-4,
                steps: int = 200, least: float | np.ndarray = CUT_OFFS[0]) -> tuple[np.ndarray, np.ndarray]:
    """(weights, thresholds) of the most likely model under a squared penalty on the weights.

    Threshold k belongs to grades of at least k + 1. Steps follow the whole gradient, scaled by its
    running size (Adam).
    """
    doc = np.repeat(np.arange(len(features)), [len(f) for f in features])
    feature = np.concatenate(features)
    kept = telling(doc, feature, grades, levels, least)[feature]
    doc = doc[kept]
    used, at = np.unique(feature[kept], return_inverse=True)
    share = np.array([(grades >= k).mean() for k in range(1, levels)]).clip(0.01, 0.99)
    first = -np.log(share / (1 - share))
    # Thresholds stay in order as a first one and logarithms of the gaps.
    x = np.r_[np.zeros(len(used)), first[:1], np.log(np.maximum(np.diff(first), 0.1))]
    mean, square = np.zeros_like(x), np.zeros_like(x)
    n = len(used)
    for step in range(1, steps + 1):
        cuts = x[n] + np.r_[0.0, np.cumsum(np.exp(x[n + 1:]))]
        score = np.bincount(doc, x[at], minlength=len(features))
        ends = np.r_[-np.inf, cuts, np.inf]
        a, b = _logistic(score - ends[grades]), _logistic(score - ends[grades + 1])
        p = np.maximum(a - b, 1e-12)
        by_cut = np.zeros(levels + 1)
        np.add.at(by_cut, grades, a * (1 - a) / p)
        np.add.at(by_cut, grades + 1, -b * (1 - b) / p)
        by_cut = by_cut[1:-1] / len(features)
        tail = np.cumsum(by_cut[::-1])[::-1]
        slope = np.r_[np.bincount(at, (a + b - 1)[doc], minlength=n) / len(features) + penalty * x[:n],
                      tail[0], tail[1:] * np.exp(x[n + 1:])]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        x -= 0.05 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(FEATURES, np.float32)
    weights[used] = x[:n]
    return weights, x[n] + np.r_[0.0, np.cumsum(np.exp(x[n + 1:]))]


def best_cut_offs(features: list[np.ndarray], grades: np.ndarray, groups: np.ndarray, levels: int) -> np.ndarray:
    """Each feature's cut-off for being telling: the one whose model makes the held-out grades most
    likely in the group, such as a language, where most of the feature's documents are."""
    part = np.array([zlib.crc32(f.tobytes()) % HELD_OUT for f in features])  # copies stay together
    loss = np.zeros((len(CUT_OFFS), len(features)))
    tested = np.zeros(len(features), bool)
    for turn in range(HELD_OUT if len(features) <= FEW_RATINGS else 1):
        fitted, held = np.flatnonzero(part != turn), np.flatnonzero(part == turn)
        if not len(fitted) or not len(held):
            continue
        tested[held] = True
        for k, least in enumerate(CUT_OFFS):
            weights, cuts = fit_ordinal([features[i] for i in fitted], grades[fitted], levels, least=least)
            ends = np.r_[-np.inf, cuts, np.inf]
            total = np.array([weights[features[i]].sum(dtype=np.float64) for i in held])
            chance = _logistic(total - ends[grades[held]]) - _logistic(total - ends[grades[held] + 1])
            loss[k, held] = -np.log(np.maximum(chance, 1e-3))
    most, chosen = np.zeros(FEATURES), np.full(FEATURES, CUT_OFFS[0])
    for group in np.unique(groups):
        mine = groups == group
        count = np.bincount(np.concatenate([features[i] for i in np.flatnonzero(mine)]), minlength=FEATURES)
        best = CUT_OFFS[int(np.argmin(loss[:, mine & tested].sum(axis=1)))]
        chosen, most = np.where(count > most, best, chosen), np.maximum(count, most)
    return chosen


def train(docs: DataFrame, ratings: DataFrame, levels: int, id_col: str = "doc_id", text_col: str = "text",
          group_col: str | None = None) -> tuple[np.ndarray, np.ndarray] | None:
    """Fit the model on ``ratings`` (``id, grade`` from 0 to ``levels - 1``) of ``docs``.

    Ratings without an id or a grade on the scale are left out; of several ratings of an id the
    lowest counts. At most ``FIT_DOCUMENTS`` rated ids are used. None if no document is rated. Which features
    count is chosen for each value of ``group_col``, such as a language.
    """
    chosen = (ratings.filter(F.col("id").isNotNull() & F.col("grade").between(0, levels - 1))
              .groupBy("id").agg(F.min("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("id"), "id").limit(FIT_DOCUMENTS))
    group = F.coalesce(F.col(group_col).cast("string"), F.lit("")) if group_col else F.lit("")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), group.alias("group"))
    rated = texts.join(F.broadcast(chosen), "id").select("grade", "text", "group")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.array(text_features(t.as_py()), "<i4").tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["grade"], pa.array(found, pa.binary()), batch["group"]],
                                             ["grade", "features", "group"])

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["grade", "features", "group"])  # the same model whatever order they arrive in
        found, grades = [np.frombuffer(f, "<i4") for f in rows.features], rows.grade.to_numpy()
        least = best_cut_offs(found, grades, rows.group.to_numpy(str), levels)
        weights, cuts = fit_ordinal(found, grades, levels, least=least)
        return pd.DataFrame({"weights": [weights.tobytes()], "cuts": [cuts.tolist()]})

    rows = rated.mapInArrow(features, "grade int, features binary, group string").filter(F.length("features") > 0)
    model = rows.groupBy().applyInPandas(fit, "weights binary, cuts array<double>").first()
    return model and (np.frombuffer(model.weights, np.float32), np.array(model.cuts))


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray] | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``at_least``, the probabilities of grades of at least 1, 2, ...

    Every row is scored over its whole text; a null text is an empty one, scored by the thresholds
    alone. Without a model both are null. Columns of ``docs`` named so are replaced.
    """
    docs = docs.drop("expected_grade", "at_least")
    if model is None:
        return docs.select("*", F.lit(None).cast("double").alias("expected_grade"),
                           F.lit(None).cast("array<double>").alias("at_least"))
    sent = docs.sparkSession.sparkContext.broadcast((*model, {}))  # each worker fills its own table of words

    @F.pandas_udf("array<double>")
    def at_least(texts: pd.Series) -> pd.Series:
        weights, cuts, known = sent.value
        return pd.Series([_logistic(weights[text_features(t, known, weights)].sum(dtype=np.float64) - cuts) for t in texts])

    return docs.withColumn("at_least", at_least(F.col(text_col))).withColumn(
        "expected_grade", F.aggregate("at_least", F.lit(0.0), lambda total, p: total + p))


def select(docs: DataFrame, model: tuple[np.ndarray, np.ndarray] | None, grade: int, chance: float = 0.5,
           text_col: str = "text") -> DataFrame:
    """The scored rows of ``docs`` that reach ``grade`` with a probability of at least ``chance``;
    all rows if there is no model."""
    reached = F.coalesce(F.element_at("at_least", grade), F.lit(1.0))
    return score(docs, model, text_col).filter(reached >= chance)


def grade_of(quality: Column, toxic: Column) -> Column:
    """0 for toxic, 1 for poor, 2 for good documents; null if either label is missing."""
    return F.when(quality.isNull() | toxic.isNull(), None).when(toxic == 1, 0).otherwise(F.when(quality == 1, 2).otherwise(1))


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return labels.select(F.col("doc_id").alias("id"), grade_of(F.col("quality"), F.col("toxic")).alias("grade"))


def select_good(docs: DataFrame, tables_dir: str) -> DataFrame:
    """The scored rows of ``docs`` that are probably good, by the ratings in ``tables_dir``."""
    return select(docs, train(docs, ratings(docs.sparkSession, tables_dir), levels=3, group_col="lang"), grade=2)


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents worth training on: neither toxic nor poor, each with its expected grade from 0
    to 2 and the probability of being good."""
    return select_good(spark.read.parquet(f"{tables_dir}/documents.parquet"), tables_dir).select(
        "doc_id", "expected_grade", F.col("at_least")[0].alias("p_not_toxic"), F.col("at_least")[1].alias("p_good"))
