"""Mixing text sources to target shares when some sources are too small for theirs.

Each source gets a share of the wanted total by weight, but no document may be read more than a
set number of times, so a source's target stops at that many times its size. What it cannot take
goes to the others by weight, again until no source is above its cap. A document is then taken as
often as its source's target divided by the source's size: the whole part always, and once more
for documents chosen by a seeded draw until the source's words come to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.session import materialize

# Draws of a source are counted in so many ranges first; only the range in which a source's target
# falls is then looked at document by document.
DRAW_RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_by_weight(sources: DataFrame, total: float) -> DataFrame:
    """Adds ``target`` to rows with ``weight`` and ``cap``: shares of ``total`` by weight, none
    above its cap, with the excess shared again among the rest.

    Each round is one aggregate over the sources; rounds end when no further source is capped. If
    all caps together stay below ``total``, every target is its cap.
    """
    level = 0.0  # the target per unit of weight of sources below their cap
    while True:
        capped = F.col("cap") <= F.col("weight") * F.lit(level)
        used, open_weight = sources.agg(
            F.sum(F.when(capped, F.col("cap")).otherwise(0.0)), F.sum(F.when(capped, 0.0).otherwise(F.col("weight")))).first()
        if not open_weight:
            break
        higher = (total - used) / open_weight
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sources.withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.lit(level)))


def _draw(id_col: str, seed: int) -> Column:
    """A seeded number from 0 to 1 that depends on the document's id alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) / F.lit(float(1 << 53))).alias("draw")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), ratio: float = 1.5,
                max_epochs: float = 2.0, seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: ``<id_col>, size, source, source_size, target, times, taken``.

    ``weights`` go to the sources in code-point order with null last, and repeat. The mix aims at
    ``ratio`` times the words of all documents. ``size`` is in words, ``taken`` is ``times * size``.

    A null source is a source of its own. A null or blank text has size 0 and is taken as often as
    its draw says. Rows that share an id share the draw, so repeated rows are taken alike. A source
    without words has target 0. An empty table gives no rows. The same rows, weights and seed give
    the same mix on every run. The documents are read once; no text is shuffled.
    """
    rows = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                   word_count(F.col(text_col)).alias("size"), _draw(id_col, seed)))
    plan = source_plan(rows, weights, ratio, max_epochs)
    return taken_times(rows, plan).select(
        F.col("id").alias(id_col), "size", "source", "source_size", "target", "times",
        (F.col("times") * F.col("size")).alias("taken"))


def source_plan(rows: DataFrame, weights: tuple[float, ...], ratio: float, max_epochs: float) -> DataFrame:
    """One row per source: ``source, source_size, target, whole, below``.

    Documents of the source are taken ``whole`` times, and once more if their draw is at most ``below``.
    """
    ranges = materialize(rows.groupBy("source", F.floor(F.col("draw") * DRAW_RANGES).alias("range"))
                         .agg(F.sum("size").alias("words")))
    sources = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    # One row per source here, however many documents there are.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    sources = materialize(sources.select("source", "source_size", weight.alias("weight"),
                                         (F.col("source_size") * F.lit(float(max_epochs))).alias("cap")))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    filled = fill_by_weight(sources, ratio * total).withColumn("whole", F.floor(epochs)).withColumn(
        "extra", F.col("target") - F.col("whole") * F.col("source_size"))

    same = F.col("r.source").eqNullSafe(F.col("s.source"))
    before = F.coalesce(F.sum("words").over(
        Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = (ranges.withColumn("before", before).alias("r").join(filled.alias("s"), same)
            .filter((F.col("before") < F.col("extra")) & (F.col("extra") <= F.col("before") + F.col("words")))
            .select("s.source", "range", (F.col("extra") - F.col("before")).alias("missing")))
    # Within the range where the target falls: stop at the document that comes nearest to it.
    together = F.sum("size").over(Window.partitionBy("source", "range").orderBy("draw")
                                  .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    there = (rows.withColumn("range", F.floor(F.col("draw") * DRAW_RANGES)).alias("r")
             .join(last.alias("s"), same & (F.col("r.range") == F.col("s.range")))
             .select("r.source", "r.range", "draw", "size", "missing").withColumn("together", together))
    start = F.struct(F.col("missing").alias("off"), (F.col("range") / DRAW_RANGES - 2.0 ** -54).alias("below"))
    stop = F.struct(F.abs(F.col("together") - F.col("missing")).alias("off"), F.col("draw").alias("below"))
    below = there.groupBy("source").agg(F.least(F.min(start), F.min(stop))["below"].alias("below"))
    return materialize(filled.alias("s").join(below.alias("r"), same, "left").select(
        "s.source", "source_size", "target", "whole", F.coalesce("below", F.lit(-1.0)).alias("below")))


def taken_times(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (with ``source`` and ``draw``) and, from their source's plan, ``times``."""
    return (rows.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
            .select("d.*", "source_size", "target",
                    (F.col("whole") + (F.col("draw") <= F.col("below")).cast("int")).cast("long").alias("times")))


def mixed(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), ratio: float = 1.5, max_epochs: float = 2.0,
          seed: int = 7, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` says, maybe not at all."""
    draw = _draw(id_col, seed)
    rows = materialize(docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), draw))
    plan = source_plan(rows, weights, ratio, max_epochs).select(F.col("source").alias("_source"), "whole", "below")
    times = F.col("whole") + (F.col("_draw") <= F.col("below")).cast("int")
    drawn = docs.withColumn("_draw", draw).join(plan, F.col(source_col).eqNullSafe(F.col("_source")))
    return drawn.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select(docs.columns)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents' mix with source weights 3, 1, 2 and so on, 1.5 times their words in all."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "times")
