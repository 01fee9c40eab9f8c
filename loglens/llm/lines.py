"""Dropping lines that recur across documents, such as notices, menus and signatures.

Lines are read as log messages made from templates with variable fields. A tree of fixed depth
leads to a line's leaf: first its number of tokens, then its leading tokens, with those that hold a
digit as one wildcard. In a leaf, a field may vary besides: tokens after the leading ones fall into ``STRIDES``
interleaved sets, and lines that agree in all sets but one are of one template, with the odd set
out as its variable fields. Everything is a column expression over the lines of a document; only
hashes of templates are shuffled to find those that recur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import materialize

LEADING, STRIDES = 3, 4
# Lines of fewer tokens say too little for one set of them to vary.
FEWEST_TO_VARY = 8
WHITE = r"\s\p{Z}"
# Thai to Myanmar, Khmer, Chinese and Japanese: a whole sentence may stand there without a space.
UNSPACED = r"\u0E00-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF\uFF00-\uFFEF"
# A token with a digit, or its part beside such a script. It is tried only where a token begins, so
# the time is linear in the line.
FIELD = rf"(?<![^{WHITE}{UNSPACED}])[^0-9{WHITE}{UNSPACED}]*+[0-9][^{WHITE}{UNSPACED}]*+"


def between_white_space(line: Column) -> Column:
    return F.array_remove(F.split(line, f"[{WHITE}]+"), "")


def tokens_of(line: Column) -> Column:
    """The line's tokens between white space, with each that holds a digit as the same wildcard."""
    return between_white_space(F.regexp_replace(line, FIELD, "*"))


def template_keys(line: Column, tokens: Column) -> Column:
    """Hashes of the templates that a line may come from; none for a blank line.

    One or two wildcards alone would make all numbers alike, so such a line is its own template.
    """
    n = F.size(tokens)
    only_fields = (n <= 2) & (F.size(F.array_remove(tokens, "*")) == 0)

    def varied(stride: int) -> Column:
        rest = F.filter(tokens, lambda _, i: (i < LEADING) | (i % STRIDES != stride))
        return F.xxhash64(F.lit(stride), n, rest)

    exact = F.array(F.xxhash64(F.lit(-1), n, F.when(only_fields, between_white_space(line)).otherwise(tokens)))
    return (F.when(n == 0, F.array().cast("array<bigint>")).when(n < FEWEST_TO_VARY, exact)
            .otherwise(F.concat(exact, F.array(*map(varied, range(STRIDES))))))


def drop_recurring_lines(docs: DataFrame, min_documents: int = 5, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` without lines whose template recurs in at least ``min_documents`` documents, and with
    ``n_lines`` and ``n_dropped``.

    The first line of a template, by document id and then position, stays where it is, so no content
    is lost. Lines end at a newline. Only blank lines always stay.
    A null text stays null and has no lines. Repeated rows count as documents of their own but are
    treated alike; a null id comes first. Other columns are kept; columns named ``n_lines`` or
    ``n_dropped`` are replaced. An empty table gives no rows.
    """
    docs = docs.drop("n_lines", "n_dropped")
    key = F.xxhash64(F.col(id_col), F.col(text_col)).alias("_key")
    lines = docs.select(F.col(id_col).alias("id"), key, F.posexplode(F.split(text_col, "\n")).alias("line_no", "line"))
    # The generator keeps the tokens from being worked out again for each use.
    lines = lines.select("id", "_key", "line_no", "line", F.explode(F.array(tokens_of(F.col("line")))).alias("tokens"))
    lines = materialize(lines.select("id", "_key", "line_no", template_keys(F.col("line"), F.col("tokens")).alias("templates")))
    keys = lines.select("id", "_key", "line_no", F.explode("templates").alias("template"))
    place = F.struct("id", "_key", "line_no")
    # A template counts once per document. Most occur in one, so only counts are shuffled for all.
    counts = keys.select("template", "_key").distinct().groupBy("template").count()
    recurring = materialize(counts.filter(F.col("count") >= min_documents).select("template"))
    found = materialize(keys.join(recurring, "template").select("template", place.alias("place")))
    first = materialize(found.groupBy("template").agg(F.min("place").alias("first")))
    again = found.join(first, "template").filter(F.col("place") != F.col("first")).select("place.*")
    dropped = again.groupBy("id", "_key").agg(F.collect_set("line_no").alias("_dropped"))
    dropped = materialize(dropped)
    same = F.col("d._key").eqNullSafe(F.col("x._key")) & F.col(f"d.{id_col}").eqNullSafe(F.col("x.id"))
    joined = docs.withColumn("_key", key).alias("d").join(dropped.alias("x"), same, "left").select("d.*", "_dropped")
    parts = F.split(text_col, "\n")
    kept = F.array_join(F.filter(parts, lambda _, i: ~F.array_contains("_dropped", i)), "\n")
    return joined.withColumn("n_lines", F.coalesce(F.size(parts), F.lit(0))).withColumn(
        "n_dropped", F.coalesce(F.size("_dropped"), F.lit(0))).withColumn(
        text_col, F.when(F.col("_dropped").isNull(), F.col(text_col)).otherwise(kept)).drop("_key", "_dropped")


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without lines that recur in five or more of them."""
    return drop_recurring_lines(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_lines", "n_dropped", "text")
