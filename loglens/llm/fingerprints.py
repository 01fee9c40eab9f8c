"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur. Sample k draws one word of the text so
that two texts draw the same (word, level) with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones. The share of equal
samples of two fingerprints therefore estimates that similarity.

For word w with weight S, sample k takes r and c from Gamma(2, 1) and b from [0, 1), all three
fixed by hashes of w and k. With t = floor(ln S / r + b), the word's value is
ln c - r * (t - b + 1), and the sample is the (w, t) of the smallest value. Everything is a column
expression; values and samples are packed into one number, so the minimum is a plain aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of any script other than letters and digits.
BETWEEN_WORDS = r"[^\p{L}\p{N}]+"
SAMPLES_PER_ROW = 4
UNIT = 1 << 21


def _unit(h: Column, shift: int) -> Column:
    """21 bits of a hash as a number strictly between 0 and 1."""
    return (F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(UNIT - 1)) + F.lit(0.5)) / F.lit(float(UNIT))


def _packed(log_weight: Column, k: int) -> Column:
    """Value (upper 31 bits) and sample (lower 32 bits) of a word; null if it has no weight."""
    r, b = F.col(f"r{k}"), F.col(f"b{k}")
    t = F.floor(log_weight / r + b)
    value = F.greatest(F.lit(0.0), F.least(F.lit(127.9), F.col(f"c{k}") - r * (t - b + 1) + 96))
    sample = F.col("word").bitwiseXOR(t * F.lit(0x9E3779B9)).bitwiseAND(F.lit(0xFFFFFFFF))
    return F.when(log_weight.isNotNull(), F.shiftleft(F.floor(value * (1 << 24)).cast("long"), 32).bitwiseOR(sample))


def sample_texts(rows: DataFrame, text_cols: list[str], samples: int = 64) -> DataFrame:
    """``rows`` with each of ``text_cols`` replaced by its samples, an array of ``samples`` numbers.

    Words are runs of letters and digits, lower-cased; a text without any, or a null one, has the
    single word "". So all such texts are alike, and equal texts always have equal samples. Each
    row, repeated or not, gives one row, with its other columns, null or not, as they are.

    Rows partitioned by one of the other columns (after a join, say) are worked out in place;
    otherwise their word counts are shuffled.
    """
    names = [c for c in rows.columns if c not in text_cols]
    keys = [f"_key{i}" for i in range(len(names))]  # no name of the caller's meets one of those below
    rows = rows.select(*(F.col(c).alias(k) for c, k in zip(names, keys)), *text_cols)
    texts = F.array(*(F.struct(F.lit(i).alias("which"), F.coalesce(F.col(c), F.lit("")).alias("text"))
                      for i, c in enumerate(text_cols)))
    words = rows.withColumn("_row", F.monotonically_increasing_id()).select(*keys, "_row", F.explode(texts).alias("t"))
    words = words.select(*keys, "_row", F.col("t.which").alias("which"),
                         F.explode_outer(F.array_remove(F.split(F.lower("t.text"), BETWEEN_WORDS), "")).alias("word"))
    words = words.withColumn("word", F.coalesce("word", F.lit("")))
    keys = [*keys, "_row"]
    weights = words.groupBy(*keys, F.xxhash64("word").alias("word")).agg(
        *(F.sum((F.col("which") == i).cast("long")).alias(f"n{i}") for i in range(len(text_cols))))
    # The logarithm of 0 occurrences is null.
    weights = weights.select(*keys, "word", *(F.ln(f"n{i}").alias(f"w{i}") for i in range(len(text_cols))))
    blocks = weights.select("*", F.explode(F.sequence(F.lit(0), F.lit(samples // SAMPLES_PER_ROW - 1))).alias("block"))
    hashed = blocks.select("*", *(F.xxhash64("word", F.col("block") * SAMPLES_PER_ROW + k, F.lit(s)).alias(f"h{s}{k}")
                                  for k in range(SAMPLES_PER_ROW) for s in range(2)))
    drawn = hashed.select(*keys, "word", "block", *(f"w{i}" for i in range(len(text_cols))), *(
        x for k in range(SAMPLES_PER_ROW) for x in (
            (-F.ln(_unit(F.col(f"h0{k}"), 0) * _unit(F.col(f"h0{k}"), 21))).alias(f"r{k}"),
            F.ln(-F.ln(_unit(F.col(f"h1{k}"), 0) * _unit(F.col(f"h1{k}"), 21))).alias(f"c{k}"),
            _unit(F.col(f"h0{k}"), 42).alias(f"b{k}"))))
    smallest = drawn.groupBy(*keys, "block").agg(
        *(F.min(_packed(F.col(f"w{i}"), k)).alias(f"m{i}{k}") for i in range(len(text_cols)) for k in range(SAMPLES_PER_ROW)))
    parts = F.array_sort(F.collect_list(F.struct("block", *(
        F.array(*(F.col(f"m{i}{k}").bitwiseAND(F.lit(0xFFFF)).cast("int") for k in range(SAMPLES_PER_ROW))).alias(f"s{i}")
        for i in range(len(text_cols))))))
    gathered = smallest.groupBy(*keys).agg(parts.alias("_parts"))
    return gathered.select(*(F.col(k).alias(c) for c, k in zip(names, keys)), *(F.flatten(F.col(f"_parts.s{i}")).alias(c) for i, c in enumerate(text_cols)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples: an estimate of the texts' generalised Jaccard similarity."""
    same = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda equal: equal)
    return F.size(same) / F.size(a)


def fingerprint_string(samples: Column) -> Column:
    """Four hexadecimal digits per sample."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.lower(F.hex(x)), 4, "0")), "")
