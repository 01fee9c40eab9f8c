"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits are linked.

Bit k of a text's fingerprint is 1 if bit k is set in over half of its word shingles' hashes.
Fingerprints are compared, not documents, so exact copies cost nothing. To find fingerprints within
``max_bits`` of each other, the 64 bits lie on a ring of ``max_bits + 2`` segments. Two such
fingerprints agree in at least two whole segments, which serve as the join key, and from one of
them on the differences along the ring stay within the share that the segments passed so far have
of ``max_bits``. Pairs that break every such chain are dropped before the full count of bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.operators.graph import connected_components
from loglens.session import materialize

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle: int) -> int:
    """The text's fingerprint as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased, words are runs of anything but ASCII white space, shingles are
    ``shingle`` words joined by spaces, or all words if there are fewer.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = (np.cumsum([len(w) + 1 for w in words]) - 1).tolist()
    starts = [0, *(e + 1 for e in ends[:-1])]
    ends = ends[shingle - 1:] or ends[-1:]
    ones = np.zeros(64, np.int64)
    for k in range(0, len(ends), SHINGLES_AT_ONCE):
        spans = zip(starts[k:k + SHINGLES_AT_ONCE], ends[k:k + SHINGLES_AT_ONCE])
        hashes = b"".join([xxhash.xxh64_digest(line[a:b], HASH_SEED) for a, b in spans])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``id, fingerprint`` of every row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(work, f"id {kind}, fingerprint long")


def ring_segments(count: int) -> list[int]:
    """Bit masks (signed) of ``count`` segments that share out 64 bits as evenly as they can."""
    edges = [64 * k // count for k in range(count + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _bits(x: Column, mask: int) -> Column:
    return F.bit_count(x.bitwiseAND(F.lit(mask)))


def within(a: Column, b: Column, max_bits: int) -> Column:
    """Whether ``a`` and ``b`` differ in at most ``max_bits`` bits, ring chains first."""
    x, masks = a.bitwiseXOR(b), ring_segments(max_bits + 2)
    n = len(masks)

    def chain(start: int, length: int) -> Column:
        sums = [sum((_bits(x, masks[(start + k) % n]) for k in range(1, size)), _bits(x, masks[start]))
                <= size * max_bits // n for size in range(1, length + 1)]
        return reduce(Column.__and__, sums)

    return reduce(Column.__or__, [chain(s, 3) for s in range(n)]) & (F.bit_count(x) <= max_bits)


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of a task that connect what earlier ones do not: fewer than it has fingerprints."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = x = parent.get(up, up)
        return x

    for batch in batches:
        kept = []
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ra, rb = root(a), root(b)
            if ra != rb:
                parent[ra] = rb
                kept.append((a, b))
        if kept:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*kept))], ["src", "dst"])


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """``src, dst``: links between distinct fingerprints within ``max_bits``, enough of them to
    connect all that are connected.

    Within one join key, fingerprints close to the key's smallest are linked to it alone, so a
    large group of near copies does not turn into all its pairs.
    """
    masks = ring_segments(max_bits + 2)
    keys = F.array(*(F.struct(F.lit(k).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(a | b)).alias("bits"))
                     for k, (a, b) in enumerate(combinations(masks, 2))))
    rows = prints.select("fingerprint", F.explode(keys).alias("key")).select("key.table", "key.bits", "fingerprint")
    group = Window.partitionBy("table", "bits")
    rows = rows.withColumn("first", F.min("fingerprint").over(group)).withColumn("n", F.count("*").over(group))
    rows = rows.filter("n > 1").drop("n").withColumn("near", within(F.col("fingerprint"), F.col("first"), max_bits))
    rows = materialize(rows)
    a, b = rows.alias("a"), rows.filter("fingerprint != first").alias("b")
    x = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    # Close pairs share several keys; the first of them counts.
    first_shared = F.coalesce(*(F.when(x.bitwiseAND(F.lit(p | q)) == 0, k) for k, (p, q) in enumerate(combinations(masks, 2))))
    pairs = a.join(b, (F.col("a.table") == F.col("b.table")) & (F.col("a.bits") == F.col("b.bits")) & (first_shared == F.col("a.table"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint")) & ~(F.col("a.near") & F.col("b.near"))
                   & within(F.col("a.fingerprint"), F.col("b.fingerprint"), max_bits))
    stars = rows.filter("near and fingerprint != first").select(F.col("first").alias("src"), F.col("fingerprint").alias("dst"))
    return stars.union(pairs.select(F.col("a.fingerprint").alias("src"), F.col("b.fingerprint").alias("dst")).mapInArrow(_forest, "src long, dst long"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``<id_col>, fingerprint, component_id``: the group of near-duplicates of every row.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; ``component_id``
    is the smallest id that can be reached over links. Texts that are null or have no words have
    fingerprint 0 and are linked like any other. Repeated rows and ids stay, each with its text's
    group. Null ids count only in a group of nothing else, whose ``component_id`` is null. Other
    columns are ignored; an empty table gives no rows. Documents are read once; only ids and
    fingerprints are shuffled.
    """
    prints = materialize(fingerprints(docs, shingle, id_col, text_col))
    smallest = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    groups = connected_components(linked_fingerprints(smallest.select("fingerprint"), max_bits))
    linked = smallest.join(groups, smallest.fingerprint == groups.node)
    first_ids = linked.groupBy("component").agg(F.min("first_id").alias("low"))
    low = linked.join(first_ids, "component").select("fingerprint", "low")
    found = materialize(smallest.join(low, "fingerprint", "left").select(
        "fingerprint", F.coalesce("low", "first_id").alias("component_id")))
    return prints.join(found, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that of the smallest id.

    Documents are told apart by id and text, so rows that share only one of them are not lost: of
    repeated rows one stays, and documents without an id stay if no near-duplicate has one.
    """
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    keyed = docs.withColumn("_key", key)
    groups = near_duplicates(keyed, shingle, max_bits, "_key", text_col)
    kept = groups.filter(F.col("_key") == F.col("component_id")).select("_key").distinct()
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash over 4-word shingles differs in at most 4 bits."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
