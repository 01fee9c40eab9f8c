"""Removing long passages that occur more than once in a corpus, byte for byte.

A passage of ``width`` bytes is repeated if the suffixes of the corpus that start with it number
more than one. Sorting all suffixes at once would take many times the corpus in memory and disk, so
the work is bounded in two steps.

* A difference cover is a small set of positions modulo a period such that any two positions of the
  text reach it together within one period. Two equal passages therefore hold a pair of equal
  shorter strings at cover positions. Ranking these strings, which start at every sixteenth
  position or so, finds where long ties between suffixes can be at all.
* The remaining suffixes are sorted by the 64-bit hash of their first ``width`` bytes, one bucket
  of hashes at a time. Neighbours with equal hashes are repeated.

Documents are kept in chunks of a few MB. A chunk sends each hash once, however often it holds it,
so a passage that fills a third of the corpus still arrives as one number per chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import materialize

# Documents are worked on in chunks of about this size; a longer one is a chunk of its own.
CHUNK_BYTES = 4 << 20
# Any two positions meet in this set, modulo the period, within one period.
PERIOD = 273
COVER = (1, 2, 4, 8, 16, 32, 64, 91, 117, 128, 137, 182, 195, 205, 234, 239, 256)
# Suffix buckets are sorted in so many turns, each of which shuffles its share of the hashes.
TURNS = 4
MULTIPLIER = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


@contextmanager
def dropping_shuffles(spark: SparkSession):
    """Let Spark delete the shuffle files of each finished query at once."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def window_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """64-bit hashes of all strings of ``width`` bytes, by position; equal for equal strings."""
    global _powers
    if len(text) < width:
        return np.zeros(0, np.uint64)
    while _powers.shape[1] < len(text):  # powers of the multiplier and of its inverse, doubled in length
        step = [pow(m, _powers.shape[1], 1 << 64) for m in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64))]
        _powers = np.hstack([_powers, _powers * np.array(step, np.uint64)[:, None]])
    symbols = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(symbols[text] * _powers[0, :len(text)], out=sums[1:])
    h = (sums[width:] - sums[:-width]) * _powers[1, :len(text) - width + 1]
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ h >> np.uint64(32)


def starts_within(ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each position of a chunk: its place in its document, and whether ``width`` bytes follow there."""
    sizes = np.diff(np.r_[0, ends])
    position = np.arange(ends[-1] if len(ends) else 0)
    return position - np.repeat(ends - sizes, sizes), position + width <= np.repeat(ends, sizes)


def _pack(data: bytes) -> bytes:
    return pa.compress(data, codec="zstd", asbytes=True)


def _unpack(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size, codec="zstd", asbytes=True), np.uint8)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


def _cover(text: np.ndarray, ends: np.ndarray, _: bytes | None, width: int) -> np.ndarray:
    """Cover positions that are followed by ``width`` bytes of their document."""
    place, whole = starts_within(ends, width)
    member = np.zeros(PERIOD, bool)
    member[list(COVER)] = True
    return np.flatnonzero(member[place % PERIOD] & whole)


def _masked(text: np.ndarray, ends: np.ndarray, mask: bytes, width: int) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(_unpack(mask, -(-len(text) // 8)), count=len(text)))


def repeated_strings(chunks: DataFrame, width: int, choose: Callable, turns: int) -> DataFrame:
    """``chunk, found``: which of the different strings at the chosen positions of a chunk, in the
    order of their hashes, occur elsewhere at a chosen position, as bits of successive buckets."""
    per_turn = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = per_turn * turns

    def send(turn: int):
        schema = pa.schema({"bucket": pa.int32(), "chunk": pa.int64(), "hashes": pa.binary(), "twice": pa.binary()})

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in _rows(batches):
                ends = np.array(row["ends"], np.int64)
                text = _unpack(row["text"], int(ends[-1]) if len(ends) else 0)
                h = window_hashes(text, width)[choose(text, ends, row["mask"], width)]
                edge = [np.uint64(min(-(-(b << 64) // buckets), (1 << 64) - 1)) for b in range(turn * per_turn, (turn + 1) * per_turn + 1)]
                h = h[(h >= edge[0]) & ((h < edge[-1]) | (turn == turns - 1))]
                different, count = np.unique(h, return_counts=True)
                cuts = np.r_[0, np.searchsorted(different, np.array(edge[1:-1], np.uint64)), len(different)]
                yield _batch([{"bucket": turn * per_turn + k, "chunk": row["chunk"], "hashes": different[a:b].tobytes(),
                               "twice": np.packbits(count[a:b] > 1).tobytes()}
                              for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a], schema)

        return chunks.select("chunk", "ends", "text", "mask").mapInArrow(
            work, "bucket int, chunk long, hashes binary, twice binary")

    def sort(bucket: pa.Table) -> pa.Table:
        parts = [np.frombuffer(h.as_py(), np.uint64) for h in bucket["hashes"]]
        h = np.concatenate(parts)
        order = np.argsort(h, kind="stable")
        tie = np.diff(h[order]) == 0
        found = np.zeros(len(h), bool)
        found[order[1:]] |= tie
        found[order[:-1]] |= tie
        found |= np.concatenate([np.unpackbits(np.frombuffer(t.as_py(), np.uint8), count=len(p))
                                 for t, p in zip(bucket["twice"], parts)]).astype(bool)
        cuts = np.cumsum([0, *map(len, parts)])
        return pa.table({"chunk": bucket["chunk"], "bucket": bucket["bucket"], "n": pa.array(np.diff(cuts).astype(np.int32)),
                         "bits": pa.array([np.packbits(found[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    done = [materialize(send(turn).groupBy("bucket").applyInArrow(sort, "chunk long, bucket int, n int, bits binary"))
            for turn in range(turns)]
    return reduce(DataFrame.union, done).groupBy("chunk").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "n", "bits"))).alias("found"))


def _found_at(text: np.ndarray, positions: np.ndarray, width: int, found: list[dict] | None) -> np.ndarray:
    """The positions whose string was found elsewhere."""
    if not found:
        return positions[:0]
    bits = np.concatenate([np.unpackbits(np.frombuffer(f["bits"], np.uint8), count=f["n"]) for f in found])
    _, which = np.unique(window_hashes(text, width)[positions], return_inverse=True)
    return positions[bits[which].astype(bool)]


_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def _summary(doc, text: np.ndarray, removed: np.ndarray) -> dict:
    edges = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(-1, 2)
    return {"id": doc, "n_bytes": len(text), "n_removed": int(removed.sum()), "n_spans": len(edges),
            "spans": [{"start": a, "end": b} for a, b in edges.tolist()],
            "kept_sha256": hashlib.sha256(text[~removed].tobytes()).hexdigest()}


def repeated_passages(docs: DataFrame, width: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, n_bytes, n_removed, n_spans, kept_sha256, spans``: what is left of each document without
    the bytes covered by a string of ``width`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes; strings never cross documents, may overlap, and are judged on the whole
    input. ``n_spans`` counts the removed runs and
    ``spans`` says where they are (byte offsets, see :func:`without_spans`); ``kept_sha256`` is the hash of the bytes left over.
    A null text is an empty one. Repeated rows are documents of their own, so their texts repeat
    each other; null and repeated ids are kept; other columns are ignored; an empty table gives no
    rows. ``width`` must be above the cover's period of 273.

    Different strings whose 64-bit hashes agree are taken for equal. Among n hashed strings, n^2 / 2^65
    such pairs are to be expected.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    short = width - PERIOD + 1

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, n, kind = [], [], 0, TaskContext.get().partitionId() << 33, None

        def chunk() -> pa.RecordBatch:
            schema = pa.schema({"chunk": pa.int64(), "ids": pa.list_(kind), "ends": pa.list_(pa.int64()), "text": pa.binary()})
            return _batch([{"chunk": n, "ids": ids, "ends": np.cumsum([len(t) for t in texts]).tolist(),
                            "text": _pack(b"".join(texts))}], schema)

        for batch in batches:
            kind = batch.column(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc)
                texts.append((text.as_py() or "").encode())
                size += len(texts[-1])
                if size >= CHUNK_BYTES:
                    yield chunk()
                    ids, texts, size, n = [], [], 0, n + 1
        if ids:
            yield chunk()

    def separate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keeps the documents that may hold repeated strings, with the positions where these may
        start, and sums up the others."""
        for batch in batches:
            kinds = pa.schema({"chunk": pa.int64(), "ids": batch.schema.field("ids").type, "ends": pa.list_(pa.int64()),
                               "text": pa.binary(), "mask": pa.binary(), "others": pa.list_(pa.struct({
                                   "id": batch.schema.field("ids").type.value_type, "n_bytes": pa.int64(),
                                   "n_removed": pa.int64(), "n_spans": pa.int64(), "spans": _SPANS, "kept_sha256": pa.string()}))})
            for row in _rows([batch]):
                ends = np.array(row["ends"], np.int64)
                text = _unpack(row["text"], int(ends[-1]))
                near = np.zeros(len(text) + 1, np.int32)
                at = _found_at(text, _cover(text, ends, None, short), short, row["found"])
                np.add.at(near, np.maximum(at - PERIOD + 1, 0), 1)
                near[at + 1] -= 1
                mask = (np.cumsum(near[:-1]) > 0) & starts_within(ends, width)[1]
                ids, texts, masks, others = [], [], [], []
                for doc, a, b in zip(row["ids"], np.r_[0, ends[:-1]], ends):
                    if mask[a:b].any():
                        ids.append(doc)
                        texts.append(text[a:b])
                        masks.append(mask[a:b])
                    else:
                        others.append(_summary(doc, text[a:b], np.zeros(b - a, bool)))
                joined = np.concatenate(texts) if texts else text[:0]
                bits = np.packbits(np.concatenate(masks)) if masks else joined
                yield _batch([{"chunk": row["chunk"], "ids": ids, "ends": np.cumsum([len(t) for t in texts]).astype(int).tolist(),
                               "text": _pack(joined.tobytes()), "mask": _pack(bits.tobytes()), "others": others}], kinds)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = pa.schema({"id": batch.schema.field("ids").type.value_type, "n_bytes": pa.int64(),
                               "n_removed": pa.int64(), "n_spans": pa.int64(), "spans": _SPANS, "kept_sha256": pa.string()})
            for row in _rows([batch]):
                ends = np.array(row["ends"], np.int64)
                text = _unpack(row["text"], int(ends[-1]) if len(ends) else 0)
                at = _found_at(text, _masked(text, ends, row["mask"], width), width, row["found"])
                edge = np.zeros(len(text) + width + 1, np.int32)
                edge[at] += 1
                edge[at + width] -= 1
                removed = np.cumsum(edge)[:len(text)] > 0
                yield _batch([_summary(d, text[a:b], removed[a:b]) for d, a, b in zip(row["ids"], np.r_[0, ends[:-1]].astype(int), ends)]
                             + row["others"], kinds)

    with dropping_shuffles(spark):
        chunks = materialize(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
            chunked, f"chunk long, ids array<{id_type}>, ends array<long>, text binary"))
        ties = repeated_strings(chunks.withColumn("mask", F.lit(None).cast("binary")), short, _cover, 1)
        summary = f"id {id_type}, n_bytes long, n_removed long, n_spans long, spans array<struct<start:long,end:long>>, kept_sha256 string"
        fields = summary.replace(", ", ",").replace(" ", ":")
        left = materialize(chunks.join(ties, "chunk", "left").mapInArrow(
            separate, f"chunk long, ids array<{id_type}>, ends array<long>, text binary, mask binary, others array<struct<{fields}>>"))
        found = repeated_strings(left, width, _masked, TURNS)
        result = materialize(left.join(found, "chunk", "left").mapInArrow(remove, summary))
    return result.select(F.col("id").alias(id_col), "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans")


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the given byte ranges. What is left of a character that was cut in two becomes U+FFFD."""
    raw = text.cast("binary")
    # A kept part lies between the end of one range and the start of the next.
    ends = F.concat(F.array(F.lit(0).cast("long")), spans["end"])
    starts = F.concat(spans["start"], F.array(F.octet_length(text).cast("long")))
    kept = F.zip_with(ends, starts, lambda a, b: F.substring(raw, a.cast("int") + 1, (b - a).cast("int")))
    joined = F.aggregate(kept, F.lit(b""), lambda whole, part: F.concat(whole, part))
    return F.make_valid_utf8(joined.cast("string"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages of 400 bytes and more that they share or repeat."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
