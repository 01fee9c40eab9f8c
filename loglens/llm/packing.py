"""Packing documents into fixed-length training sequences with little padding.

Every task tokenizes its documents and packs them at once by best fit, longest first. Sequences
that are nearly full are final. The others become single items of the next round, in which fewer
tasks each take the leftovers of several and pack them again, until one task is enough.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.bpe import id_table
from loglens.session import materialize

# Items that one task packs at once, and so the most it holds in memory.
ITEMS_PER_TASK = 100_000


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each item: longest first, each into the fullest bin that has room.

    Bins are numbered by the item that opened them. ``sizes`` are at most ``capacity``.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r: there is a bin with r tokens of room
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, i
        bins[i], offsets[i] = b, capacity - room
        if room > size:
            by_room[room - size].append(b)
            rooms |= 1 << (room - size)
    return bins, offsets


def _pack_again(capacity: int):
    """Packs whole bins (all pieces with one ``bin``) as single items."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)  # at most ITEMS_PER_TASK bins or so, see pack_documents
        if not batches:
            return
        t = pa.Table.from_batches(batches)
        old, at, inverse = np.unique(t["bin"].to_numpy(), return_index=True, return_inverse=True)
        into, base = best_fit(t["fill"].to_numpy()[at], capacity)
        fills = np.zeros(len(old), np.int64)
        np.add.at(fills, into, t["fill"].to_numpy()[at])
        t = t.set_column(t.schema.get_field_index("offset"), "offset", pa.array(t["offset"].to_numpy() + base[inverse]))
        t = t.set_column(t.schema.get_field_index("bin"), "bin", pa.array(old[into][inverse]))
        t = t.set_column(t.schema.get_field_index("fill"), "fill", pa.array(fills[into][inverse]))
        yield from t.to_batches()

    return pack


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", nearly_full: float = 0.995) -> DataFrame:
    """``<id_col>, piece, start, length, ids_crc32, sequence_id, offset``: where each document's
    tokens lie in sequences of at most ``capacity`` tokens.

    A document is its token ids followed by ``end_id``. Only documents longer than ``capacity`` are
    cut, into pieces of ``capacity`` of which the first may be shorter. ``ids_crc32`` is the CRC-32
    of a piece's ids as little-endian unsigned 32-bit numbers. Sequences are gapless from offset 0.

    A null text is packed as an empty one (just ``end_id``). Repeated rows and ids are packed as
    often as they occur; null ids are kept; other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, rows, made = id_table(vocabulary.value), [], TaskContext.get().partitionId() << 40

        def packed() -> pa.RecordBatch:
            nonlocal made
            ids, piece, start, length, crc = zip(*rows)
            sizes = np.array(length, np.int64)
            bins, offsets = best_fit(sizes, capacity)
            fills = np.zeros(len(sizes), np.int64)
            np.add.at(fills, bins, sizes)
            batch = pa.RecordBatch.from_arrays(
                [pa.array(ids, id_type), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(sizes),
                 pa.array(crc, pa.int64()), pa.array(bins + made), pa.array(offsets), pa.array(fills[bins])],
                ["id", "piece", "start", "length", "ids_crc32", "bin", "offset", "fill"])
            made += len(rows)
            rows.clear()
            return batch

        id_type = None
        for batch in batches:
            id_type = batch.column(0).type
            texts = table.values(t.as_py() for t in batch.column(1))
            for doc, words in zip(batch.column(0).to_pylist(), texts):
                ids = b"".join(words) + end
                n = len(ids) // 4
                first = n % capacity or capacity
                cuts = [0, *range(first, n + 1, capacity)]
                rows += [(doc, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                if len(rows) >= ITEMS_PER_TASK:
                    yield packed()
        if rows:
            yield packed()

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long, bin long, offset long, fill long"
    packed = materialize(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(tokenize, schema))
    full = F.col("fill") >= int(capacity * nearly_full)
    done, tasks = [], None
    while True:
        done.append(packed.filter(full))
        rest = packed.filter(~full)
        # A sequence's first piece has offset 0, so these rows count the leftover sequences.
        left = rest.filter(F.col("offset") == 0).count()
        needed = -(-left // ITEMS_PER_TASK)
        if left < 2 or tasks and (tasks == 1 or needed > 0.9 * tasks):  # leftovers no longer fit together
            done.append(rest)
            break
        tasks = needed
        rest = rest.repartition(1) if tasks == 1 else rest.repartition(tasks, "bin")
        packed = materialize(rest.mapInArrow(_pack_again(capacity), schema))
    return reduce(DataFrame.union, done).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", F.col("bin").alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"))
