"""Phrases whose words stand together more often than chance: collocations, from a weighted de Bruijn graph.

Texts are split into pieces at punctuation and line ends, and pieces into words. For phrases of up to L words the
nodes are runs of L-1 words, and every place where L words follow each other is an edge from its first L-1
words to its last L-1. Only edges are counted over the corpus. All shorter counts follow from them: a run occurs as
often as edges leave its node, plus once for every piece that ends with it. Pieces' ends are kept as edges
with fewer than L words, so one pass over the edges corrects all lengths.

Frequent edges that run through nodes with one way in and one way out carry the same count. Such paths are
compacted to one passage: the words on it never occur often in any other company.

Input: a table with a text and a language column; other columns are ignored. A null text counts as empty, a null
language as ``und``; repeated rows count as often as they occur. An empty table gives no phrases. Very long texts
need memory for one text and ``MOST_WORDS`` words in a task.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.session import materialize

LONGEST = 3
FEWEST = 10
# A phrase is left out if a longer one has at least this percentage of its occurrences.
ABSORBED_PERCENT = 50
BEST_PER_LANGUAGE = 2000
PARTS_OF_LANGUAGE = 16
UNKNOWN_LANGUAGE = "und"
# Bytes of text that a task holds, words that it numbers and counts at once, and word runs that it returns at once.
MOST_BYTES = 4_000_000
MOST_WORDS = 1_000_000
RUNS_IN_BATCH = 200_000
# Word runs are dealt over so many groups for each shuffle partition: many, so that partitions are about equal.
GROUPS_PER_PARTITION = 16

# Bytes that end a piece become full stops, A-Z become a-z; all are ASCII, so UTF-8 text stays intact.
_NORMALISED = bytes.maketrans(b",;:!?\n\x0b\x0c\r" + bytes(range(65, 91)), b"." * 9 + bytes(range(97, 123)))


def edge_counts(texts: DataFrame, longest: int = LONGEST) -> DataFrame:
    """``bucket, lang, n, grams`` from ``lang, text``: each word with the ``longest - 1`` that follow it in its piece, or fewer
    at the piece's end. Equal ones are added up only within some millions of words.

    ``grams`` has one such run on each line, all of which occur ``n`` times: a few long rows take less than half the room of
    a row for each run when they are shuffled. Runs with the same language and first two words have the same ``bucket``.
    """
    buckets = GROUPS_PER_PARTITION * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Numbers of so many words fit next to each other into 63 bits.
    most = min(MOST_WORDS, (1 << 63 // longest) - longest - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = defaultdict(list)
        held = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                waiting[lang].append(text.translate(_NORMALISED).replace(b".", b" . "))
                held += len(text)
                if held > MOST_BYTES:
                    for some_lang, some in waiting.items():
                        yield from edges(some_lang, some)
                    waiting.clear()
                    held = 0
        for lang, some in waiting.items():
            yield from edges(lang, some)

    def edges(lang: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        joined = pa.array([b" . ".join(texts) + b" ."], pa.large_binary()).cast(pa.large_string())
        words = pc.ascii_split_whitespace(joined).flatten()
        words = words.filter(pc.not_equal(words, ""))
        for start in range(0, len(words), most):
            encoded = words[start:start + most + longest - 1].dictionary_encode()
            names, numbers = encoded.dictionary, encoded.indices.to_numpy().astype(np.int64) + 1
            end = names.index(pa.scalar(".", pa.large_string())).as_py() + 1
            numbers = np.append(np.where(numbers == end, 0, numbers), np.zeros(longest, np.int64))
            firsts = np.flatnonzero(numbers[:min(most, len(words) - start)])
            bits = int(len(names)).bit_length()
            packed, following = numbers[firsts], firsts
            for k in range(1, longest):
                following = np.where(numbers[following] > 0, following + 1, following)  # stays at the piece's end
                packed = (packed << bits) | numbers[following]
            packed, n = np.unique(packed, return_counts=True)
            numbers = [(packed >> bits * at) & ((1 << bits) - 1) for at in range(longest - 1, -1, -1)]
            # The same in every task: a word's checksum, 0 where the piece has ended.
            sums = np.array([0, *map(zlib.crc32, names.cast(pa.large_binary()).to_pylist())], np.uint64)
            mixed = (sums[numbers[0]] * np.uint64(0x9E3779B97F4A7C15) + sums[numbers[1]]) * np.uint64(0xBF58476D1CE4E5B9)
            bucket = ((mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            order = np.lexsort((n, bucket))
            for k in range(0, len(order), RUNS_IN_BATCH):
                some = order[k:k + RUNS_IN_BATCH]
                grams = joined_words([names.take(pa.array(p[some] - 1, mask=p[some] == 0)) for p in numbers])
                first = np.flatnonzero(np.r_[True, (np.diff(bucket[some]) != 0) | (np.diff(n[some]) != 0)])
                lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[first, len(some)], pa.int32()), grams), "\n")
                yield pa.RecordBatch.from_arrays([pa.array(bucket[some][first]), pa.array([lang] * len(first), pa.string()),
                                                  pa.array(n[some][first]), lines], ["bucket", "lang", "n", "grams"])

    def joined_words(columns: list[pa.Array]) -> pa.Array:
        # Where a piece ends early, its last places are null; Arrow needs the first one.
        return pc.binary_join_element_wise(pc.fill_null(columns[0], ""), *columns[1:], pa.scalar(" ", pa.large_string()), null_handling="skip").cast(pa.string())

    pairs = texts.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return pairs.mapInArrow(count, "bucket int, lang string, n bigint, grams string")


def gram_counts(texts: DataFrame, longest: int = LONGEST, fewest: int = FEWEST) -> DataFrame:
    """``lang, words, gram, n`` of every run of 1 to ``longest`` words that occurs at least ``fewest`` times, and one row
    per language with no words, the empty gram and the number of all words.

    Each length is counted from the next longer one by cutting off last words. Frequent runs travel along with
    the shorter ones, so every length is added up only once. Runs with the same first two words are in one task, so
    different runs of two or more words are shuffled once, whatever their length; after that only words remain.
    """
    def added_up(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys, "lang", "level", "gram").agg(F.sum("n").alias("n"))

    def with_shorter(length: int) -> Column:
        """Each run cut to ``length`` words, and also as it is if it is frequent."""
        shorter = F.struct(F.lit(length).alias("level"), F.substring_index("gram", " ", length).alias("gram"))
        itself = F.struct("level", "gram")
        return F.explode(F.when(F.col("level") > length + 1, F.array(itself))
                         .when(F.col("n") >= fewest, F.array(shorter, itself)).otherwise(F.array(shorter))).alias("run")

    edges = edge_counts(texts, longest).repartition("bucket")
    flow = added_up(edges.select("bucket", "lang", "n", F.lit(longest).alias("level"), F.explode(F.split("grams", "\n")).alias("gram")), "bucket")
    for length in range(longest - 1, -1, -1):
        place = ["bucket"] if length > 1 else []  # a single word has runs in many buckets
        flow = added_up(flow.select(*place, "lang", with_shorter(length), "n").select(*place, "lang", "run.*", "n"), *place)
    # Pieces' ends are runs with fewer words than their level.
    whole = (F.col("level") == 0) | (F.size(F.split("gram", " ")) == F.col("level"))
    return materialize(flow.filter(whole).select("lang", F.col("level").alias("words"), "gram", "n"))


def compacted_passages(counts: DataFrame, longest: int = LONGEST) -> DataFrame:
    """``lang, gram, passage``: for each edge, the words of the unbranched path on which it lies.

    An edge continues the one before it if both carry all of the flow through the node between them. Each edge first knows
    the edge before it, and in every round the edge that this one knows, so that a path of k edges takes log2(k) rounds.
    No path is longer than a piece of text.
    """
    edges = counts.filter(F.col("words") == longest)
    nodes = counts.filter(F.col("words") == longest - 1).select("lang", F.col("gram").alias("node"), F.col("n").alias("flow"))
    tail = F.expr("substring(gram, instr(gram, ' ') + 1)")
    head = F.substring_index("gram", " ", longest - 1)
    into = edges.select("lang", tail.alias("node"), F.col("gram").alias("before"), "n")
    out = edges.select("lang", head.alias("node"), "gram", "n")
    # Few edges carry all of a node's flow: at most one in and one out for each node.
    sole_in = into.join(nodes, ["lang", "node"]).filter(F.col("n") == F.col("flow")).select("lang", "node", "before")
    sole_out = out.join(nodes, ["lang", "node"]).filter(F.col("n") == F.col("flow")).select("lang", "node", "gram")
    links = sole_out.join(sole_in, ["lang", "node"]).filter(F.col("before") != F.col("gram"))
    known = materialize(edges.select("lang", "gram").join(links.select("lang", "gram", "before"), ["lang", "gram"], "left").select(
        "lang", "gram", F.coalesce("before", "gram").alias("first"), F.col("before").isNotNull().cast("long").alias("steps")))
    while True:
        further = known.select("lang", F.col("gram").alias("first"), F.col("first").alias("earlier"), F.col("steps").alias("more"))
        known = materialize(known.select("lang", "gram", "first", "steps").join(further.filter("more > 0"), ["lang", "first"], "left").select(
            "lang", "gram", F.coalesce("earlier", "first").alias("first"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("more").isNotNull().alias("moved")))
        if known.filter("moved").isEmpty():
            break
    last_word = F.substring_index("gram", " ", -1)
    paths = known.groupBy("lang", "first").agg(F.array_sort(F.collect_list(F.struct("steps", last_word.alias("word")))).alias("path"))
    passage = F.concat_ws(" ", F.col("first"), F.transform(F.slice("path", 2, F.greatest(F.size("path") - 1, F.lit(0))), lambda s: s["word"]))
    return known.join(paths.select("lang", "first", passage.alias("passage")), ["lang", "first"]).select("lang", "gram", "passage")


def _scored(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds ``l, r, score`` of the cut with the lowest score to ``lang, gram, a``."""
    cut = candidates.select("lang", "gram", "a", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    left = F.expr("substring_index(gram, ' ', k)")
    rest = F.expr("substring(gram, length(substring_index(gram, ' ', k)) + 2)")
    parts = cut.select("lang", F.col("gram").alias("phrase"), "a", "k", F.explode(F.array(
        F.struct(F.lit(True).alias("is_left"), left.alias("gram")), F.struct(F.lit(False).alias("is_left"), rest.alias("gram")))).alias("side"))
    # A common word is part of many phrases; both shuffles feed the join directly, so adaptive execution can split it.
    known = parts.select("lang", "phrase", "a", "k", "side.*").join(counts.select("lang", "gram", "n"), ["lang", "gram"])
    sides = known.groupBy("lang", F.col("phrase").alias("gram"), "a", "k").agg(
        F.max(F.when(F.col("is_left"), F.col("n"))).alias("l"), F.max(F.when(~F.col("is_left"), F.col("n"))).alias("r"))
    exact = sides.withColumn("score", F.expr(
        "(cast(a as decimal(13,0)) * cast(a as decimal(13,0)) * cast(1000000 as decimal(7,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"))
    worst = exact.groupBy("lang", "gram", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return worst.select("lang", "gram", "a", "cut.l", "cut.r", "cut.score")


def collocations(texts: DataFrame, longest: int = LONGEST, fewest: int = FEWEST, best: int = BEST_PER_LANGUAGE,
                 absorbed_percent: int = ABSORBED_PERCENT) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words in each language.

    A phrase's score is a million times a² / (l r), rounded down, where a, l and r are the occurrences of the phrase and of
    the two parts it is cut into; the worst cut counts. Columns: lang, rank, phrase, a, l, r, n (words in
    the language), score, and ``passage``, the longer run of words in which the phrase always stands.
    """
    counts = gram_counts(texts, longest, fewest)
    candidates = counts.filter(F.col("words") > 1).withColumnRenamed("n", "a")
    # A phrase inside a longer one is also inside one that is longer by a word, which occurs at least as often.
    inner = F.array(F.expr("substring_index(gram, ' ', words - 1)"), F.expr("substring(gram, instr(gram, ' ') + 1)"))
    containing = candidates.filter(F.col("words") > 2).select("lang", F.explode(inner).alias("gram"), "a").groupBy("lang", "gram").agg(
        F.max("a").alias("longer"))
    free = candidates.join(containing, ["lang", "gram"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a"))).select("lang", "words", "gram", "a")
    order = [F.desc("score"), F.desc("a"), F.asc("gram")]
    # The best of each part of a language first, so that the last task of a language gets a bounded number of rows.
    part = F.pmod(F.hash("gram"), F.lit(PARTS_OF_LANGUAGE))
    of_part = Window.partitionBy("lang", "part").orderBy(*order)
    top = _scored(free, counts).withColumn("part", part).withColumn("rank", F.row_number().over(of_part)).filter(F.col("rank") <= best)
    top = top.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= best)
    totals = counts.filter("words = 0").select("lang", "n")
    return top.join(totals, "lang").join(compacted_passages(counts, longest), ["lang", "gram"], "left").select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("gram").alias("phrase"), "a", "l", "r", "n", "score",
        F.coalesce("passage", "gram").alias("passage"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
