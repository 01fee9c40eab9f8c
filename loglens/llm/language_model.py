"""Scores texts by how well a compressor's model, trained on the corpus, predicts them.

Each word is coded as yes/no decisions along a Huffman tree of the corpus's most frequent words. Several predictors
look up how a decision went before in their own hashed context: none, the word before, and the two words
before. Their answers (as logits) are mixed by weights, of which there is one set for
each number of predictors that know the context, and the mix is corrected by what came true when the model was
as sure as this before. All other words share one leaf of the tree and are then spelled byte by byte by a
second mixer of the same kind, or known by their exact count, whichever the corpus makes likelier.

Training is online: a task predicts each stretch of text with what it has seen so far, moves the weights by the
errors, and only then counts the stretch. Counts of all tasks are added up by parts of the table, weights by how
much evidence each task had. The mixers' tables have a fixed size (``SLOT_BITS``), which bounds what is broadcast;
word counts grow with the corpus and are joined. No word that is joined has more than one in ``FREQUENT_WORDS``
of all words, unless it is longer than ``LONGEST_FREQUENT`` bytes.

Input: a table with an id and a text column; other columns are ignored. A null text counts as empty, a null id as
an empty one. A-Z are read as lower case. Repeated rows are scored one by one. An empty table gives no rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import materialize

FREQUENT_WORDS = 1 << 11
LONGEST_FREQUENT = 64
# log2 of the table entries of one predictor, and of those that are added up in one go.
SLOT_BITS = 18
BLOCK_BITS = 16
# Symbols between two steps of online learning, and bytes of text that a task holds.
STEP_SYMBOLS = 1 << 14
MOST_BYTES = 8_000_000
# Which symbols before the coded one make up each predictor's context (1: the last).
WORD_CONTEXTS = ((), (1,), (1, 2))
BYTE_CONTEXTS = ((1,), (1, 2), (1, 2, 3))
# Added to every count, so that a decision seen once is not taken for certain.
_PRIOR = 0.3
# Steps of certainty, one logit each from -12 to 12, for the last correction.
_CERTAINTY = 25
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOG10 = np.log(10.0)


# --- the mixer -------------------------------------------------------------------------------------------

@dataclass
class Code:
    """A Huffman code: for each symbol where its decisions start and how many it has, then their nodes and bits."""

    starts: np.ndarray
    lengths: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray

    @staticmethod
    def of(weights: Sequence[int]) -> Code:
        heap = [(int(w) + 1, s) for s, w in enumerate(weights)]
        heapq.heapify(heap)
        size, above = len(heap), {}
        for node in range(size, 2 * size - 1):
            (w0, zero), (w1, one) = heapq.heappop(heap), heapq.heappop(heap)
            above[zero], above[one] = (node, 0), (node, 1)
            heapq.heappush(heap, (w0 + w1, node))
        paths = []
        for at in range(size):
            path = []
            while at in above:
                path.append(above[at])
                at = above[at][0]
            paths.append(path[::-1])
        lengths = np.array([len(p) for p in paths])
        steps = np.array([step for path in paths for step in path], np.int64).reshape(-1, 2)
        return Code(np.cumsum(lengths) - lengths, lengths, steps[:, 0].astype(np.uint64), steps[:, 1].astype(np.float32))


@dataclass
class Mixer:
    """Predictors' logits by context slot, mixing weights by number of predictors that know the context, and
    corrections by that number and certainty."""

    code: Code
    looks: tuple[tuple[int, ...], ...]
    logits: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray

    def decisions(self, symbols: np.ndarray, hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For sequences laid end to end: the symbol that each decision belongs to, its bit and its slots.
        ``hashes`` stand for the symbols as contexts, ``places`` count from 0 in each sequence."""
        steps = self.code.lengths[symbols]
        owner = np.repeat(np.arange(len(symbols)), steps)
        at = np.arange(len(owner)) + np.repeat(self.code.starts[symbols] - (np.cumsum(steps) - steps), steps)
        nodes = self.code.nodes[at]
        slots = np.empty((len(self.looks), len(owner)), np.int64)
        for k, look in enumerate(self.looks):
            context = np.full(len(symbols), k + 1, np.uint64)
            for back in look:
                before = np.zeros(len(symbols), np.uint64)
                before[back:] = hashes[:-back]
                before[places < back] = 0
                context = (context ^ before) * _MIX
                context ^= context >> np.uint64(29)
            slots[k] = (((context[owner] + nodes) * _MIX) >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        return owner, self.code.bits[at], slots

    def mixed(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The mix of the predictors' logits, and how many of them know the context."""
        known = (inputs != 0).sum(axis=0, dtype=np.int8)
        mix = np.zeros(inputs.shape[1], np.float32)
        for k, values in enumerate(inputs):
            mix += self.weights[:, k].take(known) * values
        return mix, known

    def log10_probabilities(self, symbols: np.ndarray, hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """One per symbol."""
        owner, bits, slots = self.decisions(symbols, hashes, places)
        mix, known = self.mixed(np.stack([self.logits[k].take(s) for k, s in enumerate(slots)]))
        mix += self.corrections[known, certainty(mix)]
        wrong_way = np.clip(np.where(bits > 0, -mix, mix), -80, 80)
        return np.bincount(owner, np.log1p(np.exp(wrong_way)), len(symbols)) / -_LOG10


def certainty(mix: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(mix), -(_CERTAINTY // 2), _CERTAINTY // 2).astype(np.int64) + _CERTAINTY // 2


def untrained(code: Code, looks: tuple[tuple[int, ...], ...]) -> Mixer:
    k = len(looks)
    return Mixer(code, looks, np.zeros((k, 1 << SLOT_BITS), np.float32), np.full((k + 1, k), 1 / k, np.float32),
                 np.zeros((k + 1, _CERTAINTY), np.float32))


@dataclass
class Learner:
    """Trains a mixer on what one task reads."""

    mixer: Mixer
    counts: np.ndarray = field(init=False)
    evidence: np.ndarray = field(init=False)
    outcomes: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        k = len(self.mixer.looks)
        self.counts = np.zeros((k, 1 << SLOT_BITS), np.uint64)  # decisions for 0 in the low half, for 1 in the high half
        self.evidence = np.tile(np.eye(k), (k + 1, 1, 1))
        self.outcomes = np.zeros((3, k + 1, _CERTAINTY))  # decisions, those that were 1, and their expected number

    def learn(self, symbols: np.ndarray, hashes: np.ndarray, places: np.ndarray) -> None:
        _, bits, slots = self.mixer.decisions(symbols, hashes, places)
        inputs = np.stack([_logit(self.counts[k].take(s)) for k, s in enumerate(slots)])
        mix, known = self.mixer.mixed(inputs)
        p = 1 / (1 + np.exp(-mix))
        cell = known.astype(np.int64) * _CERTAINTY + certainty(mix)
        for row, values in enumerate((None, bits, p)):
            self.outcomes[row] += np.bincount(cell, values, self.outcomes[row].size).reshape(self.outcomes[row].shape)
        by_gate = np.argsort(known, kind="stable")
        x, error, spread = inputs.take(by_gate, axis=1), (bits - p).take(by_gate), (p * (1 - p)).take(by_gate)
        ends = np.cumsum(np.bincount(known, minlength=len(self.mixer.weights)))
        for gate in range(1, len(ends)):
            part = slice(ends[gate - 1], ends[gate])
            self.evidence[gate] += (x[:, part] * spread[part]) @ x[:, part].T
            self.mixer.weights[gate] += np.linalg.solve(self.evidence[gate], x[:, part] @ error[part])
        one = np.where(bits > 0, np.uint64(1 << 32), np.uint64(1))
        for k, s in enumerate(slots):
            np.add.at(self.counts[k], s, one)

    def rows(self) -> Iterator[pa.RecordBatch]:
        """What was learned, in blocks that can be added up: counts of the slots seen, then weights and outcomes."""
        for block, part in enumerate(self.counts.reshape(-1, 1 << BLOCK_BITS)):
            at = np.flatnonzero(part)
            if len(at):
                yield _block_row(block, at.astype(np.uint16), part[at])
        weighted = np.einsum("gij,gj->gi", self.evidence, self.mixer.weights)
        yield _block_row(-1, np.zeros(0, np.uint16), np.concatenate([self.evidence.ravel(), weighted.ravel(), self.outcomes.ravel()]))


def _logit(counts: np.ndarray) -> np.ndarray:
    """What the counts of slots say, 0 for a slot never seen."""
    zeros, ones = (counts & np.uint64(0xFFFFFFFF)).astype(np.float32), (counts >> np.uint64(32)).astype(np.float32)
    return np.log((ones + np.float32(_PRIOR)) / (zeros + np.float32(_PRIOR)))


_BLOCK_SCHEMA = "block int, at binary, counts binary"


def _block_row(block: int, at: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([at.tobytes()]), pa.array([counts.tobytes()])],
                                      ["block", "at", "counts"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of each block, however many tasks have a row for it; counts end as logits."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for row in batch.to_pylist():
            if row["block"] < 0:
                values = np.frombuffer(row["counts"])
                totals[-1] = totals.get(-1, 0) + values
            else:
                total = totals.setdefault(row["block"], np.zeros((2, 1 << BLOCK_BITS)))
                at, counts = np.frombuffer(row["at"], np.uint16), np.frombuffer(row["counts"], np.uint32)
                total[0, at] += counts[::2]
                total[1, at] += counts[1::2]
    for block, total in totals.items():
        result = total if block < 0 else np.log((total[1] + _PRIOR) / (total[0] + _PRIOR)).astype(np.float32)
        yield _block_row(block, np.zeros(0, np.uint16), result)


def trained(mixer: Mixer, learned: DataFrame) -> Mixer:
    """The mixer with what all tasks learned (rows of :meth:`Learner.rows`)."""
    k = len(mixer.looks)
    for row in learned.repartition("block").mapInArrow(_add_up, _BLOCK_SCHEMA).collect():  # one row per block of a fixed-size table
        if row.block >= 0:
            mixer.logits.reshape(-1, 1 << BLOCK_BITS)[row.block] = np.frombuffer(row.counts, np.float32)
            continue
        evidence, weighted, outcomes = np.split(np.frombuffer(row.counts), np.cumsum([(k + 1) * k * k, (k + 1) * k]))
        mixer.weights = np.linalg.solve(evidence.reshape(k + 1, k, k), weighted.reshape(k + 1, k, 1))[..., 0].astype(np.float32)
        n, ones, expected = outcomes.reshape(3, k + 1, _CERTAINTY) + np.array([2.0, 1.0, 1.0]).reshape(3, 1, 1)
        mixer.corrections = (np.log(ones / (n - ones)) - np.log(expected / (n - expected))).astype(np.float32)
    return mixer


# --- texts and words as sequences ------------------------------------------------------------------------

@dataclass
class Frequent:
    """The most frequent words; their position is their symbol, then come the leaf of all other words and the end."""

    words: pa.Array
    counts: np.ndarray

    @property
    def other(self) -> int:
        return len(self.words)


@dataclass
class Words:
    """The words of some texts, each text closed by its end. ``number`` points into ``names``, one beyond it for an end."""

    names: pa.Array
    number: np.ndarray
    text: np.ndarray
    places: np.ndarray
    symbols: np.ndarray

    @property
    def hashes(self) -> np.ndarray:
        return self.symbols.astype(np.uint64) + np.uint64(1)


def _places(lengths: np.ndarray) -> np.ndarray:
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def words_of(texts: pa.Array, frequent: Frequent) -> Words:
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat, of_text = split.flatten(), pc.list_parent_indices(split).to_numpy()
    real = pc.binary_length(flat).to_numpy() > 0  # white space at an edge leaves an empty part
    encoded, of_text = flat.filter(pa.array(real)).dictionary_encode(), of_text[real]
    lengths = np.bincount(of_text, minlength=len(texts)) + 1
    number = np.full(lengths.sum(), len(encoded.dictionary))
    number[np.arange(len(of_text)) + of_text] = encoded.indices.to_numpy()
    symbol = pc.index_in(encoded.dictionary, frequent.words).fill_null(frequent.other).to_numpy(zero_copy_only=False).astype(np.int64)
    return Words(encoded.dictionary, number, np.repeat(np.arange(len(texts)), lengths), _places(lengths),
                 np.append(symbol, frequent.other + 1)[number])


def _held_rows(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Rows with at most ``MOST_BYTES`` of text at a time, or a single longer one."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy().astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(int(np.searchsorted(ends, before + MOST_BYTES, side="right")), start + 1)
            yield batch.slice(start, end - start)
            start = end


def _spelling(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of words, each closed by symbol 256, as (symbols, hashes, places)."""
    lengths = pc.binary_length(words).to_numpy().astype(np.int64) + 1
    ends = np.cumsum(lengths) - 1
    symbols = np.full(lengths.sum(), 256)
    inside = np.ones(len(symbols), bool)
    inside[ends] = False
    symbols[inside] = np.frombuffer(b"".join(words.cast(pa.binary()).to_pylist()), np.uint8)
    return symbols, symbols.astype(np.uint64) + np.uint64(1), _places(lengths)


def _learn_in_steps(learner: Learner, symbols: np.ndarray, hashes: np.ndarray, places: np.ndarray) -> None:
    """Steps overlap by nothing: contexts are looked up over the whole, so each step takes the symbols before it along."""
    for start in range(0, len(symbols), STEP_SYMBOLS):
        end = start + STEP_SYMBOLS
        learner.learn(symbols[start:end], hashes[start:end], np.minimum(places[start:end], np.arange(len(places[start:end]))))


# --- training and scoring tables -------------------------------------------------------------------------

def is_held_out(id_column: Column) -> Column:
    """Every tenth text by a checksum of its id is not learned from."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % 10 == 0


def word_counts(rows: DataFrame) -> DataFrame:
    """``word, n, everywhere``: occurrences in training texts, and in all; the end of a text is the word of no bytes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = Frequent(pa.array([], pa.string()), np.zeros(0))
        for batch in _held_rows(batches, "text"):
            words = words_of(batch.column("text"), nothing)
            learned = ~batch.column("held_out").to_numpy(zero_copy_only=False)[words.text]
            size = len(words.names) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([words.names, pa.array([""])]), pa.array(np.bincount(words.number[learned], minlength=size)),
                 pa.array(np.bincount(words.number, minlength=size))], ["word", "n", "everywhere"])

    counted = rows.mapInArrow(count, "word string, n bigint, everywhere bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("everywhere").alias("everywhere"))


def score(table: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per text: the id, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` of them in the training texts,
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts alone), ``score`` (by the model)
    and ``bits_per_byte`` (of the model, over the text's words with one space or end after each)."""
    spark = table.sparkSession
    rows = table.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), is_held_out(F.col(id_column)).alias("held_out"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    counts = materialize(word_counts(rows))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    even = total + 0.1 * (distinct + 1)

    inner = counts.filter(F.length("word") > 0)
    top = inner.filter(F.octet_length("word") <= LONGEST_FREQUENT).orderBy(F.desc("everywhere"), "word").limit(FREQUENT_WORDS).collect()
    texts_learned = counts.filter(F.length("word") == 0).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = Frequent(pa.array([r.word for r in top], pa.string()), np.array([r.n for r in top], np.int64))
    names = spark.createDataFrame([(r.word,) for r in top], "word string")
    rare = inner.join(F.broadcast(names), "word", "left_anti")  # at most FREQUENT_WORDS short words
    rare_total, once = rare.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1)).first()
    # The share of rare words that were never seen before is close to that of those seen once.
    new_share = (once + 1) / (rare_total + 2)

    letters = np.zeros(257, np.int64)
    for r in top:
        letters[:256] += np.bincount(np.frombuffer(r.word.encode(), np.uint8), minlength=256)
        letters[256] += 1
    spelling_code = Code.of(letters)
    word_code = Code.of([*frequent.counts, rare_total, texts_learned])

    def learn_spelling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner(untrained(spelling_code, BYTE_CONTEXTS))
        for batch in _held_rows(batches, "word"):
            _learn_in_steps(learner, *_spelling(batch.column("word")))
        yield from learner.rows()

    def learn_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner(untrained(word_code, WORD_CONTEXTS))
        for batch in _held_rows(batches, "text"):
            words = words_of(batch.column("text"), frequent)
            _learn_in_steps(learner, words.symbols, words.hashes, words.places)
        yield from learner.rows()

    speller = spark.sparkContext.broadcast(trained(
        untrained(spelling_code, BYTE_CONTEXTS), rare.filter("n > 0").select("word").mapInArrow(learn_spelling, _BLOCK_SCHEMA)))
    model = spark.sparkContext.broadcast(trained(
        untrained(word_code, WORD_CONTEXTS), rows.filter(~F.col("held_out")).select("text").mapInArrow(learn_words, _BLOCK_SCHEMA)))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _held_rows(batches, "word"):
            symbols, hashes, places = _spelling(batch.column("word"))
            spelled = np.add.reduceat(speller.value.log10_probabilities(symbols, hashes, places), np.flatnonzero(places == 0))
            n = batch.column("n").to_numpy()
            p = new_share * 10.0 ** np.maximum(spelled, -300) + (1 - new_share) * n / max(rare_total, 1)
            exact = np.where(n > 0, np.log10(p), np.log10(new_share) + spelled)
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(exact)], ["word", "n", "spelled"])

    columns = ["row", "word", "times", "info"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each text, and one for each of its rare words."""
        base_of = np.log10(np.append(frequent.counts, [0, texts_learned]) + 0.1) - np.log10(even)
        base_of[frequent.other] = 0.0
        known_symbol = np.append(frequent.counts > 0, [False, texts_learned > 0])
        for batch in _held_rows(batches, "text"):
            words = words_of(batch.column("text"), frequent)
            model_score = np.zeros(len(words.symbols))
            for start in range(0, len(words.symbols), STEP_SYMBOLS):
                # The two words before the step belong to its contexts.
                lead = min(start, 2)
                part = slice(start - lead, start + STEP_SYMBOLS)
                model_score[start:start + STEP_SYMBOLS] = model.value.log10_probabilities(
                    words.symbols[part], words.hashes[part], words.places[part])[lead:]
            size = len(batch)
            widths = np.append(pc.binary_length(words.names).to_numpy(), 0) + 1

            def per_text(values: np.ndarray) -> pa.Array:
                return pa.array(np.bincount(words.text, values, size))

            ids = batch.column("row").to_numpy()
            tokens = np.bincount(words.text, minlength=size)
            info = pa.StructArray.from_arrays([
                batch.column("id"), batch.column("held_out"), pa.array(tokens), per_text(known_symbol[words.symbols]).cast(pa.int64()),
                per_text(base_of[words.symbols]), per_text(model_score), per_text(widths[words.number]).cast(pa.int64())],
                ["id", "held_out", "n_tokens", "n_known", "base", "score", "n_bytes"])
            # A word never holds a space, so these rows find no partner in the join and spread over all tasks.
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array([f" {i}" for i in ids], pa.string()), pa.nulls(size, pa.int64()), info], columns)
            others = words.symbols == frequent.other
            pairs, n = np.unique(words.text[others] * (len(words.names) + 1) + words.number[others], return_counts=True)
            text, number = np.divmod(pairs, len(words.names) + 1)
            yield pa.RecordBatch.from_arrays([pa.array(ids[text]), words.names.take(pa.array(number)), pa.array(n), pa.nulls(len(n), info.type)], columns)

    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(read, f"row bigint, word string, times bigint, info struct<id: {id_type}, held_out: boolean, n_tokens: bigint, "
                                  "n_known: bigint, base: double, score: double, n_bytes: bigint>")
    spelled = rare.select("word", "n").mapInArrow(spell, "word string, n bigint, spelled double")
    base = F.log10((F.col("n") + 0.1) / F.lit(float(even)))
    summed = found.join(spelled, "word", "left").groupBy("row").agg(
        F.max("info.id").alias("id"), F.max("info.held_out").alias("held_out"), F.max("info.n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("info.n_known", F.when(F.col("n") > 0, F.col("times")), F.lit(0))).alias("n_known"),
        F.sum(F.coalesce("info.base", F.col("times") * base)).alias("base_score"),
        F.sum(F.coalesce("info.score", F.col("times") * F.col("spelled"))).alias("score"),
        F.max("info.n_bytes").alias("n_bytes"))
    return summed.select(F.col("id").alias(id_column), "held_out", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"),
                         "base_score", "score", (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its log10 probability by word counts and by the trained model."""
    return score(spark.read.parquet(f"{tables_dir}/documents.parquet"))
