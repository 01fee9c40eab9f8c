"""Language-model scores: exact baseline, real probabilities, held-out texts and odd rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from loglens.llm import language_model as lm


def baseline(rows):
    def tokens(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*re.findall("[^\x20\x09-\x0d]+", lower), None]

    def held_out(doc_id):
        return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 10 == 0

    counts = Counter(t for doc_id, text in rows if not held_out(doc_id) for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    return sorted((doc_id or -1, held_out(doc_id), len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), total, round(sum(
        math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens(text)), 6)) for doc_id, text in rows)


def sentences(seed, n):
    """Made-up texts in which each word hints at the next."""
    r = random.Random(seed)
    pairs = [f"{w} {w[::-1]}{k}" for w in ("alpha", "béta", "gamma", "delta") for k in range(3)]
    return [" ".join(r.choices(pairs, k=r.randrange(1, 60))) for _ in range(n)]


@pytest.mark.parametrize("frequent", [1 << 11, 3])
def test_baseline_is_exact_and_the_model_beats_it(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", frequent)
    rows = list(enumerate(sentences(1, 500))) + [
        (600, None), (601, ""), (602, " \t\n"), (None, "Alpha ALPHA É é"), (3, "new words\x0bonly here"), (3, "new words\x0bonly here"),
        (604, "x" * 300_000), (605, "alpha ahpla1 " * 30_000)]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id int, text string, word string, row int").repartition(5)
    got = lm.score(table).collect()
    assert sorted((r.doc_id or -1, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == baseline(rows)
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)
    if frequent > 3:  # the words that hint at the next have to be among the frequent ones
        ours = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 500]
        assert len(ours) > 20 and sum(r.score for r in ours) > 0.85 * sum(r.base_score for r in ours)


def test_probabilities_of_all_symbols_add_up_to_one():
    code = lm.Code.of([50, 20, 9, 3, 1, 1])
    learner = lm.Learner(lm.untrained(code, lm.WORD_CONTEXTS))
    symbols = np.random.default_rng(2).choice(6, 5000, p=[0.5, 0.2, 0.1, 0.1, 0.05, 0.05])
    for _ in range(3):
        learner.learn(symbols, symbols.astype(np.uint64), np.arange(5000))
    mixer = learner.mixer
    mixer.logits = lm._logit(learner.counts)
    last = [mixer.log10_probabilities(s := np.array([2, 0, k]), s.astype(np.uint64), np.arange(3))[-1] for k in range(6)]
    assert math.isclose(sum(10.0 ** v for v in last), 1, rel_tol=1e-5)


def test_no_texts_and_no_training_texts(spark):
    schema = "doc_id bigint, text string"
    assert lm.score(spark.createDataFrame([], schema)).count() == 0
    held_out = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 10 == 0)
    (r,) = lm.score(spark.createDataFrame([(held_out, "some words")], schema)).collect()
    assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (3, 0, 0, True)
    assert abs(r.base_score) < 1e-12 and r.score < 0
