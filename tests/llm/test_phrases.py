"""Phrases against counting by brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

from loglens.llm import phrases


def brute_force(rows, fewest, best):
    counts, pieces = {}, {}
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^ \t]+", piece)
            pieces.setdefault(lang or "und", []).append(words)
            for k in (1, 2, 3):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= fewest}
        rated = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and p in (q[:2], q[1:]) for q, b in frequent.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rated.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(len(words) for words in pieces[lang])
        for rank, (score, a, p, left, right) in enumerate(sorted(rated)[:best], 1):
            found.append((lang, rank, p.decode(), -a, left, right, n, -score))
    return sorted(found)


def sample_rows():
    r = random.Random(3)
    words = ["The", "a", "é", "ox", "Straße", "ÉÉ", "new", "york", "city", "x-y"]
    rows = []
    for i in range(400):
        text = "".join(r.choice(words[:2 + i % 9]) + r.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", "  "]) for _ in range(r.randrange(40)))
        rows.append((r.choice(["en", "en", "de", None]), text + " at the end of every single long day"))
    return rows + [("en", None), ("fr", ""), ("fr", " . ")] + [rows[0]] * 30 + [("en", "la " * 50_000)]


def test_phrases_equal_brute_force(spark, monkeypatch):
    rows = sample_rows()
    table = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, gram int").repartition(7)
    for most, best in [(1_000_000, 2000), (7, 5)]:
        monkeypatch.setattr(phrases, "MOST_WORDS", most)
        got = phrases.collocations(table, fewest=10, best=best)
        assert sorted(tuple(r)[:8] for r in got.collect()) == brute_force(rows, 10, best)


def test_word_runs_are_shuffled_in_few_rows(spark):
    r = random.Random(4)
    texts = [("en", " ".join(f"w{r.randrange(300)}" for _ in range(1000))) for _ in range(60)]
    rows = phrases.edge_counts(spark.createDataFrame(texts, "lang string, text string").repartition(3)).collect()
    runs, buckets = Counter(), {}
    for row in rows:
        for gram in row.grams.split("\n"):
            runs[gram] += row.n
            buckets.setdefault(tuple(gram.split(" ")[:2]), set()).add(row.bucket)
    words = [t.split() for _, t in texts]
    assert runs == Counter(" ".join(w[i:i + 3]) for w in words for i in range(len(w)))
    assert all(len(b) == 1 for b in buckets.values())  # in every task
    assert len(rows) < len(runs) / 20


def test_passages_are_unbranched_paths(spark):
    rows = [("en", "we came to the old house by the sea. to the point")] * 12
    counts = phrases.gram_counts(spark.createDataFrame(rows, "lang string, text string"))
    passages = {r.gram: r.passage for r in phrases.compacted_passages(counts).collect()}
    assert passages["the old house"] == passages["by the sea"] == "to the old house by the sea"
    assert passages["to the point"] == "to the point" and passages["we came to"] == "we came to the"


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
