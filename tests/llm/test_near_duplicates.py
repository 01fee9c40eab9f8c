"""Near-duplicate jobs against brute force on small rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from loglens.llm.embeddings import near_duplicate_vectors
from loglens.llm.fingerprints import likeness, sample_texts
from loglens.llm.repeats import COVER, PERIOD, repeated_passages, without_spans
from loglens.llm.simhash import fingerprint, linked_fingerprints, near_duplicates, one_of_each
from loglens.operators.graph import connected_components


def reachable(linked: np.ndarray) -> list[int]:
    """Smallest index reachable from each index."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        lower = np.where(linked, label[None], len(linked)).min(1)
        if (lower == label).all():
            return label.tolist()
        label = lower


def words(rnd: random.Random, n: int) -> str:
    return " ".join("".join(rnd.choices("abcdefgh", k=rnd.randint(1, 7))) for _ in range(n))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The quick  Brown fox\njumps over Äpfel"
    w = ["the", "quick", "brown", "fox", "jumps", "over", "Äpfel"]
    h = [xxhash.xxh64_intdigest(" ".join(w[i:i + 4]).encode(), 42) for i in range(4)]
    want = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > 4)
    assert fingerprint(text, 4) % (1 << 64) == want
    assert fingerprint("One two", 4) % (1 << 64) == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint(None, 4) == fingerprint(" \n", 4) == 0


def test_links_connect_all_fingerprints_within_reach(spark):
    rnd = random.Random(2)
    prints = {rnd.getrandbits(64) for _ in range(150)}
    for centre in list(prints)[:6]:  # crowds and chains around some of them
        x = centre
        for _ in range(40):
            x ^= sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 5)))
            prints.add(x)
            prints.add(centre ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 3))))
    v = np.array(sorted(p - (1 << 64) if p >> 63 else p for p in prints))
    want = reachable(np.bitwise_count((v[:, None] ^ v[None]).view(np.uint64)) <= 4)
    links = linked_fingerprints(spark.createDataFrame([(int(x),) for x in v], "fingerprint long"), 4)
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert [got.get(int(x), int(x)) for x in v] == [int(v[k]) for k in want]


def test_documents_with_odd_rows(spark):
    rnd = random.Random(3)
    long = words(rnd, 3000)
    rows = [(5, long), (2, long + " end"), (9, words(rnd, 50)), (9, words(rnd, 50)), (7, None), (3, " "), (None, "alone here"), (5, long)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id int")
    got = Counter((r.doc_id, r.component_id) for r in near_duplicates(docs).collect())
    assert got == Counter({(5, 2): 2, (2, 2): 1, (9, 9): 2, (7, 3): 1, (3, 3): 1, (None, None): 1})
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id) for r in kept.collect())) == ["2", "3", "9", "9", "None"]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    x = np.concatenate([base, base[:20] + 0.12 * rng.normal(size=(20, 16)), np.repeat(base[:1], 15, 0),
                        base[1] + 0.05 * rng.normal(size=(30, 16))])
    rows = [(i, [float(v) for v in e], int(i % 3 == 0)) for i, e in enumerate(x)]
    odd = [(500, None, 0), (501, [0.0] * 16, 0), (502, [float("nan")] + [1.0] * 15, 0), (503, [None] + [1.0] * 15, 0),
           (504, [1.0, 2.0], 0), (505, rows[0][1], None), (506, [], 1), (507, [1e-200] * 16, 0)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"), recall=0.9999).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (u @ u.T >= 0.93) & (label[:, None] == label[None])
    low = reachable(linked)
    for i in range(len(x)):
        assert got[i] == (linked[i].sum() - 1, low[i], low[i] == i)
    for i, *_ in odd:
        assert got[i] == (0, i, True)


def test_cover_reaches_every_distance():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeated_passages_equal_brute_force(spark):
    rnd = random.Random(5)
    shared, other = words(rnd, 300), words(rnd, 120)
    texts = [words(rnd, 400), shared, words(rnd, 20) + shared[100:900] + words(rnd, 30), other[:399] + "é", other[:400] + "è", "ab" * 900,
             None, "", other[:450], words(rnd, 5) + shared[:400], words(rnd, 5) + shared[700:1200], "short"]
    rows = [*enumerate(texts), (None, "short"), (1, shared[:500])]
    raw = [(t or "").encode() for _, t in rows]
    seen = Counter(b[i:i + 400] for b in raw for i in range(len(b) - 399))
    want = []
    for (doc, _), b in zip(rows, raw):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 399):
            if seen[b[i:i + 400]] > 1:
                gone[i:i + 400] = True
        runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        want.append((doc, len(b), int(gone.sum()), runs, hashlib.sha256(np.frombuffer(b, np.uint8)[~gone].tobytes()).hexdigest()))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_bytes int")
    found = repeated_passages(docs.repartition(3))
    assert found.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"]
    got = [tuple(r) for r in found.drop("spans").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    texts = spark.createDataFrame(rows, "doc_id long, text string").withColumn("text", F.coalesce("text", F.lit("")))
    for r in found.join(texts.distinct(), "doc_id").select("text", "spans", without_spans(F.col("text"), F.col("spans")).alias("left")).collect():
        raw, kept = r.text.encode(), b""
        for a, b in zip([0, *(s.end for s in r.spans)], [*(s.start for s in r.spans), len(raw)]):
            kept += raw[a:b]
        assert r.left.replace("\ufffd", "") == kept.decode(errors="ignore").replace("\ufffd", "")
    assert repeated_passages(docs.limit(0)).collect() == []


def test_samples_estimate_weighted_overlap(spark):
    rnd = random.Random(6)
    a = words(rnd, 200).split()
    b = a[:120] + words(rnd, 80).split() + a[:30]
    rows = [(1, " ".join(a), " ".join(b)), (2, "same text", "same, text"), (None, None, "!")]
    out = sample_texts(spark.createDataFrame(rows, "id long, a string, b string"), ["a", "b"], samples=512)
    got = {r.id: r.near for r in out.withColumn("near", likeness(out.a, out.b)).collect()}
    x, y = Counter(a), Counter(b)
    assert abs(got[1] - (x & y).total() / (x | y).total()) < 0.09
    assert got[2] == 1.0


def test_words_end_at_punctuation_of_any_script(spark):
    # Made-up text: forty Japanese clauses, of which the last ten are exchanged.
    clauses = [chr(0x4E00 + 7 * i) + chr(0x5000 + i) for i in range(50)]
    rows = [("\u3001".join(clauses[:40]), "\u3002".join(clauses[:30] + clauses[40:])),
            ("\u201cone\u201d \u2013 two\u00a0three", "one two three")]
    out = sample_texts(spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "id long, a string, b string"), ["a", "b"], samples=512)
    got = {r.id: r.same for r in out.select("id", likeness(out.a, out.b).alias("same")).collect()}
    assert abs(got[0] - 30 / 50) < 0.1 and got[1] == 1.0


def test_punctuation_alone_makes_no_likeness_and_column_names_may_clash(spark):
    rows = [(1, 2, "one.", "two!"), (3, 4, "", " ?"), (5, 6, ", same ,", "same")]
    out = sample_texts(spark.createDataFrame(rows, "word int, block int, a string, b string"), ["a", "b"])
    got = {r.word: (r.block, r.same) for r in out.select("word", "block", likeness(out.a, out.b).alias("same")).collect()}
    assert got == {1: (2, 0.0), 3: (4, 1.0), 5: (6, 1.0)}
