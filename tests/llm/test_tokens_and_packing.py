"""Token counts and packed ids against the tokenizer library, and how tight the packing is."""

from __future__ import annotations

import random
import time
import zlib

import numpy as np
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.llm.bpe import WORD, Splitter, count_table, id_table
from loglens.llm.packing import best_fit, pack_documents
from loglens.llm.token_counts import count_tokens

TEXTS = ["", None, "  two  spaces\n\n\tand tabs ", "it's <|endoftext|> here<|endoftext|>", "a" * 3000, "données über 日本語 🙂",
         "x" * 200 + " word " * 900, "word word", "word word", "\x1c͸࢏"]


def frame(spark, rows):
    """Documents with columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, n_tokens int, piece int")


def test_counts_equal_the_library(spark, vocabulary_file):
    library = tokenizers.Tokenizer.from_file(vocabulary_file)
    docs = frame(spark, [*enumerate(TEXTS), (None, "no id"), (0, "")])
    got = sorted(((r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, vocabulary_file, limit=100).collect()), key=str)
    want = []
    for i, t in [*enumerate(TEXTS), (None, "no id"), (0, "")]:
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        want.append((i, len((t or "").encode()), n, n > 100))
    assert got == sorted(want, key=str)
    assert count_tokens(docs.limit(0), vocabulary_file).collect() == []


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(max_size=60), max_size=5))
def test_any_text_counts_as_in_the_library(vocabulary_file, texts):
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = f.read()
    texts = [t.encode("utf-8", "ignore").decode() for t in texts]
    library = tokenizers.Tokenizer.from_file(vocabulary_file)
    got = [sum(v) for v in count_table(vocabulary).values(texts)]
    assert got == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_splitter_joins_back(vocabulary_file):
    with open(vocabulary_file, encoding="utf-8") as f:
        splitter = Splitter(f.read())
    for t in TEXTS:
        assert "".join(splitter.words(t or "")) == (t or "")


def test_ids_around_every_latin_character_equal_the_library(vocabulary_file):
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = f.read()
    library = tokenizers.Tokenizer.from_file(vocabulary_file)
    characters = [chr(c) for c in [*range(0x260), *range(0x2000, 0x2030), 0x3000]]
    texts = [f"it{c}s 1{c}2 {c} {c}{c}x  {c}\n {c}'ll" for c in characters]
    got = [b"".join(v) for v in id_table(vocabulary).values(texts)]
    assert got == [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_latin_texts_are_split_faster_than_by_the_general_pattern(vocabulary_file):
    with open(vocabulary_file, encoding="utf-8") as f:
        splitter = Splitter(f.read())
    text = "Über die Straße, it's 12 o'clock: déjà vu.\n" * 5000

    def seconds(split):
        took = []
        for _ in range(5):
            start = time.process_time()
            split(text)
            took.append(time.process_time() - start)
        return min(took)

    assert splitter.words(text) == WORD.findall(text)
    assert seconds(splitter.words) < 0.8 * seconds(WORD.findall)


def test_best_fit_fills_the_fullest_bin():
    sizes = np.array([6, 5, 4, 3, 2])
    bins, offsets = best_fit(sizes, 10)
    assert bins.tolist() == [0, 1, 0, 1, 1] and offsets.tolist() == [0, 0, 6, 5, 8]


def test_packing_is_gapless_whole_and_tight(spark, vocabulary_file):
    rnd = random.Random(1)
    rows = [*enumerate(TEXTS), (None, "no id"), (3, "again"), *((100 + i, "word " * rnd.randint(1, 400)) for i in range(300))]
    library = tokenizers.Tokenizer.from_file(vocabulary_file)
    got = pack_documents(frame(spark, rows).repartition(7), vocabulary_file, capacity=512).collect()
    ids = [library.encode(t or "", add_special_tokens=False).ids + [0] for _, t in rows]
    want = []
    for (doc, _), x in zip(rows, ids):
        first = len(x) if len(x) <= 512 else len(x) % 512 or 512
        for k, a in enumerate([0, *range(first, len(x), 512)]):
            b = first if k == 0 else a + 512
            want.append((doc, k, a, b - a, zlib.crc32(np.array(x[a:b], "<u4").tobytes())))
    assert sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got), key=str) == sorted(want, key=str)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    # Seven tasks that pack a few dozen documents each come close to one task that sees them all.
    at_once = len(set(best_fit(np.array([r.length for r in got]), 512)[0].tolist()))
    assert max(ends.values()) <= 512 and len(ends) <= 1.05 * at_once + 1
    assert pack_documents(frame(spark, rows[:0]), vocabulary_file).collect() == []
