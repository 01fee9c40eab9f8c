"""Byte-level byte-pair encoding for use inside Spark tasks.

A vocabulary file in the JSON format of the ``tokenizers`` library is read once where the job is
planned and sent to the tasks as a broadcast of its text (a few MB). Texts are split into
pre-tokens as the library splits them; each different pre-token is then worked out once and looked
up afterwards, so the cost of a corpus is close to the cost of splitting it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex
import tokenizers

WORD = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Characters whose letter and number classes are the same in the Unicode versions of ``regex`` and
# ``tokenizers``; texts with any other are split by ``tokenizers`` itself, which is slower.
SHARED_CLASSES = regex.compile(
    r"[\0-\u0557\u058d-\u088e\u0890-\u0c5b\u0c5d-\u0cdb\u0cdd-\u208e\u20a0-\ua7cd\uab6e-\uffff\U0001f300-\U0001f64f]*")
# Texts in Latin letters are most of many corpora. Within these characters plain ranges say what is a letter and a number,
# and ``re`` splits such a text in less than half the time.
LATIN = re.compile("[\0-\x1b -\xa9\xab-\xb1\xb4\xb6-\xb8\xbb\xbf-\u024f\u2010-\u2027]*")
LATIN_WORD = re.compile(
    " ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f]+| ?[0-9]+|'(?:[stmd]|re|ve|ll)"
    r"| ?[^\sA-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f0-9]+|\s+(?!\S)|\s+")
# Looked-up pre-tokens: longer ones are worked out each time, and a full table starts afresh.
CACHED_CHARS, CACHED_WORDS = 64, 1_000_000
# Texts are worked on together up to so many characters.
SOLVED_CHARS = 1 << 22
NO_PAIR = np.iinfo(np.int32).max


def byte_symbols() -> list[str]:
    """The character that stands for each byte in the vocabulary: printable bytes stand for
    themselves, the others follow from U+0100 on in byte order."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(others)) for b in range(256)]



class Splitter:
    """Cuts a text at the strings of special tokens, and the rest into pre-tokens."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self.library = tokenizers.Tokenizer.from_str(vocabulary)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        strings = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, strings)) + ")") if strings else None
        self.model = spec["model"]

    def words(self, text: str) -> list[str]:
        """Pre-tokens of ``text``, special tokens among them as their own strings."""
        if self.cut is None or not self.cut.search(text):
            return self._plain(text)
        found: list[str] = []
        for k, part in enumerate(self.cut.split(text)):
            found += [part] if k % 2 else self._plain(part)
        return found

    def _plain(self, text: str) -> list[str]:
        if LATIN.fullmatch(text):
            return LATIN_WORD.findall(text)
        if SHARED_CLASSES.fullmatch(text):
            return WORD.findall(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]


class PairRanks:
    """Counts the symbols that are left of many pre-tokens when all merges are done.

    The pre-tokens lie one after another in one array. Each round finds the lowest-ranked pair of
    every sequence and merges all its occurrences at once, left to right; sequences without a
    mergeable pair leave the array with their length.
    """

    def __init__(self, model: dict):
        ids = model["vocab"]
        self.start = np.array([ids.get(c, -1) for c in byte_symbols()], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.rank_of = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank_of[at], NO_PAIR)

    def count(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.zeros(0, np.int64)
        raw = [w.encode() for w in words]
        size = np.array([len(b) for b in raw], np.int64)
        counts = np.zeros(len(raw), np.int64)
        sym = self.start[np.frombuffer(b"".join(raw), np.uint8)]
        seq = np.repeat(np.arange(len(raw)), size)
        rank = np.full(len(sym), NO_PAIR, np.int32)  # of the pair that starts here
        inner = np.flatnonzero(seq[1:] == seq[:-1])
        rank[inner] = self.ranks(sym[inner], sym[inner + 1])
        while len(sym):
            first = np.flatnonzero(np.r_[True, seq[1:] != seq[:-1]])
            length = np.diff(np.r_[first, len(seq)])
            lowest = np.minimum.reduceat(rank, first)
            open_ = lowest != NO_PAIR
            counts[seq[first[~open_]]] = length[~open_]
            if not open_.all():
                keep = np.repeat(open_, length)
                sym, seq, rank = sym[keep], seq[keep], rank[keep]
                lowest, length = lowest[open_], length[open_]
                if not len(sym):
                    break
            hit = np.flatnonzero(rank == np.repeat(lowest, length))
            # In a run such as "aaaa" the pairs overlap: every second one counts.
            run = np.r_[True, np.diff(hit) != 1]
            nth = np.arange(len(hit)) - np.flatnonzero(run)[np.cumsum(run) - 1]
            hit = hit[nth % 2 == 0]
            sym[hit] = self.merged[rank[hit]]
            keep = np.ones(len(sym), bool)
            keep[hit + 1] = False
            at = np.cumsum(keep)[hit] - 1
            sym, seq, rank = sym[keep], seq[keep], rank[keep]
            stale = np.unique(np.r_[at, at[at > 0] - 1])
            rank[stale] = NO_PAIR
            stale = stale[stale + 1 < len(seq)]
            stale = stale[seq[stale] == seq[stale + 1]]
            rank[stale] = self.ranks(sym[stale], sym[stale + 1])
        return counts


class WordTable:
    """Values of pre-tokens, worked out by ``solve`` for those not seen before."""

    def __init__(self, splitter: Splitter, solve: Callable[[list[str]], Iterable], of_special: Callable[[int], object]):
        self.splitter, self.solve = splitter, solve
        self.fixed = {s: of_special(i) for s, i in splitter.special.items()}
        self.known = dict(self.fixed)

    def values(self, texts: Iterable[str | None]) -> Iterator[list]:
        """The values of each text's pre-tokens; unknown ones are solved for many texts at once."""
        waiting, chars = [], 0
        for text in texts:
            waiting.append(self.splitter.words(text or ""))
            chars += len(text or "")
            if chars >= SOLVED_CHARS:
                yield from self._solved(waiting)
                waiting, chars = [], 0
        yield from self._solved(waiting)

    def _solved(self, texts: list[list[str]]) -> Iterator[list]:
        if len(self.known) > CACHED_WORDS:
            self.known = dict(self.fixed)
        new = list(set().union(*texts).difference(self.known))
        self.known.update(zip(new, self.solve(new)))
        for words in texts:
            yield [self.known[w] for w in words]
        for word in new:
            if len(word) > CACHED_CHARS:
                del self.known[word]


@lru_cache(maxsize=2)
def count_table(vocabulary: str) -> WordTable:
    """Token counts of pre-tokens; a special token counts as one."""
    splitter = Splitter(vocabulary)
    ranks = PairRanks(splitter.model)
    return WordTable(splitter, lambda words: ranks.count(words).tolist(), lambda _: 1)


@lru_cache(maxsize=2)
def id_table(vocabulary: str) -> WordTable:
    """Token ids of pre-tokens as little-endian unsigned 32-bit numbers, by ``tokenizers``."""
    splitter = Splitter(vocabulary)
    model, symbols = splitter.library.model, byte_symbols()
    number = [i.to_bytes(4, "little") for i in range(max(splitter.model["vocab"].values()) + 1)]

    def ids(words: list[str]) -> Iterator[bytes]:
        # The words are pre-tokens already, so the merges are all that is left to do.
        for word in words:
            yield b"".join([number[t.id] for t in model.tokenize(word.encode().decode("latin-1").translate(symbols))])

    return WordTable(splitter, ids, lambda i: i.to_bytes(4, "little"))
