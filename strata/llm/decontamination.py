"""Find benchmark texts in documents by greedy string tiling.

A benchmark item counts as leaked if matches of at least a few words each,
together, cover most of it, in whatever order the document has them. Words
shared in sequence seed the matches; the longest match is marked first and its
words take part in no other, then the next longest of what is left, and so on.
All comparisons run on Karp-Rabin hashes of word sequences, and each marked
match is compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import text_udf

#: Benchmark characters that one task holds at a time; a larger benchmark is searched in blocks.
BLOCK_CHARACTERS = 20_000_000
_WORDS_HELD = 400_000
_BASE = 0x9E3779B97F4A7C15
_MATCH = ("array<struct<item_id:bigint,covered:bigint,item_words:bigint,"
          "tiles:array<struct<document_word:bigint,item_word:bigint,words:bigint>>>>")


class _Vocabulary(dict):
    """Numbers of the benchmark's words, bare of punctuation; -1 for others, -2 for no word."""

    def __init__(self):
        self.words: dict[str, int] = {}
        self.open = True

    def __missing__(self, token: str) -> int:
        if len(self) > _WORDS_HELD:
            self.clear()
        word = "".join(filter(str.isalnum, token))
        if not word:
            number = -2
        else:
            number = self.words.setdefault(word, len(self.words)) if self.open else self.words.get(word, -1)
        self[token] = number
        return number

    def of(self, text: str | None) -> np.ndarray:
        found = np.fromiter(map(self.__getitem__, (text or "").lower().split()), np.int64)
        return found[found != -2]


class _Runs:
    """Words with the Karp-Rabin hash, modulo 2**64, of any run of them, and which words are still free."""

    def __init__(self, words: np.ndarray):
        mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE)
        mixed ^= mixed >> np.uint64(29)
        powers = np.cumprod(np.full(words.size, _BASE, np.uint64))
        self.words = words
        self._sums = np.r_[np.uint64(0), np.cumsum(mixed * powers)]
        self._undo = np.cumprod(np.full(words.size + 1, pow(_BASE, -1, 1 << 64), np.uint64))
        self.marked = words < 0  # no item holds these

    def hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the ``size`` words from each place in ``at``."""
        return (self._sums[at + size] - self._sums[at]) * self._undo[at]

    def free(self) -> np.ndarray:
        """How many words from each place on are free in a row."""
        places = np.arange(self.words.size)
        ends = np.where(self.marked, places, self.words.size)
        return np.minimum.accumulate(ends[::-1])[::-1] - places


class Benchmark:
    """Items ready for tiling.

    Each run of ``least_words`` words of an item is a seed; an item of fewer
    words has one seed, the whole of it.
    """

    def __init__(self, items: list[tuple[int, str]], least_words: int, coverage: float):
        self.least, self.coverage, self.vocabulary = least_words, coverage, _Vocabulary()
        self.items = [(i, self.vocabulary.of(text)) for i, text in items]
        self.vocabulary.open = False
        seeds: dict[int, list[tuple[np.ndarray, int]]] = {}
        for number, (_, words) in enumerate(self.items):
            if words.size:
                size = min(words.size, least_words)
                seeds.setdefault(size, []).append((_Runs(words).hashes(np.arange(words.size - size + 1), size), number))
        self.seeds = {}
        for size, found in seeds.items():
            hashes = np.concatenate([h for h, _ in found])
            order = np.argsort(hashes, kind="stable")
            owner = np.repeat([number for _, number in found], [h.size for h, _ in found])
            place = np.concatenate([np.arange(h.size) for h, _ in found])
            self.seeds[size] = hashes[order], owner[order], place[order]

    def matches(self, text: str | None) -> list[dict]:
        """Items whose words the whole text covers to the wanted share, with their tiles."""
        words = self.vocabulary.of(text)
        if not words.size:
            return []
        runs, found = _Runs(words), []
        free = runs.free()
        for size, (hashes, owner, place) in self.seeds.items():
            starts = np.flatnonzero(free >= size)
            ours = runs.hashes(starts, size)
            at = np.searchsorted(hashes, ours)
            shared = hashes[np.minimum(at, hashes.size - 1)] == ours
            starts, ours = starts[shared], ours[shared]
            # Each seed of an item counts once, however often the text repeats it.
            distinct = np.unique(ours)
            first, last = np.searchsorted(hashes, distinct), np.searchsorted(hashes, distinct, "right")
            seen = np.repeat(first - np.cumsum(last - first) + last - first, last - first) + np.arange((last - first).sum())
            seen = seen[np.argsort(owner[seen], kind="stable")]
            for held in np.split(seen, np.flatnonzero(np.diff(owner[seen])) + 1) if seen.size else []:
                item_id, item = self.items[owner[held[0]]]
                reachable = np.zeros(item.size + 1, int)
                np.add.at(reachable, place[held], 1)
                np.add.at(reachable, place[held] + size, -1)
                if (np.cumsum(reachable) > 0).sum() < self.coverage * item.size:
                    continue
                tiles = _tile(runs, _Runs(item), starts[np.isin(ours, hashes[held])], np.sort(place[held]), size)
                covered = sum(t["words"] for t in tiles)
                if covered >= self.coverage * item.size:
                    found.append({"item_id": item_id, "covered": covered, "item_words": item.size, "tiles": tiles})
        return found


def _tile(text: _Runs, item: _Runs, here: np.ndarray, there: np.ndarray, least: int) -> list[dict]:
    """Mark the longest match of unmarked words until none has ``least``; of equals, the first in the item.

    ``here`` and ``there`` are the places of shared seeds. If a match of some
    length is left, so is one of each smaller length: the longest is found by
    halving, with the hashes of one length at a time, and no list of pairs.
    """
    tiles, text = [], copy(text)
    text.marked = text.marked.copy()

    def shared(size: int) -> tuple[int, int] | None:
        """The first run of ``size`` free words of the item that the text has too, and where."""
        ours, theirs = here[free_here >= size], there[free_there >= size]
        known = text.hashes(ours, size)
        both = np.isin(item.hashes(theirs, size), known)
        if not both.any():
            return None
        j = int(theirs[both.argmax()])
        return int(ours[(known == item.hashes(np.array([j]), size)).argmax()]), j

    while True:
        free_here, free_there = text.free()[here], item.free()[there]
        here, there = here[free_here >= least], there[free_there >= least]
        free_here, free_there = free_here[free_here >= least], free_there[free_there >= least]
        if not here.size or not there.size:
            return tiles
        low, high = least - 1, int(min(free_here.max(), free_there.max()))
        size, best = high, None  # most often all that is free matches
        while low < high:
            found = shared(size)
            if found:
                low, best = size, found
            else:
                high = size - 1
            size = (low + high + 1) // 2
        if best is None:
            return tiles
        i, j = best
        if (text.words[i:i + low] == item.words[j:j + low]).all():
            tiles.append({"document_word": i, "item_word": j, "words": low})
            text.marked[i:i + low] = item.marked[j:j + low] = True
        else:  # equal hashes of different words
            here = here[here != i]


def benchmark_blocks(
    items: DataFrame, id_col: str = "item_id", text_col: str = "text", least_words: int = 5, coverage: float = 0.8,
) -> list[Benchmark]:
    """The benchmark in blocks that a task can hold.

    Items of fewer than ``least_words`` words are found where a text has all of
    them in a row; items without a word match nothing.
    """
    rows = items.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_CHARACTERS
    share = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    return [Benchmark(sorted(map(tuple, rows.filter("text is not null").filter(share == i).collect()),
                             key=lambda r: (r[0] is None, r)), least_words, coverage)
            for i in range(blocks)]


def leaked_items(text: Column, block: Benchmark) -> Column:
    """Items of ``block`` found in each whole text; an empty array for a NULL or short one."""
    @text_udf(_MATCH)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([block.matches(text) for text in batch], dtype=object)
    return of(text)


def find_leaks(docs: DataFrame, blocks: list[Benchmark], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and leaked item: the id, item_id, covered, item_words, tiles.

    Repeated documents and items each give rows; other columns are ignored; an
    empty table of either kind gives an empty result.
    """
    found = [docs.select(F.col(id_col), F.inline(leaked_items(F.col(text_col).cast("string"), b))) for b in blocks]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def without_leaks(docs: DataFrame, blocks: list[Benchmark], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no item was found, unchanged."""
    for block in blocks:
        docs = docs.filter(F.size(leaked_items(F.col(text_col).cast("string"), block)) == 0)
    return docs
