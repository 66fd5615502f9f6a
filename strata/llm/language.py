"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton holds every substring of a bounded sample
of its labelled text. A text is parsed greedily: each phrase is the longest
match that begins where the last one ended, or one symbol that the sample lacks.
Text in the sample's own language falls into few long phrases, so the language
that needs the fewest, each counted as the bits that point at a place in its
sample, wins.

Symbols are the bytes of the letters in UTF-8, so every script's letters are told
apart by a small table. All languages' automata are one transition table, and a
batch's texts are parsed side by side, one symbol of each per step.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.texts import text_udf

#: Returned for texts in which no language can be seen.
UNDETERMINED = "und"
#: Symbols parsed in one piece; a phrase does not reach beyond its piece.
PIECE = 512
_RESTART = np.uint32(1 << 31)


def _letters(text: str) -> np.ndarray:
    """Lower-case letters as UTF-8 bytes; each run of other characters is one space."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[points]
    kept = letter | np.r_[True, letter[:-1]]
    text = np.where(letter, points, np.uint32(32))[kept].tobytes().decode("utf-32-le", "surrogatepass")
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``symbols``; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new, at = len(moves), last
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    return moves


@dataclass
class LanguageModel:
    """Languages, their automata in one table, and the bits that one phrase of each costs."""

    languages: list[str]
    alphabet: np.ndarray  # byte -> symbol; 0: in no sample
    table: np.ndarray  # [state, symbol] -> next state, marked if a new phrase begins
    starts: np.ndarray
    bits: np.ndarray

    @classmethod
    def fit(cls, samples: dict[str, str]) -> LanguageModel:
        """Learn from a bounded text per language."""
        texts = {k: _letters(v) for k, v in sorted(samples.items())}
        texts = {k: v for k, v in texts.items() if (v != 32).any()}
        seen = np.unique(np.concatenate([*texts.values(), np.empty(0, np.uint8)]))  # UTF-8 has under 255
        alphabet = np.zeros(256, np.uint8)
        alphabet[seen] = np.arange(1, seen.size + 1)
        tables, starts, base = [], [], 0
        for points in texts.values():
            moves = _suffix_automaton(alphabet[points].tolist())
            table = np.full((len(moves), seen.size + 1), base, np.uint32)
            for symbol, state in moves[0].items():
                table[:, symbol] = base + state
            table |= _RESTART
            for state, following in enumerate(moves[1:], 1):  # from the start, every symbol begins a phrase
                for symbol, to in following.items():
                    table[state, symbol] = base + to
            table[:, 0] = base | _RESTART
            tables.append(table)
            starts.append(base)
            base += len(moves)
        return cls(list(texts), alphabet, np.concatenate(tables) if tables else np.zeros((0, 1), np.uint32),
                   np.array(starts, np.uint32), np.log2([1.0 + v.size for v in texts.values()]))

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """[text, language]: phrases that the whole text falls into."""
        pieces = [(i, t[at:at + PIECE]) for i, t in enumerate(texts) for at in range(0, t.size, PIECE)]
        pieces.sort(key=lambda p: -p[1].size)
        owner = np.array([i for i, _ in pieces], int)
        sizes = np.array([p.size for _, p in pieces], int)
        grid = np.zeros((PIECE, len(pieces)), np.uint8)
        for column, (_, piece) in enumerate(pieces):
            grid[:piece.size, column] = piece
        longer = np.searchsorted(-sizes, -np.arange(PIECE))  # how many pieces reach each step
        width, table = self.table.shape[1], self.table.ravel()
        found = np.zeros((len(texts), len(self.languages)))
        for k, start in enumerate(self.starts):
            state = np.full(len(pieces), start, np.uint32)
            count = np.zeros(len(pieces), np.uint32)
            for step in range(PIECE if pieces else 0):
                n = longer[step]
                if not n:
                    break
                moved = table[state[:n] * np.int64(width) + grid[step, :n]]
                count[:n] += moved >> 31
                state[:n] = moved & ~_RESTART
            found[:, k] = np.bincount(owner, count, len(texts))
        return found

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each whole text, and by what share its cost lies below the runner-up's."""
        found = [_letters(t or "") for t in texts]
        cost = self.phrases([self.alphabet[x] for x in found]) * self.bits
        known = np.array([(x != 32).any() for x in found], bool) & bool(self.languages)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        best = cost.argmin(axis=1)
        least = cost[np.arange(len(texts)), best]
        cost[np.arange(len(texts)), best] = np.inf
        second = cost.min(axis=1)
        score = np.where(known, 1 - np.divide(least, second, out=np.zeros(len(texts)), where=second > 0), 0.0)
        return [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)], score


def labelled_samples(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    documents: int = 100, letters: int = 30_000,
) -> dict[str, str]:
    """At most ``letters`` characters from ``documents`` labelled documents per language.

    The documents are those with the smallest hash of the id and each gives
    twice its share of the letters at most, so the same table gives the same
    sample. These bounds hold for learning only. Rows with a NULL or empty text
    or a NULL language are not used.
    """
    first = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id", "text")
    rows = (docs.select(F.col(id_col).cast("string").alias("id"), F.col(lang_col).alias("lang"),
                        F.substring(text_col, 1, 2 * letters // documents).alias("text"))
            .filter("lang is not null and text != ''")
            .withColumn("place", F.row_number().over(first)).filter(F.col("place") <= documents))
    samples: dict[str, list[str]] = {}
    for row in sorted(rows.collect(), key=lambda r: (r["lang"], r["place"])):
        samples.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(texts)[:letters] for lang, texts in samples.items()}


@lru_cache(maxsize=1)
def _fitted(samples: tuple[tuple[str, str], ...]) -> LanguageModel:
    return LanguageModel.fit(dict(samples))


def language_column(text: Column, samples: dict[str, str]) -> Column:
    """struct<lang_pred, score> of each whole text, learned from ``samples``.

    ``lang_pred`` is one of the samples' languages, the alphabetically first of
    equals; "und" with score 0 if the text is NULL or has no letter, or nothing
    was learned. ``score`` (0 to 1) is the share by which the runner-up costs more.
    """
    learned = tuple(sorted(samples.items()))

    @text_udf("struct<lang_pred:string,score:double>")
    def of(texts: pd.Series) -> pd.DataFrame:
        langs, scores = [], []
        for at in range(0, len(texts), 500):
            found, score = _fitted(learned).predict(texts.iloc[at:at + 500].tolist())
            langs += found
            scores.append(score)
        return pd.DataFrame({"lang_pred": langs, "score": np.concatenate([*scores, np.empty(0)])})
    return of(text)
