"""Score texts with a context tree over bytes, trained on the whole corpus.

Every byte is eight binary decisions, each made in the contexts of the last six
bytes down to none. A node of the tree (a context and the decisions so far)
estimates the next bit by Krichevsky-Trofimov counts. Context-tree weighting
gives each node the share it earned on the training corpus: its own estimate's
probability of everything it saw, against that of its children. A decision that
a context never saw is left to the next shorter one. The product over the mixed
bits is a text's probability, and its negative binary logarithm the code length.

One pass over the corpus counts byte sequences and words; Spark sums and keeps
the counts, all of them. Everything below a three-byte context lies together, so
tasks weigh the deep nodes; the few short contexts above are weighed at once.
Tasks remember the probabilities of frequent sequences and join those of others.
A word model (each word's share of the corpus) is scored beside it as a base line.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.texts import hand_over_few, text_udf
from strata.sources.store import ensure_checkpoint_dir

#: Bytes of context in the deepest nodes.
DEPTH = 6
#: Sequences whose probabilities every task knows, the most frequent; others are joined.
COMMON_SEQUENCES = 1 << 22
#: Words that every task knows, the most frequent; the counts of others are joined.
COMMON_WORDS = 1 << 18
#: Words whose keys a task remembers or counts before it hands them on.
_WORDS_HELD = 400_000
#: Distinct sequences that a task counts before it hands them on, and rows it hands on at once.
_SEQUENCES_HELD = 6_000_000
_ROWS_AT_ONCE = 1 << 18
_BYTES_AT_ONCE = 1 << 22
_TOP = 2  # bytes of context in the nodes that are weighed at once
_END = b"\n"  # never a word
_START = b"\0" * DEPTH
_WORD, _BYTES = 0, 1


def _words(text: bytes) -> list[bytes]:
    """Words in ASCII lower case, then the end mark."""
    return [*text.lower().split(), _END]


def _word_key(word: bytes) -> int:
    """A 62-bit hash, set apart from the places of common words."""
    return xxh64_intdigest(word) >> 2 | 1 << 62


def _sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For joined texts: each byte behind its context as one number, whether a text holds it, where texts begin."""
    joined = b"".join([*(_START + t + b"\0" for t in texts), b"\0"])
    keys = (np.ndarray(len(joined) - 7, ">u8", joined, strides=(1,)).astype(np.uint64) >> 8).view(np.int64)
    starts = np.cumsum([0, *(len(t) + DEPTH + 1 for t in texts)])[:-1]
    ours = np.ones(keys.size, bool)
    for back in range(1, DEPTH + 1):  # the next text's start is nobody's prediction
        ours[starts[1:] - back] = False
    return keys, ours, starts


class _Tally:
    """Sorted keys and how often each came."""

    def __init__(self):
        self.keys, self.counts = np.empty((2, 0), np.int64)

    def add(self, keys: np.ndarray) -> None:
        new, n = np.unique(keys, return_counts=True)
        at = np.searchsorted(self.keys, new)
        known = np.r_[self.keys, -1][at] == new
        self.counts[at[known]] += n[known]
        self.keys = np.insert(self.keys, at[~known], new[~known])
        self.counts = np.insert(self.counts, at[~known], n[~known])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of byte sequences, summed up as far as memory allows."""
    words: Counter[bytes] = Counter()
    sequences = _Tally()
    texts: list[bytes] = []
    held = 0

    def rows(kind: int, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, keys.size, _ROWS_AT_ONCE):
            part = keys[i:i + _ROWS_AT_ONCE]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(part.size, kind, np.int8)), pa.array(part), pa.array(counts[i:i + _ROWS_AT_ONCE])],
                ["kind", "key", "n"])

    def all_words() -> Iterator[pa.RecordBatch]:
        keys = np.fromiter(map(_word_key, words), np.int64, len(words))
        return rows(_WORD, keys, np.fromiter(words.values(), np.int64, len(words)))

    def add_texts() -> None:
        keys, ours, _ = _sequences(texts)
        sequences.add(keys[ours])

    for batch in batches:
        for value in batch.column(0):
            text = (value.as_py() or "").encode()
            words.update(_words(text))
            texts.append(text)
            held += len(text)
            if held > _BYTES_AT_ONCE:
                add_texts()
                texts, held = [], 0
            if sequences.keys.size > _SEQUENCES_HELD:
                yield from rows(_BYTES, sequences.keys, sequences.counts)
                sequences = _Tally()
            if len(words) > _WORDS_HELD:
                yield from all_words()
                words.clear()
    if texts:
        add_texts()
    yield from rows(_BYTES, sequences.keys, sequences.counts)
    yield from all_words()


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, eight steps up from ``x``."""
    rising = np.ones_like(x)
    for i in range(8):
        rising *= x + i
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(rising)


def _bits(counts: np.ndarray) -> np.ndarray:
    """[context, byte] counts as [context, node, bit]: node 2**k - 1 + p follows the k bits of p."""
    return np.concatenate([counts.reshape(len(counts), 1 << k, 2, -1).sum(-1) for k in range(8)], axis=1)


def _evidence(bits: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimate gives each node's counts."""
    return _log_gamma(bits + 0.5).sum(-1) - _log_gamma(bits.sum(-1) + 1) - np.log(np.pi)


def _estimate(bits: np.ndarray) -> np.ndarray:
    return (bits[..., 1] + 0.5) / (bits.sum(-1) + 1)


def _byte_logs(ones: np.ndarray) -> np.ndarray:
    """[context, node] probabilities of a one as [context, byte] log10 probabilities."""
    logs = np.zeros((len(ones), 1))
    for k in range(8):
        one = ones[:, (1 << k) - 1:(2 << k) - 1]
        logs = np.repeat(logs, 2, axis=1) + np.log10(np.stack([1 - one, one], axis=-1)).reshape(len(ones), -1)
    return logs


def _weigh(own: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A node's own share against its children, and the log probability of both together."""
    return 1 / (1 + np.exp(np.clip(below - own, -700, 700))), np.logaddexp(own, below) - np.log(2)


@dataclass
class ContextTree:
    """The nodes of short contexts; rows for no, one and two bytes, a column for each node."""

    contexts: list[np.ndarray]  # sorted, for each depth
    settled: np.ndarray  # what the shares of a node and those above make of a one
    rest: np.ndarray  # the share left to longer contexts
    ending: np.ndarray  # probability of a one where no longer context knows more

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, nodes: np.ndarray, evidence: np.ndarray) -> ContextTree:
        """From counts of three-byte sequences, and what longer contexts make of each two-byte context's nodes."""
        levels = []  # contexts and where their counts lie
        for key in (keys & 0xFF, keys & 0xFFFF, keys):
            context, at = np.unique(key >> 8, return_inverse=True)
            order = np.argsort(at, kind="stable")
            levels.append((context, at[order], (key & 0xFF)[order], counts[order]))
        if not levels[0][0].size:
            levels[0] = (np.zeros(1, np.int64), *levels[0][1:])

        def bits(depth: int, first: int, last: int) -> np.ndarray:
            _, at, byte, n = levels[depth]
            part = slice(*np.searchsorted(at, (first, last)))
            dense = np.bincount((at[part] - first) * 256 + byte[part], n[part], (last - first) * 256)
            return _bits(dense.reshape(-1, 256))

        def parents(depth: int, first: int, last: int) -> np.ndarray:
            return np.searchsorted(levels[depth - 1][0], levels[depth][0][first:last] & ((1 << 8 * (depth - 1)) - 1))

        def steps(depth: int) -> list[tuple[int, int]]:
            size = levels[depth][0].size
            return [(i, min(i + 2048, size)) for i in range(0, size, 2048)]

        # Upwards: what each node's children make of all they saw, and so its own share.
        below = np.zeros((levels[_TOP][0].size, 255))
        below[np.searchsorted(levels[_TOP][0], nodes >> 8), nodes & 0xFF] = evidence
        shares: list[np.ndarray] = [np.empty(0)] * (_TOP + 1)
        for depth in range(_TOP, -1, -1):
            above = np.zeros((levels[depth - 1][0].size if depth else 1, 255))
            shares[depth] = np.empty((levels[depth][0].size, 255), np.float32)
            for first, last in steps(depth):
                shares[depth][first:last], whole = _weigh(_evidence(bits(depth, first, last)), below[first:last])
                if depth:
                    np.add.at(above, parents(depth, first, last), whole)
            below = above
        # Downwards: a node's mix is its ancestors' shares of their estimates and the rest of its own.
        mixed = [np.stack([np.zeros((1, 255)), np.ones((1, 255)), np.full((1, 255), 0.5)]).astype(np.float32)]
        for depth in range(_TOP + 1):
            mixed.append(np.empty((3, levels[depth][0].size, 255), np.float32))
            for first, last in steps(depth):
                up = parents(depth, first, last) if depth else np.zeros(last - first, int)
                mixed[-1][:, first:last] = _mix(bits(depth, first, last), shares[depth][first:last], mixed[-2][:, up])
        return cls([level[0] for level in levels], *np.concatenate(mixed[1:], axis=1))

    @property
    def rows(self) -> np.ndarray:
        """Log10 probabilities of the next byte where no longer context knows more."""
        return _byte_logs(self.ending)

    def row_of_context(self) -> np.ndarray:
        """For each of the 2**16 two-byte contexts, the row of its longest known ending."""
        row, base = np.zeros(1, np.int32), 1
        for depth in range(1, _TOP + 1):
            row = np.tile(row, 256)
            row[self.contexts[depth]] = base + np.arange(self.contexts[depth].size)
            base += self.contexts[depth].size
        return row


def _mix(bits: np.ndarray, share: np.ndarray, above: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes' ``settled``, ``rest`` and ``ending`` from those of their parents."""
    settled, rest, ending = above
    own = rest * _estimate(bits)
    return settled + share * own, rest * (1 - share), np.where(bits.sum(-1) > 0, settled + own, ending)


class _Branches:
    """The nodes of contexts longer than ``_TOP`` bytes, from the counts of whole sequences."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        order = np.argsort(keys)
        self.order, keys, counts = order, keys[order], counts[order]
        self.levels = []  # from the deepest: sequences, counts and each one's place among those a byte shorter
        for depth in range(DEPTH, _TOP, -1):
            shorter, up = np.unique(keys & ((1 << 8 * depth) - 1), return_inverse=True)
            self.levels.append((keys, counts, up))
            keys, counts = shorter, np.bincount(up, counts, shorter.size)
        self.top = keys

    def _nodes(self, bit: int) -> tuple[list[tuple], np.ndarray, np.ndarray]:
        """For a bit of the next byte: each level's nodes, the first sequence of each top node, and what it adds up to."""
        def places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            new = np.diff(keys >> (8 - bit), prepend=-1) != 0
            return np.cumsum(new) - 1, np.flatnonzero(new)

        found, below = [], None
        node, first = places(self.levels[0][0])
        for i, (keys, counts, up) in enumerate(self.levels):
            total = np.bincount(node, counts, first.size)
            ones = np.bincount(node, counts * (keys >> (7 - bit) & 1), first.size)
            bits = np.stack([total - ones, ones], axis=-1)
            own = _evidence(bits)
            share, whole = (np.ones(first.size), own) if below is None else _weigh(own, below)
            above, above_first = places(self.levels[i + 1][0] if i + 1 < len(self.levels) else self.top)
            parent = above[up[first]]
            found.append((bits, share, parent, node))
            below = np.bincount(parent, whole, above_first.size)
            node, first = above, above_first
        return found, first, below

    def evidence(self) -> tuple[np.ndarray, np.ndarray]:
        """Nodes of two-byte contexts, and the log probability that longer contexts give what each saw."""
        nodes, sums = [], []
        for bit in range(8):
            _, first, below = self._nodes(bit)
            key = self.top[first]
            nodes.append(key >> 8 << 8 | (1 << bit) - 1 + ((key & 0xFF) >> (8 - bit)))
            sums.append(below)
        return np.concatenate(nodes), np.concatenate(sums)

    def log10(self, tree: ContextTree, row_of_context: np.ndarray) -> np.ndarray:
        """Log10 probability of each sequence's last byte after the others, in the order they came."""
        logs = np.zeros(self.order.size)
        for bit in range(8):
            levels, first, _ = self._nodes(bit)
            key = self.top[first]
            at = row_of_context[key >> 8], (1 << bit) - 1 + ((key & 0xFF) >> (8 - bit))
            mixed = np.stack([tree.settled[at], tree.rest[at], tree.ending[at]]).astype(float)
            for bits, share, parent, _ in reversed(levels):
                mixed = np.stack(_mix(bits, share, mixed[:, parent]))
            one = mixed[2][levels[0][3]]
            logs += np.log10(np.where(self.levels[0][0] >> (7 - bit) & 1, one, 1 - one))
        out = np.empty_like(logs)
        out[self.order] = logs
        return out


def _by_branch(counts: DataFrame) -> DataFrame:
    """Sequences (key, n), all of a three-byte context together."""
    branch = F.shiftright("key", 8).bitwiseAND(F.lit(0xFFFFFF))
    return counts.select(branch.alias("branch"), "key", "n").repartition("branch").sortWithinPartitions("branch")


def _whole_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts of many branches at once, none of them cut."""
    held: list[np.ndarray] = []
    size = 0
    for batch in batches:
        held.append(np.stack([column.to_numpy() for column in batch.columns]))
        size += batch.num_rows
        if batch.num_rows and size > _ROWS_AT_ONCE and held[-1][0, 0] != held[-1][0, -1]:
            rows = np.concatenate(held, axis=1)
            cut = np.searchsorted(rows[0], rows[0, -1])
            yield rows[1, :cut], rows[2, :cut]
            held, size = [rows[:, cut:]], rows.shape[1] - cut
    if size:
        rows = np.concatenate(held, axis=1)
        yield rows[1], rows[2]


def _evidence_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for keys, counts in _whole_branches(batches):
        yield pa.RecordBatch.from_arrays(list(map(pa.array, _Branches(keys, counts).evidence())), ["node", "evidence"])


def _sequence_logs(counts: DataFrame, tree: ContextTree) -> DataFrame:
    """(key, n, log) of sequences; those with no count are predicted from the others."""
    def logs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = tree.row_of_context()
        for keys, n in _whole_branches(batches):
            found = _Branches(keys, n).log10(tree, rows).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n), pa.array(found)], ["key", "n", "log"])

    return _by_branch(counts).mapInArrow(logs, "key bigint, n bigint, log float")


class _KnownLogs:
    """A hash table from sequences to log10 probabilities, the most frequent first in each slot."""

    def __init__(self, keys: np.ndarray, sizes: np.ndarray, logs: np.ndarray):
        self.shift = np.uint64(64 - max(keys.size.bit_length(), 1))
        slots = self._slots(keys)
        self.first = np.zeros((1 << 64 - int(self.shift)) + 1, np.int32)
        np.cumsum(np.bincount(slots, minlength=self.first.size - 1), out=self.first[1:])
        order = np.lexsort((-sizes, slots))
        del slots
        self.keys, self.logs = np.full(keys.size + 1, -1), np.zeros(keys.size + 1, np.float32)
        self.keys[:-1], self.logs[:-1] = keys[order], logs[order]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's logarithm, zero where it is unknown, and the places of the unknown."""
        slots = self._slots(keys)
        at = self.first[slots]
        hit = self.keys[at] == keys
        logs = np.where(hit, self.logs[at], np.float32(0))
        unknown, left = [], np.flatnonzero(~hit)
        while left.size:
            at[left] += 1
            more = at[left] < self.first[slots[left] + 1]
            unknown.append(left[~more])
            left = left[more]
            hit = self.keys[at[left]] == keys[left]
            logs[left[hit]] = self.logs[at[left[hit]]]
            left = left[~hit]
        return logs, np.sort(np.concatenate([np.empty(0, np.int64), *unknown]))


@dataclass
class CorpusModel:
    """What scoring needs of the training corpus."""

    tree: ContextTree
    sequence_counts: DataFrame  # key, n
    known: Broadcast  # of _KnownLogs
    word_counts: DataFrame  # key, n
    common: tuple[np.ndarray, np.ndarray]  # keys, counts
    tokens: int
    distinct: int


def train(docs: DataFrame, text_col: str = "text") -> CorpusModel:
    """Learn from the whole text of every row; NULL texts are empty ones."""
    ensure_checkpoint_dir(docs.sparkSession)
    hand_over_few(docs.sparkSession)
    counts = (docs.select(F.col(text_col).cast("string")).mapInArrow(_count, "kind tinyint, key bigint, n bigint")
              .groupBy("kind", "key").agg(F.sum("n").alias("n")).checkpoint())
    words = counts.filter(F.col("kind") == _WORD).select("key", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.orderBy(F.desc("n"), "key").limit(COMMON_WORDS).toArrow()
    sequences = counts.filter(F.col("kind") == _BYTES).select("key", "n")
    # Two bytes of context have no more than 2**16 values, whatever the corpus.
    three = (sequences.groupBy(F.col("key").bitwiseAND(F.lit(0xFFFFFF)).alias("key"))
             .agg(F.sum("n").alias("n")).toArrow())
    evidence = (_by_branch(sequences).mapInArrow(_evidence_rows, "node bigint, evidence double")
                .groupBy("node").agg(F.sum("evidence").alias("evidence")).toArrow())
    tree = ContextTree.build(*_columns(three), *_columns(evidence))
    # Broadcast by itself, the table is held once here and once in each Python worker.
    known = docs.sparkSession.sparkContext.broadcast(_KnownLogs(*_columns(
        _sequence_logs(sequences, tree).filter(F.col("n") >= _least_common(sequences))
        .select("key", F.log2("n").cast("tinyint"), "log").toArrow())))
    return CorpusModel(tree, sequences, known, words, _columns(common), tokens, distinct)


def _least_common(sequences: DataFrame) -> int:
    """The smallest count that no more than ``COMMON_SEQUENCES`` sequences reach, in steps of an eighth of a doubling."""
    sizes = (sequences.groupBy(F.floor(F.log2("n") * 8).alias("size")).agg(F.count("*"), F.min("n")).collect())
    least, reached = 1 << 62, 0
    for _, distinct, smallest in sorted(sizes, reverse=True):
        reached += distinct
        if reached > COMMON_SEQUENCES:
            break
        least = smallest
    return least


def _columns(counts: pa.Table) -> tuple[np.ndarray, ...]:
    return tuple(column.to_numpy() for column in counts.columns)


class _WordPlaces(dict):
    """A word's place among the common words, or its key."""

    def __init__(self, keys: np.ndarray):
        self.places = dict(zip(keys.tolist(), range(keys.size), strict=True))

    def __missing__(self, word: bytes) -> int:
        if len(self) > _WORDS_HELD:
            self.clear()
        key = _word_key(word)
        found = self[word] = self.places.get(key, key)
        return found


def score(docs: DataFrame, model: CorpusModel, text_col: str = "text") -> DataFrame:
    """The other columns of ``docs`` and, for each row's whole text:

    ``n_tokens`` (words and one end), ``n_known`` (those in the corpus),
    ``word_score`` (log10 probability by the words' shares, half a count added
    to each), ``tree_score`` (log10 probability by the context tree) and
    ``bits_per_byte`` (its code length; the end counts as a byte). NULL texts
    are empty ones, repeated rows are scored each, and an empty table gives an
    empty result. Input columns of these names are replaced.
    """
    added = ["n_tokens", "n_known", "word_score", "tree_score", "bits_per_byte"]
    known_logs, (common, counts) = model.known, model.common
    total = np.log10(model.tokens + 0.5 * (model.distinct + 1))
    logs = np.log10(counts + 0.5) - total

    def tree_scores(texts: list[bytes]) -> Iterator[tuple[float, np.ndarray]]:
        """For each text: the known bytes' log10 probability, and the sequences of the others."""
        keys, ours, starts = _sequences(texts)
        logs, unknown = known_logs.value.find(keys)
        unknown = unknown[ours[unknown]]
        sums = np.add.reduceat(np.where(ours, logs, 0), starts, dtype=float)
        return zip(sums, np.split(keys[unknown], np.searchsorted(unknown, starts[1:])), strict=True)

    @text_udf("struct<tokens:bigint,known:bigint,words:double,bytes:bigint,rare:array<bigint>,"
              "tree:double,unknown:array<bigint>>")
    def local(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        places = _WordPlaces(common)
        for batch in batches:
            out, trees, texts, held = [], [], [], 0
            for text in batch:
                data = (text or "").encode()
                found = np.fromiter(map(places.__getitem__, _words(data)), np.int64)
                rare = found >= 1 << 62
                known = found[~rare]
                out.append((found.size, known.size, logs[known].sum(), len(data) + 1, found[rare]))
                texts.append(data)
                held += len(data)
                if held > _BYTES_AT_ONCE // 8:
                    trees += tree_scores(texts)
                    texts, held = [], 0
            if texts:
                trees += tree_scores(texts)
            yield pd.DataFrame([(*row, *tree) for row, tree in zip(out, trees, strict=True)],
                               columns=["tokens", "known", "words", "bytes", "rare", "tree", "unknown"])

    kept = [c for c in docs.columns if c not in (text_col, *added)]
    scored = docs.select(*kept, local(F.col(text_col).cast("string")).alias("__s")).checkpoint()
    scored = scored.withColumn("__row", F.monotonically_increasing_id())
    # A word that is not common holds less than one part in COMMON_WORDS of the corpus: no key is hot.
    rare = (scored.select("__row", F.explode("__s.rare").alias("key"))
            .join(model.word_counts, "key", "left")
            .groupBy("__row").agg(F.count("n").alias("__known"),
                                  F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5) - float(total)).alias("__words")))
    unknown = scored.select("__row", F.explode("__s.unknown").alias("key"))
    asked = unknown.select("key").distinct()
    # Asked with no count of its own, a sequence is predicted beside all that share its context.
    answers = (_sequence_logs(model.sequence_counts.unionByName(asked.withColumn("n", F.lit(0).cast("bigint")))
                              .groupBy("key").agg(F.sum("n").alias("n")), model.tree)
               .select("key", "log").join(asked, "key", "left_semi"))
    deep = unknown.join(answers, "key").groupBy("__row").agg(F.sum(F.col("log").cast("double")).alias("__tree"))
    tree_score = F.col("__s.tree") + F.coalesce("__tree", F.lit(0.0))
    return scored.join(rare, "__row", "left").join(deep, "__row", "left").select(
        *kept,
        F.col("__s.tokens").alias("n_tokens"),
        (F.col("__s.known") + F.coalesce("__known", F.lit(0))).alias("n_known"),
        (F.col("__s.words") + F.coalesce("__words", F.lit(0.0))).alias("word_score"),
        tree_score.alias("tree_score"),
        (-tree_score * float(np.log2(10)) / F.col("__s.bytes")).alias("bits_per_byte"),
    )
