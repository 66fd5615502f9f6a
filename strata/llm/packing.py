"""Pack tokenised documents into training sequences by bounded-space best fit.

Pieces arrive one after the other. Each goes to the open sequence that it
leaves fullest; a bitset with one bit per possible free space finds it in one
step. A fixed number of sequences is open at a time: when one more is needed,
the fullest is closed. Every task packs the pieces it is dealt, so nothing is
gathered; only each task's last sequences are left partly filled.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import text_udf
from strata.sources.store import ensure_checkpoint_dir

#: Words whose ids a worker remembers; the store is emptied when full.
REMEMBERED_WORDS = 450_000
#: Pieces dealt to one task.
PIECES_PER_TASK = 50_000
_PLAIN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<points>[.,;:!?]*)$"
_PIECE = "struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>"


class WordIds:
    """Little-endian 32-bit ids of texts; the tokenizer works out each distinct word once.

    White space always ends a token, so a text's ids are those of its words. In
    a plain word (Latin letters, then points), the letters' ids and the points'
    are the same wherever they stand, so each is remembered alone; the
    tokenizer gets many at a time, already in its normal form, and marks the
    last id of each. Splitting, finding distinct words and joining their ids
    are Arrow functions over all texts of a batch.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.normalizers import Sequence
        from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit
        from tokenizers.pre_tokenizers import Sequence as Steps

        self.tokenizer, self.parts, self.others = Tokenizer.from_file(path), {"": b""}, {}
        self.whole = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.plain = Sequence([]), Steps([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(1 + max(vocabulary.values()), bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def of(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        spaced = pa.array(texts, pa.large_string())
        for space in "\n\t\r":
            spaced = pc.replace_substring(spaced, space, " ")
        split = pc.split_pattern(spaced, " ")
        words = split.flatten().dictionary_encode()
        ids = self._of_words(words.dictionary).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[split.offsets.to_numpy()].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[start:end]) for start, end in zip(ends, ends[1:], strict=False)]

    def _of_words(self, words: pa.Array) -> pa.Array:
        split = pc.extract_regex(words, _PLAIN)
        letters = pc.utf8_lower(split.field("letters")).dictionary_encode()
        points = split.field("points").dictionary_encode()
        both = letters.dictionary.to_pylist(), points.dictionary.to_pylist()
        self._learn_parts(set().union(*both))
        found = [pa.array(map(self.parts.__getitem__, names), pa.large_binary()).take(column.indices)
                 for names, column in zip(both, (letters, points), strict=True)]
        other = split.is_null()
        return pc.replace_with_mask(pc.binary_join_element_wise(*found, pa.scalar(b"", pa.large_binary())), other,
                                    self._of_others(words.filter(other).to_pylist()))

    def _of_others(self, words: list[str]) -> pa.Array:
        if len(self.others) > REMEMBERED_WORDS // 3:
            self.others = {}
        new = [word for word in words if word not in self.others]
        self.others.update(zip(new, (ids.tobytes() for ids in self._encode(new, self.whole)), strict=True))
        return pa.array(map(self.others.__getitem__, words), pa.large_binary())

    def _learn_parts(self, parts: set[str]) -> None:
        if len(self.parts) > REMEMBERED_WORDS:
            self.parts = {"": b""}
        new = parts.difference(self.parts)
        ids = self._encode([" ".join(new)], self.plain)[0]
        ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
        data = ids.tobytes()
        self.parts.update((part, data[start:end]) for part, start, end in zip(new, [0, *ends], ends, strict=False))

    def _encode(self, texts: list[str], steps: tuple) -> list[np.ndarray]:
        self.tokenizer.normalizer, self.tokenizer.pre_tokenizer = steps
        return [np.array(found.ids, "<u4")
                for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@cache
def _word_ids(path: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
    return WordIds(path)


def token_pieces(text: Column, tokenizer_path: str, capacity: int, end_id: int) -> Column:
    """Array of the pieces of a text: its ids and then ``end_id``, cut every ``capacity`` ids.

    A NULL text is an empty one, whose only id is ``end_id``. The tokenizer's
    file must exist under ``tokenizer_path`` on every worker.
    """
    @text_udf(f"array<{_PIECE}>")
    def of(texts: pd.Series) -> pd.Series:
        words, end = _word_ids(tokenizer_path), np.array([end_id], "<u4").tobytes()
        out, step = [], 4 * capacity
        for ids in words.of([t or "" for t in texts]):
            ids += end
            out.append([{"piece": i, "start": at // 4, "length": len(ids[at:at + step]) // 4,
                         "ids_crc32": crc32(ids[at:at + step])}
                        for i, at in enumerate(range(0, len(ids), step))])
        return pd.Series(out)
    return of(text)


class OpenSequences:
    """The open sequences of one task, found by their free space."""

    def __init__(self, capacity: int, most: int, first_id: int):
        self.capacity, self.most, self.next_id, self.open = capacity, most, first_id, 0
        self.spaces, self.by_space = 0, defaultdict(list)

    def _take(self, space: int) -> int:
        found = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces &= ~(1 << space)
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece of ``length`` ids (1 to the capacity)."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open == self.most:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence = self.capacity, self.next_id
            self.next_id += 1
        if left := space - length:
            self.spaces |= 1 << left
            self.by_space[left].append(sequence)
            self.open += 1
        return sequence, self.capacity - space


def pack_pieces(pieces: DataFrame, capacity: int, open_sequences: int = 16_384) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Within a task the longest pieces come first, so that short ones fill the
    gaps. Sequence ids are unique but not gapless. ``pieces`` should come from
    a written table or checkpoint, as it is counted first.
    """
    tasks = 1 + pieces.count() // PIECES_PER_TASK
    fields = pa.schema([("sequence_id", pa.int64()), ("offset", pa.int64())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sequences = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 33)
        for batch in batches:
            placed = [sequences.place(n) for n in batch.column("length").to_pylist()]
            columns = np.array(placed, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(columns[:, 0]), pa.array(columns[:, 1])],
                names=[*batch.schema.names, *fields.names])

    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return (pieces.repartition(tasks, F.xxhash64(*pieces.columns))
            .sortWithinPartitions(F.desc("length"), *pieces.columns)
            .mapInArrow(pack, f"{schema}, sequence_id bigint, offset bigint"))


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
    capacity: int = 4096, end_id: int = 1, open_sequences: int = 16_384,
) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence.

    Columns: the id, piece, start, length, ids_crc32, sequence_id, offset. Only
    documents longer than ``capacity`` ids are cut. NULL and empty texts are
    one piece holding ``end_id``; repeated rows are packed each; other columns
    are ignored. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    cut = token_pieces(F.col(text_col).cast("string"), tokenizer_path, capacity, end_id)
    pieces = docs.select(F.col(id_col), F.inline(cut)).checkpoint()
    return pack_pieces(pieces, capacity, open_sequences)
