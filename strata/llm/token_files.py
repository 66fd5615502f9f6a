"""Write a tokenised corpus as Arrow files of equal-length sequences, and read it back.

A file is in Arrow's random-access format. Its record batches hold a fixed
number of sequences each, so sequence i lies in batch i // ``BATCH_SEQUENCES``
and is reached without reading what comes before it; of a mapped file it is a
view of the file itself, not a copy. A row has three columns: ``ids``, a
fixed-size list of token ids; ``mask``, as long, false where the file's last
sequence is filled up; and ``ends``, the ids of the documents that end in the
sequence and how far they reach into it. Documents follow each other without
gaps and run on from one sequence into the next.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import accumulate
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.packing import WordIds
from strata.llm.texts import hand_over_few

#: Sequences in every record batch of a file but its last.
BATCH_SEQUENCES = 64
_FILES = "place int, path string, documents long, tokens long"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the name there of a path that Spark writes, such as ``file:/a`` or ``s3a://b/c``."""
    scheme, colon, rest = path.partition(":")
    if not colon or scheme == "file":
        return fs.LocalFileSystem(), os.path.abspath("/" + rest.lstrip("/") if colon else path)
    return fs.FileSystem.from_uri("s3:" + rest if scheme == "s3a" else path)


@cache
def _words(tokenizer_path: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
    return WordIds(tokenizer_path)


class SequenceWriter:
    """One file, filled document by document."""

    def __init__(self, path: str, length: int, id_type: pa.DataType):
        self.length, self.ids, self.waiting, self.ends = length, [], 0, []
        self.documents = self.tokens = 0
        self.schema = pa.schema([
            ("ids", pa.list_(pa.uint16(), length)), ("mask", pa.list_(pa.bool_(), length)),
            ("ends", pa.list_(pa.struct([("id", id_type), ("end", pa.int32())])))])
        system, name = _opened(path)
        self.stream = system.open_output_stream(name)
        self.writer = pa.ipc.new_file(self.stream, self.schema)

    def add(self, name: object, ids: np.ndarray) -> None:
        self.ids.append(ids)
        self.waiting += len(ids)
        self.ends.append((name, self.waiting))
        self.documents, self.tokens = self.documents + 1, self.tokens + len(ids)
        if self.waiting >= BATCH_SEQUENCES * self.length:
            self._write(self.waiting // (BATCH_SEQUENCES * self.length) * BATCH_SEQUENCES * self.length)

    def _write(self, tokens: int) -> None:
        """Write the first ``tokens`` of the waiting ids, a multiple of the length or all of them."""
        waiting = np.concatenate(self.ids)
        now, rest = waiting[:tokens], waiting[tokens:]
        rows = -(-len(now) // self.length)
        ids, mask = np.zeros(rows * self.length, np.uint16), np.arange(rows * self.length) < len(now)
        ids[:len(now)] = now
        done = [(name, end) for name, end in self.ends if end <= tokens]
        row = [(end - 1) // self.length for _, end in done]
        kind = self.schema.field("ends").type.value_type
        ends = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()),
            pa.StructArray.from_arrays([
                pa.array([name for name, _ in done], kind.field("id").type),
                pa.array([end - at * self.length for (_, end), at in zip(done, row, strict=True)], pa.int32())], fields=list(kind)))
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        batch = pa.RecordBatch.from_arrays([*lists, ends], schema=self.schema)
        for first in range(0, rows, BATCH_SEQUENCES):
            self.writer.write_batch(batch.slice(first, BATCH_SEQUENCES))
        self.ids, self.waiting = [rest], len(rest)
        self.ends = [(name, end - tokens) for name, end in self.ends[len(done):]]

    def close(self) -> None:
        if self.waiting:
            self._write(self.waiting)
        self.writer.close()
        self.stream.close()


class SequenceFile:
    """Random access to the sequences of one file; of a local file, without copying them."""

    def __init__(self, path: str):
        system, name = _opened(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(name) if local else system.open_input_file(name))

    @cached_property
    def _sequences(self) -> int:
        last = self.reader.num_record_batches - 1
        return 0 if last < 0 else last * BATCH_SEQUENCES + self.reader.get_batch(last).num_rows

    def __len__(self) -> int:
        return self._sequences

    def _row(self, column: str, at: int) -> pa.Array:
        if not 0 <= at < len(self):
            raise IndexError(at)
        return self.reader.get_batch(at // BATCH_SEQUENCES).column(column)[at % BATCH_SEQUENCES].values

    def ids(self, at: int) -> np.ndarray:
        return self._row("ids", at).to_numpy()

    def mask(self, at: int) -> pa.Array:
        return self._row("mask", at)

    def documents(self) -> Iterator[pa.RecordBatch]:
        """Each document's id, number of tokens, and crc32 of its ids as little-endian 32-bit numbers."""
        length = check = 0
        for number in range(self.reader.num_record_batches):
            batch = self.reader.get_batch(number)
            ids, ends = batch.column("ids").flatten().to_numpy().astype("<u4"), batch.column("ends")
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(ends).to_numpy())
            at, found = 0, []
            for end in (ends.flatten().field("end").to_numpy() + row * batch.column("ids").type.list_size).tolist():
                found.append((length + end - at, crc32(ids[at:end], check)))
                at, length, check = end, 0, 0
            length, check = length + len(ids) - at, crc32(ids[at:], check)
            counts = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([ends.flatten().field("id"), pa.array(counts[:, 0]), pa.array(counts[:, 1])],
                                             names=["doc_id", "n_tokens", "ids_crc32"])


def write_sequences(
    docs: DataFrame, folder: str, tokenizer_path: str, length: int = 4096, end_id: int = 2,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Write every text's ids and then ``end_id`` to files in ``folder``; returns the table of files.

    Documents are in ascending order of their id, NULL first, equal ids by a
    hash of the text. Each task writes one file of that order; the table, kept
    as ``folder``/files, has its place, path, documents and tokens. It is
    written last and names only the files of tasks that ended well, so a lost
    executor leaves at most a file that nothing refers to. A NULL text is an
    empty one; other columns are ignored; an empty table gives no file. The
    tokenizer, with at most 65,536 ids, must lie under ``tokenizer_path`` on
    every worker, and all must reach ``folder``.
    """
    hand_over_few(docs.sparkSession)
    _opened(folder)[0].create_dir(_opened(folder)[1])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        place, writer, end = TaskContext.get().partitionId(), None, np.array([end_id], np.uint16)
        path = f"{folder}/{place:06d}-{uuid4().hex[:8]}.arrow"
        for batch in batches:
            names, texts = batch.column("id"), batch.column("text").to_pylist()
            writer = writer or SequenceWriter(path, length, names.type)
            for name, ids in zip(names.to_pylist(), _words(tokenizer_path).of([t or "" for t in texts]), strict=True):
                writer.add(name, np.concatenate([np.frombuffer(ids, "<u4").astype(np.uint16), end]))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([place], pa.int32()), pa.array([path]), pa.array([writer.documents]), pa.array([writer.tokens])],
                names=["place", "path", "documents", "tokens"])

    order = F.col("id").asc_nulls_first(), F.xxhash64("text")
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
     .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, _FILES)
     .write.parquet(f"{folder}/files"))
    return docs.sparkSession.read.schema(_FILES).parquet(f"{folder}/files")


def read_documents(files: DataFrame, id_type: str = "bigint") -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files, read from them alone.

    ``start`` counts the tokens of all documents before it. The driver gets the
    size of each file, as many rows as tasks wrote; a task reads whole files.
    """
    listed = files.orderBy("place").collect()
    starts = accumulate((f["tokens"] for f in listed), initial=0)
    begun = files.sparkSession.createDataFrame(
        [(f["path"], at) for f, at in zip(listed, starts, strict=False)], "path string, begin long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, at in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                for rows in SequenceFile(path).documents():
                    counts = rows.column("n_tokens").to_numpy()
                    start = at + np.cumsum(counts) - counts
                    at += int(counts.sum())
                    yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(start), *rows.columns[1:]],
                                                     names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One file for each task.
    return begun.repartitionByRange(max(1, len(listed)), "begin").mapInArrow(
        read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
