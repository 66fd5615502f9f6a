"""Compare the sources of a corpus by the words they use.

The words of a shard are counted through pointers to where each begins in the
Arrow buffer of its texts. The pointers are sorted by multikey quicksort, which
takes eight bytes of a word as one character and goes deeper only into slices
that are equal so far. Runs of equal words then give document frequencies and
counts for each source. Spark adds the shards' counts up, and sources are
compared by how far the shares of the same words lie apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.texts import hand_over_few
from strata.operators.joins import broadcast_if_bounded
from strata.sources.store import shared_work_dir

#: Bytes of text whose words are sorted together (a longer text is sorted alone).
SLICE_BYTES = 16_000_000
#: After so many steps of eight bytes, what is still equal is compared as a whole.
DEPTHS = 8
#: Words and sources whose shares one task holds as a table.
TABLE_TERMS, TABLE_SOURCES = 20_000, 256

_BYTE = np.arange(256)
_CAPITAL = (_BYTE >= ord("A")) & (_BYTE <= ord("Z"))
#: Latin letters and every byte of a character beyond ASCII.
_IN_WORD = _CAPITAL | (_BYTE >= ord("a")) & (_BYTE <= ord("z")) | (_BYTE >= 128)
_LOWER = np.where(_CAPITAL, _BYTE + 32, _BYTE).astype(np.uint8)


def word_pointers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with A-Z lower-cased, and each word's start, length and text number."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = _LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]]
    bounds = bounds - bounds[0]
    inside = np.concatenate([[False], _IN_WORD[data], [False]])
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    seams = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
    first[seams], last[seams - 1] = inside[seams + 1], inside[seams]  # a word ends with its text
    starts = np.flatnonzero(first)
    return data, starts, np.flatnonzero(last) + 1 - starts, np.searchsorted(bounds, starts, "right") - 1


def _eight_bytes(padded: np.ndarray, starts: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The next eight bytes of each word as a number that sorts like them; zeros follow the word's end."""
    windows = np.lib.stride_tricks.as_strided(padded[:8].view(">u8"), (len(padded) - 7,), (1,))
    missing = np.clip(8 - left, 0, 8).astype(np.uint64) * np.uint64(8)
    found = windows[np.minimum(starts, len(windows) - 1)].astype(np.uint64)
    return np.where(missing < 64, found >> np.minimum(missing, np.uint64(63)) << missing, np.uint64(0))


def sort_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pointers' order by word, and the number of each one's run of equal words, in that order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    order, heads = np.arange(len(starts)), np.zeros(len(starts), bool)
    heads[:1] = True
    open_at = np.arange(len(starts))  # places in the order whose slices aren't told apart yet
    for depth in range(0, 8 * DEPTHS, 8):
        if not len(open_at):
            break
        slices, rows = np.cumsum(heads)[open_at], order[open_at]
        keys = _eight_bytes(padded, starts[rows] + depth, lengths[rows] - depth)
        by_key = np.lexsort((keys, slices)) if depth else np.argsort(keys)
        keys = keys[by_key]
        order[open_at] = rows[by_key]
        heads[open_at[1:]] |= keys[1:] != keys[:-1]
        alone = heads[open_at] & np.append(heads, True)[open_at + 1]
        open_at = open_at[~alone & (keys & np.uint64(255) > 0)]
    if len(open_at):
        slices, rows = np.cumsum(heads)[open_at].tolist(), order[open_at].tolist()
        rest = [(at, data[starts[i] + 8 * DEPTHS:starts[i] + lengths[i]].tobytes(), i) for at, i in zip(slices, rows, strict=True)]
        rest.sort()
        order[open_at] = [i for _, _, i in rest]
        heads[open_at[1:]] |= [a[:2] != b[:2] for a, b in zip(rest[1:], rest, strict=False)]
    return order, np.cumsum(heads) - 1


def count_words(texts: pa.LargeStringArray, groups: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The distinct words, and rows of (word number, group, texts, occurrences); ``groups`` has each text's."""
    data, starts, lengths, text = word_pointers(texts)
    order, runs = sort_words(data, starts, lengths)
    by_group = np.argsort(groups, kind="stable")
    place = np.empty_like(by_group)
    place[by_group] = np.arange(len(groups))
    pairs = np.sort(runs * len(groups) + place[text[order]])
    new = np.flatnonzero(np.diff(pairs, prepend=-1))  # the first of each word in each text
    word, group = pairs[new] // max(len(groups), 1), groups[by_group[pairs[new] % max(len(groups), 1)]]
    cells = np.flatnonzero((np.diff(word, prepend=-1) != 0) | (np.diff(group, prepend=-1) != 0))
    occurrences = np.diff(np.append(new[cells], len(pairs)))
    heads = order[np.flatnonzero(np.diff(runs, prepend=-1))]
    words = [data[at:at + size].tobytes().decode() for at, size in zip(starts[heads].tolist(), lengths[heads].tolist(), strict=True)]
    return words, np.stack([word[cells], group[cells], np.diff(np.append(cells, len(new))), occurrences], axis=1)


def _counted(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches).combine_chunks()
    langs, sources = (table.column(c).combine_chunks().dictionary_encode() for c in ("lang", "source"))
    groups = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    words, rows = count_words(table.column("text").combine_chunks().cast(pa.large_string()), groups)
    lang, source = np.divmod(rows[:, 1], max(len(sources.dictionary), 1))
    return pa.RecordBatch.from_arrays(
        [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)),
         pa.array(words, pa.string()).take(pa.array(rows[:, 0])), pa.array(rows[:, 2]), pa.array(rows[:, 3])],
        names=["lang", "source", "term", "docs", "n"])


def source_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, docs, n): in how many documents a source has a term, and how often."""
    hand_over_few(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += pc.sum(pc.binary_length(batch.column("text"))).as_py() or 0
            if size >= SLICE_BYTES:
                yield _counted(waiting)
                waiting, size = [], 0
        if waiting:
            yield _counted(waiting)

    return (docs.select("text", "lang", "source")
            .mapInArrow(count, "lang string, source string, term string, docs long, n long")
            .groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")))


def _share(n: str, total: str) -> Column:
    """One more than the part of a thousand million that ``n`` has, every term counting once more."""
    return F.expr(f"1 + (1000000000 * CAST({n} + 1 AS DECIMAL(20, 0))) div ({total} + terms)")


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def _distances(cells: DataFrame) -> DataFrame:
    """(lang, source, item, value): how far each source's shares lie from those of each other one.

    ``cells`` holds the share of every term that a source has and, with its name
    and a NULL term, that of terms it lacks. The table of terms and sources is
    cut into blocks of both, and a task takes the terms of one block for two
    blocks of sources, so neither a language nor a source is ever in one task.
    """
    def add_up(table: pa.Table) -> pa.Table:
        known, terms = table.filter(pc.is_null(table.column("term"))), table.filter(pc.is_valid(table.column("term")))
        words = terms.column("term").combine_chunks().dictionary_encode()
        sides = []
        for side in (0, 1):
            own = known.filter(pc.equal(known.column("side"), side)).sort_by("place")
            here = terms.column("side").to_numpy() == side
            # The last row stands for terms that only sources of other blocks have.
            shares = np.repeat(own.column("share").to_numpy()[None], len(words.dictionary) + 1, axis=0)
            shares[words.indices.to_numpy()[here], terms.column("place").to_numpy()[here]] = terms.column("share").to_numpy()[here]
            sides.append((own.column("source").to_pylist(), shares))
        if table.column("left")[0] == table.column("right")[0]:
            sides[1] = sides[0]
        (left, p), (right, q) = sides
        missing = known.column("size")[0].as_py() - len(words.dictionary)
        pairs = []
        for i, name in enumerate(left):
            away = (p[:, [i]] - q) ** 2 // q
            value = away[:-1].sum(axis=0) + away[-1] * missing
            pairs += [(name, other, v) for other, v in zip(right, value.tolist(), strict=True) if other != name]
        return pa.table({
            "lang": pa.array([table.column("lang")[0].as_py()] * len(pairs), pa.string()),
            "source": pa.array([a for a, _, _ in pairs], pa.string()), "item": pa.array([b for _, b, _ in pairs], pa.string()),
            "value": pa.array([v for _, _, v in pairs], pa.int64())})

    return (cells.groupBy("lang", "left", "right", "block").applyInArrow(add_up, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def audit_sources(
    docs: DataFrame, least_docs: int = 3, top_terms: int = 200,
    text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
) -> DataFrame:
    """How the sources of each language differ, as rows (lang, source, part, item, value, rank).

    Part ``pair`` holds every other source of the language as item, with the
    squared differences of the two sources' shares of each term over the other
    source's share, added up. Part ``term`` holds the ``top_terms`` terms that
    the source uses most above the language's share, valued alike. Terms are
    runs of Latin letters and characters beyond ASCII, A-Z lower-cased, that at
    least ``least_docs`` documents of the language hold. Larger values come
    first, equal ones by item. NULL texts, languages and sources count as empty
    strings, repeated rows each; a source without terms is compared like any
    other; other columns are ignored; an empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, shared_work_dir(docs.sparkSession, "source-terms")
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))])
    of_term = Window.partitionBy("lang", "term")
    (source_terms(rows)
     .select("lang", "source", "term", "n", F.sum("docs").over(of_term).alias("held"), F.sum("n").over(of_term).alias("all_n"),
             (F.min("source").over(of_term) == F.col("source")).alias("first"))
     .filter(F.col("held") >= least_docs).drop("held").write.parquet(f"{folder}/counts"))
    counts = spark.read.parquet(f"{folder}/counts")
    of_lang = counts.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("lang_n"))
    of_source = counts.groupBy("lang", "source").agg(F.sum("n").alias("source_n"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    (rows.select("lang", "source").distinct().join(of_lang, "lang", "left").join(of_source, ["lang", "source"], "left")
     .fillna(0, ["terms", "lang_n", "source_n"])
     .select("*", (number % TABLE_SOURCES).alias("place"), F.floor(number / TABLE_SOURCES).alias("sources"))
     .write.parquet(f"{folder}/groups"))
    groups = spark.read.parquet(f"{folder}/groups")
    blocks = 1 + (groups.agg(F.max("terms")).first()[0] or 0) // TABLE_TERMS
    shares = counts.join(broadcast_if_bounded(groups), ["lang", "source"]).withColumn("share", _share("n", "source_n"))

    expected = _share("all_n", "lang_n")
    above = (shares.select("lang", "source", F.col("term").alias("item"), "share", expected.alias("expected")).filter("share > expected")
             .withColumn("value", F.expr("(share - expected) * (share - expected) div expected")))

    # Every block of sources meets every other one of its language, on either side, and itself once.
    others = groups.select("lang", F.col("sources").alias("other")).distinct()
    of_block = F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block")
    sizes = counts.filter("first").groupBy("lang", of_block).agg(F.count("*").alias("size"))
    base = (groups.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
            .join(broadcast_if_bounded(sizes), ["lang", "block"], "left")
            .select("lang", "source", "place", "sources", F.lit(None).cast("string").alias("term"), "block",
                    F.when(F.col("terms") > 0, F.expr("1 + 1000000000 div (source_n + terms)")).otherwise(1).alias("share"),
                    F.coalesce("size", F.lit(0)).alias("size")))
    held = shares.select("lang", F.lit(None).cast("string").alias("source"), "place", "sources", "term", of_block, "share", F.lit(0).alias("size"))
    met = base.unionByName(held).join(broadcast_if_bounded(others), "lang")
    left = F.struct(F.lit(0).alias("side"), F.col("sources").alias("left"), F.col("other").alias("right"))
    right = F.struct(F.lit(1).alias("side"), F.col("other").alias("left"), F.col("sources").alias("right"))
    sides = F.when(F.col("sources") == F.col("other"), F.array(left)).otherwise(F.array(left, right))
    pairs = _distances(met.select("lang", "source", "place", "term", "share", "size", "block", F.inline(sides)))
    return _ranked(pairs, "pair").union(_ranked(above, "term").filter(F.col("rank") <= top_terms))
