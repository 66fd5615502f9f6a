"""Vector codes, token files and source comparison against brute force, on rows made up here."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strata.llm import divergence
from strata.llm.divergence import audit_sources, sort_words, word_pointers
from strata.llm.token_files import BATCH_SEQUENCES, SequenceFile, read_documents, write_sequences
from strata.llm.vector_codes import compress_vectors, nearest_entries, with_group_error


def test_search_by_sums_finds_the_nearest_entry():
    draw = np.random.default_rng(3)
    for spread in (2, 300):  # a small spread gives many equal distances and sums
        parts, entries = (draw.integers(-spread, spread, (n, 4)) for n in (500, 60))
        distance = ((parts[:, None] - entries) ** 2).sum(axis=2)
        found, best = nearest_entries(parts, entries)
        assert found.tolist() == distance.argmin(axis=1).tolist()
        assert best.tolist() == distance.min(axis=1).tolist()


def _codebooks(vectors: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[list, list, list]:
    cut = vectors.reshape(len(vectors), parts, -1)
    books = [[cut[i, p].tolist() for i in range(min(entries, len(cut)))] for p in range(parts)]

    def assign(p):
        away = [[sum((a - b) ** 2 for a, b in zip(row[p].tolist(), entry, strict=True)) for entry in books[p]] for row in cut]
        return [d.index(min(d)) for d in away], [min(d) for d in away]
    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for row, code in zip(cut, assign(p)[0], strict=True):
                members[code].append(row[p].tolist())
            for code, rows in members.items():
                books[p][code] = [sum(column) // len(rows) for column in zip(*rows, strict=True)]
    codes, errors = zip(*map(assign, range(parts)), strict=True)
    return [bytes(c) for c in zip(*codes, strict=True)], [sum(e) for e in zip(*errors, strict=True)], books


def test_codes_are_those_of_plain_loops(spark):
    draw = np.random.default_rng(5)
    vectors = {i: draw.normal(size=8).tolist() for i in range(120)} | {i: [0.25] * 8 for i in range(120, 160)}
    odd = [(-1, None), (-2, []), (200, [float("nan")] * 8), (201, [1.0, None] * 4), (202, [float("inf")] * 8), (203, [1.0] * 4), (204, [1e300] * 8)]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").repartition(5).select(
        "*", F.lit("clash").alias("code"), F.when(F.col("vec_id") % 3 > 0, F.col("vec_id") % 3).alias("label"))
    whole = np.floor(np.array(list(vectors.values())) * 1024).astype(np.int64)
    codes, errors, expected = _codebooks(whole, 2, 16, 3)
    coded, books = compress_vectors(rows, parts=2, entries=16, rounds=3)
    assert books.tolist() == expected
    found = {r["vec_id"]: r for r in with_group_error(coded, "label", "all_error").collect()}
    assert [(bytes(found[i]["code"]), found[i]["error"]) for i in sorted(found)] == list(zip(codes, errors, strict=True))
    for i, row in found.items():
        assert row["all_error"] == sum(e for j, e in enumerate(errors) if j % 3 == i % 3)
    empty, books = compress_vectors(rows.limit(0))
    assert empty.count() == 0 and books.size == 0


def test_vectors_of_other_lengths(spark):
    rows = spark.createDataFrame([(1, [1.0] * 6)], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(rows)


def test_token_files_read_back_as_written(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [None, "", "One word.", "a b " * 3000, "#!\" 漢字 naïve\tword", *[f"text {i} " * (i % 40) for i in range(300)], "One word."]
    rows = [(i * 7 % 311, text) for i, text in enumerate(texts)] + [(None, "no id"), (5, "again"), (5, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit("clash"))
    files = write_sequences(docs, f"{scratch}/a", path, length=16)
    found = sorted(read_documents(files).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    ids = {(i, t): tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in rows}
    expected = Counter((i, len(ids[i, t]), crc32(np.array(ids[i, t], "<u4").tobytes())) for i, t in rows)
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in found) == expected
    at = 0
    for row in found:
        assert row["start"] == at
        at += row["n_tokens"]

    whole, listed = [], files.orderBy("place").collect()
    for row in listed:
        file = SequenceFile(row["path"])
        assert file.reader.get_batch(0).num_rows <= BATCH_SEQUENCES
        kept = np.concatenate([file.ids(i)[file.mask(i).to_numpy(zero_copy_only=False)] for i in range(len(file))])
        assert len(kept) == row["tokens"] and not file.ids(0).flags.owndata
        with pytest.raises(IndexError):
            file.ids(len(file))
        whole.append(kept)
    assert np.concatenate(whole).size == at
    last = max(i for i, _ in rows if i is not None)
    assert whole[-1][-len(ids[last, dict(rows)[last]]):].tolist() == ids[last, dict(rows)[last]]
    assert read_documents(write_sequences(docs.limit(0), f"{scratch}/b", path)).count() == 0


def test_words_are_sorted_with_equal_ones_together():
    texts = ["b a Ab", "", None, "ab", "x" * 100 + "b " + "x" * 100 + "a", "éa é eightlet eightlett eightlet", "X" * 100 + "a"]
    data, starts, lengths, text = word_pointers(pa.array([t or "" for t in texts], pa.large_string()))
    words = [data[s:s + n].tobytes() for s, n in zip(starts, lengths, strict=True)]
    plain = [(w.encode(), i) for i, t in enumerate(texts) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (t or "").lower())]
    assert list(zip(words, text.tolist(), strict=True)) == plain
    order, runs = sort_words(data, starts, lengths)
    assert [words[i] for i in order] == sorted(words)
    assert runs.tolist() == [sorted(set(words)).index(words[i]) for i in order]


def _audit(rows: list, least: int, top: int) -> set:
    counts, held, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups.add((lang or "", source or ""))
        counts[lang or "", source or ""].update(words)
        held[lang or ""].update(set(words))
    out = set()
    for lang, source in groups:
        kept = [w for w, n in held[lang].items() if n >= least]

        def share(count, kept=kept):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 1) // (total + len(kept)) for w in kept}
        own, every = share(counts[lang, source]), share(sum((c for (x, _), c in counts.items() if x == lang), Counter()))
        pairs = []
        for x, other in groups:
            if x == lang and other != source:
                q = share(counts[lang, other])
                pairs.append((-sum((own[w] - q[w]) ** 2 // q[w] for w in kept), other))
        terms = [(-((own[w] - every[w]) ** 2 // every[w]), w) for w in kept if counts[lang, source][w] and own[w] > every[w]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("sources", [256, 2])
def test_sources_are_compared_as_by_plain_loops(spark, monkeypatch, sources):
    monkeypatch.setattr(divergence, "TABLE_SOURCES", sources)
    monkeypatch.setattr(divergence, "TABLE_TERMS", 12)
    draw = np.random.default_rng(8)
    words = [f"w{chr(97 + i)}{'é' * (i % 3)}" for i in range(26)] + ["Anna", "anna", "long" * 30]
    rows = [(" ".join(draw.choice(words, draw.integers(0, 30))), ["xx", "yy", None][i % 3], ["a", "b", "c", "d", None][i % 5])
            for i in range(90)]
    rows += [(None, "xx", "silent"), ("1 2 3", "zz", "a"), ("only once", "zz", "b"), (rows[0][0], *rows[0][1:])]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", F.lit(1)).repartition(3)
    found = audit_sources(docs, top_terms=5).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _audit(rows, 3, 5)
    assert audit_sources(docs.limit(0)).count() == 0
