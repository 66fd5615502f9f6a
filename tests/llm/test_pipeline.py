"""All stages of the corpus pipeline in a row, on documents made up here."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.test_texts import prose

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _write(spark, folder, rows, items):
    docs = [(i, text, lang, "made up", len(text or "")) for i, text, lang in rows]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def _stages(spark, tables, folder):
    """The rows that each stage leaves."""
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), []
    for at, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
        kept.append(docs.collect())
    return kept


@pytest.mark.parametrize("labelled", [True, False])
def test_every_stage_keeps_what_it_should(spark, scratch, labelled):
    item, copied = prose(900, 30), prose(901, 80)
    rows = [(i, prose(i, 60, "xx" if i % 2 else "yy"), ("xx" if i % 2 else "yy") if labelled else None) for i in range(40)]
    rows += [(100, None, "xx"), (101, "12 34", None), (102, "", "yy")]  # no letter
    rows += [(7, copied, None), (7, copied, None), (None, copied, None), (None, copied, None)]  # one id, or none
    rows += [(103, f"{prose(902, 20)} {item} {prose(903, 20)}", None)]
    rows += [(104, f"{prose(904, 40)} write to made.up@example.org", None)]
    if not labelled:
        rows = [(i, text, None) for i, text, _ in rows]
    _write(spark, f"{scratch}/in", rows, [(1, item)])
    language, groups, benchmark, private, packed = _stages(spark, f"{scratch}/in", f"{scratch}/out")
    assert len(language) == len(rows) - 3
    if labelled:
        assert all(r["lang"] == ("xx" if r["doc_id"] % 2 else "yy") for r in language if r["doc_id"] and r["doc_id"] < 40 and r["text"] != copied)
    else:
        assert all(r["lang"] is None for r in language)
    assert [r["text"] for r in groups].count(copied) == 1 and len(groups) == len(language) - 3
    assert {r["doc_id"] for r in groups} - {r["doc_id"] for r in benchmark} == {103} and len(benchmark) == len(groups) - 1
    assert len(private) == len(benchmark)
    assert [r["text"][-7:] for r in private if r["doc_id"] == 104] == ["[EMAIL]"]
    assert len(packed) == len(private) and {r["doc_id"] for r in packed} == {r["doc_id"] for r in private}


def test_empty_tables_pass_through(spark, scratch):
    _write(spark, scratch, [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
