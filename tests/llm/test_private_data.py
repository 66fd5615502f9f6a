"""Personal data against plain loops over made-up texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from strata.llm.private_data import SpanJudge, find_private, redact, strict_spans

FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in doubled) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind != "ip" or all(int(part) <= 255 for part in found.split(".")),
            "card": 16 <= len(digits) <= 19 and _luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def _plain_spans(text: str | None) -> list[tuple]:
    return [(kind, m.start(), m.end()) for kind, pattern in FORMATS.items()
            for m in re.finditer(pattern, text or "") if _valid(kind, m[0])]


def _plain_redaction(text: str, spans: list[tuple]) -> str:
    out, at = "", 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        if start >= at:
            out += text[at:start] + f"[{kind.upper()}]"
        at = max(at, end)
    return out + text[at:]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts in which formats touch, overlap and nearly match."""
    draw = random.Random(5)
    pieces = ["a@b.c", "@", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (743) 555-3824",
              "+", " ", " ", "-", "é", "𝄞", "7", "x", "\n", "0.0.0.0.0", "_", "%"]
    mixed = ["".join(draw.choices(pieces, k=draw.randint(1, 25))) for _ in range(400)]
    return [None, "", " ", *mixed, "é ".join(f"u{i}@mail.org 10.0.{i % 300}.1" for i in range(3_000))]


def test_strict_spans_and_redaction_are_those_of_plain_loops(spark, texts):
    rows = (spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(4)
            .withColumn("strict", strict_spans(F.coalesce("text", F.lit(""))))
            .withColumn("clean", redact(F.col("text"), F.col("strict"))).collect())
    assert len(rows) == len(texts)
    for row in rows:
        spans = _plain_spans(row["text"])
        assert [tuple(s) for s in row["strict"]] == spans, row["text"]
        assert row["clean"] == (None if row["text"] is None else _plain_redaction(row["text"], spans))


def test_selected_spans_touch_no_strict_one(spark, texts):
    docs = spark.createDataFrame([(t, "given") for t in texts], "text string, strict string").repartition(4)
    for row in find_private(docs).collect():
        strict, spans = ([tuple(s) for s in row[name]] for name in ("strict", "spans"))
        assert strict == _plain_spans(row["text"]) and set(strict) <= set(spans)
        taken = {at for _, start, end in strict for at in range(start, end)}
        assert not any(taken.intersection(range(start, end)) for _, start, end in set(spans) - set(strict))
    assert find_private(docs.limit(0)).count() == 0


def test_formats_unseen_in_training_are_recognised(spark):
    quality = SpanJudge(spark).quality
    for kind in ("email", "card", "phone", "secret"):
        precision, recall = quality[kind]
        assert precision >= 0.98 and recall >= 0.9, (kind, precision, recall)
