"""Language, fingerprints, scores, tiling and packing against brute force, on rows made up here."""

from __future__ import annotations

import os
import random
from collections import Counter
from functools import cache
from math import lgamma, log, pi

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.decontamination import Benchmark, benchmark_blocks, find_leaks, without_leaks
from strata.llm.language import LanguageModel, labelled_samples, language_column
from strata.llm.packing import OpenSequences, pack_documents
from strata.llm.scoring import score, train
from strata.llm.simhash import fingerprint, near_duplicates

SYLLABLES = {"xx": ["ka", "to", "mi", "ru"], "yy": ["stre", "blon", "gärt", "wux"]}


def prose(seed: int, words: int, lang: str = "xx") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i, 40 + i, "xx" if i % 2 else "yy"), "xx" if i % 2 else "yy") for i in range(60)]
    rows += [(100, None, "xx"), (101, "", None), (102, "12 345", "yy"), (103, rows[3][1], None), (None, "ka to", "xx")]
    rows += [(104 + i, rows[5][1] + " " + "ka " * i, None) for i in range(20)]  # a group of near copies
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("key", F.lit("extra"))


def test_language_of_held_out_texts(spark, docs):
    samples = labelled_samples(docs.filter("doc_id % 3 != 0"))
    assert set(samples) == {"xx", "yy"}
    found = {r["doc_id"]: r["f"] for r in docs.select("doc_id", language_column(F.col("text"), samples).alias("f")).collect()}
    assert all(found[i]["lang_pred"] == ("xx" if i % 2 else "yy") and 0 < found[i]["score"] <= 1 for i in range(60))
    assert {found[i]["lang_pred"] for i in (100, 101, 102)} == {"und"}
    nothing = docs.limit(0)
    assert labelled_samples(nothing) == {}
    assert docs.select(language_column(F.col("text"), {}).alias("f")).filter("f.lang_pred != 'und'").count() == 0


def test_scripts_with_many_letters_are_told_apart():
    # Made-up texts: two languages that share a script of 3,000 letters and use other halves of it.
    def text(seed, half):
        draw = random.Random(seed)
        return "".join(chr(0x4E00 + 2 * draw.randrange(1500) + half) for _ in range(4_000))
    model = LanguageModel.fit({"aa": text(1, 0), "bb": text(2, 1), "xx": prose(1, 900)})
    langs, scores = model.predict([text(3, 0)[:30], text(4, 1)[:30], text(5, 1), prose(2, 9), "\ud800", "12"])
    assert langs[:4] == ["aa", "bb", "bb", "xx"] and langs[5] == "und" and (scores[:4] > 0).all()


def longest_phrases(text: str, sample: str) -> int:
    """Phrases of a greedy parse, by plain search."""
    count = at = 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size + 1] in sample:
            size += 1
        count, at = count + 1, at + size
    return count


def test_phrases_are_the_longest_matches():
    samples = {lang: prose(1, 200, lang).replace("ä", "a") for lang in SYLLABLES}
    model = LanguageModel.fit(samples)
    texts = [prose(i, 30, lang).replace("ä", "a")[:500] for i in range(5) for lang in SYLLABLES]
    found = model.phrases([model.alphabet[np.frombuffer(t.encode(), np.uint8)] for t in texts])
    assert found.tolist() == [[longest_phrases(t, samples[lang]) for lang in model.languages] for t in texts]


def test_groups_are_those_of_all_pairs(spark, docs):
    rows = [r for r in near_duplicates(docs).collect() if r["doc_id"] is not None]
    text = {r["doc_id"]: r["text"] for r in docs.collect()}
    ids = [r["doc_id"] for r in rows]
    prints = np.array([fingerprint(text[i], 4) for i in ids]).view(np.uint64)
    assert [r["fingerprint"] for r in rows] == prints.view(np.int64).tolist()
    linked = np.bitwise_count(prints[:, None] ^ prints) <= 4
    label = np.array(ids)
    while ((new := np.where(linked, label, 10**9).min(axis=1)) != label).any():
        label = new
    assert [r["component_id"] for r in rows] == label.tolist()
    assert near_duplicates(docs.limit(0)).count() == 0


def test_split_keys_lose_no_link(spark, docs, monkeypatch):
    from strata.llm import simhash

    whole = {tuple(r) for r in near_duplicates(docs).collect()}
    monkeypatch.setattr(simhash, "KEY_MEMBERS", 3)
    assert {tuple(r) for r in near_duplicates(docs).collect()} == whole


def test_word_scores_and_probabilities(spark, docs):
    model = train(docs.filter("doc_id < 40"))
    assert np.allclose((10.0 ** model.tree.rows).sum(axis=1), 1, atol=1e-4)
    words = lambda t: [*(t or "").lower().split(), "\n"]
    seen = Counter(w for r in docs.filter("doc_id < 40").collect() for w in words(r["text"]))
    total = sum(seen.values()) + 0.5 * (len(seen) + 1)
    text = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = {r["doc_id"]: r for r in score(docs, model).collect()}
    assert len(rows) == docs.count()
    for i, r in rows.items():
        assert (r["n_tokens"], r["n_known"]) == (len(words(text[i])), sum(seen[w] > 0 for w in words(text[i])))
        assert r["word_score"] == pytest.approx(sum(np.log10((seen[w] + 0.5) / total) for w in words(text[i])))
    assert np.mean([rows[i]["bits_per_byte"] for i in range(40, 60)]) < 3  # held out, and far below eight
    assert score(docs.limit(0), train(docs.limit(0))).count() == 0


def weighted_tree(texts: list[bytes]):
    """Log10 probability of a text by context-tree weighting, node by node."""
    seen = Counter()  # (context, bits so far, bit)
    for data in texts:
        padded = bytes(6) + data + b"\0"
        for i in range(6, len(padded)):
            bits = f"{padded[i]:08b}"
            seen.update((padded[i - d:i], bits[:k], bits[k]) for d in range(7) for k in range(8))
    children = {}
    for context, before, _ in seen:
        if context:
            children.setdefault((context[1:], before), set()).add(context)

    def own(context, before):
        a, b = seen[context, before, "0"], seen[context, before, "1"]
        return lgamma(a + 0.5) + lgamma(b + 0.5) - lgamma(a + b + 1) - log(pi), (b + 0.5) / (a + b + 1), a + b

    @cache
    def whole(context, before):
        alone = own(context, before)[0]
        return alone if len(context) == 6 else np.logaddexp(alone, below(context, before)) - log(2)

    def below(context, before):
        return sum(whole(c, before) for c in children[context, before])

    def one(context, before):
        settled, rest, ending = 0.0, 1.0, 0.5
        for d in range(7):
            node = context[6 - d:]
            alone, estimate, n = own(node, before)
            if not n:
                break
            ending = settled + rest * estimate
            if d < 6:
                share = 1 / (1 + np.exp(np.clip(below(node, before) - alone, -700, 700)))
                settled, rest = settled + rest * share * estimate, rest * (1 - share)
        return ending

    def score_of(data):
        padded = bytes(6) + data + b"\0"
        steps = [(padded[i - 6:i], f"{padded[i]:08b}", k) for i in range(6, len(padded)) for k in range(8)]
        return sum(np.log10(p if bits[k] == "1" else 1 - p) for c, bits, k in steps for p in [one(c, bits[:k])])

    return score_of


@pytest.mark.parametrize("remembered", [1 << 22, 50])
def test_tree_scores_mix_all_depths(spark, docs, monkeypatch, remembered):
    from strata.llm import scoring

    monkeypatch.setattr(scoring, "COMMON_SEQUENCES", remembered)
    monkeypatch.setattr(scoring, "_ROWS_AT_ONCE", 700)
    corpus = docs.filter("doc_id < 12")
    expected = weighted_tree([r["text"].encode() for r in corpus.collect()])
    odd = spark.createDataFrame([(900, "中文 \0 ka"), (901, "zzzz"), (902, "")], "doc_id long, text string")
    texts = docs.filter("doc_id < 20").select("doc_id", "text").unionByName(odd)
    found = {r["doc_id"]: r["tree_score"] for r in score(texts, train(corpus)).collect()}
    for r in texts.collect():
        assert found[r["doc_id"]] == pytest.approx(expected(r["text"].encode()), rel=1e-4)


def test_a_byte_far_back_decides(spark):
    corpus = spark.createDataFrame([("a-----b",), ("c-----d",)] * 50, "text string")
    texts = spark.createDataFrame([("a-----b",), ("a-----d",)], "text string")
    right, wrong = (r["tree_score"] for r in score(texts.withColumn("is", F.col("text")), train(corpus)).orderBy("is").collect())
    assert right > wrong + 1


def test_reordered_benchmark_texts_are_found(spark, docs):
    item = prose(7, 30, "yy").split()
    items = spark.createDataFrame([(1, " ".join(item)), (2, "only three words"), (3, None), (4, "?!")], "item_id long, text string")
    turned = " ".join([*item[15:], "between", *item[:15]]).upper()
    leaks = spark.createDataFrame([(1, f"ka, {turned} ru"), (2, " ".join(item[:20])), (3, None), (4, ""),
                                   (5, "Only three, words."), (6, "three words only")],
                                  "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    blocks = benchmark_blocks(items)
    found = find_leaks(leaks, blocks).collect()
    assert [(r["doc_id"], r["item_id"], r["covered"], len(r["tiles"])) for r in found] == [(1, 1, 30, 2), (5, 2, 3, 1)]
    assert without_leaks(leaks, blocks).count() == leaks.count() - 2
    assert find_leaks(leaks, benchmark_blocks(items.limit(0))).count() == 0


def tiled(text: list[str], item: list[str], least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling by comparing every pair of places."""
    free, left, tiles = [True] * len(text), [True] * len(item), []
    while True:
        best = (0, 0, 0)
        for j in range(len(item)):
            for i in range(len(text)):
                n = 0
                while i + n < len(text) and j + n < len(item) and free[i + n] and left[j + n] and text[i + n] == item[j + n]:
                    n += 1
                best = max(best, (n, -j, -i))
        n, j, i = best[0], -best[1], -best[2]
        if n < least:
            return tiles
        tiles.append((i, j, n))
        free[i:i + n] = left[j:j + n] = [False] * n


def test_tiles_are_those_of_all_pairs():
    draw = random.Random(5)
    for _ in range(300):
        item = draw.choices("abc", k=draw.randint(1, 25))
        text = draw.choices("abcd", weights=[5, 5, 5, 1], k=draw.randint(0, 60))
        least = min(3, len(item))
        expected = tiled(text, item, least)
        found = Benchmark([(1, " ".join(item))], 3, 0.5).matches(" ".join(text))
        assert [tuple(t.values()) for f in found for t in f["tiles"]] == (
            expected if sum(n for *_, n in expected) >= 0.5 * len(item) else [])


def test_a_long_text_of_one_word():
    items = Benchmark([(1, "ka " * 500), (2, "ka to " * 40), (3, "ka " * 7 + "mi")], 5, 0.8)
    found = items.matches("ka " * 100_000)
    assert [(f["item_id"], f["covered"], len(f["tiles"])) for f in found] == [(1, 500, 1), (3, 7, 1)]


def test_open_sequences_take_the_fullest_fit():
    packer = OpenSequences(10, 2, 0)
    assert [packer.place(n) for n in (6, 3, 4, 7, 8, 2)] == [(0, 0), (0, 6), (1, 0), (2, 0), (3, 0), (3, 8)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_pieces_hold_the_tokenizers_ids(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = spark.createDataFrame([(900, "it's I'll a b É é <|endoftext|> don't.?! 中文 😀!!"), (901, None)],
                                "doc_id long, text string")
    given = odd.unionByName(docs.select("doc_id", "text"))
    rows = pack_documents(given, path, capacity=64).collect()
    tokens = {r["doc_id"]: len(Tokenizer.from_file(path).encode(r["text"] or "", add_special_tokens=False).ids) + 1
              for r in given.collect()}
    assert Counter({k: v for k, v in tokens.items()}) == sum((Counter({r["doc_id"]: r["length"]}) for r in rows), Counter())
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 64 and len(filled) <= 1.1 * sum(tokens.values()) / 64 + 1
    assert pack_documents(docs.limit(0), path).count() == 0
