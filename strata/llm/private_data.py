"""Find and redact personal data with generators, boosted trees and thresholds.

Four strict formats (e-mail and IP addresses, payment card and phone numbers)
are always personal data. Looser generators propose further spans, which may
overlap: numbers in any grouping, spelled-out addresses, long keys. Gradient
boosted trees judge each by its own format and the words before it, and a
threshold per kind, calibrated on formats held out from training, selects.

Everything that touches a text is one projection of built-in functions; the
trees are applied as an expression.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add, or_

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")

_LOCAL = "[A-Za-z0-9._%+-]"
#: Strict formats. Possessive repeats match the same text as plain ones, without backtracking.
_STRICT = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_LOOSE = {
    "email": r"[A-Za-z0-9._%+-]{1,64}+\x20?[(\[]?\b(?:at|AT|@)\b?[)\]]?\x20?[A-Za-z0-9-]{1,64}+\x20?"
             r"[(\[]?\b(?:dot|DOT)\b[)\]]?\x20?[A-Za-z]{2,}+",
    "phone": r"(?<![A-Za-z0-9])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){7,18}+(?![A-Za-z0-9])",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]{0,40}[0-9])(?=[0-9_-]{0,40}[A-Za-z])[A-Za-z0-9_-]{20,}+",
}
#: What a text must hold for a format to be worth looking for: a plain string, or else a pattern.
_HINTS = {
    _STRICT["email"]: "@", _STRICT["phone"]: "+", _LOOSE["email"]: ("dot", "DOT"),
    _STRICT["ip"]: r"[0-9]\.[0-9]++\.", _STRICT["card"]: r"[0-9](?:[\x20-]?[0-9]){15}",
}
_DOMAIN_ENDS = r"(?i)\x20?(?:com|org|net|info|edu|gov|io|eu|uk|de|fr|es|it|nl)$"
_CONTEXT = 24  # characters before a span
_WORDS_BEFORE = (r"phone|tel\b|telefon|call|fax|mobile|\bcell|\bring\b|dial|reach|number is", r"card|visa|master|credit|payment|pay with",
                 r"key|token|secret|passw|auth|bearer", r"order|invoice|isbn|version|page|total|commit|file|hash|\bid\b")

#: Made-up formats to learn from, and what may stand before them: # is a digit, L the
#: digit that completes a card's checksum, * a hexadecimal digit.
PERSONAL = (
    (("call ", "call me on ", "phone: ", "tel ", "my mobile is ", "fax ", "ring ", "reach us at ", "my number is ", ""), (
        "(###) ###-####", "###-###-####", "###.###.####", "### ### ####", "1-###-###-####",  # North America
        "0#### ######", "0### ### ####", "0## #### ####", "07### ######",  # United Kingdom
        "0### #######", "0### ########", "0###/#######", "0## ########",  # Germany
        "0# ## ## ## ##", "0#.##.##.##.##", "0#########",  # France
        "6## ## ## ##", "9## ### ###", "0##-#######", "3## #######",  # Spain, Netherlands, Italy
        "00## ### #######", "00## ## ### ####", "(0##) #### ####")),
    (("card ", "pay with ", "visa ", "credit card: ", ""), (
        "#### #### #### ###L", "####-####-####-###L", "####.####.####.###L", "###############L", "####/####/####/###L")),
    (('token = "', "api_key: ", "secret ", "password=", "bearer "), ("*" * 40, "*" * 32, "*" * 24, "sk_" + "*" * 28)),
    (("write to ", "ask ", ""), (
        "anna (at) mail (dot) com", "john.d## at post## dot org", "info [at] firm#### [dot] net", "j## AT host DOT de",
        "sales## at shop## dot com")),
)
OTHER = (
    (("on ", "order ", "invoice number ", "total ", "isbn ", "version ", "pages ", "in ", "the sum ", "id ", "was ", ""), (
        "20##-##-##", "20##/##/##", "##/##/20##", "20##-##-## ##:##", "20##/##/## to 20##/##/##", "########", "1#########",
        "############", "### ### ###", "978-#-##-######-#", "#.##.###.####", "###-### and ####", "#### ####", "########.##",
        "################", "#### #### #### ####", "##############", "##.######", "#### ## ## ##")),
    (("commit ", "file ", "see ", "hash ", ""), (
        "*" * 40, "*" * 32, "report-20##-##-##-final-version-#", "part_##_of_the_long_module_name", "*" * 24)),
    (("look ", "printed ", ""), ("at the dot on it", "at 10 dot matrix printers", "at every dot there", "it at a dot of ink")),
)
#: How many texts are made of each format with each beginning.
DRAWS = 12
PRECISION = 0.98


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def _runs(items: Column) -> Column:
    """An array cut into runs, about as many as each is long.

    Appending to an array copies it. Within runs, the copies of 100,000 matches
    stay a few hundred items long.
    """
    def cut(items: Column) -> Column:
        size = F.greatest(F.ceil(F.sqrt(F.size(items))), F.lit(1)).cast("int")
        runs = F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.slice(items, i * size + 1, size))
        return F.filter(runs, lambda run: F.size(run) > 0)
    return _let(items, cut)


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as array<struct<start,end,found,before>>, in code points.

    ``before`` is the lower-case text in front, back to the match before it at
    most. Of a strict format, matches that its own rule rejects may be missing.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.struct(
        F.length(gap).alias("length"), F.lower(F.right(gap, F.lit(_CONTEXT))).alias("end")))
    nothing = F.array().cast("array<struct<start:int,end:int,found:string,before:string>>")

    def place(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]["length"]
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"), pair["gap"]["end"].alias("before"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    def placed(runs: Column, lengths: Column) -> Column:
        return F.flatten(F.transform(runs, lambda run, i: F.aggregate(
            run, F.struct(_total(F.slice(lengths, F.lit(1), i)).alias("at"), nothing.alias("spans")), place,
            lambda done: done["spans"])))

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("found")), lambda p: p["found"].isNotNull())
    spans = _let(_runs(pairs), lambda runs: _let(
        F.transform(runs, lambda run: _total(F.transform(run, lambda p: p["gap"]["length"] + F.length(p["found"])))),
        lambda lengths: placed(runs, lengths)))
    hint = _HINTS.get(pattern, pattern)
    likely = text.rlike(hint) if isinstance(hint, str) and len(hint) > 1 else reduce(or_, map(text.contains, hint))
    return F.when(likely, spans).otherwise(nothing)


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), add)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _is_strict(kind: str, found: Column) -> Column:
    digits = F.length(_digits(found))
    return {
        "email": F.lit(True),
        "ip": found.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"),
        "card": digits.between(16, 19) & _luhn(_digits(found)),
        "phone": digits.between(8, 15),
    }[kind]


def strict_spans(text: Column) -> Column:
    """The spans in the four strict formats, by kind and then by start."""
    return F.concat(*[_strict_of(text, kind) for kind in KINDS[:4]])


def _strict_of(text: Column, kind: str) -> Column:
    valid = F.filter(_matches(text, _STRICT[kind]), lambda m: _is_strict(kind, m["found"]))
    return F.transform(valid, lambda m: _span(F.lit(kind), m))


def _span(kind: Column, at: Column) -> Column:
    return F.struct(kind.alias("kind"), at["start"].alias("start"), at["end"].alias("end"))


def _features(match: Column) -> Column:
    """Numbers that describe a span's format and the words before it."""
    found, digits = match["found"], _digits(match["found"])
    groups = F.split(found, "[^0-9]+")
    tests = [_luhn(digits), found.startswith("("), found.rlike(r"^\(?0"), found.rlike("^(?:19|20)[0-9]{2}[-/.]"),
             found.rlike("[-/.](?:19|20)[0-9]{2}$"), found.rlike(r"(?i)[(\[](?:at|@|dot)"), found.rlike(_DOMAIN_ENDS),
             *[match["before"].rlike(words) for words in _WORDS_BEFORE]]
    return F.array(*[c.cast("double") for c in (
        F.length(found), F.length(digits), F.length(F.regexp_replace(found, "[^A-Za-z]", "")), F.size(groups),
        F.array_max(F.transform(groups, F.length)), F.length(F.element_at(groups, -1)), *tests)])


def _candidates(text: Column) -> Column:
    """Spans of all generators with their features; they may overlap."""
    def of(kind: str) -> Column:
        def described(match: Column) -> Column:
            size = F.length(_digits(match["found"]))
            name = F.when(size >= 16, "card").otherwise("phone") if kind == "phone" else F.lit(kind)
            return F.struct(name.alias("kind"), match["start"].alias("start"), match["end"].alias("end"),
                            _features(match).alias("features"))
        return F.transform(_matches(text, _LOOSE[kind]), described)
    return F.concat(*map(of, _LOOSE))


def _example_texts(spark: SparkSession) -> DataFrame:
    """(text, label, held_out) made of the formats, with digits drawn by a hash; every third format is held out."""
    formats = F.array(*[
        F.struct(F.lit(shape).alias("shape"), F.lit(label).alias("label"), F.lit(i % 3 == 1).alias("held_out"),
                 F.array(*map(F.lit, beginnings)).alias("beginnings"))
        for label, groups in ((1.0, PERSONAL), (0.0, OTHER)) for beginnings, shapes in groups for i, shape in enumerate(shapes)])

    def drawn(char: Column, at: Column) -> Column:
        value = F.pmod(F.xxhash64("id", "beginning", "shape", at), F.lit(16 * 10)).cast("int")
        return (F.when(char == "#", (value % 10).cast("string"))
                .when(char == "*", F.lower(F.hex(value % 16))).otherwise(char))

    completed = F.element_at(F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)),
                                                  lambda d: F.replace("drawn", F.lit("L"), d.cast("string"))),
                                      lambda t: _luhn(_digits(t))), 1)
    return (spark.range(DRAWS, numPartitions=2).select("id", F.inline(formats))
            .select("*", F.explode("beginnings").alias("beginning"))
            .withColumn("drawn", F.array_join(F.transform(F.split("shape", ""), drawn), ""))
            .select(F.concat("beginning", F.when(F.col("shape").endswith("L"), completed).otherwise(F.col("drawn"))).alias("text"),
                    "label", "held_out"))


def _tree(node, features: Column) -> Column:
    """A fitted tree as nested conditions."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    left, right = _tree(node.leftChild(), features), _tree(node.rightChild(), features)
    return F.when(features[split.featureIndex()] <= float(split.threshold()), left).otherwise(right)


class SpanJudge:
    """Boosted trees and the threshold of each kind, set on formats that the trees haven't seen.

    ``quality`` holds the precision and recall of each kind on those formats.
    """

    def __init__(self, spark: SparkSession):
        examples = _example_texts(spark).select("label", "held_out", F.explode(_candidates(F.col("text"))).alias("c"))
        rows = examples.select("label", "held_out", "c.kind", "c.features",
                               array_to_vector("c.features").alias("vector")).persist()
        learner = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=10, maxDepth=4, seed=1)
        model = learner.fit(rows.filter("not held_out"))
        self._trees = [(float(w), t._java_obj.rootNode()) for w, t in zip(model.treeWeights, model.trees, strict=True)]
        scored = (rows.filter("held_out").groupBy("kind", F.round(self.margin(F.col("features")), 1).alias("margin"))
                  .agg(F.count("*").alias("n"), F.sum("label").alias("right")).collect())
        rows.unpersist()
        self.thresholds, self.quality = {}, {}
        for kind in KINDS:
            self.thresholds[kind], *self.quality[kind] = self._threshold([r for r in scored if r["kind"] == kind])

    @staticmethod
    def _threshold(scored: list) -> tuple[float, float, float]:
        """The lowest margin from which on the selection is right often enough, its precision and its recall."""
        best, n, right = (float("inf"), 1.0, 0.0), 0, 0.0
        personal = sum(r["right"] for r in scored)
        for row in sorted(scored, key=lambda r: -r["margin"]):
            n, right = n + row["n"], right + row["right"]
            if right >= PRECISION * n:
                best = row["margin"] - 0.05, right / n, right / personal
        return best

    def margin(self, features: Column) -> Column:
        return reduce(add, [F.lit(weight) * _tree(root, features) for weight, root in self._trees])

    def spans(self, text: Column) -> Column:
        """Spans of ``text`` that the trees select."""
        least = F.create_map(*[F.lit(x) for kind in KINDS for x in (kind, self.thresholds[kind])])
        chosen = F.filter(_candidates(text), lambda c: self.margin(c["features"]) >= least[c["kind"]])
        return F.transform(chosen, lambda c: _span(c["kind"], c))


def find_private(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``strict`` and ``spans``, arrays of (kind, start, end) in code points, end exclusive.

    ``strict`` holds the spans in strict formats by kind and start; ``spans``
    adds those that the trees select and that touch no strict one. Every row is
    kept, repeated ones too. A NULL or empty text has empty arrays. Input
    columns of the two names are replaced.
    """
    judge = SpanJudge(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    strict = F.transform(_runs(F.col("strict")), lambda run: F.struct(
        F.array_min(run["start"]).alias("start"), F.array_max(run["end"]).alias("end"), run.alias("spans")))
    apart = _let(strict, lambda runs: F.filter("__judged", lambda c: ~F.exists(
        runs, lambda run: _touch(run, c) & F.exists(run["spans"], lambda s: _touch(s, c)))))
    order = F.array(*map(F.lit, KINDS))
    by_kind = F.array_sort(F.transform(F.concat("strict", apart), lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("place"), s["start"].alias("start"), s["end"].alias("end"))))
    kept = [c for c in docs.columns if c not in ("strict", "spans")]
    return (docs.select(*kept, strict_spans(text).alias("strict"), judge.spans(text).alias("__judged"))
            .select(*kept, "strict", F.transform(by_kind, lambda s: _span(
                F.element_at(order, s["place"].cast("int")), s)).alias("spans")))


def _touch(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def redacted(run: Column, begin: Column) -> Column:
        """The text from ``begin`` to the end of the run's last span."""
        def cut(part: Column) -> Column:
            def add_span(done: Column, span: Column) -> Column:
                gap = F.substring(part, done["at"] - begin + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
                mark = F.when(span["start"] >= done["at"], F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]")))
                return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                                F.concat(done["out"], F.coalesce(mark, F.lit(""))).alias("out"))
            return F.aggregate(run, F.struct(begin.alias("at"), F.lit("").alias("out")), add_span, lambda done: done["out"])
        return _let(F.substring(text, begin + 1, F.greatest(F.array_max(run["end"]) - begin, F.lit(0))), cut)

    def whole(runs: Column, ends: Column) -> Column:
        parts = F.transform(runs, lambda run, i: _let(
            F.coalesce(F.array_max(F.slice(ends, F.lit(1), i)), F.lit(0)), lambda begin: redacted(run, begin)))
        return F.concat(F.array_join(parts, ""), F.substring(text, F.array_max(ends) + 1, F.length(text)))

    replaced = _let(_runs(by_start), lambda runs: _let(
        F.transform(runs, lambda run: F.array_max(run["end"])), lambda ends: whole(runs, ends)))
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
