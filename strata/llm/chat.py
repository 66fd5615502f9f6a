"""Format conversations of typed parts as training texts, and read them back.

Each turn holds parts: text, images, audio, documents. A visitor turns every
part into text: neighbouring texts are joined and escaped as one, so that they
can never pass for a mark of the template, and any other part becomes a
placeholder. The attachments are recorded in the order of their placeholders,
each with the number of tokens that it will expand to.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,ref:string,units:bigint>"
_START, _END = "<|im_start|>", "<|im_end|>"


@dataclass(frozen=True)
class PartVisitor:
    """What each kind of part becomes; subclass or configure for another model.

    ``tokens_per_unit`` says how many tokens one unit of a part expands to: a
    tile of an image, a second of audio, a page of a document. Parts of other
    kinds are kept as files of one token.
    """

    tokens_per_unit: dict[str, int] = field(default_factory=lambda: {"image": 256, "audio": 25, "document": 800})

    def flatten(self, parts: Column) -> Column:
        """All parts as one text."""
        others = F.filter(F.transform(parts, lambda p, i: F.when(~self.is_text(p), i)), lambda i: i.isNotNull())
        stops = F.concat(others, F.array(F.size(parts)))

        def up_to(stop: Column, i: Column) -> Column:
            first = F.when(i > 0, F.get(stops, i - 1) + 1).otherwise(0)
            texts = F.transform(F.slice(parts, first + 1, stop - first), lambda p: F.coalesce(p["text"], F.lit("")))
            return F.concat(escape(F.array_join(texts, "")),
                            F.when(stop < F.size(parts), self.placeholder(F.get(parts, stop))).otherwise(""))
        return F.array_join(F.transform(stops, up_to), "")

    def placeholder(self, part: Column) -> Column:
        kind = F.when(part["kind"].isin(*self.tokens_per_unit), part["kind"]).otherwise("file")
        return F.concat(F.lit("<|"), kind, F.lit("|>"))

    def tokens(self, part: Column) -> Column:
        units = F.coalesce(part["units"], F.lit(1))
        return reduce(lambda rest, kind: F.when(part["kind"] == kind, units * self.tokens_per_unit[kind]).otherwise(rest),
                      self.tokens_per_unit, F.lit(1).cast("bigint"))

    @staticmethod
    def is_text(part: Column) -> Column:
        return F.coalesce(part["kind"], F.lit("text")) == "text"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def text_part(text: Column) -> Column:
    """A turn's parts, if it is a plain text."""
    null = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), null.cast("string").alias("ref"),
                            null.cast("bigint").alias("units")))


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role",
    parts: str = "parts", learned_role: str = "assistant", visitor: PartVisitor | None = None,
) -> DataFrame:
    """One row per conversation.

    ``formatted`` is the training text; ``loss_spans`` (start, end; characters,
    end exclusive) are the contents of the turns of ``learned_role``;
    ``attachments`` (ref, kind, tokens) follow the placeholders' order;
    ``attached_tokens`` is their sum. Turns are sorted by ``order``, NULL first,
    and equals by role and content. A NULL role or text is an empty one, NULL
    or empty parts give an empty turn, repeated turns are kept, rows with a NULL
    conversation form one, other columns are ignored, and an empty table gives
    an empty result.
    """
    see = visitor or PartVisitor()
    given = F.coalesce(F.col(parts), F.array().cast(f"array<{PART}>"))
    attached = F.transform(F.filter(given, lambda p: ~see.is_text(p)), lambda p: F.struct(
        p["ref"].alias("ref"), p["kind"].alias("kind"), see.tokens(p).alias("tokens")))
    # In a role, a line break would end it: percent signs and line breaks are coded.
    name = F.replace(F.replace(escape(F.coalesce(role, F.lit(""))), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    turn = F.struct(F.col(order).alias("place"), name.alias("role"),
                    see.flatten(given).alias("body"), attached.alias("attached"))
    whole = turns.groupBy(conversation).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def span(done: Column, t: Column) -> Column:
        start = done["at"] + len(_START) + F.length(t["role"]) + 1
        end = start + F.length(t["body"])
        here = F.when(t["role"] == learned_role, F.array(F.struct(start.alias("start"), end.alias("end"))))
        return F.struct((end + len(_END) + 1).alias("at"),
                        F.concat(done["spans"], F.coalesce(here, F.array().cast("array<struct<start:int,end:int>>")))
                        .alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    rendered = F.transform("turns", lambda t: F.concat(F.lit(_START), t["role"], F.lit("\n"), t["body"], F.lit(_END + "\n")))
    return whole.select(
        conversation, F.array_join(rendered, "").alias("formatted"),
        F.aggregate("turns", nothing, span, lambda done: done["spans"]).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attached"])).alias("attachments"),
    ).withColumn("attached_tokens", F.aggregate("attachments", F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"]))


def read_parts(formatted: str) -> list[tuple[str, list[tuple[str, str]]]]:
    """The role and parts of every turn of a formatted conversation.

    A part is ("text", the text as given) or the kind of an attachment and an
    empty text. Neighbouring texts come back as one, and empty ones not at all.
    """
    turns = []
    for turn in formatted.split(_START)[1:]:
        role, _, body = turn.removesuffix(_END + "\n").partition("\n")
        pieces = re.split(r"<\|([^|]*)\|>", body)  # in a text, a backslash would follow the <
        parts = [(kind, "") if at % 2 else ("text", unescape(kind)) for at, kind in enumerate(pieces) if kind]
        turns.append((unescape(role.replace("%0A", "\n").replace("%25", "%")), parts))
    return turns


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The role and text of every turn, as they were given; attachments are left out."""
    return [(role, "".join(text for _, text in parts)) for role, parts in read_parts(formatted)]
