r"""Chat formatting: turns with typed content parts become one training string per conversation.

A visitor turns each content part into text.  Text parts are escaped; image,
audio and document parts become ordered placeholders, and what they refer to
and how many tokens they expand to is recorded beside the string.

One turn reads ``<|turn|>role<|content|>body<|end|>``.  Inside roles and texts
every ``<|`` is written ``<~|`` (and ``<~|`` as ``<~~|``, and so on), so no text
can forge a control string and every text can be restored.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>"

#: One content part. ``width`` and ``height`` are pixels; unused fields are null.
PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"


@dataclass(frozen=True)
class Attachment:
    """How a part that isn't text is written, and the tokens that its placeholder stands for."""

    placeholder: str
    tokens: Callable[[Column], Column]


def _tiles(pixels: Column, side: int = 28) -> Column:
    return F.ceil(pixels / side)


ATTACHMENTS: Mapping[str, Attachment] = {
    "image": Attachment("<|image|>", lambda part: _tiles(part["width"]) * _tiles(part["height"])),
    "audio": Attachment("<|audio|>", lambda part: F.ceil(part["seconds"] * 25)),
    "document": Attachment("<|document|>", lambda part: part["pages"] * F.lit(1024)),
}
#: Parts of any other type: kept in place, with no known length.
OTHER = Attachment("<|attachment|>", lambda part: F.lit(0))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*+)\|", "<~$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<~(~*+)\|", "<$1|")


def text_part(text: Column) -> Column:
    """Plain text as a list of one content part."""
    names = [field.split(":")[0] for field in PART[7:-1].split(",")]
    values = {"type": F.lit("text"), "text": text}
    return F.array(F.struct(*(values.get(n, F.lit(None)).alias(n) for n in names)).cast(PART))


def _visit(part: Column, text: Column, other: Callable[[Attachment], Column]) -> Column:
    """``text`` for a text part, and ``other`` of the matching attachment for the rest."""
    found = F.when(part["type"] == "text", text)
    for kind, attachment in ATTACHMENTS.items():
        found = found.when(part["type"] == kind, other(attachment))
    return found.otherwise(other(OTHER))


def _body(parts: Column) -> Column:
    def written(part: Column) -> Column:
        return _visit(part, escape(F.coalesce(part["text"], F.lit(""))), lambda a: F.lit(a.placeholder))

    return F.array_join(F.transform(parts, written), "\n")


def _attached(parts: Column) -> Column:
    def recorded(part: Column) -> Column:
        tokens = _visit(part, F.lit(0), lambda a: F.coalesce(a.tokens(part), F.lit(0)))
        return F.struct(part["type"].alias("type"), part["ref"].alias("ref"), tokens.cast("long").alias("tokens"))

    return F.transform(F.filter(parts, lambda p: ~p["type"].eqNullSafe("text")), recorded)


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, parts: array of ``PART``).

    Returns ``conv_id``; ``formatted``; ``loss_mask``, which gives for each turn
    its length, the start of its trained text within it and that text's length
    (0 for other roles), all in characters; ``attachments`` (type, ref, tokens)
    in the order of their placeholders; ``expanded_tokens``, their sum.

    Null roles, texts and part lists count as empty.  Turns are in the order of
    their number, null first, then of role and content; repeated rows stay.  The
    parts of one turn are set on lines of their own.  An empty table gives no
    rows.  Other columns are ignored.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART}>"))
    # A null part carries nothing to show or to refer to.
    parts = F.filter(parts, lambda p: p.isNotNull())
    role = F.coalesce(F.col("role"), F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), _body(parts).alias("body"), _attached(parts).alias("attached"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "body", "attached"))).alias("turns"))

    def head(t: Column) -> Column:
        return F.concat(F.lit(TURN), escape(t["role"]), F.lit(CONTENT))

    def mask(t: Column) -> Column:
        trained = F.when(t["role"] == trained_role, F.length(t["body"])).otherwise(0)
        whole = F.length(head(t)) + F.length(t["body"]) + len(END)
        return F.struct(whole.alias("chars"), F.length(head(t)).alias("loss_start"), trained.alias("loss_chars"))

    attachments = F.flatten(F.transform("turns", lambda t: t["attached"]))
    return grouped.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(head(t), t["body"], F.lit(END))), "").alias("formatted"),
        F.transform("turns", mask).alias("loss_mask"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("expanded_tokens"),
    )


def read_chats(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back.

    Adds ``turns`` (role, text) and ``loss_texts``, the text under the loss mask
    turn by turn.  Placeholders stay in the texts as they are written.
    """
    pieces = F.split("formatted", r"<\|end\|>", -1)
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)  # nothing follows the last end mark

    def turn(piece: Column) -> Column:
        halves = F.split(F.substr(piece, F.lit(len(TURN) + 1)), r"<\|content\|>", 2)
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    def trained(piece: Column, mask: Column) -> Column:
        return unescape(F.substr(piece, mask["loss_start"] + 1, mask["loss_chars"]))

    return chats.withColumns({"turns": F.transform(pieces, turn), "loss_texts": F.zip_with(pieces, "loss_mask", trained)})


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain texts (conv_id, turn, role, text) and digest what reads back.

    One row per conversation: the number of turns, a SHA-256 over every role and
    text, length and SHA-256 of all trained text, and the string's length.
    """
    parts = text_part(F.col("text")).alias("parts")
    read = read_chats(format_chats(turns.select("conv_id", "turn", "role", parts)))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("loss_texts", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").alias("n_attachments"),
        "expanded_tokens",
    )
