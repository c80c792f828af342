"""Formats conversations for training, with Spark expressions only.

A formatted conversation is a row of blocks, one for adjacent turns of the same
role: ``<turn:user>first<and/>second</turn>``. Control strings inside texts are
escaped by a backslash after their ``<``, one more than was there, so every turn
can be read back. Texts without control strings stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn|and/>)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn|and/>)", "<$1$2")


def escape_role(role: Column) -> Column:
    """A role may hold anything, so its signs that end or open a mark are spelled out."""
    out = F.coalesce(role, F.lit(""))
    for plain, spelled in (("%", "%25"), ("<", "%3C"), (">", "%3E")):
        out = F.replace(out, F.lit(plain), F.lit(spelled))
    return out


def unescape_role(role: Column) -> Column:
    for plain, spelled in ((">", "%3E"), ("<", "%3C"), ("%", "%25")):
        role = F.replace(role, F.lit(spelled), F.lit(plain))
    return role


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, parts): one row per conversation of ``turns`` (conv_id, turn, role, text).

    Turns go by number, then role, then text; null numbers come first. Null
    texts and roles count as empty, repeated rows stay, and further columns are
    ignored. ``parts`` is the loss mask: the pieces (part, trained) that make up the formatted text,
    in order. Trained pieces are the texts of the assistant.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.select("conv_id", row.alias("row")).groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def parts(x: Column, i: Column) -> Column:
        follows = (i > 0) & (F.get("rows", i - 1)["role"] == x["role"])
        opening = F.concat(F.when(i > 0, F.lit("</turn>")).otherwise(F.lit("")), F.lit("<turn:"), escape_role(x["role"]), F.lit(">"))
        return F.array(
            F.struct(F.when(follows, F.lit("<and/>")).otherwise(opening).alias("part"), F.lit(False).alias("trained")),
            F.struct(escape(x["text"]).alias("part"), (x["role"] == TRAINED_ROLE).alias("trained")),
        )

    closing = F.array(F.struct(F.lit("</turn>").alias("part"), F.lit(False).alias("trained")))
    laid = grouped.select("conv_id", F.concat(F.flatten(F.transform("rows", parts)), closing).alias("parts"))
    return laid.select("conv_id", F.array_join("parts.part", "").alias("formatted"), "parts")


def read_turns(formatted: Column) -> Column:
    """Array of (role, text) structs: the turns of a formatted conversation."""
    blocks = F.filter(F.split(formatted, "</turn>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role_end = F.instr(block, ">")
        role = unescape_role(F.substring(block, F.lit(7), role_end - 7))
        texts = F.split(F.substring(block, role_end + 1, F.char_length(block)), "<and/>", -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def turn_digests(conversations: DataFrame) -> DataFrame:
    """What a formatted conversation holds, read back from it: the number of
    turns, a digest of them, and size and digest of the text under the loss mask."""
    trained = F.array_join(F.transform(F.filter("parts", lambda p: p["trained"]), lambda p: unescape(p["part"])), "")
    turns = conversations.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), trained.alias("trained"))
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
