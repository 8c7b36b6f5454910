r"""Conversations as one training text each, with typed content parts.

A message holds parts: text, or an image, audio clip or document that is kept
elsewhere.  They are visited in order.  An attachment leaves a placeholder such
as ``<image>``; its reference and the tokens that it will take in the model are
listed in the same order.  A turn reads ::

    <turn>role
    text</turn>

Control strings inside a text get a backslash after their first character, one
more than they already have, so reading back restores every text exactly.

Turns are ordered by ``turn``, ties by role and content.  Null texts and roles
are empty.  A conversation without rows does not occur; a null ``conv_id`` is a
conversation of its own.  Repeated rows are repeated turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens that stand for one unit of an attachment's size: an image, a second, a page.
TOKENS_PER_UNIT = {"image": 576, "audio": 25, "document": 1024}
_CONTROL = r"\\*/?(?:turn|part|" + "|".join(TOKENS_PER_UNIT) + ")"
_END = "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, f"<({_CONTROL})", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\({_CONTROL})", "<$1")


def _escape_role(role: Column) -> Column:
    """A role on one line."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """The ``parts`` of a message that is only text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("size")))


def format_conversations(messages: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """(conv_id, n_turns, segments, attachments) from messages (conv_id, turn, role, parts).

    ``parts`` is an array of (kind, text, ref, size).  ``segments`` is an array
    of (text, in_loss): joined, its texts are the training text, and those with
    ``in_loss`` are learnt.  ``attachments`` is an array of (kind, ref, n_tokens)
    in the order of the placeholders.
    """
    per_unit = F.create_map(*[F.lit(x) for kind in TOKENS_PER_UNIT.items() for x in kind])
    is_text = lambda part: F.coalesce(part["kind"], F.lit("text")) == "text"
    parts = F.coalesce("parts", F.array().cast(messages.schema["parts"].dataType))
    body = F.array_join(F.transform(parts, lambda p: F.when(is_text(p), escape(F.coalesce(p["text"], F.lit(""))))
                                    .otherwise(F.concat(F.lit("<"), p["kind"], F.lit(">")))), "<part>")
    attached = F.transform(F.filter(parts, lambda p: ~is_text(p)), lambda p: F.struct(
        p["kind"].alias("kind"), p["ref"].alias("ref"),
        F.ceil(F.coalesce(p["size"], F.lit(1.0)) * per_unit[p["kind"]]).alias("n_tokens")))
    role = F.coalesce("role", F.lit(""))
    turn = messages.select("conv_id", F.struct("turn", role.alias("role"), body.alias("body"), attached.alias("attached")).alias("t"))
    segment = lambda text, in_loss: F.struct(text.alias("text"), in_loss.alias("in_loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit("<turn>"), _escape_role(t["role"]), F.lit("\n")), F.lit(False)),
        segment(t["body"], t["role"] == loss_role),
        segment(F.lit(_END), F.lit(False)))))
    return (turn.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), segments.alias("segments"),
                    F.flatten("turns.attached").alias("attachments")))


def formatted_text() -> Column:
    """The training text of a conversation."""
    return F.array_join("segments.text", "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a training text, as they were before formatting."""
    turns = F.split(formatted, _END)
    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), lambda t: F.struct(
        _unescape_role(F.substring(t, F.lit(7), F.locate("\n", t) - 7)).alias("role"),
        unescape(F.substring(t, F.locate("\n", t) + 1, F.length(t))).alias("text")))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format (conv_id, turn, role, text) and read the results back, as lengths and SHA-256 digests.

    ``turns_sha256`` covers role and text of every turn, each followed by a line
    feed; ``loss_sha256`` covers the learnt texts alone.
    """
    formatted = format_conversations(conversations.withColumn("parts", text_part(F.col("text"))))
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["in_loss"]), lambda s: unescape(s["text"])), "")
    turns = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (formatted.withColumns({"formatted": formatted_text(), "learnt": learnt})
            .withColumn("read", read_turns(F.col("formatted")))
            .select("conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
