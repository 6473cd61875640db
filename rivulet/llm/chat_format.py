"""Training text from a log of chat events.

The log holds what happened, not what was said in the end: replies arrive as
streamed pieces, people edit their messages, and replies are generated anew.
Folding each message's events in sequence gives its final text; the
conversation is then rendered in a template that marks every turn and says
which parts a model should learn to write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, AFTER_ROLE, END = "### ", ": ", "</turn>\n"
# What a text may not contain as such, and what stands for it. The backslash comes first in
# escaping and last in undoing it, so that no replacement is taken for another's.
ESCAPES = (("\\", "\\b"), ("#", "\\h"), ("<", "\\l"), (":", "\\c"))
# Only where it would read as a control string: a third # after two more, the start of </turn>.
_TEXT_PATTERNS = ((r"\\", "\\b"), (r"#(?=##)", "\\h"), (r"<(?=/turn>)", "\\l"))


def _literal(replacement: str) -> Column:
    return F.lit(replacement.replace("\\", "\\\\"))


def escape_text(text: Column) -> Column:
    """The text without the template's control strings; ``unescape`` gives it back."""
    for pattern, replacement in _TEXT_PATTERNS:
        text = F.regexp_replace(text, F.lit(pattern), _literal(replacement))
    return text


def escape_role(role: Column) -> Column:
    """Like ``escape_text``, but without any # < or :, as the role stands inside the header."""
    for plain, replacement in ESCAPES:
        role = F.replace(role, F.lit(plain), F.lit(replacement))
    return role


def unescape(text: Column) -> Column:
    """Undo ``escape_text`` and ``escape_role``."""
    for plain, replacement in reversed(ESCAPES):
        text = F.replace(text, F.lit(replacement), F.lit(plain))
    return text


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages of a log: ``conversation``, ``message``, ``role``, ``text``.

    ``events`` has ``conversation``, ``message`` (its place in the
    conversation), ``sequence``, ``kind``, ``role`` and ``text``. In sequence,
    a ``delta`` adds its text to the message, an ``edit`` replaces all so far,
    and a ``regenerate`` drops all so far and begins with its own text, if
    any. Events of other kinds count as ``delta``. Null texts are empty. The
    role is that of the last event that has one, or empty. Events that share a
    sequence number are ordered by kind and text. Null conversations form one
    conversation, null messages one message.
    """
    event = F.struct("sequence", "kind", F.coalesce("text", F.lit("")).alias("text"))
    logs = events.groupBy("conversation", "message").agg(
        F.sort_array(F.collect_list(event)).alias("log"),
        F.max(F.when(F.col("role").isNotNull(), F.struct("sequence", "role")))["role"].alias("role"),
    )
    # Reset points count from 1; 0 means that everything so far still stands.
    resets = F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i + 1).otherwise(0))
    last = F.greatest(F.array_max(resets), F.lit(1))
    text = F.array_join(F.transform(F.slice("log", last, F.size("log")), lambda e: e["text"]), "")
    return logs.select("conversation", "message", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def render_conversations(messages: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: ``conversation`` and ``chunks``, an array of (text, loss).

    The chunks' texts, one after the other, are the formatted conversation.
    ``loss`` marks exactly the escaped texts of the ``learn`` role.
    """
    header = F.concat(F.lit(HEADER), escape_role(F.col("role")), F.lit(AFTER_ROLE))
    text = escape_text(F.col("text"))

    def chunk(value: Column, loss: bool) -> Column:
        return F.struct(value.alias("text"), F.lit(loss).alias("loss"))

    learned = F.array(chunk(header, False), chunk(text, True), chunk(F.lit(END), False))
    given = F.array(chunk(F.concat(header, text, F.lit(END)), False))
    turns = messages.select("conversation", "message", F.when(F.col("role") == learn, learned).otherwise(given).alias("chunks"))
    ordered = F.sort_array(F.collect_list(F.struct("message", "chunks")))
    return turns.groupBy("conversation").agg(ordered.alias("turns")).select(
        "conversation", F.flatten(F.transform("turns", lambda t: t["chunks"])).alias("chunks")
    )


def formatted_text(chunks: Column) -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.transform(chunks, lambda c: c["text"]), "")


def learned_text(chunks: Column) -> Column:
    """All text under the loss mask, unescaped, one after the other."""
    return F.array_join(F.transform(F.filter(chunks, lambda c: c["loss"]), lambda c: unescape(c["text"])), "")


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before formatting."""
    pieces = F.split(formatted, F.lit(END))

    def turn(piece: Column) -> Column:
        role_ends = F.locate(AFTER_ROLE, piece)
        role = F.substr(piece, F.lit(len(HEADER) + 1), role_ends - len(HEADER) - 1)
        return F.struct(unescape(role).alias("role"), unescape(F.substr(piece, role_ends + len(AFTER_ROLE))).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)
