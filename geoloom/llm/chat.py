"""Rebuild conversations from an event log and format them for training.

The log is partitioned by conversation and turn and sorted by sequence number:
streamed deltas, edits and regenerations fold into the messages that count.
Each message is rendered where it stands; only finished messages are gathered by
conversation.  DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# An opening bracket, any backslashes, and what would complete a control string of common templates.
_ESCAPE = r"([<\[])(\\*)(?=\||/?s>|/?INST\])"
_UNESCAPE = r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """Put a backslash into every control string, so that no text can spell one."""
    return F.regexp_replace(text, _ESCAPE, r"$1$2\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _UNESCAPE, "$1$2")


def messages(events: DataFrame) -> DataFrame:
    """Fold an event log into final messages: conv_id, turn, seq, role, text.

    Events have conv_id, turn, seq, kind, role, text.  ``message`` opens a
    message, ``delta`` adds to the latest one of its turn, ``edit`` replaces its
    text, ``regenerate`` drops it and opens another.  A delta or edit without a
    message opens one.  Null texts are empty, a null kind is ``message``; events
    that tie in seq are ordered by kind and text; a conversation without an id
    is one of its own.
    """
    kind = F.coalesce("kind", F.lit("message"))
    log = events.select("conv_id", "turn", "seq", kind.alias("kind"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id", "turn").orderBy("seq", F.col("kind").desc(), "role", "text")
    opens = F.when(F.col("kind").isin("message", "regenerate"), 1).otherwise(0)
    log = log.withColumn("place", F.row_number().over(order)).withColumn("version", F.sum(opens).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    parts = F.array_sort(F.collect_list(F.struct("place", "kind", "text")))
    versions = log.groupBy("conv_id", "turn", "version").agg(
        F.min_by(F.struct("seq", "role", "kind"), "place").alias("first"), F.max(F.when(F.col("kind") == "edit", F.col("place"))).alias("edited"), parts.alias("parts")
    )
    replaced = F.lead("first.kind").over(Window.partitionBy("conv_id", "turn").orderBy("version"))
    counted = F.filter("parts", lambda p: p["place"] >= F.coalesce("edited", F.lit(0)))
    text = F.array_join(F.transform(counted, lambda p: p["text"]), "")
    versions = versions.withColumn("replaced", F.coalesce(replaced == "regenerate", F.lit(False))).where(~F.col("replaced"))
    return versions.select("conv_id", "turn", F.col("version").alias("version"), "first.seq", "first.role", text.alias("text"))


def formatted(final: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, text, segments.

    ``text`` is the whole conversation in the template.  ``segments`` are its
    pieces in order (text, loss): joined they give ``text``, and a loss is taken
    on those that hold what ``learn_from`` said, nothing else.
    """
    learned = F.col("role") == learn_from
    pieces = F.array(
        F.struct(F.concat(F.lit(OPEN), F.url_encode("role"), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escaped(F.col("text")).alias("text"), learned.alias("loss")),
        F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss")),
    )
    turns = final.select("conv_id", F.struct("turn", "seq", "version", "role", pieces.alias("pieces")).alias("message"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("message")).alias("messages"))
    segments = F.flatten("messages.pieces")
    return whole.select("conv_id", segments.alias("segments")).select("conv_id", F.array_join("segments.text", "").alias("text"), "segments")


def parsed(chats: DataFrame) -> DataFrame:
    """Read formatted text back: adds turns, an array of (role, text)."""
    turns = F.filter(F.split("text", r"<\|im_start\|>"), lambda t: t != "")

    def turn(t: Column) -> Column:
        body = F.substr(t, F.instr(t, "\n") + 1)
        return F.struct(
            F.url_decode(F.substring_index(t, "\n", 1)).alias("role"), unescaped(F.left(body, F.length(body) - len(CLOSE))).alias("text")
        )

    return chats.withColumn("turns", F.transform(turns, turn))
