"""Chat formatting: rebuild conversations from their event log and render them as training text.

A log holds, in order of ``seq``, the events of each conversation:

* ``message`` sets the role and text of a turn;
* ``delta`` appends streamed text to a turn;
* ``edit`` replaces the text of a turn;
* ``regenerate`` discards what a turn said so far, and all turns after it.

Everything is a DataFrame expression. The log is shuffled once, by conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

START = "<|im_start|>"
END = "<|im_end|>\n"
LEARNED_ROLE = "assistant"

#: What follows the first character of control strings of common chat templates:
#: <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST] and [/INST].
CONTROL_TAIL = r"(?=\||/?s>|</?SYS>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string; reversed by :func:`unescape`."""
    return F.regexp_replace(text, r"([<\[]\\*)" + CONTROL_TAIL, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + CONTROL_TAIL, "$1")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold events (conv_id, seq, kind, turn, role, text) into (conv_id, turn, role, text).

    A NULL text is empty, a NULL kind is a ``message``, a NULL turn comes before
    all others. The role is the last one given for the turn. Events of one
    turn with equal ``seq`` are taken in order of their text. A turn that a
    later ``regenerate`` discarded is gone unless it got new events.
    """
    log = events.select("conv_id", "seq", F.coalesce("kind", F.lit("message")).alias("kind"), "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    log = log.repartition("conv_id")
    regenerated = F.when(F.col("kind") == "regenerate", F.col("seq"))
    started = F.when(F.col("kind") != "delta", F.col("seq"))
    turns = log.groupBy("conv_id", "turn").agg(
        F.max(started).alias("started"),
        F.max(regenerated).alias("regenerated"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.array_sort(F.collect_list(F.struct("seq", "text"))).alias("events"),
    )
    earlier = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("discarded", F.max("regenerated").over(earlier))
    live = F.filter("events", lambda e: (e["seq"] >= F.coalesce("started", e["seq"])) & (e["seq"] > F.coalesce("discarded", e["seq"] - 1)))
    turns = turns.withColumn("events", live).where(F.size("events") > 0)
    return turns.select("conv_id", "turn", "role", F.array_join(F.col("events.text"), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, formatted, segments) for each conversation of (conv_id, turn, role, text).

    ``formatted`` is the training text. ``segments`` are its pieces in order,
    each with ``loss``: whether the model learns from it, which is so for what
    the assistant says. Control strings inside a text are escaped. A NULL role
    is an empty one. A conversation without messages has no row.
    """
    role = F.url_encode(F.coalesce("role", F.lit("")))
    pieces = F.array(
        F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(F.coalesce("text", F.lit(""))).alias("text"), F.coalesce(F.col("role") == LEARNED_ROLE, F.lit(False)).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
    )
    turns = messages.select("conv_id", F.struct("turn", pieces.alias("pieces")).alias("turn"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    chats = chats.select("conv_id", F.flatten(F.col("turns.pieces")).alias("segments"))
    return chats.select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def format_chats(events: DataFrame) -> DataFrame:
    """Training text of every conversation of an event log."""
    return render(final_messages(events))


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) of a training text, as they were before :func:`render`."""
    blocks = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(
        F.slice(blocks, 1, F.size(blocks) - 1),
        lambda b: F.struct(
            F.url_decode(F.substring_index(b.substr(F.lit(len(START) + 1), F.length(b)), "\n", 1)).alias("role"),
            unescape(b.substr(F.instr(b, F.lit("\n")) + 1, F.length(b))).alias("text"),
        ),
    )


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, without escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def messages_as_events(rows: DataFrame) -> DataFrame:
    """An event log for plain rows (conv_id, turn, role, text): each row is a message of its own.

    Rows are taken in order of turn, role and text, NULLs first.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return rows.select("conv_id", place.alias("seq"), F.lit("message").alias("kind"), place.alias("turn"), "role", "text")


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and read the result back: number and digest of turns, and what the loss mask covers."""
    chats = format_chats(messages_as_events(rows))
    turns = parse_turns(F.col("formatted"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    chats = chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), turns.alias("turns"), learned_text(F.col("segments")).alias("learned"))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
