"""Turning quoted replies into threaded chat records without the quotes.

Replies often repeat what they answer behind ``>`` marks, nested for older messages. Every
line's quote level is parsed; a quoted line, freed of marks, case and spacing, is hashed and
linked to the latest earlier message of the conversation that wrote it. A message answers the one
that most of its least nested quoted lines come from. Reply links are followed up to the
message that opened the thread, so that sorting by ``thread`` and ``turn`` puts every
message after the one it answers. All steps are DataFrame expressions, and no conversation
is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.common import stored
from tablewright.operators.sequence import max_before_in_key

MARKS = r"\A(?:[ \t]*>)++"
# Turns of a conversation that are searched by one task for the source of one quoted line.
TURNS = 1000


def quote_level(line: Column) -> Column:
    """How many ``>`` marks a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))


def passage_hash(line: Column) -> Column:
    """Equal for lines that differ only in quote marks, case and spacing; null for blank ones."""
    plain = F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, MARKS, "")), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def unquoted(text: Column) -> Column:
    """The text's own lines, without blank lines at either end."""
    own = F.filter(F.split(text, "\n"), lambda line: quote_level(line) == 0)
    return F.regexp_replace(F.array_join(own, "\n"), r"\A\s++|(?<!\s)\s++\z", "")


def reply_links(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``reply_to`` of every turn that quotes an earlier one of its conversation.

    Turns that stand on several rows count as one message. Ties go to the later message.
    """
    lines = messages.select("conv_id", "turn", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.select("conv_id", "turn", quote_level(F.col("line")).alias("level"), passage_hash(F.col("line")).alias("passage"))
    lines = stored(lines.where("passage IS NOT NULL").distinct(), "passages")
    # within a turn quotes come before its own lines, which they can't be taken from
    lines = lines.where("conv_id IS NOT NULL AND turn IS NOT NULL").select("*", F.struct("conv_id", "passage").alias("key"), (-F.col("level")).alias("place"))
    written = F.when(F.col("level") == 0, F.col("turn"))
    scanned = max_before_in_key(lines, "key", ["turn", "place"], written, F.floor(F.col("turn") / TURNS), "reply_to")
    found = scanned.where("level > 0 AND reply_to IS NOT NULL")
    votes = found.groupBy("conv_id", "turn", "level", "reply_to").count()
    best = F.max(F.struct(-F.col("level"), "count", "reply_to"))["reply_to"]
    return votes.groupBy("conv_id", "turn").agg(best.alias("reply_to"))


def thread_roots(links: DataFrame) -> DataFrame:
    """``links`` with ``thread``, the turn that opened the thread, and ``depth`` below it.

    Every pass doubles the distance each message has looked up, so long chains take few.
    """
    state = links.select("conv_id", "turn", "reply_to", F.col("reply_to").alias("thread"), F.lit(1).cast("long").alias("depth"))
    while True:
        state = stored(state, "threads")
        above = state.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("higher"), F.col("depth").alias("more"))
        climbed = state.join(above, ["conv_id", "thread"], "left")
        if climbed.where("higher IS NOT NULL").isEmpty():
            return state
        state = climbed.select(
            "conv_id", "turn", "reply_to", F.coalesce("higher", "thread").alias("thread"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
        )


def thread_messages(messages: DataFrame) -> DataFrame:
    """Every message with its own words, what it replies to, and its chat record.

    Columns: ``conv_id``, ``thread``, ``turn``, ``depth``, ``reply_to`` (null: opens a thread),
    ``role``, ``text`` without quotes, ``quoted_lines`` and ``record`` (role header and text).
    Null texts are empty. Messages without a conversation or turn are kept and never linked.
    """
    linked = thread_roots(reply_links(messages))
    text = F.coalesce("text", F.lit(""))
    quoted = F.size(F.filter(F.split(text, "\n"), lambda line: quote_level(line) > 0))
    plain = messages.select("conv_id", "turn", "role", unquoted(text).alias("text"), quoted.alias("quoted_lines"))
    return plain.join(linked, ["conv_id", "turn"], "left").select(
        "conv_id",
        F.coalesce("thread", "turn").alias("thread"),
        "turn",
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "reply_to",
        "role",
        "text",
        "quoted_lines",
        F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), "text").alias("record"),
    )
