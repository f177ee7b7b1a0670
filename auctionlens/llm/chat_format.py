"""Training texts from chat logs.

A log is a table of events, told apart by conversation, turn and sequence
number:

* `message` (or a null kind) opens a message of its role with its text;
* `delta` appends its text to the turn's open message, as streamed;
* `edit` replaces that message's text;
* `regenerate` discards that text and starts anew, with deltas to follow.

Events fold into final messages, which are rendered in order, one text for each
conversation:  <|turn|>role<|text|>text<|end|>  and a line break.  Inside roles
and texts, a backslash is put into every "<|", and one more where some are there
already, so no text can forge a marker and reading back restores every
character.  Loss spans tell a trainer which characters to learn from: the
texts of assistant messages, without markers.

Only DataFrame functions are used.  The deltas of a turn are folded before a
conversation comes together; its final text has to fit one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """`text` without any "<|" in it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: conv_id, turn, message (number within the turn), role, text.

    `events` needs conv_id, turn, seq, kind, role and text.  Null roles and
    texts are empty; null ids are values of their own.  Events with equal
    seq apply in order of role and text, so repeated messages all stay.  A
    delta, edit or regeneration before any message opens one.
    """
    kind = F.coalesce("kind", F.lit("message"))
    rows = events.select("conv_id", "turn", "seq", kind.alias("kind"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id", "turn").orderBy("seq", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    numbered = rows.select("*", F.count_if(F.col("kind") == "message").over(order).alias("opened"), F.count_if(F.col("kind") != "delta").over(order).alias("version"), F.row_number().over(order).alias("place"))
    versions = numbered.groupBy("conv_id", "turn", F.greatest("opened", F.lit(1)).alias("message"), "version").agg(
        F.min_by("role", "place").alias("role"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "text"))), lambda x: x["text"]), "").alias("text"),
    )
    return versions.groupBy("conv_id", "turn", "message").agg(F.min_by("role", "version").alias("role"), F.max_by("text", "version").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row for each conversation: conv_id, formatted, loss_spans (start from 1, length; in characters)."""
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    parts = messages.select("conv_id", "turn", "message", head.alias("head"), escaped(F.col("text")).alias("body"), (F.col("role") == LEARNED_ROLE).alias("learned"))
    before = Window.partitionBy("conv_id").orderBy("turn", "message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("head") + F.length("body") + len(END)).over(before), F.lit(0)) + F.length("head") + 1
    placed = parts.select("*", start.cast("int").alias("start"))
    turns = F.array_sort(F.collect_list(F.struct("start", F.length("body").alias("length"), "learned", F.concat("head", "body", F.lit(END)).alias("rendered"))))
    spans = F.transform(F.filter("turns", lambda x: x["learned"]), lambda x: F.struct(x["start"].alias("start"), x["length"].alias("length")))
    return placed.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", F.array_join(F.transform("turns", lambda x: x["rendered"]), "").alias("formatted"), spans.alias("loss_spans"))


def read_back(formatted: Column) -> Column:
    """The messages of a rendered conversation, as an array of role and text."""
    rendered = F.split(formatted, r"<\|end\|>\n")
    parts = F.transform(F.slice(rendered, 1, F.size(rendered) - 1), lambda x: F.split(F.substring(x, len(TURN) + 1, 2**31 - 1), r"<\|text\|>"))
    return F.transform(parts, lambda x: F.struct(unescaped(x[0]).alias("role"), unescaped(x[1]).alias("text")))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, as it was before escaping."""
    return F.array_join(F.transform(spans, lambda x: unescaped(F.substring(formatted, x["start"], x["length"]))), "")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format stored conversations and read them back: sizes and digests of turns and of learned text.

    `conversations` has a row for each finished message: conv_id, turn, role, text.
    """
    events = conversations.select("conv_id", "turn", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")
    out = render(fold_events(events))
    turns, learned = read_back(F.col("formatted")), learned_text(F.col("formatted"), F.col("loss_spans"))
    read = out.select("conv_id", "formatted", turns.alias("turns"), learned.alias("learned"))
    told = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
