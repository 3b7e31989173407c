r"""Rebuild conversations from event logs and render them for training.

A log holds one row per event: ``conv_id``, ``message`` (its place in the
conversation), ``seq``, ``kind``, ``role`` and ``text``. A ``delta`` adds its
text to the message, an ``edit`` replaces what is there by its text, and a
``regenerate`` discards it. The final messages are rendered as

    [INST]role\ntext[/INST]     for every role but the assistant
    <s>text</s>                 for the assistant

Control strings inside a text get a backslash after their first character
(``<\/s>``), one more if some are there already, which reading back removes.
All work is DataFrame functions. A log already partitioned by ``conv_id`` is
folded and rendered without a further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSISTANT = "assistant"
CONTROL = r"(/?s>|/?INST\])"
TURN_END = r"</s>|\[/INST\]"
FIRST_SEQ = -(2**63)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2$3")


def events_of_turns(turns: DataFrame) -> DataFrame:
    """An event log from finished turns (``conv_id``, ``turn``, ``role``, ``text``), one message per row.

    Rows with the same or no turn number are kept and ordered by role and text;
    a missing number comes first.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return turns.select("conv_id", place.alias("message"), F.lit(0).cast("long").alias("seq"), F.lit("delta").alias("kind"), "role", "text")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: ``conv_id``, ``message``, ``role`` and ``text``.

    A text starts anew with its last edit or regeneration. The role is that of the
    earliest event that has one, or empty. Events delivered twice count once. Of events with
    the same ``seq``, edits and regenerations come last and the others apply in the
    order of their text; a missing ``seq`` comes first.
    """
    seq = F.coalesce(F.col("seq"), F.lit(FIRST_SEQ))
    reset = F.coalesce(F.col("kind").isin("edit", "regenerate"), F.lit(False))
    folded = events.groupBy("conv_id", "message").agg(
        F.min_by("role", F.when(F.col("role").isNotNull(), seq)).alias("role"),
        F.array_sort(F.collect_set(F.struct(seq.alias("seq"), reset.alias("reset"), F.coalesce("text", F.lit("")).alias("text")))).alias("parts"),
    )
    since = F.array_max(F.transform("parts", lambda p, k: F.when(p["reset"], k).otherwise(0)))
    live = F.filter("parts", lambda p, k: k >= since)
    return folded.select(
        "conv_id", "message", F.coalesce("role", F.lit("")).alias("role"), F.array_join(F.transform(live, lambda p: p["text"]), "").alias("text")
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists start and length, in code points of ``formatted``, of
    each assistant text, in order.
    """
    by_assistant = F.col("role") == ASSISTANT
    head = F.when(by_assistant, "<s>").otherwise(F.concat(F.lit("[INST]"), F.url_encode("role"), F.lit("\n")))
    turns = messages.select(
        "conv_id", "message", by_assistant.alias("learn"), head.alias("head"), escape(F.col("text")).alias("body"),
        F.when(by_assistant, "</s>").otherwise("[/INST]").alias("tail"),
    )
    sizes = F.length("head") + F.length("body") + F.length("tail")
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(sizes).over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("learn"), F.struct(start.alias("start"), F.length("body").cast("long").alias("length")))
    placed = turns.select("conv_id", "message", span.alias("span"), F.concat("head", "body", "tail").alias("turn"))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("message", "turn"))), lambda t: t["turn"]), "").alias("formatted"),
        F.array_sort(F.collect_list("span")).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    pieces = F.split(formatted, TURN_END)

    def turn(piece: Column) -> Column:
        line_end = F.instr(piece, "\n")
        role = F.url_decode(piece.substr(F.lit(7), line_end - 7))
        return F.when(
            piece.startswith("<s>"), F.struct(F.lit(ASSISTANT).alias("role"), unescape(F.substr(piece, F.lit(4))).alias("text"))
        ).otherwise(F.struct(role.alias("role"), unescape(F.substr(piece, line_end + 1)).alias("text")))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, one assistant text after the other."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(formatted.substr((s["start"] + 1).cast("int"), s["length"].cast("int")))), ""
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe each by what reading the output back gives."""
    chats = render(fold_events(events_of_turns(turns)))
    read = chats.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
