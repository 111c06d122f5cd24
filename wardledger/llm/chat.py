"""Chat transcripts for training, rebuilt from conversation event logs.

A log holds whole messages, streamed deltas, edits and regenerations. The
events of a conversation are folded in sequence order into its final messages,
which are then rendered with turn marks. Control strings inside texts are
escaped by one backslash after their first character (one more where there are
some already), so that no text can open or close a turn and every text can be
read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What no text may contain as it stands: our marks and those of other common templates.
CONTROL = r"(<|\[)(\\*)(\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"
ESCAPED = CONTROL.replace(r"(\\*)", r"\\(\\*)")
#: The role whose texts the loss is taken on.
LEARNED = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages (conversation, message, role, text) of an event log.

    ``events`` has conversation, sequence, message, kind, role and text. Kinds:
    ``message`` and ``edit`` set a message's text, ``delta`` adds to it, and
    ``regenerate`` empties it and withdraws the later messages that were there.
    Messages are ordered by their number. Null texts are empty; other kinds
    count as ``message``; an empty log gives no messages.
    """
    event = F.struct("sequence", F.coalesce("kind", F.lit("message")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"))
    restart = F.expr("max(CASE WHEN coalesce(kind, 'message') <> 'delta' THEN sequence END)")
    messages = events.groupBy("conversation", "message").agg(
        F.sort_array(F.collect_list(event)).alias("events"),
        restart.alias("restart"),
        F.max("sequence").alias("last"),
        F.max(F.when(F.col("kind") == "regenerate", F.col("sequence"))).alias("regenerated"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("sequence"))).alias("role"),
    )
    live = F.filter("events", lambda e: F.col("restart").isNull() | (e["sequence"] >= F.col("restart")))
    texts = F.transform(live, lambda e: F.when(e["kind"] == "regenerate", "").otherwise(e["text"]))
    earlier = Window.partitionBy("conversation").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    return (
        messages.withColumn("withdrawn", F.max("regenerated").over(earlier))
        .where("withdrawn IS NULL OR last > withdrawn")
        .select("conversation", "message", "role", F.array_join(texts, "").alias("text"))
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted`` and ``loss_spans``.

    A span (start, end exclusive, in code points) covers one assistant text as
    it stands in ``formatted``. A null role is rendered as an empty one.
    """
    head = F.concat(F.lit(START), escape(F.coalesce("role", F.lit(""))), F.lit(SEPARATOR))
    in_order = Window.partitionBy("conversation").orderBy("message")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        messages.withColumn("head", head)
        .withColumn("body", escape(F.coalesce("text", F.lit(""))))
        .withColumn("piece", F.concat("head", "body", F.lit(END)))
        .withColumn("start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)) + F.length("head"))
    )
    span = F.struct("start", (F.col("start") + F.length("body")).alias("end"))
    ordered = F.sort_array(F.collect_list(F.struct("message", "piece")))
    return pieces.groupBy("conversation").agg(
        F.array_join(F.transform(ordered, lambda p: p["piece"]), "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == LEARNED, span))).alias("loss_spans"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` (role, text) and ``loss_text``, both read from the formatted text alone."""
    parts = F.slice(F.split("formatted", r"<\|im_start\|>", -1), 2, 1 << 30)
    body = lambda p: F.substring_index(F.substring_index(p, SEPARATOR, -1), END, 1)
    turn = lambda p: F.struct(
        unescape(F.substring_index(p, SEPARATOR, 1)).alias("role"), unescape(body(p)).alias("text")
    )
    learned = F.transform(
        "loss_spans", lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
    )
    return formatted.withColumn("turns", F.transform(parts, turn)).withColumn("loss_text", F.array_join(learned, ""))


def conversation_events(conversations: DataFrame) -> DataFrame:
    """Stored conversations (conv_id, turn, role, text) as an event log of whole messages.

    Every row is a message. Rows of one turn follow each other by role and
    text; a null turn comes first.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return conversations.select(
        F.col("conv_id").alias("conversation"),
        place.alias("sequence"),
        place.alias("message"),
        F.lit("message").alias("kind"),
        "role",
        "text",
    )
