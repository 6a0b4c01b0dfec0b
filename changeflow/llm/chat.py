"""Chat formatting by prefix-target expansion, in DataFrame functions only.

Every assistant turn becomes an example of its own: all turns before it are context and only that
reply is trainable. ``reply_examples`` formats the turns, one row each, and ``full_examples`` writes
every example out with its whole context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, so that a text can't hold a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def reply_examples(turns: DataFrame, trainable_role: str = "assistant") -> DataFrame:
    """One row per turn: ``conv_id, position, segment, context_chars, trainable``.

    ``segment`` is the formatted turn and ``context_chars`` the length of everything before it in its
    conversation. Turns go by ``turn``, then role and text; a null turn number comes first, a null
    role or text counts as empty, repeated rows stay, rows without ``conv_id`` form a conversation.
    Other columns are left out.
    """
    segment = lambda t: F.concat(F.lit(TURN), escape(t.role), F.lit(TEXT), escape(t.text), F.lit(END))
    parts = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                             F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    rows = (parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
            .select("conv_id", F.posexplode("turns").alias("position", "t"))
            .select("conv_id", "position", segment(F.col("t")).alias("segment"),
                    (F.col("t.role") == trainable_role).alias("trainable")))
    before = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("context_chars", F.coalesce(F.sum(F.length("segment")).over(before), F.lit(0)))


def full_examples(examples: DataFrame) -> DataFrame:
    """Each example written out: ``conv_id, position, context, reply``, with all turns before the reply as
    context. Turns after the last reply, or of a conversation without any, make up a last row whose ``reply``
    is null, so that no turn is lost."""
    order = Window.partitionBy("conv_id").orderBy("position")
    context = F.collect_list("segment").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (examples.withColumns({"before": context, "last": F.lead("position").over(order).isNull()})
            .where("trainable or last")
            .select("conv_id", "position", F.concat(F.array_join("before", ""), F.when(F.col("trainable"), F.lit("")).otherwise(F.col("segment"))).alias("context"),
                    F.when(F.col("trainable"), F.col("segment")).alias("reply")))


def read_back(examples: DataFrame) -> DataFrame:
    """Digest of each conversation as a reader of the written-out examples sees it: the turns are those of its
    longest example, the loss covers the reply of every example, and ``formatted_chars`` counts all examples."""
    role = lambda s: unescape(F.substring_index(F.substring_index(s, TEXT, 1), TURN, -1))
    text = lambda s: unescape(F.substring_index(F.substring_index(s, TEXT, -1), END, 1))
    whole = F.concat("context", F.coalesce("reply", F.lit("")))
    segments = F.filter(F.split("whole", r"<\|end\|>"), lambda s: s != "")
    rows = (examples.select("conv_id", "position", whole.alias("whole"), text(F.col("reply")).alias("target"))
            .groupBy("conv_id").agg(F.max_by("whole", "position").alias("whole"), F.sum(F.length("whole")).alias("formatted_chars"),
                                    F.sort_array(F.collect_list(F.struct("position", "target"))).alias("replies")))
    loss = F.array_join(F.col("replies.target"), "")
    return (rows.withColumns({"turns": segments, "loss": loss})
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda s: F.concat(role(s), F.lit("\n"), text(s), F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations in ``turns``, write every example out and digest what a reader gets back."""
    return read_back(full_examples(reply_examples(turns)))
