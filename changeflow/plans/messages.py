"""Team-message jobs: current messages with inline deletes, activity and thread reports."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.text import html_preview
from changeflow.operators.changes import table_difference
from changeflow.operators.sets import most_recent
from changeflow.sources.landed import read_table
from changeflow.sources.tables import stored

COLUMNS = ["message_id", "team_id", "channel_id", "reply_to_id", "created_at", "last_modified_at",
           "from_name", "body_html", "importance"]


def current_messages(messages: DataFrame) -> DataFrame:
    """Latest version per message id; at equal times a deleted version wins; deleted messages drop.
    The remaining columns break any further tie, so the result does not depend on input order."""
    order = F.struct("last_modified_at", F.col("deleted_at").isNotNull(), "deleted_at",
                     *[c for c in COLUMNS if c not in ("message_id", "last_modified_at")])
    latest = messages.groupBy("message_id").agg(F.max_by(F.struct(*COLUMNS[1:], "deleted_at"), order).alias("w"))
    return latest.select("message_id", "w.*").where(F.col("deleted_at").isNull()).select(*COLUMNS)


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_messages(read_table(spark, root, "channel_messages"))


def channel_messages_current(spark: SparkSession, root: str) -> DataFrame:
    """Current message table keyed by message id, inline delete markers applied. The newest change of
    each channel is saved, from which the next run can go on."""
    messages = read_table(spark, root, "channel_messages")
    stored(messages.groupBy("team_id", "channel_id").agg(F.max("last_modified_at").alias("cursor")), "message-cursors")
    return stored(current_messages(messages), "messages")


def channel_activity_top20(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The most active channels by top-level message count, with first and last message times."""
    top = _current(spark, root).where(F.col("reply_to_id").isNull())
    groups = top.groupBy("team_id", "channel_id").agg(
        F.count(F.lit(1)).alias("messages"), F.min("created_at").alias("first_message"),
        F.max("created_at").alias("last_message"))
    ranked = most_recent(groups, [F.desc("messages"), F.asc("team_id"), F.asc("channel_id")], k)
    return ranked.select("rank", "team_id", "channel_id", "messages", "first_message", "last_message")


def _threads(spark, root):
    cur = _current(spark, root)
    parents = cur.where(F.col("reply_to_id").isNull()).select(
        F.col("message_id").alias("parent_id"), F.col("team_id").alias("_pteam"),
        F.col("channel_id").alias("_pchannel"))
    replies = cur.where(F.col("reply_to_id").isNotNull())
    return parents, replies


def reply_threads_top10(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top-level messages with the most replies, with reply count and latest reply time."""
    parents, replies = _threads(spark, root)
    joined = replies.join(parents, replies["reply_to_id"] == parents["parent_id"])
    agg = joined.groupBy("parent_id", "_pchannel").agg(F.count(F.lit(1)).alias("replies"),
                                                        F.max("created_at").alias("latest_reply"))
    ranked = most_recent(agg, [F.desc("replies"), F.desc("latest_reply"), F.asc("parent_id")], k)
    return ranked.select("rank", F.col("parent_id").alias("message_id"), F.col("_pchannel").alias("channel_id"),
                         "replies", "latest_reply")


def recent_messages_preview(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The newest current messages with a plain-text preview of the body."""
    cur = _current(spark, root)
    ranked = most_recent(cur, [F.desc("created_at"), F.asc("message_id")], k)
    return ranked.select("rank", "message_id", "created_at", "from_name", html_preview(F.col("body_html")).alias("preview"))


def channel_thread_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Teams to channels to messages to replies: each reply with its parent keys."""
    parents, replies = _threads(spark, root)
    cond = ((replies["reply_to_id"] == parents["parent_id"]) & (replies["team_id"] == parents["_pteam"])
            & (replies["channel_id"] == parents["_pchannel"]))
    return replies.join(parents, cond).select("team_id", "channel_id", "parent_id",
                                              F.col("message_id").alias("reply_id"),
                                              F.col("created_at").alias("reply_created_at"))


def mailbox_expired_history(spark: SparkSession, root: str, saved: datetime = datetime(2025, 3, 15, tzinfo=timezone.utc),
                            full: datetime = datetime(2025, 4, 15, tzinfo=timezone.utc)) -> DataFrame:
    """What changed in a mailbox table while its history position expired.

    The table was last loaded at ``saved``. The mailbox keeps its history, delete markers included, only since
    ``full``, so going on from the saved position would lose deletes. Instead, all messages present at ``full``
    are read and compared with the table; what it holds beyond them was deleted. The changes are applied, and
    from there the table follows the history again."""
    mailbox = read_table(spark, root, "channel_messages")
    table = stored(current_messages(mailbox.where(F.col("last_modified_at") <= F.lit(saved))), "mailbox")
    listing = current_messages(mailbox.where(F.col("last_modified_at") <= F.lit(full)))
    changes = stored(table_difference(table, listing, "message_id", "last_modified_at"), "mailbox-changes").select(
        "message_id", "change", F.col("old_last_modified_at").alias("old_modified_at"), F.col("new_last_modified_at").alias("new_modified_at"))
    kept = table.join(changes, "message_id", "left_anti")
    fresh = listing.join(changes.where("change <> 'delete'"), "message_id", "left_semi")
    current = stored(kept.unionByName(fresh), "mailbox").withColumn("deleted_at", F.lit(None).cast("timestamp"))
    later = mailbox.where(F.col("last_modified_at") > F.lit(full)).select(*current.columns)
    stored(current_messages(current.unionByName(later)), "mailbox")
    return changes
