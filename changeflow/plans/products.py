"""Snapshot ingestion of the product catalog: successive full snapshots to current state,
per-snapshot changes and type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.operators import changes as ch
from changeflow.sources.landed import read_table
from changeflow.sources.tables import stored

KEY = ["product_id"]
VALUES = ["name", "price", "category", "currency"]


def _snapshots(spark, root):
    return read_table(spark, root, "product_snapshots")


def states(snapshots: DataFrame) -> DataFrame:
    return ch.snapshot_states(snapshots, KEY, "snapshot_no", VALUES)


def product_snapshot_current(spark: SparkSession, root: str) -> DataFrame:
    """Current catalog after every snapshot is applied; keys repeated inside a snapshot keep their
    prior state and are written to a quarantine table; a snapshot that never landed is never applied
    as an empty one."""
    snapshots = _snapshots(spark, root)
    repeated = snapshots.groupBy("snapshot_no", *KEY).agg(F.count("*").alias("rows")).where("rows > 1")
    stored(repeated, "product-quarantine")
    cur = ch.snapshot_current(states(snapshots), KEY, "snapshot_no")
    return stored(cur.select(*KEY, *VALUES, F.col("last_seen").cast("int")), "products")


def product_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """One row per product whose state a snapshot inserts, updates or deletes."""
    diff = ch.snapshot_changes(states(_snapshots(spark, root)), KEY, "snapshot_no", VALUES)
    return diff.select("snapshot_no", *KEY, "change", F.col("row.price").alias("price"))


def product_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history across snapshots, validity from snapshot times."""
    snaps = _snapshots(spark, root)
    taken = snaps.groupBy("snapshot_no").agg(F.min("taken_at").alias("taken_at"))
    diff = ch.snapshot_changes(states(snaps), KEY, "snapshot_no", VALUES).join(F.broadcast(taken), "snapshot_no")
    w = Window.partitionBy(*KEY).orderBy("snapshot_no")
    with_end = diff.withColumn("valid_to", F.lead("taken_at").over(w))
    versions = with_end.where(F.col("change") != "delete").select(
        *KEY, F.col("taken_at").alias("valid_from"), "valid_to", *[F.col(f"row.{v}").alias(v) for v in VALUES])
    return stored(versions, "product-history")
