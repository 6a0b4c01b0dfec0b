"""Type 2 tables kept up to date by a stream: each micro-batch rebuilds only the keys it touches.

A batch adds its rows to ``events`` and writes the whole history of every key among them to ``history``, each
to a folder of its own, which a replayed batch overwrites. A key's history is the one that the last batch
touching it wrote. Events lie in buckets by key, so a batch reads only the buckets of its keys.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.session import checkpoint_root
from changeflow.sources.connector import register
from changeflow.streaming.merge import run_available

BUCKETS = 64


def history_writer(table_dir: str, keys: list[str], build: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function. ``build`` turns all events of some keys into their history."""
    same_key = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")
        fresh = f"{table_dir}/events/batch_id={batch_id}"
        batch.withColumn("_bucket", bucket).write.mode("overwrite").partitionBy("_bucket").parquet(fresh)
        schema = T.StructType([*batch.schema.fields, T.StructField("_bucket", T.IntegerType()), T.StructField("batch_id", T.LongType())])
        events = spark.read.schema(schema).parquet(f"{table_dir}/events").where(F.col("batch_id") <= batch_id)
        now = events.where(F.col("batch_id") == batch_id)
        buckets = [r[0] for r in now.select("_bucket").distinct().toLocalIterator()]  # at most BUCKETS
        touched = now.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
        known = events.where(F.col("_bucket").isin(buckets)).join(touched, same_key, "left_semi")
        build(known.select(*batch.columns)).write.mode("overwrite").parquet(f"{table_dir}/history/batch_id={batch_id}")
    return write


def read_history(spark: SparkSession, table_dir: str, keys: list[str]) -> DataFrame:
    """The history of every key as its last batch left it."""
    last = spark.read.parquet(f"{table_dir}/events").groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max("batch_id").alias("_last"))
    same_key = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    rows = spark.read.parquet(f"{table_dir}/history")
    return rows.join(last, [*same_key, F.col("batch_id") == F.col("_last")]).drop("batch_id", "_last", *[f"_{k}" for k in keys])


def message_versions(messages: DataFrame) -> DataFrame:
    """Every version of each message with its validity range. Of several versions at one time a delete marker
    counts, else the one with the greatest text; a delete marker ends a version and opens none."""
    counted = messages.groupBy("message_id", "last_modified_at").agg(
        F.max(F.struct(F.col("deleted_at").isNotNull().alias("deleted"), "body_html")).alias("v"))
    order = Window.partitionBy("message_id").orderBy("last_modified_at")
    ranges = counted.withColumn("valid_to", F.lead("last_modified_at").over(order)).where("not v.deleted")
    return ranges.select("message_id", F.row_number().over(order).alias("version_no"), F.col("last_modified_at").alias("valid_from"),
                         "valid_to", "v.body_html")


def message_history_stream(spark: SparkSession, root: str, until: str = "2025-04-01T00:00:00+00:00") -> DataFrame:
    """The history of all team messages, from a source that resumes by one opaque token. The stream stops
    after the changes made ``until`` then, and goes on from the saved token."""
    register(spark)
    table = f"{checkpoint_root(spark)}/message-history-{uuid4().hex}"
    options = {"source": "token", "path": root, "table": "channel_messages", "cursor": "last_modified_at"}
    schema = "message_id string, last_modified_at timestamp, deleted_at timestamp, body_html string"
    for stop in ({"until": until}, {}):
        rows = spark.readStream.format("changeflow").schema(schema).options(**options, **stop).load()
        run_available(rows.writeStream.foreachBatch(history_writer(table, ["message_id"], message_versions)), f"{table}/checkpoint")
    return read_history(spark, table, ["message_id"])
