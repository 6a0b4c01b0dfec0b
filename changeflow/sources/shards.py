"""Balanced read shards from per-key weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shard_by_weight(df: DataFrame, key: str, weight: str, n: int = 8, buckets: int = 256) -> DataFrame:
    """Assign each key to one of ``n`` shards so each shard's weight is at most total/n + the largest
    weight. Keys are laid out in a fixed order (hash bucket, then key); a two-level prefix sum
    (within buckets, then over the bucket totals) gives each key its starting offset, and
    ``floor(offset * n / total)`` its shard. Deterministic, and no step holds all keys in one task.
    """
    w_col = F.coalesce(F.col(weight), F.lit(1)).cast("bigint")
    staged = df.withColumn(weight, w_col).withColumn("_b", F.pmod(F.xxhash64(key), F.lit(buckets)))
    local = Window.partitionBy("_b").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_local", F.coalesce(F.sum(weight).over(local), F.lit(0)))
    totals = staged.groupBy("_b").agg(F.sum(weight).alias("_bt"))
    across = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_bt").over(across), F.lit(0))).withColumn(
        "_total", F.sum("_bt").over(Window.partitionBy()))
    joined = staged.join(F.broadcast(offsets.select("_b", "_off", "_total")), "_b")
    shard = F.least(F.floor((F.col("_off") + F.col("_local")) * F.lit(n) / F.col("_total")), F.lit(n - 1)).cast("int")
    return joined.select(key, weight, shard.alias("shard"))
