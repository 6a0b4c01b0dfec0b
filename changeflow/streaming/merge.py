"""Idempotent micro-batch merges without a table format.

Each micro-batch reduces its own events to one winner per key and overwrites the folder
``log/batch_id=<id>``, so a replayed batch rewrites the same rows instead of adding them. The
table is read back as the winner per key over the whole log; because the winner is a maximum
under a total order, the result does not depend on batch boundaries, replays or arrival order.
Tombstones stay in the log so an older upsert can never revive a deleted key. A compaction that
rewrites the log into one folder keeps reads bounded on long-running streams.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.changes import latest_per_key


def batch_writer(log_dir: str, reduce: Callable[[DataFrame], DataFrame],
                 side_outputs: dict[str, Callable[[DataFrame], DataFrame]] | None = None):
    """A ``foreachBatch`` function writing ``reduce(batch)`` to the batch's own log folder, and each
    side output (such as quarantined rows) to ``<log_dir>_<name>/batch_id=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            reduce(batch).write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")
            for name, side in (side_outputs or {}).items():
                side(batch).write.mode("overwrite").parquet(f"{log_dir}_{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return write


def read_log(spark: SparkSession, log_dir: str, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The winner per key over every batch written to the log."""
    return latest_per_key(spark.read.parquet(log_dir), keys, order, values)


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything landed so far in micro-batches, then stop; a later call resumes from
    the checkpoint."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
