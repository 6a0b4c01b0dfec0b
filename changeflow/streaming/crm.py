"""The CRM current-state and history jobs as streams over the change and tombstone feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators import changes as ch
from changeflow.plans import crm
from changeflow.sources.landed import SCHEMAS
from changeflow.streaming.history import history_writer
from changeflow.streaming.merge import batch_writer, read_log, run_available

ORDER = ["event_time", ch.DELETED, "change_id"]
VALUES = ["event_time", ch.DELETED, "account_id", "updated_at", "change_id", "payload"]
DELETE_COLUMNS = ["change_id", "account_id", "object_type", "record_id", "deleted_at"]


def _as_rows(changes: DataFrame, deletes: DataFrame) -> DataFrame:
    """Both feeds in one shape, tagged by feed, so one micro-batch carries either."""
    d = deletes.select(F.lit("deletes").alias("feed"), "change_id", "account_id", "object_type", "record_id",
                       F.lit(None).cast("timestamp").alias("updated_at"), F.lit(None).cast("string").alias("op"),
                       F.lit(None).cast("boolean").alias("archived"), F.lit(None).cast("timestamp").alias("archived_at"),
                       F.lit(None).cast("string").alias("payload"), "deleted_at")
    c = changes.select(F.lit("changes").alias("feed"), *changes.columns, F.lit(None).cast("timestamp").alias("deleted_at"))
    return c.unionByName(d)


def _events(batch: DataFrame) -> DataFrame:
    return crm.current_state_with_tombstones(crm.change_events(*_split(batch)))


def _quarantine(batch: DataFrame) -> DataFrame:
    return crm.split_quarantine(_split(batch)[0])[1]


def _split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (rows.where(F.col("feed") == "changes").drop("feed", "deleted_at"),
            rows.where(F.col("feed") == "deletes").select(*DELETE_COLUMNS))


def _feeds(spark: SparkSession, changes_path: str, deletes_path: str, files_per_batch: int) -> DataFrame:
    changes = (spark.readStream.schema(SCHEMAS["crm_changes"]).option("maxFilesPerTrigger", files_per_batch)
               .parquet(changes_path))
    deletes = (spark.readStream.schema(SCHEMAS["crm_deletes"]).option("maxFilesPerTrigger", files_per_batch)
               .parquet(deletes_path))
    return _as_rows(changes, deletes)


def run_current_state_stream(spark: SparkSession, changes_path: str, deletes_path: str, table_dir: str,
                             checkpoint: str, files_per_batch: int = 1) -> None:
    """Read both feeds as file streams (``files_per_batch`` files per micro-batch) and merge every
    micro-batch into the log-structured current-state table under ``table_dir``."""
    writer = _feeds(spark, changes_path, deletes_path, files_per_batch).writeStream.foreachBatch(
        batch_writer(f"{table_dir}/log", _events, {"quarantine": _quarantine}))
    run_available(writer, checkpoint)


def read_current_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-state table: the winning event per key over the log, tombstones hidden."""
    state = read_log(spark, f"{table_dir}/log", crm.KEYS, ORDER, VALUES)
    return ch.current_rows(state).select(*crm.CURRENT_COLUMNS)


def run_history_stream(spark: SparkSession, changes_path: str, deletes_path: str, table_dir: str, checkpoint: str,
                       files_per_batch: int = 1) -> None:
    """Read both feeds as file streams and rebuild, for every micro-batch, the versions of the records it
    touches. ``streaming.history.read_history`` gives the table, equal to the batch job's."""
    rows = _feeds(spark, changes_path, deletes_path, files_per_batch)
    writer = rows.writeStream.foreachBatch(history_writer(table_dir, crm.KEYS, lambda events: crm.history(*_split(events))))
    run_available(writer, checkpoint)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/log_quarantine")
