"""Historian streams: the current-value table kept up to date per micro-batch, and the append-only
landing of every value with lineage columns."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators.changes import latest_per_key
from changeflow.operators.series import latest_point
from changeflow.sources.landed import SCHEMAS
from changeflow.streaming.merge import run_available

LATEST_COLS = ["value", "good", "units"]


def run_latest_stream(spark: SparkSession, values_path: str, table_dir: str, checkpoint: str,
                      files_per_batch: int = 1) -> None:
    """Keep the current value of every tag. Spark holds the newest point of each tag in the stream's state,
    so a late row with an older ``ts`` changes nothing, and each micro-batch writes only the tags that it
    changed. At the end of a run the current table is written as one folder, from which reads begin."""
    values = (spark.readStream.schema(SCHEMAS["tag_values"]).option("maxFilesPerTrigger", files_per_batch)
              .parquet(values_path))
    latest = latest_point(values, "tag_webid", "ts", LATEST_COLS, ["ingested_at", "value"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/changed/batch_id={batch_id}")

    run_available(latest.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    last = spark.read.parquet(f"{table_dir}/changed").agg(F.max("batch_id")).first()[0]
    if last is not None:
        _latest(spark, table_dir).write.mode("overwrite").parquet(f"{table_dir}/whole/until={last}")


def _latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The last written table, with the tags that batches have changed since."""
    schema = "tag_webid string, ts timestamp, value double, good boolean, units string"
    changed = spark.read.schema(f"{schema}, batch_id long").parquet(f"{table_dir}/changed")
    try:
        whole = spark.read.schema(f"{schema}, until long").parquet(f"{table_dir}/whole")
    except AnalysisException:  # before the end of the first run
        whole = spark.createDataFrame([], f"{schema}, until long")
    until = whole.agg(F.coalesce(F.max("until"), F.lit(-1))).first()[0]
    rows = whole.where(F.col("until") == until).withColumnRenamed("until", "batch_id").union(changed.where(F.col("batch_id") > until))
    return latest_per_key(rows, ["tag_webid"], ["batch_id"], ["ts", *LATEST_COLS])


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    return _latest(spark, table_dir).select("tag_webid", "ts", *LATEST_COLS)


def run_append_stream(spark: SparkSession, values_path: str, table_dir: str, checkpoint: str,
                      connection_name: str = "historian", source_table: str = "tag_values",
                      files_per_batch: int = 1) -> None:
    """Append every landed row, repeats included, with source table, connection and load time.
    The Parquet file sink commits each batch once, so a restart neither loses nor repeats rows."""
    load_time = datetime.now(timezone.utc).replace(microsecond=0)
    values = (spark.readStream.schema(SCHEMAS["tag_values"]).option("maxFilesPerTrigger", files_per_batch)
              .parquet(values_path))
    tagged = values.withColumns({"source_table": F.lit(source_table), "connection_name": F.lit(connection_name),
                                 "load_time": F.lit(load_time).cast("timestamp")})
    run_available(tagged.writeStream.format("parquet").option("path", table_dir).outputMode("append"), checkpoint)


def read_appended(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir)
