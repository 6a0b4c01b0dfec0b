"""Streaming a table by its source's own offsets into an append-only table."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import checkpoint_root
from changeflow.sources.connector import register
from changeflow.streaming.merge import run_available


def deliver(spark: SparkSession, options: dict[str, str], schema: str, table_dir: str, checkpoint: str) -> None:
    """Append all rows past the offset saved in ``checkpoint`` to ``table_dir``. Spark saves the new offset
    once they are written, and its file sink counts a step that is run again only once."""
    register(spark)
    rows = spark.readStream.format("changeflow").schema(schema).options(**options).load()
    run_available(rows.writeStream.format("parquet").option("path", table_dir), checkpoint)


def source_offset_stream(spark: SparkSession, root: str, until: str = "2025-04-01T00:00:00+00:00") -> DataFrame:
    """Web hits streamed by their landing time: rows and hits per property and day.

    The stream stops after the hits that landed ``until`` then, and goes on from its saved offset."""
    work = f"{checkpoint_root(spark)}/web-hits-{uuid4().hex}"
    schema = "property_id string, hit_id long, ingested_at timestamp"
    options = {"path": root, "table": "web_hits", "cursor": "ingested_at", "rows": "100000"}
    for stop in ({"until": until}, {}):
        deliver(spark, options | stop, schema, f"{work}/rows", f"{work}/checkpoint")
    return spark.read.schema(schema).parquet(f"{work}/rows").groupBy("property_id", F.to_date("ingested_at").alias("landed_date")).agg(
        F.count("*").alias("row_count"), F.countDistinct("hit_id").alias("hit_count"), F.max("ingested_at").alias("last_ingested_at"))
