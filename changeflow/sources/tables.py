"""Writing result tables into the shared work folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from changeflow.session import checkpoint_root


def stored(df: DataFrame, name: str, by: str | None = None, target: str | None = None) -> DataFrame:
    """Write ``df`` as a new folder ``<name>-<id>`` and read it back.

    The folder lies below ``target``, or else below the session's shared work folder; nothing there is
    ever replaced. ``by`` gives each value of that column a table folder of its own.
    """
    path = f"{(target or checkpoint_root(df.sparkSession)).rstrip('/')}/{name}-{uuid4().hex}"
    writer = df.write.partitionBy(by) if by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
