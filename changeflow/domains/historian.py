"""Historian stream-set pages to long time-series rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.json import kind

VALUES_SCHEMA = ["tag_webid", "ts", "value", "good", "questionable", "substituted", "annotated", "units"]


def stream_set_values(pages: DataFrame, body_col: str = "body") -> DataFrame:
    """``{Items: [{WebId, Items: [{Timestamp, Value, Good, ...}]}]}`` pages to one row per point.
    Rows without a tag or a time are dropped; a non-numeric value (a digital state object or text)
    is null; ``good`` defaults to true and the other quality flags to false."""
    body = F.try_parse_json(body_col)
    streams = pages.select(F.explode(F.try_variant_get(body, "$.Items", "array<variant>")).alias("s"))
    points = streams.select(F.try_variant_get("s", "$.WebId", "string").alias("tag_webid"),
                            F.explode(F.try_variant_get("s", "$.Items", "array<variant>")).alias("p"))
    p = F.col("p")
    val = F.try_variant_get(p, "$.Value", "variant")

    def flag(name, default):
        return F.coalesce(F.try_variant_get(p, f"$.{name}", "boolean"), F.lit(default)).alias(name.lower())

    rows = points.select(
        "tag_webid",
        F.try_to_timestamp(F.try_variant_get(p, "$.Timestamp", "string")).alias("ts"),
        F.when(kind(val) == "NUMBER", F.try_variant_get(val, "$", "double")).alias("value"),
        flag("Good", True), flag("Questionable", False), flag("Substituted", False), flag("Annotated", False),
        F.try_variant_get(p, "$.UnitsAbbreviation", "string").alias("units"),
    )
    return rows.where(F.col("tag_webid").isNotNull() & F.col("ts").isNotNull())
