"""Joins between related tables: trees, parents and children, details, intervals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_hierarchy(edges: DataFrame, node: str, parent: str, name: str, separator: str = "/") -> DataFrame:
    """Every node reachable from a root (parent null or '') with parent ('' for roots), depth and
    the joined names from the root.

    Each node points to a node above it and holds the names up to there. Each round every node takes over
    the pointer of the node it points to, which doubles the stretch covered, so a tree of depth ``d`` needs
    about ``log2(d)`` joins. Nodes below a missing parent or on a cycle never reach a root and are left out."""
    up = F.nullif(F.col(parent), F.lit(""))
    walk = edges.select(F.col(node).alias("element_webid"), F.coalesce(up, F.lit("")).alias("parent_webid"), up.alias("_up"),
                        up.isNotNull().cast("int").alias("depth"), F.col(name).alias("path")).checkpoint()
    span, nodes = 1, walk.count()
    while span < 2 * nodes and not (going := walk.where("_up is not null")).isEmpty():
        above = walk.select(F.col("element_webid").alias("_up"), F.col("_up").alias("_next"), F.col("depth").alias("_depth"), F.col("path").alias("_path"))
        moved = going.join(above, "_up").select("element_webid", "parent_webid", F.col("_next").alias("_up"), (F.col("depth") + F.col("_depth")).alias("depth"),
                                                F.concat_ws(separator, "_path", "path").alias("path"))
        walk = walk.where("_up is null").union(moved).checkpoint()
        span *= 2
    return walk.where("_up is null").drop("_up")


def attach_details(listing: DataFrame, details: DataFrame, on: Sequence[str]) -> DataFrame:
    """Each listing row with its detail rows; a listing row without details is kept once."""
    return listing.join(details, list(on), "left")


def fan_out(parents: DataFrame, children: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Children carrying their parents' keys; ``left_semi`` restricts to known parents."""
    return children.join(parents, list(on), how)


def inherit_from_parent(child: DataFrame, parent: DataFrame, on: str, cols: Sequence[str]) -> DataFrame:
    """Fill a child's empty columns from its parent (``''`` counts as empty)."""
    p = parent.select(F.col(on).alias("_pk"), *[F.col(c).alias(f"_p_{c}") for c in cols])
    joined = child.join(p, child[on] == p["_pk"], "left")
    for c in cols:
        joined = joined.withColumn(c, F.coalesce(F.nullif(F.col(c), F.lit("")), F.col(f"_p_{c}")))
    return joined.drop("_pk", *[f"_p_{c}" for c in cols])


def junction_table(rows: DataFrame, parent_col: str, child_col: str, id_name: str = "link_id") -> DataFrame:
    """Distinct many-to-many pairs keyed ``{parent}_{child}``."""
    return rows.select(parent_col, child_col).distinct().withColumn(
        id_name, F.concat_ws("_", parent_col, child_col))


def frames_overlapping(frames: DataFrame, frame_id: str, start: str, end: str, first_day: datetime,
                       last_day: datetime) -> DataFrame:
    """Interval join of frames with the UTC days ``[d, d + 1 day)`` from ``first_day`` to ``last_day``:
    each frame is expanded only over the days it can touch, then the overlap predicate is checked."""
    lo, hi = F.lit(first_day).cast("timestamp"), F.lit(last_day).cast("timestamp")
    day_from = F.greatest(F.date_trunc("day", F.col(start)), lo)
    day_to = F.least(F.coalesce(F.date_trunc("day", F.col(end)), hi), hi)
    days = frames.where(day_from <= day_to).select(
        frame_id, start, end, F.explode(F.sequence(day_from, day_to, F.expr("INTERVAL 1 DAY"))).alias("range_start"))
    overlap = (F.col(start) < F.col("range_start") + F.expr("INTERVAL 1 DAY")) & (
        F.col(end).isNull() | (F.col(end) > F.col("range_start")))
    return days.where(overlap).select("range_start", frame_id, F.col(end).isNull().alias("open"))


def frame_elements(frames: DataFrame) -> DataFrame:
    """The primary element of each frame, plus each distinct other referenced element."""
    primary = frames.select("frame_id", "element_webid", F.lit("primary").alias("relation"))
    refs = (frames.select("frame_id", F.col("element_webid").alias("_primary"),
                          F.explode_outer(F.array_distinct("referenced_elements")).alias("element_webid"))
            .where(F.col("element_webid").isNotNull() & (F.col("element_webid") != F.col("_primary")))
            .select("frame_id", "element_webid", F.lit("referenced").alias("relation")))
    return primary.unionByName(refs)


def interval_weighted_average(frames: DataFrame, pieces: DataFrame, key: str) -> DataFrame:
    """Per (frame, key): seconds of held value inside ``[start_time, end_time)`` and its
    time-weighted average. Frames are expanded over their hours and joined to hourly pieces on
    (key, hour), so a long series is never joined whole against a frame."""
    hours = frames.select("frame_id", key, "start_time", "end_time", F.explode(F.sequence(
        F.date_trunc("hour", "start_time"), F.date_trunc("hour", F.col("end_time") - F.expr("INTERVAL 1 MICROSECOND")),
        F.expr("INTERVAL 1 HOUR"))).alias("bucket_start"))
    p = pieces.select(key, "bucket_start", "piece_start", "piece_end", "value")
    joined = hours.join(p, [key, "bucket_start"])
    lo = F.greatest("piece_start", "start_time")
    hi = F.least("piece_end", "end_time")
    secs = (F.unix_micros(hi) - F.unix_micros(lo)) / F.lit(1e6)
    overlap = joined.withColumn("_s", secs).where(F.col("_s") > 0)
    agg = overlap.groupBy("frame_id", key).agg(F.sum("_s").alias("covered_seconds"),
                                              F.sum(F.col("_s") * F.col("value")).alias("_integral"))
    base = frames.select("frame_id", key).distinct()
    return (base.join(agg, ["frame_id", key], "left")
            .select("frame_id", key, F.coalesce("covered_seconds", F.lit(0.0)).alias("covered_seconds"),
                    F.when(F.col("covered_seconds") > 0, F.col("_integral") / F.col("covered_seconds")).alias("average")))
