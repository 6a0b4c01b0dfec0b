"""Time-series operators over long ``(key, ts, value)`` tables.

Every operator is skew-safe: per-key work is either a partially aggregated ``groupBy`` (latest,
summaries, plot buckets) or a window over per-bucket summaries whose size is bounded by the time
span, not by the number of points, so a tag holding a third of all rows still spreads over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.operators.windows import fill_from_neighbours

MICROS = 1_000_000


def _us(c) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def usable_points(values: DataFrame, key: str = "tag_webid", ts: str = "ts") -> DataFrame:
    """Points with a value and good quality, one per key and instant: the latest landed wins
    (then the greatest value)."""
    good = values.where(F.col("value").isNotNull() & F.coalesce(F.col("good"), F.lit(False)))
    return (good.groupBy(key, ts)
            .agg(F.max_by("value", F.struct("ingested_at", "value")).alias("value")))


def latest_point(values: DataFrame, key: str, ts: str, cols: Sequence[str], tiebreak: Sequence[str]) -> DataFrame:
    """One row per key: the point with the greatest ``ts``, then ``tiebreak`` (nulls lowest)."""
    winner = F.max_by(F.struct(ts, *cols), F.struct(ts, *tiebreak))
    return values.groupBy(key).agg(winner.alias("_w")).select(key, "_w.*")


def interpolate_grid(points: DataFrame, key: str, ts: str, value: str, start: datetime, end: datetime,
                     step_seconds: int) -> DataFrame:
    """Linear interpolation on the grid ``start, start + step, ..., end`` for keys with points.

    A point exactly on the grid gives its value; otherwise the last point before and the first after
    are interpolated; null before the first or after the last point. Points are summarised to the
    first and last of each grid cell, so the per-key window sees at most two rows per cell.
    """
    n = int((end - start).total_seconds() // step_seconds)
    step = step_seconds * MICROS
    start_us = F.lit(int(start.timestamp() * MICROS))
    cell = F.floor((_us(ts) - start_us) / F.lit(step)).cast("long")
    pt = F.struct(F.col(ts).alias("t"), F.col(value).alias("v"))
    summary = (points.withColumn("_cell", cell).groupBy(key, "_cell")
               .agg(F.min_by(pt, F.col(ts)).alias("_first"), F.max_by(pt, F.col(ts)).alias("_last"))
               .withColumn("_kind", F.lit(1)))
    grid = (summary.select(key).distinct()
            .select(key, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n).cast("long"))).alias("_cell"))
            .withColumn("_kind", F.lit(0)))
    both = summary.unionByName(grid, allowMissingColumns=True)
    w = Window.partitionBy(key).orderBy("_cell", "_kind")
    prev = F.last("_last", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    back = Window.partitionBy(key).orderBy(F.desc("_cell"), F.desc("_kind"))
    nxt = F.last("_first", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1))
    at = F.timestamp_micros(start_us + F.col("_cell") * F.lit(step))
    probed = both.select(key, "_cell", "_kind", prev.alias("p"), nxt.alias("q")).where(F.col("_kind") == 0)
    probed = probed.withColumn(ts, at)
    value_at = _interpolated(F.col("p"), F.col("q"), F.col(ts), hold_last=False)
    return probed.select(key, ts, value_at.alias(value))


def _interpolated(p: Column, q: Column, t: Column, hold_last: bool) -> Column:
    """Value at ``t`` from the neighbour before (``p``) and the one at or after (``q``)."""
    frac = (_us(t) - _us(p["t"])) / (_us(q["t"]) - _us(p["t"]))
    lin = p["v"] + (q["v"] - p["v"]) * frac
    out = F.when(q.isNotNull() & (q["t"] == t), q["v"]).when(p.isNotNull() & q.isNotNull(), lin)
    if hold_last:
        out = out.when(p.isNotNull() & q.isNull(), p["v"])
    return out


def value_at_time(points: DataFrame, key: str, ts: str, value: str, at: datetime) -> DataFrame:
    """Each key's value at ``at``: exact, else interpolated, else the last value held; null before
    the first point. Two conditional ``max_by``/``min_by`` per key, no window."""
    a = F.lit(at)
    pt = F.struct(F.col(ts).alias("t"), F.col(value).alias("v"))
    agg = points.groupBy(key).agg(
        F.max_by(pt, F.when(F.col(ts) < a, F.col(ts))).alias("p"),
        F.min_by(pt, F.when(F.col(ts) >= a, F.col(ts))).alias("q"),
    )
    return agg.select(key, _interpolated(F.col("p"), F.col("q"), a, hold_last=True).alias(value))


def plot_buckets(points: DataFrame, key: str, ts: str, value: str, start: datetime, end: datetime,
                 intervals: int) -> DataFrame:
    """Minimum and maximum point of each of ``intervals`` equal intervals (ties to the earliest)."""
    width = (end - start).total_seconds() / intervals
    width_us = int(width * MICROS)
    start_us = F.lit(int(start.timestamp() * MICROS))
    i = F.least(F.floor((_us(ts) - start_us) / F.lit(width_us)), F.lit(intervals - 1)).cast("int")
    in_range = points.where((F.col(ts) >= F.lit(start)) & (F.col(ts) <= F.lit(end))).withColumn("interval_no", i)
    pt = F.struct(F.col(ts).alias("ts"), F.col(value).alias("value"))
    earliest = -_us(ts)
    agg = in_range.groupBy(key, "interval_no").agg(
        F.min_by(pt, F.struct(F.col(value), F.col(ts))).alias("mn"),
        F.max_by(pt, F.struct(F.col(value), earliest)).alias("mx"),
    )
    both = F.array(F.struct(F.lit("min").alias("kind"), F.col("mn").alias("p")),
                   F.struct(F.lit("max").alias("kind"), F.col("mx").alias("p")))
    return agg.select(key, "interval_no", F.inline(both)).select(
        key, "interval_no", "kind", F.col("p.ts").alias(ts), F.col("p.value").alias(value))


def event_summary(points: DataFrame, key: str, value: str) -> DataFrame:
    """Total, Average, Minimum, Maximum and Count per key, one row per key and summary type."""
    agg = points.groupBy(key).agg(
        F.sum(value).alias("Total"), F.avg(value).alias("Average"), F.min(value).alias("Minimum"),
        F.max(value).alias("Maximum"), F.count(value).cast("double").alias("Count"))
    return agg.unpivot(key, ["Total", "Average", "Minimum", "Maximum", "Count"], "summary_type", "value")


def held_segments(points: DataFrame, key: str, ts: str, value: str, hold_until: datetime) -> DataFrame:
    """Each point's value held from its ``ts`` until the key's next point (the last until
    ``hold_until``): columns key, value, seg_start, seg_end."""
    with_next = fill_from_neighbours(points, [key], [F.col(ts)], F.date_trunc("hour", F.col(ts)),
                                     F.col(ts), "_next", direction="backward")
    return with_next.select(key, value, F.col(ts).alias("seg_start"),
                            F.coalesce("_next", F.lit(hold_until).cast("timestamp")).alias("seg_end")
                            ).where(F.col("seg_end") > F.col("seg_start"))


def cut_at_hours(segments: DataFrame) -> DataFrame:
    """Split held segments at whole UTC hours: adds bucket_start, piece_start, piece_end."""
    first = F.date_trunc("hour", F.col("seg_start"))
    last = F.date_trunc("hour", F.col("seg_end") - F.expr("INTERVAL 1 MICROSECOND"))
    pieces = segments.withColumn("bucket_start", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))))
    return (pieces.withColumn("piece_start", F.greatest("seg_start", "bucket_start"))
            .withColumn("piece_end", F.least("seg_end", F.col("bucket_start") + F.expr("INTERVAL 1 HOUR"))))


def _seconds(a: Column, b: Column) -> Column:
    return (_us(b) - _us(a)) / F.lit(float(MICROS))


def time_weighted_hourly(points: DataFrame, key: str, ts: str, value: str, hold_until: datetime) -> DataFrame:
    """Hourly time-weighted summaries: covered seconds, value-seconds total, average, min, max."""
    pieces = cut_at_hours(held_segments(points, key, ts, value, hold_until))
    secs = _seconds(F.col("piece_start"), F.col("piece_end"))
    staged = pieces.withColumn("_s", secs).where(F.col("_s") > 0)
    return (staged.groupBy(key, "bucket_start").agg(
        F.sum("_s").alias("covered_seconds"), F.sum(F.col(value) * F.col("_s")).alias("total"),
        F.min(value).alias("minimum"), F.max(value).alias("maximum"))
        .withColumn("average", F.col("total") / F.col("covered_seconds"))
        .select(key, "bucket_start", "covered_seconds", "total", "average", "minimum", "maximum"))


def windowed_average(points: DataFrame, key: str, ts: str, value: str, interval: str = "1 minute") -> DataFrame:
    """Mean and count of points per key and fixed interval."""
    return (points.groupBy(key, F.window(ts, interval).alias("w"))
            .agg(F.avg(value).alias("average"), F.count(F.lit(1)).alias("points"))
            .select(key, F.col("w.start").alias("interval_start"), "average", "points"))


def top_k_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, segment: Column) -> DataFrame:
    """The first ``k`` rows per key in ``order`` with a 1-based ``rank``. A first pass keeps the top
    ``k`` of each (key, segment), so the final per-key window sees at most ``k`` rows per segment."""
    keys = list(keys)
    w1 = Window.partitionBy(*keys, "_seg").orderBy(*order)
    survivors = (df.withColumn("_seg", segment).withColumn("_r", F.row_number().over(w1))
                 .where(F.col("_r") <= k).drop("_r", "_seg"))
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return survivors.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)


def as_of_join(probes: DataFrame, points: DataFrame, key: str, probe_time: str, ts: str,
               tiebreak: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """For each probe, the key's point with the greatest ``ts`` at or before ``probe_time``
    (ties by ``tiebreak``, nulls lowest). Probes and points are ordered together per (key, hour)
    and the last point is carried forward across hours from per-hour summaries."""
    pt_cols = [F.col(c).alias(c) for c in [ts, *cols]]
    p = points.select(key, F.col(ts).alias("_t"), F.lit(0).alias("_kind"),
                      *[F.col(c).alias(f"_o{i}") for i, c in enumerate(tiebreak)],
                      F.struct(*pt_cols).alias("_pt"))
    q = probes.select("*", F.col(probe_time).alias("_t"), F.lit(1).alias("_kind"))
    both = q.unionByName(p, allowMissingColumns=True)
    order = [F.col("_t"), F.col("_kind"), *[F.col(f"_o{i}") for i in range(len(tiebreak))]]  # ascending sorts nulls first
    filled = fill_from_neighbours(both, [key], order, F.date_trunc("hour", F.col("_t")), F.col("_pt"), "_best",
                                  direction="forward", include_current=True)
    out = filled.where(F.col("_kind") == 1).drop("_t", "_kind", "_pt", *[f"_o{i}" for i in range(len(tiebreak))])
    return out.select(*probes.columns, *[F.col(f"_best.{c}").alias(c) for c in [ts, *cols]])
