"""Historian jobs: asset tree, tag catalog, recorded values, interpolation, summaries, as-of and
interval joins over event frames."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.times import resolve_relative
from changeflow.operators import relate, series
from changeflow.operators.shape import map_to_rows
from changeflow.sources.landed import read_table

TAG = "tag_webid"


def _utc(*parts) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


SPAN_START = _utc(2025, 4, 1)
SPAN_END = _utc(2025, 4, 15)


def _values(spark, root):
    return read_table(spark, root, "tag_values")


def _usable(spark, root):
    return series.usable_points(_values(spark, root))


def asset_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Every element reachable from a root with its parent, depth and name path."""
    return relate.flatten_hierarchy(read_table(spark, root, "asset_elements"), "element_webid", "parent_webid", "name")


def asset_downtime(spark: SparkSession, root: str, start: datetime = SPAN_START, end: datetime = SPAN_END) -> DataFrame:
    """How long each asset, and everything below it, was down between ``start`` and ``end``.

    Overlapping outages count once. Outages are cut at full hours and merged hour by hour, so the root of a
    large plant, which has the outages of all its elements, isn't the work of one task."""
    elements = read_table(spark, root, "asset_elements")
    below = relate.flatten_hierarchy(elements, "element_webid", "parent_webid", "element_webid", separator="\x1f").select(
        "element_webid", F.split("path", "\x1f").alias("above"))
    begin, finish = F.greatest("start_time", F.lit(start)), F.least(F.coalesce("end_time", F.lit(end)), F.lit(end))
    outages = read_table(spark, root, "event_frames").where("template_name = 'Downtime'").select(
        "element_webid", F.unix_micros(begin).alias("begin"), F.unix_micros(finish).alias("finish")).where("begin < finish")
    # An outage counts for its own element and, with it, for each one above.
    spans = outages.join(below, "element_webid").select(
        "begin", "finish", F.explode(F.transform("above", lambda a: F.struct(a.alias("id"), (a == F.col("element_webid")).alias("own")))).alias("at"))
    counts = spans.groupBy(F.col("at.id").alias("element_webid")).agg(F.count("*").alias("outages"))
    both = spans.select("begin", "finish", "at.id", F.explode(F.when(F.col("at.own"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))).alias("own"))
    hour = 3_600_000_000
    cut = both.withColumn("hour", F.explode(F.sequence(F.floor(F.col("begin") / hour), F.floor((F.col("finish") - 1) / hour)))).select(
        "id", "own", "hour", F.greatest("begin", F.col("hour") * hour).alias("begin"), F.least("finish", (F.col("hour") + 1) * hour).alias("finish")).distinct()
    before = Window.partitionBy("id", "own", "hour").orderBy("begin", "finish").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("finish") - F.greatest("begin", F.coalesce(F.max("finish").over(before), F.lit(0))))
    seconds = cut.withColumn("new", new).groupBy(F.col("id").alias("element_webid")).agg(
        (F.sum(F.when(F.col("own"), F.col("new"))) / 1e6).alias("own"), (F.sum(F.when(~F.col("own"), F.col("new"))) / 1e6).alias("total"))
    return (elements.select("element_webid", "name").join(below.select("element_webid"), "element_webid").join(counts, "element_webid", "left")
            .join(seconds, "element_webid", "left").select("element_webid", "name", F.coalesce("outages", F.lit(0)).alias("outages"),
                                                           F.coalesce("own", F.lit(0.0)).alias("own_seconds"), F.coalesce("total", F.lit(0.0)).alias("total_seconds")))


def element_tag_details(spark: SparkSession, root: str) -> DataFrame:
    """Tag details on each asset element; elements without tags keep one row."""
    elements = read_table(spark, root, "asset_elements").select("element_webid", F.col("name").alias("element_name"))
    tags = read_table(spark, root, "tag_points").select("element_webid", TAG, F.col("name").alias("tag_name"), "units")
    return relate.attach_details(elements, tags, ["element_webid"]).select(
        "element_webid", "element_name", TAG, "tag_name", "units")


def _frame_probes(spark, root):
    frames = read_table(spark, root, "event_frames")
    tags = read_table(spark, root, "tag_points").select(TAG, "element_webid")
    return frames, frames.join(tags, "element_webid")


def tag_value_at_frame_start(spark: SparkSession, root: str) -> DataFrame:
    """As-of join: each tag's recorded point at or before the start of every frame on its element."""
    _, probes = _frame_probes(spark, root)
    probes = probes.select("frame_id", TAG, F.col("start_time").alias("query_time"))
    points = _values(spark, root).dropDuplicates()
    return series.as_of_join(probes, points, TAG, "query_time", "ts", ["ingested_at", "value"], ["value"]).select(
        "frame_id", TAG, "query_time", "ts", "value")


def frames_overlapping_days(spark: SparkSession, root: str, first_day: datetime = SPAN_START,
                            last_day: datetime = _utc(2025, 4, 14)) -> DataFrame:
    """Frames active on each UTC day of the range; an open frame is still active."""
    frames = read_table(spark, root, "event_frames")
    return relate.frames_overlapping(frames, "frame_id", "start_time", "end_time", first_day, last_day)


def frame_elements(spark: SparkSession, root: str) -> DataFrame:
    """The primary element of each frame plus every other referenced element."""
    return relate.frame_elements(read_table(spark, root, "event_frames"))


def frame_tag_averages(spark: SparkSession, root: str) -> DataFrame:
    """Time-weighted average of each tag on a closed frame's element over the frame."""
    frames, probes = _frame_probes(spark, root)
    closed = probes.where(F.col("end_time").isNotNull() & (F.col("end_time") > F.col("start_time")))
    pieces = series.cut_at_hours(series.held_segments(_usable(spark, root), TAG, "ts", "value", SPAN_END))
    return relate.interval_weighted_average(closed, pieces, TAG)


def tag_link_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each tag's link map as (entity_type, id, rel, href), null links skipped."""
    tags = read_table(spark, root, "tag_points")
    links = F.try_variant_get(F.try_parse_json("links"), "$", "map<string,string>")
    return map_to_rows(tags, TAG, links, "point")


def tag_daily_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per tag and UTC day: rows, repeats, null values, bad quality and late landings."""
    values = _values(spark, root)
    cols = values.columns
    grouped = values.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    late = F.col("ingested_at") > F.col("ts") + F.expr("INTERVAL 1 DAY")
    per_day = grouped.groupBy(TAG, F.to_date("ts").alias("day")).agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("null_values"),
        F.sum(F.when(~F.coalesce(F.col("good"), F.lit(False)), F.col("_n")).otherwise(0)).alias("not_good"),
        F.sum(F.when(late, F.col("_n")).otherwise(0)).alias("late"),
    )
    return per_day.select(TAG, "day", "rows", (F.col("rows") - F.col("_distinct")).alias("repeats"),
                          F.col("null_values").cast("bigint"), F.col("not_good").cast("bigint"),
                          F.col("late").cast("bigint"))


def tag_recorded_values(spark: SparkSession, root: str, start: datetime = _utc(2025, 4, 3),
                        end: datetime = _utc(2025, 4, 4), max_count: int = 100) -> DataFrame:
    """Stored points of each tag in ``[start, end]``, in time order, the first ``max_count``."""
    points = _values(spark, root).dropDuplicates().where(F.col("ts").between(F.lit(start), F.lit(end)))
    order = [F.col("ts"), F.col("ingested_at"), F.col("value").asc_nulls_first()]
    ranked = series.top_k_per_key(points, [TAG], order, max_count, F.date_trunc("hour", "ts"))
    return ranked.select(TAG, F.col("rank").cast("int"), "ts", "value", "good")


def tag_interpolated(spark: SparkSession, root: str, step_seconds: int = 3600) -> DataFrame:
    """Values of each tag on an hourly grid by linear interpolation, null outside the data."""
    return series.interpolate_grid(_usable(spark, root), TAG, "ts", "value", SPAN_START, SPAN_END, step_seconds)


def tag_plot_values(spark: SparkSession, root: str, intervals: int = 300) -> DataFrame:
    """Minimum and maximum point of each of ``intervals`` equal intervals, per tag."""
    return series.plot_buckets(_usable(spark, root), TAG, "ts", "value", SPAN_START, SPAN_END, intervals)


def tag_latest_values(spark: SparkSession, root: str) -> DataFrame:
    """The last recorded point of each tag, of any quality."""
    return series.latest_point(_values(spark, root), TAG, "ts", ["value", "good", "units"], ["ingested_at", "value"])


def tag_value_at_time(spark: SparkSession, root: str, at: datetime = _utc(2025, 4, 10, 12)) -> DataFrame:
    """Each tag's value at ``at``: interpolated, or the last value held after the data ends."""
    return series.value_at_time(_usable(spark, root), TAG, "ts", "value", at)


def tag_summary(spark: SparkSession, root: str) -> DataFrame:
    """Event-weighted Total, Average, Minimum, Maximum and Count per tag over the span."""
    pts = _usable(spark, root).where(F.col("ts").between(F.lit(SPAN_START), F.lit(SPAN_END)))
    return series.event_summary(pts, TAG, "value")


def tag_time_weighted_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly time-weighted summaries: each value held until the next point, cut at hour edges."""
    return series.time_weighted_hourly(_usable(spark, root), TAG, "ts", "value", SPAN_END)


def tag_minute_average(spark: SparkSession, root: str) -> DataFrame:
    """Average of each tag's usable points per UTC minute."""
    good = _values(spark, root).dropDuplicates().where(F.col("value").isNotNull() & F.coalesce(F.col("good"), F.lit(False)))
    return series.windowed_average(good, TAG, "ts", "value", "1 minute")


def point_type_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Tags counted by the first word of their descriptor and their units, largest first."""
    tags = read_table(spark, root, "tag_points")
    word = F.regexp_extract(F.trim(F.col("descriptor")), r"^(\S+)", 1)
    point_class = F.when(F.col("descriptor").isNull() | (F.trim(F.col("descriptor")) == ""), "Unknown").otherwise(word)
    return (tags.groupBy(point_class.alias("point_class"), "units").agg(F.count(F.lit(1)).alias("tags"))
            .orderBy(F.desc("tags"), F.asc_nulls_last("point_class"), F.asc_nulls_last("units")))


def like_pattern(glob: str) -> str:
    """A '*' wildcard pattern as a SQL LIKE pattern."""
    escaped = glob.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return escaped.replace("*", "%")


def tag_filter_by_options(spark: SparkSession, root: str, options: dict | None = None) -> DataFrame:
    """Equality, id-list and name-pattern table options applied to the tag list."""
    opts = options or {"point_type": "Float32", "units": ["bar", "degC", "kW", "%"], "name_pattern": "*A*.PV"}
    tags = read_table(spark, root, "tag_points")
    cond = (F.col("point_type") == opts["point_type"]) & F.col("units").isin(*opts["units"]) \
        & F.col("name").like(like_pattern(opts["name_pattern"]))
    return tags.where(F.coalesce(cond, F.lit(False))).select(TAG, "name", "units")


def resolve_tag_ranges(spark: SparkSession, root: str, now: datetime = SPAN_END) -> DataFrame:
    """Configured read ranges resolved to UTC instants; start is relative to end."""
    tags = read_table(spark, root, "tag_points")
    end = resolve_relative(F.coalesce(F.col("range_end"), F.lit("*")), F.lit(now))
    staged = tags.select(TAG, "range_start", end.alias("end_time"))
    start = F.when(F.col("range_start").isNull(), F.col("end_time") - F.expr("INTERVAL 60 MINUTES")).otherwise(
        resolve_relative(F.col("range_start"), F.col("end_time")))
    return staged.select(TAG, start.alias("start_time"), "end_time")
