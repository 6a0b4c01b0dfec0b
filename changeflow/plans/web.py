"""Web and app analytics jobs: metric reports, daily presets, restated reports, ad rollups,
approximate active users and event-parameter splitting."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators import reports
from changeflow.operators.changes import latest_per_key
from changeflow.operators.shape import split_properties
from changeflow.sources.landed import read_table
from changeflow.sources.tables import stored

TODAY = date(2025, 4, 30)
RANGE = ("30daysAgo", "today")


def hits(spark: SparkSession, root: str, period: tuple[date, date] | None = None, events: tuple[str, ...] = ()) -> DataFrame:
    """Distinct hits (rows equal in ``hit_id`` are copies) with their UTC event date, of all time and all
    events or of those given. These filters come before copies are removed, so they reach the scan."""
    rows = read_table(spark, root, "web_hits")
    if period:
        first, last = period
        rows = rows.where((F.col("event_time") >= F.lit(first).cast("timestamp"))
                          & (F.col("event_time") < F.lit(last + timedelta(days=1)).cast("timestamp")))
    if events:
        rows = rows.where(F.col("event_name").isin(*events))
    return rows.dropDuplicates(["hit_id"]).withColumn("date", F.to_date("event_time"))


def _range(today: date = TODAY):
    return reports.resolve_date(RANGE[0], today), reports.resolve_date(RANGE[1], today)


def _params(*keys: str) -> list:
    v = F.try_parse_json("event_params")
    return [F.try_variant_get(v, f"$.{k}", "string").alias(k) for k in keys]


def _country():
    return F.coalesce(F.col("country"), F.lit("(not set)")).alias("country")


def web_metric_report(spark: SparkSession, root: str) -> DataFrame:
    """Active users, sessions and events by date and country for mobile, keeping groups with 2+ sessions."""
    start, end = _range()
    return reports.metric_report(
        hits(spark, root, (start, end)), ["date", _country()], ["active_users", "sessions", "event_count"], start, end,
        dimension_filter=F.col("device_category") == "mobile", metric_filter=F.col("sessions") >= 2)


def web_traffic_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Daily active users, sessions and page views by country."""
    start, end = _range()
    return reports.metric_report(hits(spark, root, (start, end)), ["property_id", "date", _country()],
                                 ["active_users", "sessions", "screen_page_views"], start, end)


def web_events_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily event count and active users by event name."""
    start, end = _range()
    return reports.metric_report(hits(spark, root, (start, end)), ["property_id", "date", "event_name"],
                                 ["event_count", "active_users"], start, end)


def web_ecommerce_items(spark: SparkSession, root: str) -> DataFrame:
    """Daily items viewed, added to cart and purchased, and item revenue."""
    start, end = _range()
    rows = (hits(spark, root, (start, end), ("view_item", "add_to_cart", "purchase"))
            .select("*", *_params("item_id", "item_name")).where(F.col("item_id").isNotNull()))
    ev = F.col("event_name")
    return rows.groupBy("property_id", "date", "item_id", "item_name").agg(
        F.count_if(ev == "view_item").alias("items_viewed"),
        F.count_if(ev == "add_to_cart").alias("items_added_to_cart"),
        F.count_if(ev == "purchase").alias("items_purchased"),
        F.coalesce(F.round(F.sum(F.when(ev == "purchase", F.col("revenue").cast("decimal(38,10)"))), 2),
                   F.lit(0)).cast("decimal(20,2)").alias("item_revenue"))


def web_checkout_journey(spark: SparkSession, root: str) -> DataFrame:
    """Daily users and events at each checkout step."""
    start, end = _range()
    steps = hits(spark, root, (start, end), ("begin_checkout", "add_payment_info", "purchase"))
    return reports.metric_report(steps, ["property_id", "date", "event_name"], ["active_users", "event_count"], start, end)


def web_promotions(spark: SparkSession, root: str) -> DataFrame:
    """Daily internal promotion views and clicks by promotion name."""
    start, end = _range()
    rows = (hits(spark, root, (start, end), ("view_promotion", "select_promotion"))
            .select("*", *_params("promotion_name")))
    return rows.groupBy("property_id", "date", "promotion_name").agg(
        F.count_if(F.col("event_name") == "view_promotion").alias("views"),
        F.count_if(F.col("event_name") == "select_promotion").alias("clicks"))


# The remaining daily presets: dimensions beyond property and date, and metrics.
OTHER_PRESETS = {
    "pages": (["page_path", "page_title"], ["screen_page_views", "active_users", "event_count", "engagement_seconds"]),
    "acquisition": (["session_source", "session_medium"], ["sessions", "active_users", "new_users", "purchase_revenue"]),
    "devices": (["device_category", "operating_system"], ["active_users", "sessions", "screen_page_views"]),
    "landing_pages": (["page_path"], ["sessions", "active_users"]),
    "demographics": (["country", "language"], ["active_users", "new_users", "sessions", "purchase_revenue"]),
    "tech": (["browser", "operating_system"], ["active_users", "new_users", "engagement_seconds"]),
    "channel_groups": (["session_medium"], ["sessions", "active_users", "event_count", "purchase_revenue"]),
    "audiences": (["visitor"], ["active_users", "sessions", "views_per_session", "purchase_revenue"]),
    "retention": (["visitor"], ["active_users", "new_users", "engagement_seconds"]),
    "purchase_journey": (["device_category"], ["active_users", "item_viewers", "cart_users", "checkout_users", "purchasers"]),
}


def web_preset_reports_other(spark: SparkSession, root: str) -> DataFrame:
    """Remaining daily presets in one long table: report, its dimensions and its own metrics by name.
    Landing pages count session-start hits; a visitor is new in the first session and returning later.
    Copies of hits are removed once for all reports."""
    start, end = _range()
    v = F.try_parse_json("event_params")
    number = F.try_variant_get(v, "$.ga_session_number", "bigint")
    base = stored(hits(spark, root, (start, end)).select(
        "*", F.try_variant_get(v, "$.engagement_time_msec", "bigint").alias("engagement_time_msec"),
        F.when(number > 1, "returning").when(number == 1, "new").alias("visitor")).drop("event_params"), "web-hits")
    out = None
    for name, (dims, metrics) in OTHER_PRESETS.items():
        rows = base.where(F.col("event_name") == "session_start") if name == "landing_pages" else base
        rep = reports.metric_report(rows, ["property_id", "date", *dims], metrics, start, end)
        named = lambda columns, kind: F.map_from_arrays(F.array(*[F.lit(c) for c in columns]), F.array(*[F.col(c).cast(kind) for c in columns]))
        rep = rep.select(F.lit(name).alias("report"), "property_id", "date", named(dims, "string").alias("dimensions"),
                         named(metrics, "double").alias("metrics"))
        out = rep if out is None else out.unionByName(rep)
    return out


def web_report_restated(spark: SparkSession, root: str, first_run: date = date(2025, 3, 2),
                        last_run: date = date(2025, 5, 6), lookback_days: int = 3) -> DataFrame:
    """Events report after daily runs that each restate the trailing days as late hits land."""
    return reports.restate_report(hits(spark, root), ["date", "event_name"], "date", "ingested_at",
                                  first_run, last_run, lookback_days).select("date", "event_name", "event_count")


def ad_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, clicks and spend per day at account, campaign group, campaign and creative level,
    complete days only."""
    all_hits = read_table(spark, root, "web_hits")
    complete_before = all_hits.select(F.to_date(F.max("ingested_at"))).scalar()
    ads = hits(spark, root, events=("ad_impression", "ad_click")).where(F.col("date") < complete_before)
    pivots = {"ACCOUNT": "ad_account_id", "CAMPAIGN_GROUP": "campaign_group_id", "CAMPAIGN": "campaign_id",
              "CREATIVE": "creative_id"}
    aggs = [F.count_if(F.col("event_name") == "ad_impression").alias("impressions"),
            F.count_if(F.col("event_name") == "ad_click").alias("clicks"),
            (F.sum("cost_micros").cast("decimal(38,6)") / F.lit(1_000_000)).cast("decimal(20,6)").alias("spend")]
    return reports.pivot_rollup(ads, "date", pivots, aggs).select(
        "date", "pivot", "pivot_value", "impressions", "clicks", "spend")


def web_active_users_approx(spark: SparkSession, root: str, rsd: float = 0.004) -> DataFrame:
    """HyperLogLog++ estimate of daily active users per property (0.4% standard error, so within 2% in practice)."""
    rows = read_table(spark, root, "web_hits").withColumn("date", F.to_date("event_time"))
    return rows.groupBy("property_id", "date").agg(
        F.approx_count_distinct("user_pseudo_id", rsd).cast("double").alias("active_users"))


KNOWN_PARAMS = {"engagement_time_msec": "bigint", "ga_session_number": "bigint", "item_id": "string",
                "promotion_name": "string"}


def web_split_params(spark: SparkSession, root: str) -> DataFrame:
    """Known event parameters as typed columns, the rest as a map of JSON text."""
    props = F.try_variant_get(F.try_parse_json("event_params"), "$", "map<string,variant>")
    cols, custom = split_properties(props, KNOWN_PARAMS)
    rows = read_table(spark, root, "web_hits").select("hit_id", "event_params").dropDuplicates(["hit_id"])
    return rows.select("hit_id", *cols, custom.alias("custom_properties"))
