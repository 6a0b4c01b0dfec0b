"""Report aggregations: metric reports with pre- and post-grouping filters, preset reports,
restated trailing days, multi-level ad rollups, catalog counts."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def resolve_date(expr: str, today: date) -> date:
    """'today', 'yesterday', 'NdaysAgo' or ISO 'YYYY-MM-DD'."""
    if expr == "today":
        return today
    if expr == "yesterday":
        return today - timedelta(days=1)
    m = re.fullmatch(r"(\d+)daysAgo", expr)
    if m:
        return today - timedelta(days=int(m.group(1)))
    return date.fromisoformat(expr)


# Metric definitions over hit rows: name -> aggregate Column.
METRICS = {
    "active_users": lambda: F.count_distinct("user_pseudo_id"),
    "sessions": lambda: F.count_distinct("session_id"),
    "event_count": lambda: F.count(F.lit(1)),
    "screen_page_views": lambda: F.count_if(F.col("event_name") == "page_view"),
    "purchase_revenue": lambda: F.coalesce(F.round(F.sum(F.when(F.col("event_name") == "purchase", F.col("revenue"))
                                                          .cast("decimal(38,6)")), 2), F.lit(0)).cast("decimal(20,2)"),
    "engaged_sessions": lambda: F.count_distinct(F.when(F.col("event_name") == "user_engagement", F.col("session_id"))),
    "new_users": lambda: F.count_distinct(F.when(F.col("event_name") == "first_visit", F.col("user_pseudo_id"))),
    "engagement_seconds": lambda: F.coalesce(F.sum("engagement_time_msec") / 1000, F.lit(0.0)),
    "views_per_session": lambda: F.try_divide(F.count_if(F.col("event_name") == "page_view"), F.count_distinct("session_id")),
    "item_viewers": lambda: _users_with("view_item"),
    "cart_users": lambda: _users_with("add_to_cart"),
    "checkout_users": lambda: _users_with("begin_checkout"),
    "purchasers": lambda: _users_with("purchase"),
}


def _users_with(event: str) -> Column:
    return F.count_distinct(F.when(F.col("event_name") == event, F.col("user_pseudo_id")))


def metric_report(hits: DataFrame, dimensions: Sequence[str | Column], metrics: Sequence[str], start: date, end: date,
                  date_col: str = "date", dimension_filter: Column | None = None,
                  metric_filter: Column | None = None) -> DataFrame:
    """Metrics by dimensions over ``[start, end]``: the dimension filter applies before grouping,
    the metric filter after. Exact distinct counts; rates would be ratios of sums."""
    rows = hits.where(F.col(date_col).between(F.lit(start), F.lit(end)))
    if dimension_filter is not None:
        rows = rows.where(dimension_filter)
    out = rows.groupBy(*dimensions).agg(*[METRICS[m]().alias(m) for m in metrics])
    if metric_filter is not None:
        out = out.where(metric_filter)
    return out


def restate_report(hits: DataFrame, keys: Sequence[str], date_col: str, landed_col: str, first_run: date,
                   last_run: date, lookback_days: int = 3) -> DataFrame:
    """Daily runs at each midnight ``R`` recompute days ``R - lookback .. R - 1`` from the hits landed
    before ``R`` and upsert them by ``keys`` (which include the date), the run number breaking ties.
    Each hit joins the at most ``lookback`` runs that cover its day and can see it, so all runs are
    computed in one aggregation; the upsert keeps the latest run per key."""
    runs = F.filter(
        F.transform(F.sequence(F.lit(1), F.lit(lookback_days)), lambda k: F.date_add(F.col(date_col), k)),
        lambda r: (r >= F.lit(first_run)) & (r <= F.lit(last_run))
        & (F.col(landed_col) < F.to_timestamp(r)))
    per_run = (hits.select(*keys, F.explode(runs).alias("run"))
               .groupBy("run", *keys).agg(F.count(F.lit(1)).alias("event_count")))
    return per_run.groupBy(*keys).agg(F.max_by("event_count", "run").alias("event_count"))


def pivot_rollup(rows: DataFrame, date_col: str, pivots: dict[str, str], aggs: Sequence[Column]) -> DataFrame:
    """The same aggregates at several pivot levels: each row is fanned out once per level
    (``pivot``, ``pivot_value``) and grouped once, one shuffle for all levels."""
    fan = F.array(*[F.struct(F.lit(p).alias("pivot"), F.col(c).alias("pivot_value")) for p, c in pivots.items()])
    return rows.select("*", F.inline(fan)).groupBy(date_col, "pivot", "pivot_value").agg(*aggs)
