"""Preset reports over hits made up for the test."""

import datetime as dt

from changeflow.plans import web
from changeflow.sources.landed import SCHEMAS


def test_presets_have_their_own_metrics(spark, tmp_path):
    names = [c.strip().split(" ")[0] for c in SCHEMAS["web_hits"].split(",")]

    def hit(hit_id, event, user, session, number, revenue=None, day=10):
        at = dt.datetime(2025, 4, day, 23, 59)
        known = {"hit_id": hit_id, "property_id": "p", "event_time": at, "ingested_at": at, "event_name": event, "user_pseudo_id": user,
                 "session_id": session, "device_category": "mobile", "revenue": revenue,
                 "event_params": f'{{"ga_session_number": {number}, "engagement_time_msec": 1500}}'}
        return tuple(known.get(n) for n in names)

    rows = [hit(1, "first_visit", "a", 1, 1), hit(2, "view_item", "a", 1, 1), hit(3, "purchase", "b", 2, 4, 9.5), hit(3, "purchase", "b", 2, 4, 9.5),
            hit(4, "page_view", "b", 2, 4), (hit(5, "page_view", "c", 3, 1)[:2] + (dt.datetime(2024, 1, 1),) + hit(5, "page_view", "c", 3, 1)[3:])]
    spark.createDataFrame(rows, SCHEMAS["web_hits"]).write.parquet(f"{tmp_path}/web_hits.parquet")
    got = {(r.report, *r.dimensions.values()): r.metrics for r in web.web_preset_reports_other(spark, str(tmp_path)).collect()}
    assert got["retention", "new"] == {"active_users": 1, "new_users": 1, "engagement_seconds": 3.0}
    assert got["audiences", "returning"] == {"active_users": 1, "sessions": 1, "views_per_session": 1.0, "purchase_revenue": 9.5}
    assert got["purchase_journey", "mobile"] == {"active_users": 2, "item_viewers": 1, "cart_users": 0, "checkout_users": 0, "purchasers": 1}


def test_filters_reach_the_scan(spark, sf001):
    plan = web.web_checkout_journey(spark, sf001)._jdf.queryExecution().toString()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and all("event_time" in line and "event_name" in line for line in pushed)
