"""Source loads from made-up API pages."""

import datetime as dt
import json
from uuid import uuid4

import pytest

from changeflow.plans import vendors
from changeflow.sources.landed import SCHEMAS

RUNS = [dt.datetime(2025, 3, 1, 3), dt.datetime(2025, 3, 16, 3)]


@pytest.fixture
def landed(spark, tmp_path):
    """Writes made-up pages ``(source, resource, scope, run, status, body)`` and returns their folder."""
    def write(pages):
        rows = [(n, source, resource, scope, "https://api.example.com", RUNS[run], RUNS[run] + dt.timedelta(seconds=n), status,
                 body if isinstance(body, str) or body is None else json.dumps(body))
                for n, (source, resource, scope, run, status, body) in enumerate(pages)]
        root = f"{tmp_path}/{uuid4().hex}"
        spark.createDataFrame(rows, SCHEMAS["api_pages"]).write.parquet(f"{root}/api_pages.parquet")
        return root
    return write


def report(rows, dims=("date", "country"), kind="TYPE_INTEGER"):
    return {"dimensionHeaders": [{"name": d} for d in dims], "metricHeaders": [{"name": "users", "type": kind}],
            "rows": [{"dimensionValues": [{"value": v} for v in d], "metricValues": [{"value": m}]} for d, m in rows]}


def test_report_pages(spark, landed):
    root = landed([
        ("web_reports", "daily", "p1", 0, 200, report([(("20250301", "DE"), "5"), (("20250302", "DE"), "6")])),
        ("web_reports", "daily", "p1", 1, 500, None),
        ("web_reports", "daily", "p1", 1, 200, '{"dimensionHeaders":[{"na'),
        ("web_reports", "daily", "p1", 1, 200, report([(("20250302", "DE"), "7.5"), (("20250303", "a|b"), "")])),
        ("web_reports", "total", "p1", 0, 200, report([(("DE",), "1.5"), (("FR",), "x")], ("country",), "TYPE_FLOAT")),
        ("web_reports", "total", "p1", 1, 200, report([(("DE",), "2.5")], ("country",), "TYPE_FLOAT"))])
    got = {(r.report, r.dimensions): (r.date, r.metrics) for r in vendors.web_report_pages_load(spark, root).collect()}
    day = lambda n: dt.date(2025, 3, n)
    assert got == {("daily", "2025-03-01|DE"): (day(1), {"users": 5.0}), ("daily", "2025-03-02|DE"): (day(2), {"users": None}),
                   ("daily", "2025-03-03|a|b"): (day(3), {"users": None}), ("total", "DE"): (None, {"users": 2.5})}


HEADER = "﻿Event Time,Event Name,Event Revenue USD,Attribution ID,Media Source,Cost Value\r\n"


def test_install_revenue(spark, landed):
    installs = HEADER + '2025-03-01 10:00:00,install,,a,"net ""A"",\r\nx",1.5\r\n2025-03-01 11:00:00,install,,b,,\r\n'
    organic = HEADER + "2025-03-01 10:00:00,install,,a,,\r\n2025-03-02 00:00:00,install,,c,,\r\n"
    # The purchase of "a" on the 8th comes exactly seven days after its install; "d" was never installed.
    events = HEADER + ("2025-03-01 10:00:00,purchase,2,a,,\r\n2025-03-08 10:00:00,purchase,50,a,,\r\n"
                       "2025-03-03 10:00:00,purchase,9,d,,\r\n2025-03-02 00:00:01,purchase,,c,,\r\n")
    revised = HEADER + "2025-03-01 10:00:00,purchase,3,a,,\r\n"
    source = "mobile_attribution"
    root = landed([(source, "installs_report", "app", 0, 200, installs), (source, "organic_installs_report", "app", 0, 200, organic),
                   (source, "in_app_events_report", "app", 0, 200, events), (source, "in_app_events_report", "app", 1, 200, revised)])
    got = {tuple(r) for r in vendors.install_revenue_by_source(spark, root).collect()}
    assert got == {(dt.date(2025, 3, 1), False, 'net "A",\r\nx', 1, 1.5, 1, 3.0), (dt.date(2025, 3, 1), False, None, 1, 0.0, 0, 0.0),
                   (dt.date(2025, 3, 2), True, None, 1, 0.0, 1, 0.0)}


def test_apps_of_the_last_run_are_loaded_with_their_reports(spark, landed):
    source = "mobile_attribution"
    app = lambda name, title: {"id": name, "type": "app", "attributes": {"name": title, "platform": "ios"}}
    root = landed([(source, "apps", None, 0, 200, {"data": [app("a", "Old"), app("gone", "Gone")]}), (source, "apps", None, 1, 500, None),
                   (source, "apps", None, 1, 200, {"data": [app("a", "New"), app("b", "B"), {"type": "app"}]}),
                   (source, "installs_report", "a", 0, 200, HEADER + "2025-03-01 10:00:00,install,,x,,\r\n")])
    got = {(r.table_name, r.app_id, r.app_name, r.app_platform, r.attribution_id) for r in vendors.mobile_attribution_load(spark, root).collect()}
    assert got == {("apps", "a", "New", "ios", None), ("apps", "b", "B", "ios", None), ("installs_report", "a", None, None, "x")}


def test_incremental_and_full_tables(spark, landed):
    ads = "marketplace_ads"
    root = landed([
        (ads, "portfolios", "1", 0, 200, {"portfolios": [{"portfolioId": 1, "name": "old", "lastUpdatedDate": 1000}, {"portfolioId": 2, "name": "b", "lastUpdatedDate": 1000}]}),
        (ads, "portfolios", "1", 1, 200, {"portfolios": [{"portfolioId": 1, "name": "new", "lastUpdatedDate": 2000}]}),
        (ads, "stores", "1", 0, 200, [{"storeId": 7, "name": "gone"}]), (ads, "stores", "1", 1, 200, []),
        (ads, "stores", "2", 0, 200, [{"storeId": 8, "name": "kept"}]), (ads, "stores", "2", 1, 429, None)])
    got = {(r.table_name, r.profile_id, r.record_id, r.name) for r in vendors.marketplace_ads_load(spark, root).collect()}
    assert got == {("portfolios", "1", "1", "new"), ("portfolios", "1", "2", "b"), ("stores", "2", "8", "kept")}


def test_module_deletes_and_attachments(spark, landed):
    crm = "crm_modules"
    at = lambda n: f"2025-03-0{n}T00:00:00Z"
    root = landed([
        (crm, "modules", None, 0, 200, {"modules": [{"api_name": "Leads", "api_supported": True}, {"api_name": "Attachments", "api_supported": True},
                                                   {"api_name": "Hidden", "api_supported": False}]}),
        (crm, "records", "Leads", 0, 200, {"data": [{"id": "1", "Modified_Time": at(1)}, {"id": "2", "Modified_Time": at(5)}]}),
        (crm, "records", "Hidden", 0, 200, {"data": [{"id": "9", "Modified_Time": at(1)}]}),
        (crm, "deleted", "Leads", 0, 200, {"data": [{"id": "1", "deleted_time": at(2)}, {"id": "2", "deleted_time": at(2)}]}),
        (crm, "related", "Leads_Deals/3", 0, 200, {"data": [{"id": "7"}]}), (crm, "related", None, 0, 200, {"data": [{"id": "8"}]}),
        (crm, "records", "Attachments", 0, 200, {"data": [{"id": "5", "Name": "a"}]}),
        (crm, "records", "Attachments", 1, 200, {"data": [{"id": "6", "Name": "b"}]})])
    got = {(r.table_name, r.record_id) for r in vendors.crm_modules_load(spark, root).collect()}
    assert got == {("Leads", "2"), ("Attachments", "5"), ("Attachments", "6"), ("Leads_Deals", "7"), ("related", "8")}
