"""Declarative loading of landed pages and export readers, on small pages built here."""

import json

import pytest
from pyspark.sql import functions as F

from changeflow.sources.catalogs import TableDescriptor, load_table


def _pages(spark, table, pages):
    return spark.createDataFrame([(table, i, json.dumps({"items": p})) for i, p in enumerate(pages)],
                                 "table string, page_no int, body string")


DESC = {"id": (["$.id"], "string"), "v": (["$.v", "$.value"], "string"),
        "updated_at": (["$.updated_at"], "timestamp"), "deleted": (["$.deleted"], "boolean")}


def test_cdc_keeps_latest_and_applies_deletes(spark):
    pages = _pages(spark, "t", [
        [{"id": "a", "v": "1", "updated_at": "2025-01-01T00:00:00Z"},
         {"id": "b", "value": "x", "updated_at": "2025-01-01T00:00:00Z"}],
        [{"id": "a", "v": "2", "updated_at": "2025-01-02T00:00:00Z"},
         {"id": "b", "deleted": True, "updated_at": "2025-01-03T00:00:00Z"},
         {"id": "a", "v": "old", "updated_at": "2024-12-01T00:00:00Z"}]])
    desc = TableDescriptor("t", "$.items", DESC, ["id"], "updated_at", "cdc_with_deletes", "deleted")
    rows = load_table(pages, desc, "c").select("id", "v").collect()
    assert [tuple(r) for r in rows] == [("a", "2")]
    upserts = TableDescriptor("t", "$.items", DESC, ["id"], "updated_at", "cdc")
    got = sorted(tuple(r) for r in load_table(pages, upserts, "c").select("id", "v").collect())
    assert got == [("a", "2"), ("b", None)]


def test_append_keeps_every_record(spark):
    pages = _pages(spark, "t", [[{"id": "a"}, {"id": "a"}], [], [{"id": "b"}]])
    desc = TableDescriptor("t", "$.items", DESC, [], None, "append")
    assert load_table(pages, desc, "c").count() == 3


def test_time_steps_reach_every_record(spark):
    from changeflow.sources.fetch import fetch_pages
    times = {"a": [1, 2, 2, 3, 4, 4, 5, 7, 7], "b": [3], "c": [], "d": [1, 2, 2, 2, 2]}

    def fetch(url):
        scope, start = url.split("?start_time=")
        found = [{"id": i, "updated_at": t} for i, t in enumerate(times[scope]) if t >= int(start)]
        return 200, {}, json.dumps({"results": found[:3]})

    def ids(*scopes):
        requests = spark.createDataFrame([(s, f"{s}?start_time=0") for s in scopes], "scope string, url string")
        pages = fetch_pages(requests, fetch, "time_step", {"page_size": 3}).collect()
        return {s: sorted({r["id"] for p in pages if p.scope == s for r in json.loads(p.body)["results"]}) for s in scopes}

    assert ids("a", "b", "c") == {s: list(range(len(times[s]))) for s in "abc"}
    with pytest.raises(Exception, match="names itself as the next page"):  # more records of one time than a page holds
        ids("d")


def test_retry_after_takes_seconds_or_a_date():
    from datetime import datetime, timezone

    from changeflow.sources.fetch import retry_after
    now = datetime(2025, 3, 1, 12, 0, 0, tzinfo=timezone.utc)
    assert [retry_after(v, now) for v in ("3", "Sat, 01 Mar 2025 12:00:30 GMT", "Sat, 01 Mar 2025 11:00:00 GMT", "soon", None)] == [3.0, 30.0, 0.0, None, None]
