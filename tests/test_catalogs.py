"""Each way of loading a source's table, on small built pages."""

import json

from changeflow.sources.catalogs import CODE_HOST_TABLES, HELPDESK_TABLES, MAILBOX_TABLES, SURVEY_PLATFORM_TABLES, load_table


def load(spark, tables, name, *pages):
    body = spark.createDataFrame([(name, n, json.dumps(p)) for n, p in enumerate(pages)], "`table` string, page_no int, body string")
    return load_table(body, tables[name], "test").drop("raw_json", "_source_table", "_connection_name")


def test_reviews_are_appended(spark):
    review = {"id": 1, "user": {"login": "ann"}, "state": "APPROVED", "submitted_at": "2025-03-01T00:00:00Z"}
    got = load(spark, CODE_HOST_TABLES, "reviews", {"items": [review, review]}, {"items": []}, {"items": [review | {"state": "DISMISSED"}]})
    assert sorted((r["id"], r["user_login"], r["state"]) for r in got.collect()) == [("1", "ann", "APPROVED")] * 2 + [("1", "ann", "DISMISSED")]


def test_comments_keep_their_latest_version(spark):
    comment = lambda body, hour: {"id": 7, "ticket_id": 3, "body": body, "created_at": f"2025-03-01T0{hour}:00:00Z"}
    got = load(spark, HELPDESK_TABLES, "ticket_comments", {"comments": [comment("new", 5)]}, {"comments": [comment("old", 2)]})
    assert [(r["id"], r["ticket_id"], r["body"]) for r in got.collect()] == [("7", "3", "new")]


def test_deleted_messages_go(spark):
    message = lambda i, history, gone=False: {"id": i, "historyId": history, "deleted": gone}
    got = load(spark, MAILBOX_TABLES, "messages", {"messages": [message("a", 5, True), message("b", 1)]}, {"messages": [message("a", 4), message("b", 6)]})
    assert [(r["id"], r["historyId"]) for r in got.collect()] == [("b", 6)]


def test_snapshots_keep_the_last_record(spark):
    got = load(spark, MAILBOX_TABLES, "filters", {"filter": [{"id": "f", "criteria": {"from": "x"}}]},
               {"filter": [{"id": "f", "criteria": {"from": "y"}, "action": {"addLabelIds": ["A", "B"]}}]})
    assert [tuple(r) for r in got.collect()] == [("f", "y", None, ["A", "B"])]
    got = load(spark, SURVEY_PLATFORM_TABLES, "survey_rollups", {"data": [{"id": "q", "survey_id": "s", "summary": [{"answered": 4, "skipped": 1}]}]})
    assert [tuple(r)[:4] for r in got.collect()] == [("q", "s", 4, 1)]
