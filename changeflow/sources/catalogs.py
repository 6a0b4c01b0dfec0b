"""Declarative source table sets: each table of a source is a descriptor (where its records sit in
a page, its fields, keys, cursor and ingestion type), and one generic loader turns landed pages into
the table by that descriptor. Pages are rows ``(table, page_no, body)`` of raw JSON responses."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators.changes import latest_per_key


@dataclass
class TableDescriptor:
    name: str
    items_path: str
    fields: dict[str, tuple[list[str], str]]
    keys: list[str] = field(default_factory=list)
    cursor: str | None = None
    ingestion_type: str = "snapshot"
    deleted_flag: str | None = None


def records(pages: DataFrame, desc: TableDescriptor) -> DataFrame:
    """The descriptor's records out of its pages, typed; each field is the first present path."""
    items = F.try_variant_get(F.try_parse_json("body"), desc.items_path, "array<variant>")
    rows = pages.where(F.col("table") == desc.name).select("page_no", F.posexplode(items).alias("_pos", "r"))
    cols = [F.coalesce(*[F.try_variant_get("r", p, t) for p in paths]).alias(name)
            for name, (paths, t) in desc.fields.items()]
    return rows.select("page_no", "_pos", *cols, F.to_json("r").alias("raw_json"))


def load_table(pages: DataFrame, desc: TableDescriptor, connection_name: str) -> DataFrame:
    """One table by its ingestion type: ``append`` keeps every record; ``cdc`` keeps the latest per
    key by cursor (then page position); ``cdc_with_deletes`` also drops keys whose latest record
    carries the delete flag; ``snapshot`` keeps the last record per key in page order."""
    recs = records(pages, desc)
    if desc.ingestion_type == "append" or not desc.keys:
        out = recs
    else:
        order = ([desc.cursor] if desc.cursor and desc.ingestion_type != "snapshot" else []) + ["page_no", "_pos"]
        values = [c for c in recs.columns if c not in desc.keys]
        out = latest_per_key(recs, desc.keys, order, values)
        if desc.ingestion_type == "cdc_with_deletes" and desc.deleted_flag:
            out = out.where(~F.coalesce(F.col(desc.deleted_flag), F.lit(False)))
    return out.drop("page_no", "_pos").withColumns({
        "_source_table": F.lit(desc.name), "_connection_name": F.lit(connection_name)})


def load_source(pages: DataFrame, tables: dict[str, TableDescriptor], connection_name: str,
                write_root: str | None = None) -> DataFrame:
    """Load every table of a source; with ``write_root`` each is written to ``<root>/<table>``.
    Returns (table_name, ingestion_type, primary_keys, cursor_field, rows)."""
    spark = pages.sparkSession
    report = []
    for name, desc in tables.items():
        df = load_table(pages, desc, connection_name)
        if write_root:
            df.write.mode("overwrite").parquet(f"{write_root}/{name}")
            df = spark.read.parquet(f"{write_root}/{name}")
        report.append((name, desc.ingestion_type, desc.keys, desc.cursor, df.count()))
    return spark.createDataFrame(report, "table_name string, ingestion_type string, primary_keys array<string>, "
                                         "cursor_field string, rows bigint")


def _f(*paths: str, t: str = "string") -> tuple[list[str], str]:
    return list(paths), t


# A code-hosting source: issues, pull requests and comments are cdc on updated time; commits and
# reviews are appended; repositories and users are snapshots.
CODE_HOST_TABLES = {
    "issues": TableDescriptor("issues", "$.items", {
        "id": _f("$.id"), "number": _f("$.number", t="bigint"), "title": _f("$.title"), "state": _f("$.state"),
        "user_login": _f("$.user.login"), "repository": _f("$.repository_url"),
        "updated_at": _f("$.updated_at", t="timestamp")}, ["id"], "updated_at", "cdc"),
    "pull_requests": TableDescriptor("pull_requests", "$.items", {
        "id": _f("$.id"), "number": _f("$.number", t="bigint"), "state": _f("$.state"),
        "updated_at": _f("$.updated_at", t="timestamp")}, ["id"], "updated_at", "cdc"),
    "comments": TableDescriptor("comments", "$.items", {
        "id": _f("$.id"), "issue_id": _f("$.issue_id"), "body": _f("$.body"), "user_login": _f("$.user.login"),
        "updated_at": _f("$.updated_at", t="timestamp")}, ["id"], "updated_at", "cdc"),
    "commits": TableDescriptor("commits", "$.items", {
        "sha": _f("$.sha"), "author": _f("$.commit.author.name"), "date": _f("$.commit.author.date", t="timestamp")},
        [], None, "append"),
    "reviews": TableDescriptor("reviews", "$.items", {
        "id": _f("$.id"), "pull_request_url": _f("$.pull_request_url"), "user_login": _f("$.user.login"), "state": _f("$.state"),
        "body": _f("$.body"), "submitted_at": _f("$.submitted_at", t="timestamp")}, [], None, "append"),
    "repositories": TableDescriptor("repositories", "$.items", {
        "id": _f("$.id"), "full_name": _f("$.full_name")}, ["id"], None, "snapshot"),
    "users": TableDescriptor("users", "$.items", {"login": _f("$.login")}, ["login"], None, "snapshot"),
}

# A helpdesk source: tickets, organizations and users are read incrementally on updated time and ticket
# comments on their creation; articles, brands, groups and topics are paged in full.
HELPDESK_TABLES = {
    "tickets": TableDescriptor("tickets", "$.tickets", {
        "id": _f("$.id"), "subject": _f("$.subject"), "status": _f("$.status"), "priority": _f("$.priority"),
        "organization_id": _f("$.organization_id"), "updated_at": _f("$.updated_at", t="timestamp"),
        "deleted": _f("$.deleted", t="boolean")}, ["id"], "updated_at", "cdc_with_deletes", "deleted"),
    "organizations": TableDescriptor("organizations", "$.organizations", {
        "id": _f("$.id"), "name": _f("$.name"), "domain": _f("$.domain_names[0]"),
        "updated_at": _f("$.updated_at", t="timestamp"), "deleted": _f("$.deleted", t="boolean")},
        ["id"], "updated_at", "cdc_with_deletes", "deleted"),
    "users": TableDescriptor("users", "$.users", {
        "id": _f("$.id"), "email": _f("$.email"), "name": _f("$.name"),
        "updated_at": _f("$.updated_at", t="timestamp"), "deleted": _f("$.deleted", t="boolean")},
        ["id"], "updated_at", "cdc_with_deletes", "deleted"),
    "ticket_comments": TableDescriptor("ticket_comments", "$.comments", {
        "id": _f("$.id"), "ticket_id": _f("$.ticket_id"), "author_id": _f("$.author_id"), "body": _f("$.body"),
        "public": _f("$.public", t="boolean"), "created_at": _f("$.created_at", t="timestamp")}, ["id"], "created_at", "cdc"),
    "articles": TableDescriptor("articles", "$.articles", {
        "id": _f("$.id"), "title": _f("$.title"), "locale": _f("$.locale"), "section_id": _f("$.section_id"),
        "updated_at": _f("$.updated_at", t="timestamp")}, ["id"]),
    "brands": TableDescriptor("brands", "$.brands", {
        "id": _f("$.id"), "name": _f("$.name"), "subdomain": _f("$.subdomain"), "active": _f("$.active", t="boolean")}, ["id"]),
    "groups": TableDescriptor("groups", "$.groups", {
        "id": _f("$.id"), "name": _f("$.name"), "is_public": _f("$.is_public", t="boolean")}, ["id"]),
    "topics": TableDescriptor("topics", "$.topics", {
        "id": _f("$.id"), "name": _f("$.name"), "follower_count": _f("$.follower_count", t="bigint")}, ["id"]),
}

# A mailbox source: messages and threads are cdc with deletes on the history id; labels, drafts, settings
# and filters are snapshots.
MAILBOX_TABLES = {
    "messages": TableDescriptor("messages", "$.messages", {
        "id": _f("$.id"), "threadId": _f("$.threadId"), "historyId": _f("$.historyId", t="bigint"),
        "snippet": _f("$.snippet"), "labelIds": _f("$.labelIds", t="array<string>"),
        "internalDate": _f("$.internalDate", t="bigint"), "deleted": _f("$.deleted", t="boolean")},
        ["id"], "historyId", "cdc_with_deletes", "deleted"),
    "threads": TableDescriptor("threads", "$.threads", {
        "id": _f("$.id"), "historyId": _f("$.historyId", t="bigint"), "snippet": _f("$.snippet"),
        "deleted": _f("$.deleted", t="boolean")}, ["id"], "historyId", "cdc_with_deletes", "deleted"),
    "labels": TableDescriptor("labels", "$.labels", {"id": _f("$.id"), "name": _f("$.name"), "type": _f("$.type")},
                              ["id"], None, "snapshot"),
    "drafts": TableDescriptor("drafts", "$.drafts", {
        "id": _f("$.id"), "message_id": _f("$.message.id"), "threadId": _f("$.message.threadId"), "snippet": _f("$.message.snippet")}, ["id"]),
    "settings": TableDescriptor("settings", "$.settings", {
        "emailAddress": _f("$.emailAddress"), "displayLanguage": _f("$.language.displayLanguage"),
        "vacationReply": _f("$.vacation.enableAutoReply", t="boolean"), "autoForwarding": _f("$.autoForwarding.enabled", t="boolean")}, ["emailAddress"]),
    "filters": TableDescriptor("filters", "$.filter", {
        "id": _f("$.id"), "from": _f("$.criteria.from"), "query": _f("$.criteria.query"),
        "addLabelIds": _f("$.action.addLabelIds", t="array<string>")}, ["id"]),
}

# A second survey platform: surveys, responses and collectors are cdc on date_modified; pages,
# questions, rollups and contacts are snapshots.
SURVEY_PLATFORM_TABLES = {
    "surveys": TableDescriptor("surveys", "$.data", {
        "id": _f("$.id"), "title": _f("$.title"), "response_count": _f("$.response_count", t="bigint"),
        "date_modified": _f("$.date_modified", t="timestamp")}, ["id"], "date_modified", "cdc"),
    "survey_responses": TableDescriptor("survey_responses", "$.data", {
        "id": _f("$.id"), "survey_id": _f("$.survey_id"), "collector_id": _f("$.collector_id"),
        "response_status": _f("$.response_status"), "date_modified": _f("$.date_modified", t="timestamp")},
        ["id"], "date_modified", "cdc"),
    "collectors": TableDescriptor("collectors", "$.data", {
        "id": _f("$.id"), "survey_id": _f("$.survey_id"), "type": _f("$.type"),
        "date_modified": _f("$.date_modified", t="timestamp")}, ["id"], "date_modified", "cdc"),
    "survey_pages": TableDescriptor("survey_pages", "$.data", {
        "id": _f("$.id"), "survey_id": _f("$.survey_id"), "position": _f("$.position", t="int")}, ["id"], None, "snapshot"),
    "survey_questions": TableDescriptor("survey_questions", "$.data", {
        "id": _f("$.id"), "survey_id": _f("$.survey_id"), "page_id": _f("$.page_id"), "heading": _f("$.heading")},
        ["id"], None, "snapshot"),
    "survey_rollups": TableDescriptor("survey_rollups", "$.data", {
        "id": _f("$.id"), "survey_id": _f("$.survey_id"), "answered": _f("$.summary[0].answered", t="bigint"),
        "skipped": _f("$.summary[0].skipped", t="bigint"), "summary": _f("$.summary", t="array<variant>")}, ["id"]),
    "contacts": TableDescriptor("contacts", "$.data", {
        "id": _f("$.id"), "first_name": _f("$.first_name"), "last_name": _f("$.last_name"), "email": _f("$.email")}, ["id"]),
}
