"""CRM change-data jobs: validation, current state, history, incremental reads and payload shaping.

The change feed is keyed by ``(object_type, record_id)`` and sequenced by ``updated_at``, which has
whole-second ties; ``change_id`` breaks them. Deletes arrive three ways: a tombstone feed, inline
``op = 'delete'`` markers and archive flags, all turned into delete events here.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.coerce import try_cast

from changeflow.functions import coerce
from changeflow.functions.json import canonical, get, is_object_text, kind, parse, parse_as_written, path, scalar_text, sub, text_value
from changeflow.functions.times import decode_source_time
from changeflow.operators import changes as ch
from changeflow.operators import incremental as inc
from changeflow.operators.shape import distinct_shapes, leaf_paths, path_prefixes
from changeflow.session import write_bytes
from changeflow.sources.landed import read_table
from changeflow.sources.tables import stored

KEYS = ["object_type", "record_id"]
OBJECT_TYPES = ["contacts", "companies", "deals", "tickets"]


def _utc(*parts) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def changes_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crm_changes")


def deletes_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crm_deletes")


# ---------------------------------------------------------------- validation and events

def quarantine_reason() -> Column:
    """Why a change row cannot be applied; null for a good row. First match wins."""
    p = F.col("payload")
    return (
        F.when(F.col("updated_at").isNull(), "null_cursor")
        .when(p.isNull() | (F.trim(p) == ""), "empty_payload")
        .when(parse(p).isNull(), "bad_json")
        .when(~p.rlike(r"^\s*\{"), "not_object")
    )


def valid_changes(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("updated_at").isNotNull() & is_object_text(F.col("payload")))


def split_quarantine(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantined rows with ``reason``); the raw payload is kept on both sides."""
    tagged = changes.withColumn("reason", quarantine_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def _op() -> Column:
    return F.lower(F.trim(F.col("op")))


def change_events(changes: DataFrame, deletes: DataFrame | None) -> DataFrame:
    """Upsert and delete events from valid change rows and the tombstone feed.

    An upsert is an ``op = 'upsert'`` row not archived, at ``updated_at``; deletes are ``op =
    'delete'`` rows at ``updated_at``, archived rows at ``archived_at`` and tombstones at
    ``deleted_at``. One pass over the change rows emits all of a row's events.
    """
    archived = F.coalesce(F.col("archived"), F.lit(False))
    ev = F.array(
        F.when((_op() == "upsert") & ~archived, F.struct(F.col("updated_at").alias("t"), F.lit(False).alias("d"))),
        F.when(_op() == "delete", F.struct(F.col("updated_at").alias("t"), F.lit(True).alias("d"))),
        F.when(archived & F.col("archived_at").isNotNull(), F.struct(F.col("archived_at").alias("t"), F.lit(True).alias("d"))),
    )
    events = (
        valid_changes(changes)
        .select(*KEYS, "account_id", "updated_at", "change_id", "payload",
                F.explode(F.filter(ev, lambda e: e.isNotNull())).alias("e"))
        .select(*KEYS, "account_id", "updated_at", "change_id", "payload",
                F.col("e.t").alias("event_time"), F.col("e.d").alias(ch.DELETED))
    )
    if deletes is not None:
        tombs = deletes.where(F.col("deleted_at").isNotNull()).select(
            *KEYS, "account_id", F.lit(None).cast("timestamp").alias("updated_at"), "change_id",
            F.lit(None).cast("string").alias("payload"), F.col("deleted_at").alias("event_time"),
            F.lit(True).alias(ch.DELETED))
        events = events.unionByName(tombs)
    return events


def current_state_with_tombstones(events: DataFrame) -> DataFrame:
    """Type 1 state over events; tombstones stay so older upserts cannot revive a key. The winning
    event keeps its ``event_time``, so states merge again with later events."""
    return ch.latest_per_key(
        events, KEYS, ["event_time", ch.DELETED, "change_id"],
        ["event_time", ch.DELETED, "account_id", "updated_at", "change_id", "payload"])


CURRENT_COLUMNS = [*KEYS, "account_id", "updated_at", "change_id", "payload"]


def current_state(changes: DataFrame, deletes: DataFrame | None) -> DataFrame:
    return ch.current_rows(current_state_with_tombstones(change_events(changes, deletes))).select(*CURRENT_COLUMNS)


def history(changes: DataFrame, deletes: DataFrame | None) -> DataFrame:
    versions = ch.scd2_history(change_events(changes, deletes), KEYS, "event_time", ["change_id"], "payload",
                               ["change_id", "payload"])
    return versions.select(*KEYS, "valid_from", "valid_to", "change_id", "payload")


# ---------------------------------------------------------------- jobs: merges

def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_state(changes_table(spark, root), deletes_table(spark, root))


def crm_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Current-state (type 1) table of every CRM record, deletes of all three kinds applied. Rows that
    cannot be applied are written to a quarantine table with their reason."""
    stored(split_quarantine(changes_table(spark, root))[1], "crm-quarantine")
    return stored(_current(spark, root), "crm-current")


def crm_history(spark: SparkSession, root: str, previous: DataFrame | None = None, late: DataFrame | None = None) -> DataFrame:
    """Type 2 table: every version of each record with its ``[valid_from, valid_to)`` range.

    Rows that cannot be applied are written to a quarantine table with their reason. Given the
    ``previous`` table and the keys of ``late`` changes that have landed since, only the versions of
    those keys are built again."""
    changes, deletes = changes_table(spark, root), deletes_table(spark, root)
    stored(split_quarantine(changes)[1], "crm-quarantine")
    if previous is None or late is None:
        return stored(history(changes, deletes), "crm-history")
    touched = late.select(*KEYS).distinct()
    fresh = history(changes.join(touched, KEYS, "left_semi"), deletes.join(touched, KEYS, "left_semi"))
    return stored(previous.join(touched, KEYS, "left_anti").unionByName(fresh), "crm-history")


def crm_change_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every change row that cannot be applied, with its reason (repeated rows each count). Good and bad
    rows are written apart in one pass."""
    tagged = changes_table(spark, root).withColumn("reason", quarantine_reason())
    written = stored(tagged.withColumn("quarantined", F.col("reason").isNotNull()), "crm-changes", "quarantined")
    return written.where("quarantined").select("change_id", "record_id", "reason")


def _upserts_only(spark: SparkSession, root: str) -> DataFrame:
    return valid_changes(changes_table(spark, root)).where(_op() == "upsert")


def crm_upsert_current(spark: SparkSession, root: str) -> DataFrame:
    """Type 1 merge of the upsert rows alone: greatest ``updated_at``, then ``change_id``, per key."""
    rows = _upserts_only(spark, root).select(*CURRENT_COLUMNS)
    return ch.scd1_upsert(None, rows, KEYS, ["updated_at", "change_id"]).select(*CURRENT_COLUMNS)


def crm_upsert_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of the upsert rows alone; equal payloads in a row collapse into one version."""
    events = (_upserts_only(spark, root)
              .select(*KEYS, "change_id", "payload", F.col("updated_at").alias("event_time"),
                      F.lit(False).alias(ch.DELETED)))
    versions = ch.scd2_history(events, KEYS, "event_time", ["change_id"], "payload", ["change_id", "payload"])
    return versions.select(*KEYS, "valid_from", "valid_to", "change_id", "payload")


def crm_state_as_of(spark: SparkSession, root: str, at: datetime = _utc(2025, 4, 15)) -> DataFrame:
    """Each record as it stood at ``at``, from the history table."""
    return ch.as_of(history(changes_table(spark, root), deletes_table(spark, root)), KEYS, at).select(*KEYS, "valid_from", "change_id", "payload")


def crm_archived_deletes(spark: SparkSession, root: str, since: datetime = _utc(2025, 4, 1)) -> DataFrame:
    """Records archived after ``since`` as delete events sequenced by their archive time."""
    rows = ch.archive_tombstones(changes_table(spark, root), F.col("archived"), F.col("archived_at"), since)
    return (rows.groupBy(*KEYS, "sequence").agg(F.first("account_id").alias("account_id"))
            .select(*KEYS, "account_id", "sequence", F.lit(True).alias("is_delete")))


def inline_delete_feeds(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(delete feed, upsert feed) from the inline ``op`` marker, one row per distinct change."""
    rows = (changes.where(F.col("updated_at").isNotNull())
            .select("change_id", *KEYS, F.col("updated_at").alias("sequence"), "op")
            .dropDuplicates(["change_id"]))
    deletes, upserts = ch.split_inline_deletes(rows, _op() == "delete")
    cols = ["change_id", *KEYS, "sequence", "is_delete"]
    return deletes.select(*cols), upserts.select(*cols)


def crm_inline_delete_split(spark: SparkSession, root: str) -> DataFrame:
    """Delete and upsert feeds of the inline delete split, written as two folders; together they hold
    each change exactly once."""
    deletes, upserts = inline_delete_feeds(changes_table(spark, root))
    return stored(deletes, "crm-delete-feed").unionByName(stored(upserts, "crm-upsert-feed"))


# ---------------------------------------------------------------- jobs: payload shaping

def parsed_changes(changes: DataFrame, *cols: str) -> DataFrame:
    """Valid-JSON-object change rows with the payload parsed once into ``v``."""
    return changes.where(is_object_text(F.col("payload"))).select(*cols, parse(F.col("payload")).alias("v"))


def company_ids(v: Column) -> Column:
    """``associations.companies`` as an array of id text, from either shape; ``[]`` when missing."""
    node = sub(v, path("associations", "companies"))
    k = kind(node)
    from_results = F.transform(F.try_variant_get(node, "$.results", "array<variant>"),
                               lambda x: F.try_variant_get(x, "$.id", "string"))
    from_list = F.try_variant_get(node, "$", "array<string>")
    ids = F.when(k == "OBJECT", from_results).when(k == "ARRAY", from_list)
    return F.coalesce(ids, F.array().cast("array<string>"))


def crm_association_ids(spark: SparkSession, root: str) -> DataFrame:
    """Associated company ids per change, normalised from both association shapes."""
    rows = parsed_changes(changes_table(spark, root), "change_id", "record_id")
    return (rows.select("change_id", "record_id", company_ids(F.col("v")).alias("company_ids"))
            .dropDuplicates(["change_id"]))


def record_company_links(spark: SparkSession, root: str) -> DataFrame:
    """Bridge table between current records and their associated companies."""
    current = _current(spark, root)
    links = current.select(*KEYS, F.explode(company_ids(parse(F.col("payload")))).alias("company_id"))
    return (links.where(F.col("company_id").isNotNull()).distinct()
            .select(F.concat_ws("_", "record_id", "company_id").alias("link_id"), *KEYS, "company_id"))


def crm_select_fields(spark: SparkSession, root: str) -> DataFrame:
    """The field list id, updatedAt, properties.email, properties.address.city read out of payloads."""
    rows = parsed_changes(changes_table(spark, root), "change_id")
    v = F.col("v")
    return rows.select(
        "change_id",
        text_value(v, path("id")).alias("id"),
        text_value(v, path("updatedAt")).alias("updated_at_text"),
        scalar_text(v, path("properties", "email")).alias("email"),
        scalar_text(v, path("properties", "address", "city")).alias("city"),
    ).dropDuplicates(["change_id"])


def crm_flatten_paths(spark: SparkSession, root: str) -> DataFrame:
    """Flat columns lifted from nested paths, first present of several alternatives."""
    rows = parsed_changes(changes_table(spark, root), "change_id", "object_type")
    v = F.col("v")
    title = F.coalesce(*[scalar_text(v, path("properties", k)) for k in ["name", "dealname", "subject", "email"]])
    return rows.select(
        "change_id", "object_type", title.alias("title"),
        scalar_text(v, path("createdAt")).alias("created_text"),
        scalar_text(v, path("properties", "address", "country")).alias("country"),
        F.get(company_ids(v), 0).alias("first_company"),
    ).dropDuplicates(["change_id"])


def crm_serialize_nested(spark: SparkSession, root: str) -> DataFrame:
    """Open-ended subtrees as canonical JSON text next to the raw record text."""
    rows = changes_table(spark, root).where(is_object_text(F.col("payload"))).select(
        "change_id", "record_id", "payload", parse_as_written(F.col("payload")).alias("v"))
    return rows.select(
        "change_id", "record_id",
        canonical(sub(F.col("v"), path("properties"))).alias("properties_json"),
        canonical(sub(F.col("v"), path("associations"))).alias("associations_json"),
        F.col("payload").alias("raw_json"),
    ).dropDuplicates(["change_id"])


# Paths the CRM payload schema declares. ``associations`` is an open map and ``line_items`` an
# array whose elements are not described, so anything below either counts as declared.
DECLARED_PROPERTIES = [
    "email", "firstname", "lastname", "lifecyclestage", "is_subscribed", "birthdate", "name", "domain",
    "annual_revenue", "is_public", "founded", "dealname", "amount", "dealstage", "close_date", "is_closed",
    "subject", "priority", "status", "content", "num_employees", "last_activity", "erp_modified",
    "signature", "notes", "owner_id",
]
DECLARED_ADDRESS = ["city", "postal_code", "country", "region"]
OPEN_SUBTREES = ["associations", "line_items"]


def declared_paths() -> list[str]:
    return (["id", "createdAt", "updatedAt", *OPEN_SUBTREES]
            + [f"properties.{p}" for p in DECLARED_PROPERTIES]
            + [f"properties.address.{p}" for p in DECLARED_ADDRESS])


def crm_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Observed payload paths the schema lacks ('undeclared') and declared paths never seen ('unseen')."""
    declared = declared_paths()
    prefixes = sorted({".".join(d.split(".")[:i]) for d in declared for i in range(1, d.count(".") + 2)})
    rows = parsed_changes(changes_table(spark, root), "change_id").dropDuplicates(["change_id"])
    shapes = stored(distinct_shapes(rows, "v").select(F.struct("shape", "rows").alias("shape"), F.to_json("v").alias("example")), "crm-shapes")
    observed = leaf_paths(shapes.select("shape", parse(F.col("example")).alias("v")), "shape", "v", stop_at=OPEN_SUBTREES).distinct()
    counts = stored(observed.groupBy("path").agg(F.sum("shape.rows").alias("rows")), "crm-paths")
    top = F.split(F.col("path"), r"\.").getItem(0)
    undeclared = counts.where(~(F.col("path").isin(prefixes) | top.isin(OPEN_SUBTREES))).select(
        "path", F.lit("undeclared").alias("status"), "rows")
    seen = counts.select(F.explode(path_prefixes(F.col("path"))).alias("path")).distinct()
    declared_df = spark.createDataFrame([(d,) for d in declared], "path string")
    unseen = declared_df.join(seen, "path", "left_anti").select(
        "path", F.lit("unseen").alias("status"), F.lit(0).cast("bigint").alias("rows"))
    return undeclared.unionByName(unseen)


def crm_blanks_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Empty strings and empty objects in properties replaced by nulls before typing."""
    rows = parsed_changes(changes_table(spark, root), "change_id")
    v = F.col("v")
    stage = get(v, path("properties", "lifecyclestage"))
    addr = F.try_variant_get(v, path("properties", "address"), "map<string,variant>")

    def blank(x):
        return ((F.schema_of_variant(x) == "STRING") & (F.try_variant_get(x, "$", "string") == "")) | (F.to_json(x) == "{}")

    def empty_text(x):
        return (F.schema_of_variant(x) == "STRING") & (F.try_variant_get(x, "$", "string") == "")

    cleaned = F.transform_values(addr, lambda k, x: F.when(~empty_text(x), x))
    all_null = F.forall(F.map_values(cleaned), lambda x: x.isNull() | (F.schema_of_variant(x) == "VOID"))
    addr_json = F.to_json(cleaned)
    props = F.try_variant_get(v, path("properties"), "map<string,variant>")
    blank_count = F.size(F.filter(F.map_values(props), blank))
    return rows.select(
        "change_id",
        F.when(stage != "", stage).alias("lifecyclestage"),
        F.when(addr.isNotNull() & ~all_null, addr_json).alias("address"),
        F.coalesce(blank_count, F.lit(0)).cast("int").alias("blank_count"),
    ).dropDuplicates(["change_id"])


def _first_present(v: Column, keys: list[str]) -> Column:
    """Node of the first of ``properties.<key>`` that exists (a JSON null counts as existing)."""
    return F.coalesce(*[sub(v, path("properties", k)) for k in keys])


def crm_coerce_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Lenient integers (truncated) and money (decimal, half up); failures become null."""
    rows = parsed_changes(changes_table(spark, root), "change_id")
    v = F.col("v")
    amount = sub(v, path("properties", "amount"))
    money_node = F.when(coerce.present(amount), amount).otherwise(sub(v, path("properties", "annual_revenue")))
    return rows.select(
        "change_id",
        coerce.to_long(sub(v, path("properties", "num_employees"))).alias("num_employees"),
        coerce.to_decimal(money_node, 20, 2).alias("money"),
    ).dropDuplicates(["change_id"])


def crm_coerce_booleans(spark: SparkSession, root: str) -> DataFrame:
    """Flag properties by token sets, then truthiness."""
    rows = parsed_changes(changes_table(spark, root), "change_id")
    node = _first_present(F.col("v"), ["is_subscribed", "is_public", "is_closed"])
    return rows.select("change_id", F.to_json(node).alias("raw"), coerce.to_boolean(node).alias("flag")
                       ).dropDuplicates(["change_id"])


def crm_coerce_temporal(spark: SparkSession, root: str) -> DataFrame:
    """Dates and timestamps written in several formats, tried in a fixed order."""
    rows = parsed_changes(changes_table(spark, root), "change_id")
    v = F.col("v")
    day = coerce.to_date(_first_present(v, ["birthdate", "founded", "close_date"]))
    at = coerce.to_timestamp(sub(v, path("properties", "last_activity")))
    return rows.select("change_id", day.alias("day"), at.alias("at")).dropDuplicates(["change_id"])


def crm_coerce_binary(spark: SparkSession, root: str) -> DataFrame:
    """Signatures to bytes: base64, else hex, else UTF-8."""
    rows = parsed_changes(changes_table(spark, root), "change_id")
    sig = scalar_text(F.col("v"), path("properties", "signature"))
    return (rows.select("change_id", sig.alias("signature")).where(F.col("signature").isNotNull())
            .select("change_id", "signature", coerce.text_to_binary(F.col("signature")).alias("bytes"))
            .dropDuplicates(["change_id"]))


def decode_erp_times(spark: SparkSession, root: str) -> DataFrame:
    """ERP time encodings (OData dates, epoch millis text, yyyyMMdd) to timestamps."""
    rows = parsed_changes(changes_table(spark, root), "change_id")
    raw = scalar_text(F.col("v"), path("properties", "erp_modified"))
    return (rows.select("change_id", raw.alias("erp_modified")).where(F.col("erp_modified").isNotNull())
            .select("change_id", "erp_modified", decode_source_time(F.col("erp_modified")).alias("at"))
            .dropDuplicates(["change_id"]))


CONTACT_FIELDS = ["email", "firstname", "lastname", "lifecyclestage"]


def conform_contacts(changes: DataFrame) -> DataFrame:
    """Contacts in the declared types with ``failed_fields``; where that isn't empty, ``payload`` keeps the raw
    payload and the row belongs in quarantine. Fields, types and failures are worked out one after the other,
    so that each payload is parsed and each value typed once."""
    fields = [*CONTACT_FIELDS, "is_subscribed", "birthdate", "num_employees", "last_activity", "address"]
    raw = {f: F.col(f"_{f}") for f in fields}
    rows = changes.where(F.col("object_type") == "contacts").select("change_id", "record_id", "payload", parse(F.col("payload")).alias("v"))
    nodes = rows.select("change_id", "record_id", "payload", (F.coalesce(kind(F.col("v")), F.lit("")) == "OBJECT").alias("_is_obj"),
                        *[sub(F.col("v"), path("properties", f)).alias(f"_{f}") for f in fields])
    address = F.struct(*[F.try_variant_get(raw["address"], path(k), "string").alias(k) for k in ["city", "postal_code", "country"]])
    typed = {f: F.when(coerce.present(raw[f]), get(raw[f], "$", "string")) for f in CONTACT_FIELDS} | {
        "is_subscribed": coerce.to_boolean(raw["is_subscribed"]), "birthdate": coerce.to_date(raw["birthdate"]),
        "num_employees": coerce.to_long(raw["num_employees"]), "last_activity": coerce.to_timestamp(raw["last_activity"]),
        "address": F.when(kind(raw["address"]) == "OBJECT", address)}
    strict = ["birthdate", "num_employees", "last_activity", "address"]
    values = nodes.select("change_id", "record_id", "payload", "_is_obj", *[coerce.present(raw[f]).alias(f"_{f}") for f in strict],
                          *[typed[f].alias(f) for f in fields])
    failed = F.array_compact(F.array(*[F.when(raw[f] & F.col(f).isNull(), F.lit(f)) for f in strict]))
    checked = values.withColumn("failed_fields", F.when(F.col("_is_obj"), failed).otherwise(F.array(F.lit("payload"))))
    return checked.select("change_id", "record_id", *fields, "failed_fields", F.when(F.size("failed_fields") > 0, F.col("payload")).alias("payload"))


def conform_crm_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Contact payloads conformed to the declared typed schema. Failing rows are written to a folder of their
    own, with the raw payload and the fields that failed."""
    rows = conform_contacts(changes_table(spark, root)).withColumn("quarantined", F.size("failed_fields") > 0)
    good = stored(rows, "contacts", "quarantined").where("not quarantined")
    return good.dropDuplicates(["change_id"]).select(
        "change_id", "record_id", *CONTACT_FIELDS, "is_subscribed", "birthdate", "num_employees",
        "last_activity", "address")


def deal_line_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per line item of deal payloads, carrying the parent change and record ids."""
    rows = parsed_changes(changes_table(spark, root).where(F.col("object_type") == "deals"), "change_id", "record_id")
    items = F.try_variant_get(F.col("v"), path("line_items"), "array<variant>")
    exploded = rows.select("change_id", "record_id", F.posexplode(items).alias("position", "item"))
    it = F.col("item")
    return exploded.select(
        "change_id", "record_id", F.col("position").cast("int").alias("position"),
        scalar_text(it, path("sku")).alias("sku"),
        coerce.to_long(sub(it, path("quantity"))).alias("quantity"),
        coerce.to_double(sub(it, path("price"))).alias("price"),
    ).dropDuplicates(["change_id", "position"])


DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def deal_stage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count and amount of current deals by stage, after changes and deletes are applied."""
    deals = _current(spark, root).where(F.col("object_type") == "deals")
    v = parse(F.col("payload"))
    stage = F.lower(F.trim(scalar_text(v, path("properties", "dealstage"))))
    node = sub(v, path("properties", "amount"))
    k = kind(node)
    text = F.trim(get(node, "$", "string"))
    amount = (F.when(k == "NUMBER", get(node, "$", "decimal(38,10)"))
              .when((k == "STRING") & text.rlike(DECIMAL_TEXT), try_cast(text, "decimal(38,10)")))
    staged = deals.select(F.when(stage.isNull() | (stage == ""), "unknown").otherwise(stage).alias("dealstage"),
                          amount.alias("amount"))
    return staged.groupBy("dealstage").agg(
        F.count(F.lit(1)).alias("deals"),
        F.count("amount").alias("with_amount"),
        F.coalesce(F.round(F.sum("amount"), 2), F.lit(0)).cast("decimal(20,2)").alias("total_amount"),
    )


def deal_stage_durations(spark: SparkSession, root: str) -> DataFrame:
    """How long deals stay in each stage and where they go next.

    A stay is a run of one deal's versions in the same stage, each beginning when the one before ends."""
    is_deal = F.col("object_type") == "deals"
    versions = history(changes_table(spark, root).where(is_deal), deletes_table(spark, root).where(is_deal))
    stage = F.lower(F.trim(scalar_text(parse(F.col("payload")), path("properties", "dealstage"))))
    staged = versions.select("record_id", "valid_from", "valid_to", F.coalesce(F.nullif(stage, F.lit("")), F.lit("unknown")).alias("stage"))
    order = Window.partitionBy("record_id").orderBy("valid_from")
    follows = (F.lag("valid_to").over(order) == F.col("valid_from")) & (F.lag("stage").over(order) == F.col("stage"))
    next_stage = F.when(F.lead("valid_from").over(order) == F.col("valid_to"), F.lead("stage").over(order))
    numbered = staged.withColumns({"begins": (~F.coalesce(follows, F.lit(False))).cast("int"), "next_stage": next_stage}).withColumn("stay", F.sum("begins").over(order))
    stays = numbered.groupBy("record_id", "stay", "stage").agg(F.min("valid_from").alias("since"), F.max_by(F.struct("valid_to", "next_stage"), "valid_from").alias("last"))
    ending = F.when(F.col("last.valid_to").isNull(), "open").when(F.col("last.next_stage").isNotNull(), "moved").otherwise("deleted")
    hours = (F.unix_micros("last.valid_to") - F.unix_micros("since")) / 3.6e9
    return stays.select("record_id", "stage", ending.alias("ending"), F.col("last.next_stage").alias("next_stage"), hours.alias("hours")).groupBy(
        "stage", "ending", "next_stage").agg(F.count("*").alias("stays"), F.count_distinct("record_id").alias("deals"), F.avg("hours").alias("mean_hours"),
                                             F.median("hours").alias("median_hours"))


# ---------------------------------------------------------------- jobs: incremental reads

def crm_cursor_slice(spark: SparkSession, root: str, since: datetime = _utc(2025, 4, 10),
                     until: datetime = _utc(2025, 4, 20)) -> DataFrame:
    """Rows strictly past ``since`` and up to ``until``; repeats kept, null cursors left out."""
    return inc.cursor_slice(changes_table(spark, root), "updated_at", since, until).select(
        "change_id", "record_id", "updated_at")


def crm_bounded_batch(spark: SparkSession, root: str, since: datetime = _utc(2025, 4, 1),
                      max_records: int = 1000) -> DataFrame:
    """The next admission-controlled batch past ``since``, never splitting equal cursors."""
    return inc.bounded_batch(changes_table(spark, root), "updated_at", since, max_records).select(
        "change_id", "record_id", "updated_at")


def crm_lookback_read(spark: SparkSession, root: str, checkpoint: datetime = _utc(2025, 4, 20),
                      lookback_days: int = 3) -> DataFrame:
    """Re-read the days before the checkpoint to catch late changes; ``late`` marks the overlap."""
    return inc.lookback_read(changes_table(spark, root), "updated_at", checkpoint, lookback_days * 86400).select(
        "change_id", "record_id", "updated_at", "late")


def crm_next_offset(spark: SparkSession, root: str, previous: datetime = _utc(2025, 4, 25),
                    run_start: datetime = _utc(2025, 4, 28)) -> DataFrame:
    """Next saved offset per object type: highest cursor, capped at run start, kept when empty."""
    batch = inc.cursor_slice(changes_table(spark, root), "updated_at", since=previous)
    scopes = spark.createDataFrame([(t,) for t in OBJECT_TYPES], "object_type string")
    return inc.advance_cursor(batch, scopes, "object_type", "updated_at", previous, run_start)


def crm_backfill_slices(spark: SparkSession, root: str, width_days: int = 7,
                        end: datetime = _utc(2025, 5, 1)) -> DataFrame:
    """Fixed backfill windows per account from its oldest change, empty windows skipped."""
    return inc.time_slices(changes_table(spark, root), "account_id", "updated_at", width_days * 86400, end)


# ---------------------------------------------------------------- jobs: catch-up in bounded batches

def catch_up(spark: SparkSession, changes: DataFrame, deletes: DataFrame, work_dir: str,
             max_records: int = 5000) -> tuple[DataFrame, DataFrame]:
    """Catch a current-state table up from an empty offset in bounded batches.

    The feed is dealt once into ``work_dir/feed/batch_no=<n>``, so that a round reads its own rows only: those
    past the offset up to the batch bound (equal cursors never split). Each round writes their type 1 winners
    to ``work_dir/log/batch_no=<n>``; its offset and row count are then saved in ``work_dir/offsets/<n>.json``.
    A few rounds run at a time, as winners merge in any order, but an offset is saved only after all rounds up
    to it. ``work_dir`` is a new folder for each run. Returns (round log, current-state table with deletes applied).
    """
    bounds = inc.batch_bounds(changes, "updated_at", max_records)
    feed = inc.numbered_batches(changes, "updated_at", [high for high, _ in bounds])
    feed.hint("rebalance", "batch_no").write.partitionBy("batch_no").parquet(f"{work_dir}/feed")

    def merge(batch_no: int) -> None:
        batch = spark.read.schema(changes.schema).parquet(f"{work_dir}/feed/batch_no={batch_no}")
        few = batch.coalesce(1 + bounds[batch_no - 1][1] // 100_000)
        current_state_with_tombstones(change_events(few, None)).write.parquet(f"{work_dir}/log/batch_no={batch_no}")

    offset = None
    with ThreadPoolExecutor(8) as rounds:
        for batch_no, _ in enumerate(rounds.map(merge, range(1, len(bounds) + 1)), 1):
            high, rows = bounds[batch_no - 1]
            write_bytes(f"{work_dir}/offsets/{batch_no}.json",
                        json.dumps({"batch_no": batch_no, "low": offset, "high": high, "rows": rows}).encode())
            offset = high
    schema = "batch_no int, low long, high long, rows long"
    saved = spark.read.schema(schema).json(f"{work_dir}/offsets") if bounds else spark.createDataFrame([], schema)
    log = spark.read.parquet(f"{work_dir}/log").drop("batch_no") if bounds else current_state_with_tombstones(change_events(changes.where("false"), None))
    return (saved.select("batch_no", F.timestamp_micros("low").alias("low"), F.timestamp_micros("high").alias("high"), "rows"),
            ch.current_rows(_merge_log_with_deletes(log, deletes)).select(*CURRENT_COLUMNS))


def _merge_log_with_deletes(log: DataFrame, deletes: DataFrame) -> DataFrame:
    """Combine per-batch winners (which keep their event time) with the tombstone feed."""
    tombs = deletes.where(F.col("deleted_at").isNotNull()).select(
        *KEYS, "account_id", F.lit(None).cast("timestamp").alias("updated_at"), "change_id",
        F.lit(None).cast("string").alias("payload"), F.col("deleted_at").alias("event_time"),
        F.lit(True).alias(ch.DELETED))
    return current_state_with_tombstones(log.unionByName(tombs))


def crm_incremental_catchup(spark: SparkSession, root: str, max_records: int = 5000) -> DataFrame:
    """Bounded catch-up of the CRM target from an empty offset: one logged row per round. The merged
    table is written once the last round is done."""
    from uuid import uuid4

    from changeflow.session import checkpoint_root
    work = f"{checkpoint_root(spark)}/crm_catchup-{uuid4().hex}"
    rounds, merged = catch_up(spark, changes_table(spark, root), deletes_table(spark, root), work, max_records)
    stored(merged, "crm-current")
    return rounds
