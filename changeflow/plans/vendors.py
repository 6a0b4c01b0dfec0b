"""Loads of whole sources from their landed API pages.

All tables of a source are loaded by one plan: the successful pages become records, and each table
keeps the last version of every key. A table whose records carry a modification time is read
incrementally, so rows that later runs don't return stay; any other table holds what its last run
returned. Failed requests and bodies that were cut off play no part, and pages that landed twice change
nothing. Each table is written to its own folder below the shared work folder.
"""

from __future__ import annotations

import csv
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.domains.catalog import catalog, from_edmx
from changeflow.functions.times import decode_source_time
from changeflow.operators.changes import latest_per_key
from changeflow.sources.connector import register
from changeflow.sources.landed import read_table
from changeflow.sources.tables import stored

PLACE = ["table_name", "scope", "run_at", "fetched_at", "page_id", "position"]


def successful_pages(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Pages of one source that arrived, with an empty ``scope`` for requests without one."""
    rows = read_table(spark, root, "api_pages").where(
        (F.col("source") == source) & (F.col("status") == 200) & F.col("body").isNotNull())
    return rows.select(F.col("resource").alias("table_name"), F.coalesce("scope", F.lit("")).alias("scope"),
                       "run_at", "fetched_at", "page_id", "body")


def _text(field: str) -> Column:
    return F.try_variant_get("r", f"$.{field}", "string")


def _time(field: str) -> Column:
    return F.try_to_timestamp(_text(field))


def listed(v: Column) -> Column:
    """The records of a response: the body itself if it is a list, else its first field that is one."""
    fields = F.map_values(F.try_variant_get(v, "$", "map<string,variant>"))
    inner = F.get(F.filter(fields, lambda x: F.schema_of_variant(x).startswith("ARRAY")), 0)
    return F.coalesce(F.try_variant_get(v, "$", "array<variant>"), F.try_variant_get(inner, "$", "array<variant>"))


def page_records(pages: DataFrame, records: Column | None = None) -> DataFrame:
    """One row per record, as ``r``. A page without records gives one row with a null ``position``, as
    it tells that its run found nothing."""
    parsed = pages.withColumn("v", F.try_parse_json("body")).where("v is not null")
    items = listed(F.col("v")) if records is None else records
    return parsed.select("table_name", "scope", "run_at", "fetched_at", "page_id", F.posexplode_outer(items).alias("position", "r"))


def current(records: DataFrame, keys: list[str], name: str, appended: tuple[str, ...] = ()) -> DataFrame:
    """Current rows of every table in ``records`` (columns ``PLACE``, ``modified_at`` and values).
    Tables in ``appended`` keep what earlier runs returned even without modification times."""
    rows = stored(records, f"{name}-records")
    kinds = rows.groupBy("table_name").agg(
        ((F.count("modified_at") > 0) | F.col("table_name").isin(*appended)).alias("_incremental"))
    runs = rows.groupBy("table_name", "scope").agg(F.max("run_at").alias("_last"))
    counted = (rows.join(kinds, "table_name").join(runs, ["table_name", "scope"])
               .where(F.col("position").isNotNull() & (F.col("_incremental") | (F.col("run_at") == F.col("_last")))))
    values = [c for c in records.columns if c not in (*PLACE, *keys)]
    order = ["modified_at", "fetched_at", "page_id", "position"]
    return latest_per_key(counted, ["table_name", *keys], order, values)


# ---------------------------------------------------------------- module-based CRM

def crm_modules_load(spark: SparkSession, root: str) -> DataFrame:
    """Records of every module that the CRM offers, with users, roles, profiles and junction tables.

    Deleted records go unless they were changed after the deletion. Attachments are appended: every
    version stays. Junction rows whose request names no table form the table ``related``.
    """
    records = page_records(successful_pages(spark, root, "crm_modules"))
    modules = records.where("table_name = 'modules'")
    last = modules.agg(F.max("run_at").alias("run_at"))
    offered = (modules.join(last, "run_at").where(F.try_variant_get("r", "$.api_supported", "boolean"))
               .select(_text("api_name").alias("scope")).distinct())
    in_module = F.col("table_name").isin("records", "deleted")
    parts = F.split("scope", "/")
    rows = (records.where(in_module).join(offered, "scope", "left_semi").select(*records.columns)
            .union(records.where(F.col("table_name").isin("users", "roles", "profiles", "related"))))
    deleted = F.col("table_name") == "deleted"
    table = F.when(in_module, F.col("scope")).when((F.col("table_name") == "related") & (F.col("scope") != ""), parts[0]).otherwise(F.col("table_name"))
    name = F.coalesce(_text("Name"), _text("name"), _text("full_name"))
    version = F.when((table == "Attachments") & ~deleted, F.sha2(F.to_json("r"), 256)).otherwise("")
    typed = rows.select(
        table.alias("table_name"), "scope", "run_at", "fetched_at", "page_id", "position",
        F.when(F.col("table_name") == "related", F.coalesce(F.get(parts, 1), F.lit(""))).otherwise("").alias("parent_id"), _text("id").alias("record_id"),
        version.alias("version"), F.coalesce(_time("deleted_time"), _time("Modified_Time")).alias("modified_at"),
        deleted.alias("deleted"), name.alias("name"), _text("Email").alias("email"), _text("Owner.id").alias("owner_id"),
        F.try_variant_get("r", "$.Amount", "double").alias("amount"), _text("status").alias("status"),
        F.to_json("r").alias("record"))
    # The run's list of deletions says nothing about which run read a module's records.
    kept = current(typed.where(~F.col("deleted")), ["parent_id", "record_id", "version"], "crm-modules", ("Attachments",))
    gone = (typed.where(F.col("deleted") & F.col("record_id").isNotNull()).groupBy("table_name", "record_id")
            .agg(F.max("modified_at").alias("deleted_at")))
    left = (kept.join(gone, ["table_name", "record_id"], "left")
            .where(F.col("deleted_at").isNull() | (F.col("modified_at") > F.col("deleted_at"))))
    return stored(left.select("table_name", "parent_id", "record_id", "modified_at", "name", "email", "owner_id", "amount",
                              "status", "record"), "crm-modules", "table_name")


# ---------------------------------------------------------------- HR service

def hr_odata_load(spark: SparkSession, root: str) -> DataFrame:
    """Current entities of every set of an OData service, keyed and typed by the service's metadata.

    ``properties`` holds the declared properties as text, with dates decoded; links and undeclared
    properties are left out.
    """
    pages = successful_pages(spark, root, "hr_odata")
    metadata = pages.where("table_name = '$metadata'")
    newest = metadata.agg(F.max_by("body", F.struct("fetched_at", "page_id")).alias("body"))
    types = catalog(from_edmx(newest, "body")).groupBy(F.col("table_name").alias("entity_type"), "primary_keys", "cursor_field").agg(
        F.map_from_entries(F.collect_set(F.struct("column_name", "spark_type"))).alias("declared"))
    records = page_records(pages.where("table_name <> '$metadata'"), F.try_variant_get("v", "$.d.results", "array<variant>"))
    typed = (records.withColumn("entity_type", F.regexp_extract(_text("__metadata.type"), r"([^.]+)$", 1))
             .join(types, "entity_type", "left")
             .withColumn("fields", F.try_variant_get("r", "$", "map<string,variant>")))

    def value(name: Column, field: Column) -> Column:
        text = F.try_variant_get(field, "$", "string")
        is_time = F.element_at("declared", name).isin("timestamp", "date")
        return F.when(is_time, F.date_format(decode_source_time(text), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")).otherwise(text)

    declared = F.map_filter("fields", lambda k, x: F.map_contains_key("declared", k))
    shaped = typed.withColumn("properties", F.transform_values(declared, value))
    key = F.to_json(F.transform("primary_keys", lambda k: F.element_at("properties", k)))
    rows = shaped.select(*PLACE, key.alias("entity_key"), F.try_to_timestamp(F.element_at("properties", F.col("cursor_field"))).alias("modified_at"),
                         "properties")
    return stored(current(rows, ["entity_key"], "hr-entities"), "hr-entities", "table_name")


# ---------------------------------------------------------------- product analytics

def product_analytics_load(spark: SparkSession, root: str) -> DataFrame:
    """Events by insert id, user profiles by last activity, cohorts and their members.

    Events without an insert id count as equal only if they are equal in everything.
    """
    pages = successful_pages(spark, root, "product_analytics")
    events = (pages.where("table_name = 'events'")
              .select("table_name", "scope", "run_at", "fetched_at", "page_id", F.posexplode(F.split("body", "\r?\n")).alias("position", "line"))
              .withColumn("r", F.try_parse_json("line")).drop("line").where(_text("event").isNotNull()))
    records = events.unionByName(page_records(pages.where("table_name <> 'events'")))
    member = F.when(F.col("table_name") == "cohort_members", F.col("scope")).otherwise("")
    user = F.coalesce(_text("$distinct_id"), _text("properties.distinct_id"))
    insert_id = F.coalesce(_text("properties.$insert_id"), F.sha2(F.to_json("r"), 256))
    rows = records.select(
        *PLACE, member.alias("cohort_id"),
        F.when(F.col("table_name") == "events", insert_id).otherwise(F.coalesce(user, _text("id"))).alias("record_id"),
        F.coalesce(F.timestamp_seconds(F.try_variant_get("r", "$.properties.time", "bigint")), _time("$properties.$last_seen")).alias("modified_at"),
        user.alias("distinct_id"), F.coalesce(_text("event"), _text("name"), _text("$properties.$name")).alias("name"),
        F.coalesce(_text("properties"), _text("$properties")).alias("properties"))
    return stored(current(rows, ["cohort_id", "record_id"], "product-analytics"), "product-analytics", "table_name")


# ---------------------------------------------------------------- mobile attribution

REPORT_COLUMNS = ["event_time", "event_name", "event_value", "event_revenue_usd", "attribution_id", "install_time",
                  "media_source", "campaign", "cost_value", "country_code"]


def csv_records(pages: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of CSV responses, with ``columns`` as text found by header name; empty fields are null."""
    lead = ["table_name", "scope", "run_at", "fetched_at", "page_id"]
    schema = pages.select(*lead).withColumn("position", F.lit(0)).withColumns({c: F.lit(None).cast("string") for c in columns}).schema

    def parse(batches):
        for batch in batches:
            for i, body in enumerate(batch.column("body")):
                lines = csv.reader(io.StringIO(body.as_py().lstrip("﻿"), newline=""))
                header = ["_".join(h.lower().split()) for h in next(lines, [])]
                at = [header.index(c) if c in header else len(header) for c in columns]
                rows = [[(line[k] or None) if k < len(line) else None for k in at] for line in lines if line]
                for start in range(0, len(rows), 10_000):
                    part = rows[start : start + 10_000]
                    fixed = [pa.repeat(batch.column(c)[i], len(part)) for c in lead]
                    texts = [pa.array([row[k] for row in part], pa.string()) for k in range(len(columns))]
                    yield pa.RecordBatch.from_arrays([*fixed, pa.array(range(start, start + len(part)), pa.int32()), *texts],
                                                     names=[*lead, "position", *columns])

    return pages.select(*lead, "body").mapInArrow(parse, schema)


def attribution_events(spark: SparkSession, root: str) -> DataFrame:
    """Last delivered version of every install, in-app event and uninstall, organic or not."""
    pages = successful_pages(spark, root, "mobile_attribution").where("table_name like '%_report'")
    rows = csv_records(pages, REPORT_COLUMNS)
    typed = rows.withColumns({
        "app_id": F.col("scope"), "event_time": F.try_to_timestamp("event_time"), "install_time": F.try_to_timestamp("install_time"),
        "event_revenue_usd": F.col("event_revenue_usd").try_cast("double"), "cost_value": F.col("cost_value").try_cast("double")})
    keys = ["table_name", "app_id", "attribution_id", "event_time", "event_name"]
    values = [c for c in REPORT_COLUMNS if c not in keys]
    return latest_per_key(typed, keys, ["fetched_at", "page_id", "position"], values)


def attribution_apps(spark: SparkSession, root: str) -> DataFrame:
    """The apps that the last run listed."""
    records = page_records(successful_pages(spark, root, "mobile_attribution").where("table_name = 'apps'")).select(
        *PLACE, F.lit(None).cast("timestamp").alias("modified_at"), _text("id").alias("app_id"),
        *[_text(f"attributes.{f}").alias(f"app_{f}") for f in ("name", "platform", "currency")])
    return current(records.where("app_id is not null or position is null"), ["app_id"], "mobile-apps").select(
        "table_name", "app_id", "app_name", "app_platform", "app_currency")


def mobile_attribution_load(spark: SparkSession, root: str) -> DataFrame:
    """The listed apps, and the install, in-app event and uninstall reports of all apps, one table each."""
    rows = attribution_events(spark, root).unionByName(attribution_apps(spark, root), allowMissingColumns=True)
    return stored(rows, "mobile-attribution", "table_name")


def install_revenue_by_source(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Installs per day and media source, their cost, and what they bought in their first ``days``."""
    events = stored(attribution_events(spark, root), "mobile-attribution", "table_name").where("attribution_id is not null")
    organic = F.col("table_name").startswith("organic_")
    installs = (events.where(F.col("table_name").isin("installs_report", "organic_installs_report") & F.col("event_time").isNotNull())
                .groupBy("attribution_id").agg(F.min(F.struct("event_time", organic.alias("organic"), "app_id", "media_source", "cost_value")).alias("i"))
                .select("attribution_id", "i.*").withColumnRenamed("event_time", "installed_at"))
    purchases = events.where(F.col("table_name").isin("in_app_events_report", "organic_in_app_events_report") & (F.col("event_name") == "purchase"))
    since = F.col("event_time") - F.col("installed_at")
    revenue = (purchases.select("attribution_id", "event_time", "event_revenue_usd").join(installs.select("attribution_id", "installed_at"), "attribution_id")
               .where((since >= F.make_dt_interval()) & (since < F.make_dt_interval(F.lit(days))))
               .groupBy("attribution_id").agg(F.coalesce(F.sum("event_revenue_usd"), F.lit(0.0)).alias("revenue")))
    return (installs.join(revenue, "attribution_id", "left")
            .groupBy(F.to_date("installed_at").alias("install_date"), "organic", "media_source")
            .agg(F.count("*").alias("installs"), F.coalesce(F.sum("cost_value"), F.lit(0.0)).alias("cost"),
                 F.count("revenue").alias("payers"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))


# ---------------------------------------------------------------- advertising

#: Id fields of advertising records, lowest level first: the first one present is the record's own.
AD_IDS = ["safetyProfileId", "assetId", "targetId", "keywordId", "adId", "adGroupId", "campaignId", "storeId", "portfolioId", "profileId"]


def marketplace_ads_load(spark: SparkSession, root: str) -> DataFrame:
    """Profiles and, for each, its portfolios, campaigns, ad groups, keywords, ads, targetings and stores."""
    records = page_records(successful_pages(spark, root, "marketplace_ads"))
    changed = F.coalesce(*[F.try_variant_get("r", f"$.{c}", "bigint") for c in ("lastUpdateTime", "modifiedTime", "lastUpdatedDate")])
    rows = records.select(
        *PLACE, F.col("scope").alias("profile_id"), F.coalesce(*[_text(c) for c in AD_IDS]).alias("record_id"),
        F.timestamp_millis(changed).alias("modified_at"), _text("name").alias("name"), F.lower(_text("state")).alias("state"),
        _text("portfolioId").alias("portfolio_id"), _text("campaignId").alias("campaign_id"), _text("adGroupId").alias("ad_group_id"),
        _text("storeId").alias("store_id"), F.try_variant_get("r", "$.bid", "double").alias("bid"))
    return stored(current(rows, ["profile_id", "record_id"], "marketplace-ads"), "marketplace-ads", "table_name")


#: The three levels of a product's tables, from the top, and the id of each.
AD_LEVELS = {"campaigns": "campaignId", "ad_groups": "adGroupId", "ads": "adId"}


def _ad_table(spark: SparkSession, root: str, product: str, level: str) -> DataFrame:
    """Current records of one advertising table, read by its name: ``id, profile_id, state, r``."""
    name = f"{product}_{'product_ads' if (product, level) == ('sponsored_display', 'ads') else level}"
    pages = spark.read.format("changeflow").options(source="pages", service="marketplace_ads", path=root, table=name).load()
    records = page_records(pages.select(F.col("resource").alias("table_name"), "scope", "run_at", "fetched_at", "page_id", "body"))
    if (product, level) == ("sponsored_display", "campaigns"):  # full reads without a modification time
        last = records.groupBy(F.col("scope").alias("_scope")).agg(F.max("run_at").alias("_last"))
        records = records.join(last, F.col("scope").eqNullSafe(F.col("_scope")) & (F.col("run_at") == F.col("_last"))).drop("_scope", "_last")
    changed = F.coalesce(*[F.try_variant_get("r", f"$.{c}", "bigint") for c in ("lastUpdateTime", "modifiedTime")])
    rows = records.select(F.try_variant_get("r", f"$.{AD_LEVELS[level]}", "bigint").alias("id"), F.col("scope").alias("profile_id"),
                          _text("name").alias("name"), _text("state").alias("state"), F.try_variant_get("r", "$.campaignId", "bigint").alias("campaign_id"),
                          F.try_variant_get("r", "$.adGroupId", "bigint").alias("ad_group_id"), changed.alias("changed"), "fetched_at", "page_id", "position")
    return latest_per_key(rows.where("id is not null"), ["id"], ["changed", "fetched_at", "page_id", "position"],
                          ["profile_id", "name", "state", "campaign_id", "ad_group_id"])


def marketplace_campaign_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Every campaign with its ads, and those of them that can be served: ad, ad group and campaign are enabled."""
    register(spark)
    enabled = F.coalesce(F.lower("state") == "enabled", F.lit(False))
    products = []
    for product in ("sponsored_product", "sponsored_brands", "sponsored_display"):
        campaigns, groups, ads = (_ad_table(spark, root, product, level) for level in AD_LEVELS)
        served = (ads.select("campaign_id", "ad_group_id", enabled.alias("on"))
                  .join(groups.select(F.col("id").alias("ad_group_id"), enabled.alias("group_on")), "ad_group_id", "left")
                  .groupBy("campaign_id").agg(F.count("*").alias("ads"), F.count_if(F.col("on") & F.col("group_on")).alias("on")))
        rows = campaigns.drop("campaign_id").withColumnRenamed("id", "campaign_id").join(served, "campaign_id", "left")
        products.append(rows.select(F.lit(product).alias("product"), "campaign_id", "profile_id", "name", "state", F.coalesce("ads", F.lit(0)).cast("long").alias("ads"),
                                    F.when(enabled, F.coalesce("on", F.lit(0))).otherwise(0).cast("long").alias("servable_ads")))
    return products[0].union(products[1]).union(products[2])


def social_ads_load(spark: SparkSession, root: str) -> DataFrame:
    """Ad accounts, campaign groups, campaigns and creatives, and their daily figures, of which a later
    run restates the days it reads again."""
    records = page_records(successful_pages(spark, root, "social_ads"))
    day = F.try_make_timestamp(*[F.try_variant_get("r", f"$.dateRange.start.{p}", "int") for p in ("year", "month", "day")],
                               F.lit(0), F.lit(0), F.lit(0))
    stamps = [F.try_variant_get("r", f"$.changeAuditStamps.{s}.time", "bigint") for s in ("lastModified", "created")]
    rows = records.select(
        *PLACE, F.coalesce(_text("id"), _text("pivotValues[0]")).alias("record_id"), day.cast("date").alias("date"),
        F.coalesce(F.timestamp_millis(F.coalesce(*stamps)), day).alias("modified_at"), _text("name").alias("name"),
        F.upper(_text("status")).alias("status"), F.coalesce(_text("account"), _text("sponsoredAccount")).alias("account_id"),
        F.coalesce(_text("campaign"), _text("campaignGroup")).alias("parent_id"),
        F.try_variant_get("r", "$.impressions", "bigint").alias("impressions"), F.try_variant_get("r", "$.clicks", "bigint").alias("clicks"),
        _text("costInLocalCurrency").try_cast("decimal(20,6)").alias("cost"))
    return stored(current(rows, ["record_id", "date"], "social-ads"), "social-ads", "table_name")


# ---------------------------------------------------------------- spreadsheets and documents

def spreadsheet_docs_load(spark: SparkSession, root: str, with_text: bool = True) -> DataFrame:
    """Spreadsheets, the rows of their last read (``row_index`` from 1), and documents, with their text
    unless ``with_text`` is off."""
    pages = successful_pages(spark, root, "docs")
    of_file = F.struct("fetched_at", "page_id")
    files = page_records(pages.where(F.col("table_name").isin("spreadsheets", "documents")))
    listed_files = current(files.select(*PLACE, _text("id").alias("file_id"), _time("modifiedTime").alias("modified_at"),
                                        _time("createdTime").alias("created_at"), _text("name").alias("name")), ["file_id"], "docs")
    texts = (pages.where(F.lit(with_text) & (F.col("table_name") == "document_text")).groupBy(F.col("scope").alias("file_id"))
             .agg(F.ltrim(F.max_by("body", of_file), F.lit("﻿")).alias("text")))
    none = lambda kind: F.lit(None).cast(kind)
    documents = listed_files.join(texts, "file_id", "left").select(
        "table_name", "file_id", none("int").alias("row_index"), "name", "created_at", "modified_at", none("array<string>").alias("cells"), "text")
    grids = (pages.where("table_name = 'sheet_values'").withColumn("v", F.try_parse_json("body")).where("v is not null")
             .groupBy(F.col("scope").alias("file_id")).agg(F.max_by("v", of_file).alias("v")))
    sheet_rows = (grids.select("file_id", F.posexplode(F.try_variant_get("v", "$.values", "array<array<string>>")).alias("position", "cells"))
                  .select(F.lit("sheet_values").alias("table_name"), "file_id", (F.col("position") + 1).alias("row_index"), none("string").alias("name"),
                          none("timestamp").alias("created_at"), none("timestamp").alias("modified_at"), "cells", none("string").alias("text")))
    return stored(documents.union(sheet_rows), "docs", "table_name")


# ---------------------------------------------------------------- analytics report pages

WHOLE, NUMBER = r"^\s*[+-]?\d+\s*$", r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def report_rows(pages: DataFrame) -> DataFrame:
    """Rows of report pages: values paired with their headers by position, metrics as numbers."""
    v = pages.withColumn("v", F.try_parse_json("body")).where(F.schema_of_variant("v").startswith("OBJECT"))
    named = "array<struct<name:string,type:string>>"
    rows = v.select(
        F.col("table_name").alias("report"), F.col("scope").alias("property_id"), "run_at", "fetched_at", "page_id",
        F.coalesce(F.try_variant_get("v", "$.dimensionHeaders", named), F.array().cast(named)).alias("dims"),
        F.coalesce(F.try_variant_get("v", "$.metricHeaders", named), F.array().cast(named)).alias("mets"),
        F.posexplode_outer(F.try_variant_get("v", "$.rows", "array<variant>")).alias("position", "r"))
    value = lambda side, i: F.try_variant_get(F.get(F.try_variant_get("r", f"$.{side}", "array<variant>"), i), "$.value", "string")
    iso = lambda h, text: F.when(h["name"].isin("date", "firstSessionDate"), F.regexp_replace(text, r"^(\d{4})(\d{2})(\d{2})$", "$1-$2-$3")).otherwise(text)
    dimensions = F.transform("dims", lambda h, i: F.struct(h["name"].alias("name"), F.coalesce(iso(h, value("dimensionValues", i)), F.lit("")).alias("value")))
    valid = lambda h, text: F.when(h["type"] == "TYPE_INTEGER", text.rlike(WHOLE)).otherwise(text.rlike(NUMBER))
    number = lambda h, text: F.when(valid(h, text), F.trim(text).try_cast("double"))
    metrics = F.transform("mets", lambda h, i: F.struct(h["name"].alias("name"), number(h, value("metricValues", i)).alias("value")))
    return rows.select("report", "property_id", "run_at", "fetched_at", "page_id", "position", dimensions.alias("d"),
                       F.exists("dims", lambda h: h["name"] == "date").alias("dated"), metrics.alias("m"), "mets")


def web_report_pages_load(spark: SparkSession, root: str) -> DataFrame:
    """Analytics reports from landed report pages. Later runs restate the days they read again; reports
    without a date hold what the last run returned. Each report also gets a table with a typed column per
    dimension and metric, and the last date of each is saved, from which the next run can go on."""
    pages = successful_pages(spark, root, "web_reports")
    rows = stored(report_rows(pages), "report-rows")
    runs = rows.groupBy("report").agg(F.max("run_at").alias("last_run"))
    kept = rows.join(runs, "report").where("position is not null and (dated or run_at = last_run)")
    dimensions = F.array_join(F.transform("d", lambda x: x["value"]), "|")
    day = F.try_to_date(F.get(F.filter("d", lambda x: x["name"] == "date"), 0)["value"])
    last = latest_per_key(kept.withColumn("dimensions", dimensions), ["report", "property_id", "dimensions"],
                          ["fetched_at", "page_id", "position"], ["d", "m", "mets"])
    result = stored(last.withColumn("date", day).withColumn("metrics", F.map_from_entries("m")), "reports", "report")
    write_report_tables(result)
    stored(result.groupBy("report").agg(F.max("date").alias("last_date")), "report-cursors")
    return result.select("report", F.nullif("property_id", F.lit("")).alias("property_id"), "dimensions", "date", "metrics")


def write_report_tables(result: DataFrame) -> dict[str, DataFrame]:
    """One table per report with its own columns. Only the headers of the reports reach the driver."""
    headers = result.groupBy("report").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.transform("d", lambda x: x["name"]))))).alias("dims"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("mets")))).alias("mets")).collect()
    tables = {}
    for h in headers:
        named = F.map_from_entries("d")
        dims = [(F.try_to_date(named[c]) if c in ("date", "firstSessionDate") else named[c]).alias(c) for c in h.dims]
        mets = [F.col("metrics")[m.name].cast("bigint" if m.type == "TYPE_INTEGER" else "double").alias(m.name) for m in h.mets]
        tables[h.report] = stored(result.where(F.col("report") == h.report).select("property_id", *dims, *mets), f"report-{h.report}")
    return tables
