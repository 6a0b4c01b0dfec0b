"""FHIR ingestion jobs: bundles to current per-type tables and typed resource tables."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from functools import reduce
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.domains import fhir
from changeflow.domains.fhir_types import RESOURCE_TYPES, column_name, typed_resource, typed_table
from changeflow.operators.changes import latest_per_key
from changeflow.operators.incremental import check_cursor_contract
from changeflow.session import checkpoint_root, ship_package
from changeflow.sources.landed import read_table
from changeflow.sources.tables import stored


def fhir_resources(spark: SparkSession, root: str) -> DataFrame:
    """One row per bundle entry resource with the common columns (any resource type)."""
    res = fhir.bundle_resources(read_table(spark, root, "fhir_bundles"))
    return res.select("bundle_id", "position", "id", "resource_type", "last_updated", "raw_json", "extension")


def current(spark: SparkSession, root: str) -> DataFrame:
    return fhir.current_resources(fhir.bundle_resources(read_table(spark, root, "fhir_bundles")))


def fhir_current_resources(spark: SparkSession, root: str) -> DataFrame:
    """Current row per (resource_type, id), sequenced by lastUpdated.

    Each listed resource type is written to a table folder of its own and all others to the folder
    ``other``; resources without id or lastUpdated go to a quarantine table."""
    resources = fhir.bundle_resources(read_table(spark, root, "fhir_bundles"))
    stored(fhir.quarantined(resources), "fhir-quarantine")
    kind = F.when(F.col("resource_type").isin(*fhir.LISTED_TYPES), F.col("resource_type")).otherwise("other")
    tables = stored(fhir.current_resources(resources).withColumn("table_name", kind), "fhir-resources", "table_name")
    return tables.select("resource_type", "id", "last_updated", "bundle_id", "position", "raw_json")


def _typed(spark, root, types, builder, with_type=False):
    cur = current(spark, root).where(F.col("resource_type").isin(*types))
    v = F.try_parse_json("raw_json")
    lead = ["resource_type", "id"] if with_type else ["id"]
    return cur.select(*lead, *builder(v))


def fhir_patients(spark: SparkSession, root: str) -> DataFrame:
    """Typed Patient table with identifiers and telecom as nested columns."""
    return _typed(spark, root, ["Patient"], fhir.patient_columns)


def fhir_observations(spark: SparkSession, root: str) -> DataFrame:
    """Typed Observation table: value choices, coded fields and components."""
    return _typed(spark, root, ["Observation"], fhir.observation_columns)


def fhir_clinical(spark: SparkSession, root: str) -> DataFrame:
    """Typed Condition, AllergyIntolerance and Procedure rows."""
    return _typed(spark, root, ["Condition", "AllergyIntolerance", "Procedure"], fhir.clinical_columns, True)


def fhir_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Typed Encounter rows with diagnoses ordered by rank."""
    return _typed(spark, root, ["Encounter"], fhir.encounter_columns)


def fhir_medications(spark: SparkSession, root: str) -> DataFrame:
    """Typed MedicationRequest and Immunization rows."""
    return _typed(spark, root, ["MedicationRequest", "Immunization"], fhir.medication_columns, True)


def fhir_care_records(spark: SparkSession, root: str) -> DataFrame:
    """Current care plans, goals, devices and document references. Each type has its own elements, in the
    struct column named after it; the structs of the other types are null."""
    return care_records(current(spark, root))


def care_records(resources: DataFrame) -> DataFrame:
    kinds = ["CarePlan", "Goal", "Device", "DocumentReference"]
    typed = [F.when(F.col("resource_type") == k, typed_resource(F.col("raw_json"), k)).alias(column_name(k)) for k in kinds]
    return resources.where(F.col("resource_type").isin(kinds)).select("resource_type", "id", "last_updated", *typed)


def load_typed_tables(resources: DataFrame, target: str | None = None) -> DataFrame:
    """Write the current resources of every known type to a typed table of its own below ``target`` (by default
    the shared work folder). One row per type: its table's folder, rows, and the offset to go on from."""
    latest = stored(fhir.current_resources(resources).where(F.col("resource_type").isin(*RESOURCE_TYPES)), "fhir-current", "resource_type")
    loads = []
    for kind in RESOURCE_TYPES:
        table = stored(typed_table(latest, kind), f"fhir-{kind}", target=target)
        folder = F.regexp_extract(F.first("_metadata.file_path"), "^(.*)/[^/]*$", 1)
        loads.append(table.select("last_updated", "_metadata").agg(folder.alias("table_path"), F.count("*").alias("rows"), F.max("last_updated").alias("next_offset"))
                     .select(F.lit(kind).alias("resource_type"), "table_path", "rows", "next_offset"))
    return reduce(DataFrame.union, loads)


def fhir_typed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Typed tables of all clinical resource types, from landed bundles and API pages."""
    return load_typed_tables(fhir.bundle_resources(read_table(spark, root, "fhir_bundles")).unionByName(page_resources(spark, root))).drop("table_path")


def fhir_national_profile(spark: SparkSession, root: str) -> DataFrame:
    """Regional Patient profile: national number and ethnic category, first match wins."""
    return _typed(spark, root, ["Patient"], fhir.national_profile_columns)


def fhir_high_heart_rate(spark: SparkSession, root: str, code: str = "OBS-HRT-02", above: float = 90.0) -> DataFrame:
    """Nested query: observations of one code whose quantity is above a threshold."""
    obs = fhir_observations(spark, root)
    return obs.where((F.col("code") == code) & (F.col("value_quantity") > above)).select(
        "id", "subject_reference", F.col("value_quantity").alias("value"), "effective")


def patient_latest_observations(spark: SparkSession, root: str) -> DataFrame:
    """Latest observation per current patient and code, with the number of observations."""
    patients = fhir_patients(spark, root).select(F.col("id").alias("patient_id"))
    obs = (fhir_observations(spark, root).where(F.col("code").isNotNull())
           .withColumn("patient_id", F.regexp_extract("subject_reference", r"^Patient/(.+)$", 1))
           .where(F.col("subject_reference").startswith("Patient/")))
    joined = obs.join(patients, "patient_id", "left_semi")
    order = F.struct(F.col("effective").isNotNull(), F.col("effective"), F.col("id"))
    return joined.groupBy("patient_id", "code").agg(
        F.max_by(F.struct(F.col("id").alias("observation_id"), "effective", "value_quantity"), order).alias("w"),
        F.count(F.lit(1)).alias("observations"),
    ).select("patient_id", "code", "w.observation_id", "w.effective", "w.value_quantity", "observations")


def fhir_cursor_contract_check(spark: SparkSession, root: str,
                               since: datetime = datetime(2025, 4, 15, tzinfo=timezone.utc)) -> DataFrame:
    """Bundles where the server ignored the since filter: dated resources but none newer."""
    bundles = read_table(spark, root, "fhir_bundles")
    body = F.try_parse_json("body")
    entries = bundles.select("bundle_id", F.explode_outer(F.try_variant_get(body, "$.entry", "array<variant>")).alias("e"))
    updated = F.try_to_timestamp(F.try_variant_get("e", "$.resource.meta.lastUpdated", "string"))
    return check_cursor_contract(entries.withColumn("_u", updated), ["bundle_id"], F.col("_u"), since)


def accepted(resources: DataFrame, resource_type: str) -> DataFrame:
    """Current resources of one type. Those without id or lastUpdated are written to a quarantine
    folder of this run below the shared work folder, with the reason."""
    rows = resources.where(F.col("resource_type") == resource_type)
    reason = F.when(F.col("id").isNull(), "no_id").otherwise("no_last_updated")
    folder = f"{checkpoint_root(rows.sparkSession)}/fhir-quarantine-{uuid4().hex}/{resource_type}"
    fhir.quarantined(rows).withColumn("reason", reason).write.parquet(folder)
    return fhir.current_resources(rows)


def page_resources(spark: SparkSession, root: str) -> DataFrame:
    """Resources in the bundles of successful API pages."""
    pages = read_table(spark, root, "api_pages").where((F.col("source") == "fhir") & (F.col("status") == 200))
    return fhir.bundle_resources(pages.select(F.col("page_id").alias("bundle_id"), "fetched_at", "body"))


def coverage(resources: DataFrame) -> DataFrame:
    """Typed Coverage rows, one per id."""
    return accepted(resources, "Coverage").select("id", "last_updated", *fhir.coverage_columns(F.try_parse_json("raw_json")))


def diagnostic_reports(resources: DataFrame, observations: DataFrame) -> DataFrame:
    """One row per report and listed result, with the observation's code and measured value; a report
    without results has one row with null ``result_no``."""
    v = F.try_parse_json("raw_json")
    reports = (accepted(resources, "DiagnosticReport")
               .select(F.col("id").alias("report_id"), "last_updated", *fhir.report_columns(v))
               .select("*", F.posexplode_outer("results").alias("result_no", "observation_id")))
    measured = accepted(observations, "Observation").select(
        F.col("id").alias("observation_id"), fhir.first_coding_code(v, "code").alias("observation_code"),
        F.try_variant_get(v, "$.valueQuantity.value", "double").alias("value"))
    return reports.join(measured, "observation_id", "left").select(
        "report_id", "result_no", "last_updated", "status", "code", "patient_id", "issued", "conclusion",
        "observation_id", "observation_code", "value")


def fhir_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Who is insured by whom, in which order and period, from landed API pages."""
    return coverage(page_resources(spark, root))


def fhir_diagnostic_reports(spark: SparkSession, root: str) -> DataFrame:
    """Diagnostic reports from landed API pages with the observations of the landed bundles."""
    return diagnostic_reports(page_resources(spark, root), fhir.bundle_resources(read_table(spark, root, "fhir_bundles")))


def _references(resource) -> list[tuple[str, str, str]]:
    """``(path, target type, target id)`` of every literal reference in a parsed resource, at any depth."""
    found, waiting = [], [("", resource)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, list):
            waiting += [(path, v) for v in value]
        elif isinstance(value, dict):
            waiting += [(f"{path}.{name}" if path else name, v) for name, v in value.items() if isinstance(v, (dict, list))]
            text = value.get("reference")
            if isinstance(text, str) and "/" in text and not text.startswith(("#", "urn:")):
                target = text.split("/_history/")[0].split("/")[-2:]
                found += [(path, *target)] if len(target) == 2 else []
    return found


def fhir_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """References between resources by type and field, and how many of them lead to resources that were never
    loaded. Only the current version of each resource counts."""
    pages = read_table(spark, root, "fhir_bundles").select("fetched_at", F.col("bundle_id").alias("page"), "body").union(
        read_table(spark, root, "api_pages").where("source = 'fhir' and status = 200").select("fetched_at", "page_id", "body"))
    entries = pages.select("fetched_at", "page", F.posexplode(F.try_variant_get(F.try_parse_json("body"), "$.entry", "array<variant>")).alias("position", "e"))
    text = lambda field: F.try_variant_get("e", f"$.resource.{field}", "string")
    updated = F.try_to_timestamp(text("meta.lastUpdated"))
    resources = entries.select(text("resourceType").alias("type"), text("id").alias("id"), updated.alias("updated"), "fetched_at", "page", "position",
                               F.to_json(F.try_variant_get("e", "$.resource", "variant")).alias("body")).where("type is not null and id is not null and updated is not null")
    current = stored(latest_per_key(resources, ["type", "id"], ["updated", "fetched_at", "page", "position"], ["body"]), "fhir-current")

    def read(batches):
        for batch in batches:
            rows = [(kind, *found) for kind, body in zip(*(batch.column(c).to_pylist() for c in ("type", "body"))) for found in _references(json.loads(body))]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(4)], names=["source_type", "path", "target_type", "target_id"])

    ship_package(spark)
    links = current.select("type", "body").mapInArrow(read, "source_type string, path string, target_type string, target_id string").groupBy(
        "source_type", "path", "target_type", "target_id").agg(F.count("*").alias("n"))
    known = current.select(F.col("type").alias("target_type"), F.col("id").alias("target_id"), F.lit(True).alias("known"))
    missing = F.col("known").isNull()
    return links.join(known, ["target_type", "target_id"], "left").groupBy("source_type", "path", "target_type").agg(
        F.sum("n").alias("references"), F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("broken"), F.count_if(missing).alias("missing_targets"))
