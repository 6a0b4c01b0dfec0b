"""FHIR R4: bundle unwrapping and typed builders for the shared datatypes and resource types.

Builders take the parsed resource (a variant column) and return Columns, so one projection types
a whole table in the JVM. A missing list becomes ``[]``; a missing scalar or object is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.json import kind, path, sub

LISTED_TYPES = ["Patient", "Observation", "Encounter", "Condition", "MedicationRequest", "Immunization",
                "AllergyIntolerance", "Procedure", "CarePlan", "Goal", "Device", "DocumentReference",
                "DiagnosticReport", "Coverage"]
COMMON_COLUMNS = ["id", "resource_type", "last_updated", "raw_json", "extension"]


def s(v: Column, *p) -> Column:
    """Text at a path (strings unquoted)."""
    return F.try_variant_get(v, path(*p), "string")


def ts(v: Column, *p) -> Column:
    """A FHIR dateTime or instant at a path as a UTC timestamp (offsets applied)."""
    return F.try_to_timestamp(s(v, *p))


def arr(v: Column, *p) -> Column:
    """Array of variants at a path, ``[]`` when missing."""
    return F.coalesce(F.try_variant_get(v, path(*p), "array<variant>"), F.array().cast("array<variant>"))


def first_coding_code(v: Column, *p) -> Column:
    return s(v, *p, "coding", 0, "code")


def system_value(x: Column) -> Column:
    return F.struct(s(x, "system").alias("system"), s(x, "value").alias("value"))


def codeable_concept(x: Column) -> Column:
    return F.struct(s(x, "text").alias("text"), s(x, "coding", 0, "system").alias("system"),
                    s(x, "coding", 0, "code").alias("code"), s(x, "coding", 0, "display").alias("display"))


def reference_or(v: Column, *names: str) -> Column:
    """First present ``<name>.reference``."""
    return F.coalesce(*[s(v, n, "reference") for n in names])


def bundle_resources(bundles: DataFrame) -> DataFrame:
    """One row per ``entry[].resource`` object of each bundle, with the common columns."""
    body = F.try_parse_json("body")
    entries = bundles.select("bundle_id", "fetched_at",
                             F.posexplode(F.try_variant_get(body, "$.entry", "array<variant>")).alias("position", "entry"))
    res = sub(F.col("entry"), path("resource"))
    rows = entries.select("bundle_id", "fetched_at", F.col("position").cast("int").alias("position"), res.alias("r"))
    r = F.col("r")
    return rows.where(kind(r) == "OBJECT").select(
        "bundle_id", "fetched_at", "position",
        s(r, "id").alias("id"), s(r, "resourceType").alias("resource_type"),
        ts(r, "meta", "lastUpdated").alias("last_updated"),
        F.to_json(r).alias("raw_json"), F.to_json(sub(r, path("extension"))).alias("extension"),
    )


def current_resources(resources: DataFrame) -> DataFrame:
    """Latest row per (resource_type, id): greatest last_updated, then bundle fetch time, bundle id,
    position. Rows lacking id or lastUpdated are left to ``quarantined``."""
    ok = resources.where(F.col("id").isNotNull() & F.col("last_updated").isNotNull())
    winner = F.max_by(F.struct("last_updated", "bundle_id", "position", "raw_json", "extension"),
                      F.struct("last_updated", "fetched_at", "bundle_id", "position"))
    return (ok.groupBy("resource_type", "id").agg(winner.alias("w"))
            .select("resource_type", "id", "w.*"))


def quarantined(resources: DataFrame) -> DataFrame:
    return resources.where(F.col("id").isNull() | F.col("last_updated").isNull())


def patient_columns(v: Column) -> list[Column]:
    birth = s(v, "birthDate")
    return [
        s(v, "name", 0, "family").alias("family"),
        F.coalesce(F.try_variant_get(v, path("name", 0, "given"), "array<string>"), F.array().cast("array<string>")).alias("given"),
        s(v, "gender").alias("gender"),
        F.when(birth.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(birth, "yyyy-MM-dd")).alias("birth_date"),
        F.try_variant_get(v, path("active"), "boolean").alias("active"),
        F.try_variant_get(v, path("deceasedBoolean"), "boolean").alias("deceased_boolean"),
        ts(v, "deceasedDateTime").alias("deceased_datetime"),
        F.transform(arr(v, "identifier"), system_value).alias("identifiers"),
        F.transform(arr(v, "telecom"), system_value).alias("telecom"),
    ]


def observation_columns(v: Column) -> list[Column]:
    component = F.transform(arr(v, "component"), lambda c: F.struct(
        first_coding_code(c, "code").alias("code"),
        F.try_variant_get(c, path("valueQuantity", "value"), "double").alias("value"),
        s(c, "valueQuantity", "unit").alias("unit")))
    return [
        s(v, "status").alias("status"),
        first_coding_code(v, "code").alias("code"),
        s(v, "code", "coding", 0, "display").alias("code_display"),
        s(v, "subject", "reference").alias("subject_reference"),
        ts(v, "effectiveDateTime").alias("effective"),
        F.try_variant_get(v, path("valueQuantity", "value"), "double").alias("value_quantity"),
        s(v, "valueQuantity", "unit").alias("value_unit"),
        s(v, "valueString").alias("value_string"),
        s(v, "valueCodeableConcept", "text").alias("value_concept"),
        component.alias("components"),
    ]


def clinical_columns(v: Column) -> list[Column]:
    manifestations = F.flatten(F.transform(arr(v, "reaction"), lambda r: F.transform(
        arr(r, "manifestation"), lambda m: s(m, "text"))))
    return [
        reference_or(v, "subject", "patient").alias("subject_reference"),
        F.coalesce(s(v, "code", "text"), s(v, "code", "coding", 0, "display")).alias("code_text"),
        first_coding_code(v, "clinicalStatus").alias("clinical_status"),
        s(v, "status").alias("status"),
        ts(v, "onsetDateTime").alias("onset"),
        manifestations.alias("manifestations"),
    ]


def encounter_columns(v: Column) -> list[Column]:
    ranked = F.transform(arr(v, "diagnosis"), lambda d: F.struct(
        F.coalesce(F.try_variant_get(d, path("rank"), "int"), F.lit(2147483647)).alias("rank"),
        s(d, "condition", "reference").alias("ref")))
    return [
        s(v, "status").alias("status"),
        s(v, "class", "code").alias("class_code"),
        s(v, "subject", "reference").alias("subject_reference"),
        ts(v, "period", "start").alias("period_start"),
        ts(v, "period", "end").alias("period_end"),
        F.transform(F.array_sort(ranked), lambda x: x["ref"]).alias("diagnoses"),
    ]


def medication_columns(v: Column) -> list[Column]:
    return [
        s(v, "status").alias("status"),
        reference_or(v, "subject", "patient").alias("subject_reference"),
        F.coalesce(s(v, "medicationCodeableConcept", "text"), s(v, "vaccineCode", "text")).alias("medication_text"),
        s(v, "dosageInstruction", 0, "text").alias("first_dose_text"),
        s(v, "dosageInstruction", 0, "timing", "code", "coding", 0, "code").alias("first_timing_code"),
    ]


def first_match(items: Column, field: str, value: str, pick) -> Column:
    """``pick`` applied to the first element whose ``field`` equals ``value``."""
    hit = F.get(F.filter(items, lambda x: s(x, field) == value), 0)
    return pick(hit)


NATIONAL_NUMBER_SYSTEM = "https://fhir.example.org/Id/national-number"
ETHNIC_CATEGORY_URL = "https://fhir.example.org/StructureDefinition/ethnic-category"


def national_profile_columns(v: Column, number_system: str = NATIONAL_NUMBER_SYSTEM,
                             ethnic_url: str = ETHNIC_CATEGORY_URL) -> list[Column]:
    return [
        first_match(arr(v, "identifier"), "system", number_system, lambda x: s(x, "value")).alias("national_number"),
        first_match(arr(v, "extension"), "url", ethnic_url,
                    lambda x: s(x, "valueCodeableConcept", "coding", 0, "code")).alias("ethnic_category"),
    ]


def reference_id(reference: Column) -> Column:
    """The id a reference ends with."""
    return F.substring_index(reference, "/", -1)


def coverage_columns(v: Column) -> list[Column]:
    """Who is insured by whom. Period ends stay text, as FHIR allows partial dates."""
    payors = F.transform(arr(v, "payor"), lambda p: s(p, "reference"))
    return [
        s(v, "status").alias("status"), reference_id(s(v, "beneficiary", "reference")).alias("beneficiary_id"),
        s(v, "subscriberId").alias("subscriber_id"), F.filter(payors, lambda p: p.isNotNull()).alias("payors"),
        F.try_variant_get(v, path("order"), "bigint").alias("coverage_order"),
        s(v, "period", "start").alias("period_start"), s(v, "period", "end").alias("period_end"),
    ]


def report_columns(v: Column) -> list[Column]:
    """A diagnostic report with the references of its results as ``results``."""
    return [
        s(v, "status").alias("status"), first_coding_code(v, "code").alias("code"),
        reference_id(s(v, "subject", "reference")).alias("patient_id"), ts(v, "issued").alias("issued"),
        s(v, "conclusion").alias("conclusion"),
        F.transform(arr(v, "result"), lambda r: reference_id(s(r, "reference"))).alias("results"),
    ]
