"""DICOM JSON: tag lookups in either hex case, first values, person names, integer strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changeflow.functions.json import kind, path, sub

# Tags (group+element, hex) of the fields the study, series and instance tables carry.
STUDY_TAGS = {
    "study_instance_uid": "0020000D", "patient_id": "00100020", "patient_name": "00100010",
    "study_date": "00080020", "study_time": "00080030", "accession_number": "00080050",
    "study_description": "00081030", "modalities_in_study": "00080061",
    "number_of_series": "00201206", "number_of_instances": "00201208",
}
SERIES_TAGS = {
    "series_instance_uid": "0020000E", "study_instance_uid": "0020000D", "modality": "00080060",
    "series_description": "0008103E", "body_part_examined": "00180015", "series_date": "00080021",
    "series_number": "00200011",
}
INSTANCE_TAGS = {
    "sop_instance_uid": "00080018", "series_instance_uid": "0020000E", "sop_class_uid": "00080016",
    "instance_number": "00200013", "study_instance_uid": "0020000D", "content_date": "00080023",
}
NAME_FORMS = ["Alphabetic", "Ideographic", "Phonetic"]


def element(v: Column, tag: str) -> Column:
    """The ``{vr, Value}`` element of a tag written in upper or lower case hex."""
    return F.coalesce(sub(v, path(tag.upper())), sub(v, path(tag.lower())))


def values(v: Column, tag: str) -> Column:
    return F.try_variant_get(element(v, tag), "$.Value", "array<variant>")


def first_text(v: Column, tag: str) -> Column:
    return F.try_variant_get(element(v, tag), "$.Value[0]", "string")


def all_text(v: Column, tag: str) -> Column:
    return F.try_variant_get(element(v, tag), "$.Value", "array<string>")


def person_name(v: Column, tag: str) -> Column:
    first = sub(element(v, tag), "$.Value[0]")
    forms = [F.try_variant_get(first, path(f), "string") for f in NAME_FORMS]
    return F.when(kind(first) == "OBJECT", F.coalesce(*forms)).otherwise(F.try_variant_get(first, "$", "string"))


def integer(v: Column, tag: str) -> Column:
    """Value[0] as a long when it is an integer (number or integer text), else null."""
    d = F.try_variant_get(element(v, tag), "$.Value[0]", "decimal(38,10)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))
