"""References between clinical resources, on small built bundles."""

import datetime as dt
import json

from changeflow.plans.fhir import fhir_reference_check
from changeflow.sources.landed import SCHEMAS


def test_references_are_followed_at_any_depth(spark, tmp_path):
    def bundle(*resources):
        return json.dumps({"resourceType": "Bundle", "entry": [{"resource": r | {"meta": {"lastUpdated": when}}} for r, when in resources]})

    patient = {"resourceType": "Patient", "id": "1"}
    old, new = ({"resourceType": "Observation", "id": "o", "subject": {"reference": r}} for r in ("Patient/9", "https://fhir.example.com/Patient/1/_history/4"))
    new |= {"subject2": None, "member": [{"actor": {"reference": "Patient/8"}}, {"actor": {"reference": "Patient/8"}}, {"actor": {"reference": "#in"}}, {"actor": {"reference": "urn:uuid:a/b"}}]}
    day = dt.datetime(2025, 3, 1)
    spark.createDataFrame([(1, "Patient", 1, day, bundle((patient, "2025-03-01T00:00:00Z"), (new, "2025-03-02T00:00:00Z"))),
                           (2, "Observation", 1, day, bundle((old, "2025-03-01T00:00:00Z"))), (3, "Observation", 2, day, "{cut")],
                          SCHEMAS["fhir_bundles"]).write.parquet(f"{tmp_path}/fhir_bundles.parquet")
    report = {"resourceType": "DiagnosticReport", "id": "d", "result": [{"reference": "Observation/o"}, {"reference": "Observation/x"}]}
    spark.createDataFrame([(1, "fhir", "DiagnosticReport", None, "u", day, day, 200, bundle((report, "2025-03-01T00:00:00Z")))],
                          SCHEMAS["api_pages"]).write.parquet(f"{tmp_path}/api_pages.parquet")
    assert {tuple(r) for r in fhir_reference_check(spark, str(tmp_path)).collect()} == {
        ("Observation", "subject", "Patient", 1, 0, 0), ("Observation", "member.actor", "Patient", 2, 2, 1),
        ("DiagnosticReport", "result", "Observation", 2, 1, 1)}
