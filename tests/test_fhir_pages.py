"""Typed coverage and report rows from bundles made up for the test."""

import json
from datetime import datetime

from changeflow.domains.fhir import bundle_resources, current_resources
from changeflow.plans.fhir import care_records, coverage, diagnostic_reports, load_typed_tables

T1, T2 = "2025-04-01T10:00:00Z", "2025-04-02T10:00:00+02:00"


def bundle(spark, *resources):
    body = json.dumps({"resourceType": "Bundle", "entry": [{"resource": r} for r in resources]})
    rows = [(1, datetime(2025, 4, 3), body), (2, datetime(2025, 4, 3), "{cut off"), (3, datetime(2025, 4, 3), None)]
    return bundle_resources(spark.createDataFrame(rows, "bundle_id long, fetched_at timestamp, body string"))


def test_coverage_keeps_the_latest_version(spark):
    old = {"resourceType": "Coverage", "id": "c1", "meta": {"lastUpdated": T1}, "status": "draft"}
    new = old | {"meta": {"lastUpdated": T2}, "status": "active", "beneficiary": {"reference": "https://x/Patient/p1"},
                 "payor": [{"reference": "Organization/b"}, {"reference": "Organization/a"}], "order": 2, "period": {"start": "2025-01"}}
    bare = {"resourceType": "Coverage", "id": "c2", "meta": {"lastUpdated": T1}}
    undated = {"resourceType": "Coverage", "id": "c3"}
    got = {r.id: r for r in coverage(bundle(spark, new, old, bare, undated)).collect()}
    assert set(got) == {"c1", "c2"} and got["c2"].payors == [] and got["c2"].status is None
    c = got["c1"]
    assert (c.status, c.beneficiary_id, c.payors, c.coverage_order, c.period_start, c.period_end) == (
        "active", "p1", ["Organization/b", "Organization/a"], 2, "2025-01", None)


def test_reports_carry_measured_values(spark):
    meta = {"meta": {"lastUpdated": T1}}
    report = {"resourceType": "DiagnosticReport", "id": "r1", "subject": {"reference": "Patient/p1"},
              "result": [{"reference": "Observation/o1"}, {"reference": "Observation/unknown"}]} | meta
    empty = {"resourceType": "DiagnosticReport", "id": "r2"} | meta
    seen = {"resourceType": "Observation", "id": "o1", "code": {"coding": [{"code": "718-7"}]}, "valueQuantity": {"value": 13.5}} | meta
    rows = diagnostic_reports(bundle(spark, report, empty), bundle(spark, seen)).collect()
    assert {(r.report_id, r.result_no, r.observation_id, r.observation_code, r.value) for r in rows} == {
        ("r1", 0, "o1", "718-7", 13.5), ("r1", 1, "unknown", None, None), ("r2", None, None, None, None)}


def test_care_records_have_their_own_elements(spark):
    meta = {"meta": {"lastUpdated": T1}}
    plan = {"resourceType": "CarePlan", "id": "p", "status": "active", "period": {"start": "2025-01"}, "note": "not a list",
            "activity": [{"detail": {"status": "scheduled", "code": {"text": "Walk"}}}]} | meta
    goal = {"resourceType": "Goal", "id": "g", "lifecycleStatus": "active", "startDate": "2025",
            "target": [{"detailQuantity": {"value": 80, "unit": "kg"}, "dueDate": "2025-12"}, {"detailBoolean": True}]} | meta
    device = {"resourceType": "Device", "id": "d", "deviceName": [{"name": "Pump", "type": "model-name"}], "lotNumber": "7"} | meta
    paper = {"resourceType": "DocumentReference", "id": "f", "content": [{"attachment": {"url": "Binary/1", "size": 5_000_000_000}}]} | meta
    got = {r.resource_type: r for r in care_records(current_resources(bundle(spark, plan, goal, device, paper, plan | {"id": None}))).collect()}
    assert len(got) == 4 and got["Goal"].care_plan is None and got["CarePlan"].goal is None
    plan, goal = got["CarePlan"].care_plan, got["Goal"].goal
    assert (plan.status, plan.period.start, plan.period.end, plan.addresses, plan.title) == ("active", "2025-01", None, [], None)
    assert [(a.detail.status, a.detail.code.text) for a in plan.activity] == [("scheduled", "Walk")]
    assert (goal.lifecycle_status, goal.start_date) == ("active", "2025")
    assert [(t.detailQuantity and t.detailQuantity.value, t.detailBoolean, t.dueDate) for t in goal.target] == [(80.0, None, "2025-12"), (None, True, None)]
    assert got["Device"].device.device_name[0].name == "Pump" and got["Device"].device.lot_number == "7"
    assert got["DocumentReference"].document_reference.content[0].attachment.size == 5_000_000_000


def test_every_type_gets_its_table(spark, tmp_path):
    meta = {"meta": {"lastUpdated": T1}}
    order = {"resourceType": "MedicationRequest", "id": "m", "dispenseRequest": {"numberOfRepeatsAllowed": 2, "quantity": {"value": 30}},
             "dosageInstruction": [{"text": "daily", "timing": {"repeat": {"frequency": 1, "periodUnit": "d", "when": ["MORN"]}}}]} | meta
    visit = {"resourceType": "Encounter", "id": "e", "class": {"code": "AMB"}, "participant": [{"individual": {"reference": "Practitioner/1"}}],
             "location": [{"location": {"reference": "Location/2"}, "status": "active"}]} | meta
    newer = visit | {"meta": {"lastUpdated": T2}, "location": []}
    value = {"resourceType": "Observation", "id": "o", "valueInteger": 3, "referenceRange": [{"low": {"value": 1.5}}],
             "performer": [{"reference": "Practitioner/1"}]} | meta
    loads = {r.resource_type: r for r in load_typed_tables(bundle(spark, order, visit, newer, value), str(tmp_path)).collect()}
    assert {k: r.rows for k, r in loads.items() if r.rows} == {"MedicationRequest": 1, "Encounter": 1, "Observation": 1} and len(loads) == 14
    read = lambda kind: spark.read.parquet(loads[kind].table_path).first()
    order, visit, value = read("MedicationRequest"), read("Encounter"), read("Observation")
    assert (order.dispense_request.numberOfRepeatsAllowed, order.dosage_instruction[0].timing.repeat.when) == (2, ["MORN"])
    assert visit["class"].code == "AMB" and visit.location == [] and visit.participant[0].individual.reference == "Practitioner/1"
    assert visit.last_updated == loads["Encounter"].next_offset == datetime(2025, 4, 2, 8)
    assert (value.value_integer, value.reference_range[0].low.value, value.performer[0].reference) == (3, 1.5, "Practitioner/1")
