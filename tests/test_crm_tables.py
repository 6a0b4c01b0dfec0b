"""CRM jobs over change rows made up for the test."""

import datetime as dt

import pytest

from changeflow.plans import crm
from changeflow.sources.landed import SCHEMAS

DAY = lambda n: dt.datetime(2025, 4, n)


def change(change_id, record, day, payload='{"a":1}', op="upsert"):
    return (change_id, "acc", "deals", record, day and DAY(day), op, False, None, payload)


@pytest.fixture
def landed(spark, tmp_path):
    def write(name, changes, deletes=()):
        root = f"{tmp_path}/{name}"
        spark.createDataFrame(changes, SCHEMAS["crm_changes"]).write.parquet(f"{root}/crm_changes.parquet")
        spark.createDataFrame(list(deletes), SCHEMAS["crm_deletes"]).write.parquet(f"{root}/crm_deletes.parquet")
        return root
    return write


def test_numbers_stay_as_written(spark, landed):
    payload = r'{"properties": {"b": 30707.0, "a": [1.50, -2E+3, "7.0", "x\"1.0\\"], "c": {"é/": null}}, "n": 1}'
    row = crm.crm_serialize_nested(spark, landed("a", [change(1, "r", 1, payload)])).first()
    assert row.properties_json == r'{"a":[1.50,-2E+3,"7.0","x\"1.0\\"],"b":30707.0,"c":{"é/":null}}'
    assert row.associations_json is None and row.raw_json == payload


def test_late_changes_rebuild_their_keys_only(spark, landed):
    first = [change(1, "r", 1), change(2, "r", 5, '{"a":2}'), change(3, "s", 1)]
    late = [change(4, "r", 3, '{"a":3}')]
    before = crm.crm_history(spark, landed("before", first))
    marked = before.replace({'{"a":1}': "untouched"}, subset=["payload"])
    root = landed("after", first + late)
    got = {(r.record_id, r.valid_from, r.valid_to, r.payload)
           for r in crm.crm_history(spark, root, marked, crm.changes_table(spark, root).where("change_id = 4")).collect()}
    assert got == {("r", DAY(1), DAY(3), '{"a":1}'), ("r", DAY(3), DAY(5), '{"a":3}'), ("r", DAY(5), None, '{"a":2}'), ("s", DAY(1), None, "untouched")}


def test_quarantine_is_written_apart(spark, landed):
    rows = [change(1, "r", 1), change(2, "r", None), change(3, "r", 1, " "), change(4, "r", 1, "{"), change(5, "r", 1, "[1]")]
    bad = crm.crm_change_quarantine(spark, landed("q", rows))
    assert {(r.change_id, r.reason) for r in bad.collect()} == {(2, "null_cursor"), (3, "empty_payload"), (4, "bad_json"), (5, "not_object")}
    apart = {flag: [f for f in bad.inputFiles() if f"quarantined={flag}/" in f] for flag in ("true", "false")}
    assert spark.read.parquet(*apart["true"]).count() == 4 and spark.read.parquet(*apart["false"]).count() == 1


def test_contacts_that_fail_keep_their_payload(spark):
    payloads = {1: '{"properties": {"email": 5, "is_subscribed": "no", "birthdate": "3/4/1990", "num_employees": "3.7", "address": {"city": "A", "x": 1}}}',
                2: '{"properties": {"birthdate": "soon", "num_employees": "", "address": "here"}}', 3: "[1]", 4: None, 5: "{", 6: '{"properties": {"address": {}, "email": null}}'}
    rows = [(k, "acc", "contacts", "r", None, "upsert", False, None, p) for k, p in payloads.items()] + [change(7, "r", 1)]
    got = {r.change_id: r for r in crm.conform_contacts(spark.createDataFrame(rows, SCHEMAS["crm_changes"])).collect()}
    assert {k: r.failed_fields for k, r in got.items()} == {
        1: [], 2: ["birthdate", "num_employees", "address"], 3: ["payload"], 4: ["payload"], 5: ["payload"], 6: []}
    assert (got[1].email, got[1].is_subscribed, got[1].birthdate, got[1].num_employees) == ("5", False, dt.date(1990, 3, 4), 3)
    assert tuple(got[1].address) == ("A", None, None) and tuple(got[6].address) == (None, None, None) and got[6].email is None
    assert got[1].payload is None and got[2].payload == payloads[2]


def test_schema_drift_counts_changes_by_path(spark, landed):
    payloads = ['{"id": 1, "properties": {"new": 1.5}}', '{"id": 2, "properties": {"new": 10.25, "deep": {"a": {"b": null}}}}', '{"properties": {"new": {}}}',
                '{"associations": {"x": {"y": 1}}, "line_items": [{"z": 1}]}', "[1]"]
    rows = [change(k, "r", 1, p) for k, p in enumerate(payloads)]
    got = {(r.path, r.status): r.rows for r in crm.crm_schema_drift(spark, landed("drift", rows + rows[:1])).collect()}
    assert {k[0]: n for k, n in got.items() if k[1] == "undeclared"} == {"properties.new": 3, "properties.deep.a.b": 1}
    unseen = {path for path, status in got if status == "unseen"}
    assert {"createdAt", "properties.email", "properties.address.city"} <= unseen and not {"id", "associations", "line_items"} & unseen
