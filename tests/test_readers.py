"""Readers of exports, service pages and metadata, on small inputs made up for the tests."""

import datetime as dt
import json
import zipfile
from decimal import Decimal

from changeflow.domains.catalog import from_edmx, from_json_descriptors
from changeflow.domains.historian import stream_set_values
from changeflow.sources.blobs import write_blobs


def test_stream_sets_have_default_quality_flags(spark):
    points = [{"Timestamp": "2025-04-01T02:00:00+02:00", "Value": 1.5, "UnitsAbbreviation": "bar"},
              {"Timestamp": "2025-04-01T00:01:00Z", "Value": {"Name": "Bad", "Value": 3}, "Good": False, "Questionable": True}, {"Value": 2}]
    body = json.dumps({"Items": [{"WebId": "t", "Items": points}, {"Items": points}, {"WebId": "u", "Items": []}]})
    got = {tuple(r) for r in stream_set_values(spark.createDataFrame([(body,), ("no json",)], "body string")).collect()}
    assert got == {("t", dt.datetime(2025, 4, 1), 1.5, True, False, False, False, "bar"),
                   ("t", dt.datetime(2025, 4, 1, 0, 1), None, False, True, False, False, None)}


def test_columns_and_keys_from_both_kinds_of_metadata(spark):
    edmx = """<edmx:Edmx xmlns:edmx="e"><Schema xmlns="s"><EntityType Name="User"><Key><PropertyRef Name="id"/></Key>
        <Property Name="id" Type="Edm.String" Nullable="false"/><Property Name="hired" Type="Edm.DateTime"/></EntityType></Schema></edmx:Edmx>"""
    got = {tuple(r) for r in from_edmx(spark.createDataFrame([(edmx,)], "x string"), "x").collect()}
    assert got == {("User", "id", "Edm.String", True, False), ("User", "hired", "Edm.DateTime", False, True)}
    fields = json.dumps({"fields": [{"name": "id", "type": "number", "key": True, "nullable": False}, {"name": "note", "type": "string"}]})
    got = {tuple(r) for r in from_json_descriptors(spark.createDataFrame([("deals", fields)], "t string, b string"), "t", "b").collect()}
    assert got == {("deals", "id", "number", True, False), ("deals", "note", "string", False, True)}


def test_files_are_written_by_their_keys(spark, tmp_path):
    def fetch(row):
        if row["image"] == "gone":
            raise OSError("not found")
        return row["image"].encode()

    rows = spark.createDataFrame([("s", "one"), ("s", "gone"), (None, "two"), ("t", "one")], "study string, image string")
    got = {(r.study, r.image): r.file_path for r in write_blobs(rows, str(tmp_path), ["study", "image"], fetch).collect()}
    assert got == {("s", "one"): f"{tmp_path}/s/one.dcm", ("s", "gone"): None, (None, "two"): None, ("t", "one"): f"{tmp_path}/t/one.dcm"}
    assert sorted(str(p.relative_to(tmp_path)) for p in tmp_path.rglob("*") if p.is_file() and not p.name.startswith(".")) == ["s/one.dcm", "t/one.dcm"]
