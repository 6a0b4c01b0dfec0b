"""Streams that stop and go on end at the tables that the batch jobs give."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from changeflow.plans import crm
from changeflow.sources.landed import SCHEMAS, read_table
from changeflow.streaming.crm import run_history_stream
from changeflow.streaming.historian import read_latest, run_latest_stream
from changeflow.streaming.history import history_writer, message_versions, read_history
from tests.conftest import data_dir


@pytest.fixture
def few_partitions(spark):
    """A stream keeps state in each shuffle partition."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_streamed_crm_history_equals_the_batch_job(spark, tmp_path, few_partitions):
    root = data_dir("sf0.001")
    changes, deletes = (read_table(spark, root, t) for t in ("crm_changes", "crm_deletes"))
    for phase in (0, 1):  # dealt by hash, so versions arrive late and out of order
        for name, feed in (("changes", changes), ("deletes", deletes)):
            feed.where(F.pmod(F.xxhash64("change_id"), F.lit(2)) == phase).coalesce(1).write.parquet(f"{tmp_path}/{name}/phase={phase}")
        run_history_stream(spark, f"{tmp_path}/changes/*", f"{tmp_path}/deletes/*", f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    got, want = read_history(spark, f"{tmp_path}/table", crm.KEYS), crm.history(changes, deletes)
    assert got.select(*want.columns).exceptAll(want).isEmpty() and got.count() == want.count() > 0


def test_a_replayed_batch_adds_nothing_and_a_late_version_rebuilds_its_message(spark, tmp_path):
    def versions(*rows):
        day = lambda n: n and dt.datetime(2025, 3, n)
        return spark.createDataFrame([(m, day(at), day(gone), body) for m, at, gone, body in rows],
                                     "message_id string, last_modified_at timestamp, deleted_at timestamp, body_html string")

    write = history_writer(str(tmp_path), ["message_id"], message_versions)
    first, late = versions(("a", 1, None, "x"), ("a", 5, 5, ""), ("b", 2, None, "y"), ("b", 2, None, "y"), ("b", 2, None, "ye"), ("c", 1, 1, "")), versions(("a", 3, None, "z"), ("a", 7, None, "x"))
    for number, batch in ((0, first), (0, first), (1, late), (1, late)):
        write(batch, number)
    got = {(r["message_id"], r["version_no"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["body_html"])
           for r in read_history(spark, str(tmp_path), ["message_id"]).collect()}
    assert got == {("a", 1, 1, 3, "x"), ("a", 2, 3, 5, "z"), ("a", 3, 7, None, "x"), ("b", 1, 2, None, "ye")}
    assert {r["message_id"] for r in spark.read.parquet(f"{tmp_path}/history/batch_id=1").collect()} == {"a"}


def test_late_points_lose(spark, tmp_path, few_partitions):
    def land(number, *points):
        rows = [(tag, dt.datetime(2025, 4, 1, hour), value, True, False, False, False, "bar", dt.datetime(2025, 4, 2, number)) for tag, hour, value in points]
        spark.createDataFrame(rows, SCHEMAS["tag_values"]).coalesce(1).write.parquet(f"{tmp_path}/landing/part={number}")
        run_latest_stream(spark, f"{tmp_path}/landing/*", f"{tmp_path}/table", f"{tmp_path}/checkpoint")
        return {r["tag_webid"]: (r["ts"].hour, r["value"]) for r in read_latest(spark, f"{tmp_path}/table").collect()}

    assert land(0, ("a", 5, 1.0), ("a", 4, 9.0), ("b", 1, 2.0)) == {"a": (5, 1.0), "b": (1, 2.0)}
    assert land(1, ("a", 3, 7.0), ("b", 2, 3.0), ("c", 1, None)) == {"a": (5, 1.0), "b": (2, 3.0), "c": (1, None)}
    assert land(2, ("a", 5, 4.0)) == {"a": (5, 4.0), "b": (2, 3.0), "c": (1, None)}
