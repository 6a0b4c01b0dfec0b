"""The Spark data source: parts, conditions, offsets and restarts; and the jobs that read through it."""

import json
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from changeflow.plans.vendors import marketplace_campaign_delivery
from changeflow.session import checkpoint_root, storage
from changeflow.sources.connector import LandedSource, PageSource, TokenSource, register
from changeflow.streaming.history import message_history_stream
from changeflow.streaming.offsets import deliver

START = datetime(2025, 3, 1, tzinfo=timezone.utc)
HITS = "property_id string, hit_id long, ingested_at timestamp"


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    """1,000 hits in row groups of 100, in the order of landing but for the last, which has no time."""
    folder = tmp_path_factory.mktemp("landed")
    times = [START + timedelta(minutes=i // 2) for i in range(999)] + [None]
    hits = pa.table({"property_id": ["p"] * 1000, "hit_id": list(range(1000)), "ingested_at": pa.array(times, pa.timestamp("us", "UTC"))})
    pq.write_table(hits, folder / "web_hits.parquet", row_group_size=100)
    return str(folder)


def read(source, parts, columns=("hit_id",)):
    return [row["hit_id"] for part in parts for batch in source.read(json.loads(json.dumps(part)), list(columns)) for row in batch.to_pylist()]


def test_parts_are_the_table_without_overlap(landed):
    source = LandedSource({"path": landed, "table": "web_hits", "rows": "30"})
    parts = source.parts()
    assert len(parts) == 40
    assert sorted(read(source, parts)) == list(range(1000))


def test_conditions_leave_parts_unread(spark, landed):
    source = LandedSource({"path": landed, "table": "web_hits"})
    assert len(source.parts(conditions=[("hit_id", ">=", 750)])) == 3
    register(spark)
    some = spark.read.format("changeflow").schema(HITS).options(path=landed, table="web_hits").load().where("hit_id >= 750 and property_id in ('p', 'q')")
    assert some.rdd.getNumPartitions() == 3 and some.count() == 250


@pytest.mark.parametrize("kind", [LandedSource, TokenSource])
def test_a_range_of_offsets_always_gives_the_same_rows(landed, kind):
    options = {"path": landed, "table": "web_hits", "cursor": "ingested_at"}
    first = kind(options | {"until": (START + timedelta(minutes=130)).isoformat()}).latest()
    source = kind(options)
    last = source.latest()
    assert kind is LandedSource or list(last) == ["token"]
    early, late = read(source, source.parts({}, first)), read(source, source.parts(first, last))
    assert sorted(early) == [*range(262), 999]  # rows of one time come together; those without a time come first
    assert sorted(late) == list(range(262, 999))
    assert read(source, source.parts(first, last)) == late
    assert source.parts(last, last) == []


def test_a_stream_resumes_from_its_saved_offset(spark, landed, tmp_path):
    options = {"path": landed, "table": "web_hits", "cursor": "ingested_at"}
    for stop in ({"until": (START + timedelta(minutes=130)).isoformat()}, {}, {}):
        deliver(spark, options | stop, HITS, f"{tmp_path}/rows", f"{tmp_path}/checkpoint")
    assert sorted(r["hit_id"] for r in spark.read.parquet(f"{tmp_path}/rows").collect()) == list(range(1000))


def test_campaign_delivery_counts_ads_enabled_at_every_level(spark, tmp_path):
    def page(number, resource, records, run=1, status=200, source="marketplace_ads"):
        time = START + timedelta(days=run)
        return (number, source, resource, "7", "u", time, time, status, json.dumps({"items": records}))

    pages = [
        page(1, "sponsored_product_campaigns", [{"campaignId": 1, "name": "old", "state": "paused", "lastUpdateTime": 5}, {"campaignId": 2, "name": "b", "state": "paused"}]),
        page(2, "sponsored_product_campaigns", [{"campaignId": 1, "name": "a", "state": "ENABLED", "lastUpdateTime": 9}]),
        page(3, "sponsored_product_campaigns", [{"campaignId": 1, "name": "late", "state": "paused", "lastUpdateTime": 7}], run=2),
        page(4, "sponsored_product_ad_groups", [{"adGroupId": 1, "state": "enabled"}, {"adGroupId": 2, "state": None}]),
        page(5, "sponsored_product_ads", [{"adId": i, "campaignId": c, "adGroupId": g, "state": s} for i, (c, g, s) in enumerate(
            [(1, 1, "enabled"), (1, 1, "paused"), (1, 2, "enabled"), (1, 3, "enabled"), (2, 1, "enabled"), (9, 1, "enabled")])]),
        page(6, "sponsored_display_campaigns", [{"campaignId": 3, "name": "gone", "state": "enabled"}]),
        page(7, "sponsored_display_campaigns", [{"campaignId": 4, "name": "c", "state": "enabled"}], run=2),
        page(8, "sponsored_display_product_ads", [{"adId": 1, "campaignId": 4, "adGroupId": None, "state": "enabled"}]),
        page(9, "sponsored_brands_campaigns", [{"campaignId": 5}], status=500), page(10, "sponsored_brands_campaigns", [{"campaignId": 6}], source="other")]
    names = "page_id source resource scope request_url run_at fetched_at status body".split()
    table = pa.Table.from_pylist([dict(zip(names, p)) for p in pages])
    times = {"run_at", "fetched_at"}
    schema = pa.schema([(f.name, pa.timestamp("us", "UTC") if f.name in times else pa.int32() if f.name == "status" else f.type) for f in table.schema])
    pq.write_table(table.cast(schema), tmp_path / "api_pages.parquet", row_group_size=1)
    assert len(PageSource({"path": str(tmp_path), "service": "marketplace_ads", "table": "sponsored_product_campaigns"}).parts()) == 3
    assert {tuple(r) for r in marketplace_campaign_delivery(spark, str(tmp_path)).collect()} == {
        ("sponsored_product", 1, "7", "a", "ENABLED", 4, 1), ("sponsored_product", 2, "7", "b", "paused", 1, 0),
        ("sponsored_display", 4, "7", "c", "enabled", 1, 0)}
