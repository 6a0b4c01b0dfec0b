"""Declared schemas of the landed raw tables, and a reader that applies them.

Schemas are fixed before a read and never inferred from values; a Parquet scan with a declared
schema still prunes columns and pushes filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "crm_changes": "change_id bigint, account_id string, object_type string, record_id string, "
                   "updated_at timestamp, op string, archived boolean, archived_at timestamp, payload string",
    "crm_deletes": "change_id bigint, account_id string, object_type string, record_id string, deleted_at timestamp",
    "product_snapshots": "product_id string, snapshot_no int, taken_at timestamp, name string, price double, "
                         "category string, currency string",
    "asset_elements": "element_webid string, parent_webid string, name string, template_name string",
    "tag_points": "tag_webid string, name string, descriptor string, point_type string, units string, "
                  "element_webid string, range_start string, range_end string, links string",
    "tag_values": "tag_webid string, ts timestamp, value double, good boolean, questionable boolean, "
                  "substituted boolean, annotated boolean, units string, ingested_at timestamp",
    "event_frames": "frame_id string, name string, template_name string, element_webid string, "
                    "start_time timestamp, end_time timestamp, severity string, acknowledged boolean, "
                    "referenced_elements array<string>, attributes string",
    "fhir_bundles": "bundle_id bigint, resource_type string, page_no int, fetched_at timestamp, body string",
    "dicom_metadata": "fetch_id bigint, level string, fetched_at timestamp, body string",
    "survey_responses": "survey_id string, response_id string, recorded_at timestamp, exported_at timestamp, "
                        "response_values string, labels string",
    "web_hits": "hit_id bigint, property_id string, event_time timestamp, ingested_at timestamp, "
                "event_name string, user_pseudo_id string, session_id bigint, page_path string, "
                "page_title string, country string, language string, device_category string, "
                "browser string, operating_system string, session_source string, session_medium string, "
                "revenue double, ad_account_id bigint, campaign_group_id bigint, campaign_id bigint, "
                "creative_id bigint, cost_micros bigint, event_params string",
    "channel_messages": "message_id string, team_id string, channel_id string, reply_to_id string, "
                        "created_at timestamp, last_modified_at timestamp, deleted_at timestamp, "
                        "from_name string, body_html string, importance string",
    "api_pages": "page_id bigint, source string, resource string, scope string, request_url string, run_at timestamp, "
                 "fetched_at timestamp, status int, body string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed table under ``root`` with its declared schema (or the file's own if undeclared)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
