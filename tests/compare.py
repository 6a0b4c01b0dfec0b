"""Helpers to compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["crm_changes", "crm_deletes", "product_snapshots", "asset_elements", "tag_points", "tag_values",
          "event_frames", "fhir_bundles", "dicom_metadata", "survey_responses", "web_hits", "channel_messages", "api_pages"]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (float, decimal.Decimal)):
        return float(f"{float(v):.9g}")
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def duck_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def close(a, b) -> bool:
    """Equal but for float noise, which rounding may put on either side of an edge."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1.1e-8)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(close, a, b))
    return a == b


def assert_same(spark_rows, duck, columns=None):
    a = Counter(tuple(norm(x) for x in r) for r in spark_rows)
    b = Counter(tuple(norm(x) for x in r) for r in duck)
    missing, extra = list((b - a).elements()), list((a - b).elements())
    for row in list(missing):
        twin = next((e for e in extra if close(row, e)), None)
        if twin is not None:
            missing.remove(row)
            extra.remove(twin)
    assert not missing and not extra, f"missing {missing[:3]} extra {extra[:3]}"
