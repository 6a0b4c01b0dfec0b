"""Draining paged APIs on executors.

A table of requests (one row per scope) is spread over tasks, so the partition count bounds the
number of concurrent callers. Each task drains its requests page by page with a caller-supplied
``fetch(url) -> (status, headers, body)``, retrying throttled (429) and server (5xx) responses with
exponential backoff, and emits one row per page. Paging styles: page number, offset, ``Link``
header, a next link in the body, a continuation token, or an advancing start time.

With start times, each page begins at the time of the page before's last record, so records of that
time come again; readers drop them by key.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable
from datetime import datetime, timezone
from email.utils import parsedate_to_datetime
from urllib.parse import parse_qsl, urlencode, urlsplit, urlunsplit

import pyarrow as pa
from pyspark.sql import DataFrame

PAGES_SCHEMA = "scope string, page_no int, url string, status int, body string"
RETRY_STATUSES = {429, 500, 502, 503, 504}


def _with_params(url: str, **params) -> str:
    parts = urlsplit(url)
    query = dict(parse_qsl(parts.query))
    query.update({k: str(v) for k, v in params.items()})
    return urlunsplit(parts._replace(query=urlencode(query)))


def _link_next(headers: dict) -> str | None:
    link = {k.lower(): v for k, v in (headers or {}).items()}.get("link")
    if not link:
        return None
    m = re.search(r'<([^>]+)>\s*;\s*rel="?next"?', link)
    return m.group(1) if m else None


def _dig(doc, dotted: str):
    for part in dotted.split("."):
        if isinstance(doc, list):
            doc = next((x for x in doc if isinstance(x, dict) and x.get("relation") == part), None)
            doc = doc.get("url") if doc else None
            continue
        doc = doc.get(part) if isinstance(doc, dict) else None
    return doc


def next_request(style: str, url: str, page_no: int, headers: dict, body: str, options: dict) -> str | None:
    """The next page's URL under a paging style, or None when the scope is drained."""
    doc = json.loads(body) if body else {}
    items = _dig(doc, options.get("items_path", "results")) or []
    if style == "page_number":
        return _with_params(url, **{options.get("page_param", "page"): page_no + 1}) if items else None
    if style == "offset":
        size = int(options.get("page_size", len(items) or 1))
        return _with_params(url, **{options.get("offset_param", "offset"): page_no * size}) if len(items) >= size else None
    if style == "link_header":
        return _link_next(headers)
    if style == "body_link":
        return _dig(doc, options.get("next_path", "next"))
    if style == "token":
        token = _dig(doc, options.get("token_path", "next_page_token"))
        return _with_params(url, **{options.get("token_param", "page_token"): token}) if token else None
    if style == "time_step":
        if not items:
            return None
        last = _dig(items[-1], options.get("time_path", "updated_at"))
        if last is None:
            raise ValueError(f"the last record of {url} has no time to go on from")
        following = _with_params(url, **{options.get("time_param", "start_time"): last})
        # A page that isn't full and ends at its own start time has brought all there is.
        return None if following == _with_params(url) and len(items) < int(options["page_size"]) else following
    raise ValueError(f"unknown paging style {style}")


def fetch_with_backoff(fetch: Callable, url: str, retries: int = 5, base_delay: float = 0.5):
    """Call ``fetch`` and retry throttled and server errors, honouring ``Retry-After``."""
    for attempt in range(retries + 1):
        status, headers, body = fetch(url)
        if status not in RETRY_STATUSES or attempt == retries:
            return status, headers, body
        wait = retry_after({k.lower(): v for k, v in (headers or {}).items()}.get("retry-after"))
        time.sleep(base_delay * (2 ** attempt) if wait is None else wait)
    return status, headers, body


def retry_after(value: str | None, now: datetime | None = None) -> float | None:
    """Seconds to wait by a ``Retry-After`` header, which holds seconds or a date; None if it holds neither."""
    try:
        return max(0.0, float(value))
    except (TypeError, ValueError):
        pass
    try:
        return max(0.0, (parsedate_to_datetime(value) - (now or datetime.now(timezone.utc))).total_seconds())
    except (TypeError, ValueError):
        return None


def fetch_pages(requests: DataFrame, fetch: Callable, style: str, options: dict | None = None) -> DataFrame:
    """Drain every request (columns ``scope``, ``url``) into pages ``(scope, page_no, url, status,
    body)``. A failed page ends its scope with that page's status, so the caller can keep the
    scope's old offset instead of treating a failure as an empty read. A page that names itself as the
    next one is an error, as what follows it can't be reached."""
    opts = dict(options or {})

    def drain(batches):
        types = {"scope": pa.string(), "page_no": pa.int32(), "url": pa.string(), "status": pa.int32(), "body": pa.string()}
        for batch in batches:
            for scope, url in zip(batch.column("scope").to_pylist(), batch.column("url").to_pylist()):
                page_no = 1
                while url:
                    status, headers, body = fetch_with_backoff(fetch, url)
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((scope, page_no, url, status, body), types.values())], names=list(types))
                    if status != 200:
                        break
                    following = next_request(style, url, page_no, headers, body, opts)
                    if following and _with_params(following) == _with_params(url):
                        raise ValueError(f"{url} names itself as the next page")
                    url = following
                    page_no += 1

    return requests.select("scope", "url").mapInArrow(drain, PAGES_SCHEMA)
