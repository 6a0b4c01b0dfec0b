"""Writing fetched files to shared storage from executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from changeflow.session import write_bytes


def write_blobs(df: DataFrame, root: str, path_cols: Sequence[str], fetch: Callable[[dict], bytes | None],
                ext: str = ".dcm", out_col: str = "file_path") -> DataFrame:
    """Fetch each row's file and write it to ``root/<c1>/<c2>/.../<cn><ext>``; adds ``out_col``
    (null when the fetch fails). Writes go to a temporary name and are renamed into place, so a
    retried task rewrites the same path. ``root`` must be storage that every executor can reach."""
    cols = list(df.columns)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields) + f", `{out_col}` string"

    def write(batches):
        for batch in batches:
            rows = batch.to_pylist()
            paths = []
            for row in rows:
                parts = [row[c] for c in path_cols]
                target = "/".join([root.rstrip("/"), *map(str, parts[:-1]), f"{parts[-1]}{ext}"]) if all(parts) else None
                data = None
                if target is not None:
                    try:
                        data = fetch(row)
                    except Exception:
                        data = None
                if data is None:
                    paths.append(None)
                    continue
                write_bytes(target, data)
                paths.append(target)
            out = {c: batch.column(c) for c in cols}
            out[out_col] = pa.array(paths, type=pa.string())
            yield pa.RecordBatch.from_pydict(out)

    return df.mapInArrow(write, schema)
