"""Session settings the engine relies on, and the shared work folder it writes into."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "changeflow", conf: dict | None = None) -> SparkSession:
    """Create or return a session with UTC time and adaptive execution turned on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    Jobs that cut lineage, keep stream checkpoints or stage exports write below it, so it must be a
    path every executor can reach. It is never invented here.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return root.rstrip("/")


def storage(uri: str):
    """(filesystem, path) for a folder URI such as ``file:/...``, ``hdfs://...`` or ``s3://...``, so
    code running in tasks can write to the same shared storage Spark uses."""
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri[len("file:"):].replace("//", "/", 1) if uri.startswith("file://") else uri[len("file:"):]
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def write_bytes(uri: str, data: bytes) -> str:
    """Write a file at ``uri`` (parents created), via a temporary name of its own renamed into place, so
    that two attempts of a task don't disturb each other."""
    filesystem, path = storage(uri)
    parent = path.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    tmp = f"{path}.{uuid4().hex}.part"
    with filesystem.open_output_stream(tmp) as out:
        out.write(data)
    filesystem.move(tmp, path)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers by adding it as a zip to the session.
    Written once per session under the shared checkpoint folder."""
    import hashlib
    import io
    import os
    import zipfile

    if getattr(spark, "_changeflow_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in sorted(files):
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    data = buf.getvalue()
    digest = hashlib.sha1(data).hexdigest()[:12]
    uri = f"{checkpoint_root(spark)}/pylib-{digest}/changeflow.zip"
    write_bytes(uri, data)
    spark.sparkContext.addPyFile(uri)
    spark._changeflow_shipped = True
