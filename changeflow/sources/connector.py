"""One Spark data source for all tables of a source system, read by name in batches or as a stream.

    register(spark)
    spark.read.format("changeflow").options(path="/data/landed", table="web_hits").load()
    spark.readStream.format("changeflow").options(path="/data/landed", table="web_hits", cursor="ingested_at").load()

A *source* knows its tables, how a table splits into parts, and how to read one part. Spark plans the parts
and reads them in tasks. Conditions on columns reach the source, so what they exclude isn't fetched. As a
stream, the source names its newest offset; Spark keeps the offsets in its checkpoint and asks for the rows
between two of them, again after a failure. Option ``source`` chooses one of ``SOURCES``.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual,
                                    In, InputPartition, LessThan, LessThanOrEqual)
from pyspark.sql.types import StructType

from changeflow.session import ship_package, storage
from changeflow.sources.landed import SCHEMAS, table_path

#: Conditions a source can apply itself, as (column, comparison, value).
Condition = tuple[str, str, Any]
COMPARISONS = {EqualTo: "==", GreaterThan: ">", GreaterThanOrEqual: ">=", LessThan: "<", LessThanOrEqual: "<=", In: "in"}
COMPARE = {"==": pc.equal, ">": pc.greater, ">=": pc.greater_equal, "<": pc.less, "<=": pc.less_equal,
           "in": lambda column, values: pc.is_in(column, pa.array(values, column.type))}


class LandedSource:
    """Tables as they landed, one Parquet file or folder each.

    Options: ``path``, the folder; ``cursor``, the column that orders a table's arrival, for streams; ``until``,
    an instant after which nothing is read yet; ``rows``, the most rows of one part. Rows without a cursor
    come with the first step. Rows that land later with a cursor already passed aren't read: take the landing
    time as the cursor where that can happen."""

    def __init__(self, options: dict[str, str]):
        self.path, self.table, self.cursor = options["path"], options["table"], options.get("cursor")
        self.until, self.rows = options.get("until"), int(options.get("rows", 1_000_000))
        self.fixed: list[Condition] = []

    def location(self) -> str:
        return table_path(self.path, self.table)

    def schema(self) -> str:
        return SCHEMAS[self.table]

    def latest(self) -> dict:
        """The newest offset there is, from the files' statistics, or from the cursors where there are none."""
        newest = [high for place in self._groups() if (high := _range(place[2], self.cursor)[1] or self._newest(*place)) is not None]
        if self.until:
            newest = [min(t, _instant(self.until)) for t in newest]
        return {"cursor": max(newest).isoformat()} if newest else {}

    def _newest(self, file: str, number: int, group: pq.RowGroupMetaData) -> datetime | None:
        if _empty(group, self.cursor):
            return None
        filesystem, path = storage(file)
        with filesystem.open_input_file(path) as opened:
            return pc.max(pq.ParquetFile(opened).read_row_group(number, columns=[self.cursor])[0]).as_py()

    def parts(self, start: dict | None = None, end: dict | None = None, conditions: list[Condition] = ()) -> list[dict]:
        """Stretches of rows that together are the table, or its rows past ``start`` up to ``end``. Stretches in
        which the statistics rule out every row are left out."""
        between: list[Condition] = []
        if end is not None:
            if not end or start == end:
                return []
            between = [(self.cursor, "<=", end["cursor"])] + ([(self.cursor, ">", start["cursor"])] if start else [])
        wanted, step = [*self.fixed, *conditions], [(name, how, _instant(t)) for name, how, t in between]
        first = bool(step) and not start
        out = []
        for file, number, group in self._groups():
            outside = any(_excluded(group, c) for c in step) and not (first and not _full(group, self.cursor))
            if outside or any(_excluded(group, c) for c in wanted):
                continue
            for at in range(0, group.num_rows, self.rows):
                out.append({"file": file, "group": number, "at": at, "rows": self.rows, "between": between, "wanted": wanted})
        return out

    def read(self, part: dict, columns: list[str]) -> Iterator[pa.RecordBatch]:
        """The rows of one part. Columns without a condition are only read if some row meets the others."""
        filesystem, path = storage(part["file"])
        between = [(name, how, _instant(t)) for name, how, t in part["between"]]
        with filesystem.open_input_file(path) as file:
            parquet = pq.ParquetFile(file)
            tested = list(dict.fromkeys(name for name, *_ in (*between, *part["wanted"])))
            keep = None
            if tested:
                some = parquet.read_row_group(part["group"], columns=tested).slice(part["at"], part["rows"])
                keep = pa.chunked_array([pa.array([True] * len(some))])
                for name, how, value in part["wanted"]:
                    keep = pc.and_(keep, pc.fill_null(COMPARE[how](some[name], value), False))
                for name, how, value in between:
                    keep = pc.and_(keep, pc.fill_null(COMPARE[how](some[name], pa.scalar(value, some[name].type)), len(between) == 1))
                if not pc.any(keep).as_py():
                    return
            rows = parquet.read_row_group(part["group"], columns=columns).slice(part["at"], part["rows"])
            yield from (rows if keep is None else rows.filter(keep)).select(columns).to_batches(max_chunksize=10_000)

    def _groups(self) -> Iterator[tuple[str, int, pq.RowGroupMetaData]]:
        from pyarrow import fs

        filesystem, path = storage(self.location())
        scheme = self.location()[: len(self.location()) - len(path)] if self.location().endswith(path) else ""
        found = filesystem.get_file_info(path)
        files = [found] if found.is_file else filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        for file in sorted((f.path for f in files if f.is_file and f.base_name[0] not in "._")):
            with filesystem.open_input_file(file) as opened:
                parquet = pq.ParquetFile(opened).metadata
            for number in range(parquet.num_row_groups):
                yield scheme + file, number, parquet.row_group(number)


class PageSource(LandedSource):
    """The tables of an API from its landed responses: option ``service`` names the API, ``table`` what was
    asked for. A row is one good response. Responses of other tables aren't read."""

    def __init__(self, options: dict[str, str]):
        super().__init__(options)
        self.fixed = [("source", "==", options["service"]), ("resource", "==", self.table), ("status", "==", 200)]

    def location(self) -> str:
        return table_path(self.path, "api_pages")

    def schema(self) -> str:
        return SCHEMAS["api_pages"]


class TokenSource(LandedSource):
    """A table whose offset is one opaque token, which only the source can read."""

    def latest(self) -> dict:
        found = super().latest()
        return {"token": base64.urlsafe_b64encode(json.dumps(found).encode()).decode()} if found else {}

    def parts(self, start: dict | None = None, end: dict | None = None, conditions: list[Condition] = ()) -> list[dict]:
        return super().parts(*(offset and json.loads(base64.urlsafe_b64decode(offset["token"])) for offset in (start, end)), conditions)


SOURCES = {"landed": LandedSource, "pages": PageSource, "token": TokenSource}


def _instant(text: str) -> datetime:
    found = datetime.fromisoformat(text)
    return found if found.tzinfo else found.replace(tzinfo=timezone.utc)


def _range(group: pq.RowGroupMetaData, column: str) -> tuple:
    """Least and greatest value of a column in a row group, as far as known."""
    for i in range(group.num_columns):
        found = group.column(i)
        if found.path_in_schema == column and found.statistics is not None and found.statistics.has_min_max:
            low, high = found.statistics.min, found.statistics.max
            if isinstance(low, datetime) and not low.tzinfo:
                low, high = low.replace(tzinfo=timezone.utc), high.replace(tzinfo=timezone.utc)
            return low, high
    return None, None


def _nulls(group: pq.RowGroupMetaData, column: str) -> int | None:
    """How many nulls a column of a row group has, if known."""
    return next((c.statistics.null_count for c in map(group.column, range(group.num_columns))
                 if c.path_in_schema == column and c.statistics is not None), None)


def _full(group: pq.RowGroupMetaData, column: str) -> bool:
    return _nulls(group, column) == 0


def _empty(group: pq.RowGroupMetaData, column: str) -> bool:
    return _nulls(group, column) == group.num_rows


def _excluded(group: pq.RowGroupMetaData, condition: Condition) -> bool:
    """Whether no row of the group can meet the condition."""
    name, how, value = condition
    low, high = _range(group, name)
    if low is None:
        return False
    return {"==": lambda: not low <= value <= high, "in": lambda: not any(low <= v <= high for v in value), ">": lambda: high <= value,
            ">=": lambda: high < value, "<": lambda: low >= value, "<=": lambda: low > value}[how]()


class _Read:
    """What batch and stream reads share: a part is read in a task, in the columns of the schema asked for."""

    def __init__(self, source: LandedSource, schema: StructType):
        self.source, self.schema = source, schema
        self.conditions: list[Condition] = []

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        if partition is None:  # what Spark asks for when there are no partitions
            return
        for batch in self.source.read(json.loads(partition.value), self.schema.names):
            yield pa.Table.from_batches([batch]).cast(to_arrow_schema(self.schema)).to_batches()[0]


class TableReader(_Read, DataSourceReader):
    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over comparisons of a column with texts and numbers; Spark applies the others."""
        for f in filters:
            values = f.value if isinstance(f, In) else [getattr(f, "value", None)]
            if type(f) in COMPARISONS and len(f.attribute) == 1 and all(isinstance(v, (str, int, float)) for v in values):
                self.conditions.append((f.attribute[0], COMPARISONS[type(f)], list(values) if isinstance(f, In) else f.value))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(json.dumps(p)) for p in self.source.parts(conditions=self.conditions)]


class TableStreamReader(_Read, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return self.source.latest()

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(json.dumps(p)) for p in self.source.parts(start, end)]


class SourceTables(DataSource):
    """The data source ``changeflow``; see the module."""

    def __init__(self, options: dict[str, str]):
        self.source = SOURCES[options.get("source", "landed")](dict(options))

    @classmethod
    def name(cls) -> str:
        return "changeflow"

    def schema(self) -> str:
        return self.source.schema()

    def reader(self, schema: StructType) -> TableReader:
        return TableReader(self.source, schema)

    def streamReader(self, schema: StructType) -> TableStreamReader:
        return TableStreamReader(self.source, schema)


def register(spark: SparkSession) -> None:
    """Make the data source known to the session and let Spark pass conditions to it."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(SourceTables)
