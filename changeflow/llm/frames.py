"""Small helpers the corpus operators share: reading tables, cutting lineage, ranks, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.session import checkpoint_root, ship_package


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def work_path(spark: SparkSession, name: str) -> str:
    """A new folder name below the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that nothing before it runs again and
    a lost executor costs no more than the tasks it was running."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, schema: str, make: Callable[[], Callable[[pa.RecordBatch], dict]]) -> DataFrame:
    """Run a function over Arrow batches inside tasks. ``make`` builds it once per task; it turns a
    batch into a dict of columns that match ``schema``."""
    ship_package(df.sparkSession)
    out = pa.schema([(f.name, _arrow(f.dataType)) for f in T._parse_datatype_string(schema).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make()
        for batch in batches:
            columns = convert(batch)
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in out], schema=out)

    return df.mapInArrow(run, schema)


def _arrow(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def bitmap(keys: DataFrame, bits: int = 27) -> np.ndarray:
    """The low ``bits`` bits of a column of longs as one packed bitmap, put together from slices that
    tasks pack. Its size depends on ``bits`` alone; more keys than it can tell apart only let it say
    yes more often."""
    slice_bits = min(bits, 18)
    place = keys[keys.columns[0]].bitwiseAND(F.lit((1 << bits) - 1))
    rows = keys.select(F.shiftright(place, slice_bits).cast("int").alias("slice"),
                       place.bitwiseAND(F.lit((1 << slice_bits) - 1)).cast("int").alias("bit"))

    def pack(batches):
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            number, bit = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for k in np.unique(number):
                slices.setdefault(int(k), np.zeros(1 << slice_bits, bool))[bit[number == k]] = True
        for k, flags in slices.items():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "flags": pa.array([np.packbits(flags, bitorder="little").tobytes()])})

    out = np.zeros((1 << bits - slice_bits, (1 << slice_bits) + 7 >> 3), np.uint8)
    for row in rows.repartition("slice").mapInArrow(pack, "slice int, flags binary").toLocalIterator():
        out[row["slice"]] = np.frombuffer(row["flags"], np.uint8)
    return out.reshape(-1)


def in_bitmap(flags: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the low bits of each unsigned key are set in ``flags``."""
    place = keys & np.uint64(8 * len(flags) - 1)
    return (flags[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it while ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Smallest node reachable from every linked node, as ``(node, component)``.

    Alternates the large-star and small-star steps of Kiveris et al. until the links are stars
    around each component's smallest node. Each step only takes minima and joins, so a node with
    very many links is spread by partial aggregation and adaptive skew joins.
    """
    edges = saved(links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
                  .where("u <> v").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct())
        edges = saved(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component")).union(
        edges.select("v", "v").distinct())
