"""Set-level operators: unions of scoped extracts, row counts, distinct records, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType


def union_scopes(frames: dict[str, DataFrame], scope_col: str = "scope") -> DataFrame:
    """One table from per-scope extracts with differing columns, matched by name, tagged by scope."""
    out = None
    for scope, df in frames.items():
        tagged = df.withColumn(scope_col, F.lit(scope))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per named table."""
    out = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = c if out is None else out.unionByName(c)
    return out


def distinct_records(df: DataFrame) -> DataFrame:
    """Rows equal in every field appear once. Map and variant columns, which cannot be grouped,
    are compared through their canonical JSON text."""
    awkward = [f.name for f in df.schema.fields if isinstance(f.dataType, (MapType, VariantType))]
    if not awkward:
        return df.distinct()
    keyed = df.withColumns({f"_k_{c}": F.to_json(c) for c in awkward})
    keys = [c for c in df.columns if c not in awkward] + [f"_k_{c}" for c in awkward]
    return keyed.dropDuplicates(keys).drop(*[f"_k_{c}" for c in awkward])


def most_recent(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank (a top-k, not a full sort)."""
    top = df.orderBy(*order).limit(k)
    from pyspark.sql import Window
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def dense_index(df: DataFrame, order: Sequence[str], name: str = "row_index", start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Consecutive row numbers in ``order`` without a single-task window: rows are range
    partitioned, numbered inside each partition, and offset by the sizes of earlier partitions
    (one small row per partition). The numbered rows are written to the checkpoint folder once:
    range borders are sampled, so a second run of the partitioning could deal rows differently.
    Without ``partitions`` the session's shuffle partitions are used, merged while they are small."""
    from pyspark.sql import Window
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    # The id holds the partition above bit 33 and the row's place in it below.
    local = ranged.sortWithinPartitions(*order).withColumn("_l", F.monotonically_increasing_id()).checkpoint()
    local = local.withColumns({"_p": F.shiftright("_l", 33), "_l": F.col("_l").bitwiseAND(F.lit((1 << 33) - 1))})
    sizes = local.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_p", "_off")), "_p")
            .withColumn(name, (F.col("_off") + F.col("_l") + F.lit(start)).cast("long"))
            .drop("_p", "_l", "_off"))
