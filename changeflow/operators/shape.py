"""Record shaping over whole tables: leaf paths of JSON payloads, nested children, link maps,
known and custom properties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.json import kind


def leaf_paths(df: DataFrame, id_col: str, v_col: str, stop_at: Sequence[str] = (), max_depth: int = 64) -> DataFrame:
    """Dotted key paths to values that are not objects (or are ``{}``), one row per (id, path).

    Objects are expanded level by level as ``map<string,variant>``; arrays are leaves and are not
    descended, nor are the top-level keys in ``stop_at``. Each level is one pass over the rows that
    still hold objects, so the work is proportional to the number of nodes.
    """
    frontier = df.select(F.col(id_col), F.lit(None).cast("string").alias("path"), F.col(v_col).alias("node"))
    stops = list(stop_at)
    leaves = None
    for _ in range(max_depth):
        as_map = F.try_variant_get("node", "$", "map<string,variant>")
        expanded = frontier.select(id_col, "path", F.explode(as_map).alias("k", "node"))
        expanded = expanded.select(
            id_col,
            F.when(F.col("path").isNull(), F.col("k")).otherwise(F.concat_ws(".", "path", "k")).alias("path"),
            "node",
        )
        is_obj = kind(F.col("node")) == "OBJECT"
        empty = F.to_json("node") == "{}"
        stop = F.col("path").isin(stops) if stops else F.lit(False)
        leaf = ~is_obj | empty | stop
        level_leaves = expanded.where(leaf).select(id_col, "path")
        leaves = level_leaves if leaves is None else leaves.unionByName(level_leaves)
        frontier = expanded.where(~leaf)
        if frontier.isEmpty():
            break
    return leaves


#: Kinds of scalars in the schema text of a variant.
_SCALAR_KIND = r": (STRING|BIGINT|DOUBLE|FLOAT|BOOLEAN|VOID|DECIMAL\(\d+,\d+\))(?=[,>])"


def distinct_shapes(df: DataFrame, v_col: str) -> DataFrame:
    """``shape, v, rows``: one value for each set of keys and nesting that occurs in ``v_col``, and how many rows have
    it. Payloads of one source share few shapes, so what depends on keys alone is worked out on few rows."""
    shape = F.regexp_replace(F.schema_of_variant(v_col), _SCALAR_KIND, ": X")
    return df.groupBy(F.xxhash64(shape).alias("shape"), shape.alias("keys")).agg(F.first(v_col).alias("v"), F.count("*").alias("rows")).drop("keys")


def path_prefixes(p: Column) -> Column:
    """All dotted prefixes of a path, itself included: 'a.b.c' gives ['a', 'a.b', 'a.b.c']."""
    parts = F.split(p, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "."))


def explode_children(df: DataFrame, array_col: Column, parent_cols: Sequence[str], pos_name: str = "position") -> DataFrame:
    """One row per element of an array with the parent columns and its 0-based position."""
    return df.select(*parent_cols, F.posexplode(array_col).alias(pos_name, "_child"))


def map_to_rows(df: DataFrame, id_col: str, map_col: Column, entity_type: str) -> DataFrame:
    """Each non-null entry of a map as (entity_type, id, rel, href)."""
    return (df.select(F.col(id_col).alias("id"), F.explode(map_col).alias("rel", "href"))
              .where(F.col("href").isNotNull())
              .select(F.lit(entity_type).alias("entity_type"), "id", "rel", "href"))


def split_properties(props: Column, known: dict[str, str]) -> tuple[list[Column], Column]:
    """Known keys of a ``map<string,variant>`` as typed columns; the rest as a map of JSON text,
    strings unquoted. Returns (columns, custom map)."""
    cols = [F.try_variant_get(F.element_at(props, F.lit(k)), "$", t).alias(k) for k, t in known.items()]
    rest = F.map_filter(props, lambda k, v: ~k.isin(*known.keys()))
    custom = F.transform_values(
        rest, lambda k, v: F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v)))
    return cols, F.coalesce(custom, F.create_map().cast("map<string,string>"))
