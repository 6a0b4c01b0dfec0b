"""Ordered neighbour lookups that stay parallel when one key holds a large share of the rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a hot key (a tag or
record with a third of all rows) becomes one huge sorted partition. Here rows are windowed per
``(key, segment)`` instead, where ``segment`` is a coarse bucket of the leading order column (a
minute or an hour of a timestamp). Each segment is summarised to its first and last non-null value
with a partially aggregated ``groupBy``; a second, tiny window over those summaries carries values
across segment edges, and a join on ``(key, segment)`` patches the rows that found nothing inside
their own segment. The segment must not decrease along the order, which holds for any truncation
of the leading timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEG = "_seg"


def fill_from_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    segment: Column,
    value: Column,
    out: str,
    direction: str = "forward",
    include_current: bool = False,
) -> DataFrame:
    """Add ``out``: the nearest non-null ``value`` before (forward) or after (backward) each row.

    ``forward`` gives the last non-null value among earlier rows of the key, ``backward`` the first
    among later rows; ``include_current`` lets a row see its own value. With a value that is never
    null this is ``lag``/``lead``.
    """
    keys = list(keys)
    base = df.withColumn(SEG, segment).withColumn("_val", value)
    order_struct = F.struct(*[o for o in order])
    w = Window.partitionBy(*keys, SEG).orderBy(*order)
    if direction == "forward":
        frame = w.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
        within = F.last("_val", ignorenulls=True).over(frame)
        summary_value = F.max_by("_val", F.when(F.col("_val").isNotNull(), order_struct))
        seg_frame = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
        across = F.last("_edge", ignorenulls=True).over(seg_frame)
    elif direction == "backward":
        # Looking back along the reversed order keeps a running value; a frame that ends at the last
        # row would be computed anew for every row.
        back = Window.partitionBy(*keys, SEG).orderBy(*[o.desc() for o in order])
        frame = back.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
        within = F.last("_val", ignorenulls=True).over(frame)
        summary_value = F.min_by("_val", F.when(F.col("_val").isNotNull(), order_struct))
        seg_frame = Window.partitionBy(*keys).orderBy(F.col(SEG).desc()).rowsBetween(Window.unboundedPreceding, -1)
        across = F.last("_edge", ignorenulls=True).over(seg_frame)
    else:
        raise ValueError("direction must be 'forward' or 'backward'")

    windowed = base.withColumn("_within", within)
    edges = (
        windowed.groupBy(*keys, SEG)
        .agg(summary_value.alias("_edge"))
        .withColumn("_across", across)
        .select(*keys, SEG, "_across")
    )
    joined = windowed.join(edges, on=[*keys, SEG], how="left")
    return joined.withColumn(out, F.coalesce("_within", "_across")).drop("_val", "_within", "_across", SEG)
