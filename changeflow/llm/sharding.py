"""Dealing a dataset's files to a new set of shards while moving as little as possible.

Every file belongs to a shard. Given the bytes that each shard holds and those that it shall hold, a
minimum-cost flow tells how much goes from where to where. Files consist of blocks, runs of consecutive
rows; whole blocks are transferred until each flow is used up. Only files that lose a block are written
anew; all others stay as they are and at most change hands as a whole.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.frames import unused, work_path

#: Blocks are made so long that there are about this many for each shard, whatever the size of the data.
BLOCKS = 512
FILE, ROW = "_metadata.file_path", "_metadata.row_index"


def cheapest_flow(held: list[int], wanted: list[int], cost: list[list[int]]) -> dict[tuple[int, int], int]:
    """Bytes to send from each old shard to each new one at the least total cost.

    ``held`` and ``wanted`` are bytes by shard, ``wanted`` at least as many in all; ``cost[i][j]`` is the price
    of a byte from ``i`` to ``j``. Each round sends as much as possible along the cheapest path that is left,
    which may take back what earlier rounds sent."""
    left, room = list(held), list(wanted)
    flow: dict[tuple[int, int], int] = defaultdict(int)
    while any(left):
        # Cheapest way to reach each side's shards, found by relaxing until nothing gets cheaper.
        old = [0 if n else math.inf for n in left]
        new, came, back = [math.inf] * len(room), [-1] * len(room), [-1] * len(left)
        changed = True
        while changed:
            changed = False
            for i, at in enumerate(old):
                for j, price in enumerate(cost[i]):
                    if at + price < new[j]:
                        new[j], came[j], changed = at + price, i, True
            for (i, j), sent in flow.items():
                if sent and new[j] - cost[i][j] < old[i]:
                    old[i], back[i], changed = new[j] - cost[i][j], j, True
        j = min((j for j, n in enumerate(room) if n), key=new.__getitem__)
        end, path = j, []
        while j >= 0:
            i = came[j]
            path.append((i, j, 1))
            j = back[i]
            if j >= 0:
                path.append((i, j, -1))
        amount = min([left[i], room[end], *(flow[a, b] for a, b, way in path if way < 0)])
        for a, b, way in path:
            flow[a, b] += way * amount
        left[i] -= amount
        room[end] -= amount
    return {k: n for k, n in flow.items() if n}


def plan_blocks(blocks: list[tuple[str, int, int]], owner: dict[str, int], flow: dict[tuple[int, int], int]) -> dict[tuple[str, int], int]:
    """The new shard of every ``(file, block, bytes)``. A shard's largest blocks are placed first, each where
    most of the flow is left, so large ones mostly stay and small ones even out the rest."""
    rest: dict[int, dict[int, int]] = defaultdict(dict)
    for (i, j), n in flow.items():
        rest[i][j] = n
    out = {}
    for file, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        shares = rest[owner[file]]
        shard = max(shares, key=lambda j: (shares[j], j == owner[file], -j))
        shares[shard] -= size
        out[file, block] = shard
    return out


def reshard(data: DataFrame, size, shards: int, folder: str, owner: dict[str, int] | None = None,
            cost: list[list[int]] | None = None) -> dict[str, int]:
    """Deal the files behind ``data`` to ``shards`` shards of equal size and return the shard of every file.

    ``data`` is read from Parquet files; ``size`` is a column with each row's bytes. ``owner`` gives each file's
    old shard; without it the files count as dealt in turn. ``cost`` is the price of moving a byte between
    shards, by default 1 for any move. New files are written below ``folder``. No file is changed or removed.
    An empty table has no files to deal."""
    rows = data.count()
    length = max(1, math.ceil(rows / (BLOCKS * shards)))
    block = F.floor(F.col(ROW) / length)
    blocks = [tuple(r) for r in data.groupBy(F.col(FILE).alias("file"), block.alias("block")).agg(F.sum(size)).toLocalIterator()]
    if owner is None:
        owner = {file: i % shards for i, file in enumerate(sorted({b[0] for b in blocks}))}
    held = [0] * max(shards, *(s + 1 for s in owner.values())) if owner else []
    for file, _, n in blocks:
        held[owner[file]] += n
    total = sum(held)
    wanted = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    plan = plan_blocks(blocks, owner, cheapest_flow(held, wanted, cost or [[int(i != j) for j in range(shards)] for i in range(len(held))]))
    goes = defaultdict(set)
    for (file, _), shard in plan.items():
        goes[file].add(shard)
    out = {file: min(to) for file, to in goes.items() if len(to) == 1}
    split = [(file, number, shard) for (file, number), shard in plan.items() if file not in out]
    if split:
        spark = data.sparkSession
        shard = unused(data, "shard")
        moves = F.broadcast(spark.createDataFrame(split, f"_file string, _block long, {shard} int"))  # at most BLOCKS a shard, and one for each file
        parts = data.select(F.struct("*").alias("_row"), F.col(FILE).alias("_file"), block.alias("_block")).join(moves, ["_file", "_block"])
        parts.select("_row.*", shard).hint("rebalance", shard).write.partitionBy(shard).parquet(folder)
        written = spark.read.parquet(folder).select(F.col(FILE).alias("file"), shard).distinct()
        out |= {r[0]: r[1] for r in written.toLocalIterator()}
    return out


def read_shards(spark: SparkSession, owner: dict[str, int], schema) -> DataFrame:
    """The rows of all files with ``shard`` and ``slot``, their place in the shard from 0 without gaps. They
    take the place of columns with these names."""
    if not owner:
        return spark.createDataFrame([], schema).drop("shard", "slot").withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    data = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*sorted(owner))
    sizes = {r[0]: r[1] for r in data.groupBy(FILE).count().toLocalIterator()}
    begins, at = [], defaultdict(int)
    for file in sorted(sizes):
        begins.append((file, owner[file], at[owner[file]]))
        at[owner[file]] += sizes[file]
    places = F.broadcast(spark.createDataFrame(begins, "_file string, shard int, _begin long"))  # one row for each file
    rows = data.drop("shard", "slot")
    return rows.select(F.struct("*").alias("_row"), F.col(FILE).alias("_file"), F.col(ROW).alias("_at")).join(places, "_file").select(
        "_row.*", "shard", (F.col("_begin") + F.col("_at")).alias("slot"))


def sharded_documents(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Where each document lies after its files are dealt to 16 shards of equal size."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    owner = reshard(docs, size, shards, work_path(spark, "shards"))
    return read_shards(spark, owner, docs.select("doc_id", "text").schema).select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
