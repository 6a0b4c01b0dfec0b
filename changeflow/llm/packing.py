"""Packing documents into as few fixed-length training sequences as possible.

How full a set of sequences gets depends only on how many pieces of each length there are, and there
are at most ``capacity`` lengths. Spark counts them, the sets are planned on that bounded table, and
Spark then hands every piece its place. The plan follows Martello and Toth: a small set that provably
dominates every other set with the same piece is fixed for good, which shrinks the instance; best
fit, longest piece first, places the remainder.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.frames import map_batches, saved, table
from changeflow.llm.tokens import encoder, tokenizer_path

#: Pieces of one length are numbered in groups of about this many.
RANK_GROUP = 4096


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: whole documents, or ``capacity`` tokens each of
    longer ones, whose first piece takes what is left over. A null text counts as empty."""
    def make():
        def cut(batch):
            out = {"doc_id": [], "piece": [], "start": [], "length": [], "ids_crc32": []}
            for i in range(0, len(batch), 256):
                ids = batch.column(0)[i : i + 256].to_pylist()
                for doc_id, code in zip(ids, encoder(tokenizer, end_id).encode(batch.column(1)[i : i + 256].to_pylist())):
                    n = len(code) // 4
                    starts = [0, *range(n % capacity or capacity, n, capacity)]
                    for k, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                        for name, value in zip(out, (doc_id, k, a, b - a, zlib.crc32(code[4 * a : 4 * b]))):
                            out[name].append(value)
            return out
        return cut

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"),
                       "doc_id long, piece int, start long, length long, ids_crc32 long", make)


def plan_sets(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sets of lengths and how often each is used, so that every counted piece is in one set."""
    left = {size: n for size, n in counts.items() if n}
    sizes = sorted(left)
    plan: list[tuple[tuple[int, ...], int]] = []

    def fix(items: tuple[int, ...], times: int) -> None:
        plan.append((items, times))
        for size in items:
            left[size] -= times
            if not left[size]:
                del left[size]
                sizes.remove(size)

    def fitting(room: int, without: int) -> int | None:
        """The longest piece left that fits, when one piece of length ``without`` is taken."""
        for size in reversed(sizes[: bisect_right(sizes, room)]):
            if left[size] > (size == without):
                return size
        return None

    changed = True
    while changed:
        changed = False
        for size in sorted(left, reverse=True):
            while size in left:
                room = capacity - size
                mate = fitting(room, size)
                if mate is None:
                    fix((size,), left[size])  # nothing fits beside it
                elif mate == room or sum(_two_least(left, size)) > room:
                    # a mate that fills the set, or the longest one where no two others fit
                    fix((size, mate), left[size] // 2 if mate == size else min(left[size], left[mate]))
                else:
                    break
                changed = True
    return plan + _best_fit(left, capacity)


def _two_least(left: dict[int, int], taken: int) -> list[int]:
    least = []
    for size in sorted(left):
        least += [size] * min(2, left[size] - (size == taken))
        if len(least) >= 2:
            break
    return (least + [float("inf")] * 2)[:2]


def _best_fit(left: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest pieces first, each into the set with the least room that holds it; equal sets and
    equal pieces are handled together."""
    sets: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []

    def put(items: tuple[int, ...], room: int, times: int) -> None:
        if room not in sets:
            insort(rooms, room)
            sets[room] = []
        sets[room].append((items, times))

    for size in sorted(left, reverse=True):
        n = left[size]
        while n:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                items, times = sets[room].pop()
                if not sets[room]:
                    del sets[room], rooms[at]
            else:
                room, items, times = capacity, (), n
            each = min(n, room // size)
            used = min(times, n // each)
            put(items + (size,) * each, room - each * size, used)
            n -= used * each
            if items and times > used:
                put(items, room, times - used)
    return [x for held in sets.values() for x in held]


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id, piece, length`` (1 to ``capacity``).

    Pieces of one length are interchangeable, so each takes the next free place for its length. They
    are numbered in hashed groups of bounded size, whose counts add up to the numbers before them.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    slots, sequence, taken = [], 0, dict.fromkeys(counts, 0)
    for items, times in plan_sets(counts, capacity):
        offset = 0
        for size in dict.fromkeys(items):
            each = items.count(size)
            slots.append((size, taken[size], sequence, offset, each))
            taken[size] += each * times
            offset += each * size
        sequence += times
    slots = np.array(sorted(slots) or np.zeros((0, 5)), np.int64).reshape(-1, 5)
    keys = (slots[:, 0] << 48) + slots[:, 1]

    groups = F.create_map(*[F.lit(x) for size, n in counts.items() for x in (size, -(-n // RANK_GROUP))]) if counts else F.lit(None)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), groups[F.col("length")]) if counts else F.lit(0))
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece"))
    ranked = (grouped.withColumn("_within", within).join(sizes, ["length", "_group"])
              .withColumn("_rank", (F.col("_before") + F.col("_within") - 1).cast("long")).select(*pieces.columns, "_rank"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"

    def make():
        def place(batch):
            out = {name: batch.column(name) for name in pieces_columns}
            size, rank = (np.array(batch.column(name), np.int64) for name in ("length", "_rank"))
            slot = slots[np.searchsorted(keys, (size << 48) + rank, "right") - 1]
            number, place_in = np.divmod(rank - slot[:, 1], slot[:, 4])
            return out | {"sequence_id": slot[:, 2] + number, "offset": slot[:, 3] + place_in * size}
        return place

    pieces_columns = pieces.columns
    return map_batches(ranked, schema, make)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024) -> DataFrame:
    """Cut, plan and place all ``docs``; one row per piece."""
    return pack_pieces(saved(token_pieces(docs, tokenizer, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return pack_documents(table(spark, root, "documents"), tokenizer_path(tokenizer_dir))
