"""Removing long byte strings that an earlier document already has.

Two documents share a passage if they share a string of ``length`` bytes. Most repeats lie in long
copies, so texts are first cut into stretches where their own bytes say so. A stretch that a smaller
document also has is removed whole, and none of its strings are looked at again: the smallest document
with any of them is still there.

Every other string carries an anchor, the smallest hash of the short runs inside it, so equal strings
have equal anchors. Strings whose anchor stands in one document only are unique and go no further;
anchors of longer runs then sort out those that only share a few words. What is left is brought
together by anchor and sorted column by column, as a multi-document suffix array is built: each round
adds one symbol to the left of every string, re-orders the collection by it and updates which
neighbours have a common prefix. After ``length`` rounds equal strings are neighbours, and the
smallest document among them keeps its copy. Spark's shuffle files are the external storage between
the steps, and a string that many documents repeat is sorted once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.frames import bitmap, in_bitmap, map_batches, saved, table
from changeflow.llm.shingles import BASE, BASE_INVERSE, BYTE_VALUE, _power, mix
from changeflow.session import ship_package

LENGTH, RUN = 50, 20
#: Most string starts that are kept together as one fragment, and how many a stretch has on average.
FRAGMENT, STRETCH = 64, 256
#: Anchors that a task gathers before it hands them over, and fragments that it sorts at once.
GATHERED, SORTED = 1 << 21, 1 << 15
#: Anchors are compared by this many bits: those of a slice, and 32 more.
SLICE_BITS = 10
#: Filters have about 16 bits for each key, up to 2 to this power (128 MB). With more keys they only let
#: more unique strings through.
MOST_FILTER_BITS = 30


class Strings:
    """All strings of ``length`` bytes in a text, by the place where they start."""

    def __init__(self, text: bytes, length: int = LENGTH):
        self.text, self.length, self.count = text, length, max(len(text) - length + 1, 0)
        data = np.frombuffer(text, np.uint8)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUE[data] * _power(BASE, len(data)))]) if self.count else None
        self.known: dict[int, np.ndarray] = {}

    def hashes(self, run: int) -> np.ndarray:
        """The hash of the ``run`` bytes from each place on."""
        if run not in self.known:
            n = len(self.sums) - run
            self.known[run] = mix((self.sums[run:] - self.sums[:n]) * _power(BASE_INVERSE, n))
        return self.known[run]

    def anchors(self, run: int) -> np.ndarray:
        """The smallest hash of ``run`` bytes inside each string."""
        if not self.count:
            return np.zeros(0, np.uint64)
        least, wide = self.hashes(run), 1
        while 2 * wide <= self.length - run + 1:
            least, wide = np.minimum(least[:-wide], least[wide:]), 2 * wide
        rest = self.length - run + 1 - wide
        return np.minimum(least[: len(least) - rest], least[rest:])

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begins, ends (of string starts) and two-part keys of the text's stretches. Where one ends depends on
        the bytes there, so that copies are cut alike wherever they stand."""
        if not self.count:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 2), np.int64)
        found = self.hashes(min(RUN, self.length))[: self.count]
        begins = np.flatnonzero(found[1:] & np.uint64(STRETCH - 1) == 0) + 1
        begins = np.append(0, begins[found[begins] != found[begins - 1]])
        ends = np.append(begins[1:], self.count)
        keys = b"".join(blake2b(self.text[a : b + self.length - 1], digest_size=16).digest() for a, b in zip(begins.tolist(), ends.tolist()))
        return begins, ends, np.frombuffer(keys, np.int64).reshape(-1, 2)

    def live(self, mark: int, first: np.ndarray, known: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which strings may repeat one of another document, and begins and ends of the stretches that are
        surely copies: a filter never misses what it holds."""
        begins, ends, keys = self.stretches()
        copied = ~in_bitmap(first, (keys[:, 0] ^ np.int64(mark)).view(np.uint64))
        live = np.repeat(~copied, ends - begins)
        for run, flags in known:
            if live.any():
                live[live] = in_bitmap(flags, self.anchors(run)[live])
        return live, begins[copied], ends[copied]


def fragments(found: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the runs of live string starts that share an anchor."""
    edges = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1]) | (live[1:] != live[:-1])])) if len(found) else np.zeros(0, np.int64)
    ends = np.append(edges[1:], len(found))[: len(edges)]
    begins, ends = edges[live[edges]], ends[live[edges]]
    pieces = -(-(ends - begins) // FRAGMENT)
    first = np.repeat(np.cumsum(pieces) - pieces, pieces)
    cut = np.repeat(begins, pieces) + FRAGMENT * (np.arange(pieces.sum()) - first)
    return cut, np.minimum(cut + FRAGMENT, np.repeat(ends, pieces))


def earliest(strings: list[bytes], owners: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """For every string of ``length`` bytes inside ``strings``: which of them it is in, and the smallest
    owner of an equal one. Sorted by one symbol per string and round, last column first."""
    data = np.frombuffer(b"".join(strings), np.uint8)
    sizes = np.array([len(s) for s in strings])
    counts = sizes - length + 1
    member = np.repeat(np.arange(len(strings)), counts)
    at = np.arange(len(member)) + np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts), counts)
    order, differs = np.arange(len(at)), np.zeros(len(at), bool)  # differs: from the neighbour before
    for column in range(length - 1, -1, -1):
        symbol = data[at[order] + column]
        group = np.cumsum(differs, dtype=np.int32)
        by_symbol = np.argsort(symbol, kind="stable")
        order, symbol, group = order[by_symbol], symbol[by_symbol], group[by_symbol]
        differs[1:] = (symbol[1:] != symbol[:-1]) | (group[1:] != group[:-1])
    least = np.empty(len(at), np.int64)
    if len(at):
        starts = np.flatnonzero(np.concatenate([[True], differs[1:]]))
        least[order] = np.repeat(np.minimum.reduceat(owners[member[order]], starts), np.diff([*starts, len(at)]))
    return member, least


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _filter(keys: DataFrame, name: str):
    """A broadcast bitmap of a column of longs, as large as their number asks for."""
    keys = saved(keys, name)
    bits = min(max((16 * keys.count()).bit_length(), 16), MOST_FILTER_BITS)
    return keys.sparkSession.sparkContext.broadcast(bitmap(keys, bits))


def _first_stretches(docs: DataFrame, length: int):
    """Filter of all stretches in the smallest document that has them."""
    def make():
        def run(batch):
            found = [Strings(_bytes(t.as_py()), length).stretches()[2] for t in batch.column(2)]
            keys = np.concatenate([np.zeros((0, 2), np.int64), *found])
            return {"key": keys[:, 0], "check": keys[:, 1], "doc_id": np.repeat(batch.column(0).to_numpy(), [len(f) for f in found])}
        return run

    first = map_batches(docs, "key long, check long, doc_id long", make).groupBy("key", "check").agg(F.min("doc_id").alias("doc_id"))
    return _filter(first.select(F.col("key").bitwiseXOR(F.xxhash64("doc_id"))), "stretches")


def _shared_anchors(docs: DataFrame, first, known: list, run: int, length: int):
    """Filter of the anchors that live strings of several documents have. Tasks hand them over as packed
    arrays, one for each slice of their range, with every anchor twice at most."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags, held, size = [(r, f.value) for r, f in known], [], 0

        def packed():
            keys = np.sort(np.concatenate(held))
            keys = keys[np.append(np.ones(min(len(keys), 2), bool), keys[2:] != keys[:-2])]
            slices, begins = np.unique(keys >> np.uint64(32), return_index=True)
            parts = np.split(keys.astype(np.uint32), begins[1:])
            return pa.RecordBatch.from_pydict({"slice": pa.array(slices.astype(np.int32)), "anchors": pa.array([p.tobytes() for p in parts[: len(slices)]], pa.binary())})

        for batch in batches:
            for mark, text in zip(batch.column(1).to_pylist(), batch.column(2)):
                strings = Strings(_bytes(text.as_py()), length)
                live = strings.live(mark, first.value, flags)[0]
                if live.any():
                    found = strings.anchors(run)[live]
                    held.append(np.unique(found[np.append(True, found[1:] != found[:-1])] & np.uint64((1 << 32 + SLICE_BITS) - 1)))
                    size += len(held[-1])
                if size > GATHERED:
                    yield packed()
                    held, size = [], 0
        if held:
            yield packed()

    def several(group: pa.Table) -> pa.Table:
        keys = np.sort(np.frombuffer(b"".join(group["anchors"].to_pylist()), np.uint32))
        twice = np.unique(keys[1:][keys[1:] == keys[:-1]]).astype(np.int64)
        return pa.table({"anchor": twice + (group["slice"][0].as_py() << 32)})

    rows = docs.mapInArrow(gather, "slice int, anchors binary")
    return _filter(rows.groupBy("slice").applyInArrow(several, "anchor long"), "anchors")


def _whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Batches sorted by ``column`` as tables of about ``SORTED`` rows that end where its value changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(column).to_numpy()
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if len(changes) and sum(map(len, held)) + len(batch) > SORTED:
            yield pa.Table.from_batches([*held, batch[: changes[-1]]])
            held, batch = [], batch[changes[-1] :]
        if len(batch):
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, begin, end``: byte ranges covered by a string that a smaller ``doc_id`` also has."""
    ship_package(docs.sparkSession)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").select("doc_id", F.xxhash64("doc_id").alias("mark"), "text")
    first, known = _first_stretches(docs, length), []
    for run in (min(RUN, length), (min(RUN, length) + length) // 2):
        known.append((run, _shared_anchors(docs, first, known[:], run, length)))

    def cut():
        flags = [(r, f.value) for r, f in known]

        def run(batch):
            out = {name: [np.zeros(0, np.int64)] for name in ("doc_id", "begin", "end", "anchor")}
            parts: list[bytes | None] = []
            for doc_id, mark, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                strings = Strings(_bytes(text.as_py()), length)
                live, *copied = strings.live(mark, first.value, flags)
                found = strings.anchors(known[0][0]) if live.any() else np.zeros(0, np.uint64)
                begins, ends = fragments(found, live[: len(found)])
                parts += [None] * len(copied[0])
                parts += [strings.text[a:b] for a, b in zip(begins.tolist(), (ends + length - 1).tolist())]
                out["doc_id"].append(np.full(len(copied[0]) + len(begins), doc_id))
                out["begin"] += [copied[0], begins]
                out["end"] += [copied[1] + length - 1, ends + length - 1]
                out["anchor"] += [np.zeros(len(copied[0]), np.int64), found[begins].view(np.int64)]
            return {name: np.concatenate(values) for name, values in out.items()} | {"part": parts}
        return run

    ranges = saved(map_batches(docs, "doc_id long, begin long, end long, anchor long, part binary", cut), "fragments")
    parts = ranges.where("part is not null")
    once = parts.groupBy("anchor", "part").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))

    def sort(batches):
        for held in _whole_groups(batches, "anchor"):
            strings, first, last = held["part"].to_pylist(), held["first"].to_numpy(), held["last"].to_numpy()
            member, least = earliest(strings, first, length)
            starts = np.searchsorted(member, np.arange(len(strings) + 1))
            older = least < first[member]
            some = np.flatnonzero((np.add.reduceat(older, starts[:-1]) > 0) | (last > first))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([strings[k] for k in some], pa.binary()), "first": pa.array(first[some], pa.int64()),
                "older": pa.array([np.flatnonzero(older[starts[k] : starts[k + 1]]).tolist() for k in some], pa.list_(pa.int32()))})

    judged = (once.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort, "part binary, first long, older array<int>")
              .select(F.xxhash64("part").alias("key"), "first", "older"))
    used = parts.select("doc_id", "begin", "end", F.xxhash64("part").alias("key")).join(saved(judged, "judged"), "key")
    some = (used.where("doc_id = first").select("doc_id", "begin", F.explode("older").alias("k"))
            .select("doc_id", (F.col("begin") + F.col("k")).alias("begin"), (F.col("begin") + F.col("k") + length).alias("end")))
    return ranges.where("part is null").select("doc_id", "begin", "end").union(used.where("doc_id > first").select("doc_id", "begin", "end")).union(some)


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans`` per row: ``kept`` holds the UTF-8 bytes left.

    A null text counts as empty. Rows without ``doc_id`` lose nothing; rows that repeat a ``doc_id``
    are one document. Other columns are left out.
    """
    ranges = (repeated_ranges(docs, length).groupBy(F.col("doc_id").alias("id"))
              .agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("r"))
              .select("id", F.col("r.begin").alias("begins"), F.col("r.end").alias("ends")))
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(ranges, F.col("doc_id") == F.col("id"), "left").drop("id")

    def make():
        def run(batch):
            out = {"doc_id": batch.column(0), "kept": [], "n_bytes": [], "n_removed": [], "n_spans": []}
            for text, begins, ends in zip(*(batch.column(k) for k in (1, 2, 3))):
                data, parts, at, spans = _bytes(text.as_py()), [], 0, 0
                for a, b in zip(begins.as_py() or (), ends.as_py() or ()):
                    if a > at or not spans:
                        parts.append(data[at:a])
                        spans += 1
                    at = max(at, b)
                kept = b"".join([*parts, data[at:]])
                for name, value in zip(("kept", "n_bytes", "n_removed", "n_spans"), (kept, len(data), len(data) - len(kept), spans)):
                    out[name].append(value)
            return out
        return run

    return map_batches(rows, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long", make)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Digest of every document after repeated 50-byte strings are cut from the later ones."""
    return cut_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
