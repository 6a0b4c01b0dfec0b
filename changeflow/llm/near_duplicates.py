"""Near-duplicate documents by SetSketch registers.

A document's sketch holds, per register, the smallest of exponentially spaced values drawn from its
shingles, kept as a truncated logarithm in one byte. Sketches of two sets merge by taking the larger
registers, and similar sets agree in many registers. Runs of registers (bands) are the keys that
bring candidates together; a joint likelihood of the registers estimates their similarity and drops
clear misses; the full shingle sets then decide.

Documents with equal shingle sets are one class and take part once, so large groups of copies cost
nothing more. Within a key's group each member first meets one centre. Members that share a centre but
not a component then compare their full sets block by block inside tasks. A task hands over only links
that join two components, so what leaves it grows with the number of members, not of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.frames import bitmap, components, in_bitmap, map_batches, saved, table
from changeflow.llm.shingles import mix, shingle_sets
from changeflow.session import ship_package

#: 42 bands of 6 registers miss a pair of similarity 0.8 about once in a million.
BAND_ROWS, BANDS = 6, 42
REGISTERS = BAND_ROWS * BANDS
#: Spacing and rate of the registers: sets of up to a billion shingles fit one byte.
SPACING, RATE = 1.1, 20.0
#: An estimate this far below the threshold (4 standard errors) rules a pair out.
ESTIMATE_MARGIN = 0.1
#: Shingles of a centre's members, and of those outside its largest component, that one task compares.
BLOCK_SHINGLES = 300_000


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of each set, one row per set. Every shingle emits points at exponential distances,
    each into a random register; a register keeps its smallest point. A shingle stops once its next
    point lies beyond all registers of its set."""
    least = np.full((len(sets), REGISTERS), np.inf)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    seed = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    reached, step = np.zeros(len(seed)), 0
    while len(seed):
        ahead = max(1, 30_000 // len(seed))
        draws = mix(seed[:, None] + (np.arange(step, step + ahead, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        gaps = -np.log(((draws >> np.uint64(20)) + np.uint64(1)) * 2.0**-44) / (RATE * REGISTERS)
        points = reached[:, None] + np.cumsum(gaps, axis=1)
        place = owner[:, None] * REGISTERS + ((draws & np.uint64(0xFFFFF)) * np.uint64(REGISTERS) >> np.uint64(20)).astype(np.int64)
        np.minimum.at(least.reshape(-1), place.reshape(-1), points.reshape(-1))
        on = points[:, -1] < least.max(axis=1)[owner]
        seed, owner, reached, step = seed[on], owner[on], points[on, -1], step + ahead
    with np.errstate(divide="ignore"):
        return np.clip(np.floor(1 - np.log(least) / np.log(SPACING)), 0, 255).astype(np.uint8)


def joint_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of each pair of sketches, given the sizes of their sets."""
    u = (n_left / (n_left + n_right))[:, None]
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / (1 - u), (1 - u) / u)
    above, below = ((left > right).sum(axis=1)[:, None], (left < right).sum(axis=1)[:, None])
    chance = lambda x: np.clip(-np.log1p(-x * (SPACING - 1) / SPACING) / np.log(SPACING), 1e-12, 1)
    more, less = chance(u - (1 - u) * grid), chance((1 - u) - u * grid)
    score = above * np.log(more) + below * np.log(less) + (REGISTERS - above - below) * np.log(np.clip(1 - more - less, 1e-12, 1))
    return np.take_along_axis(grid, score.argmax(axis=1)[:, None], axis=1)[:, 0]


def _sketched(docs: DataFrame, width: int) -> DataFrame:
    def make():
        def sketch(batch):
            out = {"doc_id": batch.column(0), "n_shingles": [], "key_a": [], "key_b": [], "registers": []}
            for i in range(0, len(batch), 128):
                sets = shingle_sets(batch.column(1)[i : i + 128].to_pylist(), width)
                out["n_shingles"] += [len(s) for s in sets]
                out["key_a"] += [int(mix(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets]
                out["key_b"] += [int(mix(s ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64).astype(np.int64)) for s in sets]
                out["registers"] += [r.tobytes() for r in sketches(sets)]
            return out
        return sketch

    return map_batches(docs.select("doc_id", "text"), "doc_id long, n_shingles long, key_a long, key_b long, registers binary", make)


def _likely(pairs: DataFrame, sketched: DataFrame, floor: float) -> DataFrame:
    """Pairs ``a, b`` whose sketches allow a similarity of ``floor``, with the estimate."""
    side = lambda s: sketched.select(F.col("id").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("registers").alias(f"r_{s}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "n_a", "n_b", "r_a", "r_b")

    def make():
        def estimate(batch):
            n_a, n_b = (np.array(batch.column(i), np.float64) for i in (2, 3))
            r_a, r_b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, REGISTERS) for i in (4, 5))
            return {"a": batch.column(0), "b": batch.column(1), "similarity": joint_similarity(r_a, r_b, n_a, n_b) if len(batch) else []}
        return estimate

    return map_batches(both, "a long, b long, similarity double", make).where(F.col("similarity") >= floor)


def _bands(sketched: DataFrame, repeated: np.ndarray | None = None) -> DataFrame:
    """``id, band`` for each band of each sketch; with ``repeated``, only for keys in that bitmap."""
    flags = None if repeated is None else sketched.sparkSession.sparkContext.broadcast(repeated)

    def make():
        def split(batch):
            parts = np.zeros((len(batch), BANDS, 8), np.uint8)
            parts[:, :, :BAND_ROWS] = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, BANDS, BAND_ROWS)
            parts[:, :, BAND_ROWS] = np.arange(BANDS)
            ids, band = np.repeat(batch.column(0).to_numpy(), BANDS), mix(parts.view(np.uint64).reshape(-1))
            if flags is not None:
                shared = in_bitmap(flags.value, band)
                ids, band = ids[shared], band[shared]
            return {"id": ids, "band": band.view(np.int64)}
        return split

    return map_batches(sketched.select("id", "registers"), "id long, band long", make)


def _joining(near: DataFrame, sketched: DataFrame, found: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a, b`` between members of one centre that ``found`` has in different components.

    Members outside a centre's largest component are compared with all of its members. Of the links
    between two components a task returns one."""
    placed = near.join(sketched.select("id", "n_shingles"), "id").join(found, F.col("id") == F.col("node"), "left").select(
        "centre", "id", "n_shingles", F.coalesce("component", "id").alias("component"))
    groups = (placed.groupBy("centre", "component").agg(F.sum("n_shingles").alias("size")).groupBy("centre")
              .agg(F.max(F.struct("size", "component")).alias("main"), F.sum("size").alias("size"), F.count("*").alias("parts")).where("parts > 1")
              .select("centre", F.col("main.component").alias("main"), F.ceil(F.col("size") / BLOCK_SHINGLES).alias("blocks"),
                      F.ceil((F.col("size") - F.col("main.size")) / BLOCK_SHINGLES).alias("outer_blocks")))
    # Every block of outsiders meets every block of members.
    block = lambda count: F.pmod(F.xxhash64("id"), F.col(count))
    each = lambda count: F.sequence(F.lit(0).cast("long"), F.col(count) - 1)
    member = F.transform(each("outer_blocks"), lambda o: F.struct(o.alias("outer"), block("blocks").alias("block"), F.lit(False).alias("asks")))
    outsider = F.transform(each("blocks"), lambda b: F.struct(block("outer_blocks").alias("outer"), b.alias("block"), F.lit(True).alias("asks")))
    meetings = F.when(F.col("component") == F.col("main"), member).otherwise(F.concat(member, outsider))
    rows = saved(placed.join(groups, "centre").select("centre", "id", "component", F.explode(meetings).alias("at"))
                 .select("centre", "id", "component", "at.*"), "meetings")
    ship_package(near.sparkSession)
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        members, outsiders = group.filter(pa.array(~asks)), group.filter(pa.array(asks))
        sets = shingle_sets(members["text"].to_pylist(), width)
        n = np.array([len(s) for s in sets], np.int64)
        owner = np.repeat(np.arange(len(sets)), n)
        # The greatest value stands last, so that every shingle has a place among the known ones.
        known, code = np.unique(np.concatenate([*sets, np.full(1, 2**64 - 1, np.uint64)]), return_inverse=True)
        ids, component, own = members["id"].to_numpy(), members["component"].to_numpy().copy(), outsiders["component"].to_numpy().copy()
        links = []
        for x, (node, shingles) in enumerate(zip(outsiders["id"].to_pylist(), shingle_sets(outsiders["text"].to_pylist(), width))):
            if not (component != own[x]).any():
                continue
            held = np.zeros(len(known), bool)
            at = np.searchsorted(known, shingles)
            held[at[known[at] == shingles]] = True
            shared = np.bincount(owner[held[code[:-1]]], minlength=len(n))
            y = np.flatnonzero((component != own[x]) & (shared > 0) & (100 * shared >= percent * (n + len(shingles) - shared)))
            joined, first = np.unique(component[y], return_index=True)
            links += [(node, other) for other in ids[y[first]]]
            for of in (component, own):
                of[np.isin(of, joined)] = own[x]
        return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), schema=schema)

    return (rows.join(_texts_of(docs, rows.select(F.col("id").alias("doc_id"))), F.col("id") == F.col("doc_id"))
            .select("centre", "outer", "block", "id", "component", "asks", "text")
            .groupBy("centre", "outer", "block").applyInArrow(compare, "a long, b long"))


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the threshold."""
    side = lambda s: texts.select(F.col("doc_id").alias(s), F.col("text").alias(f"t_{s}"))
    both = pairs.select("a", "b").join(side("b"), "b").join(side("a"), "a").select("a", "b", "t_a", "t_b")

    def make():
        def confirm(batch):
            keep, known = [], {}
            for i in range(0, len(batch), 64):
                ids = [batch.column(k)[i : i + 64].to_pylist() for k in (0, 1)]
                known = {k: v for k, v in known.items() if k in ids[0]}
                new = {d: t.as_py() for k in (0, 1) for d, t in zip(ids[k], batch.column(2 + k)[i : i + 64]) if d not in known}
                known |= dict(zip(new, shingle_sets(list(new.values()), width)))
                for a, b in zip(*ids):
                    shared = len(np.intersect1d(known[a], known[b], assume_unique=True))
                    keep.append(100 * shared >= percent * (len(known[a]) + len(known[b]) - shared))
            return {"a": batch.column(0).filter(keep), "b": batch.column(1).filter(keep)} if len(batch) else {"a": [], "b": []}
        return confirm

    return map_batches(both, "a long, b long", make)


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked if ``percent`` of their united ``width``-word shingles are shared;
    ``component_id`` is the smallest ``doc_id`` reachable over links and ``kept`` marks that document.
    Texts without words (null, empty, blank) are linked with nothing, nor are rows without
    ``doc_id``; rows that repeat a ``doc_id`` share its result. Other columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = saved(_sketched(docs, width), "sketches")
    linkable = rows.where("doc_id is not null and n_shingles > 0")
    classes = linkable.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("id"))
    sketched = saved(classes.select("id").join(linkable.withColumnRenamed("doc_id", "id"), "id").dropDuplicates(["id"])
                     .select("id", "n_shingles", "registers"), "classes")
    groups = saved(_bands(sketched).groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "groups")
    members = saved(_bands(sketched, bitmap(groups.select("band"))).join(groups, "band"), "bands")
    # A group's centre is its member with the most company over all bands: the text others stem from.
    company = members.groupBy("id").agg(F.sum("n").alias("company"))
    centres = members.join(company, "id").groupBy("band").agg(F.max(F.struct("company", "id")).getField("id").alias("centre"))
    near = saved(members.join(centres, "band").where("id <> centre").select("centre", "id").distinct(), "near")

    stars = near.select(F.least("centre", "id").alias("a"), F.greatest("centre", "id").alias("b")).distinct()
    likely = saved(_likely(stars, sketched, percent / 100 - ESTIMATE_MARGIN), "candidates")
    ends = likely.select(F.explode(F.array("a", "b")).alias("doc_id"))
    links = saved(_confirmed(likely, _texts_of(docs, ends), width, percent), "pairs")
    found = components(links.union(saved(_joining(near, sketched, components(links), docs, width, percent), "pairs")))

    joined = (classes.join(found, F.col("id") == F.col("node"), "left")
              .select("key_a", "key_b", F.coalesce("component", "id").alias("component")))
    of_class = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component"))
    component = F.coalesce(of_class, F.col("doc_id"))
    return (rows.join(joined, ["key_a", "key_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")))


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id, text`` of these documents. A bitmap of their ids keeps nearly all other texts out of the join's shuffle."""
    key = F.xxhash64("doc_id").alias("key")
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap(ids.select(key).distinct()))

    def make():
        def pick(batch):
            keep = pa.array(in_bitmap(wanted.value, batch.column(2).to_numpy().view(np.uint64)))
            return {"doc_id": batch.column(0).filter(keep), "text": batch.column(1).filter(keep)}
        return pick

    some = map_batches(docs.select("doc_id", "text", key), "doc_id long, text string", make)
    return saved(some.join(ids.distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near duplicates among all documents, by four-word shingles."""
    return near_duplicate_groups(table(spark, root, "documents"), width=4, percent=80)
