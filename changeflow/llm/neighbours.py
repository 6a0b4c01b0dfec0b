"""Approximate nearest neighbours by adaptive dimension scans within probed lists.

Vectors are turned by a random rotation, which spreads their length evenly over the dimensions, and
dealt to the list of their nearest centroid. A query visits the lists nearest to it. There the rotated
dimensions are read in column blocks; after each block a hypothesis test on the partial distance
drops candidates that would hardly get among the nearest. What is left is measured exactly on the
original vectors.

Centroids are fitted on a bounded sample, but every vector is indexed. Lists are worked on in blocks of
bounded size, so that a value that many vectors share doesn't end up in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.frames import map_batches, saved, table
from changeflow.session import ship_package

#: Distinct vectors that the centroids are fitted on, at most about.
SAMPLE = 20_000
#: Dimensions read between two tests, and how sure a test must be (in standard deviations).
COLUMNS, SURE = 16, 2.1
#: Candidates and queries that one task handles together.
BLOCK = 4096


def usable(vector: Column) -> Column:
    """Not null, not all zero, and without null or non-finite components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """Plain k-means."""
    draw = np.random.default_rng(seed)
    centroids = sample[draw.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = _squares(sample, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        sizes = np.bincount(nearest, minlength=len(centroids))[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1)


def scan(queries: np.ndarray, turned_queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, turned: np.ndarray,
         ids: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """The ``k`` nearest of ``vectors`` for each query, itself excepted: query, vector, distance."""
    out, size = [], turned.shape[1]
    blocks = [np.ascontiguousarray(turned[:, a : a + COLUMNS]) for a in range(0, size, COLUMNS)]
    for query, turned_query, own in zip(queries, turned_queries, query_ids):
        alive = np.flatnonzero(ids != own)
        if len(alive) > k:
            first = alive[np.linspace(0, len(alive) - 1, min(len(alive), 8 * k)).astype(int)]
            near = ((turned[first] - turned_query) ** 2).sum(axis=1)
            order = np.argpartition(near, k - 1)[:k]
            limit, partial, safe = near[order].max(), np.zeros(len(alive)), np.isin(alive, first[order])
            for j, block in enumerate(blocks):
                partial += ((block[alive] - turned_query[j * COLUMNS : (j + 1) * COLUMNS]) ** 2).sum(axis=1)
                seen = min(size, (j + 1) * COLUMNS)
                chance = 1 + (SURE / np.sqrt(seen) if seen < size else 1e-6)
                keep = safe | (partial <= limit * seen / size * chance**2 + 1e-9)
                alive, partial, safe = alive[keep], partial[keep], safe[keep]
        exact = np.sqrt(((vectors[alive] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[alive], exact))[:k]
        out += [(int(own), int(v), float(s)) for v, s in zip(ids[alive[best]], exact[best])]
    return out


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, probes: float = 0.7) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query row its ``k`` nearest other rows by Euclidean
    distance, nearest first, ties to the smaller ``vec_id``.

    ``vectors`` has ``vec_id, embedding``; other columns are left out. ``probes`` is the share of lists
    that a query visits: 0.7 finds nine in ten neighbours even where vectors form no clusters at all, far
    less is enough where they do. A query goes on to further lists until they hold ``k`` other vectors, so it
    gets ``k`` results wherever there are as many. Unusable vectors (see ``usable``) and rows without ``vec_id`` take no part,
    nor do vectors whose length isn't the most common one; repeated rows count once.
    """
    spark = vectors.sparkSession
    rows = (vectors.withColumn("is_query", is_query).where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
            .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "is_query"))
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, n = sizes[0]
    rows = rows.where(F.size("embedding") == size)
    part = min(1.0, SAMPLE / n)
    sample = (rows.where(F.pmod(F.xxhash64("embedding"), F.lit(1_000_003)) <= part * 1_000_003)
              .select("embedding").distinct().orderBy(F.xxhash64("embedding")).limit(SAMPLE).toPandas())
    points = np.array(sample["embedding"].tolist() or np.zeros((1, size)), np.float64)
    centroids = fit_centroids(points, int(min(4096, max(1, np.sqrt(n) / 2))))
    rotation = np.linalg.qr(np.random.default_rng(3).normal(size=(size, size)))[0]
    visits = max(1, round(probes * len(centroids)))

    def place():
        def run(batch):
            values = np.array(batch.column(1).flatten(), np.float64).reshape(-1, size)
            return {"vec_id": batch.column(0), "vector": [v.tobytes() for v in values],
                    "turned": [v.tobytes() for v in (values @ rotation).astype(np.float32)],
                    "list": _squares(values, centroids).argmin(axis=1), "is_query": batch.column(2)}
        return run

    indexed = saved(map_batches(rows, "vec_id long, vector binary, turned binary, list int, is_query boolean", place)
                    .dropDuplicates(["vec_id"]), "vectors")
    lengths = lambda df: {r["list"]: r["count"] for r in df.groupBy("list").count().collect()}  # a row per list
    held = lengths(indexed)
    lengths_by_list = np.array([held.get(i, 0) for i in range(len(centroids))])

    def probe():
        def run(batch):
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float64).reshape(-1, size)
            near = np.argsort(_squares(values, centroids), axis=1, kind="stable")
            enough = (np.cumsum(lengths_by_list[near], axis=1) <= k).sum(axis=1) + 1  # the query itself is in a list, too
            return {"vec_id": batch.column(0), "vector": batch.column(1), "turned": batch.column(2),
                    "probes": [lists[: max(visits, n)].tolist() for lists, n in zip(near, enough)]}
        return run

    asked = saved(map_batches(indexed.where("is_query").select("vec_id", "vector", "turned"),
                              "vec_id long, vector binary, turned binary, probes array<int>", probe), "queries")
    asked = asked.select("vec_id", "vector", "turned", F.explode("probes").alias("list"))
    blocks = lambda counts: {i: -(-n // BLOCK) for i, n in counts.items()}
    held, asking = blocks(held), blocks(lengths(asked))
    number = lambda counts: F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in (counts or {-1: 1}).items() for x in kv]), F.col("list")), F.lit(1))
    every = lambda counts: F.explode(F.sequence(F.lit(0), (number(counts) - 1).cast("int")))
    mine = lambda counts: F.pmod(F.xxhash64("vec_id"), number(counts)).cast("int")
    kept = indexed.drop("is_query").withColumn("block", mine(held)).withColumn("turn", every(asking))
    asked = asked.withColumn("turn", mine(asking)).withColumn("block", every(held))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        def read(rows: pa.Table, name: str, kind) -> np.ndarray:
            return np.frombuffer(b"".join(rows.column(name).to_pylist()), kind).reshape(-1, size)

        found = []
        if left.num_rows and right.num_rows:
            found = scan(read(left, "vector", np.float64), read(left, "turned", np.float32), left.column("vec_id").to_numpy(),
                         read(right, "vector", np.float64), read(right, "turned", np.float32), right.column("vec_id").to_numpy(), k)
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    ship_package(spark)
    key = ["list", "block", "turn"]
    found = (asked.groupBy(*key).cogroup(kept.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
