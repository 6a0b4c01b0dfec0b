"""Moving as little as possible between shards, and reading every row back."""

import itertools
import random

from pyspark.sql import functions as F

from changeflow.llm.frames import work_path
from changeflow.llm.sharding import cheapest_flow, read_shards, reshard


def test_flow_is_the_cheapest():
    draw = random.Random(5)
    for _ in range(60):
        held = [draw.randint(0, 3) for _ in range(3)]
        wanted = [draw.randint(1, 3) for _ in range(3)]
        wanted[0] += max(0, sum(held) - sum(wanted))
        cost = [[draw.randint(0, 5) for _ in wanted] for _ in held]
        flow = cheapest_flow(held, wanted, cost)
        assert [sum(n for (i, _), n in flow.items() if i == k) for k in range(3)] == held
        assert all(sum(n for (_, j), n in flow.items() if j == k) <= wanted[k] for k in range(3))
        units = [i for i, n in enumerate(held) for _ in range(n)]
        least = min(sum(cost[i][j] for i, j in zip(units, to)) for to in itertools.product(range(3), repeat=len(units))
                    if all(to.count(k) <= wanted[k] for k in range(3)))
        assert sum(cost[i][j] * n for (i, j), n in flow.items()) == least


def test_rows_survive_and_untouched_files_stay(spark):
    docs = spark.range(3000).select("id", F.expr("if(id % 7 = 0, null, repeat('é', int(id % 50)))").alias("text"), F.lit(1).alias("shard"), F.lit("x").alias("_file"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    folder = work_path(spark, "test")
    docs.union(docs.limit(5)).repartition(6, "id").write.parquet(folder)
    data = spark.read.parquet(folder)
    owner = reshard(data, size, 4, work_path(spark, "test"))
    got = read_shards(spark, owner, data.schema)
    assert got.groupBy("id", "text", "_file").count().exceptAll(data.groupBy("id", "text", "_file").count()).isEmpty() and got.count() == 3005
    shards = got.groupBy("shard").agg(F.sum(size), F.countDistinct("slot"), F.max("slot") + 1, F.count("*")).collect()
    assert len(shards) == 4 and all(r[2] == r[3] == r[4] for r in shards)
    assert max(r[1] for r in shards) - min(r[1] for r in shards) < 100
    # Dealing them again to the same shards moves nothing.
    again = reshard(spark.read.schema(data.schema).parquet(*owner), size, 4, work_path(spark, "test"), owner)
    assert len(again.keys() & owner.keys()) > len(owner) // 2


def test_no_rows_have_no_shards(spark):
    folder = work_path(spark, "test")
    spark.range(0).select("id", F.lit("").alias("text")).write.parquet(folder)
    data = spark.read.parquet(folder)
    owner = reshard(data, F.octet_length("text"), 3, work_path(spark, "test"))
    assert read_shards(spark, owner, data.schema).columns == ["id", "text", "shard", "slot"]
    assert read_shards(spark, owner, data.schema).count() == 0
