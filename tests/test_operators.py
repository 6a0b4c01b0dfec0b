"""Operators checked on small rows built here, against plain-Python brute-force versions."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from changeflow.functions.json import parse, sub, path
from changeflow.operators import changes as ch
from changeflow.operators import series
from changeflow.operators.sets import dense_index
from changeflow.operators.windows import fill_from_neighbours

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 4, 1)


def _values(spark, texts, fn):
    df = spark.createDataFrame([(t,) for t in texts], "j string")
    return [r[0] for r in df.select(fn(sub(parse(F.col("j")), "$.x"))).collect()]


def _random_events(n, keys, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append((f"k{rnd.randrange(keys)}", T0 + dt.timedelta(seconds=rnd.randrange(0, 4000)), i,
                     rnd.random() < 0.2, f"p{rnd.randrange(3)}"))
    return rows


def _brute_current(rows):
    best = {}
    for k, t, cid, d, p in rows:
        key = (t, d, cid)
        if k not in best or key > best[k][0]:
            best[k] = (key, (k, t, cid, p, d))
    return sorted(v[1][:4] for v in best.values() if not v[1][4])


def test_type1_is_order_and_batch_independent(spark):
    rows = _random_events(400, 30, 1)
    schema = "k string, t timestamp, change_id long, _deleted boolean, payload string"
    expected = _brute_current(rows)
    for seed in (2, 3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        state = None
        for chunk in (shuffled[:150], shuffled[150:260], shuffled[260:]):
            ev = spark.createDataFrame(chunk, schema)
            if state is not None:
                ev = state.unionByName(ev)
            state = ch.latest_per_key(ev, ["k"], ["t", "_deleted", "change_id"], ["t", "change_id", "payload", "_deleted"])
        got = sorted(tuple(r) for r in ch.current_rows(state).select("k", "t", "change_id", "payload").collect())
        assert got == expected


def _brute_history(rows):
    by_key = {}
    for k, t, cid, d, p in rows:
        by_key.setdefault(k, []).append((t, d, cid, p))
    out = []
    for k, evs in by_key.items():
        counted = {}
        for t, d, cid, p in evs:
            if t not in counted or (d, cid) > counted[t][:2]:
                counted[t] = (d, cid, p)
        seq = sorted((t, *v) for t, v in counted.items())
        opened, prev = [], None
        for t, d, cid, p in seq:
            if d:
                if opened and opened[-1][2] is None:
                    opened[-1][2] = t
                prev = None
                continue
            if prev is not None and prev == p:
                continue
            if opened and opened[-1][2] is None:
                opened[-1][2] = t
            opened.append([k, t, None, cid, p])
            prev = p
        out.extend(tuple(v) for v in opened)
    return sorted(out, key=lambda r: (r[0], r[1]))


def test_type2_history_matches_brute_force(spark):
    rows = _random_events(300, 12, 5)
    ev = spark.createDataFrame(rows, "k string, t timestamp, change_id long, _deleted boolean, payload string")
    got = ch.scd2_history(ev, ["k"], "t", ["change_id"], "payload", ["change_id", "payload"])
    got = sorted((tuple(r) for r in got.select("k", "valid_from", "valid_to", "change_id", "payload").collect()),
                 key=lambda r: (r[0], r[1]))
    assert got == _brute_history(rows)


def test_tombstone_wins_tie_and_blocks_older_upserts(spark):
    rows = [("a", T0, 1, False, "x"), ("a", T0, 2, True, None), ("b", T0 + dt.timedelta(1), 3, True, None),
            ("b", T0, 4, False, "late")]
    ev = spark.createDataFrame(rows, "k string, t timestamp, change_id long, _deleted boolean, payload string")
    state = ch.latest_per_key(ev, ["k"], ["t", "_deleted", "change_id"], ["change_id", "_deleted"])
    assert ch.current_rows(state).count() == 0


def test_neighbour_fill_matches_plain_windows(spark):
    rnd = random.Random(9)
    rows = [(f"k{rnd.randrange(3)}", T0 + dt.timedelta(minutes=rnd.randrange(600)), i,
             None if rnd.random() < 0.3 else rnd.random()) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, t timestamp, i long, v double")
    order = [F.col("t"), F.col("i")]
    seg = F.date_trunc("hour", "t")
    ours = fill_from_neighbours(df, ["k"], order, seg, F.col("v"), "f", "forward")
    ours = fill_from_neighbours(ours, ["k"], order, seg, F.col("v"), "b", "backward")
    w = Window.partitionBy("k").orderBy("t", "i")
    plain = df.select("i", F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("f"),
                      F.first("v", True).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("b"))
    assert sorted(ours.select("i", "f", "b").collect()) == sorted(plain.collect())


def _brute_snapshots(rows):
    snaps = sorted({s for _, s, _ in rows})
    state, changes = {}, []
    for s in snaps:
        here = {}
        for k, ss, v in rows:
            if ss == s:
                here.setdefault(k, []).append(v)
        new = {}
        for k in set(state) | set(here):
            if k in here and len(here[k]) == 1:
                new[k] = (here[k][0], s)
            elif k in here:
                if k in state:
                    new[k] = state[k]
        for k in set(state) | set(new):
            if k in new and k not in state:
                changes.append((s, k, "insert"))
            elif k in state and k not in new:
                changes.append((s, k, "delete"))
            elif k in new and new[k][0] != state[k][0]:
                changes.append((s, k, "update"))
        state = new
    return sorted((k, v, held) for k, (v, held) in state.items()), sorted(changes)


def test_snapshots_match_brute_force(spark):
    rnd = random.Random(4)
    rows = []
    for s in (1, 2, 3, 5, 6):
        for k in range(15):
            r = rnd.random()
            if r < 0.2:
                continue
            rows.append((f"p{k}", s, f"v{rnd.randrange(2)}"))
            if r > 0.9:
                rows.append((f"p{k}", s, "dup"))
    df = spark.createDataFrame(rows, "product_id string, snapshot_no int, name string")
    states = ch.snapshot_states(df, ["product_id"], "snapshot_no", ["name"])
    cur = ch.snapshot_current(states, ["product_id"], "snapshot_no")
    diff = ch.snapshot_changes(states, ["product_id"], "snapshot_no", ["name"])
    exp_cur, exp_changes = _brute_snapshots(rows)
    assert sorted(tuple(r) for r in cur.select("product_id", "name", "last_seen").collect()) == exp_cur
    assert sorted(tuple(r) for r in diff.select("snapshot_no", "product_id", "change").collect()) == exp_changes


def test_interpolation_matches_brute_force(spark):
    rnd = random.Random(11)
    pts = sorted({(T0 + dt.timedelta(seconds=rnd.randrange(3 * 3600, 20 * 3600)), rnd.random()) for _ in range(40)})
    pts.append((T0 + dt.timedelta(hours=5), 7.0))
    pts = sorted({t: v for t, v in pts}.items())
    df = spark.createDataFrame([("a", t, v) for t, v in pts], "tag_webid string, ts timestamp, value double")
    start, end = dt.datetime(2025, 4, 1, tzinfo=UTC), dt.datetime(2025, 4, 2, tzinfo=UTC)
    got = {r["ts"]: r["value"] for r in series.interpolate_grid(df, "tag_webid", "ts", "value", start, end, 3600).collect()}
    for h in range(25):
        g = T0 + dt.timedelta(hours=h)
        before = [(t, v) for t, v in pts if t < g]
        after = [(t, v) for t, v in pts if t >= g]
        if after and after[0][0] == g:
            exp = after[0][1]
        elif before and after:
            (t0, v0), (t1, v1) = before[-1], after[0]
            exp = v0 + (v1 - v0) * (g - t0).total_seconds() / (t1 - t0).total_seconds()
        else:
            exp = None
        assert (got[g] is None and exp is None) or abs(got[g] - exp) < 1e-9


def test_dense_index_is_consecutive(spark):
    df = spark.range(1000).withColumn("k", F.col("id") * 7 % 1000)
    idx = [r[0] for r in dense_index(df, ["k"], "n", partitions=5).orderBy("k").select("n").collect()]
    assert idx == list(range(1, 1001))


def test_dense_index_follows_the_shuffle_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = dense_index(spark.range(4000), ["id"], "n")
        sizes = [r["count"] for r in numbered.selectExpr("spark_partition_id() AS p").groupBy("p").count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 4000 and max(sizes) < 1000
