"""Trees of any depth, offsets by scope, and tables compared with a full read, on small built rows."""

import datetime as dt
import random

from changeflow.operators.changes import table_difference
from changeflow.operators.relate import flatten_hierarchy


def test_a_very_deep_tree_equals_a_plain_walk(spark):
    depth = 10_000
    rows = [(f"{i}", f"{i - 1}" if i else None, "n" if i % 100 == 0 else "") for i in range(depth)]
    odd = [("r", "", "r"), ("r1", "r", "x"), ("lost", "nowhere", "l"), ("a", "b", "a"), ("b", "a", "b")]  # the last two form a cycle
    tree = flatten_hierarchy(spark.createDataFrame(rows + odd, "id string, parent string, name string"), "id", "parent", "name")
    got = {r["element_webid"]: (r["parent_webid"], r["depth"], r["n"]) for r in tree.selectExpr("*", "length(path) as n").collect()}
    want = {str(i): (str(i - 1) if i else "", i, i + i // 100 + 1) for i in range(depth)}
    assert got == want | {"r": ("", 0, 1), "r1": ("r", 1, 3)}


def test_difference_to_a_full_read_finds_deletes(spark):
    old, new = (spark.createDataFrame(rows, "id string, v int") for rows in (
        [("same", 1), ("changed", 1), ("gone", 1), ("null", None)], [("same", 1), ("changed", 2), ("new", None), ("null", None)]))
    assert {tuple(r) for r in table_difference(old, new, "id", "v").collect()} == {
        ("changed", "update", 1, 2), ("gone", "delete", 1, None), ("new", "insert", None, None)}
