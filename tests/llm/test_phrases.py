"""Phrases against a count of every run of words, on small built texts."""

import random
import re
from collections import Counter, defaultdict
from functools import reduce

import pytest
from pyspark.sql import functions as F

from changeflow.llm.phrases import collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain(rows, least, most):
    found = Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            for i in range(len(words)):
                found[lang or "und", ()] += 1
                for j in range(i + 1, min(i + 5, len(words)) + 1):
                    found[lang or "und", tuple(words[i:j])] += 1
    phrases = {k: a for k, a in found.items() if a >= least and len(k[1]) > 1}
    inner = {(lang, p[i:j]) for (lang, p), a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
             if j - i < len(p) and a >= phrases[lang, p[i:j]]}
    out = defaultdict(list)
    for (lang, p), a in phrases.items():
        if (lang, p) not in inner:
            n = found[lang, ()]
            score, k = min((1000 * a * n // (found[lang, p[:k]] * found[lang, p[k:]]), k) for k in range(1, len(p)))
            out[lang].append((-score, -a, " ".join(p).encode(), found[lang, p[:k]], found[lang, p[k:]], n))
    return {(lang, i + 1, p.decode(), -a, l, r, n, -score) for lang, some in out.items() for i, (score, a, p, l, r, n) in enumerate(sorted(some)[:most])}


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["a", "B", "é", "of", "the", "x.y", "Tab\t", "", "new", "york", "city", "zz!", "\n", "\x0b", "日本"]
    some = [(draw.choice(["en", "de", None]), " ".join(draw.choices(words, k=draw.randint(0, 60)))) for _ in range(300)]
    return some + [("en", None), ("en", ""), ("en", "new york city ,")] * 3 + [("en", "one long text " * 120_000)]


@pytest.mark.parametrize("key_bits", [64, 13])  # with 13 bits most fingerprints stand for several phrases
def test_phrases_equal_a_full_count(spark, texts, key_bits):
    docs = spark.createDataFrame([(*t, 1, "x") for t in texts], "lang string, text string, key int, n string")
    got = collocations(docs, least=10, most=50, key_bits=key_bits)
    assert got.columns == COLUMNS
    assert set(map(tuple, got.collect())) == plain(texts, 10, 50)


def test_scores_may_pass_64_bits(spark):
    exact = spark.sql("select (cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0))) "
                      "from values (3000000007L, 9000000000011L, 3000000011L, 3000000013L) t(a, n, l, r)").first()[0]
    assert exact == 1000 * 3000000007 * 9000000000011 // (3000000011 * 3000000013)


def test_copied_texts_are_read_once(spark, monkeypatch):
    read = []

    def join(self, other, *args):
        joined = plain_join(self, other, *args)
        if {"text", "runs"} <= set(joined.columns):
            read.append(joined)
        return joined

    kind = type(spark.range(1))
    plain_join = kind.join
    monkeypatch.setattr(kind, "join", join)
    found = collocations(spark.createDataFrame([("x", "one two three")] * 200, "lang string, text string"), 100).collect()
    assert [(r.phrase, r.a) for r in found] == [("one two three", 200)]
    assert [df.count() for df in read] == [1]


def test_a_task_hands_a_run_over_once(spark, monkeypatch):
    handed = []

    def map_in_arrow(self, run, schema, *args):
        made = plain_map(self, run, schema, *args)
        if "key" in made.columns:
            handed.append(made.select("key", F.spark_partition_id().alias("task")))
        return made

    kind = type(spark.range(1))
    plain_map = kind.mapInArrow
    monkeypatch.setattr(kind, "mapInArrow", map_in_arrow)
    docs = spark.createDataFrame([("x", "one two three four five six")] * 200, "lang string, text string").repartition(4)
    assert collocations(docs, 100).count() == 2
    rows = reduce(kind.union, handed).groupBy("key", "task").count()
    assert rows.agg(F.max("count")).first()[0] == 1


def test_no_texts_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
