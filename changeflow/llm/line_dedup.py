"""Removing passages of whole lines that an earlier document already has.

Each passage (a shortest run of lines with enough words) that several documents share points from
every later document to the first one that holds it, so even a passage that millions share makes one
pair per document. The two line sequences of a pair are aligned by patience diff: lines that are
unique in both documents are the anchors, and equal lines around them join the blocks. Passages that
stay outside the alignment, because their lines repeat or stand in another order, are looked up in
the earlier document. Common blocks with enough words are deleted from the later document. A line's
first holder never loses it, so nothing vanishes from the corpus.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.frames import map_batches, saved, table, unused

#: Shorter blocks, such as a heading or a greeting, stay.
MIN_BLOCK_WORDS = 8


def patience_matches(old: list[int], new: list[int]) -> list[tuple[int, int]]:
    """Index pairs of equal lines in both sequences, rising on both sides."""
    out, todo = [], [(0, len(old), 0, len(new))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and old[a] == new[c]:
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and old[b - 1] == new[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        if a == b or c == d:
            continue
        once, at = Counter(old[a:b]), {}
        twice = Counter(new[c:d])
        for i in range(a, b):
            if once[old[i]] == 1 == twice.get(old[i]):
                at[old[i]] = i
        anchors = _longest_rise([(at[new[j]], j) for j in range(c, d) if new[j] in at])
        for i, j in anchors:
            todo.append((a, i, c, j))
            out.append((i, j))
            a, c = i + 1, j + 1
        if anchors:
            todo.append((a, b, c, d))
    return sorted(out)


def _longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs whose first parts rise; the second parts rise already."""
    tops, piles, back = [], [], {}
    for pair in pairs:
        k = bisect_left(tops, pair[0])
        back[pair] = piles[k - 1] if k else None
        tops[k : k + 1], piles[k : k + 1] = [pair[0]], [pair]
    rise, pair = [], piles[-1] if piles else None
    while pair:
        rise.append(pair)
        pair = back[pair]
    return rise[::-1]


def passages(words: list[int], min_words: int) -> set[tuple[int, int]]:
    """Begin and end of the shortest runs with ``min_words`` words from each line onwards and backwards.

    Every longer run is a union of such runs. ``words`` are the lines' word counts; blank lines only
    stand inside a run.
    """
    filled, out = [i for i, n in enumerate(words) if n], set()
    for k, i in enumerate(filled):
        for step, end in ((1, len(filled)), (-1, -1)):
            total, at = words[i], k
            while total < min_words and at + step != end:
                at += step
                total += words[filled[at]]
            if total >= min_words:
                out.add((min(i, filled[at]), max(i, filled[at]) + 1))
    return out


def repeated_lines(old: list[int], new: list[int], words: list[int], min_words: int) -> list[int]:
    """Places of the lines in ``new`` that stand in a common block of ``min_words`` words."""
    out = set(_aligned_lines(old, new, words, min_words))
    held = set(old)
    if any(n and line in held and j not in out for j, (line, n) in enumerate(zip(new, words))):
        size = dict(zip(new, words))
        # A line that only ``old`` has ends a run there, as no common passage goes past it.
        known = {tuple(old[a:b]) for a, b in passages([size.get(line, min_words) for line in old], min_words)}
        for a, b in passages(words, min_words):
            if tuple(new[a:b]) in known:
                out.update(range(a, b))
    return sorted(out)


def _aligned_lines(old: list[int], new: list[int], words: list[int], min_words: int) -> list[int]:
    out, block, last = [], [], None
    for i, j in [*patience_matches(old, new), (-1, -1)]:
        if last != (i - 1, j - 1):
            if sum(words[k] for k in block) >= min_words:
                out += block
            block = []
        block.append(j)
        last = (i, j)
    return out


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """``docs`` with the columns it has, ``text`` without repeated blocks, and ``_lines_removed``.

    Lines are compared without white space around them; blank lines only go inside a block. A null
    text stays null, rows without ``doc_id`` stay as they are, rows that repeat a ``doc_id`` and text
    are treated alike.
    """
    key = F.col("doc_id").cast("long")
    hashes = F.transform(_lines(F.col("text")), lambda x: F.xxhash64(F.trim(x)))
    words = F.transform(_lines(F.col("text")), lambda x: F.size(F.filter(F.split(x, r"\s+"), lambda w: w != "")))
    lines = saved(docs.where("doc_id is not null").select(key.alias("id"), hashes.alias("lines"), words.alias("words"))
                  .groupBy("id").agg(F.min(F.struct("lines", "words")).alias("s")).select("id", "s.*"), "lines")

    def cut():
        def run(batch):
            out = {"id": [], "passage": []}
            for k, held, n in zip(*(c.to_pylist() for c in batch.columns)):
                found = {hash(tuple(held[a:b])) for a, b in passages(n, min_words)}  # equal in all processes, as for any integers
                out["id"] += [k] * len(found)
                out["passage"] += found
            return out
        return run

    each = saved(map_batches(lines, "id long, passage long", cut), "passages")
    first = each.groupBy("passage").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    pairs = each.join(first, "passage").where("first < id").select("id", "first").distinct()
    both = (pairs.join(lines, "id").join(lines.select(F.col("id").alias("first"), F.col("lines").alias("old")), "first")
            .select("id", "old", "lines", "words"))

    def make():
        def align(batch):
            cuts = [repeated_lines(*row, min_words) for row in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3)))]
            return {"id": batch.column(0), "cut": cuts}
        return align

    cuts = (map_batches(both, "id long, cut array<int>", make).where("size(cut) > 0")
            .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("cut"))).alias("cut")))
    owner, cut_lines = unused(docs, "_owner"), unused(docs, "_cut")
    gone = F.col(cut_lines)
    kept = F.array_join(F.filter(_lines(F.col("text")), lambda x, i: ~F.array_contains(gone, i)), "\n")
    out = docs.join(cuts.select(F.col("id").alias(owner), F.col("cut").alias(cut_lines)), key == F.col(owner), "left")
    return (out.withColumn("text", F.when(gone.isNull(), F.col("text")).otherwise(kept))
            .withColumn("_lines_removed", F.coalesce(F.size(gone), F.lit(0)).cast("long"))
            .select(*[F.col(f"`{c}`") for c in docs.columns], "_lines_removed"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the line blocks that earlier ones hold."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).withColumnRenamed("_lines_removed", "n_lines_removed")
