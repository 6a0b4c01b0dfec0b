"""Grouping words that differ by one letter, and leading each rare spelling to its usual one.

Two words that are one edit apart share most pairs of letters. Of each word only its rarest pairs matter:
its prefix is the three rarest, and from the prefix two pairs that don't overlap are chosen as pivots. One
edit can't touch both pivots, so of two near words, the one with the rarer prefix has a pivot that the
other has in its prefix, and on one side of that pivot the words are equal. The edit lies on the other
side, in the half near the pivot or in the far one; the remaining half is equal too. A pivot therefore
looks only for words that agree on all this, and the edit distance decides about those.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.frames import map_batches, saved, table

#: Latin letters: A to Z and the accented ones. Two of them make at most 8,100 pairs.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX = 3


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of letters in the texts, A-Z in lower case."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    # Most words have no capital, and looking for one is quicker than replacing letters.
    return runs.withColumn("word", F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(F.translate("word", UPPER, LOWER)))


def word_counts(words: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word, n`` for words of at least ``shortest`` letters that occur ``least`` times or more."""
    return saved(words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least), "word-counts")


def pivots(grams: list[tuple[int, int]]) -> tuple[int, int]:
    """Places of the two pairs of letters that don't overlap and have the least ranks together.

    ``grams`` are ``(place, rank)`` by place. The cheapest pair that ends before each place is carried along,
    so every one is looked at once."""
    best, waiting, first = None, list(grams), None
    for place, rank in grams:
        while waiting and waiting[0][0] <= place - 2:
            first = min(first or waiting[0][::-1], waiting[0][::-1])
            waiting.pop(0)
        if first and (best is None or first[0] + rank < best[0]):
            best = first[0] + rank, first[1], place
    return best[1:]


def _halves(rest: str) -> Iterator[str]:
    """The half of ``rest`` next to its end, and the other half. Words whose rests differ by one letter in
    length must agree on what a half is, so both roundings are given."""
    for size in {len(rest) // 2, (len(rest) - 1) // 2} if rest else ():
        yield "+" + rest[len(rest) - size:]
        yield "-" + rest[:size]


def _keys(word: str, place: int, before: bool) -> Iterator[str]:
    """What a word must share with ``word`` if the pair at ``place`` is in both and the edit is before it (or
    after it)."""
    if before:
        return (f"<{half}|{word[place:]}" for half in _halves(word[:place]))
    return (f">{half}|{word[:place + 2]}" for half in _halves(word[place + 2:]))


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: all pairs of words, both ways round, that differ by exactly one inserted,
    deleted or replaced letter. Words need five letters or more."""
    pairs = counts.select(F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.col("word").substr(i, F.lit(2))))).alias("pair"))
    by_count = sorted((r["count"], r["pair"]) for r in pairs.groupBy("pair").count().toLocalIterator())
    ranks = counts.sparkSession.sparkContext.broadcast({pair: i for i, (_, pair) in enumerate(by_count)})

    def make():
        rank = ranks.value

        def run(batch):
            out: dict[str, list] = {"word": [], "n": [], "last": [], "pivot": [], "key": []}
            for word, n in zip(*(c.to_pylist() for c in batch.columns)):
                grams = [(i, rank[word[i : i + 2]]) for i in range(len(word) - 1)]
                last = sorted(r for _, r in grams)[PREFIX - 1]
                grams = [g for g in grams if g[1] <= last]
                left, right = pivots(grams)
                keys = {(True, k) for place, before in ((left, False), (right, True)) for k in _keys(word, place, before)}
                keys |= {(False, k) for place, _ in grams for before in (False, True) for k in _keys(word, place, before)}
                for pivot, key in keys:
                    for name, value in zip(out, (word, n, last, pivot, key)):
                        out[name].append(value)
            return out
        return run

    keys = saved(map_batches(counts.select("word", "n"), "word string, n long, last int, pivot boolean, key string", make)
                 .withColumn("key", F.xxhash64("key")), "word-keys")
    others = keys.where("not pivot").select("key", F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("last").alias("near_last"))
    found = keys.where("pivot").join(others, "key").where(
        "last <= near_last and word <> near and abs(char_length(word) - char_length(near)) < 2 and levenshtein(word, near, 1) = 1")
    one, other = F.struct("word", "n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"))
    pairs = found.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()
    return pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select(
        "p.a.word", "p.a.n", F.col("p.b.word").alias("near"), F.col("p.b.n").alias("near_n"))


def spelling_groups(counts: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word in ``word, n``.

    The form of a word is the most frequent word near it (of equals, the first by code point), if that is
    at least twice as frequent. The root is where following forms ends."""
    best = near_words(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    usual = -F.col("best.order") >= 2 * F.col("n")
    words = saved(counts.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.order")).alias("form_n")), "spellings")
    # Counts double from form to form, so chains are short, and each step here doubles the stretch covered.
    hops = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = saved(hops.join(hops.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        hops = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return words.join(hops, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
