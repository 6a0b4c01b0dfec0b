"""Phrases whose words stand together far more often than chance would bring them together.

Every run of words has a fingerprint, taken from prefix polynomials as Rabin and Karp do: one running
sum over the bytes gives the hash of any word, one over the words the hash of any run. A run can only
be frequent if all shorter runs inside it are, so fingerprints are counted in passes: words, pairs of
frequent words, and three to five words made of frequent pairs. Each count names a text that holds the run,
and the words of frequent runs are then read from these texts alone. So a task hands a run over once, in its pass.

Two runs with one fingerprint can't spoil a count: a second, independent fingerprint tells them apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.frames import bitmap, in_bitmap, saved, table
from changeflow.llm.shingles import BASE, BASE_INVERSE, BYTE_VALUE, LOWER, _power, mix
from changeflow.session import ship_package

#: What a byte does: part of a word, a gap between words, or the end of a piece that no phrase crosses.
GAP, END = 1, 2
KIND = np.zeros(256, np.uint8)
KIND[[9, 32]] = GAP
KIND[[*b".,;:!?", *range(10, 14)]] = END
PIECE_END, WORD = re.compile(rb"[.,;:!?\n-\r]"), re.compile(rb"[^ \t]+")
#: Bytes that are hashed at once, and fingerprints that are counted at once, in a task.
BLOCK, COUNTED = 1 << 19, 1 << 21
#: The widths of the runs that are counted together.
PASSES = range(0, 2), range(2, 3), range(3, 6)
LONGEST = 5


class Runs:
    """The words of some texts and the fingerprints of all runs of words inside their pieces.

    ``seeds`` makes the runs of each text differ from equal ones of texts with another seed."""

    def __init__(self, texts: list[bytes], seeds: np.ndarray, key_bits: int = 64):
        data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
        kind = KIND[data]
        edges = np.flatnonzero((kind[1:] == 0) != (kind[:-1] == 0)) + 1
        self.begins, ends = edges[::2], edges[1::2]
        sums = np.cumsum(BYTE_VALUE[data] * _power(BASE, len(data)))
        words = mix((sums[ends - 1] - sums[self.begins - 1]) * _power(BASE_INVERSE, len(data))[self.begins])
        self.piece = np.cumsum(kind == END, dtype=np.int64)[self.begins]
        self.text_begins = np.cumsum([1, *(len(t) + 1 for t in texts)])[:-1]
        self.text = np.searchsorted(self.text_begins, self.begins, "right") - 1
        self.seed = seeds[self.text]
        powers = _power(BASE, len(words))
        self.sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(w * powers)]) for w in (words, mix(words))]
        self.mask = np.uint64(2**key_bits - 1)

    def starts(self, width: int) -> np.ndarray:
        """The words with which a run of ``width`` words begins."""
        last = len(self.begins) - max(width, 1) + 1
        return np.flatnonzero(self.piece[:last] == self.piece[len(self.begins) - last:]) if last > 0 else np.zeros(0, np.int64)

    def _fingerprints(self, sums: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
        return mix((sums[starts + width] - sums[starts]) * _power(BASE_INVERSE, len(sums))[starts] + self.seed[starts] + np.uint64(width))

    def keys(self, starts: np.ndarray, width: int) -> np.ndarray:
        """The fingerprints of the runs of ``width`` words at ``starts``."""
        return self._fingerprints(self.sums[0], starts, width) & self.mask

    def checks(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Second fingerprints of the same runs, of 32 bits."""
        return (self._fingerprints(self.sums[1], starts, width) >> np.uint64(32)).astype(np.uint32).view(np.int32)

    def possible(self, width: int, frequent: np.ndarray | None, inner: int) -> np.ndarray:
        """The starts of the runs of which every ``inner`` words in a row are in ``frequent``."""
        starts = self.starts(width)
        if not inner:
            return starts
        known = np.zeros(len(self.begins) + width, bool)
        shorter = self.starts(inner)
        known[shorter] = in_bitmap(frequent, self.keys(shorter, inner))
        return starts[np.logical_and.reduce([known[starts + i] for i in range(width - inner + 1)])]


def _parts(text: bytes) -> Iterator[bytes]:
    """Parts of about ``BLOCK`` bytes. Only ends of pieces are cut, so the memory that a
    task needs grows with the longest piece, not with the longest text."""
    at = 0
    while len(text) - at > BLOCK and (end := PIECE_END.search(text, at + BLOCK)):
        yield text[at : end.end()]
        at = end.end()
    yield text[at:]


def _seed(lang: str) -> int:
    return int.from_bytes(lang.encode("utf-8", "surrogatepass")[:4096], "little") * BASE % 2**64


def _runs(batches: Iterator[pa.RecordBatch], key_bits: int) -> Iterator[tuple[Runs, np.ndarray, list[str], list[bytes]]]:
    """``id, lang, text`` batches as blocks: their runs, and each part's text id, language and text."""
    block: list[tuple] = []
    size = 0

    def done():
        ids, langs, texts = zip(*block)
        return Runs(list(texts), np.array([_seed(x) for x in langs], np.uint64), key_bits), np.array(ids, np.int32), langs, texts

    for batch in batches:
        for text_id, lang, text in zip(batch.column(0), batch.column(1), batch.column(2)):
            for part in _parts(text.as_py().encode("utf-8", "surrogatepass").translate(LOWER)):
                block.append((text_id.as_py(), lang.as_py(), part))
                size += len(part)
                if size >= BLOCK:
                    yield done()
                    block, size = [], 0
    if block:
        yield done()


def _grouped(keys: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which equal runs stand together, and where each group begins. Runs that share only the first
    fingerprint may lie mixed, in several groups each."""
    order = np.argsort(keys)
    keys, checks = keys[order], checks[order]
    return order, np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), (keys[1:] != keys[:-1]) | (checks[1:] != checks[:-1])]))


def _counted(texts: DataFrame, widths: range, frequent, least: int, key_bits: int) -> DataFrame:
    """Runs of these ``widths`` with ``least`` occurrences or more: ``key, check, n`` and a text that holds one.

    Inside them, all runs that are one word shorter than the shortest of ``widths`` are in ``frequent``."""
    def run(batches):
        flags, held, size = frequent and frequent.value, [], 0

        def counts():
            keys, checks, ids = (np.concatenate(column) for column in zip(*held))
            order, first = _grouped(keys, checks)
            one = order[first]
            return pa.RecordBatch.from_pydict({
                "key": keys[one].view(np.int64), "check": checks[one], "n": np.diff(first, append=len(keys)), "text_id": ids[one]})

        for runs, ids, *_ in _runs(batches, key_bits):
            for width in widths:
                starts = runs.possible(width, flags, widths[0] - 1 if frequent else 0)
                held.append((runs.keys(starts, width), runs.checks(starts, width), ids[runs.text[starts]]))
                size += len(starts)
            if size > COUNTED:
                yield counts()
                held, size = [], 0
        if held:
            yield counts()

    counted = texts.mapInArrow(run, "key long, check int, n long, text_id int").groupBy("key", "check").agg(
        F.sum("n").alias("n"), F.min("text_id").alias("text_id"))
    return saved(counted.where(F.col("n") >= least), "frequent-runs")


def _holders(texts: DataFrame, found: DataFrame) -> DataFrame:
    """The texts that were named for some runs, with these ``runs``. Of equal texts there is one, however many
    copies the table holds."""
    wanted = found.groupBy("text_id").agg(F.collect_list(F.struct("key", "check", "n")).alias("runs"))
    return texts.join(found.select("text_id").distinct(), "text_id", "left_semi").distinct().join(wanted, "text_id").select(
        "text_id", "lang", "text", "runs")


def _read(texts: DataFrame, found: DataFrame, key_bits: int) -> DataFrame:
    """``lang, phrase, n`` of counted runs, read from the texts named for them. Where texts share an id, each
    gives the runs that it holds."""

    def run(batches):
        for batch in batches:
            keys, checks, counts = (column.to_numpy() for column in batch.column(3).flatten().flatten())
            wanted = dict(zip(zip(keys.tolist(), checks.tolist()), counts.tolist()))
            keys = np.unique(keys.view(np.uint64))
            for runs, _, langs, parts in _runs(iter([batch]), key_bits):
                out: dict[str, list] = {"lang": [], "phrase": [], "n": []}
                for width in range(LONGEST + 1):
                    starts = runs.starts(width)
                    starts = starts[np.isin(runs.keys(starts, width), keys)]
                    order, first = _grouped(runs.keys(starts, width), runs.checks(starts, width))
                    starts = starts[order[first]]
                    for i, key, check in zip(starts.tolist(), runs.keys(starts, width).view(np.int64).tolist(), runs.checks(starts, width).tolist()):
                        if (n := wanted.pop((key, check), None)) is not None:
                            text = runs.text[i]
                            words = WORD.finditer(parts[text], runs.begins[i] - runs.text_begins[text])
                            phrase = b" ".join(PIECE_END.split(next(words)[0])[0] for _ in range(width))
                            for name, value in zip(out, (langs[text], phrase.decode("utf-8", "surrogatepass"), n)):
                                out[name].append(value)
                yield pa.RecordBatch.from_pydict(out, schema=pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())]))

    return _holders(texts, found).mapInArrow(run, "lang string, phrase string, n long").dropDuplicates(["lang", "phrase"])


def frequent_runs(docs: DataFrame, least: int = 100, key_bits: int = 64) -> DataFrame:
    """``lang, phrase, n`` for every run of up to five words with ``least`` occurrences or more.

    A-Z are lower-cased; phrases don't cross ``. , ; : ! ?`` or line ends; occurrences may overlap. The
    empty phrase counts all words. A null ``lang`` counts as ``und``; null texts have no words."""
    ship_package(docs.sparkSession)
    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").select(
        F.hash("lang", "text").alias("text_id"), "lang", "text")
    found, frequent = [], None
    for widths in PASSES:
        if found:
            frequent = docs.sparkSession.sparkContext.broadcast(bitmap(found[-1]))
        found.append(_counted(texts, widths, frequent, least, key_bits))
    return saved(_read(texts, reduce(DataFrame.union, found), key_bits), "frequent-phrases")


def collocations(docs: DataFrame, least: int = 100, most: int = 2000, key_bits: int = 64) -> DataFrame:
    """Each language's ``most`` strongest phrases of two to five words: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs and ``n`` how many words the language has. The phrase is cut where
    its parts attract each other least; they occur ``l`` and ``r`` times, and the score is ``1000 a n / (l r)``,
    rounded down. A phrase that only occurs inside a longer one gives way to it."""
    runs = frequent_runs(docs, least, key_bits).withColumn("words", F.when(F.col("phrase") == "", F.array()).otherwise(F.split("phrase", " ")))
    phrases = runs.where("size(words) > 1").select("lang", "phrase", F.col("n").alias("a"), "words")
    cuts = phrases.select("lang", "phrase", "a", F.size("words").alias("size"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.expr("array_join(slice(words, 1, cut), ' ')").alias("left"),
        F.expr("array_join(slice(words, cut + 1, size - cut), ' ')").alias("right"))
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(runs.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    totals = runs.where("phrase = ''").select("lang", "n")  # one row for each language
    cuts = cuts.join(totals, "lang").withColumn("score", F.expr(
        "(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r", "n")).alias("w"))
    # A run inside a longer one occurs at least as often, so it is enough to look one word further.
    longer = phrases.where("size(words) > 2").select("lang", F.col("a").alias("around"), F.explode(F.expr(
        "array(array_join(slice(words, 1, size(words) - 1), ' '), array_join(slice(words, 2, size(words) - 1), ' '))")).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("around").alias("around"))
    own = weakest.join(longer, ["lang", "phrase"], "left").where("around is null or around < a")
    order = Window.partitionBy("lang").orderBy(F.desc("w.score"), F.desc("a"), "phrase")
    return own.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "w.l", "w.r", "w.n", "w.score")


def strongest_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in ``documents``."""
    return collocations(table(spark, root, "documents"))
