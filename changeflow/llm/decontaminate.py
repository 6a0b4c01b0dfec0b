"""Finding benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders. Windows of template
words are matched by hash between benchmark and documents. A document holds a question if it has
enough of its windows and if the placeholders were filled consistently: one value of the question
always stands for one value in the document. A document may hold a window many times, with other
values each time, so the values are compared from every place where the question could begin: each
window counts where it stands nearest to its place in the question.

Questions shorter than a window are looked up at their own width, from three words on, and must stand in
the document word for word: so few template words fit too many texts. Questions of one or two words are
only found in texts that say nothing else.

The benchmark is the query set: its windows go to the tasks in blocks of bounded size, and every
document meets every block.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.frames import map_batches, saved, table
from changeflow.llm.shingles import windows, word_hashes

WINDOW, SIMILARITY = 5, 0.8
#: Shorter questions than this aren't looked for inside longer texts.
SHORTEST = 3
#: Window hashes that are sent to the tasks at once (8 bytes each).
BLOCK_WINDOWS = 2_000_000
#: Words that are units when they follow a number.
UNITS = ("mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
         "g kg mg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l liter liters litre litres "
         "gallon gallons s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years "
         "usd eur dollar dollars cent cents euro euros percent degrees").split()

_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_STOP = np.isin(np.arange(256), list(b".!?:;\n\""))
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_UPPER = np.isin(np.arange(256), range(65, 91))
NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)


def templates(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text the template words (a placeholder's type, or the word's hash) and the words' own
    hashes. Words in capitals only are no names. Case and punctuation don't count; a number may hold signs and separators."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    low = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
    own, at = word_hashes([(a if len(a) == len(b) else b).translate(_PLAIN) for a, b in zip(low, raw)])
    data = np.frombuffer(b"\n" + b"\n".join(raw) + b"\n", np.uint8)
    space = np.frombuffer(data.tobytes().translate(_PLAIN), np.uint8) == 32
    space |= (data == 10)
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    begins, ends = edges[::2], edges[1::2]
    digits, stops = (np.concatenate([[0], np.cumsum(kind[data])]) for kind in (_DIGIT, _STOP))
    number = digits[ends] > digits[begins]
    before = np.concatenate([[0], ends[:-1]])
    follows = np.concatenate([[False], number[:-1]])
    unit = ~number & follows & np.isin(own, _unit_hashes())
    name = ~number & ~unit & _UPPER[data[begins]] & ~_UPPER[data[begins + 1]] & (stops[begins] == stops[before])
    words = np.select([number, unit, name], [NUMBER, UNIT, NAME], own)
    keep = ~(number & follows & (begins - before <= 1))  # 1,250.5 is one number
    keep[at[:-1][at[:-1] < len(keep)]] = True
    return [(words[a:b][keep[a:b]], own[a:b][keep[a:b]]) for a, b in zip(at[:-1], at[1:])]


def _unit_hashes() -> np.ndarray:
    return word_hashes([" ".join(UNITS).encode()])[0]


def _window_width(words: np.ndarray) -> int:
    """A text shorter than a window is one window."""
    return min(WINDOW, len(words))


def _windows_at(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of the window at each place. Each width has hashes of its own."""
    return windows(words, width) + np.uint64(WINDOW - width)


def template_windows(texts: list[str | None], wanted: np.ndarray | None = None) -> list[list[int]]:
    """Per text the distinct window hashes, or those in ``wanted``, also of shorter windows."""
    out = []
    for words, _ in templates(texts):
        widest = _window_width(words)
        widths = {widest} if wanted is None else {widest, *range(SHORTEST, widest)}
        hashes = np.concatenate([_windows_at(words, w) for w in sorted(widths) if w] or [words])
        if wanted is not None and len(wanted):
            hashes = hashes[wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes]
        out.append(np.unique(hashes).astype(np.int64).tolist())
    return out


def filled_alike(question: tuple[np.ndarray, np.ndarray], text: tuple[np.ndarray, np.ndarray], similarity: float) -> bool | None:
    """Whether values differ where ``text`` fills the question's placeholders consistently, or None
    if it does so nowhere. Both are given as ``templates`` returns them."""
    width, text_width = _window_width(question[0]), _window_width(text[0])
    if not width or width > text_width or width < min(SHORTEST, text_width):
        return None
    if len(text[0]) > len(question[0]) < WINDOW:
        return False if (_windows_at(text[1], width) == _windows_at(question[1], width)).any() else None
    asked, held = _windows_at(question[0], width), _windows_at(text[0], width)
    order = np.argsort(held, kind="stable")
    ranked = held[order]
    found, first = np.unique(asked, return_index=True)
    low, high = np.searchsorted(ranked, found, "left"), np.searchsorted(ranked, found, "right")
    first, low, high = (x[high > low] for x in (first, low, high))
    slots = [np.flatnonzero(question[0][p : p + width] <= UNIT) for p in first]
    if not any(map(len, slots)):
        return False if slots else None
    plain = any(len(s) == 0 for s in slots)
    values = np.concatenate([question[1][p + s] for p, s in zip(first, slots)])
    groups = [np.flatnonzero(values == v) for v in np.unique(values)]
    # Ahead of the text, every window's first place is the nearest.
    begins = np.unique(np.concatenate([[-len(asked)], *(order[a:b] - p for p, a, b in zip(first, low, high))]))
    changed, block = None, 1 + 1_000_000 // len(values)
    for i in range(0, len(begins), block):
        begin, columns = begins[i : i + block], []
        for p, a, b, s in zip(first, low, high, slots):
            places, want = order[a:b], begin + p
            after = np.minimum(np.searchsorted(places, want), len(places) - 1)
            before = np.maximum(after - 1, 0)
            nearest = np.where(np.abs(places[before] - want) <= np.abs(places[after] - want), places[before], places[after])
            columns.append(text[1][nearest[:, None] + s])
        got = np.concatenate(columns, axis=1)
        steady = sum((got[:, g] == got[:, g[:1]]).all(axis=1).astype(int) for g in groups) + plain
        if (got == values).all(axis=1).any():
            return False
        if (steady >= similarity * (len(groups) + plain)).any():
            changed = True
    return changed


def _windows_of(rows: DataFrame, key: str, wanted: np.ndarray | None = None) -> DataFrame:
    def make():
        def cut(batch):
            out = {key: [], "window": []}
            for i in range(0, len(batch), 64):
                for k, found in zip(batch.column(0)[i : i + 64].to_pylist(), template_windows(batch.column(1)[i : i + 64].to_pylist(), wanted)):
                    out[key] += [k] * len(found)
                    out["window"] += found
            return out
        return cut

    return map_batches(rows.select(F.col(key).cast("long"), "text"), f"{key} long, window long", make)


def _filled(pairs: DataFrame, docs: DataFrame, benchmark: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` whose placeholders are filled consistently, with ``changed``."""
    texts = lambda rows, key: rows.select(F.col(key).cast("long").alias(key), "text").where("text is not null")
    questions = (pairs.join(texts(benchmark, "item_id").distinct(), "item_id").groupBy("doc_id")
                 .agg(F.collect_list(F.struct("item_id", F.col("text").alias("question"))).alias("questions")))
    both = texts(docs, "doc_id").join(saved(questions, "questions"), "doc_id")

    def make():
        def compare(batch):
            out = {"doc_id": [], "item_id": [], "changed": []}
            for doc, text, asked in zip(*batch.columns):
                held, asked = templates([text.as_py()])[0], asked.as_py()
                for item, question in zip(asked, templates([q["question"] for q in asked])):
                    changed = filled_alike(question, held, similarity)
                    if changed is not None:
                        for name, value in zip(out, (doc.as_py(), item["item_id"], changed)):
                            out[name].append(value)
            return out
        return compare

    return (map_batches(both, "doc_id long, item_id long, changed boolean", make)
            .groupBy("doc_id", "item_id").agg(F.min("changed").alias("changed")))


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, item_id, similarity, changed``: each question that a document holds.

    ``similarity`` is the share of the question's distinct windows found in the document; ``changed``
    tells that numbers, names or units differ. Null and empty texts match nothing, and rows without
    their id are left out; repeated rows count once.
    """
    items = saved(_windows_of(benchmark.where("item_id is not null"), "item_id").distinct(), "benchmark")
    sizes = items.groupBy("item_id").agg(F.count("*").alias("n"))
    blocks = -(-items.count() // BLOCK_WINDOWS)
    hits = None
    for block in range(blocks):
        part = items.where(F.pmod("window", F.lit(blocks)) == block).select("window").distinct()
        wanted = np.sort(part.toPandas()["window"].to_numpy(np.int64).astype(np.uint64))  # at most about BLOCK_WINDOWS
        found = _windows_of(docs.where("doc_id is not null"), "doc_id", wanted)
        hits = found if hits is None else hits.union(found)
    if hits is None:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, similarity double, changed boolean")
    pairs = saved(hits, "hits").distinct().join(items, "window")
    enough = saved(pairs.groupBy("doc_id", "item_id").agg(F.count("*").alias("found")).join(sizes, "item_id")
                   .where(F.col("found") >= similarity * F.col("n")).select("doc_id", "item_id", (F.col("found") / F.col("n")).alias("similarity")), "pairs")
    return (enough.join(_filled(enough.select("doc_id", "item_id"), docs, benchmark, similarity), ["doc_id", "item_id"])
            .select("doc_id", "item_id", "similarity", "changed"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark questions found in all documents."""
    return contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))
