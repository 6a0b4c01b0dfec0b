"""Replacing personal data by surrogates.

Every detected entity gets a replacement of its own kind and format, derived from a secret key: the
same person, address or number gets the same surrogate wherever it stands (coreference), and
different ones stay different. Names are found after a title; every other mention of their parts in the
same document is replaced too, and each part has a surrogate of its own, so that all forms of a name
agree. Two surrogates that collide, or one that equals a real entity of the
corpus, are found by joining all distinct entities and drawn again. Names and addresses grow with each
redraw, other kinds after some, so there are always enough different ones.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import unicodedata
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.frames import map_batches, saved, table

ENTITY = re.compile(
    r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<secret>(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128}|AKIA[0-9A-Z]{16}|gh[pousr]_\w{30,}|sk-[\w-]{20,})(?![0-9A-Za-z]))"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<card>(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d))"
    r"|(?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d))"
    r"|(?P<national>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))"
    r"|(?P<phone>(?<!\d)(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})|\(\d{2,4}\)|\d{3}(?=-\d{3}-\d{4}))(?:[ .-]?\d{2,4}){2,4}(?!\d))"
    r"|(?P<woman>(?<=Mrs\. )|(?<=Mrs )|(?<=Ms\. )|(?<=Ms )|(?<=Miss )|(?<=Frau )|(?<=Madame )|(?<=Señora ))(?P<woman_name>[^\W\d_a-z][^\W\d_]+(?: [^\W\d_a-z][^\W\d_]+)?)"
    r"|(?P<man>(?<=Mr\. )|(?<=Mr )|(?<=Herr )|(?<=Monsieur )|(?<=Señor ))(?P<man_name>[^\W\d_a-z][^\W\d_]+(?: [^\W\d_a-z][^\W\d_]+)?)")
#: A text without any of these holds no entity.
HINT = re.compile(r"\d|@|Mr|Ms|Miss|Herr|Frau|Monsieur|Madame|Señor|AKIA|gh[pousr]_|sk-|[A-Fa-f]{32}")

#: Scripts that put no spaces between words.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af"
NAMES = ("woman", "man", "family")

#: Given names by grammatical gender, per script.
GIVEN = {
    ("woman", "LATIN"): "Ada Alice Anna Carla Clara Diana Elena Emma Eva Flora Greta Helena Ida Ines Irene Julia Laura Lina Maria Marta Nina Olga Paula Rosa Sara Sofia Vera".split(),
    ("man", "LATIN"): "Adam Albert Anton Boris Carl David Emil Erik Felix Georg Hugo Igor Ivan Jakob Jan Karl Leo Lucas Marco Max Nils Oscar Otto Paul Peter Simon Victor".split(),
    ("woman", "CYRILLIC"): "Анна Вера Елена Ирина Мария Нина Ольга София".split(),
    ("man", "CYRILLIC"): "Антон Борис Виктор Иван Игорь Лев Олег Павел".split(),
}
#: Letters that replace each other, so that script and sound stay.
LETTER_SETS = ["aeiou", "bcdfghjklmnpqrstvwxz", "àáâäèéêëìíîïòóôöùúûü", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
SWAP = {ch: group for group in LETTER_SETS for ch in group}
#: Redraws that keep the length of numbers and secrets.
SAME_LENGTH_DRAWS = 8


def entities(text: str | None) -> list[tuple[int, int, str, str]]:
    """Begin, end, kind and normal form of each entity in a text; names come word by word."""
    if not text or not HINT.search(text):
        return []
    out, names = [], []
    for m in ENTITY.finditer(text):
        kind = m.lastgroup.removesuffix("_name")
        found = m.group()
        if kind in ("woman", "man"):
            names.append((kind, m.start(), found.split(" ")))
            continue
        plain = "".join(filter(str.isalnum, found)) if kind in ("card", "phone", "national", "iban") else found if kind == "secret" else found.lower()
        out.append((*m.span(), kind, "+" * (kind == "phone" and found[0] == "+") + plain))
    return _with_names(text, out, names) if names else out


def _with_names(text: str, others: list[tuple[int, int, str, str]], names: list[tuple[str, int, list[str]]]) -> list[tuple[int, int, str, str]]:
    """``others`` and all mentions of the ``names``' parts outside them. A part that stands before a
    family name anywhere in the text is a given name."""
    parts, titled = {}, set()
    for kind, begin, words in names:
        titled |= {begin, begin + len(words[0]) + 1} if len(words) > 1 else {begin}
        if len(words) > 1:
            parts.setdefault(words[0].lower(), kind)
    for _, _, words in names:
        parts.setdefault(words[-1].lower(), "family")
    unspaced = sorted((p for p in parts if re.search(f"[{UNSPACED}]", p)), key=len, reverse=True)
    word = re.compile("|".join([*map(re.escape, unspaced), rf"[^\W\d_{UNSPACED}]+"]), re.IGNORECASE)
    out, at = [], 0
    for other in [*others, (len(text), len(text), "", "")]:
        for m in word.finditer(text, at, other[0]):
            plain = m.group().lower()
            if plain in parts and (m.start() in titled or not m.group()[0].islower()):
                out.append((*m.span(), parts[plain], plain))
        out.append(other)
        at = other[1]
    return out[:-1]


def _count(text: str, found: list[tuple[int, int, str, str]]) -> int:
    """How many entities there are if the words of one name count once."""
    joined = sum(a[2] in NAMES and b[2] in NAMES and text[a[1] : b[0]] == " " for a, b in zip(found, found[1:]))
    return len(found) - joined


def _draw(key: bytes, kind: str, plain: str, turn: int):
    """An endless stream of keyed numbers for one entity."""
    block = 0
    while True:
        yield from hmac.digest(key, f"{kind}\0{plain}\0{turn}\0{block}".encode("utf-8", "surrogatepass"), "sha512")
        block += 1


def surrogate(key: bytes, kind: str, plain: str, turn: int, shape: str) -> str:
    """The replacement of ``plain``, laid out like ``shape``: separators, case and length stay."""
    draw = _draw(key, kind, plain, turn)
    if kind == "ip":
        return ".".join(str(1 + next(draw) % 254) for _ in range(4))
    if kind == "email":
        name = "".join(_like(ch, draw) for ch in shape.partition("@")[0])
        return f"{name}{''.join(str(next(draw) % 10) for _ in range(3 + turn))}@example.org"
    if kind in NAMES:
        names = GIVEN.get((kind, _script(plain[0])))
        made = names[next(draw) % len(names)] if names else "".join(_like(ch, draw) for ch in shape)
        made += "".join(_like(shape[-1], draw) for _ in range(turn))
        return made.upper() if shape.isupper() else made
    if kind == "secret" and re.fullmatch("[0-9a-fA-F]+", shape):
        digits = "0123456789abcdef"
        return "".join(digits[next(draw) % 16].upper() if ch.isupper() else digits[next(draw) % 16] for ch in shape)
    keep = len(re.match(r"\+\d|[A-Z]{0,4}", shape).group())  # country codes and key prefixes
    return shape[:keep] + "".join(_like(ch, draw) for ch in shape[keep:] + "0" * (turn - SAME_LENGTH_DRAWS))


def _like(ch: str, draw) -> str:
    if "0" <= ch <= "9":
        return str(next(draw) % 10)
    if not ch.isalnum():
        return ch
    group = _letters(ch.lower()[0])
    new = group[next(draw) % len(group)]
    return new.upper() if ch.isupper() else new


def _script(ch: str) -> str:
    return unicodedata.name(ch, "").split(" ")[0]


@cache
def _letters(ch: str) -> str:
    """What can stand for a lower-case letter or a digit: characters of the same kind and script."""
    if ch in SWAP:
        return SWAP[ch]
    first = ord(ch) & ~0xFF
    near = [c for c in map(chr, range(first, first + 256)) if (unicodedata.category(c), _script(c)) == (unicodedata.category(ch), _script(ch))]
    own = "".join(c for c in near if c.lower() == c and len(c.upper()) == 1)
    return own if len(own) > 1 else SWAP["b"]


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``_entities``, how many were replaced.

    Null and empty texts stay as they are, as do all other columns; repeated rows get equal results.
    """
    def find():
        def run(batch):
            found = {e[2:] for text in batch.column(0).to_pylist() for e in entities(text)}
            return {"kind": [k for k, _ in found], "plain": [p for _, p in found]}
        return run

    known = saved(map_batches(docs.select("text"), "kind string, plain string", find).distinct(), "entities").withColumn("turn", F.lit(0))


    def drawn(rows: DataFrame) -> DataFrame:
        def make():
            def run(batch):
                kinds, plains, turns = (c.to_pylist() for c in batch.columns)
                made = [surrogate(key, *x, x[1]) for x in zip(kinds, plains, turns)]
                return {"kind": kinds, "plain": plains, "turn": turns, "made": [m if k == "secret" else m.lower() if k in ("email", "ip", *NAMES) else m for k, m in zip(kinds, made)]}
            return run
        return map_batches(rows.select("kind", "plain", "turn"), "kind string, plain string, turn int, made string", make)

    while True:
        tried = saved(drawn(known), "surrogates")
        twice = tried.groupBy("kind", "made").agg(F.min("plain").alias("first"), F.count("*").alias("n")).where("n > 1")
        again = (tried.join(twice, ["kind", "made"]).where("plain <> first").select("kind", "plain")
                 .union(tried.join(known.select("kind", F.col("plain").alias("made")), ["kind", "made"], "left_semi").select("kind", "plain"))
                 .distinct().withColumn("more", F.lit(1)))
        again = saved(again, "collisions")
        if again.isEmpty():
            break
        known = saved(tried.drop("made").join(again, ["kind", "plain"], "left")
                      .select("kind", "plain", (F.col("turn") + F.coalesce("more", F.lit(0))).cast("int").alias("turn")), "entities")

    redrawn = known.where("turn > 0")
    rows = docs.withColumn("_turns", F.lit(None).cast("map<string,int>"))
    if not redrawn.isEmpty():
        rows = _with_turns(docs, redrawn)
    columns = docs.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema) + ", _entities long"

    def make():
        def run(batch):
            texts, counts = [], []
            for text, turns in zip(batch.column(columns.index("text")).to_pylist(), batch.column(len(columns)).to_pylist()):
                found, turns, parts, at = entities(text), dict(turns or ()), [], 0
                for begin, end, kind, plain in found:
                    parts += [text[at:begin], surrogate(key, kind, plain, turns.get(f"{kind}:{plain}", 0), text[begin:end])]
                    at = end
                texts.append("".join([*parts, text[at:]]) if found else text)
                counts.append(_count(text, found))
            return {c: batch.column(k) for k, c in enumerate(columns)} | {"text": texts, "_entities": counts}
        return run

    return map_batches(rows, schema, make)


def _with_turns(docs: DataFrame, redrawn: DataFrame) -> DataFrame:
    """Attach to each text how often its entities were drawn again."""
    def make():
        def run(batch):
            rows = [(h, k, p) for h, text in zip(*(c.to_pylist() for c in batch.columns)) for k, p in {e[2:] for e in entities(text)}]
            return {"_text": [r[0] for r in rows], "kind": [r[1] for r in rows], "plain": [r[2] for r in rows]}
        return run

    keyed = docs.withColumn("_text", F.sha2("text", 256))
    turns = (map_batches(keyed.select("_text", "text"), "_text string, kind string, plain string", make).distinct()
             .join(redrawn, ["kind", "plain"]).groupBy("_text")
             .agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "kind", "plain"), "turn"))).alias("_turns")))
    return keyed.join(turns, "_text", "left").select(*docs.columns, "_turns")


def pseudonymised_documents(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """All documents with surrogates for personal data. Without a ``key`` one is drawn from the
    application's id, so surrogates can't be linked between runs."""
    key = key or hashlib.sha256(spark.sparkContext.applicationId.encode()).digest()
    return pseudonymise(table(spark, root, "documents").select("doc_id", "text"), key).withColumnRenamed("_entities", "n_replaced")
