"""JSON payloads as VARIANT: parse once per row, then read typed paths in the JVM.

``try_parse_json`` rejects malformed text (and objects with repeated keys) with a null, so the
same expression serves validation and extraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_START = r"^\s*\{"
ARRAY_START = r"^\s*\["


def path(*parts: str | int) -> str:
    """A variant path from keys and indexes; keys are always bracket-quoted, so '$x' is safe."""
    out = "$"
    for part in parts:
        if isinstance(part, int):
            out += f"[{part}]"
        else:
            out += "['" + part.replace("'", "\\'") + "']"
    return out


def parse(text: Column) -> Column:
    """Variant for well-formed JSON text, else null."""
    return F.try_parse_json(text)


def is_object_text(text: Column) -> Column:
    """True when the text parses as JSON and is an object."""
    return F.coalesce(text.rlike(OBJECT_START) & parse(text).isNotNull(), F.lit(False))


#: Strings (first group) and numbers (second group) of a JSON text.
SCALARS = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?\d[\d.eE+-]*+)'


def parse_as_written(text: Column) -> Column:
    """Variant whose numbers are strings after a U+0001 mark, so that their digits stay as written.
    ``text`` must be valid JSON; read the result with ``canonical``."""
    split = F.regexp_replace(text, SCALARS, "$1\x01$2\x02")
    strings = F.replace(split, F.lit("\x01\x02"), F.lit(""))
    return parse(F.replace(F.replace(strings, F.lit("\x01"), F.lit('"\\u0001')), F.lit("\x02"), F.lit('"')))


def canonical(v: Column) -> Column:
    """JSON text of a variant from ``parse_as_written``: sorted keys, no white space, numbers as written."""
    return F.regexp_replace(F.to_json(v), r'"\\u0001([\d.eE+-]+)"', "$1")


def get(v: Column, p: str, type_: str = "string") -> Column:
    """Typed value at a path; null when absent, JSON null or not castable."""
    return F.try_variant_get(v, p, type_)


def sub(v: Column, p: str) -> Column:
    """The variant below a path (null when absent)."""
    return F.try_variant_get(v, p, "variant")


def kind(v: Column) -> Column:
    """Upper-case JSON kind of a variant: STRING, NUMBER, BOOLEAN, OBJECT, ARRAY, NULL, or null when absent."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(s == "VOID", F.lit("NULL"))
        .when(s.startswith("OBJECT"), F.lit("OBJECT"))
        .when(s.startswith("ARRAY"), F.lit("ARRAY"))
        .when(s == "STRING", F.lit("STRING"))
        .when(s == "BOOLEAN", F.lit("BOOLEAN"))
        .otherwise(F.lit("NUMBER"))
    )


def text_value(v: Column, p: str) -> Column:
    """The value at a path when it is a JSON string, else null."""
    node = sub(v, p)
    return F.when(F.schema_of_variant(node) == "STRING", get(node, "$"))


def scalar_text(v: Column, p: str) -> Column:
    """Any JSON scalar at a path as its text (strings unquoted); objects and arrays as JSON."""
    return get(v, p, "string")


def canonical_json(v: Column) -> Column:
    """Compact JSON with keys sorted at every level (the variant's own key order)."""
    return F.to_json(v)
