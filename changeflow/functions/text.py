"""Text helpers: snake-case names, HTML previews."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def snake_case(name: Column) -> Column:
    """Insert '_' before an upper-case letter that follows a lower-case letter or digit; lower-case."""
    return F.lower(F.regexp_replace(name, r"([a-z0-9])([A-Z])", "$1_$2"))


def underscore_spaces(name: Column) -> Column:
    """Lower case with spaces as '_' (CSV header style)."""
    return F.regexp_replace(F.lower(F.trim(name)), r"\s+", "_")


def html_text(html: Column) -> Column:
    """The whole text: tags removed, white space collapsed and trimmed."""
    return F.trim(F.regexp_replace(F.regexp_replace(html, r"<[^>]*>", ""), r"\s+", " "))


def html_preview(html: Column, length: int = 100) -> Column:
    """The first ``length`` characters of the text."""
    return F.substring(html_text(html), 1, length)
