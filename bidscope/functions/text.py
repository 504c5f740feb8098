"""String column helpers shared by the taggers, the dictionaries and the streams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_blank(c: Column | str) -> Column:
    """True when the string holds at least one non-whitespace character (null is blank)."""
    return F.coalesce(col_or_name(c).rlike(r"\P{javaWhitespace}"), F.lit(False))


def split_dropping_trailing(c: Column | str, delimiter_regex: str) -> Column:
    """Split like Java's ``String.split``: trailing empty fields are discarded.

    An empty string gives one empty field; a string made only of delimiters gives none.
    """
    c = col_or_name(c)
    stripped = F.regexp_replace(c, f"(?:{delimiter_regex})+\\z", "")
    parts = F.split(stripped, delimiter_regex, -1)
    only_delimiters = (F.length(c) > 0) & (F.length(stripped) == 0)
    return F.when(only_delimiters, F.array().cast("array<string>")).otherwise(parts)


def code_points(c: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.length(col_or_name(c))
