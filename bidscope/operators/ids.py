"""User IDs: the device IDs of a log row, prefixed by their kind, in priority order.

An ID is the column's prefix, a colon, one space and the untrimmed value, such as
``IM: 8612``. A value is blank when it is empty, null or only whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.text import not_blank
from bidscope.layout import ID_COLUMNS


def _prefixed(column: str, prefix: str) -> Column:
    return F.when(not_blank(column), F.concat(F.lit(f"{prefix}: "), F.col(column)))


def primary_id() -> Column:
    """The first non-blank device ID in priority order; null when every ID is blank."""
    return F.coalesce(*[_prefixed(c, p) for c, p in ID_COLUMNS])


def all_ids() -> Column:
    """Every non-blank device ID in priority order; the first element is the primary ID.

    Built as a concatenation of one-element arrays rather than by filtering out nulls,
    so the whole expression is compiled by whole-stage code generation.
    """
    empty = F.array().cast("array<string>")
    return F.concat(*[
        F.when(not_blank(c), F.array(F.concat(F.lit(f"{p}: "), F.col(c)))).otherwise(empty)
        for c, p in ID_COLUMNS
    ])


def with_primary_id(log: DataFrame, name: str = "user_id") -> DataFrame:
    """Rows with a non-blank ID, each with its primary ID under ``name``.

    Rows whose ID columns are all empty or only whitespace get a null ID and are
    dropped. (Pre-filtering on "some ID column is not empty" with an OR of fifteen
    predicates sends Catalyst's constraint inference into an exponential search, so
    the single null test is used instead.)
    """
    return log.withColumn(name, primary_id()).where(F.col(name).isNotNull())


def with_all_ids(log: DataFrame, name: str = "ids") -> DataFrame:
    """Rows with a non-blank ID, each with the array of all its IDs under ``name``."""
    return log.withColumn(name, all_ids()).where(F.size(name) > 0)
