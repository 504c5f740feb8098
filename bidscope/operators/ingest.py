"""Ingest: raw comma-separated log lines → the typed 85-column log.

A line is split on every comma with empty fields kept and no quote handling. It
is kept when it has at least 85 fields and at least 85 characters (a line of 84
commas alone is too short); extra fields are ignored. Numbers are parsed
leniently and an unparseable one becomes 0; strings are stored untouched.

All of it is one narrow stage: no shuffle, so ingest scales with the number of
input splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.numbers import double_or_zero, int_or_zero, parse_double, parse_int
from bidscope.layout import LOG_COLUMN_COUNT, LOG_COLUMNS, NUMERIC_COLUMNS


def _fields() -> Column:
    return F.split(F.col("value"), ",", -1)


def _kept(fields: Column) -> Column:
    return (F.size(fields) >= LOG_COLUMN_COUNT) & (F.length("value") >= LOG_COLUMN_COUNT)


def typed_columns(fields: Column) -> list[Column]:
    """The 85 typed log columns from an array of text fields."""
    out = []
    for i, (name, kind) in enumerate(LOG_COLUMNS):
        f = fields.getItem(i)
        if kind == "int":
            out.append(int_or_zero(f).alias(name))
        elif kind == "double":
            out.append(double_or_zero(f).alias(name))
        else:
            out.append(f.alias(name))
    return out


def parse_log(lines: DataFrame, *also: str) -> DataFrame:
    """Kept lines of ``lines`` (a ``value`` column) as typed log rows, with the columns ``also``."""
    split = lines.select(_fields().alias("f"), "value", *also).where(_kept(F.col("f")))
    return split.select(*typed_columns(F.col("f")), *also)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that ingest drops, with their comma-separated field count."""
    f = _fields()
    return lines.where(~_kept(f)).select("line_no", "value", F.size(f).cast("int").alias("n_fields"))


def coercion_counts(lines: DataFrame) -> DataFrame:
    """Per numeric column of the kept lines: how many fields were empty and how many
    were not valid numbers; both became 0.

    All 74 counts come from one aggregation over the kept lines, then are unpivoted
    to one row per column.
    """
    positions = {name: i for i, (name, _) in enumerate(LOG_COLUMNS)}
    split = lines.select(_fields().alias("f"), "value").where(_kept(F.col("f")))
    sums = []
    for name, kind in NUMERIC_COLUMNS:
        raw = F.col("f").getItem(positions[name])
        parsed = parse_int(raw) if kind == "int" else parse_double(raw)
        sums.append(F.sum(F.when(raw == "", 1).otherwise(0)).cast("bigint").alias(f"{name}__empty"))
        sums.append(
            F.sum(F.when((raw != "") & parsed.isNull(), 1).otherwise(0)).cast("bigint").alias(f"{name}__bad")
        )
    totals = split.agg(*sums)
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("column"),
            F.lit(kind).alias("kind"),
            F.coalesce(F.col(f"{name}__empty"), F.lit(0).cast("bigint")).alias("empty"),
            F.coalesce(F.col(f"{name}__bad"), F.lit(0).cast("bigint")).alias("bad"),
        )
        for name, kind in NUMERIC_COLUMNS
    ])
    return totals.select(F.inline(rows))
