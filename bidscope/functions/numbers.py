"""Lenient number parsing, as ingest applies it to the text fields of a log line.

An int field is an optional sign and ASCII digits that fit in 32 bits. A double
field is trimmed of surrounding control and space characters and may be a
decimal or exponent number with an optional trailing ``d``/``D``/``f``/``F``
type letter, ``NaN`` or a signed ``Infinity``; ``1e400`` overflows to infinity.
Anything else is not a number; ingest stores 0 for it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidscope.functions.text import col_or_name

INT_PATTERN = r"\A[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"\A[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[dDfF]?)\z"

# Characters up to and including the space are trimmed around a double field.
_EDGE_CONTROL = "".join(chr(i) for i in range(0x21))


def parse_int(c: Column | str) -> Column:
    """The field as an int, or null when it is not a valid 32-bit integer."""
    c = col_or_name(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_double(c: Column | str) -> Column:
    """The field as a double, or null when it is not a valid number.

    One regular expression validates the trimmed text; everything else is plain
    string functions, since filters may evaluate this expression several times.
    """
    t = F.trim(col_or_name(c), F.lit(_EDGE_CONTROL))
    return (
        F.when(~t.rlike(DOUBLE_PATTERN), F.lit(None).cast("double"))
        .when(t.endswith("NaN"), F.lit(float("nan")))
        .when(t.endswith("Infinity"), F.when(t.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .otherwise(F.rtrim(t, F.lit("dDfF")).try_cast("double"))
    )


def int_or_zero(c: Column | str) -> Column:
    return F.coalesce(parse_int(c), F.lit(0))


def double_or_zero(c: Column | str) -> Column:
    return F.coalesce(parse_double(c), F.lit(0.0))
