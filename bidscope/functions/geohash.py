"""Geohash cells as column expressions.

For ``bits_per_axis`` = 20 (8 characters): ``x = floor((long + 180) / 360 · 2^20)``
and ``y = floor((lat + 90) / 180 · 2^20)``, each capped at ``2^20 − 1``. The bits
alternate x and y from the top, x first, and every five bits, from the top, are
one character of the geohash alphabet. All of it is integer arithmetic on JVM
columns, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash base-32 alphabet.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _axis(value: Column, offset: float, span: float, bits: int) -> Column:
    top = (1 << bits) - 1
    scaled = F.floor((value + F.lit(offset)) / F.lit(span) * F.lit(float(1 << bits)))
    return F.least(scaled, F.lit(top)).cast("long")


def _spread(v: Column, bits: int) -> Column:
    """Moves bit i of a ``bits``-wide value to bit 2i (a Morton spread), for bits <= 32."""
    if bits > 32:
        raise ValueError("at most 32 bits per axis")
    steps = [
        (16, 0x0000FFFF0000FFFF),
        (8, 0x00FF00FF00FF00FF),
        (4, 0x0F0F0F0F0F0F0F0F),
        (2, 0x3333333333333333),
        (1, 0x5555555555555555),
    ]
    for shift, mask in steps:
        v = v.bitwiseOR(F.shiftleft(v, shift)).bitwiseAND(F.lit(mask))
    return v


def with_geohash(df: DataFrame, long: str, lat: str, out: str = "geohash", precision: int = 8) -> DataFrame:
    """Adds the ``precision``-character geohash of the point (``long``, ``lat``) as ``out``.

    The cell bits are built in steps, each a column of its own: an expression that
    used its inputs many times over would otherwise be inlined into one tree whose
    size grows with every step.
    """
    total_bits = precision * 5
    if total_bits % 2:
        raise ValueError("precision must give an even number of bits")
    per_axis = total_bits // 2
    staged = (
        df.withColumn("_gh_x", _axis(F.col(long), 180.0, 360.0, per_axis))
        .withColumn("_gh_y", _axis(F.col(lat), 90.0, 180.0, per_axis))
        .withColumn(
            "_gh_code",
            F.shiftleft(_spread(F.col("_gh_x"), per_axis), 1).bitwiseOR(_spread(F.col("_gh_y"), per_axis)),
        )
    )
    chars = [
        F.lit(ALPHABET).substr(F.shiftright("_gh_code", total_bits - 5 * (k + 1)).bitwiseAND(31) + 1, F.lit(1))
        for k in range(precision)
    ]
    return staged.withColumn(out, F.concat(*chars)).drop("_gh_x", "_gh_y", "_gh_code")


def cell_box(cell: Column, length: int) -> dict[str, Column]:
    """West, east, south and north edge, in degrees, of geohash cells of ``length`` characters."""
    digits = "0123456789abcdefghijklmnopqrstuv"
    bits = F.lpad(F.conv(F.translate(cell, ALPHABET, digits), 32, 2), 5 * length, "0")
    x, y = (F.conv(F.regexp_replace(bits, "(.)(.?)", axis), 2, 10).cast("double") for axis in ("$1", "$2"))
    width, height = 360.0 / 2 ** ((5 * length + 1) // 2), 180.0 / 2 ** (5 * length // 2)
    return {"west": x * width - 180, "east": (x + 1) * width - 180, "south": y * height - 90, "north": (y + 1) * height - 90}
