"""The nearest known cell of every other cell, however far away.

Geohash cells nest: each character splits a cell into 32. The search goes down this tree
for all cells at once, one join a character. It keeps only those parts of the map that
may hold the nearest known cell: a part farther away than a known cell found before is
left. So few parts stay open for a cell, and no cell meets all known ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.functions.geohash import ALPHABET, cell_box
from bidscope.operators.geo import CELL_PRECISION, split_areas
from bidscope.operators.joins import bounded_broadcast
from bidscope.sources.tables import stored

EARTH_RADIUS_M = 6_371_000.0

# The most by which a distance that is taken from a cosine can be too large.
COSINE_ERROR_M = 0.5

# Distances that round to the same metre are equal, so parts this much farther stay open.
ROUNDING_M = 1.0 + COSINE_ERROR_M


def metres(south: Column, north: Column, turn: Column) -> Column:
    """Distance along a great circle between two latitudes that are ``turn`` of longitude
    apart, all in degrees."""
    across = F.cos(F.radians(south)) * F.cos(F.radians(north)) * F.pow(F.sin(F.radians(turn) / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(F.pow(F.sin(F.radians(north - south) / 2), 2) + across)))


def _turn(one: Column, other: Column) -> Column:
    """Degrees of longitude between two meridians, the short way round."""
    apart = F.abs(one - other)
    return F.least(apart, 360 - apart)


def _metres_to_box(lat: Column, long: Column) -> Column:
    """Least distance from a point to the box ``west, east, south, north`` of its row.

    It lies on the box's nearest meridian, where a great circle from the point meets that
    meridian at a right angle (the foot), or at one of its ends. Comparing the cosines of
    angles keeps this short, as a join tests it for every pair.
    """
    turn = F.when(long.between(F.col("west"), F.col("east")), 1.0).otherwise(
        F.greatest(*[F.cos(F.radians(long - F.col(edge))) for edge in ("west", "east")])
    )
    up, out = F.sin(F.radians(lat)), F.cos(F.radians(lat)) * turn
    ends = [up * F.sin(F.radians(end)) + out * F.cos(F.radians(end)) for end in ("south", "north")]
    foot = F.degrees(F.atan2(up, out)).between(F.col("south"), F.col("north"))
    return EARTH_RADIUS_M * F.acos(F.least(F.lit(1.0), F.when(foot, F.hypot(up, out)).otherwise(F.greatest(*ends))))


def _with_centre(cells: DataFrame, lat: str, long: str) -> DataFrame:
    box = cell_box(F.col("geohash"), CELL_PRECISION)
    return cells.withColumns({lat: (box["south"] + box["north"]) / 2, long: (box["west"] + box["east"]) / 2})


def nearest_cells(cells: DataFrame, known: DataFrame, known_bound: int | None = None) -> DataFrame:
    """``(geohash, near_geohash, distance_m)`` for every row of ``cells``.

    Both inputs have a ``geohash`` of eight characters, each once. Distances lie between
    the cells' centres, in whole metres; of equally near cells the first in code point
    order counts. Without known cells there are no rows.
    """
    spots = stored(_with_centre(known.select("geohash"), "spot_lat", "spot_long"), "known-cells")
    part = _with_centre(cells.select("geohash"), "lat", "long").withColumns({"part": F.lit(""), "limit": F.lit(float("inf"))})
    lat, long = F.col("lat"), F.col("long")
    so_far = Window.partitionBy("geohash")
    for length in range(1, CELL_PRECISION + 1):
        inner = spots.groupBy(F.substring("geohash", 1, length).alias("inner")).agg(
            F.min(F.struct("geohash", "spot_lat", "spot_long")).alias("spot")
        )
        inner = inner.select("inner", F.substring("inner", 1, length - 1).alias("part"), "spot", *[
            edge.alias(name) for name, edge in cell_box(F.col("inner"), length).items()
        ])
        near = part.join(bounded_broadcast(inner, known_bound), "part").where(_metres_to_box(lat, long) <= F.col("limit") + ROUNDING_M)
        near = near.withColumn("distance", metres(lat, F.col("spot.spot_lat"), _turn(long, F.col("spot.spot_long"))))
        if length < CELL_PRECISION:
            near = near.withColumn("to_box", _metres_to_box(lat, long)).withColumn("limit", F.least("limit", F.min("distance").over(so_far)))
            near = near.where(F.col("to_box") <= F.col("limit") + ROUNDING_M)
            part = near.select("geohash", "lat", "long", "limit", F.col("inner").alias("part"))
    best = near.groupBy("geohash").agg(F.min(F.struct(F.round("distance").cast("long").alias("distance_m"), "inner")).alias("best"))
    return best.select("geohash", F.col("best.inner").alias("near_geohash"), "best.distance_m")


def nearest_known_areas(visited: DataFrame, cache: DataFrame, cache_bound: int | None = None) -> DataFrame:
    """The areas of the nearest known cell for every visited cell without areas of its own.

    A cell is known if the cache has an area name for it; entries whose key is not a cell
    of eight characters are left out. Without any known cell there is no nearest one, and
    no areas.
    """
    whole = F.col("geohash").rlike(rf"\A[{ALPHABET}]{{{CELL_PRECISION}}}\z")
    known = cache.select("geohash", split_areas(F.col("areas")).alias("areas")).where(whole & (F.size("areas") > 0))
    unnamed = stored(
        visited.select("geohash").distinct().join(bounded_broadcast(known.select("geohash"), cache_bound), "geohash", "left_anti"),
        "unnamed-cells",
    )
    nearest = nearest_cells(unnamed, known, cache_bound)
    names = bounded_broadcast(known.withColumnRenamed("geohash", "near_geohash"), cache_bound)
    return unnamed.join(nearest.join(names, "near_geohash"), "geohash", "left").select(
        "geohash", "near_geohash", "distance_m", F.coalesce("areas", F.array().cast("array<string>")).alias("areas")
    )
