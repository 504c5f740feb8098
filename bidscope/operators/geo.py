"""Locations: points in the service area, geohash cells and the business-area cache.

The cache maps an 8-character cell to comma-joined business-area names. Cells
that are visited but absent from the cache, or cached as ``''``, are misses; they
are geocoded from stored reverse-geocoder replies and written into a new version
of the cache, from which rows are then tagged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.functions.geohash import with_geohash
from bidscope.functions.geojson import reply_area_names
from bidscope.functions.numbers import double_or_zero
from bidscope.operators.joins import bounded_broadcast

# The service area: 73 ≤ long ≤ 135 and 3 ≤ lat ≤ 54.
LONG_MIN, LONG_MAX = 73.0, 135.0
LAT_MIN, LAT_MAX = 3.0, 54.0
CELL_PRECISION = 8


def in_bounds(rows: DataFrame) -> DataFrame:
    """Rows whose parsed coordinates lie in the service area, with ``long_value`` and
    ``lat_value``; bad coordinates parse as 0 and NaN never passes."""
    parsed = rows.withColumn("long_value", double_or_zero("long")).withColumn("lat_value", double_or_zero("lat"))
    lo, la = F.col("long_value"), F.col("lat_value")
    # Spark orders NaN above every number, so NaN fails the upper bound.
    inside = lo.between(LONG_MIN, LONG_MAX) & la.between(LAT_MIN, LAT_MAX)
    return parsed.where(inside)


def with_cell_if_in_bounds(rows: DataFrame, precision: int = CELL_PRECISION) -> DataFrame:
    """Adds ``cell``: the geohash of the row's point when it lies in the service area, else null.

    Unlike ``in_bounds`` this keeps every row, so tagging can read the log once.
    """
    parsed = rows.withColumn("long_value", double_or_zero("long")).withColumn("lat_value", double_or_zero("lat"))
    inside = F.col("long_value").between(LONG_MIN, LONG_MAX) & F.col("lat_value").between(LAT_MIN, LAT_MAX)
    hashed = with_geohash(parsed, "long_value", "lat_value", "_cell", precision)
    return hashed.withColumn("cell", F.when(inside, F.col("_cell"))).drop("_cell", "long_value", "lat_value")


def with_cell(points: DataFrame, precision: int = CELL_PRECISION) -> DataFrame:
    return with_geohash(points, "long_value", "lat_value", "geohash", precision)


def cell_counts(cells: DataFrame) -> DataFrame:
    """Per cell: the rows in it and the distinct points among them."""
    return cells.groupBy("geohash").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("long_value", "lat_value").alias("points"),
    )


def split_areas(areas_text) -> F.Column:
    """Area names of a cache entry: split on commas, empty names dropped, nothing trimmed."""
    return F.array_remove(F.split(areas_text, ",", -1), "")


def cell_areas(cells: DataFrame, cache: DataFrame, cache_bound: int | None = None) -> DataFrame:
    """Every distinct visited cell with whether the cache has it and its area names."""
    visited = cells.select("geohash").distinct()
    entries = bounded_broadcast(cache.select("geohash", F.col("areas").alias("_areas")), cache_bound)
    joined = visited.join(entries, "geohash", "left")
    return joined.select(
        "geohash",
        F.col("_areas").isNotNull().alias("cached"),
        F.coalesce(split_areas(F.col("_areas")), F.array().cast("array<string>")).alias("areas"),
    )


def cache_misses(cells: DataFrame, cache: DataFrame, cache_bound: int | None = None) -> DataFrame:
    """Visited cells without a non-empty cache entry, each with its smallest point
    (by long, then lat) as the coordinate to geocode."""
    filled = bounded_broadcast(cache.where(F.col("areas") != "").select("geohash"), cache_bound)
    per_cell = cells.groupBy("geohash").agg(F.min(F.struct("long_value", "lat_value")).alias("_p"))
    return per_cell.join(filled, "geohash", "left_anti").select(
        "geohash", F.col("_p.long_value").alias("long_value"), F.col("_p.lat_value").alias("lat_value")
    )


def reply_areas(replies: DataFrame) -> DataFrame:
    """Each stored reply with the business-area names it holds."""
    return replies.select("request_id", "long", "lat", reply_area_names(F.col("body")).alias("areas"))


def refreshed_cache(cache: DataFrame, misses: DataFrame, replies: DataFrame) -> DataFrame:
    """The cache after geocoding ``misses`` from ``replies``.

    A miss takes the reply asked for exactly its coordinate (parsed by the ingest
    rule), the one with the smallest ``request_id`` when several; its names, joined
    with commas, replace any empty entry. Every other entry stays as it was.
    """
    answers = reply_areas(replies).select(
        "request_id",
        double_or_zero("long").alias("long_value"),
        double_or_zero("lat").alias("lat_value"),
        "areas",
    )
    matched = misses.join(answers, ["long_value", "lat_value"], "inner")
    filled = matched.groupBy("geohash").agg(
        F.array_join(F.min_by("areas", "request_id"), ",").alias("areas")
    )
    kept = cache.select("geohash", "areas").join(filled.select("geohash"), "geohash", "left_anti")
    return kept.unionByName(filled)


def business_area_tags(
    cells: DataFrame, cache: DataFrame, keys: Sequence[str], cache_bound: int | None = None
) -> DataFrame:
    """One tag per (row, area name) of the row's cell, weight 1, with no prefix."""
    entries = bounded_broadcast(cache.select("geohash", F.col("areas").alias("_areas")), cache_bound)
    joined = cells.join(entries, "geohash", "inner")
    return joined.select(
        *keys, F.explode(split_areas(F.col("_areas"))).alias("tag"), F.lit(1).cast("bigint").alias("weight")
    )


def area_visits(area_tags: DataFrame) -> DataFrame:
    """Per business area: tagged rows and distinct users."""
    return area_tags.groupBy(F.col("tag").alias("area")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")
    )
