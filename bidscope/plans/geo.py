"""Location jobs: in-bounds points, geohash cells and the business-area cache.

``refresh_area_cache`` is the shared step of the tagging jobs: it finds the visited
cells the cache cannot answer, geocodes them from the stored replies and publishes
the refreshed cache as a new version before any row is tagged from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import geo as G
from bidscope.operators import nearest as N
from bidscope.operators.ids import with_primary_id
from bidscope.plans import reference_sql as Q
from bidscope.session import run_dir
from bidscope.sources.log import read_log_table
from bidscope.sources.store import VersionedTable
from bidscope.sources.tables import read_table


def in_bounds_points(spark: SparkSession, tables: str) -> DataFrame:
    """Log rows whose parsed coordinates fall inside the service area."""
    return G.in_bounds(read_log_table(spark, tables).select("sessionid", "long", "lat")).select(
        "sessionid", "long_value", "lat_value"
    )


IN_BOUNDS_POINTS_SQL = (
    f"WITH {Q.in_bounds_cte('bid_log', 'points', 'sessionid, long, lat')}\n"
    "SELECT sessionid, long_value, lat_value FROM points"
)


def _cells(spark: SparkSession, tables: str, keep: tuple[str, ...] = ()) -> DataFrame:
    log = read_log_table(spark, tables).select("long", "lat", *keep)
    return G.with_cell(G.in_bounds(log))


def _cache(spark: SparkSession, tables: str) -> tuple[DataFrame, int]:
    cache = read_table(spark, tables, "area_cache")
    return cache, cache.count()


def geohash_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Per visited 8-character cell: in-bounds rows and distinct points."""
    return G.cell_counts(_cells(spark, tables))


GEOHASH_CELLS_SQL = (
    f"WITH {Q.normalized_log()},\n{Q.in_bounds_cte('log', 'points', 'long, lat')},\n{Q.geohash_ctes('points')}\n"
    "SELECT geohash, count(*) AS rows, "
    "count(DISTINCT CAST(long_value AS VARCHAR) || ',' || CAST(lat_value AS VARCHAR)) AS points "
    "FROM cells GROUP BY 1"
)


def cell_areas(spark: SparkSession, tables: str) -> DataFrame:
    """Every visited cell with its cached business areas."""
    cache, bound = _cache(spark, tables)
    return G.cell_areas(_cells(spark, tables), cache, bound)


CELL_AREAS_SQL = (
    f"WITH {Q.normalized_log()},\n{Q.in_bounds_cte('log', 'points', 'long, lat')},\n{Q.geohash_ctes('points')},\n"
    "visited AS (SELECT DISTINCT geohash FROM cells)\n"
    "SELECT v.geohash, a.geohash IS NOT NULL AS cached, "
    "CASE WHEN a.areas IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter(string_split(a.areas, ','), lambda n: n <> '') END AS areas "
    "FROM visited v LEFT JOIN area_cache a ON v.geohash = a.geohash"
)


def area_cache_misses(spark: SparkSession, tables: str) -> DataFrame:
    """Visited cells to geocode, each with its smallest point."""
    cache, bound = _cache(spark, tables)
    return G.cache_misses(_cells(spark, tables), cache, bound)


AREA_CACHE_MISSES_SQL = (
    f"WITH {Q.normalized_log()},\n{Q.refreshed_cache_ctes()}\nSELECT geohash, long_value, lat_value FROM misses"
)


def reply_areas(spark: SparkSession, tables: str) -> DataFrame:
    """Business-area names of each stored geocoder reply."""
    return G.reply_areas(read_table(spark, tables, "geo_replies"))


REPLY_AREAS_SQL = f"WITH {Q.reply_areas_cte()}\nSELECT request_id, long, lat, areas FROM answers"


def refresh_area_cache(
    spark: SparkSession, tables: str, cache_root: str, log: DataFrame | None = None
) -> tuple[DataFrame, int]:
    """Geocode the cache misses of ``log`` from the stored replies and publish the new cache.

    The cache's current version under ``cache_root`` is used, or the ``area_cache``
    table when the root holds none yet. Returns the published cache read back and
    its row count, a proven bound for broadcasting it.
    """
    store = VersionedTable(spark, cache_root)
    cache = store.read()
    if cache is None:
        cache = read_table(spark, tables, "area_cache")
    if log is None:
        log = read_log_table(spark, tables)
    cells = G.with_cell(G.in_bounds(log.select("long", "lat")))
    misses = G.cache_misses(cells, cache, cache.count())
    refreshed = G.refreshed_cache(cache, misses, read_table(spark, tables, "geo_replies"))
    published = spark.read.parquet(store.publish(refreshed))
    return published, published.count()


def area_cache_refresh(spark: SparkSession, tables: str, cache_root: str | None = None) -> DataFrame:
    """The area cache after geocoding the log's misses, written as a new version."""
    return refresh_area_cache(spark, tables, cache_root or run_dir(spark, "area_cache"))[0]


AREA_CACHE_REFRESH_SQL = f"WITH {Q.normalized_log()},\n{Q.refreshed_cache_ctes()}\nSELECT geohash, areas FROM refreshed"


def area_tags(spark: SparkSession, tables: str, cache_root: str | None = None) -> DataFrame:
    """Business-area tags ``(sessionid, user_id, tag, weight)`` of identified in-bounds rows."""
    log = read_log_table(spark, tables)
    cache, bound = refresh_area_cache(spark, tables, cache_root or run_dir(spark, "area_cache"), log)
    located = G.with_cell(G.in_bounds(with_primary_id(log).select("sessionid", "user_id", "long", "lat")))
    return G.business_area_tags(located, cache, ["sessionid", "user_id"], bound)


def business_area_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Tag identified rows with the business areas of their cell, geocoding misses first."""
    return area_tags(spark, tables)


_AREA_TAG_CTES = (
    f"WITH {Q.normalized_log()},\n{Q.identified_cte()},\n{Q.refreshed_cache_ctes()},\n{Q.area_tag_rows_cte()}"
)
BUSINESS_AREA_TAGS_SQL = f"{_AREA_TAG_CTES}\nSELECT sessionid, user_id, tag, weight FROM area_tags"


def area_visit_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per business area: tagged rows and distinct users."""
    return G.area_visits(area_tags(spark, tables))


AREA_VISIT_COUNTS_SQL = (
    f"{_AREA_TAG_CTES}\nSELECT tag AS area, count(*) AS rows, count(DISTINCT user_id) AS users FROM area_tags GROUP BY 1"
)


def nearest_known_areas(spark: SparkSession, tables: str, cache_root: str | None = None) -> DataFrame:
    """Names for the visited cells without a business area, taken from the nearest cell that has one."""
    log = read_log_table(spark, tables)
    cache, bound = refresh_area_cache(spark, tables, cache_root or run_dir(spark, "area_cache"), log)
    return N.nearest_known_areas(G.with_cell(G.in_bounds(log.select("long", "lat"))), cache, bound)
