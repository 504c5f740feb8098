"""Audience jobs: user IDs, tags, daily profiles and the profile store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.operators import profiles as PR
from bidscope.operators import tags as TG
from bidscope.operators.ids import with_all_ids, with_primary_id
from bidscope.operators.geo import with_cell_if_in_bounds
from bidscope.plans.geo import refresh_area_cache
from bidscope.plans import reference_sql as Q
from bidscope.plans.lookups import keyword_list
from bidscope.plans.reports import catalog
from bidscope.session import ensure_checkpoint_dir, run_dir
from bidscope.sources.log import read_log_table
from bidscope.sources.store import DayPartitionedStore
from bidscope.sources.tables import read_table

TAG_KEYS = ["sessionid", "user_id"]

# Day label the registered store jobs write under: the last day of the tables' span.
DEFAULT_DAY = "2026-06-07"


def identified_log(spark: SparkSession, tables: str) -> DataFrame:
    return with_primary_id(read_log_table(spark, tables))


def primary_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Every log row with a device ID, with its primary user ID."""
    return identified_log(spark, tables).select("sessionid", "user_id")


def all_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Every log row with a device ID, with all its IDs in priority order."""
    return with_all_ids(read_log_table(spark, tables)).select("sessionid", "ids")


def row_tags(spark: SparkSession, tables: str) -> DataFrame:
    """All tags of each identified row except business areas: slot, app, channel, device,
    network, carrier, place and listed keywords."""
    words, bound = keyword_list(spark, tables)
    return TG.tag_rows(identified_log(spark, tables), TAG_KEYS, words, bound)


def _keyword_profile(spark: SparkSession, tables: str, mode: str) -> DataFrame:
    log = identified_log(spark, tables)
    words, bound = keyword_list(spark, tables)
    return PR.user_profiles(TG.tag_keywords(log, words, ["user_id"], bound, mode=mode))


def keyword_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Per user, occurrences of each listed keyword."""
    return _keyword_profile(spark, tables, "keep")


def keyword_tags_drop(spark: SparkSession, tables: str) -> DataFrame:
    """Per user, occurrences of each keyword that is not in the list (the list as stop words)."""
    return _keyword_profile(spark, tables, "drop")


def app_tags_with_fallback(spark: SparkSession, tables: str) -> DataFrame:
    """Per user app tags, naming the app from the catalog when the row has no name."""
    apps, bound = catalog(spark, tables, "tab")
    return PR.user_profiles(TG.tag_app_with_fallback(identified_log(spark, tables), apps, ["user_id"], bound))


def custom_taggers(spark: SparkSession, tables: str, taggers=None) -> DataFrame:
    """Run caller-supplied taggers over the identified rows and total them per user.

    A tagger is a Column of ``array<struct<tag, weight>>``; the default set tags the
    device profile: operating system, network, carrier and slot type.
    """
    taggers = taggers or [TG.single(tag) for tag in (TG.tag_os(), TG.tag_network(), TG.tag_carrier(), TG.tag_slot_type())]
    return PR.user_profiles(TG.apply_taggers(identified_log(spark, tables), taggers, ["user_id"]))


def tag_counts(
    spark: SparkSession, tables: str, cache_root: str | None = None, users: DataFrame | None = None
) -> DataFrame:
    """The tags per primary user ID with their weights; a user's tag may come in several rows.

    The area cache is refreshed first, in one pass over the coordinates of the whole log.
    """
    log = read_log_table(spark, tables)
    cache, cache_bound = refresh_area_cache(spark, tables, cache_root or run_dir(spark, "area_cache"), log)
    words, words_bound = keyword_list(spark, tables)
    rows = with_primary_id(log)
    if users is not None:
        rows = rows.join(F.broadcast(users), "user_id", "left_semi")
    return TG.counted_tags(with_cell_if_in_bounds(rows), words, cache, words_bound, cache_bound)


def user_profiles(
    spark: SparkSession, tables: str, cache_root: str | None = None, users: DataFrame | None = None
) -> DataFrame:
    """Total weight of every tag per primary user ID, for all users or the few in ``users``."""
    return PR.user_profiles(tag_counts(spark, tables, cache_root, users))


def packed_profiles(spark: SparkSession, tables: str, cache_root: str | None = None) -> DataFrame:
    """One ``tag,weight,…`` string per user, sorted by tag."""
    return PR.pack_profiles(user_profiles(spark, tables, cache_root))


def profile_preview(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty profiles with the smallest user IDs."""
    first = identified_log(spark, tables).select("user_id").distinct().orderBy("user_id").limit(20)
    return PR.pack_profiles(user_profiles(spark, tables, users=first)).orderBy("user_id")


def tag_audience_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Per tag: how many users carry it and their total weight."""
    return PR.tag_audiences(user_profiles(spark, tables))


def profile_history_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Each user's stored tag weights summed over all stored days."""
    return PR.history_rollup(read_table(spark, tables, "profile_history"))


def open_profile_store(spark: SparkSession, tables: str, store_root: str) -> DayPartitionedStore:
    """The profile store at ``store_root``, created from the ``profile_history`` table if absent."""
    store = DayPartitionedStore(spark, store_root)
    if not store.exists():
        store.create_from(read_table(spark, tables, "profile_history"))
    return store


def profile_store_upsert(
    spark: SparkSession, tables: str, store_root: str | None = None, day: str = DEFAULT_DAY
) -> DataFrame:
    """Write today's packed profiles into the store under ``day``; returns the whole store."""
    store = open_profile_store(spark, tables, store_root or run_dir(spark, "profile_store"))
    ensure_checkpoint_dir(spark)
    store.upsert_day(day, packed_profiles(spark, tables).checkpoint())
    return store.read()


def daily_profiles(
    spark: SparkSession,
    tables: str,
    store_root: str | None = None,
    cache_root: str | None = None,
    day: str = DEFAULT_DAY,
) -> DataFrame:
    """The daily profile job: tag the log per user, store the profiles under ``day`` and
    return them. ``day`` is a label; it does not filter the log."""
    store = open_profile_store(spark, tables, store_root or run_dir(spark, "profile_store"))
    ensure_checkpoint_dir(spark)
    packed = packed_profiles(spark, tables, cache_root).checkpoint()
    store.upsert_day(day, packed)
    written = store.read_day(day).join(packed.select("user_id"), "user_id", "left_semi")
    return written.select("user_id", F.lit(day).alias("day"), "tags")


_IDS = f"WITH {Q.normalized_log()},\n{Q.identified_cte()}"

PRIMARY_IDS_SQL = f"{_IDS}\nSELECT sessionid, user_id FROM ids"

ALL_IDS_SQL = (
    f"WITH {Q.normalized_log()}\n"
    f"SELECT sessionid, ids FROM (SELECT sessionid, {Q.all_ids_sql()} AS ids FROM log) WHERE len(ids) > 0"
)

ROW_TAGS_SQL = f"{_IDS},\n{Q.row_tag_rows_cte()}\nSELECT sessionid, user_id, tag, weight FROM row_tag_rows"

KEYWORD_TAGS_SQL = (
    f"{_IDS},\n{Q.keyword_rows_cte(keep=True)}\n"
    "SELECT user_id, tag, CAST(sum(weight) AS BIGINT) AS weight FROM keyword_rows GROUP BY 1, 2"
)

KEYWORD_TAGS_DROP_SQL = (
    f"{_IDS},\n{Q.keyword_rows_cte(keep=False)}\n"
    "SELECT user_id, tag, CAST(sum(weight) AS BIGINT) AS weight FROM keyword_rows GROUP BY 1, 2"
)

APP_TAGS_WITH_FALLBACK_SQL = (
    f"{_IDS},\n{Q.app_dictionary_cte('tab')}\n"
    "SELECT user_id, tag, CAST(count(*) AS BIGINT) AS weight FROM (\n"
    f"  SELECT user_id, 'APP' || CASE WHEN {Q.not_blank('ids.appname')} THEN ids.appname "
    f"WHEN {Q.not_blank('ids.appid')} THEN coalesce(apps.appname, ids.appid) END AS tag\n"
    "  FROM ids LEFT JOIN apps ON ids.appid = apps.appid\n"
    ") WHERE tag IS NOT NULL GROUP BY 1, 2"
)

_PROFILES = f"WITH {Q.profile_ctes()}"

USER_PROFILES_SQL = f"{_PROFILES}\nSELECT user_id, tag, weight FROM profiles"

PACKED_PROFILES_SQL = f"{_PROFILES}\nSELECT user_id, tags FROM packed"

PROFILE_PREVIEW_SQL = f"{_PROFILES}\nSELECT user_id, tags FROM packed ORDER BY user_id LIMIT 20"

TAG_AUDIENCE_SIZES_SQL = (
    f"{_PROFILES}\nSELECT tag, count(DISTINCT user_id) AS users, CAST(sum(weight) AS BIGINT) AS weight "
    "FROM profiles GROUP BY 1"
)

PROFILE_HISTORY_ROLLUP_SQL = """
WITH parts AS (SELECT user_id, day, string_split(tags, ',') AS p FROM profile_history),
pairs AS (
  SELECT user_id, day, p[2 * i + 1] AS tag, p[2 * i + 2] AS w
  FROM (SELECT user_id, day, p, unnest(range(0, len(p) // 2)) AS i FROM parts)
)
SELECT user_id, tag, CAST(sum(CAST(w AS BIGINT)) AS BIGINT) AS weight, count(DISTINCT day) AS days
FROM pairs WHERE regexp_full_match(w, '[+-]?[0-9]+') GROUP BY 1, 2
"""

PROFILE_STORE_UPSERT_SQL = (
    f"{_PROFILES}\n"
    f"SELECT user_id, day, tags FROM profile_history WHERE NOT (day = '{DEFAULT_DAY}' AND user_id IN (SELECT user_id FROM packed))\n"
    f"UNION ALL SELECT user_id, '{DEFAULT_DAY}' AS day, tags FROM packed"
)

DAILY_PROFILES_SQL = f"{_PROFILES}\nSELECT user_id, '{DEFAULT_DAY}' AS day, tags FROM packed"
