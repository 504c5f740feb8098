"""Lookup jobs: the app catalog, the keyword list and the published app lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators.dimensions import with_media_name
from bidscope.plans import reference_sql as Q
from bidscope.plans.reports import catalog
from bidscope.session import run_dir
from bidscope.sources.log import read_log_table
from bidscope.sources.lookups import publish_dictionary, word_set
from bidscope.sources.store import VersionedTable
from bidscope.sources.tables import read_table


def app_dictionary_tab(spark: SparkSession, tables: str) -> DataFrame:
    """The tab-separated app catalog as one name per app ID, the last line winning."""
    return catalog(spark, tables, "tab")[0]


APP_DICTIONARY_TAB_SQL = f"WITH {Q.app_dictionary_cte('tab')}\nSELECT appid, appname FROM apps"


def app_dictionary_whitespace(spark: SparkSession, tables: str) -> DataFrame:
    """The app catalog split on any whitespace, as the media report reads it."""
    return catalog(spark, tables, "whitespace")[0]


APP_DICTIONARY_WHITESPACE_SQL = f"WITH {Q.app_dictionary_cte('whitespace')}\nSELECT appid, appname FROM apps"


def keyword_words(spark: SparkSession, tables: str) -> DataFrame:
    """The keyword list as a set of whole, untrimmed lines."""
    return word_set(read_table(spark, tables, "keyword_list"))


KEYWORD_WORDS_SQL = "SELECT DISTINCT value AS word FROM keyword_list"


def keyword_list(spark: SparkSession, tables: str) -> tuple[DataFrame, int]:
    """The keyword set and a proven bound on its size, the list's line count."""
    lines = read_table(spark, tables, "keyword_list")
    return word_set(lines), lines.count()


def media_names(spark: SparkSession, tables: str) -> DataFrame:
    """Each log row with the media name the media report groups it under."""
    apps, bound = catalog(spark, tables, "whitespace")
    log = read_log_table(spark, tables).select("sessionid", "appid", "appname")
    return with_media_name(log, apps, bound).select("sessionid", "appid", "appname", "media")


MEDIA_NAMES_SQL = (
    f"WITH {Q.normalized_log()},\n{Q.app_dictionary_cte('whitespace')}\n"
    f"SELECT log.sessionid, log.appid, log.appname, {Q.media_expr()} AS media "
    "FROM log LEFT JOIN apps ON log.appid = apps.appid"
)


def publish_app_lookup(spark: SparkSession, catalog_tables: str, lookup_root: str) -> DataFrame:
    """Upsert the parsed catalog into the lookup kept under ``lookup_root``.

    The merged lookup is written as a new version and then swapped in; the previous
    version stays readable until then. Returns the published lookup.
    """
    store = VersionedTable(spark, lookup_root)
    new = catalog(spark, catalog_tables, "tab")[0]
    published = store.publish(publish_dictionary(new, store.read()))
    return spark.read.parquet(published)


def dictionary_publish(spark: SparkSession, tables: str, lookup_root: str | None = None) -> DataFrame:
    """Publish the app catalog into a lasting lookup (a fresh one by default)."""
    return publish_app_lookup(spark, tables, lookup_root or run_dir(spark, "app_lookup"))


DICTIONARY_PUBLISH_SQL = APP_DICTIONARY_TAB_SQL
