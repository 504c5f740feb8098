"""Approximate audience jobs over the tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.layout import ID_COLUMNS
from bidscope.operators import approx as A
from bidscope.operators.ids import with_all_ids, with_primary_id
from bidscope.sources.log import read_log_table

_ID_COLUMNS = [c for c, _ in ID_COLUMNS]


def approx_users_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct identified users per province and city."""
    log = read_log_table(spark, tables).select("provincename", "cityname", *_ID_COLUMNS)
    return A.users_by_city(with_primary_id(log))


def approx_keyword_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Keywords above 0.075% of all tokens, with their counts."""
    return A.keyword_heavy_hitters(read_log_table(spark, tables).select("keywords"))


def approx_distinct_devices_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct device IDs per request day."""
    log = read_log_table(spark, tables).select("requestdate", *_ID_COLUMNS)
    return A.devices_by_day(with_all_ids(log))
