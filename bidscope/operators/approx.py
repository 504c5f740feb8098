"""Approximate audience sizes and heavy hitters.

Distinct counts use HyperLogLog++ (``approx_count_distinct``): each task keeps a
fixed-size sketch per group and the shuffle moves sketches, not IDs, so the cost
does not grow with the number of distinct users. A relative standard deviation of
1% keeps estimates within 3% for large groups; small groups are counted nearly
exactly by the sketch's sparse form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.operators.reports import request_day
from bidscope.session import ensure_checkpoint_dir

DISTINCT_RSD = 0.01

# Heavy hitters are reported above 0.075% of all tokens: every token above 0.1% is
# reported and none below 0.05%.
HEAVY_SHARE = 0.00075


def users_by_city(identified: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users per province and city."""
    return identified.groupBy("provincename", "cityname").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users")
    )


def devices_by_day(rows_with_ids: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct device IDs per request day (first ten characters of the date)."""
    ids = rows_with_ids.select(request_day().alias("day"), F.explode("ids").alias("id"))
    return ids.groupBy("day").agg(F.approx_count_distinct("id", rsd).cast("bigint").alias("devices"))


def keyword_heavy_hitters(log: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Keyword tokens holding more than ``share`` of all non-empty tokens, with their counts.

    Tokens are counted with partial aggregation, so the shuffle carries one row per
    distinct token and task; the counts are checkpointed, the grand total is taken
    from them, and only tokens above the share are kept. The counts are exact,
    which meets any error bound an estimate would have to.
    """
    ensure_checkpoint_dir(log.sparkSession)
    tokens = log.select(F.explode(F.split(F.coalesce("keywords", F.lit("")), r"\|", -1)).alias("token"))
    counts = tokens.where(F.col("token") != "").groupBy("token").agg(F.count(F.lit(1)).alias("count")).checkpoint()
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") > F.lit(share * total)).select("token", F.col("count").cast("bigint"))
