"""Jobs for campaign planning: shared audiences, prices to bid and the worth of channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import summaries as S
from bidscope.operators.paths import channel_effects
from bidscope.operators.profiles import unpack_profiles
from bidscope.plans import reference_sql as Q
from bidscope.session import run_dir
from bidscope.sources.log import read_log_table
from bidscope.sources.store import SummaryStore
from bidscope.sources.tables import read_table

FIRST_DAY, LAST_DAY = "2026-06-01", "2026-06-07"


def audience_overlap(spark: SparkSession, tables: str, first: str = FIRST_DAY, last: str = LAST_DAY, store: str | None = None) -> DataFrame:
    """How many users any two tags share from ``first`` to ``last``.

    With a ``store`` written before, the answer comes from its summaries alone; otherwise
    the whole profile history is summarised first.
    """
    days = SummaryStore(spark, store or run_dir(spark, "audience-summaries"), S.AUDIENCE_SUMMARY)
    if store is None:
        days.write(S.audience_summaries(unpack_profiles(read_table(spark, tables, "profile_history"))))
    return S.audience_overlap(days.read(first, last))


def win_price_landscape(
    spark: SparkSession, tables: str, first: str = f"{FIRST_DAY} 00", last: str = f"{LAST_DAY} 23", store: str | None = None
) -> DataFrame:
    """Per channel, the price that would have won a given share of its auctions, from the
    hour ``first`` to the hour ``last``. ``store`` works as for ``audience_overlap``."""
    hours = SummaryStore(spark, store or run_dir(spark, "price-summaries"), S.PRICE_SUMMARY)
    if store is None:
        hours.write(S.price_summaries(read_log_table(spark, tables)))
    return S.price_landscape(hours.read(first[:10], last[:10]).where(f"hour between '{first}' and '{last}'"))


def channel_removal_effect(spark: SparkSession, tables: str) -> DataFrame:
    """How many clicks would vanish without each channel on the users' ways to them."""
    return channel_effects(read_log_table(spark, tables))


# Exact numbers, which the estimates equal while each tag has at most 256 users a day.
AUDIENCE_OVERLAP_SQL = f"""
WITH parts AS (SELECT user_id, day, string_split(tags, ',') AS p FROM profile_history WHERE day BETWEEN '{FIRST_DAY}' AND '{LAST_DAY}'),
pairs AS (SELECT user_id, p[2 * i + 1] AS tag, p[2 * i + 2] AS w FROM (SELECT user_id, p, unnest(range(0, len(p) // 2)) AS i FROM parts)),
carried AS (SELECT DISTINCT user_id, tag FROM pairs WHERE regexp_full_match(w, '[+-]?[0-9]+')),
sizes AS (SELECT tag, count(*) AS users FROM carried GROUP BY 1),
shared AS (
  SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS users_both
  FROM carried a JOIN carried b ON a.user_id = b.user_id AND a.tag < b.tag GROUP BY 1, 2
)
SELECT tag_a, tag_b, a.users AS users_a, b.users AS users_b, users_both
FROM shared JOIN sizes a ON tag_a = a.tag JOIN sizes b ON tag_b = b.tag
"""

# Exact prices, which the estimates equal while each channel has at most 1,000 wins.
WIN_PRICE_LANDSCAPE_SQL = f"""
WITH {Q.normalized_log()},
won AS (
  SELECT adplatformproviderid, winprice / 1000 AS price FROM log
  WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND winprice > 0 AND isfinite(winprice)
    AND substr(requestdate, 1, 13) BETWEEN '{FIRST_DAY} 00' AND '{LAST_DAY} 23'
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY adplatformproviderid ORDER BY price) AS place,
    count(*) OVER (PARTITION BY adplatformproviderid) AS wins FROM won
)
SELECT adplatformproviderid, percent, wins, min(price) FILTER (place * 100 >= percent * wins) AS price
FROM placed, (SELECT unnest([10, 25, 50, 75, 90, 99])::INT AS percent) GROUP BY 1, 2, 3
"""
