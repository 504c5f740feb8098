"""Click jobs: which impression earned a click, how often users see an order, who clicks next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import clicks as C
from bidscope.operators.ids import with_primary_id
from bidscope.operators.profiles import lookalike_scores
from bidscope.operators.recommendations import recommended_apps
from bidscope.operators.rings import click_rings
from bidscope.plans import reference_sql as Q
from bidscope.plans.profiles import DEFAULT_DAY, user_profiles
from bidscope.sources.log import read_log_table


def click_attribution(spark: SparkSession, tables: str) -> DataFrame:
    """Every click with the impression of its session that earned it, and the wait between them."""
    return C.attributed_clicks(read_log_table(spark, tables))


def reach_frequency_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per order, how many users saw it how often and how many of these impressions were clicked."""
    return C.reach_by_frequency(read_log_table(spark, tables))


def click_prediction(spark: SparkSession, tables: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The chance of a click for each impression of ``day``, learnt from the days before it."""
    return C.click_probabilities(read_log_table(spark, tables), day)


def lookalike_audience(spark: SparkSession, tables: str) -> DataFrame:
    """Users who have not clicked, scored by how much their tags resemble the clickers' tags."""
    clickers = with_primary_id(read_log_table(spark, tables).where(C.is_click())).select("user_id")
    return lookalike_scores(user_profiles(spark, tables), clickers)


def click_fraud_rings(spark: SparkSession, tables: str) -> DataFrame:
    """Dense groups of users and IP addresses that keep appearing together, with their clicks."""
    return click_rings(read_log_table(spark, tables))


def app_recommendations(spark: SparkSession, tables: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The ten apps that each user is likely to use next, learnt from the days before ``day``."""
    return recommended_apps(read_log_table(spark, tables), day)


CLICK_ATTRIBUTION_SQL = f"""
WITH {Q.normalized_log()},
events AS (
  SELECT sessionid, requestdate, requestmode, adorderid, adcreativeid,
    CASE WHEN regexp_full_match(requestdate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      THEN TRY_CAST(requestdate AS TIMESTAMP) END AS moment
  FROM log WHERE iseffective = 1 AND requestmode IN (2, 3)
),
impressions AS (
  SELECT * FROM events WHERE requestmode = 2 AND moment IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sessionid, moment ORDER BY adorderid, adcreativeid) = 1
)
SELECT c.sessionid, c.requestdate AS click_time, i.requestdate AS impression_time, i.adorderid AS order_id,
  i.adcreativeid AS creative_id, date_diff('second', i.moment, c.moment) AS wait_seconds
FROM (SELECT * FROM events WHERE requestmode = 3) c
ASOF LEFT JOIN impressions i ON c.sessionid = i.sessionid AND c.moment >= i.moment
"""

REACH_FREQUENCY_REPORT_SQL = f"""
WITH {Q.normalized_log()},
{Q.identified_cte()},
seen AS (
  SELECT adorderid, user_id, count(*) FILTER (requestmode = 2) AS frequency, count(*) FILTER (requestmode = 3) AS clicks
  FROM ids WHERE iseffective = 1 AND adorderid <> 0 GROUP BY 1, 2
)
SELECT adorderid, frequency, count(*) AS users, CAST(sum(frequency) AS BIGINT) AS impressions,
  CAST(sum(clicks) AS BIGINT) AS clicks, sum(clicks) / sum(frequency) AS clir
FROM seen WHERE frequency > 0 GROUP BY 1, 2
"""

LOOKALIKE_AUDIENCE_SQL = f"""
WITH {Q.profile_ctes()},
clickers AS (SELECT DISTINCT user_id FROM ids WHERE requestmode = 3 AND iseffective = 1),
marked AS (SELECT user_id, tag, user_id IN (FROM clickers) AS clicks FROM profiles),
sizes AS (
  SELECT count(DISTINCT user_id) FILTER (clicks) AS s, count(DISTINCT user_id) FILTER (NOT clicks) AS n FROM marked
),
lifts AS (
  SELECT tag, ln(((count(*) FILTER (clicks) + 1) / (any_value(s) + 2)) / ((count(*) FILTER (NOT clicks) + 1) / (any_value(n) + 2))) AS lift
  FROM marked, sizes GROUP BY tag
)
SELECT user_id, count(*) AS tag_count, sum(lift) AS score FROM marked JOIN lifts USING (tag) WHERE NOT clicks GROUP BY 1
"""
