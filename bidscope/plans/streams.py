"""Streaming jobs over the tables folder: each runs its stream over everything
available (``availableNow``) and returns what the stream emitted.

In production the same ``start_*`` functions run on a 5-second processing-time
trigger against a socket, text folder or topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bidscope.layout import LOG_COLUMNS, LOG_SCHEMA
from bidscope.plans import reference_sql as Q
from bidscope.plans.ingest import INGEST_LOG_LINES_SQL
from bidscope.session import run_dir
from bidscope.sources.log import normalize_log
from bidscope.sources.tables import table_source
from bidscope.streaming.clicks import read_cap_alerts, read_click_attribution, start_cap_alerts, start_click_attribution
from bidscope.streaming.reports import start_location_report, start_order_pacing
from bidscope.streaming.words import (
    read_batch_counts,
    read_latest_table,
    read_line_stream,
    start_batch_word_counts,
    start_running_word_counts,
)

TEXT_FEED_SCHEMA = "msg_id bigint, arrival timestamp_ntz, value string"
LINES_SCHEMA = "line_no bigint, value string"
REPORT_SCHEMA = (
    "provincename string, cityname string, origin bigint, valid bigint, ad bigint, joiner bigint, "
    "suc bigint, sucr double, shower bigint, cli bigint, clir double, DSPcos double, DSPcon double"
)
PACING_SCHEMA = "adorderid int, hour string, wins bigint, spend double, spend_to_date double"


def _cores(spark: SparkSession) -> int:
    """State partitions for a new stream: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


# Input of a micro-batch for each core of the cluster.
BATCH_BYTES_PER_CORE = 1 << 30


def _table_stream(spark: SparkSession, tables: str, name: str, schema: str) -> DataFrame:
    """The lines of all files of one table, be it a single file or a folder.

    A stream takes folders only, and a pattern stands for either: it matches the one
    name it spells.
    """
    source, path = table_source(tables, name)
    own = {"schema": schema} if source == "parquet" else {}
    return read_line_stream(spark, source, f"{path[:-1]}[{path[-1]}]", maxBytesPerTrigger=_cores(spark) * BATCH_BYTES_PER_CORE, **own)


def _row_stream(spark: SparkSession, tables: str, name: str, schema: str | StructType) -> DataFrame:
    """The rows of all files of one Parquet table, with all their columns."""
    _, path = table_source(tables, name)
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", _cores(spark) * BATCH_BYTES_PER_CORE).parquet(f"{path[:-1]}[{path[-1]}]")


def batch_word_counts(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Per-batch word counts of the ``text_feed`` stream."""
    work = work or run_dir(spark, "batch_word_counts")
    lines = _table_stream(spark, tables, "text_feed", TEXT_FEED_SCHEMA)
    query = start_batch_word_counts(lines, f"{work}/checkpoint", f"{work}/out", available_now=True)
    query.awaitTermination()
    return read_batch_counts(spark, f"{work}/out")


def running_word_counts(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Running word totals of the ``text_feed`` stream, kept in checkpointed state."""
    work = work or run_dir(spark, "running_word_counts")
    lines = _table_stream(spark, tables, "text_feed", TEXT_FEED_SCHEMA)
    query = start_running_word_counts(
        lines, f"{work}/checkpoint", f"{work}/out", available_now=True, state_partitions=_cores(spark)
    )
    query.awaitTermination()
    return read_latest_table(spark, f"{work}/out", "word string, count bigint")


def streaming_location_report(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """The location report kept current over the ``bid_log_lines`` stream."""
    work = work or run_dir(spark, "streaming_location_report")
    lines = _table_stream(spark, tables, "bid_log_lines", LINES_SCHEMA)
    query = start_location_report(
        lines, f"{work}/checkpoint", f"{work}/out", available_now=True, state_partitions=_cores(spark)
    )
    query.awaitTermination()
    return read_latest_table(spark, f"{work}/out", REPORT_SCHEMA)


def order_spend_pacing(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Every order's hourly and day-to-date spend, kept current over the ``bid_log_lines`` stream."""
    work = work or run_dir(spark, "order_spend_pacing")
    lines = _table_stream(spark, tables, "bid_log_lines", LINES_SCHEMA)
    query = start_order_pacing(
        lines, f"{work}/checkpoint", f"{work}/out", available_now=True, state_partitions=_cores(spark)
    )
    query.awaitTermination()
    return read_latest_table(spark, f"{work}/out", PACING_SCHEMA)


def live_click_attribution(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """The impression that earned each click, kept current over the ``bid_log_lines`` stream."""
    work = work or run_dir(spark, "live_click_attribution")
    lines = _row_stream(spark, tables, "bid_log_lines", LINES_SCHEMA)
    query = start_click_attribution(lines, f"{work}/checkpoint", f"{work}/out", available_now=True, state_partitions=_cores(spark))
    query.awaitTermination()
    return read_click_attribution(spark, f"{work}/out")


def frequency_cap_alerts(spark: SparkSession, tables: str, cap: int = 2, work: str | None = None) -> DataFrame:
    """Users who saw more than ``cap`` ads in a day, reported over the stream of ``bid_log``."""
    work = work or run_dir(spark, "frequency_cap_alerts")
    log = normalize_log(_row_stream(spark, tables, "bid_log", LOG_SCHEMA))
    query = start_cap_alerts(log, f"{work}/checkpoint", f"{work}/out", int(cap), available_now=True, state_partitions=_cores(spark))
    query.awaitTermination()
    return read_cap_alerts(spark, f"{work}/out")


def _field(name: str) -> str:
    return f"f[{[column for column, _ in LOG_COLUMNS].index(name) + 1}]"


def _int_field(name: str) -> str:
    """A field as a whole number; 0 if it is none."""
    return f"CASE WHEN regexp_full_match({_field(name)}, '[+-]?[0-9]+') THEN coalesce(TRY_CAST({_field(name)} AS INTEGER), 0) ELSE 0 END"


RUNNING_WORD_COUNTS_SQL = """
WITH t AS (SELECT regexp_replace(value, ' +$', '') AS v, value FROM text_feed),
tokens AS (
  SELECT unnest(CASE WHEN v = '' AND value <> '' THEN CAST([] AS VARCHAR[]) ELSE string_split(v, ' ') END) AS word FROM t
)
SELECT word, count(*) AS count FROM tokens GROUP BY 1
"""

STREAMING_LOCATION_REPORT_SQL = Q.funnel_sql(
    [("provincename", "provincename"), ("cityname", "cityname")], "sql", log_table="ingested"
).replace("WITH ", f"WITH ingested AS ({INGEST_LOG_LINES_SQL}),\n", 1)

LOCATION_REPORT_FROM_LINES_SQL = STREAMING_LOCATION_REPORT_SQL

ORDER_SPEND_PACING_SQL = f"""
WITH ingested AS ({INGEST_LOG_LINES_SQL}),
hours AS (
  SELECT adorderid, substr(requestdate, 1, 13) AS hour, count(*) AS wins,
    coalesce(sum(TRY_CAST(winprice AS DECIMAL(28,10))), 0) AS total
  FROM ingested WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 GROUP BY 1, 2
)
SELECT h.adorderid, h.hour, any_value(h.wins) AS wins, CAST(any_value(h.total) AS DOUBLE) / 1000 AS spend,
  CAST(sum(earlier.total) AS DOUBLE) / 1000 AS spend_to_date
FROM hours h JOIN hours earlier
  ON h.adorderid = earlier.adorderid AND substr(h.hour, 1, 10) = substr(earlier.hour, 1, 10) AND earlier.hour <= h.hour
GROUP BY 1, 2
"""

LIVE_CLICK_ATTRIBUTION_SQL = f"""
WITH lines AS (SELECT line_no, string_split(value, ',') AS f FROM bid_log_lines WHERE length(value) >= 85),
events AS (
  SELECT line_no, f[1] AS sessionid, {_int_field('adorderid')} AS adorderid, {_int_field('adcreativeid')} AS adcreativeid,
    {_int_field('requestmode')} AS requestmode,
    CASE WHEN regexp_full_match({_field('requestdate')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      THEN TRY_CAST({_field('requestdate')} AS TIMESTAMP) END AS moment
  FROM lines WHERE len(f) >= 85 AND {_int_field('iseffective')} = 1
)
SELECT c.line_no AS click_line, i.line_no AS impression_line, i.adorderid AS order_id, i.adcreativeid AS creative_id,
  date_diff('second', i.moment, c.moment) AS wait_seconds
FROM events c LEFT JOIN events i
  ON i.requestmode = 2 AND i.sessionid = c.sessionid AND i.moment BETWEEN c.moment - INTERVAL 3 DAY AND c.moment
WHERE c.requestmode = 3
QUALIFY row_number() OVER (PARTITION BY c.line_no ORDER BY i.moment DESC NULLS LAST, i.line_no) = 1
"""

FREQUENCY_CAP_ALERTS_SQL = f"""
WITH {Q.normalized_log()},
{Q.identified_cte()},
shown AS (
  SELECT user_id, substr(requestdate, 1, 10) AS day, requestdate,
    row_number() OVER (PARTITION BY user_id, substr(requestdate, 1, 10) ORDER BY requestdate) AS place
  FROM ids WHERE requestmode = 2 AND iseffective = 1
)
SELECT user_id, day, min(requestdate) FILTER (place = 3) AS passed_at, count(*) AS impressions FROM shown GROUP BY 1, 2 HAVING count(*) > 2
"""
