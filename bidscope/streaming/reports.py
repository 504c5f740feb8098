"""Reports kept current while raw log lines arrive as a stream.

Lines are parsed and dropped exactly as batch ingest does, then summed in checkpointed
state (complete mode), so an emitted report always covers every line processed so far,
late ones included; a restart resumes from the saved sums without losing or double
counting lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidscope.operators.funnel import flag_conditions, price_totals, spend
from bidscope.operators.ingest import parse_log
from bidscope.operators.reports import location_report
from bidscope.streaming.words import BATCH_INTERVAL, start_full_table_stream


def streaming_location_table(lines: DataFrame, rules: str = "sql") -> DataFrame:
    """The running location report over a stream of raw lines (a ``value`` column)."""
    return location_report(parse_log(lines), rules)


def start_location_report(
    lines: DataFrame,
    checkpoint: str,
    output: str | None = None,
    available_now: bool = False,
    interval: str = BATCH_INTERVAL,
    rules: str = "sql",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Emit the full current location report each batch (printed, or written under ``output``)."""
    return start_full_table_stream(
        streaming_location_table(lines, rules), checkpoint, output, available_now, interval,
        state_partitions=state_partitions,
    )


def hourly_order_totals(lines: DataFrame) -> DataFrame:
    """Paid wins and their price sums per order and hour, over a stream of raw lines.

    The hour is the start of the request date as it is written.
    """
    paid = parse_log(lines).where(flag_conditions("core")["spend"])
    total, oversized = price_totals(F.lit(True), "winprice")
    return paid.groupBy("adorderid", F.substring("requestdate", 1, 13).alias("hour")).agg(
        F.count("*").alias("wins"), total.alias("total"), oversized.alias("oversized")
    )


def order_pacing(hours: DataFrame) -> DataFrame:
    """The spend of each order's hours, and of its day up to and including each hour."""
    day = Window.partitionBy("adorderid", F.substring("hour", 1, 10)).orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_date = spend(F.sum("total").over(day), F.sum("oversized").over(day))
    return hours.select(
        "adorderid", "hour", "wins", spend(F.col("total"), F.col("oversized")).alias("spend"), to_date.alias("spend_to_date")
    )


def start_order_pacing(
    lines: DataFrame,
    checkpoint: str,
    output: str | None = None,
    available_now: bool = False,
    interval: str = BATCH_INTERVAL,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Emit every order's hourly and day-to-date spend each batch (printed, or written under ``output``)."""
    return start_full_table_stream(
        hourly_order_totals(lines), checkpoint, output, available_now, interval, order_pacing, state_partitions
    )
