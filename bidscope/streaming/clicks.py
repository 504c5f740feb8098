"""Clicks and impressions while the log arrives: live attribution and frequency caps.

Both streams write what changed with each batch into a folder of its own. A batch that is
repeated after a failure replaces its folder, so a restart loses and repeats nothing; the
readers put the batches together.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bidscope.operators.clicks import epoch_seconds, is_click, is_impression
from bidscope.operators.ids import with_primary_id
from bidscope.operators.ingest import parse_log
from bidscope.streaming.words import BATCH_INTERVAL, start_batches

# The credit of a click. Of two credits the later impression is larger, then the one with
# the smaller line number; no credit is smaller than any.
CREDIT = "struct<shown_at: timestamp, order_of_line: bigint, order_id: int, creative_id: int, wait_seconds: bigint>"

# An impression can earn clicks for so long; a line may come so much later than newer ones.
CREDIT_TIME = "3 days"
LATENESS = "14 days"

ALERTS = "user_id string, day string, passed_at string, impressions bigint"
SEEN = "impressions bigint, earliest array<string>"

# A user's day is let go when nothing has come in for it for so long.
IDLE_TIME = "30 days"


def click_credits(lines: DataFrame, credit_time: str = CREDIT_TIME, lateness: str = LATENESS) -> DataFrame:
    """``(click_line, credit)`` over a stream of raw lines (``line_no``, ``value``).

    Every click comes once without a credit, as soon as it is read, and then with each
    impression of its session that may have earned it, whichever of the two comes first.
    The join keeps both sides until the newest line is ``lateness`` past the time when
    a partner could still match.
    """
    # Read without a time zone, as written.
    events = parse_log(lines, "line_no").withColumn("time", F.timestamp_seconds(epoch_seconds(F.col("requestdate"))))
    clicks = events.where(is_click()).select(F.col("line_no").alias("click_line"), "sessionid", F.col("time").alias("clicked_at"))
    shown = events.where(is_impression() & F.col("time").isNotNull()).select(
        F.col("sessionid").alias("shown_session"), F.col("time").alias("shown_at"), (-F.col("line_no")).alias("order_of_line"),
        F.col("adorderid").alias("order_id"), F.col("adcreativeid").alias("creative_id"),
    )
    pairs = clicks.where("clicked_at is not null").withWatermark("clicked_at", lateness).join(
        shown.withWatermark("shown_at", lateness),
        F.expr(f"sessionid = shown_session and shown_at <= clicked_at and shown_at >= clicked_at - interval {credit_time}"),
    )
    waited = (F.unix_seconds("clicked_at") - F.unix_seconds("shown_at")).alias("wait_seconds")
    credit = F.struct("shown_at", "order_of_line", "order_id", "creative_id", waited).cast(CREDIT)
    return clicks.select("click_line", F.lit(None).cast(CREDIT).alias("credit")).unionByName(pairs.select("click_line", credit.alias("credit")))


def _best_credits(credits: DataFrame) -> DataFrame:
    return credits.groupBy("click_line").agg(F.max("credit").alias("credit"))


def start_click_attribution(
    lines: DataFrame, checkpoint: str, output: str, available_now: bool = False, interval: str = BATCH_INTERVAL,
    state_partitions: int | None = None, credit_time: str = CREDIT_TIME, lateness: str = LATENESS,
) -> StreamingQuery:
    """Write the new credits of each batch under ``output``, for ``read_click_attribution``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _best_credits(batch).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = click_credits(lines, credit_time, lateness).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return start_batches(writer, lines.sparkSession, available_now, interval, state_partitions)


def read_click_attribution(spark: SparkSession, output: str) -> DataFrame:
    """Every click so far with the latest impression that may have earned it, or nulls."""
    credits = spark.read.schema(f"click_line bigint, credit {CREDIT}").parquet(f"{output}/batch_id=*")
    return _best_credits(credits).select(
        "click_line", (-F.col("credit.order_of_line")).alias("impression_line"), "credit.order_id", "credit.creative_id", "credit.wait_seconds"
    )


def _count_day(key: tuple[str, str], parts: Iterator[pd.DataFrame], state: GroupState, cap: int) -> Iterator[pd.DataFrame]:
    """Adds a batch's impressions to one user's day. The state holds their number and the
    first ``cap + 1`` times, of which the last one passed the cap.

    Every call gives a row, also for a day within the cap or one let go: a Python worker
    keeps the states of all calls until enough rows have come from them to be sent on.
    """
    if state.hasTimedOut:
        state.remove()
        yield pd.DataFrame({"user_id": [key[0]], "day": [key[1]], "passed_at": [None], "impressions": [0]})
        return
    impressions, earliest = state.get if state.exists else (0, [])
    arrived = 0
    for part in parts:
        arrived = int(part["arrived"].max().timestamp() * 1000)
        impressions += len(part)
        earliest = heapq.nsmallest(cap + 1, [*earliest, *part["requestdate"]])
    state.update((impressions, list(earliest)))
    # The watermark follows the times of arrival and passes this one after the idle time.
    state.setTimeoutTimestamp(arrived)
    passed_at = earliest[cap] if impressions > cap else None
    yield pd.DataFrame({"user_id": [key[0]], "day": [key[1]], "passed_at": [passed_at], "impressions": [impressions]})


def start_cap_alerts(
    log: DataFrame, checkpoint: str, output: str, cap: int, available_now: bool = False, interval: str = BATCH_INTERVAL,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Report every user whose impressions of a day pass ``cap``, in the batch where they do.

    ``log`` is a stream of typed log rows. An alert is written again when later rows change it.
    """
    shown = with_primary_id(log.where(is_impression())).select(
        "user_id", F.substring("requestdate", 1, 10).alias("day"), "requestdate", F.current_timestamp().alias("arrived")
    )
    days = shown.withWatermark("arrived", IDLE_TIME).groupBy("user_id", "day").applyInPandasWithState(
        partial(_count_day, cap=cap), ALERTS, SEEN, "update", GroupStateTimeout.EventTimeTimeout
    )
    alerts = days.where(F.col("impressions") > cap)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = alerts.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return start_batches(writer, log.sparkSession, available_now, interval, state_partitions)


def read_cap_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The current alerts. Later rows only raise a count and move its time back."""
    return spark.read.schema(ALERTS).parquet(f"{output}/batch_id=*").groupBy("user_id", "day").agg(
        F.min("passed_at").alias("passed_at"), F.max("impressions").alias("impressions")
    )
