"""How much each channel adds to the clicks of users who also saw other channels.

The channels of a user's impressions up to a click form a path. All paths together give a
Markov chain: from each channel, the chances of the next channel, of a click and of none.
A channel's removal effect is the share of clicks that vanish when every path that
reaches the channel ends there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.operators.clicks import epoch_seconds, is_click, is_impression
from bidscope.operators.ids import with_primary_id

# A chain with so many different moves, as of 2,000 channels or more, fits the driver.
MOST_MOVES = 4_000_000

EFFECTS = "adplatformproviderid int, removal_effect double, clicks double"


def _move(origin: str, target: str | None, clicked: bool, moves: Column) -> Column:
    end = F.col(target) if target else F.lit(None).cast("int")
    return F.struct(F.col(origin).alias("origin"), end.alias("target"), F.lit(clicked).alias("clicked"), moves.cast("long").alias("moves"))


def channel_moves(log: DataFrame) -> DataFrame:
    """``(origin, target, clicked, moves)``: how often paths go from one place to another.

    A channel is its number. A null ``origin`` is the start; ``target`` is null for a path
    that ends without a click, and ``clicked`` marks the moves to a click.

    Equal events of a user and second are counted before they are put in order, so a user
    with very many rows brings few of them into one task.
    """
    events = (
        with_primary_id(log.where((is_impression() | is_click()) & epoch_seconds(F.col("requestdate")).isNotNull()))
        .groupBy("user_id", F.col("requestdate").alias("time"), is_click().alias("click"), F.when(is_impression(), F.col("adplatformproviderid")).alias("channel"))
        .agg(F.count("*").alias("times"))
    )
    order = Window.partitionBy("user_id").orderBy("time", "click", "channel")
    # A click that follows another one has no path; only the first of equal clicks ends one.
    near = events.select("click", "channel", "times", F.lag("channel").over(order).alias("before"), F.lead("click").over(order).isNull().alias("last"))
    shown, step = ~F.col("click"), F.lit(1)
    moves = F.array_compact(F.array(
        F.when(shown, _move("before", "channel", False, step)),
        F.when(shown & (F.col("times") > 1), _move("channel", "channel", False, F.col("times") - 1)),
        F.when(shown & F.col("last"), _move("channel", None, False, step)),
        F.when(F.col("click") & F.col("before").isNotNull(), _move("before", None, True, step)),
    ))
    return near.select(F.inline(moves)).groupBy("origin", "target", "clicked").agg(F.sum("moves").alias("moves"))


def removal_effects(moves: list[tuple[int | None, int | None, bool, int]]) -> list[tuple[int, float | None, float | None]]:
    """``(channel, removal effect, clicks)`` from the rows of ``channel_moves``.

    Without a channel, the paths that would reach it are lost: the chance to get there from
    the start times the chance of a click from there.
    """
    channels = sorted({place for origin, target, _, _ in moves for place in (origin, target) if place is not None})
    number = {channel: place for place, channel in enumerate([None, *channels])}
    onward = np.zeros((len(number), len(number)))
    clicks = np.zeros(len(number))
    leaving = np.zeros(len(number))
    for origin, target, clicked, count in moves:
        leaving[number[origin]] += count
        if clicked:
            clicks[number[origin]] += count
        elif target is not None:
            onward[number[origin], number[target]] += count
    total = clicks.sum()
    if not total:
        return [(channel, None, None) for channel in channels]
    # visits[i, j]: how often a path that is at i will be at j.
    visits = np.linalg.inv(np.eye(len(number)) - onward / leaving[:, None])
    to_click = visits @ (clicks / leaving)
    effects = visits[0] / visits.diagonal() * to_click / to_click[0]
    shares = effects[1:] / effects[1:].sum() * total
    return list(zip(channels, effects[1:].tolist(), shares.tolist(), strict=True))


def channel_effects(log: DataFrame) -> DataFrame:
    """``(adplatformproviderid, removal_effect, clicks)`` for each channel that users saw.

    ``clicks`` shares out the paths with a click in proportion to the effects. Both are null
    when there is no such path.
    """
    moves = channel_moves(log).limit(MOST_MOVES + 1).collect()
    if len(moves) > MOST_MOVES:
        raise ValueError(f"paths have more than {MOST_MOVES} different moves between channels")
    return log.sparkSession.createDataFrame(removal_effects([tuple(row) for row in moves]), EFFECTS)
