"""Audience overlap, win prices and channel effects, against exact answers on small made-up logs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from bidscope.operators import summaries as S
from bidscope.operators.paths import channel_effects, channel_moves, removal_effects
from bidscope.plans import planning as P
from bidscope.sources.store import SummaryStore
from tests.compare import assert_same
from tests.test_edge_cases import log_rows


@pytest.mark.parametrize("job,sql", [(P.audience_overlap, P.AUDIENCE_OVERLAP_SQL), (P.win_price_landscape, P.WIN_PRICE_LANDSCAPE_SQL)])
def test_small_tables_are_answered_exactly(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_a_rewritten_day_replaces_its_summaries(spark, scratch):
    store = SummaryStore(spark, f"{scratch}/store", S.AUDIENCE_SUMMARY)

    def write(*rows):
        store.write(S.audience_summaries(spark.createDataFrame(rows, "day string, user_id string, tag string")))

    def shared(first, last):
        return sorted(map(tuple, S.audience_overlap(store.read(first, last)).collect()))

    write(("1", "u", "x"), ("1", "u", "y"), ("2", "u", "x"), ("2", "v", "y"), ("2", "v", "x"))
    assert shared("1", "2") == [("x", "y", 2, 2, 2)]
    write(("2", "w", "x"))
    assert shared("1", "2") == [("x", "y", 2, 1, 1)]
    assert shared("2", "2") == shared("3", "9") == []


def test_large_audiences_and_prices_are_estimated_closely(spark):
    users = spark.range(60_000).select(F.lit("d").alias("day"), F.concat(F.lit("u"), "id").alias("user_id"), "id")
    tagged = users.withColumn("tag", F.explode(F.expr("filter(array('a', 'b', 'c'), t -> t = 'a' or t = 'b' and id < 30000 or t = 'c' and id >= 25000)"))).drop("id")
    found = {(row.tag_a, row.tag_b): row for row in S.audience_overlap(S.audience_summaries(tagged)).collect()}
    for pair, size, both in ((("a", "b"), 60_000, 30_000), (("a", "c"), 60_000, 35_000), (("b", "c"), 30_000, 5_000)):
        assert math.isclose(found[pair].users_a, size, rel_tol=0.07) and abs(found[pair].users_both - both) < 0.07 * 60_000
    log = spark.range(50_000).selectExpr(
        "1 iseffective", "1 isbilling", "1 iswin", "7 adplatformproviderid", "cast(id * 1000 as double) winprice", "concat('2026-06-0', 1 + id % 7, ' 0', id % 10) requestdate"
    )
    for row in S.price_landscape(S.price_summaries(log)).collect():
        assert row.wins == 49_999 and abs(row.price / 500 - row.percent) < 1 and row.price == int(row.price)


def _paths(events):
    """Each user's paths as (channels, clicked), read off event by event."""
    seen, found = {}, []
    for user, _, mode, channel in sorted(events):
        path = seen.setdefault(user, [])
        if mode == 2:
            path.append(channel)
        elif path:
            found.append((path, True))
            seen[user] = []
    return found + [(path, False) for path in seen.values() if path]


def _click_chance(paths, removed=None):
    """The chance of a click from the start, by following the chain for many steps."""
    moves = {}
    for path, clicked in paths:
        for place, after in zip(["start", *path], [*path, "click" if clicked else "none"], strict=True):
            moves.setdefault(place, []).append("none" if after == removed else after)
    here, chance = {"start": 1.0}, 0.0
    for _ in range(400):
        ahead = {}
        for place, weight in here.items():
            for after in moves[place]:
                ahead[after] = ahead.get(after, 0) + weight / len(moves[place])
        chance += ahead.pop("click", 0)
        ahead.pop("none", 0)
        here = ahead
    return chance


def test_channel_effects_match_removing_each_channel(spark):
    source = random.Random(4)
    events = [(f"IM: {source.randrange(12)}", source.randrange(30), source.choice([2, 2, 2, 3]), source.randrange(5)) for _ in range(300)]
    log = log_rows(spark, [
        {"imei": user[4:], "requestdate": f"2026-06-01 00:00:{second:02}", "requestmode": mode, "adplatformproviderid": channel, "iseffective": 1}
        for user, second, mode, channel in events
    ] + [{"imei": "0", "requestdate": "not a time", "requestmode": 3, "iseffective": 1}, {"requestdate": "2026-06-01 00:00:00", "requestmode": 2, "iseffective": 1}])
    paths = _paths(events)
    found = {row.adplatformproviderid: row for row in channel_effects(log).collect()}
    chance = _click_chance(paths)
    assert set(found) == {channel for path, _ in paths for channel in path}
    for channel, row in found.items():
        assert math.isclose(row.removal_effect, 1 - _click_chance(paths, channel) / chance, abs_tol=1e-9)
    assert math.isclose(sum(row.clicks for row in found.values()), sum(clicked for _, clicked in paths))


def test_without_clicks_no_effect_is_known(spark):
    log = log_rows(spark, [{"imei": "1", "requestdate": "2026-06-01 00:00:00", "requestmode": 2, "adplatformproviderid": 3, "iseffective": 1}])
    assert list(map(tuple, channel_effects(log).collect())) == [(3, None, None)]
    assert channel_moves(log.where("false")).collect() == [] and removal_effects([]) == []
