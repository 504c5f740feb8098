"""Clicks, repeated exposure and look-alikes on small made-up logs with answers worked out by hand."""

import math
import os

from pyspark.sql import functions as F

from bidscope.operators.clicks import attributed_clicks, click_probabilities, reach_by_frequency
from bidscope.operators.profiles import lookalike_scores
from bidscope.plans.clicks import click_prediction
from bidscope.streaming.reports import order_pacing
from tests.conftest import data_root
from tests.test_edge_cases import log_rows


def _event(mode, session, time, order=0, creative=0, **more):
    return {"requestmode": mode, "iseffective": 1, "sessionid": session, "requestdate": time, "adorderid": order, "adcreativeid": creative, **more}


def test_clicks_go_to_the_latest_earlier_impression(spark):
    log = log_rows(spark, [
        _event(2, "a", "2026-03-29 01:59:00", 9, 1),
        _event(2, "a", "2026-03-29 01:59:00", 4, 8),
        _event(2, "a", "2026-03-29 01:59:00", 4, 8),
        _event(2, "a", "2026-03-29 03:00:01", 1, 1),
        _event(3, "a", "2026-03-29 03:00:00"),
        _event(3, "a", "2026-03-29 03:00:00"),
        _event(3, "a", "2026-03-29 03:00:01"),
        _event(3, "a", "2026-03-29 01:58:59"),
        _event(3, "a", "2026-02-30 10:00:00"),
        _event(3, "A", "2026-03-29 05:00:00"),
        _event(2, "b", "2026/03/29 01:00:00", 5, 5),
        _event(3, "b", "2026-03-29 05:00:00"),
    ])
    zone = spark.conf.get("spark.sql.session.timeZone")
    # A zone whose clocks skip from two to three in that night.
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        got = sorted(map(tuple, attributed_clicks(log).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    nothing = (None, None, None, None)
    early = ("a", "2026-03-29 03:00:00", "2026-03-29 01:59:00", 4, 8, 3660)
    assert got == sorted([
        early, early,
        ("a", "2026-03-29 03:00:01", "2026-03-29 03:00:01", 1, 1, 0),
        ("a", "2026-03-29 01:58:59", *nothing),
        ("a", "2026-02-30 10:00:00", *nothing),
        ("A", "2026-03-29 05:00:00", *nothing),
        ("b", "2026-03-29 05:00:00", *nothing),
    ], key=str)


def test_reach_counts_users_by_their_impressions(spark):
    log = log_rows(spark, [
        _event(2, "1", "", 7, imei="x"), _event(2, "1", "", 7, imei="x"), _event(3, "1", "", 7, imei="x"),
        _event(2, "1", "", 7, imei="y"), _event(2, "1", "", 7, imei="X"),
        _event(3, "1", "", 7, imei="z"), _event(2, "1", "", 0, imei="x"), _event(2, "1", "", 7),
    ])
    assert sorted(map(tuple, reach_by_frequency(log).collect())) == [(7, 1, 2, 2, 0, 0.0), (7, 2, 1, 2, 1, 0.5)]


def test_lookalikes_are_scored_by_lift(spark):
    profiles = spark.createDataFrame([("s", "t"), ("s", "u"), ("n", "t"), ("m", "v"), ("m", "t")], "user_id string, tag string")
    seeds = spark.createDataFrame([("s",), ("s",)], "user_id string")
    got = {row.user_id: (row.tag_count, row.score) for row in lookalike_scores(profiles, seeds).collect()}
    shared, other = math.log((2 / 3) / (3 / 4)), math.log((1 / 3) / (2 / 4))
    assert set(got) == {"n", "m"} and got["n"][0] == 1 and got["m"][0] == 2
    assert math.isclose(got["n"][1], shared) and math.isclose(got["m"][1], shared + other)


def test_pacing_adds_up_within_a_day(spark):
    rows = [(1, "2026-06-07 09", 1, "1500", None), (1, "2026-06-07 10", 2, "250", 1e19), (1, "2026-06-08 00", 1, None, None)]
    hours = spark.createDataFrame(rows, "adorderid int, hour string, wins long, total string, oversized double")
    got = order_pacing(hours.withColumn("total", F.col("total").cast("decimal(38,10)"))).orderBy("hour").collect()
    assert [tuple(row)[3:] for row in got] == [(1.5, 1.5), (1e16, 1e16 + 2), (0.0, 0.0)]


def test_predicted_clicks_beat_or_match_the_past_share(spark):
    tables = os.path.join(data_root(), "sf0.1")
    got = click_prediction(spark, tables, "2026-06-05").collect()
    past = click_prediction(spark, tables, "2026-06-04").collect()
    share = sum(row.clicked for row in past) / len(past)

    def loss(pairs):
        return -sum(math.log(chance if clicked else 1 - chance) for clicked, chance in pairs) / len(got)

    assert all(0 < row.probability < 1 for row in got)
    assert loss((row.clicked, row.probability) for row in got) <= 1.1 * loss((row.clicked, share) for row in got)


def test_nothing_to_learn_from_gives_one_share(spark):
    log = log_rows(spark, [_event(2, "a", "2026-06-07 01:00:00"), _event(3, "a", ""), _event(2, "b", "2026-06-06 01:00:00"), _event(2, "c", "2026-13-01")])
    assert list(map(tuple, click_probabilities(log, "2026-06-07").collect())) == [("a", 1, 1 / 3)]
