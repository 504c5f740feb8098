"""Streams: counts across batches and restarts equal the batch answers."""

import os
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from bidscope.layout import LOG_COLUMNS, LOG_SCHEMA
from bidscope.plans import streams as S
from bidscope.sources.log import normalize_log
from bidscope.streaming.clicks import _count_day, read_cap_alerts, read_click_attribution, start_cap_alerts, start_click_attribution
from bidscope.streaming.reports import start_location_report, start_order_pacing
from bidscope.streaming.words import (
    read_batch_counts,
    read_latest_table,
    read_line_stream,
    start_batch_word_counts,
    start_running_word_counts,
)
from tests.compare import assert_same, bag


def _split_table(spark, folder, name, schema, out, parts):
    """Write ``name`` as ``parts`` files, returned in the order a stream should see them."""
    df = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    key = "msg_id" if "msg_id" in df.columns else "line_no"
    paths = []
    for i in range(parts):
        p = os.path.join(out, f"part{i}")
        df.where(F.col(key) % parts == i).write.parquet(p)
        paths.append(p)
    return paths


def _stream(spark, source, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)


def test_running_counts_resume_after_restart(spark, sf001, scratch):
    parts = _split_table(spark, sf001, "text_feed", S.TEXT_FEED_SCHEMA, os.path.join(scratch, "parts"), 3)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    ckpt, out = os.path.join(scratch, "ckpt"), os.path.join(scratch, "out")
    for i, p in enumerate(parts):
        # Deliver one more file, then run the stream from its checkpoint until idle.
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(source, f"p{i}-{f}"))
        q = start_running_word_counts(_stream(spark, source, S.TEXT_FEED_SCHEMA), ckpt, out, available_now=True)
        q.awaitTermination()
    final = read_latest_table(spark, out, "word string, count bigint")
    assert_same(final, S.RUNNING_WORD_COUNTS_SQL, sf001)


def test_batch_counts_add_up_to_running_counts(spark, sf001, scratch):
    ckpt, out = os.path.join(scratch, "ckpt"), os.path.join(scratch, "out")
    parts_dir = os.path.join(scratch, "parts")
    _split_table(spark, sf001, "text_feed", S.TEXT_FEED_SCHEMA, parts_dir, 3)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    for i in range(3):
        p = os.path.join(parts_dir, f"part{i}")
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(source, f"p{i}-{f}"))
    q = start_batch_word_counts(_stream(spark, source, S.TEXT_FEED_SCHEMA), ckpt, out, available_now=True)
    q.awaitTermination()
    per_batch = read_batch_counts(spark, out)
    assert per_batch.select("batch_id").distinct().count() >= 3
    summed = per_batch.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))
    assert_same(summed, S.RUNNING_WORD_COUNTS_SQL, sf001)


def test_registered_running_counts(spark, sf001):
    assert_same(S.running_word_counts(spark, sf001), S.RUNNING_WORD_COUNTS_SQL, sf001)


@pytest.mark.parametrize(
    "start,schema,sql",
    [
        (start_location_report, S.REPORT_SCHEMA, S.STREAMING_LOCATION_REPORT_SQL),
        (start_order_pacing, S.PACING_SCHEMA, S.ORDER_SPEND_PACING_SQL),
    ],
    ids=["location report", "order pacing"],
)
def test_reports_over_lines_resume(spark, sf001, scratch, start, schema, sql):
    parts = _split_table(spark, sf001, "bid_log_lines", S.LINES_SCHEMA, os.path.join(scratch, "parts"), 2)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    ckpt, out = os.path.join(scratch, "ckpt"), os.path.join(scratch, "out")
    for i, p in enumerate(parts):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(source, f"p{i}-{f}"))
        q = start(_stream(spark, source, S.LINES_SCHEMA), ckpt, out, available_now=True)
        q.awaitTermination()
    assert_same(read_latest_table(spark, out, schema), sql, sf001)


def _alerts(log, checkpoint, output, **options):
    return start_cap_alerts(normalize_log(log), checkpoint, output, cap=2, **options)


@pytest.mark.parametrize(
    "table,schema,start,read,sql",
    [
        ("bid_log_lines", S.LINES_SCHEMA, start_click_attribution, read_click_attribution, S.LIVE_CLICK_ATTRIBUTION_SQL),
        ("bid_log", LOG_SCHEMA, _alerts, read_cap_alerts, S.FREQUENCY_CAP_ALERTS_SQL),
    ],
    ids=["click attribution", "cap alerts"],
)
def test_clicks_and_caps_resume_in_any_order(spark, sf001, scratch, table, schema, start, read, sql):
    os.makedirs(f"{scratch}/source")
    rows = spark.read.parquet(f"{sf001}/{table}.parquet")
    for part in range(3):
        # Later parts hold earlier and later events alike.
        rows.where(F.pmod(F.xxhash64(rows.columns[1]), F.lit(3)) == part).coalesce(2).write.parquet(f"{scratch}/part{part}")
        for name in os.listdir(f"{scratch}/part{part}"):
            if name.endswith(".parquet"):
                os.link(f"{scratch}/part{part}/{name}", f"{scratch}/source/{part}-{name}")
        start(_stream(spark, f"{scratch}/source", schema), f"{scratch}/ckpt", f"{scratch}/out", available_now=True).awaitTermination()
    assert_same(read(spark, f"{scratch}/out"), sql, sf001)


def test_registered_click_and_cap_streams(spark, sf0001):
    assert_same(S.live_click_attribution(spark, sf0001), S.LIVE_CLICK_ATTRIBUTION_SQL, sf0001)
    assert_same(S.frequency_cap_alerts(spark, sf0001), S.FREQUENCY_CAP_ALERTS_SQL, sf0001)


def test_every_day_gives_a_row_so_that_states_are_sent_on():
    state = SimpleNamespace(hasTimedOut=False, exists=False, update=lambda new: None, setTimeoutTimestamp=lambda time: None, remove=lambda: None)
    times = ["2026-06-05 10:00:02", "2026-06-05 10:00:00", "2026-06-05 10:00:01"]

    def rows(count):
        part = pd.DataFrame({"requestdate": times[:count], "arrived": pd.Timestamp("2026-06-05")})
        return [tuple(row) for found in _count_day(("IM: 1", "2026-06-05"), iter([part]), state, cap=2) for row in found.itertuples(index=False)]

    assert rows(2) == [("IM: 1", "2026-06-05", None, 2)]
    assert rows(3) == [("IM: 1", "2026-06-05", times[0], 3)]
    state.hasTimedOut = True
    assert rows(1) == [("IM: 1", "2026-06-05", None, 0)]


def _line(mode, session, time, order=0):
    """A raw log line, made up for the test."""
    fields = {"requestmode": mode, "iseffective": 1, "sessionid": session, "requestdate": time, "adorderid": order}
    return ",".join(str(fields.get(name, "0")) for name, _ in LOG_COLUMNS)


def test_clicks_wait_for_late_impressions(spark, scratch):
    batches = [
        [(1, _line(3, "a", "2026-06-05 10:00:00")), (2, _line(3, "b", "2026-06-05 10:00:00")), (3, _line(3, "a", "no time"))],
        [(9, _line(2, "a", "2026-06-05 09:00:00", 7)), (8, _line(2, "a", "2026-06-05 09:00:00", 6)), (7, _line(2, "b", "2026-06-02 09:59:59", 5))],
        [(4, _line(2, "a", "2026-06-05 10:00:01", 4)), (5, _line(2, "b", "2026-06-02 10:00:00", 3))],
    ]
    for rows in batches:
        spark.createDataFrame(rows, S.LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/source")
        start_click_attribution(_stream(spark, f"{scratch}/source", S.LINES_SCHEMA), f"{scratch}/ckpt", f"{scratch}/out", available_now=True).awaitTermination()
    found = sorted(map(tuple, read_click_attribution(spark, f"{scratch}/out").collect()))
    assert found == [(1, 8, 6, 0, 3600), (2, 5, 3, 0, 3 * 86400), (3, None, None, None, None)]


def test_only_the_last_full_tables_stay(spark, scratch, monkeypatch):
    monkeypatch.setattr("bidscope.streaming.words.KEPT_TABLES", 2)
    for number in range(4):
        spark.createDataFrame([(f"a{number} b",)], "value string").coalesce(1).write.mode("append").parquet(f"{scratch}/source")
    start_running_word_counts(_stream(spark, f"{scratch}/source", "value string"), f"{scratch}/ckpt", f"{scratch}/out", available_now=True).awaitTermination()
    kept = [name for name in os.listdir(f"{scratch}/out") if name.startswith("batch_id=")]
    assert len(kept) == 2
    assert ("b", 4) in set(map(tuple, read_latest_table(spark, f"{scratch}/out", "word string, count bigint").collect()))


def test_tokenize_edge_cases(spark):
    from bidscope.streaming.words import tokenize

    rows = [("a  b ",), (" a",), ("",), ("   ",), ("x\ty",)]
    got = [r.word for r in tokenize(spark.createDataFrame(rows, "value string")).collect()]
    assert bag([(w,) for w in got]) == bag([("a",), ("",), ("b",), ("",), ("a",), ("",), ("x\ty",)])


def test_streams_read_tables_of_several_files(spark, sf0001, scratch):
    from bidscope.plans import streams
    from bidscope.sources.tables import read_table

    read_table(spark, sf0001, "text_feed").repartition(3).write.parquet(f"{scratch}/text_feed.parquet")

    def counts(folder):
        return sorted(tuple(row) for row in streams.running_word_counts(spark, folder).collect())

    assert counts(scratch) == counts(sf0001)


def test_words_of_a_text_folder(spark, scratch):
    spark.createDataFrame([("a b",), ("a",)], "value string").write.text(f"{scratch}/lines")
    query = start_running_word_counts(read_line_stream(spark, "text", f"{scratch}/lines"), f"{scratch}/ckpt", f"{scratch}/out", available_now=True)
    query.awaitTermination()
    assert sorted(map(tuple, read_latest_table(spark, f"{scratch}/out", "word string, count bigint").collect())) == [("a", 2), ("b", 1)]
