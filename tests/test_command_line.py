"""The command line passes a job its arguments and stores its result."""

from pathlib import Path

import pytest

from bidscope.__main__ import main
from tests.test_edge_cases import log_rows


def test_daily_profiles_take_a_day_and_a_store(spark, sf0001, scratch):
    out, store = f"{scratch}/out", f"{scratch}/store"
    main(["daily_profiles", sf0001, "--set", "day=2026-06-09", "--set", f"store_root={store}", "--output", out])
    written = spark.read.parquet(out)
    assert written.count() > 0 and {row.day for row in written.select("day").distinct().collect()} == {"2026-06-09"}


def written_lines(folder: str, lines: list[str]) -> str:
    path = Path(folder, "lines.txt")
    path.write_text("\n".join(lines), "utf-8")
    return f"text:{path}"


def test_a_report_takes_its_log_and_catalog_from_elsewhere(spark, sf0001, scratch):
    log, out = f"{scratch}/log", f"{scratch}/out"
    # Two made-up requests of an app that only the text catalog names.
    rows = [{"appid": "app-1", "appname": "", "requestmode": 1, "processnode": 3}] * 2
    log_rows(spark, rows).write.parquet(log)
    catalog = written_lines(scratch, ["1\tChess\tx\ty\tz\tapp-1"])
    main(["media_report", sf0001, "--table", f"bid_log={log}", "--table", f"app_catalog_lines={catalog}", "--output", out])
    assert [(row.media, row.origin) for row in spark.read.parquet(out).collect()] == [("Chess", 2)]


def test_a_stream_counts_the_words_of_text_files(spark, sf0001, scratch):
    out = f"{scratch}/out"
    main(["running_word_counts", sf0001, "--table", f"text_feed={written_lines(scratch, ['a b a', 'b a'])}", "--output", out])
    assert {(row.word, row["count"]) for row in spark.read.parquet(out).collect()} == {("a", 3), ("b", 2)}


def test_unknown_arguments_are_refused(spark, sf0001):
    with pytest.raises(SystemExit):
        main(["location_report", sf0001, "--set", "day=2026-06-09"])
