"""Physical plans: pruned scans, broadcast lookups, partial aggregation, no Python."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from bidscope.__main__ import jobs
from bidscope.plans import identity, lookups, profiles, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_location_report_reads_only_its_columns(spark, sf001):
    text = plan_text(reports.location_report(spark, sf001))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<adorderid:int,requestmode:int,provincename:string,cityname:string" in scan
    assert "title" not in scan and "imei" not in scan
    assert "partial_sum" in text
    assert text.count("Exchange") == 1


def test_lookups_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_text(reports.media_report(spark, sf001))
    assert "BroadcastHashJoin" in plan_text(lookups.media_names(spark, sf001))
    assert "BroadcastHashJoin" in plan_text(profiles.row_tags(spark, sf001))
    assert "BroadcastHashJoin" in plan_text(profiles.app_tags_with_fallback(spark, sf001))


def test_all_dimension_reports_scan_the_log_once(spark, sf001):
    text = plan_text(reports.all_dimension_reports(spark, sf001))
    assert sum("bid_log.parquet" in line for line in text.splitlines() if "FileScan" in line) == 1


def test_profiles_read_the_counts_and_each_lookup_once(spark, sf001):
    assert plan_text(profiles.user_profiles(spark, sf001)).count("FileScan") == 3


def test_row_tags_scan_the_log_once(spark, sf001):
    text = plan_text(profiles.row_tags(spark, sf001))
    assert sum("bid_log.parquet" in line for line in text.splitlines() if "FileScan" in line) == 1


def test_merged_profiles_are_summed_once(spark, sf0001):
    text = plan_text(identity.merged_profiles(spark, sf0001))
    assert "keys=[component" in text and "keys=[user_id" not in text


def test_identities_are_kept_as_compressed_tables(spark, sf0001, monkeypatch):
    monkeypatch.setattr(DataFrame, "checkpoint", lambda rows: pytest.fail("a checkpoint holds uncompressed rows"))
    assert identity.merged_profile_store(spark, sf0001).count() > 0


CHEAP = [
    "location_report", "media_report", "all_dimension_reports", "row_tags", "keyword_tags",
    "app_tags_with_fallback", "in_bounds_points", "geohash_cells", "reply_areas", "primary_ids",
    "all_ids", "profile_history_rollup", "funnel_rule_comparison", "ingest_coercion_counts",
]


@pytest.mark.parametrize("name", CHEAP)
def test_no_python_in_plans(spark, sf001, name):
    text = plan_text(jobs()[name](spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), name


def test_broadcast_hint_only_within_bound(spark):
    from bidscope.operators.joins import bounded_broadcast

    small = spark.createDataFrame([("a", 1)], "k string, v int")
    big = spark.createDataFrame([("a",)], "k string")
    hinted = big.join(bounded_broadcast(small, 1, max_rows=10), "k")
    unhinted = big.join(bounded_broadcast(small, 11, max_rows=10), "k")
    unknown = big.join(bounded_broadcast(small, None, max_rows=10), "k")
    assert "broadcast" in hinted._jdf.queryExecution().logical().toString()
    assert "broadcast" not in unhinted._jdf.queryExecution().logical().toString()
    assert "broadcast" not in unknown._jdf.queryExecution().logical().toString()
