"""The nightly run: from a day's raw log lines to the typed log, reports, area cache and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import identity as ID
from bidscope.operators.ingest import parse_log, rejected_lines
from bidscope.operators.profiles import pack_profiles
from bidscope.plans.geo import refresh_area_cache
from bidscope.plans.identity import device_components
from bidscope.plans.ingest import LINES_TABLE
from bidscope.plans.profiles import DEFAULT_DAY, open_profile_store, user_profiles
from bidscope.plans.reports import all_dimension_reports, location_report
from bidscope.session import run_dir
from bidscope.sources.store import VersionedTable
from bidscope.sources.tables import TableFolder, read_table, stored


def nightly_run(spark: SparkSession, tables: str, out: str | None = None, day: str = DEFAULT_DAY) -> DataFrame:
    """Deliver everything that a day's raw lines give; returns the rows of each output.

    Each output is a table under ``out`` whose newest version counts, so readers never see
    half of one, and a run that was broken off is simply run again. The profiles also go to
    ``<out>/profile_store`` under the label ``day``, where they replace only the users of
    this run. A second run over the same lines changes no output.
    """
    out = (out or run_dir(spark, "nightly_run")).rstrip("/")
    rows = {}

    def deliver(name: str, result: DataFrame) -> DataFrame:
        delivered = spark.read.parquet(VersionedTable(spark, f"{out}/{name}").publish(result))
        rows[name] = delivered.count()
        return delivered

    lines = read_table(spark, tables, LINES_TABLE)
    deliver("ingest_log_lines", parse_log(lines))
    deliver("rejected_log_lines", rejected_lines(lines))
    typed = VersionedTable(spark, f"{out}/ingest_log_lines").current_path()
    night = TableFolder(tables, {**getattr(tables, "elsewhere", {}), "bid_log": typed})

    deliver("location_report", location_report(spark, night))
    deliver("all_dimension_reports", all_dimension_reports(spark, night))
    cache = f"{out}/area_cache_refresh"
    rows["area_cache_refresh"] = refresh_area_cache(spark, night, cache)[1]

    profiles = stored(user_profiles(spark, night, cache), "nightly-profiles")
    packed = deliver("daily_profiles", pack_profiles(profiles))
    open_profile_store(spark, night, f"{out}/profile_store").upsert_day(day, packed)
    deliver("merged_profiles", ID.merged_profiles(profiles, device_components(spark, night)))
    return spark.createDataFrame(list(rows.items()), "output string, rows long")
