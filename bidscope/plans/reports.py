"""Report jobs over a folder of tables (``bid_log``, ``app_catalog_lines``, …).

Each job takes the session and the folder and returns the report as a DataFrame;
``python -m bidscope <job> <folder>`` prints it. Jobs that store their result
also take the folder to write to. The ``*_SQL`` constants state the same results
in DuckDB SQL over the tables registered under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidscope.operators import reports as R
from bidscope.operators.ingest import parse_log
from bidscope.operators.funnel import flag_columns, funnel, with_win_rate
from bidscope.plans import reference_sql as Q
from bidscope.session import run_dir
from bidscope.sources.log import read_log_table, register_log
from bidscope.sources.lookups import app_dictionary
from bidscope.sources.sinks import read_jdbc, write_jdbc, write_partitioned_json, write_text_lines
from bidscope.sources.tables import read_table


def catalog(spark: SparkSession, tables: str, dialect: str = "tab") -> tuple[DataFrame, int]:
    """The app dictionary and a proven bound on its rows: the catalog's line count.

    Counting a Parquet table reads only its footers, so the bound is cheap.
    """
    lines = read_table(spark, tables, "app_catalog_lines")
    return app_dictionary(lines, dialect), lines.count()


def location_report(spark: SparkSession, tables: str) -> DataFrame:
    """Requests, bids, wins, impressions, clicks and spend per province and city (SQL rules)."""
    return R.location_report(read_log_table(spark, tables), "sql")


LOCATION_REPORT_SQL = Q.funnel_sql([("provincename", "provincename"), ("cityname", "cityname")], "sql")


def location_report_core(spark: SparkSession, tables: str) -> DataFrame:
    """The location report under the core funnel rules."""
    return R.location_report(read_log_table(spark, tables), "core")


LOCATION_REPORT_CORE_SQL = Q.funnel_sql([("provincename", "provincename"), ("cityname", "cityname")], "core")


def carrier_report(spark: SparkSession, tables: str) -> DataFrame:
    """Funnel totals per mobile carrier (core rules)."""
    return R.carrier_report(read_log_table(spark, tables))


CARRIER_REPORT_SQL = Q.funnel_sql([("ispname", "ispname")], "core")


def network_report(spark: SparkSession, tables: str) -> DataFrame:
    """Funnel totals per network type (core rules)."""
    return R.network_report(read_log_table(spark, tables))


NETWORK_REPORT_SQL = Q.funnel_sql([("networkmannername", "networkmannername")], "core")


def device_report(spark: SparkSession, tables: str) -> DataFrame:
    """Funnel totals per device class: phone, tablet or other (core rules)."""
    return R.device_report(read_log_table(spark, tables))


DEVICE_REPORT_SQL = Q.funnel_sql([(Q.DEVICE_CLASS, "device_class")], "core")


def os_report(spark: SparkSession, tables: str) -> DataFrame:
    """Funnel totals per operating system inferred from the device IDs (core rules)."""
    return R.os_report(read_log_table(spark, tables))


OS_REPORT_SQL = Q.funnel_sql([(Q.INFERRED_OS, "os")], "core")


def channel_report(spark: SparkSession, tables: str) -> DataFrame:
    """Funnel totals per ad platform provider, the channel (core rules)."""
    return R.channel_report(read_log_table(spark, tables))


CHANNEL_REPORT_SQL = Q.funnel_sql([("adplatformproviderid", "adplatformproviderid")], "core")


def channel_report_by_network(spark: SparkSession, tables: str) -> DataFrame:
    """The channel report grouped by network type name, as older deployments computed it;
    it equals the network report."""
    return R.channel_report(read_log_table(spark, tables), key="networkmannername")


CHANNEL_REPORT_BY_NETWORK_SQL = NETWORK_REPORT_SQL


def location_report_from_lines(spark: SparkSession, tables: str) -> DataFrame:
    """The location report straight from the raw log lines, parsed and filtered as ingest
    does, without storing the typed log: a batch check of the streaming report."""
    return R.location_report(parse_log(read_table(spark, tables, "bid_log_lines")), "sql")


def media_report(spark: SparkSession, tables: str) -> DataFrame:
    """Funnel totals per app, named from the whitespace-split catalog when the log lacks a name."""
    apps, bound = catalog(spark, tables, "whitespace")
    return R.media_report(read_log_table(spark, tables), apps, bound)


MEDIA_REPORT_SQL = Q.funnel_sql(
    [("media", "media")],
    "core",
    source="named",
    ctes=Q.app_dictionary_cte("whitespace")
    + f",\nnamed AS (SELECT log.*, {Q.media_expr()} AS media FROM log LEFT JOIN apps ON log.appid = apps.appid)",
)


def media_report_by_appname(spark: SparkSession, tables: str) -> DataFrame:
    """Funnel totals per raw app name (SQL rules), with no catalog lookup."""
    return R.media_report_by_appname(read_log_table(spark, tables))


MEDIA_REPORT_BY_APPNAME_SQL = Q.funnel_sql([("appname", "appname")], "sql")


def funnel_by_keys(spark: SparkSession, tables: str) -> DataFrame:
    """The shared funnel aggregate, here by carrier and network type under the SQL rules."""
    return funnel(read_log_table(spark, tables), ["ispname", "networkmannername"], "sql")


FUNNEL_BY_KEYS_SQL = Q.funnel_sql([("ispname", "ispname"), ("networkmannername", "networkmannername")], "sql")


def funnel_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Per-row funnel flags and amounts under the SQL rules."""
    return read_log_table(spark, tables).select("sessionid", *flag_columns("sql"))


FUNNEL_FLAGS_SQL = f"WITH {Q.normalized_log()}\nSELECT sessionid, " + ", ".join(Q.row_flags("sql")) + " FROM log"


def location_win_rates(spark: SparkSession, tables: str) -> DataFrame:
    """The location report with ``win_rate = suc / joiner`` next to ``sucr = joiner / suc``."""
    return with_win_rate(location_report(spark, tables))


LOCATION_WIN_RATES_SQL = (
    f"SELECT *, CAST(suc AS DOUBLE) / NULLIF(joiner, 0) AS win_rate FROM ({LOCATION_REPORT_SQL})"
)


def daily_location_report(spark: SparkSession, tables: str) -> DataFrame:
    """The location report per request day, the first ten characters of ``requestdate``."""
    return R.daily_location_report(read_log_table(spark, tables))


DAILY_LOCATION_REPORT_SQL = Q.funnel_sql(
    [("substr(requestdate, 1, 10)", "day"), ("provincename", "provincename"), ("cityname", "cityname")], "sql"
)


def funnel_rule_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Each metric per province and city under both rule sets, with their difference."""
    return R.funnel_rule_comparison(read_log_table(spark, tables))


_METRIC_NAMES = ["origin", "valid", "ad", "joiner", "suc", "shower", "cli", "DSPcon", "DSPcos"]
FUNNEL_RULE_COMPARISON_SQL = (
    f"WITH {Q.normalized_log()},\nboth_rules AS (\n  SELECT provincename, cityname,\n    "
    + ",\n    ".join(Q.metric_sums("sql", "_sql") + Q.metric_sums("core", "_core"))
    + "\n  FROM log GROUP BY 1, 2\n)\n"
    + "\nUNION ALL\n".join(
        f"SELECT provincename, cityname, '{m}' AS metric, CAST({m}_sql AS DOUBLE) AS sql_value, "
        f"CAST({m}_core AS DOUBLE) AS core_value, CAST({m}_sql AS DOUBLE) - CAST({m}_core AS DOUBLE) AS diff "
        f"FROM both_rules"
        for m in _METRIC_NAMES
    )
)


def all_dimension_reports(spark: SparkSession, tables: str) -> DataFrame:
    """All seven core-rule reports from one read of the log, in one long table."""
    apps, bound = catalog(spark, tables, "whitespace")
    return R.all_dimension_reports(read_log_table(spark, tables), apps, bound)


_DIMENSIONS_SQL = [
    ("location", "provincename", "cityname"),
    ("carrier", "ispname", "''"),
    ("network", "networkmannername", "''"),
    ("device", Q.DEVICE_CLASS, "''"),
    ("os", Q.INFERRED_OS, "''"),
    ("channel", "CAST(adplatformproviderid AS VARCHAR)", "''"),
    ("media", "media", "''"),
]
ALL_DIMENSION_REPORTS_SQL = (
    f"WITH {Q.normalized_log('raw_log')},\n{Q.app_dictionary_cte('whitespace')},\n"
    f"log AS (SELECT raw_log.*, {Q.media_expr().replace('log.', 'raw_log.')} AS media "
    f"FROM raw_log LEFT JOIN apps ON raw_log.appid = apps.appid),\n"
    f"expanded AS (\n"
    + "\n  UNION ALL\n".join(
        f"  SELECT '{d}' AS dimension, {k1} AS key1, {k2} AS key2, * FROM log" for d, k1, k2 in _DIMENSIONS_SQL
    )
    + "\n),\nagg AS (\n  SELECT dimension, key1, key2,\n    "
    + ",\n    ".join(Q.metric_sums("core"))
    + f"\n  FROM expanded GROUP BY 1, 2, 3\n)\nSELECT dimension, key1, key2, {Q.REPORT_TAIL} FROM agg"
)


def report_totals_check(spark: SparkSession, tables: str) -> DataFrame:
    """Grand totals and group count of each of the seven reports; all totals must agree."""
    return R.report_totals(all_dimension_reports(spark, tables))


REPORT_TOTALS_CHECK_SQL = (
    "SELECT dimension AS report, count(*) AS groups, "
    + ", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in _METRIC_NAMES[:7])
    + ", "
    + ", ".join(f"CAST(sum(CAST({m} AS DECIMAL(38,10))) AS DOUBLE) AS {m}" for m in ("DSPcon", "DSPcos"))
    + f" FROM ({ALL_DIMENSION_REPORTS_SQL}) GROUP BY 1"
)


def region_counts_json(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Log rows per province and city, stored as JSON partitioned by province then city.

    Returns the stored counts read back from ``out`` (a fresh folder by default).
    """
    out = out or run_dir(spark, "region_counts_json")
    counts = R.region_counts(read_log_table(spark, tables))
    return write_partitioned_json(counts, out, ["provincename", "cityname"])


REGION_COUNTS_JSON_SQL = (
    f"WITH {Q.normalized_log()}\n"
    "SELECT provincename, cityname, count(*) AS row_count FROM log GROUP BY 1, 2"
)


def location_report_to_database(
    spark: SparkSession, tables: str, url: str, table: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Store the location report in a relational table, one typed column per metric, and
    return the table read back. ``url``, ``table`` and ``properties`` (user, password,
    driver) come from the caller; an existing table is replaced."""
    write_jdbc(location_report(spark, tables), url, table, properties)
    return read_jdbc(spark, url, table, properties)


def network_report_lines(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """The network report written as comma-separated text lines; returns the lines read back."""
    out = out or run_dir(spark, "network_report_lines")
    lines = R.report_lines(R.network_report(read_log_table(spark, tables)), "networkmannername")
    return write_text_lines(lines, out)


def sql_log_view(spark: SparkSession, tables: str) -> DataFrame:
    """Registers the typed log as view ``logs`` and each report under its own name
    (``location_report``, ``carrier_report``, …), then answers an ad-hoc SQL question
    over them: the location report's rows with the count of log rows behind each group."""
    log = register_log(read_log_table(spark, tables), "logs")
    apps, bound = catalog(spark, tables, "whitespace")
    views = {
        "location_report": R.location_report(log),
        "carrier_report": R.carrier_report(log),
        "network_report": R.network_report(log),
        "device_report": R.device_report(log),
        "os_report": R.os_report(log),
        "channel_report": R.channel_report(log),
        "media_report": R.media_report(log, apps, bound),
    }
    for name, report in views.items():
        report.createOrReplaceTempView(name)
    return spark.sql(
        """
        SELECT r.*, c.log_rows
        FROM location_report r
        JOIN (SELECT provincename, cityname, count(*) AS log_rows FROM logs GROUP BY provincename, cityname) c
          ON r.provincename = c.provincename AND r.cityname = c.cityname
        """
    )


SQL_LOG_VIEW_SQL = (
    f"WITH r AS ({LOCATION_REPORT_SQL}),\n"
    f"c AS ({REGION_COUNTS_JSON_SQL})\n"
    "SELECT r.*, c.row_count AS log_rows FROM r JOIN c USING (provincename, cityname)"
)
