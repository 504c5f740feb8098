"""The funnel reports, one per dimension, and their cross-checks.

All reports share the column layout ``keys…, origin, valid, ad, joiner, suc,
sucr, shower, cli, clir, DSPcos, DSPcon``. The location report uses the SQL rules
by default; the per-dimension reports use the core rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.operators.dimensions import device_class, inferred_os, with_media_name
from bidscope.operators.funnel import (
    COUNT_METRICS,
    METRICS,
    funnel,
    metric_aggregates,
    report_columns,
)


def location_report(log: DataFrame, rules: str = "sql") -> DataFrame:
    """Funnel totals per province and city."""
    return funnel(log, ["provincename", "cityname"], rules)


def carrier_report(log: DataFrame, rules: str = "core") -> DataFrame:
    """Funnel totals per mobile carrier name."""
    return funnel(log, ["ispname"], rules)


def network_report(log: DataFrame, rules: str = "core") -> DataFrame:
    """Funnel totals per network type name; ``WIFI`` and ``Wifi`` stay apart."""
    return funnel(log, ["networkmannername"], rules)


def device_report(log: DataFrame, rules: str = "core") -> DataFrame:
    """Funnel totals per device class, each row labelled before grouping."""
    return funnel(log, [device_class().alias("device_class")], rules)


def os_report(log: DataFrame, rules: str = "core") -> DataFrame:
    """Funnel totals per operating system inferred from the device IDs present."""
    return funnel(log, [inferred_os().alias("os")], rules)


def channel_report(log: DataFrame, key: str = "adplatformproviderid", rules: str = "core") -> DataFrame:
    """Funnel totals per channel, the ad platform provider.

    ``key="networkmannername"`` reproduces the older behaviour of grouping the
    channel report by network name, which makes it equal the network report.
    """
    return funnel(log, [key], rules)


def media_report(log: DataFrame, apps: DataFrame, apps_row_bound: int | None = None, rules: str = "core") -> DataFrame:
    """Funnel totals per app, naming apps from the catalog when the log lacks a usable name."""
    return funnel(with_media_name(log, apps, apps_row_bound), ["media"], rules)


def media_report_by_appname(log: DataFrame, rules: str = "sql") -> DataFrame:
    """Funnel totals per raw app name, with no catalog lookup."""
    return funnel(log, ["appname"], rules)


def request_day() -> Column:
    """The first ten characters of ``requestdate`` as stored; the text is never parsed."""
    return F.substring("requestdate", 1, 10)


def daily_location_report(log: DataFrame, rules: str = "sql") -> DataFrame:
    """The location report per request day."""
    return funnel(log, [request_day().alias("day"), "provincename", "cityname"], rules)


def region_counts(log: DataFrame) -> DataFrame:
    """Log rows per province and city."""
    return log.groupBy("provincename", "cityname").agg(F.count(F.lit(1)).alias("row_count"))


# Dimension name → (key1, key2) expressions, in the order of the seven reports.
def _dimension_keys() -> list[tuple[str, Column, Column]]:
    empty = F.lit("")
    return [
        ("location", F.col("provincename"), F.col("cityname")),
        ("carrier", F.col("ispname"), empty),
        ("network", F.col("networkmannername"), empty),
        ("device", device_class(), empty),
        ("os", inferred_os(), empty),
        ("channel", F.col("adplatformproviderid").cast("string"), empty),
        ("media", F.col("media"), empty),
    ]


def all_dimension_reports(
    log: DataFrame, apps: DataFrame, apps_row_bound: int | None = None, rules: str = "core"
) -> DataFrame:
    """All seven reports from one scan, in one long table keyed by (dimension, key1, key2).

    Each row is expanded into its seven (dimension, key) pairs and aggregated once:
    one read of the log, one shuffle, and the partial sums are taken right after
    the expansion, so the shuffle carries one row per group and task.
    """
    named = with_media_name(log, apps, apps_row_bound)
    pairs = F.array(*[
        F.struct(F.lit(d).alias("dimension"), k1.alias("key1"), k2.alias("key2"))
        for d, k1, k2 in _dimension_keys()
    ])
    needed = [
        "requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid",
        "winprice", "adpayment",
    ]
    expanded = named.select(*needed, F.inline(pairs))
    return funnel(expanded, ["dimension", "key1", "key2"], rules)


def report_totals(reports: DataFrame) -> DataFrame:
    """One row of grand totals per dimension of ``all_dimension_reports``."""
    sums = [F.sum(m).cast("bigint").alias(m) for m in COUNT_METRICS]
    # Amounts are re-summed as exact decimals so the totals do not depend on row order.
    sums += [
        F.sum(F.col(m).cast("decimal(38,10)")).cast("double").alias(m) for m in ("DSPcon", "DSPcos")
    ]
    return reports.groupBy(F.col("dimension").alias("report")).agg(
        F.count(F.lit(1)).alias("groups"), *sums
    )


def funnel_rule_comparison(log: DataFrame) -> DataFrame:
    """Per province, city and metric: the sum under each rule set and their difference.

    Both rule sets are summed in the same aggregation, then unpivoted to one row per
    metric, so the log is read and shuffled once.
    """
    both = log.groupBy("provincename", "cityname").agg(
        *metric_aggregates("sql", "_sql"), *metric_aggregates("core", "_core")
    )
    stacked = both.select(
        "provincename",
        "cityname",
        F.inline(F.array(*[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"{m}_sql").cast("double").alias("sql_value"),
                F.col(f"{m}_core").cast("double").alias("core_value"),
            )
            for m in METRICS
        ])),
    )
    return stacked.withColumn("diff", F.col("sql_value") - F.col("core_value"))


def report_lines(report: DataFrame, key: str) -> DataFrame:
    """Each report row as ``key,origin,valid,ad,shower,cli,joiner,suc,DSPcon,DSPcos``.

    Every number is written as a double in Java's notation (``3.0``, ``3.5718E7``).
    """
    order = ["origin", "valid", "ad", "shower", "cli", "joiner", "suc", "DSPcon", "DSPcos"]
    parts = [F.col(key).cast("string")] + [F.col(m).cast("double").cast("string") for m in order]
    return report.select(F.concat_ws(",", *parts).alias("line"))


def preview(df: DataFrame, order_by: str | list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-n: each task keeps its best n)."""
    return df.orderBy(order_by).limit(n)


__all__ = [
    "location_report",
    "carrier_report",
    "network_report",
    "device_report",
    "os_report",
    "channel_report",
    "media_report",
    "media_report_by_appname",
    "daily_location_report",
    "region_counts",
    "all_dimension_reports",
    "report_totals",
    "funnel_rule_comparison",
    "report_lines",
    "report_columns",
    "preview",
]
