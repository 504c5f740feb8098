"""Each report job equals its DuckDB statement over the same tables."""

import pytest

from bidscope.plans import reports as P
from bidscope.plans.streams import LOCATION_REPORT_FROM_LINES_SQL
from tests.compare import assert_same, duckdb_rows

CASES = [
    (P.location_report, P.LOCATION_REPORT_SQL),
    (P.location_report_core, P.LOCATION_REPORT_CORE_SQL),
    (P.carrier_report, P.CARRIER_REPORT_SQL),
    (P.network_report, P.NETWORK_REPORT_SQL),
    (P.device_report, P.DEVICE_REPORT_SQL),
    (P.os_report, P.OS_REPORT_SQL),
    (P.channel_report, P.CHANNEL_REPORT_SQL),
    (P.channel_report_by_network, P.CHANNEL_REPORT_BY_NETWORK_SQL),
    (P.media_report, P.MEDIA_REPORT_SQL),
    (P.media_report_by_appname, P.MEDIA_REPORT_BY_APPNAME_SQL),
    (P.funnel_by_keys, P.FUNNEL_BY_KEYS_SQL),
    (P.funnel_flags, P.FUNNEL_FLAGS_SQL),
    (P.location_win_rates, P.LOCATION_WIN_RATES_SQL),
    (P.daily_location_report, P.DAILY_LOCATION_REPORT_SQL),
    (P.funnel_rule_comparison, P.FUNNEL_RULE_COMPARISON_SQL),
    (P.all_dimension_reports, P.ALL_DIMENSION_REPORTS_SQL),
    (P.report_totals_check, P.REPORT_TOTALS_CHECK_SQL),
    (P.region_counts_json, P.REGION_COUNTS_JSON_SQL),
    (P.sql_log_view, P.SQL_LOG_VIEW_SQL),
    (P.location_report_from_lines, LOCATION_REPORT_FROM_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_report_totals_agree(spark, sf001):
    rows = P.report_totals_check(spark, sf001).collect()
    assert sorted(r.report for r in rows) == sorted(
        ["location", "carrier", "network", "device", "os", "channel", "media"]
    )
    metrics = ["origin", "valid", "ad", "joiner", "suc", "shower", "cli"]
    first = rows[0]
    for r in rows:
        assert [r[m] for m in metrics] == [first[m] for m in metrics]
        assert abs(r.DSPcon - first.DSPcon) < 1e-6 and abs(r.DSPcos - first.DSPcos) < 1e-6
        assert r.origin >= r.valid >= r.ad


def test_channel_by_network_equals_network_report(spark, sf001):
    a = sorted(tuple(r) for r in P.channel_report_by_network(spark, sf001).collect())
    b = sorted(tuple(r) for r in P.network_report(spark, sf001).collect())
    assert a == b


def test_reports_are_queryable_by_name(spark, sf001):
    P.sql_log_view(spark, sf001)
    total = spark.sql("SELECT sum(origin) AS o FROM carrier_report").first().o
    assert total == spark.sql("SELECT sum(origin) AS o FROM os_report").first().o
    assert spark.sql("SELECT count(*) AS n FROM logs").first().n == spark.read.parquet(
        f"{sf001}/bid_log.parquet"
    ).count()


def test_network_report_lines_round_trip(spark, sf001):
    lines = [r.line for r in P.network_report_lines(spark, sf001).collect()]
    _, rows = duckdb_rows(P.NETWORK_REPORT_SQL, sf001)
    expected = {
        r[0]: [float(r[i]) for i in (1, 2, 3, 7, 8, 4, 5, 11, 10)]  # origin, valid, ad, shower, cli, joiner, suc, DSPcon, DSPcos
        for r in rows
    }
    assert len(lines) == len(expected)
    for line in lines:
        key, *numbers = line.rsplit(",", 9)
        assert all("." in n or "E" in n for n in numbers)
        assert [float(n) for n in numbers] == pytest.approx(expected[key], rel=1e-12, abs=1e-12)
