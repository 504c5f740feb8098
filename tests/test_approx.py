"""Approximate jobs stay within their error bounds of brute-force answers."""

from bidscope.plans import approx as A
from tests.compare import duckdb_rows
from bidscope.plans import reference_sql as Q


def test_users_by_city_within_bounds(spark, sf001):
    got = {(r.provincename, r.cityname): r.users for r in A.approx_users_by_city(spark, sf001).collect()}
    sql = (
        f"WITH {Q.normalized_log()},\n{Q.identified_cte()}\n"
        "SELECT provincename, cityname, count(DISTINCT user_id) FROM ids GROUP BY 1, 2"
    )
    _, rows = duckdb_rows(sql, sf001)
    exact = {(p, c): n for p, c, n in rows}
    assert got.keys() == exact.keys()
    close = [abs(got[k] - n) <= max(0.05 * n, 2) for k, n in exact.items()]
    assert sum(close) >= 0.95 * len(close)
    assert all(abs(got[k] - n) <= max(0.15 * n, 2) for k, n in exact.items())


def test_devices_by_day_within_bounds(spark, sf001):
    got = {r.day: r.devices for r in A.approx_distinct_devices_by_day(spark, sf001).collect()}
    sql = (
        f"WITH {Q.normalized_log()},\n"
        f"r AS (SELECT substr(requestdate, 1, 10) AS day, {Q.all_ids_sql()} AS ids FROM log)\n"
        "SELECT day, count(DISTINCT id) FROM (SELECT day, unnest(ids) AS id FROM r WHERE len(ids) > 0) GROUP BY 1"
    )
    _, rows = duckdb_rows(sql, sf001)
    exact = dict(rows)
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= (0.03 if n >= 1000 else 0.10) * n, (day, got[day], n)


def test_keyword_heavy_hitters(spark, sf001):
    got = {r.token: r["count"] for r in A.approx_keyword_counts(spark, sf001).collect()}
    sql = (
        "SELECT token, count(*) FROM (SELECT unnest(string_split(coalesce(keywords, ''), '|')) AS token "
        "FROM bid_log) WHERE token <> '' GROUP BY 1"
    )
    _, rows = duckdb_rows(sql, sf001)
    exact = dict(rows)
    total = sum(exact.values())
    for token, n in exact.items():
        if n > 0.001 * total:
            assert token in got
        if n < 0.0005 * total:
            assert token not in got
    for token, n in got.items():
        assert abs(n - exact[token]) <= 0.0001 * total
