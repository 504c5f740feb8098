"""App recommendations on made-up tastes, and the nightly run with its rerun."""

import random

from bidscope.operators.recommendations import numbered, recommended_apps
from bidscope.plans.geo import area_cache_refresh
from bidscope.plans.identity import merged_profiles
from bidscope.plans.ingest import ingest_log_lines, rejected_log_lines
from bidscope.plans.nightly import nightly_run
from bidscope.plans.profiles import daily_profiles
from bidscope.plans.reports import all_dimension_reports, location_report
from bidscope.sources.store import DayPartitionedStore, VersionedTable
from bidscope.sources.tables import TableFolder
from tests.compare import bag
from tests.test_edge_cases import log_rows


def _use(user, app, day="2026-06-01"):
    return {"imei": str(user), "appid": app, "requestdate": f"{day} 10:00:00"}


def test_users_get_new_apps_of_their_own_taste(spark):
    source = random.Random(2)
    # Made-up users of two kinds; each kind uses eight of the sixteen apps of its own.
    tastes = {user: {f"{'ab'[user % 2]}{n}" for n in source.sample(range(16), 8)} for user in range(120)}
    rows = [_use(user, app) for user, apps in tastes.items() for app in apps]
    rows += [_use(0, "later", "2026-06-07"), _use(0, "bad", "2026/06/01"), _use(0, "bad", "2026-02-31"), _use(0, " "), _use(" ", "nobody")]
    found = {}
    for row in recommended_apps(log_rows(spark, rows), "2026-06-07").orderBy("user_id", "rank").collect():
        found.setdefault(int(row.user_id[4:]), []).append(row.appid)
        assert row.rank == len(found[int(row.user_id[4:])])
    assert set(found) == set(tastes)
    known = set().union(*tastes.values())
    for user, apps in found.items():
        assert len(set(apps)) == 10 and set(apps) <= known - tastes[user]
    own = sum(app[0] == "ab"[user % 2] for user, apps in found.items() for app in apps[:8])
    assert own > 0.95 * 8 * len(found)


def test_few_apps_give_few_recommendations(spark):
    rows = [_use(1, "x"), _use(1, "y"), _use(1, "y"), _use(2, "x")]
    assert list(map(tuple, recommended_apps(log_rows(spark, rows), "2026-06-07").collect())) == [("IM: 2", 1, "y")]
    assert recommended_apps(log_rows(spark, rows), "2026-06-01").collect() == []


def test_numbers_have_no_gaps(spark):
    keys = spark.range(5000).selectExpr("cast(id % 3000 as string) key")
    assert sorted(row.n for row in numbered(keys, "n").collect()) == list(range(3000))


def test_a_second_nightly_run_changes_nothing(spark, sf0001, scratch):
    out = f"{scratch}/night"

    def outputs():
        tables = {name: VersionedTable(spark, f"{out}/{name}").read() for name in rows}
        tables["profile_store"] = DayPartitionedStore(spark, f"{out}/profile_store").read()
        return {name: bag(map(tuple, table.select(sorted(table.columns)).collect())) for name, table in tables.items()}

    rows = dict(map(tuple, nightly_run(spark, sf0001, out).collect()))
    first = outputs()
    assert dict(map(tuple, nightly_run(spark, sf0001, out).collect())) == rows
    assert outputs() == first

    typed = TableFolder(sf0001, {"bid_log": VersionedTable(spark, f"{out}/ingest_log_lines").current_path()})
    alone = {ingest_log_lines: sf0001, rejected_log_lines: sf0001}
    alone |= dict.fromkeys([location_report, all_dimension_reports, area_cache_refresh, daily_profiles, merged_profiles], typed)
    assert rows == {job.__name__: job(spark, tables).count() for job, tables in alone.items()}
