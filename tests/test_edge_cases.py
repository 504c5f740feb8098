"""Small hand-built rows, including odd ones, for the rules each step applies."""

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from bidscope.functions.geojson import reply_area_names
from bidscope.functions.numbers import double_or_zero, int_or_zero
from bidscope.functions.text import split_dropping_trailing
from bidscope.layout import LOG_COLUMNS, LOG_SCHEMA
from bidscope.operators import funnel as FN
from bidscope.operators import geo as G
from bidscope.operators import identity as ID
from bidscope.operators import tags as TG
from bidscope.operators.dimensions import device_class, inferred_os, with_media_name
from bidscope.operators.ids import with_all_ids, with_primary_id
from bidscope.operators.ingest import parse_log, rejected_lines
from bidscope.operators.profiles import history_rollup, pack_profiles
from bidscope.operators.reports import report_lines
from bidscope.sources.log import normalize_log
from bidscope.sources.lookups import app_dictionary
from bidscope.sources.store import DayPartitionedStore


def log_rows(spark, rows):
    """A typed log of ``rows`` (dicts of the columns that matter; the rest empty or 0)."""
    full = []
    for r in rows:
        d = {n: ("" if t == "string" else 0 if t == "int" else 0.0) for n, t in LOG_COLUMNS}
        d.update(r)
        full.append(Row(**d))
    return spark.createDataFrame(full, LOG_SCHEMA)


FUNNEL_INPUT = ["requestmode", "processnode", "iseffective", "isbilling", "isbid", "iswin", "adorderid", "winprice", "adpayment"]
FUNNEL_CASES = [
    ((1, 1, 0, 0, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0, 0, 0, 0), (1, 0, 0, 0, 0, 0, 0, 0, 0)),
    ((1, 2, 0, 0, 0, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0, 0, 0, 0)),
    ((1, 3, 1, 1, 1, 1, 7, 2000, 1000), (1, 1, 1, 1, 1, 0, 0, 2, 1), (1, 1, 1, 1, 1, 0, 0, 2, 1)),
    ((1, 4, 0, 0, 0, 0, 0, 0, 0), (1, 1, 0, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0, 0)),
    ((2, 0, 1, 1, 0, 0, 7, 2000, 1000), (0, 0, 0, 0, 1, 1, 0, 0, 0), (0, 0, 0, 1, 0, 1, 0, 0, 0)),
    ((3, 0, 1, 1, 1, 1, 0, 2000, 1000), (0, 0, 0, 1, 0, 0, 1, 2, 1), (0, 0, 0, 1, 0, 0, 1, 0, 0)),
    ((3, 0, 0, 1, 1, 1, 7, 2000, 1000), (0, 0, 0, 0, 0, 0, 0, 0, 0), (0, 0, 0, 0, 0, 0, 0, 0, 0)),
]
OUT = ["origin", "valid", "ad", "joiner", "suc", "shower", "cli", "DSPcon", "DSPcos"]


def test_funnel_rules_per_row(spark):
    rows = []
    for i, (inp, _, _) in enumerate(FUNNEL_CASES):
        d = dict(zip(FUNNEL_INPUT, inp))
        d["winprice"], d["adpayment"] = float(d["winprice"]), float(d["adpayment"])
        d["sessionid"] = str(i)
        rows.append(d)
    log = log_rows(spark, rows)
    for rules, pos in (("sql", 1), ("core", 2)):
        got = {r.sessionid: tuple(r[c] for c in OUT) for r in FN.with_funnel_flags(log, rules).collect()}
        for i, case in enumerate(FUNNEL_CASES):
            assert got[str(i)] == tuple(float(x) if j >= 7 else x for j, x in enumerate(case[pos])), (rules, i)


def test_non_finite_prices_count_as_zero_and_empty_groups_stay(spark):
    log = log_rows(spark, [
        {"requestmode": 1, "processnode": 3, "iseffective": 1, "isbilling": 1, "iswin": 1, "adorderid": 5,
         "winprice": float("nan"), "adpayment": float("inf"), "provincename": "P", "cityname": "C"},
        {"requestmode": 4, "provincename": "Q", "cityname": ""},
    ])
    rows = {r.provincename: r for r in FN.funnel(log, ["provincename", "cityname"], "sql").collect()}
    assert rows["P"].DSPcon == 0.0 and rows["P"].DSPcos == 0.0 and rows["P"].suc == 1
    assert rows["P"].sucr == 0.0 and rows["P"].clir is None
    assert rows["Q"].origin == 0 and rows["Q"].sucr is None


def test_null_normalization(spark):
    log = spark.createDataFrame([Row(**{n: None for n, _ in LOG_COLUMNS})], LOG_SCHEMA)
    r = normalize_log(log).first()
    assert r.provincename == "" and r.requestmode == 0 and r.winprice == 0.0
    assert r.imei is None  # device IDs keep nulls; every ID function treats them as blank


def test_lenient_numbers(spark):
    ints = ["7", "+7", " 7", "1.5", "", "2147483648", "７", "-2147483648"]
    doubles = [" 1.5 ", "1.5d", "inf", "nan", "", "NaN", "-Infinity", "1e400", "116,3", "null", ".5", "2."]
    df = spark.createDataFrame([(i,) for i in ints], "s string").select(int_or_zero("s").alias("v"))
    assert [r.v for r in df.collect()] == [7, 7, 0, 0, 0, 0, 0, -2147483648]
    df = spark.createDataFrame([(d,) for d in doubles], "s string").select(double_or_zero("s").alias("v"))
    got = [r.v for r in df.collect()]
    assert got[:5] == [1.5, 1.5, 0.0, 0.0, 0.0]
    assert math.isnan(got[5]) and got[6] == float("-inf") and got[7] == float("inf")
    assert got[8:] == [0.0, 0.0, 0.5, 2.0]


def test_ingest_keeps_and_rejects(spark):
    good = ",".join(["s1"] + ["1"] * 84)
    lines = [
        (1, ",".join(["x"] * 84)),  # 84 fields
        (2, good),  # 85 fields
        (3, good + ",extra"),  # 86 fields
        (4, "," * 84),  # 85 empty fields but only 84 characters
        (5, ""),
    ]
    df = spark.createDataFrame(lines, "line_no bigint, value string")
    kept = parse_log(df)
    assert kept.count() == 2
    assert set(kept.columns) == {n for n, _ in LOG_COLUMNS}
    rejected = {r.line_no: r.n_fields for r in rejected_lines(df).collect()}
    assert rejected == {1: 84, 4: 85, 5: 1}


def test_ids_priority_and_blanks(spark):
    log = log_rows(spark, [
        {"sessionid": "a", "idfa": "a", "openudid": "b"},
        {"sessionid": "ws", "imei": " ", "mac": "\t"},
        {"sessionid": "none"},
        {"sessionid": "n", "imei": None, "macsha1": "m"},
    ])
    primary = {r.sessionid: r.user_id for r in with_primary_id(log).collect()}
    assert primary == {"a": "OD: b", "n": "MCS: m"}
    ids = {r.sessionid: r.ids for r in with_all_ids(log).collect()}
    assert ids == {"a": ["OD: b", "ID: a"], "n": ["MCS: m"]}


def test_bounds(spark):
    df = spark.createDataFrame(
        [("73", "3"), ("135", "54"), ("72.99", "30"), ("", "30"), ("NaN", "30"), ("1e400", "30")],
        "long string, lat string",
    )
    got = [(r.long_value, r.lat_value) for r in G.in_bounds(df).collect()]
    assert got == [(73.0, 3.0), (135.0, 54.0)]


def test_geohash_examples(spark):
    pts = [(116.31, 39.99, "wx4eqxyq"), (73.0, 3.0, "t8ecj4hu"), (135.0, 54.0, "z1850n2h"), (90.0, 45.0, "y0000000")]
    df = spark.createDataFrame([(a, b) for a, b, _ in pts], "long_value double, lat_value double")
    assert [r.geohash for r in G.with_cell(df).collect()] == [c for _, _, c in pts]


def test_reply_area_names(spark):
    bodies = [
        '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[[],{"name":"A"},{"x":1},{"name":5},{"name":""}]}}}',
        '{"status":1,"regeocode":{"addressComponent":{"businessAreas":[]}}}',
        '{"status":"0","regeocode":{"addressComponent":{"businessAreas":[{"name":"B"}]}}}',
        '{"status":"1","regeocode":{}}',
        '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[{"name":"C,D"},{"name":"C,D"}]}}}',
        '{"status":"1", "regeocode": {"addressComponent": {"businessAreas": {"name": "E"}}}',
        '{"regeocode":{"addressComponent":{"businessAreas":[{"name":"F"}]}}}',
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string").select(reply_area_names(F.col("body")).alias("a"))
    assert [r.a for r in df.collect()] == [["A"], [], [], [], ["C,D", "C,D"], [], []]


def test_java_style_split(spark):
    values = ["a\tb\t\t", "", "\t\t", "\ta", "a"]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(split_dropping_trailing("v", "\t").alias("f"))
    assert [r.f for r in df.collect()] == [["a", "b"], [""], [], ["", "a"], ["a"]]


def test_slot_network_and_keyword_tags(spark):
    log = log_rows(spark, [
        {"sessionid": str(t), "imei": "x", "adspacetype": t, "networkmannername": n, "keywords": "tv|kw1|kw1|kw2|ninechars"}
        for t, n in [(1, "WIFI"), (9, "Wifi"), (10, ""), (100, "4G"), (0, "2G")]
    ])
    rows = with_primary_id(log)
    tags = TG.apply_taggers(rows, [TG.single(TG.tag_slot_type()), TG.single(TG.tag_network())], ["sessionid"]).collect()
    by_row = {}
    for r in tags:
        by_row.setdefault(r.sessionid, set()).add(r.tag)
    assert by_row["1"] == {"LC01", "D00020001"}
    assert by_row["9"] == {"LC09", "D00020005"}
    assert by_row["10"] == {"LC10", "D00020005"}
    assert by_row["100"] == {"LC100", "D00020002"}
    assert by_row["0"] == {"D00020004"}
    words = spark.createDataFrame([("tv",), ("kw1",)], "word string")
    keep = TG.tag_keywords(rows.where("sessionid = '1'"), words, ["sessionid"], 2, "keep").collect()
    assert sorted(r.tag for r in keep) == ["Kkw1", "Kkw1"]
    drop = TG.tag_keywords(rows.where("sessionid = '1'"), words, ["sessionid"], 2, "drop").collect()
    assert sorted(r.tag for r in drop) == ["Kkw2"]


def test_media_names(spark):
    apps = spark.createDataFrame([("com.a", "Known")], "appid string, appname string")
    log = log_rows(spark, [
        {"sessionid": "1", "appname": "X", "appid": "com.a"},
        {"sessionid": "2", "appname": "X", "appid": "com.zz"},
        {"sessionid": "3", "appname": "X", "appid": ""},
        {"sessionid": "4", "appname": "Named", "appid": "com.a"},
    ])
    got = {r.sessionid: r.media for r in with_media_name(log, apps, 1).collect()}
    assert got == {"1": "Known", "2": "0", "3": "其他", "4": "Named"}


def test_device_class_and_operating_system(spark):
    cases = [
        (1, "a1", "m1", "手机", "Android"), (2, "a", "m1", "平板", "IOS"), (3, "", "m", "其他", "其他"), (0, None, None, "其他", "其他"),
        (-1, None, "m1", "其他", "IOS"),
    ]
    rows = spark.createDataFrame([case[:3] for case in cases], "devicetype int, androidid string, mac string")
    assert [tuple(row) for row in rows.select(device_class(), inferred_os()).collect()] == [case[3:] for case in cases]


def test_profiles_are_packed_by_tag_and_unpacked(spark):
    rows = [("u", "ZP北京", 2), ("u", "APPb", 10), ("u", "APPB", 1), ("u", "中", 3), ("v", "LC01", 1)]
    packed = pack_profiles(spark.createDataFrame(rows, "user_id string, tag string, weight long"))
    assert {row.user_id: row.tags for row in packed.collect()} == {"u": "APPB,1,APPb,10,ZP北京,2,中,3", "v": "LC01,1"}
    days = [("u", "d1", "a,1,b,2"), ("u", "d2", "a,5,b"), ("u", "d3", ""), ("v", "d1", "a,x,b,-1")]
    sums = history_rollup(spark.createDataFrame(days, "user_id string, day string, tags string"))
    assert {tuple(row) for row in sums.collect()} == {("u", "a", 6, 2), ("u", "b", 2, 1), ("v", "b", -1, 1)}


def test_app_dictionary_dialects(spark):
    lines = spark.createDataFrame(
        [
            (1, "1\tcold gear\tcat\tcom.app0\tv1\tx"),
            (2, "2\tname\tcat\tv1.2\tx\tcom.app1"),
            (3, "3\tlate name\tcat\tcom.app0\tx\tx"),
            (4, "4\tshort\tcat\tcom.x\t\t"),
            (5, ""),
        ],
        "line_no bigint, value string",
    )
    tab = {r.appid: r.appname for r in app_dictionary(lines, "tab").collect()}
    assert tab == {"com.app0": "late-name", "v1.2": "name"}
    ws = {r.appid: r.appname for r in app_dictionary(lines, "whitespace").collect()}
    assert ws["com.app0"] == "late" and "com.app1" not in ws


def test_components_use_strings_not_hashes(spark):
    edges = spark.createDataFrame([("IM: Aa", "IM: Aa"), ("IM: BB", "IM: BB")], "src string, dst string")
    vertices = spark.createDataFrame([("IM: Aa",), ("IM: BB",)], "id string")
    comps = {r.id: r.component for r in ID.connected_components(edges, vertices).collect()}
    assert comps == {"IM: Aa": "IM: Aa", "IM: BB": "IM: BB"}


def test_small_link_graph(spark):
    links = [(s, 133) for s in (1, 2, 6, 9)] + [(s, 138) for s in (6, 16, 44, 21)] + [(5, 158), (7, 158)]
    edges = spark.createDataFrame(links, "src bigint, dst bigint")
    ids = [1, 2, 6, 9, 133, 138, 16, 44, 21, 5, 7, 158]
    vertices = spark.createDataFrame([(i,) for i in ids], "id bigint")
    comps = {r.id: r.component for r in ID.connected_components(edges, vertices).collect()}
    assert {c for c in comps.values()} == {1, 5}
    assert sorted(i for i, c in comps.items() if c == 5) == [5, 7, 158]


def test_long_chain_converges(spark):
    n = 300
    edges = spark.createDataFrame([(i, i + 1) for i in range(n)], "src bigint, dst bigint")
    vertices = spark.createDataFrame([(i,) for i in range(n + 1)] + [(10_000,)], "id bigint")
    comps = ID.connected_components(edges, vertices).collect()
    assert {r.component for r in comps if r.id <= n} == {0}
    assert [r.component for r in comps if r.id == 10_000] == [10_000]


def test_text_ids_are_joined_by_their_numbers(spark, monkeypatch):
    kinds = []
    large_star = ID._large_star
    monkeypatch.setattr(ID, "_large_star", lambda edges, hot: kinds.append(dict(edges.dtypes)["a"]) or large_star(edges, hot))
    # "b" is only an end of links, "é" sorts after "z" and "alone" has no link.
    edges = spark.createDataFrame([("z", "b"), ("é", "b"), ("é", "é"), ("B", "C"), (None, "z")], "src string, dst string")
    vertices = spark.createDataFrame([("z",), ("é",), ("B",), ("C",), ("alone",), (None,)], "id string")
    found = {row.id: row.component for row in ID.connected_components(edges, vertices).collect()}
    assert found == {"z": "b", "é": "b", "B": "B", "C": "B", "alone": "alone", None: None}
    assert set(kinds) == {"bigint"}


def test_merged_profile_example(spark):
    log = log_rows(spark, [
        {"sessionid": "1", "imei": "a", "mac": "b", "adplatformproviderid": 1},
        {"sessionid": "2", "mac": "b", "idfa": "c", "adplatformproviderid": 1},
        {"sessionid": "3", "idfa": "c", "adplatformproviderid": 1},
    ])
    rows = with_all_ids(log)
    comps = ID.connected_components(ID.identity_edges(rows), ID.identity_vertices(rows))
    tags = TG.apply_taggers(with_primary_id(log), [TG.single(TG.tag_channel())], ["user_id"])
    profiles = tags.groupBy("user_id", "tag").agg(F.sum("weight").alias("weight"))
    merged = {(r.component, r.tag): r.weight for r in ID.merged_profiles(profiles, comps).collect()}
    assert {c for c, _ in merged} == {"ID: c"}
    assert merged[("ID: c", "CN1")] == 3
    assert sorted(t for (_, t), w in merged.items() if w == 0) == ["ID: c", "IM: a", "MC: b"]


def test_profile_store_replaces_only_written_users(spark, scratch):
    store = DayPartitionedStore(spark, f"{scratch}/store")
    store.create_from(spark.createDataFrame([("old", "2026-06-01", "T,1")], "user_id string, day string, tags string"))
    day = "2026-06-07"
    store.upsert_day(day, spark.createDataFrame([("a", "X,1"), ("b", "Y,1")], "user_id string, tags string"))
    store.upsert_day(day, spark.createDataFrame([("a", "Z,2")], "user_id string, tags string"))
    store.upsert_day(day, spark.createDataFrame([("a", "Z,2")], "user_id string, tags string"))
    got = sorted(tuple(r) for r in store.read().collect())
    assert got == [("a", day, "Z,2"), ("b", day, "Y,1"), ("old", "2026-06-01", "T,1")]


def test_report_lines_use_java_numbers(spark):
    # Java's Double.toString: plain between 10^-3 and 10^7, otherwise mantissa and exponent.
    expected = {3.0: "3.0", 12.85837: "12.85837", 35718000.0: "3.5718E7", 0.0005: "5.0E-4", 0.0: "0.0"}
    report = spark.createDataFrame(
        [("k", 3, 0, 0, 0, 0, 0, 0, v, v) for v in expected],
        "networkmannername string, origin bigint, valid bigint, ad bigint, shower bigint, cli bigint, "
        "joiner bigint, suc bigint, DSPcon double, DSPcos double",
    )
    for r in report_lines(report, "networkmannername").collect():
        fields = r.line.split(",")
        assert fields[:3] == ["k", "3.0", "0.0"]
        assert fields[-1] in expected.values() and fields[-1] == fields[-2]
    got = sorted(r.line.split(",")[-1] for r in report_lines(report, "networkmannername").collect())
    assert got == sorted(expected.values())


def test_dictionary_publish_upserts_and_is_idempotent(spark, scratch):
    from bidscope.sources.lookups import publish_dictionary
    from bidscope.sources.store import VersionedTable

    store = VersionedTable(spark, f"{scratch}/lookup")
    assert store.read() is None
    first = spark.createDataFrame([("a", "A1"), ("b", "B1")], "appid string, appname string")
    store.publish(publish_dictionary(first, store.read()))
    second = spark.createDataFrame([("b", "B2"), ("c", "C2")], "appid string, appname string")
    store.publish(publish_dictionary(second, store.read()))
    once = sorted(tuple(r) for r in store.read().collect())
    assert once == [("a", "A1"), ("b", "B2"), ("c", "C2")]
    store.publish(publish_dictionary(second, store.read()))
    assert sorted(tuple(r) for r in store.read().collect()) == once
    assert len(store.versions()) == 3


def test_area_refresh_reads_its_previous_version(spark, sf001, scratch):
    from bidscope.plans.geo import refresh_area_cache

    root = f"{scratch}/cache"
    first, n1 = refresh_area_cache(spark, sf001, root)
    second, n2 = refresh_area_cache(spark, sf001, root)
    assert n1 == n2
    assert sorted(tuple(r) for r in first.collect()) == sorted(tuple(r) for r in second.collect())


def test_region_counts_json_round_trip(spark, scratch):
    from bidscope.operators.reports import region_counts
    from bidscope.sources.sinks import write_partitioned_json

    log = log_rows(spark, [
        {"provincename": "P", "cityname": "C"},
        {"provincename": "P", "cityname": "C"},
        {"provincename": "", "cityname": "C "},
        {"provincename": "P", "cityname": ""},
    ])
    back = write_partitioned_json(region_counts(log), f"{scratch}/json", ["provincename", "cityname"])
    assert sorted(tuple(r) for r in back.collect()) == [("", "C ", 1), ("P", "", 1), ("P", "C", 2)]


def test_text_files_in_file_order(spark, sf0001, scratch):
    from bidscope.operators.ingest import parse_log as parse
    from bidscope.sources.log import read_raw_log
    from bidscope.sources.lookups import read_lines, read_word_list

    lines = spark.read.parquet(f"{sf0001}/bid_log_lines.parquet")
    lines.orderBy("line_no").select("value").coalesce(1).write.text(f"{scratch}/raw")
    raw = read_raw_log(spark, f"{scratch}/raw")
    assert raw.count() == lines.count()
    assert parse(raw).count() == parse(lines).count()
    ordered = [r.value for r in raw.orderBy("line_no").collect()]
    # A carriage return before the newline is read as part of the line break.
    expected = [r.value.removesuffix("\r") for r in lines.orderBy("line_no").collect()]
    assert ordered == expected

    with open(f"{scratch}/words.txt", "w", encoding="utf-8") as f:
        f.write("abc\nabc \nABC\nabc\n\n")
    words = sorted(r.word for r in read_word_list(spark, f"{scratch}/words.txt").collect())
    assert words == ["", "ABC", "abc", "abc "]
    assert read_lines(spark, f"{scratch}/words.txt").count() == 5


def test_preview_is_ordered_top_n(spark):
    from bidscope.operators.reports import preview

    df = spark.createDataFrame([(str(i),) for i in range(100)], "user_id string")
    assert [r.user_id for r in preview(df, "user_id", 3).collect()] == ["0", "1", "10"]


def test_components_split_hot_vertices(spark):
    # A hub linked to every other vertex, plus a chain, with a tiny hot threshold so the
    # broadcast path for hub vertices is exercised.
    links = [(0, i) for i in range(1, 40)] + [(100 + i, 101 + i) for i in range(20)]
    edges = spark.createDataFrame(links, "src bigint, dst bigint")
    vertices = spark.createDataFrame([(i,) for i in range(40)] + [(100 + i,) for i in range(21)], "id bigint")
    for hot in (3, 1_000_000):
        comps = {r.id: r.component for r in ID.connected_components(edges, vertices, hot_degree=hot).collect()}
        assert {comps[i] for i in range(40)} == {0}
        assert {comps[100 + i] for i in range(21)} == {100}


def test_day_labels_may_hold_any_text(spark, scratch):
    store = DayPartitionedStore(spark, f"{scratch}/labels")
    labels = ["week:23", "50%", "D=1", "2026/06/07", "a b", "[x]*?"]
    store.create_from(spark.createDataFrame([("u", day, "OLD,1") for day in labels], "user_id string, day string, tags string"))
    for day in labels:
        store.upsert_day(day, spark.createDataFrame([("u", "NEW,1")], "user_id string, tags string"))
    assert sorted(tuple(row) for row in store.read().collect()) == sorted(("u", day, "NEW,1") for day in labels)


def test_an_unfinished_write_leaves_the_old_day_readable(spark, scratch, monkeypatch):
    from bidscope.sources import store as module

    store = DayPartitionedStore(spark, f"{scratch}/unfinished")
    store.create_from(spark.createDataFrame([("u", "d", "OLD,1")], "user_id string, day string, tags string"))

    def fail(*_):
        raise OSError("stopped before the switch")

    monkeypatch.setattr(module, "_rename", fail)
    with pytest.raises(OSError):
        store.upsert_day("d", spark.createDataFrame([("u", "NEW,1")], "user_id string, tags string"))
    assert [tuple(row) for row in store.read().collect()] == [("u", "d", "OLD,1")]


def test_amounts_keep_their_digits_and_large_prices_count(spark):
    from bidscope.operators.funnel import metric_aggregates

    def spend(*prices):
        row = {"requestmode": 2, "processnode": 0, "iseffective": 1, "isbilling": 1, "isbid": 1, "iswin": 1, "adorderid": 1, "adpayment": 0.0}
        log = spark.createDataFrame([row | {"winprice": price} for price in prices])
        return log.agg(*metric_aggregates("sql")).first()["DSPcon"]

    assert str(spend(468000.5, 990.6)) == "468.9911"
    assert spend(1e19) == 1e16
    assert spend(float("nan"), float("inf"), 2500.0) == 2.5


def test_missing_device_ids_are_one_report_group(spark):
    from bidscope.operators.funnel import funnel

    row = {"requestmode": 1, "processnode": 1, "iseffective": 0, "isbilling": 0, "isbid": 0, "iswin": 0, "adorderid": 0, "adpayment": 0.0, "winprice": 0.0}
    log = spark.createDataFrame([row | {"mac": mac} for mac in (None, "", "m")])
    assert {r.mac: r.origin for r in funnel(log, ["mac"]).collect()} == {"": 2, "m": 1}


def test_profiles_count_every_kind_of_tag(spark):
    one = {"imei": "x", "adspacetype": 3, "adspacetypename": " ", "appname": "App", "adplatformproviderid": 9, "client": 2,
           "networkmannername": "3G", "ispname": "联通", "provincename": "P", "cityname": "C", "keywords": "kw1|no1|kw1|kw"}
    rows = with_primary_id(log_rows(spark, [one, one | {"keywords": "kw1", "appname": ""}])).withColumn("cell", F.lit("wx4eqxyq"))
    words = spark.createDataFrame([("kw1",), ("kw",)], "word string")
    cells = spark.createDataFrame([("wx4eqxyq", "A,,B,A"), ("other", "Z")], "geohash string, areas string")
    expected = {
        "LC03": 2, "APPApp": 1, "CN9": 2, "D00010002": 2, "D00020003": 2, "D00030002": 2, "ZPP": 2, "ZCC": 2, "Kkw1": 3, "A": 4, "B": 2,
    }
    # With a proven bound the lookups are broadcast, without one they are shuffled.
    for bound in (2, None):
        tags = TG.counted_tags(rows, words, cells, bound, bound).groupBy("tag").agg(F.sum("weight").alias("weight")).collect()
        assert {row.tag: row.weight for row in tags} == expected
        again = TG.counted_tags(rows.withColumn("cell", F.lit(None).cast("string")), words.union(words), cells, bound, bound).collect()
        assert {row.tag: row.weight for row in again if row.tag in ("Kkw1", "A", "B")} == {"Kkw1": 3}
    by_row = TG.tag_rows(rows, ["user_id"], words).groupBy("tag").count().collect()
    assert {row.tag: row["count"] for row in by_row} == {tag: weight for tag, weight in expected.items() if tag not in "AB"}
