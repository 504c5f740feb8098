"""Nearest known cells and click rings, against plain searches over small made-up inputs."""

import math
import random

from bidscope.functions.geohash import ALPHABET, with_geohash
from bidscope.operators.nearest import nearest_cells, nearest_known_areas
from bidscope.operators.rings import click_rings, dense_cores
from bidscope.sources.tables import stored
from tests.test_edge_cases import log_rows


def _centre(cell):
    sides = [[-180.0, 180.0], [-90.0, 90.0]]
    for place, bit in enumerate("".join(f"{ALPHABET.index(c):05b}" for c in cell)):
        side = sides[place % 2]
        side[bit == "0"] = sum(side) / 2
    return [sum(side) / 2 for side in sides]


def _metres(one, other):
    (a, b), (c, d) = ([math.radians(x) for x in _centre(cell)] for cell in (one, other))
    half = math.sin((d - b) / 2) ** 2 + math.cos(b) * math.cos(d) * math.sin((c - a) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(half)) + 0.5)


def _cells(spark, points):
    made = with_geohash(spark.createDataFrame(points, "long double, lat double"), "long", "lat")
    return made.select("geohash").distinct()


def test_nearest_cells_match_a_search_of_all(spark):
    source = random.Random(3)
    crowded = [(source.gauss(116.4, 0.01), source.gauss(39.9, 0.01)) for _ in range(150)]
    anywhere = [(source.uniform(-180, 180), source.uniform(-90, 90)) for _ in range(60)]
    known = _cells(spark, crowded + anywhere[:30])
    cells = _cells(spark, [(x + 0.001, y) for x, y in crowded[:80]] + anywhere[30:] + [(179.999, 10.0), (-179.999, -89.99), (0.0, 90.0)])
    places = [row.geohash for row in known.collect()]
    for bound in (None, len(places)):
        found = {row.geohash: (row.distance_m, row.near_geohash) for row in nearest_cells(cells, known, bound).collect()}
        assert found == {row.geohash: min((_metres(row.geohash, place), place) for place in places) for row in cells.collect()}


def test_distance_to_a_part_of_the_map_is_kept_for_the_second_look(spark):
    cells, known = _cells(spark, [(116.4, 39.9)]), _cells(spark, [(116.5, 39.8), (100.0, 20.0)])
    plan = nearest_cells(cells, known, 2)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if " Filter " in line or "- Filter " in line]
    assert any("to_box" in line for line in filters)
    assert not any("ATAN2" in line for line in filters)


def test_odd_cache_entries_are_no_known_cells(spark):
    visited = spark.createDataFrame([("wx4g0000",), ("wx4g0000",), ("wx4g0001",)], "geohash string")
    odd = [("wx4g0002", ""), ("wx4g0003", ",,"), ("wx4", "Near"), ("wx4g000a", "Not a cell"), ("", "None")]

    def found(entries):
        return sorted(map(tuple, nearest_known_areas(visited, spark.createDataFrame(entries, "geohash string, areas string")).collect()))

    assert found(odd) == [("wx4g0000", None, None, []), ("wx4g0001", None, None, [])]
    assert found([*odd, ("wx4g0001", " A,,B")]) == [("wx4g0000", "wx4g0001", _metres("wx4g0000", "wx4g0001"), [" A", "B"])]


def _cores(partners):
    """Core of each member, by taking away the member with the fewest partners left."""
    left, cores, level = {one: set(others) for one, others in partners.items()}, {}, 0
    while left:
        one = min(left, key=lambda member: len(left[member]))
        level = max(level, len(left[one]))
        cores[one] = level
        for other in left.pop(one):
            left[other].discard(one)
    return cores


def test_rings_match_peeling_member_by_member(spark):
    source = random.Random(5)
    # Made-up visits: a dense group, a sparse one and a long chain.
    pairs = [(f"{source.randrange(8)}", f"10.0.0.{source.randrange(8)}") for _ in range(60)]
    pairs += [(f"s{source.randrange(40)}", f"10.0.1.{source.randrange(40)}") for _ in range(70)]
    pairs += [(f"c{n}", f"10.0.2.{n + step}") for n in range(12) for step in (0, 1)]
    rows = [{"imei": user, "ip": ip, "requestmode": source.choice([2, 3]), "iseffective": 1} for user, ip in pairs]
    rows += [{"imei": "blank", "ip": " "}, {"imei": " ", "ip": "10.0.0.1"}]
    partners = {}
    for user, ip in pairs:
        partners.setdefault(("user", f"IM: {user}"), set()).add(("ip", ip))
        partners.setdefault(("ip", ip), set()).add(("user", f"IM: {user}"))
    cores = _cores(partners)
    rings = {}
    for start in sorted((one for one in cores if cores[one] > 1 and one[0] == "user"), key=lambda one: one[1]):
        ahead = [start] if start not in rings else []
        while ahead:
            one = ahead.pop()
            if one not in rings:
                rings[one] = start[1]
                ahead += [other for other in partners[one] if cores[other] > 1]
    found = {(row.kind, row.member): row for row in click_rings(log_rows(spark, rows)).collect()}
    assert {one: (row.links, row.core, row.ring) for one, row in found.items()} == {
        one: (len(partners[one]), cores[one], rings.get(one)) for one in partners
    }
    clicks = sum(row["requestmode"] == 3 for row in rows[: len(pairs)])
    assert sum(row.clicks for (kind, _), row in found.items() if kind == "ip") == clicks


def test_only_members_whose_core_fell_tell_their_partners(spark, monkeypatch):
    told = []
    monkeypatch.setattr("bidscope.operators.rings.bounded_broadcast", lambda rows, bound: told.append(bound) or rows)
    # A full group of 6 users and 6 addresses, a chain that comes apart from its ends and a star.
    pairs = [(user, 100 + ip) for user in range(6) for ip in range(6)] + [(n, n + 1) for n in range(200, 208)] + [(300, 301), (300, 302)]
    links = stored(spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "id bigint, partner bigint"), "links")
    assert {row.id: row.core for row in dense_cores(links).collect()} == dict.fromkeys([*range(6), *range(100, 106)], 6)
    assert told == [24, 3, 2, 2, 1]


def test_an_empty_log_has_no_rings(spark):
    assert click_rings(log_rows(spark, [{"imei": "1"}])).collect() == []
