"""Aircraft and airports that lie near each other, and the routes between them, with expected rows written by hand."""

import math
import random

import pytest

from flightlake import schemas
from flightlake.operators import flights as FL
from flightlake.operators import routes as R
from flightlake.operators.nearby import nearest_place
from flightlake.operators.separation import separation_losses

MIDNIGHT = 1709596800  # 2024-03-05 00:00 UTC
KM = 180 / math.pi / 6371  # degrees of latitude in a kilometre


def _contacts(spark, rows):
    """rows: (icao24, last_contact, latitude, longitude, baro_altitude, on_ground)."""
    return spark.createDataFrame(rows, "icao24 string, last_contact long, latitude double, longitude double, baro_altitude double, on_ground boolean")


def test_conflicts_across_every_seam(spark):
    rows = [
        # 8 km apart over the antimeridian, before and after midnight
        ("aa", MIDNIGHT - 5, 0.0, 180.0 - 4 * KM, 9000.0, False),
        ("BB", MIDNIGHT + 5, 0.0, -180.0 + 4 * KM, 9100.0, False),
        # on either side of the north pole, 6 km apart, seen twice
        ("cc", 1000, 90 - 3 * KM, 10.0, 500.0, False),
        ("dd", 1000, 90 - 3 * KM, -170.0, 500.0, False),
        ("dd", 1010, 90 - 2 * KM, -170.0, 500.0, False),
        # too late, too high, too far, on the ground, without altitude, out of range, and itself in other letters
        ("ee", 1021, 90 - 2 * KM, -170.0, 500.0, False),
        ("ff", 1000, 90 - 3 * KM, 10.0, 805.0, False),
        ("gg", 1000, 90 - 13 * KM, 10.0, 500.0, False),
        ("hh", 1000, 90 - 3 * KM, 10.0, 500.0, True),
        ("ii", 1000, 90 - 3 * KM, 10.0, float("nan"), False),
        ("jj", 1000, 90.5, 10.0, 500.0, False),
        ("CC", 1001, 90 - 3 * KM, 10.0, 500.0, False),
    ]
    got = {(r.icao_a, r.icao_b): (r.conflicts, r.first_contact, round(r.min_distance_m)) for r in separation_losses(_contacts(spark, rows)).collect()}
    assert got == {("aa", "bb"): (1, MIDNIGHT - 5, 8000), ("cc", "dd"): (4, 1000, 5000)}


def _km(a, b) -> float:
    (lat1, lon1), (lat2, lon2) = ((math.radians(x) for x in p) for p in (a, b))
    across = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, across)))


def test_conflicts_equal_brute_force(spark):
    rng = random.Random(1)
    rows = []
    for k in range(300):
        lat, lon = rng.choice([(89.95, 0.0), (0.0, 179.95), (-60.0, 20.0)])
        rows.append((f"x{k % 40:02d}", 1000 + k // 4, min(90.0, lat + rng.uniform(-0.2, 0.2)), lon + rng.uniform(-0.04, 0.04) * (1 if lat < 89 else 4000), rng.uniform(0, 1500), False))
    want: dict = {}
    for a in rows:
        for b in rows:
            if a[0] < b[0] and abs(a[1] - b[1]) <= 10 and abs(a[4] - b[4]) < 304.8 and _km(a[2:4], b[2:4]) < 9.26:
                n, first, near = want.get((a[0], b[0]), (0, 9999, 9e9))
                want[a[0], b[0]] = (n + 1, min(first, a[1], b[1]), min(near, 1000 * _km(a[2:4], b[2:4])))
    found = separation_losses(_contacts(spark, rows))
    got = {(r.icao_a, r.icao_b): (r.conflicts, r.first_contact, pytest.approx(r.min_distance_m, abs=0.01)) for r in found.collect()}
    assert len(want) > 50 and want == got
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_nearest_place_and_its_limits(spark):
    places = spark.createDataFrame([("B", 0.0, 0.1), ("A", 0.0, -0.1), ("P", 89.9, 0.0), ("X", 95.0, 0.0), ("N", None, 0.0)], "airport_id string, latitude double, longitude double")
    points = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.01), (3, 89.9, 180.0), (4, 0.0, 1.0), (5, None, 0.0), (1, 0.0, 0.0)], "k int, latitude double, longitude double")
    # equally near goes to the lesser id; P is over the pole; 99 km is too far
    assert sorted((r.k, r.airport_id) for r in nearest_place(points, places, 50.0).collect()) == [(1, "A"), (1, "A"), (2, "B"), (3, "P"), (4, None), (5, None)]


AIRPORTS = [("AAA", " A ", 0.0, 0.0), ("BBB", "B", 0.0, 1.0), ("CCC", "C", 0.0, 3.0), ("DDD", "D", 1.0, 3.0), ("OUT", "far off", 95.0, 0.0)]
DEGREE = math.pi * 6371 / 180


def _routes(spark, rows):
    return spark.createDataFrame([(k + 1, *r) for k, r in enumerate(rows)], "id long, airline string, source string, destination string, equipment string")


def test_catalogue_keeps_order_repeats_and_unknown_ids(spark):
    routes = [("XX", "AAA", "BBB", "738 ??? 738  320"), ("XX", "AAA", "BBB", "738 ??? 738  320"), ("\\N", "aaa", "CCC", ""), ("", "OUT", "AAA", "??? "), ("XX", "CCC", "CCC", "320")]
    names = lambda rows: spark.createDataFrame(rows, schemas.AIRLINE)
    out = R.route_catalogue(_routes(spark, routes), names([("XX", " X air"), ("", "no id")]), spark.createDataFrame(AIRPORTS, schemas.AIRPORT), names([("738", "Boeing"), ("320", "Airbus")]))
    got = [tuple(r)[1:] for r in out.orderBy("id").collect()]
    row = ("XX", " X air", "AAA", " A ", "BBB", "B", pytest.approx(DEGREE), ["Boeing", None, "Boeing", "Airbus"])
    assert got == [
        row,
        row,
        ("\\N", None, "aaa", None, "CCC", "C", None, []),
        ("", "no id", "OUT", "far off", "AAA", " A ", None, [None]),
        ("XX", " X air", "CCC", "C", "CCC", "C", 0.0, ["Airbus"]),
    ]


def test_flights_are_matched_to_routes_by_their_ends(spark):
    airports = spark.createDataFrame(AIRPORTS, schemas.AIRPORT)
    routes = _routes(spark, [("XX", "AAA", "BBB", ""), ("XX", "AAA", "BBB", ""), ("YY", "BBB", "AAA", "")])
    # made-up flights: start, end, airline
    flights = [(0.1, 0.0, 0.1, 1.0, "XX"), (0.0, 0.0, 0.0, 1.1, "XX"), (0.0, 0.0, 0.0, 1.0, None), (0.0, 1.0, 0.0, 0.0, "XX"), (0.0, 0.0, 0.0, 3.0, "XX"), (9.0, 9.0, 0.0, 1.0, "XX")]
    df = spark.createDataFrame(flights, "start_latitude double, start_longitude double, end_latitude double, end_longitude double, airline string")
    got = sorted(map(tuple, R.route_observations(df, airports, routes).collect()), key=str)
    assert got == [("AAA", "BBB", "XX", 2, True), ("AAA", "BBB", None, 1, False), ("BBB", "AAA", "XX", 1, False)]


def test_reachable_airports_take_the_fewest_flights(spark):
    airports = spark.createDataFrame(AIRPORTS + [("EEE", "E", 5.0, 5.0)], schemas.AIRPORT)
    # DDD takes two flights by way of BBB or CCC; EEE only leads away, OUT has no place, names count as written
    legs = [("XX", "AAA", "BBB", ""), ("XX", "AAA", "CCC", ""), ("XX", "BBB", "DDD", ""), ("XX", "CCC", "DDD", ""), ("XX", "DDD", "AAA", ""), ("XX", "EEE", "AAA", ""), ("XX", "AAA", "OUT", ""), ("XX", "AAA", "eee", ""), ("XX", "BBB", "BBB", "")]
    got = {r.airport_id: (r.flights, round(r.distance_km, 3)) for r in R.reachable_airports(_routes(spark, legs), airports, "AAA").collect()}
    by_b, by_c = DEGREE + _km((0, 1), (1, 3)), 4 * DEGREE
    assert got == {"AAA": (0, 0.0), "BBB": (1, round(DEGREE, 3)), "CCC": (1, round(3 * DEGREE, 3)), "DDD": (2, round(min(by_b, by_c), 3))}
    assert R.reachable_airports(_routes(spark, legs), airports, "nowhere").count() == 0


def test_long_chains_have_no_limit(spark):
    places = spark.createDataFrame([(f"P{k:02d}", "", 0.0, float(k)) for k in range(12)], schemas.AIRPORT)
    legs = _routes(spark, [("XX", f"P{k:02d}", f"P{k + 1:02d}", "") for k in range(11)])
    assert {r.airport_id: r.flights for r in R.reachable_airports(legs, places, "P00").collect()} == {f"P{k:02d}": k for k in range(12)}


def test_runs_break_at_gaps_and_changes_also_on_the_hour(spark):
    t0 = 3600 * 1000
    # the second flight begins on the hour, the third after a long gap; the aircraft is tagged late
    rows = [("a", t0 - 1300, None), ("a", t0, None), ("a", t0 + 1200, "XX"), ("a", t0 + 3599, "YY"), ("a", t0 + 4000, "YY"), ("b", t0, None)]
    df = spark.createDataFrame([(i, t, "C", al, 1.0, float(t), 5.0) for i, t, al in rows], "icao string, last_contact long, callsign string, airline string, latitude double, longitude double, baro_altitude double")
    got = sorted((r.icao, r.segment, r.first_contact - t0, r.last_contact - t0, r.contacts, r.airline, r.known_airline) for r in FL.flight_segments(df).collect())
    assert got == [("a", 1, -1300, -1300, 1, None, None), ("a", 2, 0, 1200, 2, None, "XX"), ("a", 3, 3599, 4000, 2, "YY", "YY"), ("b", 1, 0, 0, 1, None, None)]
