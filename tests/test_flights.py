"""Flights on the minute and stops on the ground, with expected rows written by hand."""

from flightlake.operators.flights import minute_positions, turnarounds

HOUR = 1709596800  # 2024-03-05 00:00 UTC


def test_minutes_over_hours_seams_and_gaps(spark):
    rows = [
        # over the antimeridian and over midnight; the last contact lies on a minute
        ("aa", HOUR - 30, "ONE ", 0.0, 179.0, 1000.0),
        ("aa", HOUR + 30, None, 0.0, -179.0, 2000.0),
        ("aa", HOUR + 60, "TWO", 1.0, -179.0, None),
        # too long a gap, then a flight that spans no minute
        ("aa", HOUR + 1261, "X", 1.0, 1.0, 1.0),
        ("aa", HOUR + 1290, "X", 1.0, 1.0, 1.0),
        # over the pole; the same letters in another case are another aircraft
        ("AA", HOUR + 90, "P", 80.0, 0.0, 5.0),
        ("AA", HOUR + 150, "P", 80.0, 180.0, None),
        # a gap of just 1200 seconds into the next hour, without moving
        ("bb", HOUR + 3599, "", 5.0, 5.0, 0.0),
        ("bb", HOUR + 4799, "", 5.0, 5.0, 1200.0),
    ]
    df = spark.createDataFrame(rows, "icao string, last_contact long, callsign string, latitude double, longitude double, baro_altitude double")
    got = {}
    for r in minute_positions(df).selectExpr("*", "unix_seconds(minute_at) as at").collect():
        got[r.icao, r["at"] - HOUR] = (r.callsign, round(r.latitude, 6), round(abs(r.longitude), 6), r.baro_altitude)
    assert {k: v for k, v in got.items() if k[0] == "aa"} == {("aa", 0): ("ONE ", 0.0, 180.0, 1500.0), ("aa", 60): ("TWO", 1.0, 179.0, None)}
    assert got["AA", 120][:2] == ("P", 90.0) and got["AA", 120][3] is None
    still = {k[1]: v for k, v in got.items() if k[0] == "bb"}
    assert sorted(still) == list(range(3600, 4800, 60))
    assert all(v[:3] == ("", 5.0, 5.0) and abs(v[3] - (at - 3599)) < 1e-6 for at, v in still.items())
    assert minute_positions(df.limit(0)).count() == 0


def test_stops_with_the_callsigns_around_them(spark):
    rows = [
        ("aa", 10, "IN1", False, 0.0, 0.0),
        ("aa", 20, "IN2 ", False, 0.0, 0.0),
        ("aa", 30, "", False, 0.0, 0.0),
        ("aa", 40, "G", True, 0.01, 0.0),
        ("aa", 99_000, "G", True, 0.0, 0.01),  # a day later, still there
        ("aa", 99_010, "G", True, 5.0, 5.0),  # at no airport
        ("aa", 99_020, None, False, 5.0, 5.0),
        ("aa", 99_030, "OUT", False, 5.0, 5.0),
        ("aa", 99_040, "G", True, 0.0, 0.0),
        ("AA", 50, None, True, 1.0, 0.0),  # as near to B as to C
    ]
    contacts = spark.createDataFrame(rows, "icao24 string, last_contact long, callsign string, on_ground boolean, latitude double, longitude double")
    airports = spark.createDataFrame([("A", 0.0, 0.0), ("C", 1.0, 0.05), ("B", 1.0, -0.05), ("D", None, 0.0)], "airport_id string, latitude double, longitude double")
    assert {tuple(r) for r in turnarounds(contacts, airports).collect()} == {
        ("aa", "A", 40, 99_000, "IN2 ", None),
        ("aa", None, 99_010, 99_010, None, "OUT"),
        ("aa", "A", 99_040, 99_040, "OUT", None),
        ("AA", "B", 50, 50, None, None),
    }
    assert turnarounds(contacts.limit(0), airports).count() == 0
