"""Cleaning, tagging, area filter and keep-last on small invented feeds."""

import math

from flightlake import schemas
from flightlake.operators import vectors as V

NAN = float("nan")


def _feed(spark, rows):
    """rows: (feed_file, feed_pos, icao24, callsign, last_contact, lon, lat, baro, vrate)."""
    full = [
        (f, p, icao, cs, "X", lc - 1, lc, lon, lat, baro, False, 10.0, 90.0, vr, None, baro, "0042", False, 0)
        for f, p, icao, cs, lc, lon, lat, baro, vr in rows
    ]
    return spark.createDataFrame(full, schemas.STATE_VECTORS)


def _airlines(spark, ids):
    return spark.createDataFrame([(i, f"name {i}", "airlines.dat", n + 2) for n, i in enumerate(ids)], schemas.AIRLINE_LIST)


def test_tag_airline_prefix_rules(spark):
    # invented callsigns and codes covering every branch of the prefix rule
    calls = ["SKP123  ", "SKQ9", "DLH499", "AB", "A", "", None, "aal1", " AA1", "ZZZ", "SK"]
    feed = _feed(spark, [("f", i, "a", c, 10, 1.0, 1.0, 1.0, 1.0) for i, c in enumerate(calls)])
    airlines = _airlines(spark, ["SK", "SKP", "DL", "AB", "A", "", "AA", "SK", "LONGCODE"])
    got = {r.feed_pos: r.airline for r in V.tag_airline(feed, airlines).collect()}
    assert [got[i] for i in range(len(calls))] == ["SKP", "SK", "DL", "AB", "A", None, None, None, None, None, "SK"]


def test_match_classes_and_row_count(spark):
    feed = _feed(spark, [("f", 0, "a", "SKP1", 1, 1.0, 1.0, 1.0, 1.0), ("f", 1, "b", "SKX1", 1, 1.0, 1.0, 1.0, 1.0), ("f", 2, "b", "QQ", 1, NAN, 1.0, 1.0, 1.0), ("f", 3, "c", None, 1, 1.0, 1.0, 1.0, 1.0)])
    report = {r.match: (r.vectors, r.aircraft) for r in V.airline_match_report(feed, _airlines(spark, ["SK", "SKP"])).collect()}
    assert report == {"three": (1, 1), "two": (1, 1), "none": (1, 1)}


def test_transform_drops_unpositioned_and_nulls_nan(spark):
    feed = _feed(spark, [
        ("f", 0, "a", "SK1", 1, 1.0, 2.0, NAN, NAN),
        ("f", 1, "a", "SK1", 1, None, 2.0, 1.0, 1.0),
        ("f", 2, "a", "SK1", 1, 1.0, NAN, 1.0, 1.0),
        ("f", 3, "a", "SK1", 1, 0.0, 0.0, 1.0, 1.0),
        ("f", 4, "a", "SK1", 1, 200.0, 95.0, 1.0, 1.0),
    ])
    out = V.transform_vectors(feed, _airlines(spark, ["SK"])).orderBy("feed_pos").collect()
    assert [r.feed_pos for r in out] == [0, 3, 4]
    assert out[0].baro_altitude is None and out[0].vertical_rate is None and out[0].airline == "SK"
    assert list(out[0].asDict()) == ["feed_file", "feed_pos", *schemas.CLEANED_NAMES]


def test_filter_in_area_edges_and_open_bounds(spark):
    feed = _feed(spark, [("f", i, "a", "X", 1, lon, lat, 1.0, 1.0) for i, (lon, lat) in enumerate([(0.0, 0.0), (1.0, 1.0), (1.0000001, 0.5), (NAN, 0.5), (None, 0.5)])])
    assert sorted(r.feed_pos for r in V.filter_in_area(feed, 0.0, 1.0, 0.0, 1.0).collect()) == [0, 1]
    assert V.filter_in_area(feed, None, None, None, None).count() == 5


def test_keep_last_takes_whole_latest_row_even_with_nulls(spark):
    feed = _feed(spark, [
        ("f1", 5, "a", "OLD", 7, 1.0, 1.0, 100.0, 1.0),
        ("f2", 0, "a", None, 7, 1.0, 1.0, None, 1.0),
        ("f1", 9, "A", "UP", 7, 1.0, 1.0, 1.0, 1.0),
    ])
    got = {(r.icao24, r.last_contact): (r.feed_file, r.callsign, r.baro_altitude) for r in V.keep_last_vectors(feed).collect()}
    assert got == {("a", 7): ("f2", None, None), ("A", 7): ("f1", "UP", 1.0)}


def test_current_positions_latest_contact_then_feed_order(spark):
    feed = _feed(spark, [("f1", 0, "a", "A1", 9, 1.0, 1.0, 1.0, 1.0), ("f2", 0, "a", "A2", 5, 1.0, 1.0, 1.0, 1.0), ("f0", 3, "a", "A3", 9, 1.0, 1.0, 1.0, 1.0)])
    cleaned = V.transform_vectors(feed, _airlines(spark, []))
    (r,) = V.current_positions(cleaned).collect()
    assert (r.callsign, r.last_contact) == ("A1", 9)


def test_results_do_not_depend_on_partitioning(spark):
    feed = _feed(spark, [(f"f{i % 5}", i, f"k{i % 13}", f"SK{i}", i % 17, 1.0 * (i % 3), 2.0, 1.0, 1.0) for i in range(400)])
    airlines = _airlines(spark, ["SK"])
    base = sorted(map(tuple, V.keep_last_vectors(V.transform_vectors(feed, airlines), keys=("icao", "last_contact")).collect()))
    for n in (1, 7):
        again = sorted(map(tuple, V.keep_last_vectors(V.transform_vectors(feed.repartition(n), airlines), keys=("icao", "last_contact")).collect()))
        assert again == base


def test_vector_corrections_counts_distinct_content(spark):
    feed = _feed(spark, [("f1", 0, "a", "X", 1, 1.0, 1.0, NAN, 1.0), ("f2", 0, "a", "X", 1, 1.0, 1.0, NAN, 1.0), ("f3", 0, "a", "Y", 1, 1.0, 1.0, NAN, 1.0), ("f1", 1, "b", "X", 1, 1.0, 1.0, 1.0, 1.0), ("f2", 1, "b", "X", 1, 1.0, 1.0, 1.0, 1.0)])
    (r,) = V.vector_corrections(feed).collect()
    assert (r.icao24, r.versions, r.arrivals, r.first_file, r.last_file) == ("a", 2, 3, "f1", "f3")


def test_quarantine_reasons(spark):
    feed = _feed(spark, [("f", i, "a", "X", 1, lon, lat, 1.0, 1.0) for i, (lon, lat) in enumerate([(None, 1.0), (1.0, NAN), (200.0, 95.0), (181.0, 90.0), (-180.0, -90.0), (0.0, 0.0)])])
    got = {r.feed_pos: r.reason for r in V.quarantine_vectors(feed).collect()}
    assert got == {0: "no_position", 1: "no_position", 2: "bad_latitude", 3: "bad_longitude"}
    assert math.isnan([r for r in V.quarantine_vectors(feed).collect() if r.feed_pos == 1][0].latitude)


def test_transform_has_no_python_and_no_vector_shuffle(spark):
    from flightlake.plans import jobs
    from tests.helpers import data_dir

    plan = jobs.transform_vectors(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # the only exchanges build the small airline index; nothing above the vector scan shuffles
    above, scans = [], 0
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [(d, node) for d, node in above if d < depth] + [(depth, line)]
        if "state_vectors" in line:
            scans += 1
            assert not any("Exchange" in node for _, node in above)
    assert scans and "Exchange" in plan


def test_area_filter_reaches_the_scan(spark):
    from flightlake.plans import jobs
    from tests.helpers import data_dir

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = jobs.filter_in_area(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(latitude,37.152942091)" in plan and "LessThanOrEqual(longitude,-75.134742429)" in plan


def test_flight_segments_split_at_gaps_across_hours(spark):
    from flightlake.operators.flights import flight_segments

    # invented contacts of one aircraft: a flight crossing an hour boundary, a gap, then a second flight
    times = [3500, 3590, 3700, 4000, 4000 + 1200, 4000 + 2401, 4000 + 2410, 90000]
    pts = spark.createDataFrame(
        [("a", t, f"C{i}", None, 1.0 * i, 2.0, 100.0 * i) for i, t in enumerate(times)] + [("b", 3600, None, None, 0.0, 0.0, None)],
        "icao string, last_contact long, callsign string, airline string, latitude double, longitude double, baro_altitude double",
    )
    got = sorted((r.icao, r.segment, r.first_contact, r.last_contact, r.contacts, r.callsign) for r in flight_segments(pts).collect())
    assert got == [
        ("a", 1, 3500, 5200, 5, "C0"),
        ("a", 2, 6401, 6410, 2, "C5"),
        ("a", 3, 90000, 90000, 1, "C7"),
        ("b", 1, 3600, 3600, 1, None),
    ]


def test_hot_aircraft_holding_a_third_of_rows(spark):
    from pyspark.sql import functions as F

    from flightlake.operators.ordering import keep_last

    # invented feed: aircraft "hot" holds a third of 3,000 rows, with repeated contact seconds
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.format_string("k%04d", F.col("id"))).alias("icao"),
        (F.col("id") % 500).alias("last_contact"),
        F.format_string("f%02d", F.col("id") % 7).alias("feed_file"),
        F.col("id").cast("int").alias("feed_pos"),
    )
    got = sorted(map(tuple, keep_last(rows.repartition(8), ["icao", "last_contact"], ["feed_file", "feed_pos"]).collect()))
    brute = {}
    for r in rows.collect():
        k = (r.icao, r.last_contact)
        if k not in brute or (r.feed_file, r.feed_pos) > (brute[k].feed_file, brute[k].feed_pos):
            brute[k] = r
    assert got == sorted(map(tuple, brute.values()))
    plan = keep_last(rows, ["icao"], ["last_contact"])._jdf.queryExecution().executedPlan().toString()
    # the partial limit runs before the exchange, so a hot key is at most one row per map task
    before_exchange = plan.split("Exchange", 1)[1]
    assert "WindowGroupLimit" in before_exchange
