"""Captures: landing, latest per box, replay decisions, duplicates, box checks and fetching."""

import datetime as dt
import json

from flightlake import schemas
from flightlake.operators import captures as C

T0 = dt.datetime(2024, 3, 1, 0, 0)
BOX = (37.15294209056667, 40.75094679823332, -79.76136868215879, -75.13474242904122)
# an invented vector of 17 values
V = '["abc123","AA1     ","X",1,2,{lon},{lat},1000,false,1.5,2.0,null,null,0,"0042",false,0]'


def _snaps(spark, rows):
    return spark.createDataFrame([(sid, T0 + dt.timedelta(hours=i), *b, p) for i, (sid, b, p) in enumerate(rows)], schemas.SNAPSHOTS)


def test_latest_capture_per_rounded_box_and_world(spark):
    noisy = tuple(b + 1e-12 for b in BOX)
    snaps = _snaps(spark, [("s1", BOX, "[]"), ("s2", noisy, "not json"), ("s0", BOX, "null"), ("w1", (None,) * 4, "[]"), ("w2", (None,) * 4, "[]")])
    got = {(r.lamin is None): (r.snapshot_id, r.captures) for r in C.latest_captures(snaps).collect()}
    assert got == {False: ("s2", 3), True: ("w2", 2)}


def test_resolve_hits_and_misses(spark):
    snaps = _snaps(spark, [("s1", BOX, "[]"), ("s2", BOX, "[]")])
    areas = spark.createDataFrame([(1, *BOX), (2, 0.0, 1.0, 0.0, 1.0), (3, *BOX)], "site_id long, lat_min double, lat_max double, lon_min double, lon_max double")
    got = {r.site_id: (r.hit, r.snapshot_id) for r in C.resolve_snapshots(areas, snaps).collect()}
    assert got == {1: (True, "s2"), 2: (False, None), 3: (True, "s2")}


def test_duplicates_need_same_box_and_same_bytes(spark):
    p = "[" + V.format(lon=-77, lat=38) + "]"
    snaps = _snaps(spark, [("a", BOX, p), ("b", BOX, p), ("c", BOX, p + " "), ("d", (None,) * 4, p), ("e", (None,) * 4, p), ("f", BOX, p)])
    got = {r.snapshot_id: r.original_id for r in C.duplicate_snapshots(snaps).collect()}
    assert got == {"b": "a", "f": "a", "e": "d"}


def test_capture_box_check_counts(spark):
    inside, outside = V.format(lon=-77, lat=38.5), V.format(lon=-70, lat=38.5)
    nopos = V.format(lon="null", lat=38.5)
    snaps = _snaps(spark, [("s", BOX, f"[{inside},{outside},{nopos}]"), ("n", BOX, "null"), ("bad", BOX, "[[1]]"), ("w", (None,) * 4, "[]")])
    got = {r.snapshot_id: (r.vectors, r.unpositioned, r.outside) for r in C.capture_box_check(snaps).collect()}
    assert got == {"s": (3, 1, 1), "n": (0, 0, 0)}


def test_write_captures_skips_landed_ids(spark, tmp):
    snaps = _snaps(spark, [("s1", BOX, "[]"), ("s2", (None,) * 4, "[]")])
    C.write_captures(snaps, f"{tmp}/cap")
    table = C.write_captures(snaps, f"{tmp}/cap")
    rows = {r.snapshot_id: r.lamin for r in table.collect()}
    assert rows == {"s1": 37.152942091, "s2": None}


class FakeService:
    """In-process stand-in for the remote service: answers each request with one invented vector at the box centre."""

    def __call__(self, params):
        if params is None:
            return json.dumps({"time": 1, "states": None})
        lat = (params["lamin"] + params["lamax"]) / 2
        lon = (params["lomin"] + params["lomax"]) / 2
        return json.dumps({"time": 1, "states": [json.loads(V.format(lon=lon, lat=lat))]})


class FailingService:
    """Stand-in service that must not be called."""

    def __call__(self, params):
        raise AssertionError(f"unexpected fetch {params}")


def test_snapshots_for_areas_replays_hits_and_lands_misses(spark, tmp):
    other = (10.0, 11.0, 20.0, 21.0)
    C.write_captures(_snaps(spark, [("landing/2024-03-01/capture-a.json", BOX, "[" + V.format(lon=-77, lat=38) + "]")]), f"{tmp}/cap")
    areas = spark.createDataFrame([(1, *BOX), (2, *other), (3, *other)], "site_id long, lat_min double, lat_max double, lon_min double, lon_max double")
    first = {r.site_id: r.snapshot_id for r in C.snapshots_for_areas(areas, f"{tmp}/cap", FakeService()).collect()}
    assert first[1] == "landing/2024-03-01/capture-a.json"
    assert first[2] == first[3] and first[2].startswith("landing/")
    assert spark.read.parquet(f"{tmp}/cap").count() == 2  # the shared missing box was fetched once
    # a second run replays everything and fetches nothing
    again = {r.site_id: r.snapshot_id for r in C.snapshots_for_areas(areas, f"{tmp}/cap", FailingService()).collect()}
    assert again == first


def test_snapshots_for_areas_online_without_capture(spark, tmp):
    C.write_captures(_snaps(spark, [("landing/2024-03-01/capture-a.json", BOX, "[]")]), f"{tmp}/cap")
    areas = spark.createDataFrame([(1, *BOX)], "site_id long, lat_min double, lat_max double, lon_min double, lon_max double")
    (r,) = C.snapshots_for_areas(areas, f"{tmp}/cap", FakeService(), offline=False, capture=False).collect()
    assert r.snapshot_id != "landing/2024-03-01/capture-a.json" and json.loads(r.payload)[0][0] == "abc123"
    assert spark.read.parquet(f"{tmp}/cap").count() == 1


def test_snapshots_for_areas_needs_a_transport_only_for_misses(spark, tmp):
    import pytest

    C.write_captures(_snaps(spark, [("landing/2024-03-01/capture-a.json", BOX, "[]")]), f"{tmp}/cap")
    hit = spark.createDataFrame([(1, *BOX)], "site_id long, lat_min double, lat_max double, lon_min double, lon_max double")
    assert [r.snapshot_id for r in C.snapshots_for_areas(hit, f"{tmp}/cap").collect()] == ["landing/2024-03-01/capture-a.json"]
    miss = spark.createDataFrame([(2, 1.0, 2.0, 3.0, 4.0)], hit.schema)
    with pytest.raises(ValueError):
        C.snapshots_for_areas(miss, f"{tmp}/cap")
