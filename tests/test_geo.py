"""Box geometry against hand-checked values of the WGS-84 box formula."""

import pytest

from flightlake.operators import areas as A

CASES = [
    # lat, lon, km, radius m, lat1, lat2, lon1, lon2
    (38.9519444444, -77.4480555556, 200.0, 6369728.132, 37.152942091, 40.750946798, -79.761368682, -75.134742429),
    (0.0, 0.0, 100.0, 6378137.0, -0.898315284, 0.898315284, -0.898315284, 0.898315284),
    (0.0, 0.0, -100.0, 6378137.0, 0.898315284, -0.898315284, 0.898315284, -0.898315284),
    (0.0, 179.5, 100.0, 6378137.0, -0.898315284, 0.898315284, 178.601684716, 180.398315284),
]


def _sites(spark, rows):
    return spark.createDataFrame(rows, "site_id long, site_name string, latitude double, longitude double, radius_km double")


@pytest.mark.parametrize("lat, lon, km, radius, lat1, lat2, lon1, lon2", CASES)
def test_radius_and_box(spark, lat, lon, km, radius, lat1, lat2, lon1, lon2):
    df = A.with_bounding_box(A.with_earth_radius(_sites(spark, [(1, "s", lat, lon, km)])))
    (r,) = df.collect()
    assert r.earth_radius_m == pytest.approx(radius, abs=1e-3)
    for got, want in zip((r.lat1, r.lat2, r.lon1, r.lon2), (lat1, lat2, lon1, lon2)):
        assert got == pytest.approx(want, abs=1e-8)


def test_pole_gives_huge_longitudes_and_fails_validation(spark):
    (r,) = A.validate_areas(A.with_bounding_box(A.with_earth_radius(_sites(spark, [(1, "pole", 90.0, 0.0, 1.0)])))).collect()
    assert r.earth_radius_m == pytest.approx(6356752.3)
    assert r.lon1 < -1e13 and r.lon2 > 1e13 and r.lat1 < 90 < r.lat2
    assert r.error == "corner1_longitude"


def test_validation_order_and_nulls(spark):
    sites = _sites(spark, [(1, "ok", 10.0, 10.0, 10.0), (2, "nan", float("nan"), 10.0, 10.0), (3, "null r", 10.0, 10.0, None), (4, "lon", 10.0, 179.99, 100.0), (5, "both", 95.0, 200.0, 1.0), (6, "zero", 90.0, 180.0, 0.0)])
    errors = {r.site_id: r.error for r in A.validate_areas(A.with_bounding_box(sites)).collect()}
    assert errors == {1: None, 2: "corner1_latitude", 3: "corner1_latitude", 4: "corner2_longitude", 5: "corner1_latitude", 6: None}
    positions = {r.site_id: r.error for r in A.validate_positions(sites).collect()}
    assert positions[5] == "bad_latitude" and positions[2] == "bad_latitude" and positions[1] is None


def test_site_boxes_normalizes_swapped_corners(spark):
    valid, invalid = A.site_boxes(_sites(spark, [(1, "neg", 0.0, 0.0, -100.0), (2, "pos", 0.0, 0.0, 100.0), (3, "bad", 91.0, 0.0, 1.0)]))
    rows = {r.site_id: tuple(r)[1:] for r in valid.collect()}
    assert rows[1] == pytest.approx(rows[2]) and rows[1][0] < rows[1][1]
    assert [r.site_id for r in invalid.collect()] == [3]


def test_range_join_matches_nested_loop(spark):
    import random

    rnd = random.Random(7)
    sites = _sites(spark, [(i, "s", rnd.uniform(-60, 60), rnd.uniform(-170, 170), rnd.choice([0.0, 5.0, 50.0, 400.0])) for i in range(40)])
    areas, _ = A.site_boxes(sites)
    pts = spark.createDataFrame([(i, rnd.uniform(-70, 70), rnd.uniform(-179, 179)) for i in range(3000)] + [(9999, None, 1.0)], "id long, latitude double, longitude double")
    grid = sorted((r.site_id, r.id) for r in A.join_areas(pts, areas, cell_deg=2.0).collect())
    loop = sorted(
        (r.site_id, r.id)
        for r in pts.crossJoin(areas)
        .where("latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max")
        .collect()
    )
    assert grid == loop
    unbroadcast = sorted((r.site_id, r.id) for r in A.join_areas(pts, areas, cell_deg=2.0, broadcast_limit=0).collect())
    assert unbroadcast == loop


def test_strict_validation_fails_on_an_invalid_site(spark):
    ok = _sites(spark, [(1, "ok", 10.0, 10.0, 1.0)])
    assert A.validate_positions(ok, strict=True).count() == 1
    with pytest.raises(Exception):
        A.validate_positions(_sites(spark, [(1, "ok", 10.0, 10.0, 1.0), (2, "bad", 91.0, 10.0, 1.0)]), strict=True).collect()
