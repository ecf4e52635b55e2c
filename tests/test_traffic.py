"""Traffic counts: the approximate daily count against the exact one, and the busiest moments."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightlake.operators.traffic import approx_daily_traffic, area_peaks
from flightlake.plans import jobs
from tests.helpers import data_dir


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_approx_has_exact_groups_and_bounded_error(spark, sf):
    root = data_dir(sf)
    joined = jobs.site_traffic_approx(spark, root).join(jobs.site_traffic_daily(spark, root), ["site_id", "contact_date"], "full")
    rows = joined.collect()
    assert rows and all(r.aircraft is not None and r.aircraft_estimate is not None for r in rows)
    rel = [abs(r.aircraft_estimate - r.aircraft) / r.aircraft for r in rows]
    assert max(rel) <= 0.15 and sum(x <= 0.05 for x in rel) >= 0.99 * len(rel)
    assert min(r.aircraft_estimate for r in rows) >= 1


def test_approx_error_on_a_large_group(spark):
    # 30,000 invented aircraft seen at one site on one day, each twice
    n = 30000
    feed = (
        spark.range(2 * n)
        .select(
            F.format_string("%06x", F.col("id") % n).alias("icao24"),
            (F.lit(1709596800) + F.col("id") % 3600).alias("last_contact"),
            F.lit(38.9).alias("latitude"),
            F.lit(-77.4).alias("longitude"),
        )
    )
    areas = spark.createDataFrame([(1, 38.0, 40.0, -78.0, -76.0)], "site_id long, lat_min double, lat_max double, lon_min double, lon_max double")
    (r,) = approx_daily_traffic(feed, areas).collect()
    assert abs(r.aircraft_estimate - n) <= 0.05 * n


def test_peaks_over_midnight_gaps_and_visits_outside(spark):
    night = 1709596800  # 2024-03-05 00:00 UTC
    rows = [
        ("a", night - 600, 1.0), ("a", night + 600, 1.0),  # stays over midnight, just within the gap
        ("b", night - 100, 2.0), ("b", night - 90, 1.5), ("b", night - 50, 3.0), ("b", night - 40, 1.0),  # leaves and comes back
        ("A", night - 90, 0.0),  # one second, on the edge; another aircraft than "a"
        ("c", night + 600, 1.0), ("c", night + 1801, 1.0),  # too long a gap: two stays of one second
        ("d", night + 1801, 1.0),
    ]
    contacts = spark.createDataFrame([(i, t, lat, 5.0) for i, t, lat in rows], "icao24 string, last_contact long, latitude double, longitude double")
    areas = spark.createDataFrame([(1, 0.0, 2.0, 5.0, 5.0), (2, 0.0, 2.0, 5.0, 5.0), (3, 3.0, 3.0, 0.0, 9.0)], "site_id long, lat_min double, lat_max double, lon_min double, lon_max double")
    before, after = dt.date(2024, 3, 4), dt.date(2024, 3, 5)
    assert {tuple(r) for r in area_peaks(contacts, areas).collect()} == {
        *((site, day, n, at) for site in (1, 2) for day, n, at in ((before, 3, night - 90), (after, 2, night + 600))),
        (3, before, 1, night - 50),
    }
    assert area_peaks(contacts.limit(0), areas).count() == 0
