"""Broken, odd and repeated input, made up for these tests, against the sources, the store and the jobs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from flightlake import schemas
from flightlake.operators import areas as A
from flightlake.operators import captures as C
from flightlake.plans import jobs
from flightlake.sinks import store as K
from flightlake.sources import reference as SR

VECTOR = '["0a0b0c","XYZ1    ","Utopia",1709280000,1709280001,1.5,2.5,100,false,50.5,90,0,null,110,"0123",false,0]'


def test_tab_separated_text_stays_as_written(spark, tmp):
    os.makedirs(f"{tmp}/a")
    with open(f"{tmp}/a/x.dat", "w", newline="") as f:
        f.write('airline-name\tairline-id\r\n"Half Quote\tQQ\r\n\t\r\n a ""b"" \tZZ')
    got = {(r.id, r.name) for r in SR.read_airlines(spark, f"{tmp}/a").collect()}
    assert got == {("QQ", '"Half Quote'), ("", ""), ("ZZ", ' a ""b"" ')}


def test_absurd_coordinates_match_no_area(spark):
    areas = spark.createDataFrame([(1, -90.0, 90.0, -180.0, 180.0)], "site_id long, lat_min double, lat_max double, lon_min double, lon_max double")
    rows = [(1, 90.0, 180.0), (2, 1e15, 0.0), (3, float("inf"), 0.0), (4, 0.0, float("-inf")), (5, float("nan"), 0.0), (6, None, 0.0)]
    got = A.join_areas(spark.createDataFrame(rows, "k int, latitude double, longitude double"), areas)
    assert [r.k for r in got.collect()] == [1]


def _cleaned(spark, *rows):
    """Cleaned vectors (path, velocity) of one aircraft and second."""
    df = spark.createDataFrame([(p, k, float(v)) for k, (p, v) in enumerate(rows)], "feed_file string, feed_pos int, velocity double")
    fixed = {"icao": F.lit("0a0b0c"), "last_contact": F.lit(1709280001).cast("long"), "velocity": F.col("velocity")}
    columns = [fixed.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in schemas.CLEANED_STAGED.fields if f.name in schemas.CLEANED_NAMES]
    return df.select(*columns, "feed_file", "feed_pos")


def test_the_later_arrival_wins_across_sources(spark, tmp):
    rows = [("landing/2024-03-01/capture-20240301T100000Z-0.json", 1), ("feed/2024-03-14/states-20240314T100000Z-0.json", 2), ("zzz/undated.json", 3)]
    for k, order in enumerate(([0, 1, 2], [2, 1, 0], [1, 2, 0])):
        K.ensure_tables(spark, f"{tmp}/{k}")
        for n in order:
            K.upsert_vectors(_cleaned(spark, rows[n]), f"{tmp}/{k}")
        assert [r.velocity for r in K.read_history(spark, f"{tmp}/{k}").collect()] == [2.0]


def test_undated_paths_reach_the_history(spark, monkeypatch):
    monkeypatch.setattr(jobs, "transform_vectors", lambda spark, root: _cleaned(spark, ("plain.json", 7)))
    assert [r.velocity for r in jobs.upsert_vectors(spark, "unused").collect()] == [7.0]


def test_a_failed_rebuild_leaves_the_history(spark, tmp):
    K.ensure_tables(spark, tmp)
    K.upsert_vectors(_cleaned(spark, ("f", 1)), tmp)
    old = K.read_table(spark, tmp, "aircraft_vector")
    with pytest.raises(Exception, match="broken"):
        K.overwrite(old.withColumn("icao", F.raise_error(F.lit("broken")).cast("string")), tmp, "aircraft_vector")
    assert K.read_history(spark, tmp).count() == 1
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        K.overwrite(old.where("false"), tmp, "aircraft_vector")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert K.read_history(spark, tmp).count() == 0


def test_capture_coverage(spark):
    utc = lambda d, h: dt.datetime(2024, 3, d, h, tzinfo=dt.timezone.utc)
    box, none = (1.0, 2.0, 3.0, 4.0), (None,) * 4
    rows = [("a", utc(1, 23), *box), ("c", utc(2, 1), *box), ("b", utc(2, 5), *box), ("w", utc(3, 1), *none)]
    captures = spark.createDataFrame(rows, "snapshot_id string, fetched_at timestamp, lamin double, lamax double, lomin double, lomax double")
    areas = spark.createDataFrame([(1, *box), (2, 1.0, 2.0, 3.0, 4.5)], "site_id long, lat_min double, lat_max double, lon_min double, lon_max double")
    got = {r.site_id: tuple(r)[1:] for r in C.capture_coverage(areas, captures).collect()}
    assert got == {1: ([dt.date(2024, 3, 1), dt.date(2024, 3, 2)], "c", 86400), 2: ([], None, None)}
