"""Whole jobs on the smallest tables: reruns, untouched tables and partial repairs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flightlake import schemas
from flightlake.plans import jobs
from flightlake.sinks import store as K
from tests.helpers import data_dir


def _table_rows(spark, root, name):
    return sorted(tuple(str(v) for v in r) for r in K.read_table(spark, root, name).collect())


def test_run_etl_rerun_changes_no_table_and_leaves_equipment(spark, tmp):
    root = data_dir("sf0.001")
    K.ensure_tables(spark, tmp)
    K.replace_equipment(spark.createDataFrame([("100", "kept as it was")], schemas.EQUIPMENT), tmp)
    jobs.run_etl(spark, root, store=tmp)
    first = {name: _table_rows(spark, tmp, name) for name in K.TABLES}
    jobs.run_etl(spark, root, store=tmp)
    assert {name: _table_rows(spark, tmp, name) for name in K.TABLES} == first
    assert first["equipment"] == [("100", "kept as it was")]
    assert len(first["aircraft_vector"]) > 0 and len(first["route"]) > 0


def test_rebuild_history_dates_replaces_only_chosen_dates(spark, tmp):
    root = data_dir("sf0.001")
    K.ensure_tables(spark, tmp)
    # an invented stale history: one row on the repaired date, one on a date left alone
    stale = spark.createDataFrame(
        [
            ("zzzzzz", "STALE", 1, 1709640000, 1.0, 1.0, None, False, None, None, None, None, None, dt.date(2024, 3, 5), "old", 0),
            ("yyyyyy", "KEEP", 1, 1709726400, 1.0, 1.0, None, False, None, None, None, None, None, dt.date(2024, 3, 6), "old", 0),
        ],
        schemas.HISTORY,
    )
    stale.write.mode("overwrite").partitionBy("contact_date").parquet(K.table_path(tmp, "aircraft_vector"))
    got = jobs.rebuild_history_dates(spark, root, dates=[dt.date(2024, 3, 5), dt.date(2024, 3, 16)], store=tmp)
    full = jobs.rebuild_history(spark, root).where(F.col("contact_date") == dt.date(2024, 3, 5))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, full.collect()))
    history = K.read_history(spark, tmp)
    assert history.where("callsign = 'STALE'").count() == 0
    assert history.where("callsign = 'KEEP'").count() == 1
    assert history.where(F.col("contact_date") == dt.date(2024, 3, 16)).count() == 0


def test_extract_fails_on_a_rejected_capture(spark, tmp):
    # invented landed tables: the default box's latest capture is truncated
    box = (37.152942091, 40.750946798, -79.761368682, -75.134742429)
    snaps = spark.createDataFrame([("a", dt.datetime(2024, 3, 1), *box, "[]"), ("b", dt.datetime(2024, 3, 2), *box, '[["x",')], schemas.SNAPSHOTS)
    snaps.write.parquet(f"{tmp}/landed/snapshots.parquet")
    for name in ("airline_list", "airport_list", "route_list"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{tmp}/landed/{name}.parquet")
    with pytest.raises(jobs.RejectedCapture):
        jobs.extract_live_data(spark, f"{tmp}/landed")
    with pytest.raises(jobs.RejectedCapture):
        jobs.run_etl(spark, f"{tmp}/landed", store=f"{tmp}/store")
    with pytest.raises(Exception):
        spark.read.parquet(f"{tmp}/store/airline").count()


def test_strict_site_validation_fails_the_job(spark):
    root = data_dir("odd")
    assert jobs.validate_positions(spark, root).where("error IS NOT NULL").count() > 0
    with pytest.raises(Exception):
        jobs.validate_positions(spark, root, strict=True).collect()


def test_side_lists_lie_where_the_caller_says(spark, tmp):
    root = data_dir("odd")
    boxes = {r.site_id for r in jobs.site_boxes(spark, root, lists=tmp).collect()}
    invalid = {r.site_id: r.error for r in spark.read.parquet(f"{tmp}/invalid_sites").collect()}
    sites = {r.site_id for r in spark.read.parquet(f"{root}/sites.parquet").collect()}
    assert boxes | set(invalid) == sites and not boxes & set(invalid) and all(invalid.values())
    hits = {r.site_id: r.hit for r in jobs.resolve_snapshots(spark, root, lists=tmp).collect()}
    assert {r.site_id for r in spark.read.parquet(f"{tmp}/to_fetch").collect()} == {k for k, hit in hits.items() if not hit}
    seen = {r.site_id for r in jobs.extract_around(spark, root, lists=f"{tmp}/around").collect()}
    assert seen <= {k for k, hit in hits.items() if hit}
    assert {r.site_id for r in spark.read.parquet(f"{tmp}/around/to_fetch").collect()} == boxes - {k for k, hit in hits.items() if hit}
    rejected = {r.snapshot_id for r in spark.read.parquet(f"{tmp}/around/rejected_captures").collect()}
    jobs.decode_state_vectors(spark, root, lists=tmp)
    assert rejected <= {r.snapshot_id for r in spark.read.parquet(f"{tmp}/rejected_snapshots").collect()}
