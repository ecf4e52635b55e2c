"""Loads, fetched captures and alerts that go on where earlier runs ended, with expected rows written by hand."""

import datetime as dt
import json

import pytest

from flightlake import schemas
from flightlake.operators import captures as C
from flightlake.sinks import loads
from flightlake.sinks import store as K
from flightlake.streaming import alerts

UTC = dt.timezone.utc
T0 = 1709280000  # 2024-03-01 08:00 UTC


def _vector(icao: str, contact: int, lat: float | None = 1.5, lon: float | None = 2.5) -> list:
    """A made-up state vector."""
    return [icao, "XX1     ", "Utopia", contact, contact, lon, lat, 100, False, 50.5, 90, 0, None, 110, "0123", False, 0]


def _snapshots(spark, rows):
    """rows: (snapshot_id, day and hour of the fetch in March 2024, payload), whole-world."""
    full = [(i, dt.datetime(2024, 3, day, hour, tzinfo=UTC), None, None, None, None, p if isinstance(p, str) else json.dumps(p)) for i, (day, hour), p in rows]
    return spark.createDataFrame(full, schemas.SNAPSHOTS)


def test_daily_loads_resume_and_a_broken_run_is_repeated_whole(spark, tmp, monkeypatch):
    landed = _snapshots(spark, [
        ("a", (1, 9), [_vector("aa", T0), _vector("bb", T0)]),
        ("b", (1, 10), [_vector("aa", T0)]),  # on the hour, so still the first run
        ("c", (1, 11), [_vector("aa", T0), _vector("cc", T0), _vector("dd", T0, None)]),
        ("d", (2, 10), '[["cut off",'),
        ("e", (4, 9), "null"),
    ])
    airlines = spark.createDataFrame([("XX", "X", "f", 2)], schemas.AIRLINE_LIST)
    run = lambda day: dt.datetime(2024, 3, day, 10, tzinfo=UTC)
    log = lambda: sorted((r.run_at.astimezone(UTC).day, *tuple(r)[1:]) for r in loads.load_log(spark, tmp).collect())
    first = (1, 2, 0, 2, 0, 2)
    loads.daily_load(landed, airlines, tmp, until=run(1))
    assert log() == [first]
    # the second run merges, but stops before it is logged
    with monkeypatch.context() as broken:
        broken.setattr(loads, "_write_log", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loads.daily_load(landed, airlines, tmp, until=run(2))
    assert log() == [first]
    want = [first, (2, 2, 1, 1, 1, 3), (3, 0, 0, 0, 0, 3), (4, 1, 0, 0, 0, 3)]
    loads.daily_load(landed, airlines, tmp)
    assert log() == want
    history = lambda: sorted((r.icao, r.src_file) for r in K.read_table(spark, tmp, "aircraft_vector").collect())
    assert history() == [("aa", "c"), ("bb", "a"), ("cc", "c")]
    loads.daily_load(landed, airlines, tmp)
    assert log() == want and history() == [("aa", "c"), ("bb", "a"), ("cc", "c")]
    assert [(r.snapshot_id, r.reason, r.run_at.astimezone(UTC).day) for r in loads.load_rejects(spark, tmp).collect()] == [("d", "malformed", 2)]


def test_no_snapshots_give_an_empty_log(spark, tmp):
    assert loads.daily_load(_snapshots(spark, []), spark.createDataFrame([], schemas.AIRLINE_LIST), tmp).count() == 0


class _Service:
    """Stand-in for the remote service: one aircraft named after the box, none below the equator; counts its requests."""

    def __init__(self, requests):
        self.requests = requests

    def __call__(self, params):
        self.requests.add(1)
        found = [_vector(f"at{params['lamin']:.0f}", T0)] if params["lamin"] >= 0 else None
        return json.dumps({"time": T0, "states": found})


def test_fetched_boxes_are_kept_and_replayed(spark, tmp):
    areas = spark.createDataFrame(
        [(1, 1.0, 2.0, 1.0, 2.0), (2, 5.0, 6.0, 5.0, 6.0), (3, 5.0000000001, 6.0, 5.0, 6.0), (4, -2.0, -1.0, 0.0, 1.0), (5, 7.0, 8.0, 7.0, 8.0)],
        "site_id long, lat_min double, lat_max double, lon_min double, lon_max double",
    )
    at = dt.datetime(2024, 3, 1, tzinfo=UTC)
    kept = [("a", at, 1.0, 2.0, 1.0, 2.0, json.dumps([_vector("old", T0)] * 2)), ("b", at, 7.0, 8.0, 7.0, 8.0, "[[")]
    C.write_captures(spark.createDataFrame(kept, schemas.SNAPSHOTS), f"{tmp}/captures")
    requests = spark.sparkContext.accumulator(0)
    for fetched in (True, False):
        vectors, rejects = C.replay_or_fetch(areas, f"{tmp}/captures", _Service(requests))
        got = sorted((r.site_id, r.fetched, r.pos, r.icao24) for r in vectors.collect())
        assert got == [(1, False, 0, "old"), (1, False, 1, "old"), (2, fetched, 0, "at5"), (3, fetched, 0, "at5")]
        assert [(r.snapshot_id, r.reason) for r in rejects.collect()] == [("b", "malformed")]
        assert requests.value == 2  # two boxes, the same rounded one for sites 2 and 3
    assert C.landed_captures(spark, f"{tmp}/captures").count() == 4


def test_a_bad_answer_lands_nothing(spark, tmp):
    areas = spark.createDataFrame([(1, 1.0, 2.0, 1.0, 2.0)], "site_id long, lat_min double, lat_max double, lon_min double, lon_max double")
    with pytest.raises(Exception, match="no states"):
        C.replay_or_fetch(areas, f"{tmp}/captures", lambda params: '{"error": "busy"}')
    assert C.landed_captures(spark, f"{tmp}/captures").count() == 0


def test_late_contacts_extend_join_split_and_remove_alerts(spark, tmp):
    landing, schema = f"{tmp}/landing", "feed_file string, feed_pos int, icao24 string, last_contact long, squawk string, callsign string"

    def land(name, rows):
        """Land made-up contacts (aircraft, minute, squawk, callsign) as one file, stream them, and return all alerts in minutes."""
        spark.createDataFrame([(name, k, i, 60 * m, s, c) for k, (i, m, s, c) in enumerate(rows)], schema).coalesce(1).write.mode("append").parquet(landing)
        alerts.stream_emergency_alerts(spark.readStream.schema(schema).parquet(landing), tmp, f"{tmp}/ck").awaitTermination()
        return sorted((r.icao24, r.first_contact // 60, r.last_contact // 60, r.squawk, r.callsign, r.contacts) for r in alerts.read_alerts(spark, tmp).collect())

    got = land("f1", [("a", 0, "7700", "A1 "), ("a", 10, "7700", ""), ("a", 40, "7700", None), ("b", 0, "7600", None), ("b", 5, "7600", "B"), ("c", 0, "1200", "C"), ("d", 55, "7500", None)])
    other = ("d", 55, 55, "7500", None, 1)
    assert got == [("a", 0, 10, "7700", "A1 ", 2), ("a", 40, 40, "7700", None, 1), ("b", 0, 5, "7600", "B", 2), other]
    # a is joined over the gap and goes on past the hour, b is split by another code
    got = land("f2", [("a", 25, "7700", None), ("a", 60, "7700", "A2"), ("b", 3, "1200", None), ("c", 1, "1200", None)])
    assert got == [("a", 0, 60, "7700", "A2", 5), ("b", 0, 0, "7600", None, 1), ("b", 5, 5, "7600", "B", 1), other]
    # corrections: b had no emergency after all, and one contact of a has no code, which leaves a gap
    got = land("f3", [("b", 0, "1200", None), ("b", 5, None, None), ("a", 10, None, "A1")])
    assert got == [("a", 0, 0, "7700", "A1 ", 1), ("a", 25, 60, "7700", "A2", 3), other]
    got = land("f4", [("a", 20, "7700", None)])
    assert got == [("a", 0, 60, "7700", "A2", 5), other]
    # every batch once more, through a new checkpoint
    alerts.stream_emergency_alerts(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing), tmp, f"{tmp}/ck2").awaitTermination()
    assert land("f5", []) == got
