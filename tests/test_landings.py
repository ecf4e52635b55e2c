"""Estimated landing times: what they learn from, what they fall back on, and their error on the landed tables."""

from flightlake.operators.landings import estimate_landings, learn_landings, with_landings
from flightlake.plans import jobs
from tests.helpers import data_dir

CUT = 1_000_000


def _contacts(spark, rows):
    return spark.createDataFrame(rows, "icao24 string, last_contact long, on_ground boolean")


def _estimates(spark, rows):
    airborne = with_landings(_contacts(spark, rows))
    return {(r.icao24, r.last_contact - CUT): r.seconds_to_landing for r in estimate_landings(airborne, learn_landings(airborne, CUT), CUT).collect()}


def test_estimates_go_from_the_own_flights_to_wider_groups(spark):
    past = [("a", 1000, True), ("a", 1700, False), ("a", 9000, False), ("a", 9100, True), ("b", 0, True), ("b", 700, False), ("b", 1000, True)]
    # still in the air at the cut, so not learned from
    past += [("c", CUT - 5000, True), ("c", CUT - 4000, False)]
    now = [("a", CUT, True), ("a", CUT + 700, False), ("A", CUT + 10, True), ("A", CUT + 800, False), ("z", CUT, False), ("c", CUT, False)]
    got = _estimates(spark, past + now)
    assert got["a", 700] == 7400.0  # as long in the air as on its own earlier flight
    assert got["A", 800] in (300.0, 7400.0)  # others that had been in the air as long
    assert got["z", 0] == got["c", 0] == 300.0  # all that landed: 100, 300 and 7400 seconds
    later = _estimates(spark, past + now + [("a", CUT + 750, True), ("z", CUT + 1, True), ("c", CUT + 9, True)])
    assert later == got


def test_nothing_landed_before_the_cut(spark):
    assert _estimates(spark, [("a", CUT - 5, False), ("a", CUT, False), ("a", CUT + 5, True)]) == {("a", 0): None}
    assert _estimates(spark, []) == {}


def test_error_is_at_most_half_that_of_the_median_and_models_are_kept(spark, tmp):
    root = data_dir("sf0.01")
    first = jobs.landing_estimates(spark, root, keep=f"{tmp}/model", lists=tmp)
    (errors,) = spark.read.parquet(f"{tmp}/landing_errors").collect()
    assert errors.contacts > 1000 and errors.mean_error_s <= errors.median_error_s / 2
    again = jobs.landing_estimates(spark, root, use=f"{tmp}/model", lists=tmp)
    assert first.count() == again.count() and first.exceptAll(again).count() == 0
