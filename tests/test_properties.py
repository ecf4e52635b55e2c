"""Property tests against brute-force versions of the rules, on generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flightlake import schemas
from flightlake.operators import vectors as V
from flightlake.operators.ordering import keep_last

# small alphabets so that prefixes collide often; blanks and lower case included on purpose
CODE = st.text(alphabet="ABSKa 1", min_size=0, max_size=4)
CALL = st.one_of(st.none(), st.text(alphabet="ABSKa 1", min_size=0, max_size=6))


def brute_tag(callsign, codes):
    listed = {c for c in codes if c}
    if not callsign:
        return None
    if callsign[:3] in listed:
        return callsign[:3]
    if callsign[:2] in listed:
        return callsign[:2]
    return None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(codes=st.lists(CODE, max_size=12), calls=st.lists(CALL, min_size=1, max_size=40))
def test_tagging_matches_the_prefix_rule(spark, codes, calls):
    feed = spark.createDataFrame(
        [("f", i, "a", c, "X", 1, 2, 1.0, 1.0, None, False, None, None, None, None, None, None, False, 0) for i, c in enumerate(calls)],
        schemas.STATE_VECTORS,
    )
    airlines = spark.createDataFrame([(c, "n", "airlines.dat", i + 2) for i, c in enumerate(codes)], schemas.AIRLINE_LIST)
    got = {r.feed_pos: r.airline for r in V.tag_airline(feed, airlines).collect()}
    assert len(got) == len(calls)
    assert [got[i] for i in range(len(calls))] == [brute_tag(c, codes) for c in calls]


ROW = st.tuples(st.sampled_from(["a", "A", "b"]), st.integers(0, 3), st.sampled_from(["f1", "f2", "f3"]), st.integers(0, 5), st.one_of(st.none(), st.integers(0, 9)))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=60), parts=st.integers(1, 5))
def test_keep_last_matches_brute_force_for_any_partitioning(spark, rows, parts):
    # rows tying on (file, pos) are copies, so the payload, NULL included, is a function of the order columns
    def payload(f, p):
        h = (ord(f[-1]) * 7 + p) % 11
        return None if h % 4 == 0 else h

    rows = [(k, t, f, p, payload(f, p)) for k, t, f, p, _ in rows]
    df = spark.createDataFrame(rows, "icao string, last_contact int, feed_file string, feed_pos int, v int").repartition(parts)
    got = sorted(map(tuple, keep_last(df, ["icao", "last_contact"], ["feed_file", "feed_pos"]).collect()))
    best = {}
    for r in rows:
        k = r[:2]
        if k not in best or r[2:4] > best[k][2:4]:
            best[k] = r
    assert got == sorted(best.values())
