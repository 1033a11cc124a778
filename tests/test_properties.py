"""Property checks of the generic operators against plain-Python versions on generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlake.operators.dedup import keep_latest, latest_first
from marketlake.operators.keys import dense_keys

ROWS = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["a", "b", "c"])),
        st.integers(0, 3),
        st.one_of(st.none(), st.integers(0, 5)),
        st.one_of(st.none(), st.floats(-5, 5, allow_nan=False)),
    ),
    min_size=1,
    max_size=40,
)
SCHEMA = "k string, t int, req int, v double"
QUICK = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _desc_nulls_last(x):
    return (x is None, -(x or 0))


@QUICK
@given(rows=ROWS)
def test_keep_latest_matches_python(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(
        (tuple(r) for r in keep_latest(df, ["k", "t"], latest_first(["req", "v"])).collect()),
        key=repr,
    )
    best = {}
    for r in rows:
        key = (r[0], r[1])
        rank = (_desc_nulls_last(r[2]), _desc_nulls_last(r[3]))
        if key not in best or rank < best[key][0]:
            best[key] = (rank, r)
    expected = sorted((r for _, r in best.values()), key=repr)
    assert [(a, b, c, d) for a, b, c, d in got] == expected


@QUICK
@given(rows=ROWS)
def test_dense_keys_are_a_permutation_in_order(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    keyed = [tuple(r) for r in dense_keys(df, "key", ["k", "t", "req"]).select("k", "t", "req", "key").collect()]
    assert sorted(r[3] for r in keyed) == list(range(1, len(rows) + 1))
    ordered = sorted(keyed, key=lambda r: r[3])

    def sort_key(r):
        return tuple((x is not None, x if x is not None else 0) for x in r[:3])

    assert [sort_key(r) for r in ordered] == sorted(sort_key(r) for r in ordered)
