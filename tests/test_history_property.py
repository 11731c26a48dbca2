"""The window form of the type 2 rule equals a plain sequential fold, on random histories."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartwheel.operators import dimensions

from .helpers import raw, ts

NAMES = st.sampled_from(["Ann", "Bo", None])
CITIES = st.sampled_from(["A", "B", "C", None])


def _fold(steps):
    """Sequential reference: versions opened by <> changes of name or city against the open version."""
    versions = []
    for day, name, city in steps:
        if name is None:
            continue  # fails the rule: no increment for this key
        if not versions:
            versions.append([day, name, city])
            continue
        _, v_name, v_city = versions[-1]
        changed = (name != v_name) or (city is not None and v_city is not None and city != v_city)
        if changed:
            versions.append([day, name, city])
    return [(v[0], v[1], v[2]) for v in versions]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.tuples(NAMES, CITIES), min_size=1, max_size=8), min_size=1, max_size=4))
def test_history_matches_sequential_fold(spark, keys):
    rows, expected = [], []
    for k, steps in enumerate(keys):
        dated = [(d, n, c) for d, (n, c) in enumerate(steps)]
        rows += [(str(k), n, c, None, f"c/{d}.csv", ts(d)) for d, n, c in dated]
        expected += [(str(k), ts(d), n, c) for d, n, c in _fold(dated)]
    got = dimensions.customer_history(raw(spark, "customers", rows)).select(
        "customer_id", "effective_start", "name", "city").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
