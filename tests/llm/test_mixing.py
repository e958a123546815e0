import heapq

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stationflow.llm.mixing import apportion, mix, targets

from .conftest import ODD_TEXTS


def by_quotients(votes, seats, most):
    """Sainte-Laguë seat by seat, to compare with."""
    got = [0] * len(votes)
    heap = [(-v, i) for i, v in enumerate(votes) if v > 0 and most[i] > 0]
    heapq.heapify(heap)
    while heap and seats:
        _, i = heapq.heappop(heap)
        got[i], seats = got[i] + 1, seats - 1
        if got[i] < most[i]:
            heapq.heappush(heap, (-votes[i] / (2 * got[i] + 1), i))
    return got


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1000), st.integers(0, 60)), min_size=1, max_size=8), st.integers(0, 200))
def test_apportionment_equals_highest_quotients(parties, seats):
    votes, most = map(list, zip(*parties))
    got = apportion(np.array(votes), seats, np.array(most))
    want = by_quotients(votes, seats, most)
    assert sum(got) == sum(want)
    # Equal quotients may fall to different parties; the quotients won are the same.
    won = lambda seats: sorted(v / (2 * k + 1) for v, n in zip(votes, seats) for k in range(n))
    assert np.allclose(won(got), won(want))


def test_targets_stop_at_twice_the_size():
    got = targets(np.array([100.0, 1000.0, 1000.0]), np.array([5.0, 2.0, 1.0]), 1.5, 2.0)
    assert np.allclose(got, [200.0, 2950.0 * 2 / 3, 2950.0 / 3])
    assert targets(np.zeros(2), np.ones(2), 1.5, 2.0).tolist() == [0.0, 0.0]


def test_each_source_comes_near_its_target(spark, make_docs):
    rows = [(i, "w " * (i % 90), "en", [None, "a", "b", "c"][i % 4 if i % 3 else 1]) for i in range(3000)]
    df = make_docs(rows)
    runs = [sorted(map(tuple, mix(d, slice_docs=300).select(
        "row.doc_id", "row.source", "size", "source_size", "target", "taken").collect()), key=lambda r: r[0])
        for d in (df, df.repartition(7))]
    assert runs[0] == runs[1] and len(runs[0]) == 3000
    for source in (None, "a", "b", "c"):
        own = [r for r in runs[0] if r[1] == source]
        assert sum(r[2] for r in own) == own[0][3]
        assert abs(sum(r[5] for r in own) - own[0][4]) <= 64
        assert all(0 <= r[5] <= 2 * r[2] for r in own)


def test_odd_texts_and_no_rows(spark, make_docs):
    df = make_docs(list(enumerate(ODD_TEXTS)))
    sizes = {r.row.doc_id: r.size for r in mix(df).collect()}
    assert sizes == {i: len((t or "").split()) for i, t in enumerate(ODD_TEXTS)}
    assert mix(df.limit(0)).count() == 0
    assert mix(df.limit(3)).selectExpr("sum(taken)").first()[0] == 0
