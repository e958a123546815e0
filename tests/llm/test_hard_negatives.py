import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def plain(rows, is_anchor):
    """All pairs, by the definition."""
    rows = [(i, l, [math.floor(256 * float(np.float32(x))) for x in v]) for i, l, v, *_ in rows
            if None not in (i, l, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, label, q in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(q, v)), i, l) for i, l, v in rows if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:5]:
            fits = [r for r in scored if r[2] != label and -80 * s <= -100 * r[0] <= -100 * s][:5]
            out |= {(a, p, k + 1, i, -s, -t) for k, (t, i, _) in enumerate(fits)}
    return out


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_equals_all_pairs(spark, block_rows):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 8))
    rows = [(i, int(rng.integers(4)), [float(x) for x in centres[i % 5] + rng.normal(size=8) * 0.4], "x") for i in range(500)]
    rows += [(500 + i, i % 2, [1.0] * 8, None) for i in range(60)]  # equal vectors: ties everywhere
    odd = [(900, None, [1.0] * 8, None), (901, 1, None, None), (902, 1, [float("nan")] * 8, None), (903, 1, [None] * 8, None),
           (904, 1, [float("inf")] * 8, None), (905, 1, [], None), (906, 2, [0.5, 0.5, 0.5], None), (910, 9, [0.1] * 8, None)]
    df = spark.createDataFrame(rows + odd + rows[:20], SCHEMA)
    got = H.mine(df, F.col("vec_id") % 10 == 0, block_rows=block_rows, codes=4).collect()
    want = plain(rows + odd, lambda i: i % 10 == 0)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_huge_components_stay_exact(spark):
    rows = [(i, i % 2, [1e6 * (i + 1), -1e6], None) for i in range(12)]
    got = H.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert {tuple(r) for r in got} == plain(rows, lambda i: i == 0) and got


def test_nothing_to_search(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert H.mine(none, F.lit(True)).collect() == []
    assert H.mine(spark.createDataFrame([(1, 1, [1.0, 2.0], None)], SCHEMA), F.lit(True)).collect() == []
    assert H.mine(spark.createDataFrame([(1, 1, [1.0, 2.0], None)], SCHEMA), F.lit(False)).collect() == []
