"""Hard negatives against sorting all rows by score."""

import numpy as np
from pyspark.sql import functions as F

from seriesmill.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score double, rank int"


def expected(rows, anchors):
    held = sorted((i, label, np.floor(np.array(v, float) * 256).astype(int)) for i, v, label in rows
                  if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v))
    out = []
    for a, own, vector in held:
        if a % anchors:
            continue
        scored = sorted((-int(sum(x * y for x, y in zip(v, vector))), i, label) for i, label, v in held if i != a)
        for positive, p, _ in [s for s in scored if s[2] == own][:5]:
            near = [(n, i) for n, i, label in scored if label != own and 50 * -positive <= 100 * -n <= 95 * -positive]
            out += [(a, p, rank, i, -positive, -n) for rank, (n, i) in enumerate(near[:3], 1)]
    return sorted(out)


def _check(spark, rows, anchors):
    table = spark.createDataFrame([(*r, 0.5, 9) for r in rows], SCHEMA).repartition(3)
    found = sorted(tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % anchors == 0).collect())
    want = expected(rows, anchors)
    assert found == want
    return want


def test_mined_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "WINDOW", 8)
    rng = np.random.default_rng(5)
    # Clusters of very different sizes and lengths, and one vector that stands for a third of all rows.
    centres = rng.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] * (1 + i % 3) + rng.normal(size=6) / 5).tolist(), int(rng.integers(3))) for i in range(200)]
    rows += [(300 + i, [1.0, 1.0, 0.5, 0.0, 0.0, 0.0], i % 3) for i in range(100)]
    rows += [(500, None, 1), (501, [None] * 6, 1), (502, [float("nan")] * 6, 1), (503, [float("inf")] * 6, 1),
             (504, [1.0] * 6, None), (None, [1.0] * 6, 1), (505, [0.0] * 6, 1), (510, [0.0] * 6, 2)]
    assert len(_check(spark, rows, 10)) > 100


def test_windows_out_of_reach_are_not_scored():
    rng = np.random.default_rng(1)
    near, far = rng.normal(size=(2, 512, 8)) / 50 + np.array([[[1.0] + [0] * 7], [[-1.0] + [0] * 7]])
    values = np.floor(np.concatenate([near, far]) * 256)
    rows = hard_negatives.Rows(np.arange(1024), np.zeros(1024, int), values, hard_negatives.far_apart(values, 4))
    least, most = rows.score_bounds(values[:5])
    scores = values[:5] @ rows.values.T
    for w in (0, 1):
        assert (least[:, w, None] <= scores[:, w * 512 : w * 512 + 512]).all()
        assert (scores[:, w * 512 : w * 512 + 512] <= most[:, w, None]).all()
    assert (most[:, 1] < 0).all() and (least[:, 0] > 0).all()


def test_few_rows(spark):
    assert _check(spark, [(0, [1.0, 0.0], 1)], 10) == []
    assert _check(spark, [], 10) == []
    assert len(_check(spark, [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.75], 2)], 10)) == 1
