"""Matrix products, sector peers and forecasts against brute force and their own promises."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from compare import assert_frames_close
from seriesmill import jobs
from seriesmill.operators.products import matrix_product
from seriesmill.plans import peers, seasonal


def test_matrix_product_splits_a_heavy_inner_key(spark):
    rng = random.Random(3)
    # Most entries share the inner key "hot"; some have none in common, some are given twice.
    left = [(rng.randrange(40), rng.choice(["hot", "hot", "a", "b", "left"]), float(rng.randint(-3, 3))) for _ in range(300)]
    right = [(rng.choice(["hot", "hot", "a", "b", "right"]), f"c{rng.randrange(30)}", float(rng.randint(-3, 3))) for _ in range(300)]
    want = defaultdict(float)
    for row, k, x in left:
        for inner, column, y in right:
            if k == inner:
                want[row, column] += x * y
    a = spark.createDataFrame([*left, (None, "hot", 1.0), (1, None, 1.0)], "row int, inner string, value double")
    b = spark.createDataFrame([*right, ("hot", "c1", None)], "inner string, column string, value double")
    got = {(r["row"], r["column"]): r["value"] for r in matrix_product(a, b, block_entries=20).collect()}
    assert got == dict(want)
    assert matrix_product(a.limit(0), b).count() == 0


def test_peers_do_not_depend_on_the_size_of_blocks(spark, sf_small):
    qs = jobs.quarterly_series(spark, sf_small)
    whole, split = peers.sector_peers(qs).toPandas(), peers.sector_peers(qs, block_series=4).toPandas()
    assert len(whole)
    assert_frames_close(split, whole, whole.columns)


def test_few_pairs_are_worked_out_exactly_and_none_of_the_best_is_missed(monkeypatch):
    rng = np.random.default_rng(5)
    values = np.round(rng.normal(size=(1300, 60)).cumsum(axis=1) * 10.0 ** rng.integers(-3, 6, (1300, 1)), 5)
    values[::9, 20:] = 3.25  # unchanged for most of the time
    values[rng.random(values.shape) < 0.5] = np.nan
    points = [[{"t": t, "value": v, "rounded": round(v, 6)} for t, v in enumerate(row) if v == v] for row in values.tolist()]
    ids = [f"s{i:04}" for i in range(len(values))]
    table = pa.table({"series_id": ids, "points": points, "block": [i % 2 for i in range(len(ids))], "low": [0] * len(ids), "high": [1] * len(ids)})
    exact, worked_out = peers._correlations, []
    monkeypatch.setattr(peers, "_correlations", lambda a, i, b, j: worked_out.append(len(i)) or exact(a, i, b, j))
    got = peers._block_peers(table).to_pandas()
    assert sum(worked_out) < 0.2 * (len(ids) / 2) ** 2
    for i in range(0, len(ids), 37):
        want = []
        for j in range(1 - i % 2, len(ids), 2):
            both = ~np.isnan(values[i]) & ~np.isnan(values[j])
            if both.sum() >= peers.MIN_QUARTERS and np.ptp(values[i][both]) and np.ptp(values[j][both]):
                want.append((np.corrcoef(values[i][both], values[j][both])[0, 1], ids[j]))
        best = got[got["series_id"] == ids[i]]
        assert {p for _, p in sorted(want)[-peers.PEERS:]} <= set(best["peer_id"])
        assert best["corr"].max() == pytest.approx(max(want)[0])


@pytest.mark.parametrize("target", [2015, 2024, None])
def test_forecasts_beat_the_last_value_and_ignore_what_came_later(spark, sf_mid, target):
    qs = jobs.quarterly_series(spark, sf_mid).cache()
    got = seasonal.series_forecast(qs, target).toPandas()
    year = int(got["year"].iloc[0])
    assert np.isfinite(got["forecast"]).all()
    past = qs.where(F.col("year") < year)
    last = past.groupBy("series_id").agg(F.max_by("value", "t").alias("last")).toPandas()
    both = got.merge(qs.toPandas(), on=["series_id", "year", "quarter"]).merge(last, on="series_id")
    assert (both["forecast"] - both["value"]).abs().sum() <= 0.8 * (both["last"] - both["value"]).abs().sum()
    alone = seasonal.series_forecast(past, year).toPandas()
    key = ["series_id", "quarter"]
    assert alone.sort_values(key).reset_index(drop=True).equals(got.sort_values(key).reset_index(drop=True))
