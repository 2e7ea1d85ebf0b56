"""Rank correlation, quantiles, samples and user aggregates against plain Python, on groups cut into many ranges."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesmill.operators import aggregates, differences, expanding, ordering, rank_correlation, sampling
from seriesmill.plans import dictionary


def _sign(x):
    return (x > 0) - (x < 0)


def _tau(points):
    pairs = [(_sign(a[0] - b[0]), _sign(a[1] - b[1])) for i, a in enumerate(points) for b in points[:i]]
    spread = sum(x != 0 for x, _ in pairs) * sum(y != 0 for _, y in pairs)
    return sum(x * y for x, y in pairs) / math.sqrt(spread) if spread else None


def test_discordant_pairs():
    rng = np.random.default_rng(4)
    for n in (0, 1, 2, 7, 33, 100):
        x, y, w = (rng.integers(0, top, n) for top in (9, 7, 4))
        want = sum(int(w[i] * w[j]) for i in range(n) for j in range(n) if x[i] < x[j] and y[i] > y[j])
        assert rank_correlation.discordant_pairs(x, y, w) == want


@pytest.mark.parametrize("ranges", [1, 7])
def test_kendall_tau_with_ties_and_a_heavy_group(spark, ranges):
    rng = random.Random(3)
    rows = [("heavy", float(rng.randrange(12)), float(rng.randrange(30))) for _ in range(300)]
    rows += [("tied", 1.0, float(i)) for i in range(5)] + [("one", 1.0, 2.0), (None, 1.0, 1.0), (None, 2.0, 3.0)]
    rows += [("heavy", None, 1.0), ("heavy", 1.0, float("nan"))]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r.g: (r.n, r.tau) for r in rank_correlation.kendall_tau(df, ["g"], "x", "y", ranges).collect()}
    assert set(got) == {"heavy", "tied", "one", None}
    for g, (n, tau) in got.items():
        points = [(x, y) for h, x, y in rows if h == g and x is not None and not math.isnan(y)]
        assert n == len(points) and (tau is None) == (_tau(points) is None)
        assert tau is None or math.isclose(tau, _tau(points), abs_tol=1e-12)


@pytest.mark.parametrize("ranges", [1, 6])
def test_expanding_quantiles(spark, ranges):
    rng = random.Random(8)
    rows = [("long", rng.randrange(60), float(rng.randrange(15))) for _ in range(250)] + [("short", 5, 1.5), ("short", 9, None)]
    df = spark.createDataFrame(rows, "k string, at int, v double").repartition(4)
    got = expanding.expanding_quantiles(df, "k", "at", "v", {"q1": 0.25, "median": 0.5}, ranges=ranges).collect()
    assert len(got) == len({(k, at) for k, at, v in rows if v is not None})
    for r in got:
        before = [v for k, at, v in rows if k == r.k and at < r.at and v is not None]
        assert r.earlier == len(before)
        want = np.quantile(before, [0.25, 0.5]) if before else [None, None]
        assert (r.q1, r.median) == pytest.approx(tuple(want))


def test_a_long_history_is_not_carried_whole(spark):
    rng = random.Random(4)
    rows = [("long", at, rng.random(), 1) for at in range(6000)]
    ranged = ordering.with_ranges(spark.createDataFrame(rows, "by string, at int, value double, n long"), ["by", "at"], 40)
    own = {r["range"]: r["count"] for r in ranged.withColumnRenamed("_range", "range").groupBy("range").count().collect()}
    carried = expanding.carried_counts(ranged.withColumnRenamed("_range", "range"), [0.25, 0.75], 40)
    held = {r["range"]: (r.values, r.n) for r in carried.groupBy("range").agg(F.count("*").alias("values"), F.sum("n").alias("n")).collect()}
    for k in sorted(own)[1:]:
        assert held[k][1] == sum(n for r, n in own.items() if r < k)
        assert held[k][0] <= 12 * max(own.values())
    got = expanding.expanding_quantiles(ranged, "by", "at", "value", {"q1": 0.25, "q3": 0.75}, ranges=40).collect()
    values = [v for _, _, v, _ in rows]
    for r in got:
        if r["at"] and r["at"] % 7 == 0:
            assert (r.q1, r.q3) == pytest.approx(tuple(np.quantile(values[:r["at"]], [0.25, 0.75])), abs=1e-12)


def test_group_quantiles_under_every_rule(spark):
    rng = random.Random(2)
    rows = [(g, float(rng.randrange(9))) for g in ("a", "b", None) for _ in range(rng.randint(1, 40))] + [("c", 4.0), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = ordering.group_quantiles(df, ["g"], "v", [10, 50, 75], ranges=5).collect()
    assert len(got) == 4 * 3
    for r in got:
        values = [v for g, v in rows if g == r.g and v is not None]
        for rule in ("linear", "lower", "higher", "midpoint"):
            assert r[rule] == pytest.approx(np.quantile(values, r.pct / 100, method=rule)), (r, rule)


def test_sample_has_its_size_and_follows_the_weights(spark):
    rows = [(i, float(w)) for i, w in enumerate([1, 2, 3, 4, 10])] + [(9, None), (10, 0.0), (11, float("nan"))]
    df = spark.createDataFrame(rows, "id int, w double")
    # All seeds at once: the same priorities as one sample after another.
    seeds, first = 3000, Counter()
    time = -F.log(sampling.uniform(7, "id", "seed")) / F.col("w")
    drawn = df.where("w > 0 and not isnan(w)").crossJoin(spark.range(seeds).withColumnRenamed("id", "seed")).groupBy("seed").agg(
        F.min_by("id", time).alias("id"))
    first.update(r.id for r in drawn.collect())
    for i, w in rows[:5]:
        p = w / 20
        assert abs(first[i] / seeds - p) < 4 * math.sqrt(p * (1 - p) / seeds) + 1 / seeds
    sample = sampling.weighted_sample(df, 3, ["id"], "w", seed=5).collect()
    assert [r.draw for r in sample] == [1, 2, 3] and len({r.id for r in sample}) == 3
    assert sampling.weighted_sample(df.repartition(7), 3, ["id"], "w", seed=5).collect() == sample
    assert len(sampling.weighted_sample(df, 50, ["id"], "w").collect()) == 5
    assert len(sampling.weighted_sample(df, 50, ["id"]).collect()) == len(rows)


def test_user_aggregate_merges_states_of_one_group(spark, monkeypatch):
    rows = [("big", 10.0**300)] * 50 + [("big", 10.0**-299)] * 50 + [("none", -1.0), ("none", None), (None, 4.0), (None, 9.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r.g: (r.n, r.geometric_mean) for r in
           aggregates.aggregate_groups(df, ["g"], "v", aggregates.GEOMETRIC_MEAN, "n long, geometric_mean double").collect()}
    assert got["big"][0] == 100 and got["big"][1] == pytest.approx(10**0.5)
    assert got["none"] == (0, None) and got[None][1] == pytest.approx(6)
    longest = aggregates.Aggregate(lambda: "", lambda s, v: max(s, str(v), key=len), lambda a, b: max(a, b, key=len),
                                   lambda s: {"longest": s})
    texts = spark.createDataFrame([(1, "a"), (1, "abc"), (2, "ab")], "g int, v string").repartition(3)
    assert {tuple(r) for r in aggregates.aggregate_groups(texts, ["g"], "v", longest, "longest string").collect()} == {(1, "abc"), (2, "ab")}


def test_table_differences(spark):
    rows = [(i % 7, None if i % 3 else "x", float(i % 5)) for i in range(100)]
    left = spark.createDataFrame(rows + [(1, None, None), (8, "a", None)], "a int, b string, c double")
    right = spark.createDataFrame([(c, b, a) for a, b, c in rows[::-1]] + [(None, None, 1), (None, "a ", 8)], "c double, b string, a int")
    assert differences.table_differences(left, left.repartition(5)).count() == 0
    got = {tuple(r) for r in differences.table_differences(left, right).collect()}
    assert got == {(8, "a", None, 1, 0), (8, "a ", None, 0, 1)}
    assert {tuple(r) for r in differences.table_differences(left.union(left.limit(1)), left).collect()} == {
        (*rows[0], rows.count(rows[0]) + 1, rows.count(rows[0]))}
    with pytest.raises(ValueError):
        differences.table_differences(left, right.drop("c"))


def test_dictionary_keeps_its_codes(spark, tmp_path):
    path = str(tmp_path / "codes")
    schema = "series_id string, loaded_at timestamp_ntz"

    def loaded(*rows):
        return spark.createDataFrame(rows, "s string, t string").select(
            F.col("s").alias("series_id"), F.col("t").cast("timestamp_ntz").alias("loaded_at"))

    first = loaded(("b ", "2020-01-01 10:00:00"), ("a", "2020-01-02 00:00:00"), (None, "2019-01-01 00:00:00"))
    later = loaded(("0", "2020-01-03 00:00:00"), ("b", "2020-01-03 00:00:00"), ("c", "2020-01-03 05:00:00"))
    assert first.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
    before = {tuple(r) for r in dictionary.extend_dictionary(dictionary.seen_ids(first), path).collect()}
    assert {r[:3] for r in before} == {("b", 0, 1), ("a", 1, 2)}
    after = {tuple(r) for r in dictionary.extend_dictionary(dictionary.seen_ids(first.union(later)), path).collect()}
    assert before < after and {r[:3] for r in after - before} == {("0", 2, 3), ("c", 3, 3)}
    assert {tuple(r) for r in dictionary.extend_dictionary(dictionary.seen_ids(later), path).collect()} == after
