"""Small hand-built inputs for the rules that are easy to get wrong."""

import json
import math
import random
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from seriesmill.functions.text import utrim
from seriesmill.operators.joins import asof_join, interval_join
from seriesmill.operators.ordering import exact_quantiles, prior_max, sorted_codes, trailing_sums, with_ranges
from seriesmill.plans import observations as obs_plans
from seriesmill.plans import catalog, population, profiles, quarter_windows, reshape, series_stats
from seriesmill.plans.titles import search_form, title_case
from seriesmill.sources.delimited import parse_lines
from seriesmill.sources.html import table_cells

OBS_DDL = ("series_id string, year bigint, period string, value double, footnote_codes string, "
           "src_file string, line_no bigint, loaded_at timestamp_ntz")
T0 = datetime(2020, 1, 1)


def obs_rows(spark, rows):
    full = [(s, y, p, v, None, "f", i, T0) for i, (s, y, p, v) in enumerate(rows)]
    return spark.createDataFrame(full, OBS_DDL)


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_best_year_cases(spark):
    rows = [("S1", 2000, "Q01", 1.0), ("S1", 2000, "Q02", 2.0), ("S1", 2001, "Q01", 2.0), ("S1", 2001, "Q05", 99.0),
            ("S2", 2000, "Q01", 2.0), ("S2", 2000, "Q01", 4.0), ("S2", 2001, "Q01", 5.0),
            ("S3", 2000, "Q01", 4.0), ("S3", 2001, "Q01", 1.0), ("S3", 2001, "Q02", 3.0),
            ("S4", 2000, "Q01", -2.0), ("S4", 2001, "Q01", None),
            ("S5", 2000, None, 9.0)]
    got = collect(obs_plans.best_year(obs_rows(spark, rows)), "series_id", "year", "value")
    assert got == [("S1", 2000, 3.0), ("S2", 2001, 5.0), ("S3", 2000, 4.0), ("S3", 2001, 4.0), ("S4", 2000, -2.0)]


def test_padded_annual_period_counts_as_its_own_period(spark):
    rows = [("S", 2000, "Q01", 1.0), ("S", 2000, "Q05 ", 10.0), ("S", 2000, "Q05", 100.0)]
    got = collect(obs_plans.yearly_sums(obs_rows(spark, rows)), "series_id", "year", "periods", "total")
    assert got == [("S", 2000, 2, 11.0)]


def test_unicode_trim_matches_python_strip(spark):
    # Made-up cells padded with the kinds of blanks seen in the raw files.
    samples = [" a ", " b ", "\tc\r\n", "d", "", "   ", "e f", "\x1cg\x1f", None]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(utrim("s")).collect()]
    assert got == [None if s is None else s.strip() for s in samples]


def test_missing_tokens_and_bad_lines_are_quarantined(spark):
    # Made-up raw data file lines, including malformed ones.
    lines = ["series_id\tyear\tperiod\tvalue\tfootnote_codes", "A  \t2001\tQ01\t  NA\t", "B\t2001\tQ02\t 1.5\tP\r",
             "C\t20x1\tQ01\t1\t", "D\t2001\tQ01\t1", "E\t2001\tQ01\tabc\t", "F\t 2002 \tQ03\tnull\tR"]
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)], "src_file string, line_no bigint, line string")
    got = {r["line_no"]: r for r in parse_lines(df).collect()}
    assert set(got) == {2, 3, 4, 5, 6, 7}
    assert got[2]["ok"] and got[2]["value"] is None and got[2]["series_id"] == "A  " and got[2]["footnote_codes"] == ""
    assert got[3]["ok"] and got[3]["value"] == 1.5 and got[3]["footnote_codes"] == "P"
    assert [got[i]["ok"] for i in (4, 5, 6)] == [False, False, False]
    assert got[5]["raw"] == "D\t2001\tQ01\t1" and got[5]["year"] is None
    assert got[7]["ok"] and got[7]["year"] == 2002 and got[7]["value"] is None


def test_population_stats_rows_two_to_seven(spark):
    data = [{"ID Year": y, "Population": p, "Nation": "X"} for y, p in zip(range(2020, 2012, -1), range(80, 0, -10))]
    body = json.dumps({"data": data})
    snaps = spark.createDataFrame([(1, "e", T0, 200, body), (2, "e", T0, 200, '{"data": [1,'), (3, "e", T0, 503, None)],
                                  "snapshot_id bigint, endpoint string, fetched_at timestamp_ntz, "
                                  "status_code int, body string")
    rows = population.population_stats(snaps).collect()
    assert len(rows) == 1 and rows[0]["n"] == 6
    assert rows[0]["mean"] == pytest.approx(35.0) and rows[0]["stdev"] == pytest.approx(math.sqrt(350))
    mean2013 = population.filtered_mean_population(snaps).collect()[0]["mean"]
    assert mean2013 == pytest.approx(45.0)


def test_shape_statistics_match_pandas(spark):
    rng = random.Random(3)
    rows = []
    for s in range(5):
        for t in range(3 + s * 3):
            rows.append((f"S{s}", 2000 + t // 4, t % 4 + 1, 2000 * 4 + t, 1, rng.gauss(100, 10)))
    rows += [("C", 2000, q, 8000 + q - 1, 1, 7.0) for q in (1, 2, 3, 4, 1)][:4]
    qs = spark.createDataFrame(rows, "series_id string, year bigint, quarter int, t bigint, rows bigint, value double")
    got = {r["series_id"]: r for r in series_stats.series_shape(qs).collect()}
    pdf = pd.DataFrame(rows, columns=["series_id", "year", "quarter", "t", "rows", "value"])
    for sid, g in pdf.groupby("series_id"):
        want_skew = g["value"].skew() if len(g) >= 3 else None
        want_kurt = g["value"].kurt() if len(g) >= 4 else None
        for got_v, want_v in ((got[sid]["skew"], want_skew), (got[sid]["kurt"], want_kurt)):
            if want_v is None:
                assert got_v is None
            else:
                assert got_v == pytest.approx(want_v, rel=1e-9, abs=1e-9)


def test_equal_width_bins_match_pandas_cut(spark):
    values = [1.0, 2.5, 2.5, 4.0, 7.3, 10.0, 3.3]
    qs = spark.createDataFrame([(f"S{i}", 2000, 1, v) for i, v in enumerate(values)],
                               "series_id string, year bigint, quarter int, value double")
    got = [r["bin"] for r in profiles.value_bins(qs).orderBy("series_id").collect()]
    want = list(pd.cut(pd.Series(values), 10, labels=False) + 1)
    assert got == want


def test_asof_join_matches_pandas_merge_asof(spark):
    left = pd.DataFrame({"day": [4, 11, 12, 30], "depot": ["north", "north", "quay", "quay"]})
    right = pd.DataFrame({"day": [0, 6, 11, 14, 26], "stock": [310, 295, 240, 228, 190]})
    for direction in ("backward", "forward", "nearest"):
        want = pd.merge_asof(left, right, on="day", direction=direction, tolerance=3)
        got = asof_join(spark.createDataFrame(left), spark.createDataFrame(right).withColumnRenamed("day", "counted"),
                        left_on="day", right_on="counted", left_keys=["day"], tolerance=3, direction=direction)
        got = {r["day"]: r["stock"] for r in got.collect()}
        for day, stock in zip(want["day"], want["stock"]):
            assert got[day] == (None if pd.isna(stock) else int(stock)), (direction, day)


@pytest.mark.parametrize("ranges", [1, 19])
@pytest.mark.parametrize("direction,allow_exact", [("backward", True), ("backward", False),
                                                   ("forward", True), ("forward", False)])
def test_asof_join_without_tolerance_matches_brute_force(spark, ranges, direction, allow_exact):
    rng = random.Random(3)
    # One heavy group, a few light ones, keys shared by both sides, and a left row without a key.
    left = [(i, rng.choice("hhhhab"), rng.randint(0, 60)) for i in range(80)] + [(80, "h", None), (81, None, 30)]
    right = [(rng.choice("hhhhabc"), rng.randint(0, 60), j) for j in range(50)] + [("h", None, 99), (None, 30, 98)]
    ldf = spark.createDataFrame(left, "id int, g string, t bigint")
    rdf = spark.createDataFrame(right, "g string, rt bigint, val int")
    out = asof_join(ldf, rdf, left_on="t", right_on="rt", left_keys=["id"], direction=direction, by=["g"],
                    allow_exact=allow_exact, ranges=ranges)
    got = {r["id"]: (r["rt"], r["val"]) for r in out.collect()}
    assert len(got) == len(left)
    for i, g, t in left:
        if t is None or g is None:
            assert got[i] == (None, None)
            continue
        if direction == "backward":
            cands = [(rt, v) for g2, rt, v in right if g2 == g and rt is not None and (rt < t or allow_exact and rt == t)]
            want = max(cands, key=lambda c: c[0], default=(None, None))
            assert got[i][0] == want[0], (i, got[i], want)
        else:
            cands = [(rt, v) for g2, rt, v in right if g2 == g and rt is not None and (rt > t or allow_exact and rt == t)]
            want = min(cands, key=lambda c: c[0], default=(None, None))
            assert got[i][0] == want[0], (i, got[i], want)
        # Among right rows sharing the matched key, any one may be picked.
        assert got[i][1] in {v for g2, rt, v in right if g2 == g and rt == want[0]} | ({None} if want[0] is None else set())


def test_ranges_follow_the_order_and_keep_equal_keys_together(spark):
    rng = random.Random(4)
    keys = [(rng.choice([None, *range(30)]), rng.choice("abc")) for _ in range(300)]
    got = {}
    for r in with_ranges(spark.createDataFrame(keys, "g int, s string"), ["g", "s"], 12).collect():
        got.setdefault((-1 if r["g"] is None else r["g"], r["s"]), set()).add(r["_range"])
    places = [got[k] for k in sorted(got)]
    assert all(len(p) == 1 for p in places)
    places = [min(p) for p in places]
    assert places == sorted(places) and len(set(places)) > 6


@pytest.mark.parametrize("ranges", [1, 19])
def test_exact_quantiles_match_numpy(spark, ranges):
    rng = random.Random(5)
    vals = [float(rng.randint(0, 60)) for _ in range(400)] + [None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = exact_quantiles(df, "v", qs, ranges=ranges)
    arr = np.array([v for v in vals if v is not None])
    for q in qs:
        assert got[q] == pytest.approx(float(np.quantile(arr, q)))


@pytest.mark.parametrize("ranges", [1, 4])
def test_sorted_codes_dense_and_ordered(spark, ranges):
    words = ["b", "a", "c", "a", "Z", "é", "ab", "b", None]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = dict(sorted_codes(df, "w", ranges=ranges).select("w", "code").collect())
    want = {w: i for i, w in enumerate(sorted({w for w in words if w is not None}))}
    assert got == want


@pytest.mark.parametrize("ranges", [1, 37])
def test_trailing_sums_match_brute_force(spark, ranges):
    rng = random.Random(11)
    # One heavy partition and a few light ones, with ties on the frame boundary.
    rows = sorted({("hot", rng.randint(0, 200)) for _ in range(120)} | {(f"p{i}", rng.randint(0, 200))
                                                                         for i in range(40)})
    data = [(p, t, rng.randint(1, 5)) for p, t in rows] + [(None, 3, 2), (None, 6, 4), (None, 40, 1)]
    df = spark.createDataFrame(data, "p string, t bigint, w bigint")
    got = {(r["p"], r["t"]): r["w_trailing"]
           for r in trailing_sums(df, ["p"], "t", ["w"], 7, ranges=ranges).collect()}
    for p, t, _ in data:
        assert got[(p, t)] == sum(w for q, u, w in data if q == p and t - 7 < u <= t)


def test_ewm_matches_pandas(spark):
    rows = [("S", 2000, q, 8000 + i, 1, v) for i, (q, v) in enumerate([(1, 1.0), (2, 3.0), (3, 2.0), (4, 8.0)])]
    rows.append(("S", 2001, 2, 8005, 1, 4.0))
    qs = spark.createDataFrame(rows, "series_id string, year bigint, quarter int, t bigint, rows bigint, value double")
    s = pd.Series([r[5] for r in rows])
    got = [r["ewm"] for r in quarter_windows.ewm_smoothing(qs).orderBy("t").collect()]
    assert got == pytest.approx(list(s.ewm(span=4, adjust=True).mean()))
    vol = quarter_windows.ewm_volatility(qs).orderBy("t").collect()
    want = s.ewm(span=4, adjust=True).var(bias=False)
    assert vol[0]["ewm_var"] is None
    assert [r["ewm_var"] for r in vol[1:]] == pytest.approx(list(want[1:]))


def test_title_helpers():
    assert title_case("unit LABOR costs: 2012=100, o'neil") == "Unit Labor Costs: 2012=100, O'Neil"
    assert search_form("Unit Labor Côsts ﬁ") == "unit labor costs fi"


@pytest.mark.parametrize("closed", ["both", "left", "right", "neither"])
def test_interval_join_matches_brute_force(spark, closed):
    rng = random.Random(21)
    points = [(k, rng.randint(0, 100)) for k in "ab" for _ in range(30)]
    spans = [(k, i, s, s + rng.randint(0, 25)) for k in "ab" for i, s in enumerate(rng.sample(range(0, 100), 12))]
    pdf = spark.createDataFrame(points, "k string, p bigint")
    sdf = spark.createDataFrame(spans, "k string, id int, lo bigint, hi bigint")
    got = sorted((r["k"], r["p"], r["id"]) for r in interval_join(pdf, sdf, "p", "lo", "hi", 10, ["k"], closed).collect())
    ok = {"both": lambda p, lo, hi: lo <= p <= hi, "left": lambda p, lo, hi: lo <= p < hi,
          "right": lambda p, lo, hi: lo < p <= hi, "neither": lambda p, lo, hi: lo < p < hi}[closed]
    want = sorted((k, p, i) for k, p in points for k2, i, lo, hi in spans if k == k2 and ok(p, lo, hi))
    assert got == want


def test_left_interval_join_keeps_unmatched_and_odd_points(spark):
    # Repeated points, a NULL point, a NULL key and a NULL tag must each come back as many times as given.
    points = [("a", 5, None), ("a", 5, None), ("a", 50, "x"), (None, 5, "y"), ("a", None, "z"), ("b", 12, None)]
    spans = [("a", 1, 0, 9), ("a", 2, 4, 30), ("b", 3, 20, 25)]
    pdf = spark.createDataFrame(points, "k string, p bigint, tag string")
    sdf = spark.createDataFrame(spans, "k string, id int, lo bigint, hi bigint")
    out = interval_join(pdf, sdf, "p", "lo", "hi", 10, ["k"], "both", how="left")
    assert out.columns == ["k", "p", "tag", "id", "lo", "hi"]
    got = sorted((r["k"] or "", r["p"] or -1, r["tag"] or "", r["id"] or 0) for r in out.collect())
    want = []
    for k, pt, tag in points:
        ids = [i for k2, i, lo, hi in spans if k is not None and pt is not None and k == k2 and lo <= pt <= hi]
        want += [(k or "", -1 if pt is None else pt, tag or "", i) for i in ids or [0]]
    assert got == sorted(want)


def test_top_growth_keeps_every_tie_at_the_cut(spark):
    # Growths 3.0, 2.0, then eight series tied at 1.0 across the cut of k = 4, and smaller ones.
    growth = {"A": 3.0, "B": 2.0, **{f"T{i}": 1.0 for i in range(8)}, "L1": 0.5, "L2": -0.5}
    rows = []
    for s, g in growth.items():
        rows += [(s, 2000, "Q01", 10.0), (s, 2001, "Q01", 10.0 * (1 + g))]
    rows += [("Z", 2000, "Q01", 0.0), ("Z", 2001, "Q01", 5.0), ("ONE", 2000, "Q01", 1.0)]
    got = sorted((r["series_id"], r["rank"]) for r in series_stats.top_growth_series(obs_rows(spark, rows), 4).collect())
    want = sorted((s, 1 + sum(1 for h in growth.values() if h > g)) for s, g in growth.items()
                  if 1 + sum(1 for h in growth.values() if h > g) <= 4)
    assert got == want
    assert len(got) == 10


@pytest.mark.parametrize("ranges", [1, 15])
def test_prior_max_matches_brute_force(spark, ranges):
    rng = random.Random(8)
    # A heavy partition, a NULL partition value, NULL values and repeated order keys.
    rows = [(rng.choice(["h", "h", "h", "a", None]), rng.randint(0, 30), rng.choice([None, *range(50)]))
            for _ in range(90)]
    df = spark.createDataFrame([(p, t, i, v) for i, (p, t, v) in enumerate(rows)], "p string, t int, i int, v int")
    got = {r["i"]: r["_prior_max"] for r in prior_max(df, ["t", "i"], "v", ["p"], ranges=ranges)
           .collect()}
    for i, (p, t, _) in enumerate(rows):
        earlier = [v for j, (q, u, v) in enumerate(rows) if q == p and (u, j) < (t, i) and v is not None]
        assert got[i] == (max(earlier) if earlier else None), i


def test_quarterly_means_do_not_depend_on_row_order(spark):
    values = [0.1, 0.2, 0.3, 1e16, 1.1, 7.7, 3.3, 0.7]
    rows = [("A", 2000, "Q01", v, None) for v in values]
    schema = "series_id string, year long, period string, value double, loaded_at timestamp_ntz"
    means = {obs_plans.quarterly_series(spark.createDataFrame(order, schema).repartition(n)).first()["value"]
             for order in (rows, rows[::-1], rows[3:] + rows[:3]) for n in (1, 3)}
    assert len(means) == 1


def test_line_parser_rejects_number_suffixes_and_overflowing_years(spark):
    lines = [("f", 2, "S\t2000\tQ01\t1.5f\t"), ("f", 3, "S\t" + "9" * 20 + "\tQ01\t1\t"), ("f", 4, "S\t2000\tQ01\t.5e1\t")]
    found = parse_lines(spark.createDataFrame(lines, "src_file string, line_no long, line string")).collect()
    assert [(r["ok"], r["value"]) for r in sorted(found, key=lambda r: r["line_no"])] == [(False, None), (False, None), (True, 5.0)]


def test_catalog_key_check_stops_before_any_action(spark):
    with pytest.raises(ValueError, match="catalog_series_id_unique"):
        catalog.catalog_key_check(spark.createDataFrame([("A",), ("A",)], "series_id string"))


def test_spans_with_one_start_do_not_overlap_an_earlier_one(spark):
    rows = [("a", 2000, 2005), ("b", 2000, 2001), ("c", 2005, 2006), ("d", 2008, 2009)]
    spans = spark.createDataFrame([(s, "1", "2", b, "Q01", e, "Q04") for s, b, e in rows],
                                  "series_id string, sector_code string, measure_code string, begin_year long, "
                                  "begin_period string, end_year long, end_period string")
    found = {r["series_id"]: r["overlaps_earlier"] for r in catalog.span_overlaps(spans).collect()}
    assert found == {"a": False, "b": False, "c": True, "d": False}


def test_whole_numbers_have_no_exponent_at_any_size(spark):
    body = '{"data": [{"a": 12345678901234567, "b": 1e17, "c": 12345678901234567.5, "d": 0.25, "e": 3.0}]}'
    snaps = spark.createDataFrame([(1, "e", T0, 200, body)],
                                  "snapshot_id bigint, endpoint string, fetched_at timestamp_ntz, "
                                  "status_code int, body string")
    got = {r["field"]: r["value"] for r in population.population_long(snaps).collect()}
    assert got["a"] == "12345678901234567" and got["b"] == "100000000000000000"
    assert got["d"] == "0.25" and got["e"] == "3"
    assert got["c"] != "12345678901234567"


def test_small_spreads_keep_their_shape_and_constant_series_have_none(spark):
    values = {"tiny": [1e-9 * v for v in (1, 2, 2, 3, 9, 4, 2, 1)], "flat": [0.1] * 8}
    rows = [(s, 4 * 2000 + i, v) for s, vs in values.items() for i, v in enumerate(vs)]
    qs = spark.createDataFrame(rows, "series_id string, t int, value double")
    whole = {r["series_id"]: (r["skew"], r["kurt"]) for r in series_stats.series_shape(qs).collect()}
    full = quarter_windows.rolling_volatility(qs).where("skew8 IS NOT NULL")
    last = {r["series_id"]: (r["skew8"], r["kurt8"]) for r in full.collect()}
    want = pd.Series(values["tiny"]) * 1e9
    for got in (whole, last):
        assert got["flat"] == (0.0, 0.0)
        assert got["tiny"] == pytest.approx((want.skew(), want.kurt()))


def test_widening_a_repeated_quarter_fails(spark):
    rows = obs_rows(spark, [("A", 2000, "Q01", 1.0), ("A", 2000, "Q02", 2.0)])
    assert [tuple(r) for r in reshape.widen_quarters(rows).collect()] == [("A", 2000, 1.0, 2.0, None, None)]
    with pytest.raises(Exception, match="repeated key in quarter 1"):
        reshape.widen_quarters(rows.unionByName(rows.where("period = 'Q01'"))).collect()


def test_nested_table_cells_keep_their_own_tables():
    html = ("<table><tr><td>a<table><tr><th>in</th><td>ner</td></tr></table> z</td><td>b</td></tr>"
            "<tr><td>c</td></tr></table><table><td>loose")
    assert table_cells(html) == [(0, 0, 0, "a z"), (0, 0, 1, "b"), (0, 1, 0, "c"), (1, 0, 0, "in"), (1, 0, 1, "ner"),
                                 (2, 0, 0, "loose")]
