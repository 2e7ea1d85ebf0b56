"""Results do not depend on the partition count; tie, NULL and gap rules of the window jobs."""

from datetime import datetime

import pytest

from compare import assert_frames_close
from seriesmill import jobs
from seriesmill.plans import observations as obs_plans
from seriesmill.plans import quarter_windows

QS_DDL = "series_id string, year bigint, quarter int, t bigint, rows bigint, value double"
OBS_DDL = ("series_id string, year bigint, period string, value double, footnote_codes string, "
           "src_file string, line_no bigint, loaded_at timestamp_ntz")


@pytest.mark.parametrize("name", ["best_year", "series_codes", "value_deciles", "loads_trailing_7d",
                                  "dedupe_observations", "sector_year_totals", "rolling_volatility"])
def test_results_do_not_depend_on_partition_count(spark, sf_small, name):
    fn = getattr(jobs, name)
    frames = []
    for parts in (1, 13):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            frames.append(fn(spark, sf_small).toPandas())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_frames_close(frames[0], frames[1], list(frames[0].columns))


def test_series_report_ties_go_to_the_earliest_year_and_nulls_last(spark):
    t0 = datetime(2020, 1, 1)
    rows = [(" QPS99999011", 2003, "Q01", 5.0, "P", "f", 1, t0), ("QPS99999011", 2001, " Q01", 5.0, None, "f", 2, t0),
            ("QPS99999011", 2000, "Q01", None, None, "f", 3, t0), ("QPS99999011", 2002, "q01", 9.0, None, "f", 4, t0),
            ("QPS99999011", 1999, "Q05", 99.0, None, "f", 5, t0)]
    got = obs_plans.series_report(spark.createDataFrame(rows, OBS_DDL)).collect()
    assert [tuple(r) for r in got] == [("QPS99999011", 2001, "Q01", 5.0)]


def test_growth_is_null_after_a_zero_or_a_gap(spark):
    rows = [("S", 2000, 1, 8000, 1, 0.0), ("S", 2000, 2, 8001, 1, 2.0), ("S", 2000, 4, 8003, 1, 3.0),
            ("S", 2001, 1, 8004, 1, 4.0)]
    got = {r["t"]: r for r in quarter_windows.quarter_growth(spark.createDataFrame(rows, QS_DDL)).collect()}
    assert got[8001]["prev_value"] == 0.0 and got[8001]["pct_change"] is None and got[8001]["diff"] == 2.0
    assert got[8003]["prev_value"] is None and got[8003]["pct_change"] is None
    assert got[8004]["pct_change"] == pytest.approx(4.0 / 3.0 - 1) and got[8004]["yoy_pct"] is None


def test_rolling_frames_shrink_over_gaps(spark):
    rows = [("S", 2000, q, 8000 + q - 1, 1, float(q)) for q in (1, 2, 3, 4)] + [("S", 2001, 2, 8005, 1, 6.0)]
    got = {r["t"]: r for r in quarter_windows.rolling_four_quarters(spark.createDataFrame(rows, QS_DDL)).collect()}
    assert got[8003]["n"] == 4 and got[8003]["sum4"] == 10.0 and got[8000]["lead_mean4"] == 2.5
    assert got[8005]["n"] == 3 and got[8005]["sum4"] is None
    assert got[8002]["lead_mean4"] is None
