"""Physical plans have the shape the jobs are designed for."""

import inspect

import pytest

from seriesmill import jobs
from seriesmill.operators import differences

# Jobs whose plans legitimately gather rows into one partition, each over a table
# bounded by the calendar or a small vocabulary (see the job docstrings).
BOUNDED_SINGLE_PARTITION = {
    "top_growth_series", "ordered_population_merge", "business_day_lag", "footnote_frequencies",
    "filter_audit", "missing_value_profile", "approx_value_quantiles", "value_bins", "loads_daily",
    "footnote_period_crosstab", "observations_profile", "run_reports",
    # one row per check
    "catalog_key_check",
    # a single bucket of the running-total helper, which holds at most its bucket size of distinct values
    "series_codes",
    # a largest year: one row per task
    "report_vintages", "series_forecast",
    # running totals over quarters: one row per range of them
    "span_events",
}
EAGER = {"run_reports", "fetch_files", "land_api_snapshot", "incremental_best_year", "stream_latest_values",
         "stream_raw_files", "online_ewm_stream"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def job_names():
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"] and n not in EAGER)


@pytest.mark.parametrize("name", job_names())
def test_no_nested_loop_or_single_partition(spark, sf_small, name):
    text = plan_text(getattr(jobs, name)(spark, sf_small))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    if name not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in text, text


def test_scans_push_filters_and_prune_columns(spark, sf_small):
    text = plan_text(jobs.best_year(spark, sf_small))
    assert "PushedFilters: [Not(EqualNullSafe(period,Q05))" in text or "EqualNullSafe(period,Q05)" in text
    assert "ReadSchema: struct<series_id:string,year:bigint,period:string,value:double>" in text
    assert "TakeOrderedAndProject" in plan_text(jobs.series_report(spark, sf_small))


def test_aggregates_are_partial_before_the_shuffle(spark, sf_small):
    for name in ("quarterly_series", "dedupe_observations", "current_population", "series_summary"):
        text = plan_text(getattr(jobs, name)(spark, sf_small))
        assert "partial_" in text, name


@pytest.mark.parametrize("name", ["series_summary", "report_vintages"])
def test_aggregates_with_many_groups_are_dealt_by_the_number_of_rows(spark, sf_small, name):
    assert "REPARTITION_BY_NUM" in plan_text(getattr(jobs, name)(spark, sf_small))


def test_compared_rows_are_dealt_by_their_number(spark):
    left = spark.range(100).selectExpr("id", "cast(id as string) as name")
    different = differences.table_differences(left, left.where("id % 10 > 0"))
    assert "REPARTITION_BY_NUM" in plan_text(different)
    assert different.count() == 10
