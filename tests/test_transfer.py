"""Downloads, object writes and the full pipeline run."""

import gzip
import os
import zlib

import pytest

from seriesmill import jobs
from seriesmill.plans import observations as obs_plans
from seriesmill.plans import population
from seriesmill.sources import tables


def test_fetch_files_job_reports_one_row_per_planned_url(spark, sf_small):
    out = jobs.fetch_files(spark, sf_small).collect()
    planned = jobs.mirror_sync(spark, sf_small).where("action IN ('insert', 'update')").count()
    assert len(out) == planned
    assert all(not r["ok"] and r["error"] for r in out)  # network access is off by default


def test_run_reports_writes_the_three_reports(spark, sf_small):
    summary = {r["step"]: r for r in jobs.run_reports(spark, sf_small).collect()}
    assert set(summary) == {"sync", "land_api", "population_stats", "best_year", "series_report"}
    obs = tables.observations(spark, sf_small)
    assert summary["best_year"]["rows"] == obs_plans.best_year(obs).count()
    assert summary["series_report"]["rows"] == obs_plans.series_report(obs).count()
    snaps = tables.api_snapshots(spark, sf_small)
    assert summary["population_stats"]["rows"] == population.population_stats(snaps).count()
    assert summary["land_api"]["rows"] == population.landing_plan(snaps).where("body IS NOT NULL").count()
