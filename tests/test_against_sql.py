"""Every job that has a DuckDB statement returns the statement's rows, on the
smallest tables and on the copy of the tables with NULLs, repeated rows and
repeated keys."""

import os

import pytest

from compare import assert_same_rows
from seriesmill import jobs
from seriesmill.plans import (across_series, catalog, dictionary, exchange, loads, observations, outages, peers, population, profiles, quarter_windows,
                              raw_files, reshape, seasonal, series_stats, sync, titles, versions, vintages)
from seriesmill.sources import delimited, headed, listing
from seriesmill.streaming import incremental

MODULES = (observations, series_stats, quarter_windows, reshape, profiles, catalog, raw_files, population,
           loads, peers, seasonal, titles, listing, sync, exchange, incremental, delimited, headed, versions, vintages, across_series, dictionary, outages)


def _pairs():
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                fn = getattr(jobs, name, None)
                if fn is not None:
                    out.append((name, fn, getattr(mod, attr)))
    return sorted(out, key=lambda p: p[0])


PAIRS = _pairs()
STREAMING = {"incremental_best_year", "stream_latest_values", "stream_raw_files"}


def test_statements_cover_most_jobs():
    assert len(PAIRS) >= 90


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_statement(spark, data_root, folder, name, fn, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    if folder == "odd" and name in STREAMING:
        pytest.skip("streams are checked on the regular tables")
    assert_same_rows(fn(spark, data_dir), sql, data_dir)
