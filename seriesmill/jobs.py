"""Runnable jobs: each reads the stored tables under ``data_dir`` and returns the
result DataFrame (lazily, unless the job has side effects to perform first).

These are the entry points a scheduler or notebook calls; the transformations
themselves live in ``seriesmill.plans`` and take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.plans import (across_series, catalog, custom, dictionary, exchange, loads, mirror, outages, peers, pipeline, population, profiles,
                              quarter_windows, raw_files, reshape, seasonal, series_stats, sync, titles, versions, vintages)
from seriesmill.plans import observations as obs_plans
from seriesmill.session import checkpoint_root, work_dir
from seriesmill.sources import delimited, headed, html, listing, tables, transfer
from seriesmill.streaming import incremental


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.observations(spark, data_dir)


# --- observation reports ---------------------------------------------------

def best_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs_plans.best_year(_obs(spark, data_dir))


def yearly_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs_plans.yearly_sums(_obs(spark, data_dir))


def series_max(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs_plans.series_max(_obs(spark, data_dir))


def period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs_plans.period_means(_obs(spark, data_dir))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs_plans.filter_audit(_obs(spark, data_dir))


def series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs_plans.series_report(_obs(spark, data_dir))


def trimmed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs_plans.trimmed_observations(_obs(spark, data_dir))


def clean_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs_plans.clean_quarters(_obs(spark, data_dir))


def quarterly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs_plans.quarterly_series(_obs(spark, data_dir))


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs_plans.dedupe_observations(_obs(spark, data_dir))


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs_plans.revision_diff(_obs(spark, data_dir))


def patched_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs_plans.patched_observations(_obs(spark, data_dir))


# --- per-series statistics -------------------------------------------------

def _qs(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs_plans.quarterly_series(_obs(spark, data_dir))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs_plans.clean_quarters(_obs(spark, data_dir))


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.series_catalog(spark, data_dir)


def _snaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.api_snapshots(spark, data_dir)


def series_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.series_dispersion(_qs(spark, data_dir))


def series_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.series_shape(_qs(spark, data_dir))


def series_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.series_quantiles(_qs(spark, data_dir))


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.series_summary(_clean(spark, data_dir))


def series_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.series_flags(_obs(spark, data_dir))


def value_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.value_modes(_clean(spark, data_dir))


def peak_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.peak_quarter(_qs(spark, data_dir))


def yearly_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.yearly_ohlc(_qs(spark, data_dir))


def lag_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.lag_autocorrelation(_qs(spark, data_dir))


def rank_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.rank_trend(_qs(spark, data_dir))


def share_of_series_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.share_of_series_mean(_qs(spark, data_dir))


def complete_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.complete_series(_qs(spark, data_dir))


def series_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.series_cadence(_qs(spark, data_dir))


def clipped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.clipped_values(_qs(spark, data_dir))


def latest_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.latest_quarters(_qs(spark, data_dir))


def year_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.year_ranks(_obs(spark, data_dir))


def top_growth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.top_growth_series(_obs(spark, data_dir))


# --- quarter windows -------------------------------------------------------

def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarter_windows.running_totals(_qs(spark, data_dir))


def quarter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarter_windows.quarter_growth(_qs(spark, data_dir))


def filled_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarter_windows.filled_quarters(_qs(spark, data_dir))


def interpolated_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarter_windows.interpolated_quarters(_qs(spark, data_dir))


def rolling_four_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarter_windows.rolling_four_quarters(_qs(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarter_windows.rolling_volatility(_qs(spark, data_dir))


def rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarter_windows.rolling_median(_qs(spark, data_dir))


def rolling_hot_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarter_windows.rolling_hot_correlation(_qs(spark, data_dir))


def weighted_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarter_windows.weighted_smoothing(_qs(spark, data_dir))


def expanding_record_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarter_windows.expanding_record_highs(_qs(spark, data_dir))


def ewm_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarter_windows.ewm_smoothing(_qs(spark, data_dir))


def ewm_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarter_windows.ewm_volatility(_qs(spark, data_dir))


def monthly_upsample(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarter_windows.monthly_upsample(_qs(spark, data_dir))


# --- reshaping ------------------------------------------------------------

def quarter_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.quarter_pivot(_clean(spark, data_dir))


def quarter_pivot_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.quarter_pivot_strict(_obs(spark, data_dir))


def quarter_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.quarter_unpivot(reshape.quarter_pivot(_clean(spark, data_dir)))


def sector_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.sector_year_totals(_clean(spark, data_dir), _catalog(spark, data_dir))


def footnote_period_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.footnote_period_crosstab(_obs(spark, data_dir))


# --- profiles, encodings and footnotes -------------------------------------

def value_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.value_bins(_qs(spark, data_dir))


def value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.value_deciles(_qs(spark, data_dir))


def series_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.series_codes(_obs(spark, data_dir))


def observations_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.observations_profile(_obs(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.missing_value_profile(_obs(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_value_quantiles(_obs(spark, data_dir))


def approx_distinct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_distinct_series(_obs(spark, data_dir))


def sample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.sample_series(_qs(spark, data_dir))


def row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.row_fingerprints(_obs(spark, data_dir))


def series_id_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.series_id_parts(_obs(spark, data_dir))


def footnote_code_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.footnote_code_normalize(_obs(spark, data_dir))


def footnote_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.footnote_frequencies(_obs(spark, data_dir), tables.footnotes(spark, data_dir))


def footnote_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.footnote_indicators(_obs(spark, data_dir))


# --- raw data files ----------------------------------------------------------

def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return delimited.parse_lines(tables.tsv_lines(spark, data_dir))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw lines, write parsed rows and quarantined lines as two tables, read both back."""
    out = work_dir(spark, "read_observations")
    parsed_path, quarantine_path = f"{out}/parsed", f"{out}/quarantine"
    delimited.write_parsed(_parsed(spark, data_dir), parsed_path, quarantine_path)
    return delimited.read_parsed(spark, parsed_path, quarantine_path)


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series, year and value of every data line, found by each file's own header."""
    return headed.read_delimited(tables.tsv_lines(spark, data_dir))


def file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return headed.file_schemas(tables.tsv_lines(spark, data_dir))


# --- catalog ---------------------------------------------------------------

def observations_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.observations_with_catalog(_obs(spark, data_dir), _catalog(spark, data_dir))


def orphan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.orphan_observations(_obs(spark, data_dir), _catalog(spark, data_dir))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_coverage(_obs(spark, data_dir), _catalog(spark, data_dir))


def span_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.span_violations(_obs(spark, data_dir), _catalog(spark, data_dir))


def catalog_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_key_check(_catalog(spark, data_dir))


def catalog_year_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_year_grid(_clean(spark, data_dir), _catalog(spark, data_dir))


def weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.weighted_index(_qs(spark, data_dir), _catalog(spark, data_dir))


def quarter_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.quarter_spine(_catalog(spark, data_dir))


# --- typed and raw rows together ---------------------------------------------

def combined_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_files.combined_files(_obs(spark, data_dir), _parsed(spark, data_dir))


def series_set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_files.series_set_ops(_obs(spark, data_dir), _parsed(spark, data_dir))


# --- population API ----------------------------------------------------------

def population_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.population_stats(_snaps(spark, data_dir))


def filtered_mean_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.filtered_mean_population(_snaps(spark, data_dir))


def current_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.current_population(_snaps(spark, data_dir))


def coerce_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.coerce_population(_snaps(spark, data_dir))


def population_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.population_long(_snaps(spark, data_dir))


def population_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.population_estimate(_snaps(spark, data_dir))


def ordered_population_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.ordered_population_merge(_snaps(spark, data_dir))


def snapshot_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.snapshot_compare(_snaps(spark, data_dir))


def series_with_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.series_with_population(_obs(spark, data_dir), _snaps(spark, data_dir))


def asof_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.asof_population(_obs(spark, data_dir), _snaps(spark, data_dir))


def read_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every accepted response; rejected snapshots are written aside with a reason."""
    snaps = _snaps(spark, data_dir)
    population.rejected_snapshots(snaps).write.mode("overwrite").parquet(
        f"{work_dir(spark, 'read_population')}/rejected")
    return population.read_population(snaps)


# --- load times and calendars ------------------------------------------------

def load_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.load_calendar_fields(_obs(spark, data_dir))


def load_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.load_time_buckets(_obs(spark, data_dir))


def loads_between_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.loads_between_times(_obs(spark, data_dir))


def loads_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.loads_daily(_obs(spark, data_dir))


def loads_trailing_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.loads_trailing_7d(_obs(spark, data_dir))


def business_day_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.business_day_lag(_obs(spark, data_dir))


def quarter_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.quarter_periods(_obs(spark, data_dir))


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.publication_lag(_clean(spark, data_dir))


# --- catalog titles ----------------------------------------------------------

def title_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.title_normalize(_catalog(spark, data_dir))


def title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.title_search(_catalog(spark, data_dir))


def title_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.title_text_stats(_catalog(spark, data_dir))


# --- directory listings and the mirror ---------------------------------------

def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.listing_pages(spark, data_dir)


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.latest_listing(_pages(spark, data_dir))


def _mirrored(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync.mirror_objects(tables.stored_objects(spark, data_dir), _pages(spark, data_dir))


def parse_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.parse_listing(_pages(spark, data_dir))


def latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(spark, data_dir)


def listing_times_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.listing_times_utc(_pages(spark, data_dir))


def file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.file_versions(_pages(spark, data_dir))


def loads_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.loads_by_version(_obs(spark, data_dir), _pages(spark, data_dir))


def mirror_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mirrored(spark, data_dir)


def sync_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync.sync_new_files(_latest(spark, data_dir), _mirrored(spark, data_dir))


def sync_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync.sync_changed_files(_latest(spark, data_dir), _mirrored(spark, data_dir),
                                   tables.manifest(spark, data_dir))


def sync_stale_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync.sync_stale_objects(_latest(spark, data_dir), _mirrored(spark, data_dir))


def _saved_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = _latest(spark, data_dir)
    checkpoint_root(spark)
    return mirror.save_plan(latest.checkpoint(), _mirrored(spark, data_dir), tables.manifest(spark, data_dir),
                            f"{work_dir(spark, 'sync_plan')}/plan")


def mirror_sync(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                state_dir: str | None = None) -> DataFrame:
    """One mirror run from the stored listing, inventory and manifest: plans, downloads, publishes; returns the plan.

    Called again with the same folders, it goes on from what the last run left there.
    """
    plan, _ = mirror.run_sync(spark, _pages(spark, data_dir), store_dir or work_dir(spark, "store"),
                              state_dir or work_dir(spark, "sync_state"), allow_network=transfer.network_allowed(spark),
                              inventory=tables.stored_objects(spark, data_dir),
                              first_manifest=tables.manifest(spark, data_dir))
    return plan


def manifest_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest after applying the plan, published as a new version next to the current one."""
    plan = _saved_plan(spark, data_dir)
    nxt = sync.manifest_next(tables.manifest(spark, data_dir), plan, _latest(spark, data_dir))
    root = f"{work_dir(spark, 'manifest')}/manifest"
    tables.manifest(spark, data_dir).select("dir", "file", "date", "time", "size").write.parquet(f"{root}/version=1")
    path = mirror.write_new_version(nxt, root)
    return spark.read.parquet(path)


def fetch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the planned inserts and updates; one outcome row per URL (network gated by a setting)."""
    plan = _saved_plan(spark, data_dir).where(F.col("action").isin("insert", "update"))
    out = transfer.fetch_urls(plan, transfer.network_allowed(spark))
    return out.select("url", "status", "ok", "error", F.length("content").cast("long").alias("bytes"))


def land_api_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the newest successful response of every endpoint as a stored object, then report it."""
    plan_path = f"{work_dir(spark, 'landing')}/plan"
    population.landing_plan(_snaps(spark, data_dir)).write.parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    store = work_dir(spark, "store")
    transfer.write_objects(plan, store).write.parquet(f"{plan_path}-outcomes")
    return plan.select("endpoint", "snapshot_id", "fetched_at", "object_key", "body", "valid_json")


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return html.html_table_cells(listing.usable_pages(_pages(spark, data_dir)))


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One full run: sync the mirror, land the API responses, write the three reports."""
    return pipeline.run_reports(spark, data_dir, work_dir(spark, "run"))


# --- exchange formats --------------------------------------------------------

def export_reports_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-year report as CSV with a header, read back and checked against what was written."""
    out = work_dir(spark, "export_csv")
    source_path = f"{out}/best_year.parquet"
    obs_plans.best_year(_obs(spark, data_dir)).write.parquet(source_path)
    written = spark.read.parquet(source_path)
    exchange.write_report_csv(written, f"{out}/csv")
    back = exchange.read_report_csv(spark, f"{out}/csv")
    if written.exceptAll(back).limit(1).count() or back.exceptAll(written).limit(1).count():
        raise RuntimeError("CSV round trip changed the report")
    return back


def partitioned_observations(spark: SparkSession, data_dir: str, lo: int = 2010, hi: int = 2015) -> DataFrame:
    path = f"{work_dir(spark, 'by_year')}/observations"
    exchange.write_partitioned(obs_plans.trimmed_observations(_obs(spark, data_dir)), path)
    return exchange.read_partition_range(spark, path, lo, hi)


def observations_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{work_dir(spark, 'json_lines')}/observations"
    exchange.write_json_lines(_obs(spark, data_dir), path)
    return exchange.read_json_lines(spark, path)


def orc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{work_dir(spark, 'orc')}/series_catalog"
    return exchange.orc_round_trip(_catalog(spark, data_dir), path,
                                   ["series_id", "measure_code", "begin_year", "end_year", "series_title"])


def arrow_ipc_files(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "arrow")
    qs = _qs(spark, data_dir)
    exchange.write_arrow_ipc(qs, f"{out}/files").write.parquet(f"{out}/written")
    return exchange.read_arrow_ipc(spark, f"{out}/files", qs.schema)


def xml_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{work_dir(spark, 'xml')}/series_catalog"
    exchange.write_xml(_catalog(spark, data_dir), path, "series", "catalog")
    return exchange.read_xml(spark, path, "series", "series_id string, sector_code string, series_title string")


# --- streaming ---------------------------------------------------------------
# A job called again with the same ``state_dir`` goes on where it stopped; without one it starts afresh.

def incremental_best_year(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Best year kept current by a stream over the observation rows; returns the published report."""
    report = incremental.incremental_best_year(spark, incremental.table_glob(data_dir, "observations"),
                                               state_dir or work_dir(spark, "incremental_best_year"))
    return spark.read.parquet(incremental.latest_batch(spark, report))


def stream_latest_values(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    target = incremental.stream_latest_values(spark, incremental.table_glob(data_dir, "observations"),
                                              state_dir or work_dir(spark, "latest_values"))
    return (incremental.read_latest_values(spark, target)
            .select("series_id", "year", "period", "value", "footnote_codes", "loaded_at"))


def stream_raw_files(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    parsed, quarantine = incremental.stream_raw_files(spark, incremental.table_glob(data_dir, "tsv_lines"),
                                                      state_dir or work_dir(spark, "raw_files"))
    return incremental.read_appended(spark, parsed).unionByName(incremental.read_appended(spark, quarantine))


def online_ewm_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    updates = incremental.online_ewm_stream(spark, incremental.table_glob(data_dir, "observations"),
                                            state_dir or work_dir(spark, "online_ewm"))
    return incremental.read_appended(spark, updates, incremental.EWM_OUTPUT)


# --- user functions and added jobs -------------------------------------------

def custom_series_function(spark: SparkSession, data_dir: str) -> DataFrame:
    return custom.custom_series_function(_qs(spark, data_dir))


def quarter_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return across_series.quarter_quantiles(_qs(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return across_series.measure_correlations(_qs(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return across_series.review_sample(_qs(spark, data_dir))


def arrival_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return across_series.arrival_outliers(_obs(spark, data_dir))


def user_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    return across_series.user_aggregate(_clean(spark, data_dir))


def adjustment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarter_windows.adjustment_correlation(_qs(spark, data_dir))


def span_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.span_events(_catalog(spark, data_dir))


def rebased_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.rebased_series(_qs(spark, data_dir), _catalog(spark, data_dir))


def annual_average_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return obs_plans.annual_average_check(_obs(spark, data_dir))


def source_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return outages.source_outages(_snaps(spark, data_dir), _pages(spark, data_dir))


def series_dictionary(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The saved dictionary at ``path``, extended by the series that it lacks."""
    return dictionary.extend_dictionary(dictionary.seen_ids(_obs(spark, data_dir)), path or f"{work_dir(spark, 'dictionary')}/series")


def span_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.span_overlaps(_catalog(spark, data_dir))


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.delivery_summary(_obs(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_stats.revision_history(_clean(spark, data_dir))


def sector_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    return peers.sector_peers(_qs(spark, data_dir))


def quarter_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return peers.quarter_likeness(_qs(spark, data_dir))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal.seasonal_adjustment(_qs(spark, data_dir))


def series_forecast(spark: SparkSession, data_dir: str, target: int | None = None) -> DataFrame:
    return seasonal.series_forecast(_qs(spark, data_dir), target)


def report_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    return vintages.report_vintages(_obs(spark, data_dir))


def rebuilt_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.rebuilt_catalog(_qs(spark, data_dir), _catalog(spark, data_dir))


def population_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return population.population_audit(_snaps(spark, data_dir))


def mirror_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sync.mirror_integrity(_latest(spark, data_dir), _mirrored(spark, data_dir), tables.manifest(spark, data_dir), _pages(spark, data_dir))
