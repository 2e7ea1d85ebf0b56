"""One complete run: mirror the source directories, land the API responses, and
compute and write the three reports (population statistics, best year per
series, and the series report).

Every step writes its output before the next step starts, so a failed run can be
inspected and re-run; the summary lists what each step wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesmill.plans import mirror, observations, population
from seriesmill.sources import tables, transfer


def run_reports(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    store, state, reports = f"{out_root}/store", f"{out_root}/state", f"{out_root}/reports"
    allow = transfer.network_allowed(spark)
    summary = []

    _, uploads = mirror.run_sync(spark, tables.listing_pages(spark, data_dir), store, state, allow_network=allow,
                                 inventory=tables.stored_objects(spark, data_dir),
                                 first_manifest=tables.manifest(spark, data_dir))
    summary.append(("sync", f"{state}/manifest", uploads.count()))

    snaps = tables.api_snapshots(spark, data_dir)
    landing_path = f"{state}/landing"
    population.landing_plan(snaps).write.parquet(landing_path)
    landed = transfer.write_objects(spark.read.parquet(landing_path), store)
    landed.write.parquet(f"{landing_path}-outcomes")
    summary.append(("land_api", store, spark.read.parquet(f"{landing_path}-outcomes").count()))

    obs = tables.observations(spark, data_dir)
    for name, df in (("population_stats", population.population_stats(snaps)),
                     ("best_year", observations.best_year(obs)),
                     ("series_report", observations.series_report(obs))):
        path = f"{reports}/{name}"
        df.write.parquet(path)
        summary.append((name, path, spark.read.parquet(path).count()))

    return spark.createDataFrame(summary, "step string, output string, rows bigint")
