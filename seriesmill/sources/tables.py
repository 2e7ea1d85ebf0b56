"""Access to the stored input tables.

Every table is one Parquet dataset named ``<name>.parquet`` inside a data folder.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan, so the
helpers never select columns themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "observations", "series_catalog", "footnotes", "tsv_lines", "api_snapshots",
    "listing_pages", "manifest", "stored_objects",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_catalog")


def footnotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "footnotes")


def tsv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tsv_lines")


def api_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_snapshots")


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "manifest")


def stored_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_objects")
