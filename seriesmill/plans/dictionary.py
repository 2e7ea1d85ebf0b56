"""Whole-number codes for series ids, in a dictionary that only grows.

Codes already given never change: new ids get the codes after the last one.  Each
extension is written as new files beside the old ones, so readers and earlier
encodings of data stay valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.functions.text import utrim
from seriesmill.operators.ordering import cumulative_weights, sorted_codes
from seriesmill.plans.sql_text import duck_trim
from seriesmill.sources.folders import complete_numbers

DICTIONARY_SCHEMA = "series_id string, code bigint, version bigint, added_on date"


def seen_ids(obs: DataFrame) -> DataFrame:
    """Every trimmed series id with the day on which it was first loaded."""
    ids = obs.select(utrim("series_id").alias("series_id"), "loaded_at").where(F.col("series_id").isNotNull())
    return ids.groupBy("series_id").agg(F.to_date(F.min("loaded_at")).alias("added_on"))


def new_entries(known: DataFrame, seen: DataFrame) -> DataFrame:
    """Entries for the ids of ``seen`` that ``known`` lacks, by day and then by id; codes and versions go on from ``known``."""
    last = known.agg(F.coalesce(F.max("code"), F.lit(-1)).alias("code"), F.coalesce(F.max("version"), F.lit(0)).alias("version")).first()
    new = seen.join(known.select("series_id"), "series_id", "left_anti").withColumn("one", F.lit(1).cast("long"))
    coded = cumulative_weights(new, ["added_on", "series_id"], "one").drop("one")
    days = sorted_codes(coded, "added_on", "day")
    return coded.join(days, "added_on").select("series_id", (F.col("_cum_one") + last["code"]).alias("code"),
                                               (F.col("day") + 1 + last["version"]).alias("version"), "added_on")


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    parts = complete_numbers(spark, path, "part")
    return spark.read.schema(DICTIONARY_SCHEMA).parquet(*(f"{path}/part={n}" for n in parts)) if parts else \
        spark.createDataFrame([], DICTIONARY_SCHEMA)


def extend_dictionary(seen: DataFrame, path: str) -> DataFrame:
    """Add the new ids of ``seen`` to the dictionary saved at ``path``, which is made if need be, and return it all."""
    spark = seen.sparkSession
    parts = complete_numbers(spark, path, "part")
    new_entries(read_dictionary(spark, path), seen).write.parquet(f"{path}/part={parts[-1] + 1 if parts else 0}")
    return read_dictionary(spark, path)


# --- statement for DuckDB ----------------------------------------------------

SERIES_DICTIONARY_SQL = f"""
WITH i AS (SELECT {duck_trim('series_id')} AS series_id, CAST(min(loaded_at) AS DATE) AS added_on FROM observations
           WHERE series_id IS NOT NULL GROUP BY 1)
SELECT series_id, row_number() OVER (ORDER BY added_on, series_id) - 1 AS code, dense_rank() OVER (ORDER BY added_on) AS version,
  added_on FROM i
"""
