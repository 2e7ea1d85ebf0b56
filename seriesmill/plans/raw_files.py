"""Jobs combining the typed observations with rows parsed from raw data files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.text import utrim
from seriesmill.plans.sql_text import duck_trim
from seriesmill.sources.delimited import READ_OBSERVATIONS_SQL

OBSERVATION_COLUMNS = ("series_id", "year", "period", "value", "footnote_codes", "src_file", "line_no", "loaded_at")


def combined_files(obs: DataFrame, parsed: DataFrame) -> DataFrame:
    """Union all of typed rows and successfully parsed raw lines, matched by column name."""
    typed = obs.select(*OBSERVATION_COLUMNS, F.lit("typed").alias("origin"))
    raw = (parsed.where(F.col("ok"))
           .select(*OBSERVATION_COLUMNS[:-1], F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
                   F.lit("raw").alias("origin")))
    return typed.unionByName(raw)


def series_set_ops(obs: DataFrame, parsed: DataFrame) -> DataFrame:
    a = (obs.select(utrim("series_id").alias("series_id")).where(F.col("series_id").isNotNull())
         .distinct().withColumn("in_a", F.lit(True)))
    b = (parsed.where(F.col("ok")).select(utrim("series_id").alias("series_id"))
         .where(F.col("series_id").isNotNull()).distinct().withColumn("in_b", F.lit(True)))
    j = a.join(b, "series_id", "full_outer")
    in_a, in_b = F.coalesce("in_a", F.lit(False)), F.coalesce("in_b", F.lit(False))
    relation = F.when(in_a & in_b, "both").when(in_a, "only_a").otherwise("only_b")
    return j.select("series_id", in_a.alias("in_a"), in_b.alias("in_b"), relation.alias("relation"))


# --- statements for DuckDB ---------------------------------------------------

COMBINED_FILES_SQL = f"""
SELECT series_id, year, period, value, footnote_codes, src_file, line_no, loaded_at, 'typed' AS origin
FROM observations
UNION ALL
SELECT series_id, year, period, value, footnote_codes, src_file, line_no, NULL::TIMESTAMP, 'raw'
FROM ({READ_OBSERVATIONS_SQL}) WHERE ok
"""

SERIES_SET_OPS_SQL = f"""
WITH a AS (SELECT DISTINCT {duck_trim('series_id')} AS series_id FROM observations WHERE series_id IS NOT NULL),
b AS (SELECT DISTINCT {duck_trim('series_id')} AS series_id FROM ({READ_OBSERVATIONS_SQL}) WHERE ok)
SELECT coalesce(a.series_id, b.series_id) AS series_id, a.series_id IS NOT NULL AS in_a,
  b.series_id IS NOT NULL AS in_b,
  CASE WHEN a.series_id IS NOT NULL AND b.series_id IS NOT NULL THEN 'both'
       WHEN a.series_id IS NOT NULL THEN 'only_a' ELSE 'only_b' END AS relation
FROM a FULL OUTER JOIN b ON a.series_id = b.series_id
"""
