"""Reports as they stood at earlier times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.operators.parts import parts_for
from seriesmill.plans.observations import TIE_DECIMALS, kept_for_totals


def report_vintages(obs: DataFrame) -> DataFrame:
    """The best-year report as it stood at the end of each year in which anything could be loaded.

    Rows are reduced to sums per period and year of loading first; every report adds up
    those of the years so far.
    """
    loaded = F.year("loaded_at")
    last = obs.agg(F.max(loaded)).scalar()
    kept = kept_for_totals(obs).where("loaded_at is not null").select("series_id", "year", "period", "value", loaded.alias("loaded"))
    # Everything up to the yearly totals stays within these parts.
    sums = (kept.repartition(parts_for(obs), "series_id", "year").groupBy("series_id", "year", "period", "loaded")
            .agg(F.sum("value").alias("sum"), F.count("*").alias("n")))
    order = Window.partitionBy("series_id", "year", "period").orderBy("loaded")
    means = (sums.select("series_id", "year", "loaded", (F.lead("loaded").over(order) - 1).alias("until"),
                         (F.sum("sum").over(order) / F.sum("n").over(order)).alias("mean"))
             .select("series_id", "year", "mean", F.explode(F.sequence("loaded", F.coalesce("until", last))).alias("as_of")))
    totals = means.groupBy("as_of", "series_id", "year").agg(F.sum("mean").alias("value"))
    best = Window.partitionBy("as_of", "series_id").orderBy(F.round("value", TIE_DECIMALS).desc())
    reported = totals.withColumn("place", F.rank().over(best)).where("place = 1")
    earlier = F.lag("as_of").over(Window.partitionBy("series_id", "year").orderBy("as_of"))
    return reported.select(F.make_date("as_of", F.lit(12), F.lit(31)).alias("as_of"), "series_id", "year", "value",
                           F.coalesce(earlier != F.col("as_of") - 1, F.lit(True)).alias("is_new"))


# --- statements for DuckDB ---------------------------------------------------

REPORT_VINTAGES_SQL = """
WITH c AS (SELECT unnest(range(min(year(loaded_at)), max(year(loaded_at)) + 1)) AS y FROM observations),
m AS (SELECT y, series_id, year, period, avg(value) AS m FROM observations JOIN c ON year(loaded_at) <= y
      WHERE period IS DISTINCT FROM 'Q05' AND series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL AND value IS NOT NULL
      GROUP BY ALL),
t AS (SELECT y, series_id, year, sum(m) AS value FROM m GROUP BY ALL),
b AS (SELECT * FROM t QUALIFY rank() OVER (PARTITION BY y, series_id ORDER BY round(value, 6) DESC) = 1)
SELECT make_date(b.y, 12, 31) AS as_of, b.series_id, b.year, b.value, e.y IS NULL AS is_new
FROM b LEFT JOIN b e ON e.y = b.y - 1 AND e.series_id = b.series_id AND e.year = b.year
"""
