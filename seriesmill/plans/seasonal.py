"""Seasonal adjustment and short forecasts of the quarterly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.plans.observations import QUARTERLY_SERIES_SQL

UNADJUSTED = "U"
MIN_HISTORY = 8
# A forecast follows the straight line through this many quarters up to the series' last one.
LINE_QUARTERS = 32


def seasonal_adjustment(qs: DataFrame) -> DataFrame:
    """Each unadjusted value divided by what its quarter usually is of the trend around it.

    The trend is a moving average over a year, centred on the quarter; it needs the two
    quarters before and after.  A series without a ratio for each of the four quarters
    has no factors.
    """
    order, series = Window.partitionBy("series_id").orderBy("t"), Window.partitionBy("series_id")
    near = {k: F.lag("value", -k).over(order) for k in (-2, -1, 1, 2)}
    whole = (F.lag("t", 2).over(order) == F.col("t") - 2) & (F.lead("t", 2).over(order) == F.col("t") + 2)
    trend = (near[-2] / 2 + near[-1] + F.col("value") + near[1] + near[2] / 2) / 4
    rows = (qs.where(F.substring("series_id", 3, 1) == UNADJUSTED)
            .select("series_id", "year", "quarter", "t", "value", F.when(whole, trend).alias("trend"))
            .withColumn("ratio", F.when(F.col("trend") != 0, F.col("value") / F.col("trend"))))
    usual = [F.avg(F.when(F.col("quarter") == k, F.col("ratio"))).over(series).alias(f"m{k}") for k in range(1, 5)]
    level = (F.col("m1") + F.col("m2") + F.col("m3") + F.col("m4")) / 4
    own = F.get(F.array("m1", "m2", "m3", "m4"), F.col("quarter") - 1)
    factor = F.when(level != 0, own / level)
    return (rows.select("*", *usual).select("series_id", "year", "quarter", "value", "trend", factor.alias("factor"))
            .withColumn("adjusted", F.when(F.col("factor") != 0, F.col("value") / F.col("factor"))))


def series_forecast(qs: DataFrame, target: int | None = None) -> DataFrame:
    """The four quarters of year ``target`` (by default the last one with data), from the rows of earlier years.

    The forecast lies on the least-squares line through the series' last eight years.
    Series with fewer than eight earlier rows have none.
    """
    year = qs.agg(F.max("year")).scalar() if target is None else F.lit(target).cast("long")
    past = qs.withColumn("target", year).where(F.col("year") < F.col("target"))
    series = past.groupBy("series_id", "target").agg(F.array_sort(F.collect_list(F.struct("t", "value"))).alias("points"))
    last = F.element_at("points", -1)["t"]
    recent = series.where(F.size("points") >= MIN_HISTORY).select(
        "series_id", "target", F.size("points").cast("long").alias("history"), last.alias("last"),
        F.filter("points", lambda p: p["t"] > last - LINE_QUARTERS).alias("points"))

    def total(of):
        return F.aggregate("points", F.lit(0.0), lambda acc, p: acc + of(p))

    # Quarters count from the last one; sums run in order of time, so they are the same in every run.
    means = recent.select("*", (total(lambda p: p["t"] - F.col("last")) / F.size("points")).alias("mid"),
                          (total(lambda p: p["value"]) / F.size("points")).alias("mean"))

    def away(p):
        return p["t"] - F.col("last") - F.col("mid")

    lines = means.select("*", total(lambda p: away(p) * (p["value"] - F.col("mean"))).alias("xy"), total(lambda p: away(p) * away(p)).alias("xx"))
    ahead = F.col("target") * 4 + F.col("quarter") - 1 - F.col("last") - F.col("mid")
    slope = F.when(F.col("xx") > 0, F.col("xy") / F.col("xx")).otherwise(0.0)
    return (lines.withColumn("quarter", F.explode(F.array(*[F.lit(k) for k in range(1, 5)])))
            .select("series_id", F.col("target").alias("year"), "quarter", "history", (F.col("mean") + slope * ahead).alias("forecast")))


# --- statements for DuckDB ---------------------------------------------------

SEASONAL_ADJUSTMENT_SQL = f"""
WITH q AS (SELECT * FROM ({QUARTERLY_SERIES_SQL}) WHERE substr(series_id, 3, 1) = 'U'),
r AS (SELECT q.series_id, q.year, q.quarter, q.value, (a.value / 2 + b.value + q.value + c.value + d.value / 2) / 4 AS trend
      FROM q LEFT JOIN q a ON a.series_id = q.series_id AND a.t = q.t - 2 LEFT JOIN q b ON b.series_id = q.series_id AND b.t = q.t - 1
      LEFT JOIN q c ON c.series_id = q.series_id AND c.t = q.t + 1 LEFT JOIN q d ON d.series_id = q.series_id AND d.t = q.t + 2),
m AS (SELECT series_id, quarter, avg(value / trend) AS m FROM r WHERE trend != 0 GROUP BY ALL),
l AS (SELECT series_id, avg(m) AS level FROM m GROUP BY series_id HAVING count(*) = 4 AND avg(m) != 0)
SELECT series_id, year, quarter, value, trend, m / level AS factor, value / nullif(m / level, 0) AS adjusted
FROM r LEFT JOIN (m JOIN l USING (series_id)) USING (series_id, quarter)
"""

SERIES_FORECAST_SQL = f"""
WITH q AS ({QUARTERLY_SERIES_SQL}), p AS (SELECT * FROM q WHERE year < (SELECT max(year) FROM q)),
l AS (SELECT series_id, max(t) AS last, count(*) AS history FROM p GROUP BY series_id HAVING count(*) >= 8),
f AS (SELECT series_id, history, avg(t - last) AS mid, avg(value) AS mean, CASE WHEN min(t) < max(t) THEN regr_slope(value, t - last) ELSE 0 END AS slope, any_value(last) AS last
      FROM p JOIN l USING (series_id) WHERE t > last - 32 GROUP BY ALL)
SELECT series_id, (SELECT max(year) FROM q) AS year, quarter, history,
  mean + slope * ((SELECT max(year) FROM q) * 4 + quarter - 1 - last - mid) AS forecast
FROM f, (SELECT CAST(unnest([1, 2, 3, 4]) AS INT) AS quarter)
"""
