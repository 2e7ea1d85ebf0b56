"""Jobs that look across series: quantiles per quarter, correlation of measures, samples
for review, and values that stand out when they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.operators.aggregates import GEOMETRIC_MEAN, Aggregate, aggregate_groups
from seriesmill.operators.expanding import expanding_quantiles
from seriesmill.operators.ordering import group_quantiles
from seriesmill.operators.rank_correlation import kendall_tau
from seriesmill.operators.sampling import weighted_sample
from seriesmill.plans.observations import CLEAN_QUARTERS_SQL, QUARTERLY_SERIES_SQL, TIE_DECIMALS, clean_quarters
from seriesmill.plans.profiles import SERIES_ID_PATTERN

QUARTILES = [25, 50, 75]
REVIEW_SIZE = 100
# A value is an outlier this many interquartile ranges beyond the quartiles.
FENCE = 1.5
TOLERANCE = 1e-6


def quarter_quantiles(qs: DataFrame) -> DataFrame:
    """Quartiles over all series in each quarter, under every interpolation rule."""
    return group_quantiles(qs, ["year", "quarter"], "value", QUARTILES)


def measure_correlations(qs: DataFrame) -> DataFrame:
    """Kendall's tau of every two measures over the sectors and quarters that have both."""
    measure = F.substring("series_id", 9, 2)
    unit = F.concat(F.substring("series_id", 1, 8), F.substring("series_id", 11, 1))
    # A unit has at most one value per measure and quarter, and measures have two digits.
    held = (qs.where(F.col("series_id").rlike(SERIES_ID_PATTERN))
            .groupBy(unit.alias("unit"), "t")
            .agg(F.array_sort(F.collect_list(F.struct(measure.alias("m"), F.round("value", TIE_DECIMALS).alias("v")))).alias("held")))
    later = F.transform("held", lambda a, i: F.transform(F.slice("held", i + 2, F.size("held")), lambda b: F.struct(
        a["m"].alias("measure_a"), b["m"].alias("measure_b"), a["v"].alias("x"), b["v"].alias("y"))))
    points = held.select(F.inline(F.flatten(later)))
    return kendall_tau(points, ["measure_a", "measure_b"], "x", "y")


def review_sample(qs: DataFrame, size: int = REVIEW_SIZE, seed: int = 42) -> DataFrame:
    """Series drawn for review without replacement, likelier the more rows they have."""
    series = qs.groupBy("series_id").agg(F.sum("rows").alias("weight"))
    return weighted_sample(series, size, ["series_id"], "weight", seed)


def arrival_outliers(obs: DataFrame) -> DataFrame:
    """Every quarterly value against the quartiles of what was loaded for its series before."""
    key = ["src_file", "line_no", "loaded_at"]
    rows = clean_quarters(obs.dropDuplicates(key), "src_file", "line_no")
    before = expanding_quantiles(rows, "series_id", "loaded_at", "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    spread = FENCE * (F.col("q3") - F.col("q1")) + TOLERANCE
    outlier = (F.col("value") < F.col("q1") - spread) | (F.col("value") > F.col("q3") + spread)
    return rows.join(before, ["series_id", "loaded_at"]).select(*key, "series_id", "value", "earlier", "q1", "median", "q3",
                                                                outlier.alias("outlier"))


def user_aggregate(clean: DataFrame, aggregate: Aggregate = GEOMETRIC_MEAN,
                   result: str = "n long, geometric_mean double") -> DataFrame:
    """A user's aggregate over the clean quarterly values of every series."""
    return aggregate_groups(clean, ["series_id"], "value", aggregate, result)


# --- statements for DuckDB ---------------------------------------------------

QUARTER_QUANTILES_SQL = f"""
WITH g AS (SELECT year, quarter, list_sort(list(value)) AS x, count(*) AS n FROM ({QUARTERLY_SERIES_SQL}) GROUP BY year, quarter),
p AS (SELECT *, unnest([25, 50, 75]) AS pct FROM g),
h AS (SELECT *, pct * (n - 1) % 100 / 100 AS f, x[pct * (n - 1) // 100 + 1] AS a,
        x[CAST(ceil(pct * (n - 1) / 100) AS BIGINT) + 1] AS b FROM p)
SELECT year, quarter, pct, n, a + (b - a) * f AS linear, a AS lower, b AS higher, (a + b) / 2 AS midpoint,
  CASE WHEN f > 0.5 OR f = 0.5 AND pct > 50 THEN b ELSE a END AS nearest
FROM h
"""

MEASURE_CORRELATIONS_SQL = f"""
WITH q AS (SELECT substr(series_id, 9, 2) AS m, substr(series_id, 1, 8) || substr(series_id, 11, 1) AS unit, t,
             round(value, 6) AS v FROM ({QUARTERLY_SERIES_SQL}) WHERE regexp_full_match(series_id, 'QP[SU][0-9]{{8}}')),
p AS (SELECT a.m AS ma, b.m AS mb, a.v AS x, b.v AS y, row_number() OVER () AS i
      FROM q a JOIN q b ON a.unit = b.unit AND a.t = b.t AND a.m < b.m),
c AS (SELECT ma, mb, p.x = r.x AS tx, p.y = r.y AS ty, sign(p.x - r.x) * sign(p.y - r.y) AS s
      FROM p JOIN p r USING (ma, mb) WHERE p.i < r.i),
k AS (SELECT ma, mb, sum(s) AS s, count_if(NOT tx) AS nx, count_if(NOT ty) AS ny FROM c GROUP BY ma, mb)
SELECT ma AS measure_a, mb AS measure_b, n, CASE WHEN nx > 0 AND ny > 0 THEN s / sqrt(CAST(nx AS DOUBLE) * ny) END AS tau
FROM (SELECT ma, mb, count(*) AS n FROM p GROUP BY ma, mb) LEFT JOIN k USING (ma, mb)
"""

ARRIVAL_OUTLIERS_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM observations),
r AS (SELECT src_file, line_no, loaded_at, c.series_id, c.value
      FROM ({CLEAN_QUARTERS_SQL.replace('FROM observations', 'FROM o').replace('loaded_at', 'loaded_at, src_file, line_no')}) c),
e AS (SELECT *, count(*) OVER w AS earlier, quantile_cont(value, 0.25) OVER w AS q1, quantile_cont(value, 0.5) OVER w AS median,
        quantile_cont(value, 0.75) OVER w AS q3
      FROM r WINDOW w AS (PARTITION BY series_id ORDER BY loaded_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT *, value < q1 - 1.5 * (q3 - q1) - 0.000001 OR value > q3 + 1.5 * (q3 - q1) + 0.000001 AS outlier FROM e
"""

USER_AGGREGATE_SQL = f"""
SELECT series_id, count_if(value > 0) AS n, exp(avg(CASE WHEN value > 0 THEN ln(value) END)) AS geometric_mean
FROM ({CLEAN_QUARTERS_SQL}) GROUP BY series_id
"""
