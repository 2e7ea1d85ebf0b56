"""Reports over the observation rows: cleaning, quarterly means, yearly totals
and the best year of each series.

Every aggregate here is a ``groupBy`` whose partial (map-side) aggregation runs
before the shuffle, so a series holding a large share of all rows is reduced to
one row per key on every executor before any exchange.  Windows only run after
that reduction, over at most one row per (series, year) or (series, quarter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.functions.text import utrim
from seriesmill.plans.sql_text import duck_trim

QUARTER_CODES = ("Q01", "Q02", "Q03", "Q04")
ANNUAL_PERIOD = "Q05"
# Totals are compared after rounding, so that summation order cannot split a tie.
TIE_DECIMALS = 6


def _not_null(*cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_quarters(obs: DataFrame, *more: str) -> DataFrame:
    """Quarterly rows with trimmed keys: Q01..Q04 only, rows missing a key or value dropped; ``more`` columns stay too."""
    period = F.upper(utrim("period"))
    return (obs
            .select(utrim("series_id").alias("series_id"), "year", period.alias("period"),
                    "value", "loaded_at", *more)
            .where(_not_null("series_id", "year", "value") & F.col("period").isin(*QUARTER_CODES)
                   & ~F.isnan("value"))
            .select("series_id", "year",
                    F.substring("period", 2, 2).cast("int").alias("quarter"),
                    "value", "loaded_at", *more))


def exact_mean(value: Column) -> Column:
    """The mean of a double column, the same in whatever order its rows are added.

    Sums run over decimals, which add exactly.  What a decimal cannot hold, a tiny
    remainder or a huge value, is summed on its own and is not lost.
    """
    fixed = F.when(F.abs(value) < 1e17, value.cast("decimal(28,10)"))
    rest = value - F.coalesce(fixed.cast("double"), F.lit(0.0))
    return (F.coalesce(F.sum(fixed).cast("double"), F.lit(0.0)) + F.sum(rest)) / F.count(value)


def quarterly_series(obs: DataFrame) -> DataFrame:
    """One mean value per (series, calendar quarter) plus a quarter index ``t``."""
    return (clean_quarters(obs)
            .groupBy("series_id", "year", "quarter")
            .agg(F.count("*").alias("rows"), exact_mean(F.col("value")).alias("value"))
            .select("series_id", "year", "quarter",
                    (F.col("year") * 4 + F.col("quarter") - 1).alias("t"),
                    "rows", "value"))


def kept_for_totals(obs: DataFrame) -> DataFrame:
    # Exact inequality on the stored period: a padded "Q05 " stays, as the report defines.
    return obs.where(~F.col("period").eqNullSafe(ANNUAL_PERIOD)
                     & _not_null("series_id", "year", "period", "value"))


def period_means(obs: DataFrame) -> DataFrame:
    """Mean per (year, series_id, period), with and without the annual rows."""
    kept = obs.where(_not_null("series_id", "year", "period", "value"))
    return (kept.groupBy("year", "series_id", "period")
            .agg(F.count("*").alias("n"), F.avg("value").alias("mean_all"))
            .withColumn("mean_excl", F.when(F.col("period") != ANNUAL_PERIOD, F.col("mean_all"))))


def yearly_sums(obs: DataFrame) -> DataFrame:
    """Sum of the per-period means per (series, year); keys compared as stored.

    The per-period means (a few rows per series and year) are hash-partitioned by
    series once, so the yearly sums and any later per-series window or aggregate
    (best year, ranks, growth) need no further exchange.
    """
    means = (kept_for_totals(obs)
             .groupBy("series_id", "year", "period")
             .agg(F.avg("value").alias("mean"))
             .repartition("series_id"))
    return (means.groupBy("series_id", "year")
            .agg(F.count("*").alias("periods"), F.sum("mean").alias("total")))


def series_max(obs: DataFrame) -> DataFrame:
    """Largest yearly total per series and how many years have a total."""
    return (yearly_sums(obs).groupBy("series_id")
            .agg(F.count("*").alias("years"), F.max("total").alias("max_total")))


def best_year(obs: DataFrame) -> DataFrame:
    """Year(s) with the largest yearly total per series; all ties kept."""
    w = Window.partitionBy("series_id").orderBy(F.round("total", TIE_DECIMALS).desc())
    return (yearly_sums(obs)
            .withColumn("_rank", F.rank().over(w))
            .where(F.col("_rank") == 1)
            .select("series_id", "year", F.col("total").alias("value")))


def annual_average_check(obs: DataFrame) -> DataFrame:
    """Each published annual average beside the mean of the four quarters it summarises."""
    rows = (obs.select(utrim("series_id").alias("series_id"), "year", F.upper(utrim("period")).alias("period"), "value")
            .where(_not_null("series_id", "year", "value") & (F.col("period") == ANNUAL_PERIOD)))
    published = rows.groupBy("series_id", "year").agg(exact_mean(F.col("value")).alias("published"))
    means = quarterly_series(obs).groupBy("series_id", "year").agg(F.count("*").cast("int").alias("quarters"), F.avg("value").alias("mean"))
    computed = F.when(F.col("quarters") == len(QUARTER_CODES), F.col("mean"))
    return published.join(means, ["series_id", "year"], "left").select(
        "series_id", "year", "published", F.coalesce("quarters", F.lit(0)).alias("quarters"), computed.alias("computed"),
        F.when(computed != 0, F.col("published") / computed).alias("ratio"))


def filter_audit(obs: DataFrame) -> DataFrame:
    """Row and column counts before and after excluding the annual period."""
    width = len(["series_id", "year", "period", "value", "footnote_codes"])
    removed = F.col("period").eqNullSafe(ANNUAL_PERIOD)
    return (obs.agg(F.count("*").alias("rows_before"),
                    F.count_if(~removed).alias("rows_after"))
            .select("rows_before", "rows_after",
                    (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
                    F.lit(width).alias("columns_before"), F.lit(width).alias("columns_after")))


def trim_all_strings(df: DataFrame) -> DataFrame:
    """Strip Unicode white space from every string column; other columns untouched."""
    cols = [utrim(f.name).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def trimmed_observations(obs: DataFrame) -> DataFrame:
    return trim_all_strings(obs)


def series_report(obs: DataFrame, series_id: str = "QPS99999011", period: str = "Q01") -> DataFrame:
    """The highest-valued row of one series in one quarter (NULL values last, earliest year on ties).

    The exclusion of the annual period is applied to the stored text first, then all
    text cells are trimmed and the two equality filters applied.  The final
    ``orderBy().limit(1)`` plans as a distributed top-1 (TakeOrderedAndProject).
    """
    rows = trim_all_strings(obs.where(~F.col("period").eqNullSafe(ANNUAL_PERIOD)))
    return (rows.where((F.col("series_id") == series_id) & (F.col("period") == period))
            .drop("footnote_codes")
            .orderBy(F.desc_nulls_last("value"), F.asc("year"))
            .select("series_id", "year", "period", "value")
            .limit(1))


def dedupe_observations(obs: DataFrame) -> DataFrame:
    """The most recently loaded row per (trimmed series, year, upper-cased period).

    ``max`` over a struct ordered (loaded_at, src_file, line_no) picks the winner
    with partial aggregation, so a hot key never gathers its rows in one task.
    """
    norm = (obs.select(utrim("series_id").alias("series_id"), "year",
                       F.upper(utrim("period")).alias("period"), "value", "footnote_codes",
                       "loaded_at", "src_file", "line_no")
            .where(_not_null("series_id", "year", "period")))
    best = F.max(F.struct("loaded_at", "src_file", "line_no", "value", "footnote_codes"))
    return (norm.groupBy("series_id", "year", "period")
            .agg(best.alias("_b"), F.count("*").alias("copies"))
            .select("series_id", "year", "period", "_b.value", "_b.footnote_codes",
                    "_b.loaded_at", "copies"))


CURRENT_SUFFIX = ".data.0.Current"
ALLDATA_SUFFIX = ".data.1.AllData"


def _sides(obs: DataFrame, keep_null_values: bool) -> DataFrame:
    is_cur = F.col("src_file").endswith(CURRENT_SUFFIX)
    is_full = F.col("src_file").endswith(ALLDATA_SUFFIX)
    keys = ["series_id", "year", "period"] if keep_null_values else ["series_id", "year", "period", "value"]
    return (obs.where(is_cur | is_full)
            .select(utrim("series_id").alias("series_id"), "year", utrim("period").alias("period"),
                    "value", "loaded_at", "line_no", is_cur.alias("is_current"))
            .where(_not_null(*keys)))


def revision_diff(obs: DataFrame) -> DataFrame:
    """Mean per key in the Current file against the AllData file, in one aggregation."""
    return (_sides(obs, keep_null_values=False)
            .groupBy("series_id", "year", "period")
            .agg(F.avg(F.when(F.col("is_current"), F.col("value"))).alias("current_mean"),
                 F.avg(F.when(~F.col("is_current"), F.col("value"))).alias("full_mean"))
            .withColumn("diff", F.coalesce("current_mean", F.lit(0.0)) - F.coalesce("full_mean", F.lit(0.0))))


def patched_observations(obs: DataFrame) -> DataFrame:
    """Current file's latest value per key, patched from the AllData file where missing."""
    latest = F.struct("loaded_at", "line_no", "value")
    agg = (_sides(obs, keep_null_values=True)
           .groupBy("series_id", "year", "period")
           .agg(F.max(F.when(F.col("is_current"), latest)).alias("_c"),
                F.max(F.when(~F.col("is_current"), latest)).alias("_f")))
    cur, full = F.col("_c.value"), F.col("_f.value")
    return agg.select("series_id", "year", "period", F.coalesce(cur, full).alias("value"),
                      F.when(cur.isNotNull(), "current").when(full.isNotNull(), "full").alias("source"))


# --- Statements for DuckDB over the same tables, stating what the jobs return. ---

BEST_YEAR_SQL = """
WITH kept AS (
  SELECT * FROM observations
  WHERE period IS DISTINCT FROM 'Q05' AND series_id IS NOT NULL AND year IS NOT NULL
    AND period IS NOT NULL AND value IS NOT NULL),
means AS (SELECT series_id, year, period, avg(value) AS m FROM kept GROUP BY ALL),
totals AS (SELECT series_id, year, sum(m) AS total FROM means GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY series_id ORDER BY round(total, 6) DESC) AS r FROM totals)
SELECT series_id, year, total AS value FROM ranked WHERE r = 1
"""

YEARLY_SUMS_SQL = """
WITH kept AS (
  SELECT * FROM observations
  WHERE period IS DISTINCT FROM 'Q05' AND series_id IS NOT NULL AND year IS NOT NULL
    AND period IS NOT NULL AND value IS NOT NULL),
means AS (SELECT series_id, year, period, avg(value) AS m FROM kept GROUP BY ALL)
SELECT series_id, year, count(*) AS periods, sum(m) AS total FROM means GROUP BY ALL
"""

SERIES_MAX_SQL = f"""
WITH y AS ({YEARLY_SUMS_SQL})
SELECT series_id, count(*) AS years, max(total) AS max_total FROM y GROUP BY series_id
"""

PERIOD_MEANS_SQL = """
SELECT year, series_id, period, count(*) AS n, avg(value) AS mean_all,
       CASE WHEN period <> 'Q05' THEN avg(value) END AS mean_excl
FROM observations
WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL AND value IS NOT NULL
GROUP BY year, series_id, period
"""

FILTER_AUDIT_SQL = """
SELECT count(*) AS rows_before,
       count(*) FILTER (WHERE period IS DISTINCT FROM 'Q05') AS rows_after,
       count(*) FILTER (WHERE period = 'Q05') AS rows_removed,
       5 AS columns_before, 5 AS columns_after
FROM observations
"""

CLEAN_QUARTERS_SQL = f"""
SELECT series_id, year, CAST(substr(p, 2, 2) AS INTEGER) AS quarter, value, loaded_at
FROM (SELECT {duck_trim('series_id')} AS series_id, year, upper({duck_trim('period')}) AS p,
             value, loaded_at FROM observations)
WHERE series_id IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL
  AND p IN ('Q01', 'Q02', 'Q03', 'Q04')
"""

QUARTERLY_SERIES_SQL = f"""
SELECT series_id, year, quarter, year * 4 + quarter - 1 AS t, count(*) AS rows,
       CAST(sum(CAST(value AS DECIMAL(28, 10))) AS DOUBLE) / count(*) AS value
FROM ({CLEAN_QUARTERS_SQL}) GROUP BY series_id, year, quarter
"""

TRIMMED_OBSERVATIONS_SQL = f"""
SELECT {duck_trim('series_id')} AS series_id, year, {duck_trim('period')} AS period, value,
       {duck_trim('footnote_codes')} AS footnote_codes, {duck_trim('src_file')} AS src_file,
       line_no, loaded_at
FROM observations
"""

SERIES_REPORT_SQL = f"""
SELECT series_id, year, period, value FROM (
  SELECT {duck_trim('series_id')} AS series_id, year, {duck_trim('period')} AS period, value
  FROM observations WHERE period IS DISTINCT FROM 'Q05')
WHERE series_id = 'QPS99999011' AND period = 'Q01'
ORDER BY value DESC NULLS LAST, year ASC LIMIT 1
"""

DEDUPE_OBSERVATIONS_SQL = f"""
WITH n AS (
  SELECT {duck_trim('series_id')} AS series_id, year, upper({duck_trim('period')}) AS period,
         value, footnote_codes, loaded_at, src_file, line_no FROM observations),
k AS (SELECT * FROM n WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL)
SELECT series_id, year, period,
       arg_max_null(value, (loaded_at, src_file, line_no)) AS value,
       arg_max_null(footnote_codes, (loaded_at, src_file, line_no)) AS footnote_codes,
       max(loaded_at) AS loaded_at, count(*) AS copies
FROM k GROUP BY series_id, year, period
"""

REVISION_DIFF_SQL = f"""
WITH s AS (
  SELECT {duck_trim('series_id')} AS series_id, year, {duck_trim('period')} AS period, value,
         suffix(src_file, '.data.0.Current') AS cur
  FROM observations
  WHERE suffix(src_file, '.data.0.Current') OR suffix(src_file, '.data.1.AllData'))
SELECT series_id, year, period,
       avg(value) FILTER (WHERE cur) AS current_mean,
       avg(value) FILTER (WHERE NOT cur) AS full_mean,
       coalesce(avg(value) FILTER (WHERE cur), 0) - coalesce(avg(value) FILTER (WHERE NOT cur), 0) AS diff
FROM s WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL AND value IS NOT NULL
GROUP BY series_id, year, period
"""

PATCHED_OBSERVATIONS_SQL = f"""
WITH s AS (
  SELECT {duck_trim('series_id')} AS series_id, year, {duck_trim('period')} AS period, value,
         loaded_at, line_no, suffix(src_file, '.data.0.Current') AS cur
  FROM observations
  WHERE suffix(src_file, '.data.0.Current') OR suffix(src_file, '.data.1.AllData')),
a AS (
  SELECT series_id, year, period,
         arg_max_null(value, (loaded_at, line_no)) FILTER (WHERE cur) AS c,
         arg_max_null(value, (loaded_at, line_no)) FILTER (WHERE NOT cur) AS f
  FROM s WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL
  GROUP BY series_id, year, period)
SELECT series_id, year, period, coalesce(c, f) AS value,
       CASE WHEN c IS NOT NULL THEN 'current' WHEN f IS NOT NULL THEN 'full' END AS source
FROM a
"""

ANNUAL_AVERAGE_CHECK_SQL = f"""
WITH p AS (SELECT {duck_trim('series_id')} AS series_id, year, avg(value) AS published FROM observations
           WHERE upper({duck_trim('period')}) = 'Q05' AND series_id IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2),
q AS (SELECT series_id, year, CAST(count(*) AS INT) AS quarters, CASE WHEN count(*) = 4 THEN avg(value) END AS computed
      FROM ({QUARTERLY_SERIES_SQL}) GROUP BY series_id, year)
SELECT series_id, year, published, coalesce(quarters, 0) AS quarters, computed, published / nullif(computed, 0) AS ratio
FROM p LEFT JOIN q USING (series_id, year)
"""
