"""Per-series statistics over the quarterly series and the clean rows.

Inputs are either ``quarterly_series`` (one row per series and quarter, so a
series has at most four rows per calendar year) or ``clean_quarters`` (raw rows,
where one series may hold a large share of the table).  Statistics over raw rows
are plain aggregates with partial aggregation; windows are only used over the
quarterly series, whose partitions are bounded by the calendar span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.functions.text import split_codes, utrim
from seriesmill.operators.parts import parts_for
from seriesmill.operators.stats import (average_rank, kurt_from_moments, pearson, safe_div,
                                        skew_from_moments)
from seriesmill.plans.observations import (CLEAN_QUARTERS_SQL, QUARTERLY_SERIES_SQL, TIE_DECIMALS,
                                           YEARLY_SUMS_SQL, yearly_sums)
from seriesmill.plans.sql_text import duck_trim

def _by_series():
    return Window.partitionBy("series_id")


def series_dispersion(qs: DataFrame) -> DataFrame:
    n = F.count("value")
    var = F.var_samp("value")
    return (qs.groupBy("series_id")
            .agg(n.alias("n"), var.alias("var"))
            .select("series_id", "n",
                    F.when(F.col("n") >= 2, F.col("var")).alias("var"),
                    F.when(F.col("n") >= 2, F.sqrt("var")).alias("std"),
                    F.when(F.col("n") >= 2, F.sqrt("var") / F.sqrt("n")).alias("sem")))


def _central_moments(qs: DataFrame) -> DataFrame:
    # Relative to the series' least value, so that a constant series has moments of exactly 0.
    above = qs.select("series_id", (F.col("value") - F.min("value").over(_by_series())).alias("_a"))
    return (above.select("series_id", (F.col("_a") - F.avg("_a").over(_by_series())).alias("d"))
            .groupBy("series_id")
            .agg(F.count("*").alias("n"), F.avg(F.pow("d", 2)).alias("m2"),
                 F.avg(F.pow("d", 3)).alias("m3"), F.avg(F.pow("d", 4)).alias("m4")))


def series_shape(qs: DataFrame) -> DataFrame:
    m = _central_moments(qs)
    n = F.col("n").cast("double")
    return m.select("series_id", "n",
                    skew_from_moments(n, F.col("m2"), F.col("m3")).alias("skew"),
                    kurt_from_moments(n, F.col("m2"), F.col("m4")).alias("kurt"))


def series_quantiles(qs: DataFrame) -> DataFrame:
    """Exact interpolated quantiles per series (bounded groups: one row per quarter)."""
    p = F.percentile("value", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)))
    return (qs.groupBy("series_id").agg(F.count("value").alias("n"), p.alias("_p"))
            .select("series_id", "n", F.col("_p")[0].alias("p10"), F.col("_p")[1].alias("median"),
                    F.col("_p")[2].alias("p90")))


def series_summary(clean: DataFrame) -> DataFrame:
    """Rows are reduced to one per quarter and then per year, so that distinct ones need only be counted."""
    quarters = (clean.select("series_id", "year", "quarter", "value").repartition(parts_for(clean), "series_id", "year")
                .groupBy("series_id", "year", "quarter")
                .agg(F.count("*").alias("rows"), F.sum("value").alias("total"),
                     F.min("value").alias("min_value"), F.max("value").alias("max_value")))
    years = (quarters.groupBy("series_id", "year")
             .agg(F.sum("rows").alias("rows"), F.count("*").alias("quarters"), F.sum("total").alias("total"),
                  F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value")))
    return (years.groupBy("series_id")
            .agg(F.sum("rows").alias("rows"), F.count("*").alias("years"), F.sum("quarters").alias("quarters"),
                 F.sum("total").alias("total"), (F.sum("total") / F.sum("rows")).alias("mean"),
                 F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
                 F.min("year").alias("first_year"), F.max("year").alias("last_year")))


def series_flags(obs: DataFrame) -> DataFrame:
    rows = (obs.select(utrim("series_id").alias("series_id"), "value",
                       split_codes("footnote_codes").alias("codes"))
            .where(F.col("series_id").isNotNull()))
    positive = F.coalesce(F.bool_and(F.when(F.col("value").isNotNull(), F.col("value") > 0)), F.lit(True))
    return (rows.groupBy("series_id")
            .agg(F.bool_or(F.array_contains("codes", "R")).alias("any_revised"),
                 F.bool_or(F.array_contains("codes", "P")).alias("any_preliminary"),
                 positive.alias("all_positive"))
            .select("series_id", "any_revised", "any_preliminary", "all_positive"))


def value_modes(clean: DataFrame) -> DataFrame:
    """All most frequent values per series: two aggregates and a join, no per-series window."""
    counts = clean.groupBy("series_id", "value").agg(F.count("*").alias("frequency"))
    top = counts.groupBy("series_id").agg(F.max("frequency").alias("frequency"))
    return counts.join(top, ["series_id", "frequency"], "left_semi").select("series_id", "value", "frequency")


def peak_quarter(qs: DataFrame) -> DataFrame:
    """First quarter of the largest and of the smallest value, by struct ordering."""
    peak = F.max(F.struct(F.col("value"), (-F.col("t")).alias("neg_t"), "year", "quarter"))
    trough = F.min(F.struct("value", "t", "year", "quarter"))
    return (qs.groupBy("series_id").agg(peak.alias("_p"), trough.alias("_t"))
            .select("series_id", F.col("_p.year").alias("peak_year"), F.col("_p.quarter").alias("peak_quarter"),
                    F.col("_p.value").alias("peak_value"), F.col("_t.year").alias("trough_year"),
                    F.col("_t.quarter").alias("trough_quarter"), F.col("_t.value").alias("trough_value")))


def yearly_ohlc(qs: DataFrame) -> DataFrame:
    return (qs.groupBy("series_id", "year")
            .agg(F.min(F.struct("t", "value")).alias("_o"), F.max("value").alias("high"),
                 F.min("value").alias("low"), F.max(F.struct("t", "value")).alias("_c"),
                 F.count("*").alias("quarters"))
            .select("series_id", "year", F.col("_o.value").alias("open"), "high", "low",
                    F.col("_c.value").alias("close"), "quarters"))


def lag_autocorrelation(qs: DataFrame) -> DataFrame:
    """Pearson correlation of (value at t, value at t - 1) over consecutive quarter pairs."""
    w = Window.partitionBy("series_id").orderBy("t").rangeBetween(-1, -1)
    pairs = (qs.select("series_id", "value", F.max("value").over(w).alias("prev"))
             .where(F.col("prev").isNotNull()))
    agg = pairs.groupBy("series_id").agg(
        F.count("*").alias("pairs"), pearson(F.col("value"), F.col("prev")).alias("_r"))
    ok = F.col("pairs") >= 2
    empty = qs.select("series_id").distinct()
    return (empty.join(agg, "series_id", "left")
            .select("series_id", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
                    F.when(ok, F.col("_r")).alias("autocorr")))


def rank_trend(qs: DataFrame) -> DataFrame:
    """Spearman correlation of time and value: Pearson on average ranks."""
    ranked = qs.select("series_id",
                       average_rank(F.col("t"), ["series_id"]).alias("rt"),
                       average_rank(F.col("value"), ["series_id"]).alias("rv"),
                       "value")
    agg = ranked.groupBy("series_id").agg(
        F.count("*").alias("n"), pearson(F.col("rt"), F.col("rv")).alias("_r"), F.min("value").alias("_lo"),
        F.max("value").alias("_hi"))
    ok = (F.col("n") >= 2) & (F.col("_lo") != F.col("_hi"))
    return agg.select("series_id", "n", F.when(ok, F.col("_r")).alias("rho"))


def share_of_series_mean(qs: DataFrame) -> DataFrame:
    m = F.avg("value").over(_by_series())
    s = F.stddev_samp("value").over(_by_series())
    n = F.count("value").over(_by_series())
    return (qs.select("series_id", "t", "value", m.alias("_m"), s.alias("_s"), n.alias("_n"))
            .select("series_id", "t", "value", safe_div(F.col("value"), F.col("_m")).alias("ratio"),
                    F.when((F.col("_n") >= 2) & (F.col("_s") != 0),
                           (F.col("value") - F.col("_m")) / F.col("_s")).alias("z")))


def complete_series(qs: DataFrame) -> DataFrame:
    agg = qs.groupBy("series_id").agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                                      F.count("*").alias("_q"))
    span = (F.col("last_year") - F.col("first_year") + 1) * 4
    return (agg.where(F.col("_q") == span)
            .select("series_id", "first_year", "last_year", span.cast("long").alias("quarters")))


def series_cadence(qs: DataFrame) -> DataFrame:
    w = Window.partitionBy("series_id").orderBy("t")
    steps = qs.select("series_id", "t", "quarter", (F.col("t") - F.lag("t").over(w)).alias("step"))
    agg = steps.groupBy("series_id").agg(
        F.count("*").alias("quarters"), F.count_if(F.col("step") > 1).alias("gaps"),
        F.max("step").alias("max_step"), F.bool_and(F.col("quarter") == 4).alias("annual_only"))
    cadence = (F.when(F.col("quarters") == 1, "single")
               .when(F.col("max_step") == 1, "quarterly").otherwise("gappy"))
    return agg.select("series_id", "quarters", cadence.alias("cadence"), "gaps", "max_step", "annual_only")


def clipped_values(qs: DataFrame) -> DataFrame:
    p10 = F.percentile("value", 0.1).over(_by_series())
    p90 = F.percentile("value", 0.9).over(_by_series())
    v = F.col("value")
    clipped = F.when(v < F.col("_lo"), F.col("_lo")).when(v > F.col("_hi"), F.col("_hi")).otherwise(v)
    return (qs.select("series_id", "t", "value", p10.alias("_lo"), p90.alias("_hi"))
            .select("series_id", "t", "value", clipped.alias("clipped"),
                    (clipped != v).alias("was_clipped")))


def latest_quarters(qs: DataFrame, k: int = 4) -> DataFrame:
    """Newest k quarters per series; the row_number filter plans as a per-group limit."""
    w = Window.partitionBy("series_id").orderBy(F.desc("t"))
    return (qs.withColumn("n", F.row_number().over(w)).where(F.col("n") <= k)
            .select("series_id", "n", "t", "value"))


def year_ranks(obs: DataFrame) -> DataFrame:
    ys = yearly_sums(obs).withColumn("_key", F.round("total", TIE_DECIMALS))
    w = Window.partitionBy("series_id").orderBy(F.desc("_key"))
    first = Window.partitionBy("series_id").orderBy(F.desc("_key"), F.asc("year"))
    ties = Window.partitionBy("series_id", "_key")
    rank_avg = F.rank().over(w) + (F.count("*").over(ties) - 1) / 2.0
    return (ys.select("series_id", "year", "total",
                      F.rank().over(w).cast("long").alias("rank_min"),
                      F.dense_rank().over(w).cast("long").alias("rank_dense"),
                      rank_avg.alias("rank_avg"),
                      F.row_number().over(first).cast("long").alias("rank_first"),
                      F.count("*").over(_by_series()).alias("_n"))
            .select("series_id", "year", "total", "rank_min", "rank_dense", "rank_avg", "rank_first",
                    (F.col("rank_avg") / F.col("_n")).alias("pct")))


def top_growth_series(obs: DataFrame, k: int = 10) -> DataFrame:
    """Series with the k largest first-to-last growths, every tie at the cut kept.

    The cut value comes from a distributed top-k (``orderBy().limit()``).  At most
    k distinct keys lie at or above it, so ranks are computed on a table of those
    keys with their row counts (rank = 1 + rows with a larger key) and broadcast
    back; a large tie at the cut never meets in one window task.
    """
    ys = yearly_sums(obs)
    g = (ys.groupBy("series_id")
         .agg(F.count("*").alias("_years"), F.min(F.struct("year", "total")).alias("_f"),
              F.max(F.struct("year", "total")).alias("_l"))
         .where((F.col("_years") >= 2) & (F.col("_f.total") != 0))
         .select("series_id", F.col("_f.year").alias("first_year"), F.col("_l.year").alias("last_year"),
                 (F.col("_l.total") / F.col("_f.total") - 1).alias("growth")))
    g = g.withColumn("_key", F.round("growth", TIE_DECIMALS))
    cut_rows = g.select("_key").orderBy(F.desc("_key")).limit(k).collect()
    if not cut_rows:
        return g.select("series_id", "first_year", "last_year", "growth", F.lit(0).alias("rank")).limit(0)
    cut = cut_rows[-1][0]
    top = g.where(F.col("_key") >= cut)
    # At most k rows: one per distinct key at or above the cut.
    keys = top.groupBy("_key").agg(F.count("*").alias("_n"))
    above = Window.orderBy(F.desc("_key")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = keys.select("_key", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias("rank"))
    return (top.join(F.broadcast(ranks.where(F.col("rank") <= k)), "_key")
            .select("series_id", "first_year", "last_year", "growth", "rank"))



def revision_history(clean: DataFrame) -> DataFrame:
    """Each distinct value a series quarter took over the deliveries, in order of first appearance.

    Rows are first reduced to one row per (series, year, quarter, value) with the
    load time it was first seen, so the window runs over revisions, not raw rows.
    ``revision`` numbers the values from 1; ``changed`` is false only for the first.
    """
    seen = (clean.groupBy("series_id", "year", "quarter", "value")
            .agg(F.min("loaded_at").alias("first_seen"), F.count("*").alias("rows")))
    w = Window.partitionBy("series_id", "year", "quarter").orderBy("first_seen", "value")
    return seen.select("series_id", "year", "quarter", "value", "first_seen", "rows",
                       F.row_number().over(w).cast("long").alias("revision"),
                       F.lag("value").over(w).alias("previous_value")).withColumn(
        "changed", F.col("revision") > 1)

# --- statements for DuckDB ---------------------------------------------------

SERIES_DISPERSION_SQL = f"""
SELECT series_id, count(value) AS n,
       CASE WHEN count(value) >= 2 THEN var_samp(value) END AS var,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) / sqrt(count(value)) END AS sem
FROM ({QUARTERLY_SERIES_SQL}) GROUP BY series_id
"""

SERIES_QUANTILES_SQL = f"""
SELECT series_id, count(value) AS n, quantile_cont(value, 0.1) AS p10,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.9) AS p90
FROM ({QUARTERLY_SERIES_SQL}) GROUP BY series_id
"""

SERIES_SUMMARY_SQL = f"""
SELECT series_id, count(*) AS rows, count(DISTINCT year) AS years,
       count(DISTINCT (year, quarter)) AS quarters, sum(value) AS total, avg(value) AS mean,
       min(value) AS min_value, max(value) AS max_value, min(year) AS first_year, max(year) AS last_year
FROM ({CLEAN_QUARTERS_SQL}) GROUP BY series_id
"""

_CODES_SQL = f"""list_filter(list_transform(string_split(coalesce(footnote_codes, ''), ','),
                   lambda x: {duck_trim('x')}), lambda x: x <> '')"""

SERIES_FLAGS_SQL = f"""
WITH r AS (SELECT {duck_trim('series_id')} AS series_id, value, {_CODES_SQL} AS codes FROM observations)
SELECT series_id, bool_or(list_contains(codes, 'R')) AS any_revised,
       bool_or(list_contains(codes, 'P')) AS any_preliminary,
       coalesce(bool_and(value > 0) FILTER (WHERE value IS NOT NULL), true) AS all_positive
FROM r WHERE series_id IS NOT NULL GROUP BY series_id
"""

VALUE_MODES_SQL = f"""
WITH c AS (SELECT series_id, value, count(*) AS frequency FROM ({CLEAN_QUARTERS_SQL}) GROUP BY ALL)
SELECT series_id, value, frequency FROM c
QUALIFY frequency = max(frequency) OVER (PARTITION BY series_id)
"""

PEAK_QUARTER_SQL = f"""
WITH q AS ({QUARTERLY_SERIES_SQL})
SELECT series_id,
  arg_max(year, (value, -t)) AS peak_year, arg_max(quarter, (value, -t)) AS peak_quarter,
  max(value) AS peak_value,
  arg_min(year, (value, t)) AS trough_year, arg_min(quarter, (value, t)) AS trough_quarter,
  min(value) AS trough_value
FROM q GROUP BY series_id
"""

YEARLY_OHLC_SQL = f"""
SELECT series_id, year, arg_min(value, t) AS open, max(value) AS high, min(value) AS low,
       arg_max(value, t) AS close, count(*) AS quarters
FROM ({QUARTERLY_SERIES_SQL}) GROUP BY series_id, year
"""

LAG_AUTOCORRELATION_SQL = f"""
WITH q AS ({QUARTERLY_SERIES_SQL}),
p AS (SELECT a.series_id, a.value AS x, b.value AS y FROM q a JOIN q b
      ON a.series_id = b.series_id AND b.t = a.t - 1),
g AS (SELECT series_id, count(*) AS pairs, corr(x, y) AS r, var_pop(x) AS vx, var_pop(y) AS vy
      FROM p GROUP BY series_id)
SELECT s.series_id, coalesce(g.pairs, 0) AS pairs,
       CASE WHEN g.pairs >= 2 AND g.vx > 0 AND g.vy > 0 THEN g.r END AS autocorr
FROM (SELECT DISTINCT series_id FROM q) s LEFT JOIN g USING (series_id)
"""

RANK_TREND_SQL = f"""
WITH q AS ({QUARTERLY_SERIES_SQL}),
r AS (SELECT series_id, value,
        rank() OVER (PARTITION BY series_id ORDER BY t)
          + (count(*) OVER (PARTITION BY series_id, t) - 1) / 2.0 AS rt,
        rank() OVER (PARTITION BY series_id ORDER BY value)
          + (count(*) OVER (PARTITION BY series_id, value) - 1) / 2.0 AS rv
      FROM q)
SELECT series_id, count(*) AS n,
       CASE WHEN count(*) >= 2 AND min(value) <> max(value) THEN corr(rt, rv) END AS rho
FROM r GROUP BY series_id
"""

SHARE_OF_SERIES_MEAN_SQL = f"""
WITH q AS ({QUARTERLY_SERIES_SQL}),
s AS (SELECT series_id, t, value, avg(value) OVER w AS m, stddev_samp(value) OVER w AS s,
             count(value) OVER w AS n FROM q WINDOW w AS (PARTITION BY series_id))
SELECT series_id, t, value, CASE WHEN m <> 0 THEN value / m END AS ratio,
       CASE WHEN n >= 2 AND s <> 0 THEN (value - m) / s END AS z
FROM s
"""

COMPLETE_SERIES_SQL = f"""
SELECT series_id, min(year) AS first_year, max(year) AS last_year,
       (max(year) - min(year) + 1) * 4 AS quarters
FROM ({QUARTERLY_SERIES_SQL}) GROUP BY series_id
HAVING count(*) = (max(year) - min(year) + 1) * 4
"""

SERIES_CADENCE_SQL = f"""
WITH s AS (SELECT series_id, quarter, t - lag(t) OVER (PARTITION BY series_id ORDER BY t) AS step
           FROM ({QUARTERLY_SERIES_SQL}))
SELECT series_id, count(*) AS quarters,
       CASE WHEN count(*) = 1 THEN 'single' WHEN max(step) = 1 THEN 'quarterly' ELSE 'gappy' END AS cadence,
       count(*) FILTER (WHERE step > 1) AS gaps, max(step) AS max_step, bool_and(quarter = 4) AS annual_only
FROM s GROUP BY series_id
"""

CLIPPED_VALUES_SQL = f"""
WITH q AS ({QUARTERLY_SERIES_SQL}),
b AS (SELECT series_id, quantile_cont(value, 0.1) AS lo, quantile_cont(value, 0.9) AS hi
      FROM q GROUP BY series_id),
c AS (SELECT q.series_id, t, value,
             CASE WHEN value < lo THEN lo WHEN value > hi THEN hi ELSE value END AS clipped
      FROM q JOIN b USING (series_id))
SELECT series_id, t, value, clipped, clipped <> value AS was_clipped FROM c
"""

LATEST_QUARTERS_SQL = f"""
SELECT series_id, CAST(n AS INTEGER) AS n, t, value FROM (
  SELECT series_id, t, value, row_number() OVER (PARTITION BY series_id ORDER BY t DESC) AS n
  FROM ({QUARTERLY_SERIES_SQL})) WHERE n <= 4
"""

YEAR_RANKS_SQL = f"""
WITH y AS (SELECT *, round(total, 6) AS k FROM ({YEARLY_SUMS_SQL})),
r AS (SELECT series_id, year, total,
        rank() OVER (PARTITION BY series_id ORDER BY k DESC) AS rank_min,
        dense_rank() OVER (PARTITION BY series_id ORDER BY k DESC) AS rank_dense,
        rank() OVER (PARTITION BY series_id ORDER BY k DESC)
          + (count(*) OVER (PARTITION BY series_id, k) - 1) / 2.0 AS rank_avg,
        row_number() OVER (PARTITION BY series_id ORDER BY k DESC, year ASC) AS rank_first,
        count(*) OVER (PARTITION BY series_id) AS n
      FROM y)
SELECT series_id, year, total, rank_min, rank_dense, rank_avg, rank_first, rank_avg / n AS pct FROM r
"""

TOP_GROWTH_SERIES_SQL = f"""
WITH y AS ({YEARLY_SUMS_SQL}),
g AS (SELECT series_id, min(year) AS first_year, max(year) AS last_year,
             arg_max(total, year) / arg_min(total, year) - 1 AS growth
      FROM y GROUP BY series_id HAVING count(*) >= 2 AND arg_min(total, year) <> 0),
r AS (SELECT *, CAST(rank() OVER (ORDER BY round(growth, 6) DESC) AS INTEGER) AS rank FROM g)
SELECT series_id, first_year, last_year, growth, rank FROM r WHERE rank <= 10
"""

SERIES_SHAPE_SQL = f"""
WITH q AS ({QUARTERLY_SERIES_SQL}),
d AS (SELECT series_id, value, value - avg(value) OVER (PARTITION BY series_id) AS d FROM q),
m AS (SELECT series_id, count(*) AS n, avg(d ^ 2) AS m2, avg(d ^ 3) AS m3, avg(d ^ 4) AS m4,
             min(value) = max(value) AS constant
      FROM d GROUP BY series_id)
SELECT series_id, n,
  CASE WHEN n < 3 THEN NULL WHEN constant THEN 0.0
       ELSE m3 / pow(m2, 1.5) * sqrt(n * (n - 1)) / (n - 2) END AS skew,
  CASE WHEN n < 4 THEN NULL WHEN constant THEN 0.0
       ELSE ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurt
FROM m
"""

REVISION_HISTORY_SQL = f"""
WITH s AS (SELECT series_id, year, quarter, value, min(loaded_at) AS first_seen, count(*) AS rows
           FROM ({CLEAN_QUARTERS_SQL}) GROUP BY ALL)
SELECT series_id, year, quarter, value, first_seen, rows,
  row_number() OVER w AS revision, lag(value) OVER w AS previous_value, row_number() OVER w > 1 AS changed
FROM s WINDOW w AS (PARTITION BY series_id, year, quarter ORDER BY first_seen, value)
"""
