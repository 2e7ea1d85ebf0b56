"""Window jobs over the quarterly series.

Frames are defined on the calendar quarter index ``t`` with ``rangeBetween``, so a
missing quarter shrinks the frame instead of pulling in an older one.  Every
window is partitioned by series over ``quarterly_series``, where a series has at
most one row per quarter of the calendar span, so no partition grows with the
raw row count.  Recurrences (exponential weighting) run as higher-order array
functions over the frame, inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.operators.stats import (kurt_from_moments, pearson, safe_div, skew_from_moments,
                                        with_array_moments)
from seriesmill.plans.observations import QUARTERLY_SERIES_SQL

HOT_SERIES = "QPS99999011"


def _w(order: str = "t") -> Window:
    return Window.partitionBy("series_id").orderBy(order)


def _value_at(offset: int) -> Column:
    """Value of the quarter ``offset`` quarters back (NULL when that quarter is absent)."""
    return F.max("value").over(_w().rangeBetween(-offset, -offset))


def running_totals(qs: DataFrame) -> DataFrame:
    w = _w().rowsBetween(Window.unboundedPreceding, 0)
    return qs.select("series_id", "t", "value", F.count("value").over(w).alias("cum_count"),
                     F.sum("value").over(w).alias("cum_sum"), F.max("value").over(w).alias("cum_max"),
                     F.min("value").over(w).alias("cum_min"))


def quarter_growth(qs: DataFrame) -> DataFrame:
    prev, year_ago = _value_at(1), _value_at(4)
    g = qs.select("series_id", "t", "value", prev.alias("prev_value"), year_ago.alias("_y"))
    return g.select("series_id", "t", "value", "prev_value",
                    (F.col("value") - F.col("prev_value")).alias("diff"),
                    (safe_div(F.col("value"), F.col("prev_value")) - 1).alias("pct_change"),
                    (safe_div(F.col("value"), F.col("_y")) - 1).alias("yoy_pct"))


def quarter_spine(qs: DataFrame) -> DataFrame:
    """Every quarter index from each series' first to last present quarter, with its value."""
    bounds = qs.groupBy("series_id").agg(F.min("t").alias("_lo"), F.max("t").alias("_hi"))
    spine = bounds.select("series_id", F.explode(F.sequence("_lo", "_hi")).alias("t"))
    present = qs.select("series_id", "t", "value", F.lit(True).alias("observed"))
    return (spine.join(present, ["series_id", "t"], "left")
            .withColumn("observed", F.coalesce("observed", F.lit(False))))


def filled_quarters(qs: DataFrame) -> DataFrame:
    s = quarter_spine(qs)
    back = _w().rowsBetween(Window.unboundedPreceding, 0)
    back2 = _w().rowsBetween(-2, 0)
    ahead = _w().rowsBetween(0, Window.unboundedFollowing)
    return s.select("series_id", "t", "value", "observed",
                    F.last("value", True).over(back).alias("ffill"),
                    F.last("value", True).over(back2).alias("ffill2"),
                    F.first("value", True).over(ahead).alias("bfill"))


def interpolated_quarters(qs: DataFrame) -> DataFrame:
    s = quarter_spine(qs)
    point = F.when(F.col("observed"), F.struct("t", "value"))
    back = _w().rowsBetween(Window.unboundedPreceding, 0)
    ahead = _w().rowsBetween(0, Window.unboundedFollowing)
    s = s.select("series_id", "t", "value", F.last(point, True).over(back).alias("_a"),
                 F.first(point, True).over(ahead).alias("_b"))
    a_t, a_v, b_t, b_v = F.col("_a.t"), F.col("_a.value"), F.col("_b.t"), F.col("_b.value")
    linear = a_v + (b_v - a_v) * (F.col("t") - a_t) / (b_t - a_t)
    nearest = F.when((F.col("t") - a_t) <= (b_t - F.col("t")), a_v).otherwise(b_v)
    return s.select("series_id", "t",
                    F.coalesce(F.col("value"), linear).alias("value"),
                    F.coalesce(F.col("value"), nearest).alias("nearest"))


def _complete(n: Column, size: int, expr: Column) -> Column:
    return F.when(n == size, expr)


def rolling_four_quarters(qs: DataFrame) -> DataFrame:
    back = _w().rangeBetween(-3, 0)
    ahead = _w().rangeBetween(0, 3)
    n = F.count("value").over(back)
    n_ahead = F.count("value").over(ahead)
    return qs.select("series_id", "t", n.alias("n"),
                     _complete(n, 4, F.sum("value").over(back)).alias("sum4"),
                     _complete(n, 4, F.avg("value").over(back)).alias("mean4"),
                     _complete(n, 4, F.min("value").over(back)).alias("min4"),
                     _complete(n, 4, F.max("value").over(back)).alias("max4"),
                     _complete(n_ahead, 4, F.avg("value").over(ahead)).alias("lead_mean4"))


def rolling_volatility(qs: DataFrame, size: int = 8) -> DataFrame:
    frame = _w().rangeBetween(-(size - 1), 0)
    m = qs.select("series_id", "t", F.count("value").over(frame).alias("_n"),
                  F.stddev_samp("value").over(frame).alias("_s"),
                  F.collect_list("value").over(frame).alias("_values"))
    m = with_array_moments(m, "_values")
    n = F.col("_n").cast("double")
    full = F.col("_n") == size
    return m.select("series_id", "t",
                    F.when(full, F.col("_s")).alias("std8"),
                    F.when(full, F.col("_s") / F.sqrt(n)).alias("sem8"),
                    F.when(full, skew_from_moments(n, F.col("_m2"), F.col("_m3"))).alias("skew8"),
                    F.when(full, kurt_from_moments(n, F.col("_m2"), F.col("_m4"))).alias("kurt8"))


def rolling_median(qs: DataFrame, size: int = 8) -> DataFrame:
    frame = _w().rangeBetween(-(size - 1), 0)
    n = F.count("value").over(frame)
    return qs.select("series_id", "t",
                     _complete(n, size, F.percentile("value", 0.5).over(frame)).alias("median8"),
                     _complete(n, size, F.percentile("value", 0.9).over(frame)).alias("p90_8"))


def rolling_hot_correlation(qs: DataFrame, reference: str = HOT_SERIES, size: int = 12) -> DataFrame:
    """Moving covariance and correlation of each series against one reference series.

    The reference side is one series' quarterly rows: at most one row per quarter of
    the calendar span, so it is broadcast regardless of how the table grows.
    """
    ref = qs.where(F.col("series_id") == reference).select("t", F.col("value").alias("_ref"))
    others = qs.where(F.col("series_id") != reference).select("series_id", "t", "value")
    paired = others.join(F.broadcast(ref), "t", "left")
    frame = _w().rangeBetween(-(size - 1), 0)
    p = paired.select("series_id", "t",
                      F.count("_ref").over(frame).alias("pairs"),
                      F.covar_samp("value", "_ref").over(frame).alias("_cov"),
                      pearson(F.col("value"), F.col("_ref"), frame).alias("_corr"))
    full = F.col("pairs") == size
    return p.select("series_id", "t", "pairs", F.when(full, F.col("_cov")).alias("cov12"),
                    F.when(full, F.col("_corr")).alias("corr12"))


TRIANGLE_WEIGHTS = (1, 2, 3, 2, 1)  # oldest quarter first


def weighted_smoothing(qs: DataFrame) -> DataFrame:
    span = len(TRIANGLE_WEIGHTS)
    terms = [_value_at(span - 1 - i) * w if i != span - 1 else F.col("value") * w
             for i, w in enumerate(TRIANGLE_WEIGHTS)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return qs.select("series_id", "t", (total / float(sum(TRIANGLE_WEIGHTS))).alias("wmean5"))


def expanding_record_highs(qs: DataFrame) -> DataFrame:
    upto = _w().rowsBetween(Window.unboundedPreceding, 0)
    before = _w().rowsBetween(Window.unboundedPreceding, -1)
    prior_max = F.max("value").over(before)
    return qs.select("series_id", "t", F.avg("value").over(upto).alias("exp_mean"),
                     F.stddev_samp("value").over(upto).alias("exp_std"),
                     (prior_max.isNull() | (F.col("value") > prior_max)).alias("record"))


def _ewm_alpha(span: float) -> float:
    return 2.0 / (span + 1.0)


def _ewm_sums(qs: DataFrame, r: float) -> DataFrame:
    """Exponentially weighted sums by row position as running sums.

    With row position i (from 0) in the series, sum over j <= i of r^(i-j) * f(x_j)
    equals r^i * (running sum of r^(-j) * f(x_j)): two unbounded-preceding windows,
    O(n) per series.  A series has at most one row per calendar quarter, so r^(-i)
    stays far inside the double range (span 4 reaches it only after ~1,400 quarters).
    Values are centred on the series mean first (``_c``): moments do not change
    under a shift, and the second-moment sums then do not cancel catastrophically.
    """
    pos = F.row_number().over(_w()) - 1
    upto = _w().rowsBetween(Window.unboundedPreceding, 0)
    centre = F.avg("value").over(Window.partitionBy("series_id"))
    base = qs.select("series_id", "t", (F.col("value") - centre).alias("value"), centre.alias("_c"),
                     pos.cast("double").alias("_i"))
    inv = F.pow(F.lit(1.0 / r), F.col("_i"))
    inv2 = F.pow(F.lit(1.0 / (r * r)), F.col("_i"))
    scale, scale2 = F.pow(F.lit(r), F.col("_i")), F.pow(F.lit(r * r), F.col("_i"))
    return base.select(
        "series_id", "t", "value", "_c",
        (scale * F.sum(inv * F.col("value")).over(upto)).alias("_s"),
        (scale * F.sum(inv * F.col("value") * F.col("value")).over(upto)).alias("_q"),
        (scale * F.sum(inv).over(upto)).alias("_v1"),
        (scale2 * F.sum(inv2).over(upto)).alias("_v2"))


def ewm_smoothing(qs: DataFrame, span: float = 4) -> DataFrame:
    """Adjusted exponentially weighted mean by row position."""
    sums = _ewm_sums(qs, 1.0 - _ewm_alpha(span))
    return sums.select("series_id", "t", (F.col("_c") + F.col("_s") / F.col("_v1")).alias("ewm"))


def ewm_volatility(qs: DataFrame, span: float = 4) -> DataFrame:
    """Bias-corrected exponentially weighted variance and deviation."""
    sums = _ewm_sums(qs, 1.0 - _ewm_alpha(span))
    mean = F.col("_s") / F.col("_v1")
    biased = F.greatest(F.col("_q") / F.col("_v1") - mean * mean, F.lit(0.0))
    v1, v2 = F.col("_v1"), F.col("_v2")
    denom = v1 * v1 - v2
    var = F.when(denom > 1e-12 * v1 * v1, biased * v1 * v1 / denom)
    return sums.select("series_id", "t", var.alias("ewm_var")).withColumn("ewm_std", F.sqrt("ewm_var"))


def adjustment_correlation(qs: DataFrame, span: float = 4) -> DataFrame:
    """Exponentially weighted covariance and correlation of each adjusted series with its unadjusted counterpart.

    The two ids differ in their third letter, S or U.  Weights fall with every quarter
    that either series has; sums run over the quarters that both have.
    """
    letter, r = F.substring("series_id", 3, 1), 1.0 - _ewm_alpha(span)
    stem = F.struct(F.substring("series_id", 1, 2), F.expr("substring(series_id, 4)"))
    sides = {c: F.max(F.when(letter == side, F.col(v))) for c, side, v in (
        ("x", "S", "value"), ("y", "U", "value"), ("adjusted", "S", "series_id"), ("unadjusted", "U", "series_id"))}
    rows = qs.where(letter.isin("S", "U")).groupBy(stem.alias("stem"), "t").agg(*[v.alias(c) for c, v in sides.items()])
    quarters = Window.partitionBy("stem").orderBy("t")
    upto, both = quarters.rowsBetween(Window.unboundedPreceding, 0), F.col("x").isNotNull() & F.col("y").isNotNull()
    rows = rows.withColumn("i", (F.row_number().over(quarters) - 1).cast("double")).where(both)
    whole = Window.partitionBy("stem")
    rows = rows.withColumns({c: F.col(c) - F.avg(c).over(whole) for c in ("x", "y")})

    # Sums over pairs of quarters, each pair at its later one, as the definition has them: after a long
    # gap all earlier weights are tiny, and differences of squared totals would lose them.
    weight, before = F.pow(F.lit(1 / r), F.col("i")), quarters.rowsBetween(Window.unboundedPreceding, -1)
    terms = {"1": F.lit(1.0), **{c: F.col(c) for c in ("x", "y")},
             **{a + b: F.col(a) * F.col(b) for a, b in (("x", "x"), ("y", "y"), ("x", "y"))}}
    held = rows.select("*", weight.alias("w"), F.count("*").over(upto).alias("n"),
                       *[F.coalesce(F.sum(weight * v).over(before), F.lit(0.0)).alias(f"s{c}") for c, v in terms.items()],
                       *[(F.min(c).over(upto) == F.max(c).over(upto)).alias(f"flat_{c}") for c in ("x", "y")])

    def moment(a, b):
        u, v = F.col(a), F.col(b)
        spread = F.col(f"s{a}{b}") - u * F.col(f"s{b}") - v * F.col(f"s{a}") + u * v * F.col("s1")
        return F.try_divide(F.sum(F.col("w") * spread).over(upto), 2 * F.sum(F.col("w") * F.col("s1")).over(upto))

    several = F.col("n") > 1
    found = held.select("adjusted", "unadjusted", "t", "n", (F.col("flat_x") | F.col("flat_y")).alias("flat"),
                        *[F.when(several, moment(a, b)).alias(a + b) for a, b in (("x", "y"), ("x", "x"), ("y", "y"))])
    corr = F.greatest(F.least(F.col("xy") / F.sqrt(F.col("xx") * F.col("yy")), F.lit(1.0)), F.lit(-1.0))
    return found.select(F.col("adjusted").alias("series_id"), F.col("unadjusted").alias("unadjusted_id"), "t", "n",
                        F.col("xy").alias("ewm_cov"),
                        F.when(~F.col("flat") & (F.col("xx") > 0) & (F.col("yy") > 0), corr).alias("ewm_corr"))


def monthly_upsample(qs: DataFrame) -> DataFrame:
    """Months spanned by each series, carrying the latest present quarter's value forward.

    Quarter index t covers month indices 3t .. 3t + 2 (month index = year * 12 + month - 1).
    """
    bounds = qs.groupBy("series_id").agg((F.min("t") * 3).alias("_lo"), (F.max("t") * 3 + 2).alias("_hi"))
    months = bounds.select("series_id", F.explode(F.sequence("_lo", "_hi")).alias("_m"))
    months = months.withColumn("t", F.floor(F.col("_m") / 3))
    present = qs.select("series_id", "t", "value")
    joined = months.join(present, ["series_id", "t"], "left")
    w = _w("_m").rowsBetween(Window.unboundedPreceding, 0)
    month = F.make_date(F.floor(F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int"), F.lit(1))
    return joined.select("series_id", month.alias("month"), F.last("value", True).over(w).alias("value"),
                         F.col("value").isNotNull().alias("from_quarter"))


# --- statements for DuckDB ---------------------------------------------------

_Q = f"({QUARTERLY_SERIES_SQL})"

RUNNING_TOTALS_SQL = f"""
SELECT series_id, t, value, count(value) OVER w AS cum_count, sum(value) OVER w AS cum_sum,
       max(value) OVER w AS cum_max, min(value) OVER w AS cum_min
FROM {_Q} WINDOW w AS (PARTITION BY series_id ORDER BY t ROWS UNBOUNDED PRECEDING)
"""

QUARTER_GROWTH_SQL = f"""
WITH q AS {_Q}
SELECT a.series_id, a.t, a.value, p.value AS prev_value, a.value - p.value AS diff,
       CASE WHEN p.value <> 0 THEN a.value / p.value - 1 END AS pct_change,
       CASE WHEN y.value <> 0 THEN a.value / y.value - 1 END AS yoy_pct
FROM q a LEFT JOIN q p ON p.series_id = a.series_id AND p.t = a.t - 1
         LEFT JOIN q y ON y.series_id = a.series_id AND y.t = a.t - 4
"""

_SPINE_SQL = f"""
WITH q AS {_Q},
b AS (SELECT series_id, min(t) AS lo, max(t) AS hi FROM q GROUP BY series_id),
s AS (SELECT series_id, unnest(range(lo, hi + 1)) AS t FROM b),
j AS (SELECT s.series_id, s.t, q.value, q.value IS NOT NULL AS observed
      FROM s LEFT JOIN q ON q.series_id = s.series_id AND q.t = s.t)
"""

FILLED_QUARTERS_SQL = _SPINE_SQL + """
SELECT series_id, t, value, observed,
  last_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS ffill,
  last_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY t ROWS 2 PRECEDING) AS ffill2,
  first_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY t
                                        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS bfill
FROM j
"""

INTERPOLATED_QUARTERS_SQL = _SPINE_SQL + """,
n AS (SELECT *,
  max(CASE WHEN observed THEN t END) OVER (PARTITION BY series_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS at,
  min(CASE WHEN observed THEN t END) OVER (PARTITION BY series_id ORDER BY t
                                         ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS bt
  FROM j)
SELECT n.series_id, n.t,
  coalesce(n.value, a.value + (b.value - a.value) * (n.t - n.at) / (n.bt - n.at)) AS value,
  coalesce(n.value, CASE WHEN n.t - n.at <= n.bt - n.t THEN a.value ELSE b.value END) AS nearest
FROM n JOIN q a ON a.series_id = n.series_id AND a.t = n.at
       JOIN q b ON b.series_id = n.series_id AND b.t = n.bt
"""

ROLLING_FOUR_QUARTERS_SQL = f"""
SELECT series_id, t, count(value) OVER w AS n,
  CASE WHEN count(value) OVER w = 4 THEN sum(value) OVER w END AS sum4,
  CASE WHEN count(value) OVER w = 4 THEN avg(value) OVER w END AS mean4,
  CASE WHEN count(value) OVER w = 4 THEN min(value) OVER w END AS min4,
  CASE WHEN count(value) OVER w = 4 THEN max(value) OVER w END AS max4,
  CASE WHEN count(value) OVER f = 4 THEN avg(value) OVER f END AS lead_mean4
FROM {_Q}
WINDOW w AS (PARTITION BY series_id ORDER BY t RANGE BETWEEN 3 PRECEDING AND CURRENT ROW),
       f AS (PARTITION BY series_id ORDER BY t RANGE BETWEEN CURRENT ROW AND 3 FOLLOWING)
"""

ROLLING_VOLATILITY_SQL = f"""
SELECT series_id, t,
  CASE WHEN count(value) OVER w = 8 THEN stddev_samp(value) OVER w END AS std8,
  CASE WHEN count(value) OVER w = 8 THEN stddev_samp(value) OVER w / sqrt(8) END AS sem8,
  CASE WHEN count(value) OVER w = 8 THEN
       CASE WHEN min(value) OVER w = max(value) OVER w THEN 0.0 ELSE skewness(value) OVER w END END AS skew8,
  CASE WHEN count(value) OVER w = 8 THEN
       CASE WHEN min(value) OVER w = max(value) OVER w THEN 0.0 ELSE kurtosis(value) OVER w END END AS kurt8
FROM {_Q}
WINDOW w AS (PARTITION BY series_id ORDER BY t RANGE BETWEEN 7 PRECEDING AND CURRENT ROW)
"""

ROLLING_MEDIAN_SQL = f"""
SELECT series_id, t,
  CASE WHEN count(value) OVER w = 8 THEN quantile_cont(value, 0.5) OVER w END AS median8,
  CASE WHEN count(value) OVER w = 8 THEN quantile_cont(value, 0.9) OVER w END AS p90_8
FROM {_Q}
WINDOW w AS (PARTITION BY series_id ORDER BY t RANGE BETWEEN 7 PRECEDING AND CURRENT ROW)
"""

ROLLING_HOT_CORRELATION_SQL = f"""
WITH q AS {_Q},
p AS (SELECT o.series_id, o.t, o.value AS x, h.value AS y
      FROM q o LEFT JOIN (SELECT t, value FROM q WHERE series_id = 'QPS99999011') h ON h.t = o.t
      WHERE o.series_id <> 'QPS99999011'),
w AS (SELECT series_id, t, count(y) OVER f AS pairs, covar_samp(x, y) OVER f AS c, corr(x, y) OVER f AS r,
             var_pop(CASE WHEN y IS NOT NULL THEN x END) OVER f AS vx, var_pop(y) OVER f AS vy
      FROM p WINDOW f AS (PARTITION BY series_id ORDER BY t RANGE BETWEEN 11 PRECEDING AND CURRENT ROW))
SELECT series_id, t, pairs, CASE WHEN pairs = 12 THEN c END AS cov12,
       CASE WHEN pairs = 12 AND vx > 0 AND vy > 0 THEN r END AS corr12
FROM w
"""

WEIGHTED_SMOOTHING_SQL = f"""
WITH q AS {_Q}
SELECT a.series_id, a.t,
  (1 * q4.value + 2 * q3.value + 3 * q2.value + 2 * q1.value + 1 * a.value) / 9.0 AS wmean5
FROM q a
LEFT JOIN q q1 ON q1.series_id = a.series_id AND q1.t = a.t - 1
LEFT JOIN q q2 ON q2.series_id = a.series_id AND q2.t = a.t - 2
LEFT JOIN q q3 ON q3.series_id = a.series_id AND q3.t = a.t - 3
LEFT JOIN q q4 ON q4.series_id = a.series_id AND q4.t = a.t - 4
"""

EXPANDING_RECORD_HIGHS_SQL = f"""
SELECT series_id, t, avg(value) OVER w AS exp_mean, stddev_samp(value) OVER w AS exp_std,
  coalesce(value > max(value) OVER (PARTITION BY series_id ORDER BY t
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS record
FROM {_Q} WINDOW w AS (PARTITION BY series_id ORDER BY t ROWS UNBOUNDED PRECEDING)
"""

_EWM_LISTS_SQL = f"""
WITH l AS (SELECT series_id, t,
             list(value) OVER (PARTITION BY series_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS h
           FROM {_Q})
"""

EWM_SMOOTHING_SQL = _EWM_LISTS_SQL + """
SELECT series_id, t,
  list_sum(list_transform(h, lambda x, i: x * pow(0.6, len(h) - i)))
    / list_sum(list_transform(h, lambda x, i: pow(0.6, len(h) - i))) AS ewm
FROM l
"""

EWM_VOLATILITY_SQL = _EWM_LISTS_SQL + """,
m AS (SELECT series_id, t, h,
        list_sum(list_transform(h, lambda x, i: pow(0.6, len(h) - i))) AS v1,
        list_sum(list_transform(h, lambda x, i: pow(0.36, len(h) - i))) AS v2,
        list_sum(list_transform(h, lambda x, i: x * pow(0.6, len(h) - i)))
          / list_sum(list_transform(h, lambda x, i: pow(0.6, len(h) - i))) AS mu
      FROM l),
v AS (SELECT series_id, t,
        CASE WHEN v1 * v1 - v2 > 0 THEN
          list_sum(list_transform(h, lambda x, i: pow(0.6, len(h) - i) * (x - mu) * (x - mu))) / v1
            * v1 * v1 / (v1 * v1 - v2) END AS ewm_var
      FROM m)
SELECT series_id, t, ewm_var, sqrt(ewm_var) AS ewm_std FROM v
"""

ADJUSTMENT_CORRELATION_SQL = f"""
WITH q AS (SELECT * FROM {_Q} WHERE substr(series_id, 3, 1) IN ('S', 'U')),
p AS (SELECT substr(series_id, 1, 2) || 'S' || substr(series_id, 4) AS s, t, max(CASE WHEN substr(series_id, 3, 1) = 'S' THEN value END) AS x,
        max(CASE WHEN substr(series_id, 3, 1) = 'U' THEN value END) AS y FROM q GROUP BY 1, 2),
i AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY t) AS i FROM p),
b AS (SELECT * FROM i WHERE x IS NOT NULL AND y IS NOT NULL),
c AS (SELECT e.s, e.t, pow(0.6, e.i - a.i) * pow(0.6, e.i - b.i) AS w, a.x - b.x AS dx, a.y - b.y AS dy
      FROM b e JOIN b a ON a.s = e.s AND a.i <= e.i JOIN b ON b.s = e.s AND b.i < a.i),
k AS (SELECT s, t, sum(w * dx * dy) / (2 * sum(w)) AS xy, sum(w * dx * dx) / (2 * sum(w)) AS xx, sum(w * dy * dy) / (2 * sum(w)) AS yy
      FROM c GROUP BY s, t)
SELECT s AS series_id, substr(s, 1, 2) || 'U' || substr(s, 4) AS unadjusted_id, t, count(*) OVER (PARTITION BY s ORDER BY t) AS n,
  xy AS ewm_cov, CASE WHEN xx > 0 AND yy > 0 THEN xy / sqrt(xx * yy) END AS ewm_corr
FROM b LEFT JOIN k USING (s, t)
"""

MONTHLY_UPSAMPLE_SQL = f"""
WITH q AS {_Q},
b AS (SELECT series_id, min(t) * 3 AS lo, max(t) * 3 + 2 AS hi FROM q GROUP BY series_id),
m AS (SELECT series_id, unnest(range(lo, hi + 1)) AS m FROM b),
j AS (SELECT m.series_id, m.m, q.value FROM m LEFT JOIN q ON q.series_id = m.series_id AND q.t = m.m // 3)
SELECT series_id, make_date(CAST(m // 12 AS INTEGER), CAST(m % 12 + 1 AS INTEGER), 1) AS month,
  last_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY m ROWS UNBOUNDED PRECEDING) AS value,
  value IS NOT NULL AS from_quarter
FROM j
"""
