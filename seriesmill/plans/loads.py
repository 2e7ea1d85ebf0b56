"""Jobs over load times and calendar periods.

All timestamps are zone-less; buckets and frames are computed on epoch
microseconds (``seriesmill.functions.dates``) so the session time zone never
changes a result.  Calendar spines (days, business days) are bounded by the span
of dates, not by the number of rows, and are joined as small tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.functions.dates import (MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, epoch_micros,
                                        floor_to, from_epoch_micros, is_leap_year, quarter_end, quarter_start,
                                        time_of_day_text)
from seriesmill.functions.text import utrim
from seriesmill.operators.ordering import trailing_sums
from seriesmill.plans.observations import CLEAN_QUARTERS_SQL
from seriesmill.plans.sql_text import duck_trim

SLOT_MINUTES = 15
OVERNIGHT_FROM, OVERNIGHT_TO = "22:00:00.000000", "02:00:00.000000"
TRAILING_DAYS = 7
# Fixed-date holidays (month, day) that are not business days; no moving to weekdays.
HOLIDAYS = ((1, 1), (7, 4), (12, 25))
FISCAL_START_MONTH = 10


def load_calendar_fields(obs: DataFrame) -> DataFrame:
    ts = F.col("loaded_at")
    d = F.to_date(ts)
    return (obs.select("loaded_at").where(ts.isNotNull()).distinct()
            .select("loaded_at", F.year(ts).alias("year"), F.quarter(ts).alias("quarter"),
                    F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour"),
                    F.weekday(ts).alias("weekday"), F.dayofyear(ts).alias("day_of_year"),
                    F.weekofyear(ts).alias("iso_week"), (d == F.last_day(d)).alias("is_month_end"),
                    ((F.dayofmonth(ts) == 1) & F.month(ts).isin(1, 4, 7, 10)).alias("is_quarter_start"),
                    is_leap_year(F.year(ts)).alias("is_leap_year"),
                    F.date_format(ts, "MMMM").alias("month_name")))


def load_time_buckets(obs: DataFrame) -> DataFrame:
    slot = floor_to("loaded_at", SLOT_MINUTES * MICROS_PER_MINUTE)
    counts = obs.where(F.col("loaded_at").isNotNull()).groupBy(slot.alias("slot")).agg(F.count("*").alias("rows"))
    hour_floor = floor_to("slot", MICROS_PER_HOUR)
    hour_ceil = F.when(F.col("slot") == F.col("hour_floor"), F.col("hour_floor")).otherwise(
        F.timestamp_add("HOUR", F.lit(1), F.col("hour_floor")))
    return (counts.withColumn("hour_floor", hour_floor)
            .select("slot", "rows", "hour_floor", hour_ceil.alias("hour_ceil"), F.to_date("slot").alias("day")))


def loads_between_times(obs: DataFrame, start: str = OVERNIGHT_FROM, end: str = OVERNIGHT_TO) -> DataFrame:
    """Rows whose time of day lies in [start, end], a window that may wrap midnight."""
    tod = time_of_day_text("loaded_at")
    inside = (tod >= start) & (tod <= end) if start <= end else (tod >= start) | (tod <= end)
    return (obs.where(inside).groupBy("src_file")
            .agg(F.count("*").alias("overnight_rows"), F.min("loaded_at").alias("first_overnight")))


def loads_daily(obs: DataFrame) -> DataFrame:
    day = F.to_date("loaded_at")
    daily = (obs.where(F.col("loaded_at").isNotNull()).groupBy(day.alias("day"))
             .agg(F.count("*").alias("rows"), F.count_distinct("src_file").alias("files"),
                  F.avg("value").alias("mean_value")))
    span = daily.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    days = span.select(F.explode(F.sequence("_lo", "_hi")).alias("day"))
    return (days.join(daily, "day", "left")
            .select("day", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("files", F.lit(0)).cast("long").alias("files"), "mean_value"))


def loads_trailing_7d(obs: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Rows and loads of each file in the trailing window (loaded_at - days, loaded_at].

    Loads are first reduced to one row per (file, load time); the trailing sums are
    differences of running totals (``trailing_sums``), so neither a sliding frame
    nor a heavily loaded file is processed in a single task.
    """
    groups = (obs.where(F.col("src_file").isNotNull() & F.col("loaded_at").isNotNull())
              .groupBy("src_file", "loaded_at").agg(F.count("*").alias("rows"))
              .withColumn("_m", epoch_micros("loaded_at")).withColumn("_one", F.lit(1).cast("long")))
    sums = trailing_sums(groups, ["src_file"], "_m", ["rows", "_one"], days * MICROS_PER_DAY)
    return sums.select("src_file", from_epoch_micros("_m").alias("loaded_at"), "rows",
                       F.col("rows_trailing").alias("rows_7d"), F.col("_one_trailing").alias("loads_7d"))


def publication_lag(clean: DataFrame) -> DataFrame:
    first = clean.groupBy("series_id", "year", "quarter").agg(F.min("loaded_at").alias("first_loaded"))
    qe = quarter_end("year", "quarter")
    return first.select("series_id", "year", "quarter", qe.alias("quarter_end"), "first_loaded",
                        F.datediff(F.to_date("first_loaded"), qe).alias("lag_days"))


def _is_business_day(d):
    holiday = F.lit(False)
    for m, dd in HOLIDAYS:
        holiday = holiday | ((F.month(d) == m) & (F.dayofmonth(d) == dd))
    return (F.weekday(d) < 5) & ~holiday


def business_day_lag(obs: DataFrame, margin_days: int = 14) -> DataFrame:
    """Business days between consecutive deliveries of each file, with the next business day.

    A calendar of the delivery span (one row per day, so bounded by the span of
    dates) carries a running business-day ordinal; the day counts are differences
    of ordinals, looked up with two small joins.
    """
    deliveries = (obs.where(F.col("loaded_at").isNotNull())
                  .select("src_file", F.to_date("loaded_at").alias("load_date")).distinct())
    span = deliveries.agg(F.min("load_date").alias("_lo"), F.date_add(F.max("load_date"), margin_days).alias("_hi"))
    days = span.select(F.explode(F.sequence("_lo", "_hi")).alias("day"))
    # The calendar is one row per day of the span: a whole-table window over it stays small.
    cal = days.select("day", _is_business_day(F.col("day")).alias("is_bday"))
    cal = cal.withColumn("ordinal", F.sum(F.col("is_bday").cast("int")).over(
        Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)))
    w = Window.partitionBy("src_file").orderBy("load_date")
    pairs = deliveries.withColumn("prev_date", F.lag("load_date").over(w)).where(F.col("prev_date").isNotNull())
    this = cal.select(F.col("day").alias("load_date"), F.col("ordinal").alias("_o"), F.col("is_bday").alias("_b"))
    prev = cal.select(F.col("day").alias("prev_date"), F.col("ordinal").alias("_po"))
    bdays = cal.where("is_bday").select(F.col("ordinal").alias("_no"), F.col("day").alias("next_bday"))
    j = (pairs.join(F.broadcast(this), "load_date").join(F.broadcast(prev), "prev_date")
         .withColumn("_no", F.when(F.col("_b"), F.col("_o")).otherwise(F.col("_o") + 1)))
    return (j.join(F.broadcast(bdays), "_no", "left")
            .select("src_file", "load_date", "prev_date", (F.col("_o") - F.col("_po")).cast("int").alias("bdays"),
                    "next_bday"))


def quarter_periods(obs: DataFrame) -> DataFrame:
    per = F.upper(utrim("period"))
    pairs = (obs.where(F.col("year").isNotNull()).select("year", per.alias("period"))
             .where(F.col("period").isin("Q01", "Q02", "Q03", "Q04", "Q05")).distinct())
    q = F.substring("period", 2, 2).cast("int")
    annual = F.col("period") == "Q05"
    start = F.when(annual, F.make_date(F.col("year").cast("int"), F.lit(1), F.lit(1))).otherwise(
        quarter_start("year", q))
    end = F.when(annual, F.make_date(F.col("year").cast("int"), F.lit(12), F.lit(31))).otherwise(
        quarter_end("year", q))
    fiscal = F.when(~annual & (F.month(start) >= FISCAL_START_MONTH), F.col("year") + 1).otherwise(F.col("year"))
    return pairs.select("year", "period", start.alias("period_start"), end.alias("period_end"),
                        fiscal.alias("fiscal_year"))


# --- statements for DuckDB ---------------------------------------------------

LOAD_CALENDAR_FIELDS_SQL = """
SELECT loaded_at, CAST(year(loaded_at) AS INTEGER) AS year, CAST(quarter(loaded_at) AS INTEGER) AS quarter,
  CAST(month(loaded_at) AS INTEGER) AS month, CAST(day(loaded_at) AS INTEGER) AS day,
  CAST(hour(loaded_at) AS INTEGER) AS hour, CAST(isodow(loaded_at) - 1 AS INTEGER) AS weekday,
  CAST(dayofyear(loaded_at) AS INTEGER) AS day_of_year, CAST(weekofyear(loaded_at) AS INTEGER) AS iso_week,
  CAST(loaded_at AS DATE) = last_day(loaded_at) AS is_month_end,
  day(loaded_at) = 1 AND month(loaded_at) IN (1, 4, 7, 10) AS is_quarter_start,
  (year(loaded_at) % 4 = 0 AND year(loaded_at) % 100 <> 0) OR year(loaded_at) % 400 = 0 AS is_leap_year,
  monthname(loaded_at) AS month_name
FROM (SELECT DISTINCT loaded_at FROM observations WHERE loaded_at IS NOT NULL)
"""

LOAD_TIME_BUCKETS_SQL = """
WITH s AS (SELECT time_bucket(INTERVAL 15 MINUTE, loaded_at) AS slot, count(*) AS rows
           FROM observations WHERE loaded_at IS NOT NULL GROUP BY 1)
SELECT slot, rows, date_trunc('hour', slot) AS hour_floor,
  CASE WHEN slot = date_trunc('hour', slot) THEN slot ELSE date_trunc('hour', slot) + INTERVAL 1 HOUR END AS hour_ceil,
  CAST(slot AS DATE) AS day
FROM s
"""

LOADS_BETWEEN_TIMES_SQL = """
SELECT src_file, count(*) AS overnight_rows, min(loaded_at) AS first_overnight FROM observations
WHERE CAST(loaded_at AS TIME) >= TIME '22:00:00' OR CAST(loaded_at AS TIME) <= TIME '02:00:00'
GROUP BY src_file
"""

LOADS_DAILY_SQL = """
WITH d AS (SELECT CAST(loaded_at AS DATE) AS day, count(*) AS rows, count(DISTINCT src_file) AS files,
                  avg(value) AS mean_value FROM observations WHERE loaded_at IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT s.day, coalesce(d.rows, 0) AS rows, coalesce(d.files, 0) AS files, d.mean_value
FROM s LEFT JOIN d USING (day)
"""

LOADS_TRAILING_7D_SQL = """
WITH g AS (SELECT src_file, loaded_at, count(*) AS rows FROM observations GROUP BY ALL)
SELECT a.src_file, a.loaded_at, a.rows, sum(b.rows) AS rows_7d, count(*) AS loads_7d
FROM g a JOIN g b ON b.src_file = a.src_file AND b.loaded_at <= a.loaded_at
  AND b.loaded_at > a.loaded_at - INTERVAL 7 DAY
GROUP BY a.src_file, a.loaded_at, a.rows
"""

PUBLICATION_LAG_SQL = f"""
WITH f AS (SELECT series_id, year, quarter, min(loaded_at) AS first_loaded FROM ({CLEAN_QUARTERS_SQL}) GROUP BY ALL)
SELECT series_id, year, quarter, last_day(make_date(CAST(year AS INTEGER), quarter * 3, 1)) AS quarter_end,
  first_loaded,
  CAST(date_diff('day', last_day(make_date(CAST(year AS INTEGER), quarter * 3, 1)), CAST(first_loaded AS DATE))
       AS INTEGER) AS lag_days
FROM f
"""

QUARTER_PERIODS_SQL = f"""
WITH p AS (SELECT DISTINCT year, upper({duck_trim('period')}) AS period FROM observations
           WHERE year IS NOT NULL AND upper({duck_trim('period')}) IN ('Q01', 'Q02', 'Q03', 'Q04', 'Q05')),
q AS (SELECT year, period, CAST(substr(period, 2, 2) AS INTEGER) AS q FROM p)
SELECT year, period,
  CASE WHEN q = 5 THEN make_date(CAST(year AS INTEGER), 1, 1)
       ELSE make_date(CAST(year AS INTEGER), (q - 1) * 3 + 1, 1) END AS period_start,
  CASE WHEN q = 5 THEN make_date(CAST(year AS INTEGER), 12, 31)
       ELSE last_day(make_date(CAST(year AS INTEGER), q * 3, 1)) END AS period_end,
  CASE WHEN q = 4 THEN year + 1 ELSE year END AS fiscal_year
FROM q
"""

BUSINESS_DAY_LAG_SQL = """
WITH d AS (SELECT DISTINCT src_file, CAST(loaded_at AS DATE) AS load_date FROM observations WHERE loaded_at IS NOT NULL),
p AS (SELECT src_file, load_date, lag(load_date) OVER (PARTITION BY src_file ORDER BY load_date) AS prev_date FROM d),
c AS (SELECT CAST(day AS DATE) AS day FROM (SELECT unnest(range((SELECT min(load_date) FROM d),
        (SELECT max(load_date) FROM d) + INTERVAL 15 DAY, INTERVAL 1 DAY)) AS day)),
b AS (SELECT day, isodow(day) <= 5 AND NOT ((month(day) = 1 AND day(day) = 1) OR (month(day) = 7 AND day(day) = 4)
             OR (month(day) = 12 AND day(day) = 25)) AS bd FROM c)
SELECT p.src_file, p.load_date, p.prev_date,
  CAST((SELECT count(*) FROM b WHERE b.bd AND b.day > p.prev_date AND b.day <= p.load_date) AS INTEGER) AS bdays,
  (SELECT min(b.day) FROM b WHERE b.bd AND b.day >= p.load_date) AS next_bday
FROM p WHERE p.prev_date IS NOT NULL
"""


def delivery_summary(obs: DataFrame) -> DataFrame:
    """Per source file and delivery day: rows, distinct series, missing values and the load window.

    A monitoring view of the mirror's inputs, one partial aggregate over the rows.
    """
    return (obs.where(F.col("loaded_at").isNotNull())
            .groupBy("src_file", F.to_date("loaded_at").alias("load_date"))
            .agg(F.count("*").alias("rows"), F.approx_count_distinct(utrim("series_id"), 0.01).alias("series"),
                 F.count_if(F.col("value").isNull()).alias("missing_values"),
                 F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded")))
