"""Wide and long layouts of the quarterly data, contingency tables and totals.

Pivots name their column values up front, so Spark needs no extra pass to
discover them, and every pivot aggregates with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.text import split_codes, utrim
from seriesmill.plans.observations import (CLEAN_QUARTERS_SQL, DEDUPE_OBSERVATIONS_SQL,
                                           QUARTER_CODES, dedupe_observations)
from seriesmill.plans.sql_text import duck_trim

QUARTER_COLUMNS = ("q1", "q2", "q3", "q4")


def quarter_pivot(clean: DataFrame) -> DataFrame:
    """One row per (series, year), one mean column per quarter."""
    wide = clean.groupBy("series_id", "year").pivot("quarter", [1, 2, 3, 4]).agg(F.avg("value"))
    return wide.select("series_id", "year", *[F.col(str(i)).alias(f"q{i}") for i in (1, 2, 3, 4)])


def quarter_pivot_strict(obs: DataFrame) -> DataFrame:
    """The de-duplicated quarters, one row per (series, year), without aggregating."""
    return widen_quarters(dedupe_observations(obs).where(F.col("period").isin(*QUARTER_CODES)))


def widen_quarters(rows: DataFrame) -> DataFrame:
    """One row per (series, year), one value column per quarter.

    Each (series, year, quarter) cell must come from at most one row; a repeated key
    raises an error while the wide row is built, so no aggregated value is ever
    returned for it.
    """
    cells = []
    for i, code in enumerate(QUARTER_CODES, start=1):
        hit = F.col("period") == code
        cells += [F.count_if(hit).alias(f"_n{i}"), F.max(F.when(hit, F.col("value"))).alias(f"_v{i}")]
    wide = rows.groupBy("series_id", "year").agg(*cells)
    checked = [F.when(F.col(f"_n{i}") <= 1, F.col(f"_v{i}"))
               .otherwise(F.raise_error(F.lit(f"repeated key in quarter {i}: cannot widen without aggregating"))
                          .cast("double")).alias(f"q{i}")
               for i in (1, 2, 3, 4)]
    return wide.select("series_id", "year", *checked)


def quarter_unpivot(wide: DataFrame) -> DataFrame:
    """Wide quarter table back to long rows, empty quarters dropped."""
    long = wide.unpivot(["series_id", "year"], list(QUARTER_COLUMNS), "_col", "value")
    return (long.where(F.col("value").isNotNull())
            .select("series_id", "year", F.substring("_col", 2, 1).cast("int").alias("quarter"), "value"))


def sector_year_totals(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean value by sector and year with sector, year and grand totals (a cube).

    Rows are first reduced to (series, year) sums and counts, so the join with the
    catalog and the cube see one row per series-year instead of raw rows.
    """
    per_series_year = clean.groupBy("series_id", "year").agg(F.sum("value").alias("_s"),
                                                            F.count("*").alias("_n"))
    joined = per_series_year.join(catalog.select("series_id", "sector_code"), "series_id")
    cube = (joined.cube("sector_code", "year")
            .agg(F.sum("_n").alias("rows"), (F.sum("_s") / F.sum("_n")).alias("mean"),
                 F.grouping_id().alias("level")))
    return cube.select("sector_code", "year", F.col("level").cast("int").alias("level"), "rows", "mean")


PERIOD_BUCKETS = ("Q01", "Q02", "Q03", "Q04", "Q05", "other")


def footnote_period_crosstab(obs: DataFrame) -> DataFrame:
    """Counts of footnote code against period, with a final 'All' row of column totals."""
    per = F.upper(utrim("period"))
    # A NULL period reads as 'NONE', which is one of the "other" periods.
    bucket = F.when(per.isin(*PERIOD_BUCKETS[:5]), per).otherwise("other")
    pre = obs.groupBy("footnote_codes", bucket.alias("_p")).agg(F.count("*").alias("_n"))
    codes = split_codes("footnote_codes")
    exploded = pre.select(F.explode(F.when(F.size(codes) > 0, codes).otherwise(F.array(F.lit(""))))
                          .alias("code"), "_p", "_n")
    wide = exploded.groupBy("code").pivot("_p", list(PERIOD_BUCKETS)).agg(F.sum("_n"))
    cols = [F.coalesce(F.col(b), F.lit(0)).cast("long").alias(b.lower()) for b in PERIOD_BUCKETS]
    table = wide.select("code", *cols)
    names = [b.lower() for b in PERIOD_BUCKETS]
    margin = table.agg(*[F.sum(c).alias(c) for c in names]).select(F.lit("All").alias("code"), *names)
    out = table.unionByName(margin)
    total = sum((F.col(c) for c in names[1:]), F.col(names[0]))
    return out.select("code", *names, total.alias("total"))


# --- statements for DuckDB ---------------------------------------------------

QUARTER_PIVOT_SQL = f"""
SELECT series_id, year, avg(value) FILTER (WHERE quarter = 1) AS q1, avg(value) FILTER (WHERE quarter = 2) AS q2,
       avg(value) FILTER (WHERE quarter = 3) AS q3, avg(value) FILTER (WHERE quarter = 4) AS q4
FROM ({CLEAN_QUARTERS_SQL}) GROUP BY series_id, year
"""

QUARTER_PIVOT_STRICT_SQL = f"""
SELECT series_id, year, max(value) FILTER (WHERE period = 'Q01') AS q1,
       max(value) FILTER (WHERE period = 'Q02') AS q2, max(value) FILTER (WHERE period = 'Q03') AS q3,
       max(value) FILTER (WHERE period = 'Q04') AS q4
FROM ({DEDUPE_OBSERVATIONS_SQL}) WHERE period IN ('Q01', 'Q02', 'Q03', 'Q04')
GROUP BY series_id, year
"""

QUARTER_UNPIVOT_SQL = f"""
SELECT series_id, year, quarter, avg(value) AS value FROM ({CLEAN_QUARTERS_SQL})
GROUP BY series_id, year, quarter
"""

SECTOR_YEAR_TOTALS_SQL = f"""
SELECT c.sector_code, q.year, CAST(grouping(c.sector_code, q.year) AS INTEGER) AS level,
       count(*) AS rows, avg(q.value) AS mean
FROM ({CLEAN_QUARTERS_SQL}) q JOIN series_catalog c USING (series_id)
GROUP BY CUBE (c.sector_code, q.year)
"""

_CODES_OR_EMPTY = f"""CASE WHEN len(list_filter(list_transform(string_split(coalesce(footnote_codes, ''), ','),
      lambda x: {duck_trim('x')}), lambda x: x <> '')) = 0 THEN [''] ELSE
    list_filter(list_transform(string_split(coalesce(footnote_codes, ''), ','),
      lambda x: {duck_trim('x')}), lambda x: x <> '') END"""

FOOTNOTE_PERIOD_CROSSTAB_SQL = f"""
WITH r AS (
  SELECT unnest({_CODES_OR_EMPTY}) AS code,
         CASE WHEN upper({duck_trim('period')}) IN ('Q01','Q02','Q03','Q04','Q05') THEN upper({duck_trim('period')})
              ELSE 'other' END AS p
  FROM observations),
t AS (
  SELECT coalesce(code, 'All') AS code,
    count(*) FILTER (WHERE p = 'Q01') AS q01, count(*) FILTER (WHERE p = 'Q02') AS q02,
    count(*) FILTER (WHERE p = 'Q03') AS q03, count(*) FILTER (WHERE p = 'Q04') AS q04,
    count(*) FILTER (WHERE p = 'Q05') AS q05, count(*) FILTER (WHERE p = 'other') AS other
  FROM r GROUP BY ROLLUP (code))
SELECT code, q01, q02, q03, q04, q05, other, q01 + q02 + q03 + q04 + q05 + other AS total FROM t
"""
