"""Jobs relating observations to the series catalog.

Observation rows are reduced with partial aggregation before they meet the
catalog wherever the job only needs counts, so the join sees one row per series
(or series-year) instead of raw rows.  The one row-preserving join
(``observations_with_catalog``) is left to the planner: a catalog under the
broadcast threshold is broadcast from its measured size, a larger one is joined
by sort-merge with adaptive skew splitting for the heaviest series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.text import utrim
from seriesmill.operators.ordering import cumulative_weights, prior_max
from seriesmill.operators.stats import safe_div
from seriesmill.plans.observations import CLEAN_QUARTERS_SQL, QUARTERLY_SERIES_SQL
from seriesmill.plans.profiles import SERIES_ID_PATTERN
from seriesmill.plans.sql_text import duck_trim

FIRST_YEAR, LAST_YEAR = 1990, 2025
# Weight of each measure in a sector index; other measures weigh 0.
MEASURE_WEIGHTS = {"01": 0.4, "02": 0.3, "03": 0.2, "04": 0.1}


def observations_with_catalog(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    attrs = catalog.select(F.col("series_id").alias("_cid"), "sector_code", "measure_code", "seasonal",
                           "series_title")
    keyed = obs.withColumn("_key", utrim("series_id"))
    return (keyed.join(attrs, keyed["_key"] == attrs["_cid"], "left")
            .select("series_id", "year", "period", "value", "src_file", "line_no", "loaded_at",
                    "sector_code", "measure_code", "seasonal", "series_title"))


def _obs_counts(obs: DataFrame) -> DataFrame:
    return (obs.groupBy(utrim("series_id").alias("series_id"))
            .agg(F.count("*").alias("rows"), F.min("loaded_at").alias("first_loaded"),
                 F.max("loaded_at").alias("last_loaded")))


def orphan_observations(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Observed series (trimmed, NULL as its own group) without a catalog row."""
    return _obs_counts(obs).join(catalog.select("series_id"), "series_id", "left_anti")


def catalog_coverage(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    seen = _obs_counts(obs).where(F.col("series_id").isNotNull()).select("series_id", "rows",
                                                                          F.lit(True).alias("_l"))
    listed = catalog.select("series_id", F.lit(True).alias("_r")).distinct()
    both = seen.join(listed, "series_id", "full_outer")
    side = (F.when(F.col("_l") & F.col("_r"), "both").when(F.col("_l"), "left_only").otherwise("right_only"))
    return both.select("series_id", side.alias("side"), F.coalesce("rows", F.lit(0)).cast("long").alias("obs_rows"))


def span_violations(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    per_year = (obs.where(F.col("year").isNotNull())
                .groupBy(utrim("series_id").alias("series_id"), "year").agg(F.count("*").alias("_n")))
    j = per_year.join(catalog.select("series_id", "begin_year", "end_year"), "series_id")
    agg = (j.groupBy("series_id", "begin_year", "end_year")
           .agg(F.sum(F.when(F.col("year") < F.col("begin_year"), F.col("_n")).otherwise(0)).alias("rows_before"),
                F.sum(F.when(F.col("year") > F.col("end_year"), F.col("_n")).otherwise(0)).alias("rows_after")))
    return agg.where((F.col("rows_before") > 0) | (F.col("rows_after") > 0))


def catalog_key_check(catalog: DataFrame) -> DataFrame:
    """Uniqueness checks of the catalog key; a failed check stops the job.

    The checks run before anything is returned, so no later step can start on a
    catalog that fails them.
    """
    def check(name, key):
        dup = catalog.groupBy(key.alias("_k")).count().where(F.col("count") > 1)
        return dup.agg(F.count("*").alias("offenders"), F.min("_k").alias("example")).select(
            F.lit(name).alias("check_name"), "offenders", "example")

    checks = check("catalog_series_id_unique", F.col("series_id")).unionByName(
        check("catalog_trimmed_unique", F.upper(utrim("series_id"))))
    failed = [r["check_name"] for r in checks.where("offenders > 0").select("check_name").collect()]
    if failed:
        raise ValueError(f"catalog key check failed: {', '.join(sorted(failed))}")
    return checks.select("check_name", "offenders", (F.col("offenders") == 0).alias("ok"), "example")


def catalog_year_grid(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    measures = catalog.select("measure_code").distinct()
    grid = measures.select("measure_code",
                           F.explode(F.sequence(F.lit(FIRST_YEAR).cast("long"), F.lit(LAST_YEAR).cast("long")))
                           .alias("year"))
    seen = clean.select("series_id", "year").distinct()
    counts = (seen.join(catalog.select("series_id", "measure_code"), "series_id")
              .groupBy("measure_code", "year").agg(F.count_distinct("series_id").alias("series")))
    return (grid.join(counts, ["measure_code", "year"], "left")
            .select("measure_code", "year", F.coalesce("series", F.lit(0)).cast("long").alias("series")))


def weighted_index(qs: DataFrame, catalog: DataFrame) -> DataFrame:
    weights = F.create_map(*[x for k, v in MEASURE_WEIGHTS.items() for x in (F.lit(k), F.lit(v))])
    members = (qs.join(catalog.select("series_id", "sector_code", "measure_code"), "series_id")
               .withColumn("_w", F.coalesce(weights[F.col("measure_code")], F.lit(0.0)))
               .where(F.col("_w") > 0))
    return (members.groupBy("sector_code", "t")
            .agg(F.count("*").alias("members"), F.sum(F.col("_w") * F.col("value")).alias("index")))


def quarter_spine(catalog: DataFrame) -> DataFrame:
    """Every calendar quarter of each catalogued series' declared span."""
    def index(year, period):
        return F.col(year) * 4 + F.substring(F.col(period), 2, 2).cast("long") - 1

    b, e = index("begin_year", "begin_period"), index("end_year", "end_period")
    spans = catalog.select("series_id", b.alias("_b"), e.alias("_e")).where(F.col("_e") >= F.col("_b"))
    t = spans.select("series_id", F.explode(F.sequence("_b", "_e")).alias("t"))
    year = F.floor(F.col("t") / 4)
    quarter = (F.col("t") % 4 + 1).cast("int")
    start = F.make_date(year.cast("int"), (quarter - 1) * 3 + 1, F.lit(1))
    return t.select("series_id", year.cast("long").alias("year"), quarter.alias("quarter"),
                    start.alias("quarter_start"), F.last_day(F.add_months(start, 2)).alias("quarter_end"))


def span_overlaps(catalog: DataFrame) -> DataFrame:
    """Catalogued series whose declared span overlaps an earlier-starting span of the same sector and measure.

    Spans are ordered by start within each (sector, measure); a span overlaps an
    earlier one exactly when it starts at or before the largest end seen so far
    (a running maximum), so no pairs of series are formed.  Ends are inclusive.
    """
    def index(year, period):
        return F.col(year) * 4 + F.substring(F.col(period), 2, 2).cast("long") - 1

    spans = catalog.select("series_id", "sector_code", "measure_code", index("begin_year", "begin_period").alias("begin_t"),
                           index("end_year", "end_period").alias("end_t"))
    # The running maximum is split over ranges of the sort order, so a (sector, measure) holding
    # much of the catalog is still spread over many tasks.
    # Spans with one start do not precede each other: they enter it as one row.
    group = ["sector_code", "measure_code"]
    starts = spans.groupBy(*group, "begin_t").agg(F.max("end_t").alias("_end"))
    ends = prior_max(starts, ["begin_t"], "_end", group, out="_prior_end").alias("e")
    spans = spans.alias("s")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"e.{c}")) for c in [*group, "begin_t"]]
    joined = spans.join(ends, same, "left").select("s.*", "_prior_end")
    return joined.select("series_id", "sector_code", "measure_code", "begin_t", "end_t",
                       F.coalesce(F.col("begin_t") <= F.col("_prior_end"), F.lit(False)).alias("overlaps_earlier"))


def span_events(catalog: DataFrame) -> DataFrame:
    """The declared begin and end of every series as events, with the series active in that quarter.

    Active series are those begun less those ended before, counted along the quarters.
    """
    def quarter(edge):
        known = F.col(f"{edge}_period").rlike("^Q0[1-4]$")
        return F.when(known, F.col(f"{edge}_year") * 4 + F.substring(f"{edge}_period", 2, 2).try_cast("int") - 1)

    events = catalog.select("series_id", F.inline(F.array(*[
        F.struct(F.lit(edge).alias("event"), F.col(f"{edge}_year").alias("year"), F.col(f"{edge}_period").alias("period"),
                 quarter(edge).alias("t")) for edge in ("begin", "end")])))
    spans = catalog.select(quarter("begin").alias("b"), quarter("end").alias("e")).where("b <= e")
    steps = spans.select(F.inline(F.array(F.struct(F.col("b").alias("t"), F.lit(1).cast("long").alias("step")),
                                          F.struct((F.col("e") + 1).alias("t"), F.lit(-1).cast("long").alias("step")))))
    # Quarters without a counted span are there too, so that every event finds its own.
    known = events.where("t is not null").select("t", F.lit(0).cast("long").alias("step"))
    active = cumulative_weights(steps.unionByName(known).groupBy("t").agg(F.sum("step").alias("step")), "t", "step")
    return events.join(active.select("t", F.col("_cum_step").alias("active")), "t", "left").select(
        "series_id", "event", "year", "period", "active")


def rebased_series(qs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every quarterly series as an index that averages 100 over its catalogued base year."""
    rows = qs.join(catalog.select("series_id", "base_year"), "series_id", "left")
    bases = rows.where("year = base_year").groupBy("series_id").agg(F.avg("value").alias("base_value"))
    return rows.join(bases, "series_id", "left").select(
        "series_id", "year", "quarter", "value", "base_year", "base_value",
        safe_div(100 * F.col("value"), F.col("base_value")).alias("rebased"))


SPAN_COLUMNS = ["begin_year", "begin_period", "end_year", "end_period"]


def rebuilt_catalog(qs: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog as the loaded data says it should read: missing series added, declared spans corrected.

    Repeated rows of the catalog count once; rows without an id are left out.
    """
    ends = qs.groupBy("series_id").agg(F.min(F.struct("t", "year", "quarter")).alias("a"), F.max(F.struct("t", "year", "quarter")).alias("b"))
    seen = ends.select("series_id", F.lit(True).alias("seen"), *[
        c for end, side in (("a", "begin"), ("b", "end")) for c in (
            F.col(f"{end}.year").alias(f"seen_{side}_year"), F.concat(F.lit("Q0"), F.col(f"{end}.quarter")).alias(f"seen_{side}_period"))])
    known = catalog.where(F.col("series_id").isNotNull()).distinct().withColumn("known", F.lit(True))
    both = known.join(seen, "series_id", "full")
    differs = F.lit(False)
    for c in SPAN_COLUMNS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"seen_{c}"))
    change = (F.when(F.col("known").isNull(), "added").when(F.col("seen").isNull(), "unobserved")
              .when(differs, "span_changed").otherwise("unchanged"))
    well_formed = F.col("series_id").rlike(SERIES_ID_PATTERN)
    parts = {"seasonal": (3, 1), "sector_code": (4, 5), "measure_code": (9, 2), "duration_code": (11, 1)}

    def column(name):
        if name in SPAN_COLUMNS:
            return F.when(F.col("seen"), F.col(f"seen_{name}")).otherwise(F.col(name))
        if name in parts:
            return F.when(F.col("known"), F.col(name)).otherwise(F.when(well_formed, F.substring("series_id", *parts[name])))
        return F.col(name)

    names = ["seasonal", "sector_code", "measure_code", "duration_code", "base_year", "footnote_codes", *SPAN_COLUMNS, "series_title"]
    return both.select("series_id", *[column(n).alias(n) for n in names], change.alias("change"))


# --- statements for DuckDB ---------------------------------------------------

SPAN_EVENTS_SQL = """
WITH c AS (SELECT *, CASE WHEN regexp_full_match(begin_period, 'Q0[1-4]') THEN begin_year * 4 + CAST(right(begin_period, 1) AS INT) END AS b,
             CASE WHEN regexp_full_match(end_period, 'Q0[1-4]') THEN end_year * 4 + CAST(right(end_period, 1) AS INT) END AS e
           FROM series_catalog),
v AS (SELECT series_id, 'begin' AS event, begin_year AS year, begin_period AS period, b AS t FROM c
      UNION ALL SELECT series_id, 'end', end_year, end_period, e FROM c)
SELECT series_id, event, year, period,
  CASE WHEN t IS NOT NULL THEN (SELECT count(*) FROM c WHERE c.b <= v.t AND v.t <= c.e) END AS active FROM v
"""

REBASED_SERIES_SQL = f"""
WITH q AS (SELECT q.*, base_year FROM ({QUARTERLY_SERIES_SQL}) q LEFT JOIN series_catalog USING (series_id)),
r AS (SELECT *, avg(CASE WHEN year = base_year THEN value END) OVER (PARTITION BY series_id) AS base_value FROM q)
SELECT series_id, year, quarter, value, base_year, base_value, 100 * value / nullif(base_value, 0) AS rebased FROM r
"""

OBSERVATIONS_WITH_CATALOG_SQL = f"""
SELECT o.series_id, o.year, o.period, o.value, o.src_file, o.line_no, o.loaded_at,
       c.sector_code, c.measure_code, c.seasonal, c.series_title
FROM observations o LEFT JOIN series_catalog c ON c.series_id = {duck_trim('o.series_id')}
"""

_COUNTS = f"""SELECT {duck_trim('series_id')} AS series_id, count(*) AS rows, min(loaded_at) AS first_loaded,
  max(loaded_at) AS last_loaded FROM observations GROUP BY 1"""

ORPHAN_OBSERVATIONS_SQL = f"""
SELECT * FROM ({_COUNTS}) o
WHERE o.series_id IS NULL OR o.series_id NOT IN (SELECT series_id FROM series_catalog)
"""

CATALOG_COVERAGE_SQL = f"""
WITH o AS (SELECT * FROM ({_COUNTS}) WHERE series_id IS NOT NULL)
SELECT coalesce(o.series_id, c.series_id) AS series_id,
  CASE WHEN o.series_id IS NOT NULL AND c.series_id IS NOT NULL THEN 'both'
       WHEN o.series_id IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS side,
  coalesce(o.rows, 0) AS obs_rows
FROM o FULL OUTER JOIN (SELECT DISTINCT series_id FROM series_catalog) c ON c.series_id = o.series_id
"""

SPAN_VIOLATIONS_SQL = f"""
SELECT c.series_id, c.begin_year, c.end_year,
  count(*) FILTER (WHERE o.year < c.begin_year) AS rows_before,
  count(*) FILTER (WHERE o.year > c.end_year) AS rows_after
FROM observations o JOIN series_catalog c ON c.series_id = {duck_trim('o.series_id')}
WHERE o.year IS NOT NULL
GROUP BY ALL HAVING rows_before > 0 OR rows_after > 0
"""

CATALOG_KEY_CHECK_SQL = f"""
WITH a AS (SELECT series_id AS k FROM series_catalog GROUP BY 1 HAVING count(*) > 1),
b AS (SELECT upper({duck_trim('series_id')}) AS k FROM series_catalog GROUP BY 1 HAVING count(*) > 1)
SELECT 'catalog_series_id_unique' AS check_name, count(*) AS offenders, count(*) = 0 AS ok, min(k) AS example FROM a
UNION ALL
SELECT 'catalog_trimmed_unique', count(*), count(*) = 0, min(k) FROM b
"""

CATALOG_YEAR_GRID_SQL = f"""
WITH g AS (SELECT measure_code, unnest(range(1990, 2026)) AS year FROM (SELECT DISTINCT measure_code FROM series_catalog)),
s AS (SELECT DISTINCT series_id, year FROM ({CLEAN_QUARTERS_SQL})),
c AS (SELECT k.measure_code, s.year, count(DISTINCT s.series_id) AS n
      FROM s JOIN series_catalog k USING (series_id) GROUP BY ALL)
SELECT g.measure_code, g.year, coalesce(c.n, 0) AS series
FROM g LEFT JOIN c ON c.measure_code = g.measure_code AND c.year = g.year
"""

WEIGHTED_INDEX_SQL = f"""
WITH m AS (
  SELECT c.sector_code, q.t, q.value,
    CASE c.measure_code WHEN '01' THEN 0.4 WHEN '02' THEN 0.3 WHEN '03' THEN 0.2 WHEN '04' THEN 0.1 ELSE 0 END AS w
  FROM ({QUARTERLY_SERIES_SQL}) q JOIN series_catalog c USING (series_id))
SELECT sector_code, t, count(*) AS members, sum(w * value) AS index FROM m WHERE w > 0 GROUP BY ALL
"""

QUARTER_SPINE_SQL = """
WITH s AS (SELECT series_id, begin_year * 4 + CAST(substr(begin_period, 2, 2) AS BIGINT) - 1 AS b,
                  end_year * 4 + CAST(substr(end_period, 2, 2) AS BIGINT) - 1 AS e FROM series_catalog),
t AS (SELECT series_id, unnest(range(b, e + 1)) AS t FROM s WHERE e >= b)
SELECT series_id, t // 4 AS year, CAST(t % 4 + 1 AS INTEGER) AS quarter,
  make_date(CAST(t // 4 AS INTEGER), CAST((t % 4) * 3 + 1 AS INTEGER), 1) AS quarter_start,
  last_day(make_date(CAST(t // 4 AS INTEGER), CAST((t % 4) * 3 + 3 AS INTEGER), 1)) AS quarter_end
FROM t
"""


SPAN_OVERLAPS_SQL = """
WITH s AS (SELECT series_id, sector_code, measure_code,
             begin_year * 4 + CAST(substr(begin_period, 2, 2) AS BIGINT) - 1 AS begin_t,
             end_year * 4 + CAST(substr(end_period, 2, 2) AS BIGINT) - 1 AS end_t FROM series_catalog)
SELECT a.series_id, a.sector_code, a.measure_code, a.begin_t, a.end_t,
  EXISTS (SELECT 1 FROM s b WHERE b.sector_code = a.sector_code AND b.measure_code = a.measure_code
          AND b.begin_t < a.begin_t AND b.end_t >= a.begin_t) AS overlaps_earlier
FROM s a
"""

REBUILT_CATALOG_SQL = f"""
WITH s AS (SELECT series_id, min(t) AS a, max(t) AS b FROM ({QUARTERLY_SERIES_SQL}) GROUP BY series_id),
e AS (SELECT series_id, a // 4 AS ay, 'Q0' || (a % 4 + 1) AS ap, b // 4 AS by_, 'Q0' || (b % 4 + 1) AS bp FROM s),
c AS (SELECT DISTINCT *, true AS known FROM series_catalog WHERE series_id IS NOT NULL),
j AS (SELECT c.*, e.*, coalesce(c.series_id, e.series_id) AS id, e.series_id IS NOT NULL AS seen,
        regexp_full_match(e.series_id, 'QP[SU][0-9]{{8}}') AS ok FROM c FULL JOIN e ON c.series_id = e.series_id)
SELECT id AS series_id, CASE WHEN known THEN seasonal WHEN ok THEN substr(id, 3, 1) END AS seasonal,
  CASE WHEN known THEN sector_code WHEN ok THEN substr(id, 4, 5) END AS sector_code,
  CASE WHEN known THEN measure_code WHEN ok THEN substr(id, 9, 2) END AS measure_code,
  CASE WHEN known THEN duration_code WHEN ok THEN substr(id, 11, 1) END AS duration_code, base_year, footnote_codes,
  CASE WHEN seen THEN ay ELSE begin_year END AS begin_year, CASE WHEN seen THEN ap ELSE begin_period END AS begin_period,
  CASE WHEN seen THEN by_ ELSE end_year END AS end_year, CASE WHEN seen THEN bp ELSE end_period END AS end_period, series_title,
  CASE WHEN known IS NULL THEN 'added' WHEN NOT seen THEN 'unobserved'
    WHEN (begin_year, begin_period, end_year, end_period) IS DISTINCT FROM (ay, ap, by_, bp) THEN 'span_changed' ELSE 'unchanged' END AS change
FROM j
"""
