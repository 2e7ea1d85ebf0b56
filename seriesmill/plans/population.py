"""Population API responses: validation, records, statistics and comparisons.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), which keeps
JSON types: a number, a numeric string, a JSON null and an absent field are all
told apart without a Python parser.  Per-document statistics run as
higher-order functions over the document's own array, so they need no shuffle
at all; per-record jobs explode the array with its positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.operators.ordering import prior_max, sorted_codes
from seriesmill.plans.observations import BEST_YEAR_SQL, YEARLY_SUMS_SQL, best_year, yearly_sums

NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
DEFAULT_ENTITY = "Norland"
STATS_FIRST_POS, STATS_LAST_POS = 2, 7
FILTER_FROM_YEAR = 2013


def _field(elem: Column, name: str) -> Column:
    return F.try_variant_get(elem, f"$['{name}']", "variant")


def _is_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")


def number_field(elem: Column, name: str) -> Column:
    """The field as a whole number when it holds a JSON number, else NULL."""
    v = _field(elem, name)
    return F.when(_is_number(v), F.try_variant_get(v, "$", "bigint"))


def id_year(elem: Column) -> Column:
    """'ID Year' as a whole number; a numeric string converts too."""
    return F.try_variant_get(elem, "$['ID Year']", "bigint")


def entity(elem: Column) -> Column:
    return F.coalesce(F.try_variant_get(elem, "$['Nation']", "string"),
                      F.try_variant_get(elem, "$['Region']", "string"))


def parsed_documents(snaps: DataFrame) -> DataFrame:
    """Every snapshot with its parsed body, the data array and a rejection reason (NULL if accepted)."""
    v = F.try_parse_json("body")
    data = F.try_variant_get(v, "$.data", "array<variant>")
    reason = (F.when(F.col("status_code") != 200, F.concat(F.lit("status "), F.col("status_code").cast("string")))
              .when(F.col("body").isNull(), "no body")
              .when(F.col("_v").isNull(), "invalid json")
              .when(~F.schema_of_variant("_v").startswith("OBJECT"), "not an object")
              .when(F.col("_data").isNull(), "no data array"))
    return (snaps.select("snapshot_id", "endpoint", "fetched_at", "status_code", "body", v.alias("_v"))
            .withColumn("_data", data)
            .withColumn("reason", reason))


def accepted_documents(snaps: DataFrame) -> DataFrame:
    return parsed_documents(snaps).where(F.col("reason").isNull())


def rejected_snapshots(snaps: DataFrame) -> DataFrame:
    return parsed_documents(snaps).where(F.col("reason").isNotNull()).select("snapshot_id", "endpoint", "reason")


def population_records(snaps: DataFrame) -> DataFrame:
    """One row per data element of every accepted response, with its position."""
    docs = accepted_documents(snaps)
    return (docs.select("snapshot_id", "endpoint", "fetched_at", F.posexplode("_data").alias("pos", "_e"))
            .select("snapshot_id", "endpoint", "fetched_at", F.col("pos").cast("long").alias("pos"), "_e",
                    id_year(F.col("_e")).alias("id_year"),
                    number_field(F.col("_e"), "Population").alias("population"),
                    entity(F.col("_e")).alias("entity")))


def read_population(snaps: DataFrame) -> DataFrame:
    return population_records(snaps).select("snapshot_id", "pos", "id_year", "population", "entity")


def _array_mean_std(values: Column) -> tuple[Column, Column, Column]:
    n = F.size(values)
    total = F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    mean = F.when(n > 0, total / n)
    ss = F.aggregate(values, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
    std = F.when(n > 1, F.sqrt(ss / (n - 1)))
    return n.cast("long"), mean, std


def population_stats(snaps: DataFrame) -> DataFrame:
    """Mean and sample deviation of Population over data positions 2..7 of each response.

    Computed inside each row from the document's own array: no explode, no shuffle.
    """
    docs = accepted_documents(snaps)
    window = F.slice("_data", STATS_FIRST_POS + 1, STATS_LAST_POS - STATS_FIRST_POS + 1)
    pops = F.filter(F.transform(window, lambda e: number_field(e, "Population").cast("double")),
                    lambda x: x.isNotNull())
    n, mean, std = _array_mean_std(pops)
    return docs.select("snapshot_id", n.alias("n"), mean.alias("mean"), std.alias("stdev"))


def filtered_mean_population(snaps: DataFrame, from_year: int = FILTER_FROM_YEAR) -> DataFrame:
    docs = accepted_documents(snaps).where(F.size("_data") > 0)
    kept = F.filter(F.transform("_data", lambda e: F.when(id_year(e) >= from_year,
                                                          number_field(e, "Population").cast("double"))),
                    lambda x: x.isNotNull())
    n, mean, _ = _array_mean_std(kept)
    return docs.select("snapshot_id", n.alias("n"), mean.alias("mean"))


def current_population(snaps: DataFrame) -> DataFrame:
    """Latest reported population per (entity, year), by fetch time, snapshot and position."""
    recs = (population_records(snaps)
            .where(F.col("entity").isNotNull() & F.col("id_year").isNotNull() & F.col("population").isNotNull()))
    latest = F.max(F.struct("fetched_at", "snapshot_id", (-F.col("pos")).alias("neg_pos"), "population"))
    return (recs.groupBy("entity", "id_year").agg(latest.alias("_l"), F.count("*").alias("reports"))
            .select("entity", "id_year", F.col("_l.population").alias("population"),
                    F.col("_l.snapshot_id").alias("snapshot_id"), "reports"))


TEXT_NUMBER_PATTERN = r"^([0-9]{1,3}(,[0-9]{3})+|[0-9]+)$"


def coerce_population(snaps: DataFrame) -> DataFrame:
    recs = population_records(snaps)
    v = _field(F.col("_e"), "Population")
    text = F.try_variant_get(v, "$", "string")
    kind = (F.when(v.isNull(), "absent").when(F.schema_of_variant(v) == "VOID", "null")
            .when(_is_number(v), "number").otherwise("text"))
    from_text = F.when(text.rlike(TEXT_NUMBER_PATTERN), F.regexp_replace(text, ",", "").try_cast("long"))
    pop = F.when(F.col("kind") == "number", F.try_variant_get(v, "$", "bigint")).when(F.col("kind") == "text", from_text)
    return recs.withColumn("kind", kind).select("snapshot_id", "pos", "kind", pop.alias("population"))


def population_long(snaps: DataFrame) -> DataFrame:
    """Every field of every record as (snapshot, position, field, text value)."""
    recs = population_records(snaps)
    fields = recs.select("snapshot_id", "pos",
                         F.explode(F.try_variant_get("_e", "$", "map<string,variant>")).alias("field", "_v"))
    v = F.col("_v")
    as_double = F.try_variant_get(v, "$", "double")
    # A double cannot tell whether a long number has decimals; the exact value can.
    exact = F.try_variant_get(v, "$", "decimal(38,9)")
    whole = (as_double == F.rint(as_double)) & F.coalesce(exact == F.floor(exact), F.lit(True))
    number_text = F.coalesce(F.when(whole, F.try_variant_get(v, "$", "decimal(38,0)").cast("string")),
                             as_double.cast("string"))
    text = (F.when(F.schema_of_variant(v) == "VOID", F.lit(None).cast("string"))
            .when(_is_number(v), number_text)
            .when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))
    return fields.select("snapshot_id", "pos", "field", text.alias("value"))


def entity_population(snaps: DataFrame, name: str) -> DataFrame:
    """One entity's current population by year: at most one row per calendar year."""
    return current_population(snaps).where(F.col("entity") == name).select("id_year", "population")


def series_with_population(obs: DataFrame, snaps: DataFrame, name: str = DEFAULT_ENTITY) -> DataFrame:
    pop = entity_population(snaps, name)
    by = best_year(obs)
    return (by.join(F.broadcast(pop), by["year"] == pop["id_year"], "left")
            .select("series_id", "year", "value", "population"))


def asof_population(obs: DataFrame, snaps: DataFrame, name: str = DEFAULT_ENTITY, within: int = 2) -> DataFrame:
    """Each yearly total with the population of the latest year at or before it, within a bound.

    The few population years are spread over the years they serve and broadcast (at
    most ``within`` + 1 rows per calendar year), so the totals are not moved for the join.
    """
    serves = (entity_population(snaps, name)
              .withColumn("year", F.explode(F.sequence("id_year", F.col("id_year") + within)))
              .groupBy("year").agg(F.max(F.struct("id_year", "population")).alias("_p")))
    return (yearly_sums(obs).join(F.broadcast(serves), "year", "left")
            .select("series_id", "year", "total", F.col("_p.id_year").alias("pop_year"),
                    F.col("_p.population").alias("population")))


def population_estimate(snaps: DataFrame) -> DataFrame:
    """Least-squares line per entity, evaluated for the two years after its last year."""
    cur = current_population(snaps).withColumn("_x", F.col("id_year").cast("double")).withColumn(
        "_y", F.col("population").cast("double"))
    fit = (cur.groupBy("entity")
           .agg(F.count_distinct("id_year").alias("_years"), F.count("*").alias("points"),
                F.max("id_year").alias("_last"), F.regr_slope("_y", "_x").alias("slope"),
                F.regr_intercept("_y", "_x").alias("_a"))
           .where(F.col("_years") >= 2))
    years = fit.select("*", F.explode(F.array(F.col("_last") + 1, F.col("_last") + 2)).alias("year"))
    return years.select("entity", "year", (F.col("_a") + F.col("slope") * F.col("year")).alias("estimate"),
                        "slope", "points")


def ordered_population_merge(snaps: DataFrame, a: str = "Norland", b: str = "Vestria") -> DataFrame:
    """Year-ordered outer merge of two entities with forward fill.

    The merged table has one row per calendar year, so the year-ordered window
    runs over a table bounded by the calendar, not by the data volume.
    """
    pa = entity_population(snaps, a).select(F.col("id_year").alias("year"), F.col("population").alias("_a"))
    pb = entity_population(snaps, b).select(F.col("id_year").alias("year"), F.col("population").alias("_b"))
    merged = pa.join(pb, "year", "full_outer")
    w = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return merged.select("year", F.last("_a", True).over(w).alias("pop_a"), F.last("_b", True).over(w).alias("pop_b"),
                         F.col("_a").isNotNull().alias("observed_a"), F.col("_b").isNotNull().alias("observed_b"))


def snapshot_compare(snaps: DataFrame) -> DataFrame:
    """Cell-level population changes between consecutive accepted snapshots of an endpoint."""
    docs = accepted_documents(snaps).select("snapshot_id", "endpoint", "fetched_at",
                                            F.struct("fetched_at", "snapshot_id").alias("_at"))
    # The latest earlier snapshot; there are few endpoints, and one of them may hold most snapshots.
    pairs = (prior_max(docs, ["fetched_at", "snapshot_id"], "_at", ["endpoint"], "_before")
             .select("endpoint", "snapshot_id", F.col("_before.snapshot_id").alias("prev_snapshot_id"))
             .where(F.col("prev_snapshot_id").isNotNull()))
    recs = population_records(snaps)
    first = (recs.groupBy("snapshot_id", "entity", "id_year")
             .agg(F.min(F.struct("pos", "population")).alias("_r"))
             .select("snapshot_id", "entity", "id_year", F.col("_r.population").alias("population")))
    new = pairs.join(first, "snapshot_id").select(
        "endpoint", "snapshot_id", "prev_snapshot_id", "entity", "id_year", F.col("population").alias("new_population"),
        F.lit(True).alias("_in_new"))
    old = (pairs.join(first.withColumnRenamed("snapshot_id", "prev_snapshot_id"), "prev_snapshot_id")
           .select(F.col("endpoint").alias("_ep"), F.col("snapshot_id").alias("_s"), F.col("prev_snapshot_id").alias("_p"),
                   F.col("entity").alias("_en"), F.col("id_year").alias("_y"), F.col("population").alias("old_population"),
                   F.lit(True).alias("_in_old")))
    cond = ((new["snapshot_id"] == old["_s"]) & new["entity"].eqNullSafe(old["_en"])
            & new["id_year"].eqNullSafe(old["_y"]))
    j = new.join(old, cond, "full_outer")
    out = j.select(F.coalesce("endpoint", "_ep").alias("endpoint"), F.coalesce("snapshot_id", "_s").alias("snapshot_id"),
                   F.coalesce("prev_snapshot_id", "_p").alias("prev_snapshot_id"),
                   F.when(F.col("snapshot_id").isNotNull(), F.col("entity")).otherwise(F.col("_en")).alias("entity"),
                   F.when(F.col("snapshot_id").isNotNull(), F.col("id_year")).otherwise(F.col("_y")).alias("id_year"),
                   "old_population", "new_population",
                   F.coalesce("_in_old", F.lit(False)).alias("_o"), F.coalesce("_in_new", F.lit(False)).alias("_n"))
    # A key on one side only is a change even when its population is NULL.
    changed = (F.col("_o") != F.col("_n")) | ~F.col("old_population").eqNullSafe(F.col("new_population"))
    return out.where(changed).drop("_o", "_n")


def endpoint_ranks(snaps: DataFrame) -> DataFrame:
    """Zero-based rank of each endpoint in ascending text order."""
    return sorted_codes(snaps.select("endpoint"), "endpoint", "endpoint_rank")


def latest_successful(snaps: DataFrame) -> DataFrame:
    """Per endpoint, the newest status-200 response with a body (NULLs when there is none)."""
    ok = F.when((F.col("status_code") == 200) & F.col("body").isNotNull(),
                F.struct("fetched_at", "snapshot_id", "body"))
    return (snaps.groupBy("endpoint").agg(F.max(ok).alias("_l"))
            .select("endpoint", F.col("_l.snapshot_id").alias("snapshot_id"),
                    F.col("_l.fetched_at").alias("fetched_at"), F.col("_l.body").alias("body")))


def valid_document(body: Column) -> Column:
    v = F.try_parse_json(body)
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT")
                      & F.try_variant_get(v, "$.data", "array<variant>").isNotNull(), F.lit(False))


def landing_plan(snaps: DataFrame) -> DataFrame:
    """Which body to land under which object key, per endpoint."""
    latest = latest_successful(snaps).join(endpoint_ranks(snaps), "endpoint")
    key = F.concat(F.lit("api/"), F.col("endpoint_rank").cast("string"), F.lit("/api_data.json"))
    return latest.select("endpoint", "snapshot_id", "fetched_at", key.alias("object_key"), "body",
                         valid_document(F.col("body")).alias("valid_json"))


def population_audit(snaps: DataFrame) -> DataFrame:
    """Whether each API reply can be relied on: success, shape, gaps, order and the years its statistics would cover."""
    verdict = (F.when(~F.coalesce(F.col("status_code") == 200, F.lit(False)), "failed").when(F.col("reason").isNotNull(), "unreadable")
               .when(F.size("_data") == 0, "empty").otherwise("read"))
    docs = parsed_documents(snaps).select("snapshot_id", verdict.alias("verdict"), "_data")
    read = docs.select("snapshot_id", "verdict", F.when(F.col("verdict") == "read", F.transform("_data", lambda e: F.struct(
        id_year(e).alias("id_year"), number_field(e, "Population").alias("population")))).alias("records"))
    years = F.filter(F.col("records.id_year"), lambda y: y.isNotNull())
    used = F.slice(F.col("records.id_year"), STATS_FIRST_POS + 1, STATS_LAST_POS - STATS_FIRST_POS + 1)
    known = read.select("*", years.alias("years"), used.alias("used"))
    ordered = F.forall(F.transform("years", lambda y, i: (i == 0) | (y <= F.get("years", i - 1))), lambda ok: ok)
    is_read = F.col("records").isNotNull()
    return known.select("snapshot_id", "verdict", F.when(is_read, F.size("records")).cast("long").alias("records"),
                        F.when(is_read, F.size(F.filter("records", lambda r: r["population"].isNull()))).cast("long").alias("no_population"),
                        ordered.alias("newest_first"), F.array_min("used").alias("stats_from"), F.array_max("used").alias("stats_to"))


# --- statements for DuckDB ---------------------------------------------------

_DOCS_SQL = """
SELECT snapshot_id, endpoint, fetched_at, body::JSON AS j FROM api_snapshots
WHERE status_code = 200 AND body IS NOT NULL AND json_valid(body)
  AND json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.data') = 'ARRAY'
"""

_RECORDS_SQL = f"""
SELECT d.snapshot_id, d.endpoint, d.fetched_at, CAST(e.pos AS BIGINT) AS pos,
  TRY_CAST(json_extract(e.val, '$."ID Year"') ->> '$' AS BIGINT) AS id_year,
  CASE WHEN json_type(e.val, '$.Population') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(e.val, '$.Population') AS BIGINT) END AS population,
  coalesce(json_extract_string(e.val, '$.Nation'), json_extract_string(e.val, '$.Region')) AS entity
FROM ({_DOCS_SQL}) d,
  LATERAL (SELECT unnest(range(CAST(json_array_length(d.j, '$.data') AS BIGINT))) AS pos) p,
  LATERAL (SELECT p.pos, json_extract(d.j, '$.data[' || p.pos || ']') AS val) e
"""

READ_POPULATION_SQL = f"SELECT snapshot_id, pos, id_year, population, entity FROM ({_RECORDS_SQL})"

POPULATION_STATS_SQL = f"""
WITH r AS ({_RECORDS_SQL})
SELECT d.snapshot_id, count(r.population) AS n, avg(r.population) AS mean, stddev_samp(r.population) AS stdev
FROM ({_DOCS_SQL}) d LEFT JOIN r ON r.snapshot_id = d.snapshot_id AND r.pos BETWEEN 2 AND 7
GROUP BY d.snapshot_id
"""

FILTERED_MEAN_POPULATION_SQL = f"""
WITH r AS ({_RECORDS_SQL})
SELECT snapshot_id, count(population) FILTER (WHERE id_year >= 2013) AS n,
  avg(population) FILTER (WHERE id_year >= 2013) AS mean
FROM r GROUP BY snapshot_id
"""

CURRENT_POPULATION_SQL = f"""
WITH r AS (SELECT * FROM ({_RECORDS_SQL})
           WHERE entity IS NOT NULL AND id_year IS NOT NULL AND population IS NOT NULL)
SELECT entity, id_year, arg_max(population, (fetched_at, snapshot_id, -pos)) AS population,
  arg_max(snapshot_id, (fetched_at, snapshot_id, -pos)) AS snapshot_id, count(*) AS reports
FROM r GROUP BY entity, id_year
"""

SERIES_WITH_POPULATION_SQL = f"""
WITH b AS ({BEST_YEAR_SQL}),
p AS (SELECT id_year, population FROM ({CURRENT_POPULATION_SQL}) WHERE entity = 'Norland')
SELECT b.series_id, b.year, b.value, p.population FROM b LEFT JOIN p ON p.id_year = b.year
"""

ASOF_POPULATION_SQL = f"""
WITH y AS ({YEARLY_SUMS_SQL}),
p AS (SELECT id_year, population FROM ({CURRENT_POPULATION_SQL}) WHERE entity = 'Norland'),
m AS (SELECT y.series_id, y.year, y.total, max(p.id_year) AS pop_year
      FROM y LEFT JOIN p ON p.id_year <= y.year AND y.year - p.id_year <= 2 GROUP BY ALL)
SELECT m.series_id, m.year, m.total, m.pop_year, p.population FROM m LEFT JOIN p ON p.id_year = m.pop_year
"""

POPULATION_ESTIMATE_SQL = f"""
WITH c AS ({CURRENT_POPULATION_SQL}),
f AS (SELECT entity, count(*) AS points, max(id_year) AS last,
        regr_slope(population::DOUBLE, id_year::DOUBLE) AS slope,
        regr_intercept(population::DOUBLE, id_year::DOUBLE) AS a
      FROM c GROUP BY entity HAVING count(DISTINCT id_year) >= 2),
y AS (SELECT *, unnest([last + 1, last + 2]) AS year FROM f)
SELECT entity, year, a + slope * year AS estimate, slope, points FROM y
"""

ORDERED_POPULATION_MERGE_SQL = f"""
WITH c AS ({CURRENT_POPULATION_SQL}),
a AS (SELECT id_year AS year, population FROM c WHERE entity = 'Norland'),
b AS (SELECT id_year AS year, population FROM c WHERE entity = 'Vestria'),
m AS (SELECT coalesce(a.year, b.year) AS year, a.population AS pa, b.population AS pb
      FROM a FULL OUTER JOIN b ON a.year = b.year)
SELECT year, last_value(pa IGNORE NULLS) OVER w AS pop_a, last_value(pb IGNORE NULLS) OVER w AS pop_b,
  pa IS NOT NULL AS observed_a, pb IS NOT NULL AS observed_b
FROM m WINDOW w AS (ORDER BY year ROWS UNBOUNDED PRECEDING)
"""

_ELEMENTS_SQL = f"""
SELECT d.snapshot_id, CAST(p.pos AS BIGINT) AS pos, json_extract(d.j, '$.data[' || p.pos || ']') AS val
FROM ({_DOCS_SQL}) d,
  LATERAL (SELECT unnest(range(CAST(json_array_length(d.j, '$.data') AS BIGINT))) AS pos) p
"""

COERCE_POPULATION_SQL = f"""
WITH e AS (SELECT snapshot_id, pos, json_type(val, '$.Population') AS t, json_extract(val, '$.Population') AS v,
                  json_extract_string(val, '$.Population') AS s FROM ({_ELEMENTS_SQL}))
SELECT snapshot_id, pos,
  CASE WHEN t IS NULL THEN 'absent' WHEN t = 'NULL' THEN 'null'
       WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE 'text' END AS kind,
  CASE WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(v AS BIGINT)
       WHEN t = 'VARCHAR' AND regexp_full_match(s, '([0-9]{{1,3}}(,[0-9]{{3}})+|[0-9]+)')
         THEN CAST(replace(s, ',', '') AS BIGINT) END AS population
FROM e
"""

LAND_API_SNAPSHOT_SQL = """
WITH e AS (SELECT endpoint, CAST(row_number() OVER (ORDER BY endpoint) - 1 AS BIGINT) AS rk
           FROM (SELECT DISTINCT endpoint FROM api_snapshots)),
ok AS (SELECT endpoint, arg_max(snapshot_id, (fetched_at, snapshot_id)) AS sid FROM api_snapshots
       WHERE status_code = 200 AND body IS NOT NULL GROUP BY endpoint),
s AS (SELECT *, TRY_CAST(body AS JSON) AS j FROM api_snapshots)
SELECT e.endpoint, s.snapshot_id, s.fetched_at, 'api/' || e.rk || '/api_data.json' AS object_key, s.body,
  coalesce(json_type(s.j) = 'OBJECT' AND json_type(s.j, '$.data') = 'ARRAY', false) AS valid_json
FROM e LEFT JOIN ok USING (endpoint) LEFT JOIN s ON s.snapshot_id = ok.sid
"""

SNAPSHOT_COMPARE_SQL = f"""
WITH r AS ({_RECORDS_SQL}),
f AS (SELECT snapshot_id, entity, id_year, arg_min_null(population, pos) AS population
      FROM r GROUP BY snapshot_id, entity, id_year),
p AS (SELECT endpoint, snapshot_id,
        lag(snapshot_id) OVER (PARTITION BY endpoint ORDER BY fetched_at, snapshot_id) AS prev
      FROM ({_DOCS_SQL})),
q AS (SELECT * FROM p WHERE prev IS NOT NULL),
n AS (SELECT q.endpoint, q.snapshot_id, q.prev, f.entity, f.id_year, f.population FROM q JOIN f USING (snapshot_id)),
o AS (SELECT q.endpoint, q.snapshot_id, q.prev, f.entity, f.id_year, f.population
      FROM q JOIN f ON f.snapshot_id = q.prev)
SELECT coalesce(n.endpoint, o.endpoint) AS endpoint, coalesce(n.snapshot_id, o.snapshot_id) AS snapshot_id,
  coalesce(n.prev, o.prev) AS prev_snapshot_id,
  CASE WHEN n.snapshot_id IS NOT NULL THEN n.entity ELSE o.entity END AS entity,
  CASE WHEN n.snapshot_id IS NOT NULL THEN n.id_year ELSE o.id_year END AS id_year,
  o.population AS old_population, n.population AS new_population
FROM n FULL OUTER JOIN o ON n.snapshot_id = o.snapshot_id AND n.entity IS NOT DISTINCT FROM o.entity
  AND n.id_year IS NOT DISTINCT FROM o.id_year
WHERE (n.snapshot_id IS NULL) <> (o.snapshot_id IS NULL) OR o.population IS DISTINCT FROM n.population
"""

POPULATION_AUDIT_SQL = f"""
WITH d AS (SELECT snapshot_id, count(*) AS copies FROM ({_DOCS_SQL}) GROUP BY snapshot_id),
r AS (SELECT DISTINCT * FROM ({_RECORDS_SQL})),
o AS (SELECT *, last_value(id_year IGNORE NULLS) OVER (PARTITION BY snapshot_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM r),
a AS (SELECT snapshot_id, count(*) AS records, count(*) - count(population) AS no_population,
        NOT coalesce(bool_or(id_year > before), false) AS newest_first,
        min(id_year) FILTER (WHERE pos BETWEEN 2 AND 7) AS stats_from, max(id_year) FILTER (WHERE pos BETWEEN 2 AND 7) AS stats_to
      FROM o GROUP BY snapshot_id)
SELECT snapshot_id, CASE WHEN status_code IS DISTINCT FROM 200 THEN 'failed' WHEN copies IS NULL THEN 'unreadable'
    WHEN records IS NULL THEN 'empty' ELSE 'read' END AS verdict, records, no_population, newest_first, stats_from, stats_to
FROM api_snapshots LEFT JOIN d USING (snapshot_id) LEFT JOIN a USING (snapshot_id)
"""
