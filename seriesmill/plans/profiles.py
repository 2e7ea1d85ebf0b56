"""Whole-table profiles, encodings and row-level derived columns of the observations.

Global order statistics (quantiles, bins, dense codes) use the range-split
cumulative counts of ``seriesmill.operators.ordering`` so no single task sees the
whole table; only bounded metadata such as bin edges reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.functions.text import is_blank, split_codes, utrim
from seriesmill.operators.ordering import cumulative_weights, exact_quantiles
from seriesmill.plans.observations import QUARTERLY_SERIES_SQL
from seriesmill.plans.sql_text import WS_RE2, duck_trim
from seriesmill.session import checkpoint_root

BIN_COUNT = 10
# Equal-width bins widen the lowest edge by this share of the range.
EDGE_MARGIN = 0.001


def equal_width_edges(lo: float, hi: float, bins: int = BIN_COUNT) -> list[float]:
    step = (hi - lo) / bins
    edges = [lo + i * step for i in range(bins)] + [hi]
    edges[0] = lo - (hi - lo) * EDGE_MARGIN
    return edges


def _bin_index(value, inner_edges: list[float]):
    """1-based right-closed bin: one plus the number of inner edges below the value."""
    if not inner_edges:
        return F.lit(1)
    arr = F.array(*[F.lit(float(e)) for e in inner_edges])
    return F.size(F.filter(arr, lambda e: e < value)) + 1


def value_bins(qs: DataFrame) -> DataFrame:
    lo, hi = qs.agg(F.min("value"), F.max("value")).first()
    if lo is None:
        return qs.select("series_id", "year", "quarter", "value", F.lit(None).cast("int").alias("bin"),
                         F.lit(None).cast("double").alias("bin_low"), F.lit(None).cast("double").alias("bin_high"))
    edges = equal_width_edges(lo, hi)
    b = _bin_index(F.col("value"), edges[1:-1])
    arr = F.array(*[F.lit(float(e)) for e in edges])
    return (qs.select("series_id", "year", "quarter", "value", b.cast("int").alias("bin"))
            .withColumn("bin_low", F.element_at(arr, F.col("bin")))
            .withColumn("bin_high", F.element_at(arr, F.col("bin") + 1)))


DECILES = [i / 10 for i in range(11)]


def value_deciles(qs: DataFrame) -> DataFrame:
    checkpoint_root(qs.sparkSession)
    qs = qs.checkpoint()  # read for the edges and again for the rows
    q = exact_quantiles(qs, "value", DECILES)
    edges = sorted({v for v in q.values() if v is not None})
    return qs.select("series_id", "year", "quarter", _bin_index(F.col("value"), edges[1:-1]).cast("int").alias("decile"))


def series_codes(obs: DataFrame) -> DataFrame:
    """Dense codes of the trimmed series ids in code-point order; NULL gets -1."""
    counts = obs.groupBy(utrim("series_id").alias("series_id")).agg(F.count("*").alias("rows"))
    known = counts.where(F.col("series_id").isNotNull()).withColumn("_one", F.lit(1).cast("long"))
    coded = (cumulative_weights(known, "series_id", "_one")
             .select("series_id", (F.col("_cum__one") - 1).cast("long").alias("code"), "rows"))
    missing = counts.where(F.col("series_id").isNull()).select("series_id", F.lit(-1).cast("long").alias("code"),
                                                              "rows")
    return coded.unionByName(missing)


def _profile_row(spark: SparkSession, df: DataFrame, col: str) -> dict:
    c = F.col(col).cast("double")
    stats = df.agg(F.count(c).alias("non_null"), F.count_if(c.isNull()).alias("nulls"),
                   F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"),
                   F.min(c).alias("min"), F.max(c).alias("max")).first().asDict()
    q = exact_quantiles(df.select(c.alias(col)), col, [0.25, 0.5, 0.75])
    stats.update(p25=q[0.25], p50=q[0.5], p75=q[0.75], column_name=col)
    return stats


PROFILE_COLUMNS = ("year", "value", "line_no")


def observations_profile(obs: DataFrame) -> DataFrame:
    """count, mean, deviation, extremes and exact quartiles of the numeric columns."""
    spark = obs.sparkSession
    rows = [_profile_row(spark, obs, c) for c in PROFILE_COLUMNS]
    schema = ("column_name string, non_null bigint, nulls bigint, mean double, std double, min double, "
              "p25 double, p50 double, p75 double, max double")
    order = [f.split()[0] for f in schema.split(", ")]
    return spark.createDataFrame([tuple(r[k] for k in order) for r in rows], schema)


def missing_value_profile(obs: DataFrame) -> DataFrame:
    """NULL and blank cells per column in one pass, unpivoted to one row per column."""
    aggs = [F.count("*").alias("rows"),
            F.count_if(F.col("series_id").isNotNull() & F.col("year").isNotNull()
                       & F.col("period").isNotNull() & F.col("value").isNotNull()).alias("complete_rows")]
    names = []
    for f in obs.schema.fields:
        names.append(f.name)
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
        blank = is_blank(F.col(f.name)) if f.dataType.simpleString() == "string" else F.lit(False)
        aggs.append(F.count_if(F.coalesce(blank, F.lit(False))).alias(f"b_{f.name}"))
    one = obs.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"n_{n}").alias("nulls"),
                               F.col(f"b_{n}").alias("blanks")) for n in names])
    return (one.select("rows", "complete_rows", F.inline(cells))
            .select("column_name", "rows", "nulls", "blanks", "complete_rows"))


APPROX_QUANTILES = (0.25, 0.5, 0.75, 0.99)


def approx_value_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy) from mergeable sketches."""
    probs = F.array(*[F.lit(q) for q in APPROX_QUANTILES])
    one = obs.agg(F.percentile_approx("value", probs, accuracy).alias("_a"))
    pairs = F.arrays_zip(probs.alias("q"), F.col("_a").alias("approx"))
    return one.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("approx").cast("double"))


def approx_distinct_series(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (obs.groupBy("src_file")
            .agg(F.count("*").alias("rows"),
                 F.approx_count_distinct(utrim("series_id"), rsd).alias("distinct")))


def sample_series(qs: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample: a seeded hash of the row key decides each row.

    Unlike ``DataFrame.sample`` the choice does not depend on partitioning, so the
    same seed selects the same rows on any cluster layout and after retries.
    """
    h = F.xxhash64(F.lit(seed), "series_id", "year", "quarter")
    u = (F.pmod(h, F.lit(1 << 52)).cast("double")) / float(1 << 52)
    return qs.where(u < fraction)


def row_fingerprints(obs: DataFrame) -> DataFrame:
    """64-bit fingerprint of every row's full content, NULL positions included.

    ``xxhash64`` skips NULL inputs, so each column is paired with its NULL flag to
    keep (NULL, 'x') and ('x', NULL) apart.
    """
    parts = []
    for f in obs.schema.fields:
        parts += [F.col(f.name).isNull(), F.col(f.name)]
    return obs.select("src_file", "line_no", "loaded_at", "series_id", "year", "period",
                      F.xxhash64(*parts).alias("fingerprint"))


SERIES_ID_PATTERN = r"^QP[SU][0-9]{8}$"


def series_id_parts(obs: DataFrame) -> DataFrame:
    ids = obs.select(utrim("series_id").alias("series_id")).where(F.col("series_id").isNotNull()).distinct()
    ok = F.col("series_id").rlike(SERIES_ID_PATTERN)

    def part(start, length):
        return F.when(ok, F.substring("series_id", start, length))

    return ids.select("series_id", ok.alias("well_formed"), part(1, 2).alias("survey"), part(3, 1).alias("seasonal"),
                      part(4, 5).alias("sector_code"), part(9, 2).alias("measure_code"),
                      part(11, 1).alias("duration_code"))


def footnote_code_normalize(obs: DataFrame) -> DataFrame:
    counts = obs.groupBy("footnote_codes").agg(F.count("*").alias("rows"))
    codes = F.array_sort(F.array_distinct(F.transform(split_codes("footnote_codes"), F.upper)))
    canonical = F.when(F.size(codes) > 0, F.array_join(codes, ","))
    return counts.select("footnote_codes", "rows", canonical.alias("canonical"))


def footnote_frequencies(obs: DataFrame, notes: DataFrame) -> DataFrame:
    """Occurrences of each code; raw rows are first reduced to one row per distinct code text."""
    pre = obs.groupBy("footnote_codes").agg(F.count("*").alias("_n"))
    occ = (pre.select(F.explode(split_codes("footnote_codes")).alias("code"), "_n")
           .groupBy("code").agg(F.sum("_n").alias("occurrences")))
    # Codes are free text of any number, so their total is an ordinary aggregate, not a window over them all.
    total = occ.agg(F.sum("occurrences")).scalar()
    return (occ.select("code", "occurrences", (F.col("occurrences") / total).alias("share"))
            .join(F.broadcast(notes.select(F.col("footnote_code").alias("code"), "footnote_text")), "code", "left")
            .select("code", "occurrences", "share", "footnote_text"))


INDICATOR_CODES = ("A", "B", "C", "P", "R", "S")


def footnote_indicators(obs: DataFrame) -> DataFrame:
    codes = split_codes("footnote_codes")
    flags = [F.array_contains(codes, c).cast("int").alias(f"has_{c.lower()}") for c in INDICATOR_CODES]
    return obs.select("src_file", "line_no", "loaded_at", *flags)


# --- statements for DuckDB ---------------------------------------------------

_Q = f"({QUARTERLY_SERIES_SQL})"

VALUE_BINS_SQL = f"""
WITH q AS {_Q},
r AS (SELECT min(value) AS lo, max(value) AS hi FROM q),
e AS (SELECT list_transform(range(0, 11), lambda i:
        CASE WHEN i = 0 THEN lo - (hi - lo) * 0.001 WHEN i = 10 THEN hi ELSE lo + i * ((hi - lo) / 10) END) AS edges
      FROM r),
b AS (SELECT q.series_id, q.year, q.quarter, q.value,
        CAST(len(list_filter(edges[2:10], lambda x: x < q.value)) + 1 AS INTEGER) AS bin, edges FROM q, e)
SELECT series_id, year, quarter, value, bin, edges[bin] AS bin_low, edges[bin + 1] AS bin_high FROM b
"""

VALUE_DECILES_SQL = f"""
WITH q AS {_Q},
e AS (SELECT list_sort(list_distinct(quantile_cont(value, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])))
        AS edges FROM q)
SELECT series_id, year, quarter,
  CAST(len(list_filter(edges[2:len(edges) - 1], lambda x: x < value)) + 1 AS INTEGER) AS decile
FROM q, e
"""

SERIES_CODES_SQL = f"""
WITH c AS (SELECT {duck_trim('series_id')} AS series_id, count(*) AS rows FROM observations GROUP BY 1)
SELECT series_id,
  CASE WHEN series_id IS NULL THEN -1
       ELSE dense_rank() OVER (ORDER BY series_id COLLATE "C") - 1 END AS code, rows
FROM c
"""

OBSERVATIONS_PROFILE_SQL = """
SELECT 'year' AS column_name, count(year) AS non_null, count(*) - count(year) AS nulls,
  avg(year) AS mean, stddev_samp(year) AS std, CAST(min(year) AS DOUBLE) AS min,
  quantile_cont(year, 0.25) AS p25, quantile_cont(year, 0.5) AS p50, quantile_cont(year, 0.75) AS p75,
  CAST(max(year) AS DOUBLE) AS max FROM observations
UNION ALL
SELECT 'value', count(value), count(*) - count(value), avg(value), stddev_samp(value), min(value),
  quantile_cont(value, 0.25), quantile_cont(value, 0.5), quantile_cont(value, 0.75), max(value) FROM observations
UNION ALL
SELECT 'line_no', count(line_no), count(*) - count(line_no), avg(line_no), stddev_samp(line_no),
  CAST(min(line_no) AS DOUBLE), quantile_cont(line_no, 0.25), quantile_cont(line_no, 0.5),
  quantile_cont(line_no, 0.75), CAST(max(line_no) AS DOUBLE) FROM observations
"""

_BLANK = f"'^{WS_RE2}*$'"

MISSING_VALUE_PROFILE_SQL = f"""
WITH c AS (SELECT count(*) AS rows,
  count(*) FILTER (WHERE series_id IS NOT NULL AND year IS NOT NULL AND period IS NOT NULL
                   AND value IS NOT NULL) AS complete_rows,
  count(*) FILTER (WHERE series_id IS NULL) AS n1, count(*) FILTER (WHERE regexp_matches(series_id, {_BLANK})) AS b1,
  count(*) FILTER (WHERE year IS NULL) AS n2,
  count(*) FILTER (WHERE period IS NULL) AS n3, count(*) FILTER (WHERE regexp_matches(period, {_BLANK})) AS b3,
  count(*) FILTER (WHERE value IS NULL) AS n4,
  count(*) FILTER (WHERE footnote_codes IS NULL) AS n5,
  count(*) FILTER (WHERE regexp_matches(footnote_codes, {_BLANK})) AS b5,
  count(*) FILTER (WHERE src_file IS NULL) AS n6, count(*) FILTER (WHERE regexp_matches(src_file, {_BLANK})) AS b6,
  count(*) FILTER (WHERE line_no IS NULL) AS n7, count(*) FILTER (WHERE loaded_at IS NULL) AS n8
  FROM observations)
SELECT 'series_id' AS column_name, rows, n1 AS nulls, b1 AS blanks, complete_rows FROM c UNION ALL
SELECT 'year', rows, n2, 0, complete_rows FROM c UNION ALL
SELECT 'period', rows, n3, b3, complete_rows FROM c UNION ALL
SELECT 'value', rows, n4, 0, complete_rows FROM c UNION ALL
SELECT 'footnote_codes', rows, n5, b5, complete_rows FROM c UNION ALL
SELECT 'src_file', rows, n6, b6, complete_rows FROM c UNION ALL
SELECT 'line_no', rows, n7, 0, complete_rows FROM c UNION ALL
SELECT 'loaded_at', rows, n8, 0, complete_rows FROM c
"""

APPROX_DISTINCT_SERIES_EXACT_SQL = f"""
SELECT src_file, count(*) AS rows, count(DISTINCT {duck_trim('series_id')}) AS distinct
FROM observations GROUP BY src_file
"""

SERIES_ID_PARTS_SQL = f"""
WITH i AS (SELECT DISTINCT {duck_trim('series_id')} AS series_id FROM observations WHERE series_id IS NOT NULL),
f AS (SELECT series_id, regexp_full_match(series_id, 'QP[SU][0-9]{{8}}') AS ok FROM i)
SELECT series_id, ok AS well_formed,
  CASE WHEN ok THEN substr(series_id, 1, 2) END AS survey, CASE WHEN ok THEN substr(series_id, 3, 1) END AS seasonal,
  CASE WHEN ok THEN substr(series_id, 4, 5) END AS sector_code,
  CASE WHEN ok THEN substr(series_id, 9, 2) END AS measure_code,
  CASE WHEN ok THEN substr(series_id, 11, 1) END AS duration_code
FROM f
"""

_CODE_LIST = f"""list_filter(list_transform(string_split(coalesce(footnote_codes, ''), ','),
    lambda x: {duck_trim('x')}), lambda x: x <> '')"""

FOOTNOTE_CODE_NORMALIZE_SQL = f"""
SELECT footnote_codes, count(*) AS rows,
  CASE WHEN len({_CODE_LIST}) > 0 THEN
    array_to_string(list_sort(list_distinct(list_transform({_CODE_LIST}, lambda x: upper(x)))), ',') END AS canonical
FROM observations GROUP BY footnote_codes
"""

FOOTNOTE_FREQUENCIES_SQL = f"""
WITH c AS (SELECT unnest({_CODE_LIST}) AS code FROM observations),
o AS (SELECT code, count(*) AS occurrences FROM c GROUP BY code)
SELECT o.code, o.occurrences, o.occurrences / sum(o.occurrences) OVER () AS share, f.footnote_text
FROM o LEFT JOIN footnotes f ON f.footnote_code = o.code
"""

FOOTNOTE_INDICATORS_SQL = f"""
WITH c AS (SELECT src_file, line_no, loaded_at, {_CODE_LIST} AS codes FROM observations)
SELECT src_file, line_no, loaded_at,
  CAST(list_contains(codes, 'A') AS INTEGER) AS has_a, CAST(list_contains(codes, 'B') AS INTEGER) AS has_b,
  CAST(list_contains(codes, 'C') AS INTEGER) AS has_c, CAST(list_contains(codes, 'P') AS INTEGER) AS has_p,
  CAST(list_contains(codes, 'R') AS INTEGER) AS has_r, CAST(list_contains(codes, 'S') AS INTEGER) AS has_s
FROM c
"""
