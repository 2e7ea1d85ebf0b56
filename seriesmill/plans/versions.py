"""Versions of the mirrored files, and which of them loaded rows came from.

A version is an unbroken run of listing pages that show a file with the same date,
time and size.  Runs are found in one pass over the listed files.  Pages are numbered
per directory beforehand, so a run breaks where a number is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.functions.dates import MICROS_PER_HOUR, epoch_micros
from seriesmill.operators.joins import interval_join
from seriesmill.operators.ordering import cumulative_weights
from seriesmill.session import checkpoint_root
from seriesmill.sources.listing import PARSE_LISTING_SQL, parse_listing, usable_pages

METADATA = ("date_text", "time_text", "size_text")


def file_versions(pages: DataFrame) -> DataFrame:
    """One row per version of a (dir, file), with the time span in which it was the listed one."""
    checkpoint_root(pages.sparkSession)
    listed = parse_listing(pages).select("page_id", "dir", "file", *METADATA).checkpoint()
    used = usable_pages(pages).join(listed.select("page_id").distinct(), "page_id", "left_semi")
    numbered = cumulative_weights(used.select("dir", "fetched_at", "page_id", F.lit(1).cast("long").alias("one")),
                                  ["fetched_at", "page_id"], "one", ["dir"]).withColumnRenamed("_cum_one", "n").checkpoint()
    rows = listed.join(numbered.select("page_id", "fetched_at", "n"), "page_id")
    history = Window.partitionBy("dir", "file").orderBy("n")
    same = (F.lag("n").over(history) == F.col("n") - 1) & F.lag(F.struct(*METADATA)).over(history).eqNullSafe(F.struct(*METADATA))
    runs = (rows.withColumn("begins", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("begins").over(history))
            .groupBy("dir", "file", "version", *METADATA)
            .agg(F.count("*").alias("pages"), F.min(F.struct("n", "fetched_at")).alias("first"), F.max("n").alias("last")))
    # The page after the run ends it, whether it lists the file or not.
    after = numbered.select("dir", (F.col("n") - 1).alias("last"), F.col("fetched_at").alias("valid_to"))
    changed = F.lead("first.n").over(Window.partitionBy("dir", "file").orderBy("version")) == F.col("last") + 1
    reason = F.when(F.col("valid_to").isNotNull(), F.when(F.col("changed"), "changed").otherwise("vanished"))
    return runs.withColumn("changed", changed).join(after, ["dir", "last"], "left").select(
        "dir", "file", "version", *METADATA, "pages", F.col("first.fetched_at").alias("valid_from"), "valid_to",
        reason.alias("end_reason"))


def loads_by_version(obs: DataFrame, pages: DataFrame) -> DataFrame:
    """Rows loaded per source file and version in force at load time; version 0 where none was.

    Rows are counted per file and load time first, so the join is over deliveries, not rows.
    """
    loads = (obs.groupBy("src_file", "loaded_at").agg(F.count("*").alias("rows"))
             .withColumn("at", epoch_micros("loaded_at")))
    versions = file_versions(pages).where(F.col("dir") == F.substring_index("file", "/", 1)).select(
        F.col("file").alias("src_file"), "version", "valid_from", "valid_to", "size_text",
        epoch_micros("valid_from").alias("since"),
        # A version still in force has no end; one beyond any timestamp stands for it.
        F.coalesce(epoch_micros("valid_to"), F.lit(1 << 61)).alias("until"))
    placed = interval_join(loads, versions, "at", "since", "until", MICROS_PER_HOUR, ["src_file"], closed="left", how="left")
    return (placed.groupBy("src_file", F.coalesce("version", F.lit(0)).alias("version"), "valid_from", "valid_to", "size_text")
            .agg(F.sum("rows").alias("rows"), F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded")))


# --- statements for DuckDB ---------------------------------------------------

FILE_VERSIONS_SQL = f"""
WITH l AS (SELECT page_id, dir, file, date_text, time_text, size_text FROM ({PARSE_LISTING_SQL})),
p AS (SELECT page_id, dir, fetched_at, row_number() OVER w AS n, lead(fetched_at) OVER w AS next_at
      FROM listing_pages WHERE page_id IN (SELECT page_id FROM l) WINDOW w AS (PARTITION BY dir ORDER BY fetched_at, page_id)),
r AS (SELECT l.*, fetched_at, next_at, n FROM l JOIN p USING (page_id)),
b AS (SELECT *, CASE WHEN lag(n) OVER w = n - 1 AND lag(date_text) OVER w IS NOT DISTINCT FROM date_text
        AND lag(time_text) OVER w IS NOT DISTINCT FROM time_text
        AND lag(size_text) OVER w IS NOT DISTINCT FROM size_text THEN 0 ELSE 1 END AS begins,
        coalesce(lead(n) OVER w = n + 1, false) AS goes_on FROM r WINDOW w AS (PARTITION BY dir, file ORDER BY n)),
v AS (SELECT *, CAST(sum(begins) OVER (PARTITION BY dir, file ORDER BY n) AS BIGINT) AS version FROM b)
SELECT dir, file, version, date_text, time_text, size_text, count(*) AS pages, min(fetched_at) AS valid_from,
  arg_max_null(next_at, n) AS valid_to,
  CASE WHEN arg_max_null(next_at, n) IS NULL THEN NULL WHEN arg_max(goes_on, n) THEN 'changed' ELSE 'vanished' END AS end_reason
FROM v GROUP BY dir, file, version, date_text, time_text, size_text
"""

LOADS_BY_VERSION_SQL = f"""
WITH v AS ({FILE_VERSIONS_SQL})
SELECT o.src_file, coalesce(v.version, 0) AS version, valid_from, valid_to, size_text, count(*) AS rows,
  min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM observations o LEFT JOIN v ON v.file = o.src_file AND v.dir = string_split(o.src_file, '/')[1]
  AND loaded_at >= valid_from AND (valid_to IS NULL OR loaded_at < valid_to)
GROUP BY 1, 2, 3, 4, 5
"""
