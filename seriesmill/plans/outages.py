"""Outages of the sources: unbroken runs of failed requests to one address.

Successes are counted along the requests of each address.  All failures between two
successes share a count, so runs are ordinary groups and need no window over an
address that has most of the requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.operators.ordering import cumulative_weights
from seriesmill.session import checkpoint_root


def source_outages(snapshots: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per outage of an API endpoint or a listing page; only status 200 is a success."""
    requests = (snapshots.select(F.lit("api").alias("source"), F.col("endpoint").alias("url"), F.col("snapshot_id").alias("id"),
                                 "fetched_at", "status_code")
                .unionByName(pages.select(F.lit("listing").alias("source"), "url", F.col("page_id").alias("id"), "fetched_at",
                                          "status_code")))
    key = ["source", "url"]
    failed = ~F.col("status_code").eqNullSafe(200)
    checkpoint_root(snapshots.sparkSession)
    counted = cumulative_weights(requests.withColumn("ok", F.when(failed, 0).otherwise(1).cast("long")), ["fetched_at", "id"], "ok",
                                 key).withColumnRenamed("_cum_ok", "n").checkpoint()
    runs = counted.where("ok = 0").groupBy(*key, "n").agg(F.min(F.struct("fetched_at", "id", "status_code")).alias("first"),
                                                         F.count("*").alias("failures"))
    successes = counted.where("ok = 1").select(*key, "n", "fetched_at")
    before = successes.withColumnRenamed("fetched_at", "last_success")
    after = successes.select(*key, (F.col("n") - 1).alias("n"), F.col("fetched_at").alias("recovered"))
    return (runs.join(before, [*key, "n"], "left").join(after, [*key, "n"], "left")
            .select(*key, F.row_number().over(Window.partitionBy(*key).orderBy("n")).cast("long").alias("outage"), "last_success",
                    F.col("first.fetched_at").alias("started"), "recovered", "failures",
                    F.col("first.status_code").cast("int").alias("first_status")))


# --- statement for DuckDB ----------------------------------------------------

SOURCE_OUTAGES_SQL = """
WITH r AS (SELECT 'api' AS source, endpoint AS url, snapshot_id AS id, fetched_at, status_code FROM api_snapshots
           UNION ALL SELECT 'listing', url, page_id, fetched_at, status_code FROM listing_pages),
b AS (SELECT *, status_code = 200 AS ok, lag(status_code) OVER w AS last_status,
        max(CASE WHEN status_code = 200 THEN fetched_at END) OVER (w ROWS UNBOUNDED PRECEDING) AS last_success,
        min(CASE WHEN status_code = 200 THEN fetched_at END) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS recovered
      FROM r WINDOW w AS (PARTITION BY source, url ORDER BY fetched_at, id)),
n AS (SELECT *, sum(CASE WHEN last_status IS NULL OR last_status = 200 THEN 1 ELSE 0 END)
        OVER (PARTITION BY source, url ORDER BY fetched_at, id) AS outage FROM b WHERE NOT ok)
SELECT source, url, CAST(outage AS BIGINT) AS outage, any_value(last_success) AS last_success, min(fetched_at) AS started,
  any_value(recovered) AS recovered, count(*) AS failures, arg_min(status_code, (fetched_at, id)) AS first_status
FROM n GROUP BY source, url, outage
"""
