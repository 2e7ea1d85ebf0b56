"""Directory listing pages to one row per listed file.

A listing page is a ``<pre>`` block in which each file's metadata text
(``M/D/YYYY  H:MM AM  SIZE``) comes just before its link.  One regular
expression captures (metadata text, href) pairs; ``regexp_extract_all`` returns
them in page order, so the first link of a file is known without any Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.functions.dates import parse_twelve_hour

SOURCE_BASE_URL = "https://files.example.net/pub/time.series/"
LINK_ROOT = "/pub/time.series/"
# (text after the preceding <br>, href) of every link under the link root.
_LINK_PATTERN = r'(?i)<br>([^<]*)<a href="(/pub/time\.series/[^"]*)"'
_SIZE_PATTERN = r"^[0-9]+$"


def usable_pages(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("status_code") == 200) & F.col("html").isNotNull())


def parse_listing(pages: DataFrame, base_url: str = SOURCE_BASE_URL) -> DataFrame:
    """One row per (page, file link); parent and subdirectory links skipped; first link of a file kept."""
    ok = usable_pages(pages)
    texts = F.regexp_extract_all("html", F.lit(_LINK_PATTERN), 1)
    hrefs = F.regexp_extract_all("html", F.lit(_LINK_PATTERN), 2)
    links = (ok.select("page_id", "dir", F.posexplode(F.arrays_zip(texts.alias("text"), hrefs.alias("href")))
                       .alias("_pos", "_l"))
             .where(~F.col("_l.href").endswith("/")))
    parts = F.split(F.trim(F.regexp_replace("_l.text", r"\s+", " ")), " ")
    file = F.substring_index(F.col("_l.href"), LINK_ROOT, -1)
    rows = links.select(
        "page_id", "dir", "_pos", file.alias("file"),
        F.get(parts, 0).alias("date_text"),
        F.when(F.get(parts, 2).isNotNull(), F.concat_ws(" ", F.get(parts, 1), F.get(parts, 2))).alias("time_text"),
        F.get(parts, 3).alias("size_text"))
    first = Window.partitionBy("page_id", "file").orderBy("_pos")
    rows = rows.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1)
    return rows.select(
        "page_id", "dir", "file", F.concat(F.lit(base_url), F.col("file")).alias("url"),
        "date_text", "time_text", "size_text",
        parse_twelve_hour(F.concat_ws(" ", "date_text", "time_text")).alias("modified_at"),
        F.when(F.col("size_text").rlike(_SIZE_PATTERN), F.col("size_text").try_cast("long")).alias("size_bytes"))


def latest_pages(pages: DataFrame) -> DataFrame:
    """The newest usable page of each directory (ties to the greater page id)."""
    newest = F.max(F.struct("fetched_at", "page_id"))
    return (usable_pages(pages).groupBy("dir").agg(newest.alias("_n"))
            .select("dir", F.col("_n.page_id").alias("page_id")))


def latest_listing(pages: DataFrame, base_url: str = SOURCE_BASE_URL) -> DataFrame:
    """Files of each directory's newest usable page; an empty page gives one row with ``empty`` set."""
    latest = latest_pages(pages)
    page_rows = pages.join(latest.select("page_id"), "page_id", "left_semi")
    files = parse_listing(page_rows, base_url).withColumn("empty", F.lit(False))
    empty_dirs = (latest.join(files.select("page_id").distinct(), "page_id", "left_anti")
                  .select("dir", F.lit(None).cast("string").alias("file"), F.lit(None).cast("string").alias("url"),
                          F.lit(None).cast("string").alias("date_text"), F.lit(None).cast("string").alias("time_text"),
                          F.lit(None).cast("string").alias("size_text"),
                          F.lit(None).cast("timestamp_ntz").alias("modified_at"),
                          F.lit(None).cast("long").alias("size_bytes"), "page_id", F.lit(True).alias("empty")))
    cols = ["dir", "file", "url", "date_text", "time_text", "size_text", "modified_at", "size_bytes", "page_id", "empty"]
    return files.select(*cols).unionByName(empty_dirs.select(*cols))


SERVER_ZONE = "America/New_York"


def listing_times_utc(pages: DataFrame, zone: str = SERVER_ZONE) -> DataFrame:
    """Listed wall-clock times in the server's zone as UTC instants (zone-less)."""
    rows = parse_listing(pages).where(F.col("modified_at").isNotNull())
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col("modified_at"))
    return (rows.select("page_id", "file", "modified_at", utc.alias("modified_utc"))
            .withColumn("offset_minutes",
                        F.timestamp_diff("MINUTE", F.col("modified_utc"), F.col("modified_at")).cast("int")))


# --- statements for DuckDB ---------------------------------------------------

PARSE_LISTING_SQL = r"""
WITH p AS (SELECT page_id, dir, html FROM listing_pages WHERE status_code = 200 AND html IS NOT NULL),
m AS (SELECT page_id, dir,
        unnest(regexp_extract_all(html, '(?i)<br>([^<]*)<a href="(/pub/time\.series/[^"]*)"', 1)) AS text,
        unnest(regexp_extract_all(html, '(?i)<br>([^<]*)<a href="(/pub/time\.series/[^"]*)"', 2)) AS href,
        unnest(range(len(regexp_extract_all(html, '(?i)<br>([^<]*)<a href="(/pub/time\.series/[^"]*)"', 2)))) AS pos
      FROM p),
f AS (SELECT page_id, dir, pos, substr(href, length('/pub/time.series/') + 1) AS file,
        string_split(trim(regexp_replace(text, '\s+', ' ', 'g')), ' ') AS parts
      FROM m WHERE NOT suffix(href, '/')),
k AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY page_id, file ORDER BY pos) = 1),
t AS (SELECT page_id, dir, file, 'https://files.example.net/pub/time.series/' || file AS url,
        parts[1] AS date_text, CASE WHEN parts[3] IS NOT NULL THEN parts[2] || ' ' || parts[3] END AS time_text,
        parts[4] AS size_text FROM k)
SELECT *, CAST(try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %I:%M %p') AS TIMESTAMP) AS modified_at,
  CASE WHEN regexp_full_match(size_text, '[0-9]+') THEN TRY_CAST(size_text AS BIGINT) END AS size_bytes
FROM t
"""

LATEST_LISTING_SQL = f"""
WITH u AS (SELECT * FROM listing_pages WHERE status_code = 200 AND html IS NOT NULL),
l AS (SELECT dir, arg_max(page_id, (fetched_at, page_id)) AS page_id FROM u GROUP BY dir),
f AS (SELECT * FROM ({PARSE_LISTING_SQL}) WHERE page_id IN (SELECT page_id FROM l))
SELECT dir, file, url, date_text, time_text, size_text, modified_at, size_bytes, page_id, false AS empty FROM f
UNION ALL
SELECT dir, NULL, NULL, NULL, NULL, NULL, NULL::TIMESTAMP, NULL::BIGINT, page_id, true FROM l
WHERE page_id NOT IN (SELECT page_id FROM f)
"""
