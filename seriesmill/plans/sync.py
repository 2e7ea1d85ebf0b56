"""Mirror synchronisation: compare a source listing with the object store and the
manifest, plan inserts, updates and deletes, and apply the plan.

Planning is pure DataFrame work (anti and semi joins, one union-and-aggregate for
the full plan) and is saved before any side effect.  Applying it
(``seriesmill.plans.mirror``) runs the downloads on the executors, records stale
objects as tombstones and publishes the manifest as a new version from the
successful outcomes only, so a failed copy is retried by the next run and a
re-run after success changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.functions.text import blank_collapse, utrim
from seriesmill.plans.sql_text import duck_trim
from seriesmill.sources.listing import LATEST_LISTING_SQL

NO_MANIFEST_ROW = "no_manifest_row"
METADATA_DIFFERS = "metadata_differs"


def _key_prefixes(key):
    """Every proper path prefix of an object key: 'a/b/c' gives 'a' and 'a/b'."""
    parts = F.split(key, "/")
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
                       lambda i: F.array_join(F.slice(parts, 1, i), "/"))


def mirror_objects(objects: DataFrame, pages: DataFrame) -> DataFrame:
    """Stored objects under each listed directory, matched on whole path segments.

    Folder markers (``dir/``), keys containing '..' and keys under sibling
    prefixes (``dir-x/...``) are left out.  The match is an equi-join on the
    exploded key prefixes, so no prefix comparison of every object with every
    directory is needed.
    """
    dirs = pages.select("dir").distinct()
    keys = (objects.where(~F.col("object_key").contains("..") & F.col("object_key").contains("/")
                          & ~F.col("object_key").endswith("/"))
            .select("object_key", "size_bytes", "last_modified",
                    F.explode(F.array_distinct(_key_prefixes(F.col("object_key")))).alias("dir")))
    return keys.join(dirs, "dir").select("dir", F.col("object_key").alias("file"), "size_bytes", "last_modified")


def sync_new_files(latest: DataFrame, mirrored: DataFrame) -> DataFrame:
    listed = latest.where(~F.col("empty"))
    return (listed.join(mirrored.select("file"), "file", "left_anti")
            .select("dir", "file", "url", "date_text", "time_text", "size_text"))


def sync_changed_files(latest: DataFrame, mirrored: DataFrame, manifest: DataFrame) -> DataFrame:
    listed = latest.where(~F.col("empty")).join(mirrored.select("file"), "file", "left_semi")
    m = manifest.select("dir", "file", F.col("date").alias("_d"), F.col("time").alias("_t"),
                        F.col("size").alias("_s"), F.lit(True).alias("_m"))
    j = listed.join(m, ["dir", "file"], "left")
    differs = ((blank_collapse("date_text") != blank_collapse("_d")) | (blank_collapse("time_text") != blank_collapse("_t"))
               | (blank_collapse("size_text") != blank_collapse("_s")))
    reason = F.when(F.col("_m").isNull(), NO_MANIFEST_ROW).when(F.coalesce(differs, F.lit(True)), METADATA_DIFFERS)
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("dir", "file", "date_text", "time_text", "size_text", "reason"))


def _dir_state(latest: DataFrame) -> DataFrame:
    """One row per directory with a usable page: whether that page lists nothing."""
    return latest.groupBy("dir").agg(F.bool_and("empty").alias("dir_empty"))


def sync_stale_objects(latest: DataFrame, mirrored: DataFrame) -> DataFrame:
    stored = mirrored.join(_dir_state(latest), "dir")
    listed = latest.where(~F.col("empty")).select("file")
    return (stored.join(listed, "file", "left_anti")
            .select("dir", "file", "size_bytes", F.col("dir_empty").alias("refused")))


def mirror_sync_plan(latest: DataFrame, mirrored: DataFrame, manifest: DataFrame) -> DataFrame:
    """The sync plan: one row per (dir, file) with its action.

    All flags are gathered with one union and one aggregate per key instead of a
    chain of outer joins.
    """
    dirs = _dir_state(latest)
    listed = latest.where(~F.col("empty")).select("dir", "file", "url", F.lit(True).alias("_listed"))
    stored = mirrored.join(dirs.select("dir"), "dir", "left_semi").select("dir", "file", F.lit(True).alias("_stored"))
    man = manifest.join(dirs.select("dir"), "dir", "left_semi").select("dir", "file", F.lit(True).alias("_manifest"))
    keys = listed.unionByName(stored, allowMissingColumns=True).unionByName(man, allowMissingColumns=True)
    flags = keys.groupBy("dir", "file").agg(
        F.max("url").alias("url"), F.coalesce(F.bool_or("_listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.bool_or("_stored"), F.lit(False)).alias("stored"),
        F.coalesce(F.bool_or("_manifest"), F.lit(False)).alias("in_manifest"))
    changed = sync_changed_files(latest, mirrored, manifest).select("file", F.lit(True).alias("_changed"))
    plan = flags.join(changed, "file", "left").join(dirs, "dir", "left")
    action = (F.when(F.col("listed") & ~F.col("stored"), "insert")
              .when(F.col("listed") & F.col("stored") & F.coalesce("_changed", F.lit(False)), "update")
              .when(~F.col("listed") & F.col("stored") & ~F.col("dir_empty"), "delete")
              .when(~F.col("listed") & ~F.col("stored") & F.col("in_manifest"), "drop_row")
              .otherwise("keep"))
    return plan.select("dir", "file", "url", action.alias("action"))


def manifest_next(manifest: DataFrame, plan: DataFrame, latest: DataFrame) -> DataFrame:
    """Manifest after a sync whose copies all succeed: last write wins per (dir, file)."""
    touched = plan.where(F.col("action").isin("insert", "update", "delete", "drop_row")).select("dir", "file")
    carried = (manifest.join(touched, ["dir", "file"], "left_anti")
               .select("dir", "file", "date", "time", "size", F.lit(False).alias("changed")))
    written = (plan.where(F.col("action").isin("insert", "update")).select("dir", "file")
               .join(latest.select("dir", "file", "date_text", "time_text", "size_text"), ["dir", "file"])
               .select("dir", "file", F.col("date_text").alias("date"), F.col("time_text").alias("time"),
                       F.col("size_text").alias("size"), F.lit(True).alias("changed")))
    return carried.unionByName(written)


def mirror_integrity(latest: DataFrame, mirrored: DataFrame, manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Whether every mirrored file is stored whole and recorded, and which damage the next sync would overlook."""
    size = utrim("size")
    recorded = (manifest.join(pages.select("dir").distinct(), "dir", "left_semi").select(
        "dir", "file", F.when(size.rlike("^[+-]?[0-9]+$"), size.try_cast("long")).alias("recorded_bytes"), F.lit(True).alias("recorded")).distinct())
    stored = mirrored.select("dir", "file", F.col("size_bytes").alias("stored_bytes"), F.lit(True).alias("stored")).distinct()
    plan = mirror_sync_plan(latest, mirrored, manifest).select("dir", "file", F.col("action").alias("next_action"))
    verdict = (F.when(F.col("stored").isNull(), "not_stored").when(F.col("recorded").isNull(), "not_recorded")
               .when(~F.col("recorded_bytes").eqNullSafe(F.col("stored_bytes")) | F.col("recorded_bytes").isNull(), "size_differs").otherwise("sound"))
    unseen = F.col("next_action").isNull() | (F.col("next_action") == "keep")
    return (recorded.join(stored, ["dir", "file"], "full").join(plan, ["dir", "file"], "left").withColumn("verdict", verdict)
            .select("dir", "file", "recorded_bytes", "stored_bytes", "verdict", "next_action",
                    ((F.col("verdict") != "sound") & unseen).alias("overlooked")))


# --- statements for DuckDB ---------------------------------------------------

MIRROR_OBJECTS_SQL = """
SELECT d.dir, o.object_key AS file, o.size_bytes, o.last_modified
FROM stored_objects o JOIN (SELECT DISTINCT dir FROM listing_pages) d
  ON starts_with(o.object_key, d.dir || '/') AND o.object_key <> d.dir || '/'
WHERE NOT contains(o.object_key, '..')
"""

SYNC_NEW_FILES_SQL = f"""
SELECT dir, file, url, date_text, time_text, size_text FROM ({LATEST_LISTING_SQL})
WHERE NOT empty AND file NOT IN (SELECT file FROM ({MIRROR_OBJECTS_SQL}))
"""

_NORM = "regexp_replace(trim({0}), ' +', ' ', 'g')"

SYNC_CHANGED_FILES_SQL = f"""
WITH l AS (SELECT * FROM ({LATEST_LISTING_SQL})
           WHERE NOT empty AND file IN (SELECT file FROM ({MIRROR_OBJECTS_SQL})))
SELECT l.dir, l.file, l.date_text, l.time_text, l.size_text,
  CASE WHEN m.file IS NULL THEN 'no_manifest_row' ELSE 'metadata_differs' END AS reason
FROM l LEFT JOIN manifest m ON m.dir = l.dir AND m.file = l.file
WHERE m.file IS NULL OR {_NORM.format('l.date_text')} IS DISTINCT FROM {_NORM.format('m.date')}
   OR {_NORM.format('l.time_text')} IS DISTINCT FROM {_NORM.format('m.time')}
   OR {_NORM.format('l.size_text')} IS DISTINCT FROM {_NORM.format('m.size')}
"""

SYNC_STALE_OBJECTS_SQL = f"""
WITH l AS ({LATEST_LISTING_SQL}),
d AS (SELECT dir, bool_and(empty) AS dir_empty FROM l GROUP BY dir)
SELECT o.dir, o.file, o.size_bytes, d.dir_empty AS refused
FROM ({MIRROR_OBJECTS_SQL}) o JOIN d USING (dir)
WHERE o.file NOT IN (SELECT file FROM l WHERE NOT empty)
"""

MIRROR_SYNC_SQL = f"""
WITH l AS ({LATEST_LISTING_SQL}),
d AS (SELECT dir, bool_and(empty) AS dir_empty FROM l GROUP BY dir),
ls AS (SELECT dir, file, url FROM l WHERE NOT empty),
st AS (SELECT dir, file FROM ({MIRROR_OBJECTS_SQL}) WHERE dir IN (SELECT dir FROM d)),
mf AS (SELECT dir, file FROM manifest WHERE dir IN (SELECT dir FROM d)),
k AS (SELECT dir, file FROM ls UNION SELECT dir, file FROM st UNION SELECT dir, file FROM mf),
ch AS (SELECT file FROM ({SYNC_CHANGED_FILES_SQL}))
SELECT k.dir, k.file, ls.url,
  CASE WHEN ls.file IS NOT NULL AND st.file IS NULL THEN 'insert'
       WHEN ls.file IS NOT NULL AND k.file IN (SELECT file FROM ch) THEN 'update'
       WHEN ls.file IS NULL AND st.file IS NOT NULL AND NOT d.dir_empty THEN 'delete'
       WHEN ls.file IS NULL AND st.file IS NULL AND mf.file IS NOT NULL THEN 'drop_row'
       ELSE 'keep' END AS action
FROM k LEFT JOIN ls ON ls.dir = k.dir AND ls.file = k.file
  LEFT JOIN st ON st.dir = k.dir AND st.file = k.file
  LEFT JOIN mf ON mf.dir = k.dir AND mf.file = k.file
  LEFT JOIN d ON d.dir = k.dir
"""

MANIFEST_NEXT_SQL = f"""
WITH p AS ({MIRROR_SYNC_SQL}),
l AS ({LATEST_LISTING_SQL})
SELECT m.dir, m.file, m.date, m.time, m.size, false AS changed FROM manifest m
WHERE (m.dir, m.file) NOT IN (SELECT (dir, file) FROM p WHERE action IN ('insert', 'update', 'delete', 'drop_row'))
UNION ALL
SELECT p.dir, p.file, l.date_text, l.time_text, l.size_text, true
FROM p JOIN l ON l.dir = p.dir AND l.file = p.file WHERE p.action IN ('insert', 'update')
"""

MIRROR_INTEGRITY_SQL = f"""
WITH r AS (SELECT DISTINCT dir, file, CASE WHEN regexp_full_match({duck_trim('size')}, '[+-]?[0-9]+') THEN TRY_CAST({duck_trim('size')} AS BIGINT) END AS n,
             true AS recorded FROM manifest WHERE dir IN (SELECT dir FROM listing_pages)),
s AS (SELECT DISTINCT dir, file, size_bytes, true AS stored FROM ({MIRROR_OBJECTS_SQL})),
v AS (SELECT dir, file, n AS recorded_bytes, size_bytes AS stored_bytes,
        CASE WHEN stored IS NULL THEN 'not_stored' WHEN recorded IS NULL THEN 'not_recorded'
          WHEN n IS NULL OR n IS DISTINCT FROM size_bytes THEN 'size_differs' ELSE 'sound' END AS verdict
      FROM r FULL JOIN s USING (dir, file))
SELECT v.*, action AS next_action, verdict != 'sound' AND coalesce(action, 'keep') = 'keep' AS overlooked
FROM v LEFT JOIN ({MIRROR_SYNC_SQL}) USING (dir, file)
"""
