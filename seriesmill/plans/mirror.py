"""Applying a sync plan to a mirror: copies, tombstones and manifest versions.

State lives in two folders: the object store itself and a state folder holding
saved plans, copy outcomes, tombstone versions and manifest versions
(``<state>/manifest/version=N``).  Each step is persisted before the next reads
it, so side effects (downloads) run exactly once per run and a re-run reads the
published state: after a successful run the next plan holds only ``keep`` rows.

Stale objects are not removed from the store: they are recorded as tombstones,
which hide them from every later listing until a newer copy is written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.plans.sync import mirror_objects, mirror_sync_plan
from seriesmill.session import checkpoint_root
from seriesmill.sources.folders import complete_numbers
from seriesmill.sources.listing import SOURCE_BASE_URL, latest_listing
from seriesmill.sources.transfer import copy_to_store, list_store

MANIFEST_SCHEMA = "dir string, file string, date string, time string, size string, recorded_at timestamp_ntz"
TOMBSTONE_SCHEMA = "object_key string, recorded_at timestamp_ntz"


def read_latest_version(spark: SparkSession, path: str, schema: str) -> DataFrame:
    versions = complete_numbers(spark, path, "version")
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/version={versions[-1]}")


def write_new_version(df: DataFrame, path: str) -> str:
    """Publish ``df`` as the next version; earlier versions stay readable."""
    versions = complete_numbers(df.sparkSession, path, "version")
    target = f"{path}/version={(versions[-1] + 1) if versions else 1}"
    df.write.mode("error").parquet(target)
    return target


def live_objects(spark: SparkSession, store_root: str, state_root: str, inventory: DataFrame | None = None) -> DataFrame:
    """Objects in the store that no tombstone newer than the object hides.

    ``inventory`` lists objects that lay in the store before, where the store keeps such a table.
    """
    objects = list_store(spark, store_root)
    if inventory is not None:
        objects = (objects.unionByName(inventory.select(*objects.columns)).groupBy("object_key")
                   .agg(F.max(F.struct("last_modified", "size_bytes")).alias("_o"))
                   .select("object_key", "_o.size_bytes", "_o.last_modified"))
    tombs = read_latest_version(spark, f"{state_root}/tombstones", TOMBSTONE_SCHEMA)
    hidden = (objects.join(tombs, "object_key")
              .where(F.col("recorded_at") >= F.col("last_modified")).select("object_key"))
    return objects.join(hidden, "object_key", "left_anti")


def save_plan(latest: DataFrame, mirrored: DataFrame, manifest: DataFrame, path: str) -> DataFrame:
    """Write the sync plan and return it as written; the stored objects are worked out once."""
    checkpoint_root(latest.sparkSession)
    mirror_sync_plan(latest, mirrored.checkpoint(), manifest).write.parquet(path)
    return latest.sparkSession.read.parquet(path)


def run_sync(spark: SparkSession, pages: DataFrame, store_root: str, state_root: str, base_url: str = SOURCE_BASE_URL,
             allow_network: bool = False, inventory: DataFrame | None = None,
             first_manifest: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """One idempotent mirror run; returns its plan and the files it uploaded.

    A store that was filled before its first run here brings its ``inventory`` and
    its ``first_manifest``; once a run has published a manifest, that one counts.
    """
    run_id = uuid.uuid4().hex[:12]
    checkpoint_root(spark)
    latest = latest_listing(pages, base_url).checkpoint()  # read for the plan and for the manifest
    mirrored = mirror_objects(live_objects(spark, store_root, state_root, inventory), pages)
    if first_manifest is not None and not complete_numbers(spark, f"{state_root}/manifest", "version"):
        write_new_version(first_manifest, f"{state_root}/manifest")
    manifest = read_latest_version(spark, f"{state_root}/manifest", MANIFEST_SCHEMA)
    plan = save_plan(latest, mirrored, manifest, f"{state_root}/plans/run={run_id}")  # before any side effect

    copies_path = f"{state_root}/copies/run={run_id}"
    todo = plan.where(F.col("action").isin("insert", "update"))
    copy_to_store(todo, store_root, allow_network).write.parquet(copies_path)
    copies = spark.read.parquet(copies_path)
    done = copies.where("ok").select("dir", "file")

    stale = plan.where(F.col("action") == "delete").select(F.col("file").alias("object_key"))
    old_tombs = read_latest_version(spark, f"{state_root}/tombstones", TOMBSTONE_SCHEMA)
    now = F.localtimestamp()
    tombs = old_tombs.unionByName(stale.select("object_key", now.alias("recorded_at")))
    write_new_version(tombs, f"{state_root}/tombstones")

    removed = plan.where(F.col("action").isin("delete", "drop_row")).select("dir", "file")
    carried = manifest.join(done.unionByName(removed), ["dir", "file"], "left_anti")
    written = (done.join(latest.select("dir", "file", "date_text", "time_text", "size_text"), ["dir", "file"])
               .select("dir", "file", F.col("date_text").alias("date"), F.col("time_text").alias("time"),
                       F.col("size_text").alias("size"), now.alias("recorded_at")))
    write_new_version(carried.unionByName(written), f"{state_root}/manifest")
    return plan, copies.where("ok").select("dir", "file", "bytes")
