"""Mirror runs against folders on the local file system (file:// URLs stand in for the web server)."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from seriesmill.plans import mirror
from seriesmill.plans.sync import mirror_objects, mirror_sync_plan
from seriesmill.sources.listing import latest_listing, parse_listing

PAGE_DDL = "page_id bigint, dir string, url string, fetched_at timestamp_ntz, status_code int, html string"


def listing_html(entries):
    # Made-up directory listing in the server's format: metadata text before each link.
    body = "".join(f"{meta} <A HREF=\"/pub/time.series/{key}\">{key.split('/')[-1]}</A><br>" for meta, key in entries)
    return f'<pre><A HREF="/pub/time.series/">[To Parent Directory]</A><br><br>{body}</pre>'


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def plan_now(spark, pages, store, state, base_url):
    latest = latest_listing(pages, base_url)
    mirrored = mirror_objects(mirror.live_objects(spark, store, state), pages)
    manifest = mirror.read_latest_version(spark, f"{state}/manifest", mirror.MANIFEST_SCHEMA)
    return {r["file"]: r["action"] for r in mirror_sync_plan(latest, mirrored, manifest).collect()}


def test_parse_listing_sample(spark):
    html = listing_html([(" 3/4/2021  9:05 AM   120", "xx/xx.a"), ("11/20/2019  4:10 PM   75", "xx/xx.b"),
                         ("11/20/2019  4:10 PM   &lt;dir&gt;", "xx/sub/")])
    pages = spark.createDataFrame([(1, "xx", "u", datetime(2024, 1, 1), 200, html)], PAGE_DDL)
    rows = {r["file"]: r for r in parse_listing(pages).collect()}
    assert set(rows) == {"xx/xx.a", "xx/xx.b"}
    assert rows["xx/xx.a"]["date_text"] == "3/4/2021" and rows["xx/xx.a"]["time_text"] == "9:05 AM"
    assert rows["xx/xx.a"]["modified_at"] == datetime(2021, 3, 4, 9, 5)
    assert rows["xx/xx.b"]["modified_at"] == datetime(2019, 11, 20, 16, 10) and rows["xx/xx.b"]["size_bytes"] == 75


def test_mirror_run_is_idempotent_and_retries_failures(spark, tmp_path):
    src, store, state = str(tmp_path / "src"), str(tmp_path / "store"), str(tmp_path / "state")
    base_url = f"file://{src}/"
    write(f"{src}/pr/pr.a", "alpha")
    write(f"{src}/pr/pr.b", "beta, new")
    write(f"{store}/pr/pr.b", "beta, old")       # stored, no manifest row: replaced
    write(f"{store}/pr/pr.old", "gone upstream")  # stale: recorded as deleted
    write(f"{store}/private/x", "sibling")        # another prefix: never touched
    entries = [(" 3/4/2021  9:05 AM   5", "pr/pr.a"), (" 3/5/2021  9:05 AM   9", "pr/pr.b"),
               (" 3/6/2021  9:05 AM   3", "pr/pr.c")]  # pr.c is missing at the source: its copy fails
    pages = spark.createDataFrame([(1, "pr", "u", datetime(2024, 1, 1), 200, listing_html(entries))], PAGE_DDL)

    assert plan_now(spark, pages, store, state, base_url) == {
        "pr/pr.a": "insert", "pr/pr.b": "update", "pr/pr.c": "insert", "pr/pr.old": "delete"}
    uploaded = {r["file"] for r in mirror.run_sync(spark, pages, store, state, base_url)[1].collect()}
    assert uploaded == {"pr/pr.a", "pr/pr.b"}
    assert open(f"{store}/pr/pr.b").read() == "beta, new"
    assert open(f"{store}/private/x").read() == "sibling"
    manifest = mirror.read_latest_version(spark, f"{state}/manifest", mirror.MANIFEST_SCHEMA)
    assert {r["file"] for r in manifest.collect()} == {"pr/pr.a", "pr/pr.b"}

    # Second run: only the failed copy is planned again; everything else is kept.
    assert plan_now(spark, pages, store, state, base_url) == {
        "pr/pr.a": "keep", "pr/pr.b": "keep", "pr/pr.c": "insert"}
    write(f"{src}/pr/pr.c", "gamma")
    mirror.run_sync(spark, pages, store, state, base_url)
    assert set(plan_now(spark, pages, store, state, base_url).values()) == {"keep"}


def test_first_run_starts_from_inventory_and_manifest(spark, tmp_path):
    src, store, state = str(tmp_path / "src"), str(tmp_path / "store"), str(tmp_path / "state")
    for key in ("pr/pr.a", "pr/pr.b", "pr/pr.c"):
        write(f"{src}/{key}", key)
    entries = [(" 3/4/2021  9:05 AM   7", "pr/pr.a"), (" 3/5/2021  9:05 AM   7", "pr/pr.b"),
               (" 3/6/2021  9:05 AM   7", "pr/pr.c")]
    then = datetime(2021, 4, 1)
    pages = spark.createDataFrame([(1, "pr", "u", datetime(2024, 1, 1), 200, listing_html(entries))], PAGE_DDL)
    inventory = spark.createDataFrame([("pr/pr.a", 7, then), ("pr/pr.b", 7, then), ("pr/pr.old", 1, then)],
                                      "object_key string, size_bytes bigint, last_modified timestamp_ntz")
    manifest = spark.createDataFrame([("pr", "pr/pr.a", "3/4/2021", "9:05 AM", "7", then),
                                      ("pr", "pr/pr.b", "1/1/2020", "9:05 AM", "7", then),
                                      ("pr", "pr/pr.gone", "1/1/2020", "9:05 AM", "7", then)], mirror.MANIFEST_SCHEMA)

    def run():
        plan, uploads = mirror.run_sync(spark, pages, store, state, f"file://{src}/", inventory=inventory,
                                        first_manifest=manifest)
        return {r["file"]: r["action"] for r in plan.collect()}, {r["file"] for r in uploads.collect()}

    assert run() == ({"pr/pr.a": "keep", "pr/pr.b": "update", "pr/pr.c": "insert", "pr/pr.old": "delete",
                      "pr/pr.gone": "drop_row"}, {"pr/pr.b", "pr/pr.c"})
    assert run() == ({"pr/pr.a": "keep", "pr/pr.b": "keep", "pr/pr.c": "keep"}, set())


def test_empty_listing_refuses_deletes(spark, tmp_path):
    store, state = str(tmp_path / "store"), str(tmp_path / "state")
    write(f"{store}/pr/pr.a", "alpha")
    pages = spark.createDataFrame([(1, "pr", "u", datetime(2024, 1, 1), 200, listing_html([]))], PAGE_DDL)
    assert plan_now(spark, pages, store, state, "file:///nowhere/") == {"pr/pr.a": "keep"}
    latest = latest_listing(pages).collect()
    assert len(latest) == 1 and latest[0]["empty"] and latest[0]["file"] is None


def test_failed_listing_pages_are_ignored(spark):
    pages = spark.createDataFrame([(1, "pr", "u", datetime(2024, 1, 1), 503, None),
                                   (2, "pr", "u", datetime(2023, 1, 1), 200,
                                    listing_html([(" 3/4/2021  9:05 AM   5", "pr/pr.a")]))], PAGE_DDL)
    rows = latest_listing(pages).where(~F.col("empty")).collect()
    assert [r["page_id"] for r in rows] == [2]
