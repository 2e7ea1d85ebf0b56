"""Streams over files that arrive in steps: the published results equal the batch
results over everything, across a stop and a restart from saved progress."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_frames_close
from seriesmill.plans import mirror, observations as obs_plans
from seriesmill.sources import tables
from seriesmill.sources.delimited import parse_lines
from seriesmill.streaming import incremental


def write_parts(df, folder, parts, which):
    """Write the rows of hash slices ``which`` (of ``parts``) as new files: input arriving in steps."""
    ranked = df.withColumn("_k", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in which:
        ranked.where(F.col("_k") == i).drop("_k").coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


@pytest.fixture
def obs(spark, sf_small):
    return tables.observations(spark, sf_small)


def test_incremental_best_year_across_restart(spark, obs, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    write_parts(obs, landing, 3, [0, 1])
    source = os.path.join(landing, "*")
    incremental.incremental_best_year(spark, source, out)          # stops after the first two files
    write_parts(obs, landing, 3, [2])
    report = incremental.incremental_best_year(spark, source, out)  # resumes from the checkpoint
    got = spark.read.parquet(incremental.latest_batch(spark, report))
    want = obs_plans.best_year(obs)
    assert_frames_close(got.toPandas(), want.toPandas(), ["series_id", "year", "value"])


def test_latest_values_never_overwritten_by_late_rows(spark, obs, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for step in ([0], [1, 2]):
        write_parts(obs, landing, 3, step)
        target = incremental.stream_latest_values(spark, os.path.join(landing, "*"), out)
    got = incremental.read_latest_values(spark, target).select(
        "series_id", "year", "period", "value", "footnote_codes", "loaded_at")
    want = obs_plans.dedupe_observations(obs).drop("copies")
    cols = got.columns
    assert_frames_close(got.toPandas(), want.toPandas(), cols)


def test_raw_files_stream_equals_batch_parse(spark, sf_small, tmp_path):
    lines = tables.tsv_lines(spark, sf_small)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for step in ([0], [1]):
        write_parts(lines, landing, 2, step)
        parsed, quarantine = incremental.stream_raw_files(spark, os.path.join(landing, "*"), out)
    got = incremental.read_appended(spark, parsed).unionByName(incremental.read_appended(spark, quarantine))
    want = parse_lines(lines)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_online_ewm_sends_late_rows_aside(spark, tmp_path):
    ddl = incremental.OBSERVATION_DDL
    first = [("S", 2000, "Q01", 1.0, None, "f", 1, None), ("S", 2000, "Q03", 3.0, None, "f", 2, None)]
    second = [("S", 2000, "Q02", 2.0, None, "f", 3, None), ("S", 2000, "Q04", 4.0, None, "f", 4, None)]
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    spark.createDataFrame(first, ddl).coalesce(1).write.parquet(f"{landing}/a")
    incremental.online_ewm_stream(spark, f"{landing}/*", out)
    spark.createDataFrame(second, ddl).coalesce(1).write.parquet(f"{landing}/b")
    updates = incremental.online_ewm_stream(spark, f"{landing}/*", out)
    rows = {r["t"] - 8000: r for r in incremental.read_appended(spark, updates, incremental.EWM_OUTPUT).collect()}
    assert rows[1]["late"] and rows[1]["ewm"] is None
    r = 0.6
    assert rows[3]["ewm"] == pytest.approx((4.0 + 3.0 * r + 1.0 * r * r) / (1 + r + r * r))


def test_versions_are_counted_on_in_a_remote_store(spark, remote_folder):
    path = f"{remote_folder}/manifest"
    assert mirror.read_latest_version(spark, path, "id long").count() == 0
    for n in (1, 2):
        assert mirror.write_new_version(spark.range(n), path) == f"{path}/version={n}"
    assert mirror.read_latest_version(spark, path, "id long").count() == 2
