"""Round trips through the exchange formats keep every value, including awkward text."""

import bz2
import gzip
import lzma
from datetime import datetime

import zstandard
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from seriesmill.plans import exchange
from seriesmill.sources import delimited

# Made-up rows with the text shapes that break naive writers.
ROWS = [("  padded id ", 2001, 1.5), ('has,comma "quoted"', 2002, -0.25), ("line\nbreak", None, None),
        ("<tag> & ampersand é", 2004, 1e-7), ("", 2005, 123456789.125)]
SCHEMA = StructType([StructField("series_id", StringType()), StructField("year", LongType()),
                     StructField("value", DoubleType())])


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA).where("series_id <> ''")
    exchange.write_report_csv(df, str(tmp_path / "csv"))
    back = exchange.read_report_csv(spark, str(tmp_path / "csv"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_json_lines_and_partitions_round_trip(spark, tmp_path):
    ddl = exchange.OBSERVATION_SCHEMA
    rows = [(s, y, "Q01", v, None, "f", i, datetime(2020, 1, 2, 3, 4, 5, 678901)) for i, (s, y, v) in enumerate(ROWS)]
    df = spark.createDataFrame(rows, ddl)
    exchange.write_json_lines(df, str(tmp_path / "json"))
    back = exchange.read_json_lines(spark, str(tmp_path / "json"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    exchange.write_partitioned(df, str(tmp_path / "parts"))
    part = exchange.read_partition_range(spark, str(tmp_path / "parts"), 2002, 2004)
    assert sorted(r["year"] for r in part.collect()) == [2002, 2004]


def test_xml_and_arrow_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    exchange.write_xml(df.select("series_id"), str(tmp_path / "xml"), "series", "catalog")
    back = exchange.read_xml(spark, str(tmp_path / "xml"), "series", "series_id string")
    assert sorted(r[0] or "" for r in back.collect()) == sorted(r[0] for r in ROWS)
    exchange.write_arrow_ipc(df.repartition(3), str(tmp_path / "arrow")).collect()
    back = exchange.read_arrow_ipc(spark, str(tmp_path / "arrow"), SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_one_arrow_file_is_read_by_many_tasks(spark, remote_folder):
    df = spark.range(50_000).select(F.col("id"), (F.col("id") * 2).alias("twice"))
    assert exchange.write_arrow_ipc(df.coalesce(1), f"{remote_folder}/one").count() == 1
    back = exchange.read_arrow_ipc(spark, f"{remote_folder}/one", df.schema)
    assert back.select(F.spark_partition_id()).distinct().count() > 1
    assert back.exceptAll(df).count() == 0 and back.count() == 50_000


def test_lines_are_numbered_through_split_and_compressed_files(spark, tmp_path):
    lines = [f"{i} {i * 7919 % 100_003}" for i in range(60_000)]
    text = "\n".join(lines).encode()
    (tmp_path / "sub a+b").mkdir()
    for name, content in {"plain%20é.tsv": text, "sub a+b/x.bz2": bz2.compress(text + b"\n"), "y.gz": gzip.compress(text),
                          "z.xz": lzma.compress(text), "w.zst": zstandard.compress(text), "few": b"a\r\n\n\nb", "none": b""}.items():
        (tmp_path / name).write_bytes(content)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")  # so that these small files are split
    try:
        got = delimited.read_text_files(spark, str(tmp_path)).toPandas()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    read = {name: rows.sort_values("line_no") for name, rows in got.groupby("src_file")}
    assert sorted(read) == ["few", "plain%20é.tsv", "sub a+b/x", "w", "y", "z"]
    assert read["few"]["line"].tolist() == ["a\r", "", "", "b"]
    for rows in read.values():
        assert rows["line_no"].tolist() == list(range(1, len(rows) + 1))
        assert len(rows) == 4 or rows["line"].tolist() == lines
