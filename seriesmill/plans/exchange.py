"""Exchange formats: write report and observation tables in the formats other
tools read, and read them back.

Each writer goes through Spark's data source API (one file per task, committed by
Spark's output committer), except Arrow IPC, which Spark has no writer for: there
each task writes its partition as one IPC file under a name fixed by the
partition number, so a retried task replaces its own file instead of adding a
second copy.
"""

from __future__ import annotations

import itertools

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from seriesmill.plans.observations import BEST_YEAR_SQL, QUARTERLY_SERIES_SQL, TRIMMED_OBSERVATIONS_SQL
from seriesmill.sources.transfer import list_store, new_object, open_object, store_address

OBSERVATION_SCHEMA = ("series_id string, year bigint, period string, value double, footnote_codes string, "
                      "src_file string, line_no bigint, loaded_at timestamp_ntz")
BEST_YEAR_SCHEMA = "series_id string, year bigint, value double"
MICROS_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_report_csv(df: DataFrame, path: str) -> None:
    """Comma-separated text with a header; blanks kept, NULL as an empty field, quotes doubled."""
    (df.write.mode("error").option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").csv(path))


def read_report_csv(spark: SparkSession, path: str, schema: str = BEST_YEAR_SCHEMA) -> DataFrame:
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).schema(schema).csv(path))


def write_partitioned(df: DataFrame, path: str, column: str = "year") -> None:
    """Columnar files in one folder per value of ``column`` (NULL in its own folder); a large value has several files."""
    df.hint("rebalance", column).write.mode("error").partitionBy(column).parquet(path)


def read_partition_range(spark: SparkSession, path: str, lo: int, hi: int, schema: str = OBSERVATION_SCHEMA,
                         column: str = "year") -> DataFrame:
    """Read back only the partitions with lo <= column <= hi (partition pruning), columns in schema order."""
    names = [f.split()[0] for f in schema.split(", ")]
    return (spark.read.schema(schema).parquet(path)
            .where(F.col(column).between(lo, hi)).select(*names))


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line; NULL fields omitted; timestamps with microseconds."""
    df.write.mode("error").option("timestampNTZFormat", MICROS_NTZ_FORMAT).option("ignoreNullFields", True).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: str = OBSERVATION_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).option("timestampNTZFormat", MICROS_NTZ_FORMAT).json(path)


def orc_round_trip(df: DataFrame, path: str, columns: list[str]) -> DataFrame:
    df.write.mode("error").orc(path)
    return df.sparkSession.read.orc(path).select(*columns)


def write_xml(df: DataFrame, path: str, row_tag: str, root_tag: str) -> None:
    """One element per row, one child element per column; text escaped; NULL columns omitted."""
    df.write.mode("error").format("xml").option("rowTag", row_tag).option("rootTag", root_tag).save(path)


def read_xml(spark: SparkSession, path: str, row_tag: str, schema: str) -> DataFrame:
    return (spark.read.format("xml").option("rowTag", row_tag).option("ignoreSurroundingSpaces", False)
            .schema(schema).load(path))


ARROW_OUTCOME = StructType([StructField("path", StringType()), StructField("rows", LongType())])
# Tasks that share the record batches of a folder; each holds one batch at a time.
ARROW_READ_TASKS = 64


def write_arrow_ipc(df: DataFrame, folder: str) -> DataFrame:
    """Write each partition as one Arrow IPC file; returns (path, rows) per file."""
    address = store_address(df.sparkSession, folder)

    def run(batches):
        first = next(batches, None)
        if first is None:
            return
        name, rows = f"part-{TaskContext.get().partitionId():05d}.arrow", 0
        with new_object(address, name) as out, pa.ipc.new_file(out, first.schema) as writer:
            for batch in itertools.chain([first], batches):
                writer.write_batch(batch)
                rows += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array([f"{address}/{name}"]), pa.array([rows], pa.int64())], ["path", "rows"])

    return df.mapInArrow(run, ARROW_OUTCOME)


def read_arrow_ipc(spark: SparkSession, folder: str, schema: StructType, tasks: int = ARROW_READ_TASKS) -> DataFrame:
    """The rows of every Arrow IPC file (``*.arrow``) of a folder.

    The record batches of all files are dealt to ``tasks`` tasks, which read only their
    own parts of a file, so one large file is read by many.
    """
    address = store_address(spark, folder)
    files = list_store(spark, folder).select("object_key").where(F.col("object_key").endswith(".arrow"))

    def places(batches):
        for batch in batches:
            for key in batch.column(0).to_pylist():
                with open_object(address, key) as file:
                    n = pa.ipc.open_file(file).num_record_batches
                yield pa.RecordBatch.from_arrays([pa.array([key] * n, pa.string()), pa.array(range(n), pa.int64())], ["key", "place"])

    def read(batches):
        for batch in batches:
            for key, place in zip(*[c.to_pylist() for c in batch.columns]):
                with open_object(address, key) as file:
                    yield pa.ipc.open_file(file).get_batch(place)

    return files.mapInArrow(places, "key string, place long").repartition(tasks, "key", "place").mapInArrow(read, schema)


# --- statements for DuckDB ---------------------------------------------------

EXPORT_REPORTS_CSV_SQL = BEST_YEAR_SQL
PARTITIONED_OBSERVATIONS_SQL = f"SELECT * FROM ({TRIMMED_OBSERVATIONS_SQL}) WHERE year BETWEEN 2010 AND 2015"
OBSERVATIONS_JSON_LINES_SQL = "SELECT * FROM observations"
ORC_ROUND_TRIP_SQL = "SELECT series_id, measure_code, begin_year, end_year, series_title FROM series_catalog"
XML_ROUND_TRIP_SQL = "SELECT series_id, sector_code, series_title FROM series_catalog"
ARROW_IPC_FILES_SQL = QUARTERLY_SERIES_SQL
