"""Structured Streaming jobs over arriving observation rows and raw data files.

All jobs read their input with a file stream source, keep progress in a
streaming checkpoint and publish through ``foreachBatch``.  Every published
table is written per batch id (``.../batch=<id>``), overwriting that batch's
folder, so a batch that is replayed after a failure rewrites its own output and
nothing is counted twice.  Readers take the newest complete batch folder.

* ``incremental_best_year``: sums and counts per (series, year, period) live in
  Spark's state store (a streaming aggregation in complete mode); each batch
  re-derives the best-year report from that state.  Late rows simply update the
  sums of their key.
* ``stream_latest_values``: an upsert into a keyed table; a key's row is replaced
  only by a row with a greater (loaded_at, src_file, line_no).  The table is split by
  series, and a batch rewrites only the parts it touches.
* ``stream_raw_files``: per-line parsing with a quarantine for bad lines; lines of
  one file may arrive in different batches.
* ``online_ewm_stream``: per-series exponentially weighted mean with one row of saved
  state per series; rows older than the series' last quarter go to a late output
  instead of rewriting history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType, StructField, StructType)

from seriesmill.functions.text import utrim
from seriesmill.plans.observations import (ANNUAL_PERIOD, BEST_YEAR_SQL, DEDUPE_OBSERVATIONS_SQL, QUARTER_CODES,
                                           TIE_DECIMALS)
from seriesmill.sources.delimited import PARSED_SCHEMA, READ_OBSERVATIONS_SQL, parse_lines
from seriesmill.sources.folders import complete_numbers, folder_numbers

OBSERVATION_DDL = ("series_id string, year bigint, period string, value double, footnote_codes string, "
                   "src_file string, line_no bigint, loaded_at timestamp_ntz")
LINES_DDL = "src_file string, line_no bigint, line string"
# New files that one batch takes in, unless the caller says otherwise.
FILES_PER_BATCH = 1000


def table_glob(data_dir: str, name: str) -> str:
    """A path pattern matching exactly one stored table (a file or a folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def latest_batch(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest completely written batch under ``path``."""
    done = complete_numbers(spark, path, "batch")
    return f"{path}/batch={max(done)}" if done else None


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# --- best year, kept current -------------------------------------------------

def best_year_from_state(state: DataFrame) -> DataFrame:
    """Best-year rows from per-period (sum, count) state."""
    totals = (state.select("series_id", "year", (F.col("_sum") / F.col("_n")).alias("mean"))
              .groupBy("series_id", "year").agg(F.sum("mean").alias("total")))
    w = Window.partitionBy("series_id").orderBy(F.round("total", TIE_DECIMALS).desc())
    return (totals.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1)
            .select("series_id", "year", F.col("total").alias("value")))


def incremental_best_year(spark: SparkSession, source: str, out_root: str,
                          files_per_batch: int = FILES_PER_BATCH) -> str:
    """Run the stream to the end of the available input; returns the published report folder root."""
    rows = read_stream(spark, source, OBSERVATION_DDL, files_per_batch)
    kept = rows.where(~F.col("period").eqNullSafe(ANNUAL_PERIOD) & F.col("series_id").isNotNull()
                      & F.col("year").isNotNull() & F.col("period").isNotNull() & F.col("value").isNotNull())
    state = kept.groupBy("series_id", "year", "period").agg(F.sum("value").alias("_sum"), F.count("*").alias("_n"))
    report = f"{out_root}/report"

    def publish(batch: DataFrame, batch_id: int) -> None:
        best_year_from_state(batch).write.mode("overwrite").parquet(f"{report}/batch={batch_id}")

    _run(state.writeStream.outputMode("complete").foreachBatch(publish), f"{out_root}/checkpoint")
    return report


# --- latest value per key ----------------------------------------------------

TARGET_DDL = ("series_id string, year bigint, period string, value double, footnote_codes string, "
              "loaded_at timestamp_ntz, src_file string, line_no bigint")


def _normalised_winners(rows: DataFrame) -> DataFrame:
    norm = (rows.select(utrim("series_id").alias("series_id"), "year", F.upper(utrim("period")).alias("period"),
                        "value", "footnote_codes", "loaded_at", "src_file", "line_no")
            .where(F.col("series_id").isNotNull() & F.col("year").isNotNull() & F.col("period").isNotNull()))
    return _winners(norm)


def _winners(rows: DataFrame) -> DataFrame:
    best = F.max(F.struct("loaded_at", "src_file", "line_no", "value", "footnote_codes"))
    return (rows.groupBy("series_id", "year", "period").agg(best.alias("_b"))
            .select("series_id", "year", "period", "_b.value", "_b.footnote_codes", "_b.loaded_at",
                    "_b.src_file", "_b.line_no"))


def merge_latest(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: per key keep the row with the greatest (loaded_at, src_file, line_no)."""
    return _winners(target.unionByName(updates))


# The target is split into this many parts by a hash of the series; fixed for the life of a target.
TARGET_PARTS = 256
PARTS_DDL = "part int, batch bigint"


def _part(series_id: Column) -> Column:
    return F.pmod(F.xxhash64(series_id), F.lit(TARGET_PARTS)).cast("int")


def _current_parts(spark: SparkSession, target: str, before: int | None = None) -> dict[int, int]:
    """For each part of the target, the batch that wrote it last (of those before ``before``)."""
    done = [b for b in complete_numbers(spark, f"{target}/parts", "batch") if before is None or b < before]
    if not done:
        return {}
    return dict(map(tuple, spark.read.schema(PARTS_DDL).parquet(f"{target}/parts/batch={max(done)}").collect()))


def _read_parts(spark: SparkSession, target: str, parts: dict[int, int]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], TARGET_DDL)
    return spark.read.schema(TARGET_DDL).parquet(*[f"{target}/rows/batch={b}/part={p}" for p, b in sorted(parts.items())])


def read_latest_values(spark: SparkSession, target: str) -> DataFrame:
    """The target table as the last complete batch left it."""
    return _read_parts(spark, target, _current_parts(spark, target))


def stream_latest_values(spark: SparkSession, source: str, out_root: str,
                         files_per_batch: int = FILES_PER_BATCH) -> str:
    """Merge every batch into the target; only the parts that hold one of its series are written anew."""
    rows = read_stream(spark, source, OBSERVATION_DDL, files_per_batch)
    target = f"{out_root}/target"

    def merge(batch: DataFrame, batch_id: int) -> None:
        series = utrim("series_id")
        touched = [r[0] for r in batch.where(series.isNotNull()).select(_part(series)).distinct().collect()]
        before = _current_parts(spark, target, batch_id)
        held = _read_parts(spark, target, {p: before[p] for p in touched if p in before})
        merged = merge_latest(held, _normalised_winners(batch)).withColumn("part", _part(F.col("series_id")))
        merged.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{target}/rows/batch={batch_id}")
        written = folder_numbers(spark, f"{target}/rows/batch={batch_id}", "part")
        now = before | dict.fromkeys(written, batch_id)
        (spark.createDataFrame(list(now.items()), PARTS_DDL).coalesce(1)
         .write.mode("overwrite").parquet(f"{target}/parts/batch={batch_id}"))

    _run(rows.writeStream.foreachBatch(merge), f"{out_root}/checkpoint")
    return target


# --- raw files with a quarantine ----------------------------------------------

def stream_raw_files(spark: SparkSession, source: str, out_root: str,
                     files_per_batch: int = FILES_PER_BATCH) -> tuple[str, str]:
    lines = read_stream(spark, source, LINES_DDL, files_per_batch)
    parsed_root, quarantine_root = f"{out_root}/parsed", f"{out_root}/quarantine"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        p = parse_lines(batch)
        p.where("ok").write.mode("overwrite").parquet(f"{parsed_root}/batch={batch_id}")
        p.where("NOT ok").write.mode("overwrite").parquet(f"{quarantine_root}/batch={batch_id}")

    _run(lines.writeStream.foreachBatch(ingest), f"{out_root}/checkpoint")
    return parsed_root, quarantine_root


def read_appended(spark: SparkSession, root: str, schema: str = PARSED_SCHEMA) -> DataFrame:
    """All batch folders of an append-only table."""
    batches = complete_numbers(spark, root, "batch")
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/batch={b}" for b in batches])


# --- online exponentially weighted mean ---------------------------------------

EWM_OUTPUT = StructType([StructField("series_id", StringType()), StructField("t", LongType()),
                         StructField("value", DoubleType()), StructField("ewm", DoubleType()),
                         StructField("late", BooleanType())])
EWM_STATE = "series_id string, num double, den double, last_t bigint"


def ewm_step(state: DataFrame, per_quarter: DataFrame, alpha: float) -> DataFrame:
    """Carry each series' mean over its new quarters: the new state, and ``out`` with a row per new quarter.

    ``per_quarter`` has one value per series and quarter, so a series' list is as long as
    the calendar, however many rows it has.
    """
    new = per_quarter.groupBy("series_id").agg(F.array_sort(F.collect_list(F.struct("t", "value"))).alias("new"))
    decay = F.lit(1.0 - alpha)

    def carry(acc, q):
        late = F.coalesce(q["t"] <= acc["last_t"], F.lit(False))
        num, den = acc["num"] * decay + q["value"], acc["den"] * decay + 1.0
        row = F.struct(q["t"].alias("t"), q["value"].alias("value"), F.when(~late, num / den).alias("ewm"), late.alias("late"))
        return F.struct(F.when(late, acc["num"]).otherwise(num).alias("num"), F.when(late, acc["den"]).otherwise(den).alias("den"),
                        F.when(late, acc["last_t"]).otherwise(q["t"]).alias("last_t"),
                        F.concat(acc["out"], F.array(row)).alias("out"))

    start = F.struct(F.coalesce("num", F.lit(0.0)).alias("num"), F.coalesce("den", F.lit(0.0)).alias("den"), F.col("last_t"),
                     F.array().cast("array<struct<t:bigint,value:double,ewm:double,late:boolean>>").alias("out"))
    carried = state.join(new, "series_id", "full").withColumn("new", F.coalesce("new", F.array().cast("array<struct<t:bigint,value:double>>")))
    return carried.select("series_id", F.aggregate("new", start, carry).alias("s")).select("series_id", "s.*")


def online_ewm_stream(spark: SparkSession, source: str, out_root: str, span: float = 4,
                      files_per_batch: int = FILES_PER_BATCH) -> str:
    """Each batch is reduced to one mean per series and quarter where its rows are read, then added to the saved state."""
    rows = read_stream(spark, source, OBSERVATION_DDL, files_per_batch)
    per = F.upper(utrim("period"))
    clean = (rows.select(utrim("series_id").alias("series_id"), "year", per.alias("period"), "value")
             .where(F.col("series_id").isNotNull() & F.col("year").isNotNull() & F.col("value").isNotNull()
                    & F.col("period").isin(*QUARTER_CODES))
             .select("series_id", (F.col("year") * 4 + F.substring("period", 2, 2).cast("long") - 1).alias("t"),
                     "value"))
    updates, states, steps = (f"{out_root}/{name}" for name in ("updates", "state", "steps"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        before = [b for b in complete_numbers(spark, states, "batch") if b < batch_id]
        state = (spark.read.schema(EWM_STATE).parquet(f"{states}/batch={max(before)}") if before
                 else spark.createDataFrame([], EWM_STATE))
        step = ewm_step(state, batch.groupBy("series_id", "t").agg(F.avg("value").alias("value")), 2.0 / (span + 1.0))
        # Written once; a batch that is replayed starts from the state before it and gives the same.
        step.write.mode("overwrite").parquet(f"{steps}/batch={batch_id}")
        done = spark.read.schema(step.schema).parquet(f"{steps}/batch={batch_id}")
        done.select("series_id", F.inline("out")).write.mode("overwrite").parquet(f"{updates}/batch={batch_id}")
        done.drop("out").write.mode("overwrite").parquet(f"{states}/batch={batch_id}")

    _run(clean.writeStream.foreachBatch(publish), f"{out_root}/checkpoint")
    return updates


# --- statements for DuckDB ---------------------------------------------------

INCREMENTAL_BEST_YEAR_SQL = BEST_YEAR_SQL
STREAM_LATEST_VALUES_SQL = (f"SELECT series_id, year, period, value, footnote_codes, loaded_at "
                            f"FROM ({DEDUPE_OBSERVATIONS_SQL})")
STREAM_RAW_FILES_SQL = READ_OBSERVATIONS_SQL
