"""Raw tab-separated data lines to typed observation rows, with a quarantine.

The data files carry one header line, blank-padded fields, missing-value tokens
and the odd malformed line.  Parsing is a per-line projection with built-in
expressions, so it runs in whole-stage generated code and scales with the lines.
Lines that do not parse are kept, with the raw text, as quarantine rows.
"""

from __future__ import annotations

import itertools
import lzma

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from seriesmill.functions.text import MISSING_TOKENS, utrim
from seriesmill.sources.folders import open_folder
from seriesmill.sources.transfer import list_store, open_object, store_address

OBSERVATION_FIELDS = ("series_id", "year", "period", "value", "footnote_codes")
PARSED_SCHEMA = ("src_file string, line_no bigint, series_id string, year bigint, period string, "
                 "value double, footnote_codes string, ok boolean, raw string")
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A plain decimal number; a cast alone would also take the suffixes of Java's number literals.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse (src_file, line_no, line) rows; line 1 of every file is its header and is skipped."""
    data = lines.where(F.col("line_no") > 1)
    text = F.regexp_replace("line", "\r$", "")
    fields = F.split(text, "\t", -1)
    f = data.select("src_file", "line_no", "line", fields.alias("_f"))
    year_t = utrim(F.get("_f", 1))
    value_t = utrim(F.get("_f", 3))
    missing = F.lower(value_t).isin(*MISSING_TOKENS)
    value = F.when(missing, F.lit(None).cast("double")).otherwise(value_t.try_cast("double"))
    ok = ((F.size("_f") == len(OBSERVATION_FIELDS)) & year_t.rlike(INTEGER_PATTERN)
          & year_t.try_cast("long").isNotNull() & (missing | value_t.rlike(NUMBER_PATTERN)))
    typed = f.select("src_file", "line_no", "line", "_f", ok.alias("ok"), year_t.alias("_y"),
                     value.alias("_v"))

    def keep(c):
        return F.when(F.col("ok"), c)

    return typed.select(
        "src_file", "line_no",
        keep(F.get("_f", 0)).alias("series_id"),
        keep(F.col("_y").try_cast("long")).alias("year"),
        keep(F.get("_f", 2)).alias("period"),
        keep(F.col("_v")).alias("value"),
        keep(F.get("_f", 4)).alias("footnote_codes"),
        "ok",
        F.when(~F.col("ok"), F.col("line")).alias("raw"))


def write_parsed(parsed: DataFrame, parsed_path: str, quarantine_path: str, mode: str = "overwrite") -> None:
    """Write parsed rows and quarantined lines as two tables."""
    parsed.where(F.col("ok")).write.mode(mode).parquet(parsed_path)
    parsed.where(~F.col("ok")).write.mode(mode).parquet(quarantine_path)


def read_parsed(spark: SparkSession, parsed_path: str, quarantine_path: str) -> DataFrame:
    return (spark.read.schema(PARSED_SCHEMA).parquet(parsed_path)
            .unionByName(spark.read.schema(PARSED_SCHEMA).parquet(quarantine_path)))


TEXT_LINES_SCHEMA = StructType([StructField("src_file", StringType()), StructField("line_no", LongType()),
                                StructField("line", StringType())])
CODEC_EXTENSION = r"\.(gz|bz2|xz|zst)$"
LINES_PER_BATCH = 10_000


def _numbered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines as Spark reads them, a large plain or bzip2 file in several blocks, numbered through each file.

    A first pass counts the lines of every block; a second one adds those of the blocks before.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
             .where(~F.col("_metadata.file_name").endswith(".xz"))
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                     F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file", "start").agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .select("file", "start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift")))
    # One row per block of a file (128 MB unless set otherwise), so it stays small.
    numbered = lines.join(F.broadcast(blocks), ["file", "start"])
    path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    return numbered.select(path.alias("path"), (F.col("at") + F.col("shift")).alias("line_no"), "line")


def _xz_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of xz files, which Spark cannot decompress: each is streamed by one task."""
    files = list_store(spark, root).select("object_key").where(F.col("object_key").endswith(".xz"))
    address = store_address(spark, root)

    def run(batches):
        for batch in batches:
            for key in batch.column(0).to_pylist():
                with lzma.open(open_object(address, key)) as file:
                    done = 0
                    while held := list(itertools.islice(file, LINES_PER_BATCH)):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([f"{root}/{key}"] * len(held)), pa.array(range(done + 1, done + len(held) + 1), pa.int64()),
                             pa.array([line.removesuffix(b"\n").decode() for line in held])], ["path", "line_no", "line"])
                        done += len(held)

    return files.mapInArrow(run, "path string, line_no long, line string")


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every text file under ``folder`` as (src_file, line_no, line).

    The codec is chosen by the file extension (.gz, .bz2, .xz, .zst; anything else is
    plain text).  ``src_file`` is the path relative to ``folder`` without the codec
    extension and ``line_no`` the 1-based line position.  Lines end with a line feed;
    an empty file has none.  No file is held in memory.
    """
    root = open_folder(spark, folder)[1].toString().rstrip("/")
    lines = _numbered_lines(spark, root).unionByName(_xz_lines(spark, root))
    src = F.regexp_replace(F.substring("path", len(root) + 2, 1 << 30), CODEC_EXTENSION, "")
    return lines.select(src.alias("src_file"), "line_no", "line")


# Layout of fixed-width observation records: (name, first character, width, type).
OBSERVATION_FIXED_WIDTH = [("series_id", 1, 17, "string"), ("year", 18, 4, "bigint"),
                           ("period", 22, 3, "string"), ("value", 25, 12, "double")]


def read_fixed_width(spark: SparkSession, path: str, columns: list[tuple[str, int, int, str]]) -> DataFrame:
    """Parse fixed-width text records.

    ``columns`` lists (name, first character, width, type); each field is cut by
    position, stripped of blanks and cast with ``try_cast``, so an unparsable
    field becomes NULL instead of failing the job.
    """
    lines = spark.read.text(path)
    cols = [utrim(F.substring("value", start, width)).try_cast(kind).alias(name)
            for name, start, width, kind in columns]
    return lines.select(*cols)


# --- statements for DuckDB ---------------------------------------------------

_DUCK_WS = r"[\t\n\x0b\x0c\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _t(e):
    return f"regexp_replace({e}, '^{_DUCK_WS}+|{_DUCK_WS}+$', '', 'g')"


READ_OBSERVATIONS_SQL = f"""
WITH l AS (SELECT src_file, line_no, line, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS f
           FROM tsv_lines WHERE line_no > 1),
p AS (SELECT *, {_t('f[2]')} AS y, {_t('f[4]')} AS v FROM l),
k AS (SELECT *, lower(v) IN ('', 'na', 'n/a', '-', 'nan', 'null') AS miss,
        len(f) = 5 AND regexp_full_match(y, '[+-]?[0-9]+')
        AND (lower(v) IN ('', 'na', 'n/a', '-', 'nan', 'null') OR TRY_CAST(v AS DOUBLE) IS NOT NULL) AS ok
      FROM p)
SELECT src_file, line_no,
  CASE WHEN ok THEN f[1] END AS series_id, CASE WHEN ok THEN CAST(y AS BIGINT) END AS year,
  CASE WHEN ok THEN f[3] END AS period, CASE WHEN ok AND NOT miss THEN CAST(v AS DOUBLE) END AS value,
  CASE WHEN ok THEN f[5] END AS footnote_codes, ok, CASE WHEN NOT ok THEN line END AS raw
FROM k
"""
