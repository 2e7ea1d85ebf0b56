"""Delimited text files read by their own headers, with declared or inferred column types.

Lines come as rows (file, line number, text), so one large file is parsed by many
tasks.  A file's header is one small row that says where each column stands in it;
files with their columns in another order need no settings.

Types are inferred from counts: how many fields of a column are missing, whole
numbers, other numbers, booleans or anything else.  Tasks count what they see and
the counts add up, so a type never depends on how files were split, nor on a sample.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.functions.text import MISSING_TOKENS, utrim
from seriesmill.plans.sql_text import duck_trim
from seriesmill.sources.delimited import INTEGER_PATTERN, NUMBER_PATTERN, read_text_files

OBSERVATION_COLUMNS = {"series_id": "string", "year": "bigint", "value": "double"}
BOOLEANS = {"true": ("True", "TRUE", "true"), "false": ("False", "FALSE", "false")}
KINDS = ("whole", "decimal", "boolean", "other")


def line_fields(line: Column, separator: str = "\t", quote: str | None = None) -> Column:
    """The fields of a line, less a trailing carriage return.

    With ``quote``, a field in quotes may hold the separator, and a doubled quote
    stands for one; a field never goes on in the next line.
    """
    text = F.regexp_replace(line, "\r$", "")
    if quote is None:
        return F.split(text, rf"\Q{separator}\E", -1)
    s, q = rf"\Q{separator}\E", rf"\Q{quote}\E"
    # With a separator put before the line, every field has one before it.
    found = F.regexp_extract_all(F.concat(F.lit(separator), text), F.lit(rf"{s}({q}(?:(?!{q}).|{q}{q})*+{q}|(?:(?!{s}).)*+)"), F.lit(1))

    def bare(field: Column) -> Column:
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        return F.when(field.startswith(quote) & field.endswith(quote) & (F.length(field) > 1),
                      F.replace(inner, F.lit(quote * 2), F.lit(quote))).otherwise(field)

    return F.transform(found, bare)


def _missing(trimmed: Column, tokens: Sequence[str]) -> Column:
    return F.lower(trimmed).isin(*[t.lower() for t in tokens])


def _typed(field: Column, kind: str, tokens: Sequence[str]) -> Column:
    """``value`` of the wanted type, and whether the field holds something else."""
    trimmed = utrim(field)
    if kind == "string":
        value, fits = field, F.lit(True)
    elif kind == "bigint":
        value = F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint"))
        fits = value.isNotNull()
    elif kind == "double":
        value = F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))
        fits = value.isNotNull()
    elif kind == "boolean":
        value = F.when(trimmed.isin(*BOOLEANS["true"]), True).when(trimmed.isin(*BOOLEANS["false"]), False)
        fits = value.isNotNull()
    else:
        raise ValueError(f"unknown column type {kind!r}; use string, bigint, double or boolean")
    given = field.isNotNull() & ~_missing(trimmed, tokens)
    return F.struct(F.when(given, value).alias("value"), (given & ~fits).alias("misfit"))


def read_delimited(lines: DataFrame, columns: Mapping[str, str] = OBSERVATION_COLUMNS, separator: str = "\t",
                   quote: str | None = None, missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """One row per line after the header: src_file, line_no, the wanted ``columns`` and ``misfits``.

    ``columns`` maps header names to types.  A column that a file or line lacks is NULL,
    as are missing-value tokens in any case.  A field that does not fit its type is NULL
    too, and ``misfits`` counts those of the line.  Of several header fields with one
    name, the first counts.  A file without line 1 has no columns.
    """
    clashing = {"src_file", "line_no", "misfits"} & set(columns)
    if clashing:
        raise ValueError(f"column names in use: {sorted(clashing)}")
    split = lines.select("src_file", "line_no", line_fields(F.col("line"), separator, quote).alias("fields"))
    names = F.transform("fields", utrim)
    heads = split.where("line_no = 1").groupBy("src_file").agg(F.first(names).alias("names"))
    places = heads.select("src_file", F.array(*[F.array_position("names", name) for name in columns]).alias("places"))
    rows = split.where("line_no > 1").join(places, "src_file", "left")

    def field(i: int) -> Column:
        # Places count from 1; 0 stands for a column that the file lacks.
        return F.get("fields", F.get("places", F.lit(i)).cast("int") - 1)

    typed = rows.select("src_file", "line_no", *[_typed(field(i), kind, missing).alias(f"c{i}")
                                                 for i, kind in enumerate(columns.values())])
    misfits = sum((F.coalesce(F.col(f"c{i}.misfit"), F.lit(False)).cast("int") for i in range(len(columns))), F.lit(0))
    return typed.select("src_file", "line_no", *[F.col(f"c{i}.value").alias(name) for i, name in enumerate(columns)],
                        misfits.alias("misfits"))


def _kind(field: Column, tokens: Sequence[str]) -> Column:
    t = utrim(field)
    return (F.when(_missing(t, tokens), "missing")
            .when(t.rlike(INTEGER_PATTERN) & t.try_cast("bigint").isNotNull(), "whole")
            .when(t.rlike(NUMBER_PATTERN), "decimal")
            .when(t.isin(*BOOLEANS["true"], *BOOLEANS["false"]), "boolean").otherwise("other"))


def column_type(whole: Column, decimal: Column, boolean: Column, other: Column) -> Column:
    """The narrowest type that holds all counted fields; NULL if there are none."""
    return (F.when(whole + decimal + boolean + other == 0, F.lit(None).cast("string"))
            .when(decimal + boolean + other == 0, "bigint").when(boolean + other == 0, "double")
            .when(whole + decimal + other == 0, "boolean").otherwise("string"))


def file_schemas(lines: DataFrame, separator: str = "\t", quote: str | None = None,
                 missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """One row per file and header field: its position, name, type and the counts that decide the type.

    A field that a line lacks is missing; fields beyond the header are not looked at.
    """
    split = lines.select("src_file", "line_no", line_fields(F.col("line"), separator, quote).alias("fields"))
    heads = (split.where("line_no = 1").groupBy("src_file").agg(F.first("fields").alias("fields"))
             .select("src_file", F.posexplode("fields").alias("place", "name")))
    # Place 0 stands in every line, so its count is the number of lines.
    kinds = F.concat(F.array(F.lit("line")), F.transform("fields", lambda f: _kind(f, missing)))
    seen = (split.where("line_no > 1").select("src_file", F.posexplode(kinds).alias("position", "kind"))
            .groupBy("src_file", "position").agg(*[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in ("line", *KINDS)]))
    counts = [F.coalesce(f"n_{k}", F.lit(0)) for k in KINDS]
    total = seen.where("position = 0").select("src_file", F.col("n_line").alias("lines"))
    return (heads.select("src_file", (F.col("place") + 1).alias("position"), utrim("name").alias("name"))
            .join(seen.drop("n_line"), ["src_file", "position"], "left").join(total, "src_file", "left")
            .select("src_file", "position", "name", column_type(*counts).alias("column_type"),
                    (F.coalesce("lines", F.lit(0)) - sum(counts[1:], counts[0])).alias("n_missing"),
                    *[c.alias(f"n_{k}") for k, c in zip(KINDS, counts)]))


def common_columns(schemas: DataFrame) -> dict[str, str]:
    """The columns of all files together, each with a type that fits every file; an all-missing column is text."""
    sums = schemas.where("name != ''").groupBy("name").agg(F.min("position").alias("position"),
                                                         *[F.sum(f"n_{k}").alias(k) for k in KINDS])
    # One row per column name, however many files and lines there are.
    rows = sums.select("name", column_type(*map(F.col, KINDS)).alias("kind")).orderBy("position", "name").collect()
    return {r["name"]: r["kind"] or "string" for r in rows}


def read_delimited_files(spark: SparkSession, folder: str, columns: Mapping[str, str] | None = None, separator: str = ",",
                         quote: str | None = '"', missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """All text files under ``folder``, plain or compressed, as one table; types are inferred unless given."""
    lines = read_text_files(spark, folder)
    if columns is None:
        columns = common_columns(file_schemas(lines, separator, quote, missing))
    return read_delimited(lines, columns, separator, quote, missing)


# --- statements for DuckDB ---------------------------------------------------

_TOKENS = "(" + ", ".join(f"'{t}'" for t in MISSING_TOKENS) + ")"
_WHOLE = "regexp_full_match({0}, '[+-]?[0-9]+') AND TRY_CAST({0} AS BIGINT) IS NOT NULL"
_NUMBER = "regexp_full_match({0}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"

READ_DELIMITED_SQL = f"""
WITH s AS (SELECT src_file, line_no, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS f FROM tsv_lines),
h AS (SELECT src_file, list_transform(f, lambda x: {duck_trim('x')}) AS n FROM s WHERE line_no = 1),
r AS (SELECT s.src_file, line_no, f[nullif(list_position(n, 'series_id'), 0)] AS i,
        {duck_trim("f[nullif(list_position(n, 'year'), 0)]")} AS y, {duck_trim("f[nullif(list_position(n, 'value'), 0)]")} AS v
      FROM s LEFT JOIN h USING (src_file) WHERE line_no > 1),
t AS (SELECT *, CASE WHEN {_WHOLE.format('y')} THEN CAST(y AS BIGINT) END AS year,
        CASE WHEN lower(v) NOT IN {_TOKENS} AND {_NUMBER.format('v')} THEN CAST(v AS DOUBLE) END AS value FROM r)
SELECT src_file, line_no, CASE WHEN lower({duck_trim('i')}) NOT IN {_TOKENS} THEN i END AS series_id, year, value,
  CAST(coalesce(lower(y) NOT IN {_TOKENS} AND year IS NULL, false) AS INT)
  + CAST(coalesce(lower(v) NOT IN {_TOKENS} AND value IS NULL, false) AS INT) AS misfits
FROM t
"""

FILE_SCHEMAS_SQL = f"""
WITH s AS (SELECT src_file, line_no, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS f FROM tsv_lines),
h AS (SELECT src_file, generate_subscripts(f, 1) AS position, unnest(f) AS name FROM s WHERE line_no = 1),
c AS (SELECT h.src_file, position, {duck_trim('name')} AS name, s.line_no, {duck_trim('s.f[position]')} AS t
      FROM h LEFT JOIN s ON s.src_file = h.src_file AND s.line_no > 1),
k AS (SELECT *, CASE WHEN line_no IS NULL THEN NULL WHEN t IS NULL OR lower(t) IN {_TOKENS} THEN 'm' WHEN {_WHOLE.format('t')} THEN 'w'
        WHEN {_NUMBER.format('t')} THEN 'd' WHEN lower(t) IN ('true', 'false') AND t NOT IN ('tRUE', 'fALSE')
        AND (t = lower(t) OR t = upper(t) OR t IN ('True', 'False')) THEN 'b' ELSE 'o' END AS k FROM c),
n AS (SELECT src_file, position, name, count_if(k = 'm') AS m, count_if(k = 'w') AS w, count_if(k = 'd') AS d,
        count_if(k = 'b') AS b, count_if(k = 'o') AS o FROM k GROUP BY ALL)
SELECT src_file, CAST(position AS INT) AS position, name,
  CASE WHEN w + d + b + o = 0 THEN NULL WHEN d + b + o = 0 THEN 'bigint' WHEN b + o = 0 THEN 'double'
    WHEN w + d + o = 0 THEN 'boolean' ELSE 'string' END AS column_type,
  m AS n_missing, w AS n_whole, d AS n_decimal, b AS n_boolean, o AS n_other
FROM n
"""
