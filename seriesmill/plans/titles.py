"""Text jobs over catalog titles: cleaning, accent-insensitive search, text facts.

Spark has no Unicode normalisation function, so NFC/NFKD forms and case folding
run in one Arrow-batched pandas UDF per job (a few lines of per-value helper
code, vectorised over batches).  Every other step is a built-in expression.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

from seriesmill.functions.text import WS_CLASS

DEFAULT_TERM = "unit labor costs"


def clean_title(text: str) -> str:
    """NFC form, trimmed, inner white-space runs collapsed to one space."""
    return " ".join(unicodedata.normalize("NFC", text).split())


def title_case(text: str) -> str:
    """Upper-case the first letter of every word, lower-case the rest; a word starts after any non-letter."""
    out, in_word = [], False
    for ch in text:
        if ch.isalpha():
            out.append(ch.lower() if in_word else ch.upper())
            in_word = True
        else:
            out.append(ch)
            in_word = False
    return "".join(out)


def search_form(text: str) -> str:
    """Compatibility-decomposed, combining marks removed, case-folded."""
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(c for c in decomposed if not unicodedata.combining(c)).casefold()


@pandas_udf(StructType([StructField("clean", StringType()), StructField("lower", StringType()),
                         StructField("title", StringType())]))
def _normalize_titles(titles: pd.Series) -> pd.DataFrame:
    clean = titles.map(lambda t: None if t is None else clean_title(t))
    return pd.DataFrame({"clean": clean,
                         "lower": clean.map(lambda t: None if t is None else t.lower()),
                         "title": clean.map(lambda t: None if t is None else title_case(t))})


@pandas_udf(StringType())
def _search_form(titles: pd.Series) -> pd.Series:
    return titles.map(lambda t: None if t is None else search_form(t))


def title_normalize(catalog: DataFrame) -> DataFrame:
    n = catalog.select("series_id", "series_title", _normalize_titles("series_title").alias("_n"))
    return n.select("series_id", F.col("_n.clean").alias("clean"), F.col("_n.lower").alias("lower"),
                    F.col("_n.title").alias("title"), (F.col("_n.clean") != F.col("series_title")).alias("changed"))


def title_search(catalog: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """Series whose title contains ``term`` (literal), ignoring case and accents."""
    needle = search_form(term)
    norm = catalog.select("series_id", _search_form("series_title").alias("_t"))
    pos = F.locate(needle, F.col("_t")) - 1  # locate is 1-based, 0 when absent
    return (norm.select("series_id", F.col("_t").startswith(needle).alias("starts"), pos.cast("int").alias("position"))
            .where(F.col("position") >= 0))


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("int")


def title_text_stats(catalog: DataFrame) -> DataFrame:
    t = F.col("series_title")
    word = rf"(?U)[^{WS_CLASS[1:-1]}]+"
    return catalog.select(
        "series_id", F.char_length(t).cast("int").alias("chars"), _count(t, word).alias("words"),
        (F.locate(":", t) - 1).cast("int").alias("colon_at"), _count(t, ";").alias("semicolons"),
        (t.rlike(r"[\p{Lu}\p{Ll}\p{Lt}]") & ~t.rlike(r"\p{Ll}")).alias("is_upper"),
        t.rlike(r"\p{Nd}").alias("has_digit"), t.rlike(r"[^\x00-\x7F]").alias("has_non_ascii"))


# --- statements for DuckDB ---------------------------------------------------

TITLE_TEXT_STATS_SQL = r"""
SELECT series_id, CAST(length(series_title) AS INTEGER) AS chars,
  CAST(len(regexp_extract_all(series_title,
    '[^\t\n\x0b\x0c\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'))
    AS INTEGER) AS words,
  CAST(instr(series_title, ':') - 1 AS INTEGER) AS colon_at,
  CAST(length(series_title) - length(replace(series_title, ';', '')) AS INTEGER) AS semicolons,
  regexp_matches(series_title, '[\p{Lu}\p{Ll}\p{Lt}]') AND NOT regexp_matches(series_title, '\p{Ll}') AS is_upper,
  regexp_matches(series_title, '\p{Nd}') AS has_digit,
  regexp_matches(series_title, '[^\x00-\x7F]') AS has_non_ascii
FROM series_catalog
"""
