"""The product of two sparse matrices stored as tables, one row per entry."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Entries of either matrix that meet in one group; two such blocks have at most 4 million products.
BLOCK_ENTRIES = 2048


def _splits(side: DataFrame, bucket: Column, name: str, block_entries: int) -> DataFrame:
    """For each bucket of inner keys, into how many parts its entries go."""
    return side.groupBy(bucket.alias("bucket")).agg(F.ceil(F.count("*") / block_entries).cast("int").alias(name))


def _multiply(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    met = left[["row", "inner", "value"]].merge(right[["inner", "column", "value"]], on="inner")
    met["value"] = met["value_x"] * met["value_y"]
    return met.groupby(["row", "column"], as_index=False, sort=False)["value"].sum().astype({"row": object, "column": object})


def matrix_product(left: DataFrame, right: DataFrame, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """``row``, ``column`` and ``value`` of ``left`` (row, inner, value) times ``right`` (inner, column, value).

    Entries are dealt to blocks by their inner key.  An inner key with many entries is
    split by row and by column, so no group outgrows its bound, and products are added
    up within a block before they are shuffled.  Entries given twice add up; rows with
    a NULL count as absent, and so does a pair without a common inner key.
    """
    left, right = left.select("row", "inner", "value").dropna(), right.select("inner", "column", "value").dropna()
    buckets = max(left.count(), right.count()) // block_entries + 1
    bucket = F.pmod(F.xxhash64("inner"), F.lit(buckets))
    # One row per block of entries.
    splits = _splits(left, bucket, "n_left", block_entries).join(_splits(right, bucket, "n_right", block_entries), "bucket")

    def dealt(side: DataFrame, key: str, own: str, other: str) -> DataFrame:
        place = F.pmod(F.xxhash64(key, F.lit(7)), F.col(f"n_{own}")).cast("int").alias(own)
        copies = F.explode(F.sequence(F.lit(0), F.col(f"n_{other}") - 1)).alias(other)
        placed = side.withColumn("bucket", bucket).join(splits, "bucket").select("*", place).select("*", copies)
        # Columns of their own, since both sides may stem from one table.
        return placed.select(*[F.col(c).alias(c) for c in placed.columns])

    keys = ["bucket", "left", "right"]
    parts = dealt(left, "row", "left", "right").groupBy(*keys).cogroup(dealt(right, "column", "right", "left").groupBy(*keys))
    kinds = {"row": left.schema["row"].dataType, "column": right.schema["column"].dataType}
    schema = ", ".join(f"`{name}` {kind.simpleString()}" for name, kind in kinds.items()) + ", value double"
    return parts.applyInPandas(_multiply, schema).groupBy("row", "column").agg(F.sum("value").alias("value"))
