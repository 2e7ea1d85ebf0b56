"""Rows dealt to as many tasks as their number asks for."""

from __future__ import annotations

from pyspark.sql import DataFrame

# An aggregate with a group for nearly every row holds all rows of its task in memory.
ROWS_PER_PART = 500_000


def parts_for(df: DataFrame, rows_per_part: int = ROWS_PER_PART) -> int:
    """Into how many parts to deal ``df``; small tables still give every core one."""
    return max(df.sparkSession.sparkContext.defaultParallelism, df.count() // rows_per_part + 1)
