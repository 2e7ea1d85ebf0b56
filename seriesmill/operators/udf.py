"""User-supplied Python functions applied per cell, per row, per group or per frame.

Each form uses the Arrow-batched path Spark offers for it, never a row-at-a-time
UDF: a scalar pandas UDF for cells, ``mapInPandas`` for rows, ``applyInPandas``
for whole groups (one group per call, so groups must fit a task) and a
grouped-aggregate pandas UDF evaluated over a bounded window frame.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DataType, StructType


def apply_cells(df: DataFrame, column: str, fn: Callable[[pd.Series], pd.Series], return_type: DataType,
                name: str) -> DataFrame:
    """New column ``name`` = fn applied to batches of ``column`` values."""
    udf = pandas_udf(fn, return_type)
    return df.withColumn(name, udf(column))


def apply_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType) -> DataFrame:
    """fn maps a batch of rows (a pandas frame) to a frame with ``schema``."""
    def run(batches):
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def apply_groups(df: DataFrame, by: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                 schema: StructType) -> DataFrame:
    """fn maps all rows of one group to a frame with ``schema``."""
    return df.groupBy(*by).applyInPandas(fn, schema)


def frame_function(fn: Callable[[pd.Series], float], return_type: DataType):
    """Wrap fn (Series of a frame's values -> scalar) as a function usable with ``.over(window)``."""
    return pandas_udf(fn, return_type)


def apply_frames(value: Column, fn, by: list[str], order: str, preceding: int) -> Column:
    """fn over the trailing frame of ``preceding`` rows plus the current row, per group."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-preceding, 0)
    return fn(value).over(w)
