"""User functions over the quarterly series, one of each kind.

The defaults are small analyst helpers: the log level of each value (per cell),
the value's deviation from the row's quarter count weighting (per row), the
deviation from the series median (per series group) and the trailing
four-quarter range (per rolling frame).  Callers pass their own functions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from seriesmill.operators.udf import apply_cells, apply_frames, apply_groups, apply_rows, frame_function


def log_level(values: pd.Series) -> pd.Series:
    return np.log(values.where(values > 0))


def weighted_by_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.assign(row_out=pdf["value"] * pdf["rows"] / (pdf["rows"] + 1.0))


def from_series_median(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.assign(group_out=pdf["value"] - pdf["value"].median())


def frame_range(values: pd.Series) -> float:
    return float(values.max() - values.min())


def custom_series_function(qs: DataFrame, cell_fn=log_level, row_fn=weighted_by_rows,
                           group_fn=from_series_median, frame_fn=frame_range, frame_rows: int = 4) -> DataFrame:
    base = qs.select("series_id", "t", "rows", "value")
    cells = apply_cells(base, "value", cell_fn, DoubleType(), "cell_out")
    rows = apply_rows(cells, row_fn, StructType(cells.schema.fields + [StructField("row_out", DoubleType())]))
    groups = apply_groups(rows, ["series_id"], group_fn,
                          StructType(rows.schema.fields + [StructField("group_out", DoubleType())]))
    frame = apply_frames(F.col("value"), frame_function(frame_fn, DoubleType()), ["series_id"], "t", frame_rows - 1)
    return groups.withColumn("frame_out", frame).select("series_id", "t", "value", "cell_out", "row_out",
                                                        "group_out", "frame_out")
