"""Kendall's rank correlation of any number of points, in n log n steps.

The coefficient needs the number of discordant pairs of points, those that the two
columns order oppositely.  Within one task they are counted while sorted runs are
merged.  A large group is cut into ranges of either column.  A pair of points shares a
range of the first column, or else one of the second, or neither, and each of the
three kinds is counted by itself; the last needs only the number of points in every
pair of ranges.  No group has to fit in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from seriesmill.operators.ordering import with_ranges


def discordant_pairs(first: np.ndarray, second: np.ndarray, weight: np.ndarray) -> int:
    """How many pairs of points ``first`` and ``second`` order oppositely; each point stands ``weight`` times.

    Pairs that are tied in either column do not count.
    """
    order = np.lexsort((second, first))
    values, code = np.unique(second, return_inverse=True)
    code, weight = code[order].astype(np.int64), weight[order].astype(np.int64)
    n, kinds, total, size = len(code), len(values), 0, 1
    at = np.arange(n)
    while size < n:
        # Runs of ``size`` points are in order; each right one is merged with the left one beside it.
        pair, right = at // (2 * size), at // size % 2 == 1
        key = pair * kinds + code
        left, upto = key[~right], np.r_[0, np.cumsum(weight[~right])]
        ends = np.searchsorted(left, (pair[right] + 1) * kinds)
        greater = upto[ends] - upto[np.searchsorted(left, key[right], side="right")]
        total += int(greater @ weight[right])
        merged = np.argsort(key, kind="stable")
        code, weight, size = code[merged], weight[merged], 2 * size
    return total


def kendall_tau(df: DataFrame, by: list[str], x: str, y: str, ranges: int | None = None) -> DataFrame:
    """``by``, ``n`` and ``tau`` (tau-b, which allows for ties) for every group.

    Points with a NULL or NaN in either column are left out; tau is NULL where all
    points are tied in one of them.
    """
    a, b = F.col(x), F.col(y)
    sound = a.isNotNull() & b.isNotNull() & ~F.isnan(a.cast("double")) & ~F.isnan(b.cast("double"))
    points = df.where(sound).groupBy(*by, a.alias("_x"), b.alias("_y")).agg(F.count("*").alias("_w"))
    points = with_ranges(points, [*by, "_x"], ranges).withColumnRenamed("_range", "_xr")
    points = with_ranges(points, [*by, "_y"], ranges).withColumnRenamed("_range", "_yr")
    schema = StructType([*(df.schema[c] for c in by), StructField("_d", LongType())])

    def counted(rows: DataFrame, groups: list[str], first: str, second: str) -> DataFrame:
        def run(table: pa.Table) -> pa.Table:
            pairs = discordant_pairs(*(table.column(c).to_numpy() for c in (first, second, "_w")))
            return table.slice(0, 1).select(by).append_column("_d", pa.array([pairs], pa.int64()))
        return rows.groupBy(*by, *groups).applyInArrow(run, schema)

    cells = points.groupBy(*by, "_xr", "_yr").agg(F.sum("_w").alias("_w"))
    found = (counted(points, ["_xr"], "_x", "_y").unionByName(counted(points, ["_yr"], "_xr", "_y"))
             .unionByName(counted(cells, [], "_xr", "_yr")).select(*by, F.col("_d").cast("double").alias("_d")))

    def pairs(n):
        return n.cast("double") * (n - 1) / 2

    def tied(c: str, *columns: str) -> DataFrame:
        sums = points.groupBy(*by, *columns).agg(F.sum("_w").alias("_w"))
        return sums.groupBy(*by).agg(F.sum(pairs(F.col("_w"))).alias(c), F.sum("_w").alias("_n"))

    zero = F.lit(0.0)
    parts = (found.select(*by, "_d", *[zero.alias(c) for c in ("_a", "_b", "_t")], F.lit(0).cast("long").alias("_n"))
             .unionByName(tied("_a", "_x").drop("_n"), allowMissingColumns=True)
             .unionByName(tied("_b", "_y").drop("_n"), allowMissingColumns=True)
             .unionByName(tied("_t", "_x", "_y"), allowMissingColumns=True))
    sums = parts.groupBy(*by).agg(F.sum("_n").alias("n"), *[F.sum(c).alias(c) for c in ("_d", "_a", "_b", "_t")])
    total = pairs(F.col("n"))
    spread = (total - F.col("_a")) * (total - F.col("_b"))
    # Pairs are concordant, discordant or tied; those tied in both columns are in both counts of ties.
    excess = total - F.col("_a") - F.col("_b") + F.col("_t") - 2 * F.col("_d")
    return sums.select(*by, "n", F.when(spread > 0, excess / F.sqrt(spread)).alias("tau"))
