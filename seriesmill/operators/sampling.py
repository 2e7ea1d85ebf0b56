"""Samples of an exact size, with or without weights, in one pass.

Every row gets a priority that depends only on the seed and its key: an exponential
waiting time at a rate equal to its weight.  The rows with the shortest times, in
order, are distributed like draws one after another without replacement, each with a
probability in proportion to the weights left.  Each task only keeps its best ``size``
rows, and a task that runs again gives the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def uniform(seed: int, *keys: str) -> Column:
    """A number strictly between 0 and 1 that depends on the seed and the keys alone."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11)
    return (bits + 0.5) / float(1 << 53)


def weighted_sample(df: DataFrame, size: int, keys: list[str], weight: str | None = None, seed: int = 0) -> DataFrame:
    """Exactly ``size`` rows, or all if there are fewer, with ``draw`` = 1, 2, ... in drawing order.

    ``keys`` must tell rows apart.  Without ``weight``, all rows are equally likely; rows
    whose weight is NULL, not a number, or not above 0 are never drawn.
    """
    rate = F.col(weight).cast("double") if weight else F.lit(1.0)
    timed = (df.where((rate > 0) & ~F.isnan(rate)) if weight else df).withColumn("_time", -F.log(uniform(seed, *keys)) / rate)
    drawn = timed.orderBy("_time", *keys).limit(size)
    # At most ``size`` rows are numbered.
    return (drawn.withColumn("draw", F.row_number().over(Window.orderBy("_time", *keys)))
            .select("draw", *df.columns))
