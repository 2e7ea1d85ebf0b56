"""Quantiles over all earlier rows, for every row, without sorting any frame again.

Rows are cut into ranges of their order.  A task holds the values of one range in a
tree of counts over rank codes, where adding a value and finding the one at a given
position both take log n steps.  What came before a range enters as counts per value,
so a long history is spread over several tasks.

The rows of a range can move a quantile only as many places as they are.  So only the
earlier values near the quantiles enter one by one; all others enter as one count for each
stretch of the order of values.  A task holds a multiple of its own rows, however long
the history is.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.operators.ordering import with_ranges
from seriesmill.operators.parts import parts_for

ROWS_PER_RANGE = 100_000


class OrderStatistics:
    """Counts of coded values in a tree, each node holding the sum of a stretch of codes."""

    def __init__(self, codes: int):
        self.sums = [0] * (codes + 1)
        self.top = 1 << codes.bit_length() >> 1
        self.n = 0

    def add(self, code: int, count: int = 1) -> None:
        self.n += count
        code += 1
        while code < len(self.sums):
            self.sums[code] += count
            code += code & -code

    def at(self, position: int) -> int:
        """The code at a position, from 0, in ascending order."""
        code, step = 0, self.top
        while step:
            if code + step < len(self.sums) and self.sums[code + step] <= position:
                code += step
                position -= self.sums[code]
            step >>= 1
        return code


def _quantile(tree: OrderStatistics, values: list[float], q: float) -> float:
    h = q * (tree.n - 1)
    low, high = values[tree.at(math.floor(h))], values[tree.at(math.ceil(h))]
    return low + (high - low) * (h - math.floor(h))


def carried_counts(ranged: DataFrame, qs: list[float], ranges: int) -> DataFrame:
    """What each ``range`` needs to know of the ranges before: ``by``, ``value`` and its number ``n``.

    Numbers are right for values near the quantiles ``qs``; farther values are moved together.
    """
    span = ranged.groupBy("by").agg(F.min("range").alias("first"), F.max("range").alias("last")).where("first < last")
    long = ranged.join(span, "by").groupBy("by", "range", "first", "last", "value").agg(F.sum("n").alias("n"))
    slots = with_ranges(long, ["by", "value"], ranges).withColumnRenamed("_range", "slot")
    # From here on, one row for each range and slot of a group until values are looked up.
    counts = slots.groupBy("by", "slot", "range").agg(F.sum("n").alias("own"), F.min("value").alias("value"))
    every = (slots.groupBy("by", "slot", "first", "last").agg(F.min("value").alias("value"))
             .select("by", "slot", F.explode(F.sequence("first", "last")).alias("range"), F.lit(0).cast("long").alias("own"), "value"))
    cells = counts.unionByName(every).groupBy("by", "slot", "range").agg(F.sum("own").alias("own"), F.min("value").alias("value"))
    in_slot, in_range = Window.partitionBy("by", "slot"), Window.partitionBy("by", "range")
    before = cells.select("by", "slot", "range", "own", F.min("value").over(in_slot).alias("value"), F.coalesce(
        F.sum("own").over(in_slot.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("n"))
    placed = before.select("*", F.sum("n").over(in_range.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)).alias("stop"),
                           F.sum("n").over(in_range).alias("all"), F.sum("own").over(in_range).alias("more")).where("n > 0")
    near = F.lit(False)
    for q in qs:
        near |= ((F.col("stop") >= F.floor(q * (F.col("all") - 1)) - F.col("more"))
                 & (F.col("stop") - F.col("n") <= F.ceil(q * (F.col("all") + F.col("more"))) + 1))
    placed = placed.withColumn("near", near)
    wanted = placed.where("near").select("by", "slot", F.col("range").alias("later"))
    looked_up = (slots.join(wanted, ["by", "slot"]).where("range < later").groupBy("by", F.col("later").alias("range"), "value")
                 .agg(F.sum("n").alias("n")))
    return looked_up.unionByName(placed.where("not near").select("by", "range", "value", "n"))


def expanding_quantiles(df: DataFrame, by: str, order: str, value: str, qs: dict[str, float], count: str = "earlier",
                        ranges: int | None = None) -> DataFrame:
    """``by`` and ``order`` with ``count`` and the quantiles ``qs`` (name to share) of the rows before, once per different pair.

    Rows before have the same ``by`` and a smaller ``order``; without any, quantiles are
    NULL.  Positions between two values are interpolated.  Rows with a NULL in one of
    the three columns are left out.
    """
    rows = (df.select(F.col(by).alias("by"), F.col(order).alias("at"), F.col(value).cast("double").alias("value"))
            .dropna().groupBy("by", "at", "value").agg(F.count("*").alias("n")))
    ranges = ranges or parts_for(df, ROWS_PER_RANGE)
    ranged = with_ranges(rows, ["by", "at"], ranges).withColumnRenamed("_range", "range")
    carried = carried_counts(ranged, list(qs.values()), ranges)
    # The carried counts have no place in the order and come first.
    tagged = ranged.unionByName(carried, allowMissingColumns=True)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("by", "ascending"), ("at", "ascending")])
        at = table.column("at")
        carried_rows = at.is_null().to_numpy(zero_copy_only=False)
        owner = table.column("by").combine_chunks().dictionary_encode().indices.to_numpy()
        moment = at.combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        worth, n = table.column("value").to_numpy(), table.column("n").to_numpy()
        places, results = [], []
        bounds = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1], True])
        for a, b in zip(bounds[:-1], bounds[1:]):
            values, codes = np.unique(worth[a:b], return_inverse=True)
            tree, values, codes, counts = OrderStatistics(len(values)), values.tolist(), codes.tolist(), n[a:b].tolist()
            # Nulls sort last in Arrow; what was carried over is added before all else.
            own = np.flatnonzero(~carried_rows[a:b])
            for i in np.flatnonzero(carried_rows[a:b]).tolist():
                tree.add(codes[i], counts[i])
            steps = np.flatnonzero(np.r_[True, moment[a:b][own][1:] != moment[a:b][own][:-1], True])
            for first, last in zip(steps[:-1], steps[1:]):
                places.append(a + own[first])
                results.append((tree.n, *(_quantile(tree, values, q) if tree.n else None for q in qs.values())))
                for i in own[first:last].tolist():
                    tree.add(codes[i], counts[i])
        out = table.select(["by", "at"]).take(pa.array(places, pa.int64()))
        for i, name in enumerate([count, *qs]):
            out = out.append_column(name, pa.array([r[i] for r in results], pa.float64() if i else pa.int64()))
        return out

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    schema = f"by {kinds['by']}, at {kinds['at']}, {count} long, " + ", ".join(f"{q} double" for q in qs)
    return tagged.groupBy("range").applyInArrow(run, schema).withColumnsRenamed({"by": by, "at": order})
