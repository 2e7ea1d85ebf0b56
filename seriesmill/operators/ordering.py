"""Order statistics and running totals over a whole table without gathering it in one task.

Spark's exact ``percentile`` aggregate, an un-partitioned window, and a window
partitioned by a heavy key all put a large share of the rows into a single
task.  The helpers here instead

1. range-partition the rows by the sort order (a heavy partition value is split
   over several ranges like any other stretch of the order) and write the range
   number down with each row,
2. total the weights per (range, partition) — one small row each — and turn
   them into offsets with a window over those totals (at most one row per
   range for each partition value), joined back on the cluster, and
3. run the remaining running sum inside each range with a window partitioned by
   range.

The number of ranges is the session's number of shuffle partitions, so it grows
with the cluster like that of any other shuffle.  The range numbers are read back
from the checkpoint, so a re-executed task sees the same ones.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.session import checkpoint_root


def with_ranges(df: DataFrame, keys: list[str], ranges: int | None = None) -> DataFrame:
    """Checkpoint ``df`` with ``_range``: the place of the row's stretch in the order of ``keys`` (NULLs first).

    Rows with equal keys share a range.  ``ranges`` defaults to the session's shuffle partitions.
    """
    checkpoint_root(df.sparkSession)
    parts = df.repartitionByRange(ranges, *keys) if ranges else df.repartitionByRange(*keys)
    return parts.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)


def _join_carry(ranged: DataFrame, carries: DataFrame, partition: list[str], cols: list[str]) -> DataFrame:
    """Attach the per-(partition, range) ``cols`` to every row, matching partition values NULL-safely."""
    b, c = ranged.alias("_b"), carries.alias("_c")
    cond = [F.col("_b._range") == F.col("_c._range")] + [F.col(f"_b.`{p}`").eqNullSafe(F.col(f"_c.`{p}`"))
                                                           for p in partition]
    return b.join(c, cond).select("_b.*", *[F.col(f"_c.`{x}`") for x in cols])


def cumulative_weights(df: DataFrame, order: str | list[str], weights: str | list[str],
                       partition: list[str] | None = None, out_prefix: str = "_cum_",
                       ranges: int | None = None) -> DataFrame:
    """Add ``<out_prefix><weight>``: running totals of each weight column in ``order`` within ``partition``.

    The order columns should identify rows uniquely within a partition (NULLs sort
    first; a NULL partition value is a partition of its own); ties in ``order`` are
    summed in an arbitrary order.
    """
    order = [order] if isinstance(order, str) else list(order)
    weights = [weights] if isinstance(weights, str) else list(weights)
    partition = list(partition or [])
    ranged = with_ranges(df, partition + order, ranges)
    totals = ranged.groupBy(*partition, "_range").agg(*[F.sum(w).alias(w) for w in weights])
    before = Window.partitionBy(*partition).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*partition, "_range", *[F.coalesce(F.sum(w).over(before), F.lit(0)).alias(f"_off_{w}")
                                                     for w in weights])
    joined = _join_carry(ranged, offsets, partition, [f"_off_{w}" for w in weights])
    w = Window.partitionBy("_range", *partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = joined
    for c in weights:
        out = out.withColumn(f"{out_prefix}{c}", F.col(f"_off_{c}") + F.sum(c).over(w))
    return out.drop("_range", *[f"_off_{c}" for c in weights])


def prior_max(df: DataFrame, order: str | list[str], col: str, partition: list[str] | None = None,
              out: str = "_prior_max", ranges: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``col`` over the rows before each row in ``order`` within ``partition``.

    NULL for the first row of a partition.  Same scheme as ``cumulative_weights``:
    a window inside each range of the sort order, and the maxima of earlier ranges
    from a window over one row per (partition value, range).  The order columns
    should identify rows uniquely within a partition.
    """
    order = [order] if isinstance(order, str) else list(order)
    partition = list(partition or [])
    ranged = with_ranges(df, partition + order, ranges)
    before = Window.partitionBy(*partition).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carries = (ranged.groupBy(*partition, "_range").agg(F.max(col).alias("_top"))
               .select(*partition, "_range", F.max("_top").over(before).alias("_carry")))
    w = Window.partitionBy("_range", *partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = _join_carry(ranged, carries, partition, ["_carry"])
    # greatest() skips NULLs, so an empty side leaves the other one.
    return (joined.withColumn(out, F.greatest(F.max(col).over(w), F.col("_carry")))
            .drop("_range", "_carry"))


def sorted_codes(df: DataFrame, col: str, code: str = "code", ranges: int | None = None) -> DataFrame:
    """Dense 0-based codes of the distinct non-NULL values of ``col`` in ascending order."""
    distinct = df.where(F.col(col).isNotNull()).select(col).distinct().withColumn("_one", F.lit(1).cast("long"))
    return (cumulative_weights(distinct, col, "_one", ranges=ranges)
            .select(col, (F.col("_cum__one") - 1).cast("long").alias(code)))


def exact_quantiles(df: DataFrame, col: str, qs: list[float],
                    ranges: int | None = None) -> dict[float, float | None]:
    """Quantiles with linear interpolation at position q (n - 1) of the sorted non-NULL values.

    Returns a small dict (one entry per requested q) computed on the cluster.
    """
    pairs = (df.where(F.col(col).isNotNull() & ~F.isnan(F.col(col).cast("double")))
             .groupBy(col).agg(F.count("*").alias("_w")))
    cum = (cumulative_weights(pairs, col, "_w", ranges=ranges).withColumnRenamed("_cum__w", "_cum_end")
           .withColumn("_cum_start", F.col("_cum_end") - F.col("_w")))
    n_row = cum.agg(F.max("_cum_end")).first()[0]
    if not n_row:
        return {q: None for q in qs}
    positions = set()
    for q in qs:
        h = q * (n_row - 1)
        positions.update({math.floor(h), math.ceil(h)})
    cond = F.lit(False)
    for p in positions:
        cond = cond | ((F.col("_cum_start") <= p) & (F.col("_cum_end") > p))
    found = cum.where(cond).select(col, "_cum_start", "_cum_end").collect()

    def at(p):
        for v, start, end in found:
            if start <= p < end:
                return float(v)
        return None

    out = {}
    for q in qs:
        h = q * (n_row - 1)
        lo, hi = at(math.floor(h)), at(math.ceil(h))
        out[q] = lo + (hi - lo) * (h - math.floor(h))
    return out


# Values for a position between two neighbours a and b of a sorted group, f of the way from a; q is the share asked for.
INTERPOLATIONS = {
    "linear": lambda a, b, f, q: a + (b - a) * f,
    "lower": lambda a, b, f, q: a,
    "higher": lambda a, b, f, q: b,
    "midpoint": lambda a, b, f, q: F.when(f == 0, a).otherwise((a + b) / 2),
    "nearest": lambda a, b, f, q: F.when((f > 0.5) | ((f == 0.5) & (q > 0.5)), b).otherwise(a),
}


def group_quantiles(df: DataFrame, by: list[str], col: str, percents: list[int], rules: list[str] | None = None,
                    ranges: int | None = None) -> DataFrame:
    """``by``, ``pct``, ``n`` and one column per interpolation rule: exact quantiles of every group.

    Equal values are counted first, and a group of any size is split over ranges.  NULL
    and NaN are left out.
    """
    rules = rules or list(INTERPOLATIONS)
    pairs = (df.where(F.col(col).isNotNull() & ~F.isnan(F.col(col).cast("double")))
             .groupBy(*by, F.col(col).alias("_v")).agg(F.count("*").alias("_w")))
    upto = cumulative_weights(pairs, "_v", "_w", by, ranges=ranges)
    sizes = upto.groupBy(*by).agg(F.max("_cum__w").alias("n"))
    held, size = upto.alias("_u"), sizes.alias("_s")
    same = [F.col(f"_u.`{c}`").eqNullSafe(F.col(f"_s.`{c}`")) for c in by]
    # Whole numbers keep positions exact: h = pct (n - 1) / 100.
    h = F.col("p") * (F.col("n") - 1)
    low, high = F.expr("(p * (n - 1)) div 100"), F.ceil(h / 100)
    start = F.col("_cum__w") - F.col("_w")

    def covers(place):
        return (start <= place) & (place < F.col("_cum__w"))

    # Each value answers for the positions it covers; most cover none and go no further.
    asked = (held.join(size, same).select("_u.*", "n", F.explode(F.array(*map(F.lit, percents))).alias("p"))
             .where(covers(low) | covers(high)))
    ends = asked.groupBy(*by, F.col("p").alias("pct"), "n").agg(F.max(F.when(covers(low), F.col("_v"))).alias("_a"),
                                                               F.max(F.when(covers(high), F.col("_v"))).alias("_b"))
    f = F.pmod(F.col("pct") * (F.col("n") - 1), F.lit(100)) / 100
    return ends.select(*by, "pct", "n", *[INTERPOLATIONS[r](F.col("_a"), F.col("_b"), f, F.col("pct") / 100).alias(r) for r in rules])


def trailing_sums(df: DataFrame, partition: list[str], order: str, weights: list[str], width,
                  ranges: int | None = None) -> DataFrame:
    """``weights`` and their sums over the trailing frame (order - width, order] within ``partition``.

    Computed as differences of running totals: each row also enters as a probe at
    ``order - width`` (sorting after real rows with an equal key, so the frame
    start stays exclusive), one running-total pass serves both, and a row's two
    totals meet in one aggregate.  No sliding frame is re-aggregated and no
    partition value has to fit in one task.  ``df`` must be unique on
    (partition, order).
    """
    real = df.select(*partition, order, *weights, F.lit(0).alias("_probe"), F.col(order).alias("_origin"))
    probes = df.select(*partition, (F.col(order) - F.lit(width)).alias(order),
                       *[F.lit(0).cast(df.schema[w].dataType).alias(w) for w in weights],
                       F.lit(1).alias("_probe"), F.col(order).alias("_origin"))
    cum = cumulative_weights(real.unionByName(probes), [order, "_probe"], weights, partition, ranges=ranges)
    is_row = F.col("_probe") == 0
    sums = [F.sum(w).alias(w) for w in weights]  # a probe weighs nothing
    trailing = [F.sum(F.when(is_row, F.col(f"_cum_{w}")).otherwise(-F.col(f"_cum_{w}"))).alias(f"{w}_trailing")
                for w in weights]
    return cum.groupBy(*partition, "_origin").agg(*sums, *trailing).withColumnRenamed("_origin", order)
