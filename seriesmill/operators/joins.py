"""Join operators Spark has no single built-in for: as-of and interval joins.

With a tolerance, an as-of join becomes an equi-join on buckets of the key: each
right row lands in bucket ``floor(key / tolerance)`` and each left row looks in
its own bucket and the neighbour on the searched side.  The candidate set per
left row is bounded by the right rows of two buckets, the join is a normal
shuffle (or broadcast) equi-join, and the best match is picked by a partial
aggregate per left key.  No cross join and no single-partition window is used.

Without a tolerance the sides are united and cut into ranges of the sort order
(as in ``operators.ordering``); a window carries the nearest right row
within each range, and a window over one row per (by, range) carries it across
ranges, so no ``by`` group has to fit in one task.

Interval (point-in-range) joins use buckets too, nested by powers of two, so that an
interval of any length is filed in one or two of them; the containment predicate is
checked on the few candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.operators.ordering import with_ranges
from seriesmill.session import checkpoint_root, work_dir


def asof_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str, left_keys: list[str],
              tolerance: float | None = None, direction: str = "backward", by: list[str] | None = None,
              allow_exact: bool = True, ranges: int | None = None) -> DataFrame:
    """Attach to every left row the right row nearest in ``right_on`` on the chosen side.

    ``left_keys`` must identify left rows uniquely; ``by`` columns must match exactly.
    Right columns other than ``by`` are added to the output (NULL without a match).
    Nearest ties go to the earlier (backward) match.  The tolerance is inclusive.
    """
    by = list(by or [])
    if direction not in ("backward", "forward", "nearest"):
        raise ValueError(f"unknown direction {direction!r}")
    payload = [c for c in right.columns if c not in by]
    if tolerance is None:
        return _asof_by_window(left, right, left_on, right_on, payload, direction, by, allow_exact, ranges)

    tol = float(tolerance)
    offsets = {"backward": [0, -1], "forward": [0, 1], "nearest": [-1, 0, 1]}[direction]
    lb = F.floor(F.col(left_on) / tol)
    cand = left.select(*left_keys, *[c for c in by if c not in left_keys], F.col(left_on).alias("_lkey"),
                       F.explode(F.array(*[lb + o for o in offsets])).alias("_bucket"))
    rb = right.select(*by, *payload, F.floor(F.col(right_on) / tol).alias("_bucket"),
                      F.col(right_on).alias("_rkey"))
    pairs = cand.join(rb, [*by, "_bucket"])
    diff = F.col("_lkey") - F.col("_rkey")
    if direction == "backward":
        ok = (diff > 0) | (diff == 0) if allow_exact else diff > 0
        ok = ok & (diff <= tol)
        rank = F.struct(F.col("_rkey").alias("_k"), *payload)
        pick = F.max(rank)
    elif direction == "forward":
        ok = ((diff < 0) | (diff == 0) if allow_exact else diff < 0) & (-diff <= tol)
        rank = F.struct(F.col("_rkey").alias("_k"), *payload)
        pick = F.min(rank)
    else:
        ok = F.abs(diff) <= tol if allow_exact else (F.abs(diff) <= tol) & (diff != 0)
        rank = F.struct(F.abs(diff).alias("_d"), F.col("_rkey").alias("_k"), *payload)
        pick = F.min(rank)
    best = pairs.where(ok).groupBy(*left_keys).agg(pick.alias("_best"))
    out = left.join(best, left_keys, "left")
    return out.select(*left.columns, *[F.col(f"_best.{c}").alias(c) for c in payload])


def _asof_by_window(left, right, left_on, right_on, payload, direction, by, allow_exact, ranges):
    if direction not in ("backward", "forward"):
        raise ValueError("nearest needs a tolerance")
    tagged_l = left.select("*", F.col(left_on).alias("_key"), F.lit(1).alias("_side"))
    tagged_r = (right.where(F.col(right_on).isNotNull())
                .select(*by, F.col(right_on).alias("_key"), F.struct(*payload).alias("_r"), F.lit(0).alias("_side")))
    u = tagged_l.unionByName(tagged_r, allowMissingColumns=True)
    # Sort position among equal keys: with exact matches allowed the right row comes
    # first when searching backward and last when searching forward.
    so = F.col("_side") if allow_exact else -F.col("_side")
    u = u.withColumn("_so", so if direction == "backward" else -so)
    # The united rows are cut into ranges of the (by, key) order, so a heavy ``by`` value
    # or an empty ``by`` spreads over many tasks.  Each range finds its own nearest right
    # row; the nearest one from earlier (or later) ranges comes from a window over one
    # row per (by, range).
    u = with_ranges(u, [*by, "_key", "_so"], ranges)
    within = Window.partitionBy("_range", *by).orderBy("_key", "_so")
    across = Window.partitionBy(*by).orderBy("_range")
    is_right = F.col("_side") == 0
    order_key = F.when(is_right, F.struct("_key", "_so"))
    if direction == "backward":
        local = F.last("_r", True).over(within.rowsBetween(Window.unboundedPreceding, -1))
        edge = F.max_by(F.when(is_right, F.col("_r")), order_key)
        carry = F.last("_edge", True).over(across.rowsBetween(Window.unboundedPreceding, -1))
    else:
        local = F.first("_r", True).over(within.rowsBetween(1, Window.unboundedFollowing))
        edge = F.min_by(F.when(is_right, F.col("_r")), order_key)
        carry = F.first("_edge", True).over(across.rowsBetween(1, Window.unboundedFollowing))
    carries = (u.groupBy(*by, "_range").agg(edge.alias("_edge"))
               .select(*by, "_range", carry.alias("_carry")))
    res = (u.withColumn("_local", local).where(F.col("_side") == 1)
           .join(carries, [*by, "_range"], "left")
           # As in an equi-join, a NULL key or ``by`` value matches nothing.
           .withColumn("_m", F.when(F.col("_key").isNotNull() & _all_set(by), F.coalesce("_local", "_carry"))))
    return res.select(*left.columns, *[F.col(f"_m.{c}").alias(c) for c in payload])


def _all_set(cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def interval_join(points: DataFrame, intervals: DataFrame, point: str, start: str, end: str,
                  bucket_width: float, by: list[str] | None = None, closed: str = "both",
                  how: str = "inner") -> DataFrame:
    """Pair each point with every interval of the same ``by`` key that contains it.

    Buckets are nested: ``bucket_width`` is the finest, and each level's are twice as wide
    as those below.  An interval is filed at the level where it touches at most two
    buckets, however long it is, and a point looks in its bucket of every level in use.
    ``closed`` is 'both', 'left', 'right' or 'neither'; ``how`` is 'inner' or 'left'
    (points without an interval kept).
    """
    by = list(by or [])
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")

    def finest(c: str):
        # Whole numbers stay exact, such as microseconds.
        whole = F.lit(int(bucket_width) if float(bucket_width).is_integer() else float(bucket_width))
        return F.floor(F.col(f"`{c}`") / whole).cast("long")

    span = finest(end) - finest(start)
    level = F.when(span <= 0, 0).otherwise(F.ceil(F.log2(span + 1.0))).cast("int")
    # Written once, for the levels in use and for the join; its size is then known, and a small side is broadcast.
    path = f"{work_dir(points.sparkSession, 'intervals')}/by-level"
    leveled = intervals.where(finest(start) <= finest(end)).withColumn("_level", level)
    leveled.write.parquet(path)
    leveled = points.sparkSession.read.schema(leveled.schema).parquet(path)

    def bucket(c: str):
        return F.expr(f"shiftright(`{c}`, `_level`)")

    filed = (leveled.withColumns({"_b0": finest(start), "_b1": finest(end)})
             .withColumn("_bucket", F.explode(F.sequence(bucket("_b0"), bucket("_b1")))).drop("_b0", "_b1"))
    # One small number per level: at most 64, whatever the intervals are.
    levels = sorted(r[0] for r in leveled.select("_level").distinct().collect())
    if how == "left":
        checkpoint_root(points.sparkSession)
        points = points.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    keyed = (points.withColumn("_b0", finest(point)).withColumn("_level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
             .withColumn("_bucket", bucket("_b0")).drop("_b0"))
    p, s = keyed.alias("_p"), filed.alias("_s")

    def pc(c):
        return F.col(f"_p.`{c}`")

    def sc(c):
        return F.col(f"_s.`{c}`")

    lo_ok = pc(point) >= sc(start) if closed in ("both", "left") else pc(point) > sc(start)
    hi_ok = pc(point) <= sc(end) if closed in ("both", "right") else pc(point) < sc(end)
    # A point and an interval share at most one bucket, so no pair comes twice.
    pairs = p.join(s, [pc(c) == sc(c) for c in [*by, "_level", "_bucket"]] + [lo_ok, hi_ok])
    own = [*by, *[c for c in points.columns if c not in by and c != "_id"]]
    more = [c for c in intervals.columns if c not in by]
    if how == "inner":
        return pairs.select(*[pc(c) for c in own], *[sc(c) for c in more])
    found = pairs.select(pc("_id"), F.struct(*[sc(c) for c in more]).alias("_found"))
    return points.join(found, "_id", "left").select(*own, *[F.col("_found").getField(c).alias(c) for c in more])
