"""Whether two tables hold the same rows, in any order, and which rows differ.

Both tables are summed into slots by a hash of the whole row.  A slot's sums do not
depend on the order of the rows, and where they agree so do the rows.  Only rows of
slots that differ are shuffled and compared in full; for equal tables that is none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.operators.parts import parts_for

SLOTS = 1 << 16


def table_differences(left: DataFrame, right: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Each different row that the tables hold in different numbers, with ``left_count`` and ``right_count``.

    Columns are matched by name.  NULL equals NULL, and text is compared as stored.
    """
    if sorted(left.columns) != sorted(right.columns):
        raise ValueError("the tables have different columns")
    # xxhash64 skips NULLs; the flags tell ('a', NULL) from (NULL, 'a').
    parts = [p for c in left.columns for p in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    both = (left.withColumn("_side", F.lit(1)).unionByName(right.withColumn("_side", F.lit(-1)))
            .withColumns({"_slot": F.pmod(F.xxhash64(F.lit(1), *parts), F.lit(slots)), "_hash": F.xxhash64(*parts)}))
    sums = both.groupBy("_slot").agg(F.sum("_side").alias("n"), F.sum(F.col("_hash").cast("decimal(20,0)") * F.col("_side")).alias("h"))
    # At most one small number per slot.
    differing = F.broadcast(sums.where("n != 0 or h != 0").select("_slot"))
    parts = parts_for(left) + parts_for(right)
    return (both.join(differing, "_slot", "left_semi").repartition(parts, "_hash").groupBy("_hash", *[F.col(f"`{c}`") for c in left.columns])
            .agg(F.count_if(F.col("_side") == 1).alias("left_count"), F.count_if(F.col("_side") == -1).alias("right_count"))
            .where("left_count != right_count").drop("_hash"))
