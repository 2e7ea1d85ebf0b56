"""Which sectors, and which quarters, moved alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.operators.products import matrix_product
from seriesmill.plans.observations import QUARTERLY_SERIES_SQL, TIE_DECIMALS
from seriesmill.plans.profiles import SERIES_ID_PATTERN
from seriesmill.session import checkpoint_root

PEERS = 5
MIN_QUARTERS = 12
# Series of a statistic that are compared with as many others at a time, and how many of them in one matrix product.
BLOCK_SERIES = 4096
PRODUCT_SERIES = 512
# Correlations from products of matrices are at least this close to the exact ones.
PRODUCT_ERROR = 1e-5
PEERS_SCHEMA = "series_id string, peer_id string, quarters bigint, corr double"


class _Grid:
    """Values of many series on common quarters, and the standardised ones as matrices to be multiplied."""

    def __init__(self, rows: pa.Table, quarters: np.ndarray):
        points = rows.column("points").combine_chunks()
        owner = np.repeat(np.arange(len(points)), points.value_lengths().to_numpy())
        t, value, rounded = (points.flatten().field(c).to_numpy() for c in ("t", "value", "rounded"))
        self.ids = rows.column("series_id").to_numpy()
        self.values, self.rounded = np.full((2, len(points), len(quarters)), np.nan)
        at = owner, np.searchsorted(quarters, t)
        self.values[at], self.rounded[at] = value, rounded
        held = ~np.isnan(self.values)
        count = held.sum(axis=1, keepdims=True)
        above = np.where(held, self.values - np.where(held, self.values, 0).sum(axis=1, keepdims=True) / count, 0)
        spread = np.sqrt((above * above).sum(axis=1, keepdims=True) / count)
        self.held, self.scaled = held.astype(float), above / spread
        self.squares = self.scaled**2
        # With less variation than this, a product is not close enough, or the values may be equal once rounded.
        self.least = np.maximum(1e-7, 1e-9 / spread**2)


def _likely_pairs(a: _Grid, rows: slice, b: _Grid, start: int, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs of ``rows`` of a with b from ``start`` that may be among the best of either; ``cut`` of b rises."""
    held, scaled, squares = a.held[rows], a.scaled[rows], a.squares[rows]
    other_held = b.held[start:].T
    with np.errstate(all="ignore"):
        n = held @ other_held
        x, y = scaled @ other_held, held @ b.scaled[start:].T
        xx = squares @ other_held - x * x / n
        yy = held @ b.squares[start:].T - y * y / n
        corr = (scaled @ b.scaled[start:].T - x * y / n) / np.sqrt(xx * yy)
        enough = n > MIN_QUARTERS - 0.5
        if a is b:
            enough &= np.arange(start, len(b.ids)) > np.arange(rows.start, rows.start + len(held))[:, None]
        unsure = enough & ~((xx > a.least[rows]) & (yy > b.least[start:].T) & np.isfinite(corr))
    corr[~enough | unsure] = -np.inf
    own = np.full((len(held), 1), -np.inf)
    if corr.shape[1] >= PEERS:
        own = np.partition(corr, -PEERS, axis=1)[:, -PEERS, None]
    if len(held) >= PEERS:
        cut[start:] = np.maximum(cut[start:], np.partition(corr, -PEERS, axis=0)[-PEERS])
    likely = (corr >= own - 2 * PRODUCT_ERROR) | (corr >= cut[start:] - 2 * PRODUCT_ERROR)
    i, j = np.nonzero(enough & likely | unsure)
    return i + rows.start, j + start


def _correlations(a: _Grid, i: np.ndarray, b: _Grid, j: np.ndarray) -> pd.DataFrame:
    """Correlations of the series i of a with the series j of b, over the quarters that both have."""
    both = ~np.isnan(a.values[i]) & ~np.isnan(b.values[j])
    n = both.sum(axis=1)
    varies = np.ones(len(n), bool)
    for r in (a.rounded[i], b.rounded[j]):
        varies &= np.where(both, r, -np.inf).max(axis=1, initial=-np.inf) > np.where(both, r, np.inf).min(axis=1, initial=np.inf)
    i, j, both, n = i[varies], j[varies], both[varies], n[varies]
    x, y = np.where(both, a.values[i], 0), np.where(both, b.values[j], 0)
    dx = np.where(both, x - x.sum(axis=1, keepdims=True) / n[:, None], 0)
    dy = np.where(both, y - y.sum(axis=1, keepdims=True) / n[:, None], 0)
    corr = (dx * dy).sum(axis=1) / np.sqrt((dx * dx).sum(axis=1) * (dy * dy).sum(axis=1))
    return pd.DataFrame({"series_id": a.ids[i], "peer_id": b.ids[j], "quarters": n, "corr": corr})


def _best(both: pd.DataFrame) -> pd.DataFrame:
    """The best candidates of every series, with room for rounding; the exact cut follows over all blocks."""
    best = both.sort_values("corr", ascending=False).groupby("series_id")["corr"]
    cut = best.nth(PEERS - 1)
    cut.index = both.loc[cut.index, "series_id"]
    return both[both["corr"] >= both["series_id"].map(cut).fillna(-np.inf) - 2 * 10.0**-TIE_DECIMALS]


def _block_peers(table: pa.Table) -> pa.Table:
    """The candidates of every series within two blocks that may be among its best.

    Products of matrices tell which pairs may be; only those are worked out exactly.
    """
    low, high = table.column("low")[0], table.column("high")[0]
    quarters = np.unique(table.column("points").combine_chunks().flatten().field("t").to_numpy())
    first = _Grid(table.filter(pc.equal(table.column("block"), low)), quarters)
    second = first if low == high else _Grid(table.filter(pc.equal(table.column("block"), high)), quarters)
    found = pd.DataFrame({"series_id": [], "peer_id": [], "quarters": [], "corr": []})
    cut = np.full(len(second.ids), -np.inf)
    for a in range(0, len(first.ids), PRODUCT_SERIES):
        i, j = _likely_pairs(first, slice(a, a + PRODUCT_SERIES), second, a if low == high else 0, cut)
        for k in range(0, len(i), 1 << 15):
            more = [_correlations(first, i[c : c + 2048], second, j[c : c + 2048]) for c in range(k, min(k + (1 << 15), len(i)), 2048)]
            more += [m.rename(columns={"series_id": "peer_id", "peer_id": "series_id"}) for m in more]
            found = _best(pd.concat([f for f in (found, *more) if len(f)] or [found], ignore_index=True))
    kinds = {"series_id": pa.string(), "peer_id": pa.string(), "quarters": pa.int64(), "corr": pa.float64()}
    return pa.table({c: pa.array(found[c], kind) for c, kind in kinds.items()})


def sector_peers(qs: DataFrame, block_series: int = BLOCK_SERIES) -> DataFrame:
    """For each series, the five other sectors whose same statistic moves most alike; ties at the cut all stay.

    Every series is compared with all others of its statistic, block by block; only the
    best of each block leave their task.  One that never changes has no peers.
    """
    statistic = F.concat(F.substring("series_id", 1, 3), F.substring("series_id", 9, 3))
    point = F.struct("t", "value", F.round("value", TIE_DECIMALS).alias("rounded"))
    series = (qs.where(F.col("series_id").rlike(SERIES_ID_PATTERN)).groupBy("series_id")
              .agg(F.collect_list(point).alias("points"), F.min("value").alias("least"), F.max("value").alias("most"))
              .where(F.round("least", TIE_DECIMALS) < F.round("most", TIE_DECIMALS))
              .select("series_id", "points", statistic.alias("statistic")))
    sizes = series.groupBy("statistic").agg(F.ceil(F.count("*") / block_series).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("series_id"), F.col("blocks")).cast("int")
    placed = series.join(sizes, "statistic").withColumn("block", block)
    pairs = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "statistic", "series_id", "points", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    best = pairs.groupBy("statistic", "low", "high").applyInArrow(_block_peers, PEERS_SCHEMA)
    order = Window.partitionBy("series_id").orderBy(F.round("corr", TIE_DECIMALS).desc())
    return best.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= PEERS)


def quarter_likeness(qs: DataFrame) -> DataFrame:
    """How alike all series moved in any two quarters: 1 if all went the same way, -1 if all went opposite ways.

    A series that did not change, or has no value for the quarter before, has no say.
    """
    before = Window.partitionBy("series_id").orderBy("t")
    step = F.signum(F.round(F.col("value") - F.lag("value").over(before), TIE_DECIMALS))
    moves = (qs.select("series_id", "t", F.when(F.lag("t").over(before) == F.col("t") - 1, step).alias("value"))
             .where("value != 0").select(F.col("series_id").alias("inner"), F.col("t").alias("row"), F.col("t").alias("column"), "value"))
    # The product reads its sides several times.
    checkpoint_root(qs.sparkSession)
    moves = moves.checkpoint()
    product = matrix_product(moves, moves)
    moved = moves.groupBy("row").agg(F.count("*").alias("n"))
    # One row per quarter of the calendar.
    return (product.where(F.col("row") < F.col("column"))
            .join(moved.withColumnRenamed("n", "n_a"), "row")
            .join(moved.select(F.col("row").alias("column"), F.col("n").alias("n_b")), "column")
            .select(F.col("row").alias("t_a"), F.col("column").alias("t_b"),
                    (F.col("value") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))).alias("likeness")))


# --- statements for DuckDB ---------------------------------------------------

SECTOR_PEERS_SQL = f"""
WITH q AS (SELECT series_id, t, value, round(value, 6) AS r, substr(series_id, 1, 3) || substr(series_id, 9, 3) AS s
           FROM ({QUARTERLY_SERIES_SQL}) WHERE regexp_full_match(series_id, 'QP[SU][0-9]{{8}}')),
p AS (SELECT a.series_id, b.series_id AS peer_id, count(*) AS quarters, corr(a.value, b.value) AS corr
      FROM q a JOIN q b ON a.s = b.s AND a.t = b.t AND a.series_id != b.series_id GROUP BY ALL
      HAVING count(*) >= 12 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))
SELECT *, CAST(rank() OVER (PARTITION BY series_id ORDER BY round(corr, 6) DESC) AS INT) AS rank FROM p QUALIFY rank <= 5
"""

QUARTER_LIKENESS_SQL = f"""
WITH q AS (SELECT series_id, t, round(value, 6) AS r, value FROM ({QUARTERLY_SERIES_SQL})),
m AS (SELECT a.series_id, a.t, sign(round(a.value - b.value, 6)) AS s FROM q a JOIN q b ON a.series_id = b.series_id AND b.t = a.t - 1
      WHERE round(a.value - b.value, 6) != 0),
n AS (SELECT t, count(*) AS n FROM m GROUP BY t),
p AS (SELECT a.t AS t_a, b.t AS t_b, sum(a.s * b.s) AS s FROM m a JOIN m b ON a.series_id = b.series_id AND a.t < b.t GROUP BY ALL)
SELECT t_a, t_b, s / sqrt(CAST(x.n AS DOUBLE) * y.n) AS likeness FROM p JOIN n x ON x.t = t_a JOIN n y ON y.t = t_b
"""
