"""Connected components of a graph given by its links, without gathering the graph anywhere."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.llm.texts import stored

LINKS_AT_ONCE = 2_000_000
LINK_SCHEMA = "a long, b long"


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links (a, b) with the smallest node it is connected to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        if (root[x] == root[y]).all():
            return nodes, nodes[root]
        np.minimum.at(root, root[x], low)
        np.minimum.at(root, root[y], low)
        while (root[root] != root).any():
            root = root[root]


def _stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links at hand by one from each node to the smallest it reaches through them."""
    def star(held):
        a, b = (np.concatenate([h[i] for h in held]) for i in (0, 1))
        node, root = smallest_reachable(a, b)
        far = node != root
        return pa.RecordBatch.from_arrays([pa.array(node[far]), pa.array(root[far])], ["a", "b"])

    held, n = [], 0
    for batch in batches:
        held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        n += batch.num_rows
        if n >= LINKS_AT_ONCE:
            yield star(held)
            held, n = [], 0
    if held:
        yield star(held)


def components(links: DataFrame) -> DataFrame:
    """``a`` and ``b``: every linked node but the smallest of its component, and that smallest one.

    ``links`` has the columns a and b, without NULLs, in any order and number.  Each
    round joins up what lies together, in lots of LINKS_AT_ONCE links, then points all
    neighbours of a node to its smallest one.  Every lot leaves at most one link per
    node, so the links shrink; the last round has them in one lot, or nothing to change.
    """
    stars = stored(links.where("a != b").mapInArrow(_stars, LINK_SCHEMA), "links")
    while True:
        lots = stars.count() // LINKS_AT_ONCE + 1
        stars = stored(stars.coalesce(lots).mapInArrow(_stars, LINK_SCHEMA), "links")
        if lots == 1:
            return stars
        # A node that points to two others, or to one that points on, is not settled yet.
        roots = stars.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))
        onward = stars.select(F.col("b").alias("a")).distinct().join(roots, "a", "left_semi")
        if not roots.where("low != high").head(1) and not onward.head(1):
            return stars.distinct()
        # Every neighbour of a node, and the node itself, link to its smallest neighbour.
        lows = roots.select("a", F.least("a", "low").alias("low"))
        moved = stars.join(lows, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = moved.unionByName(lows.select("a", F.col("low").alias("b")))
        # Then each link skips ahead to where its end points, which halves chains.
        ahead = lows.select(F.col("a").alias("b"), F.col("low").alias("next"))
        links = links.join(ahead, "b", "left").select("a", F.coalesce("next", "b").alias("b"))
        stars = stored(links.where("a != b").distinct().mapInArrow(_stars, LINK_SCHEMA), "links")
