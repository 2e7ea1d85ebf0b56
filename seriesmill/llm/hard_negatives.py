"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are inner products of whole numbers, so they are exact and the order of the
results never depends on rounding.  Every vector's angles to a few reference
directions are stored, and vectors with like angles lie together in windows.  By the
triangle inequality, the angles of an anchor and of a window to a reference bound the
angle between them; times the norms, that bounds their scores.  Only windows whose
bounds, widened for rounding, overlap the scores still wanted are scored.

All anchors are compared with all rows, a range of rows and a lot of anchors at a
time.  Each range gives the best few rows per anchor, so that is all that is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.llm.texts import stored

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
# A negative's score lies between these shares of the positive's, in per cent.
SHARES = (50, 95)
REFERENCES = 8
# Reference directions are chosen among so many rows, which bounds what the driver holds.
SAMPLE = 512
ROWS_PER_RANGE = 65_536
WINDOW = 512
ANCHORS_AT_ONCE = 512
NOTHING = -(1 << 62)


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``whole``, the components times ``scale`` rounded down.

    Rows without id, label or vector take no part, nor do those with a component that is NULL or not finite.
    """
    x = F.col("embedding").cast("array<double>")
    sound = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
            .where(sound)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    F.transform(x, lambda v: F.floor(v * scale)).alias("whole")))


def far_apart(rows: np.ndarray, n: int) -> np.ndarray:
    """At most ``n`` directions among ``rows``, each as far as possible from those before it."""
    size = np.linalg.norm(rows, axis=1)
    unit = rows[size > 0] / size[size > 0, None]
    if not len(unit):
        return np.eye(1, rows.shape[1])
    chosen, nearest = [0], unit @ unit[0]
    while len(chosen) < min(n, len(unit)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; a shorter one ends in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _angles(rows: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(rows @ references.T / np.maximum(norms, 1e-300)[:, None], -1, 1))


class Rows:
    """A range of rows in windows of like angles, with the least and greatest angle and norm of each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray, references: np.ndarray):
        # Within a window, rows stand by id, so that of equal scores the smallest id is found first.
        order = np.lexsort((ids, np.arange(len(ids)) // WINDOW))
        self.ids, self.labels, self.values, self.references = ids[order], labels[order], values[order], references
        self.starts = np.arange(0, len(ids), WINDOW)
        norms = np.linalg.norm(values, axis=1)[order]
        angles = _angles(self.values, norms, references)
        self.angles = [f.reduceat(angles, self.starts) for f in (np.minimum, np.maximum)]
        self.norms = [f.reduceat(norms, self.starts) for f in (np.minimum, np.maximum)]

    def score_bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that each anchor can have in each window."""
        size = np.linalg.norm(anchors, axis=1)
        own = _angles(anchors, size, self.references)[:, None]
        low, high = self.angles
        nearest = np.maximum(np.maximum(own - high, low - own).max(2), 0)
        furthest = np.minimum((own + high).min(2), np.pi)
        few, many = self.norms
        slack = 1 + 1e-6 * size[:, None] * many
        least, most = np.cos(furthest), np.cos(nearest)
        return (size[:, None] * least * np.where(least < 0, many, few) - slack,
                size[:, None] * most * np.where(most < 0, few, many) + slack)

    def best(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray,
             same: bool, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows for each anchor and each wanted span of scores [low, high]."""
        shape = (*lows.shape, k)
        top, top_ids = np.full(shape, NOTHING), np.full(shape, np.iinfo(np.int64).max)
        least, most = self.score_bounds(anchors)
        exact = np.abs(anchors).max(initial=1) * np.abs(self.values).max(initial=1) * anchors.shape[1] < 2**53
        kind = np.float64 if exact else np.int64
        for w, start in enumerate(self.starts):
            open_ = (least[:, w, None] <= highs) & (most[:, w, None] >= np.maximum(lows, top[..., -1]))
            live = np.flatnonzero(open_.any(1))
            if not len(live):
                continue
            here = slice(start, start + WINDOW)
            scores = anchors[live].astype(kind) @ self.values[here].astype(kind).T
            fits = ((labels[live, None] == self.labels[here]) == same) & (ids[live, None] != self.ids[here])
            for t in range(lows.shape[1]):
                left = np.where(fits & (scores >= lows[live, t, None]) & (scores <= highs[live, t, None]), scores, NOTHING)
                found, found_ids = [top[live, t]], [top_ids[live, t]]
                for _ in range(k):
                    at = left.argmax(1)[:, None]
                    found.append(np.take_along_axis(left, at, 1).astype(np.int64))
                    found_ids.append(self.ids[here][at])
                    np.put_along_axis(left, at, NOTHING, 1)
                found, found_ids = np.concatenate(found, 1), np.concatenate(found_ids, 1)
                order = np.lexsort((found_ids, -found), axis=1)[:, :k]
                top[live, t], top_ids[live, t] = (np.take_along_axis(x, order, 1) for x in (found, found_ids))
        return top_ids, top


def _placed(width: int, references: np.ndarray):
    """Add the nearest reference of each vector and the angle to it."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column("whole"), width)
            angles = _angles(values, np.linalg.norm(values, axis=1), references)
            near = angles.argmin(1) if len(angles) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.astype(np.int32)),
                                              pa.array(angles[np.arange(len(near)), near])],
                                             ["vec_id", "label", "whole", "near", "angle"])
    return run


def _best_rows(rows: DataFrame, anchors: DataFrame, ranges: int, width: int, references: np.ndarray, same: bool,
               k: int) -> DataFrame:
    """The ``k`` best rows for each anchor and span: ``anchor_id``, ``span``, ``rank``, ``found_id``, ``score``.

    ``anchors`` has ``lows`` and ``highs``, the spans of scores.
    """
    none = F.lit(None).cast("array<long>")
    met = (rows.select("range", F.lit(0).alias("side"), "near", "angle", "vec_id", "label", "whole", none.alias("lows"),
                       none.alias("highs"))
           .unionByName(anchors.select(F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))).alias("range"), F.lit(1).alias("side"),
                                       "near", "angle", "vec_id", "label", "whole", "lows", "highs")))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, range_, block = [], None, None
        for batch in batches:
            place, side = (batch.column(c).to_numpy() for c in ("range", "side"))
            cuts = np.flatnonzero(np.r_[True, (np.diff(place) != 0) | (np.diff(side) != 0)][: len(place)])
            for a, b in zip(cuts, np.r_[cuts[1:], len(place)]):
                part = batch.slice(a, b - a)
                if place[a] != range_:
                    held, range_, block = [], place[a], None
                ids, labels = (part.column(c).to_numpy() for c in ("vec_id", "label"))
                values = _matrix(part.column("whole"), width)
                if side[a] == 0:
                    held.append((ids, labels, values))
                    continue
                if held:
                    block, held = Rows(*(np.concatenate(x) for x in zip(*held)), references), []
                if block is None:
                    continue
                lows, highs = (part.column(c).flatten().to_numpy().reshape(len(ids), -1) for c in ("lows", "highs"))
                for i in range(0, len(ids), ANCHORS_AT_ONCE):
                    lot = slice(i, i + ANCHORS_AT_ONCE)
                    found, scores = block.best(ids[lot], labels[lot], values[lot], lows[lot], highs[lot], same, k)
                    anchor, span, rank = np.nonzero(scores != NOTHING)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[lot][anchor]), pa.array(span.astype(np.int32)), pa.array(found[anchor, span, rank]),
                         pa.array(scores[anchor, span, rank])], ["anchor_id", "span", "found_id", "score"])

    found = (met.repartition(ranges, "range").sortWithinPartitions("range", "side", "near", "angle")
             .select("range", "side", "vec_id", "label", "whole", "lows", "highs")
             .mapInArrow(search, "anchor_id long, span int, found_id long, score long"))
    order = Window.partitionBy("anchor_id", "span").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         shares: tuple[int, int] = SHARES, scale: int = SCALE) -> DataFrame:
    """Hard negatives of every anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on
    ``vec_id`` or ``label``.  An anchor's positives are the ``positives`` rows of its label
    with the highest scores.  Each gets the ``negatives`` best rows of other labels whose
    score lies between the ``shares`` (in per cent) of its own.  Of equal scores, the
    smaller id comes first.  Positives without such rows are not returned.

    See ``whole_vectors`` for rows that take no part.  A vector shorter than others counts
    as ending in zeros; a row is no partner of itself or of a row with its id.  Scores
    must fit 64 bits.
    """
    rows = whole_vectors(vectors, scale)
    count, width = rows.agg(F.count("*"), F.greatest(F.max(F.size("whole")), F.lit(1))).first()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("whole").limit(SAMPLE).collect()
    references = far_apart(np.array([r["whole"] + [0] * (width - len(r["whole"])) for r in sample], float).reshape(-1, width),
                           REFERENCES)
    ranges = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // ROWS_PER_RANGE + 1)
    kinds = "vec_id long, label long, whole array<long>, near int, angle double"
    ranged = stored(rows.mapInArrow(_placed(width, references), kinds).repartitionByRange(ranges, "near", "angle", "vec_id")
                    .withColumn("range", F.spark_partition_id()), "vectors-by-angle")
    anchors = ranged.where(is_anchor)
    any_score = anchors.withColumns({"lows": F.array(F.lit(NOTHING + 1)), "highs": F.array(F.lit(1 << 62))})
    best = stored(_best_rows(ranged, any_score, ranges, width, references, True, positives)
                  .select("anchor_id", (F.col("rank") - 1).cast("int").alias("span"), F.col("found_id").alias("positive_id"),
                          F.col("score").alias("positive_score")), "positives")
    # The least and the greatest whole number between the two shares; missing positives want nothing.
    listed = best.groupBy("anchor_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("span", "positive_score"))),
                                                       lambda p: p["positive_score"]).alias("scores"))
    padded = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.get("scores", i))
    spans = listed.select(
        "anchor_id", F.transform(padded, lambda s: F.coalesce(-F.floor(-s * shares[0] / 100), F.lit(1))).alias("lows"),
        F.transform(padded, lambda s: F.coalesce(F.floor(s * shares[1] / 100), F.lit(0))).alias("highs"))
    wanted = anchors.join(spans, F.col("vec_id") == F.col("anchor_id"))
    found = _best_rows(ranged, wanted, ranges, width, references, False, negatives)
    return found.join(best, ["anchor_id", "span"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
