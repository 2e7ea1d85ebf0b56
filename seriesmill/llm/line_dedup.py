"""Drop lines that recur in many documents, keeping them in one.

Two Bloom filters over line hashes, built where the documents are read and
united afterwards, remember what was seen once and what was seen again.  Only
lines that the second filter suspects are shuffled, whole, to be counted
exactly; a false suspicion costs a row, never a wrong result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.llm.texts import BLANKS, id_texts, text_rows

MIN_CHARS = 40
MIN_DOCUMENTS = 5
# Filter bits per document: about ten lines each, at 16 bits a line.
BITS_PER_DOCUMENT = 160
# A filter never exceeds 32 MB; on larger corpora it suspects more lines, which the exact count clears.
MAX_FILTER_BITS = 1 << 28
SLICE_BITS = 1 << 22
PROBES = 3


def line_keys(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    """The positions of every line long enough to count, by its key: blanks stripped, A-Z lower-cased."""
    keys: dict[bytes, list[int]] = {}
    for i, line in enumerate(text.lower().split(b"\n")):
        if len(line) >= min_chars:
            key = line.strip(BLANKS)
            if len(key) >= min_chars and len(key.decode()) >= min_chars:
                keys.setdefault(key, []).append(i)
    return keys


def _hashes(keys: Iterable[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(k) for k in keys), np.uint64)


def _probes(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The filter bits of each key, one row per key; ``bits`` is a power of two."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    at = hashes[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)
    return (at & np.uint64(bits - 1)).astype(np.int64)


class SeenFilters:
    """Bits of the lines seen at least once, and of those seen at least twice."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once, self.twice = np.zeros(bits, bool), np.zeros(bits, bool)

    def add(self, hashes: np.ndarray) -> None:
        hashes, n = np.unique(hashes, return_counts=True)
        at = _probes(hashes, self.bits)
        self.twice[at[(n > 1) | self.once[at].all(axis=1)]] = True
        self.once[at] = True

    def slices(self) -> Iterator[tuple[int, bytes, bytes]]:
        for i in range(0, self.bits, SLICE_BITS):
            once = self.once[i : i + SLICE_BITS]
            if once.any():
                yield i, np.packbits(once).tobytes(), np.packbits(self.twice[i : i + SLICE_BITS]).tobytes()


SLICE_SCHEMA = "slice long, once binary, twice binary"


def _slice_batch(slices: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    at, once, twice = zip(*slices) if slices else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(once, pa.binary()),
                                       pa.array(twice, pa.binary())], ["slice", "once", "twice"])


def _united(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unite the partial filters slice by slice; what two parts saw once was seen twice."""
    at = once = twice = None
    for batch in batches:
        for row in batch.to_pylist():
            a, b = np.frombuffer(row["once"], np.uint8), np.frombuffer(row["twice"], np.uint8)
            if row["slice"] != at:
                if at is not None:
                    yield _slice_batch([(at, once.tobytes(), twice.tobytes())])
                at, once, twice = row["slice"], a, b
            else:
                once, twice = once | a, twice | b | (once & a)
    if at is not None:
        yield _slice_batch([(at, once.tobytes(), twice.tobytes())])


def suspected_filter(rows: DataFrame, bits: int, min_chars: int) -> np.ndarray:
    """The filter of lines seen in two or more documents, over all of ``rows``."""
    def build(batches):
        seen = SeenFilters(bits)
        for _, texts in id_texts(batches):
            seen.add(_hashes(k for t in texts for k in line_keys(t, min_chars)))
        yield _slice_batch(list(seen.slices()))

    parts = rows.mapInArrow(build, SLICE_SCHEMA)
    # Twice over, so that no task has to unite the slices of all parts.
    spread = parts.repartition("slice", F.pmod(F.xxhash64("once"), F.lit(32))).sortWithinPartitions("slice")
    whole = spread.mapInArrow(_united, SLICE_SCHEMA).repartition("slice").sortWithinPartitions("slice")
    out = np.zeros(bits // 8, np.uint8)
    for at, twice in whole.mapInArrow(_united, SLICE_SCHEMA).select("slice", "twice").toLocalIterator():
        out[at // 8 : at // 8 + len(twice)] = np.frombuffer(twice, np.uint8)
    return out


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Per document, the positions (from 0) of the lines to drop: ``doc_id``, ``dropped``.

    A key found in at least ``min_documents`` documents is kept only in the one with
    the largest id.  Documents without such lines have no row.
    """
    rows = text_rows(docs, "doc_id", "text")
    bits = max(SLICE_BITS, min(MAX_FILTER_BITS, 1 << (docs.count() * BITS_PER_DOCUMENT).bit_length()))
    sent = docs.sparkSession.sparkContext.broadcast(suspected_filter(rows, bits, min_chars))

    def suspects(batches):
        twice = sent.value
        for ids, texts in id_texts(batches):
            at, keys, places = [], [], []
            for i, text in enumerate(texts):
                for key, lines in line_keys(text, min_chars).items():
                    at.append(i)
                    keys.append(key)
                    places.append(lines)
            probes = _probes(_hashes(keys), bits)
            seen = np.flatnonzero(((twice[probes >> 3] >> (7 - (probes & 7))) & 1).all(axis=1))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(np.asarray(at, np.int64)[seen])), pa.array([keys[i] for i in seen], pa.binary()),
                 pa.array([places[i] for i in seen], pa.list_(pa.int32()))], ["doc_id", "key", "places"])

    found = rows.where("doc_id is not null").mapInArrow(suspects, "doc_id long, key binary, places array<int>")
    # Equal rows of one document count once; both sums are combined before their shuffles.
    common = (found.select("key", "doc_id").distinct().groupBy("key")
              .agg(F.count("*").alias("documents"), F.max("doc_id").alias("keeper"))
              .where(F.col("documents") >= min_documents).select("key", "keeper"))
    # Joined by length too, so that both sides are shuffled for the join itself: only then does
    # adaptive execution split a line that a large share of the documents holds.
    size = F.length("key").alias("size")
    return (found.select("*", size).join(common.select("*", size), ["key", "size"])
            .where("doc_id != keeper").groupBy("doc_id")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("dropped")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with repeated lines dropped from ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    A NULL or empty text is one empty line and becomes or stays empty.  Rows with a
    NULL id keep all lines; rows sharing an id count as one document, and a position
    dropped in one of them is dropped in each.  Columns of ``docs`` that are called
    n_lines or n_dropped are replaced.
    """
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(repeated_lines(docs, min_chars, min_documents),
                       F.col("row.doc_id").cast("long") == F.col("doc_id"), "left")
    text = F.coalesce(F.col("row.text"), F.lit(""))
    lines = F.split(text, "\n", -1)
    kept = F.filter(lines, lambda line, i: ~F.array_contains("dropped", i))
    whole = F.col("dropped").isNull()
    changed = joined.select(
        "row", F.struct(F.when(whole, text).otherwise(F.concat_ws("\n", kept)).alias("text"),
                        F.size(lines).cast("long").alias("n_lines"),
                        F.when(whole, 0).otherwise(F.size(lines) - F.size(kept)).cast("long").alias("n_dropped")).alias("new"))
    new = ["n_lines", "n_dropped"]
    return changed.select(*[F.col("new.text" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns if c not in new],
                          *[F.col(f"new.{c}") for c in new])
