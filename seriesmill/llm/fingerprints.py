"""Document fingerprints from content-defined chunks.

A rolling gear hash cuts a text where its own bytes say so, which keeps most
cuts in place when text is inserted or removed elsewhere.  The cut condition is
strict until a chunk has the normal size and loose after it, so chunk lengths
stay close together.  The fingerprint is the set of the chunks' digests with
their lengths; how much of one text another contains is the length they share.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmill.llm.texts import BYTE_CODES, blocks, text_rows

MIN_CHUNK, NORMAL_CHUNK, MAX_CHUNK = 32, 96, 512
STRICT_BITS, LOOSE_BITS = 8, 5
# How many bytes before a cut decide on it.
REACH = 32

DOCUMENTS_PER_RANGE = 2000
# The first id of every range is sent to all executors; ranges grow rather than exceed this number.
MAX_RANGES = 100_000

_GEAR = (BYTE_CODES >> np.uint64(32)).astype(np.uint32)
_DIGEST = np.dtype([("digest", "<u4"), ("more", "<u2"), ("length", "<u2")])


def _cut_points(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per text, the ends at which a chunk may end, and whether each meets the strict condition too."""
    for a, b in blocks(texts, 1 << 20):
        h = _GEAR[np.frombuffer(b"".join(texts[a:b]), np.uint8)]
        width = 1
        while width < REACH:  # doubles the number of bytes summed up; each is shifted by its distance
            h[width:] += h[:-width] << np.uint32(width)
            width *= 2
        at = np.flatnonzero(h >> np.uint32(32 - LOOSE_BITS) == 0) + 1
        strict = h[at - 1] >> np.uint32(32 - STRICT_BITS) == 0
        ends = np.cumsum([len(t) for t in texts[a:b]])
        bounds = np.searchsorted(at, np.r_[0, ends], side="right")
        for i, end in enumerate(ends):
            lo, hi = bounds[i], bounds[i + 1]
            yield a + i, at[lo:hi] - (end - len(texts[a + i])), strict[lo:hi]


def chunk_ends(text_length: int, at: np.ndarray, strict: np.ndarray) -> list[int]:
    """Choose the chunk ends of one text among its possible cut points."""
    ends, start = [], 0
    loose, tight = at.tolist(), at[strict].tolist()
    i = j = 0
    while text_length - start > MIN_CHUNK:
        while j < len(tight) and tight[j] < start + MIN_CHUNK:
            j += 1
        end = tight[j] if j < len(tight) and tight[j] < start + NORMAL_CHUNK else 0
        if not end:
            while i < len(loose) and loose[i] < start + NORMAL_CHUNK:
                i += 1
            end = min(loose[i] if i < len(loose) else text_length, start + MAX_CHUNK, text_length)
        ends.append(end)
        start = end
    if start < text_length:
        ends.append(text_length)
    return ends


def fingerprint(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted set of chunk digests with lengths of each text; empty for an empty text."""
    out = [np.zeros(0, _DIGEST)] * len(texts)
    for i, at, strict in _cut_points(texts):
        text, start, chunks = texts[i], 0, set()
        # The gear hash of a text's first bytes reaches into the text before it: no cut there.
        first = np.searchsorted(at, REACH)
        for end in chunk_ends(len(text), at[first:], strict[first:]):
            digest = xxhash.xxh3_64_intdigest(text[start:end])
            chunks.add((digest & 0xFFFFFFFF, digest >> 48, end - start))
            start = end
        out[i] = np.array(sorted(chunks), _DIGEST)
    return out


def contained(a: np.ndarray, b: np.ndarray) -> float:
    """The share of fingerprint ``a``'s length whose chunks ``b`` has too; 1 for equal ones, 0 if only one is empty."""
    if not len(a):
        return float(not len(b))
    return float(a["length"][np.isin(a.view("<u8"), b.view("<u8"))].sum(dtype=np.int64) / a["length"].sum(dtype=np.int64))


def as_text(print_: np.ndarray) -> str:
    return base64.b64encode(print_.tobytes()).decode()


def neighbour_ranges(rows: DataFrame, documents_per_range: int = DOCUMENTS_PER_RANGE) -> DataFrame:
    """``rows`` dealt to ranges of doc_id (column ``part``), each ending with the document that follows it.

    In descending order of id, every row but the extra one of its range (``extra``) finds
    the next document in the same range; the smallest id is followed by the largest.
    Only one id per range goes through a single task.
    """
    low, high, n = rows.agg(F.min("doc_id"), F.max("doc_id"), F.count("doc_id")).first()
    if not n:
        return rows.withColumns({"part": F.lit(0).cast("long"), "extra": F.lit(False)})
    width = max(1, -(-(high - low + 1) * documents_per_range // n), -(-(high - low + 1) // MAX_RANGES))
    part = F.floor((F.lit(high) - F.col("doc_id")) / F.lit(width)).cast("long")
    tops = rows.where("doc_id is not null").groupBy(part.alias("own")).agg(F.max("doc_id").alias("top"))
    order = Window.orderBy("own")
    last = tops.agg(F.max("own")).first()[0]
    # The first document of a range also ends the range before it; that of the first range ends the last.
    after = tops.select(F.col("top"), F.coalesce(F.lag("own").over(order), F.lit(last)).alias("before"))
    joined = rows.join(F.broadcast(after), F.col("doc_id") == F.col("top"), "left")
    places = F.array(F.struct(part.alias("part"), F.lit(False).alias("extra")))
    both = F.concat(places, F.array(F.struct(F.col("before").alias("part"), F.lit(True).alias("extra"))))
    return joined.select("doc_id", "text", F.explode(F.when(F.col("before").isNull(), places).otherwise(both)).alias("p")
                         ).select("doc_id", "text", "p.part", "p.extra")


def edited(text: str, following: str) -> str:
    """``text`` with its last half, in code points, replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


FINGERPRINT_SCHEMA = ("doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
                      "near_edited double, near_next double")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and compare it with an edited copy and with the next document's text.

    The next document is the one with the next smaller id; the smallest is followed
    by the largest.  A NULL text is empty.  Rows that share an id follow each other;
    rows with a NULL id are left out, since they have no place in the order.
    """
    dealt = neighbour_ranges(text_rows(docs, "doc_id", "text"))
    dealt = (dealt.where("doc_id is not null").repartition("part")
             .sortWithinPartitions("part", "extra", F.desc("doc_id"), "text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            held += zip(*[c.to_pylist() for c in batch.columns])
            size = sum(len(r[1] or "") for r in held)
            if size > 1 << 22:
                yield _compared(held)
                held = held[-1:]
        if held:
            yield _compared(held)

    return dealt.mapInArrow(run, FINGERPRINT_SCHEMA)


def _compared(rows: list[tuple]) -> pa.RecordBatch:
    """Results for each row followed by another of its range; the last row waits for its successor."""
    texts = [r[1] or "" for r in rows]
    at = [i for i in range(len(rows) - 1) if rows[i][2] == rows[i + 1][2] and not rows[i][3]]
    changed = [edited(texts[i], texts[i + 1]) for i in at]
    own, new = fingerprint([t.encode() for t in texts]), fingerprint([t.encode() for t in changed])
    columns = [[rows[i][0] for i in at], [len(texts[i]) for i in at], changed, [as_text(own[i]) for i in at],
               [as_text(f) for f in new], [contained(own[i], f) for i, f in zip(at, new)],
               [contained(own[i], own[i + 1]) for i in at]]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      [f.split()[0] for f in FINGERPRINT_SCHEMA.split(", ")])
