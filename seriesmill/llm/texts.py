"""Shared helpers of the text operators: Arrow batches of texts, and hashes of words as whole-array arithmetic.

Every operator reads an id column and a text column by name and ignores all
others, so further columns, whatever their names, never clash with its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmill.session import checkpoint_root

BLANKS = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 20
# Texts that an operator holds as arrays at a time; a longer text comes alone.
BATCH_BYTES = 4 << 20
_STEP = 0x9E3779B97F4A7C15
_INVERSE = pow(_STEP, -1, 1 << 64)
_U = np.uint64


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _U(_STEP))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2^64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_STEP, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def prefix_codes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of a byte array, from which ``span_hashes`` reads any span's hash."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * _power_tables(len(data))[0][: len(data)], out=total[1:])
    return total


def span_hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end): equal bytes give equal hashes wherever they stand."""
    return mix((total[ends] - total[starts]) * _power_tables(len(total))[1][starts] + (ends - starts).astype(np.uint64))


def word_bytes(separators: Iterable[int]) -> np.ndarray:
    """A table over all byte values that is True where the byte belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def ranges(lengths: list[int], size: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``size`` bytes together; a longer text has a range of its own."""
    first = held = 0
    for i, n in enumerate(lengths):
        if i > first and held + n > size:
            yield first, i
            first, held = i, 0
        held += n
    if first < len(lengths):
        yield first, len(lengths)


def blocks(texts: list[bytes], size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    return ranges([len(t) for t in texts], size)


def hashed_words(texts: list[bytes], is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, A-Z lower-cased, and the number of words of each text.

    The line break must be a separator, since it keeps neighbouring texts apart.
    """
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for a, b in blocks(texts):
        data = np.frombuffer((b"\n" + b"\n".join(texts[a:b]) + b"\n").lower(), np.uint8)
        inside = is_word[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[0::2], edges[1::2]
        hashes.append(span_hashes(prefix_codes(data), starts, ends))
        bounds = np.cumsum([1] + [len(t) + 1 for t in texts[a:b]])
        counts.append(np.diff(np.searchsorted(starts, bounds)))
    return np.concatenate(hashes), np.concatenate(counts)


def id_texts(batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Ids and UTF-8 texts of Arrow batches of (id, text), about ``size`` bytes at a time; a NULL text is empty."""
    for batch in batches:
        column = batch.column(1).cast(pa.large_binary())
        lengths = pc.fill_null(pc.binary_length(column), 0).to_pylist()
        for a, b in ranges(lengths, size):
            yield batch.column(0)[a:b], [t or b"" for t in column[a:b].to_pylist()]
        # Arrow keeps freed memory for itself; other workers of the executor need it.
        pa.default_memory_pool().release_unused()


def text_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id, as a 64-bit integer, and the text."""
    return docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"),
                       F.col(f"`{text_col}`").cast("string").alias("text"))


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the session's shared checkpoint folder and read it from there.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    spark: SparkSession = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
