"""Pack tokenized documents into fixed-length training sequences with few gaps.

Documents are tokenized where they are read; only one short row per piece is
shuffled.  Each group of pieces is packed by bounded-space best-fit: a fixed
number of sequences stay open, a bitset says which amounts of free space exist
among them, and a piece goes where it leaves the least room.  When no open
sequence can take a piece and all are in use, the fullest one closes.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.llm.texts import text_rows

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
OPEN_SEQUENCES = 8192
DOCUMENTS_PER_GROUP = 250_000
# Within a group, pieces come in lots of about so many documents, the longest pieces of a lot first.
DOCUMENTS_PER_LOT = 4096
# How the byte-level vocabulary splits a text before merging: contractions, then runs of
# letters, digits or signs with an optional blank before them, then white space.
SPLIT = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"

_encoders: dict = {}


def encoder(path: str):
    """The byte-pair encoder of a rank file, loaded once per process; special strings are plain text."""
    if path not in _encoders:
        import tiktoken

        with open(path, "rb") as f:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, f)}
        _encoders[path] = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                                            special_tokens={})
    return _encoders[path]


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_pieces(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize every whole text, end it with the end token, and cut it into pieces of at most ``size`` tokens.

    Only longer documents are cut; all pieces but the first are then full.  A NULL
    text is empty and has the end token alone.
    """
    vocabulary = vocabulary or default_vocabulary()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode_to_numpy
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(encode(text or "", disallowed_special=()), END_TOKEN).astype("<u4")
                stop = (len(ids) - 1) % size + 1
                start = piece = 0
                while start < len(ids):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop])))
                    start, stop, piece = stop, stop + size, piece + 1
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["doc_id", "piece", "start", "length", "ids_crc32"])

    return text_rows(docs, "doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


class OpenSequences:
    """At most ``limit`` unfinished sequences, found by their free space."""

    def __init__(self, size: int, limit: int):
        self.size, self.limit = size, limit
        self.by_space: list[list[int]] = [[] for _ in range(size + 1)]
        self.spaces = 0  # bit f is set while a sequence with f free tokens is open
        self.open = self.next = 0

    def _take(self, space: int) -> int:
        held = self.by_space[space]
        number = held.pop()
        if not held:
            self.spaces &= ~(1 << space)
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and the offset at which a piece of ``length`` tokens goes."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.size, self.next
            self.next += 1
        if space > length:
            if self.open == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space[space - length].append(number)
            self.spaces |= 1 << (space - length)
            self.open += 1
        return number, self.size - space


def pack(docs: DataFrame, vocabulary: str | None = None, size: int = SEQUENCE_TOKENS,
         open_sequences: int = OPEN_SEQUENCES, documents_per_group: int = DOCUMENTS_PER_GROUP) -> DataFrame:
    """Every piece of every document with its sequence and its offset there.

    Pieces are dealt to groups by a hash, and each group is packed in a fixed order,
    so a repeated task gives the same sequences.  Each group leaves a few sequences
    unfilled; groups grow with ``documents_per_group``.  Rows that share an id are
    packed as separate documents.
    """
    n_docs = docs.count()
    groups = max(1, -(-n_docs // documents_per_group))
    lots = max(1, n_docs // (groups * DOCUMENTS_PER_LOT))
    pieces = token_pieces(docs, vocabulary, size)
    order = F.xxhash64("doc_id", "piece", "ids_crc32")
    dealt = (pieces.withColumns({"group": F.pmod(order, F.lit(groups)), "lot": F.pmod(F.xxhash64(order), F.lit(lots))})
             .repartition(groups, "group")
             .sortWithinPartitions("group", "lot", F.desc("length"), "doc_id", "piece", "ids_crc32"))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, bins = None, None
        for batch in batches:
            placed = []
            for g, length in zip(batch.column("group").to_pylist(), batch.column("length").to_pylist()):
                if g != group:
                    group, bins = g, OpenSequences(size, open_sequences)
                number, offset = bins.place(length)
                placed.append((number * groups + g, offset))
            numbers, offsets = zip(*placed) if placed else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(numbers, pa.int64()), pa.array(offsets, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return dealt.mapInArrow(place, f"{PIECE_SCHEMA}, sequence_id long, offset long")
