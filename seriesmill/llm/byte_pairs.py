"""Byte-level BPE: texts to token ids and back, for a vocabulary given as ranks.

A text is first split into pre-tokens (words with a blank before them, numbers,
signs, white space).  Most are in the vocabulary as they stand: a minimal perfect
hash over it finds their ids for a whole block of text at once.  The others are
merged pair by pair, lowest rank first, with a heap of pairs over linked bytes.
Each process remembers a bounded number of them.

Splitting only depends on what follows a pre-token's start, so a long text is
worked through in stretches and never held as arrays at once.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seriesmill.llm.texts import id_texts, mix, prefix_codes, ranges, span_hashes, text_rows

BLOCK_CHARS = 1 << 18
SIGN, LETTER, DIGIT, BLANK, EDGE = range(5)
# Endings that stand as pre-tokens of their own after an apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
# Merged pre-tokens that a process remembers, about 60 MB; when it has more, it starts afresh.
REMEMBERED = 1 << 18
_U = np.uint64
# By vocabulary: the ids of merged pre-tokens by their hashes, kept from task to task.
_remembered: dict[int, dict[int, tuple[int, ...]]] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one token in base64 and its id per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def character_classes() -> np.ndarray:
    """The class of every code point, by the Unicode tables of the library whose ids are to be matched."""
    import tiktoken

    points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    text, classes = points.tobytes().decode("utf-32-le"), np.full(0x110000, SIGN, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (DIGIT, r"\p{N}"), (BLANK, r"\s")):
        # Text that the pattern does not match is dropped, so what comes back are the characters of the class.
        found = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)},
                                  special_tokens={})
        classes[np.frombuffer(found.decode(found.encode_ordinary(text)).encode("utf-32-le"), "<u4")] = kind
    return classes


class PerfectHash:
    """Minimal perfect hash from 64-bit keys to 0 .. n - 1: n keys fill n slots, found in two look-ups.

    Keys are dealt to buckets.  From the fullest bucket on, each gets the first seed
    that sends all its keys to free slots; buckets of one key take the slots left over.
    """

    def __init__(self, keys: np.ndarray):
        n = self.n = len(keys)
        self.seeds = np.zeros(n, np.int64)  # a seed, or -1 - slot for a bucket of one key
        self.keys = np.zeros(n, np.uint64)
        self.values = np.zeros(n, np.int64)  # which of ``keys`` a slot holds
        bucket = (keys % _U(n)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        first = np.searchsorted(bucket[order], np.arange(n + 1))
        sizes, free = np.diff(first), np.ones(n, bool)
        for b in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            held = order[first[b] : first[b + 1]]
            seed, slots = 0, np.zeros(len(held), np.int64)
            while not free[slots].all() or len(set(slots.tolist())) < len(held):
                seed += 1
                slots = self._slots(keys[held], np.full(len(held), seed))
            free[slots] = False
            self.seeds[b], self.keys[slots], self.values[slots] = seed, keys[held], held
        single = np.flatnonzero(sizes == 1)
        slots, held = np.flatnonzero(free), order[first[single]]
        self.seeds[single], self.keys[slots], self.values[slots] = -1 - slots, keys[held], held

    def _slots(self, keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix(keys + seeds.astype(np.uint64) * _U(0x9E3779B97F4A7C15)) % _U(self.n)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys that are not held."""
        seeds = self.seeds[(keys % _U(self.n)).astype(np.int64)]
        slots = np.where(seeds < 0, -1 - seeds, self._slots(keys, np.maximum(seeds, 0)))
        return np.where(self.keys[slots] == keys, self.values[slots], -1)


def merged(word: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Ids of one pre-token: neighbouring parts with the lowest joint rank are joined first, from the left."""
    n = len(word)
    after, before = list(range(1, n + 1)), list(range(-1, n))  # where the next and the last part begin
    rank = ranks.get
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(word[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        j = after[i]
        # A part that was joined away has after = -1; a pair that has grown since was filed again.
        if j < 0 or j >= n or after[j] != stop:
            continue
        after[i], after[j] = stop, -1
        before[stop] = i
        if stop < n and (r := rank(word[i : after[stop]])) is not None:
            heapq.heappush(heap, (r, i, after[stop]))
        h = before[i]
        if h >= 0 and (r := rank(word[h:stop])) is not None:
            heapq.heappush(heap, (r, h, stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i : after[i]]])
        i = after[i]
    return tuple(ids)


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All places start, start + 1, ... of stretches with so many places, one stretch after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


class BytePairs:
    """Encoder and decoder of one vocabulary; all single bytes must be in it."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        words = list(ranks)
        self.ids = np.fromiter(ranks.values(), np.int64)
        self.sizes = np.zeros(self.ids.max() + 1, np.int64)
        self.sizes[self.ids] = [len(w) for w in words]
        ordered = sorted(words, key=ranks.get)
        self.letters = np.frombuffer(b"".join(ordered), np.uint8)
        self.name = zlib.crc32(b"\n".join(ordered))
        self.starts = np.cumsum(self.sizes) - self.sizes
        ends = np.cumsum([len(w) for w in words])
        self.known = PerfectHash(span_hashes(prefix_codes(np.frombuffer(b"".join(words), np.uint8)),
                                             np.r_[0, ends[:-1]], ends))
        self.classes = character_classes()

    def split(self, points: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Where pre-tokens begin among the code points; ``edges`` are the places of separators between texts."""
        kind = self.classes[points]
        kind[edges] = EDGE
        new = np.r_[True, kind[1:] != kind[:-1]]
        begins = np.flatnonzero(new)
        ends = np.r_[begins[1:], len(points)]
        run = kind[begins]
        starts = new.copy()
        # White space before other text gives up its last character, which goes with that text if it is a blank.
        spaces = (run == BLANK) & np.r_[run[1:] != EDGE, False]
        starts[ends[spaces] - 1] = True
        joined = ends[spaces][points[ends[spaces] - 1] == 32]
        starts[joined] = False
        # A lone apostrophe takes a known ending with it; what is left of the word stands for itself.
        quote = begins[(ends - begins == 1) & (points[begins] == ord("'")) & starts[begins]]
        padded = np.r_[points, np.zeros(3, points.dtype)]
        for ending in ENDINGS:
            hit = np.logical_and.reduce([padded[quote + k] == ord(c) for k, c in enumerate(ending, 1)])
            starts[quote[hit] + 1] = False
            rest = quote[hit] + 1 + len(ending)
            starts[rest[rest < len(points)]] = True
        return np.flatnonzero(starts)

    def _ids(self, octets: bytes, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pre-tokens [begin, end) of ``octets``, and how many each has."""
        hashes = span_hashes(prefix_codes(np.frombuffer(octets, np.uint8)), begins, ends)
        whole = self.known.find(hashes)
        missed = np.flatnonzero(whole < 0)
        keys, first, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
        seen, parts = _remembered.setdefault(self.name, {}), []
        if len(seen) > REMEMBERED:
            seen.clear()
        at = missed[first]
        for key, a, b in zip(keys.tolist(), begins[at].tolist(), ends[at].tolist()):
            if (ids := seen.get(key)) is None:
                ids = seen[key] = merged(octets[a:b], self.ranks)
            parts.append(ids)
        n_parts = np.array([len(p) for p in parts], np.int64)
        counts = np.ones(len(begins), np.int64)
        counts[missed] = n_parts[which]
        at = np.cumsum(counts) - counts
        out = np.empty(counts.sum(), np.int64)
        out[at[whole >= 0]] = self.ids[whole[whole >= 0]]
        flat = np.array([i for p in parts for i in p], np.int64)
        out[spread(at[missed], counts[missed])] = flat[spread((np.cumsum(n_parts) - n_parts)[which], counts[missed])]
        return out, counts

    def _block(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of all texts together: the ids, how many each pre-token has, and the characters where pre-tokens begin."""
        data = "\n".join([*texts, ""])
        points = np.frombuffer(data.encode("utf-32-le"), "<u4")
        edges = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = self.split(points, edges)
        width = np.ones(len(points) + 1, np.int32)
        for least in (0x80, 0x800, 0x10000):
            width[1:] += points >= least
        width[0] = 0
        at = np.cumsum(width, dtype=np.int64)
        begins, ends = at[starts], at[np.r_[starts[1:], len(points)]]
        real = np.isin(starts, edges, assume_unique=True, invert=True)
        ids, counts = self._ids(data.encode(), begins[real], ends[real])
        return ids, counts, starts[real]

    def encode(self, texts: list[str], block: int = BLOCK_CHARS) -> Iterator[tuple[int, np.ndarray]]:
        """(number of the text, ids) for all texts in order; a long text comes in several pieces."""
        for a, b in ranges([len(t) for t in texts], block):
            if b - a > 1 or len(texts[a]) <= block:
                ids, counts, starts = self._block(texts[a:b])
                bounds = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts[a:b]]))
                yield from enumerate(np.split(ids, np.r_[0, np.cumsum(counts)][bounds[1:-1]]), a)
                continue
            text, at, size = texts[a], 0, block
            while at < len(text):
                ids, counts, starts = self._block([text[at : at + size]])
                if at + size < len(text):
                    # What follows may still change the last two pre-tokens; they are done again.
                    if len(starts) < 3:
                        size *= 2
                        continue
                    ids, stop = ids[: len(ids) - counts[-2:].sum()], int(starts[-2])
                else:
                    stop = len(text) - at
                yield a, ids
                at, size = at + stop, block

    def decode(self, ids: np.ndarray) -> bytes:
        return self.letters[spread(self.starts[ids], self.sizes[ids])].tobytes()


def token_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens`` and digests of the ids (decimal, joined by commas) and of the text decoded from them.

    ``vocabulary`` is a rank file that the driver can read; executors get the tables
    made from it.  A NULL text is empty and has no tokens.  Every row gives a row, also
    where ids repeat or are NULL.
    """
    sent = docs.sparkSession.sparkContext.broadcast(BytePairs(read_ranks(vocabulary)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = sent.value
        for doc_ids, texts in id_texts(batches):
            n, digests = [0] * len(texts), [(hashlib.sha256(), hashlib.sha256()) for _ in texts]
            for i, ids in coder.encode([t.decode(errors="replace") for t in texts]):
                if len(ids):
                    of_ids, of_text = digests[i]
                    of_ids.update(("," if n[i] else "").encode() + ",".join(map(str, ids.tolist())).encode())
                    of_text.update(coder.decode(ids))
                    n[i] += len(ids)
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(n, pa.int64()), *(pa.array([d[k].hexdigest() for d in digests], pa.string()) for k in (0, 1))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return text_rows(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
