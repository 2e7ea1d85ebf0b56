"""Language identification by prediction by partial matching.

Each language has a context tree over bytes: how often each byte followed each
run of up to three bytes.  A byte that a context has not seen is reached by
escaping to the next shorter context, at the escape's cost.  The counts are
frozen after training, so a text's exact code length under every language is a
plain sum, and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.llm.texts import blocks, held_out, id_texts, text_rows

ORDER = 3
# Training reads about this many documents of every language, chosen by a hash of their id; longer documents are left out.
TRAIN_DOCUMENTS = 400
TRAIN_MAX_CHARS = 8000
UNKNOWN = "und"


class ContextTrees:
    """Code lengths in bits of every next byte after every context, for all languages at once."""

    def __init__(self, samples: dict[str, list[bytes]]):
        """``samples``: training texts by language."""
        self.languages = sorted(samples)
        joined = {k: np.frombuffer(b"\n".join([b"", *samples[k], b""]).lower(), np.uint8) for k in self.languages}
        seen = np.unique(np.concatenate([*joined.values(), np.array([10], np.uint8)]))
        self.size = a = len(seen) + 1  # symbol 0 stands for all bytes that training has not seen
        self.symbol = np.zeros(256, np.int64)
        self.symbol[seen] = np.arange(1, a)
        # Contexts are numbered by their bytes; only the longest ones that occur get rows of their own.
        grams = [self._contexts(self.symbol[v], ORDER) for v in joined.values()]
        known = np.unique(np.concatenate([*grams, np.zeros(1, np.int64)]))
        self.row = np.zeros(a**ORDER, np.int32)
        self.row[known] = np.arange(1, len(known) + 1)
        bits = np.empty((len(known) + 1 + a**2, a, len(self.languages)), np.float32)
        for i, k in enumerate(self.languages):
            bits[:, :, i] = self._code_lengths(self.symbol[joined[k]], known)
        self.bits = bits.reshape(bits.shape[0] * a, len(self.languages))
        # A context that no language has seen shares the row of its last two bytes.
        missing = self.row == 0
        self.row[missing] = len(known) + 1 + np.flatnonzero(missing) % a**2

    def _contexts(self, s: np.ndarray, order: int) -> np.ndarray:
        """The number of the ``order`` symbols before each position from ``order`` on."""
        out = np.zeros(max(len(s) - order, 0), np.int64)
        for k in range(order):
            out = out * self.size + s[k : k + len(out)]
        return out

    def _code_lengths(self, s: np.ndarray, known: np.ndarray) -> np.ndarray:
        a = self.size
        p = np.full((1, a), 1 / a)
        for order in range(ORDER + 1):
            context = self._contexts(s, order)
            rows = known if order == ORDER else np.arange(a**order)
            at = np.searchsorted(rows, context)
            n = np.bincount(at * a + s[order:], minlength=len(rows) * a).reshape(-1, a).astype(np.float32)
            total, kinds = n.sum(1, keepdims=True), (n > 0).sum(1, keepdims=True)
            shorter = p[rows % a ** (order - 1)] if order else p
            # The escape's share is the number of different bytes seen; it goes to the unseen ones.
            rest = np.where(n > 0, 0, shorter)
            escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1)
            p_next = np.where(n > 0, n / np.maximum(total + kinds, 1),
                              escape * rest / np.maximum(rest.sum(1, keepdims=True), 1e-30))
            if order == ORDER:
                return -np.log2(np.maximum(np.concatenate([p[:1], p_next, p]), 1e-12))
            p = p_next
        raise AssertionError

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits of each text under each language."""
        out = np.zeros((len(texts), len(self.languages)))
        for a, b in blocks(texts, 1 << 20):
            data = (b"\n" * ORDER + (b"\n" * ORDER).join(texts[a:b]) + b"\n" * ORDER).lower()
            s = self.symbol[np.frombuffer(data, np.uint8)]
            cost = self.bits[self.row[self._contexts(s, ORDER)] * np.int64(self.size) + s[ORDER:]]
            starts = np.cumsum([0] + [len(t) + ORDER for t in texts[a:b]])[:-1]
            out[a:b] = np.add.reduceat(cost, starts, axis=0)
        return out


def learn(docs: DataFrame, max_documents: int = TRAIN_DOCUMENTS) -> ContextTrees:
    """Train on a bounded sample of each language, from the rows that are not held out.

    Rows without language or text are not used.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang").where(
        F.col("lang").isNotNull() & (F.length("text").between(1, TRAIN_MAX_CHARS)) & ~held_out(F.col("doc_id")))
    have = rows.groupBy("lang").count()
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = (rows.join(F.broadcast(have), "lang").where(turn * F.col("count") < max_documents)
              .select("lang", "doc_id", "text").collect())
    by_language: dict[str, list[bytes]] = {}
    for r in sorted(sample):
        by_language.setdefault(r["lang"], []).append(r["text"].encode())
    return ContextTrees(by_language)


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs``.

    The score is the winner's share of the probability when each language is as
    likely as its code is short, per 16 bytes of text.  A NULL text or one without
    letters is ``und`` with score 0, as is every text when nothing was learnt.
    """
    sent = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = sent.value
        names = np.array([*trees.languages, UNKNOWN], object)
        for ids, texts in id_texts(batches):
            lettered = np.array([any(map(str.isalpha, t.decode())) for t in texts]) & (len(names) > 1)
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if lettered.any():
                bits = trees.code_lengths(texts)
                bits -= bits.min(1, keepdims=True)
                share = 1 / np.exp2(-bits * (16 / np.maximum([len(t) for t in texts], 16))[:, None]).sum(1)
                best, score = np.where(lettered, bits.argmin(1), best), np.where(lettered, share, 0)
            yield pa.RecordBatch.from_arrays([ids, pa.array(names[best], pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    return text_rows(docs, "doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
