"""Toxicity scores from subword embeddings.

A text is cut into stretches of words.  The vectors of all character n-grams in
a stretch are averaged and go through a linear softmax; embeddings and softmax
are trained together.  A misspelt or unseen word shares most n-grams with the
words it comes from, and so their vectors.  A text scores as its worst stretch,
so a short outburst in a long text is not averaged away.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.llm.texts import BYTE_CODES, blocks, held_out, id_texts, text_rows

NGRAMS = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 3
STRETCH_WORDS = 256
# Training reads at most about this many labelled documents of either class, chosen by a hash of their id.
TRAIN_DOCUMENTS = 1000
# A longer document is left out of training (never of scoring), which bounds what the sample may hold.
TRAIN_MAX_CHARS = 4000
# N-grams found in fewer or more of the training stretches than these shares keep a zero vector:
# the rarest only invite overfitting, and the commonest tell nothing.
SHARES = (0.004, 0.3)
FAINT = 0.3
EPOCHS = 50
RATE = 0.3
DECAY = 2e-3
THRESHOLD = 0.7

# Letters and every byte beyond ASCII; all else separates words.
_SPACE = np.ones(256, bool)
_SPACE[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_CODES = (BYTE_CODES >> np.uint64(32)).astype(np.uint32)


def stretches(texts: list[bytes], n: int = STRETCH_WORDS) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """For blocks of texts: the n-grams of each size, where stretches begin, and the text of each stretch.

    N-grams come as one bucket per byte position, with a mask of those that lie within
    a word; a blank may stand at either end, so they know where a word begins or ends.
    A text's words are dealt evenly to stretches of at most ``n``; a text without
    words has one stretch without n-grams.
    """
    for a, b in blocks(texts, 1 << 20):
        data = np.frombuffer((b" ".join([b"", *texts[a:b]]) + b"     ").lower(), np.uint8)
        space = _SPACE[data]
        begins = np.cumsum([0] + [len(t) + 1 for t in texts[a:b]])
        words = np.flatnonzero(space[:-1] & ~space[1:])
        bounds = np.searchsorted(words, begins)
        counts = np.diff(bounds)
        parts = np.maximum(-(-counts // n), 1)
        text = np.repeat(np.arange(len(counts)), parts)
        part = np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)
        first_word = bounds[text] + part * counts[text] // parts[text]
        starts = np.where(part == 0, begins[text], np.r_[words, 0][first_word])
        codes, before = _CODES[data], np.cumsum(space, dtype=np.int32)
        grams, h, m = [], codes, len(data) - NGRAMS[-1] + 1
        for size in range(2, NGRAMS[-1] + 1):
            h = h[: len(codes) - size + 1] * np.uint32(0x9E3779B1) + codes[size - 1 :]
            if size in NGRAMS:
                bucket = (h[:m] ^ (h[:m] >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BUCKET_BITS)
                grams.append((bucket, before[size - 2 : size - 2 + m] == before[:m]))
        yield grams, starts, text + a


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else np.zeros(0)


def train(texts: list[bytes], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> np.ndarray:
    """Fit embeddings and softmax together and return each n-gram's vote between the classes.

    The softmax is linear in the averaged vectors, so an n-gram's vector times the
    difference of the two class weights is all that scoring needs.  The last entry
    is the bias.  Without both classes in ``labels`` every vote is 0 and the bias
    follows the only class.
    """
    y = np.asarray(labels, float)
    votes = np.zeros((1 << BUCKET_BITS) + 1, np.float32)
    if len(y) == 0 or y.min() == y.max():
        votes[-1] = 0.0 if len(y) == 0 else (4.0 if y[0] else -4.0)
        return votes
    keys, owners, base = [], [], 0
    for grams, starts, text in stretches(texts):
        for bucket, valid in grams:
            at = np.flatnonzero(valid)
            row = np.searchsorted(starts, at, side="right") - 1 + base
            keys.append(row << BUCKET_BITS | bucket[at])
        owners.append(text)
        base += len(text)
    owners = np.concatenate(owners)
    key, n = np.unique(np.concatenate(keys), return_counts=True)
    rows, grams = key >> BUCKET_BITS, key & ((1 << BUCKET_BITS) - 1)
    size = np.maximum(np.bincount(rows, n, base), 1)
    share = np.bincount(grams, minlength=1 << BUCKET_BITS)[grams]
    used = (share >= max(3, SHARES[0] * base)) & (share <= max(3, SHARES[1] * base))
    if not used.any():
        return votes
    rows, grams, weight = rows[used], grams[used], (n / size[rows])[used]
    known, column = np.unique(grams, return_inverse=True)
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.1, (len(known), DIMENSIONS)), rng.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    target = np.stack([1 - y, y], 1)[owners]
    for step in range(1, epochs + 1):
        vectors, softmax, bias = params
        mean = np.stack([np.bincount(rows, v[column] * weight, base) for v in vectors.T], 1)
        logits = mean @ softmax + bias
        p = np.exp(logits - logits.max(1, keepdims=True))
        delta = (p / p.sum(1, keepdims=True) - target) / base
        back = delta @ softmax.T
        grads = [np.stack([np.bincount(column, g[rows] * weight, len(known)) for g in back.T], 1)
                 + DECAY / base * vectors, mean.T @ delta, delta.sum(0)]
        for value, grad, (m, v) in zip(params, grads, moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            value -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    vectors, softmax, bias = params
    learnt = vectors @ (softmax[:, 1] - softmax[:, 0])
    # Faint votes are noise that a text repeating one word would add up.  Without them, the
    # softmax is fitted once more to the stretches' remaining votes.
    learnt[np.abs(learnt) < FAINT * np.abs(learnt).max()] = 0
    z = np.bincount(rows, learnt[column] * weight, base)
    scale, shift = _fit_line(z, y[owners])
    votes[known] = learnt * scale
    votes[-1] = shift
    return votes


def _fit_line(z: np.ndarray, y: np.ndarray, steps: int = 30) -> tuple[float, float]:
    """Scale and shift of the logistic curve that best tells ``y`` from ``z``, by damped Newton steps.

    Both classes weigh the same, so a threshold means the same however rare one of them is in the sample.
    """
    weight = np.where(y > 0, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    unit = max(float(np.abs(z).max()), 1e-12)
    x, w = np.stack([z / unit, np.ones(len(z))], 1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        slope = x.T @ (x * (weight * p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        w -= np.clip(np.linalg.solve(slope, x.T @ (weight * (p - y)) + 1e-3 * w), -5, 5)
    return w[0] / unit, w[1]


def score(texts: list[bytes], votes: np.ndarray) -> np.ndarray:
    """The probability of toxicity of each text's worst stretch; a text without letters has the bias alone."""
    out = np.full(len(texts), -np.inf)
    for grams, starts, text in stretches(texts):
        total = sum(_sums(votes[bucket] * valid, starts) for bucket, valid in grams)
        n = sum(_sums(valid.astype(np.int32), starts) for _, valid in grams)
        np.maximum.at(out, text, total / np.maximum(n, 1) + votes[-1])
    return 1 / (1 + np.exp(-np.clip(out, -50, 50)))


def learn(docs: DataFrame, labels: DataFrame, max_documents: int = TRAIN_DOCUMENTS) -> np.ndarray:
    """Train on a bounded sample of the labelled documents that are not held out.

    Only ``text`` and ``labels.toxic`` are read.  The sample holds about
    ``max_documents`` documents of either class.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    have = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    share = F.when(F.col("toxic") == 1, F.lit(max_documents / max(have.get(1, 0), 1))).otherwise(
        F.lit(max_documents / max(have.get(0, 0), 1)))
    chosen = known.where(turn < share * (1 << 30)).select(F.col("doc_id").alias("_id"), "toxic")
    texts = text_rows(docs, "doc_id", "text").where(F.length("text") <= TRAIN_MAX_CHARS)
    sample = sorted(texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "toxic")
                    .collect())
    return train([(r["text"]).encode() for r in sample], np.array([r["toxic"] for r in sample]))


def toxicity(docs: DataFrame, votes: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``; a NULL text scores like an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(votes)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in id_texts(batches):
            yield pa.RecordBatch.from_arrays([ids, pa.array(score(texts, sent.value))], ["doc_id", "score"])

    return text_rows(docs, "doc_id", "text").mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, votes: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""
    sent, at = docs.sparkSession.sparkContext.broadcast(votes), docs.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(at).cast(pa.large_binary()).to_pylist()]
            yield batch.filter(pa.array(score(texts, sent.value) < threshold))

    return docs.mapInArrow(run, docs.schema)
