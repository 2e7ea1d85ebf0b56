"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join follows the prefix principle.  With a document's shingles ordered from
rare to common, two similar documents must share one of their first few; if both
prefixes are lengthened by l - 1 shingles, they must share l.  Each document
chooses l by what its candidates are likely to cost: a longer prefix is more to
look up but leaves fewer to verify.

Documents of which too many shingles occur nowhere else have no partner, and drop
out before any text is moved.  Those left fall into neighbourhoods that share
rare shingles, and each neighbourhood is joined by itself, in blocks if it is
large.  There, a document is compared only with those not yet connected to it, so
a group of thousands of near copies needs few comparisons and gives one link per
document, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmill.llm.components import components
from seriesmill.llm.texts import BLANKS, hashed_words, id_texts, mix, stored, text_rows, word_bytes

SHINGLE_WORDS = 5
SIMILARITY = 75  # per cent
DOCUMENTS_PER_BUCKET = 5000
TOKENS_PER_BLOCK = 4_000_000
MAX_MATCHES = 6
COPY_TASKS = 16
WORD = word_bytes(BLANKS)


def shingle_sets(texts: list[bytes], size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than ``size`` are one shingle, none are none."""
    words, counts = hashed_words(texts, WORD)
    m = max(len(words) - size + 1, 0)
    h = np.zeros(m, np.uint64)
    for k in range(size):
        h = h * np.uint64(0x9E3779B97F4A7C15) + words[k : k + m]
    h, out, start = mix(h), [], 0
    for n in counts.tolist():
        if n >= size:
            out.append(np.unique(h[start : start + n - size + 1]))
        elif n:
            short = np.uint64(n)
            for w in words[start : start + n]:
                short = np.uint64((int(short) * 0x9E3779B97F4A7C15 + int(w)) & 0xFFFFFFFFFFFFFFFF)
            out.append(mix(np.array([short])))
        else:
            out.append(np.zeros(0, np.uint64))
        start += n
    return out


def least_overlap(n):
    """How many of its ``n`` shingles a document must share with any similar one."""
    return -(-SIMILARITY * n // 100)


def _pack(columns: dict[str, tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in columns.values()], list(columns))


def _bucketed(buckets: int):
    """Deal every document's shingles to buckets by hash, packed per batch of documents.

    A row lists only the documents that have shingles in its bucket, so the rows hold
    about as many bytes however many buckets there are.  The batch's documents stand in a
    bucket of their own, below 0.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in id_texts(batches):
            sets = shingle_sets(texts)
            n = np.array([len(s) for s in sets], np.int64)
            tokens, doc = np.concatenate(sets), np.repeat(np.arange(len(sets)), n)
            signs = np.zeros((2, len(sets)), np.uint64)
            filled = np.flatnonzero(n)
            starts = (np.cumsum(n) - n)[filled]
            if len(filled):
                signs[0, filled] = np.add.reduceat(mix(tokens ^ np.uint64(0x5BD1E995)), starts)
                signs[1, filled] = np.add.reduceat(mix(tokens + np.uint64(0x27D4EB2F)), starts)
            bucket = ((tokens >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
            batch = int(mix(np.array([ids.to_numpy(zero_copy_only=False).view(np.uint64).sum() + signs[0].sum()]))[0]) >> 1
            yield _bucket_rows(batch, [(-1 - batch, ids.to_numpy(zero_copy_only=False), signs[1], n, signs[0], None, None)])
            rows = []
            for b in np.flatnonzero(np.diff(bounds)).tolist():
                at = order[bounds[b] : bounds[b + 1]]
                held, counts = np.unique(doc[at], return_counts=True)
                rows.append((b, held, None, None, signs[0, held], counts, tokens[at] & np.uint64(0xFFFFFFFF)))
            yield _bucket_rows(batch, rows)
    return run


# ``ids`` are places within the batch, except in buckets below 0, where they are the documents' ids.
HEAD = "batch long, bucket long, ids binary, other binary, sizes binary, signs binary, counts binary"


def _bucket_rows(batch: int, rows: list[tuple]) -> pa.RecordBatch:
    buckets, *columns = zip(*rows) if rows else ((),) * 7
    kinds = ("<u4" if not buckets or buckets[0] >= 0 else "<i8", "<u8", "<u4", "<u8", "<u4", "<u4")
    return _pack({"batch": ([batch] * len(buckets), pa.int64()), "bucket": (buckets, pa.int64())}
                 | {name: ([None if x is None else x.astype(kind).tobytes() for x in column], pa.binary())
                    for name, column, kind in zip(("ids", "other", "sizes", "signs", "counts", "tokens"), columns, kinds)})


def _shared_in_bucket(table: pa.Table) -> pa.Table:
    """Replace each document's shingles in a bucket by how many of them other documents have too.

    Documents with equal shingle sets count as one.  Only 32 bits of a hash are
    compared within its bucket; a rare false match merely keeps a document for the
    exact steps.
    """
    if table.column("bucket")[0].as_py() < 0:
        return table.drop_columns(["tokens"])
    rows = table.select(["signs", "counts", "tokens"]).to_pylist()
    counts = [np.frombuffer(r["counts"], "<u4") for r in rows]
    sign = np.concatenate([np.repeat(np.frombuffer(r["signs"], np.uint64), c) for r, c in zip(rows, counts)])
    tokens = np.concatenate([np.frombuffer(r["tokens"], "<u4") for r in rows])
    shared = np.zeros(len(tokens), np.int64)
    if len(tokens):
        order = np.argsort(tokens, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(tokens[order]) != 0])
        s = sign[order]
        differ = np.minimum.reduceat(s, first) != np.maximum.reduceat(s, first)
        shared[order] = np.repeat(differ, np.diff(np.r_[first, len(s)]))
    upto, at, out = np.r_[0, np.cumsum(shared)], 0, []
    for c in counts:
        ends = at + np.cumsum(c.astype(np.int64))
        out.append(np.diff(upto[np.r_[at, ends]]).astype("<u4").tobytes())
        at = ends[-1] if len(ends) else at
    return table.set_column(table.schema.get_field_index("counts"), "counts", pa.array(out, pa.binary())).drop_columns(["tokens"])


def _unpacked(table: pa.Table) -> pa.Table:
    """One row per document of a batch, its shared shingles summed over all buckets."""
    rows = table.to_pylist()
    heads = [r for r in rows if r["bucket"] < 0]
    # A repeated batch has every bucket more than once; each copy has the same sums.
    head, copies = heads[0], len(heads)
    shared = np.zeros(len(head["ids"]) // 8, np.int64)
    for r in rows:
        if r["bucket"] >= 0:
            shared[np.frombuffer(r["ids"], "<u4")] += np.frombuffer(r["counts"], "<u4")
    shared //= copies
    columns = [np.frombuffer(head["ids"], np.int64), np.frombuffer(head["sizes"], "<u4").astype(np.int64), shared,
               np.frombuffer(head["signs"], np.int64), np.frombuffer(head["other"], np.int64)]
    return pa.table([np.tile(c, copies) for c in columns], ["doc_id", "n_shingles", "n_shared", "sign", "other"])


def shingle_statistics(docs: DataFrame) -> DataFrame:
    """Per document: its number of shingles, how many occur elsewhere, and a 128-bit signature of the set."""
    buckets = docs.count() // DOCUMENTS_PER_BUCKET + 1
    dealt = docs.mapInArrow(_bucketed(buckets), f"{HEAD}, tokens binary")
    shared = dealt.groupBy("bucket").applyInArrow(_shared_in_bucket, HEAD)
    return stored(shared.groupBy("batch").applyInArrow(
        _unpacked, "doc_id long, n_shingles long, n_shared long, sign long, other long"), "shingle-statistics")


def _need(n: Column) -> Column:
    return F.ceil(n * SIMILARITY / 100).cast("long")


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in id_texts(batches):
        sets = shingle_sets(texts)
        yield _pack({"doc_id": (ids, pa.int64()), "shingles": ([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})


def rare_first(sets: DataFrame) -> DataFrame:
    """Per document: ``n`` shingles, of which ``alone`` are in no other document; the others from rare to common."""
    tokens = sets.select("doc_id", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    held = (tokens.join(common, "token").groupBy("doc_id", "n")
            .agg(F.array_sort(F.collect_list(F.struct("df", "token"))).alias("held")))
    return held.select("doc_id", "n", (F.col("n") - F.size("held")).alias("alone"), F.col("held.token").alias("tokens"))


def join_block(ids: np.ndarray, n: np.ndarray, alone: np.ndarray, held: np.ndarray,
               tokens: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all documents of a block which similar pairs connect.

    ``tokens`` holds the shingles of all documents, ``held`` of each, in the same
    global order everywhere and ranking after the ``alone`` ones.
    """
    m = len(ids)
    doc = np.repeat(np.arange(m), held)
    starts = np.cumsum(held) - held
    known, token = np.unique(tokens, return_inverse=True)
    df = np.bincount(token, minlength=len(known))
    # The number of matches a shingle's place asks for: 1 within the plain prefix, then one more for each further place.
    place = np.arange(len(doc)) - np.repeat(starts, held) + alone[doc] + 1
    level = np.maximum(place - (n - least_overlap(n))[doc], 1)
    inside = np.flatnonzero(level <= MAX_MATCHES)
    # Looking up costs the length of the lists.  At most lookups / l documents can match l times, and each
    # costs a pass over its shingles to verify.
    spent = np.zeros((m, MAX_MATCHES))
    np.add.at(spent, (doc[inside], level[inside] - 1), df[token[inside]])
    spent = np.cumsum(spent, axis=1)
    matches_asked = np.arange(1, MAX_MATCHES + 1)
    cost = spent * (1 + n[:, None] / matches_asked)
    # A short document may share fewer shingles with a similar one than MAX_MATCHES.
    wanted = np.argmin(np.where(matches_asked <= least_overlap(n)[:, None], cost, np.inf), axis=1) + 1
    inside = inside[level[inside] <= wanted[doc[inside]]]
    own = np.searchsorted(doc[inside], np.arange(m + 1))
    p_token, p_level = token[inside], level[inside]
    open_, links = np.ones(m, bool), []
    by_token = first = None
    rebuilt = 0

    def postings():
        live = np.flatnonzero(open_[doc[inside]])
        order = live[np.argsort(p_token[live], kind="stable")]
        return order, np.searchsorted(p_token[order], np.arange(len(known) + 1))

    member = np.zeros(len(known), bool)
    for seed in np.argsort(n, kind="stable"):
        if not open_[seed]:
            continue
        open_[seed] = False
        queue = [seed]
        while queue:
            x = queue.pop()
            left = int(open_.sum())
            if not left:
                return links
            if by_token is None or left * 2 < rebuilt:
                (by_token, first), rebuilt = postings(), left
            mine = slice(own[x], own[x + 1])
            lo, hi = first[p_token[mine]], first[p_token[mine] + 1]
            size = hi - lo
            hit = by_token[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(lo, size)]
            y = doc[inside[hit]]
            both = np.minimum(wanted[x], wanted[y])
            ok = open_[y] & (np.maximum(np.repeat(p_level[mine], size), p_level[hit]) <= both)
            matches = np.bincount(y[ok], minlength=m)
            found = np.flatnonzero(matches >= np.minimum(wanted[x], wanted))
            if not len(found):
                continue
            member[token[starts[x] : starts[x] + held[x]]] = True
            spots = np.arange(held[found].sum()) - np.repeat(np.cumsum(held[found]) - held[found], held[found])
            overlap = np.add.reduceat(member[token[spots + np.repeat(starts[found], held[found])]].astype(np.int64),
                                      np.cumsum(held[found]) - held[found])
            member[token[starts[x] : starts[x] + held[x]]] = False
            near = found[100 * overlap >= SIMILARITY * (n[x] + n[found] - overlap)]
            open_[near] = False
            queue += near.tolist()
            links += [(int(ids[x]), int(ids[y])) for y in near]
    return links


def _joined(table: pa.Table) -> pa.Table:
    columns = [table.column(c).to_numpy() for c in ("doc_id", "n", "alone")]
    tokens = table.column("tokens").combine_chunks()
    links = join_block(*columns, tokens.value_lengths().to_numpy().astype(np.int64), tokens.flatten().to_numpy())
    a, b = zip(*links) if links else ((), ())
    return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def neighbourhoods(ordered: DataFrame) -> DataFrame:
    """``doc_id`` and ``home`` of all documents that share a shingle of their plain prefixes with another."""
    prefix = F.slice("tokens", 1, F.greatest(F.col("n") - _need(F.col("n")) + 1 - F.col("alone"), F.lit(0)).cast("int"))
    rare = ordered.select("doc_id", F.explode(prefix).alias("token"))
    centre = rare.groupBy("token").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b != last")
    found = components(rare.join(centre, "token").select(F.col("doc_id").alias("a"), "b").distinct())
    homes = found.select(F.col("a").alias("doc_id"), F.col("b").alias("home"))
    return homes.unionByName(homes.select(F.col("home").alias("doc_id"), "home").distinct())


def similar_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) between similar documents that connect every document to all it is connected with."""
    ordered = stored(rare_first(sets), "rare-first")
    placed = ordered.join(neighbourhoods(ordered), "doc_id")
    blocks = placed.groupBy("home").agg(F.ceil(F.sum(F.size("tokens")) / TOKENS_PER_BLOCK).cast("int").alias("blocks"))
    # Every two blocks of a neighbourhood meet once; a neighbourhood of one block meets itself.
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    met = (placed.join(blocks, "home").withColumn("own", own)
           .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .withColumns({"i": F.least("own", "met"), "j": F.greatest("own", "met")}))
    return (met.select("home", "i", "j", "doc_id", "n", "alone", "tokens").groupBy("home", "i", "j")
            .applyInArrow(_joined, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over similar documents.

    Texts that are NULL, empty or without words have 0 shingles and are linked with
    nothing.  Rows that share an id are one document for its links, each with its own
    number of shingles; rows with a NULL id are left out.
    """
    rows = text_rows(docs, "doc_id", "text").where("doc_id is not null")
    stats = shingle_statistics(rows)
    copies = ["sign", "other", "n_shingles"]
    classes = stats.where("n_shingles > 0").groupBy(*copies).agg(F.min("doc_id").alias("first"), F.count("*").alias("documents"),
                                                                F.max("n_shared").alias("n_shared"))
    chosen = classes.where(F.col("n_shared") >= _need(F.col("n_shingles"))).select(F.col("first").alias("doc_id")).distinct()
    sets = stored(rows.join(chosen, "doc_id", "left_semi").mapInArrow(_sets, "doc_id long, shingles array<long>"),
                  "shingle-sets")
    found = components(similar_links(sets)).select(F.col("a").alias("first"), F.col("b").alias("root"))
    # Most documents have no copy and no link, and are their own component.  The others are dealt
    # over several tasks for every text, so that the copies of one text do not all meet in one.
    rooted = (classes.join(found, "first", "left").where("documents > 1 or root is not null")
              .select(*copies, F.coalesce("root", "first").alias("root"),
                      F.explode(F.sequence(F.lit(0), F.lit(COPY_TASKS - 1))).alias("task")))
    return (stats.withColumn("task", F.pmod(F.xxhash64("doc_id"), F.lit(COPY_TASKS)).cast("int")).join(rooted, [*copies, "task"], "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")))
