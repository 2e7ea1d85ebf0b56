"""A positional inverted index over documents, and exact phrase and proximity search in it.

The index is cut by document: each row covers one block of documents and holds
its sorted terms with the places where each occurs.  Building it moves no
postings between machines, and each block is searched by itself.  A search
starts from a phrase's rarest term, counted over the whole index, and narrows
its places with the lists of the other terms, each shifted by the term's offset
in the phrase, so common terms are looked up only where the rare ones stand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.llm.texts import hashed_words, id_texts, stored, text_rows, word_bytes

# Words are runs of letters and digits; every character beyond ASCII belongs to a word.
WORD = word_bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
PHRASE_WORDS = 10
INDEX_BLOCK_BYTES = 3 << 20
# Phrases of a search are sent to every block in lots of at most so many windows, one pass over the index each.
WINDOWS_PER_PASS = 500_000

INDEX_SCHEMA = "doc_ids array<long>, n_words array<long>, terms binary, counts binary, places binary"
MATCH_SCHEMA = "doc_id long, item_id long, start long, stop long, exact boolean"


def _index_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in id_texts(batches, INDEX_BLOCK_BYTES):
        words, n_words = hashed_words(texts, WORD)
        places = np.argsort(words, kind="stable")
        words = words[places]
        first = np.flatnonzero(np.r_[True, words[1:] != words[:-1]][: len(words)])
        yield pa.RecordBatch.from_arrays(
            [pa.array([ids.to_pylist()], pa.list_(pa.int64())), pa.array([n_words], pa.list_(pa.int64())),
             pa.array([words[first].tobytes()], pa.binary()),
             pa.array([np.diff(np.r_[first, len(words)]).astype("<u4").tobytes()], pa.binary()),
             pa.array([places.astype("<u4").tobytes()], pa.binary())],
            ["doc_ids", "n_words", "terms", "counts", "places"])


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index every whole text and store the index in the shared checkpoint folder.

    A NULL or empty text has no words but keeps its place in the index; rows that
    share an id are indexed as separate texts.
    """
    return stored(text_rows(docs, id_col, text_col).mapInArrow(_index_blocks, INDEX_SCHEMA), "postings")


def document_lengths(index: DataFrame) -> DataFrame:
    """One row per indexed text: its id and number of words."""
    return index.select(F.explode(F.arrays_zip("doc_ids", "n_words")).alias("d")).select(
        F.col("d.doc_ids").alias("doc_id"), F.col("d.n_words").alias("n_words"))


def phrase_windows(item_ids: list[int], texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``size`` words of every item: item ids, term hashes (padded) and lengths.

    An item with fewer words, but not none, is one window.
    """
    words, counts = hashed_words(texts, WORD)
    stops = np.cumsum(counts)
    n = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    item = np.repeat(np.arange(len(counts)), n)
    start = np.repeat(stops - counts, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    length = np.minimum(counts, size)[item]
    terms = np.r_[words, np.zeros(size, np.uint64)][start[:, None] + np.arange(size)]
    return np.asarray(item_ids, np.int64)[item], terms, length


def _term_counts(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How often each of the sorted ``terms`` occurs in the whole index."""
    def count(batches):
        for batch in batches:
            for held, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held, n = np.frombuffer(held, np.uint64), np.frombuffer(n, "<u4")
                at = np.searchsorted(held, terms)
                found = np.flatnonzero(np.r_[held, np.uint64(0)][at] == terms)
                found = found[at[found] < len(held)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(n[at[found]], pa.int64())],
                                                 ["term", "n"])

    total = np.zeros(len(terms), np.int64)
    for term, n in (index.select("terms", "counts").mapInArrow(count, "term long, n long")
                    .groupBy("term").agg(F.sum("n")).collect()):
        total[term] = n
    return total


def _search_block(row: dict, items: np.ndarray, terms: np.ndarray, length: np.ndarray, order: np.ndarray,
                  reach: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Matches in one block; ``order`` lists each window's offsets from its rarest term to its commonest."""
    held, n = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["counts"], "<u4").astype(np.int64)
    places = np.frombuffer(row["places"], "<u4").astype(np.int64)
    if not len(held):
        return
    n_words = np.asarray(row["n_words"], np.int64)
    doc_stops = np.cumsum(n_words)
    # One sorted list of (term, place): a posting list is a stretch of it.
    postings = np.repeat(np.arange(len(held)) << 32, n) + places
    firsts = np.cumsum(n) - n
    at = np.minimum(np.searchsorted(held, terms), len(held) - 1)
    used = np.arange(terms.shape[1]) < length[:, None]
    live = np.flatnonzero(((held[at] == terms) | ~used).all(axis=1))
    if not len(live):
        return
    rare = at[live, order[live, 0]]
    window = np.repeat(live, n[rare])
    spot = np.arange(n[rare].sum()) - np.repeat(np.cumsum(n[rare]) - n[rare], n[rare]) + np.repeat(firsts[rare], n[rare])
    anchor = places[spot]
    doc = np.searchsorted(doc_stops, anchor, side="right")
    for exact in (True, False) if reach else (True,):
        w, p, d = window, anchor, doc
        for k in range(1, terms.shape[1]):
            more = k < length[w]
            term = at[w, order[w, k]] << 32
            if exact:
                wanted = term + p + order[w, k] - order[w, 0]
                ok = postings[np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)] == wanted
            else:
                low = np.maximum(p - reach, doc_stops[d] - n_words[d])
                near = postings[np.minimum(np.searchsorted(postings, term + low), len(postings) - 1)]
                ok = (near >= term + low) & (near <= term + np.minimum(p + reach, doc_stops[d] - 1))
            keep = ok | ~more
            w, p, d = w[keep], p[keep], d[keep]
        start = p - order[w, 0] if exact else p
        stop = start + length[w] if exact else p + 1
        base = doc_stops[d] - n_words[d]
        inside = (start >= base) & (stop <= doc_stops[d])
        yield d[inside], items[w[inside]], (start - base)[inside], (stop - base)[inside], exact


def _joined(doc, item, start, stop):
    """Unite overlapping and touching spans of the same document and item."""
    order = np.lexsort((start, item, doc))
    doc, item, start, stop = doc[order], item[order], start[order], stop[order]
    # Spans of one item have one length, so their stops rise with their starts.
    new = np.r_[True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (start[1:] > stop[:-1])][: len(doc)]
    first = np.flatnonzero(new)
    last = np.r_[first[1:] - 1, len(doc) - 1][: len(first)]
    return doc[first], item[first], start[first], stop[last]


def search(index: DataFrame, items: DataFrame, id_col: str = "item_id", text_col: str = "text",
           size: int = PHRASE_WORDS, reach: int = 0) -> DataFrame:
    """Word spans [start, stop) of documents that match a run of ``size`` words of an item.

    ``exact`` rows are phrase matches, united where they overlap.  With ``reach``,
    further rows (``exact`` false) mark each place of a run's rarest term that has all
    the run's other terms within ``reach`` words in the same document, in any order.
    Items are read in lots, so any number of them may be searched; NULL or empty
    items match nothing.
    """
    out = None
    ids, texts, held = [], [], 0
    for row in [*_lots(text_rows(items, id_col, text_col)), None]:
        if row is not None:
            ids.append(row[0])
            texts.append((row[1] or "").encode())
            held += len(texts[-1]) // 2 + 1
        if (row is None and ids) or held >= WINDOWS_PER_PASS:
            found = _search_lot(index, *phrase_windows(ids, texts, size), reach)
            out = found if out is None else out.unionByName(found)
            ids, texts, held = [], [], 0
    return index.sparkSession.createDataFrame([], MATCH_SCHEMA) if out is None else out


def _lots(items: DataFrame) -> Iterator:
    return items.where("doc_id is not null").toLocalIterator()


def _search_lot(index: DataFrame, items: np.ndarray, terms: np.ndarray, length: np.ndarray, reach: int) -> DataFrame:
    known, where = np.unique(terms, return_inverse=True)
    seen = _term_counts(index, known)[where.reshape(terms.shape)]
    order = np.argsort(np.where(np.arange(terms.shape[1]) < length[:, None], seen, np.iinfo(np.int64).max), axis=1,
                       kind="stable")
    # At most WINDOWS_PER_PASS windows, so what each executor receives is bounded.
    sent = index.sparkSession.sparkContext.broadcast((items, terms, length, order))

    def match(batches):
        for batch in batches:
            for row in batch.to_pylist():
                for doc, item, start, stop, exact in _search_block(row, *sent.value, reach):
                    doc, item, start, stop = _joined(doc, item, start, stop)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.asarray(row["doc_ids"], object)[doc], pa.int64()), pa.array(item, pa.int64()),
                         pa.array(start, pa.int64()), pa.array(stop, pa.int64()), pa.array(np.full(len(doc), exact))],
                        ["doc_id", "item_id", "start", "stop", "exact"])

    return index.mapInArrow(match, MATCH_SCHEMA)


def contamination(docs: DataFrame, items: DataFrame, size: int = PHRASE_WORDS, reach: int = 0) -> DataFrame:
    """Per document: its words, the words inside any matched run, and the items found.

    Returns doc_id, n_words, n_hit, items (sorted texts of the ids with exact
    matches) and near_items (how many items match by proximity).  Documents without
    text have 0 words.  Rows sharing an id are reported together, as one document
    with the words of both, NULL ids likewise.
    """
    index = build_index(docs)
    found = search(index, items, size=size, reach=reach)
    # Unite the spans of different items: sort them, and count only what lies beyond the furthest stop so far.
    spans = F.array_sort(F.collect_list(F.when(F.col("exact"), F.struct("start", "stop"))))
    covered = F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
                          lambda acc, s: F.struct(
                              (acc["n"] + F.greatest(s["stop"] - F.greatest(s["start"], acc["upto"]),
                                                     F.lit(0).cast("long"))).alias("n"),
                              F.greatest(acc["upto"], s["stop"]).alias("upto")), lambda acc: acc["n"])
    hits = found.groupBy("doc_id").agg(
        covered.alias("n_hit"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id").cast("string")))).alias("items"),
        F.count_distinct(F.when(~F.col("exact"), F.col("item_id"))).alias("near_items"))
    lengths = document_lengths(index).groupBy("doc_id").agg(F.sum("n_words").alias("n_words"))
    d, h = lengths.alias("d"), hits.alias("h")
    return d.join(h, F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")), "left").select(
        "d.doc_id", "d.n_words", F.coalesce("h.n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("h.items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("h.near_items", F.lit(0).cast("long")).alias("near_items"))
