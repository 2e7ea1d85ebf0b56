"""Text operators against brute force on small rows, with NULLs, empty texts, repeated rows and clashing columns."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seriesmill.llm import (components, fingerprints, hosts, language, line_dedup, packing, phrase_index, shingle_join,
                            texts, token_totals, toxicity)

# Made-up words and texts for these tests.
SYLLABLES = ["ba", "ko", "ri", "tu", "mel", "son", "via", "dor", "é"]
SCHEMA = "doc_id long, text string, n_lines int, spans string, dropped string"


def _sentence(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    common = [_sentence(rng, 12) for _ in range(3)]
    made = []
    for i in range(60):
        lines = [_sentence(rng, rng.randint(1, 30)) for _ in range(rng.randint(1, 4))]
        if i % 3 == 0:
            lines.insert(rng.randint(0, len(lines)), f" {common[i % 9 // 3].title()}\t")
        made.append("\n".join(lines))
    for i in range(12):  # copies of one text with a few words changed
        words = made[0].split(" ") + _sentence(random.Random(1), 60).split(" ")
        for _ in range(i // 3):
            words[rng.randrange(len(words))] = "x" + str(i)
        made.append(" ".join(words))
    made += [None, "", " \n\t", "ba", made[1], made[1], "a" * 500]
    words = _sentence(random.Random(8), 10).split(" ")
    made += [" ".join(words[:n]) for n in (8, 9, 10)]  # each is similar to the next
    return [(i, t) for i, t in enumerate(made)] + [(1, made[1])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, 7, "other", "other") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_in_several_lots(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 20)
    rng = random.Random(3)
    links = [(rng.randrange(90), rng.randrange(90)) for _ in range(50)] + [(i, i + 1) for i in range(100, 140)]
    root = {x: x for link in links for x in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {r.a: r.b for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: r for x, r in root.items() if x != r}


def _without_repeats(rows):
    seen, expected = {}, {}
    for i, t in sorted(set(rows), key=lambda r: r[0]):
        data = (t or "").encode()
        gone = set()
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone.update(range(s, s + 100))
            seen[data[s : s + 100]] = True
        expected[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    return expected


def test_repeated_lines(rows, docs, empty):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    where = {}
    for i, t in rows:
        for line in (t or "").split("\n"):
            if len(key(line)) >= 40:
                where.setdefault(key(line), set()).add(i)
    expected = {i: "\n".join(x for x in (t or "").split("\n")
                             if len(where.get(key(x), ())) < 5 or max(where[key(x)]) == i) for i, t in rows}
    found = line_dedup.drop_repeated_lines(docs).collect()
    assert {r.doc_id: r.text for r in found} == expected
    assert sum(r.n_dropped for r in found) > 0 and len(found) == len(rows)
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_near_duplicates(rows, docs, empty):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    near = [(a, b) for a in sets for b in sets if a < b and sets[a]
            and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in near:
            root[a] = root[b] = min(root[a], root[b])
    found = shingle_join.near_duplicates(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), root[i]) for i, s in sets.items()}
    assert shingle_join.near_duplicates(empty).count() == 0


def test_shuffled_shingles_do_not_grow_with_the_number_of_buckets(rows):
    batch = pa.RecordBatch.from_pydict({"doc_id": [i for i, _ in rows], "text": [t for _, t in rows]})
    few, many = (sum(b.nbytes for b in shingle_join._bucketed(n)([batch])) for n in (50, 3000))
    assert many < 3 * few


def test_phrases_and_proximity(spark, docs, empty, rows):
    words = rows[2][1].replace("\n", " ").split(" ")[:14]
    items = spark.createDataFrame([(1, " ".join(words[:12])), (2, None), (3, " ".join(reversed(words[:10]))), (4, "")],
                                  "item_id long, text string")
    found = {r.doc_id: r for r in phrase_index.contamination(docs, items, reach=15).collect()}
    assert found[2]["items"] == ["1"] and found[2].n_hit >= min(12, len(words)) and found[2].near_items == 2
    assert sum(r.n_hit > 0 for r in found.values()) == 1
    assert phrase_index.contamination(empty, items).count() == 0


def test_packing_round_trip(rows, docs, empty):
    encode = packing.encoder(packing.default_vocabulary()).encode_ordinary
    found = packing.pack(docs, size=64, open_sequences=4).collect()
    total = sum(len(encode(t or "")) + 1 for _, t in rows)
    assert sum(r.length for r in found) == total
    places = {}
    for r in found:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(places) <= 1.15 * total / 64
    assert packing.pack(empty).count() == 0


def test_fingerprints(rows, docs, empty):
    found = fingerprints.compare_with_next(docs).collect()
    assert len(found) == len(rows)
    by_text = {}
    for r in found:
        by_text.setdefault(dict(rows)[r.doc_id] or "", set()).add(r.fingerprint)
    assert all(len(v) == 1 for v in by_text.values())
    long = "".join(f"{i} " for i in range(3000)).encode()
    a, b = fingerprints.fingerprint([long, b"inserted " + long])
    assert fingerprints.contained(a, b) > 0.95
    assert fingerprints.compare_with_next(empty).count() == 0


def test_language_code_lengths():
    trees = language.ContextTrees({"x": [b"abab abab ab"] * 20, "y": [b"cdcd cdcd cd"] * 20})
    bits = trees.code_lengths([b"abab", b"cd cd", b"", b"zz"])
    assert bits[0, 0] < bits[0, 1] and bits[1, 1] < bits[1, 0]
    shares = np.exp2(-trees.bits.reshape(-1, trees.size, 2).astype(float)).sum(1)
    assert np.allclose(shares, 1, atol=1e-3)  # every context's code is complete


def test_language_of_a_table(spark):
    rows = [(i, t * 20, lang) for i in range(40) for t, lang in (("abab ab ", "x"), ("cdcd cd ", "y"), ("?", None))]
    docs = spark.createDataFrame([*rows, (50, None, "x"), (51, "", "y"), (52, "abba", None)], "doc_id long, text string, lang string")
    found = language.identify(docs, language.learn(docs)).collect()
    assert len(found) == len(rows) + 3
    assert {(r.doc_id, r.lang_pred) for r in found if r.doc_id > 49} == {(50, "und"), (51, "und"), (52, "x")}
    assert {r.lang_pred for r in found if r.doc_id < 40} == {"x", "y", "und"}
    nothing = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {(r.lang_pred, r.score) for r in language.identify(docs, language.learn(nothing)).collect()} == {("und", 0.0)}


def test_toxicity_of_misspellings():
    rng = random.Random(2)
    # Made-up insults, so that no real ones are needed.
    clean = [_sentence(rng, 40).encode() for _ in range(200)]
    toxic = [t + b" grumblefoot " + _sentence(rng, 10).encode() for t in clean[:24]]
    votes = toxicity.train(clean + toxic, np.r_[np.zeros(200), np.ones(24)])
    new = [_sentence(rng, 40).encode() for _ in range(20)]
    assert (toxicity.score([t + b" grumblefooot" for t in new], votes) > toxicity.score(new, votes)).all()
    assert toxicity.score([b"", b"123"], votes).max() < 0.7


def test_hosts(spark):
    pages = spark.createDataFrame([(i, f"http://bad.a.com/{i}") for i in range(40)]
                                  + [(100 + i, f"http://Good.b.com/{i}?q") for i in range(40)]
                                  + [(200, None), (201, "no host"), (202, "http://x.bad.org/en/1#t"),
                                     (203, "http://c.com?u=http://x.org/en/1")], "page_id long, url string")
    labels = spark.createDataFrame([(i, 0, None) for i in range(40)] + [(100 + i, 1, 0) for i in range(40)],
                                   "doc_id long, quality int, toxic int")
    found = {r.page_id: r for r in hosts.judge(pages, labels, [("block", "org", "/"), ("allow", "bad.org", "/en")]).collect()}
    assert found[0].verdict == "block" and found[100].verdict == "allow" and found[100].host == "good.b.com"
    assert (found[200].host, found[200].path, found[200].verdict) == ("", "", "allow")
    assert found[202].rule == "bad.org/en" and len(found) == 84
    assert (found[203].host, found[203].path, found[203].rule) == ("c.com", "", None)


def test_hosts_without_outcomes(spark):
    seen = ([("http://a.bad.co.uk/", 0)] * 30 + [("http://b.bad.co.uk/", 0)] * 30 + [("http://a.good.co.uk/", 1)] * 200
            + [("http://a.fine.com/", 1)] * 200)
    new = {"http://new.bad.co.uk/": "block", "http://new.good.co.uk/": "allow", "http://other.co.uk/": "allow",
           "http://new.fine.com/": "allow", "http://a.unknown/": "allow"}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([u for u, _ in seen] + list(new))], "page_id long, url string")
    labels = spark.createDataFrame([(i, q, 0) for i, (_, q) in enumerate(seen)], "doc_id long, quality int, toxic int")
    found = {r.page_id: r for r in hosts.judge(pages, labels, [("block", "rule.org", "/")]).collect()}
    assert len(found) == len(seen) + len(new)
    assert {u: found[len(seen) + i].verdict for i, u in enumerate(new)} == new
    assert all(r.bad_bound is not None for r in found.values())


def test_token_totals_apply_each_batch_once(spark, tmp_path):
    rows = spark.createDataFrame([("a b c", "s", "en"), (None, "s", "en"), ("d", None, "fr")],
                                 "text string, source string, lang string")
    totals = token_totals.TokenTotals(spark, str(tmp_path / "totals"))
    assert totals.commit("1", added=rows) and not totals.commit("1", added=rows)
    assert {(r.source, r.documents, r.tokens) for r in totals.totals().collect()} == {("s", 2, 3), (None, 1, 1)}
    totals.commit("2", removed=rows.where("lang = 'fr'"), added=rows.where("text = 'a b c'"))
    assert {(r.source, r.documents, r.tokens) for r in totals.totals().collect()} == {("s", 3, 6)}


def test_word_hashes_depend_on_words_alone():
    hashes, counts = texts.hashed_words([b"One two", b"", b"two  ONE"], shingle_join.WORD)
    assert counts.tolist() == [2, 0, 2] and hashes.tolist() == hashes[::-1].tolist()


def test_rare_toxic_texts_are_found_as_surely_as_frequent_ones():
    # The words are made up for the test; one label in ten is toxic.
    rng = np.random.default_rng(5)
    plain, bad = ["river", "garden", "window", "letter", "morning", "paper", "bridge"], ["grolthead", "snarkwit"]

    def text(toxic):
        words = list(rng.choice(plain, 30))
        return " ".join(words + list(rng.choice(bad, 2)) if toxic else words).encode()

    labels = np.arange(400) % 10 == 0
    votes = toxicity.train([text(t) for t in labels], labels)
    assert (toxicity.score([text(True) for _ in range(50)], votes) >= toxicity.THRESHOLD).all()
    assert (toxicity.score([text(False) for _ in range(50)], votes) < toxicity.THRESHOLD).all()
