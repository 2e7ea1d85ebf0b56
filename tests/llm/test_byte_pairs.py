"""Token ids against the library they must match, with odd characters, long texts and repeated rows."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from seriesmill.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = [" ", "  ", "\n", "\t", "'", "'s", "'re", "'ll", "'l", "'v", "a", "B", "é", "ß", "1", "²", "٣", "!", "?", "…", "漢",
          "😀", "　", "\xa0", "\x1c", "\x85", "the", " of", "<|endoftext|>", "\x00", "unseenword"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def coder(path):
    return byte_pairs.BytePairs(byte_pairs.read_ranks(path))


@pytest.fixture(scope="module")
def library(path):
    return tiktoken.Encoding("library", pat_str=PATTERN, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})


@pytest.mark.parametrize("block", [1 << 18, 50, 7])
def test_ids_equal_the_library_s(coder, library, block):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 40))) for _ in range(2000)] + ["", "x" * 500, " " * 300, "'"]
    found = [[] for _ in texts]
    for i, ids in coder.encode(texts, block):
        found[i] += ids.tolist()
    assert found == [library.encode_ordinary(t) for t in texts]
    assert [coder.decode(np.array(ids, np.int64)).decode() for ids in found] == texts


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(3).integers(0, 1 << 63, 3000).astype(np.uint64)
    held = byte_pairs.PerfectHash(keys[:2000])
    assert held.find(keys[:2000]).tolist() == list(range(2000)) and (held.find(keys[2000:]) == -1).all()
    assert len(held.keys) == 2000


def test_digests_of_a_table(spark, path, library):
    rows = [(1, "It's  here.\n"), (2, None), (3, ""), (1, "It's  here.\n"), (None, "x" * 40_000), (4, "don't " * 60_000)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, n_tokens int").repartition(3)
    want = []
    for i, t in rows:
        ids = library.encode_ordinary(t or "")
        want.append((i, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                     hashlib.sha256((t or "").encode()).hexdigest()))
    found = [tuple(r) for r in byte_pairs.token_digests(docs, path).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert byte_pairs.token_digests(docs.limit(0), path).count() == 0
