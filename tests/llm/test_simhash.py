import os

import numpy as np
import pytest
import xxhash

from tallyspark.llm import components, queries, simhash
from tests.llm.helpers import clashing, documents, words


def plain_fingerprint(text):
    w = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    h = [xxhash.xxh64_intdigest(" ".join(w[i:i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_components(codes, bits):
    """Lowest position reachable over near codes, by walking from each in turn."""
    codes, label = np.array(codes, np.uint64), np.full(len(codes), -1)
    for i in range(len(codes)):
        queue = [i] if label[i] < 0 else []
        while queue:
            j = queue.pop()
            label[j] = i
            near = np.flatnonzero((np.bitwise_count(codes ^ codes[j]) <= bits) & (label < 0))
            label[near] = i
            queue += near.tolist()
    return label.tolist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_match_a_plain_search(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = sorted((r.doc_id, plain_fingerprint(r.text)) for r in spark.read.parquet(f"{root}/documents.parquet").collect()
                  if r.doc_id is not None)
    label = plain_components([c for _, c in rows], 4)
    want = sorted((i, f"{c:016x}", rows[k][0]) for (i, c), k in zip(rows, label))
    got = queries.near_duplicate_documents(spark, root).filter("doc_id IS NOT NULL").collect()
    assert sorted(map(tuple, got)) == want


@pytest.mark.parametrize("leaf", [4, 64])
def test_trees_find_every_link(spark, leaf):
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 1 << 63, 400).astype(np.uint64)
    for _ in range(5):  # chains of codes that drift apart
        step = np.zeros(len(codes), np.uint64)
        for _ in range(4):
            step |= np.uint64(1) << rng.integers(0, 64, len(codes)).astype(np.uint64)
        codes = np.unique(np.concatenate((codes, codes ^ step)))[:3000]
    rows = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "fingerprint bigint")
    found = components.components(simhash.links(rows, 4, leaf)).collect()
    signed, label = codes.view(np.int64).tolist(), plain_components(codes, 4)
    lowest = {}
    for c, k in zip(signed, label):
        lowest[k] = min(c, lowest.get(k, c))
    assert {(r.node, r.component) for r in found} == {(c, lowest[k]) for c, k in zip(signed, label) if c != lowest[k]}


def test_odd_rows(spark):
    texts = [None, "", "One two three four five", "one TWO three four five", "one", "x " * 30_000, "\t", "one"]
    got = simhash.near_duplicates(clashing(documents(spark, texts, doc_id=[5, 3, 9, 8, None, 1, 7, 4]))).collect()
    assert sorted((r.doc_id or 0, r.component) for r in got) == [(0, 4), (1, 1), (3, 3), (4, 4), (5, 3), (7, 3), (8, 8), (9, 8)]
    assert simhash.near_duplicates(documents(spark, texts).limit(0)).count() == 0
