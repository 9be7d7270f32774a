import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from tallyspark.llm import queries, substrings
from tests.llm.helpers import clashing, documents, words


def plain_removal(texts, length):
    split = [words(t) for t in texts]
    seen = Counter(tuple(w[i:i + length]) for w in split for i in range(len(w) - length + 1))
    out = []
    for w in split:
        gone = {i + k for i in range(len(w) - length + 1) if seen[tuple(w[i:i + length])] > 1 for k in range(length)}
        out.append([x for i, x in enumerate(w) if i not in gone])
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_a_plain_search(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    want = Counter((r.doc_id, len(words(r.text)), len(words(r.text)) - len(k), hashlib.sha256(" ".join(k).encode()).hexdigest())
                   for r, k in zip(rows, plain_removal([r.text for r in rows], 35)))
    assert Counter(map(tuple, queries.repeated_substrings(spark, root).collect())) == want


@pytest.mark.parametrize("length", [3, 12, 35])
def test_odd_rows(spark, length):
    numbers = [f"w{i}" for i in range(200)]
    texts = [" ".join(numbers[:80]), "a b " + "  ".join(numbers[20:70]) + "\nc", None, "", " ", "a " * 90,
             " ".join(numbers[100:134]), " ".join(numbers[100:134]), "é ñ ü", " ".join(numbers[:80])]
    got = substrings.remove_repeats(clashing(documents(spark, texts)), length=length).orderBy("doc_id").collect()
    assert [words(r.kept_text) for r in got] == plain_removal(texts, length)
    assert all(r.kept_text == t for r, t in zip(got, texts) if not r.n_removed)


def test_nothing_repeated_and_empty_table(spark):
    docs = documents(spark, [" ".join(f"{k}-{i}" for i in range(60)) for k in range(3)])
    assert [r.n_removed for r in substrings.remove_repeats(docs).collect()] == [0, 0, 0]
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def test_anchor_is_the_first_lowest_gram():
    grams = np.random.default_rng(1).integers(0, 1 << 63, 500).astype(np.uint64)
    want = [i + int(np.argmin(grams[i:i + 27] >> np.uint64(24))) for i in range(500 - 26)]
    assert substrings.anchors(grams, 27).tolist() == want
