import math
import os
import re
from collections import Counter

import pytest

from tallyspark.llm import queries, search
from tests.llm.helpers import clashing, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def every_document(docs, items, count=50):
    """Scores of all documents for all items, worked out one by one."""
    docs = [(key, Counter(terms(text))) for key, text in docs]
    n = sum(bool(own) for _, own in docs)
    total = sum(sum(own.values()) for _, own in docs)
    df = Counter(t for _, own in docs for t in own)
    out = []
    for item, text in items:
        found = []
        for key, own in docs:
            m = 50 + 50 * sum(own.values()) * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * m))
                        for t in set(terms(text)) if t in own)
            if score > 0:
                found.append((-score, key is None, key))
        found.sort(key=lambda x: (x[0], x[1], x[2] or 0))
        out += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(found[:count], 1)]
    return sorted(out, key=lambda r: r[:2])


def ranked(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_tables(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = [[tuple(r) for r in spark.read.parquet(f"{root}/{name}.parquet").select(key, "text").collect()]
            for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))]
    by_item = {}
    for item, text in rows[1]:
        by_item[item] = f"{by_item.get(item, '')} {text or ''}"
    assert ranked(queries.benchmark_matches(spark, root)) == every_document(rows[0], by_item.items())


def test_small_segments_several_turns_and_ties(spark, monkeypatch):
    monkeypatch.setattr(search, "PROBE", 2)
    texts = [f"w{i % 7} w{i % 11} w{i % 3} {'W1 ' * (i % 5)}" for i in range(400)] + [None, "", "...", "w1"]
    docs = clashing(documents(spark, texts))
    items = [(k, f"W{k} w{k + 1}, w{k + 2} other{k}") for k in range(9)] + [(9, None), (10, "nowhere")]
    asked = spark.createDataFrame(items, "item_id int, text string")
    assert ranked(search.search(docs, asked, count=7, words=5)) == every_document(enumerate(texts), items, 7)
    assert search.search(docs.limit(0), asked).count() == 0
    assert search.search(docs, asked.limit(0)).count() == 0


def test_blocks_are_skipped_only_below_the_least_score():
    import numpy as np

    rng = np.random.default_rng(3)
    values = np.where(rng.random((300, 12)) < 0.3, rng.integers(1, 1000, (300, 12)), 0).astype(np.int32)
    words, weights = np.arange(0, 12, 2), rng.integers(1, 50, 6)
    segment = search.Segment(values, [words] * 12)
    scores = values[:, words].astype(np.int64) @ weights
    tenth = np.sort(scores)[-10]
    for least in (1, int(tenth)):
        docs, got = segment.search(words, weights, least, 10)
        assert docs.tolist() == np.flatnonzero(scores >= tenth).tolist() and (got == scores[docs]).all()
    for docs, starts, highest in segment.lists.values():
        assert (highest == [values[block][:, words].max(axis=0) for block in np.split(docs, starts[1:])]).all()
