import os
from collections import defaultdict

import pytest

from tallyspark.llm import mixing, queries
from tests.llm.helpers import clashing, documents, words


def plain_targets(sizes):
    """Targets by sharing the excess again until no source is above twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, full, open_ = 1.5 * sum(sizes.values()), {}, set(order)
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] >= 2 * sizes[s]}
        if not over:
            return full | {s: level * weight[s] for s in open_}
        full |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_ -= over
    return full


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sources_reach_their_targets(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    sizes, largest, taken = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in spark.read.parquet(f"{root}/documents.parquet").collect():
        sizes[r.source] += len(words(r.text))
        largest[r.source] = max(largest[r.source], len(words(r.text)))
    got, targets = queries.source_mix(spark, root).collect(), plain_targets(dict(sizes))
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in sizes)
    assert sorted(map(str, got)) == sorted(map(str, queries.source_mix(spark, root).collect()))


def test_odd_rows(spark):
    texts = [None, "", "one", "two words", "two words", "x " * 5000, " \t"]
    docs = documents(spark, texts, source=["a", None, None, "b", "b", "c", "empty"], doc_id=[1, 1, 2, 3, 3, None, 5])
    got = mixing.mix(clashing(docs)).collect()
    assert sorted(r["size"] for r in got) == [0, 0, 0, 1, 2, 2, 5000]
    assert all(0 <= r.copies <= 2 for r in got)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_longer_documents_come_more_often(spark):
    texts = ["w " * (20 if k % 2 else 400) for k in range(4000)]
    got = mixing.mix(documents(spark, texts, source=["a" if k % 4 < 2 else "b" for k in range(4000)]), share=0.8).collect()
    for source in "ab":
        own = [r for r in got if r.source == source]
        mean = {size: sum(r.copies for r in own if r["size"] == size) / 1000 for size in (20, 400)}
        rate, at = own[0].target / own[0].source_size, {20: 1000 * 20 // 220, 400: 1000 * 400 // 600}
        middle = (at[20] * 20 + at[400] * 400) / 420
        for size in mean:  # what the rates of both lengths call for
            want = rate + 0.5 * min(rate, 2 - rate) * (at[size] - middle) / 1000
            assert mean[size] == pytest.approx(want, abs=0.06)
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 400
