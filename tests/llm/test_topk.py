import os
import random

import numpy as np
import pytest

from tallyspark.llm import queries, topk


def plain_top(ids, vectors, wanted, k):
    whole, out = np.floor(256 * np.array(vectors, float)).astype(np.int64), []
    for q in wanted:
        score = whole @ whole[ids.index(q)]
        best = sorted((-int(s), i) for s, i in zip(score, ids) if i != q)[:k]
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)]
    return sorted(out)


def test_matches_brute_force(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = spark.read.parquet(f"{root}/embeddings.parquet").orderBy("vec_id").collect()
    ids = [r.vec_id for r in rows]
    want = plain_top(ids, [r.embedding for r in rows], [i for i in ids if i % 50 == 0], 5)
    assert sorted(map(tuple, queries.nearest_embeddings(spark, root).collect())) == want


@pytest.mark.parametrize("block", [7, 4096])
def test_ties_odd_rows_and_small_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "QUERIES", block)
    monkeypatch.setattr(topk, "CANDIDATES", block)
    sound = [[float((i * j) % 5 - 2) for j in range(6)] for i in range(60)]
    odd = [None, [], [1.0, None] * 3, [float("nan")] * 6, [float("inf")] * 6]
    rows = [(i, v) for i, v in enumerate(sound + odd)] + [(None, sound[0]), (3, sound[3])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").selectExpr("*", "1 AS part", "2 AS id")
    got = topk.top_k(table, "vec_id % 4 = 0", 3)
    assert sorted(map(tuple, got.collect())) == plain_top(list(range(60)), sound, list(range(0, 60, 4)), 3)
    assert topk.top_k(table.limit(0), "vec_id % 4 = 0").count() == 0


def test_scores_beyond_the_whole_numbers_of_a_double(spark):
    rng = random.Random(1)
    rows = [[float(rng.randrange(-800_000, 800_000)) for _ in range(384)] for _ in range(40)]
    rows += [[x + (1 / 256 if j == i else 0) for j, x in enumerate(rows[0])] for i in range(9)]  # differ in the last digits
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id bigint, embedding array<double>")
    assert sorted(map(tuple, topk.top_k(table, "vec_id % 5 = 0", 5).collect())) == plain_top(
        list(range(len(rows))), rows, list(range(0, len(rows), 5)), 5)
