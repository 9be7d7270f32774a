"""Exact top-k search by inner product with segment statistics.

Vectors are cut into segments at several resolutions.  From the means and
deviations of the segments follows an upper bound of the inner product: within a
segment it is at most length x (mean x mean + deviation x deviation).  Candidates are dropped from coarse
to fine as soon as their bound is under the k-th best score, and the exact product is
taken of the rest.

Queries and candidates meet in blocks of bounded size, and only the k best of a
block leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.shipping import ship_library
from tallyspark.session import written

#: Vectors in a block of queries and in a block of candidates.
QUERIES, CANDIDATES = 1024, 4096
#: Segments at each resolution, coarse to fine.
RESOLUTIONS = (4, 16)


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments of each row, scaled so that the product of
    two rows of statistics bounds the product of the vectors."""
    edges = np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int)
    parts = [x[:, a:b] for a, b in zip(edges, edges[1:])]
    return np.concatenate([np.stack([f(p, axis=1) * np.sqrt(p.shape[1]) for p in parts], axis=1)
                           for f in (np.mean, np.std)], axis=1)


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query position, vector position and score of the k best vectors of each query,
    its own row left out, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    own = query_ids[:, None] == ids[None, :]
    # A sum of products up to 2^53 is exact in floating numbers, a larger one only in whole numbers.
    reach = vectors.shape[1] * np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0)
    exact = [x.astype(np.int64) if reach >= 1 << 53 else x for x in (queries, vectors)]
    floor = np.full(len(queries), -np.inf)
    alive = ~own
    for segments in RESOLUTIONS:
        bound = segment_statistics(queries, segments) @ segment_statistics(vectors, segments).T
        bound += 1e-6 * (1 + np.abs(bound)) + reach * 2.0**-45  # rounding must not push a bound under the true score
        bound[~alive] = -np.inf
        if len(ids) > 2 * k:
            # Exact scores of the most promising vectors give a floor for the k-th best score.
            first = np.argpartition(-bound, 2 * k, axis=1)[:, :2 * k]
            score = np.einsum("qd,qcd->qc", queries, vectors[first])
            score[~np.take_along_axis(alive, first, 1)] = -np.inf
            floor = np.maximum(floor, np.partition(score, -k, axis=1)[:, -k])
        alive &= bound >= floor[:, None]
    q, c = np.nonzero(alive)
    step = max(1, (1 << 24) // vectors.shape[1])
    score = np.concatenate([np.einsum("nd,nd->n", exact[0][q[a:a + step]], exact[1][c[a:a + step]])
                            for a in range(0, len(q), step)] or [np.zeros(0)])
    ranked = np.lexsort((c, -score, q))
    q, c, score = q[ranked], c[ranked], score[ranked]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    top = place < k
    return q[top], order[c[top]], score[top].astype(np.int64)


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Pack rows (``part``, ``id``, ``vector``) into blocks of at most ``size`` vectors of one
    length (``dim``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.to_pandas()
            for (part, dim), same in table.groupby(["part", table["vector"].map(len)]):
                most = max(1, min(size, (1 << 24) // dim))  # long vectors make smaller blocks
                for a in range(0, len(same), most):
                    own = same[a:a + most]
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([part], pa.int32()), "dim": pa.array([dim], pa.int32()),
                        "ids": [own["id"].to_numpy().tobytes()], "vectors": [np.stack(own["vector"]).tobytes()]})

    return rows.mapInArrow(run, "part int, dim int, ids binary, vectors binary")


def top_k(table: DataFrame, is_query: str, k: int = 5, vector: str = "embedding", key: str = "vec_id",
          scale: float = 256.0) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each query.

    Components are scaled and rounded down first.  Queries are the rows for which the SQL
    condition ``is_query`` holds; every row but those with the query's own key is a candidate.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller id; fewer
    rows where there are fewer candidates.  Vectors that are null or empty, or hold a null or
    non-finite component, take no part, nor do rows with a null key.  A repeated row is one
    candidate.  Vectors of different lengths are not compared.  Scores are exact and must fit 64 bits.
    """
    ship_library(table)
    whole = F.transform(F.col(vector).cast("array<double>"), lambda v: F.floor(v * scale).cast("double"))
    sound = (F.size(vector) > 0) & F.forall(
        vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = written(table.filter(F.col(key).isNotNull() & sound).select(
        F.col(key).cast("bigint").alias("id"), whole.alias("vector"), F.expr(is_query).alias("query")).distinct(),
        "vectors")
    asked = rows.filter("query").select("id", "vector")
    total, queries = rows.agg(F.count("*"), F.count(F.when(F.col("query"), 1))).first()
    parts, groups = max(1, -(-queries // QUERIES)), max(1, -(-total // (4 * CANDIDATES)))
    # Each block of queries meets each group of candidate blocks in a task of its own.
    asked = written(_blocks(asked.repartition(parts).select(
        F.spark_partition_id().alias("part"), "id", "vector"), QUERIES), "query-blocks")
    given = written(_blocks(rows.select(
        F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("part"), "id", "vector"), CANDIDATES), "vector-blocks")
    asked = asked.select("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "dim",
                         F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    given = given.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                         F.col("part").alias("group"), "dim", "ids", "vectors")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                own, ids = np.frombuffer(one["query_ids"], np.int64), np.frombuffer(one["ids"], np.int64)
                q, c, score = best_of_block(
                    np.frombuffer(one["queries"]).reshape(len(own), -1), own,
                    np.frombuffer(one["vectors"]).reshape(len(ids), -1), ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(own[q]), pa.array(ids[c]), pa.array(score)],
                                                 names=["query_id", "vec_id", "score"])

    found = given.join(asked, ["part", "group", "dim"]).select(
        "query_ids", "queries", "ids", "vectors").mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
