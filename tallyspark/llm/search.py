"""Ranked search of all documents for a set of queries.

Only the words of the queries matter, so every document is first reduced to how often it holds each
of them.  Documents are then searched in segments.  In a segment every word has a posting
list, cut into blocks of similar documents.  A block keeps the highest value that any of its documents
has for each word, so no document in it can score more than these values together.  A block
is skipped when that bound is below what is needed for the best documents of the query; all others are
scored exactly, so the result is that of scoring every document.

What is needed at least is known before the search: the scores that a small part of the documents, chosen by
hash, reaches by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyspark.llm.shipping import ship_library
from tallyspark.llm.words import slices
from tallyspark.session import written

#: Different words that the queries of one search may have; more queries are searched in turns.
WORDS = 20_000
#: Values of documents by word that a segment holds in memory.
SEGMENT = 1 << 24
#: Documents of a block on average.
BLOCK = 16
#: One in so many documents gives the scores that the others have to reach.
PROBE = 64

#: Maps all bytes between words to blanks and A-Z to a-z; letters beyond ASCII stay.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_FOLD).split() if text else []


def _turns(queries: DataFrame, item: str, text: str, words: int) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Queries with their different words, in turns of at most ``words`` different words or a single query."""
    turn, known = [], set()
    for row in queries.select(item, F.col(text).cast("binary")).toLocalIterator():
        own = sorted(set(terms(row[1])))
        if turn and len(known | set(own)) > words:
            yield turn
            turn, known = [], set()
        if own:
            turn.append((row[0], own))
            known.update(own)
    if turn:
        yield turn


def count_terms(docs: DataFrame, key: str, text: str, vocabulary: list[bytes]) -> DataFrame:
    """For every row its ``key``, its number of words ``n``, the words of ``vocabulary`` that it holds, by number
    from 0 (``word``), and how often (``times``)."""
    ship_library(docs)
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {word: i for i, word in enumerate(sent.value)}
        for batch in slices(batches, "text"):
            rows = []
            for value in batch.column("text").to_pylist():
                own = terms(value)
                found = [i for i in map(number.get, own) if i is not None]
                rows.append((len(own), *np.unique(np.array(found, np.int32), return_counts=True)))
            n, word, times = zip(*rows)
            ends = pa.array(np.cumsum([0, *map(len, word)], dtype=np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x).astype(np.int32))) for x in (word, times)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(n, pa.int64()), *lists],
                                             names=["key", "n", "word", "times"])

    df = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    kind = df.schema["key"].dataType.simpleString()
    return df.mapInArrow(run, f"key {kind}, n bigint, word array<int>, times array<int>")


class Segment:
    """Documents of a segment with their value for each word, and posting lists in blocks."""

    def __init__(self, values: np.ndarray, asked: list[np.ndarray]):
        self.values = values          # a row for each document, a column for each word
        self.asked = asked            # by word: the words of all queries that have it
        self.most = values.max(axis=0, initial=0)
        rng = np.random.default_rng(0)
        sketch = values.astype(np.float32) @ rng.standard_normal((values.shape[1], 32), np.float32)
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)
        self.lists: dict[int, tuple] = {}

    def blocks(self, word: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents that hold ``word`` in the order of their blocks, where each block starts, and the blocks'
        highest value for each word that can be asked for together with it."""
        if word not in self.lists:
            docs = np.flatnonzero(self.values[:, word])
            own = self.sketch[docs]
            centre = own[::BLOCK]  # every document joins the most similar of these
            near = np.concatenate([(part @ centre.T).argmax(axis=1) for part in np.array_split(own, 1 + len(own) // 4096)])
            order = np.argsort(near, kind="stable")
            docs, starts = docs[order], np.flatnonzero(np.diff(near[order], prepend=-1))
            self.lists[word] = docs, starts, np.maximum.reduceat(self.values[np.ix_(docs, self.asked[word])], starts, axis=0)
        return self.lists[word]

    def search(self, words: np.ndarray, weights: np.ndarray, least: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with the ``count`` highest scores and those scores, ties with the last of them included;
        none that scores less than ``least``, which must be above 0."""
        best = np.zeros(0, np.int64)
        seen, scores = np.zeros(len(self.values), bool), np.zeros(len(self.values), np.int64)
        reach = self.most[words] * weights
        order = np.argsort(reach, kind="stable")
        # documents that hold only the words before this point can't reach the least score
        first = np.searchsorted(np.cumsum(reach[order]), least)
        for k in order[first:][::-1]:
            docs, starts, highest = self.blocks(int(words[k]))
            if not len(docs):
                continue
            bound = highest[:, np.searchsorted(self.asked[words[k]], words)] @ weights
            sizes = np.diff(starts, append=len(docs))
            open_ = docs[np.repeat(bound >= least, sizes)]
            open_ = open_[~seen[open_]]
            seen[open_] = True
            scores[open_] = self.values[np.ix_(open_, words)] @ weights
            best = np.concatenate([best, scores[open_]])
            if len(best) >= count:
                best = np.partition(best, len(best) - count)[-count:]
                least = max(least, int(best.min()))
        found = np.flatnonzero(seen & (scores >= least))
        return found, scores[found]


def search(docs: DataFrame, queries: DataFrame, count: int = 50, key: str = "doc_id", text: str = "text",
           item: str = "item_id", words: int = WORDS) -> DataFrame:
    """The ``count`` rows of ``docs`` that score highest for each row of ``queries``.

    A word that df of N documents hold weighs floor(1000 ln((2N + 2) / (2 df + 1))).  A document that holds it tf times
    gets this weight times 10^9 tf div (1000 tf + 20 m), where m is 50 plus 50 times the document's length over the mean
    length, rounded down.  Documents without words don't count.  Scores are whole numbers and exact.

    Returns ``item``, ``rank`` from 1, ``key`` and ``score``; only scores above 0.  Equal scores are ranked by the key, nulls
    last, and repeated rows of ``docs`` are ranked one by one.  Queries without words, and those that no document
    fits, get no rows; queries that share an id are searched as one with the words of all."""
    spark = docs.sparkSession
    merged = queries.groupBy(F.col(item)).agg(F.concat_ws(" ", F.collect_list(text)).alias(text))
    kinds = f"item {merged.schema[item].dataType.simpleString()}, key {docs.schema[key].dataType.simpleString()}, score bigint"
    found = None
    for turn in _turns(merged, item, text, words):
        one = _search_turn(docs, turn, count, key, text, kinds)
        found = one if found is None else found.unionByName(one)
    if found is None:
        found = spark.createDataFrame([], kinds)
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= count).select(
        F.col("item").alias(item), "rank", F.col("key").alias(key), "score")


def _search_turn(docs: DataFrame, turn: list, count: int, key: str, text: str, kinds: str) -> DataFrame:
    context = docs.sparkSession.sparkContext
    vocabulary = sorted({word for _, own in turn for word in own})
    number = {word: i for i, word in enumerate(vocabulary)}
    stored = written(count_terms(docs, key, text, vocabulary), "terms")
    total = stored.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("words")).first()
    n_docs, n_words = total["docs"], max(1, total["words"] or 0)
    holding = np.zeros(len(vocabulary), np.int64)
    for row in stored.select(F.explode("word").alias("word")).groupBy("word").count().collect():  # one for each word
        holding[row["word"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
    items = [(item, np.array([number[w] for w in own], np.int64)) for item, own in turn]
    items = [(item, own[weight[own] > 0]) for item, own in items]
    together: list[set] = [set() for _ in vocabulary]
    for _, own in items:
        for i in own.tolist():
            together[i].update(own.tolist())
    asked = [np.array(sorted(x), np.int64) for x in together]
    sent = context.broadcast((weight, items, asked))
    kind = to_arrow_type(StructType.fromDDL(kinds)["item"].dataType)
    height = max(64, SEGMENT // len(vocabulary))

    def find(rows: DataFrame, least: np.ndarray) -> DataFrame:
        needed = context.broadcast(least)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weight, items, asked = sent.value
            for batch in (b.slice(i, height) for b in batches for i in range(0, len(b), height)):
                word, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("word", "times"))
                row = np.repeat(np.arange(len(batch)), np.diff(batch.column("word").offsets.to_numpy()))
                length = np.array([50 + 50 * n * n_docs // n_words for n in batch.column("n").to_pylist()], np.int64)
                values = np.zeros((len(batch), len(weight)), np.int32)
                values[row, word] = 1_000_000_000 * times // (1000 * times + 20 * length[row])
                segment, keys = Segment(values, asked), batch.column("key")
                for k, (item, own) in enumerate(items):
                    docs, scores = segment.search(own, weight[own], max(1, int(needed.value[k])), count)
                    if len(docs):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([item] * len(docs), kind), keys.take(pa.array(docs)), pa.array(scores)],
                            names=["item", "key", "score"])

        return rows.select("key", "n", "word", "times").mapInArrow(run, kinds)

    part = F.pmod(F.xxhash64("key", "n", "word"), F.lit(PROBE)) == 0
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score")))
    nothing = np.zeros(len(items), np.int64)
    reached = find(stored.filter(part), nothing).withColumn("rank", rank).filter(F.col("rank") == count)
    least = {row["item"]: row["score"] for row in reached.select("item", "score").collect()}  # one for each query
    return find(stored, np.array([least.get(item, 0) for item, _ in items], np.int64))
