"""Stupid-backoff language-model scores of documents under their own corpus.

The corpus is the model: tables of word and word-pair counts, partitioned by the
hash of the n-gram, are joined to the n-grams of every document, and the scores
are summed per document.  A document's own n-grams do not count for it, so text
that resembles no other text backs off and scores low.

Documents are dealt into batches of bounded size.  A batch sends each different
n-gram once, packed by hash partition, and gets the corpus counts back in the same
order, so a pair of words that is in every document costs one entry a batch.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.shipping import ship_library
from tallyspark.llm.words import hash_words, split_all, window_hashes

#: Bits of an n-gram's key.
KEY_BITS = 48
#: Characters of text in a batch, and n-grams in a hash partition, on average.
BATCH_CHARS, PART_NGRAMS = 8_000_000, 2_000_000


def _keys(texts: list[bytes | None]) -> tuple[np.ndarray, ...]:
    """Keys of the words and of the word pairs that end at each word (0 for the first
    word of a text), and the number of words of each text."""
    words, counts = split_all(texts)
    h = hash_words(words)
    cut = np.uint64(64 - KEY_BITS)
    one = window_hashes(h, 1) >> cut
    two = np.zeros(len(h), np.uint64)
    if len(h) > 1:
        two[1:] = window_hashes(h, 2) >> cut
    starts = (np.cumsum(counts) - counts)[counts > 0]
    two[starts] = 0
    return one, two, counts


def _pack(keys: np.ndarray) -> bytes:
    return keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BITS // 8].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    keys = np.zeros((len(packed) // (KEY_BITS // 8), 8), np.uint8)
    keys[:, :KEY_BITS // 8] = np.frombuffer(packed, np.uint8).reshape(-1, KEY_BITS // 8)
    return keys.view(np.uint64).ravel()


def backoff_sums(one: np.ndarray, two: np.ndarray, counts: np.ndarray, known: np.ndarray, total: np.ndarray,
                 words: int, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the log scores of each text, and its number of words scored by pair.

    ``known`` (sorted) and ``total`` are keys and corpus counts."""
    owner = np.repeat(np.arange(len(counts)), counts)

    def others(keys: np.ndarray) -> np.ndarray:
        """Corpus count of each key less its count in the same text."""
        order = np.lexsort((keys, owner))
        k, o = keys[order], owner[order]
        new = np.concatenate(([True], (k[1:] != k[:-1]) | (o[1:] != o[:-1]))) if len(k) else np.zeros(0, bool)
        group = np.cumsum(new) - 1
        own = np.empty(len(keys), np.int64)
        own[order] = np.bincount(group)[group] if len(k) else 0
        return total[np.searchsorted(known, keys)] - own

    single = others(one)
    pair = np.where(two > 0, others(two), 0)
    before = np.concatenate(([0], single[:-1])) if len(single) else single
    rest = np.maximum(1, words - counts[owner])
    by_pair = (pair > 0) & (before > 0)
    score = np.where(by_pair, np.log(np.maximum(pair, 1) / np.maximum(before, 1)),
                     math.log(penalty) + np.log(np.maximum(single, 0.5) / rest))
    n = len(counts)
    return np.bincount(owner, score, n), np.bincount(owner, by_pair, n).astype(np.int64)


def score_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", penalty: float = 0.4) -> DataFrame:
    """Score every row of ``docs``: ``key``, ``n_words``, ``n_pairs`` (words scored by the
    pair with the word before them), ``log_score`` (sum over the words, natural
    logarithm) and ``mean_log_score``.

    A word scores the share of its pair in the occurrences of the word before it, or
    else ``penalty`` times its own share of all words; a word that no other text has
    counts as half an occurrence.  Null and blank texts have no words, score 0 and a null
    mean.  Repeated rows count as texts of their own and are scored alike.
    """
    ship_library(docs)
    size = docs.agg(F.sum(F.length(text)), F.count("*")).first()
    batches = max(1, math.ceil((size[0] or 0) / BATCH_CHARS))
    parts = 1 << max(0, math.ceil(math.log2(max(1, (size[0] or 0) / 4 / PART_NGRAMS))))
    shift = np.uint64(KEY_BITS - int(math.log2(parts)))
    dealt = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"),
                        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(batches)).cast("int").alias("batch"))

    def ask(rows: pd.DataFrame) -> pd.DataFrame:
        one, two, _ = _keys(rows["text"].tolist())
        keys, n = np.unique(np.concatenate((one, two)), return_counts=True)
        edges = np.searchsorted(keys, np.arange(parts + 1, dtype=np.uint64) << shift)
        return pd.DataFrame([  # every batch asks the first partition, which also sums up all words
            (rows["batch"].iat[0], p, _pack(keys[a:b]), n[a:b].astype(np.uint32).tobytes(), len(one))
            for p, (a, b) in enumerate(zip(edges, edges[1:])) if b > a or p == 0],
            columns=["batch", "part", "ngrams", "counts", "words"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        asked = [_unpack(x) for x in rows["ngrams"]]
        keys, at = np.unique(np.concatenate(asked), return_inverse=True)
        n = np.concatenate([np.frombuffer(x, np.uint32) for x in rows["counts"]])
        total = np.bincount(at, n, len(keys)).astype(np.int64)[at]
        edges = np.cumsum([len(x) for x in asked])[:-1]
        return pd.DataFrame({"batch": rows["batch"], "part": rows["part"], "words": rows["words"].sum() if rows["part"].iat[0] == 0 else 0,
                             "totals": [x.tobytes() for x in np.split(total, edges)]})

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        one, two, n = _keys(rows["text"].tolist())
        answers = answers.sort_values("part")
        total = np.concatenate([np.frombuffer(x, np.int64) for x in answers["totals"]])
        log_score, pairs = backoff_sums(one, two, n, np.unique(np.concatenate((one, two))), total,
                                        int(answers["words"].iat[0]), penalty)
        return pd.DataFrame({key: rows["key"], "n_words": n, "n_pairs": pairs, "log_score": log_score,
                             "mean_log_score": pd.Series(log_score, rows.index) / np.where(n > 0, n, np.nan)})

    asked = dealt.groupBy("batch").applyInPandas(
        ask, "batch int, part int, ngrams binary, counts binary, words bigint")
    answered = asked.groupBy("part").applyInPandas(
        count, "batch int, part int, words bigint, totals binary")
    kind = dealt.schema["key"].dataType.simpleString()
    return dealt.groupBy("batch").cogroup(answered.groupBy("batch")).applyInPandas(
        score, f"`{key}` {kind}, n_words bigint, n_pairs bigint, log_score double, mean_log_score double"
    ).withColumn("mean_log_score", F.nanvl("mean_log_score", F.lit(None)))
