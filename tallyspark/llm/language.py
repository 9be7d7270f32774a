"""Language identification with a string kernel.

Two texts are as similar as the share of letter n-grams (one to three letters) that
both contain.  A sample of training texts serves as Nyström landmarks; kernel ridge
regression on the similarities to the landmarks gives one score for each language
against the rest.  The kernel is a product of presence vectors, so the landmarks
fold into one weight for each n-gram and language, and a batch of texts is scored by one
matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.sampling import sample_per_class
from tallyspark.llm.shipping import ship_library
from tallyspark.llm.words import slices

#: Columns of the presence vectors; n-grams are hashed onto them.
WIDTH = 1 << 15
LONGEST = 3


@cache
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def presence(texts: list[str]) -> np.ndarray:
    """Which hashed n-grams each text contains; all false for a text without letters."""
    lower = [t.lower() for t in texts]
    gap = "\0" * LONGEST  # no n-gram reaches into the next text
    codes = np.frombuffer((gap.join(lower) + gap + gap).encode("utf-32-le", "replace"), np.uint32)
    inside = np.flatnonzero(codes[:int(sum(map(len, lower)) + LONGEST * len(lower))])
    codes = np.where(letters()[codes], codes, 32).astype(np.uint64)
    lengths = np.fromiter(map(len, lower), np.int64, len(lower)) + LONGEST
    owner = np.repeat(np.arange(len(lower)), lengths)
    found = np.zeros((len(texts), WIDTH), bool)
    run = np.zeros(len(owner), np.uint64)
    for n in range(LONGEST):
        run = run * np.uint64(0x100000001B3) + codes[n:n + len(owner)] + np.uint64(n + 1)
        column = (run * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 15)
        found[owner[inside], column[inside].astype(np.int64)] = True
    empty = np.array([not any(map(str.isalpha, t)) for t in lower], bool)
    found[empty] = False
    return found


class Classifier:
    """One-versus-rest kernel ridge regression on Nyström landmarks."""

    def __init__(self, texts: list[str], langs: list[str], landmarks: int = 256, ridge: float = 1e-2, seed: int = 5):
        self.langs = sorted(set(langs))
        seen = [presence(texts[a:a + 256]) for a in range(0, len(texts), 256)]
        x = np.concatenate(seen).astype(np.float32) if seen else np.zeros((0, WIDTH), np.float32)
        x /= np.sqrt(np.maximum(1, x.sum(axis=1, keepdims=True)))
        marks = x[np.random.default_rng(seed).permutation(len(x))[:landmarks]]
        near, among = (x @ marks.T).astype(np.float64), (marks @ marks.T).astype(np.float64)
        aim = np.array([[1.0 if lang == own else -1.0 for own in self.langs] for lang in langs])
        if len(x):
            part = np.linalg.lstsq(near.T @ near + ridge * len(x) * among / len(marks) + 1e-6 * np.eye(len(marks)),
                                   near.T @ aim, rcond=None)[0]
            self.weights = (marks.T @ part).astype(np.float32)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and confidence of each text; ``und`` and 0 for a text without letters."""
        found = presence([t or "" for t in texts])
        size = found.sum(axis=1)
        if not self.langs:
            return ["und"] * len(texts), np.zeros(len(texts))
        score = (found.astype(np.float32) @ self.weights) / np.sqrt(np.maximum(1, size))[:, None]
        odds = np.exp(4.0 * (score - score.max(axis=1, keepdims=True)).astype(np.float64))
        best = score.argmax(axis=1)
        return ([self.langs[b] if n else "und" for b, n in zip(best, size)],
                np.where(size > 0, 1 / odds.sum(axis=1), 0.0))


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
        per_language: int = 300, max_chars: int = 20_000) -> Classifier:
    """Fit a classifier on about ``per_language`` whole texts of each language, none longer
    than ``max_chars`` characters.  These bound what the driver holds."""
    usable = labelled.filter(F.length(text).between(1, max_chars)).select(key, text, lang)
    rows = sample_per_class(usable, lang, key, per_language).orderBy(key, text).collect()
    return Classifier([r[text] for r in rows], [r[lang] for r in rows])


def identify(docs: DataFrame, model: Classifier, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``.

    Whole texts are read, and nothing but the text.  A text that is null or has no letter gets
    ``und`` and 0, as does every text if the model was fitted on no rows.  Columns of
    ``docs`` with the new names are replaced.
    """
    ship_library(docs)
    own = [c for c in docs.columns if c not in ("lang_pred", "score")]
    df = docs.select(F.struct(*own).alias("own"), F.col(text).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large in slices(batches, "text"):
            for a in range(0, large.num_rows, 256):
                batch = large.slice(a, 256)
                langs, score = sent.value.predict(batch.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column("own"), pa.array(langs, pa.string()), pa.array(score)],
                                                 names=["own", "lang_pred", "score"])

    kind = df.schema["own"].dataType.simpleString()
    out = df.mapInArrow(run, f"own {kind}, lang_pred string, score double")
    return out.select(*(F.col("own")[c].alias(c) for c in own), "lang_pred", "score")
