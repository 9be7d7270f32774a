"""Small document tables that the tests make up, and words of a text."""

from __future__ import annotations

import re

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def documents(spark, texts, **columns):
    """One row for each text, ids from 0; ``columns`` gives other values than the usual ones."""
    rows = [(columns.get("doc_id", range(len(texts)))[i], t, columns.get("lang", ["en"] * len(texts))[i],
             columns.get("source", ["web"] * len(texts))[i], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def clashing(docs):
    """``docs`` with extra columns whose names the operators use themselves."""
    names = ["key", "size", "count", "run", "start", "part", "rank", "label", "own", "component", "fingerprint",
             "score", "_words", "batch", "length", "target", "copies", "n_words", "row_key", "starts"]
    return docs.selectExpr("*", *(f"'x' AS `{n}`" for n in names if n not in docs.columns))
