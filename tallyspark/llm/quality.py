"""Text quality rules, and verdicts on the hosts that the texts come from.

The base rules look at one document.  The host rule counts how often the
documents of a host fail them, shrinks that rate towards the rate of all hosts
(an empirical beta prior, so that a host with two documents is not judged by
two documents), and rejects all documents of a host whose shrunken rate is over
a limit.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.words import GAP
from tallyspark.session import written

WINDOW = 5


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the base measures of ``text`` as columns: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (all long).  A null text
    counts as empty and gives zeros."""
    whole = F.coalesce(F.col(text), F.lit(""))
    inner = F.btrim(whole, F.lit(" \t\n\x0b\f\r"))
    df = docs.withColumns({
        "_words": F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, GAP)),
        "_lines": F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long"),
    })
    words = F.col("_words")
    df = df.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_grams": F.transform(
            F.when(F.size(words) >= WINDOW, F.slice(words, 1, F.size(words) - (WINDOW - 1)))
            .otherwise(F.array().cast("array<string>")),
            lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, WINDOW)))),
    }).drop("_lines", "_words")
    grams = F.col("_grams")
    df = df.withColumn("_sorted", F.when(
        F.size(F.array_distinct(grams)) < F.size(grams),
        F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    pairs = F.col("_sorted")
    df = df.withColumn("_starts", F.sort_array(F.filter(F.transform(pairs, lambda x, i: F.when(
        (F.get(pairs, i - 1)["h"] == x["h"]) | (F.get(pairs, i + 1)["h"] == x["h"]), x["i"])),
        lambda i: i.isNotNull()))).drop("_sorted", "_grams")
    starts = F.col("_starts")
    covered = F.aggregate(
        F.transform(starts, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_starts")


def host_rates(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """One row per host: ``n_docs``, ``n_failed`` and ``fail_rate``, the posterior
    mean under a beta prior fitted to all hosts by its first two moments.
    Documents with a null host form one host of their own."""
    hosts = written(judged.groupBy(host).agg(
        F.count("*").alias("n_docs"),
        F.count(F.when(F.col(failed), 1)).alias("n_failed")), "host-failures")
    n, rate = F.col("n_docs"), F.col("n_failed") / F.col("n_docs")
    one = hosts.agg(F.sum("n_docs"), F.sum("n_failed"), F.count("*"), F.sum(n * rate * rate),
                    F.sum(n.cast("double") * n)).first()
    if not one[0]:
        return hosts.withColumn("fail_rate", F.lit(0.0))
    docs, mean, k = float(one[0]), one[1] / one[0], one[2]
    # Variance of the hosts' own rates: what is observed less what chance adds.
    observed = one[3] - docs * mean * mean
    spare = docs - one[4] / docs
    between = max(0.0, (observed - (k - 1) * mean * (1 - mean)) / spare) if spare > 0 else 0.0
    weight = min(1e6, max(1.0, mean * (1 - mean) / between - 1)) if between > 0 else 1e6
    return hosts.withColumn("fail_rate", (F.col("n_failed") + weight * mean) / (n + weight))


def judge(docs: DataFrame, text: str = "text", host: str = "source", keep: tuple[str, ...] = ("doc_id",),
          min_words: int = 10, max_repeat_percent: int = 20, max_host_rate: float = 0.5) -> DataFrame:
    """Apply the base rules and the host rule.

    Returns the columns ``keep`` and ``host``, the measures, ``base_failed`` (fewer
    than ``min_words`` words, or over ``max_repeat_percent`` percent of the words in
    repeated windows), ``host_fail_rate`` and ``kept``.  A document is kept if it
    passes the base rules and its host's shrunken failure rate is at most
    ``max_host_rate``.  Repeated rows are judged one by one; an empty table
    gives an empty result; other columns of ``docs`` are ignored.
    """
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    named = docs.select(*(F.col(c).alias(f"k{i}") for i, c in enumerate(keep)),
                        F.col(host).alias("_host"), F.col(text).alias("_text"))
    judged = written(measure(named, "_text").drop("_text").withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))), "quality-measures")
    rates = host_rates(judged, "_host", "base_failed").select(
        F.col("_host").alias("_judged_host"), F.col("fail_rate").alias("host_fail_rate"))
    joined = judged.join(rates, F.col("_host").eqNullSafe(F.col("_judged_host")), "left")
    return joined.select(
        *(F.col(f"k{i}").alias(c) for i, c in enumerate(keep)), *measures, "base_failed",
        (~F.col("base_failed") & (F.col("host_fail_rate") <= max_host_rate)).alias("kept"),
        F.col("_host").alias("host"), "host_fail_rate")
