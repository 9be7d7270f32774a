"""Mixing sources to target weights by Pareto order sampling.

Sources share a total number of words by weight, no source taking more than a
set multiple of its own words.  Within a source longer documents are wanted more
often, while the expected words stay at the target.  Every document first gets the
whole copies that its own rate calls for; the rest of the target is drawn by Pareto
order sampling: documents are ranked by their random odds divided by their
inclusion odds, and the lowest ranks are taken up to the words still wanted.
All steps are DataFrame expressions and aggregates; the one window that walks
over documents sees a single narrow band of ranks of a source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.words import GAP
from tallyspark.operators.ordering import global_position
from tallyspark.session import written

#: Bands of ranks into which each source is cut before documents are walked one by one.
BANDS = 4096
#: Words of a document whose length counts half as much as that of an endless one.
HALF_LENGTH = 200


def word_count(text: str):
    """Column: number of words of ``text``; 0 for null or blank text."""
    inner = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.when(inner == "", 0).otherwise(F.size(F.split(inner, GAP))).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``).

    Weights repeat over the sources in code point order, null last.  Targets share
    ``share`` times all sizes by weight; a source stops at ``most`` times its size
    and what it leaves is shared again by weight among the others.
    """
    ranked = written(global_position(sources, [F.col("source").asc_nulls_last()], "_at"), "mix-sources")
    size = F.col("source_size").cast("double")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.pmod(F.col("_at") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = ranked.withColumn("_weight", weight)
    total = (ranked.agg(F.sum(size)).first()[0] or 0.0) * share
    level, full = 0.0, -1
    while True:  # each pass shares again what the sources that are full leave over
        over = most * size <= level * F.col("_weight")
        at_most, open_weight, n = ranked.agg(
            F.sum(F.when(over, most * size)), F.sum(F.when(~over, F.col("_weight"))),
            F.count(F.when(over, 1))).first()
        if n == full or not open_weight:
            break
        full, level = n, (total - (at_most or 0.0)) / open_weight
    return ranked.select("source", "source_size", F.least(most * size, level * F.col("_weight")).alias("target"))


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
        weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
        lean: float = 0.5, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``key``, ``size`` (words), ``source``,
    ``source_size``, ``target`` and ``copies``, with ``copies`` at most ``most``
    rounded up.  ``lean`` (0 to 1) says how far a document's rate may move with its length
    from the rate of its source towards none or ``most``.  Random numbers are hashes of key, size and seed, so reruns agree;
    equal rows share a number and are ranked in any order, which gives the same
    result.  Documents without words are never drawn; an empty table gives an
    empty mix.
    """
    sizes = written(docs.select(F.col(key).alias("_key"), F.col(source).alias("source"),
                                word_count(text).alias("size")), "mix-sizes")
    # Thousandths of full length; whole numbers add up to the same sum in any order.
    length = F.expr(f"1000 * size div (size + {HALF_LENGTH})")
    per_source = written(sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(length * F.col("size")).alias("_lengths")), "mix-sources")
    targets = source_targets(per_source.drop("_lengths"), weights, share, most).join(
        per_source.select(F.col("source").alias("_source"), "_lengths"), F.col("source").eqNullSafe(F.col("_source")))
    targets = written(targets.drop("source"), "mix-targets")
    mean = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Weighted by words the lengths' distances from their mean add up to nothing, so the target is kept.
    apart = (length - F.col("_lengths") / F.greatest(F.col("source_size"), F.lit(1))) / 1000
    rate = mean + lean * F.least(mean, most - mean) * apart
    # A uniform number strictly between 0 and 1.
    draw = (F.shiftrightunsigned(F.xxhash64("_key", "size", F.lit(seed)), 12) + 0.5) / float(1 << 52)
    df = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    df = df.withColumns({"_whole": F.floor(rate), "_part": rate - F.floor(rate), "_draw": draw})
    odds = (F.col("_draw") / (1 - F.col("_draw"))) / (F.col("_part") / (1 - F.col("_part")))
    df = df.withColumn("_rank", F.when((F.col("_part") > 0) & (F.col("size") > 0), odds / (1 + odds)))
    df = df.withColumn("_band", F.floor(F.col("_rank") * BANDS))
    # Words still wanted of each source after the whole copies, less those in the bands before each band.
    bands = df.groupBy("source", "_band").agg(
        F.sum(F.when(F.col("_band").isNotNull(), F.col("size")).otherwise(0)).alias("_words"),
        F.sum(F.col("_whole") * F.col("size")).alias("_sure"), F.first("target").alias("_target"))
    before = Window.partitionBy("source").orderBy(F.col("_band").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select(
        F.col("source").alias("_source"), F.col("_band").alias("_in"),
        (F.col("_target") - F.sum("_sure").over(Window.partitionBy("source"))
         - F.coalesce(F.sum("_words").over(before), F.lit(0))).alias("_left"), "_words")
    df = df.join(bands, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_band") == F.col("_in")), "left")
    last = (F.col("_left") > 0) & (F.col("_left") < F.col("_words"))
    done = df.filter(~F.coalesce(last, F.lit(False))).withColumn(
        "_extra", F.when(F.col("_left") > 0, 1).otherwise(0))
    # The band in which a source reaches its target is walked document by document.
    walk = Window.partitionBy("source", "_band").orderBy("_rank", "_key", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    edge = df.filter(F.coalesce(last, F.lit(False))).withColumn(
        "_extra", F.when(F.sum("size").over(walk) - F.col("size") / 2 <= F.col("_left"), 1).otherwise(0))
    return done.unionByName(edge).select(
        F.col("_key").alias(key), "size", "source", "source_size", "target",
        (F.col("_whole") + F.col("_extra")).cast("int").alias("copies"))
