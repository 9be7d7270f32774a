"""Overlap counting for half-open date intervals ``[start, end)`` per key.

Two stays overlap when each starts before the other ends.  For one stay ``i``
the number of other stays overlapping it is

    #{j : start_j < end_i}  -  #{j : end_j <= start_i}  -  1

because every stay that ends by ``start_i`` also starts before ``end_i``.  Both
counts are running sums over the key's calendar, so the stays are first reduced
to one row per (key, date) -- at most one row per calendar day, however many
stays a hot key holds -- and the running sums are windows over those rows.  No
pair of stays is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlap_counts(stays: DataFrame, key: str, start: str, end: str, ident: str) -> DataFrame:
    """Per stay ``(key, ident)``: ``overlaps``, the number of other stays of the
    same key overlapping it.  Empty or inverted stays take no part."""
    valid = stays.filter(F.col(start) < F.col(end)).select(key, ident, start, end)
    events = (valid.select(key, F.col(start).alias("d"), F.lit(1).alias("s"), F.lit(0).alias("e"))
              .unionByName(valid.select(key, F.col(end).alias("d"), F.lit(0).alias("s"),
                                        F.lit(1).alias("e")))
              .groupBy(key, "d").agg(F.sum("s").alias("s"), F.sum("e").alias("e")))
    w = Window.partitionBy(key).orderBy("d")
    calendar = events.select(
        key, "d",
        F.coalesce(F.sum("s").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("starts_before"),
        F.sum("e").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("ends_by"))
    at_end = calendar.select(key, F.col("d").alias(end), "starts_before")
    at_start = calendar.select(key, F.col("d").alias(start), "ends_by")
    return (valid.join(at_end, [key, end]).join(at_start, [key, start])
            .select(key, ident, (F.col("starts_before") - F.col("ends_by") - 1).alias("overlaps")))


def overlap_summary(stays: DataFrame, key: str, start: str, end: str, ident: str) -> DataFrame:
    """Per key with at least one overlapping pair: ``clashing_pairs`` (unordered
    overlapping pairs) and ``clashing_bookings`` (stays overlapping another)."""
    counts = overlap_counts(stays, key, start, end, ident)
    return (counts.groupBy(key)
            .agg((F.sum("overlaps") / 2).cast("long").alias("clashing_pairs"),
                 F.count(F.when(F.col("overlaps") > 0, 1)).alias("clashing_bookings"))
            .filter(F.col("clashing_pairs") > 0))


def clashes_with_stored(requests: DataFrame, stored: DataFrame, key: str, start: str,
                        end: str) -> DataFrame:
    """Requests with ``clashes``, the number of stored stays of the same key that
    overlap the request.  Empty or inverted requests and stays clash with nothing.

    The stored stays are reduced to running counts over each key's calendar, and
    each request looks up the counts at its own start and end dates; those dates
    are added to the calendar as zero-weight points."""
    valid = stored.filter(F.col(start) < F.col(end))
    points = (valid.select(key, F.col(start).alias("d"), F.lit(1).alias("s"), F.lit(0).alias("e"))
              .unionByName(valid.select(key, F.col(end).alias("d"), F.lit(0).alias("s"),
                                        F.lit(1).alias("e")))
              .unionByName(requests.select(key, F.col(start).alias("d"), F.lit(0).alias("s"),
                                           F.lit(0).alias("e")))
              .unionByName(requests.select(key, F.col(end).alias("d"), F.lit(0).alias("s"),
                                           F.lit(0).alias("e")))
              .filter(F.col("d").isNotNull())
              .groupBy(key, "d").agg(F.sum("s").alias("s"), F.sum("e").alias("e")))
    w = Window.partitionBy(key).orderBy("d")
    calendar = points.select(
        key, "d",
        F.coalesce(F.sum("s").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("starts_before"),
        F.sum("e").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("ends_by"))
    at_end = calendar.select(F.col(key).alias("_k1"), F.col("d").alias("_end_d"), "starts_before")
    at_start = calendar.select(F.col(key).alias("_k2"), F.col("d").alias("_start_d"), "ends_by")
    looked = (requests
              .join(at_end, (F.col(key) == F.col("_k1")) & (F.col(end) == F.col("_end_d")), "left")
              .join(at_start, (F.col(key) == F.col("_k2")) & (F.col(start) == F.col("_start_d")), "left")
              .drop("_k1", "_k2"))
    clash = F.when(F.col(start) < F.col(end),
                   F.coalesce(F.col("starts_before"), F.lit(0)) - F.coalesce(F.col("ends_by"), F.lit(0)))
    return looked.withColumn("clashes", F.coalesce(clash, F.lit(0))).drop(
        "_end_d", "_start_d", "starts_before", "ends_by")


def covered_segments(stays: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """``(key, seg_start, seg_end)``: the maximal half-open day ranges covered
    by at least one stay of the key (the union of the stays).  Empty or
    inverted stays cover nothing.

    Each stay adds 1 at its start day and removes 1 at its end day; the deltas
    are summed per (key, day), so a key's window holds at most one row per
    calendar day, and the running sum is the coverage from that day to the next
    event day."""
    valid = stays.filter(F.col(start) < F.col(end))
    deltas = (valid.select(key, F.col(start).alias("d"), F.lit(1).alias("delta"))
              .unionByName(valid.select(key, F.col(end).alias("d"), F.lit(-1).alias("delta")))
              .groupBy(key, "d").agg(F.sum("delta").alias("delta")))
    w = Window.partitionBy(key).orderBy("d")
    runs = deltas.select(key, "d", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cover"),
                         F.lead("d").over(w).alias("next_d"))
    pieces = runs.filter((F.col("cover") > 0) & F.col("next_d").isNotNull()).select(
        key, F.col("d").alias("piece_start"), F.col("next_d").alias("piece_end"))
    # Covered pieces end at the next event day; neighbouring pieces that meet
    # form one range, numbered by a running count of the pieces that open one.
    pw = Window.partitionBy(key).orderBy("piece_start")
    opens = F.coalesce(F.lag("piece_end").over(pw) != F.col("piece_start"), F.lit(True))
    numbered = pieces.withColumn("_opens", opens.cast("int")).withColumn(
        "_range", F.sum("_opens").over(pw.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_range").agg(
        F.min("piece_start").alias("seg_start"), F.max("piece_end").alias("seg_end")).drop("_range")


def nights_per_month(segments: DataFrame, key: str) -> DataFrame:
    """``(key, month, nights)``: the nights of each covered segment counted in
    the calendar month they fall in (month as its first day).  A segment is cut
    at month ends, so it yields one row per month it touches."""
    first = F.trunc("seg_start", "month")
    last = F.trunc(F.date_sub("seg_end", 1), "month")
    months = segments.select(key, "seg_start", "seg_end",
                             F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    nights = F.datediff(F.least("seg_end", F.add_months("month", 1)), F.greatest("seg_start", "month"))
    return months.groupBy(key, "month").agg(F.sum(nights).alias("nights"))
