"""Global positions over a whole ordering without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import checkpoint_root


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add a 1-based, gap-free ``name`` column numbering ``df`` in ``order``.

    The rows are range-partitioned and sorted on ``order`` and checkpointed to the
    shared checkpoint folder, which fixes both the partitions and the row order
    inside them.  ``monotonically_increasing_id`` then gives each row its index
    inside its partition, and a cumulative count per partition (one row per
    partition, so its size is bounded by the partition count) shifts it to a
    global position.  No task ever holds more than one range partition.
    """
    checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint()
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_rid", F.monotonically_increasing_id()))
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    local = F.col("_rid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn(name, local + F.col("_off") + 1)
            .drop("_pid", "_rid", "_off"))


def total_before(df: DataFrame, key: str, coarse: str, fine: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``key`` that come earlier by (``coarse``, ``fine``).

    The sums of each ``coarse`` value, such as a day, are added up first, so the rows of a hot key are sorted by day
    in many tasks, and one task meets no more than one row for each day."""
    keys = [key, coarse]
    earlier = Window.partitionBy(key).orderBy(coarse).rowsBetween(Window.unboundedPreceding, -1)
    steps = df.groupBy(*keys).agg(F.sum(value).alias("_sum")).select(
        *keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys).orderBy(fine).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("_own", F.coalesce(F.sum(value).over(within), F.lit(0))).join(steps, keys).withColumn(
        name, F.col("_before") + F.col("_own")).select(*df.columns, name)
