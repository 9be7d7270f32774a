"""Text lines with their 1-based line number inside their file.

A text scan reads each file split in order, and ``monotonically_increasing_id``
numbers the rows of a task consecutively, so a row's index inside its split is
its id minus the split's smallest id.  Adding the line counts of the earlier
splits of the same file (one row per split, a table bounded by the number of
splits) gives the line number.  No task ever holds more than its own split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def placed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path`` as ``file``, ``line``, and its place: the
    start of its split and an id that grows by one from line to line of the split."""
    return (spark.read.text(path)
            .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("_start"))
            .withColumn("_id", F.monotonically_increasing_id()))


def with_line_numbers(some: DataFrame, placed: DataFrame) -> DataFrame:
    """Replace the place of ``some`` lines by their ``line_number``; ``placed`` holds the
    places of all lines."""
    splits = placed.groupBy("file", "_start").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    w = Window.partitionBy("file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    return (some.join(offsets, ["file", "_start"])
            .withColumn("line_number", F.col("_id") - F.col("_first") + F.col("_before") + 1)
            .drop("_start", "_id", "_first", "_before"))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file, line_number, line)`` for every line of the text files at ``path``."""
    placed = placed_lines(spark, path)
    return with_line_numbers(placed, placed).select("file", "line_number", "line")
