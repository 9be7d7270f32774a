"""Merging of tables and of rows by key: upserts of a whole source table, and repair of
duplicates with every reference to them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.ordering import global_position


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row of each key that is greatest in ``order``.  Aggregated before the shuffle, so a key
    with very many rows sends one row from each task."""
    last = F.max_by(F.struct(*df.columns), F.struct(*order)).alias("_last")
    return df.groupBy(*keys).agg(last).select("_last.*")


def merge_rows(target: DataFrame, source: DataFrame, on: str, key: str, assignments: Mapping[str, Column],
               new_row: Mapping[str, Column], order: str) -> DataFrame:
    """``MERGE``: update the rows of ``target`` that ``source`` matches on column ``on``, and add the others.

    ``source`` must have one row for each value of ``on``; where ``target`` has several, the one with the lowest
    ``key`` is updated.  The expressions name the target's columns as they are and the source's as ``new.<column>``.
    Added rows get ``new_row``, null elsewhere, and keys from the greatest stored one upwards in the source's
    ``order``.  A null in ``on`` matches nothing, so such a source row is added.

    Both sides are first reduced to one row for each value of ``on``; their full outer join tells by presence which rows
    to update and which to add."""
    stored = target.groupBy(F.col(on).alias("_on")).agg(F.min(key).alias("_key"))
    both = stored.join(source.select(F.col(on).alias("_by"), F.struct(*source.columns).alias("new")),
                       F.col("_on") == F.col("_by"), "full").filter(F.col("new").isNotNull())
    hits = both.filter(F.col("_key").isNotNull()).select(F.col("_key").alias(key), "new")
    changed = target.join(hits, key, "left").select(*(
        F.when(F.col("new").isNotNull(), assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
        for c in target.columns))
    added = global_position(both.filter(F.col("_key").isNull()).select("new"), [F.col("new")[order]], "_number")
    top = target.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    fresh = {**{c: F.lit(None) for c in target.columns}, **new_row, key: F.col("_number") + F.lit(top)}
    return changed.unionByName(added.select(*(
        fresh[c].cast(target.schema[c].dataType).alias(c) for c in target.columns)))


def survivors(df: DataFrame, key: str, same: Column) -> DataFrame:
    """``(key, kept)`` for every row to remove so that no two rows share the value ``same``: the row with
    the lowest key stays.  Null values are never shared."""
    keyed = df.select(F.col(key), same.alias("_same")).filter(F.col("_same").isNotNull())
    lowest = keyed.groupBy("_same").agg(F.min(key).alias("kept"), F.count("*").alias("_n")).filter(F.col("_n") > 1)
    return keyed.join(lowest, "_same").filter(F.col(key) != F.col("kept")).select(key, "kept").distinct()


def move_references(df: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    """``df`` with ``column`` set to the kept key wherever ``moves`` (removed key, kept key) names its value.
    No row is lost, and other values stay."""
    old, new = moves.columns
    named = moves.select(F.col(old).alias(column), F.col(new).alias("_kept"))
    return df.join(named, column, "left").withColumn(column, F.coalesce("_kept", column)).select(df.columns)


def moved_counts(df: DataFrame, column: str, row_key: str, moves: DataFrame, name: str) -> DataFrame:
    """How many different rows of ``df`` refer to each removed key; keys without any are left out."""
    old = moves.columns[0]
    held = df.select(F.col(column).alias(old), F.col(row_key).alias("_row")).join(moves.select(old), old, "left_semi")
    return held.distinct().groupBy(old).agg(F.count("*").alias(name))
