"""Table-wide key, reference and domain checks.

Each check returns one row per violation and runs as scans, aggregates and
anti-joins; rules are Python lists of Column tests, evaluated in a single
projection per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_text(cols: Sequence[str]) -> Column:
    """A key as text, parts joined by ``|``."""
    parts = [F.col(c).cast("string") for c in cols]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def null_columns(df: DataFrame, table: str, key: Column, required: Sequence[str]) -> DataFrame:
    """``(table_name, row_key, column_name)`` for every required column left null."""
    flags = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return df.select(F.lit(table).alias("table_name"), key.alias("row_key"),
                     F.explode(flags).alias("column_name"))


def row_digest(df: DataFrame) -> Column:
    """A 96-bit digest of a row: xxHash64 and Murmur3 of its canonical JSON text.
    The text names every field, so a null and a value, or values swapped
    between fields, never produce the same input.  Equal rows give equal
    digests; distinct rows sharing a key are merged only if both hashes
    collide.  Counting distinct rows by digest shuffles 12 bytes per row
    instead of whole rows.  Floating values render as text, so ``-0.0`` and
    ``0.0`` differ here."""
    text = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    return F.struct(F.xxhash64(text).alias("x"), F.hash(text).alias("m"))


def shared_keys(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """``(table_name, row_key, rows)`` for key values held by two or more
    distinct rows; rows with a null key part are ignored.  Rows are told apart
    by their digest, so only keys and digests are shuffled."""
    present = df.filter(F.lit(True) if not keys else
                        F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    versions = present.select(*keys, row_digest(present).alias("_row")).distinct()
    counts = versions.groupBy(*keys).agg(F.count("*").alias("rows")).filter(F.col("rows") > 1)
    return counts.select(F.lit(table).alias("table_name"), key_text(keys).alias("row_key"), "rows")


def orphans(child: DataFrame, table: str, key: Column, column: str, parent: DataFrame,
            parent_key: str, partitions: int) -> DataFrame:
    """``(child_table, row_key, ref_column, ref_value)`` for non-null references
    with no parent row.  Both sides are dealt by reference over ``partitions``
    partitions, which adaptive execution leaves as they are: ids compress so well
    that it would merge millions of them into one task.  A task holds its share
    of the parent keys and no child rows, however often one parent is referenced."""
    parents = parent.select(F.col(parent_key).alias(column)).repartition(partitions, column)
    present = child.filter(F.col(column).isNotNull()).repartition(partitions, column)
    missing = present.join(parents.hint("shuffle_hash"), column, "left_anti")
    return missing.select(F.lit(table).alias("child_table"), key.alias("row_key"),
                          F.lit(column).alias("ref_column"), F.col(column).cast("string").alias("ref_value"))


def rule_violations(df: DataFrame, table: str, key: Column,
                    rules: Sequence[tuple[str, Column]], key_name: str = "row_key") -> DataFrame:
    """``(table_name, row_key, rule)`` for each broken rule; null tests pass."""
    flags = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]))
    return df.select(F.lit(table).alias("table_name"), key.alias(key_name), F.explode(flags).alias("rule"))


def within(col: str, lo: int, hi: int) -> Column:
    return ~F.col(col).between(lo, hi)


def longer_than(col: str, n: int) -> Column:
    return F.char_length(col) > n
