"""Bulk changes as pure transformations: each returns the new table, which the
caller writes to a new location (plain Parquet tables have no in-place update)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column | object]) -> DataFrame:
    """``UPDATE .. SET .. WHERE cond``: a null condition changes nothing.  All
    assignments see the old row, as in SQL."""
    hit = F.coalesce(cond, F.lit(False))
    new = {c: F.when(hit, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(c))
           for c, v in assignments.items()}
    return df.withColumns(new)


def delete_where(df: DataFrame, cond: Column, flag: str = "deleted") -> DataFrame:
    """Mark rows to delete; a null condition keeps the row.  Filter on ``flag``
    to split kept from deleted rows."""
    return df.withColumn(flag, F.coalesce(cond, F.lit(False)))


def add_column(df: DataFrame, name: str, dtype: str, default: object) -> DataFrame:
    """``ALTER TABLE .. ADD COLUMN .. DEFAULT``: backfill every existing row."""
    return df.withColumn(name, F.lit(default).cast(dtype))


def append_with_defaults(target_columns: list[tuple[str, str]], batch: DataFrame,
                         defaults: Mapping[str, Column | object]) -> DataFrame:
    """Align ``batch`` to ``target_columns`` (name, type) by name.  A column the
    batch lacks gets its default (null when it has none); an explicit null in a
    present column stays null."""
    cols = []
    for name, dtype in target_columns:
        if name in batch.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            d = defaults.get(name)
            expr = d if isinstance(d, Column) else F.lit(d)
            cols.append(expr.cast(dtype).alias(name))
    return batch.select(*cols)


def flag_keys(df: DataFrame, keys: DataFrame, column: str, flag: str) -> DataFrame:
    """Left-join a distinct key set and add boolean ``flag`` for rows whose
    ``column`` is in it (null keys never match)."""
    k = keys.select(F.col(keys.columns[0]).alias(column)).distinct().withColumn(flag, F.lit(True))
    return df.join(k, column, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def update_one(df: DataFrame, cond: Column, assignments: Mapping[str, Column | object], key: str,
               flag: str = "updated") -> DataFrame:
    """``updateOne``: apply ``assignments`` to the single row with the lowest
    ``key`` among those where ``cond`` holds; no row changes when none matches.

    The lowest key is a global aggregate, exactly one row, so it is broadcast
    and every partition decides its rows locally."""
    hit = df.filter(F.coalesce(cond, F.lit(False))).agg(F.min(key).alias("_hit"))
    one = F.broadcast(hit.select(F.col("_hit").alias(key), F.lit(True).alias(flag)))
    flagged = df.join(one, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return update_where(flagged, F.col(flag), assignments).select(*df.columns, flag)


def stamp_changes(df: DataFrame, changed: Column, column: str = "updated_at",
                  now: Column | None = None) -> DataFrame:
    """An on-update stamp: ``column`` set to ``now`` (the current timestamp by
    default) on rows where ``changed`` holds, null elsewhere when the column
    is new, and kept as it was when it exists."""
    clock = now if now is not None else F.current_timestamp()
    hit = F.coalesce(changed, F.lit(False))
    old = F.col(column) if column in df.columns else F.lit(None).cast("timestamp")
    return df.withColumn(column, F.when(hit, clock).otherwise(old))
