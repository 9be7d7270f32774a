"""Writing job results as new tables below the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.session import new_work_dir


def store(df: DataFrame, name: str, mode: str = "overwrite", path: str | None = None) -> str:
    """Write ``df`` as Parquet to a fresh folder (or ``path``) and return the path."""
    target = path or new_work_dir(df.sparkSession, name)
    df.write.mode(mode).parquet(target)
    return target


def store_and_read(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table and return the stored rows, cutting lineage."""
    path = store(df, name)
    return df.sparkSession.read.parquet(path)
