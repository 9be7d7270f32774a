"""Appending batches to a table by column name, with column defaults."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators.changes import append_with_defaults
from tallyspark.tables import schema


def append_batches(spark: SparkSession, target: str, table: str, batches: Iterable[DataFrame],
                   defaults: Mapping[str, object]) -> DataFrame:
    """Append each batch to the Parquet table at ``target`` by column name.  A
    column a batch lacks gets its default (null without one); explicit nulls stay
    null; no row is dropped or merged.  Returns the table's rows."""
    columns = [(f.name, f.dataType.simpleString()) for f in schema(table).fields]
    for batch in batches:
        append_with_defaults(columns, batch, defaults).write.mode("append").parquet(target)
    return spark.read.schema(schema(table)).parquet(target)
