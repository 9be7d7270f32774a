"""Reading insert streams and draining them with checkpoints."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.tables import read_table, schema

_STATE = "spark.sql.streaming.stateStore"

#: Streaming state on local disk, behind one bounded cache per executor: the ids seen so far grow with the stream.
DISK_STATE = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _disk_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state as :data:`DISK_STATE` says, unless the session names a state store."""
    unset = [] if spark.conf.get(f"{_STATE}.providerClass", None) else [k for k in DISK_STATE if spark.conf.get(k, None) is None]
    for key in unset:
        spark.conf.set(key, DISK_STATE[key])
    try:
        yield
    finally:
        for key in unset:
            spark.conf.unset(key)


def insert_stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Stream the Parquet files of ``table`` arriving in ``source_dir``, read with the declared schema."""
    return spark.readStream.schema(schema(table)).parquet(source_dir)


def table_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Stream the stored table ``table`` under ``root``, be it one Parquet file or a folder of them."""
    read_table(spark, root, table)  # fails if there is no such table; a stream over a pattern would just stay empty
    # a stream takes a single file only through a pattern; this one matches exactly the table's own path
    return insert_stream(spark, f"{root.rstrip('/')}/{{{table}.parquet}}", table)


def append_to_files(stream: DataFrame, out: str, checkpoint: str, name: str | None = None) -> DataFrame:
    """Drain everything available into a Parquet sink, exactly once per row: the
    file sink commits each batch in its metadata log, keyed by batch id.  Returns
    the sink's rows, none if nothing has arrived yet."""
    q = (stream.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True))
    if name:
        q = q.queryName(name)
    with _disk_state(stream.sparkSession):
        query = q.start()
    query.awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(out)


def _newest(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """The newest version of every bucket, of those written ahead of batch ``before`` if it is given.
    File names tell the versions, so no data is read to find them."""
    try:
        files = spark.read.parquet(out).inputFiles()
    except AnalysisException:  # no bucket is written yet
        return None
    newest: dict[str, str] = {}
    for version, bucket in re.findall(r"/version=(\d+)/bucket=(\d+)/", "\n".join(files)):
        if before is None or int(version) < before:
            newest[bucket] = max(version, newest.get(bucket, version))
    paths = [f"{out}/version={version}/bucket={bucket}" for bucket, version in newest.items()]
    return spark.read.option("basePath", out).parquet(*paths).drop("version") if paths else None


def keep_current(stream: DataFrame, out: str, checkpoint: str, key: list[str],
                 finish: Callable[[DataFrame], DataFrame] | None = None, buckets: int = 16) -> None:
    """Drain an aggregating stream in update mode and keep its current table in hash buckets of ``key``.

    Micro-batch N writes only the buckets in which a total changed, to ``<out>/version=<N>/bucket=<B>``; all other
    buckets stay where they are.  A retried batch builds on the versions before its own and overwrites its own, so it never
    adds anything twice, and readers of older versions are not disturbed.

    ``finish`` turns totals into the table to keep, which must still hold the columns of ``stream``.  It may add rows
    for keys without totals; the first batch then writes all buckets.  Choose ``buckets`` so that one fits a task, and keep it
    for the life of the table.  Read the table with :func:`current_table`."""
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")

    def put(table: DataFrame, batch_id: int) -> None:
        table.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{out}/version={batch_id:012d}")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, values = batch.sparkSession, [c for c in batch.columns if c not in key]
        batch.persist()
        changed = [r[0] for r in batch.select(bucket).distinct().collect()]
        before = _newest(spark, out, batch_id)
        totals = batch
        if before is not None:
            both = (before.filter(F.col("bucket").isin(changed)).select(batch.columns).withColumn("_new", F.lit(0))
                    .unionByName(batch.withColumn("_new", F.lit(1))))
            totals = (both.groupBy(*key).agg(F.max_by(F.struct(*values), "_new").alias("_v"))
                      .select(*key, "_v.*"))
        table = (finish(totals) if finish else totals).withColumn("bucket", bucket)
        if before is not None:
            table = table.filter(F.col("bucket").isin(changed))
        put(table, batch_id)
        batch.unpersist()

    with _disk_state(stream.sparkSession):
        query = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
                 .outputMode("update").trigger(availableNow=True).start())
    query.awaitTermination()
    if _newest(stream.sparkSession, out) is None:  # nothing has arrived yet; a table without rows has no buckets either
        none = stream.sparkSession.createDataFrame([], stream.schema)
        table = finish(none) if finish else none
        table.limit(0).write.mode("overwrite").parquet(f"{out}_columns")
        put(table.withColumn("bucket", bucket), 0)


def current_table(spark: SparkSession, out: str) -> DataFrame:
    """The table that :func:`keep_current` keeps, made of the newest version of every bucket."""
    found = _newest(spark, out)
    return spark.read.parquet(f"{out}_columns") if found is None else found.drop("bucket")
