"""Session construction and shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: UTC calendar arithmetic and adaptive execution
#: (partition coalescing and skew-join splitting for hot keys).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "tallyspark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress write below it.  When the
    session names none, a folder under the SQL warehouse is registered instead so
    that ``DataFrame.checkpoint`` works as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not sc.master.startswith("local") and warehouse.startswith(("file:", "/")):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors share; {warehouse} is on one machine")
        configured = warehouse.rstrip("/") + "/_tallyspark_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path below :func:`checkpoint_root` for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder below :func:`checkpoint_root` and
    read it back.  This cuts lineage in one job (``checkpoint()`` computes its
    input twice: once for the action and once to write it) and survives the
    loss of any executor.  Row order and partitioning are not kept; use
    ``checkpoint()`` where they matter."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpoint_dir_if_unset(spark: SparkSession, path: str) -> str:
    """Register ``path`` as the checkpoint folder only when the session names
    none (neither ``spark.checkpoint.dir`` nor an earlier ``setCheckpointDir``),
    as a test or a one-machine run does; a folder the cluster names is kept.
    Returns the folder in use."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir() and not sc.getConf().get("spark.checkpoint.dir"):
        sc.setCheckpointDir(path)
    return checkpoint_root(spark)
