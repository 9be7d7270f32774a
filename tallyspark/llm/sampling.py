"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Classes that a classifier may have; the most frequent ones if the labels name more.
CLASSES = 1000


def sample_per_class(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, all of them where there are fewer.

    Rows are chosen by a hash of ``key``, so reruns agree.  Null labels are left out."""
    rows = rows.filter(F.col(label).isNotNull())
    share = rows.groupBy(label).count().orderBy(F.desc("count"), label).limit(CLASSES).select(
        label, (per_class / F.col("count")).alias("_share"))
    draw = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(F.broadcast(share), label).filter(draw < F.col("_share")).drop("_share")


def held_out(key: str):
    """Column: whether a row is kept from training, by the CRC-32 of its key as text
    (remainder 2 by 4); false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))
