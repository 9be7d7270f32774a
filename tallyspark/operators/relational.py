"""Ranking, top-k and arg-max operators over flat tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``.  Planned as ``TakeOrderedAndProject``:
    each task keeps its own k best rows, so only ``k x tasks`` rows meet in the
    final task.  ``order`` should end with a unique key so ties are stable."""
    return df.orderBy(*order).limit(k)


def top_k_ranked(df: DataFrame, order: Sequence[Column], k: int,
                 position: str = "position") -> DataFrame:
    """Like :func:`top_k`, adding a 1-based ``position`` column.

    The ranking window has no partition, but it only sees the ``k`` rows the
    ordered limit kept.
    """
    kept = top_k(df, order, k)
    return kept.withColumn(position, F.row_number().over(Window.orderBy(*order)))


#: Rows that one task may sort to cut out a page.
SORTED_AT_ONCE = 100_000
#: Ranges that a histogram tells apart.
RANGES = 1000


def ranked_page(df: DataFrame, order: Sequence[tuple[str, bool]], skip: int, size: int,
                position: str = "position", at_once: int = SORTED_AT_ONCE) -> DataFrame:
    """Positions ``skip+1 .. skip+size`` of the whole ordering (``LIMIT .. OFFSET``).

    ``order`` names numeric columns, each with whether it ascends; the last should be unique.  Nulls come first where it
    ascends, else last.  A histogram of the first column tells which ranges of values hold the page.  Only these are looked
    at again, in finer ranges, until at most ``at_once`` rows are left to sort; rows that tie go on by the
    next column.  A late page therefore costs as little as the first, and nothing is stored."""
    parts = _page_parts(df, list(order), skip, size, skip, at_once)
    ordering = [F.col(c).asc() if ascends else F.col(c).desc() for c, ascends in order]
    page = None
    for rows, passed, take, before in parts:
        part = top_k_ranked(rows, ordering, passed + take, position).filter(F.col(position) > passed)
        part = part.withColumn(position, F.col(position) + F.lit(before - passed))
        page = part if page is None else page.unionByName(part)
    return df.withColumn(position, F.lit(0)).limit(0) if page is None else page


def _page_parts(rows: DataFrame, order: list[tuple[str, bool]], skip: int, size: int, before: int,
                at_once: int) -> list[tuple[DataFrame, int, int, int]]:
    """Ranges of rows that hold a page: the rows, how many of them to pass over and to take, and the number of rows
    of the whole ordering ahead of the first one taken."""
    column, ascends = order[0]
    value = F.col(column).cast("double") * (1 if ascends else -1)
    value = F.coalesce(F.when(F.isnan(value), float("inf") if ascends else float("-inf")).otherwise(value),
                       F.lit(float("-inf") if ascends else float("inf")))
    finite = F.when(F.abs(value) < float("inf"), value)
    equal = F.min(column).eqNullSafe(F.max(column)) & F.count(column).isin(F.lit(0), F.count("*"))
    least, most, total, tied = rows.agg(F.min(finite), F.max(finite), F.count("*"), equal).first()
    size = min(size, total - skip)
    if size <= 0:
        return []
    if total <= at_once or tied and len(order) == 1:
        return [(rows, skip, size, before)]
    width = ((most or 0) - (least or 0)) / RANGES
    inner = F.floor((value - F.lit(least)) / width).cast("int") if width else F.lit(0)
    found = F.when(value == float("-inf"), -1).when(value == float("inf"), RANGES + 1).otherwise(inner)
    counts = sorted(tuple(r) for r in rows.groupBy(found.alias("range")).count().collect())
    parts, start = [], 0
    for one, count in counts:
        first, last = max(skip, start), min(skip + size, start + count)
        if first < last:
            if len(counts) == 1 and not tied:  # too close together to tell apart as floating numbers
                return [(rows, skip, size, before)]
            parts += _page_parts(rows.filter(found == one), order[1:] if tied else order, first - start, last - first,
                                 before + first - skip, at_once)
        start += count
    return parts


def top_per_group(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the greatest of their group, ties kept.

    Computed as a group maximum joined back on (keys, measure); the aggregate is
    partial-then-final, so a hot group never lands whole in one task.
    """
    best = df.groupBy(*keys).agg(F.max(measure).alias(measure))
    return df.join(best, list(keys) + [measure], "left_semi").select(*df.columns)


def arg_max(df: DataFrame, keys: Sequence[str], label: str, measure: str,
            alias_measure: str | None = None) -> DataFrame:
    """One row per group: the ``label`` with the greatest ``measure``; ties go
    to the lowest label.  ``keys`` may be empty for a global arg-max."""
    pick = F.min_by(F.col(label), F.struct(-F.col(measure), F.col(label)))
    best = F.max(measure).alias(alias_measure or measure)
    if keys:
        return df.groupBy(*keys).agg(pick.alias(label), best)
    return df.agg(pick.alias(label), best)


def count_at_least(df: DataFrame, key: str, min_size: int, name: str) -> DataFrame:
    """How many ``key`` groups hold at least ``min_size`` rows (one row, 0 if none)."""
    sizes = df.groupBy(key).count()
    return sizes.agg(F.count(F.when(F.col("count") >= min_size, 1)).alias(name))
