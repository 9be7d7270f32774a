"""Branching Column builders: first-true-branch labels and closed range bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(branches: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """``$switch``: the value of the first branch whose condition is true."""
    expr = None
    for cond, value in branches:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if default is not None:
        expr = expr.otherwise(default if isinstance(default, Column) else F.lit(default))
    return expr


def bands(value: Column, ranges: Sequence[tuple[float | None, float | None, str]]) -> Column:
    """Label ``value`` by closed ranges ``(lo, hi, label)``; ``None`` leaves an end
    open.  Values in gaps and nulls give null."""
    branches = []
    for lo, hi, label in ranges:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (value >= lo)
        if hi is not None:
            cond = cond & (value <= hi)
        branches.append((cond, label))
    return first_match(branches)


def norm_status(col: Column | str) -> Column:
    """Status text trimmed and lower-cased, for case- and blank-insensitive tests."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))
