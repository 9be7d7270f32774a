"""Column builders over the arrays of a nested document, evaluated row by row
inside whole-stage code generation, with no regrouping."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_stats(arr: Column, sum_type: str = "long") -> Column:
    """``struct(count, max, min, sum, mean)`` of the non-null elements of ``arr``.

    A null or empty array (or one holding only nulls) gives count 0, sum 0 and
    null for the rest.  The sum is accumulated as ``sum_type`` (``long`` for
    integers, a wide decimal for money)."""
    zero = F.lit(0).cast(sum_type)
    values = F.array_compact(F.coalesce(arr, F.array()))
    total = F.aggregate(values, zero, lambda acc, x: (acc + x).cast(sum_type))
    count = F.size(values)
    return F.struct(count.alias("count"), F.array_max(values).alias("max"),
                    F.array_min(values).alias("min"), total.alias("sum"),
                    F.try_divide(total, count).alias("mean"))


def fold_sum(arr: Column, value: Callable[[Column], Column], sum_type: str) -> Column:
    """Sum of ``value(element)`` over ``arr`` (``$reduce``), skipping null
    values; a null or empty array gives 0.  Accumulated as ``sum_type``."""
    zero = F.lit(0).cast(sum_type)
    return F.aggregate(F.coalesce(arr, F.array()), zero,
                       lambda acc, e: (acc + F.coalesce(value(e), zero)).cast(sum_type))
