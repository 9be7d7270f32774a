"""Rule-based validation of rows and documents.

A rule is a ``(name, broken)`` pair where ``broken`` is a boolean Column; a null
test result counts as passing.  All rules are evaluated in one projection, so a
table is validated in a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.session import new_work_dir


def breaks_pattern(text: Column, pattern: str) -> Column:
    """Whether a text lacks a match of the regular expression ``pattern``."""
    return ~text.rlike(pattern)


def outside_length(text: Column, least: int = 0, most: int | None = None) -> Column:
    """Whether a text has fewer than ``least`` or more than ``most`` characters."""
    short = F.char_length(text) < least
    return short if most is None else short | (F.char_length(text) > most)


def not_among(value: Column, allowed: Sequence) -> Column:
    """Whether a value is none of ``allowed``."""
    return ~value.isin(list(allowed))


def breaks_elements(array: Column, fits, unique: bool = True) -> Column:
    """Whether an array holds a null, an element for which ``fits`` is false, or, with
    ``unique``, an element twice."""
    bad = F.exists(array, lambda x: x.isNull() | ~F.coalesce(fits(x), F.lit(False)))
    return bad | (F.size(F.array_distinct(array)) < F.size(array)) if unique else bad


def broken_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Sorted distinct names of the broken rules (empty when none is broken)."""
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*flags))))


def violations(df: DataFrame, rules: Sequence[tuple[str, Column]],
               column: str = "violations") -> DataFrame:
    """Warn mode: every row, with ``valid`` and its ``violations``."""
    return (df.withColumn(column, broken_rules(rules))
            .withColumn("valid", F.size(column) == 0))


def route(annotated: DataFrame, name: str, base: str | None = None) -> str:
    """Error mode: write accepted rows to ``<base>/valid=true`` and rejected rows,
    with their violations, apart in ``<base>/valid=false``; return ``base``.

    The annotated rows are written once, partitioned by validity, so the rule
    projection is evaluated a single time.  Reading ``<base>/valid=true`` alone
    gives the accepted table."""
    target = base or new_work_dir(annotated.sparkSession, f"{name}_validated")
    annotated.write.mode("overwrite").partitionBy("valid").parquet(target)
    return target


def guarded_update(df: DataFrame, cond: Column, assignments: dict[str, Column],
                   rules: Sequence[tuple[str, Column]], flag: str = "updated") -> DataFrame:
    """Apply ``assignments`` where ``cond`` holds and the changed row would pass
    every rule; elsewhere keep the old row.  ``rules`` are written over the
    candidate columns, which are named ``_new_<column>``."""
    cand = df
    for col, expr in assignments.items():
        cand = cand.withColumn(f"_new_{col}", F.when(F.coalesce(cond, F.lit(False)), expr)
                               .otherwise(F.col(col)))
    ok = F.coalesce(cond, F.lit(False)) & (F.size(broken_rules(rules)) == 0)
    cand = cand.withColumn(flag, ok)
    for col in assignments:
        cand = cand.withColumn(col, F.when(F.col(flag), F.col(f"_new_{col}"))
                               .otherwise(F.col(col))).drop(f"_new_{col}")
    return cand
