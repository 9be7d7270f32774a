"""Helpers that read a DataFrame's plan through ``DataFrame.explain`` and
answer the questions one asks of a plan: did the filter reach the Parquet
scan, which columns does each scan read, is there a Cartesian product or a
row-at-a-time Python step, how many shuffles are there."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import DataFrame


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """The text ``df.explain(mode)`` prints."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def read_schemas(df: DataFrame) -> list[str]:
    """The ``ReadSchema`` of every file scan, in plan order."""
    return re.findall(r"ReadSchema: (struct<.*?>)\n", plan_text(df))


def pushed_filters(df: DataFrame) -> list[str]:
    """The ``PushedFilters`` of every file scan, in plan order."""
    return re.findall(r"PushedFilters: \[(.*?)\]\n", plan_text(df))


def shuffle_count(df: DataFrame) -> int:
    """Number of shuffle exchanges in the physical plan."""
    return len(re.findall(r"Exchange hashpartitioning|Exchange rangepartitioning|Exchange SinglePartition",
                          plan_text(df, "simple")))


def has_cartesian(df: DataFrame) -> bool:
    text = plan_text(df, "simple")
    return "CartesianProduct" in text or "BroadcastNestedLoopJoin" in text


def has_row_python(df: DataFrame) -> bool:
    """True when the plan evaluates a row-at-a-time Python UDF."""
    return "BatchEvalPython" in plan_text(df, "simple")
