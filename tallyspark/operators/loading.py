"""Typed loading with a quarantine: rows that break required columns, keys,
extra rules or references are set apart with the rules they break.

Tables are processed parents first.  A reference is valid only when it names an
*accepted* parent row, so a rejection cascades to children; a table referencing
itself (a reporting tree) is resolved by iterating to a fixed point.  Each
table's violations and accepted rows are written before its children are
checked, which keeps every plan short; tables that do not depend on each other
are loaded at the same time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.quality import key_text
from tallyspark.session import written


@dataclass
class TableSpec:
    name: str
    keys: tuple[str, ...]
    required: Sequence[str]
    references: Sequence[tuple[str, str, str]] = ()  # (column, parent table, parent column)
    rules: Sequence[tuple[str, Callable[[DataFrame], DataFrame]]] = field(default_factory=tuple)
    # each rule maps the de-duplicated table to its breaking rows


def _any_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def load_with_quarantine(tables: dict[str, DataFrame], specs: Sequence[TableSpec], base: str,
                         key_name: str, textual_key: bool) -> DataFrame:
    """Write accepted rows to ``<base>/accepted/<table>`` and violations to
    ``<base>/quarantine/<table>``; return all violations as
    ``(table_name, <key_name>, rule)``.

    Tables are loaded in waves: a table joins a wave once every table it
    references (other than itself) is loaded, and the tables of one wave are
    submitted together from separate threads, since they do not depend on
    each other."""
    from concurrent.futures import ThreadPoolExecutor
    accepted: dict[str, DataFrame] = {}
    found: dict[str, DataFrame] = {}
    remaining = list(specs)
    while remaining:
        wave = [s for s in remaining
                if all(parent == s.name or parent in accepted for _, parent, _ in s.references)]
        if not wave:
            raise ValueError("the references between tables form a cycle: "
                             + ", ".join(s.name for s in remaining))
        with ThreadPoolExecutor(max_workers=len(wave)) as pool:
            outcomes = list(pool.map(
                lambda spec: _load_one(tables[spec.name], spec, accepted, base, textual_key), wave))
        for spec, (violations, rows) in zip(wave, outcomes):
            found[spec.name], accepted[spec.name] = violations, rows
        remaining = [s for s in remaining if s.name not in accepted]
    return reduce(DataFrame.unionByName, [
        found[s.name].select(F.lit(s.name).alias("table_name"), F.col("_k").alias(key_name), "rule")
        for s in specs])


def _load_one(table: DataFrame, spec: TableSpec, accepted: dict[str, DataFrame], base: str,
              textual_key: bool) -> tuple[DataFrame, DataFrame]:
    """Check one table against its rules and its loaded parents; write its
    violations and accepted rows and return both, read back."""
    spark = table.sparkSession
    # Both the violation checks and the accepted rows read the de-duplicated
    # table, so it is written once instead of de-duplicated twice.
    key = key_text(spec.keys) if textual_key else F.col(spec.keys[0])
    df = written(table.distinct().withColumn("_k", key), f"{spec.name}_distinct")
    parts = []
    if spec.required:
        parts.append(df.filter(_any_null(spec.required)).select("_k", F.lit("not_null").alias("rule")))
    present = df.filter(~_any_null(spec.keys))
    dup = present.groupBy(*spec.keys).count().filter(F.col("count") > 1).drop("count")
    parts.append(present.join(dup, list(spec.keys), "left_semi").select("_k", F.lit("duplicate_key").alias("rule")))
    for rule, breaking in spec.rules:
        parts.append(breaking(df).select("_k", F.lit(rule).alias("rule")))
    self_refs = []
    for col, parent, pcol in spec.references:
        if parent == spec.name:
            self_refs.append((col, pcol))
            continue
        ok = accepted[parent].select(F.col(pcol).alias(col)).distinct()
        bad = df.filter(F.col(col).isNotNull()).join(ok, col, "left_anti")
        parts.append(bad.select("_k", F.lit("foreign_key").alias("rule")))
    violations = reduce(DataFrame.unionByName, parts)
    for col, pcol in self_refs:
        violations = _resolve_self_reference(df, violations, col, pcol, spec.keys[0])
    vpath = f"{base}/quarantine/{spec.name}"
    violations.distinct().write.mode("overwrite").parquet(vpath)
    violations = spark.read.parquet(vpath)
    rejected = violations.select("_k").distinct()
    apath = f"{base}/accepted/{spec.name}"
    df.join(rejected, "_k", "left_anti").drop("_k").write.mode("overwrite").parquet(apath)
    return violations, spark.read.parquet(apath)


def _resolve_self_reference(df: DataFrame, violations: DataFrame, col: str, pcol: str,
                            id_col: str) -> DataFrame:
    """Add ``foreign_key`` violations for rows whose ``col`` names a missing row
    or, transitively, a rejected one.  Each round rejects the children of the
    rows rejected in the round before; its rows are written as a table, which
    cuts lineage, and the loop ends when a round rejects nobody (a cycle ends
    too, as a row is rejected once)."""
    ids = df.select(F.col(pcol).alias(col)).distinct()
    missing = df.filter(F.col(col).isNotNull()).join(ids, col, "left_anti").select("_k", id_col)
    rounds = [written(violations.select("_k").distinct().join(df.select("_k", id_col), "_k")
                      .unionByName(missing).distinct(), "rejected")]
    while True:
        rejected = reduce(DataFrame.unionByName, rounds)
        bad_parents = rounds[-1].select(F.col(id_col).alias(col)).distinct()
        fresh = written(df.join(bad_parents, col, "left_semi").select("_k", id_col)
                        .join(rejected, ["_k", id_col], "left_anti").distinct(), "rejected")
        if fresh.isEmpty():
            break
        rounds.append(fresh)
    bad_parents = rejected.select(F.col(id_col).alias(col)).distinct()
    fk = (df.join(bad_parents, col, "left_semi").select("_k")
          .unionByName(missing.select("_k"))
          .select("_k", F.lit("foreign_key").alias("rule")))
    return violations.unionByName(fk)
