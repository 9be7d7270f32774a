"""Cascading deletes along any set of references, self-references and cycles included."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import written


class Reference(NamedTuple):
    """``child.column`` names the ``key`` of a row of ``parent``."""

    child: str
    column: str
    parent: str
    key: str


def deletion_order(tables: Sequence[str], references: Sequence[Reference]) -> list[list[str]]:
    """Tables in the order in which deletes pass through them; those that refer to each other in a
    circle stand together."""
    reach = {t: {t} for t in tables}
    for _ in tables:  # a path has no more steps than there are tables
        for r in references:
            for seen in reach.values():
                if r.parent in seen:
                    seen.add(r.child)
    groups: list[list[str]] = []
    for table in sorted(tables, key=lambda t: -len(reach[t])):  # who reaches more comes first
        own = next((g for g in groups if table in reach[g[0]] and g[0] in reach[table]), None)
        groups.append([table]) if own is None else own.append(table)
    return groups


def cascade(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]], references: Sequence[Reference],
            doomed: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Keys of all rows that go when the rows with the keys in ``doomed`` are deleted.

    A row goes with any row that it refers to.  Null references and keys that no row has delete nothing.  Every set
    of removed keys is stored once and used from there.  References from one table to another are followed once, for
    all rows removed there.  Only within a circle, or a table that refers to itself, are the newly
    removed rows followed step by step until nothing new is found, so the number of steps is the length of the
    longest chain of rows."""
    gone: dict[str, DataFrame] = {}

    def followers(reference: Reference, parents: DataFrame) -> DataFrame:
        named = parents.select(F.col(reference.key).alias(reference.column)).distinct()
        return tables[reference.child].join(named, reference.column, "left_semi").select(*keys[reference.child])

    def union(parts: list[DataFrame], table: str) -> DataFrame:
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return written(out.distinct(), f"{table}_removed")

    for group in deletion_order(list(tables), references):
        inner = [r for r in references if r.child in group and r.parent in group]
        start: dict[str, list[DataFrame]] = {}
        for table in group:
            if table in doomed:
                start.setdefault(table, []).append(
                    tables[table].join(doomed[table], doomed[table].columns, "left_semi").select(*keys[table]))
            for r in references:
                if r.child == table and r not in inner and r.parent in gone:
                    start.setdefault(table, []).append(followers(r, gone[r.parent]))
        newest = {t: union(parts, t) for t, parts in start.items()}
        found = {t: [rows] for t, rows in newest.items()}
        while inner and newest:
            reached: dict[str, list[DataFrame]] = {}
            for r in inner:
                if r.parent in newest:
                    rows = followers(r, newest[r.parent])
                    for known in found.get(r.child, []):
                        rows = rows.join(known, list(keys[r.child]), "left_anti")
                    reached.setdefault(r.child, []).append(rows)
            newest = {t: union(parts, t) for t, parts in reached.items()}
            newest = {t: rows for t, rows in newest.items() if not rows.isEmpty()}
            for table, rows in newest.items():  # one stored set for each table, however many steps there are
                found[table] = [union([*found.get(table, []), rows], table)]
        gone.update((t, parts[0]) for t, parts in found.items())
    return gone
