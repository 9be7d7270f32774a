"""Profile of loosely typed documents: the types that each field takes, how often and in what range.

Every row turns into one small entry for each of its fields, and the entries are counted by field and type; that
count combines within each task, so only one row per field and type is shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.documents import parse_document
from tallyspark.session import written

ENTRY = "array<struct<field: string, type: string, size: double, parent: string>>"


def _entry(field: Column, kind: Column, size: Column, parent: Column) -> Column:
    return F.struct(field.alias("field"), kind.alias("type"), size.cast("double").alias("size"),
                    parent.cast("string").alias("parent"))


def _kind_and_size(value: Column, kind: T.DataType) -> tuple[str, Column]:
    """Name of a column's type, and what its range is taken over."""
    if isinstance(kind, T.StringType):
        return "string", F.char_length(value)
    if isinstance(kind, T.BooleanType):
        return "bool", F.lit(None)
    if isinstance(kind, T.ArrayType):
        return "array", F.size(value)
    if isinstance(kind, T.StructType):
        return "object", F.lit(None)
    if isinstance(kind, T.IntegralType):
        return "int", value
    if isinstance(kind, T.NumericType):
        return "double", value
    raise ValueError(f"no document type for {kind.simpleString()}")


def column_entries(field: str, value: Column, kind: T.DataType, inside: Column | None = None) -> Column:
    """Entries of a column, the fields below it and its array elements (``field[]``).

    ``inside`` says whether the parent is there; without it the field is missing."""
    name, size = _kind_and_size(value, kind)
    found = F.when(value.isNull(), "null").otherwise(name)
    if inside is not None:
        found = F.when(inside, found).otherwise("missing")
    parts = [F.array(_entry(F.lit(field), found, F.when(value.isNotNull(), size), F.lit(None))).cast(ENTRY)]
    if isinstance(kind, T.StructType):
        parts += [column_entries(f"{field}.{f.name}", value.getField(f.name), f.dataType, value.isNotNull()) for f in kind]
    if isinstance(kind, T.ArrayType):
        elements = F.flatten(F.transform(value, lambda x: column_entries(f"{field}[]", x, kind.elementType)))
        parts.append(F.coalesce(elements, F.array().cast(ENTRY)))
    return F.concat(*parts)


def _json_kind(value: Column, text: Column) -> Column:
    """Type of a JSON value; ``text`` is how it is written, which tells ``5`` from ``5.0``."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "VOID", "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "bool")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
            .when(F.trim(text).rlike(r"^\s*-?[0-9]+\s*$"), "int").otherwise("double"))


def _json_size(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (F.when(kind == "STRING", F.char_length(F.try_variant_get(value, "$", "string")))
            .when(kind.startswith("ARRAY"), F.size(F.try_variant_get(value, "$", "array<variant>")))
            .when(~kind.isin("VOID", "BOOLEAN") & ~kind.startswith("OBJECT"), F.try_variant_get(value, "$", "double")))


def json_entries(field: str) -> Column:
    """Entries of a column of JSON text and of the fields that its object has.  Text that isn't JSON is ``invalid``."""
    text, document = F.col(field), parse_document(field)
    kind = F.when(text.isNull(), "null").when(document.isNull(), "invalid").otherwise(_json_kind(document, text))
    own = F.array(_entry(F.lit(field), kind, _json_size(document), F.lit(None))).cast(ENTRY)
    written_as = F.from_json(text, "map<string,string>")
    members = F.transform(
        F.map_entries(F.try_variant_get(document, "$", "map<string,variant>")),
        lambda m: _entry(F.concat(F.lit(field + "."), m["key"]), _json_kind(m["value"], written_as[m["key"]]),
                         _json_size(m["value"]), F.lit(field)))
    return F.concat(own, F.coalesce(members.cast(ENTRY), F.array().cast(ENTRY)))


def profile(df: DataFrame, columns: Sequence[str], json_columns: Sequence[str] = ()) -> DataFrame:
    """One row for each field and type found: ``field``, ``type``, ``occurrences``, ``least`` and ``greatest``.

    The range is that of the numbers, or of the lengths of strings and arrays.  A field's occurrences add up to the
    number of rows, those where it is ``missing`` included; array elements (``field[]``) are counted by themselves.
    Of JSON columns the object's own fields are profiled, whatever keys the rows have."""
    entries = [column_entries(c, F.col(c), df.schema[c].dataType) for c in columns] + [json_entries(c) for c in json_columns]
    found = written(
        df.select(F.inline(F.concat(*entries))).groupBy("field", "type", "parent").agg(
            F.count("*").alias("occurrences"), F.min("size").alias("least"), F.max("size").alias("greatest")), "profile")
    # Only the rows that have a JSON key made an entry for it; the others lack it.
    rows = found.filter(F.col("parent").isNull()).groupBy(F.col("field").alias("parent")).agg(F.sum("occurrences").alias("rows"))
    having = found.filter(F.col("parent").isNotNull()).groupBy("parent", "field").agg(F.sum("occurrences").alias("having"))
    lacking = having.join(rows, "parent").filter("rows > having").select(
        "field", F.lit("missing").alias("type"), (F.col("rows") - F.col("having")).alias("occurrences"),
        F.lit(None).cast("double").alias("least"), F.lit(None).cast("double").alias("greatest"))
    return found.drop("parent").unionByName(lacking)
