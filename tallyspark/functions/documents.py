"""Typed access to loosely typed JSON documents stored as text.

Text is parsed once into a ``VARIANT``; the variant keeps the JSON type of each
value, so a number, a numeric string, ``""``, JSON ``null`` and an absent field are
all told apart (a struct read through ``from_json`` could not do that).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_document(text: Column | str) -> Column:
    """Parse JSON text to a variant; unreadable text gives null."""
    return F.try_parse_json(_col(text))


def json_field(doc: Column, path: str) -> Column:
    """The value at ``path`` (``$.a.b``) of a variant document, as a variant.

    An explicit JSON null gives a variant null (not SQL null); an absent field
    gives SQL null.
    """
    return F.try_variant_get(doc, path, "variant")


def json_type(doc: Column, path: str) -> Column:
    """Spark type name of the JSON value at ``path``: ``BIGINT``, ``DECIMAL(p,s)``,
    ``DOUBLE``, ``STRING``, ``BOOLEAN``, ``VOID`` (JSON null), ``OBJECT``,
    ``ARRAY``; SQL null when the field is absent."""
    return F.schema_of_variant(json_field(doc, path))


def has_json_field(doc: Column, path: str) -> Column:
    """True when the field exists, even holding JSON null."""
    return json_field(doc, path).isNotNull()


def json_is_number(doc: Column, path: str) -> Column:
    """True when the JSON value is a number, integer or fraction."""
    t = json_type(doc, path)
    return F.coalesce(t.isin(*_NUMERIC) | t.startswith("DECIMAL"), F.lit(False))


def json_number(doc: Column, path: str) -> Column:
    """The value as a double when it is a JSON number, else null."""
    return F.when(json_is_number(doc, path), F.try_variant_get(doc, path, "double"))


def json_is_integer(text: Column | str, path: str) -> Column:
    """True when JSON text holds at ``path`` a number written without fraction or exponent.  A variant
    drops the zeros of ``5.00``, so the digits are read from the text."""
    digits = F.get_json_object(_col(text), path).rlike("^-?[0-9]+$")
    return json_is_number(parse_document(text), path) & F.coalesce(digits, F.lit(False))
