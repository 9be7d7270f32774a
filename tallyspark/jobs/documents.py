"""User and listing documents: validation of nested and loosely typed fields, a profile of
the types they take, and embedded arrays turned into tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.documents import json_is_integer, json_number, parse_document
from tallyspark.jobs._store import store, store_and_read
from tallyspark.operators.ordering import global_position
from tallyspark.operators.profiling import profile
from tallyspark.operators.validation import breaks_pattern, not_among, outside_length, route, violations
from tallyspark.tables import read_table

EMAIL_PATTERN = r"^(.*)@(.*)\.(.{2,4})$"


def user_rules() -> list[tuple[str, Column]]:
    """Rules on lengths and on the shape of the email."""
    return [("name_too_long", outside_length(F.col("name"), most=30)),
            ("password_too_short", outside_length(F.col("password"), least=50)),
            ("email_pattern", breaks_pattern(F.col("email"), EMAIL_PATTERN))]


def score_rules(text: str = "review_scores") -> list[tuple[str, Column]]:
    """Rules on the two scores in a JSON text: both are there as integers, and any number is in range.
    A missing field, a JSON null and text that isn't JSON have the wrong type; only a null text passes."""
    document, rules = parse_document(text), []
    for name, most in (("rating", 100), ("value", 10)):
        path = f"$.review_scores_{name}"
        number = json_number(document, path)
        rules += [(f"{name}_type", F.col(text).isNotNull() & ~json_is_integer(text, path)),
                  (f"{name}_range", ~number.between(0, most))]
    return rules


def listing_document_rules() -> list[tuple[str, Column]]:
    """Rules on the location's type, the amenities and the scores."""
    amenities = F.col("amenities")
    return [("location_type", not_among(F.col("address.location.type"), ["Point"])),
            ("amenities_type", F.exists(amenities, lambda x: x.isNull())),
            ("amenities_repeated", F.size(F.array_distinct(amenities)) < F.size(amenities)), *score_rules()]


def validate_users_and_listings(spark: SparkSession, root: str, mode: str = "warn") -> DataFrame:
    """Judge every user and listing document.

    ``warn`` returns all rows with the names of the rules that they break.  ``error`` returns the valid ones alone and
    writes the others apart, with their violations."""
    if mode not in ("warn", "error"):
        raise ValueError(f"mode is warn or error, not {mode}")
    parts = [violations(read_table(spark, root, table), rules).select(
        F.lit(table).alias("table_name"), F.col(key).alias("row_id"), "valid", "violations")
        for table, key, rules in (("users", "user_id", user_rules()), ("listings", "property_id", listing_document_rules()))]
    judged = parts[0].unionByName(parts[1])
    if mode == "warn":
        return judged
    schema = "table_name string, row_id bigint, violations array<string>, valid boolean"
    stored = spark.read.schema(schema).parquet(route(judged, "users_and_listings"))
    return stored.filter("valid").select(judged.columns)


VALIDATE_USERS_AND_LISTINGS_SQL = r"""
WITH s AS (
  SELECT *, CASE WHEN json_valid(review_scores) THEN CAST(review_scores AS JSON) END AS j FROM listings),
t AS (
  SELECT *, coalesce(json_type(j, '$.review_scores_rating'), '') AS rt, coalesce(json_type(j, '$.review_scores_value'), '') AS vt,
         TRY_CAST(json_extract_string(j, '$.review_scores_rating') AS DOUBLE) AS r,
         TRY_CAST(json_extract_string(j, '$.review_scores_value') AS DOUBLE) AS v FROM s),
rules AS (
  SELECT 'users' AS table_name, user_id AS row_id, list_filter([
    CASE WHEN length(name) > 30 THEN 'name_too_long' END, CASE WHEN length(password) < 50 THEN 'password_too_short' END,
    CASE WHEN NOT regexp_matches(email, '^(.*)@(.*)\.(.{2,4})$') THEN 'email_pattern' END], lambda x: x IS NOT NULL) AS violations
  FROM users
  UNION ALL
  SELECT 'listings', property_id, list_filter([
    CASE WHEN address.location.type <> 'Point' THEN 'location_type' END,
    CASE WHEN len(list_filter(amenities, lambda x: x IS NULL)) > 0 THEN 'amenities_type' END,
    CASE WHEN len(amenities) > len(list_distinct(amenities)) + CAST(len(list_filter(amenities, lambda x: x IS NULL)) > 0 AS INTEGER)
         THEN 'amenities_repeated' END,
    CASE WHEN review_scores IS NOT NULL AND rt NOT IN ('UBIGINT', 'BIGINT') THEN 'rating_type' END,
    CASE WHEN review_scores IS NOT NULL AND vt NOT IN ('UBIGINT', 'BIGINT') THEN 'value_type' END,
    CASE WHEN rt IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND r NOT BETWEEN 0 AND 100 THEN 'rating_range' END,
    CASE WHEN vt IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND v NOT BETWEEN 0 AND 10 THEN 'value_range' END], lambda x: x IS NOT NULL)
  FROM t)
SELECT table_name, row_id, len(violations) = 0 AS valid, list_sort(violations) AS violations FROM rules
"""


def split_array(df: DataFrame, key: str, array: str, item_id: str, item: str) -> tuple[DataFrame, DataFrame]:
    """Turn an embedded array of texts into a catalogue ``(item_id, item)`` and pairs ``(key, item)``.

    Equal texts get one id and different texts different ids, numbered by range over all tasks.  Null elements, and null
    or empty arrays, give nothing, and a repeated element gives one pair."""
    pairs = df.select(key, F.explode(F.array_distinct(F.array_compact(array))).alias(item)).distinct()
    numbered = global_position(pairs.select(item).distinct(), [F.col(item)], item_id)
    return numbered.select(F.col(item_id).cast("long"), item), pairs


def normalize_amenities(spark: SparkSession, root: str) -> DataFrame:
    """Write a table of amenities and one of the pairs of listing and amenity; returns the pairs with both names and ids."""
    catalogue, pairs = split_array(read_table(spark, root, "listings"), "property_id", "amenities", "amenity_id", "name")
    amenities = store_and_read(catalogue, "amenities")
    named = pairs.join(amenities, "name")
    owned = store_and_read(named.select("property_id", "amenity_id"), "property_amenities")
    return owned.join(amenities, "amenity_id").select("property_id", "amenity_id", "name")


def profile_listing_documents(spark: SparkSession, root: str) -> DataFrame:
    """The types that every field of the listing documents takes, how often and in what range: what validation rules
    the stored documents can meet."""
    return profile(read_table(spark, root, "listings"), ["name", "description", "amenities", "address"], ["review_scores"])
