"""Reports over listing documents: amenities, nested addresses and the loosely
typed ``review_scores`` JSON text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.dates import utc_year
from tallyspark.functions.documents import (
    has_json_field, json_is_number, json_number, json_type, parse_document,
)
from tallyspark.functions.logic import first_match
from tallyspark.jobs._store import store
from tallyspark.operators.ordering import global_position
from tallyspark.operators.relational import ranked_page, top_k, top_per_group
from tallyspark.tables import read_table

RATING = "$.review_scores_rating"

# DuckDB expression for a review_scores_rating that is a JSON number.
_DUCK_RATING = ("CASE WHEN json_valid(review_scores) AND json_type(review_scores, "
                "'$.review_scores_rating') IN ('UBIGINT','BIGINT','DOUBLE','INTEGER','UINTEGER') "
                "THEN CAST(json_extract(review_scores, '$.review_scores_rating') AS DOUBLE) END")


def numeric_rating(listings: DataFrame) -> Column:
    """The review-score rating when it is a JSON number, else null."""
    return json_number(parse_document("review_scores"), RATING)


# --- amenities ---------------------------------------------------------------

def amenity_counts(listings: DataFrame) -> DataFrame:
    """Occurrences of each amenity string over all arrays (repeats count)."""
    items = listings.select(F.explode("amenities").alias("amenity")).filter(F.col("amenity").isNotNull())
    return items.groupBy("amenity").agg(F.count("*").alias("total"))


def top_amenities(spark: SparkSession, root: str) -> DataFrame:
    """The ten most common amenities across listings."""
    counts = amenity_counts(read_table(spark, root, "listings"))
    return top_k(counts, [F.col("total").desc(), F.col("amenity")], 10)


TOP_AMENITIES_SQL = """
SELECT amenity, COUNT(*) AS total
FROM (SELECT unnest(amenities) AS amenity FROM listings) WHERE amenity IS NOT NULL
GROUP BY amenity ORDER BY total DESC, amenity LIMIT 10
"""


def append_missing(arr: Column, values: Sequence[str]) -> Column:
    """``$addToSet`` with ``$each``: append each value not already present, in
    order; existing elements keep their order and repeats; null reads as empty."""
    base = F.coalesce(arr, F.array().cast("array<string>"))
    wanted = F.array(*[F.lit(v) for v in dict.fromkeys(values)])
    missing = F.filter(wanted, lambda v: ~F.coalesce(F.array_contains(base, v), F.lit(False)))
    return F.concat(base, missing)


def add_amenities_to_market(listings: DataFrame, market: str,
                            values: Sequence[str]) -> DataFrame:
    """Listings with ``values`` added to the amenities of one market."""
    in_market = F.coalesce(F.col("address.market") == market, F.lit(False))
    return listings.withColumn(
        "amenities", F.when(in_market, append_missing(F.col("amenities"), values))
        .otherwise(F.col("amenities")))


def add_amenities(spark: SparkSession, root: str, market: str = "North aldo",
                  values: Sequence[str] = ("Wifi", "Workspace")) -> DataFrame:
    """Add amenities to one market's listings without duplicating present ones;
    the listings are written as a new table version."""
    from tallyspark.jobs._store import store_and_read
    updated = add_amenities_to_market(read_table(spark, root, "listings"), market, values)
    return store_and_read(updated, "listings_amenities").select("property_id", "amenities")


ADD_AMENITIES_SQL = """
SELECT property_id,
  CASE WHEN address.market = 'North aldo' THEN list_concat(coalesce(amenities, []::VARCHAR[]),
    list_filter(['Wifi', 'Workspace'], lambda x: NOT coalesce(list_contains(coalesce(amenities, []::VARCHAR[]), x), false)))
  ELSE amenities END AS amenities
FROM listings
"""


def amenity_search(spark: SparkSession, root: str, country: str = "Aldoria",
                   amenities: Sequence[str] = ("Pool", "Wifi"), min_rating: float = 90,
                   min_guests: int = 8) -> DataFrame:
    """Listings of one country having every requested amenity that are highly
    rated or large, numbered by price (highest first)."""
    listings = read_table(spark, root, "listings")
    has_all = F.forall(F.array(*[F.lit(a) for a in amenities]),
                       lambda v: F.coalesce(F.array_contains(F.col("amenities"), v), F.lit(False)))
    rating = numeric_rating(listings)
    good = F.coalesce(rating >= min_rating, F.lit(False)) | (F.col("max_guests") >= min_guests)
    matches = (listings.filter((F.col("address.country") == country) & has_all & good)
               .select("property_id", "name", "price_per_night", "max_guests"))
    numbered = global_position(matches, [F.col("price_per_night").desc(), F.col("property_id")])
    return numbered.select(F.col("position").cast("int"), "property_id", "name",
                           "price_per_night", "max_guests")


AMENITY_SEARCH_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY price_per_night DESC, property_id) AS INTEGER) AS position,
       property_id, name, price_per_night, max_guests
FROM listings
WHERE address.country = 'Aldoria'
  AND coalesce(list_contains(amenities, 'Pool'), false) AND coalesce(list_contains(amenities, 'Wifi'), false)
  AND (coalesce(({_DUCK_RATING}) >= 90, false) OR max_guests >= 8)
"""


def listings_with_any_amenity(spark: SparkSession, root: str,
                              amenities: Sequence[str] = ("Pool", "Garden")) -> DataFrame:
    """Listings that have at least one of ``amenities``.  Their number is written apart.

    Null and empty arrays and null elements match nothing.  No requested amenity matches nothing either."""
    wanted = F.array(*[F.lit(a) for a in amenities]).cast("array<string>")
    found = read_table(spark, root, "listings").filter(
        F.exists("amenities", lambda x: F.coalesce(F.array_contains(wanted, x), F.lit(False)))).select("property_id", "name")
    store(found.agg(F.count("*").alias("listings")), "listings_with_any_amenity_count")
    return found


LISTINGS_WITH_ANY_AMENITY_SQL = """
SELECT property_id, name FROM listings WHERE list_has_any(amenities, ['Pool', 'Garden'])
"""


def host_listings(spark: SparkSession, root: str, owner_id: int = 1) -> DataFrame:
    """One host's listings with id, name, nightly price and the amenities array
    as stored, plus how many distinct amenities it names (nulls and repeats
    aside).  The owner filter reaches the Parquet scan."""
    listings = read_table(spark, root, "listings").filter(F.col("owner_id") == owner_id)
    distinct = F.array_distinct(F.array_compact(F.coalesce("amenities", F.array().cast("array<string>"))))
    return listings.select("property_id", "name", "price_per_night", "amenities",
                           F.size(distinct).alias("amenity_count"))


HOST_LISTINGS_SQL = """
SELECT property_id, name, price_per_night, amenities,
       CAST(len(list_distinct(coalesce(amenities, []::VARCHAR[]))) AS INTEGER) AS amenity_count
FROM listings WHERE owner_id = 1
"""


# --- review scores -------------------------------------------------------------

def rating_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Mean numeric review-score rating per country, with listing and rating counts."""
    listings = read_table(spark, root, "listings")
    rating = numeric_rating(listings)
    return (listings.groupBy(F.col("address.country").alias("country"))
            .agg(F.avg(rating).alias("avg_rating"), F.count("*").alias("listings"),
                 F.count(rating).alias("ratings")))


RATING_BY_COUNTRY_SQL = f"""
SELECT address.country AS country, AVG({_DUCK_RATING}) AS avg_rating,
       COUNT(*) AS listings, COUNT({_DUCK_RATING}) AS ratings
FROM listings GROUP BY address.country
"""


def quality_label(doc: Column) -> Column:
    """High / Medium / Low by rating, comparing in document type order: text (and
    any other non-number) ranks above every number, JSON null below."""
    t = json_type(doc, RATING)
    value = F.try_variant_get(doc, RATING, "double")
    return first_match([
        (t == "VOID", "Low"),
        (~json_is_number(doc, RATING), "High"),
        (value >= 90, "High"),
        (value >= 70, "Medium"),
    ], "Low")


def label_listings(listings: DataFrame, country: str) -> DataFrame:
    """Listings with a ``quality_label`` column, set for one country's listings
    whose review scores carry a rating field (even a null one)."""
    doc = parse_document("review_scores")
    labelled = (F.coalesce(F.col("address.country") == country, F.lit(False))
                & has_json_field(doc, RATING))
    return listings.withColumn("quality_label", F.when(labelled, quality_label(doc)))


def listing_quality_labels(spark: SparkSession, root: str, country: str = "Aldoria") -> DataFrame:
    """Label one country's listings High, Medium or Low and store the label with
    each listing (a new table version)."""
    from tallyspark.jobs._store import store_and_read
    stored = store_and_read(label_listings(read_table(spark, root, "listings"), country),
                            "listings_labelled")
    return stored.filter(F.col("quality_label").isNotNull()).select("property_id", "quality_label")


LISTING_QUALITY_LABELS_SQL = """
WITH t AS (SELECT property_id, json_type(review_scores, '$.review_scores_rating') AS ty,
                  json_extract(review_scores, '$.review_scores_rating') AS v
           FROM listings WHERE address.country = 'Aldoria' AND json_valid(review_scores))
SELECT property_id,
  CASE WHEN ty = 'NULL' THEN 'Low'
       WHEN ty NOT IN ('UBIGINT','BIGINT','DOUBLE','INTEGER','UINTEGER') THEN 'High'
       WHEN CAST(v AS DOUBLE) >= 90 THEN 'High'
       WHEN CAST(v AS DOUBLE) >= 70 THEN 'Medium' ELSE 'Low' END AS quality_label
FROM t WHERE ty IS NOT NULL
"""


def yearly_listing_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Least, greatest and mean numeric rating per listing creation year (UTC)."""
    listings = read_table(spark, root, "listings")
    rated = listings.select(utc_year("created_at").alias("year"),
                            numeric_rating(listings).alias("r"))
    rated = rated.filter(F.col("r").isNotNull() & F.col("year").isNotNull())
    return (rated.groupBy("year").agg(F.min("r").alias("min_rating"), F.max("r").alias("max_rating"),
                                      F.avg("r").alias("avg_rating")).orderBy("year"))


YEARLY_LISTING_RATINGS_SQL = f"""
SELECT CAST(year(created_at) AS INTEGER) AS year, MIN(r) AS min_rating, MAX(r) AS max_rating,
       AVG(r) AS avg_rating
FROM (SELECT created_at, {_DUCK_RATING} AS r FROM listings)
WHERE r IS NOT NULL AND created_at IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def top_rated_listings(spark: SparkSession, root: str, first_year: int = 2020,
                       last_year: int = 2029) -> DataFrame:
    """The ten best numerically rated listings created within the given years."""
    listings = read_table(spark, root, "listings").filter(
        (F.col("created_at") >= F.lit(f"{first_year}-01-01 00:00:00+00:00").cast("timestamp"))
        & (F.col("created_at") < F.lit(f"{last_year + 1}-01-01 00:00:00+00:00").cast("timestamp")))
    rated = listings.select("property_id", "name", utc_year("created_at").alias("created_year"),
                            numeric_rating(listings).alias("rating")).filter(F.col("rating").isNotNull())
    return top_k(rated, [F.col("rating").desc(), F.col("property_id")], 10)


TOP_RATED_LISTINGS_SQL = f"""
SELECT property_id, name, created_year, rating FROM (
  SELECT property_id, name, CAST(year(created_at) AS INTEGER) AS created_year, {_DUCK_RATING} AS rating
  FROM listings)
WHERE rating IS NOT NULL AND created_year BETWEEN 2020 AND 2029
ORDER BY rating DESC, property_id LIMIT 10
"""


# --- addresses and prices ---------------------------------------------------------

def listings_by_location(spark: SparkSession, root: str,
                         countries: Sequence[str] = ("Aldoria", "Brevania"),
                         prefix: str = "Ald") -> DataFrame:
    """Listings in the given countries whose market starts with ``prefix``,
    returning the address with its nesting kept (country and market only)."""
    listings = read_table(spark, root, "listings")
    match = (F.col("address.country").isin(*countries)
             & F.col("address.market").startswith(prefix))
    return listings.filter(match).select(
        "property_id",
        F.struct(F.col("address.country").alias("country"),
                 F.col("address.market").alias("market")).alias("address"))


LISTINGS_BY_LOCATION_SQL = """
SELECT property_id, struct_pack(country := address.country, market := address.market) AS address
FROM listings
WHERE address.country IN ('Aldoria', 'Brevania') AND starts_with(address.market, 'Ald')
"""


def priciest_listing_per_country(spark: SparkSession, root: str) -> DataFrame:
    """The most expensive listing of each country, ties kept."""
    listings = read_table(spark, root, "listings")
    priced = (listings.select(F.col("address.country").alias("country"), "property_id", "name",
                              "price_per_night").filter(F.col("country").isNotNull()))
    return top_per_group(priced, ["country"], "price_per_night")


PRICIEST_LISTING_PER_COUNTRY_SQL = """
WITH l AS (SELECT address.country AS country, property_id, name, price_per_night FROM listings
           WHERE address.country IS NOT NULL)
SELECT * FROM l WHERE price_per_night = (SELECT MAX(price_per_night) FROM l l2 WHERE l2.country = l.country)
"""


def markets_in_price_band(spark: SparkSession, root: str, low: float = 80,
                          high: float = 120) -> DataFrame:
    """Markets whose mean nightly price lies within ``[low, high]``."""
    listings = read_table(spark, root, "listings")
    per_market = (listings.filter(F.col("address.market").isNotNull())
                  .groupBy(F.col("address.market").alias("market"))
                  .agg(F.count("*").alias("listings"),
                       (F.sum("price_per_night").cast("double") / F.count("*")).alias("mean_price")))
    return per_market.filter(F.col("mean_price").between(low, high))


MARKETS_IN_PRICE_BAND_SQL = """
SELECT * FROM (SELECT address.market AS market, COUNT(*) AS listings,
                      CAST(AVG(price_per_night) AS DOUBLE) AS mean_price
               FROM listings WHERE address.market IS NOT NULL GROUP BY 1)
WHERE mean_price BETWEEN 80 AND 120
"""


def listing_page(spark: SparkSession, root: str, skip: int = 20, size: int = 10) -> DataFrame:
    """One page of listings by nightly price, highest first (positions skip+1 ..)."""
    listings = read_table(spark, root, "listings").select("property_id", "name", "price_per_night")
    page = ranked_page(listings, [("price_per_night", False), ("property_id", True)], skip, size)
    return page.select(F.col("position").cast("long"), "property_id", "name", "price_per_night")


LISTING_PAGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY price_per_night DESC, property_id) AS BIGINT) AS position,
       property_id, name, price_per_night
FROM listings ORDER BY price_per_night DESC, property_id LIMIT 10 OFFSET 20
"""


# --- validation and guarded rename ------------------------------------------------------

def listing_rules() -> list[tuple[str, Column]]:
    """Structural rules of a listing document as ``(name, broken)`` pairs.  A
    rule under an absent optional parent passes."""
    loc = F.col("address.location")
    coords = F.col("address.location.coordinates")
    return [
        ("name_missing", F.col("name").isNull()),
        ("name_too_long", F.char_length("name") > 30),
        ("address_missing", F.col("address").isNull()),
        ("amenities_missing", F.col("amenities").isNull()),
        ("review_scores_missing", F.col("review_scores").isNull()),
        ("location_fields", loc.isNotNull() & (loc.getField("type").isNull() | coords.isNull()
                                              | loc.getField("is_location_exact").isNull())),
        ("coordinates_shape", coords.isNotNull() & ((F.size(coords) != 2)
                                                    | F.exists(coords, lambda x: x.isNull()))),
    ]


def listing_name_fits(name: Column) -> Column:
    """The rename rule: a name of at most 30 code points."""
    return F.coalesce(F.char_length(name) <= 30, F.lit(False))


def validate_listing_documents(spark: SparkSession, root: str, mode: str = "warn") -> DataFrame:
    """Validate listing documents; failing rows are written apart from accepted
    ones.  Mode ``warn`` returns every row annotated, ``error`` the valid rows only."""
    from tallyspark.operators.validation import route, violations
    listings = read_table(spark, root, "listings")
    annotated = violations(listings, listing_rules())
    base = route(annotated, "listings")
    stored = spark.read.parquet(base)
    if mode == "error":
        stored = stored.filter(F.col("valid").cast("boolean"))
    elif mode != "warn":
        raise ValueError(f"mode is warn or error, not {mode}")
    return stored.select("property_id", F.col("valid").cast("boolean").alias("valid"), "violations")


VALIDATE_LISTING_DOCUMENTS_SQL = """
WITH v AS (SELECT property_id, list_sort(list_filter([
  CASE WHEN name IS NULL THEN 'name_missing' END,
  CASE WHEN length(name) > 30 THEN 'name_too_long' END,
  CASE WHEN address IS NULL THEN 'address_missing' END,
  CASE WHEN amenities IS NULL THEN 'amenities_missing' END,
  CASE WHEN review_scores IS NULL THEN 'review_scores_missing' END,
  CASE WHEN address.location IS NOT NULL AND (address.location.type IS NULL
       OR address.location.coordinates IS NULL OR address.location.is_location_exact IS NULL)
       THEN 'location_fields' END,
  CASE WHEN address.location.coordinates IS NOT NULL AND (len(address.location.coordinates) <> 2
       OR list_count(address.location.coordinates) <> len(address.location.coordinates))
       THEN 'coordinates_shape' END], lambda x: x IS NOT NULL)) AS violations FROM listings)
SELECT property_id, len(violations) = 0 AS valid, violations FROM v
"""


def rename_market(listings: DataFrame, market: str, suffix: str) -> DataFrame:
    """Listings with the candidate name stored where the rename rule holds."""
    candidate = F.concat(F.col("name"), F.lit(suffix))
    in_market = F.coalesce(F.col("address.market") == market, F.lit(False))
    renamed = in_market & listing_name_fits(candidate)
    return (listings.withColumn("renamed", renamed)
            .withColumn("name", F.when(renamed, candidate).otherwise(F.col("name"))))


def guarded_listing_rename(spark: SparkSession, root: str, market: str = "North aldo",
                           suffix: str = " - renovated") -> DataFrame:
    """Rename one market's listings, keeping the old row wherever the new name
    would fail validation; writes the listings as a new table version."""
    from tallyspark.jobs._store import store_and_read
    updated = rename_market(read_table(spark, root, "listings"), market, suffix)
    stored = store_and_read(updated, "listings_renamed")
    return stored.select("property_id", "name", "renamed")


GUARDED_LISTING_RENAME_SQL = """
SELECT property_id,
  CASE WHEN address.market = 'North aldo' AND length(name || ' - renovated') <= 30
       THEN name || ' - renovated' ELSE name END AS name,
  coalesce(address.market = 'North aldo' AND length(name || ' - renovated') <= 30, false) AS renamed
FROM listings
"""
