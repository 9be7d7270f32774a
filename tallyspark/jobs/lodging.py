"""Reports over bookings, reviews and payments of the lodging marketplace.

Rows arrive as captured, so every job first keeps one copy of exactly repeated
rows (keyed on the row id where copies share it).  Aggregates are computed per
listing before joining listing attributes, so joins meet one row per key and a
listing holding a large share of the bookings is reduced map-side first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import month_name_en, month_name_es, utc_month, utc_year
from tallyspark.functions.logic import norm_status
from tallyspark.operators.intervals import covered_segments, nights_per_month, overlap_summary
from tallyspark.operators.relational import count_at_least, top_k, top_k_ranked, top_per_group
from tallyspark.tables import distinct_rows, read_table


def _t(spark: SparkSession, root: str, name: str, dedupe: bool = True, where=None) -> DataFrame:
    """Read a table, apply a row filter, then keep one copy of exact repeats.

    Copies of a row are identical, so a filter keeps all of them or none; it is
    applied first so that it reaches the Parquet scan."""
    df = read_table(spark, root, name)
    if where is not None:
        df = df.filter(where)
    return distinct_rows(df, name) if dedupe else df


def _utc(y: int, m: int = 1, d: int = 1) -> dt.datetime:
    return dt.datetime(y, m, d, tzinfo=dt.timezone.utc)


# --- revenue by listing name ---------------------------------------------------------

def top_reviewed_properties(spark: SparkSession, root: str, year: int = 2024, k: int = 7) -> DataFrame:
    """The listing names with the most reviews written in one UTC year."""
    reviews = _t(spark, root, "reviews", where=(F.col("created_at") >= F.lit(_utc(year)))
                 & (F.col("created_at") < F.lit(_utc(year + 1))))
    per_listing = reviews.groupBy("property_id").agg(F.count("*").alias("n"))
    named = per_listing.join(_t(spark, root, "listings", False).select("property_id", "name"), "property_id")
    per_name = named.groupBy(F.col("name").alias("property_name")).agg(F.sum("n").alias("total_reviews"))
    return top_k(per_name, [F.col("total_reviews").desc(), F.col("property_name")], k)


TOP_REVIEWED_PROPERTIES_SQL = """
SELECT l.name AS property_name, COUNT(*) AS total_reviews
FROM (SELECT DISTINCT * FROM reviews) r JOIN listings l ON r.property_id = l.property_id
WHERE r.created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND r.created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY l.name ORDER BY total_reviews DESC, property_name LIMIT 7
"""


def property_stay_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Nights booked times nightly price, per listing name, over every status."""
    bookings = _t(spark, root, "bookings")
    nights = bookings.groupBy("property_id").agg(
        F.sum(F.datediff("check_out", "check_in").cast("long")).alias("nights"))
    priced = nights.join(_t(spark, root, "listings", False)
                         .select("property_id", "name", "price_per_night"), "property_id")
    return (priced.groupBy(F.col("name").alias("property_name"))
            .agg(F.sum(F.col("nights") * F.col("price_per_night")).cast("decimal(38,2)").alias("total")))


PROPERTY_STAY_REVENUE_SQL = """
SELECT l.name AS property_name,
       CAST(SUM((b.check_out - b.check_in) * l.price_per_night) AS DECIMAL(38,2)) AS total
FROM (SELECT DISTINCT * FROM bookings) b JOIN listings l ON b.property_id = l.property_id
GROUP BY l.name
"""


def top_confirmed_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The listing names earning most from confirmed bookings."""
    bookings = _t(spark, root, "bookings", where=norm_status("status") == "confirmed")
    per_listing = bookings.groupBy("property_id").agg(F.sum("total_price").alias("t"))
    named = per_listing.join(_t(spark, root, "listings", False).select("property_id", "name"), "property_id")
    per_name = named.groupBy(F.col("name").alias("property_name")).agg(
        F.sum("t").cast("decimal(38,2)").alias("total_earned"))
    return top_k(per_name, [F.col("total_earned").desc(), F.col("property_name")], k)


TOP_CONFIRMED_REVENUE_SQL = """
SELECT l.name AS property_name, CAST(SUM(b.total_price) AS DECIMAL(38,2)) AS total_earned
FROM (SELECT DISTINCT * FROM bookings) b JOIN listings l ON b.property_id = l.property_id
WHERE lower(trim(b.status)) = 'confirmed'
GROUP BY l.name ORDER BY total_earned DESC, property_name LIMIT 10
"""


def top_host_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Per check-in year, the owner or owners whose listings earned most from
    confirmed or paid bookings."""
    bookings = _t(spark, root, "bookings", where=norm_status("status").isin("confirmed", "paid"))
    per_listing = bookings.groupBy(F.year("check_in").alias("year"), "property_id").agg(
        F.sum("total_price").alias("t"))
    owned = per_listing.join(_t(spark, root, "listings", False).select("property_id", "owner_id"),
                             "property_id")
    per_owner = owned.groupBy("year", "owner_id").agg(F.sum("t").cast("decimal(22,2)").alias("revenue"))
    return top_per_group(per_owner, ["year"], "revenue")


TOP_HOST_PER_YEAR_SQL = """
WITH r AS (
  SELECT CAST(year(b.check_in) AS INTEGER) AS year, l.owner_id, CAST(SUM(b.total_price) AS DECIMAL(22,2)) AS revenue
  FROM (SELECT DISTINCT * FROM bookings) b JOIN listings l ON b.property_id = l.property_id
  WHERE lower(trim(b.status)) IN ('confirmed', 'paid') GROUP BY 1, 2)
SELECT * FROM r WHERE revenue = (SELECT MAX(revenue) FROM r r2 WHERE r2.year = r.year)
"""


def overlapping_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Per listing, overlapping pairs of active bookings and bookings that clash."""
    active = _t(spark, root, "bookings", where=F.coalesce(norm_status("status") != "cancelled", F.lit(True)))
    return overlap_summary(active, "property_id", "check_in", "check_out", "booking_id")


OVERLAPPING_BOOKINGS_SQL = """
WITH b AS (SELECT DISTINCT booking_id, property_id, check_in, check_out FROM bookings
           WHERE coalesce(lower(trim(status)) <> 'cancelled', true) AND check_in < check_out),
p AS (SELECT x.property_id, x.booking_id AS a, y.booking_id AS c FROM b x JOIN b y
      ON x.property_id = y.property_id AND x.booking_id <> y.booking_id
      AND x.check_in < y.check_out AND y.check_in < x.check_out)
SELECT property_id, CAST(COUNT(*) / 2 AS BIGINT) AS clashing_pairs, COUNT(DISTINCT a) AS clashing_bookings
FROM p GROUP BY property_id
"""


def listing_booking_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Per listing and calendar month, the nights covered by at least one
    active booking (overlapping stays count a night once) and the month's
    remaining free nights.  Only months with a booked night appear.

    Stays are merged into covered day ranges per listing from per-day start and
    end counts, so the hot listing's window holds one row per calendar day; each
    range is then cut at month ends."""
    active = _t(spark, root, "bookings", where=F.coalesce(norm_status("status") != "cancelled", F.lit(True)))
    booked = nights_per_month(covered_segments(active, "property_id", "check_in", "check_out"), "property_id")
    days = F.datediff(F.add_months("month", 1), "month")
    return booked.select("property_id", "month", F.col("nights").cast("int").alias("booked_nights"),
                         (days - F.col("nights")).cast("int").alias("free_nights"))


LISTING_BOOKING_CALENDAR_SQL = """
WITH b AS (SELECT DISTINCT booking_id, property_id, check_in, check_out FROM bookings
           WHERE coalesce(lower(trim(status)) <> 'cancelled', true) AND check_in < check_out),
n AS (SELECT DISTINCT property_id,
             CAST(unnest(generate_series(check_in, check_out - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS night
      FROM b)
SELECT property_id, month, CAST(COUNT(*) AS INTEGER) AS booked_nights,
       CAST(day(last_day(month)) - COUNT(*) AS INTEGER) AS free_nights
FROM (SELECT property_id, CAST(date_trunc('month', night) AS DATE) AS month FROM n) GROUP BY property_id, month
"""


# --- users ---------------------------------------------------------------------

def top_spending_users(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The users whose payments add up to the most."""
    per_user = _t(spark, root, "payments").groupBy("user_id").agg(F.sum("amount").alias("s"))
    named = per_user.join(_t(spark, root, "users", False).select("user_id", "name"), "user_id")
    ranked = top_k(named, [F.col("s").desc(), F.col("user_id")], k)
    return ranked.select("user_id", "name", F.col("s").cast("decimal(38,2)").alias("total_spent"))


TOP_SPENDING_USERS_SQL = """
SELECT u.user_id, u.name, CAST(SUM(p.amount) AS DECIMAL(38,2)) AS total_spent
FROM (SELECT DISTINCT * FROM payments) p JOIN users u ON p.user_id = u.user_id
GROUP BY u.user_id, u.name ORDER BY total_spent DESC, u.user_id LIMIT 10
"""


def top_reviewers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The users who wrote the most reviews (users without reviews count 0)."""
    per_user = _t(spark, root, "reviews").groupBy("user_id").agg(F.count("*").alias("n"))
    users = _t(spark, root, "users", False).select("user_id", "name")
    counted = users.join(per_user, "user_id", "left").select(
        "user_id", "name", F.coalesce("n", F.lit(0)).alias("reviews"))
    return top_k(counted, [F.col("reviews").desc(), F.col("user_id")], k)


TOP_REVIEWERS_SQL = """
SELECT u.user_id, u.name, COUNT(r.review_id) AS reviews
FROM users u LEFT JOIN (SELECT DISTINCT * FROM reviews) r ON r.user_id = u.user_id
GROUP BY u.user_id, u.name ORDER BY reviews DESC, u.user_id LIMIT 10
"""


def users_with_many_reviews(spark: SparkSession, root: str, min_reviews: int = 5) -> DataFrame:
    """How many users wrote at least ``min_reviews`` reviews (one row, 0 if none)."""
    return count_at_least(_t(spark, root, "reviews"), "user_id", min_reviews, "users")


USERS_WITH_MANY_REVIEWS_SQL = """
SELECT COUNT(*) AS users FROM (SELECT user_id FROM (SELECT DISTINCT * FROM reviews)
                               GROUP BY user_id HAVING COUNT(*) >= 5)
"""


def latest_reviews_of_user(spark: SparkSession, root: str, user_id: int = 1) -> DataFrame:
    """A user's three most recent reviews, newest first (null dates last)."""
    reviews = _t(spark, root, "reviews", where=F.col("user_id") == user_id)
    order = [F.col("created_at").desc_nulls_last(), F.col("review_id").desc()]
    ranked = top_k_ranked(reviews, order, 3)
    return ranked.select(F.col("position").cast("int"), "review_id", "property_id", "rating",
                         "comment", "created_at")


LATEST_REVIEWS_OF_USER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, review_id DESC) AS INTEGER) AS position,
       review_id, property_id, rating, comment, created_at
FROM (SELECT DISTINCT * FROM reviews) WHERE user_id = 1
ORDER BY created_at DESC NULLS LAST, review_id DESC LIMIT 3
"""


def booking_status_years(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the distinct (status, check-in year) pairs, sorted by status
    (nulls first) then year.  The pairs are de-duplicated before grouping, so a
    user's list is bounded by statuses times years."""
    pairs = (read_table(spark, root, "bookings")
             .select("user_id", F.struct(F.col("status"), F.year("check_in").alias("year")).alias("p"))
             .distinct())
    return pairs.groupBy("user_id").agg(F.array_sort(F.collect_list("p")).alias("pairs"))


BOOKING_STATUS_YEARS_SQL = """
SELECT user_id, list(struct_pack(status := status, year := y) ORDER BY status NULLS FIRST, y) AS pairs
FROM (SELECT DISTINCT user_id, status, CAST(year(check_in) AS INTEGER) AS y FROM bookings)
GROUP BY user_id
"""


# --- listings and their reviews ----------------------------------------------------------

def latest_reviewed_listings(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The listings with the newest reviews, with their review counts."""
    per_listing = _t(spark, root, "reviews").groupBy("property_id").agg(
        F.max("created_at").alias("last_review"), F.count("*").alias("review_count"))
    named = (per_listing.filter(F.col("last_review").isNotNull())
             .join(_t(spark, root, "listings", False).select("property_id", "name"), "property_id"))
    best = top_k(named, [F.col("last_review").desc(), F.col("property_id")], k)
    return best.orderBy(F.col("review_count").desc(), "property_id").select(
        "property_id", "name", "last_review", "review_count")


LATEST_REVIEWED_LISTINGS_SQL = """
SELECT l.property_id, l.name, MAX(r.created_at) AS last_review, COUNT(*) AS review_count
FROM (SELECT DISTINCT * FROM reviews) r JOIN listings l ON r.property_id = l.property_id
GROUP BY l.property_id, l.name HAVING MAX(r.created_at) IS NOT NULL
ORDER BY last_review DESC, l.property_id LIMIT 20
"""


def first_last_review(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's first and last review in insertion (review id) order."""
    reviews = _t(spark, root, "reviews")
    return reviews.groupBy("property_id").agg(
        F.min("review_id").alias("first_review_id"),
        F.min_by("rating", "review_id").alias("first_rating"),
        F.max("review_id").alias("last_review_id"),
        F.max_by("rating", "review_id").alias("last_rating"))


FIRST_LAST_REVIEW_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews),
e AS (SELECT property_id, MIN(review_id) AS lo, MAX(review_id) AS hi FROM r GROUP BY property_id)
SELECT e.property_id, e.lo AS first_review_id, f.rating AS first_rating, e.hi AS last_review_id,
       l.rating AS last_rating
FROM e JOIN r f ON f.review_id = e.lo JOIN r l ON l.review_id = e.hi
"""


def resolve_listing_names(spark: SparkSession, root: str) -> DataFrame:
    """Resolve each distinct listing name to its lowest property id and count
    that listing's reviews."""
    listings = read_table(spark, root, "listings")
    chosen = listings.groupBy("name").agg(F.min("property_id").alias("property_id"))
    per_listing = _t(spark, root, "reviews").groupBy("property_id").agg(F.count("*").alias("n"))
    return chosen.join(per_listing, "property_id", "left").select(
        "name", "property_id", F.coalesce("n", F.lit(0)).alias("reviews"))


RESOLVE_LISTING_NAMES_SQL = """
SELECT c.name, c.property_id, COUNT(r.review_id) AS reviews
FROM (SELECT name, MIN(property_id) AS property_id FROM listings GROUP BY name) c
LEFT JOIN (SELECT DISTINCT * FROM reviews) r ON r.property_id = c.property_id
GROUP BY c.name, c.property_id
"""


def reviews_per_amenity(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Amenities ranked by the reviews their listings received; a review counts
    once per distinct amenity of its listing.  Reviews are counted per listing
    before the amenity unwind."""
    per_listing = _t(spark, root, "reviews").groupBy("property_id").agg(F.count("*").alias("n"))
    amenities = read_table(spark, root, "listings").select(
        "property_id", F.explode(F.array_distinct("amenities")).alias("amenity")).filter(
        F.col("amenity").isNotNull())
    per_amenity = (amenities.join(per_listing, "property_id")
                   .groupBy("amenity").agg(F.sum("n").alias("reviews")))
    ranked = top_k_ranked(per_amenity, [F.col("reviews").desc(), F.col("amenity")], k, "rank")
    return ranked.select("amenity", "reviews", F.col("rank").cast("int"))


REVIEWS_PER_AMENITY_SQL = """
WITH a AS (SELECT DISTINCT property_id, unnest(amenities) AS amenity FROM listings),
n AS (SELECT property_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM reviews) GROUP BY property_id),
s AS (SELECT amenity, SUM(n) AS reviews FROM a JOIN n USING (property_id) WHERE amenity IS NOT NULL GROUP BY amenity)
SELECT amenity, CAST(reviews AS BIGINT) AS reviews,
       CAST(row_number() OVER (ORDER BY reviews DESC, amenity) AS INTEGER) AS rank
FROM s ORDER BY reviews DESC, amenity LIMIT 5
"""


def repeat_guests_of_host(spark: SparkSession, root: str, owner_id: int = 1,
                          min_listings: int = 2) -> DataFrame:
    """One host's guests who booked at least ``min_listings`` of the host's
    listings, with those listings.  (user, listing) pairs are de-duplicated
    first, so each list is bounded by the host's listing count."""
    owned = read_table(spark, root, "listings").filter(F.col("owner_id") == owner_id).select("property_id")
    pairs = (read_table(spark, root, "bookings").select("user_id", "property_id")
             .join(owned, "property_id", "left_semi").distinct())
    per_user = pairs.groupBy("user_id").agg(F.array_sort(F.collect_list("property_id")).alias("properties"))
    return (per_user.select("user_id", F.size("properties").alias("property_count"), "properties")
            .filter(F.col("property_count") >= min_listings))


REPEAT_GUESTS_OF_HOST_SQL = """
SELECT user_id, CAST(COUNT(*) AS INTEGER) AS property_count, list(property_id ORDER BY property_id) AS properties
FROM (SELECT DISTINCT b.user_id, b.property_id FROM bookings b JOIN listings l
      ON b.property_id = l.property_id WHERE l.owner_id = 1)
GROUP BY user_id HAVING COUNT(*) >= 2
"""


def reviews_in_stay_month(spark: SparkSession, root: str, matched_only: bool = True) -> DataFrame:
    """Per booking, the reviews of it written in the calendar month (UTC) of
    the check-out."""
    bookings = _t(spark, root, "bookings").select(
        "booking_id", F.year("check_out").alias("y"), F.month("check_out").alias("m"))
    reviews = _t(spark, root, "reviews").select(
        "booking_id", "review_id", utc_year("created_at").alias("y"), utc_month("created_at").alias("m"))
    matches = (reviews.join(bookings, ["booking_id", "y", "m"]).select("booking_id", "review_id")
               .distinct().groupBy("booking_id")
               .agg(F.array_sort(F.collect_list("review_id")).alias("review_ids")))
    if matched_only:
        return matches
    return (bookings.select("booking_id").distinct().join(matches, "booking_id", "left")
            .select("booking_id", F.coalesce("review_ids", F.array().cast("array<bigint>")).alias("review_ids")))


REVIEWS_IN_STAY_MONTH_SQL = """
SELECT b.booking_id, list(DISTINCT r.review_id ORDER BY r.review_id) AS review_ids
FROM (SELECT DISTINCT booking_id, check_out FROM bookings) b
JOIN (SELECT DISTINCT * FROM reviews) r ON r.booking_id = b.booking_id
 AND year(r.created_at) = year(b.check_out) AND month(r.created_at) = month(b.check_out)
GROUP BY b.booking_id
"""


# --- payments ----------------------------------------------------------------------

def payment_date_extent(spark: SparkSession, root: str) -> DataFrame:
    """The first and the last payment instant."""
    payments = read_table(spark, root, "payments")
    return payments.agg(F.min("payment_date").alias("first_payment"),
                        F.max("payment_date").alias("last_payment"))


PAYMENT_DATE_EXTENT_SQL = """
SELECT MIN(payment_date) AS first_payment, MAX(payment_date) AS last_payment FROM payments
"""


def mean_payment_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean payment amount per calendar month (UTC), years pooled, by English name."""
    payments = _t(spark, root, "payments", where=F.col("payment_date").isNotNull())
    per_month = payments.groupBy(utc_month("payment_date").alias("m")).agg(
        (F.sum("amount").cast("double") / F.count("*")).alias("avg_amount"))
    return per_month.select(month_name_en("m").alias("month_name"), "avg_amount")


MEAN_PAYMENT_BY_MONTH_SQL = """
SELECT monthname(payment_date) AS month_name, CAST(AVG(amount) AS DOUBLE) AS avg_amount
FROM (SELECT DISTINCT * FROM payments) WHERE payment_date IS NOT NULL
GROUP BY month(payment_date), monthname(payment_date)
"""


def month_names_es(spark: SparkSession, root: str) -> DataFrame:
    """Each booking labelled with the Spanish name of its check-in month."""
    bookings = _t(spark, root, "bookings").select("booking_id", "check_in")
    return bookings.withColumn("month_es", month_name_es(F.month("check_in")))


MONTH_NAMES_ES_SQL = """
SELECT booking_id, check_in,
  ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre',
   'Noviembre','Diciembre'][month(check_in)] AS month_es
FROM (SELECT DISTINCT booking_id, check_in FROM bookings)
"""


# --- approximate reports ----------------------------------------------------------------

def approx_distinct_guests_by_market(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct guests per market from HyperLogLog sketches with
    ``2**lg_k`` buckets (relative standard error about ``1.04 / 2**(lg_k/2)``,
    0.8% at the default, so estimates stay within 5% of the exact count).

    Bookings are sketched per listing first, a partial-then-final aggregate that
    merges a hot listing's rows map-side, so the join to listings meets one
    fixed-size sketch per listing.  The sketches of a market's listings are then
    unioned and estimated.  Repeated rows do not change a sketch."""
    listings = read_table(spark, root, "listings").select(
        "property_id", F.col("address.market").alias("market")).filter(F.col("market").isNotNull())
    per_listing = (read_table(spark, root, "bookings").groupBy("property_id")
                   .agg(F.hll_sketch_agg("user_id", lg_k).alias("guests")))
    joined = per_listing.join(listings, "property_id")
    return joined.groupBy("market").agg(
        F.hll_sketch_estimate(F.hll_union_agg("guests")).cast("double").alias("estimated_guests"))


def approx_stay_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of stay nights per listing country, with the
    number of stays.  The quantiles are read off an exact histogram, so their
    ranks are exact (within any stated rank error).

    Stays are counted per (listing, nights) before the join to listings, so a
    hot listing is reduced map-side and the join meets one row per listing and
    stay length.  The histogram per country has one row per distinct stay
    length, which the calendar bounds, and a running count over it gives each
    length's rank; the quantile is the first length whose running count reaches
    ``q * n``."""
    listings = read_table(spark, root, "listings").select(
        "property_id", F.col("address.country").alias("country")).filter(F.col("country").isNotNull())
    stays = (_t(spark, root, "bookings")
             .select("property_id", F.datediff("check_out", "check_in").alias("nights"))
             .filter(F.col("nights") > 0))
    per_listing = stays.groupBy("property_id", "nights").agg(F.count("*").alias("n"))
    hist = (per_listing.join(listings, "property_id")
            .groupBy("country", "nights").agg(F.sum("n").alias("n")))
    w = Window.partitionBy("country").orderBy("nights")
    ranked = hist.select("country", "nights", "n",
                         F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("upto"))

    def first_reaching(q: float) -> F.Column:
        return F.min(F.when(F.col("upto") >= F.col("stays") * q, F.col("nights")))

    totals = hist.groupBy("country").agg(F.sum("n").alias("stays"))
    return (ranked.join(totals, "country").groupBy("country")
            .agg(F.max("stays").alias("stays"), first_reaching(0.5).alias("p50"),
                 first_reaching(0.9).alias("p90"))
            .select("country", F.col("stays").cast("long"), F.col("p50").cast("int"),
                    F.col("p90").cast("int")))


# --- nested documents ----------------------------------------------------------------

def embed_many(parent: DataFrame, children: DataFrame, key: str, fields: list[str],
               sort_fields: list[str], name: str) -> DataFrame:
    """Attach each parent's children as a sorted array of ``fields`` structs;
    parents without children get ``[]``.  Children are sorted by
    ``sort_fields`` (nulls first) through a sort struct that is then projected
    away, so only one array per parent is built."""
    sort_key = F.struct(*[F.col(c).alias(f"_s{i}") for i, c in enumerate(sort_fields)],
                        F.struct(*fields).alias("_v"))
    grouped = children.groupBy(key).agg(F.array_sort(F.collect_list(sort_key)).alias("_a"))
    grouped = grouped.select(key, F.col("_a._v").alias(name))
    element = children.select(F.struct(*fields).alias("e")).schema["e"].dataType.simpleString()
    empty = F.array().cast(f"array<{element}>")
    return (parent.join(grouped, key, "left")
            .withColumn(name, F.coalesce(F.col(name), empty)))


def listing_review_documents(spark: SparkSession, root: str) -> DataFrame:
    """Listing documents with their reviews embedded as an array (written as a
    nested table)."""
    from tallyspark.jobs._store import store_and_read
    listings = read_table(spark, root, "listings").select("property_id", "name")
    reviews = _t(spark, root, "reviews")
    docs = embed_many(listings, reviews, "property_id",
                      ["review_id", "user_id", "rating", "comment", "created_at"],
                      ["created_at", "review_id"], "reviews")
    return store_and_read(docs, "listing_documents")


LISTING_REVIEW_DOCUMENTS_SQL = """
SELECT l.property_id, l.name, coalesce(r.reviews, []) AS reviews
FROM listings l LEFT JOIN (
  SELECT property_id, list(struct_pack(review_id := review_id, user_id := user_id, rating := rating,
         comment := comment, created_at := created_at) ORDER BY created_at NULLS FIRST, review_id) AS reviews
  FROM (SELECT DISTINCT * FROM reviews) GROUP BY property_id) r ON r.property_id = l.property_id
"""


def user_booking_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each user with their bookings nested as an array ordered by booking id."""
    users = read_table(spark, root, "users").select("user_id", "name")
    bookings = _t(spark, root, "bookings")
    return embed_many(users, bookings, "user_id",
                      ["booking_id", "property_id", "check_in", "check_out", "status"],
                      ["booking_id"], "bookings")


USER_BOOKING_DOCUMENTS_SQL = """
SELECT u.user_id, u.name, coalesce(b.bookings, []) AS bookings
FROM users u LEFT JOIN (
  SELECT user_id, list(struct_pack(booking_id := booking_id, property_id := property_id, check_in := check_in,
         check_out := check_out, status := status) ORDER BY booking_id) AS bookings
  FROM (SELECT DISTINCT * FROM bookings) GROUP BY user_id) b ON b.user_id = u.user_id
"""


def host_reviews_in_period(spark: SparkSession, root: str, owner_id: int = 1,
                           start: dt.datetime = _utc(2024), end: dt.datetime = _utc(2025)) -> DataFrame:
    """One host's listings, each with the reviews written in ``[start, end)``
    nested as an array ordered by time then id (``[]`` when none), and the
    host's name.  Both filters reach the Parquet scans; the reviews are cut to
    the host's listings by a semi-join before they are grouped."""
    listings = read_table(spark, root, "listings").filter(F.col("owner_id") == owner_id).select(
        "property_id", "name", "owner_id")
    host = (read_table(spark, root, "users").filter(F.col("user_id") == owner_id)
            .select(F.col("user_id").alias("owner_id"), F.col("name").alias("host_name")))
    reviews = (_t(spark, root, "reviews", where=(F.col("created_at") >= F.lit(start))
                  & (F.col("created_at") < F.lit(end)))
               .join(listings.select("property_id"), "property_id", "left_semi"))
    docs = embed_many(listings, reviews, "property_id",
                      ["review_id", "user_id", "rating", "comment", "created_at"],
                      ["created_at", "review_id"], "reviews")
    return docs.join(host, "owner_id", "left").select("property_id", "name", "host_name", "reviews")


HOST_REVIEWS_IN_PERIOD_SQL = """
SELECT l.property_id, l.name, u.name AS host_name, coalesce(r.reviews, []) AS reviews
FROM listings l LEFT JOIN users u ON u.user_id = l.owner_id
LEFT JOIN (
  SELECT property_id, list(struct_pack(review_id := review_id, user_id := user_id, rating := rating,
         comment := comment, created_at := created_at) ORDER BY created_at, review_id) AS reviews
  FROM (SELECT DISTINCT * FROM reviews)
  WHERE created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  GROUP BY property_id) r ON r.property_id = l.property_id
WHERE l.owner_id = 1
"""


def with_min_reviews(docs: DataFrame, min_reviews: int, field: str = "reviews") -> DataFrame:
    """Documents whose ``field`` array holds at least ``min_reviews`` elements
    (a positional-existence test on the array); a null array never qualifies."""
    return docs.filter(F.coalesce(F.size(field) >= min_reviews, F.lit(False)))


def listings_with_many_reviews(spark: SparkSession, root: str, min_reviews: int = 5) -> DataFrame:
    """Listing documents whose embedded reviews number at least ``min_reviews``,
    with the count and the review ids in document order (created_at with nulls
    first, then id).

    Reviews are first counted per listing (a partial-then-final count), and
    only the listings reaching the threshold have their arrays built, so no
    array is assembled just to be dropped.  The documents are then filtered on
    their array length, row by row."""
    reviews = _t(spark, root, "reviews")
    enough = (reviews.groupBy("property_id").agg(F.count("*").alias("n"))
              .filter(F.col("n") >= min_reviews).select("property_id"))
    listings = (read_table(spark, root, "listings").select("property_id", "name")
                .join(enough, "property_id", "left_semi"))
    docs = embed_many(listings, reviews.join(enough, "property_id", "left_semi"), "property_id",
                      ["review_id", "created_at"], ["created_at", "review_id"], "reviews")
    return with_min_reviews(docs, min_reviews).select(
        "property_id", "name", F.size("reviews").alias("review_count"),
        F.col("reviews.review_id").alias("review_ids"))


LISTINGS_WITH_MANY_REVIEWS_SQL = """
SELECT l.property_id, l.name, CAST(len(r.ids) AS INTEGER) AS review_count, r.ids AS review_ids
FROM listings l JOIN (
  SELECT property_id, list(review_id ORDER BY created_at NULLS FIRST, review_id) AS ids
  FROM (SELECT DISTINCT * FROM reviews) GROUP BY property_id) r ON r.property_id = l.property_id
WHERE len(r.ids) >= 5
"""
