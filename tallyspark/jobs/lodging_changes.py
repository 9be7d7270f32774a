"""Bulk changes to the lodging tables: relabels, upserts, deletes (plain and
cascading) and reference clearing.  Each job writes the changed tables to new
locations below the checkpoint folder and returns the rows its report needs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.logic import norm_status
from tallyspark.jobs._store import store, store_and_read
from tallyspark.operators.cascades import Reference, cascade
from tallyspark.operators.changes import delete_where, flag_keys, stamp_changes, update_one, update_where
from tallyspark.operators.relational import top_k
from tallyspark.tables import KEYS, distinct_rows, read_table


def relabel_bad_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Set the comment of every review rated 1 to 'bad' (a new table version)."""
    reviews = read_table(spark, root, "reviews")
    return store_and_read(update_where(reviews, F.col("rating") == 1, {"comment": "bad"}), "reviews_relabelled")


RELABEL_BAD_REVIEWS_SQL = """
SELECT review_id, booking_id, user_id, property_id, rating,
       CASE WHEN rating = 1 THEN 'bad' ELSE comment END AS comment, created_at
FROM reviews
"""


def upsert_password(users: DataFrame, email: str, password: str, name: str) -> DataFrame:
    """Give the lowest-numbered user with ``email`` the new password, or add a
    user (next id, null created_at) when nobody has it.  Idempotent.

    The one-row summary (matching id, largest id) is joined by key, so no table
    is collected or cross-joined."""
    users = users.distinct()
    summary = users.agg(F.min(F.when(F.col("email") == email, F.col("user_id"))).alias("hit"),
                        F.max("user_id").alias("top"))
    hit = summary.filter(F.col("hit").isNotNull()).select(F.col("hit").alias("user_id"),
                                                          F.lit(True).alias("_hit"))
    updated = (users.join(hit, "user_id", "left")
               .withColumn("password", F.when(F.col("_hit"), F.lit(password)).otherwise(F.col("password")))
               .drop("_hit"))
    added = summary.filter(F.col("hit").isNull()).select(
        (F.coalesce(F.col("top"), F.lit(0)) + 1).alias("user_id"), F.lit(name).alias("name"),
        F.lit(email).alias("email"), F.lit(password).alias("password"),
        F.lit(None).cast("timestamp").alias("created_at"))
    return updated.select(*users.columns).unionByName(added)


def upsert_user_password(spark: SparkSession, root: str, email: str = "new.guest@mail.test",
                         password: str = "7f1c0de5a1t", name: str = "New Guest") -> DataFrame:
    """Set a user's password by email, inserting the user when the email is
    new; the users table is written to a new location."""
    return store_and_read(upsert_password(read_table(spark, root, "users"), email, password, name),
                          "users_upserted")


UPSERT_USER_PASSWORD_SQL = """
WITH u AS (SELECT DISTINCT * FROM users),
s AS (SELECT MIN(CASE WHEN email = 'new.guest@mail.test' THEN user_id END) AS hit, MAX(user_id) AS top FROM u)
SELECT u.user_id, u.name, u.email, CASE WHEN u.user_id = s.hit THEN '7f1c0de5a1t' ELSE u.password END AS password,
       u.created_at
FROM u, s
UNION ALL
SELECT coalesce(top, 0) + 1, 'New Guest', 'new.guest@mail.test', '7f1c0de5a1t', NULL FROM s WHERE hit IS NULL
"""


def delete_reviews_of(reviews: DataFrame, users: DataFrame, emails: DataFrame, year: int) -> DataFrame:
    """Every review row with ``deleted``: written in UTC ``year`` by a user whose
    email is in ``emails`` (one column)."""
    start = F.lit(dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc))
    end = F.lit(dt.datetime(year + 1, 1, 1, tzinfo=dt.timezone.utc))
    authors = users.join(emails.select(F.col(emails.columns[0]).alias("email")), "email",
                         "left_semi").select("user_id")
    flagged = flag_keys(reviews, authors, "user_id", "_author")
    in_year = (F.col("created_at") >= start) & (F.col("created_at") < end)
    return delete_where(flagged, F.col("_author") & in_year).drop("_author").select(*reviews.columns, "deleted")


def delete_reviews_by_email_year(spark: SparkSession, root: str, email: str | None = None,
                                 year: int = 2024) -> DataFrame:
    """Delete the reviews written in ``year`` by the users holding ``email``
    (default: the email of user 1); kept and deleted rows are written apart."""
    users = read_table(spark, root, "users")
    emails = (users.filter(F.col("user_id") == 1).select("email") if email is None
              else spark.range(1).select(F.lit(email).alias("email")))
    decided = delete_reviews_of(read_table(spark, root, "reviews"), users, emails, year)
    path = store(decided, "reviews_delete", mode="overwrite")
    stored = spark.read.parquet(path)
    store(stored.filter(~F.col("deleted")).drop("deleted"), "reviews_kept")
    store(stored.filter(F.col("deleted")).drop("deleted"), "reviews_deleted")
    return stored


DELETE_REVIEWS_BY_EMAIL_YEAR_SQL = """
SELECT r.*, coalesce(r.user_id IN (SELECT user_id FROM users WHERE email = (SELECT email FROM users WHERE user_id = 1))
       AND r.created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND r.created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00',
       false) AS deleted
FROM reviews r
"""


def store_busiest_hosts(spark: SparkSession, root: str, k: int = 5, hosts_table: str | None = None) -> DataFrame:
    """Append the ``k`` owners with the most listings, with names and ranks, to
    the hosts table at ``hosts_table`` (a new one if not given) and return the rows added.
    An owner missing from users keeps its rank but adds no row."""
    per_owner = read_table(spark, root, "listings").groupBy(F.col("owner_id").alias("host_id")).agg(
        F.count("*").alias("listings"))
    order = [F.col("listings").desc(), F.col("host_id")]
    ranked = top_k(per_owner, order, k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    users = read_table(spark, root, "users").select(F.col("user_id").alias("host_id"), "name")
    hosts = ranked.join(users, "host_id").select("host_id", "name", "listings", F.col("rank").cast("int"))
    added = store_and_read(hosts, "hosts-added")
    store(added, "hosts", mode="append", path=hosts_table)
    return added


STORE_BUSIEST_HOSTS_SQL = """
WITH r AS (SELECT owner_id AS host_id, COUNT(*) AS listings,
                  CAST(row_number() OVER (ORDER BY COUNT(*) DESC, owner_id) AS INTEGER) AS rank
           FROM listings GROUP BY owner_id)
SELECT r.host_id, u.name, r.listings, r.rank FROM r JOIN users u ON u.user_id = r.host_id WHERE r.rank <= 5
"""


#: References of the lodging tables along which a delete goes on.
USER_CASCADE = [
    Reference("listings", "owner_id", "users", "user_id"),
    *(Reference(table, "user_id", "users", "user_id") for table in ("bookings", "reviews", "payments")),
    *(Reference(table, "property_id", "listings", "property_id") for table in ("bookings", "reviews")),
    *(Reference(table, "booking_id", "bookings", "booking_id") for table in ("reviews", "payments")),
]


def cascade_delete_users(spark: SparkSession, root: str) -> DataFrame:
    """Delete the users with no creation stamp and everything that depends on
    them; each table is written without its removed rows."""
    tables = {n: read_table(spark, root, n) for n in ("users", "listings", "bookings", "reviews", "payments")}
    doomed = tables["users"].filter(F.col("created_at").isNull()).select("user_id")
    gone = cascade(tables, KEYS, USER_CASCADE, {"users": doomed})
    removed = None
    for name, rows in tables.items():
        store(rows.join(gone[name], list(KEYS[name]), "left_anti"), f"{name}_after_cascade")
        part = gone[name].select(F.lit(name).alias("table_name"), F.col(KEYS[name][0]).alias("row_id"))
        removed = part if removed is None else removed.unionByName(part)
    return removed


CASCADE_DELETE_USERS_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM users WHERE created_at IS NULL),
l AS (SELECT DISTINCT property_id FROM listings WHERE owner_id IN (SELECT user_id FROM u)),
b AS (SELECT DISTINCT booking_id FROM bookings WHERE user_id IN (SELECT user_id FROM u)
      OR property_id IN (SELECT property_id FROM l)),
r AS (SELECT DISTINCT review_id FROM reviews WHERE user_id IN (SELECT user_id FROM u)
      OR property_id IN (SELECT property_id FROM l) OR booking_id IN (SELECT booking_id FROM b)),
p AS (SELECT DISTINCT payment_id FROM payments WHERE user_id IN (SELECT user_id FROM u)
      OR booking_id IN (SELECT booking_id FROM b))
SELECT 'users' AS table_name, user_id AS row_id FROM u
UNION ALL SELECT 'listings', property_id FROM l
UNION ALL SELECT 'bookings', booking_id FROM b
UNION ALL SELECT 'reviews', review_id FROM r
UNION ALL SELECT 'payments', payment_id FROM p
"""


def nullify_deleted_booking_refs(spark: SparkSession, root: str) -> DataFrame:
    """Delete every booking with a cancelled row and clear the booking reference
    of its payments (instead of deleting them); both tables are written anew."""
    bookings = read_table(spark, root, "bookings")
    cancelled = bookings.filter(norm_status("status") == "cancelled").select("booking_id").distinct()
    cancelled = spark.read.parquet(store(cancelled, "cancelled_booking_ids"))
    store(bookings.join(cancelled, "booking_id", "left_anti"), "bookings_without_cancelled")
    payments = distinct_rows(read_table(spark, root, "payments"), "payments")
    flagged = flag_keys(payments, cancelled, "booking_id", "nulled")
    cleared = flagged.withColumn("booking_id", F.when(F.col("nulled"), F.lit(None).cast("bigint"))
                                 .otherwise(F.col("booking_id")))
    stored = store_and_read(cleared.select(*payments.columns, "nulled"), "payments_cleared")
    return stored.select("payment_id", "booking_id", "nulled")


NULLIFY_DELETED_BOOKING_REFS_SQL = """
WITH c AS (SELECT DISTINCT booking_id FROM bookings WHERE lower(trim(status)) = 'cancelled')
SELECT p.payment_id, CASE WHEN c.booking_id IS NULL THEN p.booking_id END AS booking_id,
       c.booking_id IS NOT NULL AS nulled
FROM (SELECT DISTINCT * FROM payments) p LEFT JOIN c ON c.booking_id = p.booking_id
"""


def update_first_matching_review(spark: SparkSession, root: str, rating: int = 1,
                                 text: str = "checked by the host", now=None) -> DataFrame:
    """Rewrite one review: of the reviews with ``rating`` whose comment is
    missing or blank, the one with the lowest id gets ``text`` as its comment
    and ``now`` (the current instant by default) as its date.  Exact repeats
    are kept once; the reviews are written as a new table version and returned
    with the ``updated`` flag."""
    reviews = distinct_rows(read_table(spark, root, "reviews"), "reviews")
    blank = F.col("comment").isNull() | (F.trim(F.col("comment")) == "")
    clock = F.lit(now) if now is not None else F.current_timestamp()
    changed = update_one(reviews, (F.col("rating") == rating) & blank,
                         {"comment": F.lit(text), "created_at": clock}, "review_id")
    return store_and_read(changed, "reviews_updated_one").select(
        "review_id", "rating", "comment", "created_at", "updated")


UPDATE_FIRST_MATCHING_REVIEW_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews),
h AS (SELECT MIN(review_id) AS hit FROM r WHERE rating = 1 AND (comment IS NULL OR trim(comment) = ''))
SELECT review_id, rating,
       CASE WHEN review_id = h.hit THEN 'checked by the host' ELSE comment END AS comment,
       CASE WHEN review_id = h.hit THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' ELSE created_at END AS created_at,
       coalesce(review_id = h.hit, false) AS updated
FROM r, h
"""


def tidy_name(name: Column) -> Column:
    """A display name with surrounding blanks removed and inner runs of
    whitespace cut to one space."""
    return F.trim(F.regexp_replace(name, r"\s+", " "))


def stamp_changed_users(spark: SparkSession, root: str, now=None) -> DataFrame:
    """Tidy every user's display name and stamp ``updated_at`` with ``now``
    (the current instant by default) on exactly the users whose name changed;
    unchanged users keep a null stamp.  The users are written as a new table
    version."""
    users = read_table(spark, root, "users").distinct()
    tidy = tidy_name(F.col("name"))
    changed = ~F.col("name").eqNullSafe(tidy)
    clock = F.lit(now) if now is not None else None
    stamped = stamp_changes(users, changed, "updated_at", clock).withColumn("name", tidy)
    return store_and_read(stamped, "users_stamped").select("user_id", "name", "updated_at")


STAMP_CHANGED_USERS_SQL = """
SELECT user_id, trim(regexp_replace(name, '\\s+', ' ', 'g')) AS name,
       CASE WHEN name IS DISTINCT FROM trim(regexp_replace(name, '\\s+', ' ', 'g'))
            THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' END AS updated_at
FROM (SELECT DISTINCT * FROM users)
"""
