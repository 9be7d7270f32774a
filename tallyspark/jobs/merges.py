"""Merging sign-up records and duplicate users, and closing offices with all that depends on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.jobs._store import store, store_and_read
from tallyspark.operators.cascades import Reference, cascade
from tallyspark.operators.merging import latest_rows, merge_rows, move_references, moved_counts, survivors
from tallyspark.operators.quality import key_text
from tallyspark.tables import KEYS, distinct_rows, read_table


def complete_change() -> Column:
    """Whether a sign-up record has all that a user needs."""
    return F.col("email").isNotNull() & F.col("name").isNotNull() & F.col("password").isNotNull()


def merge_users(users: DataFrame, changes: DataFrame) -> DataFrame:
    """``users`` after the latest complete change of every email: a known user gets its password, an unknown
    one is added.  ``updated_at`` tells when a password really changed.  Merging the same changes again changes nothing."""
    if "updated_at" not in users.columns:
        users = users.withColumn("updated_at", F.lit(None).cast("timestamp"))
    latest = latest_rows(changes.filter(complete_change()), ["email"], ["updated_at", "change_id"])
    same = F.col("password").eqNullSafe(F.col("new.password"))
    return merge_rows(
        users, latest, on="email", key="user_id", order="change_id",
        assignments={"password": F.col("new.password"),
                     "updated_at": F.when(same, F.col("updated_at")).otherwise(F.col("new.updated_at"))},
        new_row={"email": F.col("new.email"), "name": F.col("new.name"), "password": F.col("new.password"),
                 "created_at": F.col("new.updated_at"), "updated_at": F.col("new.updated_at")})


def merge_user_changes(spark: SparkSession, root: str) -> DataFrame:
    """Merge all sign-up records into the users by email.  The new users table and the incomplete records are
    written apart."""
    changes = read_table(spark, root, "user_changes")
    store(distinct_rows(changes.filter(~complete_change()), "user_changes"), "user_changes_rejected")
    return store_and_read(merge_users(read_table(spark, root, "users"), changes), "users_merged")


MERGE_USER_CHANGES_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM user_changes)
  WHERE email IS NOT NULL AND name IS NOT NULL AND password IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY updated_at DESC, change_id DESC) = 1),
hit AS (SELECT email, min(user_id) AS user_id FROM users GROUP BY email)
SELECT u.user_id, u.name, u.email, coalesce(c.password, u.password) AS password, u.created_at,
       CASE WHEN c.password <> u.password THEN c.updated_at END AS updated_at
FROM users u LEFT JOIN hit h ON h.user_id = u.user_id LEFT JOIN latest c ON c.email = h.email
UNION ALL
SELECT (SELECT max(user_id) FROM users) + row_number() OVER (ORDER BY change_id), name, email, password, updated_at, updated_at
FROM latest WHERE email NOT IN (SELECT email FROM users WHERE email IS NOT NULL)
"""

#: Tables with a column that names a user.
USER_REFERENCES = {"listings": "owner_id", "bookings": "user_id", "reviews": "user_id", "payments": "user_id"}


def merge_duplicate_users(spark: SparkSession, root: str) -> DataFrame:
    """Merge users whose emails differ in letter case alone into the one with the lowest id, and give them all that the
    others own or wrote.  All five tables are written anew; returns what was moved away from each removed user."""
    users = read_table(spark, root, "users")
    moves = store_and_read(survivors(users, "user_id", F.lower("email")), "merged_users")
    store(users.join(moves, "user_id", "left_anti"), "users_without_duplicates")
    report = moves
    for table, column in USER_REFERENCES.items():
        rows = read_table(spark, root, table)
        store(move_references(rows, column, moves), f"{table}_of_merged_users")
        report = report.join(moved_counts(rows, column, KEYS[table][0], moves, table), "user_id", "left")
    return report.select("user_id", F.col("kept").alias("kept_user_id"),
                         *(F.coalesce(t, F.lit(0)).alias(t) for t in USER_REFERENCES))


MERGE_DUPLICATE_USERS_SQL = """
WITH kept AS (SELECT user_id, min(user_id) OVER (PARTITION BY lower(email)) AS kept_user_id FROM users)
SELECT user_id, kept_user_id,
       (SELECT count(DISTINCT property_id) FROM listings t WHERE t.owner_id = k.user_id) AS listings,
       (SELECT count(DISTINCT booking_id) FROM bookings t WHERE t.user_id = k.user_id) AS bookings,
       (SELECT count(DISTINCT review_id) FROM reviews t WHERE t.user_id = k.user_id) AS reviews,
       (SELECT count(DISTINCT payment_id) FROM payments t WHERE t.user_id = k.user_id) AS payments
FROM kept k WHERE user_id <> kept_user_id
"""

#: References of the wholesale tables along which a delete goes on.
OFFICE_REFERENCES = [
    Reference("employees", "office_code", "offices", "office_code"),
    Reference("employees", "reports_to", "employees", "employee_number"),
    Reference("accounts", "sales_rep_employee_number", "employees", "employee_number"),
    Reference("purchase_orders", "customer_number", "accounts", "customer_number"),
    Reference("orderdetails", "order_number", "purchase_orders", "order_number"),
]


def cascade_delete_offices(spark: SparkSession, root: str, office_codes: Sequence[str] = ("OF002",)) -> DataFrame:
    """Close offices: they go with their staff, all who report to that staff, the accounts those people represent, and the
    accounts' orders.  Each table is written without its deleted rows; returns the deleted keys."""
    names = ["offices", "employees", "accounts", "purchase_orders", "orderdetails"]
    tables = {name: read_table(spark, root, name) for name in names}
    doomed = spark.createDataFrame([(code,) for code in office_codes], "office_code string")
    gone = cascade(tables, KEYS, OFFICE_REFERENCES, {"offices": doomed})
    deleted = None
    for name in names:
        store(tables[name].join(gone[name], list(KEYS[name]), "left_anti"), f"{name}_after_closing")
        part = gone[name].select(F.lit(name).alias("table_name"), key_text(KEYS[name]).alias("row_key"))
        deleted = part if deleted is None else deleted.unionByName(part)
    return deleted


CASCADE_DELETE_OFFICES_SQL = """
WITH RECURSIVE staff AS (
  SELECT employee_number FROM employees JOIN offices USING (office_code) WHERE office_code = 'OF002'
  UNION
  SELECT e.employee_number FROM employees e JOIN staff s ON e.reports_to = s.employee_number),
gone_accounts AS (SELECT DISTINCT customer_number FROM accounts WHERE sales_rep_employee_number IN (SELECT * FROM staff)),
gone_orders AS (SELECT DISTINCT order_number FROM purchase_orders WHERE customer_number IN (SELECT * FROM gone_accounts))
SELECT DISTINCT 'offices' AS table_name, office_code AS row_key FROM offices WHERE office_code = 'OF002'
UNION ALL SELECT 'employees', CAST(employee_number AS VARCHAR) FROM staff
UNION ALL SELECT 'accounts', CAST(customer_number AS VARCHAR) FROM gone_accounts
UNION ALL SELECT 'purchase_orders', CAST(order_number AS VARCHAR) FROM gone_orders
UNION ALL SELECT DISTINCT 'orderdetails', order_number || '|' || product_code FROM orderdetails
          WHERE order_number IN (SELECT * FROM gone_orders)
"""
