"""Data-quality reports across the lodging and wholesale tables, and typed
loaders that quarantine rows breaking required columns, keys or references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.jobs._store import store
from tallyspark.operators.quality import (
    key_text, longer_than, null_columns, orphans, rule_violations, shared_keys, within,
)
from tallyspark.operators.validation import (
    breaks_elements, breaks_pattern, broken_rules, not_among, outside_length,
)
from tallyspark.tables import KEYS, LODGING, WHOLESALE, column_names, distinct_rows, read_table

#: Columns that may be null, per table; every other column is required.
OPTIONAL = {
    "users": ("created_at",),
    "listings": ("description", "created_at", "amenities", "address", "review_scores"),
    "bookings": ("status",),
    "reviews": ("rating", "comment", "created_at"),
    "payments": ("payment_date", "status"),
    "offices": ("address_line2", "state"),
    "employees": ("reports_to",),
    "products": (),
    "accounts": ("address_line2", "state", "postal_code", "sales_rep_employee_number", "credit_limit"),
    "purchase_orders": ("shipped_date", "comments"),
    "orderdetails": (),
}

#: References ``(child table, column, parent table, parent column)``.
REFERENCES = (
    ("listings", "owner_id", "users", "user_id"),
    ("bookings", "user_id", "users", "user_id"),
    ("reviews", "user_id", "users", "user_id"),
    ("payments", "user_id", "users", "user_id"),
    ("procedure_calls", "user_id", "users", "user_id"),
    ("bookings", "property_id", "listings", "property_id"),
    ("reviews", "property_id", "listings", "property_id"),
    ("procedure_calls", "property_id", "listings", "property_id"),
    ("reviews", "booking_id", "bookings", "booking_id"),
    ("payments", "booking_id", "bookings", "booking_id"),
    ("procedure_calls", "booking_id", "bookings", "booking_id"),
    ("employees", "office_code", "offices", "office_code"),
    ("employees", "reports_to", "employees", "employee_number"),
    ("accounts", "sales_rep_employee_number", "employees", "employee_number"),
    ("purchase_orders", "customer_number", "accounts", "customer_number"),
    ("procedure_calls", "customer_number", "accounts", "customer_number"),
    ("orderdetails", "order_number", "purchase_orders", "order_number"),
    ("orderdetails", "product_code", "products", "product_code"),
)

#: Rows of the largest table for each task that looks up references.
REFERENCES_PER_TASK = 500_000


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def row_key(table: str):
    """The reported key of a row: its first column as text, or order number and
    product code joined by ``|`` for order lines."""
    return key_text(KEYS[table])


def required_columns(table: str) -> list[str]:
    return [c for c in column_names(table) if c not in OPTIONAL[table]]


def check_required_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every row leaving a required column null, across all tables but the
    procedure log.  Exact repeats give identical findings, so the findings
    are de-duplicated instead of the tables: only key and required columns are
    read, and no whole row is shuffled."""
    parts = [null_columns(read_table(spark, root, t), t, row_key(t), required_columns(t))
             for t in OPTIONAL]
    return _union(parts).distinct()


def _duck_required():
    out = []
    for t in OPTIONAL:
        key = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in KEYS[t])
        for c in required_columns(t):
            out.append(f"SELECT '{t}' AS table_name, {key} AS row_key, '{c}' AS column_name "
                       f"FROM {t} WHERE {c} IS NULL")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(out) + "\n)"


CHECK_REQUIRED_FIELDS_SQL = _duck_required()


def check_duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    """Users whose emails collide ignoring case (blanks count), with the user a
    unique rule would keep (the lowest id of the group)."""
    users = (read_table(spark, root, "users").select("user_id", "email").distinct()
             .filter(F.col("email").isNotNull()).withColumn("email_key", F.lower("email")))
    groups = (users.groupBy("email_key")
              .agg(F.min("user_id").alias("first_user_id"), F.countDistinct("user_id").alias("n"))
              .filter(F.col("n") > 1).drop("n"))
    return (users.join(groups, "email_key")
            .select("user_id", "email", "email_key", "first_user_id",
                    (F.col("user_id") == F.col("first_user_id")).alias("keep")))


CHECK_DUPLICATE_EMAILS_SQL = """
WITH u AS (SELECT DISTINCT user_id, email, lower(email) AS email_key FROM users WHERE email IS NOT NULL),
g AS (SELECT email_key, MIN(user_id) AS first_user_id FROM u GROUP BY email_key HAVING COUNT(DISTINCT user_id) > 1)
SELECT u.user_id, u.email, u.email_key, g.first_user_id, u.user_id = g.first_user_id AS keep
FROM u JOIN g USING (email_key)
"""


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values shared by different rows, in every table."""
    return _union([shared_keys(read_table(spark, root, t), t, KEYS[t]) for t in LODGING + WHOLESALE])


def _duck_keys():
    out = []
    for t in LODGING + WHOLESALE:
        ks = KEYS[t]
        key = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in ks)
        cond = " AND ".join(f"{k} IS NOT NULL" for k in ks)
        out.append(f"SELECT '{t}' AS table_name, {key} AS row_key, COUNT(*) AS rows "
                   f"FROM (SELECT DISTINCT * FROM {t} WHERE {cond}) GROUP BY {', '.join(ks)} HAVING COUNT(*) > 1")
    return "\nUNION ALL\n".join(out)


CHECK_PRIMARY_KEYS_SQL = _duck_keys()


def check_orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Every reference pointing to no existing parent row.  Each reference
    reads only the child's key and reference columns; repeats are removed from
    the findings, which are far fewer than the rows.  The largest table sets the
    number of partitions, so a task's share stays the same as the tables grow."""
    tables = {t: read_table(spark, root, t) for t in LODGING + WHOLESALE}
    most = _union([t.groupBy().count() for t in tables.values()]).agg(F.max("count")).first()[0]
    partitions = most // REFERENCES_PER_TASK + 1
    parts = [orphans(tables[c].select(*KEYS[c], col), c, row_key(c), col, tables[p], pcol, partitions)
             for c, col, p, pcol in REFERENCES]
    return _union(parts).distinct()


def _duck_orphans():
    out = []
    for c, col, p, pcol in REFERENCES:
        key = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in KEYS[c])
        out.append(f"SELECT '{c}' AS child_table, {key} AS row_key, '{col}' AS ref_column, "
                   f"CAST({col} AS VARCHAR) AS ref_value FROM {c} WHERE {col} IS NOT NULL "
                   f"AND {col} NOT IN (SELECT {pcol} FROM {p} WHERE {pcol} IS NOT NULL)")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(out) + "\n)"


CHECK_ORPHAN_REFERENCES_SQL = _duck_orphans()

#: Declared ranges and lengths: table -> [(rule, column, test kind, bound)].
DOMAINS = {
    "reviews": [("rating_range", "rating", "range", (1, 5))],
    "users": [("length_100", "name", "len", 100), ("length_100", "email", "len", 100),
              ("length_100", "password", "len", 100)],
    "listings": [("length_100", "name", "len", 100), ("length_255", "location", "len", 255)],
    "bookings": [("length_50", "status", "len", 50)],
    "payments": [("length_50", "payment_method", "len", 50), ("length_50", "status", "len", 50)],
    "products": [("smallint_range", "quantity_in_stock", "range", (-32768, 32767))],
    "orderdetails": [("smallint_range", "order_line_number", "range", (-32768, 32767))],
}


def _domain_rules(table):
    rules = []
    for rule, col, kind, bound in DOMAINS[table]:
        rules.append((rule, within(col, *bound) if kind == "range" else longer_than(col, bound)))
    return rules


def check_value_domains(spark: SparkSession, root: str) -> DataFrame:
    """Values outside their declared ranges and lengths (nulls pass).  The
    findings, not the tables, are de-duplicated."""
    parts = [rule_violations(read_table(spark, root, t), t, row_key(t), _domain_rules(t))
             for t in DOMAINS]
    return _union(parts).distinct()


def _duck_domains():
    out = []
    for t, rules in DOMAINS.items():
        key = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in KEYS[t])
        for rule, col, kind, bound in rules:
            cond = (f"{col} NOT BETWEEN {bound[0]} AND {bound[1]}" if kind == "range"
                    else f"length({col}) > {bound}")
            out.append(f"SELECT '{t}' AS table_name, {key} AS row_key, '{rule}' AS rule FROM {t} WHERE {cond}")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(out) + "\n)"


CHECK_VALUE_DOMAINS_SQL = _duck_domains()


# --- typed loaders with quarantine ----------------------------------------------------------

def _later_email(users: DataFrame) -> DataFrame:
    """Users whose email equals a lower user id's email, ignoring case."""
    firsts = (users.filter(F.col("email").isNotNull())
              .groupBy(F.lower("email").alias("_e")).agg(F.min("user_id").alias("_first")))
    return (users.withColumn("_e", F.lower("email")).join(firsts, "_e")
            .filter(F.col("user_id") > F.col("_first")))


def _bad_rating(reviews: DataFrame) -> DataFrame:
    return reviews.filter(~F.col("rating").between(1, 5))


def lodging_specs():
    from tallyspark.operators.loading import TableSpec
    return [
        TableSpec("users", ("user_id",), ["name", "email", "password"],
                  rules=[("unique_email", _later_email)]),
        TableSpec("listings", ("property_id",), ["owner_id", "name", "location", "price_per_night", "max_guests"],
                  [("owner_id", "users", "user_id")]),
        TableSpec("bookings", ("booking_id",), ["property_id", "user_id", "check_in", "check_out", "total_price"],
                  [("user_id", "users", "user_id"), ("property_id", "listings", "property_id")]),
        TableSpec("reviews", ("review_id",), ["booking_id", "user_id", "property_id"],
                  [("user_id", "users", "user_id"), ("property_id", "listings", "property_id"),
                   ("booking_id", "bookings", "booking_id")],
                  rules=[("check_rating", _bad_rating)]),
        TableSpec("payments", ("payment_id",), ["booking_id", "user_id", "amount", "payment_method"],
                  [("user_id", "users", "user_id"), ("booking_id", "bookings", "booking_id")]),
    ]


def load_lodging_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the lodging tables as typed keyed tables, quarantining rows that break
    required columns, keys, unique emails, the rating range or references."""
    from tallyspark.operators.loading import load_with_quarantine
    from tallyspark.session import new_work_dir
    specs = lodging_specs()
    tables = {s.name: read_table(spark, root, s.name) for s in specs}
    base = new_work_dir(spark, "lodging_load")
    return load_with_quarantine(tables, specs, base, "row_id", textual_key=False)


LOAD_LODGING_TABLES_SQL = """
WITH RECURSIVE
u AS (SELECT DISTINCT * FROM users), l AS (SELECT DISTINCT * FROM listings), b AS (SELECT DISTINCT * FROM bookings),
r AS (SELECT DISTINCT * FROM reviews), p AS (SELECT DISTINCT * FROM payments),
uv AS (
  SELECT user_id AS k, 'not_null' AS rule FROM u WHERE name IS NULL OR email IS NULL OR password IS NULL
  UNION SELECT user_id, 'duplicate_key' FROM u WHERE user_id IN (SELECT user_id FROM u GROUP BY user_id HAVING COUNT(*) > 1)
  UNION SELECT x.user_id, 'unique_email' FROM u x WHERE EXISTS (SELECT 1 FROM u y WHERE lower(y.email) = lower(x.email)
        AND y.user_id < x.user_id)),
ua AS (SELECT DISTINCT user_id FROM u WHERE user_id NOT IN (SELECT k FROM uv)),
lv AS (
  SELECT property_id AS k, 'not_null' AS rule FROM l WHERE owner_id IS NULL OR name IS NULL OR location IS NULL
        OR price_per_night IS NULL OR max_guests IS NULL
  UNION SELECT property_id, 'duplicate_key' FROM l WHERE property_id IN (SELECT property_id FROM l GROUP BY 1 HAVING COUNT(*) > 1)
  UNION SELECT property_id, 'foreign_key' FROM l WHERE owner_id IS NOT NULL AND owner_id NOT IN (SELECT user_id FROM ua)),
la AS (SELECT DISTINCT property_id FROM l WHERE property_id NOT IN (SELECT k FROM lv)),
bv AS (
  SELECT booking_id AS k, 'not_null' AS rule FROM b WHERE property_id IS NULL OR user_id IS NULL OR check_in IS NULL
        OR check_out IS NULL OR total_price IS NULL
  UNION SELECT booking_id, 'duplicate_key' FROM b WHERE booking_id IN (SELECT booking_id FROM b GROUP BY 1 HAVING COUNT(*) > 1)
  UNION SELECT booking_id, 'foreign_key' FROM b WHERE (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM ua))
        OR (property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM la))),
ba AS (SELECT DISTINCT booking_id FROM b WHERE booking_id NOT IN (SELECT k FROM bv)),
rv AS (
  SELECT review_id AS k, 'not_null' AS rule FROM r WHERE booking_id IS NULL OR user_id IS NULL OR property_id IS NULL
  UNION SELECT review_id, 'duplicate_key' FROM r WHERE review_id IN (SELECT review_id FROM r GROUP BY 1 HAVING COUNT(*) > 1)
  UNION SELECT review_id, 'check_rating' FROM r WHERE rating NOT BETWEEN 1 AND 5
  UNION SELECT review_id, 'foreign_key' FROM r WHERE (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM ua))
        OR (property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM la))
        OR (booking_id IS NOT NULL AND booking_id NOT IN (SELECT booking_id FROM ba))),
pv AS (
  SELECT payment_id AS k, 'not_null' AS rule FROM p WHERE booking_id IS NULL OR user_id IS NULL OR amount IS NULL
        OR payment_method IS NULL
  UNION SELECT payment_id, 'duplicate_key' FROM p WHERE payment_id IN (SELECT payment_id FROM p GROUP BY 1 HAVING COUNT(*) > 1)
  UNION SELECT payment_id, 'foreign_key' FROM p WHERE (user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM ua))
        OR (booking_id IS NOT NULL AND booking_id NOT IN (SELECT booking_id FROM ba)))
SELECT 'users' AS table_name, k AS row_id, rule FROM uv
UNION ALL SELECT 'listings', k, rule FROM lv
UNION ALL SELECT 'bookings', k, rule FROM bv
UNION ALL SELECT 'reviews', k, rule FROM rv
UNION ALL SELECT 'payments', k, rule FROM pv
"""


def wholesale_specs():
    from tallyspark.operators.loading import TableSpec
    req = required_columns
    return [
        TableSpec("offices", KEYS["offices"], req("offices")),
        TableSpec("products", KEYS["products"], req("products")),
        TableSpec("employees", KEYS["employees"], req("employees"),
                  [("office_code", "offices", "office_code"), ("reports_to", "employees", "employee_number")]),
        TableSpec("accounts", KEYS["accounts"], req("accounts"),
                  [("sales_rep_employee_number", "employees", "employee_number")]),
        TableSpec("purchase_orders", KEYS["purchase_orders"], req("purchase_orders"),
                  [("customer_number", "accounts", "customer_number")]),
        TableSpec("orderdetails", KEYS["orderdetails"], req("orderdetails"),
                  [("order_number", "purchase_orders", "order_number"), ("product_code", "products", "product_code")]),
    ]


def load_wholesale_tables(spark: SparkSession, root: str) -> DataFrame:
    """Load the wholesale tables as typed keyed tables, quarantining rows that
    break required columns, keys or references (through the reporting tree)."""
    from tallyspark.operators.loading import load_with_quarantine
    from tallyspark.session import checkpoint_root, new_work_dir
    checkpoint_root(spark)
    specs = wholesale_specs()
    tables = {s.name: read_table(spark, root, s.name) for s in specs}
    base = new_work_dir(spark, "wholesale_load")
    return load_with_quarantine(tables, specs, base, "row_key", textual_key=True)


def _duck_wholesale_load():
    def nn(t):
        return " OR ".join(f"{c} IS NULL" for c in required_columns(t))

    def key(t, alias=""):
        a = f"{alias}." if alias else ""
        return " || '|' || ".join(f"CAST({a}{k} AS VARCHAR)" for k in KEYS[t])

    def dup(t):
        ks = ", ".join(KEYS[t])
        cond = " AND ".join(f"{k} IS NOT NULL" for k in KEYS[t])
        return (f"SELECT {key(t)} AS k, 'duplicate_key' AS rule FROM d_{t} WHERE ({ks}) IN "
                f"(SELECT ({ks}) FROM d_{t} WHERE {cond} GROUP BY {ks} HAVING COUNT(*) > 1)")

    tabs = ["offices", "products", "employees", "accounts", "purchase_orders", "orderdetails"]
    ctes = [f"d_{t} AS (SELECT DISTINCT * FROM {t})" for t in tabs]
    ctes.append(f"v_offices AS (SELECT {key('offices')} AS k, 'not_null' AS rule FROM d_offices WHERE {nn('offices')} "
                f"UNION {dup('offices')})")
    ctes.append("a_offices AS (SELECT DISTINCT office_code FROM d_offices WHERE office_code NOT IN (SELECT k FROM v_offices))")
    ctes.append(f"v_products AS (SELECT {key('products')} AS k, 'not_null' AS rule FROM d_products WHERE {nn('products')} "
                f"UNION {dup('products')})")
    ctes.append("a_products AS (SELECT DISTINCT product_code FROM d_products WHERE product_code NOT IN (SELECT k FROM v_products))")
    ctes.append(f"e0 AS (SELECT {key('employees')} AS k, 'not_null' AS rule FROM d_employees WHERE {nn('employees')} "
                f"UNION {dup('employees')} UNION SELECT CAST(employee_number AS VARCHAR), 'foreign_key' FROM d_employees "
                f"WHERE office_code IS NOT NULL AND office_code NOT IN (SELECT office_code FROM a_offices))")
    ctes.append("emiss AS (SELECT CAST(employee_number AS VARCHAR) AS k FROM d_employees WHERE reports_to IS NOT NULL "
                "AND reports_to NOT IN (SELECT employee_number FROM d_employees))")
    ctes.append("erej(n) AS (SELECT employee_number FROM d_employees WHERE CAST(employee_number AS VARCHAR) IN "
                "(SELECT k FROM e0 UNION SELECT k FROM emiss) UNION SELECT e.employee_number FROM d_employees e "
                "JOIN erej r ON e.reports_to = r.n)")
    ctes.append("v_employees AS (SELECT k, rule FROM e0 UNION SELECT k, 'foreign_key' FROM emiss UNION "
                "SELECT CAST(employee_number AS VARCHAR), 'foreign_key' FROM d_employees WHERE reports_to IN (SELECT n FROM erej))")
    ctes.append("a_employees AS (SELECT DISTINCT employee_number FROM d_employees WHERE CAST(employee_number AS VARCHAR) "
                "NOT IN (SELECT k FROM v_employees))")
    ctes.append(f"v_accounts AS (SELECT {key('accounts')} AS k, 'not_null' AS rule FROM d_accounts WHERE {nn('accounts')} "
                f"UNION {dup('accounts')} UNION SELECT CAST(customer_number AS VARCHAR), 'foreign_key' FROM d_accounts "
                "WHERE sales_rep_employee_number IS NOT NULL AND sales_rep_employee_number NOT IN "
                "(SELECT employee_number FROM a_employees))")
    ctes.append("a_accounts AS (SELECT DISTINCT customer_number FROM d_accounts WHERE CAST(customer_number AS VARCHAR) "
                "NOT IN (SELECT k FROM v_accounts))")
    ctes.append(f"v_purchase_orders AS (SELECT {key('purchase_orders')} AS k, 'not_null' AS rule FROM d_purchase_orders "
                f"WHERE {nn('purchase_orders')} UNION {dup('purchase_orders')} UNION SELECT CAST(order_number AS VARCHAR), "
                "'foreign_key' FROM d_purchase_orders WHERE customer_number IS NOT NULL AND customer_number NOT IN "
                "(SELECT customer_number FROM a_accounts))")
    ctes.append("a_purchase_orders AS (SELECT DISTINCT order_number FROM d_purchase_orders WHERE "
                "CAST(order_number AS VARCHAR) NOT IN (SELECT k FROM v_purchase_orders))")
    ctes.append(f"v_orderdetails AS (SELECT {key('orderdetails')} AS k, 'not_null' AS rule FROM d_orderdetails "
                f"WHERE {nn('orderdetails')} UNION {dup('orderdetails')} UNION SELECT {key('orderdetails')}, 'foreign_key' "
                "FROM d_orderdetails WHERE (order_number IS NOT NULL AND order_number NOT IN "
                "(SELECT order_number FROM a_purchase_orders)) OR (product_code IS NOT NULL AND product_code NOT IN "
                "(SELECT product_code FROM a_products)))")
    body = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, k AS row_key, rule FROM v_{t}" for t in tabs)
    return "WITH RECURSIVE\n" + ",\n".join(ctes) + "\n" + body


LOAD_WHOLESALE_TABLES_SQL = _duck_wholesale_load()


#: Statuses that a column may hold, compared exactly.
ALLOWED_STATUSES = {"bookings": ("pending", "confirmed", "cancelled", "paid"), "payments": ("pending", "completed", "failed")}


def check_allowed_values(spark: SparkSession, root: str) -> DataFrame:
    """Booking and payment statuses that are not in their column's list.  Null passes; repeated rows count once."""
    return _union([
        distinct_rows(read_table(spark, root, table).select(KEYS[table][0], "status").filter(not_among(F.col("status"), allowed)),
                      table).select(F.lit(table).alias("table_name"), F.col(KEYS[table][0]).alias("row_id"),
                                    F.lit("status").alias("column_name"), F.col("status").alias("value"))
        for table, allowed in ALLOWED_STATUSES.items()])


CHECK_ALLOWED_VALUES_SQL = """
SELECT DISTINCT 'bookings' AS table_name, booking_id AS row_id, 'status' AS column_name, status AS value
FROM bookings WHERE status NOT IN ('pending', 'confirmed', 'cancelled', 'paid')
UNION ALL
SELECT DISTINCT 'payments', payment_id, 'status', status FROM payments WHERE status NOT IN ('pending', 'completed', 'failed')
"""


def broken_document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Users and listings that break a rule on the form of their values: ``table_name``,
    ``row_key`` and the names of the broken rules.  Null values break no rule."""
    users = read_table(spark, root, "users").select(
        F.lit("users").alias("table_name"), F.col("user_id").alias("row_key"), broken_rules([
            ("email_form", breaks_pattern(F.btrim("email"), r"^[^@\s]+@[^@\s]+\.[^@\s]+$")),
            ("name_length", outside_length(F.btrim("name"), 2, 60)),
        ]).alias("violations"))
    listings = read_table(spark, root, "listings").select(
        F.lit("listings").alias("table_name"), F.col("property_id").alias("row_key"), broken_rules([
            ("point_type", not_among(F.col("address.location.type"), ["Point"])),
            ("amenity_list", breaks_elements(F.col("amenities"), lambda a: F.btrim(a) != "")),
        ]).alias("violations"))
    return users.unionByName(listings).filter(F.size("violations") > 0)


BROKEN_DOCUMENT_RULES_SQL = r"""
WITH v AS (
  SELECT 'users' AS table_name, user_id AS row_key, list_filter([
    CASE WHEN NOT regexp_matches(trim(email), '^[^@\s]+@[^@\s]+\.[^@\s]+$') THEN 'email_form' END,
    CASE WHEN length(trim(name)) NOT BETWEEN 2 AND 60 THEN 'name_length' END], lambda x: x IS NOT NULL) AS violations
  FROM users
  UNION ALL
  SELECT 'listings', property_id, list_filter([
    CASE WHEN list_count(amenities) < len(amenities) OR len(list_filter(amenities, lambda a: trim(a) = '')) > 0
         OR len(list_distinct(amenities)) < len(amenities) THEN 'amenity_list' END,
    CASE WHEN address.location.type <> 'Point' THEN 'point_type' END], lambda x: x IS NOT NULL)
  FROM listings)
SELECT * FROM v WHERE len(violations) > 0
"""
