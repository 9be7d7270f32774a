"""Reports and bulk changes over the wholesale business: offices, employees,
products, accounts, purchase orders and order lines.

Order lines have no key, so exact repeats are removed over all their columns.
Order values are summed per order before joining accounts, so the account that
places a large share of the orders is reduced map-side before any join.
Dimension tables (offices, employees, products) are small; Spark's adaptive
execution broadcasts them when their measured size is under its threshold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.arrays import array_stats, fold_sum
from tallyspark.functions.logic import bands, first_match
from tallyspark.jobs._store import store, store_and_read
from tallyspark.operators.relational import arg_max, top_k
from tallyspark.session import written
from tallyspark.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "orderdetails").distinct()


def line_value() -> F.Column:
    return F.col("quantity_ordered") * F.col("price_each")


def order_values(lines: DataFrame) -> DataFrame:
    """``(order_number, value)`` per order that has lines."""
    return lines.groupBy("order_number").agg(F.sum(line_value()).alias("value"))


def account_spend(spark: SparkSession, root: str) -> DataFrame:
    """``(customer_number, spend)`` over the lines of each account's orders."""
    orders = read_table(spark, root, "purchase_orders").select("order_number", "customer_number")
    return (order_values(_lines(spark, root)).join(orders, "order_number")
            .groupBy("customer_number").agg(F.sum("value").alias("spend")))


# --- per-order statistics ---------------------------------------------------------

def quantity_stats(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Largest, smallest, total and mean line quantity per purchase order; an
    order without lines gets total 0 and null for the rest."""
    stats = lines.groupBy("order_number").agg(
        F.max("quantity_ordered").alias("max_qty"), F.min("quantity_ordered").alias("min_qty"),
        F.sum("quantity_ordered").cast("long").alias("sum_qty"),
        F.avg("quantity_ordered").alias("avg_qty"))
    return (orders.select("order_number").join(stats, "order_number", "left")
            .withColumn("sum_qty", F.coalesce("sum_qty", F.lit(0).cast("long"))))


def order_line_quantity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase order, the largest, smallest, total and mean line quantity."""
    stats = quantity_stats(read_table(spark, root, "purchase_orders"), _lines(spark, root))
    return stats.select("order_number", "max_qty", "min_qty", "sum_qty",
                        F.col("avg_qty").alias("mean_qty"))


ORDER_LINE_QUANTITY_STATS_SQL = """
SELECT o.order_number, MAX(d.quantity_ordered) AS max_qty, MIN(d.quantity_ordered) AS min_qty,
       CAST(coalesce(SUM(d.quantity_ordered), 0) AS BIGINT) AS sum_qty,
       AVG(d.quantity_ordered) AS mean_qty
FROM purchase_orders o LEFT JOIN (SELECT DISTINCT * FROM orderdetails) d ON d.order_number = o.order_number
GROUP BY o.order_number
"""

#: Closed ranges of the first banding of a mean quantity; gaps give null.
QUANTITY_BANDS = ((0, 13, "0-13"), (14, 27, "14-27"), (28, None, "28+"))


def quantity_grade(mean):
    """A up to 13, B up to 27, C up to 40, D above; null mean gives null."""
    return first_match([(mean <= 13, "A"), (mean <= 27, "B"), (mean <= 40, "C"), (mean > 40, "D")])


def order_quantity_bands(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase order, line quantity statistics with two banded grades of the
    mean; the mean and grade are stored on the orders (a new table version)."""
    orders = read_table(spark, root, "purchase_orders")
    stats = (quantity_stats(orders, _lines(spark, root))
             .withColumn("band", bands(F.col("avg_qty"), QUANTITY_BANDS))
             .withColumn("grade", quantity_grade(F.col("avg_qty"))))
    stored = store_and_read(orders.join(stats, "order_number", "left"), "purchase_orders_graded")
    return stored.select("order_number", "max_qty", "min_qty", "sum_qty", "avg_qty", "band", "grade")


ORDER_QUANTITY_BANDS_SQL = """
WITH s AS (
  SELECT o.order_number, MAX(d.quantity_ordered) AS max_qty, MIN(d.quantity_ordered) AS min_qty,
         CAST(coalesce(SUM(d.quantity_ordered), 0) AS BIGINT) AS sum_qty, AVG(d.quantity_ordered) AS avg_qty
  FROM purchase_orders o LEFT JOIN (SELECT DISTINCT * FROM orderdetails) d ON d.order_number = o.order_number
  GROUP BY o.order_number)
SELECT *, CASE WHEN avg_qty >= 0 AND avg_qty <= 13 THEN '0-13' WHEN avg_qty >= 14 AND avg_qty <= 27 THEN '14-27'
               WHEN avg_qty >= 28 THEN '28+' END AS band,
          CASE WHEN avg_qty <= 13 THEN 'A' WHEN avg_qty <= 27 THEN 'B' WHEN avg_qty <= 40 THEN 'C'
               WHEN avg_qty > 40 THEN 'D' END AS grade
FROM s
"""


def purchase_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase order with its account's name and address and its total."""
    orders = read_table(spark, root, "purchase_orders").select("order_number", "customer_number")
    accounts = read_table(spark, root, "accounts").select(
        "customer_number", "customer_name", "address_line1", "city", "country")
    values = order_values(_lines(spark, root))
    return (orders.join(accounts, "customer_number", "left").join(values, "order_number", "left")
            .select("order_number", "customer_name", "address_line1", "city", "country",
                    F.coalesce("value", F.lit(0)).cast("decimal(22,2)").alias("total")))


PURCHASE_ORDER_TOTALS_SQL = """
SELECT o.order_number, a.customer_name, a.address_line1, a.city, a.country,
       CAST(coalesce(v.value, 0) AS DECIMAL(22,2)) AS total
FROM purchase_orders o LEFT JOIN accounts a ON a.customer_number = o.customer_number
LEFT JOIN (SELECT order_number, SUM(quantity_ordered * price_each) AS value
           FROM (SELECT DISTINCT * FROM orderdetails) GROUP BY order_number) v ON v.order_number = o.order_number
"""


def open_orders_above_account_mean(spark: SparkSession, root: str) -> DataFrame:
    """Open orders (In Process, On Hold) worth more than their account's mean
    shipped order; accounts without shipped orders give none."""
    orders = read_table(spark, root, "purchase_orders").select("order_number", "customer_number", "status")
    valued = (orders.join(order_values(_lines(spark, root)), "order_number", "left")
              .withColumn("value", F.coalesce("value", F.lit(0)).cast("decimal(22,2)")))
    means = (valued.filter(F.col("status") == "Shipped").groupBy("customer_number")
             .agg((F.sum("value").cast("double") / F.count("*")).alias("account_mean")))
    open_orders = valued.filter(F.col("status").isin("In Process", "On Hold"))
    return (open_orders.join(means, "customer_number")
            .filter(F.col("value").cast("double") > F.col("account_mean"))
            .select("order_number", "customer_number", "value", "account_mean"))


OPEN_ORDERS_ABOVE_ACCOUNT_MEAN_SQL = """
WITH v AS (SELECT o.order_number, o.customer_number, o.status,
                  CAST(coalesce(SUM(d.quantity_ordered * d.price_each), 0) AS DECIMAL(22,2)) AS value
           FROM purchase_orders o LEFT JOIN (SELECT DISTINCT * FROM orderdetails) d ON d.order_number = o.order_number
           GROUP BY o.order_number, o.customer_number, o.status),
m AS (SELECT customer_number, SUM(value)::DOUBLE / COUNT(*) AS account_mean FROM v WHERE status = 'Shipped'
      GROUP BY customer_number)
SELECT v.order_number, v.customer_number, v.value, m.account_mean
FROM v JOIN m ON v.customer_number = m.customer_number
WHERE v.status IN ('In Process', 'On Hold') AND CAST(v.value AS DOUBLE) > m.account_mean
"""


def orders_with_matching_line(spark: SparkSession, root: str, product_line: str = "Model Cars",
                              year: int = 2024, low: int = 30, high: int = 40) -> DataFrame:
    """Orders shipped in ``year`` with at least one line that is both of
    ``product_line`` and of a quantity in ``(low, high]``."""
    orders = read_table(spark, root, "purchase_orders").filter(
        (F.col("shipped_date") >= F.lit(dt.date(year, 1, 1)))
        & (F.col("shipped_date") < F.lit(dt.date(year + 1, 1, 1))))
    products = read_table(spark, root, "products").filter(
        F.col("product_line") == product_line).select("product_code")
    lines = (_lines(spark, root)
             .filter((F.col("quantity_ordered") > low) & (F.col("quantity_ordered") <= high))
             .join(products, "product_code", "left_semi"))
    per_order = lines.groupBy("order_number").agg(F.count("*").alias("matching_lines"))
    return per_order.join(orders.select("order_number", "customer_number"), "order_number").select(
        "order_number", "customer_number", "matching_lines")


ORDERS_WITH_MATCHING_LINE_SQL = """
SELECT o.order_number, o.customer_number, COUNT(*) AS matching_lines
FROM purchase_orders o JOIN (SELECT DISTINCT * FROM orderdetails) d ON d.order_number = o.order_number
JOIN products p ON p.product_code = d.product_code
WHERE year(o.shipped_date) = 2024 AND p.product_line = 'Model Cars'
  AND d.quantity_ordered > 30 AND d.quantity_ordered <= 40
GROUP BY o.order_number, o.customer_number
"""


def accounts_with_disputed_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every account with its disputed orders; accounts without any give one row
    with null order columns."""
    accounts = read_table(spark, root, "accounts").select("customer_number", "customer_name")
    disputed = (read_table(spark, root, "purchase_orders").filter(F.col("status") == "Disputed")
                .select("customer_number", "order_number", "order_date"))
    return accounts.join(disputed, "customer_number", "left")


ACCOUNTS_WITH_DISPUTED_ORDERS_SQL = """
SELECT a.customer_number, a.customer_name, o.order_number, o.order_date
FROM accounts a LEFT JOIN purchase_orders o ON o.customer_number = a.customer_number AND o.status = 'Disputed'
"""


def late_shipment_fines(spark: SparkSession, root: str, grace: int = 3,
                        rate: str = "1.50") -> DataFrame:
    """Fine orders shipped more than ``grace`` days after they were placed,
    ``rate`` per extra day; the fines are written to a fines table."""
    orders = read_table(spark, root, "purchase_orders").filter(F.col("shipped_date").isNotNull())
    late = (orders.select("order_number",
                          (F.datediff("shipped_date", "order_date") - grace).alias("days_late"))
            .filter(F.col("days_late") > 0)
            .withColumn("amount", (F.col("days_late") * F.lit(rate).cast("decimal(4,2)"))
                        .cast("decimal(10,2)")))
    return store_and_read(late, "fines")


LATE_SHIPMENT_FINES_SQL = """
SELECT order_number, CAST((shipped_date - order_date) - 3 AS INTEGER) AS days_late,
       CAST(((shipped_date - order_date) - 3) * 1.50 AS DECIMAL(10,2)) AS amount
FROM purchase_orders WHERE shipped_date IS NOT NULL AND (shipped_date - order_date) > 3
"""


def search_products_by_name(spark: SparkSession, root: str, prefix: str = "m",
                            pattern: str = "^S") -> DataFrame:
    """Products whose name starts with ``prefix`` ignoring case, or in which the
    case-sensitive regular expression ``pattern`` finds a match."""
    products = read_table(spark, root, "products").select("product_code", "product_name")
    flagged = products.select(
        "product_code", "product_name",
        F.lower("product_name").startswith(prefix.lower()).alias("like_match"),
        F.col("product_name").rlike(pattern).alias("regex_match"))
    return flagged.filter(F.col("like_match") | F.col("regex_match"))


SEARCH_PRODUCTS_BY_NAME_SQL = """
SELECT product_code, product_name, starts_with(lower(product_name), 'm') AS like_match,
       regexp_matches(product_name, '^S') AS regex_match
FROM products WHERE starts_with(lower(product_name), 'm') OR regexp_matches(product_name, '^S')
"""


# --- accounts, reps and offices ------------------------------------------------------------

def top_cities_by_orders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The account cities that placed the most purchase orders."""
    per_account = read_table(spark, root, "purchase_orders").groupBy("customer_number").agg(
        F.count("*").alias("n"))
    cities = read_table(spark, root, "accounts").select("customer_number", "city")
    per_city = per_account.join(cities, "customer_number").groupBy("city").agg(F.sum("n").alias("orders"))
    return top_k(per_city, [F.col("orders").desc(), F.col("city")], k)


TOP_CITIES_BY_ORDERS_SQL = """
SELECT a.city, COUNT(*) AS orders FROM purchase_orders o JOIN accounts a ON a.customer_number = o.customer_number
GROUP BY a.city ORDER BY orders DESC, a.city LIMIT 10
"""


def top_reps_snapshot(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The sales representatives with the most accounts, stored in a new table."""
    per_rep = (read_table(spark, root, "accounts").filter(F.col("sales_rep_employee_number").isNotNull())
               .groupBy(F.col("sales_rep_employee_number").alias("employee_number"))
               .agg(F.count("*").alias("accounts")))
    named = per_rep.join(read_table(spark, root, "employees").select(
        "employee_number", "first_name", "last_name"), "employee_number")
    best = top_k(named, [F.col("accounts").desc(), F.col("employee_number")], k).select(
        "employee_number", "first_name", "last_name", "accounts")
    return store_and_read(best, "top_reps")


TOP_REPS_SNAPSHOT_SQL = """
SELECT e.employee_number, e.first_name, e.last_name, COUNT(*) AS accounts
FROM accounts a JOIN employees e ON e.employee_number = a.sales_rep_employee_number
GROUP BY e.employee_number, e.first_name, e.last_name ORDER BY accounts DESC, e.employee_number LIMIT 5
"""


def top_spenders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the greatest spend (ties by lowest number)."""
    accounts = read_table(spark, root, "accounts").select("customer_number", "customer_name", "city")
    spend = account_spend(spark, root).join(accounts, "customer_number")
    return top_k(spend, [F.col("spend").desc(), F.col("customer_number")], k)


def premium_flag_accounts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Add ``premium_customer`` to accounts ('F'), set 'T' on the ``k`` biggest
    spenders, and write the accounts as a new table version."""
    accounts = read_table(spark, root, "accounts")
    chosen = top_spenders(spark, root, k).select("customer_number", F.lit(True).alias("_top"))
    flagged = (accounts.join(chosen, "customer_number", "left")
               .withColumn("premium_customer", F.when(F.col("_top"), "T").otherwise("F")).drop("_top"))
    return store_and_read(flagged, "accounts_premium").select("customer_number", "premium_customer")


_SPEND_SQL = """(SELECT o.customer_number, SUM(d.quantity_ordered * d.price_each) AS spend
  FROM (SELECT DISTINCT * FROM orderdetails) d JOIN purchase_orders o ON o.order_number = d.order_number
  GROUP BY o.customer_number)"""

PREMIUM_FLAG_ACCOUNTS_SQL = f"""
WITH top AS (SELECT a.customer_number FROM accounts a JOIN {_SPEND_SQL} s ON s.customer_number = a.customer_number
             ORDER BY s.spend DESC, a.customer_number LIMIT 10)
SELECT a.customer_number, CASE WHEN t.customer_number IS NULL THEN 'F' ELSE 'T' END AS premium_customer
FROM accounts a LEFT JOIN top t ON t.customer_number = a.customer_number
"""


def premium_accounts_view(spark: SparkSession, root: str, view: str = "premium_accounts") -> DataFrame:
    """Register the ten biggest-spending accounts as the temporary view ``view``,
    recomputed on every read, and return a read of it."""
    best = top_spenders(spark, root, 10).select(
        "customer_number", "customer_name", "city", F.col("spend").cast("decimal(38,2)").alias("total_spent"))
    best.createOrReplaceTempView(view)
    return spark.table(view)


PREMIUM_ACCOUNTS_VIEW_SQL = f"""
SELECT a.customer_number, a.customer_name, a.city, CAST(s.spend AS DECIMAL(38,2)) AS total_spent
FROM accounts a JOIN {_SPEND_SQL} s ON s.customer_number = a.customer_number
ORDER BY s.spend DESC, a.customer_number LIMIT 10
"""


def office_most_employees(spark: SparkSession, root: str) -> DataFrame:
    """The office with the most employees (ties to the lowest office code)."""
    offices = read_table(spark, root, "offices").select("office_code")
    per_office = (read_table(spark, root, "employees").join(offices, "office_code", "left_semi")
                  .groupBy("office_code").agg(F.count("*").alias("employees_number")))
    return arg_max(per_office, [], "office_code", "employees_number")


OFFICE_MOST_EMPLOYEES_SQL = """
SELECT e.office_code, COUNT(*) AS employees_number FROM employees e JOIN offices o ON o.office_code = e.office_code
GROUP BY e.office_code ORDER BY employees_number DESC, e.office_code LIMIT 1
"""


def orders_per_office(spark: SparkSession, root: str) -> DataFrame:
    """Purchase orders rolled up account -> sales rep -> the rep's office code."""
    per_account = read_table(spark, root, "purchase_orders").groupBy("customer_number").agg(
        F.count("*").alias("n"))
    reps = read_table(spark, root, "accounts").select(
        "customer_number", F.col("sales_rep_employee_number").alias("employee_number"))
    per_rep = (per_account.join(reps, "customer_number").filter(F.col("employee_number").isNotNull())
               .groupBy("employee_number").agg(F.sum("n").alias("n")))
    offices = read_table(spark, root, "employees").select("employee_number", "office_code")
    return (per_rep.join(offices, "employee_number").groupBy("office_code")
            .agg(F.sum("n").cast("long").alias("orders")))


ORDERS_PER_OFFICE_SQL = """
SELECT e.office_code, COUNT(*) AS orders FROM purchase_orders o
JOIN accounts a ON a.customer_number = o.customer_number
JOIN employees e ON e.employee_number = a.sales_rep_employee_number
GROUP BY e.office_code
"""


def top_office_by_units(spark: SparkSession, root: str) -> DataFrame:
    """The office whose accounts ordered the most units (ties to the lowest code)."""
    per_order = _lines(spark, root).groupBy("order_number").agg(F.sum("quantity_ordered").alias("u"))
    orders = read_table(spark, root, "purchase_orders").select("order_number", "customer_number")
    per_account = per_order.join(orders, "order_number").groupBy("customer_number").agg(F.sum("u").alias("u"))
    reps = read_table(spark, root, "accounts").select(
        "customer_number", F.col("sales_rep_employee_number").alias("employee_number"))
    offices = read_table(spark, root, "employees").select("employee_number", "office_code")
    per_office = (per_account.join(reps, "customer_number").join(offices, "employee_number")
                  .groupBy("office_code").agg(F.sum("u").cast("long").alias("units")))
    return arg_max(per_office, [], "office_code", "units")


TOP_OFFICE_BY_UNITS_SQL = """
SELECT e.office_code, CAST(SUM(d.quantity_ordered) AS BIGINT) AS units
FROM (SELECT DISTINCT * FROM orderdetails) d JOIN purchase_orders o ON o.order_number = d.order_number
JOIN accounts a ON a.customer_number = o.customer_number
JOIN employees e ON e.employee_number = a.sales_rep_employee_number
GROUP BY e.office_code ORDER BY units DESC, e.office_code LIMIT 1
"""


def monthly_order_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, least and greatest number of orders per calendar month, years pooled."""
    per_month = read_table(spark, root, "purchase_orders").groupBy(F.month("order_date")).count()
    return per_month.agg(F.avg("count").alias("avg_orders"), F.min("count").alias("min_orders"),
                         F.max("count").alias("max_orders"))


MONTHLY_ORDER_STATS_SQL = """
SELECT AVG(n) AS avg_orders, MIN(n) AS min_orders, MAX(n) AS max_orders
FROM (SELECT month(order_date) AS m, COUNT(*) AS n FROM purchase_orders GROUP BY 1)
"""


def employee_of_the_month(spark: SparkSession, root: str) -> DataFrame:
    """Per (year, month), the employee whose represented accounts placed the most
    orders (ties to the lowest employee number)."""
    orders = read_table(spark, root, "purchase_orders").select(
        F.year("order_date").alias("year"), F.month("order_date").alias("month"), "customer_number")
    per_account = orders.groupBy("year", "month", "customer_number").agg(F.count("*").alias("n"))
    reps = read_table(spark, root, "accounts").select(
        "customer_number", F.col("sales_rep_employee_number").alias("employee_number"))
    per_rep = (per_account.join(reps, "customer_number").filter(F.col("employee_number").isNotNull())
               .groupBy("year", "month", "employee_number").agg(F.sum("n").cast("long").alias("orders")))
    employees = read_table(spark, root, "employees").select("employee_number", "first_name", "last_name")
    known = per_rep.join(employees.select("employee_number"), "employee_number", "left_semi")
    best = arg_max(known, ["year", "month"], "employee_number", "orders")
    return (best.join(employees, "employee_number")
            .select("year", "month", "employee_number",
                    F.concat_ws(" ", "first_name", "last_name").alias("employee"), "orders"))


EMPLOYEE_OF_THE_MONTH_SQL = """
WITH c AS (SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
                  e.employee_number, e.first_name || ' ' || e.last_name AS employee, COUNT(*) AS orders
           FROM purchase_orders o JOIN accounts a ON a.customer_number = o.customer_number
           JOIN employees e ON e.employee_number = a.sales_rep_employee_number GROUP BY 1, 2, 3, 4),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY orders DESC, employee_number) AS rn FROM c)
SELECT year, month, employee_number, employee, orders FROM r WHERE rn = 1
"""


def order_date_gaps(spark: SparkSession, root: str, city_prefix: str = "N") -> DataFrame:
    """For accounts whose city starts with ``city_prefix`` (ignoring case), the
    least and greatest gap in days between two different order dates.

    Orders are reduced to distinct (account, date) first, so each account's
    window holds at most one row per calendar day; the least gap is the least
    difference between neighbouring dates and the greatest is last minus first.
    """
    accounts = read_table(spark, root, "accounts").filter(
        F.lower("city").startswith(city_prefix.lower()))
    dates = (read_table(spark, root, "purchase_orders").select("customer_number", "order_date")
             .join(accounts.select("customer_number"), "customer_number", "left_semi").distinct())
    w = Window.partitionBy("customer_number").orderBy("order_date")
    gaps = dates.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    per_account = (gaps.groupBy("customer_number")
                   .agg(F.min("gap").alias("min_gap_days"),
                        F.datediff(F.max("order_date"), F.min("order_date")).alias("max_gap_days"),
                        F.count("*").alias("dates"))
                   .filter(F.col("dates") >= 2))
    return per_account.join(accounts, "customer_number").select(
        "customer_number", "customer_name",
        F.concat_ws(" ", "contact_first_name", "contact_last_name").alias("contact_name"), "city",
        F.col("min_gap_days").cast("int"), F.col("max_gap_days").cast("int"))


ORDER_DATE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT o.customer_number, o.order_date FROM purchase_orders o
           JOIN accounts a ON a.customer_number = o.customer_number WHERE starts_with(lower(a.city), 'n')),
p AS (SELECT x.customer_number, x.order_date - y.order_date AS g FROM d x JOIN d y
      ON x.customer_number = y.customer_number AND x.order_date > y.order_date)
SELECT a.customer_number, a.customer_name, a.contact_first_name || ' ' || a.contact_last_name AS contact_name,
       a.city, CAST(MIN(g) AS INTEGER) AS min_gap_days, CAST(MAX(g) AS INTEGER) AS max_gap_days
FROM p JOIN accounts a ON a.customer_number = p.customer_number
GROUP BY a.customer_number, a.customer_name, a.contact_first_name, a.contact_last_name, a.city
"""


def account_order_pairs_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per account with orders on two or more days, the closest pair of
    distinct order dates: the earlier and later date, the gap in days and the
    lowest order number placed on each; ties go to the earliest pair.

    The closest pair of distinct dates is always a pair of neighbours, so the
    ordered pairs of the account's orders are never built: orders are reduced
    to one row per (account, day), ``lag`` pairs each day with the one before,
    and a partial-then-final ``min_by`` keeps the best pair.  The window over an
    account holds at most one row per calendar day, even for the account that
    places a large share of all orders."""
    days = (read_table(spark, root, "purchase_orders")
            .groupBy("customer_number", "order_date").agg(F.min("order_number").alias("first_order")))
    w = Window.partitionBy("customer_number").orderBy("order_date")
    pairs = days.select(
        "customer_number",
        F.lag("order_date").over(w).alias("earlier_date"), F.lag("first_order").over(w).alias("earlier_order"),
        F.col("order_date").alias("later_date"), F.col("first_order").alias("later_order"),
    ).filter(F.col("earlier_date").isNotNull()).withColumn(
        "gap_days", F.datediff("later_date", "earlier_date"))
    pair = F.struct("earlier_order", "later_order", "earlier_date", "later_date", "gap_days")
    best = pairs.groupBy("customer_number").agg(
        F.min_by(pair, F.struct("gap_days", "earlier_date")).alias("p"))
    return best.select("customer_number", "p.earlier_order", "p.later_order", "p.earlier_date",
                       "p.later_date", F.col("p.gap_days").cast("int").alias("gap_days"))


ACCOUNT_ORDER_PAIRS_GAP_SQL = """
WITH d AS (SELECT customer_number, order_date, MIN(order_number) AS o FROM purchase_orders GROUP BY 1, 2),
p AS (SELECT x.customer_number, y.o AS earlier_order, x.o AS later_order, y.order_date AS earlier_date,
             x.order_date AS later_date, x.order_date - y.order_date AS gap
      FROM d x JOIN d y ON x.customer_number = y.customer_number AND x.order_date > y.order_date),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_number ORDER BY gap, earlier_date) AS rn FROM p)
SELECT customer_number, earlier_order, later_order, earlier_date, later_date, CAST(gap AS INTEGER) AS gap_days
FROM r WHERE rn = 1
"""


def top_product_share(spark: SparkSession, root: str, k: int = 10, share: float = 0.04) -> DataFrame:
    """Best sellers making up at least ``share`` of the units in the orders that
    contain them, ``k`` with the most units."""
    products = read_table(spark, root, "products").select("product_code", "product_name")
    lines = _lines(spark, root).join(products.select("product_code"), "product_code", "left_semi")
    per_pair = lines.groupBy("order_number", "product_code").agg(F.sum("quantity_ordered").alias("u"))
    order_units = per_pair.groupBy("order_number").agg(F.sum("u").alias("order_units"))
    per_product = (per_pair.join(order_units, "order_number").groupBy("product_code")
                   .agg(F.sum("u").cast("long").alias("units"),
                        F.sum("order_units").alias("pool")))
    shared = (per_product.withColumn("share", F.col("units") / F.col("pool"))
              .filter(F.col("share") >= share).join(products, "product_code"))
    best = top_k(shared, [F.col("units").desc(), F.col("product_code")], k)
    return best.select("product_code", "product_name", "units", "share")


TOP_PRODUCT_SHARE_SQL = """
WITH l AS (SELECT DISTINCT d.* FROM orderdetails d JOIN products p ON p.product_code = d.product_code),
pp AS (SELECT order_number, product_code, SUM(quantity_ordered) AS u FROM l GROUP BY 1, 2),
ot AS (SELECT order_number, SUM(u) AS t FROM pp GROUP BY 1),
s AS (SELECT product_code, CAST(SUM(u) AS BIGINT) AS units, SUM(u)::DOUBLE / SUM(t) AS share
      FROM pp JOIN ot USING (order_number) GROUP BY product_code)
SELECT s.product_code, p.product_name, s.units, s.share FROM s JOIN products p ON p.product_code = s.product_code
WHERE s.share >= 0.04 ORDER BY s.units DESC, s.product_code LIMIT 10
"""


# --- nested documents -------------------------------------------------------------------

def order_documents(spark: SparkSession, root: str) -> DataFrame:
    """Purchase orders as nested documents: the account as a struct (null if
    unknown) and the distinct lines sorted by line number (empty when none).
    Lines are grouped per order, whose size is bounded by an order's lines."""
    orders = read_table(spark, root, "purchase_orders").select(
        "order_number", "order_date", "status", "customer_number")
    accounts = read_table(spark, root, "accounts").select(
        "customer_number", F.struct("customer_number", "customer_name", "country").alias("customer"))
    line = F.struct("order_line_number", "product_code", "quantity_ordered", "price_each")
    lines = (_lines(spark, root).groupBy("order_number")
             .agg(F.array_sort(F.collect_list(line)).alias("lines")))
    empty = F.array().cast("array<struct<order_line_number:int,product_code:string,"
                           "quantity_ordered:int,price_each:decimal(10,2)>>")
    docs = (orders.join(accounts, "customer_number", "left").join(lines, "order_number", "left")
            .select("order_number", "order_date", "status", "customer",
                    F.coalesce("lines", empty).alias("lines")))
    return docs


def purchase_order_documents(spark: SparkSession, root: str) -> DataFrame:
    """One nested document per purchase order (:func:`order_documents`),
    written as a nested table."""
    return store_and_read(order_documents(spark, root), "purchase_order_documents")


PURCHASE_ORDER_DOCUMENTS_SQL = """
SELECT o.order_number, o.order_date, o.status,
  CASE WHEN a.customer_number IS NULL THEN NULL ELSE struct_pack(customer_number := a.customer_number,
       customer_name := a.customer_name, country := a.country) END AS customer,
  coalesce(l.lines, []) AS lines
FROM purchase_orders o LEFT JOIN accounts a ON a.customer_number = o.customer_number
LEFT JOIN (SELECT order_number, list(struct_pack(order_line_number := order_line_number, product_code := product_code,
                  quantity_ordered := quantity_ordered, price_each := price_each)
                  ORDER BY order_line_number, product_code, quantity_ordered, price_each) AS lines
           FROM (SELECT DISTINCT * FROM orderdetails) GROUP BY order_number) l ON l.order_number = o.order_number
"""


#: Quantity from which an order line counts as large.
LARGE_LINE = 50


def document_line_stats(docs: DataFrame, large: int = LARGE_LINE) -> DataFrame:
    """Per order document, figures read off its nested ``lines`` array in place:
    line count, largest, smallest, total and mean quantity, the order value
    folded over quantity times price, the first and last product in line order,
    and whether any single line is large.  Nothing is regrouped, so the step
    is one projection over the documents."""
    qty = array_stats(F.col("lines.quantity_ordered"))
    value = fold_sum(F.col("lines"), lambda e: e["quantity_ordered"] * e["price_each"], "decimal(22,2)")
    return docs.select(
        "order_number", F.size("lines").alias("line_count"), qty["max"].alias("max_qty"),
        qty["min"].alias("min_qty"), qty["sum"].alias("sum_qty"), qty["mean"].alias("mean_qty"),
        value.alias("order_value"),
        F.get(F.col("lines"), 0)["product_code"].alias("first_product"),
        F.get(F.col("lines"), F.size("lines") - 1)["product_code"].alias("last_product"),
        F.exists("lines", lambda e: e["quantity_ordered"] >= large).alias("has_large_line"))


def order_document_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per purchase order, statistics of the lines nested in its document,
    computed on the array itself (see :func:`document_line_stats`)."""
    return document_line_stats(order_documents(spark, root))


ORDER_DOCUMENT_STATS_SQL = """
WITH s AS (
  SELECT order_number, COUNT(*) AS line_count, MAX(quantity_ordered) AS max_qty, MIN(quantity_ordered) AS min_qty,
         SUM(quantity_ordered) AS sum_qty, AVG(quantity_ordered) AS mean_qty,
         SUM(quantity_ordered * price_each) AS order_value,
         arg_min(product_code, (order_line_number, product_code, quantity_ordered, price_each)) AS first_product,
         arg_max(product_code, (order_line_number, product_code, quantity_ordered, price_each)) AS last_product,
         bool_or(quantity_ordered >= 50) AS has_large_line
  FROM (SELECT DISTINCT * FROM orderdetails) GROUP BY order_number)
SELECT o.order_number, CAST(coalesce(s.line_count, 0) AS INTEGER) AS line_count, s.max_qty, s.min_qty,
       CAST(coalesce(s.sum_qty, 0) AS BIGINT) AS sum_qty, s.mean_qty,
       CAST(coalesce(s.order_value, 0) AS DECIMAL(22,2)) AS order_value, s.first_product, s.last_product,
       coalesce(s.has_large_line, false) AS has_large_line
FROM purchase_orders o LEFT JOIN s ON s.order_number = o.order_number
"""


def order_product_names(spark: SparkSession, root: str) -> DataFrame:
    """Each order's product codes in line order, with the product names in the
    same positions (null for unknown codes)."""
    names = read_table(spark, root, "products").select("product_code", "product_name")
    lines = _lines(spark, root).join(names, "product_code", "left")
    entry = F.struct("order_line_number", "product_code", "quantity_ordered", "price_each", "product_name")
    per_order = lines.groupBy("order_number").agg(F.array_sort(F.collect_list(entry)).alias("e"))
    return per_order.select("order_number", F.col("e.product_code").alias("product_codes"),
                            F.col("e.product_name").alias("product_names"))


ORDER_PRODUCT_NAMES_SQL = """
SELECT d.order_number,
  list(d.product_code ORDER BY d.order_line_number, d.product_code, d.quantity_ordered, d.price_each) AS product_codes,
  list(p.product_name ORDER BY d.order_line_number, d.product_code, d.quantity_ordered, d.price_each) AS product_names
FROM (SELECT DISTINCT * FROM orderdetails) d LEFT JOIN products p ON p.product_code = d.product_code
GROUP BY d.order_number
"""


# --- deletes and key changes --------------------------------------------------------------

def restrict_product_delete(spark: SparkSession, root: str, product_line: str = "Puzzles") -> DataFrame:
    """Split a deletion of one product line into deletable products and those
    blocked by order lines; products are written without the deletable ones."""
    products = read_table(spark, root, "products")
    requested = products.filter(F.col("product_line") == product_line).select("product_code")
    blocking = (_lines(spark, root).join(requested, "product_code", "left_semi")
                .groupBy("product_code").agg(F.count("*").alias("blocking_lines")))
    decided = (requested.join(blocking, "product_code", "left")
               .select("product_code", F.coalesce("blocking_lines", F.lit(0)).alias("blocking_lines"))
               .withColumn("deletable", F.col("blocking_lines") == 0))
    path = store(decided, "product_delete_decisions")
    decided = spark.read.parquet(path)
    store(products.join(decided.filter("deletable").select("product_code"), "product_code", "left_anti"),
          "products_after_delete")
    return decided.select("product_code", "deletable", "blocking_lines")


RESTRICT_PRODUCT_DELETE_SQL = """
SELECT p.product_code, COUNT(d.order_number) = 0 AS deletable, COUNT(d.order_number) AS blocking_lines
FROM products p LEFT JOIN (SELECT DISTINCT * FROM orderdetails) d ON d.product_code = p.product_code
WHERE p.product_line = 'Puzzles' GROUP BY p.product_code
"""

#: Offset added to every account number by :func:`renumber_accounts`.
RENUMBER_OFFSET = 1000000000000000


def remap_keys(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace ``column`` by the mapped value where ``mapping(old, new)`` has it;
    unknown values and nulls stay unchanged."""
    m = mapping.select(F.col("old").alias(column), F.col("new").alias("_new"))
    return (df.join(m, column, "left").withColumn(column, F.coalesce("_new", F.col(column)))
            .drop("_new").select(*df.columns))


def renumber_accounts(spark: SparkSession, root: str, offset: int = RENUMBER_OFFSET) -> DataFrame:
    """Renumber accounts (old + ``offset``) and cascade the new numbers into
    purchase orders and procedure calls; all three are written anew."""
    accounts = read_table(spark, root, "accounts")
    mapping = accounts.select(F.col("customer_number").alias("old")).distinct().withColumn(
        "new", F.col("old") + F.lit(offset))
    store(accounts.withColumn("customer_number", F.col("customer_number") + F.lit(offset)), "accounts_renumbered")
    store(remap_keys(read_table(spark, root, "procedure_calls"), "customer_number", mapping),
          "procedure_calls_renumbered")
    orders = read_table(spark, root, "purchase_orders")
    remapped = remap_keys(orders.withColumn("old_customer_number", F.col("customer_number")),
                          "customer_number", mapping)
    stored = store_and_read(remapped, "purchase_orders_renumbered")
    return stored.select("order_number", "old_customer_number", "customer_number")


RENUMBER_ACCOUNTS_SQL = """
SELECT o.order_number, o.customer_number AS old_customer_number,
       CASE WHEN a.customer_number IS NULL THEN o.customer_number ELSE o.customer_number + 1000000000000000 END
       AS customer_number
FROM purchase_orders o LEFT JOIN accounts a ON a.customer_number = o.customer_number
"""


# --- reporting chain -----------------------------------------------------------------------

def _pass_up(staff: DataFrame, links: DataFrame) -> tuple[DataFrame | None, DataFrame | None]:
    """Pass sizes and sales up the ``links``, one level a round, with one row per employee
    and round.  Returns the totals, or else the employees on reporting cycles.

    Each round reaches fewer employees than the last.  Once it reaches as many, only
    cycles are left, on which totals would go round for ever."""
    rounds = [written(staff.select("employee_number", F.lit(1).cast("long").alias("size"),
                                   F.col("direct_sales").cast("decimal(38,2)").alias("sales")), "reporting")]
    reached = rounds[0].count()
    sums = [F.sum("size").alias("size"), F.sum("sales").cast("decimal(38,2)").alias("sales")]
    while reached:
        above = rounds[-1].join(links, "employee_number").groupBy(F.col("reports_to").alias("employee_number")).agg(*sums)
        rounds.append(written(above, "reporting"))
        before, reached = reached, rounds[-1].count()
        if reached == before:
            return None, rounds[-1].select("employee_number")
    return reduce(DataFrame.unionByName, rounds).groupBy("employee_number").agg(*sums), None


def _cycles(links: DataFrame, members: DataFrame) -> DataFrame:
    """Each employee on a reporting cycle with the lowest number on it (``cycle``), found
    by steps that double in length."""
    steps = written(links.join(members, "employee_number", "left_semi").select(
        "employee_number", F.col("reports_to").alias("to"), F.col("employee_number").alias("cycle")), "cycles")
    for _ in range(steps.count().bit_length()):
        onward = steps.select(F.col("employee_number").alias("to"), F.col("to").alias("_next"), F.col("cycle").alias("_low"))
        steps = written(steps.join(onward, "to").select(
            "employee_number", F.col("_next").alias("to"), F.least("cycle", "_low").alias("cycle")), "cycles")
    return steps.select("employee_number", "cycle")


def subtree_totals(staff: DataFrame) -> DataFrame:
    """``size`` and ``sales`` of everyone's reporting subtree, themselves included, from
    ``employee_number``, ``reports_to`` and ``direct_sales``.

    A ``reports_to`` naming no employee counts as none.  Everyone on a reporting cycle has
    the same subtree: the cycle and all who report to it."""
    links = written(staff.select("employee_number", "reports_to").join(
        staff.select(F.col("employee_number").alias("reports_to")), "reports_to", "left_semi"), "reporting-links")
    totals, looped = _pass_up(staff, links)
    if totals is not None:
        return totals
    totals, _ = _pass_up(staff, links.join(looped, "employee_number", "left_anti"))
    marked = written(totals.join(_cycles(links, looped), "employee_number", "left"), "reporting-totals")
    whole = marked.filter("cycle IS NOT NULL").groupBy("cycle").agg(
        F.sum("size").alias("_size"), F.sum("sales").alias("_sales"))
    return marked.join(whole, "cycle", "left").select(
        "employee_number", F.coalesce("_size", "size").alias("size"), F.coalesce("_sales", "sales").alias("sales"))


def management_chain_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per employee, the order value sold by their whole reporting subtree."""
    from tallyspark.session import checkpoint_root
    checkpoint_root(spark)
    employees = read_table(spark, root, "employees").select("employee_number", "reports_to")
    orders = read_table(spark, root, "purchase_orders").select("order_number", "customer_number")
    per_account = (order_values(_lines(spark, root)).join(orders, "order_number")
                   .groupBy("customer_number").agg(F.sum("value").alias("v")))
    reps = read_table(spark, root, "accounts").select(
        "customer_number", F.col("sales_rep_employee_number").alias("employee_number"))
    direct = (per_account.join(reps, "customer_number").groupBy("employee_number")
              .agg(F.sum("v").alias("direct_sales")))
    staff = (employees.join(direct, "employee_number", "left")
             .withColumn("direct_sales", F.coalesce("direct_sales", F.lit(0)).cast("decimal(22,2)")))
    staff = written(staff, "direct-sales")
    return subtree_totals(staff).join(staff, "employee_number").select(
        "employee_number", F.col("size").alias("chain_size"), "direct_sales",
        F.col("sales").cast("decimal(22,2)").alias("chain_sales"))


MANAGEMENT_CHAIN_SALES_SQL = """
WITH RECURSIVE t(top, member) AS (
  SELECT employee_number, employee_number FROM employees
  UNION
  SELECT t.top, e.employee_number FROM t JOIN employees e ON e.reports_to = t.member),
v AS (SELECT o.customer_number, SUM(d.quantity_ordered * d.price_each) AS v
      FROM (SELECT DISTINCT * FROM orderdetails) d JOIN purchase_orders o ON o.order_number = d.order_number
      GROUP BY o.customer_number),
ds AS (SELECT e.employee_number, CAST(coalesce(SUM(v.v), 0) AS DECIMAL(22,2)) AS direct_sales
       FROM employees e LEFT JOIN accounts a ON a.sales_rep_employee_number = e.employee_number
       LEFT JOIN v ON v.customer_number = a.customer_number GROUP BY e.employee_number)
SELECT t.top AS employee_number, COUNT(*) AS chain_size,
       CAST(MAX(CASE WHEN ds.employee_number = t.top THEN ds.direct_sales END) AS DECIMAL(22,2)) AS direct_sales,
       CAST(SUM(ds.direct_sales) AS DECIMAL(22,2)) AS chain_sales
FROM t JOIN ds ON ds.employee_number = t.member GROUP BY t.top
"""
