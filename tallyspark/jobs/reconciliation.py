"""Two sides that should agree: payments with bookings, and stock with open orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.logic import first_match, norm_status
from tallyspark.operators.ordering import total_before
from tallyspark.tables import distinct_rows, read_table


def reconcile(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """What each booking costs, what completed payments paid for it, and whether that agrees.  Covers all
    bookings and all bookings that were paid for.  Payments are summed up before they meet the bookings."""
    counted = distinct_rows(payments.filter(norm_status("status") == "completed"), "payments")
    paid = counted.groupBy("booking_id").agg(F.sum("amount").cast("decimal(20,2)").alias("_paid"))
    known = distinct_rows(bookings, "bookings").select(
        "booking_id", "total_price", F.coalesce(norm_status("status") == "paid", F.lit(False)).alias("_marked"))
    state = first_match([
        (F.col("_marked").isNull(), "unknown_booking"), (F.col("_paid").isNull(), "unpaid"),
        (F.col("_paid") < F.col("total_price"), "partial"), (F.col("_paid") == F.col("total_price"), "settled")], "overpaid")
    return known.join(paid, "booking_id", "full").select(
        "booking_id", "total_price", F.coalesce("_paid", F.lit(0).cast("decimal(20,2)")).alias("paid"),
        F.coalesce("_marked", F.lit(False)).alias("marked_paid"), state.alias("state"))


def reconcile_booking_payments(spark: SparkSession, root: str) -> DataFrame:
    """Every booking with its price, what was paid, and its state."""
    bookings = read_table(spark, root, "bookings").select("booking_id", "total_price", "status")
    payments = read_table(spark, root, "payments").select("payment_id", "booking_id", "amount", "status")
    return reconcile(bookings, payments)


RECONCILE_BOOKING_PAYMENTS_SQL = """
WITH p AS (SELECT booking_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payments)
           WHERE lower(trim(status)) = 'completed' GROUP BY booking_id),
b AS (SELECT DISTINCT booking_id, total_price, status FROM bookings)
SELECT coalesce(b.booking_id, p.booking_id) AS booking_id, total_price, CAST(coalesce(paid, 0) AS DECIMAL(20,2)) AS paid,
       coalesce(lower(trim(status)) = 'paid', false) AS marked_paid,
       CASE WHEN b.booking_id IS NULL THEN 'unknown_booking' WHEN paid IS NULL THEN 'unpaid' WHEN paid < total_price THEN 'partial'
            WHEN paid = total_price THEN 'settled' ELSE 'overpaid' END AS state
FROM b FULL JOIN p ON b.booking_id = p.booking_id
"""


def allocate(products: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Hand out each product's stock to ``orders`` by date and number.  An order gets what it wants of a product, or
    what is left.  Repeated lines count once, and orders that want nothing of a product get no row."""
    wanted = lines.distinct().groupBy("order_number", "product_code").agg(F.sum("quantity_ordered").alias("wanted"))
    wanted = wanted.filter(F.col("wanted") > 0).join(orders.select("order_number", "order_date"), "order_number")
    stocked = wanted.join(products.select("product_code", "quantity_in_stock"), "product_code")
    left = F.greatest(F.col("quantity_in_stock").cast("long") - F.col("taken"), F.lit(0))
    return total_before(stocked, "product_code", "order_date", "order_number", "wanted", "taken").select(
        "order_number", "product_code", "wanted", F.least("wanted", left).alias("allocated"))


def allocate_stock_to_open_orders(spark: SparkSession, root: str) -> DataFrame:
    """What every open order gets of the stock on hand, oldest order first."""
    orders = read_table(spark, root, "purchase_orders").filter(F.col("status").isin("In Process", "On Hold"))
    return allocate(read_table(spark, root, "products"), orders, read_table(spark, root, "orderdetails"))


ALLOCATE_STOCK_TO_OPEN_ORDERS_SQL = """
WITH w AS (
  SELECT order_number, order_date, product_code, quantity_in_stock AS stock, CAST(sum(quantity_ordered) AS BIGINT) AS wanted
  FROM (SELECT DISTINCT * FROM orderdetails) JOIN purchase_orders USING (order_number) JOIN products USING (product_code)
  WHERE status IN ('In Process', 'On Hold') GROUP BY ALL HAVING sum(quantity_ordered) > 0),
r AS (SELECT *, sum(wanted) OVER (PARTITION BY product_code ORDER BY order_date, order_number) AS upto FROM w)
SELECT order_number, product_code, wanted, CAST(greatest(0, least(wanted, greatest(stock, 0) - (upto - wanted))) AS BIGINT) AS allocated
FROM r
"""
