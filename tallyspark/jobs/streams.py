"""Streaming jobs bound to the tables: each streams one table's files from
``root`` as inserts, drains everything available (``availableNow``) with a
checkpoint, and returns the sink's rows.  Pass ``base`` to resume a previous
run; a new folder is used otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import new_work_dir
from tallyspark.streaming import reactions as r
from tallyspark.streaming.runner import append_to_files, current_table, insert_stream, keep_current, table_stream
from tallyspark.tables import read_table


def _inserts(spark, root, table, source=None):
    return insert_stream(spark, source, table) if source else table_stream(spark, root, table)


def notify_host_on_booking(spark: SparkSession, root: str, base: str | None = None,
                           source: str | None = None) -> DataFrame:
    """Send the listing owner one message for every new booking."""
    base = base or new_work_dir(spark, "booking_messages")
    stream = _inserts(spark, root, "bookings", source)
    return append_to_files(r.booking_messages(stream, read_table(spark, root, "listings")),
                           f"{base}/messages", f"{base}/checkpoint")


NOTIFY_HOST_ON_BOOKING_SQL = """
SELECT b.booking_id, b.user_id AS sender_id, l.owner_id AS receiver_id, b.property_id, 'Hola Mundo!' AS content,
       b.created_at AS sent_at
FROM (SELECT DISTINCT * FROM bookings) b JOIN listings l ON l.property_id = b.property_id
"""


def alert_host_on_low_rating(spark: SparkSession, root: str, base: str | None = None,
                             source: str | None = None) -> DataFrame:
    """Forward a review's comment to the listing owner when rated 2 or less."""
    base = base or new_work_dir(spark, "low_rating_alerts")
    stream = _inserts(spark, root, "reviews", source)
    return append_to_files(r.low_rating_alerts(stream, read_table(spark, root, "listings")),
                           f"{base}/messages", f"{base}/checkpoint")


ALERT_HOST_ON_LOW_RATING_SQL = """
SELECT v.review_id, v.user_id AS sender_id, l.owner_id AS receiver_id, v.property_id, v.comment AS content,
       v.created_at AS sent_at
FROM (SELECT DISTINCT * FROM reviews) v JOIN listings l ON l.property_id = v.property_id
WHERE v.rating BETWEEN 1 AND 2 AND v.comment IS NOT NULL
"""


def restock_on_order_line(spark: SparkSession, root: str, base: str | None = None,
                          source: str | None = None) -> DataFrame:
    """Request ten more units whenever an order line would leave its product's
    stock under ten."""
    base = base or new_work_dir(spark, "refills")
    stream = _inserts(spark, root, "orderdetails", source)
    return append_to_files(r.refill_requests(stream, read_table(spark, root, "products")),
                           f"{base}/refills", f"{base}/checkpoint")


def decrement_stock_on_order_line(spark: SparkSession, root: str, base: str | None = None,
                                  source: str | None = None) -> DataFrame:
    """Lower each product's stock by the quantity of every new order line.

    Running totals per product live in the state store.  Each micro-batch writes
    the buckets of the stock table that hold its products anew below ``<base>/stock``: the
    products table minus the totals, so a retried batch is never subtracted twice."""
    base = base or new_work_dir(spark, "stock")
    stream = _inserts(spark, root, "orderdetails", source)
    products = read_table(spark, root, "products")
    keep_current(r.stock_usage(stream), f"{base}/stock", f"{base}/checkpoint", ["product_code"],
                 finish=lambda usage: r.current_stock(products, usage))
    return current_table(spark, f"{base}/stock").drop("used")


DECREMENT_STOCK_ON_ORDER_LINE_SQL = """
SELECT p.product_code, CAST(p.quantity_in_stock - coalesce(SUM(d.quantity_ordered), 0) AS BIGINT) AS quantity_in_stock,
       COUNT(d.product_code) AS lines
FROM products p LEFT JOIN (SELECT DISTINCT * FROM orderdetails) d ON d.product_code = p.product_code
GROUP BY p.product_code, p.quantity_in_stock
"""


def ingest_bookings_stream(spark: SparkSession, root: str, base: str | None = None,
                           source: str | None = None) -> DataFrame:
    """Keep one row per booking id (the first copy to arrive) in a table."""
    base = base or new_work_dir(spark, "bookings_ingest")
    stream = _inserts(spark, root, "bookings", source)
    return append_to_files(r.first_copies(stream), f"{base}/bookings", f"{base}/checkpoint")


INGEST_BOOKINGS_STREAM_SQL = "SELECT DISTINCT * FROM bookings"


def stream_daily_payment_totals(spark: SparkSession, root: str, base: str | None = None,
                                source: str | None = None) -> DataFrame:
    """Per-day totals of completed payments, updated after each batch."""
    base = base or new_work_dir(spark, "daily_payments")
    stream = _inserts(spark, root, "payments", source)
    keep_current(r.daily_payment_totals(stream), f"{base}/totals", f"{base}/checkpoint", ["day"])
    return current_table(spark, f"{base}/totals")


STREAM_DAILY_PAYMENT_TOTALS_SQL = """
SELECT CAST(payment_date AS DATE) AS day, COUNT(*) AS payments, CAST(SUM(amount) AS DECIMAL(22,2)) AS amount
FROM (SELECT DISTINCT * FROM payments) WHERE lower(trim(status)) = 'completed' AND payment_date IS NOT NULL
GROUP BY 1
"""


def stream_listing_rating_summary(spark: SparkSession, root: str, base: str | None = None,
                                  source: str | None = None) -> DataFrame:
    """Per listing, review count, valid ratings and their mean, kept current as
    reviews stream in."""
    base = base or new_work_dir(spark, "rating_summary")
    stream = _inserts(spark, root, "reviews", source)
    keep_current(r.listing_rating_summary(stream), f"{base}/summary", f"{base}/checkpoint", ["property_id"])
    return current_table(spark, f"{base}/summary")


STREAM_LISTING_RATING_SUMMARY_SQL = """
SELECT property_id, COUNT(*) AS reviews, COUNT(CASE WHEN rating BETWEEN 1 AND 5 THEN 1 END) AS rated,
       AVG(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS mean_rating
FROM (SELECT DISTINCT * FROM reviews) GROUP BY property_id
"""
