"""Reactions to inserted rows (the row-level insert triggers of an operational
database) written as stream transformations.  Each works on a streaming or a
batch DataFrame of inserts; static tables are joined stream-static."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import utc_date
from tallyspark.functions.logic import norm_status

#: Text of the message sent to a host for each new booking.
BOOKING_MESSAGE = "Hola Mundo!"

#: Refill rule: request ``REFILL_QUANTITY`` units when a line would leave the
#: stock under ``REFILL_FLOOR``.
REFILL_FLOOR = 10
REFILL_QUANTITY = 10


def booking_messages(bookings: DataFrame, listings: DataFrame) -> DataFrame:
    """One message to the listing owner per distinct new booking."""
    owners = listings.select("property_id", F.col("owner_id").alias("receiver_id"))
    fresh = bookings.dropDuplicates(["booking_id"])
    return fresh.join(owners, "property_id").select(
        "booking_id", F.col("user_id").alias("sender_id"), "receiver_id", "property_id",
        F.lit(BOOKING_MESSAGE).alias("content"), F.col("created_at").alias("sent_at"))


def low_rating_alerts(reviews: DataFrame, listings: DataFrame, max_rating: int = 2) -> DataFrame:
    """Forward the comment of each distinct review rated 1..``max_rating`` to
    the listing owner."""
    owners = listings.select("property_id", F.col("owner_id").alias("receiver_id"))
    # copies of an insert are identical, so filtering first is exact and keeps
    # only alerting reviews in the de-duplication state
    low = (reviews.filter(F.col("rating").between(1, max_rating) & F.col("comment").isNotNull())
           .dropDuplicates(["review_id"]))
    return low.join(owners, "property_id").select(
        "review_id", F.col("user_id").alias("sender_id"), "receiver_id", "property_id",
        F.col("comment").alias("content"), F.col("created_at").alias("sent_at"))


def refill_requests(lines: DataFrame, products: DataFrame) -> DataFrame:
    """A refill of ``REFILL_QUANTITY`` for each distinct line that would leave its
    product under ``REFILL_FLOOR``; stock is never lowered, so every line is
    compared with the stored stock."""
    stock = products.select("product_code", "quantity_in_stock")
    low = (lines.join(stock, "product_code")
           .filter(F.col("quantity_in_stock") - F.col("quantity_ordered") < REFILL_FLOOR)
           .dropDuplicates(["order_number", "product_code", "quantity_ordered", "price_each",
                            "order_line_number"]))
    return (low
            .select("order_number", "product_code", "quantity_ordered", "order_line_number",
                    F.lit(REFILL_QUANTITY).alias("quantity"),
                    F.current_timestamp().alias("requested_at")))


def stock_usage(lines: DataFrame) -> DataFrame:
    """Running quantity and line count per product over distinct lines.  The
    state holds one running total per product."""
    return (lines.dropDuplicates().groupBy("product_code")
            .agg(F.sum("quantity_ordered").cast("long").alias("used"), F.count("*").alias("lines")))


def current_stock(products: DataFrame, usage: DataFrame) -> DataFrame:
    """Every product with its stock lowered by its usage (may go negative), and the usage."""
    return (products.select("product_code", "quantity_in_stock").join(usage, "product_code", "left")
            .select("product_code",
                    (F.col("quantity_in_stock") - F.coalesce("used", F.lit(0))).cast("long").alias("quantity_in_stock"),
                    F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("used", F.lit(0)).alias("used")))


def daily_payment_totals(payments: DataFrame) -> DataFrame:
    """Per UTC day, the number and sum of distinct completed payments."""
    done = (payments.filter((norm_status("status") == "completed") & F.col("payment_date").isNotNull())
            .dropDuplicates(["payment_id"]))
    return done.groupBy(utc_date("payment_date").alias("day")).agg(
        F.count("*").alias("payments"), F.sum("amount").cast("decimal(22,2)").alias("amount"))


def listing_rating_summary(reviews: DataFrame) -> DataFrame:
    """Per listing, distinct reviews, valid (1..5) ratings and their mean."""
    valid = F.when(F.col("rating").between(1, 5), F.col("rating"))
    return (reviews.dropDuplicates(["review_id"]).groupBy("property_id")
            .agg(F.count("*").alias("reviews"), F.count(valid).alias("rated"),
                 F.avg(valid).alias("mean_rating")))


def first_copies(bookings: DataFrame) -> DataFrame:
    """One row per booking id: the first copy to arrive."""
    return bookings.dropDuplicates(["booking_id"])
