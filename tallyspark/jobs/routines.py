"""Stored procedures run as batch jobs over the procedure log.

A procedure's arguments are columns of the log, so one job handles every call:
``add_new_booking`` (admit a stay when its dates are free), ``process_payment``
(pay a confirmed booking of that user) and ``update_credit`` (set an account's
credit limit).  Calls are taken in order of ``called_at``, then ``call_id``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.logic import norm_status
from tallyspark.jobs._store import store, store_and_read
from tallyspark.operators.admission import admit_in_order
from tallyspark.operators.intervals import clashes_with_stored
from tallyspark.operators.ordering import global_position
from tallyspark.session import checkpoint_root, new_work_dir
from tallyspark.tables import distinct_rows, read_table

def call_order() -> list:
    """Columns giving the order in which calls were made."""
    return [F.col("called_at"), F.col("call_id")]

#: Price and status given to every admitted stay.
RESERVED_PRICE = "15000.00"
RESERVED_STATUS = "Reserved"


def calls_of(spark: SparkSession, root: str, procedure: str) -> DataFrame:
    calls = distinct_rows(read_table(spark, root, "procedure_calls"), "procedure_calls")
    return calls.filter(F.col("procedure") == procedure)


def admit_bookings(calls: DataFrame, bookings: DataFrame, listings: DataFrame,
                   users: DataFrame) -> DataFrame:
    """Decide every add-new-booking call: ``admitted`` and the new ``booking_id``
    (largest stored id plus the rank among admitted calls).  A call without
    both dates cannot be booked and is refused."""
    calls = calls.select("call_id", "called_at", "property_id", "user_id", "check_in", "check_out")
    known = (calls.join(listings.select("property_id").distinct(), "property_id", "left_semi")
             .join(users.select("user_id").distinct(), "user_id", "left_semi"))
    checked = clashes_with_stored(known, bookings.select("property_id", "check_in", "check_out"),
                                  "property_id", "check_in", "check_out")
    free = checked.filter(F.col("clashes") == 0)
    empty = free.filter(~(F.col("check_in") < F.col("check_out"))).select(
        "call_id", F.lit(True).alias("admitted"))
    # Of equal stays only the first can be admitted, so the scan of a busy listing holds one
    # request for each pair of dates at most.
    first = free.filter(F.col("check_in") < F.col("check_out")).groupBy(
        "property_id", "check_in", "check_out").agg(F.min(F.struct(*call_order())).alias("_first"))
    scanned = admit_in_order(first.select("_first.*", "property_id", "check_in", "check_out"))
    decided = empty.unionByName(scanned).filter("admitted")
    admitted = calls.join(decided, "call_id", "left_semi").select("call_id", "called_at")
    numbered = global_position(admitted, call_order(), "rank")
    top = bookings.agg(F.max("booking_id")).first()[0] or 0
    ids = numbered.select("call_id", (F.lit(top) + F.col("rank")).alias("booking_id"))
    return (calls.join(ids, "call_id", "left")
            .select("call_id", "property_id", "user_id", "check_in", "check_out",
                    F.col("booking_id").isNotNull().alias("admitted"), "booking_id"))


def reserved_bookings(decided: DataFrame, calls: DataFrame) -> DataFrame:
    """The admitted stays as rows of the bookings table."""
    return (decided.filter("admitted").join(calls.select("call_id", "called_at"), "call_id")
            .select("booking_id", "property_id", "user_id", "check_in", "check_out",
                    F.lit(RESERVED_PRICE).cast("decimal(10,2)").alias("total_price"),
                    F.lit(RESERVED_STATUS).alias("status"), F.col("called_at").alias("created_at")))


def with_paid_status(bookings: DataFrame, decided: DataFrame) -> DataFrame:
    """Bookings, those of accepted payment calls with status paid."""
    paid = decided.filter("accepted").select("booking_id", F.lit(True).alias("_paid")).distinct()
    return (bookings.join(paid, "booking_id", "left")
            .withColumn("status", F.when(F.col("_paid"), F.lit("paid")).otherwise(F.col("status")))
            .select(*bookings.columns))


def admit_booking_requests(spark: SparkSession, root: str, base: str | None = None,
                           write_bookings: bool = True) -> DataFrame:
    """Run every add-new-booking call in order; admitted stays (status Reserved, price 15000.00) are
    written as rows to append to the bookings, unless the caller writes them.

    ``<base>/bookings_added`` holds the new rows alone, so the work grows with the calls and not with the stored
    bookings; the stored folder and this one read together are the table.  A second run with the same ``base``
    replaces the rows instead of repeating them."""
    checkpoint_root(spark)
    base = base or new_work_dir(spark, "admit_bookings")
    bookings = distinct_rows(read_table(spark, root, "bookings"), "bookings")
    decided = admit_bookings(calls_of(spark, root, "add_new_booking"), bookings,
                             read_table(spark, root, "listings"), read_table(spark, root, "users"))
    decided = spark.read.parquet(store(decided, "decisions", path=f"{base}/decisions"))
    if write_bookings:
        new_rows = reserved_bookings(decided, calls_of(spark, root, "add_new_booking"))
        store(new_rows, "bookings_added", path=f"{base}/bookings_added")
    return decided


def settle_payments(calls: DataFrame, bookings: DataFrame) -> DataFrame:
    """Decide every process-payment call.  Only a payment changes a booking's
    status (to paid), so for each confirmed booking the first call by its own
    user is accepted and every other call is refused."""
    calls = calls.select("call_id", "called_at", "booking_id", "user_id",
                         F.col("amount").cast("decimal(10,2)").alias("amount"), "payment_method")
    payable = (bookings.filter(norm_status("status") == "confirmed")
               .select("booking_id", F.col("user_id").alias("_owner")).distinct())
    eligible = calls.join(payable, "booking_id").filter(F.col("user_id") == F.col("_owner"))
    first = eligible.groupBy("booking_id").agg(
        F.min_by("call_id", F.struct(*call_order())).alias("call_id")).select(
        "call_id", F.lit(True).alias("accepted"))
    return (calls.join(first, "call_id", "left")
            .withColumn("accepted", F.coalesce("accepted", F.lit(False))))


def process_payment_requests(spark: SparkSession, root: str, base: str | None = None,
                             write_bookings: bool = True) -> DataFrame:
    """Run every process-payment call in order; ``<base>/payments_added`` gets one row to append to the payments for
    each accepted call, and the bookings are written with theirs as paid unless the caller writes them."""
    checkpoint_root(spark)
    base = base or new_work_dir(spark, "process_payments")
    bookings = read_table(spark, root, "bookings")
    decided = settle_payments(calls_of(spark, root, "process_payment"), bookings)
    decided = spark.read.parquet(store(decided, "decisions", path=f"{base}/decisions"))
    accepted = decided.filter("accepted")
    numbered = global_position(accepted.select("call_id", "called_at"), call_order(), "rank")
    payments = read_table(spark, root, "payments")
    top = payments.agg(F.max("payment_id")).first()[0] or 0
    new_payments = (accepted.join(numbered.select("call_id", "rank"), "call_id")
                    .select((F.lit(top) + F.col("rank")).alias("payment_id"), "booking_id",
                            "user_id", "amount", "payment_method", F.col("called_at").alias("payment_date"),
                            F.lit("confirmed").alias("status")))
    store(new_payments.select(payments.columns), "payments_added", path=f"{base}/payments_added")
    if write_bookings:
        store(with_paid_status(bookings, decided), "bookings", path=f"{base}/bookings")
    return decided.select("call_id", "booking_id", "user_id", "amount", "accepted")


PROCESS_PAYMENT_REQUESTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM procedure_calls WHERE procedure = 'process_payment'),
b AS (SELECT DISTINCT booking_id, user_id FROM bookings WHERE lower(trim(status)) = 'confirmed'),
f AS (SELECT arg_min(c.call_id, (c.called_at, c.call_id)) AS call_id FROM c JOIN b
      ON b.booking_id = c.booking_id AND b.user_id = c.user_id GROUP BY c.booking_id)
SELECT call_id, booking_id, user_id, CAST(amount AS DECIMAL(10,2)) AS amount, call_id IN (SELECT call_id FROM f) AS accepted
FROM c
"""


def apply_credit_updates(accounts: DataFrame, calls: DataFrame) -> DataFrame:
    """Accounts with the latest update-credit call per account applied (a null
    limit may be set); ``updated`` marks accounts named by a call."""
    latest = calls.groupBy("customer_number").agg(
        F.max_by("credit_limit", F.struct(*call_order())).alias("_limit"), F.lit(True).alias("updated"))
    return (accounts.join(latest, "customer_number", "left")
            .withColumn("updated", F.coalesce("updated", F.lit(False)))
            .withColumn("credit_limit", F.when(F.col("updated"), F.col("_limit"))
                        .otherwise(F.col("credit_limit")).cast("decimal(10,2)"))
            .drop("_limit"))


def update_credit_limits(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Apply every update-credit call (the latest per account wins); accounts are
    written as a new table version."""
    checkpoint_root(spark)
    base = base or new_work_dir(spark, "update_credit")
    updated = apply_credit_updates(read_table(spark, root, "accounts"),
                                   calls_of(spark, root, "update_credit"))
    stored = spark.read.parquet(store(updated, "accounts", path=f"{base}/accounts"))
    decided = stored.select("customer_number", "credit_limit", "updated")
    store(calls_of(spark, root, "update_credit").join(
        stored.select("customer_number", F.lit(True).alias("accepted")), "customer_number", "left")
        .select("call_id", F.coalesce("accepted", F.lit(False)).alias("accepted")),
        "decisions", path=f"{base}/decisions")
    return decided


UPDATE_CREDIT_LIMITS_SQL = """
WITH c AS (SELECT DISTINCT * FROM procedure_calls WHERE procedure = 'update_credit'),
r AS (SELECT customer_number, credit_limit, row_number() OVER (PARTITION BY customer_number
      ORDER BY called_at DESC, call_id DESC) AS rn FROM c)
SELECT a.customer_number, CASE WHEN r.customer_number IS NULL THEN a.credit_limit ELSE r.credit_limit END
       AS credit_limit, r.customer_number IS NOT NULL AS updated
FROM accounts a LEFT JOIN (SELECT * FROM r WHERE rn = 1) r ON r.customer_number = a.customer_number
"""


def _done(spark: SparkSession, path: str) -> bool:
    """Whether the stage that writes below ``path`` has written its last output."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + "/done/_SUCCESS")
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(fs_path))


def replay_procedure_calls(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Replay the whole procedure log against bookings, payments and accounts.

    The three procedures touch disjoint state (admission reads dates, which a
    payment never changes; credit updates touch accounts only), so each runs as
    one stage writing below ``base``, and the stages still to run are submitted
    together from separate threads, letting the scheduler share the executors
    between them.  A stage is marked as done after its last output and not run again,
    so calling the job again with the same ``base`` resumes after a stop.

    The end state is ``<base>/bookings`` with the new reservations and the paid statuses,
    ``<base>/update_credit/accounts``, and ``<base>/process_payment/payments_added`` with the rows to append to the payments.
    Returns one row per distinct call: call_id, procedure, accepted."""
    from concurrent.futures import ThreadPoolExecutor
    checkpoint_root(spark)
    base = base or new_work_dir(spark, "replay")
    stages = [("add_new_booking", partial(admit_booking_requests, write_bookings=False), "admitted"),
              ("process_payment", partial(process_payment_requests, write_bookings=False), "accepted"),
              ("update_credit", update_credit_limits, "accepted")]
    pending = [(job, f"{base}/{procedure}") for procedure, job, _ in stages
               if not _done(spark, f"{base}/{procedure}")]

    def run(job, target: str) -> None:
        job(spark, root, target)
        store(spark.range(1), "done", path=f"{target}/done")

    if pending:
        with ThreadPoolExecutor(max_workers=len(pending)) as pool:
            for future in [pool.submit(run, job, target) for job, target in pending]:
                future.result()
    if not _done(spark, f"{base}/bookings_state"):
        new_rows = reserved_bookings(spark.read.parquet(f"{base}/add_new_booking/decisions"),
                                     calls_of(spark, root, "add_new_booking"))
        bookings = distinct_rows(read_table(spark, root, "bookings"), "bookings").unionByName(new_rows)
        store(with_paid_status(bookings, spark.read.parquet(f"{base}/process_payment/decisions")),
              "bookings", path=f"{base}/bookings")
        store(spark.range(1), "done", path=f"{base}/bookings_state/done")
    parts = [spark.read.parquet(f"{base}/{procedure}/decisions").select(
        "call_id", F.lit(procedure).alias("procedure"), F.col(flag).alias("accepted"))
        for procedure, _, flag in stages]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
