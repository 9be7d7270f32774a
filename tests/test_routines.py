import bisect

import pandas as pd
import pytest

from tallyspark.jobs import routines as rt
from tests.oracle import assert_same


@pytest.mark.parametrize("job,sql", [
    (rt.process_payment_requests, rt.PROCESS_PAYMENT_REQUESTS_SQL),
    (rt.update_credit_limits, rt.UPDATE_CREDIT_LIMITS_SQL),
], ids=["process_payment_requests", "update_credit_limits"])
def test_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), sql, root)


def brute_force_admission(root):
    """Replay add-new-booking calls one at a time against every stored stay."""
    calls = pd.read_parquet(f"{root}/procedure_calls.parquet").drop_duplicates()
    calls = calls[calls.procedure == "add_new_booking"].sort_values(["called_at", "call_id"])
    book = pd.read_parquet(f"{root}/bookings.parquet").drop_duplicates()
    listings = set(pd.read_parquet(f"{root}/listings.parquet").property_id)
    users = set(pd.read_parquet(f"{root}/users.parquet").user_id)
    taken = {}
    for b in book.itertuples():
        if b.check_in < b.check_out:
            taken.setdefault(b.property_id, []).append((b.check_in, b.check_out))
    next_id = int(book.booking_id.max())
    out = {}
    for c in calls.itertuples():
        ok = c.property_id in listings and c.user_id in users
        ok = ok and not (pd.isna(c.check_in) or pd.isna(c.check_out))
        if ok and c.check_in < c.check_out:
            ok = not any(s < c.check_out and c.check_in < e for s, e in taken.get(c.property_id, []))
            if ok:
                taken.setdefault(c.property_id, []).append((c.check_in, c.check_out))
        if ok:
            next_id += 1
        out[int(c.call_id)] = (ok, next_id if ok else None)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_admission_matches_brute_force(spark, scale):
    from tests.conftest import data_root
    root = data_root(scale)
    got = {r.call_id: (r.admitted, r.booking_id) for r in rt.admit_booking_requests(spark, root).collect()}
    assert got == brute_force_admission(root)


def test_admission_chain_frees_later_request(spark):
    from tallyspark.operators.admission import admit_in_order
    import datetime as dt
    d = lambda n: dt.date(2024, 1, n)
    t = lambda n: dt.datetime(2024, 1, 1, 0, n)
    rows = [(1, t(1), 7, d(1), d(5)), (2, t(2), 7, d(4), d(8)), (3, t(3), 7, d(7), d(9)), (4, t(4), 7, d(9), d(10))]
    req = spark.createDataFrame(rows, "call_id long, called_at timestamp, property_id long, check_in date, check_out date")
    got = {r.call_id: r.admitted for r in admit_in_order(req).collect()}
    assert got == {1: True, 2: False, 3: True, 4: True}


def test_payment_first_valid_request_wins(spark):
    import datetime as dt
    calls = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), 10, 5, "9.99", "card"), (2, dt.datetime(2024, 1, 2), 10, 5, "9.99", "card"),
         (3, dt.datetime(2024, 1, 3), 11, 6, "1.00", "card"), (4, dt.datetime(2023, 1, 1), 10, 99, "2.00", "card")],
        "call_id long, called_at timestamp, booking_id long, user_id long, amount string, payment_method string")
    bookings = spark.createDataFrame([(10, 5, "Confirmed "), (11, 6, "pending")],
                                     "booking_id long, user_id long, status string")
    got = {r.call_id: r.accepted for r in rt.settle_payments(calls, bookings).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}


def test_replay_resumes(spark, root, tmp_path):
    base = str(tmp_path / "replay")
    first = sorted(rt.replay_procedure_calls(spark, root, base=base).collect())
    again = sorted(rt.replay_procedure_calls(spark, root, base=base).collect())
    assert first == again
    assert {r.procedure for r in first} == {"add_new_booking", "process_payment", "update_credit"}


def test_admission_state_crosses_arrow_batches(spark):
    """Many small batches and two partitions: islands span batch boundaries and
    the scan must carry its state across them."""
    import datetime as dt
    import random
    from tallyspark.operators.admission import admit_in_order

    rng = random.Random(7)
    base, rows = dt.date(2024, 1, 1), []
    for call in range(1, 1501):
        s = rng.randrange(0, 300)
        # made-up requests for three listings, one of them hot
        rows.append((call, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rng.randrange(5000)),
                     rng.choice([1, 1, 1, 1, 2, 3]), base + dt.timedelta(s),
                     base + dt.timedelta(s + rng.randrange(1, 15))))
    want, taken = {}, {}
    for call, at, key, s, e in sorted(rows, key=lambda r: (r[1], r[0])):
        ok = not any(a < e and s < b for a, b in taken.get(key, []))
        if ok:
            taken.setdefault(key, []).append((s, e))
        want[call] = ok
    req = spark.createDataFrame(rows, "call_id long, called_at timestamp, property_id long, "
                                      "check_in date, check_out date")
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        got = {r.call_id: r.admitted for r in admit_in_order(req, partitions=2).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    assert got == want


def test_replay_finishes_a_stage_stopped_after_its_decisions(spark, root, tmp_path):
    full, cut = str(tmp_path / "full"), str(tmp_path / "cut")
    want = sorted(rt.replay_procedure_calls(spark, root, base=full).collect())
    # Only the decisions of one stage were written before the stop; another stage was complete.
    spark.read.parquet(f"{full}/process_payment/decisions").write.parquet(f"{cut}/process_payment/decisions")
    for part in ("decisions", "accounts", "done"):
        spark.read.parquet(f"{full}/update_credit/{part}").write.parquet(f"{cut}/update_credit/{part}")
    assert sorted(rt.replay_procedure_calls(spark, root, base=cut).collect()) == want
    for table in ("bookings", "process_payment/payments_added", "update_credit/accounts"):
        a, b = (spark.read.parquet(f"{base}/{table}") for base in (full, cut))
        assert a.count() == b.count() and a.exceptAll(b).isEmpty()
    statuses = {r.status for r in spark.read.parquet(f"{full}/bookings").select("status").distinct().collect()}
    assert {"paid", "Reserved"} <= statuses


def test_repeated_stays_are_admitted_once(spark):
    import datetime as dt
    import random
    rng, day, rows = random.Random(3), dt.date(2024, 1, 1), []
    for call in range(1, 801):
        s = rng.randrange(12)
        # made-up requests for one busy listing, many for the same dates
        rows.append((call, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rng.randrange(300)), 1, 7,
                     day + dt.timedelta(s), day + dt.timedelta(s + rng.randrange(4))))
    want, taken = {}, []
    for call, _, _, _, s, e in sorted(rows, key=lambda r: (r[1], r[0])):
        want[call] = s >= e or not any(a < e and s < b for a, b in taken)
        if want[call] and s < e:
            taken.append((s, e))
    calls = spark.createDataFrame(rows, "call_id long, called_at timestamp, property_id long, user_id long, check_in date, check_out date")
    none = spark.createDataFrame([], "booking_id long, property_id long, check_in date, check_out date, status string")
    one = spark.createDataFrame([(1, 7)], "property_id long, user_id long")
    got = rt.admit_bookings(calls, none, one, one).collect()
    assert {r.call_id: r.admitted for r in got} == want


def test_only_new_rows_are_appended(spark, root, tmp_path):
    from tallyspark.tables import read_table
    for _ in range(2):  # a second run does not repeat them
        stays = rt.admit_booking_requests(spark, root, str(tmp_path)).filter("admitted").collect()
        paid = rt.process_payment_requests(spark, root, str(tmp_path)).filter("accepted").collect()
    bookings, payments = read_table(spark, root, "bookings"), read_table(spark, root, "payments")
    added = spark.read.parquet(f"{tmp_path}/bookings_added")
    assert {r.booking_id: (r.property_id, r.check_in) for r in added.collect()} == {r.booking_id: (r.property_id, r.check_in) for r in stays}
    assert bookings.unionByName(added).count() == bookings.count() + len(stays)
    more, top = spark.read.parquet(f"{tmp_path}/payments_added"), payments.selectExpr("max(payment_id)").first()[0]
    assert sorted(r.payment_id for r in more.collect()) == [top + k for k in range(1, len(paid) + 1)]
    assert sorted((r.booking_id, r.amount) for r in more.collect()) == sorted((r.booking_id, r.amount) for r in paid)
    assert more.schema == payments.schema
