import os
import shutil

import pyarrow.parquet as pq
import pytest

from tallyspark.jobs import streams as st
from tests.oracle import assert_same

CASES = [
    (st.notify_host_on_booking, st.NOTIFY_HOST_ON_BOOKING_SQL),
    (st.alert_host_on_low_rating, st.ALERT_HOST_ON_LOW_RATING_SQL),
    (st.decrement_stock_on_order_line, st.DECREMENT_STOCK_ON_ORDER_LINE_SQL),
    (st.ingest_bookings_stream, st.INGEST_BOOKINGS_STREAM_SQL),
    (st.stream_daily_payment_totals, st.STREAM_DAILY_PAYMENT_TOTALS_SQL),
    (st.stream_listing_rating_summary, st.STREAM_LISTING_RATING_SUMMARY_SQL),
]
TABLE = {
    "notify_host_on_booking": "bookings", "alert_host_on_low_rating": "reviews",
    "decrement_stock_on_order_line": "orderdetails", "ingest_bookings_stream": "bookings",
    "stream_daily_payment_totals": "payments", "stream_listing_rating_summary": "reviews",
}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_single_drain_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), sql, root)


def split_into_files(root, table, folder, parts=5):
    """Write the table as several files whose rows are in reverse stored order,
    so late rows and repeats land in different micro-batches."""
    data = pq.read_table(os.path.join(root, f"{table}.parquet"))
    data = data.take(list(range(data.num_rows - 1, -1, -1)))
    size = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_many_batches_and_restarts_match_sql(spark, root, tmp_path, job, sql):
    staged = tmp_path / "staged"
    arriving = tmp_path / "arriving"
    staged.mkdir()
    arriving.mkdir()
    files = split_into_files(root, TABLE[job.__name__], str(staged))
    base = str(tmp_path / "run")
    # files arrive in three rounds; each round is a restart of the same job
    for chunk in (files[:1], files[1:3], files[3:]):
        for f in chunk:
            shutil.copy(f, arriving / os.path.basename(f))
        result = job(spark, root, base=base, source=str(arriving))
    assert_same(result, sql, root)


def test_stock_table_is_current_after_every_batch(spark, root, tmp_path):
    from tests.oracle import duck
    arriving, staged, base = tmp_path / "arriving", tmp_path / "staged", tmp_path / "run"
    arriving.mkdir()
    staged.mkdir()
    for path in split_into_files(root, "orderdetails", str(staged), parts=3):
        shutil.copy(path, arriving / os.path.basename(path))
        table = st.decrement_stock_on_order_line(spark, root, base=str(base), source=str(arriving))
        want = duck(root).execute(f"""
            SELECT p.product_code, p.quantity_in_stock - coalesce(SUM(d.quantity_ordered), 0), COUNT(d.product_code)
            FROM products p LEFT JOIN (SELECT DISTINCT * FROM '{arriving}/*.parquet') d USING (product_code)
            GROUP BY p.product_code, p.quantity_in_stock""").fetchall()
        got = [tuple(r) for r in table.select("product_code", "quantity_in_stock", "lines").collect()]
        assert sorted(got) == sorted(want)
    # A start without new lines leaves the table as it is.
    again = st.decrement_stock_on_order_line(spark, root, base=str(base), source=str(arriving))
    assert sorted(tuple(r) for r in again.collect()) == sorted(want)


def test_restock_requests_each_low_line_once(spark, root, tmp_path):
    from tests.oracle import duck
    got = st.restock_on_order_line(spark, root, base=str(tmp_path / "r"))
    rows = sorted(tuple(r)[:5] for r in got.collect())
    want = sorted(duck(root).execute("""
        SELECT d.order_number, d.product_code, d.quantity_ordered, d.order_line_number, 10
        FROM (SELECT DISTINCT * FROM orderdetails) d JOIN products p ON p.product_code = d.product_code
        WHERE p.quantity_in_stock - d.quantity_ordered < 10""").fetchall())
    assert rows == want
    assert got.filter("requested_at IS NULL").count() == 0


def test_batches_write_only_the_buckets_they_change(spark, tmp_path):
    from pyspark.sql import functions as F
    from tallyspark.streaming.runner import current_table, keep_current
    arriving, out, progress = str(tmp_path / "in"), str(tmp_path / "out"), tmp_path / "progress"

    def drain(rows):
        spark.createDataFrame(rows, "k long, n long").coalesce(1).write.mode("append").parquet(arriving)
        stream = spark.readStream.schema("k long, n long").parquet(arriving).groupBy("k").agg(F.sum("n").alias("n"))
        keep_current(stream, out, str(progress), ["k"], buckets=8)
        return {r.k: r.n for r in current_table(spark, out).collect()}

    def written(version):
        return sorted(f for f in os.listdir(f"{out}/version={version:012d}") if f.startswith("bucket="))

    assert drain([]) == {}
    want = {k: 1 for k in range(100)}
    assert drain([(k, 1) for k in range(100)]) == want
    first = max(int(v[8:]) for v in os.listdir(out) if v.startswith("version="))
    assert len(written(first)) == 8
    want[7] = 6
    assert drain([(7, 5)]) == want
    second = max(int(v[8:]) for v in os.listdir(out) if v.startswith("version="))
    assert second > first and len(written(second)) == 1 and len(written(first)) == 8
    # a batch that was written but not committed runs again and adds nothing twice
    for name in (f"{second}", f".{second}.crc"):
        if (progress / "commits" / name).exists():
            (progress / "commits" / name).unlink()
    want[8] = 3
    assert drain([(8, 2)]) == want


def in_folders(root, folder, *tables):
    """The tables under ``root`` again, each as a folder of several files."""
    for table in tables:
        parts = folder / f"{table}.parquet"
        parts.mkdir()
        split_into_files(root, table, str(parts), parts=3)
    return str(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_tables_stored_as_folders_stream_whole(spark, root, tmp_path, job, sql):
    static = {"decrement_stock_on_order_line": "products"}.get(job.__name__, "listings")
    assert_same(job(spark, in_folders(root, tmp_path, TABLE[job.__name__], static)), sql, root)


def test_restock_reads_tables_stored_as_folders(spark, root, tmp_path):
    columns = ["order_number", "product_code", "quantity_ordered", "order_line_number", "quantity"]
    want = sorted(tuple(r) for r in st.restock_on_order_line(spark, root).select(columns).collect())
    got = st.restock_on_order_line(spark, in_folders(root, tmp_path, "orderdetails", "products"))
    assert want and sorted(tuple(r) for r in got.select(columns).collect()) == want


def test_table_without_rows_yet_gives_no_rows_and_a_missing_one_fails(spark, tmp_path):
    from pyspark.errors import AnalysisException
    (tmp_path / "bookings.parquet").mkdir()
    got = st.ingest_bookings_stream(spark, str(tmp_path))
    assert got.columns[0] == "booking_id" and got.count() == 0
    with pytest.raises(AnalysisException):
        st.stream_daily_payment_totals(spark, str(tmp_path))


def test_seen_ids_are_kept_on_disk_unless_the_session_says_otherwise(spark, root, tmp_path):
    provider = "spark.sql.streaming.stateStore.providerClass"
    named = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"

    def snapshots(name):
        st.ingest_bookings_stream(spark, root, base=str(tmp_path / name))
        return list((tmp_path / name / "checkpoint" / "state").rglob("[0-9]*.zip"))

    assert snapshots("disk")
    assert spark.conf.get(provider, None) is None
    spark.conf.set(provider, named)
    try:
        assert not snapshots("memory")
        assert spark.conf.get(provider) == named
    finally:
        spark.conf.unset(provider)
