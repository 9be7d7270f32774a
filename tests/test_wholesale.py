import pytest

from tallyspark.jobs import wholesale as w
from tests.oracle import assert_same

CASES = [
    (w.account_order_pairs_gap, w.ACCOUNT_ORDER_PAIRS_GAP_SQL),
    (w.order_line_quantity_stats, w.ORDER_LINE_QUANTITY_STATS_SQL),
    (w.order_quantity_bands, w.ORDER_QUANTITY_BANDS_SQL),
    (w.purchase_order_totals, w.PURCHASE_ORDER_TOTALS_SQL),
    (w.open_orders_above_account_mean, w.OPEN_ORDERS_ABOVE_ACCOUNT_MEAN_SQL),
    (w.orders_with_matching_line, w.ORDERS_WITH_MATCHING_LINE_SQL),
    (w.accounts_with_disputed_orders, w.ACCOUNTS_WITH_DISPUTED_ORDERS_SQL),
    (w.late_shipment_fines, w.LATE_SHIPMENT_FINES_SQL),
    (w.search_products_by_name, w.SEARCH_PRODUCTS_BY_NAME_SQL),
    (w.top_cities_by_orders, w.TOP_CITIES_BY_ORDERS_SQL),
    (w.top_reps_snapshot, w.TOP_REPS_SNAPSHOT_SQL),
    (w.premium_flag_accounts, w.PREMIUM_FLAG_ACCOUNTS_SQL),
    (w.premium_accounts_view, w.PREMIUM_ACCOUNTS_VIEW_SQL),
    (w.office_most_employees, w.OFFICE_MOST_EMPLOYEES_SQL),
    (w.orders_per_office, w.ORDERS_PER_OFFICE_SQL),
    (w.top_office_by_units, w.TOP_OFFICE_BY_UNITS_SQL),
    (w.monthly_order_stats, w.MONTHLY_ORDER_STATS_SQL),
    (w.employee_of_the_month, w.EMPLOYEE_OF_THE_MONTH_SQL),
    (w.order_date_gaps, w.ORDER_DATE_GAPS_SQL),
    (w.top_product_share, w.TOP_PRODUCT_SHARE_SQL),
    (w.purchase_order_documents, w.PURCHASE_ORDER_DOCUMENTS_SQL),
    (w.order_product_names, w.ORDER_PRODUCT_NAMES_SQL),
    (w.restrict_product_delete, w.RESTRICT_PRODUCT_DELETE_SQL),
    (w.renumber_accounts, w.RENUMBER_ACCOUNTS_SQL),
    (w.management_chain_sales, w.MANAGEMENT_CHAIN_SALES_SQL),
    (w.order_document_stats, w.ORDER_DOCUMENT_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), sql, root)


def test_document_stats_agree_with_flat_grouping(spark, root):
    """The figures read off each document's array equal those of grouping the
    flat order lines."""
    nested = w.order_document_stats(spark, root).select("order_number", "max_qty", "min_qty", "sum_qty", "mean_qty")
    flat = w.order_line_quantity_stats(spark, root)
    assert nested.exceptAll(flat).isEmpty() and flat.exceptAll(nested).isEmpty()


def test_array_stats_edge_rows(spark):
    from pyspark.sql import functions as F
    from tallyspark.functions.arrays import array_stats, fold_sum

    rows = [(1, [3, None, 5]), (2, []), (3, None), (4, [None]), (5, [7])]
    df = spark.createDataFrame(rows, "id int, xs array<int>")
    out = df.select("id", array_stats(F.col("xs")).alias("s"),
                    fold_sum(F.col("xs"), lambda x: x * 2, "long").alias("twice"))
    got = {r.id: (tuple(r.s), r.twice) for r in out.collect()}
    assert got == {1: ((2, 5, 3, 8, 4.0), 16), 2: ((0, None, None, 0, None), 0),
                   3: ((0, None, None, 0, None), 0), 4: ((0, None, None, 0, None), 0),
                   5: ((1, 7, 7, 7, 7.0), 14)}


def test_closest_pair_on_built_orders(spark, tmp_path):
    import datetime as dt
    from tallyspark.tables import schema
    # made-up orders: account 1 has two days tied at a 2-day gap and a repeated
    # day; account 2 orders on one day only; account 3 has one 1-day gap
    d = dt.date(2024, 1, 1)
    rows = [(10, d, d, None, "Shipped", None, 1), (11, d + dt.timedelta(2), d, None, "Shipped", None, 1),
            (12, d + dt.timedelta(4), d, None, "Shipped", None, 1), (9, d + dt.timedelta(4), d, None, "Shipped", None, 1),
            (20, d, d, None, "Shipped", None, 2), (21, d, d, None, "Shipped", None, 2),
            (30, d, d, None, "Shipped", None, 3), (31, d + dt.timedelta(9), d, None, "Shipped", None, 3),
            (32, d + dt.timedelta(10), d, None, "Shipped", None, 3)]
    spark.createDataFrame(rows, schema("purchase_orders")).write.parquet(str(tmp_path / "purchase_orders.parquet"))
    got = sorted(tuple(r) for r in w.account_order_pairs_gap(spark, str(tmp_path)).collect())
    assert got == [(1, 10, 11, d, d + dt.timedelta(2), 2),
                   (3, 31, 32, d + dt.timedelta(9), d + dt.timedelta(10), 1)]


def test_subtree_totals_with_cycles(spark):
    # 1 <- 2 <- 3; a cycle 10 -> 11 -> 12 -> 10 with 13 and 14 below it; 20 reports to itself; 30 to nobody known
    reports = {1: None, 2: 1, 3: 2, 10: 11, 11: 12, 12: 10, 13: 11, 14: 13, 20: 20, 21: 20, 30: 99}

    def subtree(top):
        found, more = set(), {top}
        while more:
            found |= more
            more = {e for e, boss in reports.items() if boss in more} - found
        return found

    for kept in (reports, {e: boss for e, boss in reports.items() if e < 10}, {}):
        staff = spark.createDataFrame([(e, boss, e) for e, boss in kept.items()],
                                      "employee_number long, reports_to long, direct_sales long")
        got = {r.employee_number: (r["size"], int(r["sales"])) for r in w.subtree_totals(
            staff.withColumn("direct_sales", staff.direct_sales.cast("decimal(22,2)"))).select(
                "employee_number", "size", "sales").toLocalIterator()}
        assert got == {e: (len(subtree(e)), sum(subtree(e))) for e in kept}
