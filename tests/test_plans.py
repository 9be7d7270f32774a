import pytest

from tallyspark.jobs import listings, lodging, sales, wholesale
from tallyspark.plans.inspect import (
    has_cartesian, has_row_python, pushed_filters, read_schemas, shuffle_count,
)


def test_year_filter_reaches_the_scan(spark, root):
    df = lodging.top_reviewed_properties(spark, root)
    assert any("created_at" in f for f in pushed_filters(df))


def test_shipped_date_range_reaches_the_scan(spark, root):
    df = wholesale.orders_with_matching_line(spark, root)
    assert any("shipped_date" in f for f in pushed_filters(df))


def test_amenity_count_reads_one_column(spark, root):
    assert read_schemas(listings.top_amenities(spark, root)) == ["struct<amenities:array<string>>"]


def test_revenue_report_prunes_columns(spark, root):
    schemas = read_schemas(sales.top_customers_net_revenue(spark, root))
    assert "struct<l_orderkey:bigint,l_extendedprice:double,l_discount:double>" in schemas


@pytest.mark.parametrize("job", [
    lodging.overlapping_bookings, lodging.booking_status_years, wholesale.order_date_gaps,
    wholesale.top_product_share, listings.amenity_search, lodging.reviews_per_amenity,
], ids=lambda j: j.__name__)
def test_no_pairs_and_no_row_python(spark, root, job):
    df = job(spark, root)
    assert not has_cartesian(df)
    assert not has_row_python(df)


def test_revenue_report_shuffles_once_per_grouping(spark, root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        n = shuffle_count(sales.top_customers_net_revenue(spark, root))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # group lines by order, join orders on the same key (reusing the partitioning),
    # group by customer, join customers: at most five exchanges with no broadcast
    assert n <= 5
