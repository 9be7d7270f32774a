import pytest

from tallyspark.jobs import listings
from tallyspark.operators.relational import ranked_page
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listing_page_matches_sql(spark, scale):
    assert_same(listings.listing_page(spark, data_root(scale)), listings.LISTING_PAGE_SQL, data_root(scale))


@pytest.mark.parametrize("skip,size", [(0, 5), (95, 30), (700, 12), (1195, 20), (1200, 3), (2000, 5)])
def test_pages_equal_a_full_sort(spark, skip, size):
    """Half of the rows tie, some have no price, and one price is far from all others."""
    rows = [(i, None if i % 100 == 7 else 1e12 if i == 5 else 10.0 if i % 2 else float(i % 37)) for i in range(1200)]
    df = spark.createDataFrame(rows, "id long, price double")
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))  # nulls last, as a descending column has them
    want = [(skip + k, *r) for k, r in enumerate(ordered[skip:skip + size], 1)]
    got = ranked_page(df, [("price", False), ("id", True)], skip, size, at_once=40)
    assert sorted((r.position, r.id, r.price) for r in got.collect()) == want


def test_pages_of_numbers_too_large_for_a_double(spark):
    rows = [(2**60 + i, 100 - i) for i in range(90)]
    got = ranked_page(spark.createDataFrame(rows, "id long, other long"), [("id", True), ("other", True)], 40, 3, at_once=10)
    assert sorted((r.position, r.id - 2**60) for r in got.collect()) == [(41, 40), (42, 41), (43, 42)]
