import pytest

from tallyspark.jobs import listings, lodging
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (listings.top_amenities, listings.TOP_AMENITIES_SQL),
    (listings.add_amenities, listings.ADD_AMENITIES_SQL),
    (listings.amenity_search, listings.AMENITY_SEARCH_SQL),
    (listings.listings_with_any_amenity, listings.LISTINGS_WITH_ANY_AMENITY_SQL),
    (listings.rating_by_country, listings.RATING_BY_COUNTRY_SQL),
    (listings.listing_quality_labels, listings.LISTING_QUALITY_LABELS_SQL),
    (listings.yearly_listing_ratings, listings.YEARLY_LISTING_RATINGS_SQL),
    (listings.top_rated_listings, listings.TOP_RATED_LISTINGS_SQL),
    (listings.listings_by_location, listings.LISTINGS_BY_LOCATION_SQL),
    (listings.priciest_listing_per_country, listings.PRICIEST_LISTING_PER_COUNTRY_SQL),
    (listings.markets_in_price_band, listings.MARKETS_IN_PRICE_BAND_SQL),
    (listings.listing_page, listings.LISTING_PAGE_SQL),
    (listings.validate_listing_documents, listings.VALIDATE_LISTING_DOCUMENTS_SQL),
    (listings.guarded_listing_rename, listings.GUARDED_LISTING_RENAME_SQL),
    (lodging.top_reviewed_properties, lodging.TOP_REVIEWED_PROPERTIES_SQL),
    (lodging.property_stay_revenue, lodging.PROPERTY_STAY_REVENUE_SQL),
    (lodging.top_confirmed_revenue, lodging.TOP_CONFIRMED_REVENUE_SQL),
    (lodging.top_host_per_year, lodging.TOP_HOST_PER_YEAR_SQL),
    (lodging.overlapping_bookings, lodging.OVERLAPPING_BOOKINGS_SQL),
    (lodging.listing_booking_calendar, lodging.LISTING_BOOKING_CALENDAR_SQL),
    (lodging.top_spending_users, lodging.TOP_SPENDING_USERS_SQL),
    (lodging.top_reviewers, lodging.TOP_REVIEWERS_SQL),
    (lodging.users_with_many_reviews, lodging.USERS_WITH_MANY_REVIEWS_SQL),
    (lodging.latest_reviews_of_user, lodging.LATEST_REVIEWS_OF_USER_SQL),
    (lodging.booking_status_years, lodging.BOOKING_STATUS_YEARS_SQL),
    (lodging.latest_reviewed_listings, lodging.LATEST_REVIEWED_LISTINGS_SQL),
    (lodging.first_last_review, lodging.FIRST_LAST_REVIEW_SQL),
    (lodging.resolve_listing_names, lodging.RESOLVE_LISTING_NAMES_SQL),
    (lodging.reviews_per_amenity, lodging.REVIEWS_PER_AMENITY_SQL),
    (lodging.repeat_guests_of_host, lodging.REPEAT_GUESTS_OF_HOST_SQL),
    (lodging.reviews_in_stay_month, lodging.REVIEWS_IN_STAY_MONTH_SQL),
    (lodging.payment_date_extent, lodging.PAYMENT_DATE_EXTENT_SQL),
    (lodging.mean_payment_by_month, lodging.MEAN_PAYMENT_BY_MONTH_SQL),
    (lodging.month_names_es, lodging.MONTH_NAMES_ES_SQL),
    (listings.host_listings, listings.HOST_LISTINGS_SQL),
    (lodging.host_reviews_in_period, lodging.HOST_REVIEWS_IN_PERIOD_SQL),
    (lodging.listings_with_many_reviews, lodging.LISTINGS_WITH_MANY_REVIEWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), sql, root)


def test_min_reviews_on_built_documents(spark):
    docs = spark.createDataFrame(
        [(1, [10, 11, 12]), (2, [10]), (3, []), (4, None), (5, [None, None])],
        "property_id long, reviews array<long>")
    kept = lodging.with_min_reviews(docs, 2).select("property_id").collect()
    assert sorted(r.property_id for r in kept) == [1, 5]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_guest_estimates_within_five_percent(spark, scale):
    root = data_root(scale)
    con = duck(root)
    exact = dict(con.execute(
        "SELECT l.address.market, COUNT(DISTINCT b.user_id) FROM bookings b JOIN listings l "
        "ON b.property_id = l.property_id WHERE l.address.market IS NOT NULL GROUP BY 1").fetchall())
    got = {r.market: r.estimated_guests for r in lodging.approx_distinct_guests_by_market(spark, root).collect()}
    assert set(got) == set(exact)
    for market, n in exact.items():
        assert abs(got[market] - n) <= 0.05 * n, (market, got[market], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stay_length_quantile_ranks(spark, scale):
    root = data_root(scale)
    con = duck(root)
    stays = con.execute(
        "SELECT l.address.country AS country, b.check_out - b.check_in AS nights "
        "FROM (SELECT DISTINCT * FROM bookings) b JOIN listings l ON b.property_id = l.property_id "
        "WHERE l.address.country IS NOT NULL AND b.check_out > b.check_in").fetchall()
    by_country = {}
    for country, nights in stays:
        by_country.setdefault(country, []).append(nights)
    rows = lodging.approx_stay_length_quantiles(spark, root).collect()
    assert {r.country for r in rows} == set(by_country)
    for r in rows:
        values = sorted(by_country[r.country])
        n = len(values)
        assert r.stays == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(1 for x in values if x < v)
            upto = sum(1 for x in values if x <= v)
            assert below <= q * n + 0.01 * n and upto >= q * n - 0.01 * n, (r.country, q, v)


def test_stay_length_quantiles_on_built_stays(spark, tmp_path):
    # Made-up rows: one listing holds most stays, one stay is inverted and one
    # is an exact repeat, which counts once.
    import datetime as dt
    from decimal import Decimal
    from tallyspark.tables import schema
    ten = Decimal("10.00")
    d = dt.date(2024, 1, 1)
    bookings = [(i, 1, i, d, d + dt.timedelta(days=1 + i % 4), ten, "paid", dt.datetime(2024, 1, 1))
                for i in range(1, 41)]
    bookings += [bookings[0], (99, 2, 5, d, d, ten, None, dt.datetime(2024, 1, 1)),
                 (100, 2, 6, d, d + dt.timedelta(days=30), ten, None, dt.datetime(2024, 1, 1))]
    listings = [(1, 7, "a", None, "m, X", ten, 2, None, None, ("X", "m", None), None),
                (2, 7, "b", None, "m, X", ten, 2, None, None, ("X", "m", None), None)]
    spark.createDataFrame(bookings, schema("bookings")).write.parquet(str(tmp_path / "bookings.parquet"))
    spark.createDataFrame(listings, schema("listings")).write.parquet(str(tmp_path / "listings.parquet"))
    row = lodging.approx_stay_length_quantiles(spark, str(tmp_path)).collect()
    assert [(r.country, r.stays, r.p50, r.p90) for r in row] == [("X", 41, 3, 4)]


def test_sql_functions_label_months_like_the_job(spark, root):
    from tallyspark.functions.sql import register_sql_functions
    from tallyspark.tables import read_table
    register_sql_functions(spark)
    read_table(spark, root, "bookings").createOrReplaceTempView("bookings_sql")
    df = spark.sql("SELECT booking_id, first(check_in) AS check_in, month_name_es(month(first(check_in))) AS month_es "
                   "FROM bookings_sql GROUP BY booking_id")
    assert_same(df, lodging.MONTH_NAMES_ES_SQL, root)
    edge = spark.sql("SELECT month_name_es(0) a, month_name_es(NULL) b, month_name_en(12) c, "
                     "norm_status(' Confirmed ') d").collect()[0]
    assert (edge.a, edge.b, edge.c, edge.d) == (None, None, "December", "confirmed")


def test_covered_nights_per_month_on_built_stays(spark):
    import datetime as dt
    from tallyspark.operators.intervals import covered_segments, nights_per_month
    # made-up stays of listing 1: two touching stays, one overlapping them, one
    # inverted; listing 2 crosses two month ends
    d = dt.date
    rows = [(1, d(2024, 1, 1), d(2024, 1, 3)), (1, d(2024, 1, 3), d(2024, 1, 5)),
            (1, d(2024, 1, 2), d(2024, 1, 4)), (1, d(2024, 1, 20), d(2024, 1, 10)),
            (2, d(2024, 1, 30), d(2024, 3, 2))]
    stays = spark.createDataFrame(rows, "k long, s date, e date")
    segs = sorted(tuple(r) for r in covered_segments(stays, "k", "s", "e").collect())
    assert segs == [(1, d(2024, 1, 1), d(2024, 1, 5)), (2, d(2024, 1, 30), d(2024, 3, 2))]
    nights = sorted(tuple(r) for r in nights_per_month(covered_segments(stays, "k", "s", "e"), "k").collect())
    assert nights == [(1, d(2024, 1, 1), 4), (2, d(2024, 1, 1), 2), (2, d(2024, 2, 1), 29), (2, d(2024, 3, 1), 1)]


def test_error_mode_returns_the_valid_listings(spark, root):
    every = listings.validate_listing_documents(spark, root).collect()
    valid = listings.validate_listing_documents(spark, root, mode="error").collect()
    assert 0 < len(valid) < len(every) and all(r.valid for r in valid)
    assert len(valid) == sum(r.valid for r in every)


def test_any_amenity_with_null_arrays_and_repeats(spark, tmp_path):
    from tallyspark.tables import schema
    rows = [(1, ["Pool", "Pool"]), (2, ["Gym", "Pool", None]), (3, None), (4, []), (5, ["pool"]), (6, [None])]
    spark.createDataFrame([(i, None, "x", None, None, None, None, None, a, None, None) for i, a in rows],
                          schema("listings")).write.parquet(str(tmp_path / "listings.parquet"))
    found = listings.listings_with_any_amenity
    assert sorted(r.property_id for r in found(spark, str(tmp_path), ["Pool", "Gym", "Pool"]).collect()) == [1, 2]
    assert found(spark, str(tmp_path), []).count() == 0
