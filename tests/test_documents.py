import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyspark.jobs import documents, listings, people, quality, reconciliation
from tallyspark.operators.profiling import profile
from tallyspark.tables import read_table, schema
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (documents.validate_users_and_listings, documents.VALIDATE_USERS_AND_LISTINGS_SQL),
    (quality.check_allowed_values, quality.CHECK_ALLOWED_VALUES_SQL),
    (reconciliation.reconcile_booking_payments, reconciliation.RECONCILE_BOOKING_PAYMENTS_SQL),
    (reconciliation.allocate_stock_to_open_orders, reconciliation.ALLOCATE_STOCK_TO_OPEN_ORDERS_SQL),
    (people.find_people_by_name, people.FIND_PEOPLE_BY_NAME_SQL),
    (listings.listings_with_any_amenity, listings.LISTINGS_WITH_ANY_AMENITY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, job, sql, scale):
    assert_same(job(spark, data_root(scale)), sql, data_root(scale))


def test_error_mode_returns_the_valid_rows(spark, root):
    judged = documents.validate_users_and_listings(spark, root)
    assert sorted(documents.validate_users_and_listings(spark, root, "error").collect()) == sorted(judged.filter("valid").collect())
    with pytest.raises(ValueError):
        documents.validate_users_and_listings(spark, root, "loud")


def test_score_rules_tell_missing_null_and_wrong_types_apart(spark):
    cases = {
        None: [], '{"review_scores_rating": 95, "review_scores_value": 9}': [],
        '{"review_scores_rating": 95.0, "review_scores_value": 1e1}': ["rating_type", "value_type"],
        '{"review_scores_rating": "95", "review_scores_value": null}': ["rating_type", "value_type"],
        '{"review_scores_rating": 101, "review_scores_value": 10.5}': ["rating_range", "value_range", "value_type"],
        '{"review_scores_value": 0}': ["rating_type"], "no json": ["rating_type", "value_type"], "[]": ["rating_type", "value_type"],
    }
    df = spark.createDataFrame([(t,) for t in cases], "review_scores string")
    from tallyspark.operators.validation import broken_rules
    got = {r[0]: r[1] for r in df.select("review_scores", broken_rules(documents.score_rules())).collect()}
    assert got == cases


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_amenities_come_back_from_the_tables(spark, scale):
    rows = documents.normalize_amenities(spark, data_root(scale)).collect()
    want = set()
    for r in read_table(spark, data_root(scale), "listings").collect():
        want |= {(r.property_id, a) for a in r.amenities or [] if a is not None}
    assert {(r.property_id, r.name) for r in rows} == want and len(rows) == len(want)
    names = {(r.amenity_id, r.name) for r in rows}
    assert len(names) == len({n for _, n in names}) == len({i for i, _ in names}) and min(names)[0] >= 1


def test_names_match_whole_start_and_inside(spark):
    cases = {"José": "whole", "JOSÉ": "whole", "joséphine": "start", "San José": "inside", "jo se": None, "J%": None}
    df = spark.createDataFrame([(n,) for n in cases], "name string")
    assert {r[0]: r[1] for r in df.select("name", people.name_match(F.col("name"), "Jose")).collect()} == cases


def test_no_text_finds_nobody(spark, root):
    assert people.find_people_by_name(spark, root, "  ").count() == 0
    assert people.find_people_by_name(spark, root, "%").count() == 0


def test_stock_runs_out_in_order(spark):
    import datetime as dt
    days = [dt.date(2025, 1, d) for d in (1, 2, 3)]
    products = spark.createDataFrame([("a", 10), ("b", -5)], "product_code string, quantity_in_stock int")
    orders = spark.createDataFrame([(4, days[0]), (2, days[1]), (3, days[1]), (1, days[2])], "order_number long, order_date date")
    lines = [(4, "a", 3, 1), (4, "a", 3, 1), (4, "a", 1, 2), (2, "a", 5, 1), (3, "a", 5, 1), (1, "a", 1, 1), (1, "b", 2, 2),
             (9, "a", 1, 1), (1, "x", 1, 3), (2, "b", 0, 2)]
    lines = spark.createDataFrame([(n, p, q, None, k) for n, p, q, k in lines], schema("orderdetails"))
    assert sorted(tuple(r) for r in reconciliation.allocate(products, orders, lines).collect()) == [
        (1, "a", 1, 0), (1, "b", 2, 0), (2, "a", 5, 5), (3, "a", 5, 1), (4, "a", 4, 4)]


def plain_profile(rows):
    """The profile by walking each document; ``rows`` are dictionaries with JSON text in review_scores."""
    seen, kinds = defaultdict(list), {str: "string", bool: "bool", list: "array", dict: "object", int: "int", float: "double",
                                      type(None): "null"}

    def walk(field, value):
        seen[field, kinds[type(value)]].append(
            len(value) if isinstance(value, (str, list)) else float(value) if type(value) in (int, float) else None)
        if isinstance(value, list) and not field.startswith("review_scores"):
            for x in value:
                walk(field + "[]", x)

    def walk_address(address):
        walk("address", address)
        for name in ("country", "market", "location"):
            walk(f"address.{name}", address[name]) if address else seen[f"address.{name}", "missing"].append(None)
        place = address and address["location"]
        for name in ("type", "coordinates", "is_location_exact"):
            walk(f"address.location.{name}", place[name]) if place else seen[f"address.location.{name}", "missing"].append(None)

    parsed = []
    for r in rows:
        for name in ("name", "description", "amenities"):
            walk(name, r[name])
        walk_address(r["address"])
        try:
            parsed.append(None if r["review_scores"] is None else json.loads(r["review_scores"]))
            walk("review_scores", parsed[-1])
        except ValueError:
            seen["review_scores", "invalid"].append(None)
    for key in {k for p in parsed if isinstance(p, dict) for k in p}:
        for p in parsed + [None] * (len(rows) - len(parsed)):
            if isinstance(p, dict) and key in p:
                walk(f"review_scores.{key}", p[key])
            else:
                seen[f"review_scores.{key}", "missing"].append(None)
    return {(f, t, len(v), *((min(v), max(v)) if v[0] is not None else (None, None))) for (f, t), v in seen.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_matches_a_walk_over_the_documents(spark, scale):
    rows = [r.asDict(recursive=True) for r in read_table(spark, data_root(scale), "listings").collect()]
    got = documents.profile_listing_documents(spark, data_root(scale)).collect()
    assert {tuple(r) for r in got} == plain_profile(rows) and len(got) == len({(r.field, r.type) for r in got})


def test_profile_of_odd_documents(spark):
    # Made-up documents with every JSON type, odd keys and broken text.
    texts = [None, "", "no json", "[]", "[1, 2]", "5", " 5.0 ", '"héllo"', "true", "null", "{}", '{"a": 5, "b": 5.00}', '{"a": 1e1}',
             '{"a": -7, "b": null}', '{"a": "5", "b": [1, {}]}', '{"a": {"c": 1}, "b": false}', '{"x.y": 1, "it\'s": "é👍", "": 0.5}',
             '{"a": 123456789012345678901234567890}', '{"a": "", "b": ""}', '{"a": 5']
    address = [None, (None, "m", None), ("c", "", (None, None, None)), ("é", None, ("Point", [1.5, None, -2.0], True))]
    rows = [(["x" * k, None][k % 2], "", [None, [], [None, "ab"], ["a", "a"]][k % 4], address[k % 4], t) for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "name string, description string, amenities array<string>, address struct<country: string, market: "
                               "string, location: struct<type: string, coordinates: array<double>, is_location_exact: boolean>>, "
                               "review_scores string")
    columns = ["name", "description", "amenities", "address"]
    got = {tuple(r) for r in profile(df, columns, ["review_scores"]).collect()}
    assert got == plain_profile([r.asDict(recursive=True) for r in df.collect()])
    assert profile(df.limit(0), columns, ["review_scores"]).count() == 0
