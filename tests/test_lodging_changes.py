import datetime as dt

import pytest

from tallyspark.jobs import lodging, lodging_changes as c
from tests.oracle import assert_same

CASES = [
    (c.relabel_bad_reviews, c.RELABEL_BAD_REVIEWS_SQL),
    (c.upsert_user_password, c.UPSERT_USER_PASSWORD_SQL),
    (c.delete_reviews_by_email_year, c.DELETE_REVIEWS_BY_EMAIL_YEAR_SQL),
    (c.store_busiest_hosts, c.STORE_BUSIEST_HOSTS_SQL),
    (c.cascade_delete_users, c.CASCADE_DELETE_USERS_SQL),
    (c.nullify_deleted_booking_refs, c.NULLIFY_DELETED_BOOKING_REFS_SQL),
    (lodging.listing_review_documents, lodging.LISTING_REVIEW_DOCUMENTS_SQL),
    (lodging.user_booking_documents, lodging.USER_BOOKING_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), sql, root)


def test_upsert_twice_changes_nothing_more(spark, root):
    from tallyspark.tables import read_table
    users = read_table(spark, root, "users")
    once = c.upsert_password(users, "made.up@mail.test", "x1", "Made Up")
    twice = c.upsert_password(once, "made.up@mail.test", "x1", "Made Up")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == users.distinct().count() + 1


def test_upsert_existing_email_updates_lowest_id_only(spark):
    from tallyspark.tables import schema
    # made-up users for the test
    rows = [(5, "A", "dup@x.test", "p5", None), (3, "B", "dup@x.test", "p3", None),
            (9, "C", "other@x.test", "p9", None), (9, "C", "other@x.test", "p9", None)]
    users = spark.createDataFrame(rows, schema("users"))
    out = {r.user_id: r.password for r in c.upsert_password(users, "dup@x.test", "new", "N").collect()}
    assert out == {3: "new", 5: "p5", 9: "p9"}


CLOCK = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_update_first_matching_review_matches_sql(spark, scale):
    from tests.conftest import data_root
    root = data_root(scale)
    assert_same(c.update_first_matching_review(spark, root, now=CLOCK), c.UPDATE_FIRST_MATCHING_REVIEW_SQL, root)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stamp_changed_users_matches_sql(spark, scale):
    from tests.conftest import data_root
    root = data_root(scale)
    assert_same(c.stamp_changed_users(spark, root, now=CLOCK), c.STAMP_CHANGED_USERS_SQL, root)


def test_update_one_changes_only_the_lowest_match(spark):
    from pyspark.sql import functions as F
    from tallyspark.operators.changes import update_one
    # made-up rows: a null condition value, two matches and a non-match
    rows = [(7, 1, "x"), (4, 1, "y"), (2, None, "z"), (9, 2, "w")]
    df = spark.createDataFrame(rows, "id long, r int, t string")
    out = {r.id: (r.t, r.updated) for r in update_one(df, F.col("r") == 1, {"t": "new"}, "id").collect()}
    assert out == {7: ("x", False), 4: ("new", True), 2: ("z", False), 9: ("w", False)}
    none = update_one(df, F.col("r") == 5, {"t": "new"}, "id")
    assert sorted(r.t for r in none.collect()) == ["w", "x", "y", "z"]


def test_stamp_keeps_existing_stamps(spark):
    from pyspark.sql import functions as F
    from tallyspark.operators.changes import stamp_changes
    old = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([(1, old), (2, None)], "id long, updated_at timestamp")
    out = {r.id: r.updated_at for r in stamp_changes(df, F.col("id") == 2, now=F.lit(CLOCK)).collect()}
    assert out[1] == old and out[2] is not None


def test_hosts_table_grows_with_each_run(spark, root, tmp_path):
    from tallyspark.jobs import lodging_changes as lc
    table = str(tmp_path / "hosts")
    added = [lc.store_busiest_hosts(spark, root, hosts_table=table).count() for _ in range(2)]
    assert added[0] == added[1] > 0
    assert spark.read.parquet(table).count() == sum(added)
