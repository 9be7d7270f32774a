import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.jobs import merges
from tallyspark.operators.cascades import Reference, cascade, deletion_order
from tallyspark.operators.merging import move_references, survivors
from tallyspark.tables import read_table, schema
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (merges.merge_user_changes, merges.MERGE_USER_CHANGES_SQL),
    (merges.merge_duplicate_users, merges.MERGE_DUPLICATE_USERS_SQL),
    (merges.cascade_delete_offices, merges.CASCADE_DELETE_OFFICES_SQL),
]
DAY = [dt.datetime(2025, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 10)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql(spark, job, sql, scale):
    assert_same(job(spark, data_root(scale)), sql, data_root(scale))


def test_merging_the_same_changes_again_changes_nothing(spark, root):
    changes = read_table(spark, root, "user_changes")
    once = merges.merge_users(read_table(spark, root, "users"), changes)
    assert sorted(merges.merge_users(once, changes).collect(), key=lambda r: r.user_id) == sorted(
        once.collect(), key=lambda r: r.user_id)


def test_old_new_repeated_and_missing_emails(spark):
    # made-up users and sign-up records for the test
    users = spark.createDataFrame([(3, "B", "b@x.test", "old", DAY[0]), (5, "B2", "b@x.test", "old", None),
                                   (7, "C", "c@x.test", "same", None)], schema("users"))
    changes = spark.createDataFrame([
        (1, "b@x.test", "B", "early", DAY[1]), (2, "b@x.test", "B", "tie", DAY[2]), (3, "b@x.test", "B", "last", DAY[2]),
        (4, "c@x.test", "C", "same", DAY[3]), (9, "n@x.test", "N", "n", DAY[4]), (8, "m@x.test", "M", "m", DAY[5]),
        (8, "m@x.test", "M", "m", DAY[5]), (10, None, "Z", "z", DAY[5]), (11, "z@x.test", None, "z", DAY[5])],
        schema("user_changes"))
    got = {r.user_id: (r.email, r.password, r.updated_at is not None) for r in merges.merge_users(users, changes).collect()}
    assert got == {3: ("b@x.test", "last", True), 5: ("b@x.test", "old", False), 7: ("c@x.test", "same", False),
                   8: ("m@x.test", "m", True), 9: ("n@x.test", "n", True)}
    assert merges.merge_users(users, changes.limit(0)).count() == 3
    assert sorted(r.user_id for r in merges.merge_users(users.limit(0), changes).collect()) == [1, 2, 3, 4]


def test_moved_references_leave_no_duplicate(spark, root):
    users, listings = read_table(spark, root, "users"), read_table(spark, root, "listings")
    moves = survivors(users, "user_id", F.lower("email"))
    left = users.join(moves, "user_id", "left_anti")
    assert moves.count() > 0 and survivors(left, "user_id", F.lower("email")).count() == 0
    moved = move_references(listings, "owner_id", moves)
    assert moved.count() == listings.count()
    assert moved.join(moves, moved.owner_id == moves.user_id, "left_semi").count() == 0


def test_cascade_follows_circles_and_chains(spark):
    """Node n refers to another node, some of them in circles; links refer to nodes and nodes back to links."""
    up = [(1, 2), (2, 3), (3, 1), (4, 3), (5, 5), (6, None), (7, 99), (8, 4), (9, 8), (None, 1)]
    nodes = spark.createDataFrame([(n, u, 40 if n == 6 else None) for n, u in up], "id long, up long, link long")
    links = spark.createDataFrame([(40, 9), (41, 5), (42, None)], "link long, id long")
    references = [Reference("nodes", "up", "nodes", "id"), Reference("links", "id", "nodes", "id"),
                  Reference("nodes", "link", "links", "link")]
    gone = cascade({"nodes": nodes, "links": links}, {"nodes": ["id"], "links": ["link"]}, references,
                   {"nodes": spark.createDataFrame([(2,), (77,)], "id long")})
    assert {r.id for r in gone["nodes"].collect()} == {None, 1, 2, 3, 4, 6, 8, 9}
    assert [r.link for r in gone["links"].collect()] == [40]
    assert deletion_order(["c", "b", "a"], [Reference("b", "x", "a", "x"), Reference("c", "x", "b", "x")]) == [["a"], ["b"], ["c"]]
