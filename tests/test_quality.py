import pytest

from tallyspark.jobs import quality as q
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (q.check_required_fields, q.CHECK_REQUIRED_FIELDS_SQL),
    (q.check_duplicate_emails, q.CHECK_DUPLICATE_EMAILS_SQL),
    (q.check_primary_keys, q.CHECK_PRIMARY_KEYS_SQL),
    (q.check_orphan_references, q.CHECK_ORPHAN_REFERENCES_SQL),
    (q.check_value_domains, q.CHECK_VALUE_DOMAINS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    from tests.conftest import data_root
    root = data_root(scale)
    assert_same(job(spark, root), sql, root)


LOADERS = [
    (q.load_lodging_tables, q.LOAD_LODGING_TABLES_SQL),
    (q.load_wholesale_tables, q.LOAD_WHOLESALE_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", LOADERS, ids=[x[0].__name__ for x in LOADERS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_loader_matches_sql(spark, job, sql, scale):
    from tests.conftest import data_root
    root = data_root(scale)
    assert_same(job(spark, root), sql, root)


def test_rejection_cascades_down_the_reporting_tree(spark, tmp_path):
    from tallyspark.operators.loading import TableSpec, load_with_quarantine
    # made-up employees: 1 lacks a required name, 2 reports to 1, 3 to 2, 4 to nobody known
    rows = [(1, None, 0), (2, "b", 1), (3, "c", 2), (4, "d", 99), (5, "e", None)]
    emp = spark.createDataFrame(rows, "employee_number bigint, name string, reports_to bigint")
    spec = TableSpec("employees", ("employee_number",), ["name"],
                     [("reports_to", "employees", "employee_number")])
    out = load_with_quarantine({"employees": emp}, [spec], str(tmp_path), "row_key", True)
    got = sorted((r.row_key, r.rule) for r in out.collect())
    assert got == [("1", "foreign_key"), ("1", "not_null"), ("2", "foreign_key"),
                   ("3", "foreign_key"), ("4", "foreign_key")]


def test_shared_keys_tells_null_swaps_apart(spark):
    from tallyspark.operators.quality import shared_keys
    # made-up rows: key 1 holds two rows that differ only by which field is null,
    # plus an exact repeat; key 2 holds one row twice; key 3 has nested values swapped
    rows = [(1, None, "a", ("x", None)), (1, "a", None, ("x", None)), (1, "a", None, ("x", None)),
            (2, "b", "b", None), (2, "b", "b", None),
            (3, "c", "c", ("y", None)), (3, "c", "c", (None, "y"))]
    df = spark.createDataFrame(rows, "id long, p string, q string, s struct<u:string,v:string>")
    got = sorted((r.row_key, r.rows) for r in shared_keys(df, "t", ["id"]).collect())
    assert got == [("1", 2), ("3", 2)]


def test_tables_referencing_each_other_are_refused(spark, tmp_path):
    from tallyspark.operators.loading import TableSpec, load_with_quarantine
    # made-up tables that reference each other
    a = spark.createDataFrame([(1, 2)], "id long, b_id long")
    b = spark.createDataFrame([(2, 1)], "id long, a_id long")
    specs = [TableSpec("a", ("id",), [], [("b_id", "b", "id")]),
             TableSpec("b", ("id",), [], [("a_id", "a", "id")])]
    with pytest.raises(ValueError):
        load_with_quarantine({"a": a, "b": b}, specs, str(tmp_path), "row_id", False)


def test_rows_a_microsecond_apart_are_different_rows(spark):
    from tallyspark.operators.quality import shared_keys
    rows = spark.sql("""SELECT 1 AS id, timestamp'2024-01-01 00:00:00.000001Z' AS t, timestamp_ntz'2024-01-01 00:00:00' AS n
        UNION ALL SELECT 1, timestamp'2024-01-01 00:00:00.000002Z', timestamp_ntz'2024-01-01 00:00:00'
        UNION ALL SELECT 2, timestamp'2024-01-01 00:00:00Z', timestamp_ntz'2024-01-01 00:00:00.000001'
        UNION ALL SELECT 2, timestamp'2024-01-01 00:00:00Z', timestamp_ntz'2024-01-01 00:00:00.000002'
        UNION ALL SELECT 3, timestamp'2024-01-01 00:00:00Z', NULL UNION ALL SELECT 3, timestamp'2024-01-01 00:00:00Z', NULL""")
    assert {(r.row_key, r.rows) for r in shared_keys(rows, "t", ["id"]).collect()} == {("1", 2), ("2", 2)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_document_rules_match_sql(spark, scale):
    root = data_root(scale)
    assert_same(q.broken_document_rules(spark, root), q.BROKEN_DOCUMENT_RULES_SQL, root)


def test_every_rule_builder_passes_and_fails(spark):
    from pyspark.sql import functions as F
    from tallyspark.operators import validation as v
    rows = spark.createDataFrame(
        [(1, "ab@c", ["x", "y"]), (2, "a", ["x", "x"]), (3, "abcdefgh", ["x", None]), (4, None, None), (5, "ab@", ["x", ""])],
        "id int, t string, a array<string>")
    rules = {"pattern": v.breaks_pattern(F.col("t"), "@"), "length": v.outside_length(F.col("t"), 2, 5),
             "among": v.not_among(F.col("t"), ["a", "ab@"]), "elements": v.breaks_elements(F.col("a"), lambda x: x != "")}
    got = {r.id: set(r.b) for r in rows.select("id", v.broken_rules(list(rules.items())).alias("b")).collect()}
    assert got == {1: {"among"}, 2: {"pattern", "length", "elements"}, 3: {"pattern", "length", "among", "elements"},
                   4: set(), 5: {"elements"}}


def test_orphans_hold_only_parent_keys_in_evenly_dealt_tasks(spark):
    from pyspark.sql import functions as F
    from tallyspark.operators.quality import orphans
    from tallyspark.plans.inspect import plan_text
    # made-up rows: most children name parent 1, parent 2 is stored twice, parents 3 and 4 do not exist
    child = spark.createDataFrame([(i, 1) for i in range(50)] + [(50, 2), (51, 3), (52, 3), (53, 4), (54, None)],
                                  "id long, parent_id long")
    parent = spark.createDataFrame([(1,), (2,), (2,), (None,)], "key long")
    found = orphans(child, "child", F.col("id").cast("string"), "parent_id", parent, "key", 5)
    assert sorted((r.row_key, r.ref_value) for r in found.collect()) == [("51", "3"), ("52", "3"), ("53", "4")]
    assert found.rdd.getNumPartitions() == 5
    assert "Sort" not in plan_text(found).replace("SortMerge", "Sort")
