from tallyspark.jobs import privileges as pv


def test_role_closure_follows_inclusions():
    got = pv.role_closure(["a", "b", "c"], [("a", "b"), ("b", "c")])
    assert ("a", "c") in got and ("c", "a") not in got and ("b", "b") in got


def test_unauthorised_actions(spark):
    # made-up log: actor 0 is a guest, 1 a host, 2 an admin, 3 a clerk
    calls = spark.createDataFrame(
        [(1, "add_new_booking", 10, None), (2, "process_payment", 10, None), (3, "process_payment", 11, None),
         (4, "process_payment", 12, None), (5, "update_credit", None, 13), (6, "update_credit", None, 11),
         (7, "add_new_booking", 14, None)],
        "call_id long, procedure string, user_id long, customer_number long")
    roles = ("guest", "host", "admin", "clerk", "nobody")
    member = {10: "guest", 11: "host", 12: "admin", 13: "clerk", 14: "nobody"}
    from pyspark.sql import functions as F
    role = F.create_map(*[x for k, v in member.items() for x in (F.lit(k), F.lit(v))])[
        F.coalesce("user_id", "customer_number")]
    grants = [("guest", "INSERT", "lodging", "bookings", None),
              ("guest", "UPDATE", "lodging", "bookings", "status"),
              ("host", "ALL", "lodging", None, None),
              ("clerk", "UPDATE", "wholesale", "accounts", "credit_limit")]
    revokes = [("host", "INSERT", "lodging", "payments", None)]
    includes = [("host", "guest"), ("admin", "host"), ("admin", "clerk")]
    out = pv.unauthorised(pv.logged_actions(calls, role), grants, revokes, includes, roles)
    got = sorted((r.call_id, r.privilege, r.table_name, r.column_name) for r in out.collect())
    assert got == [
        (2, "INSERT", "payments", None),       # guest cannot insert payments
        (3, "INSERT", "payments", None),       # revoked from host
        (4, "INSERT", "payments", None),       # admin inherits host's revoked state
        (6, "UPDATE", "accounts", "credit_limit"),  # host has nothing on wholesale
        (7, "INSERT", "bookings", None),       # no grants at all
    ]


def test_audit_reads_whole_log(spark, root):
    out = pv.privilege_audit(spark, root)
    assert out.count() > 0
    assert set(out.columns) == {"call_id", "actor", "role", "privilege", "database", "table_name", "column_name"}


def _covers(rule, privilege, database, table, column):
    _, r_priv, r_db, r_table, r_col = rule
    return ((r_priv == "ALL" or r_priv == privilege) and r_db == database
            and (r_table is None or r_table == table) and (r_col is None or r_col == column))


def test_audit_matches_brute_force_over_whole_log(spark, root):
    from tallyspark.tables import distinct_rows, read_table

    out = pv.privilege_audit(spark, root)
    got = sorted((r.call_id, r.privilege, r.table_name, r.column_name) for r in out.collect())

    roles = pv.DEFAULT_ROLES
    closure = pv.role_closure(roles, pv.DEFAULT_INCLUDES)
    calls = distinct_rows(read_table(spark, root, "procedure_calls"), "procedure_calls").collect()
    want = []
    for c in calls:
        actor = c.user_id if c.user_id is not None else c.customer_number
        role = None if actor is None else roles[actor % len(roles)]
        for priv, db, table, column in pv.PROCEDURE_PRIVILEGES.get(c.procedure, []):
            covered = any(
                _covers(g, priv, db, table, column)
                and not any(rv[0] == src and _covers(rv, priv, db, table, column) for rv in pv.DEFAULT_REVOKES)
                for r, src in closure if r == role
                for g in pv.DEFAULT_GRANTS if g[0] == src)
            if not covered:
                want.append((c.call_id, priv, table, column))
    assert got == sorted(want)
    assert len(want) > 0
