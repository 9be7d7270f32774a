"""Audit of logged actions against grants, revokes and inherited roles.

The procedure log is the action log: each call needs privileges on the tables
its procedure writes (a booking inserts into ``lodging.bookings``; a payment
inserts into ``lodging.payments`` and updates ``lodging.bookings.status``; a
credit update changes ``wholesale.accounts.credit_limit``).  A grant names a
role, a privilege (or ``ALL``) and a scope: a database, a table, or one column.
A revoke removes what it names from that role's own grants at its scope and
below.  Roles inherit the effective privileges of the roles they include.

Grants, revokes and role inclusions are small configuration lists; the actions
are the whole log.  Coverage is decided once per action shape (role, privilege
and target), a list bounded by the configuration, and the log meets the
uncovered shapes in one broadcast join, so the log is never shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.tables import read_table

Grant = tuple[str, str, str, str | None, str | None]  # role, privilege, database, table, column

#: Privileges needed by each procedure: (privilege, database, table, column).
PROCEDURE_PRIVILEGES = {
    "add_new_booking": [("INSERT", "lodging", "bookings", None)],
    "process_payment": [("INSERT", "lodging", "payments", None), ("UPDATE", "lodging", "bookings", "status")],
    "update_credit": [("UPDATE", "wholesale", "accounts", "credit_limit")],
}

#: Example access policy used when none is given.
DEFAULT_ROLES = ("guest", "host", "clerk", "auditor", "admin")
DEFAULT_GRANTS: list[Grant] = [
    ("guest", "INSERT", "lodging", "bookings", None),
    ("guest", "UPDATE", "lodging", "bookings", "status"),
    ("host", "ALL", "lodging", None, None),
    ("clerk", "UPDATE", "wholesale", "accounts", "credit_limit"),
]
DEFAULT_REVOKES: list[Grant] = [("host", "INSERT", "lodging", "payments", None)]
DEFAULT_INCLUDES = [("host", "guest"), ("admin", "host"), ("admin", "clerk")]


def role_closure(roles: Sequence[str], includes: Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    """``(role, source)`` for every role and each role it includes, directly or
    through others, itself included.  Works on the configuration lists only."""
    pairs = {(r, r) for r in roles} | {(a, a) for a, _ in includes} | {(b, b) for _, b in includes}
    while True:
        more = {(a, d) for a, b in pairs for c, d in includes if b == c} - pairs
        if not more:
            return sorted(pairs)
        pairs |= more


def logged_actions(calls: DataFrame, member_role: Column) -> DataFrame:
    """One row per privilege each call needed: call_id, actor, role, privilege,
    database, table_name, column_name."""
    need = None
    for proc, privs in PROCEDURE_PRIVILEGES.items():
        arr = F.array(*[F.struct(F.lit(p).alias("privilege"), F.lit(d).alias("database"),
                                 F.lit(t).alias("table_name"), F.lit(c).cast("string").alias("column_name"))
                        for p, d, t, c in privs])
        need = F.when(F.col("procedure") == proc, arr) if need is None else need.when(F.col("procedure") == proc, arr)
    actor = F.coalesce("user_id", "customer_number")
    rows = calls.select("call_id", actor.alias("actor"), member_role.alias("role"), F.explode(need).alias("n"))
    return rows.select("call_id", "actor", "role", "n.*")


def _matches(grant: str) -> Column:
    """The grant (or revoke) columns prefixed ``grant`` cover the action."""
    return ((F.col(f"{grant}_privilege").isin("ALL") | (F.col(f"{grant}_privilege") == F.col("privilege")))
            & (F.col(f"{grant}_table").isNull() | (F.col(f"{grant}_table") == F.col("table_name")))
            & (F.col(f"{grant}_column").isNull() | (F.col(f"{grant}_column") == F.col("column_name"))))


#: Columns that describe what an action needs; ``_target`` is the column name,
#: or ``*`` for a table- or database-level action.
ACTION_SHAPE = ["role", "privilege", "database", "table_name", "_target"]


def uncovered_shapes(shapes: DataFrame, grants: Sequence[Grant], revokes: Sequence[Grant],
                     includes: Sequence[tuple[str, str]], roles: Sequence[str]) -> DataFrame:
    """The action shapes (:data:`ACTION_SHAPE` columns) that no effective grant
    covers.  A grant reaching a role through an inclusion keeps its source role,
    so a revoke on that source cancels it for every role that inherits it."""
    spark = shapes.sparkSession
    closure = role_closure(roles, includes)
    grant_rows = [(r, g[1], g[2], g[3], g[4], g[0]) for r, src in closure for g in grants if g[0] == src]
    revoke_rows = [(g[0], g[1], g[2], g[3], g[4]) for g in revokes]
    gschema = "role string, g_privilege string, database string, g_table string, g_column string, source string"
    rschema = "source string, r_privilege string, r_database string, r_table string, r_column string"
    expanded = spark.createDataFrame(grant_rows, gschema)
    revoked = spark.createDataFrame(revoke_rows, rschema)
    shapes = shapes.withColumn("column_name", F.when(F.col("_target") != "*", F.col("_target")))
    candidates = shapes.join(expanded, ["role", "database"]).filter(_matches("g"))
    keys = [*ACTION_SHAPE, "source"]
    cancelled = (candidates.alias("c").join(revoked.alias("r"),
                                            (F.col("c.source") == F.col("r.source"))
                                            & (F.col("c.database") == F.col("r.r_database")))
                 .filter(_matches("r")).select(*[f"c.{k}" for k in keys]))
    covered = candidates.select(*keys).join(cancelled, keys, "left_anti").select(*ACTION_SHAPE)
    return shapes.select(*ACTION_SHAPE).join(covered, ACTION_SHAPE, "left_anti")


def unauthorised(actions: DataFrame, grants: Sequence[Grant], revokes: Sequence[Grant],
                 includes: Sequence[tuple[str, str]], roles: Sequence[str],
                 shapes: DataFrame | None = None) -> DataFrame:
    """Actions that no effective grant of the actor's role covers.

    Coverage depends only on an action's shape, so it is decided once per shape
    and the log is matched against the uncovered shapes.  When ``shapes`` lists
    every shape an action can take (it is then bounded by the configuration),
    that list is broadcast and the log is filtered in place with no shuffle;
    otherwise the distinct shapes are taken from the log, which reduces each
    partition to a handful of rows before its exchange."""
    actions = actions.withColumn("_target", F.coalesce("column_name", F.lit("*")))
    given = shapes is not None
    if not given:
        shapes = actions.select(*ACTION_SHAPE).distinct()
    bad = uncovered_shapes(shapes, grants, revokes, includes, roles).select(
        *[F.col(c).alias(f"_bad_{c}") for c in ACTION_SHAPE])
    if given:
        bad = F.broadcast(bad)
    # A call without an actor has no role and so no grants: its role is matched null-safely.
    same = F.col("role").eqNullSafe(F.col("_bad_role"))
    for c in ACTION_SHAPE[1:]:
        same = same & (F.col(c) == F.col(f"_bad_{c}"))
    uncovered = actions.join(bad, same)
    return uncovered.select("call_id", "actor", "role", "privilege", "database", "table_name", "column_name")


def action_shapes(spark: SparkSession, roles: Sequence[str]) -> DataFrame:
    """Every shape a logged call can take: each role, or none for a call
    without an actor, with each privilege a procedure needs
    (:data:`PROCEDURE_PRIVILEGES`)."""
    rows = sorted({(r, p, d, t, c or "*") for r in [*roles, None]
                   for privs in PROCEDURE_PRIVILEGES.values() for p, d, t, c in privs},
                  key=lambda row: tuple("" if v is None else v for v in row))
    return spark.createDataFrame(rows, "role string, privilege string, database string, "
                                       "table_name string, _target string")


def privilege_audit(spark: SparkSession, root: str, grants: Sequence[Grant] = tuple(DEFAULT_GRANTS),
                    revokes: Sequence[Grant] = tuple(DEFAULT_REVOKES),
                    includes: Sequence[tuple[str, str]] = tuple(DEFAULT_INCLUDES),
                    roles: Sequence[str] = DEFAULT_ROLES) -> DataFrame:
    """Logged procedure calls that no grant covers, one row per call and
    uncovered privilege.  Each caller (the call's user, or its account for
    credit updates) holds role ``roles[actor % n]``."""
    calls = read_table(spark, root, "procedure_calls")
    actor = F.coalesce("user_id", "customer_number")
    member = F.get(F.array(*[F.lit(r) for r in roles]), F.pmod(actor, F.lit(len(roles))).cast("int"))
    found = unauthorised(logged_actions(calls, member), grants, revokes, includes, roles,
                         action_shapes(spark, roles))
    # Repeated log rows are exact copies, so they give identical findings; removing
    # them after the match shuffles only the uncovered actions, not the whole log.
    return found.dropDuplicates(["call_id", "privilege", "database", "table_name", "column_name"])
