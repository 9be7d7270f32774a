"""People of both businesses, found by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.logic import first_match
from tallyspark.tables import read_table

#: Compares texts without regard to case and accents, composed or not.
COLLATION = "UNICODE_CI_AI"

#: Where people are listed: table, key and the parts of the name.
PEOPLE = [("users", "user_id", ["name"]), ("employees", "employee_number", ["first_name", "last_name"]),
          ("accounts", "customer_number", ["contact_first_name", "contact_last_name"])]


def name_match(name: Column, text: str) -> Column:
    """How ``name`` holds ``text``: ``whole``, ``start``, ``inside`` or null, compared under :data:`COLLATION`."""
    told, sought = F.collate(name, COLLATION), F.collate(F.lit(text), COLLATION)
    return first_match([(told == sought, "whole"), (F.startswith(told, sought), "start"), (F.contains(told, sought), "inside")])


def find_people_by_name(spark: SparkSession, root: str, text: str = "mar") -> DataFrame:
    """Users, employees and wholesale contacts whose name holds ``text``.  Blanks around names and text don't count,
    wildcards have no meaning, and an empty text finds nobody."""
    sought = text.strip(" ")
    found = []
    for table, key, parts in PEOPLE:
        name = F.trim(reduce(lambda a, b: F.concat(a, F.lit(" "), b), map(F.col, parts)))
        people = read_table(spark, root, table).select(F.lit(table).alias("table_name"), F.col(key).alias("person_id"), name.alias("name"))
        found.append(people.withColumn("match", name_match(F.col("name"), sought)).filter(
            F.col("match").isNotNull() & F.lit(bool(sought))))
    return reduce(DataFrame.unionByName, found)


FIND_PEOPLE_BY_NAME_SQL = """
WITH p AS (
  SELECT 'users' AS table_name, user_id AS person_id, trim(name) AS name FROM users
  UNION ALL SELECT 'employees', employee_number, trim(first_name || ' ' || last_name) FROM employees
  UNION ALL SELECT 'accounts', customer_number, trim(contact_first_name || ' ' || contact_last_name) FROM accounts),
f AS (SELECT *, lower(strip_accents(name)) AS plain FROM p)
SELECT table_name, person_id, name, CASE WHEN plain = 'mar' THEN 'whole' WHEN starts_with(plain, 'mar') THEN 'start' ELSE 'inside' END AS match
FROM f WHERE contains(plain, 'mar')
"""
