"""The Column helpers that SQL users need, registered as temporary SQL
functions, so reports written in Spark SQL label months and match statuses
the same way the DataFrame jobs do.  The bodies are SQL expressions, planned
and code-generated like any built-in; no Python runs per row."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallyspark.functions.dates import SPANISH_MONTHS

_NAMES = ", ".join(f"'{n}'" for n in SPANISH_MONTHS)

#: Temporary SQL functions: name -> (arguments, result type, body).
SQL_FUNCTIONS = {
    "month_name_es": ("m INT", "STRING",
                      f"CASE WHEN m BETWEEN 1 AND 12 THEN get(array({_NAMES}), m - 1) END"),
    "month_name_en": ("m INT", "STRING",
                      "CASE WHEN m BETWEEN 1 AND 12 THEN date_format(make_date(2000, m, 1), 'MMMM') END"),
    "norm_status": ("s STRING", "STRING", "lower(trim(s))"),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the :data:`SQL_FUNCTIONS` as temporary functions of
    the session; returns their names.  A month outside 1..12, or null, gives
    null."""
    for name, (args, result, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {result} RETURN {body}")
    return list(SQL_FUNCTIONS)
