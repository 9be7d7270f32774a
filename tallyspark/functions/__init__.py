"""Column builders shared by the jobs.  Every function returns a native
:class:`~pyspark.sql.Column`, so expressions stay inside whole-stage codegen."""
from tallyspark.functions.documents import (
    json_field, json_type, json_is_number, json_number, has_json_field,
)
from tallyspark.functions.logic import first_match, bands, norm_status
from tallyspark.functions.sql import SQL_FUNCTIONS, register_sql_functions
