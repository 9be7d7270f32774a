"""Named reports and jobs over the lodging, wholesale and sales tables.

Every public job takes ``(spark, root)``, reads the tables it needs from
``root`` (one Parquet dataset per table) and returns a DataFrame.  Jobs that
store results write them below the session's checkpoint folder and return the
stored rows.  Each job module keeps, beside the job, DuckDB SQL that states the
same result; the tests compare the two.
"""
