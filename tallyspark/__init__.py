"""tallyspark: relational reports, document operators, bulk changes, data-quality
checks and insert-driven streaming jobs for a lodging marketplace and a wholesale
business, written as PySpark DataFrame transformations.

Sub-packages:

* ``functions``  -- Column builders (dates, month names, JSON document typing, bands).
* ``operators``  -- reusable DataFrame operators (top-k, lookups, interval sweeps,
  upserts, key checks, document validation).
* ``sources``    -- readers for JSON documents and SQL ``INSERT`` dumps.
* ``streaming``  -- Structured Streaming jobs that react to inserted rows.
* ``plans``      -- helpers that inspect physical plans (pushed filters, read
  schemas, shuffles, Cartesian products, row-at-a-time Python).
* ``jobs``       -- the named reports and jobs bound to the lodging, wholesale and
  sales tables; each takes ``(spark, root)`` where ``root`` holds one Parquet file
  per table.
"""

__version__ = "0.1.0"
