"""Loading JSON-lines documents with a declared schema and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyspark.sources.lines import placed_lines, with_line_numbers

#: Timestamp text format of documents: ISO-8601 with microseconds and offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def parse_documents(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add ``doc`` (the parsed struct) and ``ok`` to the column ``line``.

    A line is accepted only when it is a JSON object whose every field can be
    read as its declared type; unknown fields are ignored and absent ones are
    null.  Any other line (truncated, empty, plain text, a value of the wrong
    type) is rejected whole."""
    with_corrupt = StructType(list(schema.fields) + [StructField("_corrupt", StringType())])
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
            "timestampFormat": TIMESTAMP_FORMAT}
    parsed = lines.withColumn("doc", F.from_json("line", with_corrupt, opts))
    # Outside of strings, the first brace must close at the end of the line and only there.
    outline = F.regexp_replace("line", r'"(?:[^"\\]++|\\.)*+"', "")
    closes = F.regexp_replace(outline, r"[^{}]", "")
    tail = F.regexp_extract(outline, r"\}([^{}]*+)$", 1)
    ok = (F.ltrim("line").startswith("{") & F.col("doc").isNotNull() & F.col("doc._corrupt").isNull()
          & (F.btrim(tail) == "") & _one_object(closes))
    return parsed.withColumn("ok", F.coalesce(ok, F.lit(False)))


def _one_object(braces):
    """Whether braces close the first one only at their end."""
    state = F.aggregate(
        F.split(braces, ""), F.struct(F.lit(0).alias("open"), F.lit(0).alias("ended")),
        lambda s, c: F.struct(
            (s["open"] + F.when(c == "{", 1).when(c == "}", -1).otherwise(0)).alias("open"),
            (s["ended"] + F.when((c == "}") & (s["open"] == 1), 1).otherwise(0)).alias("ended")))
    return (state["open"] == 0) & (state["ended"] == 1)


def read_documents(spark: SparkSession, path: str, schema: StructType, accepted_path: str,
                   quarantine_path: str) -> DataFrame:
    """Read JSON lines at ``path`` with ``schema``; write accepted rows as a typed
    table to ``accepted_path`` and rejected lines, verbatim with their file and
    line number, to ``quarantine_path``.  Returns the accepted rows."""
    parsed = parse_documents(placed_lines(spark, path), schema)
    routed = parsed.select("file", "_start", "_id", F.when(~F.col("ok"), F.col("line")).alias("line"), "ok",
                           *[F.col(f"doc.{f.name}").alias(f.name) for f in schema.fields])
    stage = accepted_path.rstrip("/") + "_routed"
    routed.write.mode("overwrite").parquet(stage)
    stored = spark.read.parquet(stage)
    rejected = stored.filter(~F.col("ok")).select("file", "_start", "_id", "line")
    with_line_numbers(rejected, stored).select("file", "line_number", "line").write.mode("overwrite").parquet(quarantine_path)
    accepted = stored.filter("ok").select(*[f.name for f in schema.fields])
    accepted.write.mode("overwrite").parquet(accepted_path)
    return spark.read.schema(schema).parquet(accepted_path)


def append_documents(spark: SparkSession, target: str, batches, schema: StructType | None = None) -> DataFrame:
    """``insertMany`` into a collection stored as Parquet at ``target``: each
    batch is appended as it is, so batches may carry different fields,
    top-level or nested.  The collection is read back with the batches'
    schemas merged (or with ``schema`` when given); a field a document's batch
    lacked reads as null.  Batches must agree on the type of a field they
    share."""
    for batch in batches:
        batch.write.mode("append").parquet(target)
    reader = spark.read.schema(schema) if schema is not None else spark.read.option("mergeSchema", "true")
    return reader.parquet(target)
