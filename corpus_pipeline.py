"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder of
tables.  All but the last return the columns of ``documents``; ``run`` writes every result as
Parquet below the shared checkpoint folder and reads it again for the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import language, mixing, packing, simhash, substrings
from tallyspark.llm.sampling import held_out
from tallyspark.session import written
from tallyspark.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter.  ``lang`` becomes the
    predicted language."""
    model = language.fit(docs.filter(~held_out("doc_id")))
    found = language.identify(docs, model)
    if model.langs:
        found = found.filter(F.col("lang_pred") != "und").withColumn("lang", F.col("lang_pred"))
    return found.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep of each group of near duplicates the document with the lowest id.  Ids need not be unique: rows with
    different texts are different documents, and those without an id come last."""
    keyed = docs.withColumn("_row", F.struct(
        F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")))
    found = simhash.near_duplicates(keyed, key="_row")
    first = found.filter(F.col("_row") == F.col("component")).select("_row").distinct()
    return keyed.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def drop_repeated_substrings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut repeated windows of 35 words out of the texts.  Texts that lose no word stay as they are, and
    documents that lose every word go."""
    left = substrings.remove_repeats(docs)
    return left.filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))).withColumns(
        {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target sizes.  Null is a source of its own, and
    documents without words go; equal rows are taken equally often.  An empty table stays empty."""
    named = docs.withColumn("_row", F.xxhash64("doc_id", "source", "text"))
    copies = mixing.mix(named, key="_row").groupBy("_row").agg(F.max("copies").alias("_copies"))
    return named.join(copies, "_row").withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies")))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in sequences of 2048 tokens.  Only documents longer than a
    sequence are cut.  A null text counts as empty, and repeated rows are packed as often as they come."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.tokenize(docs.select("doc_id", "text"), path))


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", drop_repeated_substrings),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.split()[0].lower())
    return docs
