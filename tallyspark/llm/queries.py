"""The operators of this subpackage applied to the tables of one folder.

Each function takes the session and the folder and returns one row for each row of
its table, or for each piece or query, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import (
    alignment, bpe, language, mixing, ngram_lm, packing, quality, search, simhash, substrings, topk, toxicity, urls,
)
from tallyspark.llm.sampling import held_out
from tallyspark.tables import table_path

#: Hosts and paths that may or may not be read.
URL_RULES = [
    urls.Rule("allow", "com"), urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"), urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
]


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge(_read(spark, root, "documents"))


def document_lm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Stupid-backoff score of every document under the corpus."""
    return ngram_lm.score_documents(_read(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document."""
    mixed = mixing.mix(_read(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """What every document keeps once repeated windows of 35 words are removed."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    return substrings.remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    docs = _read(spark, root, "documents").withColumn("held_out", held_out("doc_id"))
    model = language.fit(docs.filter(~F.col("held_out")))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule and verdict for the URL of every page."""
    return urls.filter_urls(_read(spark, root, "pages"), URL_RULES)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = _read(spark, root, "documents").withColumn("held_out", held_out("doc_id"))
    model = toxicity.fit(docs, _read(spark, root, "labels"))
    return toxicity.score(docs.select("doc_id", "held_out", "text"), model).drop("text")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.tokenize(_read(spark, root, "documents").select("doc_id", "text"), path)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = simhash.near_duplicates(_read(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one."""
    return topk.top_k(_read(spark, root, "embeddings"), "vec_id % 50 = 0")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that score highest for the text of every benchmark item."""
    return search.search(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common the matches are in all of them."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = alignment.align(_read(spark, root, "documents").select("doc_id", "text"), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"), *paths).select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best",
        "count_sum", "groups_sha256")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = bpe.encode(_read(spark, root, "documents").select("doc_id", "text"), path).drop("text")
    return bpe.decode(ids, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
