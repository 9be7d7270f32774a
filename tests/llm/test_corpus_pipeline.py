import os

import corpus_pipeline
from tests.llm.helpers import clashing, documents


def test_each_stage_keeps_the_columns_and_acts(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, root).collect(), docs.schema)
        assert docs.columns == columns and docs.count() > 50
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).filter("`sum(length)` > 2048").count() == 0


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(100))
    texts = [None, "", "12 34", long, long, long + " end", "A text of its own", "x " * 20_000]
    for docs in (clashing(documents(spark, texts, doc_id=[1, 2, 3, 4, 4, 5, None, 7])), documents(spark, texts).limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, "").count() >= 0
    near = corpus_pipeline.drop_near_duplicates(spark, documents(spark, texts), "").collect()
    assert {r.doc_id for r in near} - {5} == {0, 2, 3, 6, 7}


def test_near_duplicates_with_shared_or_missing_ids(spark):
    one, two, three = ("".join(f"{w}{i} " for i in range(60)) for w in ("river", "table", "garden"))
    docs = documents(spark, [one, two, two, three, three, one], doc_id=[1, 1, None, None, None, 2])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, one), (1, two), (0, three)])
