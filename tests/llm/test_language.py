import os

from tallyspark.llm import language, queries
from tests.llm.helpers import clashing, documents


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    got = [r for r in queries.document_languages(spark, root).collect() if r.held_out and r.lang_pred != "und"]
    assert len(got) > 150
    assert sum(r.lang_pred == langs[r.doc_id] for r in got) / len(got) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_rows(spark):
    known = documents(spark, ["the cat and the dog went there"] * 5 + ["der Hund und die Katze gingen"] * 5 + ["?"],
                      lang=["en"] * 5 + ["de"] * 5 + [None])
    texts = [None, "", "123 !?", "the dog", "die Katze", "THE CAT AND " * 20_000, "the dog"]
    got = language.identify(clashing(documents(spark, texts)), language.fit(known)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["und"] * 3 + ["en", "de", "en", "en"]
    assert [r.score > 0 for r in got] == [False] * 3 + [True] * 4
    unfitted = language.fit(known.limit(0))
    assert {r.lang_pred for r in language.identify(known, unfitted).collect()} == {"und"}
    assert language.identify(known.limit(0), unfitted).count() == 0


def test_a_text_is_read_alone():
    alone, together = language.presence(["abc"]), language.presence(["xyz", "abc", "de"])
    assert (alone[0] == together[1]).all() and alone.sum() == 6 + 3  # and runs into the end of the text
