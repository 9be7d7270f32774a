import os
from collections import Counter

import pytest

from tallyspark.llm import quality, queries
from tests.llm.helpers import clashing, documents, words


def measures(text):
    own = words(text)
    grams = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
    often = {g for g, n in Counter(grams).items() if n > 1}
    covered = {i + k for i, g in enumerate(grams) if g in often for k in range(5)}
    lines, dup = set(), 0
    for line in (text or "").split("\n"):
        if words(line):
            dup += line in lines
            lines.add(line)
    return (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(covered))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_measures_match_a_plain_count(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    texts = Counter((r.doc_id, *measures(r.text)) for r in spark.read.parquet(f"{root}/documents.parquet").collect())
    got = queries.document_quality(spark, root).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got) == texts
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in got)
    assert not any(r.kept and r.base_failed for r in got)


def test_a_failing_host_takes_its_documents_along(spark):
    good = " ".join(f"w{i}" for i in range(20))
    texts = ["short"] * 60 + [good] + [good] * 100 + [None, "", " \n\t"]
    hosts = ["spam"] * 61 + ["press"] * 100 + [None] * 3
    got = quality.judge(clashing(documents(spark, texts, source=hosts))).collect()
    assert len(got) == len(texts)
    assert {r.host: r.kept for r in got if r.n_words == 20} == {"spam": False, "press": True}
    assert all(r.n_words == 0 and r.base_failed for r in got if r.host is None)


def test_empty_table(spark):
    assert quality.judge(documents(spark, ["x"]).limit(0)).count() == 0
