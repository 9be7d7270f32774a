import math
from collections import Counter

import pytest

from tallyspark.llm import ngram_lm
from tests.llm.helpers import clashing, documents, words


def plain_scores(texts):
    """The same scores by dictionaries over all texts."""
    one, two = Counter(), Counter()
    for t in texts:
        one.update(words(t))
        two.update(zip(words(t), words(t)[1:]))
    total, out = sum(one.values()), []
    for t in texts:
        w = words(t)
        own1, own2, s = Counter(w), Counter(zip(w, w[1:])), 0.0
        for i, x in enumerate(w):
            pair = two[w[i - 1], x] - own2[w[i - 1], x] if i else 0
            if pair > 0:
                s += math.log(pair / (one[w[i - 1]] - own1[w[i - 1]]))
            else:
                s += math.log(0.4 * max(one[x] - own1[x], 0.5) / max(1, total - len(w)))
        out.append(s)
    return out


TEXTS = ["the cat sat on the mat", "the cat sat on the hat", "a dog sat", None, "", " \n", "the cat sat on the mat",
         "the the the", "élan vital", "one", "word " * 3000]


@pytest.mark.parametrize("parts", [2_000_000, 50])
def test_scores_match_dictionaries(spark, monkeypatch, parts):
    monkeypatch.setattr(ngram_lm, "PART_NGRAMS", parts)
    monkeypatch.setattr(ngram_lm, "BATCH_CHARS", 100 * parts)
    got = ngram_lm.score_documents(clashing(documents(spark, TEXTS)).repartition(3)).orderBy("doc_id").collect()
    assert [r.log_score for r in got] == pytest.approx(plain_scores(TEXTS))
    assert [r.n_words for r in got] == [len(words(t)) for t in TEXTS]
    assert [r.mean_log_score is None for r in got] == [not words(t) for t in TEXTS]


def test_empty_table(spark):
    assert ngram_lm.score_documents(documents(spark, ["x"]).limit(0)).count() == 0
