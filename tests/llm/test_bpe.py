import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyspark.llm import bpe, queries
from tests.llm.helpers import clashing, documents

FOLDER = os.environ["TOKENIZER_DIR"]
TOKENIZER = os.path.join(FOLDER, "word_bpe_49k.json")


def test_random_texts_of_all_scripts_get_the_library_ids():
    rng = np.random.default_rng(7)
    parts = ["a", "B", "th", "in", "É", "é", "'s", "'LL", ".", "!", "<|endoftext|>", "<|EndOfText|>", "|", "1", "İ", "ß",
             "ड़", "ଡ଼", "ཀྵ", "שׁ", "ǅ", "̸", "字", "Σ", " ", " ", "😀", "\x1f", " ", "\n"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 10))) for _ in range(20_000)]
    texts += ["".join(map(chr, rng.integers(0x20, 0xD7FF, rng.integers(1, 8)))) + "." for _ in range(20_000)]
    texts += ["".join(rng.choice(list("abehinorst"), rng.integers(1, 30))) for _ in range(10_000)]
    texts += [c * n for c in ("a", "ha", "!", "é") for n in (1, 2, 3, 7, 40, 333)]
    coder, library = bpe.TrieTokenizer(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    for text, ids, want in zip(texts, coder.encode([t.encode() for t in texts]),
                               library.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == want.ids, repr(text)


def test_words_come_back_after_the_memory_is_full(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    coder = bpe.TrieTokenizer(TOKENIZER)
    first = coder.encode([b"some words, then some more words of other kinds"])[0].tolist()
    for text in (b"quite different ones", b"some words", b"again new things here"):
        coder.encode([text])
    assert coder.encode([b"some words, then some more words of other kinds"])[0].tolist() == first


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError):
        bpe.TrieTokenizer(os.path.join(FOLDER, "byte_bpe_50k.json"))  # keeps white space


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_digests_of_whole_tables(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = sorted(tuple(r) for r in queries.encoded_documents(spark, root).collect())
    library, want = Tokenizer.from_file(TOKENIZER), []
    for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(x.encode()).hexdigest()
                   for x in (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))]
        want.append((r.doc_id, len(ids), *digests))
    assert got == sorted(want)


def test_odd_rows(spark):
    long = "x" * 300_000 + " word" * 100_000
    docs = clashing(documents(spark, [None, "", "same", "same", long])).selectExpr("*", "'x' AS ids", "'y' AS decoded")
    rows = bpe.decode(bpe.encode(docs, TOKENIZER), TOKENIZER).orderBy("doc_id").collect()
    assert [len(r.ids) for r in rows[:2]] == [0, 0] and rows[1].decoded == "" and rows[2].ids == rows[3].ids
    assert rows[4].ids == Tokenizer.from_file(TOKENIZER).encode(long, add_special_tokens=False).ids
    assert rows[0]["size"] == "x"
    assert bpe.encode(docs.limit(0), TOKENIZER).count() == 0
    none = bpe.decode(spark.sql("SELECT CAST(NULL AS array<int>) AS ids, 1 AS k UNION ALL SELECT array(320), 2"), TOKENIZER)
    assert [r.decoded is None for r in none.orderBy("k").collect()] == [True, False]
