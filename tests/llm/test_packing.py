import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyspark.llm import packing, queries
from tests.llm.helpers import clashing, documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pieces_fill_sequences_and_give_the_texts_back(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").distinct()
    pieces = packing.pack(packing.tokenize(docs, TOKENIZER)).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id].append((p.piece, p.start, bytes(p.ids)))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(p.length for p in pieces)
    assert len(sequences) <= -(-total // 2048) + 2
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = docs.groupBy("doc_id").count().filter("count = 1").select("doc_id").join(docs, "doc_id").collect()
    for r in ids[:300]:
        want = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        own = sorted(texts.get(r.doc_id, []))
        assert np.frombuffer(b"".join(x[2] for x in own), np.uint32).tolist() == want
        assert [x[1] for x in own] == [2048 * k for k in range(len(own))]


def test_words_get_the_ids_of_the_whole_text():
    parts = ["a", "B", "\u00c9", "e\u0301", "'s", "'T", "s", ".", "!", "&&", "<|endoftext|>", "|", "1", "\u0130", "\u00df", "\u017f",
             "\u01c5", "\u0338", "=", "\u5b57", "\u03a3", "\u00a0", "\u2028", "\u00aa", "-", "'ll", " ", "\n"]
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(parts, rng.integers(1, 9))) for _ in range(20_000)]
    got = packing.WordTokenizer(TOKENIZER).encode([t.encode() for t in texts])
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, np.uint32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_marks_after_letters_of_all_scripts():
    rng = np.random.default_rng(11)
    letters = [chr(c) for c in range(0xAA, 0x30000) if chr(c).isalpha() and not 0x3400 < c < 0xD7A4]
    texts = [f"{rng.choice(['', 'a', 'é'])}{c}{rng.choice(list('.,!?-&'))}" for c in letters]
    got = packing.WordTokenizer(TOKENIZER).encode([t.encode() for t in texts])
    want = Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)
    for text, ids, one in zip(texts, got, want):
        assert np.frombuffer(ids, np.uint32).tolist() == one.ids, repr(text)


@pytest.mark.parametrize("mean,spread", [(5.5, 1.2), (6.5, 0.8), (4.0, 0.5), (7.2, 0.3)])
def test_plan_needs_no_more_sequences_than_best_fit(mean, spread):
    lengths = np.clip(np.random.default_rng(4).lognormal(mean, spread, 50_000), 1, 2048).astype(np.int64)
    wanted = np.bincount(lengths, minlength=2049)
    counts = [sum(times for _, times in plan) for plan in (packing.configurations(wanted, 2048), packing.best_fit(wanted, 2048))]
    assert -(-lengths.sum() // 2048) <= counts[0] <= counts[1]


def test_plan_holds_every_piece_once():
    rng = np.random.default_rng(2)
    for size, n in ((16, 40), (64, 5000), (2048, 100_000), (8, 0), (8, 1)):
        wanted = np.bincount(np.minimum(size, 1 + rng.geometric(4 / size, n)), minlength=size + 1)
        plan = packing.configurations(wanted, size)
        assert (sum((times * one for one, times in plan), np.zeros(size + 1, np.int64)) == wanted).all()
        lengths = np.arange(size + 1)
        assert all((one * lengths).sum() <= size for one, _ in plan)
        if n > 1000:
            assert sum(times for _, times in plan) <= 1.01 * (wanted * lengths).sum() / size + 1


def test_odd_rows(spark):
    texts = [None, "", "word", "word", "many words " * 20_000, "<|endoftext|> é\u00a0x"]
    got = packing.pack(packing.tokenize(clashing(documents(spark, texts)), TOKENIZER)).collect()
    assert sum(r.length == 1 for r in got if r.doc_id < 2) == 2
    assert len({(r.sequence_id, r.offset) for r in got}) == len(got)
    assert packing.pack(packing.tokenize(documents(spark, texts).limit(0), TOKENIZER)).count() == 0
    assert queries.packed_sequences.__doc__
