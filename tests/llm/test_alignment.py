import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tallyspark.llm import alignment, queries
from tests.llm.helpers import clashing, documents

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def whole_text(text, byte_level, pieces, spelling):
    """Groups and links of one text, from the two libraries and the ends of all tokens."""
    if not text:
        return [], []
    a = byte_level.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    raw = [[bytes(spelling[c] for c in byte_level.id_to_token(i)) for i in a], []]
    for i in b:
        piece = pieces.id_to_piece(i)
        raw[1].append(bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode())
    if {b"".join(x) for x in raw} != {(" " + text).encode()}:
        return [], []
    ends = [np.cumsum([len(x) for x in side]).tolist() for side in raw]
    shared = sorted(set(ends[0]) & set(ends[1]))
    cuts = [[0, *(np.searchsorted(own, shared) + 1).tolist()] for own in ends]
    sides = [[ids[i:j] for i, j in zip(own, own[1:])] for ids, own in zip((a, b), cuts)]
    groups = ["|".join(",".join(map(str, side)) for side in pair) for pair in zip(*sides)]
    links = [(x[-1], y[-1]) for x, y in zip(*sides)]
    return groups, links


def expected(rows):
    """What the query should return for (doc_id, text) rows."""
    byte_level = Tokenizer.from_file(PATHS[0])
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    spelling = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in plain)}
    found = [(key, text, *whole_text(text, byte_level, pieces, spelling)) for key, text in rows]
    count = Counter(link for *_, links in found for link in links)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    out = []
    for key, text, groups, links in found:
        n_a, n_b = (sum(len(g.split("|")[k].split(",")) for g in groups) for k in (0, 1))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        out.append((key, n_a, n_b, len(groups), len(links), sum(count[x] == best[x[1]] for x in links),
                    sum(count[x] for x in links), digest))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_counts_of_whole_tables(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in queries.aligned_tokenizers(spark, root).collect()) == expected(rows)


def test_words_are_aligned_like_whole_texts():
    rng = np.random.default_rng(5)
    parts = ["a", "th", "in", "é", "é", "ड़", ".", "!", "'s", "<|endoftext|>", "<s>", "1", "字", "\r", "\n", "\t", "　",
             " ", " ", " ", "  ", "\x1f", "😀", "\0", "\x85"]
    texts = ["".join(rng.choice(parts, rng.integers(1, 10))) for _ in range(10_000)]
    aligner = alignment.Aligner(*PATHS)
    library = Tokenizer.from_file(PATHS[0])
    library.encode_special_tokens = True
    left = library.encode_batch([" " + t for t in texts], add_special_tokens=False)
    for text, words, a in zip(texts, aligner.align(texts), left):
        whole = aligner._align((" " + text).encode(), a.ids, aligner.second.encode(text))
        assert ";".join(w[3] for w in words) == (whole[3] if whole else ""), repr(text)


def test_odd_rows(spark):
    texts = [None, "", " ", "same é text", "same é text", "a ▁ b", "word é " * 50_000]
    docs = clashing(documents(spark, texts)).selectExpr("*", "'x' AS pairs", "'x' AS n_links", "'x' AS `row`", "'x' AS groups")
    rows = alignment.score_links(alignment.align(docs, *PATHS), *PATHS).orderBy("doc_id").collect()
    want = expected(enumerate(texts))
    assert [(r.doc_id, r.n_first, r.n_second, r.n_groups, r.n_links, r.n_best, r.count_sum) for r in rows] == [w[:7] for w in want]
    assert rows[0]["row"] == "x" and rows[5].n_first == 0
    assert alignment.score_links(alignment.align(docs.limit(0), *PATHS), *PATHS).count() == 0
