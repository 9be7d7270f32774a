"""Which tokens of two tokenizers stand for the same bytes, counted over a corpus.

Both tokenizers spell out the same bytes.  Where a token of each ends at the same byte, the two are
linked, and the places where that happens cut a text into groups.  Most groups hold the same
bytes as one token of each.  For those a fixed map from the first vocabulary to the second says all,
so they are counted in a vector with a place for every token.  Only links of the other groups
are counted as pairs, through a shuffle.

Neither tokenizer joins anything across the start of a word, so each different word with the blank before
it is aligned once and remembered.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.shipping import ship_library
from tallyspark.llm.words import slices
from tallyspark.session import written

#: Different words that a worker remembers before it drops those that it has not met for as long.
REMEMBERED = 250_000
#: The blanks at which a text may be cut: those after something other than white space.
WORD_START = re.compile(r"(?<=\S) ")
#: White space with a blank after it, where a text may not be cut.
NO_START = [chr(c) + " " for c in range(0x3001) if chr(c).isspace()]

#: How byte-level tokenizer files split a text before they merge.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Aligner:
    """Tokens of a byte-level tokenizer file and of a sentencepiece model, side by side."""

    def __init__(self, first: str, second: str):
        import sentencepiece
        import tiktoken
        with open(first, encoding="utf-8") as file:
            told = json.load(file)
        pre, vocab = told["pre_tokenizer"], told["model"]["vocab"]
        made = [vocab["".join(m) if isinstance(m, list) else m.replace(" ", "", 1)] for m in told["model"]["merges"]]
        if pre["type"] != "ByteLevel" or not pre["use_regex"] or pre["add_prefix_space"] or made != sorted(made):
            raise ValueError(f"{first} is no byte-level tokenizer that numbers its tokens by merge and keeps blanks with words")
        self.second = sentencepiece.SentencePieceProcessor(model_file=second)
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # bytes that are spelled by their own letter
        hidden = [b for b in range(0x100) if b not in shown]
        letters = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
        self.first_bytes = [b""] * (1 + max(vocab.values()))  # special tokens are ordinary text here
        for token, i in vocab.items():
            if i not in {t["id"] for t in told["added_tokens"]}:
                self.first_bytes[i] = bytes(letters[c] for c in token)
        #: The same tokenizer without the bookkeeping that the file's own library does for every call.
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
            raw: i for i, raw in enumerate(self.first_bytes) if raw})
        self.second_bytes, by_bytes = [], {}
        for i in range(self.second.get_piece_size()):
            piece = self.second.id_to_piece(i)
            if re.search(r"[^\s▁]▁", piece):
                raise ValueError(f"{second} has pieces that go on after a blank")
            raw = (b"" if self.second.is_control(i) or self.second.is_unknown(i) else
                   bytes([int(piece[3:-1], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode())
            self.second_bytes.append(raw)
            if raw and (raw not in by_bytes or not self.second.is_byte(i)):
                by_bytes[raw] = i
        #: For every first token the second token of the same bytes, or -1.
        self.same = [by_bytes.get(raw, -1) for raw in self.first_bytes]
        self.told = [f"{i}|{j}" for i, j in enumerate(self.same)]
        self.known: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}

    def _align(self, raw: bytes, a: list[int], b: list[int]) -> tuple | None:
        """Tokens of each, groups as text, first tokens of the regular groups, and linked pairs of the others."""
        first, second = self.first_bytes, self.second_bytes
        if [self.same[i] for i in a] == b and b"".join([first[i] for i in a]) == raw:
            return len(a), len(b), len(a), ";".join([self.told[i] for i in a]), array("q", a).tobytes(), b""
        if b"".join([first[i] for i in a]) != raw or b"".join([second[i] for i in b]) != raw:
            return None
        groups, regular, pairs = [], [], []
        j = from_i = from_j = ends_a = ends_b = 0
        for i, token in enumerate(a, 1):
            ends_a += len(first[token])
            while ends_b < ends_a:
                ends_b += len(second[b[j]])
                j += 1
            if ends_a == ends_b:
                if i - from_i == j - from_j == 1 and self.same[token] == b[from_j]:
                    regular.append(token)
                    groups.append(self.told[token])
                else:
                    pairs.append(token << 32 | b[j - 1])
                    groups.append(f"{','.join(map(str, a[from_i:i]))}|{','.join(map(str, b[from_j:j]))}")
                from_i, from_j = i, j
        return (len(a), len(b), len(groups), ";".join(groups),
                array("q", regular).tobytes(), array("q", pairs).tobytes())

    def learn(self, words: set[str]) -> None:
        """Align the words that are not known yet, each with a blank before it."""
        if len(self.known) > REMEMBERED:  # words that are still in use come back from the older ones
            self.older, self.known = self.known, {}
        fresh = words - self.known.keys()
        again = fresh & self.older.keys()
        self.known.update((w, self.older[w]) for w in again)
        new = list(fresh - again)
        if new:
            spaced = [f" {w}" for w in new]
            right = self.second.encode(new, num_threads=1)
            for word, text, a, b in zip(new, spaced, map(self.first.encode_ordinary, spaced), right):
                self.known[word] = self._align(text.encode(), a, b)

    def align(self, texts: list[str | None]) -> list[list[tuple]]:
        """The aligned words of each text; none for a text that the two do not spell alike."""
        split = []
        for text in texts:
            if text and (text[0] == " " or any(gap in text for gap in NO_START)):
                words = WORD_START.split(text)
            else:  # the same, but faster
                words = text.split(" ") if text else []
            if len(words) > 1 and not words[-1]:  # a blank at the end
                words[-2:] = [words[-2] + " "]
            split.append(words)
        self.learn({w for words in split for w in words})
        found = [list(map(self.known.__getitem__, words)) for words in split]
        return [[] if None in own else own for own in found]


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def _tally(parts: list[bytes]) -> tuple[list[int], list[int]]:
    """The different numbers in ``parts``, and how often each is there."""
    found, times = np.unique(np.frombuffer(b"".join(parts), np.int64), return_counts=True)
    return found.tolist(), times.tolist()


def align(docs: DataFrame, first: str, second: str, text: str = "text") -> DataFrame:
    """Cut every whole text into the smallest groups of tokens that both tokenizers end at the same byte.

    ``first`` is the path of a byte-level tokenizer file and ``second`` that of a sentencepiece model, on every
    executor.  Both read the text with a blank before it.  Instead of ``text`` the rows get ``n_first``,
    ``n_second`` and ``n_groups``; ``groups``, written ``a1,a2|b1;a3|b2,b3`` with the ids of each; ``regular``, the first
    tokens of the groups that hold the same bytes as one token of each, with ``regular_times``; and ``pairs``, the last
    tokens of the other groups as ``a << 32 | b``, with ``pairs_times``.

    A text that is null or empty, or that one of the two does not give back byte by byte, has no tokens.  Repeated
    rows stay, and other columns with the new names are replaced."""
    ship_library(docs)
    counts, tallies = ["n_first", "n_second", "n_groups"], ["regular", "regular_times", "pairs", "pairs_times"]
    own = [c for c in docs.columns if c not in (text, "groups", *counts, *tallies)]
    df = docs.select(F.struct(*own, *([] if own else [F.lit(0).alias("_")])).alias("own"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = first, second
        aligner = _ALIGNERS.get(paths) or _ALIGNERS.setdefault(paths, Aligner(*paths))
        for batch in slices(batches, "text"):
            rows = []
            for words in aligner.align(batch.column("text").to_pylist()):
                n_first, n_second, n_groups, groups, regular, pairs = zip(*words) if words else ((),) * 6
                rows.append((sum(n_first), sum(n_second), sum(n_groups), ";".join(groups), *_tally(regular), *_tally(pairs)))
            kinds = [pa.int64()] * 3 + [pa.string()] + [pa.list_(pa.int64())] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("own"), *(pa.array(list(c), kind) for c, kind in zip(zip(*rows), kinds))],
                names=["own", *counts, "groups", *tallies])

    out = df.mapInArrow(run, f"own {df.schema['own'].dataType.simpleString()}, {' bigint, '.join(counts)} bigint, "
                             f"groups string, {' array<bigint>, '.join(tallies)} array<bigint>")
    return out.select(*(F.col("own")[c].alias(c) for c in own), *counts, "groups", *tallies)


def regular_counts(aligned: DataFrame, tokens: int) -> np.ndarray:
    """How many regular groups the corpus has of each of the first tokenizer's ``tokens`` tokens.

    Every task counts in a vector of that length, and only the vectors' entries are added up by token."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(tokens, np.int64)
        for batch in batches:
            np.add.at(total, batch.column(0).flatten().to_numpy(), batch.column(1).flatten().to_numpy())
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["token", "times"])

    found = aligned.select("regular", "regular_times").mapInArrow(run, "token bigint, times bigint")
    total = np.zeros(tokens, np.int64)
    for row in found.groupBy("token").agg(F.sum("times").alias("times")).collect():  # a row for each token at most
        total[row["token"]] = row["times"]
    return total


def score_links(aligned: DataFrame, first: str, second: str) -> DataFrame:
    """Judge the links of every row by how often the corpus links the same two tokens.

    Takes what :func:`align` returns.  In place of its tallies the rows get ``n_links``, ``n_best`` (links whose
    count is the highest of all that their second token has, ties included) and ``count_sum`` (the counts of all links
    added up); all are 0 for rows without tokens."""
    ship_library(aligned)
    aligner = Aligner(first, second)
    tokens, pieces, same = len(aligner.same), len(aligner.second_bytes), np.array(aligner.same)
    new = ["n_links", "n_best", "count_sum"]
    own = [c for c in aligned.columns if c not in (*new, "regular", "regular_times", "pairs", "pairs_times")]
    stored = written(aligned.select(F.monotonically_increasing_id().alias("row"), F.struct(*own).alias("own"),
                                    "regular", "regular_times", "pairs", "pairs_times"), "aligned")

    regular = regular_counts(stored, tokens)
    links = stored.select("row", F.explode(F.arrays_zip("pairs", "pairs_times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.pairs_times").alias("times"))
    counted = written(links.groupBy("pair").agg(F.sum("times").alias("count")), "links")
    best = np.zeros(pieces, np.int64)
    np.maximum.at(best, same[same >= 0], regular[same >= 0])
    highest = counted.groupBy((F.col("pair") % (1 << 32)).alias("piece")).agg(F.max("count").alias("count"))
    for row in highest.collect():  # a row for each piece at most
        best[row["piece"]] = max(best[row["piece"]], row["count"])
    sent = aligned.sparkSession.sparkContext.broadcast((regular, (regular == best[same]) & (same >= 0), best))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, count = (batch.column(c).to_numpy() for c in ("pair", "count"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sent.value[2][pair % (1 << 32)] == count)],
                                             names=["pair", "count", "best"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, is_best, _ = sent.value
        for batch in batches:
            lists, times = batch.column("regular"), batch.column("regular_times").flatten().to_numpy()
            token, ends = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            sums = [np.concatenate([[0], np.cumsum(x)])[ends] for x in (times, times * is_best[token], times * count[token])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "own")), *(pa.array(np.diff(s)) for s in sums)],
                                             names=["row", "own", *new])

    others = links.join(counted.mapInArrow(mark, "pair bigint, count bigint, best boolean"), "pair").groupBy("row").agg(
        F.sum("times").alias("links"), F.sum(F.col("times") * F.col("best").cast("long")).alias("best"),
        F.sum(F.col("times") * F.col("count")).alias("counts"))
    kind = stored.schema["own"].dataType.simpleString()
    rows = stored.select("row", "own", "regular", "regular_times").mapInArrow(
        add, f"row bigint, own {kind}, {' bigint, '.join(new)} bigint").join(others, "row", "left")
    return rows.select(*(F.col("own")[c].alias(c) for c in own),
                       *((F.col(a) + F.coalesce(F.col(b), F.lit(0))).alias(a) for a, b in zip(new, ["links", "best", "counts"])))
