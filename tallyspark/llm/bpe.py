"""Byte-pair encoding of texts, with the work on shared beginnings of words done once.

Byte-pair encoding has a property that a trie can use: a sequence of tokens is the encoding of its
text exactly if every token, and every two neighbouring tokens, would come out of the merges
unchanged.  So the encoding of a beginning of a word is known from its last token alone, and
that token follows from the last tokens of the shorter beginnings.

The new words of a batch are put in a trie and walked depth first, and every node gets its last
token from the nodes above it.  Sorted words are that trie: each shares with the one before it
the nodes of their common beginning, whose last tokens are still on the walk's path.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.shipping import ship_library
from tallyspark.llm.words import slices

#: Different words that a worker remembers before it drops those that it has not met for as long.
REMEMBERED = 400_000
#: Marks that may follow a word; without the bar, which special tokens hold.
MARKS = string.punctuation.replace("|", "")
#: Last of the Latin letters that have one code point each in normalized text.
LAST_LATIN = 0x24F
_NEVER = 1 << 62


class Merges:
    """The merges of a tokenizer, as rules on which tokens can stand side by side."""

    def __init__(self, vocab: dict[str, int], merges: Iterable, suffix: str):
        self.ids: list[int] = []     # number in the vocabulary
        self.parts: list[tuple[int, int] | None] = []
        self.born: list[int] = []    # rank of the merge that makes the token, -1 for single symbols
        self.length: list[int] = []  # in symbols
        self.inner: dict[str, int] = {}  # tokens within a word, by text
        self.final: dict[str, int] = {}  # tokens that end a word, by text without the suffix
        self.rank: dict[tuple[int, int], int] = {}
        self._apart: dict[tuple[int, int], bool] = {}
        merges = [tuple(m) if isinstance(m, (list, tuple)) else tuple(m.split(" ")) for m in merges]
        made = {a + b for a, b in merges}
        for text in vocab.keys() - made:
            if len(text.removesuffix(suffix)) == 1:
                self._add(text, vocab[text], None, -1, suffix)
        for rank, (left, right) in enumerate(merges):
            pair = self._find(left, suffix), self._find(right, suffix)
            if None in pair or self._find(left + right, suffix) is not None:
                raise ValueError(f"merge {rank} does not make a new token of earlier ones")
            self.rank[pair] = rank
            # a token that other merges would break up never comes out of its own text
            whole = self.length[pair[0]] and self.length[pair[1]] and self.apart(*pair, own=rank)
            self._add(left + right, vocab[left + right], pair, rank, suffix, whole)
        self._apart.clear()
        self.longest = max(self.length, default=1)

    def _add(self, text: str, number: int, parts, born: int, suffix: str, whole: bool = True) -> None:
        final = bool(suffix) and text.endswith(suffix) and text != suffix
        plain = text.removesuffix(suffix) if final else text
        (self.final if final else self.inner)[plain] = len(self.ids)
        self.ids.append(number), self.parts.append(parts), self.born.append(born)
        self.length.append(len(plain) if whole else 0)

    def _find(self, text: str, suffix: str) -> int | None:
        final = bool(suffix) and text.endswith(suffix) and text != suffix
        return self.final.get(text.removesuffix(suffix)) if final else self.inner.get(text)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens that stand at one edge of ``token`` while it is put together, each with the rank of
        the merge that takes it up."""
        out, until = [], _NEVER
        while True:
            out.append((token, until))
            if self.parts[token] is None:
                return out
            until, token = self.born[token], self.parts[token][side]

    def apart(self, left: int, right: int, own: int = -1) -> bool:
        """Whether no merge joins anything across the border of two tokens.

        A merge does so if its rank comes before the merges that take up its two parts.  Of equal merges the
        leftmost goes first.  ``own`` is a merge to leave out."""
        known = self._apart.get((left, right))
        if known is None:
            rank, ends = self.rank, self._edge(right, 0)
            known = not any(
                (r := rank.get((a, b), _NEVER)) < until_a and r <= until_b and r != own
                for a, until_a in self._edge(left, 1) for b, until_b in ends)
            if len(self._apart) < REMEMBERED:
                self._apart[left, right] = known
        return known

    def last(self, text: str, end: int, path: list[int], tokens: dict[str, int]) -> int:
        """The last token of ``text[:end]``, where ``path[i]`` is the last one of ``text[:i]``."""
        length, known = self.length, self._apart
        for start in range(max(0, end - self.longest), end):
            token = tokens.get(text[start:end])
            if token is not None and length[token]:
                if not start:
                    return token
                fits = known.get((path[start], token))
                if fits or fits is None and self.apart(path[start], token):
                    return token
        raise ValueError(f"no token for {text[end - 1]!r}")

    def encode_words(self, words: set[str]) -> Iterator[tuple[str, list[int]]]:
        """Each word and its token ids, in the depth-first order of their trie."""
        path, before = [-1], ""  # last token of every beginning of the word before
        final = self.final or self.inner
        for word in sorted(words):
            shared, most = 0, min(len(path) - 1, len(word))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del path[shared + 1:]
            for end in range(len(path), len(word)):
                path.append(self.last(word, end, path, self.inner))
            ids, token, end = [], self.last(word, len(word), path, final), len(word)
            while True:
                ids.append(self.ids[token])
                end -= self.length[token]
                if not end:
                    break
                token = path[end]
            ids.reverse()
            yield word, ids
            before = word


class TrieTokenizer:
    """Token ids of whole texts, as the ``tokenizers`` library gives them for the same file.

    The library normalizes and splits each different run of characters between white space once; the
    words that come out are encoded here.  Special tokens in a text are found before that."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        model, pre = told["model"], json.dumps(told["pre_tokenizer"])
        if (model["type"] != "BPE" or model.get("dropout") or model.get("continuing_subword_prefix")
                or model.get("ignore_merges") or '"ByteLevel"' not in pre or '"Removed"' not in pre
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in told["added_tokens"])):
            raise ValueError(f"{path} is no byte-level BPE tokenizer that drops white space")
        self.library = Tokenizer.from_file(path)
        self.merges = Merges(model["vocab"], model["merges"], model.get("end_of_word_suffix") or "")
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        names = sorted(self.special, key=len, reverse=True)
        self.cut = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.latin = {c: spell(chr(c))[0][0] for c in range(ord("A"), LAST_LATIN + 1) if chr(c).isalpha()}
        self.plain = self._splits_plainly()
        self.known: dict[bytes, bytes] = {}  # ids by run of characters
        self.older: dict[bytes, bytes] = {}

    def _splits_plainly(self) -> bool:
        """Whether the file lower-cases letters and splits them from the marks after them."""
        return [w for w, _ in self._split("Straße...\"!")] == ["".join(self.latin[ord(c)] for c in "straße"), "...\"!"]

    def _split(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        normal = self.library.normalizer
        return self.library.pre_tokenizer.pre_tokenize_str(normal.normalize_str(text) if normal else text)

    def _words(self, run: bytes) -> list[str | int]:
        """Words, spelled in the letters of the byte-level alphabet, and ids of special tokens."""
        text = run.decode("utf-8", "replace")
        stem = text.rstrip(MARKS).lower()
        if self.plain and stem.isalpha() and ord(max(stem)) <= LAST_LATIN and "|" not in text:
            tail = text[len(stem):]  # letters up to that one keep their number when lower-cased
            return [stem.translate(self.latin), tail] if tail else [stem.translate(self.latin)]
        out: list[str | int] = []
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                out += [w for w, _ in self._split(part)]
        return out

    def learn(self, runs: set[bytes]) -> None:
        """Encode the runs of characters that are not known yet."""
        if len(self.known) > REMEMBERED:  # words that are still in use come back from the older ones
            self.older, self.known = self.known, {}
        fresh = runs - self.known.keys()
        again = fresh & self.older.keys()
        self.known.update((run, self.older[run]) for run in again)
        split = {run: self._words(run) for run in fresh - again}
        ids = {word: array("i", found).tobytes() for word, found in self.merges.encode_words(
            {w for own in split.values() for w in own if isinstance(w, str)})}
        for run, own in split.items():
            self.known[run] = b"".join([ids[w] if isinstance(w, str) else array("i", [w]).tobytes() for w in own])

    def encode(self, texts: list[bytes | None]) -> list[np.ndarray]:
        """Token ids of each text."""
        runs = [t.split() if t else [] for t in texts]
        self.learn({run for own in runs for run in own})
        return [np.frombuffer(b"".join(map(self.known.__getitem__, own)), np.int32) for own in runs]


_TOKENIZERS: dict[str, TrieTokenizer] = {}


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every whole text as ``ids`` (array of int), special tokens of a text included.

    ``tokenizer`` is the path of a byte-level BPE file on every executor; a file of another kind is an error.
    Null and empty texts have no ids, and each row is encoded by itself, so repeated rows stay.  A column
    named like the new one is replaced."""
    ship_library(docs)
    own = [c for c in docs.columns if c != ids]
    df = docs.select(F.struct(*own).alias("own"), F.col(text).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _TOKENIZERS.get(tokenizer) or _TOKENIZERS.setdefault(tokenizer, TrieTokenizer(tokenizer))
        for batch in slices(batches, "text"):
            found = coder.encode(batch.column("text").to_pylist())
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([batch.column("own"), lists], names=["own", "ids"])

    out = df.mapInArrow(run, f"own {df.schema['own'].dataType.simpleString()}, ids array<int>")
    return out.select(*(F.col("own")[c].alias(c) for c in own), F.col("ids").alias(ids))


def decode(rows: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that the tokenizer file gives back for an array of token ids, special tokens included.

    A null array gives a null text and an empty one an empty text."""
    ship_library(rows)
    own = [c for c in rows.columns if c != text]
    df = rows.select(F.struct(*own).alias("own"), F.col(ids).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer
        library = Tokenizer.from_file(tokenizer)
        names = pa.array([library.id_to_token(i) for i in range(library.get_vocab_size())])
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, len(batch), 200)):
                column = part.column("ids")
                if library.decoder is None:  # the tokens side by side, which Arrow can join
                    tokens = pa.ListArray.from_arrays(
                        pc.subtract(column.offsets, column.offsets[0]), names.take(column.flatten()))
                    texts = pc.if_else(column.is_valid(), pc.binary_join(tokens, " "), None)
                else:
                    texts = pa.array([None if x is None else library.decode(x, skip_special_tokens=False)
                                      for x in column.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("own"), texts], names=["own", "text"])

    out = df.mapInArrow(run, f"own {df.schema['own'].dataType.simpleString()}, text string")
    return out.select(*(F.col("own")[c].alias(c) for c in own), F.col("text").alias(text))
