"""Packing of tokenized texts into sequences of a fixed length.

Only the histogram of the piece lengths is needed to plan the packing, and it has
no more entries than a sequence has tokens.  A configuration is a multiset of
lengths that fit one sequence together.  Which configurations to use, and how often,
is a linear program with one constraint for each length.  It is solved by
multiplicative weights: a knapsack recursion finds the configuration worth most at
the current prices of the lengths, and the prices of lengths that are covered already
fall.  The solution is rounded down, and what it leaves over is packed best-fit.

The plan says where the n-th piece of each length goes, so the pieces are
numbered within their length and never moved to one place.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.shipping import ship_library
from tallyspark.llm.words import slices
from tallyspark.session import written

#: Different words whose tokens a worker remembers.
REMEMBERED = 2_000_000
#: Marks that may follow a word; without the bar, which special tokens hold.
PUNCTUATION = string.punctuation.replace("|", "").encode()
#: Last of the Latin letters that have one code point each in normalized text.
LAST_LATIN = "\u024f"


class WordTokenizer(dict):
    """Little-endian 32-bit token ids of words, each tokenized when it is first asked for.

    For byte-level tokenizers that never join text across white space, ignore case, and split
    letters from punctuation.  Normalizing and splitting take most of the time that one word needs,
    so words of Latin letters, which neither would change, go straight to the model."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel
        self.tokenizer = Tokenizer.from_file(path)
        self.split = self.tokenizer.model.tokenize
        self.spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, word: bytes) -> bytes:
        small = word if b"|" in word else word.lower()  # special tokens such as <|end|> have a case
        stem = small.rstrip(PUNCTUATION)
        if small != word:
            ids = self[small]
        elif stem != small and self.stays(stem[-4:].decode("utf-8", "ignore")[-1:]):
            ids = self[stem] + self[small[len(stem):]]
        elif small.isalpha():
            ids = array("I", [t.id for t in self.split(small.decode())]).tobytes()
        else:
            text = small.decode("utf-8", "replace")
            if text.isalpha() and max(text) <= LAST_LATIN and text == text.lower():
                ids = array("I", [t.id for t in self.split(self.spell(text)[0][0])]).tobytes()
            else:
                ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) < REMEMBERED:  # the frequent words are met first
            self[word] = ids
        return ids

    @staticmethod
    def stays(letter: str) -> bool:
        """Whether a letter is split from the marks after it.  Letters of other scripts may first be
        taken apart into a letter and a mark, which the tokenizer keeps with the marks that follow."""
        return letter.lower().isalpha() and letter <= LAST_LATIN

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Token ids of each text."""
        return [b"".join(map(self.__getitem__, (t if b"|" in t else t.lower()).split())) if t else b"" for t in texts]


_TOKENIZERS: dict[str, WordTokenizer] = {}


def tokenize(docs: DataFrame, tokenizer: str, text: str = "text", length: int = 2048, end: int = 0) -> DataFrame:
    """Cut every text into pieces of at most ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer file on every executor.  Each text's ids are
    followed by the id ``end``, also for a null or empty text.  Returns a row for each piece: the
    other columns of ``docs``, ``piece`` from 0, ``start`` (ids of the text before it), ``length`` and
    ``ids`` (little-endian 32-bit).  Only texts with more than ``length`` ids are cut.
    """
    ship_library(docs)
    new = ["piece", "start", "length", "ids"]
    own = [c for c in docs.columns if c != text and c not in new]
    df = docs.select(F.struct(*own, *([] if own else [F.lit(0).alias("_")])).alias("own"),
                     F.col(text).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _TOKENIZERS.get(tokenizer) or _TOKENIZERS.setdefault(tokenizer, WordTokenizer(tokenizer))
        mark = np.array([end], np.uint32).tobytes()
        for batch in slices(batches, "text"):
            row, piece, start, size, ids = [], [], [], [], []
            for i, tokens in enumerate(coder.encode(batch.column("text").to_pylist())):
                tokens += mark
                for k, a in enumerate(range(0, len(tokens), 4 * length)):
                    part = tokens[a:a + 4 * length]
                    row.append(i), piece.append(k), start.append(a // 4), size.append(len(part) // 4), ids.append(part)
            yield pa.RecordBatch.from_arrays(
                [batch.column("own").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(ids, pa.binary())],
                names=["own", *new])

    kind = df.schema["own"].dataType.simpleString()
    out = df.mapInArrow(run, f"own {kind}, piece int, start bigint, length bigint, ids binary")
    return out.select(*(F.col("own")[c].alias(c) for c in own), *new)


def best_configuration(price: np.ndarray, size: int) -> np.ndarray:
    """Count of each length in the sequence of ``size`` tokens that is worth most."""
    lengths = np.flatnonzero(price > 0)
    worth, choice = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    upto = np.searchsorted(lengths, np.arange(size + 1), "right")
    own = price[lengths]
    for room in range(1, size + 1):
        worth[room] = worth[room - 1]
        if upto[room]:
            value = worth[room - lengths[:upto[room]]] + own[:upto[room]]
            k = value.argmax()
            if value[k] > worth[room]:
                worth[room], choice[room] = value[k], lengths[k]
    counts, room = np.zeros(size + 1, np.int64), size
    while room:
        if choice[room]:
            counts[choice[room]] += 1
            room -= choice[room]
        else:
            room -= 1
    return counts


def configurations(wanted: np.ndarray, size: int, passes: int = 200) -> list[tuple[np.ndarray, int]]:
    """Configurations and how often to use each, for ``wanted[n]`` pieces of length n.
    Together they hold every piece exactly once.  Never more sequences than packing best-fit alone."""
    wanted = wanted.astype(np.int64)
    some = np.flatnonzero(wanted)
    if not len(some):
        return []
    base = np.zeros(size + 1)
    base[some] = (some / size) ** 1.01  # of equally full configurations the one with longer pieces
    used = np.zeros(size + 1)  # how much of each length the solution holds so far
    plan: dict[bytes, float] = {}
    for _ in range(passes):
        share = np.zeros(size + 1)
        share[some] = used[some] / wanted[some]
        one = best_configuration(base * np.exp(-0.2 * share), size)
        one = np.minimum(one, wanted)
        held = np.flatnonzero(one)
        times = 0.1 * (wanted[held] / one[held]).min()
        plan[one.tobytes()] = plan.get(one.tobytes(), 0.0) + times
        used += times * one
    most = (used[some] / wanted[some]).max()
    left, out = wanted.copy(), []
    for packed, times in plan.items():
        one, n = np.frombuffer(packed, np.int64), int(times / most)
        if n:
            out.append((one, n))
            left -= n * one
    plans = out + best_fit(left, size), best_fit(wanted, size)
    return min(plans, key=lambda made: sum(times for _, times in made))


def best_fit(wanted: np.ndarray, size: int) -> list[tuple[np.ndarray, int]]:
    """Best-fit decreasing for whole groups of equal sequences at a time."""
    free: dict[int, list[list]] = {}  # by room left: groups of [configuration, how many]
    for length in np.flatnonzero(wanted)[::-1].tolist():
        n = int(wanted[length])
        while n:
            room = min((r for r in free if r >= length), default=size)
            fits = room // length
            if room in free:
                one, times = free[room].pop()
                if not free[room]:
                    del free[room]
            else:
                one, times = np.zeros(size + 1, np.int64), -(-n // fits)
            full = min(times, n // fits)
            rest = n - full * fits if full < times else 0  # less than one sequence takes
            for count, each in ((full, fits), (1 if rest else 0, rest)):
                if count:
                    filled = one.copy()
                    filled[length] += each
                    free.setdefault(room - each * length, []).append([filled, count])
                    n -= count * each
                    times -= count
            if times and one.any():
                free.setdefault(room, []).append([one, times])
    return [(one, times) for groups in free.values() for one, times in groups]


class Plan:
    """Place of the n-th piece of each length."""

    def __init__(self, plan: list[tuple[np.ndarray, int]]):
        slots: dict[int, list[tuple[int, int, int]]] = {}
        taken: dict[int, int] = {}
        sequence = 0
        for one, times in plan:
            offset = 0
            for length in np.flatnonzero(one)[::-1].tolist():
                for _ in range(int(one[length])):
                    slots.setdefault(length, []).append((taken.get(length, 0), sequence, offset))
                    taken[length] = taken.get(length, 0) + times
                    offset += length
            sequence += times
        self.sequences = sequence
        self.slots = {k: np.array(v, np.int64) for k, v in slots.items()}

    def places(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces by length and number within the length, from 0."""
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        order = np.argsort(lengths, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            if len(own):
                table = self.slots[int(lengths[own[0]])]
                slot = table[np.searchsorted(table[:, 0], ranks[own], "right") - 1]
                sequence[own], offset[own] = slot[:, 1] + ranks[own] - slot[:, 0], slot[:, 2]
        return sequence, offset


def pack(pieces: DataFrame, size: int = 2048, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``.

    The rows of a sequence fill it from offset 0 without gaps, at most ``size`` tokens in
    all.  ``length`` must lie between 1 and ``size``.  An empty table gives an empty result.
    """
    ship_library(pieces)
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    stored = written(pieces.select(F.struct(*own).alias("own"), F.col(length).alias("length"),
                                   F.spark_partition_id().alias("part")), "pieces")
    counts = stored.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(F.col("length"), F.col("part"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    histogram = np.zeros(size + 1, np.int64)
    for row in stored.groupBy("length").count().collect():  # at most one row for each length up to size
        histogram[row["length"]] = row["count"]
    sent = pieces.sparkSession.sparkContext.broadcast(Plan(configurations(histogram, size)))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy(F.xxhash64("own"))) - 1
    ranked = stored.withColumn("rank", number).join(counts, ["length", "part"]).select(
        "own", "length", (F.col("rank") + F.col("before")).alias("rank"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = sent.value.places(*(batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank")))
            yield pa.RecordBatch.from_arrays([batch.column("own"), pa.array(sequence), pa.array(offset)],
                                             names=["own", "sequence_id", "offset"])

    kind = ranked.schema["own"].dataType.simpleString()
    out = ranked.mapInArrow(run, f"own {kind}, sequence_id bigint, offset bigint")
    return out.select(*(F.col("own")[c].alias(c) for c in own), "sequence_id", "offset")
