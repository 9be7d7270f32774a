"""Removal of long word sequences that occur more than once in a corpus.

A window of ``length`` words is removed wherever its word sequence also starts
somewhere else.  Windows are found level by level: runs of a few words that
occur more than once are doubled in length, and only they, until the full length
is reached or nothing is left.

At the first level a window is represented by its anchor, the short run with the
lowest hash in the window.  Equal windows have equal anchors, and neighbouring
windows mostly share theirs, so a few percent of all positions are counted.  The
runs that occur more than once go to the next level as a bitmap of fixed size.
A run that hits it by chance is counted again at the next level and costs
time only; in the end the windows themselves are compared, by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.shipping import ship_library
from tallyspark.llm.words import hash_words, slices, split_all, window_hashes
from tallyspark.session import written

#: Bits of the bitmap that carries repeated runs to the next level (16 MB).
BITMAP_BITS = 1 << 27
_BUCKET = 32768  # bits in one row of bitmap_construct_agg


def levels(length: int) -> list[int]:
    """Run lengths from the first level to ``length``, each at most twice the last:
    35 gives 9, 18, 35."""
    found = [length]
    while found[0] > 10:
        found.insert(0, (found[0] + 1) // 2)
    return found


def anchors(grams: np.ndarray, count: int) -> np.ndarray:
    """Position of the lowest of ``count`` grams from each position on, the first if
    several are equal."""
    place = np.uint64(24)  # slices() keeps the words of a part under 2 ** 24, but for one long text
    if len(grams) >= 1 << 24:
        half = len(grams) // 2
        return np.concatenate((anchors(grams[:half + count - 1], count), half + anchors(grams[half:], count)))
    low = (grams >> place << place) | np.arange(len(grams), dtype=np.uint64)
    span = 1
    while span * 2 <= count:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < count:
        low = np.minimum(low[:len(low) - (count - span)], low[count - span:])
    return (low & np.uint64((1 << 24) - 1)).astype(np.int64)


def _candidates(texts: list[bytes | None], steps: list[int], length: int,
                repeated: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Windows whose runs at all levels in ``repeated`` occur more than once.

    Returns the hashes at the next level, one for each different run, then their
    positions, and the text and first word of each text."""
    words, counts = split_all(texts)
    h, ends = hash_words(words), np.cumsum(counts)
    first, none = ends - counts, np.zeros(0, np.int64)
    if len(h) < length:
        return none.view(np.uint64), none, none, first
    owner = np.repeat(np.arange(len(texts)), counts)
    starts = np.flatnonzero(owner[:len(h) - length + 1] == owner[length - 1:])
    if not len(starts):
        return none.view(np.uint64), none, none, first
    at = anchors(window_hashes(h, steps[0]), length - steps[0] + 1)[starts]
    for bitmap, step in zip(repeated, steps):
        at = np.minimum(at, starts + length - step)  # the run grows inside its window
        runs = window_hashes(h, step)[at]
        hit = _hits(bitmap, runs)
        starts, at = starts[hit], at[hit]
    step = steps[min(len(repeated), len(steps) - 1)]
    at = np.unique(np.minimum(at, starts + length - step))
    return window_hashes(h, step)[at], at, owner[at], first


def _hits(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64(BITMAP_BITS - 1)
    return (bitmap[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1) == 1


def _bitmap(often: DataFrame) -> np.ndarray | None:
    """Bitmap of the hashes in the column ``run``, None if there are none."""
    bits = often.select(F.col("run").bitwiseAND(BITMAP_BITS - 1).alias("bit"))
    rows = bits.groupBy(F.expr("bit div 32768").alias("bucket")).agg(
        F.bitmap_construct_agg(F.expr("bit % 32768")).alias("bits")).collect()
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in rows:
        start = row["bucket"] * _BUCKET // 8
        bitmap[start:start + _BUCKET // 8] = np.frombuffer(row["bits"], np.uint8)
    return bitmap if rows else None


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """``row_key`` and ``starts`` (sorted word positions) of all windows of ``length``
    words that occur more than once in ``docs`` (``row_key`` long, ``text`` binary)."""
    context, steps = docs.sparkSession.sparkContext, levels(length)
    found: list = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [np.frombuffer(b.value, np.uint8) for b in found]
        for batch in slices(batches, "text"):
            runs, at, owner, first = _candidates(batch.column("text").to_pylist(), steps, length, known)
            columns = [pa.array(runs.view(np.int64))]
            if len(known) == len(steps):
                keys = batch.column("row_key").to_numpy(zero_copy_only=False)
                columns += [pa.array(keys[owner]), pa.array((at - first[owner]).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["run", "row_key", "start"][:len(columns)])

    for _ in steps:
        # Stored, so that the join below reads both sides from shuffles of its own and a passage
        # that very many texts share can be split over several tasks.
        often = written(docs.mapInArrow(run, "run bigint").groupBy("run").count().filter("count > 1").select("run"),
                        "repeated-runs")
        bitmap = _bitmap(often)
        if bitmap is None:
            return docs.limit(0).select("row_key", F.array().cast("array<int>").alias("starts"))
        found = [*found, context.broadcast(bitmap.tobytes())]
    # The texts are read again rather than storing all windows, most of which are in no other text.
    windows = docs.mapInArrow(run, "run bigint, row_key bigint, start int")
    return windows.join(often, "run", "left_semi").groupBy("row_key").agg(
        F.sort_array(F.collect_set("start")).alias("starts"))


def covered(starts: np.ndarray, n: int, length: int) -> np.ndarray:
    """Which of ``n`` words lie in a window that begins at one of ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, n), -1)
    return np.cumsum(change[:n]) > 0


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 35) -> DataFrame:
    """Add to every row of ``docs`` what is left of its text.

    New columns: ``n_words`` and ``n_removed`` (long), ``kept_text`` (kept words joined by
    one space; the text itself if it loses no word) and ``kept_sha256`` (of the kept words joined by
    one space, as UTF-8, lower-case hex).  ``text`` itself is left out.  Every
    occurrence of a repeated window goes, the first too, in the same text or in
    others; equal texts of ``length`` words or more lose all their words.  Null, blank
    and shorter texts lose nothing.
    Columns of ``docs`` with the new names are replaced.
    """
    ship_library(docs)
    new = ["n_words", "n_removed", "kept_text", "kept_sha256"]
    docs = docs.drop(*(c for c in new if c != text))
    own = [c for c in docs.columns if c != text]
    # Equal texts have equal windows, so they share one key and one list of marks.
    keyed = docs.select(F.xxhash64(text).alias("row_key"), F.col(text).cast("binary").alias("text"),
                        F.struct(*own, *([] if own else [F.lit(0).alias("_")])).alias("own"))
    marks = repeated_windows(keyed.select("row_key", "text"), length)
    joined = keyed.join(marks, "row_key", "left").select("own", "text", "starts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for body, starts in zip(batch.column("text").to_pylist(), batch.column("starts")):
                words = body.split() if body else []
                kept = words
                if starts.is_valid:
                    gone = covered(starts.values.to_numpy(), len(words), length)
                    kept = [words[i] for i in np.flatnonzero(~gone).tolist()]
                left = b" ".join(kept)
                rows.append((len(words), len(words) - len(kept), body if kept is words else left, hashlib.sha256(left).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.string()))]
            columns[2] = columns[2].cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("own"), *columns], names=["own", *new])

    kind = joined.schema["own"].dataType.simpleString()
    out = joined.mapInArrow(run, f"own {kind}, n_words bigint, n_removed bigint, kept_text string, kept_sha256 string")
    return out.select(*(F.col("own")[c].alias(c) for c in own), *new)

