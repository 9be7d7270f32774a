"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; bit i is set if it is set in over half of the hashes
of the text's shingles.  Texts are linked when their fingerprints differ in at
most ``bits`` places, and linked texts form components.

Vantage-point trees find the links.  The 64 bits are cut into blocks, with one
tree for each.  Two fingerprints within ``bits`` of each other are within
``bits // blocks`` of each other in at least one block, so each tree is searched
with that smaller radius.  At each level a tree parts the fingerprints by their
Hamming distance from a vantage point; a fingerprint whose distance lies within
the radius of the boundary also visits the other side, all other branches are
ruled out by the triangle inequality.  The leaves are the shards: each is
compared by one task, exactly, on all 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import components
from tallyspark.llm.shipping import ship_library
from tallyspark.llm.words import slices
from tallyspark.session import written

#: Blocks of bits, one tree each.
BLOCKS = 3
#: Fingerprints that a leaf should hold; the trees deepen as the table grows.
LEAF = 2048


def fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """SimHash of the lower-cased (A-Z only) words of ``text``; 0 without words.
    A text with fewer words than a shingle is one shingle."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    last = ends[shingle - 1:] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), last.tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str, key: str, shingle: int = 4) -> DataFrame:
    """``key`` and ``fingerprint`` (long, two's complement) of every row of ``docs``."""
    ship_library(docs)
    df = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = np.array([fingerprint(x, shingle) for x in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(found.view(np.int64))], names=[key, "fingerprint"])

    kind = df.schema["key"].dataType.simpleString()
    return df.mapInArrow(run, f"`{key}` {kind}, fingerprint bigint")


def block_masks(blocks: int = BLOCKS) -> np.ndarray:
    """Masks that cut 64 bits into ``blocks`` parts."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    return np.array([sum(1 << k for k in range(a, b)) for a, b in zip(edges, edges[1:])], np.uint64)


def shards(codes: np.ndarray, mask: np.uint64, depth: int, radius: int, tree: int) -> tuple[np.ndarray, ...]:
    """Leaves of one tree that each code belongs to or has to visit.

    Returns the index of the code, the leaf, and whether it is the code's own leaf.
    Of two codes on different leaves only the one with the lower leaf travels.
    """
    at = np.arange(len(codes))
    leaf = np.zeros(len(codes), np.int64)
    own = np.zeros(len(codes), np.int64)
    width = int(np.bitwise_count(mask))
    draw = np.random.default_rng(1000 + tree)
    for _ in range(depth):
        vantage = draw.integers(0, 1 << 64, dtype=np.uint64)
        far = np.bitwise_count((codes[at] ^ vantage) & mask).astype(np.int64)
        side = (far > width // 2).astype(np.int64)
        # The ball around the code reaches over the boundary.
        both = np.where(side == 1, far - radius <= width // 2, far + radius > width // 2)
        # A visitor follows its own branch by distance too, as its neighbours may lie on either side.
        own = own * 2 + side
        at = np.concatenate((at, at[both]))
        leaf = np.concatenate((leaf * 2 + side, leaf[both] * 2 + 1 - side[both]))
        own = np.concatenate((own, own[both]))
    keep = leaf >= own
    return at[keep], leaf[keep], leaf[keep] == own[keep]


def linked(codes: np.ndarray, home: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that span all codes of a shard within ``bits`` of each other, where at
    least one of the two is at home there: each linked code with one before it.
    The pairs themselves are never listed."""
    order = np.argsort(~home, kind="stable")
    codes, homes = codes[order], int(home.sum())
    near = np.zeros(len(codes), bool)
    for a in range(0, homes, 256):
        rest = codes[a:]
        close = np.bitwise_count(codes[a:min(a + 256, homes), None] ^ rest[None, :]) <= bits
        close[np.arange(len(close)), np.arange(len(close))] = False
        near[a:] |= close.any(axis=0)
        near[a:a + len(close)] |= close.any(axis=1)
    open_ = np.flatnonzero(near)
    left, right = [], []
    while len(open_):
        found, open_ = [open_[0]], open_[1:]
        while found and len(open_):
            i = found.pop()
            close = np.bitwise_count(codes[open_] ^ codes[i]) <= bits
            if i >= homes:
                close &= open_ < homes
            if close.any():
                new = open_[close]
                open_ = open_[~close]
                left.append(np.full(len(new), codes[i]))
                right.append(codes[new])
                found += new.tolist()
    none = np.zeros(0, np.uint64)
    return (np.concatenate(left), np.concatenate(right)) if left else (none, none)


def links(codes: DataFrame, bits: int = 4, leaf: int = LEAF) -> DataFrame:
    """Links ``a``, ``b`` between different values of the column ``fingerprint``
    (distinct longs) that lie within ``bits`` of each other.  They span every group of
    near fingerprints and need not name all of its pairs."""
    ship_library(codes)
    depth = max(0, math.ceil(math.log2(max(1, codes.count()) / leaf)))
    radius = bits // BLOCKS

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = block_masks()
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            for tree, mask in enumerate(masks):
                at, shard, home = shards(own.view(np.uint64), mask, depth, radius, tree)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard * BLOCKS + tree), pa.array(own[at]), pa.array(home)],
                    names=["shard", "fingerprint", "home"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = linked(rows["fingerprint"].to_numpy().view(np.uint64), rows["home"].to_numpy(), bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    routed = codes.select("fingerprint").mapInArrow(route, "shard bigint, fingerprint bigint, home boolean")
    return routed.groupBy("shard").applyInPandas(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 4,
                    bits: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component``: the lowest key that can be
    reached over links of at most ``bits`` different bits, the own one included.

    One row per row of ``docs``.  Texts without words, null or blank, have
    fingerprint 0 and are linked like any other.  Equal fingerprints are one node, so
    large groups of copies cost no more than one text.  A row with a null key gets
    the lowest key of its component, null if there is none.
    """
    rows = written(fingerprints(docs, text, key, shingle), "simhash")
    codes = rows.select("fingerprint").distinct()
    roots = components(written(links(written(codes, "simhash-codes"), bits), "simhash-links"))
    rooted = rows.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "_root", F.coalesce("component", "fingerprint")).drop("component")
    # Stored, so that the join can split a root that very many texts share.
    lowest = written(rooted.groupBy("_root").agg(F.min(key).alias("component")), "simhash-lowest")
    return rooted.join(lowest, "_root").select(key, "fingerprint", "component")
