"""URL filter: all glob rules at once by a bit-parallel automaton.

Every rule becomes a glob over the canonical form of a URL: a dot, the host, and
the path.  The globs are packed side by side into 64-bit words, one bit per
symbol, and a batch of URLs is read character by character: one shift and one
mask move every rule over every URL (Shift-And).  A wildcard is a symbol that
keeps its bit set.  URLs that no host rule fits are judged by free patterns in the
same way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.shipping import ship_library


class Rule(NamedTuple):
    """``verdict`` for URLs whose host is ``host`` or a subdomain of it and whose path
    starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> list[bytes | str]:
        """Symbols: single bytes, ``host*`` (any run without a slash), ``any*`` (any run)."""
        return ["host*", *_bytes("." + self.host), *_bytes(self.path), "any*"]


class Pattern(NamedTuple):
    """``verdict`` for URLs whose canonical form ``.host/path`` matches ``pattern`` as a whole: ``*`` is any run
    of characters without a slash, ``**`` any run."""

    verdict: str
    pattern: str

    @property
    def glob(self) -> list[bytes | str]:
        found: list[bytes | str] = []
        for part in re.split(r"(\*\*?)", self.pattern):
            found += [{"*": "host*", "**": "any*"}[part]] if part.startswith("*") else _bytes(part)
        return found

    @property
    def literals(self) -> int:
        return len(self.pattern.encode()) - self.pattern.count("*")


#: Hosts that advertise, track or gamble, and pages that hold no text of their own.
PATTERNS = [
    *(Pattern("block", f"**.{name}.**/**") for name in ("*casino*", "*-bets", "*-pills", "adult*", "ads-*", "spam*")),
    *(Pattern("block", f"**{part}**") for part in ("/login", "/cart/", "/wp-admin/")),
    *(Pattern("block", f"*/**.{ending}") for ending in ("exe", "zip", "jpg", "png")),
]


def canonical(host: str, path: str) -> bytes:
    """``.host/path`` without user name, port and final dots of the host; percent codes of the path are decoded and its
    ``.`` and ``..`` segments resolved."""
    host = re.sub(r"\.*(:[0-9]*)?$", "", host.rpartition("@")[2], count=1)
    found = unquote_to_bytes(path) if "%" in path else path.encode()
    if b"/." in found:
        kept: list[bytes] = []
        segments = found.split(b"/")[1:]
        for segment in segments:
            if segment == b"..":
                del kept[-1:]
            elif segment != b".":
                kept.append(segment)
        if segments[-1] in (b".", b".."):
            kept.append(b"")
        found = b"/" + b"/".join(kept)
    return b"." + host.encode() + (found or b"/")


def _bytes(text: str) -> list[bytes]:
    return [bytes([b]) for b in text.encode()]


def host_of(url: str) -> Column:
    """Host: what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in
    lower case; empty for null and for URLs without ``://``."""
    found = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """Path: what follows the host up to ``?``, ``#`` or the end, unchanged."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


class Automaton:
    """Shift-And masks of several globs."""

    def __init__(self, globs: list[list[bytes | str]]):
        symbols = [s for g in globs for s in g]
        self.width = max(1, -(-len(symbols) // 64))
        self.step = np.zeros((256, self.width), np.uint64)  # symbols that a byte moves onto
        self.stay = np.zeros((256, self.width), np.uint64)  # wildcards that a byte keeps
        self.skip = np.zeros(self.width, np.uint64)  # wildcards, which may match nothing
        self.start = np.zeros(self.width, np.uint64)
        self.ends: list[tuple[int, np.uint64]] = []
        at = 0
        for glob in globs:
            for k, symbol in enumerate(glob):
                word, bit = at // 64, np.uint64(1 << at % 64)
                if symbol in ("host*", "any*"):
                    self.skip[word] |= bit
                    self.stay[:, word] |= bit
                    if symbol == "host*":
                        self.stay[ord("/"), word] &= ~bit
                else:
                    self.step[symbol[0], word] |= bit
                if k == 0:
                    self.start[word] |= bit
                at += 1
            self.ends.append(((at - 1) // 64, np.uint64(1 << (at - 1) % 64)))

    def _onward(self, state: np.ndarray) -> np.ndarray:
        """Each set bit moved to the next symbol, over the edges of the words too."""
        moved = state << np.uint64(1)
        moved[:, 1:] |= state[:, :-1] >> np.uint64(63)
        return moved & ~self.start

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """Which glob (column) matches which whole text (row)."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        data = np.frombuffer(b"".join(texts), np.uint8)
        first = np.cumsum(lengths) - lengths
        # A set bit says that the symbols up to this one have matched.
        state = np.tile(self.start & self.skip, (len(texts), 1))
        order = np.argsort(-lengths, kind="stable")
        going = len(texts)
        for k in range(int(lengths.max(initial=0))):
            while going and lengths[order[going - 1]] <= k:
                going -= 1
            rows = order[:going]
            byte = data[first[rows] + k]
            old = state[rows]
            new = (self._onward(old) & self.step[byte]) | (old & self.stay[byte])
            state[rows] = new | (self._onward(new) & self.skip)
        return np.stack([(state[:, w] & bit) != 0 for w, bit in self.ends], axis=1) if self.ends else \
            np.zeros((len(texts), 0), bool)


def filter_urls(pages: DataFrame, rules: list[Rule], url: str = "url", key: str = "page_id",
                default: str = "allow", patterns: list[Pattern] = PATTERNS) -> DataFrame:
    """Judge every row of ``pages``: ``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern``.

    The longest rule that fits a URL gives the verdict; of two of equal length the first in
    ``rules``.  A URL that no rule fits has a null ``rule`` and the verdict of the ``pattern`` with the most
    literal characters that matches its canonical form, again the first of equals.  If there is none, as for null and
    URLs without a host, the verdict is ``default``.  Repeated rows are judged alike and all kept.
    """
    ship_library(pages)
    df = pages.select(F.col(key).alias("key"), host_of(url).alias("host"), path_of(url).alias("path"))
    ranked = sorted(rules, key=lambda r: -len(r.name))
    free = sorted(patterns, key=lambda p: -p.literals)

    def first_fit(automaton: Automaton, texts: list[bytes]) -> np.ndarray:
        """Number of the first glob that matches each text; that of all globs if there is none."""
        fits = automaton.matches(texts)
        return np.concatenate((fits, np.ones((len(texts), 1), bool)), axis=1).argmax(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_host, by_pattern = Automaton([r.glob for r in ranked]), Automaton([p.glob for p in free])
        names = np.array([r.name for r in ranked] + [None], object)
        verdicts = np.array([r.verdict for r in ranked] + [default], object)
        shapes = np.array([p.pattern for p in free] + [None], object)
        free_verdicts = np.array([p.verdict for p in free] + [default], object)
        for batch in batches:
            urls = list(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()))
            best = first_fit(by_host, [f".{h}{p}".encode() for h, p in urls])
            verdict, shape = verdicts[best], np.full(len(urls), None, object)
            rest = np.array([k for k in np.flatnonzero(best == len(ranked)) if urls[k][0]], np.int64)
            found = first_fit(by_pattern, [canonical(*urls[k]) for k in rest])
            verdict[rest], shape[rest] = free_verdicts[found], shapes[found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(x, pa.string()) for x in (names[best], verdict, shape))],
                names=[*batch.schema.names, "rule", "verdict", "pattern"])

    kind = df.schema["key"].dataType.simpleString()
    return df.mapInArrow(run, f"key {kind}, host string, path string, rule string, verdict string, pattern string"
                         ).withColumnRenamed("key", key)
