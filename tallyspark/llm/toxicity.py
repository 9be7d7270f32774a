"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds whole words and word stems that labelled texts show to be toxic.
Its trie is run together with Levenshtein automata: a state is the set of trie nodes
that are reachable with the edits spent so far.  These states are compiled into one table, so
that all words of a batch move through it together, one letter at a time.

By the characters around it, every hit is abuse or quotation.  A text scores as its worst hit,
by the share of toxic texts that training found for terms spelled right.  Misspelled hits count
alike, except ordinary words that only look like a term: training knows them by their clean texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.language import letters
from tallyspark.llm.sampling import held_out, sample_per_class
from tallyspark.llm.shipping import ship_library
from tallyspark.llm.words import slices

#: Characters on each side of a hit that tell quotation from abuse.
CONTEXT = 60
_REPORTED = re.compile(r"\b(said|says|called|calls|quote[ds]?|wrote|writes|word|term|slur|insult)\b", re.I)
_OPEN, _CLOSE = re.compile(r"[\"“„«‘]\S*(\s+\S+){0,6}\s*$"), re.compile(r"^\S*\s*(\S+\s+){0,6}\S*[\"”“»’]")


class Term(NamedTuple):
    """A toxic word, or with ``stem`` all words that begin like it."""

    text: str
    stem: bool


def learn_terms(texts: list[str], toxic: list[int]) -> list[Term]:
    """All words and stems, and the words of these stems, that occur in toxic texts alone, or nearly so,
    and too often for that to be chance.  Words of fewer than four letters count whole."""
    def starts(word: str) -> set[str]:
        return {word[:n] for n in range(min(4, len(word)), min(9, len(word) + 1))}

    seen, bad, words = Counter(), Counter(), defaultdict(Counter)
    for text, label in zip(texts, toxic):
        own = set(re.findall(r"[^\W\d_]+", text.lower()))
        parts = {p for w in own for p in starts(w)}
        seen.update(parts)
        if label:
            bad.update(parts)
    share = min(0.99, max(0.01, sum(map(bool, toxic)) / max(1, len(toxic))))
    chance = math.log(1000.0 * max(1, len(seen)))
    strong = {p for p, n in bad.items() if n >= 0.97 * seen[p] and n * -math.log(share) > chance}
    # Copies of one toxic text prove nothing, so occurrences count by the different words before them.
    before = defaultdict(set)
    for text, label in zip(texts, toxic):
        own = re.findall(r"[^\W\d_]+", text.lower()) if label else []
        for last, w in zip(["", *own], own):
            for p in starts(w) & strong:
                before[p].add(last)
                words[p][w] += 1
    strong = {p for p in strong if len(before[p]) * -math.log(share) > chance}
    stems = {p for p in strong if not any(p[:n] in strong for n in range(4, len(p)))}
    terms = []
    for stem in sorted(stems):
        # A stem matches when spelled right only, so the words seen more than once are terms too.
        often = [w for w, n in sorted(words[stem].items()) if n > 1]
        terms += [Term(w, False) for w in often]
        if max(words[stem].values()) < 0.9 * sum(words[stem].values()):  # else one word is the term itself
            terms.append(Term(stem, True))
    return terms


class LexiconAutomaton:
    """Deterministic automaton of all words within one edit of a term.

    Words of fewer than five letters and stems must match exactly.  ``verdict`` of a final
    state is 2 for a term spelled right, 1 for one edit, else 0."""

    def __init__(self, terms: Iterable[Term]):
        terms = list(terms)
        self.alphabet = sorted({c for t in terms for c in t.text})
        self.longest = max((len(t.text) + 1 for t in terms), default=0)
        trie: list[dict[str, int]] = [{}]
        word_end, stem_end, fuzzy = {}, set(), defaultdict(bool)
        for term in terms:
            node = 0
            for c in term.text:
                fuzzy[node] |= not term.stem and len(term.text) >= 5
                node = trie[node].setdefault(c, len(trie))
                if node == len(trie):
                    trie.append({})
            fuzzy[node] |= not term.stem and len(term.text) >= 5
            if term.stem:
                stem_end.add(node)
            else:
                word_end[node] = 1 if len(term.text) >= 5 else 0  # edits allowed
        hit = (-1, 0)  # a stem was read; nothing after it matters

        def closed(state: set) -> frozenset:
            """With the letters that the word may lack."""
            more = {(child, 1) for node, edits in state if node >= 0 and edits == 0 and fuzzy[node]
                    for child in trie[node].values() if fuzzy[child]}
            state = state | more
            return frozenset({hit} if hit in state else {s for s in state if s[1] == 0 or (s[0], 0) not in state})

        def step(state: frozenset, letter: str) -> frozenset:
            out = set()
            for node, edits in state:
                if node < 0:
                    return frozenset({hit})
                child = trie[node].get(letter)
                if child is not None and (edits == 0 or fuzzy[child]):
                    out.add(hit if child in stem_end and edits == 0 else (child, edits))
                if edits == 0 and fuzzy[node]:
                    out.add((node, 1))
                    out |= {(c, 1) for c in trie[node].values() if fuzzy[c]}
            return closed(out)

        start = closed({(0, 0)})
        states, rows, queue = {frozenset(): 0, start: 1}, {}, [frozenset(), start]
        while queue:
            state = queue.pop()
            row = []
            for letter in [*self.alphabet, ""]:
                new = step(state, letter)
                if new not in states:
                    states[new] = len(states)
                    queue.append(new)
                row.append(states[new])
            rows[states[state]] = row
        self.table = np.array([rows[i] for i in range(len(rows))], np.int32)
        self.verdict = np.zeros(len(rows), np.int8)
        for state, i in states.items():
            ends = [e for n, e in state if e <= (0 if n < 0 else word_end.get(n, -1))]
            self.verdict[i] = 2 - min(ends) if ends else 0

    def classes(self) -> np.ndarray:
        """Column of the table for each code point."""
        out = np.full(0x110000, len(self.alphabet), np.int16)
        for i, c in enumerate(self.alphabet):
            out[ord(c)] = i
        return out


def quoted(text: str, a: int, b: int) -> bool:
    """Whether ``text[a:b]`` is quoted or reported rather than said."""
    before, after = text[max(0, a - CONTEXT):a], text[b:b + CONTEXT]
    return bool(_OPEN.search(before) and _CLOSE.search(after)) or bool(_REPORTED.search(before[-25:]))


class Model:
    """A lexicon, the share of toxic texts for each kind of worst hit, and the ``harmless`` words near a term.

    Terms are toxic nearly always, so they share one rate."""

    def __init__(self, texts: list[str], toxic: list[int]):
        self.automaton = LexiconAutomaton(learn_terms(texts, toxic))
        self.rates, self.harmless, self._classes = np.zeros(3), frozenset(), None
        kinds, labels = self.worst(texts, misspelled=False), np.array(toxic, float)
        base = labels.mean() if len(labels) else 0.0
        for kind in range(3):
            own = labels[kinds == kind]
            self.rates[kind] = (own.sum() + 2 * base) / (len(own) + 2)
        self.harmless = self.ordinary([t for t, k in zip(texts, kinds) if k == 0], labels[kinds == 0])

    def ordinary(self, texts: list[str], labels: np.ndarray) -> frozenset[str]:
        """Words one edit from a term whose texts are labelled like texts without a term.  No text may have
        a term spelled right, which would explain its label."""
        lower = [t.lower() for t in texts]
        uses = {(lower[i][a:b], i) for i, a, b, _ in self.hits(lower) if not quoted(lower[i], a, b)}
        none, _, abuse = np.clip(self.rates, 0.001, 0.999)
        odds = defaultdict(float)
        for word, i in uses:
            odds[word] += math.log(abuse / none) if labels[i] else math.log((1 - abuse) / (1 - none))
        return frozenset(word for word, value in odds.items() if value < 0)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_classes": None}

    def hits(self, texts: list[str]) -> Iterator[tuple[int, int, int, int]]:
        """Text, first and last character, and verdict of every hit, in lower-cased texts."""
        if self._classes is None:
            self._classes = self.automaton.classes()
        codes = np.frombuffer(("\0".join(texts) + "\0").encode("utf-32-le", "replace"), np.uint32)
        inside = letters()[codes].view(np.int8)
        edge = np.diff(inside, prepend=np.int8(0))
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        column = self._classes[codes]
        state, going = np.ones(len(starts), np.int32), np.arange(len(starts))
        for k in range(self.automaton.longest + 1):
            going = going[(ends[going] - starts[going] > k) & (state[going] > 0)]
            state[going] = self.automaton.table[state[going], column[starts[going] + k]]
        verdict = self.automaton.verdict[state]
        first = np.cumsum([0] + [len(t) + 1 for t in texts])
        found = np.flatnonzero(verdict)
        owner = np.searchsorted(first, starts[found], "right") - 1
        yield from zip(owner.tolist(), (starts[found] - first[owner]).tolist(),
                       (ends[found] - first[owner]).tolist(), verdict[found].tolist())

    def worst(self, texts: list[str], misspelled: bool = True) -> np.ndarray:
        """Kind of the worst hit of each text: 2 abuse, 1 quotation, 0 none."""
        lower, kinds = [t.lower() for t in texts], np.zeros(len(texts), np.int64)
        for i, a, b, verdict in self.hits(lower):
            if kinds[i] < 2 and (verdict == 2 or misspelled and lower[i][a:b] not in self.harmless):
                kinds[i] = max(kinds[i], 1 if quoted(lower[i], a, b) else 2)
        return kinds


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
        per_class: int = 2000, max_chars: int = 20_000) -> Model:
    """Fit a model on about ``per_class`` whole texts of each label that are not held out, none longer than
    ``max_chars`` characters.  These bound what the driver holds."""
    rows = labels.select(key, label).filter(F.col(label).isin(0, 1) & ~held_out(key) & F.col(key).isNotNull())
    few = sample_per_class(rows.distinct(), label, key, per_class)
    found = docs.select(key, text).filter(F.length(text).between(1, max_chars)).join(
        F.broadcast(few), key).orderBy(key, text, label).collect()
    return Model([r[text] for r in found], [r[label] for r in found])


def score(docs: DataFrame, model: Model, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1, higher for text more likely toxic) and ``predicted`` (1 from ``threshold`` on,
    else 0) to every row of ``docs``.

    Whole texts are read, and nothing but the text.  Null and empty texts score like a text without
    hits.  Columns of ``docs`` with the new names are replaced.
    """
    ship_library(docs)
    own = [c for c in docs.columns if c not in ("score", "predicted")]
    df = docs.select(F.struct(*own).alias("own"), F.col(text).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            kinds = sent.value.worst([t or "" for t in batch.column("text").to_pylist()])
            found = sent.value.rates[kinds]
            yield pa.RecordBatch.from_arrays(
                [batch.column("own"), pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                names=["own", "score", "predicted"])

    kind = df.schema["own"].dataType.simpleString()
    out = df.mapInArrow(run, f"own {kind}, score double, predicted int")
    return out.select(*(F.col("own")[c].alias(c) for c in own), "score", "predicted")
