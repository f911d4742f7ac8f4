"""Finds stretches of text that repeat one passage over and over, word by word, and cuts them to one copy.

A run is a stretch whose words recur after a fixed number of words, its period, at least three times in a row, and that
no neighbouring word continues.

Words are appended one by one to a suffix automaton. Every state remembers where its words last ended. The states on the
way from the newest one to the root are the endings of the text so far, and neighbours that last ended at the same place
form one segment; each append recolours that way in whole segments, as the access operation of a link-cut tree does.
Before it does, a segment tells the longest ending that stood `distance` words earlier. If it is no shorter than the
distance, the text ends in a square of that period, and with every further word the square extends to the whole run.

In a run, every phrase of a few words recurs. Stretches of text where none does cannot hold a run and are passed over,
which leaves the automaton about a tenth of ordinary text.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridelens.llm.buffers import mix, slices
from ridelens.llm.words import distinct_words

LEAST_WORDS = 24
LEAST_REPEATS = 3

_STEP = np.uint64(0x9E3779B97F4A7C15)


class SuffixAutomaton:
    """The suffix automaton of a growing sequence, with the last end of every state before the newest item.

    States that last ended at the same place form a path down the tree of suffix links. A path holds its states from top
    to bottom beside their lengths, so that a state is found in it by its length.
    """

    def __init__(self) -> None:
        self.length, self.link, self.edges = [0], [-1], [{}]
        self.path = [-1]  # of each state
        self.lengths: list[list[int]] = []  # of each path, as are the next two
        self.states: list[list[int]] = []
        self.end: list[int] = []
        self.size, self.last = 0, 0

    def append(self, item: int) -> Iterator[tuple[int, int]]:
        """Appends an item; yields (distance, length): the longest ending that last ended `distance` items earlier."""
        length, link, edges = self.length, self.link, self.edges
        new, state = len(length), self.last
        self.size += 1
        length.append(self.size)
        link.append(0)
        edges.append({})
        self.path.append(-1)
        while state >= 0 and item not in edges[state]:
            edges[state][item] = new
            state = link[state]
        if state >= 0:
            target = edges[state][item]
            link[new] = target if length[target] == length[state] + 1 else self._split(state, item, target)
        self.last = new
        return self._recolour(new)

    def _split(self, state: int, item: int, target: int) -> int:
        """Gives the endings of `target` that continue `state` a state of their own, just above it."""
        length, link, edges = self.length, self.link, self.edges
        upper, path = len(length), self.path[target]
        at = bisect_left(self.lengths[path], length[target])
        length.append(length[state] + 1)
        link.append(link[target])
        edges.append(edges[target].copy())
        self.path.append(path)
        self.lengths[path].insert(at, length[upper])
        self.states[path].insert(at, upper)
        while state >= 0 and edges[state].get(item) == target:
            edges[state][item] = upper
            state = link[state]
        link[target] = upper
        return upper

    def _recolour(self, new: int) -> list[tuple[int, int]]:
        """Makes the way from the root to `new` one path that ends here, and returns what its segments were."""
        segments, pieces, state = [], [], self.link[new]
        while state:
            path = self.path[state]
            size = self.length[state]
            segments.append((self.size - self.end[path], size))
            pieces.append((path, bisect_right(self.lengths[path], size)))
            state = self.link[self.states[path][0]]
        # the largest piece keeps its path if it is most of it; the others and the rest of that path move
        keep = max(range(len(pieces)), key=lambda i: pieces[i][1], default=-1)
        if keep >= 0 and 2 * pieces[keep][1] >= len(self.lengths[pieces[keep][0]]):
            path, cut = pieces[keep]
            if cut < len(self.lengths[path]):
                self._new_path(self.lengths[path][cut:], self.states[path][cut:], self.end[path])
                del self.lengths[path][cut:], self.states[path][cut:]
        else:
            keep, path = len(pieces), self._new_path([], [], 0)
        above = self._take(pieces[keep + 1 :], path)
        below = self._take(pieces[:keep], path)
        if above[0]:
            self.lengths[path][:0], self.states[path][:0] = above
        self.lengths[path] += below[0]
        self.states[path] += below[1]
        self.lengths[path].append(self.length[new])
        self.states[path].append(new)
        self.path[new], self.end[path] = path, self.size
        return segments

    def _take(self, pieces: list[tuple[int, int]], to: int) -> tuple[list[int], list[int]]:
        """Removes the tops of some paths, given from bottom to top, and returns them from top to bottom."""
        lengths, states = [], []
        for path, cut in reversed(pieces):
            lengths += self.lengths[path][:cut]
            states += self.states[path][:cut]
            del self.lengths[path][:cut], self.states[path][:cut]
        for state in states:
            self.path[state] = to
        return lengths, states

    def _new_path(self, lengths: list[int], states: list[int], end: int) -> int:
        for state in states:
            self.path[state] = len(self.end)
        self.lengths.append(lengths)
        self.states.append(states)
        self.end.append(end)
        return len(self.end) - 1


def runs(items: list[int], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least `least` items and LEAST_REPEATS periods, in order."""
    automaton, found = SuffixAutomaton(), {}
    for end, item in enumerate(items, 1):
        for period, size in automaton.append(item):
            if (LEAST_REPEATS - 1) * period <= size and size + period >= least:
                found[end - size - period, period] = end
    return sorted((start, end - start, period) for (start, period), end in found.items())


def recurring_stretches(codes: np.ndarray, at: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(text, start, end) of the stretches in which every phrase recurs in the same text; every run lies in one.

    A run of n >= least words and a period of at most n/3 has a copy of each of its phrases of least/3 + 1 words one
    period before or after it.
    """
    phrase = least // 3 + 1
    n = len(codes) - phrase + 1
    if n <= 0:
        return
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    hashes = text[:n].astype(np.uint64)
    for i in range(phrase):
        hashes = hashes * _STEP + mix(codes[i : n + i].astype(np.uint64) + np.uint64(1))
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    recurs = np.zeros(n + 1, bool)
    recurs[order[1:][same]] = recurs[order[:-1][same]] = True
    recurs[:n] &= text[:n] == text[phrase - 1 :]
    edges = np.flatnonzero(np.diff(recurs, prepend=False))
    for start, end in edges.reshape(-1, 2).tolist():
        if end - start + phrase - 1 >= least:
            yield int(text[start]), start - int(at[text[start]]), end + phrase - 1 - int(at[text[start]])


def _find(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            _, codes, at = distinct_words(part["text"])
            found = [[] for _ in range(len(part))]
            for text, start, end in recurring_stretches(codes, at, least):
                items = codes[at[text] + start : at[text] + end].tolist()
                found[text] += [(start + a, n, period) for a, n, period in runs(items, least)]
            collapsed = []
            for text, in_text in zip(part["text"].to_pylist(), found, strict=True):
                words = (text or "").encode().split()
                if in_text:
                    kept = np.ones(len(words), bool)
                    for start, n, period in in_text:
                        kept[start + period : start + n] = False
                    words = [words[i] for i in np.flatnonzero(kept).tolist()]
                collapsed.append(b" ".join(words))
            flat = np.array([r for in_text in found for r in in_text], np.int64).reshape(-1, 3)
            fields = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], ["start", "length", "period"])
            offsets = pa.array(np.cumsum([0, *map(len, found)]).astype(np.int32))
            yield pa.record_batch(
                {
                    "doc_id": part["doc_id"],
                    "runs": pa.ListArray.from_arrays(offsets, fields),
                    "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string()),
                }
            )


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Finds the runs of each text of `docs` (doc_id, text) and leaves one period of each.

    Words stand between ASCII white space. Returns doc_id; runs, an array of (start, length, period) in words, by start
    and then period; and collapsed, the words that no run repeats, joined by one space.

    A null, empty or blank text has no words. Repeated rows and null ids are treated like any others, other columns are
    ignored, and an empty table gives no rows. Texts are read whole; memory grows with the longest stretch of a text
    that recurs in it, by about half a kilobyte a word.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _find(batches, least_words), schema)
