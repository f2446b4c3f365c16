"""Periodic runs in texts: stretches of words that repeat with a fixed period, such as looping output or boilerplate.

A run is a stretch of words, at least twice as long as its smallest period, that no neighbouring word extends. Each run is
made of copies of a Lyndon word, one that is smaller than all its proper suffixes; and that word is the longest Lyndon word
beginning at its place, under the usual order of words or under the opposite one. So the lengths of the longest Lyndon words under
both orders give one candidate for each place and order, and extending each as far as its period holds gives all runs.

The lengths are what the first phase of Baier's suffix sorting leaves behind: it groups suffixes by growing common
beginnings, and when a group is final, its beginning is the longest Lyndon word at all its places.

Every word of a run lies in some row of ``SEED`` words that recurs within the run, so only stretches covered by recurring
rows are searched. They are found for whole batches at once from hashes, and words are compared as written.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.llm.word_hashes import Words, not_space, word_runs
from tracklink.session import ship_package


def lyndon_lengths(values: list[int]) -> list[int]:
    """Length of the longest Lyndon word beginning at each place of a row of small whole numbers.

    Groups are visited from the largest down. When one is final, each of its places is appended to the nearest place
    before it that is still open. Places of one group that gained equally many parts move together into a new
    group just above their old one, those with more parts higher.
    """
    kinds = max(values) + 1
    members: list[list[int]] = [[] for _ in range(kinds)]
    for at, value in enumerate(values):
        members[value].append(at)
    group, size, above, below = list(values), [1] * kinds, list(range(1, kinds + 1)), list(range(-1, kinds - 1))
    lengths = [0] * len(values)
    #: The nearest open place at or before each place, counted from 1; 0 is none. Shortened whenever it is followed.
    open_at = list(range(len(values) + 1))
    now = kinds - 1
    above[now] = -1
    while now >= 0:
        length, mine = size[now], [at for at in members[now] if group[at] == now]
        for at in mine:
            lengths[at] = length
            open_at[at + 1] = at
        parts: Counter[int] = Counter()
        for at in mine:
            to = at
            while open_at[to] != to:
                open_at[to] = to = open_at[open_at[to]]
            open_at[at + 1] = to
            if to:
                parts[to - 1] += 1
        moved: defaultdict[tuple[int, int], list[int]] = defaultdict(list)
        for at, n in parts.items():
            moved[n, group[at]].append(at)
        for n, old in sorted(moved, reverse=True):
            new, places, higher = len(size), moved[n, old], above[old]
            for at in places:
                group[at] = new
            members.append(places)
            size.append(size[old] + n * length)
            above.append(higher)
            below.append(old)
            above[old] = new
            if higher >= 0:
                below[higher] = new
        now = below[now]
    return lengths


class Extensions:
    """How far two places of a row of numbers agree, forwards and backwards.

    Every stretch of 1, 2, 4, ... numbers has a name that only equal stretches share.
    """

    def __init__(self, values: np.ndarray):
        self.names = [values.astype(np.int32)]
        while (step := 1 << (len(self.names) - 1)) * 2 <= len(values):
            last = self.names[-1].astype(np.int64)
            _, names = np.unique(last[:-step] * (last.max() + 1) + last[step:], return_inverse=True)
            self.names.append(names.astype(np.int32))

    def forwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common stretch beginning at ``a`` and at ``b`` > ``a``."""
        return self._agree(a, b, 1)

    def backwards(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common stretch ending just before ``a`` and just before ``b`` > ``a``."""
        return self._agree(a, b, -1)

    def _agree(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        total = np.zeros(len(a), dtype=np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            names, step = self.names[k], 1 << k
            # The longest stretches may recur, each shorter one is taken at most once.
            while True:
                at, other = (a + total, b + total) if way > 0 else (a - total - step, b - total - step)
                fits = (other < len(names)) if way > 0 else (at >= 0)
                same = np.flatnonzero(fits)
                same = same[names[at[same]] == names[other[same]]]
                total[same] += step
                if k < len(self.names) - 1 or not len(same):
                    break
        return total


def runs_of(words: list, shortest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``shortest`` words, by start and period."""
    place: dict = {}
    values = np.array([place.setdefault(w, len(place)) for w in words], dtype=np.int64)
    extensions, found = Extensions(values), []
    at = np.arange(len(values))
    for order in (values, len(place) - 1 - values):
        period = np.array(lyndon_lengths(order.tolist()), dtype=np.int64)
        begin = at - extensions.backwards(at, at + period)
        length = at + period + extensions.forwards(at, at + period) - begin
        found.append(np.stack([begin, period, length])[:, length >= np.maximum(2 * period, shortest)])
    begin, period, length = np.unique(np.concatenate(found, axis=1), axis=1)
    return list(zip(begin.tolist(), length.tolist(), period.tolist()))


def _stretches(run: Words, seed: int) -> Iterator[tuple[int, int]]:
    """(first word, end) of the longest stretches of one text that are covered by rows of ``seed`` words occurring twice in it."""
    at, value = run.grams(seed)
    value = value ^ (run.row[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(value)
    same = value[order][1:] == value[order][:-1]
    twice = np.zeros(len(run.value) + 1, dtype=np.int64)
    for k in (order[1:][same], order[:-1][same]):
        twice[at[k]] = 1
    covered = np.cumsum(twice)
    covered[seed:] -= covered[:-seed].copy()
    covered = covered[:-1] > 0
    # Texts next to each other stay apart.
    begins = np.flatnonzero(covered & ~(np.concatenate(([False], covered[:-1])) & (np.diff(run.row, prepend=-1) == 0)))
    ends = np.flatnonzero(covered & ~(np.concatenate((covered[1:], [False])) & (np.diff(run.row, append=-1) == 0))) + 1
    return zip(begins.tolist(), ends.tolist())


_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_RUNS_ARROW = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))


def periodic_runs(docs: DataFrame, shortest: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: (id, runs, collapsed).

    Words are separated by ASCII white space and compared as written. ``runs`` lists (start, length, period), in words, of every run of
    at least ``shortest`` words, by start and period. ``collapsed`` is the text's words joined by single spaces,
    without the words that repeat the first period of a run. NULL and empty texts have no runs and collapse to ''. Rows with
    NULL or repeated ids are treated like any other, and an empty table gives an empty one. A text is searched whole by
    one task, which needs some hundred bytes for each of the words in its largest repetitive stretch. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # A run of length n and period p has n - p equal neighbours at distance p, and n is at least 2 * p.
    seed = -(-shortest // 2)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in word_runs(batch.column("text"), not_space()):
                found = _runs_in(run, seed, shortest)
                ids = batch.column("id").slice(run.rows.start, len(run.rows))
                texts = [_collapsed(run, k, found.get(k, ())) for k in range(len(run.rows))]
                listed = [[dict(zip(("start", "length", "period"), r)) for r in found.get(k, ())] for k in range(len(run.rows))]
                yield pa.RecordBatch.from_arrays([ids, pa.array(listed, _RUNS_ARROW), pa.array(texts, pa.binary()).cast(pa.string())],
                                                 names=["id", "runs", "collapsed"])

    fields = f"id {rows.schema['id'].dataType.simpleString()}, runs {_RUNS}, collapsed string"
    return rows.mapInArrow(search, fields).withColumnRenamed("id", id_col)


def _runs_in(run: Words, seed: int, shortest: int) -> dict[int, list[tuple[int, int, int]]]:
    """Runs of each text that has any, by its place among the rows."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    for begin, end in _stretches(run, seed):
        if end - begin < shortest:
            continue
        row = int(run.row[begin])
        before = begin - int(run.first[row])
        words = run.text(begin, end - 1).split()
        found.setdefault(row, []).extend((before + a, n, p) for a, n, p in runs_of(words, shortest))
    return found


def _collapsed(run: Words, row: int, runs: list[tuple[int, int, int]]) -> bytes:
    first, end = int(run.first[row]), int(run.first[row + 1])
    if first == end:
        return b""
    words = run.text(first, end - 1).split()
    if runs:
        steps = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            steps[start + period] += 1
            steps[start + length] -= 1
        words = [words[k] for k in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]
    return b" ".join(words)
