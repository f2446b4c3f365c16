"""Benchmark decontamination: find and remove training text that repeats evaluation items.

Items are cut into windows of consecutive words (``window``, 10 by default; a shorter item is one window).
The windows' hashes go to every executor as a set; tasks hash all windows of their documents, look them up,
and compare the words of each hit with the item's words. The set's size is bounded: items are dealt into
blocks of at most ``block_bytes`` of text, and the documents pass one block after another, so a larger
benchmark means more passes, not a larger broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.llm.tables import stored
from tracklink.llm.word_hashes import letters_and_digits, word_runs
from tracklink.session import ship_package

#: Largest text of the items broadcast at once.
BLOCK_BYTES = 16 << 20

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NOT_WORD = re.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _normal(text: bytes) -> bytes:
    """Lower-cased words (letters, digits and non-ASCII characters) joined by single spaces."""
    return b" ".join(w for w in _NOT_WORD.split(text.lower()) if w)


class WindowSet:
    """Windows of a block of items: for each length, sorted hashes with a bit table before them."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        found: dict[int, dict[int, dict[bytes, set]]] = {}
        if items:
            texts = pa.array([text for _, text in items], pa.large_string())
            for run in word_runs(texts, letters_and_digits()):
                for k, (a, b) in enumerate(zip(run.first[:-1], run.first[1:])):
                    n = min(window, int(b - a))
                    if n:
                        part = run.__class__(run.data, run.start[a:b], run.end[a:b], run.row[a:b], run.value[a:b], run.first, run.rows)
                        for at, value in zip(*part.grams(n)):
                            texts_of = found.setdefault(n, {}).setdefault(int(value), {})
                            texts_of.setdefault(_normal(part.text(at, at + n - 1)), set()).add(items[run.rows[k]][0])
        self.texts = found
        self.tables = {}
        for n, texts_of in found.items():
            hashes = np.sort(np.fromiter(texts_of, dtype=np.uint64, count=len(texts_of)))
            bits = max(16, int(len(hashes)).bit_length() + 6)
            seen = np.zeros(1 << bits, dtype=bool)
            seen[hashes >> np.uint64(64 - bits)] = True
            self.tables[n] = (hashes, bits, seen)

    def hits(self, run) -> Iterator[tuple[int, int, set]]:
        """(first word, last word, items) of every window of ``run`` that an item holds, words compared."""
        for n, (hashes, bits, seen) in self.tables.items():
            at, values = run.grams(n)
            maybe = np.flatnonzero(seen[values >> np.uint64(64 - bits)])
            at, values = at[maybe], values[maybe]
            place = np.minimum(np.searchsorted(hashes, values), len(hashes) - 1)
            for a, value in zip(at[hashes[place] == values], values[hashes[place] == values]):
                items = self.texts[n][int(value)].get(_normal(run.text(a, a + n - 1)))
                if items:
                    yield int(a), int(a) + n - 1, items


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


_FOUND = "struct<n_words:bigint,spans:array<struct<first:bigint,last:bigint>>,items:array<string>>"
_FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                          ("items", pa.list_(pa.string()))])


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc, found) for every row of ``docs``: the row as a struct, and what it repeats.

    ``found`` holds the number of words, the spans of words covered by item windows (merged, in order) and
    the ids of the items, sorted as strings. NULL and empty texts have no words. NULL items and items
    without words match nothing; items with a NULL id mark words but are not listed. Repeated items count
    once. Without documents or items nothing is found.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size * 2 // block_bytes) if size > block_bytes else 1
    result = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"), F.lit(None).cast(_FOUND).alias("found"))
    fields = result.schema
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else items
        windows = spark.sparkContext.broadcast(WindowSet([tuple(r) for r in part.collect()], window))
        result = result.mapInArrow(lambda batches, w=windows: _search(batches, w.value), fields)
        if blocks > 1:
            # Written after each block, so that no task and no executor holds the windows of two.
            result = stored(result, f"benchmark-block-{block}")
            windows.destroy()
    return result.select("doc", "found")


def _search(batches: Iterator[pa.RecordBatch], windows: WindowSet) -> Iterator[pa.RecordBatch]:
    flags = letters_and_digits()
    for batch in batches:
        found = batch.column("found").to_pylist()
        for run in word_runs(batch.column("text"), flags):
            spans: dict[int, list] = {}
            items: dict[int, set] = {}
            for a, b, ids in windows.hits(run):
                row = int(run.row[a])
                base = int(run.first[row])
                spans.setdefault(row, []).append((a - base, b - base))
                items.setdefault(row, set()).update(ids)
            for k, row in enumerate(run.rows):
                before = found[row] or {"spans": [], "items": []}
                old = [(s["first"], s["last"]) for s in before["spans"]]
                found[row] = {"n_words": int(run.first[k + 1] - run.first[k]),
                              "spans": [{"first": a, "last": b} for a, b in _union(old + spans.get(k, []))],
                              "items": sorted({*before["items"], *(i for i in items.get(k, ()) if i is not None)})}
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("text"), pa.array(found, _FOUND_ARROW)],
                                         names=["doc", "text", "found"])


def clean_documents(docs: DataFrame, benchmark: DataFrame, remove: str = "documents", window: int = 10,
                    text_col: str = "text", **columns) -> DataFrame:
    """``docs`` without what repeats ``benchmark``; columns unchanged.

    ``remove="documents"`` drops every document with a hit; ``"spans"`` keeps all documents and cuts the
    words that were hit, with what stands between them, out of their texts.
    """
    found = find_benchmark(docs, benchmark, window, text_col, **columns)
    if remove == "documents":
        return found.filter(F.size("found.spans") == 0).select("doc.*")
    cut = F.pandas_udf(_cut, "string")
    text = F.when(F.size("found.spans") > 0, cut(F.col("doc")[text_col], F.to_json("found.spans"))).otherwise(F.col("doc")[text_col])
    return found.withColumn("__cut", text).select(
        *[(F.col("__cut") if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                      item_text_col: str = "text", **columns) -> DataFrame:
    """``docs`` without those that hold a full window of an item; of shorter items only the words are cut.

    An item of a few common words says nothing about the document around it.
    """
    columns |= {"window": window, "text_col": text_col, "item_text_col": item_text_col}
    words = F.regexp_count(F.col(item_text_col), F.lit(_WORD))
    rest = clean_documents(docs, benchmark.filter(words >= window), **columns)
    short = benchmark.filter((words > 0) & (words < window))
    return rest if short.isEmpty() else clean_documents(rest, short, remove="spans", **columns)


def _cut(texts, spans):
    import json

    word = re.compile(_WORD)

    def one(text: str, where: str) -> str:
        words = [m.span() for m in word.finditer(text)]
        out, at = [], 0
        for s in json.loads(where):
            out.append(text[at:words[s["first"]][0]])
            at = words[s["last"]][1]
        return "".join([*out, text[at:]])

    return texts.combine(spans, lambda t, s: t if t is None else one(t, s))
