"""Byte-level BPE: token ids of whole texts, and texts from token ids.

A row of tokens is what merging would give if each token encodes to itself and no two neighbours would have been
merged across their boundary. So a word's tokens are first guessed, the longest one at each place, and all pairs of
neighbours of all new words are checked at once in numpy. Only words with a failing pair are merged step by step.

The check looks back in time. The last merges that made the right edge of the left token and the left edge of
the right one are undone, latest first. If the two pieces then at the boundary have a merge of their own that comes
before the one just undone, it would have happened, and the pair is not what merging gives.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.session import ship_package

#: Words whose ids a worker gathers before it forgets those not used since the last time.
REMEMBERED = 250_000
#: Longest word, in bytes, whose merges are looked for in a plain list.
SHORT = 100
#: Texts encoded together: enough new words for one check, few enough to hold as lists.
TOGETHER = 256

#: How byte-level tokenizers split texts before they merge.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_NEVER = np.iinfo(np.int64).max


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: itself if it is visible in Latin-1, else the next
    one from U+0100 on."""
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def _read_settings(tokenizer_file: str) -> tuple[dict, dict[int, bytes]]:
    """The file's settings and the bytes of each token but the added ones."""
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = json.load(file)
    byte = _byte_characters()
    return settings, {i: bytes(byte[c] for c in t) for t, i in settings["model"]["vocab"].items()}


class ByteDecoder:
    """Texts from the token ids of one tokenizer file."""

    def __init__(self, tokenizer_file: str):
        settings, texts = _read_settings(tokenizer_file)
        self.texts = texts | {t["id"]: t["content"].encode() for t in settings["added_tokens"]}

    def decode(self, ids: bytes) -> str:
        """The text of a row of ids; bytes that aren't valid UTF-8 become U+FFFD."""
        return b"".join(map(self.texts.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


class ByteBpe:
    """Token ids of texts by one tokenizer file."""

    def __init__(self, tokenizer_file: str):
        import regex
        from tokenizers import Tokenizer

        settings, texts = _read_settings(tokenizer_file)
        model, split = settings["model"], settings["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or model.get("ignore_merges") or settings["normalizer"] or split.get("type") != "ByteLevel"
                or split["add_prefix_space"] or not split["use_regex"]):
            raise ValueError(f"{tokenizer_file} isn't a plain byte-level BPE tokenizer")
        added = settings["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError(f"{tokenizer_file} has added tokens that depend on the text around them")
        self.added = {t["content"]: np.array([t["id"]], dtype="<u4").tobytes() for t in added}
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None

        self._read_merges(model, texts)
        self._find_whole(texts)
        self._read_split(Tokenizer.from_file(tokenizer_file).pre_tokenizer)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _read_merges(self, model: dict, texts: dict[int, bytes]) -> None:
        """``made``: when each token was merged (single bytes: -1) and from which two tokens; merges by pair."""
        vocab, n = model["vocab"], max(texts) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in pairs], dtype=np.int64)
        right = np.array([vocab[b] for _, b in pairs], dtype=np.int64)
        result = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        if len(np.unique(result)) != len(result):
            raise ValueError("a token is made by two merges")
        self.made, self.left, self.right = np.full(n, -1), np.full(n, -1), np.full(n, -1)
        self.made[result], self.left[result], self.right[result] = np.arange(len(pairs)), left, right
        self.size = n
        order = np.argsort(left * n + right)
        self.pairs, self.pair_rank = (left * n + right)[order], order
        self.merges = {(a, b): (rank, made) for rank, (a, b, made) in enumerate(zip(left.tolist(), right.tolist(), result.tolist()))}
        self.single = [0] * 256
        for i, text in texts.items():
            if len(text) == 1:
                self.single[text[0]] = i

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """When each pair merges; never for pairs without a merge."""
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_rank[at], _NEVER)

    def stay_apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = _NEVER) -> np.ndarray:
        """Whether merging leaves each token ``a`` and the token ``b`` after it as they are, up to merge ``until``."""
        a, b = a.astype(np.int64), b.astype(np.int64)
        apart = np.ones(len(a), dtype=bool)
        at, bound = np.arange(len(a)), np.broadcast_to(np.int64(until), a.shape)
        while len(at):
            merged = self._rank(a, b) < bound
            apart[at[merged]] = False
            # Of equal tokens the left one was made first, so the right one is undone first.
            undo_left = self.made[a] > self.made[b]
            last = np.where(undo_left, self.made[a], self.made[b])
            # A merge of the left piece comes first at its own rank, one of the right piece after the boundary's.
            bound = np.where(undo_left, last, last + 1)
            a, b = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
            go = ~merged & (last >= 0)
            at, a, b, bound = at[go], a[go], b[go], bound[go]
        return apart

    def _find_whole(self, texts: dict[int, bytes]) -> None:
        """Tokens that encode to themselves, by text, and for each three first bytes the lengths to try, longest first."""
        whole = self.made < 0
        merged = np.flatnonzero(self.made >= 0)
        merged = merged[np.argsort(self.made[merged])]
        fits = self.stay_apart(self.left[merged], self.right[merged], self.made[merged])
        for token, ok, a, b in zip(merged.tolist(), fits.tolist(), self.left[merged].tolist(), self.right[merged].tolist()):
            whole[token] = ok and whole[a] and whole[b]
        self.whole = {text: i for i, text in texts.items() if whole[i]}
        lengths: dict[bytes, set[int]] = {}
        for text in self.whole:
            lengths.setdefault(text[:3], {1, 2}).add(len(text))
        self.lengths = {start: tuple(sorted(found, reverse=True)) for start, found in lengths.items()}

    def _read_split(self, splitter) -> None:
        """The split pattern, and the characters that the tokenizer's older Unicode tables don't yet know as letters or numbers."""
        import regex

        self.split = regex.compile(SPLIT).findall
        self.splitter = splitter
        self.unknown: set[str] = set()
        for low in range(0, 0x110000, 0x800):
            if low != 0xD800:
                named = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(low, low + 0x800))))
                starts = {a for _, (a, _) in splitter.pre_tokenize_str("!" + "!".join(named))}
                self.unknown.update(c for k, c in enumerate(named) if 2 * k + 1 not in starts)

    def _words(self, text: str) -> list[str]:
        if text.isascii() or self.unknown.isdisjoint(text):
            return self.split(text)
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def guess(self, word: bytes) -> list[int]:
        """The longest token at each place."""
        found, whole, lengths = [], self.whole, self.lengths
        at, end = 0, len(word)
        while at < end:
            for n in lengths.get(word[at:at + 3], (2, 1)):
                if (token := whole.get(word[at:at + n])) is not None:
                    break
            found.append(token)
            at += n
        return found

    def merge(self, word: bytes) -> list[int]:
        """All merges one by one, the earliest first and of equal ones the leftmost."""
        return self._merge_short(word) if len(word) <= SHORT else self._merge_long(word)

    def _merge_short(self, word: bytes) -> list[int]:
        tokens, merges, never = [self.single[b] for b in word], self.merges, (_NEVER, -1)
        due = [merges.get(p, never) for p in zip(tokens, tokens[1:])]
        while due and (first := min(due)) is not never:
            at = due.index(first)
            tokens[at:at + 2] = first[1:]
            del due[at]
            if at:
                due[at - 1] = merges.get((tokens[at - 1], tokens[at]), never)
            if at < len(due):
                due[at] = merges.get((tokens[at], tokens[at + 1]), never)
        return tokens

    def _merge_long(self, word: bytes) -> list[int]:
        """The same with a queue, for words whose pairs are too many to look through at each merge."""
        tokens: list[int | None] = [self.single[b] for b in word]
        before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        merges, end = self.merges, len(word)
        queue = [(*merges[p], at, *p) for at, p in enumerate(zip(tokens, tokens[1:])) if p in merges]
        heapq.heapify(queue)
        while queue:
            _, made, at, a, b = heapq.heappop(queue)
            nxt = after[at]
            if tokens[at] != a or nxt == end or tokens[nxt] != b:
                continue
            tokens[at], tokens[nxt] = made, None
            after[at] = last = after[nxt]
            if last < end:
                before[last] = at
                if (p := (made, tokens[last])) in merges:
                    heapq.heappush(queue, (*merges[p], at, *p))
            first = before[at]
            if first >= 0 and (p := (tokens[first], made)) in merges:
                heapq.heappush(queue, (*merges[p], first, *p))
        return [t for t in tokens if t is not None]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as bytes: guessed, checked together, and merged where the guess fails."""
        guesses = [self.guess(w) for w in words]
        ids = np.fromiter((t for g in guesses for t in g), dtype=np.int64)
        cuts = np.cumsum([0, *map(len, guesses)])
        word = np.repeat(np.arange(len(words)), np.diff(cuts))
        inside = np.flatnonzero(word[1:] == word[:-1])
        failing = set(word[inside[~self.stay_apart(ids[inside], ids[inside + 1])]].tolist())
        data, cuts = ids.astype("<u4").tobytes(), (cuts * 4).tolist()
        return [np.array(self.merge(w), dtype="<u4").tobytes() if k in failing else data[cuts[k]:cuts[k + 1]]
                for k, w in enumerate(words)]

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        unseen = words.difference(known)
        new = list(unseen.difference(older))
        known.update((w, older[w]) for w in unseen.intersection(older))
        known.update(zip(new, self.encode_words([w.encode() for w in new])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian 32-bit integers. Added tokens written in a text count as such."""
        cut = [self.added_pattern.split(t) if self.added_pattern else [t] for t in texts]
        # Every second part is an added token.
        words = [[w for part in parts[::2] for w in self._words(part)] if len(parts) == 1 else
                 [w for k, part in enumerate(parts) for w in ([part] if k % 2 else self._words(part))] for parts in cut]
        self._learn(set().union(*words))
        plain = self.known.__getitem__
        return [b"".join(map(plain, ws)) if len(parts) == 1 else b"".join(self.added.get(w) or plain(w) for w in ws)
                for parts, ws in zip(cut, words)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> ByteBpe:
    return ByteBpe(tokenizer_file)


@lru_cache(maxsize=1)
def _decoder(tokenizer_file: str) -> ByteDecoder:
    return ByteDecoder(tokenizer_file)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: (id, n_tokens, ids), ``ids`` as little-endian unsigned 32-bit integers.

    The ids equal the tokenizer's own for the whole text, without special tokens around it. NULL counts as the empty
    text, which has no ids. Rows with NULL or repeated ids are encoded like any other, and an empty table gives an empty
    one. A text of any length is encoded whole by one task. Other columns are not read.
    """
    name = _send(docs, tokenizer_file)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                part = batch.slice(at, TOGETHER)
                ids = encoder.encode(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([len(i) // 4 for i in ids], pa.int64()),
                                                  pa.array(ids, pa.binary())], names=["id", "n_tokens", "ids"])

    fields = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens bigint, ids binary"
    return rows.mapInArrow(encode, fields).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text of its ids in a new column; NULL ids give NULL. Special tokens are written out."""
    name = _send(encoded, tokenizer_file)
    rows = encoded.select(F.struct("*").alias("row"), F.lit(None).cast("string").alias("text"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(SparkFiles.get(name))
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                part = batch.column("row").slice(at, TOGETHER)
                texts = [None if ids is None else decoder.decode(ids) for ids in pa.compute.struct_field(part, ids_col).to_pylist()]
                yield pa.RecordBatch.from_arrays([part, pa.array(texts, pa.string())], names=["row", "text"])

    return rows.mapInArrow(decode, rows.schema).select("row.*", F.col("text").alias(text_col))


def _send(df: DataFrame, tokenizer_file: str) -> str:
    """Sends the tokenizer file to every executor; returns its name there."""
    ship_package(df.sparkSession)
    df.sparkSession.sparkContext.addFile(tokenizer_file)
    return os.path.basename(tokenizer_file)
