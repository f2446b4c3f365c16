"""Draws documents that resemble a target text collection, by importance resampling.

Texts are described by all runs of one to three words, counted in ``BUCKETS`` hashed buckets. A bucket's gain says
how much more frequent it is in the target than in the documents; a document's weight is the sum of its gains. With
Gumbel noise added, the highest scores are a weighted draw without replacement.

The draw's cutoff is found without sorting all scores. Each round takes the median of every batch of keys, the
median of these weighted by their batches' sizes in each task, and again of the tasks' medians. At least an eighth of the
keys lies on either side of it, so counting the keys up to it always discards a guaranteed part of the rest. The last
few thousand keys are ordered directly. Only the winners are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklink.llm.tables import stored
from tracklink.llm.word_hashes import letters_and_digits, word_runs
from tracklink.operators.ordering import dense_position
from tracklink.session import ship_package

BUCKETS = 10_000
LONGEST_RUN = 3
#: The search for the cutoff ends once so few keys are left that one batch holds them.
FEW_KEYS = 10_000
#: Words up to this many bytes go through the checksum tables together; longer ones one by one.
TABLE_BYTES = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@lru_cache(maxsize=1)
def _checksum_tables() -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 of single bytes, and for each number of following bytes the change of each byte of a checksum."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    after = np.empty((TABLE_BYTES + 2, 4, 256), dtype=np.uint32)
    after[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for k in range(1, len(after)):
        after[k] = table[after[k - 1] & 0xFF] ^ (after[k - 1] >> 8)
    return table, after


def _followed(checksum: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Checksums moved on by ``count`` following bytes; combined with those bytes' own by exclusive or."""
    _, after = _checksum_tables()

    def step(value: np.ndarray, by: np.ndarray) -> np.ndarray:
        return (after[by, 0, value & 0xFF] ^ after[by, 1, (value >> 8) & 0xFF] ^ after[by, 2, (value >> 16) & 0xFF]
                ^ after[by, 3, value >> 24])

    longest = len(after) - 1
    out = step(checksum, np.minimum(count, longest))
    far = np.flatnonzero(count > longest)
    left = count[far] - longest
    while len(far):
        out[far] = step(out[far], np.minimum(left, longest))
        far, left = far[left > longest], left[left > longest] - longest
    return out


def _word_checksums(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of every word, one byte of all words at a time."""
    import zlib

    table, _ = _checksum_tables()
    order = np.argsort(-np.minimum(size, TABLE_BYTES + 1), kind="stable")
    start, size = start[order], size[order]
    long = int(np.searchsorted(-size, -TABLE_BYTES))  # words before it are longer than the tables
    value = np.full(len(size), 0xFFFFFFFF, dtype=np.uint32)
    for k in range(int(size[long]) if long < len(size) else 0):
        to = int(np.searchsorted(-size[long:], -k)) + long
        value[long:to] = table[(value[long:to] ^ data[start[long:to] + k]) & 0xFF] ^ (value[long:to] >> 8)
    value ^= np.uint32(0xFFFFFFFF)
    for k in range(long):
        value[k] = zlib.crc32(data[start[k]:start[k] + size[k]])
    out = np.empty_like(value)
    out[order] = value
    return out


def _features(texts: pa.Array) -> Iterator[tuple[range, np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, words of each row, row of each feature, its bucket) for runs of whole texts."""
    for run in word_runs(texts, letters_and_digits()):
        size = run.end - run.start
        word = _word_checksums(_LOWER[run.data], run.start, size)
        # A word with the space before it.
        spaced = _followed(np.full(len(word), 0xE96CCF45, dtype=np.uint32), size) ^ word
        rows, buckets, total = [run.row], [word % BUCKETS], word
        for n in range(1, LONGEST_RUN):
            total = _followed(total[:-1], size[n:] + 1) ^ spaced[n:]
            same = run.row[n:] == run.row[:len(total)]
            rows.append(run.row[n:][same])
            buckets.append(total[same] % BUCKETS)
        yield run.rows, np.diff(run.first), np.concatenate(rows), np.concatenate(buckets)


def bucket_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(bucket, n): how many features of all texts lie in each bucket. NULL and empty texts have none."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for *_, buckets in _features(batch.column(0)):
                total += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    found = docs.select(F.col(text_col)).mapInArrow(count, "bucket bigint, n bigint")
    return found.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, text_col: str = "text", target_text_col: str = "text") -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share of the target to that of the documents."""
    def counts(df: DataFrame, col: str) -> list[int]:
        # One row per bucket.
        found = {r["bucket"]: r["n"] for r in bucket_counts(df, col).collect()}
        return [found.get(b, 0) for b in range(BUCKETS)]

    own, wanted = counts(docs, text_col), counts(target, target_text_col)
    s_all, t_all = sum(own) + BUCKETS, sum(wanted) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(own, wanted)], dtype=np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, text_col: str = "text") -> DataFrame:
    """``docs`` without its texts, with n_words, n_features and weight of each row."""
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(gains)  # one number per bucket
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != text_col]).alias("doc"), F.col(text_col).alias("text"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((3, len(batch)), dtype=np.int64)
            for at, words, row, buckets in _features(batch.column("text")):
                weight = np.zeros(len(at), dtype=np.int64)
                order = np.argsort(row, kind="stable")
                first = np.flatnonzero(np.diff(row[order], prepend=-1))
                if len(first):
                    weight[row[order][first]] = np.add.reduceat(sent.value[buckets[order]], first)
                found[:, at.start:at.stop] = words, np.bincount(row, minlength=len(at)), weight
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *map(pa.array, found)], names=["doc", "n_words", "n_features", "weight"])

    fields = rows.select("doc").schema.simpleString()[len("struct<doc:"):-1]
    return rows.mapInArrow(weigh, f"doc {fields}, n_words bigint, n_features bigint, weight bigint").select(
        "doc.*", "n_words", "n_features", "weight")


def gumbel_noise(id_col: Column, seed: int) -> Column:
    """Thousandths of standard Gumbel noise, fixed by the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.ln(-F.ln(uniform))).cast("bigint")


def _weighted_median(keys: pd.DataFrame) -> pd.DataFrame:
    """The row of ``keys`` (a, b, size) at which half of the sizes is reached."""
    keys = keys.sort_values(["a", "b"])
    return keys.iloc[[int(np.searchsorted(keys["size"].cumsum(), keys["size"].sum() / 2))]]


def cutoff_key(keys: DataFrame, count: int, few: int = FEW_KEYS) -> tuple[int, int] | None:
    """The ``count``-th smallest row of ``keys`` (two columns of whole numbers without NULL), or None if there are fewer.

    ``keys`` is read once or twice a round, so it should come from a stored table.
    """
    keys = keys.toDF("a", "b")
    ship_package(keys.sparkSession)

    def median(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [_weighted_median(b.assign(size=1)).assign(size=len(b)) for b in batches if len(b)]
        if found:
            found = pd.concat(found)
            yield _weighted_median(found).assign(size=found["size"].sum())

    left, wanted = keys, count
    while True:
        # One row per task.
        medians = left.mapInPandas(median, "a bigint, b bigint, size bigint").toPandas()
        if medians["size"].sum() < max(wanted, 1):
            return None
        if medians["size"].sum() <= few:
            return tuple(sorted(tuple(r) for r in left.collect())[wanted - 1])
        a, b = map(int, _weighted_median(medians)[["a", "b"]].iloc[0])
        below = (F.col("a") < a) | ((F.col("a") == a) & (F.col("b") < b))
        equal = (F.col("a") == a) & (F.col("b") == b)
        n_below, n_equal = left.agg(F.count_if(below), F.count_if(equal)).first()
        if n_below < wanted <= n_below + n_equal:
            return a, b
        if wanted <= n_below:
            left = left.filter(below)
        else:
            left, wanted = left.filter(~below & ~equal), wanted - n_below - n_equal


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, id_col: str = "doc_id",
             text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """Every document with (id, n_words, n_features, weight, score, rank); ``rank`` numbers the drawn ones from 1.

    Drawn is ``percent`` of the documents with at least ``min_words`` words, rounded down: those of highest score, equal scores
    by smaller id. The others have a NULL rank. NULL and empty texts have no words, features or weight. Rows with a NULL id
    come last among equal scores; of rows that repeat id and score, as many are drawn as there is room for. An empty
    target still ranks documents, by how rare their words are. Without documents the result is empty. Other columns are not read.
    """
    gains = bucket_gains(docs, target, text_col, target_text_col)
    weighed = with_weights(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), gains)
    score = F.col("weight") + gumbel_noise(F.col("id"), seed)
    scored = stored(weighed.withColumn("score", score), "resampling-scores")
    able = F.col("n_words") >= min_words
    drawn = scored.filter(able).count() * percent // 100
    last = F.lit((1 << 63) - 1)
    keys = (-F.col("score"), F.coalesce(F.col("id").cast("bigint"), last))
    cutoff = cutoff_key(scored.filter(able).select(*keys), drawn) if drawn else None
    if cutoff is None:
        ranked = scored.withColumn("rank", F.lit(None).cast("bigint"))
    else:
        wins = able & ((keys[0] < cutoff[0]) | ((keys[0] == cutoff[0]) & (keys[1] <= cutoff[1])))
        winners = dense_position(scored.filter(wins), keys, "rank", base=1)
        ranked = winners.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
            scored.filter(~wins).withColumn("rank", F.lit(None).cast("bigint")))
    return ranked.select(F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", "rank")
