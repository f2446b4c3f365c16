"""Token counts of whole texts, with a shortcut for words that are one token.

For a BPE model of sentencepiece pieces, merges never cross a point where no piece continues. The vocabulary
proves such points: no piece has a space after another character, and none holds a line break. Texts are
therefore cut there into pre-tokens, which encode alone as they do in the text. Vocabulary strings that encode
alone as one token are found once per worker and counted by lookup; the model merges only other pre-tokens,
and recent results are kept in a table of bounded size.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.session import ship_package

SPACE = "▁"
#: Pre-tokens that a worker gathers before it forgets those not used since the last time.
REMEMBERED = 200_000

_PRE_TOKENS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


class PreTokenCounts(dict):
    """Number of tokens of a pre-token, written with ``SPACE`` for spaces."""

    def __init__(self, model_file: str):
        super().__init__()
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())
                  if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces):
            raise ValueError("the vocabulary has pieces that cross words or lines")
        # Encoding puts one space before a text, so a piece that begins with a space is given without it.
        begun = [p for p in pieces if p.startswith(SPACE)]
        for piece, ids in zip(begun, self.model.encode([p[1:].replace(SPACE, " ") for p in begun], num_threads=1)):
            if len(ids) == 1:
                self[piece] = 1
        inner = [p for p in pieces if not p.startswith(SPACE)]
        for piece, ids in zip(inner, self.model.encode(["\n" + p for p in inner], num_threads=1)):
            if len(ids) == 3:
                self[piece] = 1
        self["\n"] = len(self.model.encode("\n")) - 1
        self.whole, self.older = dict(self), {}

    def learn(self, words: set[str]) -> None:
        """Merges the pre-tokens that are not known yet, all at once."""
        if len(self) > len(self.whole) + REMEMBERED:
            self.older = dict(self)
            self.clear()
            self.update(self.whole)
        self.update((w, self.older[w]) for w in words if w in self.older)
        new = [w for w in words if w not in self]
        # A space leads every encoded text: the word's own, or one before a line break that is not counted.
        texts = [w[1:].replace(SPACE, " ") if w[0] == SPACE else "\n" + w for w in new]
        for word, text, ids in zip(new, texts, self.model.encode(texts, num_threads=1)):
            self[word] = max(1, len(ids)) if word[0] == SPACE else len(ids) - 1 - self["\n"]

    def of(self, texts: list[str]) -> list[int]:
        """Tokens of whole texts, without begin and end."""
        words = [_PRE_TOKENS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        self.learn(set().union(*words))
        return [sum(map(self.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def _counts(model_file: str) -> PreTokenCounts:
    return PreTokenCounts(model_file)


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: (id, n_bytes, n_tokens, over_limit).

    ``n_tokens`` equals the length of the model's own encoding of the whole text. NULL counts as the empty
    text, which has no tokens. The model file is sent to every executor. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(SparkFiles.get(name))
        for batch in batches:
            texts = batch.column("text")
            # Some hundred texts at a time: enough new words for one call, few enough to hold as lists.
            tokens = pa.array([n for at in range(0, len(texts), 256) for n in counts.of(texts.slice(at, 256).to_pylist())],
                              pa.int64())
            size = pa.compute.binary_length(batch.column("text")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), size, tokens], names=["id", "n_bytes", "n_tokens"])

    fields = f"id {rows.schema['id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint"
    return rows.mapInArrow(count, fields).select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                                                 (F.col("n_tokens") > limit).alias("over_limit"))
