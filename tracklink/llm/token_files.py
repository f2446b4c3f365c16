"""Token ids in seekable compressed files.

Documents are ordered by id, encoded, and written one file per Spark partition. A file is a row of independent
zstandard frames, each holding the ids (unsigned 32-bit, little-endian) of whole documents, then one frame with
the documents' ids and token counts, then the seek table of the public zstd seekable format: sizes and a
checksum for each frame. A reader takes the table from the file's end and decompresses only the frames of the
documents it was asked for.

Tasks write under a name of their own and rename when complete, so a task that runs twice leaves one whole file.
Paths may be of any store that pyarrow can open.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklink.llm.tables import stored
from tracklink.session import ship_package

#: A frame is closed once it holds this many bytes of ids.
FRAME_BYTES = 1 << 20
#: Words whose ids a worker gathers before it forgets those not used since the last time.
REMEMBERED = 400_000

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1


class WordIds:
    """Ids of each space-separated word as bytes.

    For tokenizers that lower-case, split texts at white space and signs before they merge, and mark the last token
    of each split part: words then encode alone as they do in the text. A run of signs is split from the letter or
    digit before it, so a word's other spellings and its forms before a comma or full stop share one encoding.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        settings = json.loads(self.tokenizer.to_str())
        suffix = settings["model"].get("end_of_word_suffix")
        if not suffix:
            raise ValueError(f"{tokenizer_file} doesn't mark the ends of words")
        #: For text that normalizing would leave as it is.
        self.bare_tokenizer = Tokenizer.from_str(json.dumps(settings | {"normalizer": None}))
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for piece, i in vocabulary.items() if piece.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        unseen = words.difference(known)
        new = unseen.difference(older)
        for word in unseen - new:
            known[word] = older[word]
        # Strings in flat lists: pairs would set off garbage collections over all words held.
        new, cores, tails = list(new), [], []
        for word in new:
            core, tail = word, ""
            # "<" could begin a special token, which is matched as written.
            if word.isascii() and "<" not in word:
                core = word.lower()
                if not core.isalnum() and (bare := core.rstrip(".,"))[-1:].isalnum():
                    core, tail = bare, core[len(bare):]
            cores.append(core)
            tails.append(tail)
        pieces = set(cores).union(tails).difference(known)
        letters = [p for p in pieces if p.isalpha()]
        self._encode_letters([p for p in letters if p.islower()])
        self._encode_letters([p for p in letters if not p.islower()])
        self._encode_any(list(pieces.difference(letters)))
        known.update(zip(new, [known[core] + known[tail] if tail else known[core] for core, tail in zip(cores, tails)]))

    def _encode_letters(self, words: list[str]) -> None:
        """Encodes words of letters alone as one text, cut again after each token that ends a word."""
        if not words:
            return
        text = " ".join(words)
        normal = text.islower() and unicodedata.is_normalized("NFC", text)
        tokenizer = self.bare_tokenizer if normal else self.tokenizer
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        cuts = np.flatnonzero(self.ends[ids]) + 1
        if len(cuts) != len(words):
            # Every word has at least one end; some letter was split further when lower-cased.
            return self._encode_any(words)
        self._remember(words, ids, np.concatenate(([0], cuts)))

    def _encode_any(self, words: list[str]) -> None:
        if words:
            # One call and one result for all words: results of single words cost more than the merges.
            found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
            first = np.searchsorted(np.array(found.word_ids, dtype=np.int64), np.arange(len(words) + 1))
            self._remember(words, np.array(found.ids, dtype="<u4"), first)

    def _remember(self, words: list[str], ids: np.ndarray, first: np.ndarray) -> None:
        data, cuts = ids.tobytes(), (first * 4).tolist()
        self.known.update(zip(words, [data[a:b] for a, b in zip(cuts, cuts[1:])]))

    def of(self, texts: list[str], end: bytes) -> list[bytes]:
        """Ids of whole texts, each followed by ``end``."""
        words = [t.replace("\n", " ").split(" ") for t in texts]
        self._learn(set().union(*words))
        return [b"".join(map(self.known.__getitem__, w)) + end for w in words]


@lru_cache(maxsize=1)
def _word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


class TokenFileWriter:
    """Writes documents to an open binary stream; ``close`` adds the document list and the seek table."""

    def __init__(self, stream, frame_bytes: int = FRAME_BYTES):
        import zstandard

        self.stream, self.frame_bytes = stream, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self.open: list[bytes] = []
        self.held = self.tokens = 0
        self.frames: list[tuple[int, int, int]] = []
        self.docs: list[tuple[int | None, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((doc_id, len(ids) // 4))
        self.tokens += len(ids) // 4
        self.open.append(ids)
        self.held += len(ids)
        if self.held >= self.frame_bytes:
            self._frame(b"".join(self.open))

    def _frame(self, data: bytes) -> None:
        import xxhash

        packed = self.compressor.compress(data)
        self.stream.write(packed)
        self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.open, self.held = [], 0

    def close(self) -> None:
        if self.open:
            self._frame(b"".join(self.open))
        known = np.array([d is not None for d, _ in self.docs], dtype=np.uint8)
        self._frame(np.array([d or 0 for d, _ in self.docs], dtype="<i8").tobytes()
                    + np.array([n for _, n in self.docs], dtype="<i8").tobytes() + known.tobytes())
        table = b"".join(struct.pack("<III", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0x80, _SEEKABLE)
        self.stream.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)


class TokenFile:
    """Reads single documents of a token file opened for random access."""

    def __init__(self, stream):
        self.stream = stream
        size = stream.size()
        count, flags, magic = struct.unpack("<IBI", stream.read_at(9, size - 9))
        if magic != _SEEKABLE or flags != 0x80:
            raise ValueError("not a token file")
        table = np.frombuffer(stream.read_at(12 * count, size - 9 - 12 * count), dtype="<u4").reshape(-1, 3).astype(np.int64)
        self.size, self.full, self.sums = table.T
        self.at = np.cumsum(self.size) - self.size
        listed = self.frame(count - 1)
        n = len(listed) // 17
        ids, self.counts = np.frombuffer(listed[:8 * n], dtype="<i8"), np.frombuffer(listed[8 * n:16 * n], dtype="<i8")
        self.doc_ids = [int(i) if known else None for i, known in zip(ids, listed[16 * n:])]
        self.first = np.cumsum(self.counts) - self.counts
        self.opens = np.cumsum(self.full[:-1]) - self.full[:-1]

    def frame(self, k: int) -> bytes:
        import xxhash
        import zstandard

        data = zstandard.ZstdDecompressor().decompress(self.stream.read_at(int(self.size[k]), int(self.at[k])))
        if len(data) != self.full[k] or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.sums[k]:
            raise ValueError(f"frame {k} is damaged")
        return data

    def documents(self, places: list[int] | range) -> Iterator[tuple[int, bytes]]:
        """(place, ids as bytes) of the documents at the given places; neighbours share one decompression."""
        held, data = -1, b""
        for place in places:
            k = int(np.searchsorted(self.opens, self.first[place] * 4, "right")) - 1
            if k != held:
                held, data = k, self.frame(k)
            start = int(self.first[place] * 4 - self.opens[k])
            yield place, data[start:start + int(self.counts[place]) * 4]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encodes every text, adds ``end_id``, and writes all in ascending id order below ``folder``.

    Returns the list of files: (file, path, docs, tokens, start), ``start`` being the number of tokens in all
    files before. A NULL text is empty and leaves only the end id. NULL ids come first; rows with equal ids are
    ordered by text. An empty table writes no file. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(tokenizer_file)
    name, end = os.path.basename(tokenizer_file), np.array([end_id], dtype="<u4").tobytes()
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(SparkFiles.get(name))
        part = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        final, own = f"{root}/part-{part:05d}.tokens", f"{root}/.part-{part:05d}-{uuid.uuid4().hex}"
        writer = None
        for batch in batches:
            for at in range(0, len(batch), 512):
                ids, texts = (batch.column(c).slice(at, 512).to_pylist() for c in ("id", "text"))
                for doc_id, encoded in zip(ids, words.of(texts, end)):
                    writer = writer or TokenFileWriter(store.open_output_stream(own))
                    writer.add(doc_id, encoded)
        if writer:
            writer.close()
            writer.stream.close()
            store.move(own, final)
            yield pa.RecordBatch.from_pydict({"file": pa.array([part], pa.int64()), "path": [f"{folder}/part-{part:05d}.tokens"],
                                              "docs": pa.array([len(writer.docs)], pa.int64()), "tokens": pa.array([writer.tokens], pa.int64())})

    files = stored(ordered.mapInArrow(write, "file bigint, path string, docs bigint, tokens bigint"), "token-file-list")
    # One row per file: as many as the partitions of one shuffle.
    before = F.sum("tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    return files.withColumn("start", F.coalesce(before, F.lit(0)))


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Every document of the listed files: (doc_id, start, n_tokens, ids), ``ids`` as little-endian bytes."""
    ship_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as stream:
                    file = TokenFile(stream)
                    for at in range(0, len(file.counts), 512):
                        places = range(at, min(at + 512, len(file.counts)))
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": pa.array([file.doc_ids[p] for p in places], pa.int64()),
                            "start": pa.array(file.first[places.start:places.stop] + row["start"]),
                            "n_tokens": pa.array(file.counts[places.start:places.stop]),
                            "ids": pa.array([ids for _, ids in file.documents(places)], pa.binary())})

    count = max(1, files.count())
    return files.select("path", "start").repartition(count).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
