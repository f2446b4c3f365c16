"""Language identification by unigram pieces, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability. A word's probability is the sum over
all ways to cut it into pieces of the product of their probabilities, found by a forward pass over the word; a
text's is the product over its words. The probabilities are fitted by expectation-maximisation on a bounded
sample of labelled texts: each round counts how often every piece is expected over all segmentations.

Forward passes run on distinct words, many words of one length at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklink.llm.tables import stored
from tracklink.session import ship_package

SPACE = "▁"
#: Sample for fitting: about this many texts of each language, or as many as have this many bytes, but at least the last number.
SAMPLE_TEXTS, SAMPLE_BYTES, FEWEST_TEXTS = 400, 4 << 20, 20
ROUNDS = 3
#: Words whose scores a task remembers.
REMEMBERED = 400_000
#: Longest word scored as a whole; a longer run of letters is scored in parts of this length.
LONGEST = 40

#: Probabilities are multiplied by this for each character, so that those of the longest words stay within a double's range.
_SCALE = 1e5

_WORD = re.compile(r"[^\W\d_]{1,%d}" % LONGEST)


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    found = _WORD.findall(text.lower()) if text else []
    if all(map(str.isalpha, found)):
        return found
    # Fractions and the like aren't letters.
    return [part for w in found for part in "".join(c if c.isalpha() else " " for c in w).split()]


def vocabulary(model_file: str) -> list[str]:
    """Pieces made of letters, with or without a leading space, and every single letter among them."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size()) if not model.is_byte(i)}
    return sorted(p for p in pieces if p.removeprefix(SPACE).isalpha() or p == SPACE)


class Lattice:
    """Forward and backward passes over all segmentations of words."""

    def __init__(self, pieces: list[str]):
        self.index = {p: i + 1 for i, p in enumerate(pieces)}  # 0 is no piece
        self.longest = max(map(len, pieces), default=1)

    def edges(self, words: list[str], n: int) -> dict[tuple[int, int], np.ndarray]:
        """Piece of each word at every (start, end), for words of ``n`` characters."""
        get = self.index.get
        spans = [(i, j) for i in range(n) for j in range(i + 1, min(n, i + self.longest) + 1)]
        table = np.array([[get(w[i:j], 0) for i, j in spans] for w in words], dtype=np.int32)
        # A character that no piece covers is crossed at a fixed price, the same for all languages.
        return {s: table[:, k] if s[1] - s[0] > 1 else np.where(table[:, k], table[:, k], -1)
                for k, s in enumerate(spans) if s[1] - s[0] == 1 or table[:, k].any()}

    def forward(self, words: list[str], prob: np.ndarray) -> np.ndarray:
        """Log probability of each word in each language; ``prob`` has a row per piece, then one for unknown."""
        out = np.empty((len(words), prob.shape[1]))
        for n, at in _by_length(words):
            alpha = self._alpha(self.edges([SPACE + words[i] for i in at], n + 1), len(at), n + 1, prob)
            out[at] = np.log(alpha[-1]) - (n + 1) * np.log(_SCALE)
        return out

    def _alpha(self, edges, count: int, n: int, prob: np.ndarray) -> np.ndarray:
        alpha = np.zeros((n + 1, count, prob.shape[1]))
        alpha[0] = 1
        for (i, j), piece in edges.items():
            alpha[j] += alpha[i] * (prob[piece] * _SCALE ** (j - i))
        return alpha

    def expected(self, words: list[str], times: np.ndarray, prob: np.ndarray) -> np.ndarray:
        """Expected number of uses of each piece in each language, ``times`` being the words' counts."""
        uses = np.zeros_like(prob)
        for n, at in _by_length(words):
            n += 1
            edges = self.edges([SPACE + words[i] for i in at], n)
            alpha = self._alpha(edges, len(at), n, prob)
            beta = np.zeros_like(alpha)
            beta[n] = times[at] / alpha[n]
            for (i, j), piece in sorted(edges.items(), reverse=True):
                after = prob[piece] * _SCALE ** (j - i) * beta[j]
                beta[i] += after
                np.add.at(uses, piece, alpha[i] * after)
        uses[0] = uses[-1] = 0
        return uses


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    lengths = np.array([len(w) for w in words])
    for n in np.unique(lengths):
        same = np.flatnonzero(lengths == n)
        for at in range(0, len(same), 4096):
            yield int(n), same[at:at + 4096]


class LanguageModel:
    """Piece probabilities of the learned languages."""

    def __init__(self, languages: list[str], pieces: list[str], prob: np.ndarray):
        self.languages, self.pieces, self.prob = languages, pieces, prob
        self.known: _Scorer | None = None

    def scorer(self) -> _Scorer:
        """Word scores kept by this copy of the model, so a worker's later tasks find them."""
        self.known = self.known or _Scorer(self)
        return self.known

    @classmethod
    def fit(cls, words: list[tuple[str, str, int]], pieces: list[str]) -> LanguageModel:
        """From (language, word, count)."""
        languages = sorted({w[0] for w in words})
        lattice = Lattice(pieces)
        prob = np.full((len(pieces) + 2, len(languages)), 1 / max(1, len(pieces)))
        prob[0], prob[-1] = 0, 1e-9
        distinct = sorted({w[1] for w in words})
        place = {w: i for i, w in enumerate(distinct)}
        times = np.zeros((len(distinct), len(languages)))
        for language, word, count in words:
            times[place[word], languages.index(language)] += count
        for _ in range(ROUNDS if distinct else 0):
            uses = lattice.expected(distinct, times, prob)
            # A share of a use for every piece keeps unseen ones possible.
            uses[1:-1] += 0.01
            prob[1:-1] = uses[1:-1] / uses[1:-1].sum(axis=0)
        return cls(languages, pieces, prob)


class _Scorer(dict):
    """Row of each known word in a table of log probabilities."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.languages, self.prob, self.lattice = model.languages, model.prob, Lattice(model.pieces)
        self.table = np.zeros((0, len(model.languages)))

    def scores(self, texts: list[str | None]) -> list[tuple[str, float]]:
        words = [words_of(t) for t in texts]
        needed = set().union(*words)
        if len(self) > REMEMBERED:
            self.clear()
            self.table = self.table[:0]
        new = [w for w in needed if w not in self]
        if new and self.languages:
            self.update(zip(new, range(len(self), len(self) + len(new))))
            self.table = np.concatenate([self.table, self.lattice.forward(new, self.prob)])
        out = []
        for w in words:
            if not w or not self.languages:
                out.append(("und", 0.0))
                continue
            total = self.table[np.fromiter(map(self.__getitem__, w), dtype=np.int64, count=len(w))].sum(axis=0)
            best = int(total.argmax())
            out.append((self.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return out


def fit_languages(labelled: DataFrame, model_file: str, text_col: str = "text", lang_col: str = "lang",
                  by: Column | None = None) -> LanguageModel:
    """Fits piece probabilities on texts with a language.

    The sample holds about ``SAMPLE_TEXTS`` whole texts of each language, chosen by the hash ``by`` (of the text by
    default), or fewer where these would have more than ``SAMPLE_BYTES``, but about ``FEWEST_TEXTS`` however long they
    are. Rows without text or language are not used, repeated rows are chosen together, and without rows no language is learned.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                           (by if by is not None else F.xxhash64(text_col)).alias("place"))
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    wanted = F.greatest(F.lit(float(FEWEST_TEXTS)), F.least(F.lit(float(SAMPLE_TEXTS)), SAMPLE_BYTES / (F.avg(F.octet_length("text")) + 1)))
    share = rows.groupBy("lang").agg((wanted / F.count(F.lit(1))).alias("share"))
    # Stored first: Spark then knows how small it is and sends it to the texts.
    chosen = rows.join(stored(share, "language-shares"), "lang").filter(F.pmod("place", F.lit(1 << 20)) < F.col("share") * (1 << 20))
    ship_package(labelled.sparkSession)

    @F.pandas_udf("array<string>")
    def split(texts):
        return texts.map(words_of)

    words = chosen.select("lang", F.explode(split("text")).alias("word")).groupBy("lang", "word").count()
    return LanguageModel.fit([tuple(r) for r in stored(words, "language-words").collect()], vocabulary(model_file))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: (id, lang_pred, score), ``score`` being the language's posterior probability.

    Texts that are NULL or have no letter get ``und`` and score 0, as do all texts when the model has learned no
    language. Equal scores go to the first language in code point order. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = sent.value.scorer()
        for batch in batches:
            found = [s for at in range(0, len(batch), 256) for s in scorer.scores(batch.column("text").slice(at, 256).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], names=["id", "lang_pred", "score"])

    fields = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return rows.mapInArrow(predict, fields).withColumnRenamed("id", id_col)
