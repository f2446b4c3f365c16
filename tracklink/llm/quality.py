"""Quality scores from random-indexing word vectors and a small neural network.

Every token has a fixed sparse random vector made from its hash. Its word vector is the sum of the random vectors
of the tokens around it in a bounded training sample, added to its own; a document is the mean of its tokens'
vectors. A network with one hidden layer turns that into a score, and a temperature fitted on texts held back from
training makes scores read as probabilities.

Tokens are chosen for what marks poor text: a frequent word stands for itself; a rarer one for its shape (the
order of letters, capitals, digits and signs); a word that repeats the one before it for that repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.llm.tables import stored
from tracklink.llm.word_hashes import Words, mixed, not_space, word_runs
from tracklink.session import ship_package

#: Sample for fitting: about this many labelled texts, with about this many bytes in all.
SAMPLE_TEXTS, SAMPLE_BYTES = 3000, 32 << 20
DIMENSIONS, HIDDEN = 48, 24
#: Most tokens with a vector of their own; the rest have only their random vector.
VOCABULARY = 4096
WINDOW = 2

_SHAPE = np.random.default_rng(11).integers(1, 1 << 63, size=256, dtype=np.uint64)
_SHAPE[0x61:0x7B] = _SHAPE[0x80:] = _SHAPE[0x61]
_SHAPE[0x41:0x5B] = _SHAPE[0x41]
_SHAPE[0x30:0x3A] = _SHAPE[0x30]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shapes(run: Words) -> np.ndarray:
    """Hash of each word's order of character classes, repeats of a class counting once (at most six)."""
    kind = _SHAPE[run.data]
    change = np.ones(len(kind) + 1, dtype=bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[run.start] = True
    places = np.flatnonzero(change[:-1])
    at, end = np.searchsorted(places, run.start), np.searchsorted(places, run.end)
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(6):
        more = at + k < end
        total[more] = total[more] * _STEP + kind[places[at[more] + k]]
    return mixed(total)


def tokens(run: Words, words: np.ndarray) -> np.ndarray:
    """Token hash of each word; ``words`` holds the sorted hashes of words that stand for themselves."""
    shape = shapes(run)
    out = shape.copy()
    if len(words):
        known = words[np.minimum(np.searchsorted(words, run.value), len(words) - 1)] == run.value
        # Capitals hash like small letters, so the shape stays part of the token.
        out[known] = mixed(run.value[known] ^ shape[known])
    again = np.zeros(len(out), dtype=bool)
    again[1:] = (run.value[1:] == run.value[:-1]) & (run.row[1:] == run.row[:-1])
    out[again] = _STEP
    return out


def random_vectors(token: np.ndarray) -> np.ndarray:
    """Sparse random vectors: four entries of plus or minus one at places given by the hash."""
    out = np.zeros((len(token), DIMENSIONS), dtype=np.float32)
    rows = np.arange(len(token))
    for k in range(4):
        bits = mixed(token + np.uint64(k + 1))
        np.add.at(out, (rows, (bits % np.uint64(DIMENSIONS)).astype(np.int64)), np.where(bits >> np.uint64(63), 1, -1))
    return out


class QualityModel:
    """Word vectors, network and temperature."""

    def __init__(self, words, vocabulary, vectors, layers, temperature):
        self.words, self.vocabulary, self.vectors = words, vocabulary, vectors
        self.layers, self.temperature = layers, temperature

    def pooled(self, run: Words) -> np.ndarray:
        """Mean vector of each row's tokens, and last its length as a small number."""
        token = tokens(run, self.words)
        count = np.diff(run.first)
        out = np.zeros((len(count), DIMENSIONS + 1), dtype=np.float32)
        if len(token):
            place = np.minimum(np.searchsorted(self.vocabulary, token), len(self.vocabulary) - 1)
            known = self.vocabulary[place] == token
            rows = np.flatnonzero(count)
            # Equal tokens of a row are counted first, so each costs one vector.
            key, times = np.unique(run.row[known].astype(np.int64) * len(self.vocabulary) + place[known], return_counts=True)
            row, place = np.divmod(key, len(self.vocabulary))
            begins = np.searchsorted(row, rows)
            weighted = np.concatenate([self.vectors[place] * times[:, None].astype(np.float32), np.zeros((1, DIMENSIONS), np.float32)])
            some = begins < np.searchsorted(row, rows, "right")
            out[rows[some], :-1] = np.add.reduceat(weighted, begins[some])[:, :] if some.any() else 0
            other = np.flatnonzero(~known)
            if len(other):
                np.add.at(out[:, :-1], run.row[other], random_vectors(token[other]))
            out[rows, :-1] /= count[rows, None]
        out[:, -1] = np.log1p(count) / 10
        return out

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_logits(self.layers, pooled) / self.temperature, -30, 30)))

    @classmethod
    def fit(cls, texts: list[str], labels: np.ndarray) -> QualityModel:
        """From whole texts and labels 0 or 1; with a single label, or none, every score is that label's share."""
        labels = np.asarray(labels, dtype=np.float64)
        runs = list(word_runs(pa.array(texts, pa.large_string()), not_space()))
        values, times = np.unique(np.concatenate([r.value for r in runs] or [np.empty(0, np.uint64)]), return_counts=True)
        words = np.sort(values[np.argsort(-times, kind="stable")[:VOCABULARY // 2]])
        streams = [(tokens(r, words), r.row) for r in runs]
        every = np.concatenate([t for t, _ in streams] or [np.empty(0, np.uint64)])
        values, times = np.unique(every, return_counts=True)
        chosen = np.argsort(-times, kind="stable")[:VOCABULARY]
        vocabulary = np.sort(np.append(values[chosen], np.uint64(0)))
        own = random_vectors(vocabulary)
        context = np.zeros_like(own)
        for token, row in streams:
            place = np.minimum(np.searchsorted(vocabulary, token), len(vocabulary) - 1)
            place[vocabulary[place] != token] = 0
            for d in range(1, WINDOW + 1):
                a, b = np.flatnonzero(row[d:] == row[:-d]), None
                b = a + d
                pair, n = np.unique(place[a].astype(np.int64) * len(vocabulary) + place[b], return_counts=True)
                left, right = np.divmod(pair, len(vocabulary))
                for x, y in ((left, right), (right, left)):
                    for at in range(0, len(x), 1 << 16):
                        s = slice(at, at + (1 << 16))
                        np.add.at(context, x[s], own[y[s]] * n[s, None].astype(np.float32))
        norm = np.linalg.norm(context, axis=1, keepdims=True)
        vectors = own + context / np.maximum(norm, 1e-9)
        model = cls(words, vocabulary, vectors.astype(np.float32), None, 1.0)
        pooled = np.concatenate([model.pooled(r) for r in runs] or [np.zeros((0, DIMENSIONS + 1), np.float32)])
        held = np.arange(len(labels)) % 5 == 0
        model.layers = _train(pooled[~held], labels[~held])
        model.temperature = _temperature(_logits(model.layers, pooled[held]), labels[held])
        return model


def _logits(layers, x: np.ndarray) -> np.ndarray:
    mean, scale, w1, b1, w2, b2 = layers
    return np.maximum((x - mean) / scale @ w1 + b1, 0) @ w2 + b2


def _train(x: np.ndarray, y: np.ndarray, epochs: int = 60, rate: float = 0.005):
    """Logistic loss with small weight decay, by Adam on shuffled batches."""
    rng = np.random.default_rng(5)
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (0.0, 1.0)
    weights = [rng.normal(0, 1 / np.sqrt(DIMENSIONS), (DIMENSIONS + 1, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    share = (y.sum() + 1) / (len(y) + 2)
    weights[3] += np.log(share / (1 - share))
    if len(set(y)) == 2:
        weights[2] = rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN)
        x = (x - mean) / scale
        first, second, t = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), 64):
                i, t = order[at:at + 64], t + 1
                w1, b1, w2, b2 = weights
                hidden = np.maximum(x[i] @ w1 + b1, 0)
                error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - y[i]) / len(i)
                back = np.outer(error, w2) * (hidden > 0)
                for k, g in enumerate((x[i].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True))):
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    weights[k] -= rate * (first[k] / (1 - 0.9 ** t)) / (np.sqrt(second[k] / (1 - 0.999 ** t)) + 1e-8)
    return mean, scale, *weights


def _temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the logits with the least logistic loss on held-back texts."""
    if not len(y):
        return 1.0
    choices = np.geomspace(0.25, 8, 41)
    loss = [np.logaddexp(0, -(2 * y - 1) * logits / t).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> QualityModel:
    """Fits the model on a sample of the labelled documents.

    The sample holds about ``SAMPLE_TEXTS`` whole texts chosen by the hash of their id, or as many as have ``SAMPLE_BYTES`` on
    average; labels other than 0 and 1 and rows without text or id are not used. A document with several labels counts as
    poor if one of them is 0. Without labelled texts every score is 0.5.
    """
    usable = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter("label in (0, 1) and id is not null")
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 20))
    share = SAMPLE_TEXTS / max(1, usable.count())
    chosen = usable.filter(place < share * (1 << 20)).groupBy("id").agg(F.min("label").alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
    found = stored(texts.join(F.broadcast(chosen), "id"), "labelled-texts")
    size = found.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fitting = found.filter(place < share * min(1.0, SAMPLE_BYTES / max(1, size)) * (1 << 20))
    sample = fitting.select("id", "text", "label").collect()
    sample.sort(key=lambda r: (r.id, r.text))
    return QualityModel.fit([r.text for r in sample], np.array([r.label for r in sample]))


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """(doc, score) for every row: the row as a struct and the probability, 0 to 1, that its text is good.

    NULL counts as the empty text, which gets a score like any other.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"), F.lit(0.0).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.scores(sent.value.pooled(run)) for run in word_runs(batch.column("text"), not_space())]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(np.concatenate(found) if found else [], pa.float64())],
                                             names=["doc", "score"])

    return rows.mapInArrow(score, rows.drop("text").schema)


def good_documents(docs: DataFrame, model: QualityModel, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """``docs`` with a score of at least ``least``, columns unchanged."""
    return with_quality(docs, model, text_col).filter(F.col("score") >= least).select("doc.*")
