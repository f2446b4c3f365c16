"""Personal data in texts: plain patterns, and a character model for what the patterns miss.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers in their usual forms. A
bidirectional LSTM over characters with CRF transitions, written in numpy and trained on labelled spans, adds spans
of the same kinds in other forms: cards next to other numbers, phones without a country code.

Every kind contains a digit or an at sign, so the model reads only windows that hold one. Windows overlap by half.
Their scores are blended, and one Viterbi pass over each unbroken stretch of windows decides all its spans together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.session import ship_package

KINDS = ("email", "ip", "card", "phone")
TAGS = 1 + 2 * len(KINDS)  # outside, then first and later characters of each kind
HIDDEN, WINDOW = 16, 96
STEPS, BATCH = 450, 48

_TRIGGER = re.compile(r"[0-9@]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what the patterns find, sorted; a match that fails its check is passed over."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            end = domain.end()
            found.append((start, end, "email"))
        at = text.find("@", max(at + 1, end))
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    found += [(*m.span(), "card") for m in _CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def classes(text: str) -> np.ndarray:
    """Character classes: letters by case, digits, each ASCII sign, white space, other characters."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return _CLASS[np.minimum(code, 128)]


_CLASS = np.zeros(129, dtype=np.int64)
_SIGNS = [c for c in range(33, 127) if not chr(c).isalnum()]
_CLASS[_SIGNS] = np.arange(5, 5 + len(_SIGNS))
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123], _CLASS[128] = 1, 2, 3, 3
_CLASS[[9, 10, 11, 12, 13, 32]] = 4
CLASSES = 5 + len(_SIGNS)


# --- labelled spans -------------------------------------------------------------------------------------------

def examples(count: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Invented windows of text with labelled spans: (classes, tags), each ``count`` x ``WINDOW``."""
    rng = np.random.default_rng(seed)

    def digits(low: int, high: int | None = None) -> str:
        return "".join(map(str, rng.integers(0, 10, rng.integers(low, (high or low) + 1))))

    def word(low: int = 1, high: int = 10) -> str:
        return "".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(low, high + 1)))

    def pick(*choices):
        return choices[rng.integers(len(choices))]

    def value(kind: str) -> str:
        if kind == "email":
            name = pick(word(2), f"{word(2)}.{word(2)}", f"{word(2)}.{digits(1, 4)}", f"{word(2)}_{word(1, 5)}", digits(2, 5))
            return f"{name}@{pick('', word(2, 8) + '.', 'mail' + digits(1) + '.')}{word(3)}.{word(2, 4)}"
        if kind == "ip":
            return ".".join(str(n) for n in rng.integers(0, 256, 4))
        if kind == "card":
            sep = pick("", "", "", " ", "-")
            return sep.join([digits(4), digits(4), digits(4), digits(4)])
        area, a, b = digits(3), digits(3), digits(4)
        return pick("+" + digits(1, 2) + " ", "+" + digits(1, 2) + " ", "") + pick(f"({area}) {a}-{b}", f"({area}) {a}-{b}", f"{area}-{a}-{b}", f"({area}) {a} {b}")

    def other() -> str:
        return pick(digits(1, 6), digits(1, 3) + "." + digits(1, 2), f"{digits(4)}-{digits(2)}-{digits(2)}", f"{digits(2)}:{digits(2)}",
                    '"' + "".join(pick(*"0123456789abcdef") for _ in range(40)) + '"', digits(7, 10), digits(22, 40),
                    "v" + ".".join(digits(1, 2) for _ in range(3)), "@" + word(3), "$" + digits(2, 5), digits(2) + "/" + digits(2) + "/" + digits(4))

    text_classes, tags = np.zeros((count, WINDOW), dtype=np.int64), np.zeros((count, WINDOW), dtype=np.int64)
    for i in range(count):
        parts, marks = "", []
        while len(parts) < 2 * WINDOW:
            kind = pick(*KINDS, "other", "other", "word", "word", "word", "word")
            part = value(kind) if kind in KINDS else other() if kind == "other" else word()
            part = part.upper() if rng.random() < 0.1 else part
            label = 1 + 2 * KINDS.index(kind) if kind in KINDS else 0
            tail = pick(" ", " ", " ", " ", ". ", ", ", "\n", pick("!! ", "*** ", "$$$ ", "%%% ", " | ", "### "))
            marks += [label] + [label + 1 if label else 0] * (len(part) - 1) + [0] * len(tail)
            parts += part + tail
        at = rng.integers(0, len(parts) - WINDOW + 1)
        text_classes[i], tags[i] = classes(parts)[at:at + WINDOW], marks[at:at + WINDOW]
    return text_classes, tags


# --- the model ------------------------------------------------------------------------------------------------

def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _run(x: np.ndarray, wx: np.ndarray, wh: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of an LSTM over class rows ``x`` (steps x texts), and what its gradient needs."""
    h = c = np.zeros((x.shape[1], HIDDEN), dtype=wx.dtype)
    out, kept = np.empty((*x.shape, HIDDEN), dtype=wx.dtype), []
    for t in range(len(x)):
        gates = wx[x[t]] + h @ wh
        i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
        g = np.tanh(gates[:, 3 * HIDDEN:])
        kept.append((h, c, i, f, o, g))
        c = f * c + i * g
        h = o * np.tanh(c)
        out[t] = h
    return out, kept


def _run_back(x: np.ndarray, wx: np.ndarray, wh: np.ndarray, kept: list, dout: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    dwx, dwh = np.zeros_like(wx), np.zeros_like(wh)
    dh = dc = np.zeros((x.shape[1], HIDDEN))
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g = kept[t]
        squashed = np.tanh(f * c + i * g)
        dh = dh + dout[t]
        dc = dc + dh * o * (1 - squashed ** 2)
        d = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
        np.add.at(dwx, x[t], d)
        dwh += h.T @ d
        dh, dc = d @ wh.T, dc * f
    return dwx, dwh


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    """LSTMs in both directions, scores for each tag, and scores for each pair of neighbouring tags."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.weights = []
        for _ in range(2):
            wx = rng.normal(0, 0.3, (CLASSES, 4 * HIDDEN))
            wx[:, HIDDEN:2 * HIDDEN] += 1
            self.weights += [wx, rng.normal(0, 0.25, (HIDDEN, 4 * HIDDEN))]
        self.weights += [rng.normal(0, 0.25, (2 * HIDDEN, TAGS)), np.zeros(TAGS), np.zeros((TAGS, TAGS))]

    def _states(self, x: np.ndarray):
        a, b, c, d, *_ = self.weights
        ahead, kept = _run(x, a, b)
        back, kept_back = _run(x[::-1], c, d)
        return np.concatenate([ahead, back[::-1]], axis=2), kept, kept_back

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Tag scores of each character: windows x characters x tags."""
        states, *_ = self._states(windows.T)
        return (states @ self.weights[4] + self.weights[5]).transpose(1, 0, 2)

    def gradient(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Of the mean negative log likelihood of tags ``y``; both are steps x texts."""
        a, b, c, d, out, bias, pair = self.weights
        states, kept, kept_back = self._states(x)
        score = states @ out + bias
        steps, texts = x.shape
        ahead, back = np.empty_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, steps):
            ahead[t] = score[t] + _logsumexp(ahead[t - 1][:, :, None] + pair, 1)
        for t in range(steps - 2, -1, -1):
            back[t] = _logsumexp(pair + (score[t + 1] + back[t + 1])[:, None, :], 2)
        total = _logsumexp(ahead[-1], 1)
        dscore = np.exp(ahead + back - total[:, None])
        joint = np.exp(ahead[:-1, :, :, None] + pair + (score[1:] + back[1:])[:, :, None, :] - total[:, None, None])
        dpair = joint.sum(axis=(0, 1))
        np.subtract.at(dpair, (y[:-1], y[1:]), 1)
        dscore[np.arange(steps)[:, None], np.arange(texts), y] -= 1
        dscore, dpair = dscore / texts, dpair / texts
        dstates = dscore @ out.T
        first = _run_back(x, a, b, kept, dstates[:, :, :HIDDEN])
        second = _run_back(x[::-1], c, d, kept_back, dstates[::-1, :, HIDDEN:])
        return [*first, *second, np.einsum("tbh,tbk->hk", states, dscore), dscore.sum(axis=(0, 1)), dpair]

    @classmethod
    @lru_cache(maxsize=1)
    def trained(cls, steps: int = STEPS) -> Tagger:
        """Fitted on invented labelled spans by Adam with a falling rate; always the same result, kept for reuse."""
        model = cls()
        x, y = examples(BATCH * 60)
        rng = np.random.default_rng(2)
        first, second = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights]
        for t in range(1, steps + 1):
            chosen = rng.integers(0, len(x), BATCH)
            for k, g in enumerate(model.gradient(x[chosen].T, y[chosen].T)):
                g = np.clip(g, -5, 5)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                rate = 0.02 * (1 - 0.95 * t / steps)
                model.weights[k] -= rate * (first[k] / (1 - 0.9 ** t)) / (np.sqrt(second[k] / (1 - 0.99 ** t)) + 1e-8)
        model.weights = [w.astype(np.float32) for w in model.weights]
        return model

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, str]]]:
        """(start, end, kind) of every span the model sees in each text."""
        half = WINDOW // 2
        stretches, windows = [], []
        for row, text in enumerate(texts):
            places = sorted({k for m in _TRIGGER.finditer(text) for k in (m.start() // half - 1, m.start() // half)})
            kinds = classes(text) if places else None
            for k in places:
                if not stretches or stretches[-1][0] != row or stretches[-1][2] != k:
                    stretches.append([row, k, k])
                stretches[-1][2] = k + 1
                window = np.full(WINDOW, 4)
                low, high = max(0, k * half), min(len(text), k * half + WINDOW)
                window[low - k * half:high - k * half] = kinds[low:high]
                windows.append(window)
        found: list[list[tuple[int, int, str]]] = [[] for _ in texts]
        if not windows:
            return found
        packed = np.array(windows)
        scores = np.concatenate([self.scores(packed[at:at + 1024]) for at in range(0, len(packed), 1024)])
        # A window counts most in its middle, where it sees context on both sides.
        weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)[:, None]
        at = 0
        for row, low, high in stretches:
            blended, total = np.zeros(((high - low + 1) * half, TAGS), np.float32), np.zeros(((high - low + 1) * half, 1), np.float32)
            for k in range(high - low):
                blended[k * half:k * half + WINDOW] += scores[at + k] * weight
                total[k * half:k * half + WINDOW] += weight
            at += high - low
            found[row] += _decoded(self._best(blended / total), low * half, texts[row])
        return found

    def _best(self, score: np.ndarray) -> np.ndarray:
        """The best row of tags for a stretch of characters."""
        pair = self.weights[6]
        total, before = score[0], np.zeros((len(score), TAGS), dtype=np.int64)
        for t in range(1, len(score)):
            step = total[:, None] + pair
            before[t] = step.argmax(axis=0)
            total = step[before[t], np.arange(TAGS)] + score[t]
        tags = np.empty(len(score), dtype=np.int64)
        tags[-1] = total.argmax()
        for t in range(len(score) - 1, 0, -1):
            tags[t - 1] = before[t][tags[t]]
        return tags


#: Fewest and most digits of each kind, and a character it must hold.
_NEEDS = {"email": (0, 99, "@"), "ip": (4, 12, "."), "card": (13, 19, ""), "phone": (9, 15, "")}


def _decoded(tags: np.ndarray, offset: int, text: str) -> Iterator[tuple[int, int, str]]:
    kind = (tags + 1) // 2
    begins = np.flatnonzero((kind > 0) & ((tags % 2 == 1) | (np.roll(kind, 1) != kind)))
    for b in begins:
        e = b + 1
        while e < len(tags) and kind[e] == kind[b] and tags[e] % 2 == 0:
            e += 1
        start, end, name = int(b) + offset, int(e) + offset, KINDS[kind[b] - 1]
        low, high, sign = _NEEDS[name]
        part = text[max(0, start):end]
        if start >= 0 and low <= len(_digits(part)) <= high and sign in part and (name != "ip" or part.count(".") == 3):
            yield start, end, name


# --- on tables ------------------------------------------------------------------------------------------------

SPANS = "array<struct<start:bigint,end:bigint,kind:string,pattern:boolean>>"
_SPANS_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("pattern", pa.bool_())]))


def find_personal_data(docs: DataFrame, model: Tagger | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: (id, spans), sorted by start and kind.

    A span has its first character and the one after its last (code points), its kind, and whether a pattern found
    it. Spans of the model are added only where no pattern's span lies. NULL and empty texts have none. Other columns
    are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model or Tagger.trained())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for at in range(0, len(batch), 512):
                texts = [t if t and _TRIGGER.search(t) else "" for t in batch.column("text").slice(at, 512).to_pylist()]
                found += [_joined(pattern_spans(t), more) for t, more in zip(texts, sent.value.spans(texts))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, _SPANS_ARROW)], names=["id", "spans"])

    fields = f"id {rows.schema['id'].dataType.simpleString()}, spans {SPANS}"
    return rows.mapInArrow(search, fields).withColumnRenamed("id", id_col)


def _joined(plain: list[tuple[int, int, str]], more: list[tuple[int, int, str]]) -> list[dict]:
    spans = [(*s, True) for s in plain] + [(*m, False) for m in more if all(m[1] <= s[0] or m[0] >= s[1] for s in plain)]
    return [dict(zip(("start", "end", "kind", "pattern"), s)) for s in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))]
