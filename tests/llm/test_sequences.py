"""Byte-level BPE, importance resampling and periodic runs against plain models, on small invented rows."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tracklink.llm import bpe_codec, periodic, resampling

FIELDS = "doc_id bigint, text string, id string, ids int, runs int, weight int, score int, rank int"


def frame(spark, texts, ids=None):
    """Texts as rows, with more columns whose names clash with those of the results."""
    rows = [(k, t, "x", 1, 2, 3, 4, 5) for k, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, FIELDS).repartition(3)


# Byte-level BPE.

@pytest.fixture(scope="module")
def vocabulary():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe_codec.ByteBpe(vocabulary)


def odd_texts(n):
    rng = random.Random(5)
    parts = ["<|endoftext|>", "<|", " ", "  ", "\n", "'s", "'", "ll", "'re", "é", "́", "中", "1", "½", "😀", "the", "ing", "aaaa",
             "!!", " ", " ", "\x85", "\x1c", "ſ", "՘", "\U00011de0", "\x00", "�"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(n)] + [
        "".join(rng.choice("abdeinorst") for _ in range(rng.randint(1, 60))) for _ in range(n)]


def test_ids_equal_the_librarys(codec, vocabulary):
    from tokenizers import Tokenizer

    decoder = bpe_codec.ByteDecoder(vocabulary)
    library, texts = Tokenizer.from_file(vocabulary), odd_texts(3000)
    found = codec.encode(texts)
    for text, ids, expected in zip(texts, found, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids, text
        assert decoder.decode(ids) == text
    rng = random.Random(6)
    for _ in range(2000):
        ids = [rng.randrange(50257) for _ in range(6)]
        assert decoder.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_neighbours_that_stay_apart_are_what_merging_gives(codec):
    rng, tokens = random.Random(7), list(codec.whole.items())
    pairs = [rng.sample(tokens, 2) for _ in range(20_000)]
    apart = codec.stay_apart(np.array([a for (_, a), _ in pairs]), np.array([b for _, (_, b) in pairs]))
    assert {True, False} == set(apart.tolist())
    for ((left, a), (right, b)), stay in zip(pairs, apart.tolist()):
        assert (codec.merge(left + right) == [a, b]) == stay
        assert codec._merge_short(left + right) == codec._merge_long(left + right)


def test_forgotten_words_are_encoded_again(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe_codec, "REMEMBERED", 5)
    codec, texts = bpe_codec.ByteBpe(vocabulary), [t for t in odd_texts(30) if t]
    first = [codec.encode([t]) for t in texts]
    assert [codec.encode([t]) for t in reversed(texts)] == first[::-1]


def test_encode_and_decode_tables(spark, vocabulary, codec):
    texts = [None, "", "One two", "One two", "x" * 300_000, "a b " * 50_000]
    encoded = bpe_codec.encode_texts(frame(spark, texts, [1, 1, None, 4, 5, 6]), vocabulary)
    assert encoded.columns == ["doc_id", "n_tokens", "ids"]
    rows = bpe_codec.decode_ids(encoded, vocabulary).collect()
    found = Counter((r["doc_id"], r["n_tokens"], bytes(r["ids"]), r["text"]) for r in rows)
    ids = codec.encode([t or "" for t in texts])
    assert found == Counter((k, len(i) // 4, i, t or "") for k, i, t in zip([1, 1, None, 4, 5, 6], ids, texts))
    assert bpe_codec.decode_ids(bpe_codec.encode_texts(frame(spark, ["x"]).limit(0), vocabulary), vocabulary).collect() == []


# Importance resampling.

def features(text):
    words, found = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()), Counter()
    for n in (1, 2, 3):
        found.update(zlib.crc32(b" ".join(words[k:k + n])) % 10_000 for k in range(len(words) - n + 1))
    return len(words), found


def plain_resample(rows, target, percent, least, seed):
    own, wanted = Counter(), Counter()
    for _, text in rows:
        own.update(features(text)[1])
    for text in target:
        wanted.update(features(text)[1])
    s_all, t_all = sum(own.values()) + 10_000, sum(wanted.values()) + 10_000
    out = []
    for doc_id, text in rows:
        n, found = features(text)
        weight = sum(k * math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((own[b] + 1) * t_all))) for b, k in found.items())
        part = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((part + 0.5) / 4294967296)))
        out.append([doc_id, n, sum(found.values()), weight, weight + noise, None])
    able = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    for k, row in enumerate(able[:len(able) * percent // 100]):
        row[5] = k + 1
    return Counter(map(tuple, out))


def test_resample(spark, monkeypatch):
    monkeypatch.setattr(resampling, "FEW_KEYS", 3)
    rng = random.Random(8)
    words = ["Alpha", "beta", "GAMMA", "é", "delta" * 20, "7", "x" * 64, "y" * 65, "z" * 5000]
    texts = [" ,\n".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(150)] + [None, "", "...", "A b c"]
    texts += [texts[0] + " alpha beta " * 10] * 4
    ids = [*range(len(texts) - 6), None, None, 3, 3, 7, 7]
    target = ["beta gamma beta", None, "alpha alpha é"]
    found = resampling.resample(frame(spark, texts, ids), frame(spark, target), percent=30, min_words=5)
    assert Counter(map(tuple, found.collect())) == plain_resample(list(zip(ids, texts)), target, 30, 5, 42)
    assert resampling.resample(frame(spark, texts).limit(0), frame(spark, target)).collect() == []
    no_target = resampling.resample(frame(spark, texts, ids), frame(spark, target).limit(0), percent=100, min_words=5)
    assert Counter(map(tuple, no_target.collect())) == plain_resample(list(zip(ids, texts)), [], 100, 5, 42)


def test_cutoff_key(spark):
    rng = random.Random(9)
    keys = [(rng.randint(-50, 50), rng.randint(0, 5)) for _ in range(700)]
    table = spark.createDataFrame(keys, "a bigint, b bigint").repartition(5)
    for count in (1, 350, 699, 700):
        assert resampling.cutoff_key(table, count, few=2) == sorted(keys)[count - 1]
    assert resampling.cutoff_key(table, 701) is None


# Periodic runs.

def plain_lyndon(values):
    def is_lyndon(part):
        return all(part < part[k:] for k in range(1, len(part)))
    return [max(end - at for end in range(at + 1, len(values) + 1) if is_lyndon(values[at:end])) for at in range(len(values))]


def plain_runs(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(2 * period, shortest):
                found.setdefault((at, length), period)
            at = max(end, at + 1)
    return sorted(((a, n, p) for (a, n), p in found.items()), key=lambda r: (r[0], r[2]))


def looping(rng, n, kinds):
    words = [rng.randrange(kinds) for _ in range(n)]
    if rng.random() < 0.6:
        period = rng.randint(1, 8)
        words = [words[k % period % n] for k in range(n)]
        words[rng.randrange(n)] = 0
    return words


def test_lyndon_lengths():
    rng = random.Random(10)
    for _ in range(1500):
        values = looping(rng, rng.randint(1, 13), rng.randint(1, 4))
        assert periodic.lyndon_lengths(values) == plain_lyndon(values)


def test_runs_of_words():
    rng = random.Random(11)
    for _ in range(2000):
        values, shortest = looping(rng, rng.randint(1, 60), 3), rng.choice((1, 2, 5, 12))
        assert periodic.runs_of(values, shortest) == plain_runs(values, shortest)


def test_periodic_runs(spark):
    rng = random.Random(12)
    texts = [None, "", " \n", "one", "a " * 11, "a " * 12, "A a " * 6, "  \x1c " * 7, "so it goes\t" * 9000]
    for _ in range(150):
        parts = [["w%d" % w for w in looping(rng, rng.randint(1, 40), rng.randint(1, 30))] for _ in range(rng.randint(1, 4))]
        texts.append(rng.choice((" ", "\n ", "\t")).join(w for p in parts for w in p))
    texts += texts[-2:]
    ids = [None, None, *range(len(texts) - 2)]
    for shortest in (12, 5):
        found = periodic.periodic_runs(frame(spark, texts, ids), shortest)
        expected = Counter()
        for doc_id, text in zip(ids, texts):
            words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
            runs = [(0, 27000, 3)] if len(words) == 27000 else plain_runs(words, shortest)
            repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
            expected[doc_id, tuple(runs), " ".join(w for k, w in enumerate(words) if k not in repeated)] += 1
        assert Counter((r["doc_id"], tuple(map(tuple, r["runs"])), r["collapsed"]) for r in found.collect()) == expected
    assert periodic.periodic_runs(frame(spark, texts).limit(0)).collect() == []


def test_words_of_a_large_vocabulary_are_encoded_once(monkeypatch):
    """Words made up for the test: 600,000 in four parts, then the first part again."""
    from tracklink.llm.token_files import WordIds

    encoded = []

    def encode(self, words):
        encoded.append(len(words))
        self.known.update(dict.fromkeys(words, b"\1\0\0\0"))

    monkeypatch.setattr(WordIds, "_encode_letters", encode)
    monkeypatch.setattr(WordIds, "_encode_any", encode)
    words = WordIds.__new__(WordIds)
    words.known, words.older = {}, {}
    for part in (0, 1, 2, 3, 0):
        words.of([" ".join(f"w{n}" for n in range(part * 150_000, (part + 1) * 150_000))], b"")
    assert sum(encoded) <= 600_000 + 5
