"""Every column of the queries on text tables against plain models, over invented tables with odd rows."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest

from tracklink.llm import mixing, near_dedup, queries

SPACE_WORD, LETTER_WORD = r"[^\x20\x09-\x0D]+", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """By id. Addresses and numbers are made up for the test, and some are broken on purpose."""
    rng = random.Random(21)
    pieces = ["ab.c@x-1.example.org", "a@b", "x@y.z@w.v", "10.0.0.1", "300.1.1.1", "1.2.3.4.5", "4111 1111-1111 1111", "5927243074273353", "41111",
              "+1 (555) 010-0199", "+12", "+1 2 3 4 5 6 7 8 9 0", "Word", "é", "中", "\n", "\x1c", ".", "of", "the", "House", "river", "7", "😀"]
    found = {k: " ".join(rng.choice(pieces) for _ in range(rng.randint(0, 60))) for k in range(60)}
    long = " ".join(rng.choice(["alpha", "Beta", "gamma", "delta", "eps"]) + str(rng.randrange(40)) for _ in range(3000))
    return found | {100: None, 101: "", 102: " \t\n", 103: long, 104: long + " End", 105: found[7], 106: found[7], 107: "one two three"}


@pytest.fixture(scope="module")
def items(texts):
    return {"b": " ".join(texts[103].split()[40:70]), "a": "the House", "c": None, "d": "...", "é": texts[8] + " river"}


@pytest.fixture(scope="module")
def folder(spark, texts, items, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs = [(k, t, "en", f"s{k % 3}" if k % 5 else None, len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def by_id(df):
    rows = df.collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_token_counts(spark, folder, texts):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer("piece_bpe_32k.model"))
    counts = {k: len(model.encode(t or "")) for k, t in texts.items()}
    assert max(counts.values()) > 4096
    assert by_id(queries.document_token_counts(spark, folder)) == {k: (len((t or "").encode()), counts[k], counts[k] > 4096) for k, t in texts.items()}


def test_benchmark_overlap(spark, folder, texts, items):
    windows = {}
    for item, text in items.items():
        words = re.findall(LETTER_WORD, lower(text))
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[k:k + n]), set()).add(item)
    expected = {}
    for k, text in texts.items():
        words, hit, found = re.findall(LETTER_WORD, lower(text)), set(), set()
        for window, ids in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= ids
        expected[k] = (len(words), len(hit), len(found), digest(",".join(sorted(found))), bool(hit))
    assert by_id(queries.benchmark_overlap(spark, folder)) == expected


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def personal(text):
    """Matches of each kind, left to right; those that fail their kind's rule go."""
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and luhn(d)),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15)]
    return [(m.start(), k, kind, m.end()) for k, (kind, pattern, holds) in enumerate(rules) for m in re.finditer(pattern, text or "")
            if holds(m[0], re.sub("[^0-9]", "", m[0]))]


def test_personal_data(spark, folder, texts):
    found = by_id(queries.document_personal_data(spark, folder))
    for k, text in texts.items():
        spans = sorted(personal(text))
        counts = tuple(sum(s[2] == kind for s in spans) for kind in ("email", "ip", "card", "phone"))
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert found[k][:5] == (*counts, digest(",".join(listed))), text
        assert set(listed) <= set(found[k][5].split(","))


def test_source_mix(spark, folder, texts):
    found = by_id(queries.source_mix(spark, folder))
    size = {k: len(re.findall(SPACE_WORD, t or "")) for k, t in texts.items()}
    for source in {k % 3 if k % 5 else None for k in texts}:
        own = [k for k in texts if (k % 3 if k % 5 else None) == source]
        assert all(found[k][:2] == (size[k], sum(size[i] for i in own)) and found[k][3] in (0, size[k], 2 * size[k]) for k in own)
        assert abs(sum(found[k][3] for k in own) - found[own[0]][2]) <= max(size[k] for k in own)
    assert by_id(queries.source_mix(spark, folder)) == found


def test_exact_and_near_copies(spark, folder, texts):
    groups = {}
    for k, text in texts.items():
        groups.setdefault(text or "", []).append(k)
    assert by_id(queries.exact_copies(spark, folder)) == {
        k: (max(same), len(same), k == max(same), digest(text)) for text, same in groups.items() for k in same}
    sets = {}
    for k, text in texts.items():
        words = re.findall(SPACE_WORD, lower(text))
        sets[k] = {tuple(words[a:a + 4]) for a in range(max(1, len(words) - 3))} if words else set()
    smallest = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    smallest[a] = min(smallest[a], smallest[b])
    assert by_id(queries.near_copies(spark, folder)) == {k: (len(sets[k]), smallest[k], k == smallest[k]) for k in texts}


def test_token_file_index(spark, folder, texts):
    from tokenizers import Tokenizer

    library, start, expected = Tokenizer.from_file(queries.tokenizer("word_bpe_49k.json")), 0, {}
    for k in sorted(texts):
        ids = [*library.encode(texts[k] or "", add_special_tokens=False).ids, 2]
        expected[k] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert by_id(queries.token_file_index(spark, folder)) == expected


def test_encoding_round_trip(spark, folder, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(queries.tokenizer("byte_bpe_50k.json"))
    ids = {k: library.encode(t or "", add_special_tokens=False).ids for k, t in texts.items()}
    assert by_id(queries.encoding_round_trip(spark, folder)) == {
        k: (len(i), hashlib.sha256(np.array(i, "<u4").tobytes()).hexdigest(), digest(texts[k] or "")) for k, i in ids.items()}


def test_loop_report(spark):
    docs = spark.createDataFrame([(1, "x " + "go on " * 8 + "stop " * 16), (2, "no loop"), (3, None)], "doc_id bigint, text string")
    assert by_id(queries.loop_report(docs)) == {
        1: (2, 1, 16, 2, 8000, digest("1,16,2\n17,16,1\n"), digest("x go on stop")),
        2: (0, None, None, None, None, digest(""), digest("no loop")), 3: (0, None, None, None, None, digest(""), digest(""))}


def test_many_rows_of_one_id_are_mixed_in_bounded_blocks(spark, monkeypatch):
    seen, stored = [], mixing.stored

    def watched(df, name):
        result = stored(df, name)
        if name.startswith("rounded"):
            seen.append(result.selectExpr("max(size(state.done))").first()[0])
        return result

    monkeypatch.setattr(mixing, "stored", watched)
    docs = spark.range(6 * mixing.BLOCK).selectExpr("cast(null as bigint) as doc_id", "repeat(concat('w', id, ' '), 5) as text", "'s' as source")
    plan = mixing.copy_plan(docs, share=1.3)
    assert plan.selectExpr("sum(copies * size)").first()[0] == pytest.approx(6 * mixing.BLOCK * 5 * 1.3, abs=5)
    assert max(seen) < 2 * mixing.BLOCK


def test_one_large_class_of_equal_texts(spark):
    docs = spark.range(3000).selectExpr("id + 5 as doc_id", "if(id < 2900, 'the same few words again and again', concat('other text number ', id, ' ', id * 7)) as text")
    found = by_id(near_dedup.near_groups(docs))
    assert {k for k, (_, component, _) in found.items() if component == 5} == set(range(5, 2905))
    assert all(component == k and kept for k, (_, component, kept) in found.items() if k >= 2905)
