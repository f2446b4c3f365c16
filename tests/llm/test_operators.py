"""Text collection operators against plain models, exact round trips and held-out accuracy, on small invented rows."""

import hashlib
import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pytest

import corpus_pipeline
from tracklink.llm import decontamination, exact_dedup, language, main_text, mixing, near_dedup, personal_data, quality
from tracklink.llm import token_counts, token_files
from tracklink.llm.tables import shared_folder

FIELDS = "doc_id bigint, text string, lang string, source string, size bigint, spans int"
WORDS = [a + b for a in "ab éc du fi go".split() for b in ("", "la", "men", "ti", "or")]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def invented(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented documents: near and exact copies, NULLs, empty and long texts, repeated rows, clashing column names."""
    rng = random.Random(4)
    texts = [invented(rng, n) for n in (1, 2, 3, 5, 12, 40, 60, 90, 120, 6000)]
    for base in texts[5:9]:
        for _ in range(5):
            words = base.split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = "x" + str(rng.randrange(99))
            texts.append(" ".join(words).upper() if rng.random() < 0.3 else " ".join(words))
    texts += [None, "", " \n\t", texts[6], texts[6], texts[0], "ÀÉ é  é", "\x0b a", None]
    out = [(i * 3, t, "en", f"s{i % 4}" if i % 7 else None, 5, 6) for i, t in enumerate(texts)]
    return [*out, out[4], (None, texts[7], None, "s1", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, FIELDS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], FIELDS)


def test_exact_groups(docs, rows, nothing):
    groups = {}
    for r in rows:
        groups.setdefault(r[1] or "", []).append(r[0])
    for keep, best in (("largest", max), ("smallest", min)):
        found = exact_dedup.exact_groups(docs, keep=keep).collect()
        assert len(found) == len(rows)
        for r in found:
            text = next(t for t, ids in groups.items() if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256)
            expected = best(i for i in groups[text] if i is not None)
            assert (r.keep_id, r.group_size, r.kept) == (expected, len(groups[text]), r.doc_id == expected)
    assert exact_dedup.exact_groups(nothing).count() == 0


def test_colliding_hashes_stay_apart(docs):
    from pyspark.sql import functions as F

    right = sorted(map(str, exact_dedup.exact_groups(docs).collect()))
    assert sorted(map(str, exact_dedup.exact_groups(docs, digest=lambda t: F.length(t) % 2).collect())) == right


def brute_components(rows, n):
    sets = {}
    for i, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        if i is not None:
            sets[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    return sets, group


def test_near_groups(docs, rows, nothing, monkeypatch):
    for n in (4, 5):
        sets, group = brute_components(rows, n)
        for r in near_dedup.near_groups(docs, n).collect():
            if r.doc_id is None:
                assert r.component_id is None and r.kept
            else:
                assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
    assert near_dedup.near_groups(nothing).count() == 0
    monkeypatch.setattr(near_dedup, "TILE_ROWS", 2)
    monkeypatch.setattr(near_dedup, "TILE_SHINGLES", 150)
    assert {r.doc_id: r.component_id for r in near_dedup.near_groups(docs, 5).collect() if r.doc_id is not None} == group


def test_many_short_near_copies_are_compared_in_bounded_memory(spark):
    few, many = near_dedup.TILE_ROWS, 4 * near_dedup.TILE_ROWS + 1
    nodes = spark.range(few + many).selectExpr("id", f"if(id < {few}, 0L, {few}L) as group")
    tiles = near_dedup.cluster_tiles(nodes, nodes.selectExpr("id", "46L as n_shingles"))
    assert {r.group: r.tiles for r in tiles.collect()} == {0: 1, few: 5}

    n = 3000
    sets = [np.append(np.arange(40, dtype=np.uint64), np.uint64(100 + i)) for i in range(n)]
    tracemalloc.start()
    pairs = sum(len(i) for i, _ in near_dedup.linked(sets, 80))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pairs == n * (n - 1) // 2 and peak < 16 * n * n


def test_forests_of_alike_texts_repeat_the_same_links():
    found = set()
    for order in itertools.permutations([5, 2, 9, 4]):
        ids = np.array([*order, 1])  # the last one is linked with none
        forest = near_dedup._forest(ids, np.array([0, 0, 0, 0, 4]))
        found |= set(zip(forest.column("u").to_pylist(), forest.column("v").to_pylist()))
    assert found == {(5, 2), (9, 2), (4, 2)}


def test_one_of_each_group_keeps_columns(docs, rows):
    kept = near_dedup.one_of_each_group(docs)
    _, group = brute_components(rows, 5)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(group.values()))


def test_signature_estimates():
    rng = np.random.default_rng(0)
    for share in (0.3, 0.6, 0.9):
        both = rng.integers(0, 1 << 63, 4000, dtype=np.uint64)
        common = int(len(both) * share)
        rest = (len(both) - common) // 2
        sets = [both[:common + rest], np.concatenate([both[:common], both[common + rest:]])]
        low = near_dedup.minima(np.concatenate(sets), np.array([0, len(sets[0]), len(sets[0]) + len(sets[1])]))
        a, b = near_dedup.packed(low)
        assert abs(near_dedup.estimate(a, b) - share) < 0.2


def test_benchmark_windows(spark, docs, rows, nothing):
    texts = [r[1] for r in rows]
    items = [(1, "Intro? " + " ".join(texts[7].split()[3:25]) + " end"), (2, " ".join(texts[8].split()[:4]).upper()), (3, None),
             (10, "..."), (None, texts[4]), (2, " ".join(texts[8].split()[:4]))]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for i, t in items:
        w = word.findall(lower(t))
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k:k + n]), set()).add(i)
    expected = {}
    for r in rows:
        w, hit, ids = word.findall(lower(r[1])), set(), set()
        for key, found in windows.items():
            for k in range(len(w) - len(key) + 1):
                if tuple(w[k:k + len(key)]) == key:
                    hit |= set(range(k, k + len(key)))
                    ids |= found - {None}
        expected[r[0]] = (len(w), hit, sorted(map(str, ids)))
    for size in (decontamination.BLOCK_BYTES, 60):  # one block of items, and several
        found = decontamination.find_benchmark(docs, table, block_bytes=size).collect()
        assert len(found) == len(rows)
        for r in found:
            hit = {k for s in r.found.spans for k in range(s.first, s.last + 1)}
            assert (r.found.n_words, hit, r.found["items"]) == expected[r.doc.doc_id]
    assert decontamination.find_benchmark(nothing, table).count() == 0
    clean = decontamination.clean_documents(docs, table)
    assert clean.columns == docs.columns and clean.count() == sum(not expected[r[0]][1] for r in rows)
    cut = {r.doc_id: r.text for r in decontamination.clean_documents(docs, table, remove="spans").collect()}
    assert all(len(word.findall(lower(cut[i]))) == n - len(hit) for i, (n, hit, _) in expected.items())


def test_short_benchmark_items_cost_no_documents(spark, tmp_path):
    long = "one two three four five six seven eight nine ten eleven"
    items = [("a", "Of the"), ("b", long), ("c", None), ("d", "...")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "End of the day"), (2, f"Of the {long}"), (3, "Nothing"), (4, None)], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_benchmark_text(spark, docs, str(tmp_path))
    assert {r.doc_id: r.text for r in kept.collect()} == {1: "End  day", 3: "Nothing", 4: None}


def test_source_mix(docs, rows, nothing):
    plan = mixing.copy_plan(docs).collect()
    assert len(plan) == len(rows)
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    total, weights = {}, {}
    for r in rows:
        total[r[3]] = total.get(r[3], 0) + size[r[0]]
    for k, s in enumerate(sorted(total, key=lambda s: (s is None, s))):
        weights[s] = (3, 1, 2)[k % 3]
    left, opened, target = 1.5 * sum(total.values()), set(total), {}
    while opened:
        level = left / sum(weights[s] for s in opened)
        full = {s for s in opened if 2 * total[s] <= level * weights[s]}
        target |= {s: 2.0 * total[s] if s in full else level * weights[s] for s in full or opened}
        left -= sum(2 * total[s] for s in full)
        opened = opened - full if full else set()
    source = {r[0]: r[3] for r in rows}
    taken = {}
    for r in plan:
        assert r["size"] == size[r.id] and 0 <= r.copies <= 2
        assert r.target == pytest.approx(target[source[r.id]]) and r.source_size == total[source[r.id]]
        taken[source[r.id]] = taken.get(source[r.id], 0) + r.copies * r["size"]
    for s in total:
        assert abs(taken[s] - target[s]) <= max(size[i] for i in source if source[i] == s) / 2 + 1e-6
    again = mixing.copy_plan(docs.repartition(5)).collect()
    assert sorted((str(r.id), r.copies) for r in again) == sorted((str(r.id), r.copies) for r in plan)
    assert mixing.copy_plan(nothing).count() == 0
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)


ODD_TEXTS = ["", " ", "  a", "a  b ", "\n\na \n b", "▁ a▁b", "<s> a</s>", "<|endoftext|> b", "日本 語", "é é", "\x00\x1c a", "İΑΣ Σ's", "a" * 3000]


def test_token_counts_equal_whole_encodings(spark, rows):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ODD_TEXTS + [r[1] for r in rows]
    found = token_counts.token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), path, limit=50).collect()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in found:
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(model.encode(text)))
        assert r.over_limit == (r.n_tokens > 50)


def test_token_files_round_trip(spark, rows, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD_TEXTS + [r[1] for r in rows]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    files = token_files.write_token_files(table, shared_folder(spark, "tokens"), path, end_id=2)
    tokenizer, start = Tokenizer.from_file(path), 0
    for r in sorted(token_files.read_token_files(spark, files).collect(), key=lambda r: r.doc_id):
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    empty = token_files.write_token_files(nothing, shared_folder(spark, "tokens"), path, end_id=2)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_token_file_reads_single_documents(tmp_path):
    from pyarrow import fs

    parts = [np.arange(n, dtype="<u4").tobytes() for n in (3, 1, 500, 0, 7)]
    store, path = fs.LocalFileSystem(), str(tmp_path / "x.tokens")
    with store.open_output_stream(path) as stream:
        writer = token_files.TokenFileWriter(stream, frame_bytes=100)
        for i, part in enumerate(parts):
            writer.add(i or None, part)
        writer.close()
    with store.open_input_file(path) as stream:
        file = token_files.TokenFile(stream)
        assert file.doc_ids == [None, 1, 2, 3, 4] and dict(file.documents([4, 0, 2])) == {4: parts[4], 0: parts[0], 2: parts[2]}
    data = bytearray((tmp_path / "x.tokens").read_bytes())
    data[20] ^= 255
    (tmp_path / "x.tokens").write_bytes(data)
    with store.open_input_file(path) as stream, pytest.raises(Exception):
        dict(token_files.TokenFile(stream).documents(range(5)))


def test_languages(spark, medium, nothing):
    from tracklink.llm import queries

    found = queries.document_languages(spark, medium).join(spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = found.filter("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    model = language.LanguageModel.fit([("x", "aba", 3), ("y", "bab", 3)], ["a", "b", "ab", "▁a", "▁"])
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "aba ABA"), (5, "b" * 99)], "doc_id int, text string")
    assert [r.lang_pred for r in language.identify(odd, model).orderBy("doc_id").collect()][:4] == ["und", "und", "und", "x"]
    assert language.identify(odd, language.LanguageModel.fit([], [])).filter("lang_pred = 'und'").count() == 5


def test_forward_pass_sums_all_segmentations():
    lattice = language.Lattice(["▁", "a", "b", "ab", "▁a", "▁ab"])
    prob = np.array([0, .1, .2, .3, .15, .05, .2, 1e-9])[:, None]
    by_hand = .1 * .2 * .3 + .1 * .15 + .05 * .3 + .2
    assert np.exp(lattice.forward(["ab"], prob))[0, 0] == pytest.approx(by_hand)


def test_long_words_keep_their_scores_finite(spark):
    """Forty letters that no piece covers, in a training text and in a scored one."""
    words = [("x", "aba", 3), ("y", "bab", 3), ("x", "q" * 40, 1), ("y", "é" * 40, 1)]
    model = language.LanguageModel.fit(words, ["a", "b", "ab", "▁a", "▁"])
    assert np.isfinite(model.prob).all()
    rows = [(1, "aba " + "w" * 40), (2, "bab bab " + "w" * 400), (3, "½ ² 3"), (4, "½aba²aba")]
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(spark.createDataFrame(rows, "doc_id int, text string"), model).collect()}
    assert [found[k][0] for k in (1, 2, 3, 4)] == ["x", "y", "und", "x"] and all(0 <= score <= 1 for _, score in found.values())


def test_scores_of_random_words():
    """Against a plain sum over all segmentations."""
    rng, pieces = random.Random(3), ["▁", "a", "b", "c", "ab", "bc", "▁a", "▁ab", "abc", "cab"]
    lattice = language.Lattice(pieces)
    prob = np.concatenate([[0], np.random.default_rng(3).random(len(pieces)) / 10, [1e-9]])[:, None]

    def total(text):
        ends = [(k, prob[pieces.index(text[:k]) + 1, 0]) for k in range(1, len(text) + 1) if text[:k] in pieces]
        if text and text[0] not in pieces:
            ends.append((1, 1e-9))
        return sum(p * total(text[k:]) for k, p in ends) if text else 1.0

    words = ["".join(rng.choice("abcd") for _ in range(rng.randint(1, 9))) for _ in range(60)]
    assert lattice.forward(words, prob)[:, 0] == pytest.approx([np.log(total("▁" + w)) for w in words])


def test_models_learn_from_long_texts(spark):
    """Labelled texts that are all long, made up of a few words."""
    texts = [("x", "aba baa " * 9000), ("y", "bbb bab " * 9000)] * 3
    rows = spark.createDataFrame([(k, lang, text, int(lang == "x")) for k, (lang, text) in enumerate(texts)],
                                 "doc_id int, lang string, text string, quality int")
    model = language.fit_languages(rows, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert model.languages == ["x", "y"]
    fitted = quality.fit_quality(rows, rows)
    scores = {r.doc.lang: r.score for r in quality.with_quality(rows, fitted).collect()}
    assert scores["x"] > 0.5 > scores["y"]


def test_quality(spark, medium, docs):
    from tracklink.llm import queries

    found = queries.document_quality(spark, medium).join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id")
    held = found.filter("held_out").collect()
    assert sum(r.predicted == r.quality for r in held) >= 0.9 * len(held)
    model = quality.QualityModel.fit([], np.array([]))
    scored = quality.with_quality(docs, model).collect()
    assert len(scored) == docs.count() and all(0 <= r.score <= 1 for r in scored)
    assert quality.good_documents(docs, model).columns == docs.columns


def test_personal_data(spark):
    # All addresses and numbers are made up for this test.
    texts = ["mail ab.c@x-1.example.org now", "at 10.0.0.1 and 300.1.1.1 or 1.2.3.4.5", "4111 1111-11111111 x", "+1 (555) 010-0199 ok",
             "on re 5927243074273352 5927243074273353 the", None, "", "version 3.1 of 2024", "a@b"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end], s.pattern) for s in r.spans]
             for r in personal_data.find_personal_data(table).collect()}
    assert found[0] == [("email", "ab.c@x-1.example.org", True)]
    assert [s for s in found[1] if s[2]] == [("ip", "10.0.0.1", True), ("ip", "1.2.3.4", True)]
    assert found[2] == [("card", "4111 1111-11111111", True)] and found[3] == [("phone", "+1 (555) 010-0199", True)]
    assert [s[:2] for s in found[4]] == [("card", "5927243074273352"), ("card", "5927243074273353")]
    assert not any(found[k] for k in (5, 6, 7))


def test_main_text(spark):
    def page(body, side="<aside>Side</aside>"):
        return (f"<html><head><title>T</title></head><body><nav><ul><li><a href='/x'>Menu</a></ul></nav><div class='cookie'>Notice</div>"
                f"{body}<script>var t='</p>';</script><form>Name <input></form>{side}<div id=comments><p>Me too</div><footer>&copy; x</footer></body></html>")

    pages = [(1, "https://a.example/1", page("<article><h1>One &amp; two</h1><p>First\n <b>part</b><br>on<p>Last</article>")),
             (2, "https://a.example/2", page("<article><h1>Other</h1><p>Text</p></article>")),
             (3, "https://b.example/1", page("<div><p>Plain page one is long</p><p>More</p></div><div>Same line</div>")),
             (4, "https://b.example/2", page("<div><p>Another plain page</p></div><div>Same line</div>")),
             (5, None, None), (6, "x", ""), (None, "https://a.example/3", "cut <article><p>Half a page</p><p cla")]
    found = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert found == {1: "One & two\n\nFirst part on\n\nLast", 2: "Other\n\nText", 3: "Plain page one is long\n\nMore", 4: "Another plain page",
                     5: "", 6: "", None: "Half a page"}


@pytest.mark.parametrize("around", [
    "<body class='has-sidebar no-cookie'><article>{}</article>", "<body class=sidebar><main id=comments class='ad'>{}</main>",
    "<body><div class='banner'><article class='comments-open'>{}</article></div>", "<body><form id=f><article>{}</article></form>",
    "<body><form id=f><div class='no-sidebar'>{}</div></form>", "<body><div class='sidebar'><div>{}</div></div>"])
def test_names_of_elements_that_hold_the_article(around):
    pages = ["<html>" + around.format(f"<h1>{t}</h1><p>Text of {t}</p><div class='x share'>Send</div>") + "<footer>End</footer></html>"
             for t in ("one", "two")]
    for some in (pages, pages[:1]):
        wrapper = main_text.infer(some)
        assert [wrapper.extract(main_text.blocks(p)) for p in some] == ["one\n\nText of one", "two\n\nText of two"][:len(some)]


def test_wrappers_come_from_all_pages(spark, monkeypatch):
    """On a large host one article in forty opens with another heading, and the menu is missing on one page."""
    monkeypatch.setattr(main_text, "FAN", 2)
    menu = "<div><ul><li>Start<li>Contact</ul></div>"
    heads = ["Report" if i % 40 else "Comment" for i in range(200)]
    pages = [(i, "https://c.example/x", f"<body>{menu if i else ''}<section><h2>{h}</h2><p>Text number {i}</p></section></body>")
             for i, h in enumerate(heads)]
    rows = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(7)
    assert {r.page_id: r.text for r in main_text.main_texts(rows).collect()} == {i: f"{h}\n\nText number {i}" for i, h in enumerate(heads)}


def test_template_inside_marked_articles():
    def texts(articles):
        pages = [f"<body><main><article>{a}</article></main></body>" for a in articles]
        wrapper = main_text.infer(pages)
        return [wrapper.extract(main_text.blocks(p)) for p in pages]

    notice = "<div class='box'>Read our new book<p>Sent from our office</p></div>"
    bodies = [f"Article number {i} is longer than the notice in its middle" for i in range(5)]
    articles = [f"<h1>Title {i}</h1><h2>Summary</h2><p>{b}</p>{notice}<p>End {i}</p>" + "<ul><li>Only here</ul>" * (i == 2)
                for i, b in enumerate(bodies)]
    # A heading that opens every article stays.
    assert texts(articles) == [f"Title {i}\n\nSummary\n\n{b}\n\nEnd {i}" + "\n\nOnly here" * (i == 2) for i, b in enumerate(bodies)]
    # Versions of one article keep the paragraphs that they share, however many there are.
    for count in (2, 4, 5, 30):
        versions = [f"<h1>A</h1><div>B and more</div><p>C</p><p>D{i}</p>" for i in range(count)]
        assert texts(versions) == [f"A\n\nB and more\n\nC\n\nD{i}" for i in range(count)]


@pytest.mark.parametrize("html, text", [
    ("<html><head><title>T</title><meta charset=utf-8><body><p>One<p>Two</body></html>", "One\n\nTwo"),
    ("<html><head><title>T</title><p>One</p></html>", "One"),
    ("<body><p title=it's>One</p><p class='a>b' id = \"x'y\">isn't</p></body>", "One\n\nisn't"),
    ("<body><script src=a />var x=1;</script><p>One <svg/>two</p></body>", "One two"),
    ("<html><header>Top</header><p>One</p></html>", "One")])
def test_loosely_written_pages(html, text):
    assert main_text.infer([html]).extract(main_text.blocks(html)) == text


def test_pipeline(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    assert 4 <= len(corpus_pipeline.STAGES) <= 5
    result = corpus_pipeline.run(spark, small).collect()
    assert result and {r.doc_id for r in result} <= {r.doc_id for r in docs.select("doc_id").collect()}
