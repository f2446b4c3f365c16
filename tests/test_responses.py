"""Strict JSON checks, feature documents and restarted streams on small invented rows."""

import json

import pytest
from pyspark.sql import functions as F

from tests import brute
from tracklink.plans import chart, lookups, tags
from tracklink.session import STREAM_DIR_CONF, fresh_folder
from tracklink.sources.responses import parse_body, parses_json
from tracklink.streaming.chart_stream import chart_latest_stream

# Bodies made up for the test, some broken on purpose.
BODIES = {'{"a":1}': True, '{"a":1,"a":2}': True, "[1, 2]": True, '"x"': True, "null": True, " 3 ": True, "{}": True,
          '{"a":1} junk': False, '{"a":1}{"b":2}': False, "{'a':1}": False, "NaN": False, '{"a":NaN}': False, "": False,
          " ": False, '1],"x":[2': False, '1,"x":2': False, "1]}": False, "1}": False, "1,2": False, '{"a":': False}


def test_only_whole_json_values_parse(spark):
    rows = spark.createDataFrame([(b,) for b in [*BODIES, None]], "body string").select(
        "body", parses_json(F.col("body")).alias("ok"), parse_body(F.col("body"), "a string").alias("a")).collect()
    assert {r.body: r.ok for r in rows} == BODIES | {None: False}
    assert all(r.a is None for r in rows if not r.ok)


def test_feature_documents_keep_their_json_text(spark):
    documents = {"m1": "a \"quoted\" text", "m2": {"b": [1, "x"]}, "m3": None, "m4": 2.5, "m5": "{\"c\":1}", "m6": True}
    calls = spark.createDataFrame([(1, "low", 200, json.dumps({"m1": 0, "m7": "[]"})), (2, "low", 200, json.dumps(documents)),
                                   (3, "low", 200, '{"m8":1,"m8":2}'), (4, "low", 500, '{"m1":1}'), (5, "low", 200, "[1]"),
                                   (6, "low", 200, None)], "seq long, level string, status int, body string")
    got = {r.mbid: json.loads(r.features) for r in lookups.audio_features_of(calls).collect()}
    assert got == documents | {"m7": "[]", "m8": 2}


def test_restarted_stream_goes_on_with_new_files(spark, small):
    root, state = fresh_folder(spark, "landed"), fresh_folder(spark, "streams")
    lines = chart.raw_chart(spark, small)
    spark.conf.set(STREAM_DIR_CONF, state)
    try:
        for part in range(2):
            lines.filter(F.col("line_no") % 2 == part).coalesce(2).write.mode("append").parquet(f"{root}/chart_rows.parquet")
            got = chart_latest_stream(spark, root)
            want = chart.chart_latest_clean(spark, root)
            assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    finally:
        spark.conf.unset(STREAM_DIR_CONF)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_tag_reports_follow_the_track_rows(spark, request, which):
    root = request.getfixturevalue(which)
    rows = brute.tag_track_rows(brute.load(root, "tag_pages"))
    top = next(r.name for r in tags.top_tags(spark, root).collect() if r.pos == 1)
    key = lambda r: (r["seq"], r["pos"], r["ord"], r["name"])
    for tag in (None, rows[0]["tag"]):
        got = [key(r) for r in tags.tracks_of_tag(spark, root, tag).collect()]
        assert sorted(got, key=str) == sorted((key(r) for r in rows if r["tag"] == (tag or top)), key=str)
    missing = tags.tracks_missing_mbid(spark, root).count()
    assert missing == sum(1 for r in rows if not r["mbid"])
    firsts = {(r.harvest_id, r.tag, r.n): r.name for r in tags.top_n_per_tag(spark, root).collect()}
    assert firsts == {(r["harvest_id"], r["tag"], r["ord"]): r["name"] for r in rows if r["ord"] <= tags.TOP_N}
    labels = {(r.seq, r.pos): r.tag_ranks for r in tags.tag_rank_labels(spark, root).collect()}
    assert labels == {(r["seq"], r["pos"]): f"{r['tag']}:{'unknown' if r['rank'] is None else r['rank']}" for r in rows}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_performer_records_and_featured_recordings(spark, request, which):
    root = request.getfixturevalue(which)
    want = {}
    for r in chart.chart_typed_rows(spark, root).collect():
        if None not in (r.performer, r.title, r.chart_week):
            want.setdefault(r.performer, []).append(r)
    records = {r.performer: tuple(r)[1:] for r in chart.performer_chart_records(spark, root).collect()}
    assert records == {p: (len({r.title for r in rs}), len({(r.title, r.chart_week) for r in rs}),
                           min((r.current_week for r in rs if r.current_week is not None), default=None),
                           len({(r.title, r.chart_week) for r in rs if r.current_week == 1}),
                           min(r.chart_week for r in rs), max(r.chart_week for r in rs)) for p, rs in want.items()}
    high = {r.mbid for r in lookups.audio_features(spark, root).collect() if r.level == "high"}
    table = lookups.recording_records_table(spark, root).collect()
    got = [(r.request_key, r.pos, r.id, r.title) for r in lookups.featured_recordings(spark, root).collect()]
    assert sorted(got, key=str) == sorted(((r.request_key, r.pos, r.id, r.title) for r in table
                                           if r.request_key.startswith("mbid:") and r.id in high), key=str)
