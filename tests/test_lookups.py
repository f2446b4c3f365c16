import pytest

from tracklink.plans import lookups
from tests import brute
from tests.oracle import assert_matches

ORACLES = [
    (lookups.track_lookup_stats, lookups.TRACK_LOOKUP_STATS_SQL),
    (lookups.lookup_outcomes, lookups.LOOKUP_OUTCOMES_SQL),
    (lookups.lookup_retry_queue, lookups.LOOKUP_RETRY_QUEUE_SQL),
    (lookups.bad_payloads, lookups.BAD_PAYLOADS_SQL),
    (lookups.feature_last_write, lookups.FEATURE_LAST_WRITE_SQL),
    (lookups.feature_batches, lookups.FEATURE_BATCHES_SQL),
    (lookups.isrc_first_recording, lookups.ISRC_FIRST_RECORDING_SQL),
    (lookups.search_top_hit, lookups.SEARCH_TOP_HIT_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_lookups_match_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches(job(spark, root), root, sql)


def _latest_ok(calls, key, ok):
    best = {}
    for r in calls.itertuples(index=False):
        j = brute.parse(brute.na(r.body))
        if brute.na(r.status) == 200 and ok(j):
            k = getattr(r, key)
            if k not in best or best[k][0] < r.seq:
                best[k] = (r.seq, j)
    return best


@pytest.mark.parametrize("which", ["small", "odd"])
def test_recording_tables_match_model(spark, request, which):
    root = request.getfixturevalue(which)
    calls = brute.load(root, "recording_calls")
    best = _latest_ok(calls, "request_key", lambda j: isinstance(brute.get(j, "recordings"), list))
    rows = [(k, i, brute.get(r, "id"), brute.get(r, "title"), isinstance(r, dict) and r.get("isrcs") is not None)
            for k, (_, j) in best.items() for i, r in enumerate(j["recordings"], 1)]
    got = lookups.recordings_with_isrcs(spark, root).collect()[0]
    assert (got.recordings, got.with_isrcs) == (len(rows), sum(1 for r in rows if r[4]))
    feat = sorted(tuple(r) for r in lookups.feature_recordings(spark, root).collect())
    assert feat == sorted(r for r in rows if r[0].startswith("mbid:"))
    table = {(r.request_key, r.pos): r for r in lookups.recording_records_table(spark, root).collect()}
    assert set(table) == {(r[0], r[1]) for r in rows}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_audio_features_keep_latest_payload(spark, request, which):
    import json
    root = request.getfixturevalue(which)
    calls = brute.load(root, "feature_calls")
    want = {}
    for r in calls.sort_values("seq").itertuples(index=False):
        j = brute.parse(brute.na(r.body))
        if brute.na(r.status) == 200 and isinstance(j, dict):
            for k, v in j.items():
                want[(r.level, k)] = v
    got = {(r.level, r.mbid): json.loads(r.features) for r in lookups.audio_features(spark, root).collect()}
    assert got == want


def test_enrichment_joins_latest_details(spark, small):
    enriched = lookups.track_details_enrich(spark, small)
    calls = brute.load(small, "track_calls")
    best = _latest_ok(calls, "mbid", lambda j: isinstance(brute.get(j, "track"), dict))
    rows = enriched.collect()
    assert len({r.mbid for r in rows}) == len(rows)
    for r in rows:
        t = best[r.mbid][1]["track"]
        assert r.track == t.get("name")
        assert r.listeners == (int(t["listeners"]) if t.get("listeners") not in (None, "") else None)


def test_search_keys_are_form_encoded(spark, small):
    from urllib.parse import quote_plus
    for r in lookups.search_request_keys(spark, small).collect():
        assert r.query == f"track:{r.track} artist:{r.artist}"
        assert r.encoded == quote_plus(r.query, safe="*")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_enrichment_by_isrc_keeps_every_item_once(spark, request, which):
    from tracklink.plans import playlists
    root = request.getfixturevalue(which)
    items = {(r.playlist_id, r.page, r.pos): r.external_id_isrc for r in playlists.playlist_flat(spark, root).collect()}
    found = {r.isrc: (r.recording_id, r.title) for r in lookups.isrc_first_recording(spark, root).collect()}
    got = lookups.enrichment_by_isrc(spark, root).collect()
    assert len(got) == len(items)
    for r in got:
        code = items[(r.playlist_id, r.page, r.pos)]
        want = found.get(code, (None, None)) if code else (None, None)
        assert (r.external_id_isrc, r.recording_id, r.recording_title) == (code, *want)


def test_tag_sound(spark):
    # Made-up tags and feature documents; a number as text, a missing document and a repeated listing are among them.
    tracks = spark.createDataFrame([("rock", "a"), ("rock", "a"), ("rock", "b"), ("rock", "c"), ("rock", ""), ("Rock", None)],
                                   "tag string, mbid string")
    low = ('{"a":{"0":{"rhythm":{"bpm":100},"tonal":{"key_scale":"major"}}},'
           '"b":{"0":{"rhythm":{"bpm":121.5},"tonal":{"key_scale":"minor"}}},"c":{"0":{"rhythm":{"bpm":"90"}}}}')
    high = '{"a":{"0":{"highlevel":{"danceability":{"value":"danceable"}}}},"b":{"0":{"highlevel":null}}}'
    calls = spark.createDataFrame([(1, "low", 200, low), (2, "high", 200, high), (3, "low", 500, "{}")],
                                  "seq bigint, level string, status int, body string")
    got = {r.tag: tuple(r)[1:] for r in lookups.tag_sound(tracks, calls).collect()}
    assert got == {"rock": (3, 2, 110.75, 50.0, 100.0), "Rock": (0, 0, None, None, None)}
