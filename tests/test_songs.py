"""Song identifiers, chart songs and recommendations against plain models of their rules."""

from collections import Counter

import pytest

from tests import brute
from tracklink.plans import chart, jobs, lookups, playlists, recommend, songs, tags


def crosswalk(rows):
    """Smallest connected identifier of each, by merging sets."""
    group = {}
    for ids in rows:
        merged = set(ids).union(*(group.get(i, ()) for i in ids))
        group.update(dict.fromkeys(merged, merged))
    return {(i, min(g)) for i, g in group.items()}


def identifiers(spark, root):
    def name(artist, title):
        artist, title = (" ".join((t or "").lower().split()) for t in (artist, title))
        return f"name:{artist}\t{title}" if artist and title else None

    def code(kind, value):
        return f"{kind}:{value}" if value else None

    rows = [[name(r.performer, r.title)] for r in chart.chart_latest_clean(spark, root).collect()]
    rows += [[name(r.artists, r.name), code("track", r.id), code("isrc", r.external_id_isrc)] for r in playlists.playlist_flat(spark, root).collect()]
    rows += [[name(r.artist, r.song), code("track", r.id), code("isrc", r.isrc)] for r in lookups.search_top_hit(spark, root).collect()]
    rows += [[code("mbid", r.id), *(code("isrc", i) for i in r.isrcs or ())] for r in lookups.recording_records_table(spark, root).collect()]
    rows += [[name(r.artist_name, r.name), code("mbid", r.mbid)] for r in tags.tag_track_rows(spark, root).collect()]
    return [ids for row in rows if (ids := [i for i in row if i])]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_crosswalk(spark, request, which):
    root = request.getfixturevalue(which)
    found = jobs.song_crosswalk_job(spark, root).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == crosswalk(identifiers(spark, root))
    assert any(r.identifier != r.song for r in found)


def test_chain_of_rows_is_one_song(spark):
    rows = [["b", "c"], ["c", "d"], ["d", "e"], ["a", "e"], ["x"], ["x"], ["Y", "z"]]
    found = songs.same_songs(spark.createDataFrame([(r,) for r in rows], "ids array<string>")).collect()
    assert sorted(map(tuple, found)) == sorted(crosswalk(rows)) and len(found) == 8


@pytest.mark.parametrize("which", ["small", "odd"])
def test_chart_songs(spark, request, which):
    root = request.getfixturevalue(which)
    searched = {}
    seqs = {}
    for c in brute.load(root, "search_calls").itertuples():
        items = brute.get(brute.parse(brute.na(c.body)), "tracks", "items")
        if c.status == 200 and isinstance(items, list) and items:
            seqs[c.artist, c.track] = max(c.seq, seqs.get((c.artist, c.track), c.seq))
    for r in sorted(lookups.search_top_hit(spark, root).collect(), key=lambda r: seqs[r.artist, r.song]):
        searched[r.song.strip().lower(), r.artist.strip().lower()] = r
    recording = {r.isrc: r.recording_id for r in lookups.isrc_first_recording(spark, root).collect() if r.isrc}
    details = {r.mbid: r for r in lookups.track_details(lookups.track_calls_table(spark, root)).collect() if r.mbid}
    want = []
    for s in chart.chart_latest_clean(spark, root).collect():
        if s.title is not None and s.performer is not None:
            hit = searched.get((s.title, s.performer))
            first = [hit.id, hit.popularity, hit.release_date, hit.isrc] if hit else [None] * 4
            found = details.get(recording.get(first[3]))
            last = [found.toptag, found.listeners, found.playcount] if found else [None] * 3
            want.append((s.title, s.performer, s.peak_pos, *first, recording.get(first[3]), *last))
    got = [tuple(r) for r in jobs.chart_song_job(spark, root).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any(r[3] for r in got)


def recommendations(rows):
    held = {}
    for playlist, track in rows:
        if track:
            held.setdefault(playlist, set()).add(track)
    out = set()
    for p, own in held.items():
        score = Counter()
        for q, other in held.items():
            if q != p and own & other:
                score.update(dict.fromkeys(other - own, len(own & other)))
        best = sorted(score.items(), key=lambda s: (-s[1], s[0]))[:10]
        out.update((p, k, track, n) for k, (track, n) in enumerate(best, 1))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_recommendations(spark, request, which):
    root = request.getfixturevalue(which)
    found = jobs.recommendation_job(spark, root).collect()
    assert found and len(found) == len(set(found))
    assert set(map(tuple, found)) == recommendations([(r.playlist_id, r.id) for r in playlists.playlist_flat(spark, root).collect()])


def test_recommendations_with_ties_and_strangers(spark):
    rows = [("p", "a"), ("p", "a"), ("p", "b"), ("q", "a"), ("q", "b"), ("alone", "z"), ("r", "b"), ("r", None), ("r", "")]
    rows += [("q", f"q{k:02}") for k in range(12)] + [("r", f"q{k:02}") for k in range(5, 14)]
    found = recommend.recommended(spark.createDataFrame(rows, "playlist_id string, id string")).collect()
    assert set(map(tuple, found)) == recommendations(rows)
    assert recommend.recommended(spark.createDataFrame([], "playlist_id string, id string")).collect() == []


def test_recommendations_score_numbers_instead_of_texts(spark, monkeypatch):
    seen, shared = [], recommend.shared_members
    monkeypatch.setattr(recommend, "shared_members", lambda rows, *names: seen.extend(t for _, t in rows.dtypes) or shared(rows, *names))
    rows = [("p", "x"), ("q", "x"), ("q", "é"), ("q", "Z"), ("q", "a")]
    found = recommend.recommended(spark.createDataFrame(rows, "playlist_id string, id string")).collect()
    assert sorted(map(tuple, found)) == [("p", 1, "Z", 1), ("p", 2, "a", 1), ("p", 3, "é", 1)]
    assert seen == ["bigint", "bigint"]
