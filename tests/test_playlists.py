import pytest

from tracklink.plans import playlists
from tests import brute


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark):
    root = request.getfixturevalue(request.param)
    pages = brute.load(root, "playlist_pages")
    return root, pages, brute.playlist_items(pages)


def _sorted(rows):
    return sorted(rows, key=repr)


def test_track_rows_follow_next_links(spark, case):
    root, _, items = case
    got = _sorted(tuple(r) for r in playlists.playlist_track_rows(spark, root).collect())
    want = _sorted((i["playlist_id"], i["page"], i["pos"], brute.get(i["track"], "id"), brute.get(i["track"], "name"))
                   for i in items)
    assert got == want


def test_flat_matches_model(spark, case):
    root, _, items = case
    df = playlists.playlist_flat(spark, root)
    assert tuple(df.columns) == playlists.FLAT_COLUMNS
    got = _sorted(tuple(r) for r in df.collect())
    want = _sorted(tuple(brute.flat_row(i)[c] for c in playlists.FLAT_COLUMNS) for i in items if i["track"] is not None)
    assert got == want


def test_normalized_flat_is_idempotent(spark, small):
    once = playlists.playlist_flat_normalized(spark, small)
    twice = playlists.normalize_flat(once)
    assert _sorted(map(tuple, once.collect())) == _sorted(map(tuple, twice.collect()))
    for r in once.collect():
        assert r.artists == r.artists.strip().lower()


def test_isrc_overlap_matches_model(spark, case):
    root, _, items = case
    flat = [brute.flat_row(i) for i in items if i["track"] is not None]
    lists = {}
    for r in flat:
        lists.setdefault(r["external_id_isrc"], set()).add(r["playlist_id"])
    want = _sorted((r["playlist_id"], r["page"], r["pos"]) for r in flat if len(lists[r["external_id_isrc"]]) > 1)
    got = _sorted((r.playlist_id, r.page, r.pos) for r in playlists.playlist_isrc_overlap(spark, root).collect())
    assert got == want


def test_page_counts(spark, case):
    root, pages, items = case
    got = {r.playlist_id: r for r in playlists.playlist_page_counts(spark, root).collect()}
    assert set(got) == set(pages.playlist_id) | {None}
    assert got[None].items == len(items)
    for pid, r in got.items():
        if pid is not None:
            assert r.items == sum(1 for i in items if i["playlist_id"] == pid)
            assert r.complete == (None if r.advertised is None else r.items == r.advertised)


def test_isrc_sample_is_seeded_and_eligible(spark, small):
    a = _sorted(map(tuple, playlists.isrc_sample(spark, small, seed=7).collect()))
    b = _sorted(map(tuple, playlists.isrc_sample(spark, small, seed=7).collect()))
    assert a == b and 0 < len(a) <= 10
    assert len({r[:3] for r in a}) == len(a)
    assert all(r[3] != "" for r in a)
