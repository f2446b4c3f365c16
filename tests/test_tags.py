import pytest

from tracklink.plans import tags
from tests import brute

ROW_COLS = list(tags.TRACK_ROW_COLUMNS)
DEDUP_COLS = ["seq", "pos", "name", "artist_name", "mbid", "url", "tag_ranks"]


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark):
    root = request.getfixturevalue(request.param)
    pages = brute.load(root, "tag_pages")
    return root, pages, brute.tag_track_rows(pages)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _want(rows, cols):
    return sorted(tuple(r[c] for c in cols) for r in rows)


def test_tag_track_rows_follow_the_walk(spark, case):
    root, _, want = case
    got = tags.tag_track_rows(spark, root)
    assert got.columns == ROW_COLS
    assert _rows(got, ROW_COLS) == _want(want, ROW_COLS)


def test_dedup_stages_match_model(spark, case):
    root, _, rows = case
    s1, s2, _ = brute.cascade(rows)
    assert _rows(tags.dedup_by_url(spark, root), DEDUP_COLS) == _want(s1, DEDUP_COLS)
    assert _rows(tags.dedup_by_mbid(spark, root), DEDUP_COLS) == _want(s2, DEDUP_COLS)
    direct = brute.merge(brute.labelled(rows), brute.folded, lambda r: False)
    assert _rows(tags.dedup_by_name_artist(spark, root), DEDUP_COLS) == _want(direct, DEDUP_COLS)


def test_cascade_positions_and_catalogue(spark, case):
    root, _, rows = case
    _, _, s3 = brute.cascade(rows)
    cols = ["position", "name", "artist_name", "mbid", "url", "tag_ranks"]
    want = [dict(r, position=i) for i, r in enumerate(s3, 1)]
    assert _rows(tags.dedup_cascade(spark, root), cols) == _want(want, cols)
    cat = tags.tag_catalogue(spark, root)
    ids = [r["mbid"] for r in s3 if r["mbid"]]
    assert sorted(r.mbid for r in cat.collect()) == sorted(ids)
    assert len(set(ids)) == len(ids)


def test_stage_counts(spark, case):
    root, _, rows = case
    s1, s2, s3 = brute.cascade(rows)
    n = [len(rows), len(s1), len(s2), len(s3), sum(1 for r in s3 if r["mbid"])]
    got = sorted(tuple(r) for r in tags.dedup_stage_counts(spark, root).collect())
    names = ["input", "url", "mbid", "name_artist", "identified"]
    assert got == [(i + 1, names[i], n[i], None if i == 0 else n[i - 1] - n[i]) for i in range(5)]


def test_identity_components_match_union_find(spark, case):
    root, _, rows = case
    want = brute.components(rows)
    got = {r.row_id: (r.component, r.size) for r in tags.track_identity_components(spark, root).collect()}
    assert got == want


def test_page_stats_and_resume_plan(spark, case):
    root, pages, _ = case
    walks = brute.walks(pages)
    keys = {(r.harvest_id, r.tag) for r in pages.itertuples()}
    stats = {(r.level, r.harvest_id, r.tag): (r.pages, r.tracks, r.total_pages)
             for r in tags.tag_page_stats(spark, root).collect()}
    for h, t in keys:
        w = walks.get((h, t), [])
        first = [p for p in w if p[0] == 1]
        total = int(float(first[0][3])) if first and first[0][3] not in (None, "") else None
        assert stats[("tag", h, t)] == (len(w), sum(len(p[2]) for p in w), total)
    plan = {(r.harvest_id, r.tag): r for r in tags.harvest_resume_plan(spark, root).collect()}
    assert set(plan) == keys
    for k, r in plan.items():
        w = walks.get(k, [])
        done = sum(1 for p in w if p[2])
        assert r.pages_done == done
        assert r.next_page == (None if r.finished else done + 1)
        fails = sum(1 for x in pages.itertuples() if (x.harvest_id, x.tag) == k and brute.na(x.status) != 200)
        assert r.failed_attempts == fails


def test_top_tags_latest_list(spark, small):
    resp = brute.load(small, "top_tag_pages")
    best = None
    for r in resp.itertuples():
        lst = brute.get(brute.parse(brute.na(r.body)), "toptags", "tag")
        if brute.na(r.status) == 200 and isinstance(lst, list) and (best is None or r.seq > best[0]):
            best = (r.seq, lst)
    got = [(r.pos, r.name) for r in tags.top_tags(spark, small).orderBy("pos").collect()]
    assert got == [(i, t["name"]) for i, t in enumerate(best[1][:50], 1)]
