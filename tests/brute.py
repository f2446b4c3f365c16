"""Plain-Python models of the jobs, written from their rules, for comparing with the Spark results."""

from __future__ import annotations

import json

import pandas as pd


def load(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{root}/{name}.parquet")


def na(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


def parse(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def get(d, *path):
    for k in path:
        if not isinstance(d, dict):
            return None
        d = d.get(k)
    return d


def text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def usable_tag_pages(pages: pd.DataFrame) -> dict:
    chosen = {}
    for r in pages.itertuples(index=False):
        if na(r.status) != 200:
            continue
        lst = get(parse(na(r.body)), "tracks", "track")
        if not isinstance(lst, list) or r.page < 1:
            continue
        key = (r.harvest_id, r.tag, int(r.page))
        if key not in chosen or chosen[key][0] < r.seq:
            chosen[key] = (int(r.seq), lst, text(get(parse(r.body), "tracks", "@attr", "totalPages")))
    return chosen


def walks(pages: pd.DataFrame):
    """{(harvest_id, tag): [(page, seq, tracks, total_pages), ...]} of walked pages."""
    chosen = usable_tag_pages(pages)
    out = {}
    for h, t in {(k[0], k[1]) for k in chosen}:
        walked, p = [], 1
        while (h, t, p) in chosen:
            seq, lst, total = chosen[(h, t, p)]
            walked.append((p, seq, lst, total))
            if not lst:
                break
            p += 1
        out[(h, t)] = walked
    return out


def tag_track_rows(pages: pd.DataFrame) -> list[dict]:
    rows = []
    for (h, t), walked in walks(pages).items():
        o = 0
        for page, seq, lst, _ in walked:
            for i, tr in enumerate(lst, 1):
                o += 1
                rows.append(dict(harvest_id=h, tag=t, page=page, pos=i, seq=seq, ord=o,
                                 name=text(get(tr, "name")), mbid=text(get(tr, "mbid")), url=text(get(tr, "url")),
                                 artist_name=text(get(tr, "artist", "name")),
                                 artist_mbid=text(get(tr, "artist", "mbid")), rank=text(get(tr, "@attr", "rank"))))
    return rows


def _blank(v):
    return v is None or v == ""


def merge(rows, key, missing):
    out, first = [], {}
    for r in rows:
        if missing(r):
            out.append(dict(r))
            continue
        k = key(r)
        if k in first:
            first[k]["tag_ranks"] += ", " + r["tag_ranks"]
        else:
            first[k] = dict(r)
            out.append(first[k])
    return out


def labelled(rows):
    ordered = sorted(rows, key=lambda r: (r["seq"], r["pos"]))
    return [dict(seq=r["seq"], pos=r["pos"], name=r["name"], artist_name=r["artist_name"], mbid=r["mbid"],
                 url=r["url"], tag_ranks=f"{r['tag']}:{r['rank'] if r['rank'] is not None else 'unknown'}")
            for r in ordered]


def folded(r):
    return ((r["name"] or "").lower(), (r["artist_name"] or "").lower())


def cascade(rows):
    s1 = merge(labelled(rows), lambda r: r["url"], lambda r: _blank(r["url"]))
    s1.sort(key=lambda r: (r["seq"], r["pos"]))
    s2 = merge(s1, lambda r: r["mbid"], lambda r: _blank(r["mbid"]))
    s2.sort(key=lambda r: (r["seq"], r["pos"]))
    reordered = [r for r in s2 if not _blank(r["mbid"])] + [r for r in s2 if _blank(r["mbid"])]
    s3 = merge(reordered, folded, lambda r: False)
    return s1, s2, s3


def components(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ids = [r["seq"] * 1000 + r["pos"] for r in rows]
    for i in ids:
        parent[i] = i
    firsts = {}
    for i, r in zip(ids, rows):
        keys = []
        if not _blank(r["url"]):
            keys.append(("u", r["url"]))
        if not _blank(r["mbid"]):
            keys.append(("m", r["mbid"]))
        if not _blank(r["name"]) and not _blank(r["artist_name"]):
            keys.append(("n", r["name"].lower(), r["artist_name"].lower()))
        for k in keys:
            if k in firsts:
                a, b = find(i), find(firsts[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                firsts[k] = i
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: (min(g), len(g)) for g in groups.values() for i in g}


def playlist_items(pages: pd.DataFrame) -> list[dict]:
    chosen = {}
    for r in pages.itertuples(index=False):
        if na(r.status) == 200 and ((r.playlist_id, int(r.page)) not in chosen
                                    or chosen[(r.playlist_id, int(r.page))][0] < r.seq):
            chosen[(r.playlist_id, int(r.page))] = (int(r.seq), na(r.body))
    rows = []
    for pid in {k[0] for k in chosen}:
        p = 1
        while (pid, p) in chosen:
            seq, body = chosen[(pid, p)]
            j = parse(body)
            if j is None:
                break
            items = j.get("items") if isinstance(j, dict) else None
            for i, it in enumerate(items or [], 1):
                rows.append(dict(playlist_id=pid, page=p, pos=i, seq=seq, track=get(it, "track")))
            if get(j, "next") is None:
                break
            p += 1
    return rows


def flat_row(r: dict) -> dict:
    t = r["track"]
    album = get(t, "album")

    def joined(arr, f=None, missing=None):
        if not isinstance(arr, list):
            return ""
        vals = [(get(x, f) if f else x) for x in arr]
        vals = [missing if v is None and missing is not None else v for v in vals]
        return ", ".join(v for v in vals if v is not None)

    images = get(album, "images")
    urls = get(album, "external_urls")
    return dict(
        playlist_id=r["playlist_id"], page=r["page"], pos=r["pos"], id=get(t, "id"), name=get(t, "name"),
        duration_ms=get(t, "duration_ms"), explicit=get(t, "explicit"), popularity=get(t, "popularity"),
        artists=joined(get(t, "artists"), "name", "Unknown Artist"),
        available_markets=joined(get(t, "available_markets")),
        album_name=get(album, "name"), album_release_date=get(album, "release_date"),
        album_album_type=get(album, "album_type"),
        album_images=None if images is None else "; ".join(
            json.dumps(x, separators=(",", ":"), ensure_ascii=False) for x in images),
        album_external_urls=None if urls is None else ", ".join(f"{k}: {v}" for k, v in urls.items()),
        external_id_isrc=get(t, "external_ids", "isrc") or "" if get(t, "external_ids", "isrc") is not None else "",
        spotify_url=get(t, "external_urls", "spotify") if get(t, "external_urls", "spotify") is not None else "")
