"""Flattening by whatever keys occur, against a plain model, on given pages and on odd ones made up for the test."""

import json

import pytest

from tests import brute
from tracklink.plans.playlist_fields import all_fields, playlist_all_fields

DROPPED = {"preview_url", "album", "external_ids", "external_urls", "artists", "available_markets"}


class Written(float):
    """A number that remembers its notation."""

    def __new__(cls, text):
        made = super().__new__(cls, text)
        made.text = text
        return made


def as_json(value):
    if isinstance(value, Written):
        return value.text
    if isinstance(value, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + as_json(v) for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(as_json, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def as_text(value):
    return value if value is None or isinstance(value, str) else as_json(value)


def in_album(value):
    if isinstance(value, dict):
        return ", ".join(f"{k}: {as_text(v)}" for k, v in value.items() if v is not None)
    if isinstance(value, list):
        objects = value and all(isinstance(v, dict) for v in value)
        return ("; " if objects else ", ").join(as_text(v) for v in value if v is not None)
    return as_text(value)


def fields_of(item):
    flat, track = brute.flat_row(item), item["track"]
    album = track.get("album") if isinstance(track.get("album"), dict) else {}
    return ({k: as_text(v) for k, v in track.items() if k not in DROPPED} | {f"album_{k}": in_album(v) for k, v in album.items()}
            | {k: flat[k] for k in ("artists", "available_markets", "external_id_isrc", "spotify_url")})


@pytest.mark.parametrize("which", ["small", "odd"])
def test_every_field_of_the_given_pages(spark, request, which):
    root = request.getfixturevalue(which)
    items = brute.playlist_items(brute.load(root, "playlist_pages"))
    want = {(i["playlist_id"], i["page"], i["pos"], f, v) for i in items if i["track"] is not None for f, v in fields_of(i).items()}
    got = [tuple(r) for r in playlist_all_fields(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want


def test_fields_nobody_declared(spark):
    track = r"""{"id": "t1", "id": "t2", "name": "A \"1.50\" song", "gain": 1.50, "big": 12345678901234567890123, "e": [1E5, -0.0, "5"],
        "duration_ms": 5.0, "extra": {"a": {"b": 1.10}, "c": null}, "none": null, "yes": true, "album_name": "top", "album_mood": "own",
        "spotify_url": "clash", "preview_url": "x", "artists": [{"name": "é"}, {}],
        "album": {"name": "[1]", "n": 2.50, "tags": ["a", 1.0, "b"], "empty": [], "images": [{"url": "u", "w": 64.0}, {"url": "v"}],
                  "deep": [[1.0], {"x": 2.0}], "urls": {"k": "v", "n": 3.0}, "label": null, "live": false}}"""
    body = '{"items": [{"track": %s}, {"track": null}, "odd", {"track": {"id": "t3", "album": "none"}}], "next": null}' % track
    pages = spark.createDataFrame([(1, "p", 1, 200, None, body)], "seq long, playlist_id string, page int, status int, fetched_at timestamp, body string")
    got = {(r.pos, r.field): r.value for r in all_fields(pages).collect()}
    rest = {"artists": "", "available_markets": "", "external_id_isrc": "", "spotify_url": ""}
    assert {f: v for (pos, f), v in got.items() if pos == 4} == {"id": "t3"} | rest
    parsed = json.loads(track, parse_float=Written, parse_int=Written)
    assert {f: v for (pos, f), v in got.items() if pos == 1} == rest | {
        "artists": "é, Unknown Artist", "id": "t2", "name": 'A "1.50" song', "gain": "1.50", "big": "12345678901234567890123",
        "e": '[1E5,-0.0,"5"]', "duration_ms": "5.0", "extra": '{"a":{"b":1.10},"c":null}', "none": None, "yes": "true", "album_mood": "own",
        "album_name": "[1]", "album_n": "2.50", "album_tags": "a, 1.0, b", "album_empty": "",
        "album_images": '{"url":"u","w":64.0}; {"url":"v"}', "album_deep": '[1.0], {"x":2.0}', "album_urls": "k: v, n: 3.0",
        "album_label": None, "album_live": "false"}
    assert in_album(parsed["album"]["deep"]) == '[1.0], {"x":2.0}' and {pos for pos, _ in got} == {1, 4}
