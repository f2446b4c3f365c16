"""The table of looked-up tracks and its report against a plain model, with odd bodies made up for the test."""

import json

import pytest

from tests import brute
from tracklink.plans import jobs, track_table
from tracklink.session import output_root, run_stamp

NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number"}


def report_of(tracks):
    fields = {}
    for track in tracks:
        for key, value in track.items():
            found = fields.setdefault(key, [])
            if value is not None:
                found.append(NAMES[type(value)])
    return {(key, len(found), ",".join(sorted(set(found)))) for key, found in fields.items()}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_of_given_lookups(spark, request, which):
    root, latest = request.getfixturevalue(which), {}
    for call in brute.load(root, "track_calls").sort_values("seq").itertuples():
        track = brute.get(brute.parse(brute.na(call.body)), "track")
        if call.status == 200 and isinstance(track, dict):
            latest[call.mbid] = track
    assert {tuple(r) for r in jobs.track_table_job(spark, root).collect()} == report_of(latest.values())


def test_undeclared_fields_become_columns(spark):
    bodies = [("a", 200, '{"track": {"name": "old", "gone": 1}}'), ("a", 200, '{"track": {"name": "x", "Name": 1.50, "mbid": "m", "": true}}'),
              ("", 200, '{"track": {"name": null, "list": [1.0, "2"], "odd key; a.b": {"n": 1E2}, "name": 7, "text": "1"}}'),
              ("b", 500, '{"track": {"lost": 1}}'), ("c", 200, '{"track": "none"}'), ("d", 200, '{"track": {}}'), ("e", 200, '{"track": {"none": null}}')]
    calls = spark.createDataFrame([(k, *b) for k, b in enumerate(bodies)], "seq long, mbid string, status int, body string")
    objects = track_table.track_objects(calls)
    report = track_table.field_report(objects)
    tracks = [json.loads(bodies[k][2])["track"] for k in (1, 2, 5, 6)]
    assert {tuple(r) for r in report.collect()} == report_of(tracks)
    path = f"{output_root(spark)}/tracks-test-{run_stamp()}"
    track_table.as_table(objects, report).write.parquet(path)
    rows = {r["asked_mbid"]: {k: v for k, v in r.asDict().items() if v is not None and k != "asked_mbid"} for r in spark.read.parquet(path).collect()}
    assert rows == {"a": {"Name": "1.50", "name_2": "x", "mbid": "m", "_": "true"}, "d": {}, "e": {},
                    "": {"name_2": "7", "list": '[1.0,"2"]', "odd key; a.b": '{"n":1E2}', "text": "1"}}
