"""Overlap of many sets against plain sets."""

import random
from itertools import combinations

import pytest

from tracklink.operators.overlap import overlap
from tracklink.plans import tags


def plain(rows):
    sets = {}
    for part, member in rows:
        if part is not None and member is not None:
            sets.setdefault(part, set()).add(member)
    return {(a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
            for a, b in combinations(sorted(sets), 2) if sets[a] & sets[b]}


@pytest.mark.parametrize("block", [2, 7, 256])
def test_overlap(spark, block):
    """One member is in every set, several have equal lists of sets, and rows repeat."""
    rng = random.Random(block)
    rows = [(f"s{k}", 0) for k in range(40)] + [(f"s{rng.randrange(40)}", rng.randrange(60)) for _ in range(500)]
    rows += [(s, m) for m in range(100, 120) for s in ("s1", "S1", "é")] + [(None, 1), ("s3", None), ("alone", 999)]
    found = overlap(spark.createDataFrame(rows, "tag string, track int").repartition(5), "tag", "track", block).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain(rows)
    assert overlap(spark.createDataFrame([], "tag string, track int"), "tag", "track").collect() == []


@pytest.mark.parametrize("which", ["small", "odd"])
def test_tags_that_go_together(spark, request, which):
    root = request.getfixturevalue(which)
    tag_of = {r.seq * 1000 + r.pos: r.tag for r in tags.tag_track_rows(spark, root).select("seq", "pos", "tag").collect()}
    rows = [(tag_of[r.row_id], r.component) for r in tags.track_identity_components(spark, root).collect()]
    found = tags.tag_overlap(spark, root).collect()
    assert found and len(found) == len(set(found)) and set(map(tuple, found)) == plain(rows)
