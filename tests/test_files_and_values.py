"""Snapshots, streams, number parsing and feature documents on small invented rows."""

import pytest
from pyspark.sql import functions as F

from tracklink.functions.parse import whole_number
from tracklink.plans import lookups, tags


def test_whole_numbers_are_exact(spark):
    cases = {"3": 3, "3.0": 3, "3.": 3, " 7 ": 7, "-2.00": -2, "1e1": 10, "1.5e1": 15, ".0": 0, "0e5": 0, "3.00000000001": None, "1e-11": None,
             "1e-400": None, "x": None, "": None, "NaN": None, "99999999999999999999": None, "9223372036854775807": 9223372036854775807}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", whole_number(F.col("t")).alias("n")).collect()
    assert {r.t: r.n for r in rows} == cases


def test_catalogue_features(spark, small):
    found = lookups.catalogue_audio_features(spark, small).collect()
    documents = {(r.level, r.mbid): r.features for r in lookups.audio_features(spark, small).collect()}
    assert sorted(r.mbid for r in found) == sorted(r.mbid for r in tags.tag_catalogue(spark, small).collect())
    assert all((r.high_features, r.low_features) == (documents.get(("high", r.mbid)), documents.get(("low", r.mbid))) for r in found)
    assert any(r.high_features for r in found)
