from pyspark.sql import functions as F

from tracklink.functions.parse import parse_date, whole_number
from tracklink.functions.text import has_invalid_text, normalize


def test_whole_number_accepts_whole_values_only(spark):
    values = ["3.0", "1e1", " 7 ", "12", "0", "4.5", "-", "x", "n/a", "", "NaN", "Infinity", "3d", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(whole_number(F.col("v"))).collect()]
    assert got == [3, 10, 7, 12, 0, None, None, None, None, None, None, None, None, None]


def test_parse_date_is_strict(spark):
    values = ["2020-01-04", "unknown", "", "01/04/2020", "2020-1-4", "2020-02-30", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_date(F.col("v"))).collect()]
    assert [g.isoformat() if g else None for g in got] == ["2020-01-04"] + [None] * 6


def test_normalize_strips_unicode_white_space_and_is_idempotent(spark):
    values = [" Glow\t", " Amber　", " X y ", "", None, "\x1cA\x1f", "inner  space"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = [r[0] for r in df.select(normalize(F.col("v"))).collect()]
    assert once == [(v.strip().lower() if v is not None else None) for v in values]
    twice = [r[0] for r in df.select(normalize(normalize(F.col("v")))).collect()]
    assert twice == once


def test_invalid_text_flags_replacement_character(spark):
    df = spark.createDataFrame([("ok",), ("bad\ufffd",), (None,)], "v string")
    assert [r[0] for r in df.select(has_invalid_text(F.col("v"))).collect()] == [False, True, None]
