import os

import pytest
from pyspark.sql import functions as F

from tracklink.operators.ordering import dense_position
from tracklink.operators.paging import walk_limits
from tracklink.plans import chart, jobs, lookups, upsert
from tracklink.session import fresh_folder


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_dense_position_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(13)
    got = dense_position(df, [F.col("k")]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1000))
    assert [r.k for r in got] == sorted(r.k for r in got)


def test_walk_limits_stop_at_gaps_and_end_marks(spark):
    pages = spark.createDataFrame(
        [("a", 1, False), ("a", 2, False), ("a", 4, False),  # gap after 2
         ("b", 1, False), ("b", 2, True), ("b", 3, False),   # ends after 2
         ("c", 2, False)],                                   # no page 1
        "k string, page int, last boolean")
    got = {r.k: r.last_page for r in walk_limits(pages, ["k"], "page", F.col("last")).collect()}
    assert got == {"a": 2, "b": 2, "c": None}


def test_chart_csv_export_equals_clean_chart(spark, small):
    assert _rows(jobs.chart_csv_export(spark, small)) == _rows(chart.chart_latest_clean(spark, small))


def test_upsert_equals_batch_job_and_is_idempotent(spark, odd):
    want = _rows(chart.chart_latest_clean(spark, odd))
    assert _rows(upsert.chart_latest_upsert(spark, odd, batches=3)) == want
    parts = upsert.line_batches(chart.raw_chart(spark, odd), 3)
    folder = fresh_folder(spark, "upsert_test")
    for p in [*parts, parts[1]]:  # a batch merged again after a failed run
        upsert.merge_into(folder, p)
    assert _rows(chart.type_latest(upsert.songs(spark, folder))) == want


def test_rerun_with_same_stamp_replaces(spark, small):
    spark.conf.set("spark.tracklink.run.stamp", "20240101_000000")
    try:
        first = jobs.chart_cleaning_job(spark, small).count()
        second = jobs.chart_cleaning_job(spark, small).count()
    finally:
        spark.conf.unset("spark.tracklink.run.stamp")
    assert first == second == chart.chart_latest_clean(spark, small).count()


def test_feature_docs_round_trip(spark, small):
    import json
    back = {(r.level, r.mbid): json.loads(r.features) for r in jobs.feature_docs_export(spark, small).collect()}
    want = {(r.level, r.mbid): json.loads(r.features) for r in lookups.audio_features(spark, small).collect()}
    assert back == want


def test_jobs_write_side_tables(spark, small):
    jobs.tag_catalogue_job(spark, small)
    jobs.playlist_job(spark, small)
    root = spark.conf.get("spark.tracklink.output.dir")
    for table in ("tag_catalogue/stage_counts", "tag_catalogue/unusable_pages", "playlist/rejected_items",
                  "playlist/flat_normalized"):
        assert os.path.isdir(os.path.join(root, table))
