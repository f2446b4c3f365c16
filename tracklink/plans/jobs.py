"""End-to-end jobs: compute, write run-stamped outputs and side tables, return the main output.

Every job writes under ``<output root>/<job>/<table>/run_ts=<stamp>``. Rerunning with the same stamp
(``spark.tracklink.run.stamp``) replaces that snapshot in one step and never duplicates it. The returned DataFrame is read back from the written table, so later steps do not
recompute the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklink.operators.stats import stage_counts
from tracklink.plans import chart, lookups, playlists, recommend, reconcile, songs, tags, track_table
from tracklink.session import fresh_folder, materialize, output_root, run_stamp
from tracklink.sources.responses import object_fields
from tracklink.sources.sinks import csv_scan, csv_sink, read_snapshot, snapshot_sink
from tracklink.sources.tables import RESPONSE_TABLES, read_table


def _base(spark: SparkSession, job: str) -> str:
    return f"{output_root(spark)}/{job}"


def _write_and_read(df: DataFrame, path: str, stamp: str) -> DataFrame:
    snapshot_sink(df, path, stamp)
    return read_snapshot(df.sparkSession, path, stamp, df.schema)


def chart_cleaning_job(spark: SparkSession, root: str) -> DataFrame:
    """Chart cleaning: audit text, write the sorted snapshot and the cleaned chart under one stamp."""
    stamp, base = run_stamp(spark), _base(spark, "chart_cleaning")
    raw = chart.raw_chart(spark, root)
    snapshot_sink(chart.utf8_audit(raw), f"{base}/utf8_audit", stamp)
    lines = _write_and_read(chart.sorted_snapshot(raw), f"{base}/sorted_snapshot", stamp)
    return _write_and_read(chart.type_latest(chart.latest_lines(lines)), f"{base}/latest_clean", stamp)


def chart_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Validation: write failing values to a quarantine table and failures per column to a report."""
    stamp, base = run_stamp(spark), _base(spark, "chart_validation")
    failing = _write_and_read(chart.quarantine(chart.raw_chart(spark, root)), f"{base}/quarantine", stamp)
    report = failing.groupBy("column_name").agg(F.count(F.lit(1)).alias("failures"))
    snapshot_sink(report, f"{base}/report", stamp)
    return failing


def chart_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned chart as CSV with a header to a run folder and read it back exactly."""
    folder = fresh_folder(spark, "chart_csv")
    csv_sink(chart.chart_latest_clean(spark, root), folder)
    return csv_scan(spark, folder, chart.CLEAN_SCHEMA)


def playlist_job(spark: SparkSession, root: str) -> DataFrame:
    """Playlist job: walk pages, set aside NULL tracks, write raw and normalized flat tables."""
    stamp, base = run_stamp(spark), _base(spark, "playlist")
    items = materialize(playlists.items_of(playlists.playlist_pages_table(spark, root)))
    snapshot_sink(playlists.rejected_items(items), f"{base}/rejected_items", stamp)
    flat = _write_and_read(playlists.flatten_tracks(items), f"{base}/flat_raw", stamp)
    snapshot_sink(playlists.normalize_flat(flat), f"{base}/flat_normalized", stamp)
    return flat


def tag_catalogue_job(spark: SparkSession, root: str) -> DataFrame:
    """Tag catalogue: set aside unusable pages, report stage counts, write the catalogue."""
    stamp, base = run_stamp(spark), _base(spark, "tag_catalogue")
    pages = tags.tag_pages_table(spark, root)
    snapshot_sink(tags.unusable_tag_pages(pages), f"{base}/unusable_pages", stamp)
    rows = materialize(tags.labelled_rows(tags.listed_tracks(pages)))
    stages = tags.dedup_cascade_stages(rows, each=materialize)
    catalogue = tags.identified(stages["name_artist"])
    counts = stage_counts([("input", rows), *stages.items(), ("identified", catalogue)])
    snapshot_sink(counts, f"{base}/stage_counts", stamp)
    return _write_and_read(catalogue, f"{base}/catalogue", stamp)


def enrichment_job(spark: SparkSession, root: str) -> DataFrame:
    """Enrichment: report lookup success rates and write catalogue tracks joined to their details."""
    stamp, base = run_stamp(spark), _base(spark, "enrichment")
    calls = lookups.track_calls_table(spark, root)
    snapshot_sink(lookups.lookup_stats_of(calls), f"{base}/lookup_stats", stamp)
    enriched = lookups.enrich(tags.tag_catalogue(spark, root), calls)
    return _write_and_read(enriched, f"{base}/enriched", stamp)


def track_table_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all looked-up tracks as one table with a column for every field they carry; returns the report on its fields."""
    objects = materialize(track_table.track_objects(lookups.track_calls_table(spark, root)))
    report = materialize(track_table.field_report(objects))
    snapshot_sink(track_table.as_table(objects, report), f"{_base(spark, 'enrichment')}/tracks", run_stamp(spark))
    return report


def bad_payloads_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of success responses whose body is not valid JSON, written to its own table."""
    stamp = run_stamp(spark)
    bad = lookups.bad_payloads_of({name: read_table(spark, root, name) for name in RESPONSE_TABLES})
    return _write_and_read(bad, f"{_base(spark, 'responses')}/bad_payloads", stamp)


def audio_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Audio features with a per-level report of requests, successes and empty bodies."""
    stamp, base = run_stamp(spark), _base(spark, "audio_features")
    calls = lookups.feature_calls_table(spark, root)
    snapshot_sink(lookups.feature_call_report(calls), f"{base}/report", stamp)
    return _write_and_read(lookups.audio_features_of(calls), f"{base}/features", stamp)


def feature_docs_export(spark: SparkSession, root: str) -> DataFrame:
    """Latest feature document per (level, id) written as JSON lines and read back.

    Documents are written as nested JSON values, not quoted text, and read back as their JSON text.
    """
    folder = fresh_folder(spark, "feature_docs")
    features = materialize(lookups.audio_features(spark, root))
    key = F.regexp_replace(F.to_json(F.struct("level", "mbid")), r"\}$", "")
    features.select(F.concat(key, F.lit(',"document":'), "features", F.lit("}"))).write.text(folder)
    lines = spark.read.text(folder).withColumn("k", F.from_json("value", "level string, mbid string"))
    back = object_fields(lines.select("k.*", "value"), ["level", "mbid"], "value").filter(F.col("key") == "document")
    written, read = features.count(), back.count()
    if written != read:
        raise RuntimeError(f"feature export wrote {written} documents but read back {read}")
    return back.select("level", "mbid", F.col("value").alias("features"))


def playlist_chart_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """The normalized playlist with each item's chart song and that song's record, written as the run's table."""
    items = materialize(playlists.playlist_flat_normalized(spark, root).select(*playlists.KEY, "artists", "name"))
    facts = reconcile.with_chart_facts(items, materialize(chart.chart_latest_clean(spark, root)))
    return _write_and_read(facts, f"{_base(spark, 'reconciliation')}/chart_facts", run_stamp(spark))


def reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Reconciliation by the first-hit rules, written as the run's match table."""
    stamp = run_stamp(spark)
    matches = reconcile.reconcile_first_hit(spark, root)
    return _write_and_read(matches, f"{_base(spark, 'reconciliation')}/matches", stamp)


def song_crosswalk_job(spark: SparkSession, root: str) -> DataFrame:
    """The crosswalk of song identifiers, written as the run's table."""
    return _write_and_read(songs.song_crosswalk(spark, root), f"{_base(spark, 'songs')}/crosswalk", run_stamp(spark))


def chart_song_job(spark: SparkSession, root: str) -> DataFrame:
    """Chart songs followed through the lookups, written as the run's table, with a report of songs found by each link."""
    stamp, base = run_stamp(spark), _base(spark, "songs")
    enriched = _write_and_read(songs.chart_song_enrichment(spark, root), f"{base}/chart_songs", stamp)
    snapshot_sink(songs.links_found(enriched), f"{base}/links_found", stamp)
    return enriched


def recommendation_job(spark: SparkSession, root: str) -> DataFrame:
    """Tracks to add to each playlist, written as the run's table."""
    return _write_and_read(recommend.playlist_recommendations(spark, root), f"{_base(spark, 'playlist')}/recommendations", run_stamp(spark))
