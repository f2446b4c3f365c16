"""Songs across sources: a common id for every identifier, and chart songs followed through the lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklink.functions.text import WHITESPACE_CLASS, is_present, normalize
from tracklink.operators.components import connected_components
from tracklink.plans import chart, lookups, playlists, tags
from tracklink.session import materialize
from tracklink.sources.responses import latest_by_seq


def _code(kind: str, value: Column) -> Column:
    return F.when(is_present(value), F.concat(F.lit(f"{kind}:"), value))


def _name(artist: Column, title: Column) -> Column:
    """'name:', artist, tab, title, without regard to case and width of white space; NULL if one of them is blank."""
    artist, title = (F.regexp_replace(normalize(c), f"{WHITESPACE_CLASS}+", " ") for c in (artist, title))
    return F.when(is_present(artist) & is_present(title), F.concat(F.lit("name:"), artist, F.lit("\t"), title))


def identifier_rows(spark: SparkSession, root: str) -> DataFrame:
    """(ids): the identifiers that occur together on a row of any source."""
    def row(*ids: Column) -> Column:
        return F.array(*ids).alias("ids")

    c = F.col
    recordings = lookups.recording_records_table(spark, root)
    codes = F.transform(F.coalesce("isrcs", F.array().cast("array<string>")), lambda code: _code("isrc", code))
    sources = [
        chart.chart_latest_clean(spark, root).select(row(_name(c("performer"), c("title")))),
        playlists.playlist_flat(spark, root).select(
            row(_name(c("artists"), c("name")), _code("track", c("id")), _code("isrc", c("external_id_isrc")))),
        lookups.search_top_hit(spark, root).select(
            row(_name(c("artist"), c("song")), _code("track", c("id")), _code("isrc", c("isrc")))),
        recordings.select(F.concat(F.array(_code("mbid", c("id"))), codes).alias("ids")),
        tags.tag_track_rows(spark, root).select(row(_name(c("artist_name"), c("name")), _code("mbid", c("mbid")))),
    ]
    rows = sources[0]
    for source in sources[1:]:
        rows = rows.unionByName(source)
    return rows.select(F.array_sort(F.array_distinct(F.array_compact("ids"))).alias("ids")).filter(F.size("ids") > 0)


def same_songs(rows: DataFrame) -> DataFrame:
    """(identifier, song) for every identifier in ``rows`` (column ``ids``, never empty).

    Identifiers on one row mean the same song, and so do those that a chain of rows connects; ``song`` is the smallest of them.
    """
    # A popular song is on very many rows with the same identifiers: they count once.
    rows = materialize(rows.distinct())
    links = rows.select(F.col("ids")[0].alias("u"), F.explode("ids").alias("v")).filter("u <> v")
    songs = connected_components(links).select(F.col("node").alias("identifier"), F.col("component").alias("song"))
    # Identifiers without links are a song of their own.
    alone = rows.select(F.explode("ids").alias("identifier")).distinct()
    return alone.join(songs, "identifier", "left").select("identifier", F.coalesce("song", "identifier").alias("song"))


def song_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """One song id for every identifier of chart, playlists, searches, recordings and harvested tags."""
    return same_songs(identifier_rows(spark, root))


FOUND_COLUMNS = ("track_id", "popularity", "release_date", "isrc", "recording_id", "toptag", "listeners", "playcount")


def enrich_chart(songs: DataFrame, searches: DataFrame, recordings: DataFrame, tracks: DataFrame) -> DataFrame:
    """Cleaned chart songs with what their search, its recording code and that code's recording tell.

    Every song with title and performer stays once. Where a link finds nothing, its columns and those of later links are NULL.
    """
    songs = songs.select("title", "performer", "peak_pos").dropna(subset=["title", "performer"])
    hits = lookups.search_hits(searches).select(
        normalize(F.col("track")).alias("title"), normalize(F.col("artist")).alias("performer"), "seq", "hit")
    found = latest_by_seq(hits, ["title", "performer"], ["seq", "hit"]).select(
        "title", "performer", *lookups.hit_fields(F.col("hit"), track_id="id", popularity="popularity", release_date="release_date", isrc="isrc"))
    first = lookups.isrc_first_recording_of(recordings).filter(is_present(F.col("isrc"))).select("isrc", "recording_id")
    details = lookups.track_details(tracks).filter(is_present(F.col("mbid"))).select(
        F.col("mbid").alias("recording_id"), "toptag", "listeners", "playcount")
    return songs.join(found, ["title", "performer"], "left").join(first, "isrc", "left").join(details, "recording_id", "left").select(
        "title", "performer", "peak_pos", *FOUND_COLUMNS)


def links_found(enriched: DataFrame) -> DataFrame:
    """Songs in all, and those for which each link found something."""
    return enriched.agg(F.count(F.lit(1)).alias("songs"), F.count("track_id").alias("searched"), F.count("isrc").alias("coded"),
                        F.count("recording_id").alias("recorded"),
                        F.count(F.coalesce("toptag", F.col("listeners").cast("string"), F.col("playcount").cast("string"))).alias("detailed"))


def chart_song_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Every chart song with its popularity, listeners and top tag, by way of search, recording code and recording id."""
    return enrich_chart(chart.chart_latest_clean(spark, root), lookups.search_calls_table(spark, root),
                        lookups.recording_calls_table(spark, root), lookups.track_calls_table(spark, root))
