"""Playlists: landed track pages walked along their ``next`` links and flattened to a wide table.

For each playlist the walk reads page 1, 2, ... using each page's status-200 response with the highest
seq; it stops before a page without such a response or with an unparsable body, and after a page whose
``next`` is NULL. Items become rows keyed by (playlist_id, page, pos).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklink.functions.nested import join_array, join_map, join_objects, with_default
from tracklink.functions.parse import whole_number
from tracklink.functions.text import normalize_columns
from tracklink.operators.paging import walked
from tracklink.sources.responses import PLAYLIST_BODY, PLAYLIST_ITEM, latest_flags, parse_valid_body, parses_json, with_bodies
from tracklink.sources.tables import read_table

KEY = ("playlist_id", "page", "pos")
FLAT_COLUMNS = ("playlist_id", "page", "pos", "id", "name", "duration_ms", "explicit", "popularity", "artists",
                "available_markets", "album_name", "album_release_date", "album_album_type", "album_images",
                "album_external_urls", "external_id_isrc", "spotify_url")
NORMALIZED_COLUMNS = ("artists", "name", "album_name")


def playlist_pages_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "playlist_pages")


def page_flags(pages: DataFrame) -> DataFrame:
    """The status-200 responses with whether their body can be read (``usable``) and names no next page (``last``)."""
    body = F.col("body")
    ok = pages.filter((F.col("status") == 200) & (F.col("page") >= 1))
    return ok.select("playlist_id", "page", "seq", parses_json(body).alias("usable"),
                     parse_valid_body(body, PLAYLIST_BODY).getField("next").isNull().alias("last"))


def walked_bodies(pages: DataFrame) -> DataFrame:
    """Walked pages of every playlist with their body.

    The latest status-200 response of each page is chosen on two flags computed in the same pass
    (parsable, last page); the walk runs on that narrow table and only the walked pages' bodies are
    fetched again.
    """
    chosen = latest_flags(page_flags(pages), ["playlist_id", "page"], {c: F.col(c) for c in ("usable", "last")})
    steps = walked(chosen.filter(F.col("usable")), ["playlist_id"], "page", F.col("last"))
    return with_bodies(steps.select("playlist_id", "page", "seq"), pages).select("playlist_id", "page", "seq", "body")


def walked_playlist_pages(pages: DataFrame) -> DataFrame:
    """Walked pages of every playlist with their parsed body."""
    return walked_bodies(pages).select("playlist_id", "page", "seq", parse_valid_body(F.col("body"), PLAYLIST_BODY).alias("j"))


def item_rows(walked_pages: DataFrame) -> DataFrame:
    """One row per item of the walked pages, pos from 1 within the page; ``track`` may be NULL."""
    item = parse_valid_body(F.col("item"), PLAYLIST_ITEM)
    return walked_pages.select("playlist_id", "page", "seq", F.posexplode("j.items").alias("pos0", "item")).select(
        "playlist_id", "page", (F.col("pos0") + 1).cast("int").alias("pos"), "seq", item.getField("track").alias("track"))


def items_of(pages: DataFrame) -> DataFrame:
    return item_rows(walked_playlist_pages(pages))


def playlist_track_rows(spark: SparkSession, root: str) -> DataFrame:
    """Playlist pages concatenated along their next links, one row per item."""
    items = items_of(playlist_pages_table(spark, root))
    return items.select(*KEY, F.col("track.id").alias("track_id"), F.col("track.name").alias("track_name"))


def _artists(track: Column) -> Column:
    return join_array(track.getField("artists"), "name", missing="Unknown Artist")


def flatten_tracks(items: DataFrame, *keep: str) -> DataFrame:
    """Items with a track, flattened: scalars copied, lists joined, album expanded to album_* columns, ``keep`` kept."""
    t = F.col("track")
    album = t.getField("album")
    images = album.getField("images")
    return items.filter(t.isNotNull()).select(
        *KEY, *keep,
        t.getField("id").alias("id"), t.getField("name").alias("name"),
        whole_number(t.getField("duration_ms")).alias("duration_ms"), t.getField("explicit").alias("explicit"),
        whole_number(t.getField("popularity")).alias("popularity"),
        _artists(t).alias("artists"),
        join_array(t.getField("available_markets")).alias("available_markets"),
        album.getField("name").alias("album_name"),
        album.getField("release_date").alias("album_release_date"),
        album.getField("album_type").alias("album_album_type"),
        join_objects(images).alias("album_images"),
        join_map(album.getField("external_urls")).alias("album_external_urls"),
        with_default(t.getField("external_ids").getField("isrc"), "").alias("external_id_isrc"),
        with_default(t.getField("external_urls").getField("spotify"), "").alias("spotify_url"))


def rejected_items(items: DataFrame) -> DataFrame:
    """Items whose track is NULL, set aside by the flattening."""
    return items.filter(F.col("track").isNull()).select(*KEY, "seq")


def playlist_flat_of(pages: DataFrame) -> DataFrame:
    return flatten_tracks(items_of(pages))


def playlist_flat(spark: SparkSession, root: str) -> DataFrame:
    """Nested playlist tracks flattened to a wide table."""
    return playlist_flat_of(playlist_pages_table(spark, root))


def normalize_flat(flat: DataFrame) -> DataFrame:
    return normalize_columns(flat, NORMALIZED_COLUMNS)


def playlist_flat_normalized(spark: SparkSession, root: str) -> DataFrame:
    """The flattened playlist with artists, name and album name stripped and lower-cased."""
    return normalize_flat(playlist_flat(spark, root))


def playlist_track_summary(spark: SparkSession, root: str) -> DataFrame:
    """Name, id, joined artists and duration per playlist item, with defaults."""
    items = items_of(playlist_pages_table(spark, root)).filter(F.col("track").isNotNull())
    t = F.col("track")
    return items.select(*KEY, with_default(t.getField("name"), "Unknown Track").alias("track_name"),
                        with_default(t.getField("id"), "No ID").alias("track_id"), _artists(t).alias("artists"),
                        with_default(whole_number(t.getField("duration_ms")), 0).cast("bigint").alias("duration_ms"))


def isrc_overlap(flat: DataFrame) -> DataFrame:
    """Rows whose code also occurs on another playlist ('' matches '').

    A code qualifies when its smallest and largest playlist ids differ: a two-value aggregate per code,
    reduced on every executor first, so a code shared by a huge number of rows costs no more than others.
    """
    spread = flat.groupBy("external_id_isrc").agg(F.min("playlist_id").alias("__lo"),
                                                  F.max("playlist_id").alias("__hi"))
    shared = spread.filter(F.col("__lo") != F.col("__hi")).select("external_id_isrc")
    return flat.join(shared, flat["external_id_isrc"].eqNullSafe(shared["external_id_isrc"]), "left_semi").select(
        *KEY, "id", "external_id_isrc")


def playlist_isrc_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Playlist items whose recording code also occurs on some other playlist."""
    return isrc_overlap(playlist_flat(spark, root))


def page_counts(pages: DataFrame) -> DataFrame:
    """Walked pages, items and advertised totals per playlist and overall (playlist_id NULL)."""
    walked_pages = walked_playlist_pages(pages)
    per = walked_pages.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.coalesce(F.size("j.items"), F.lit(0))).alias("items"),
        F.max(F.when(F.col("page") == 1, F.col("j.total"))).alias("advertised"))
    ids = pages.select("playlist_id").distinct()
    each = ids.join(per, "playlist_id", "left").select(
        "playlist_id", F.coalesce(F.col("pages"), F.lit(0)).cast("bigint").alias("pages"),
        F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"), F.col("advertised").cast("bigint"))
    overall = each.agg(F.sum("pages").alias("pages"), F.sum("items").alias("items")).select(
        F.lit(None).cast("string").alias("playlist_id"), F.coalesce(F.col("pages"), F.lit(0)).cast("bigint").alias("pages"),
        F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"), F.lit(None).cast("bigint").alias("advertised"))
    out = each.unionByName(overall)
    return out.withColumn("complete", F.when(F.col("advertised").isNotNull(), F.col("items") == F.col("advertised")))


def playlist_page_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pages walked, items read and advertised totals per playlist and overall."""
    return page_counts(playlist_pages_table(spark, root))


def isrc_sample_of(flat: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """``n`` distinct rows with a recording code, chosen by a seeded hash of their key.

    A top-``n`` by hash: each partition keeps its own best ``n`` and one task merges them.
    """
    eligible = flat.filter(F.col("external_id_isrc") != "").select(*KEY, "external_id_isrc")
    score = F.xxhash64(F.lit(seed), *[F.col(c) for c in KEY])
    return eligible.orderBy(score, *KEY).limit(n)


def isrc_sample(spark: SparkSession, root: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Seeded sample of ten playlist items that carry a recording code."""
    return isrc_sample_of(playlist_flat(spark, root), n, seed)

