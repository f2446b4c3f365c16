"""Playlist tracks flattened by whatever keys they carry: one row per item and field.

No field is declared. A track is read as a map from its own keys to JSON text, and so is its album, so a key that a
service adds later becomes rows without a change here. Numbers keep their notation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklink.functions.nested import join_array, join_map, join_objects
from tracklink.plans.playlists import KEY, flatten_tracks, playlist_pages_table, walked_bodies
from tracklink.sources.responses import (PLAYLIST_BODY, PLAYLIST_ITEM, hold_numbers, last_entries, last_value, parse_valid_body,
                                         release_numbers, typed_fields)

#: Keys of a track that are left out or have fields of their own.
DROPPED = ("preview_url", "album", "external_ids", "external_urls")
#: Fields that every track gets, with the values of the flat table.
ALWAYS = ("artists", "available_markets", "external_id_isrc", "spotify_url")
ALBUM_PREFIX = "album_"


def _field(name: Column, value: Column) -> Column:
    return F.struct(name.alias("field"), value.alias("value"))


def _album_value(text: Column, kind: Column) -> Column:
    """A value of the album as text: lists and objects joined, all else as it is."""
    items = parse_valid_body(text, "array<string>")
    return (F.when(kind.startswith("ARRAY<OBJECT"), join_objects(items)).when(kind.startswith("ARRAY"), join_array(items))
            .when(kind.startswith("OBJECT"), join_map(parse_valid_body(text, "map<string,string>"))).otherwise(text))


def album_fields(album: Column) -> Column:
    """(field, value) for each key of an album given as JSON text; none if it isn't an object."""
    named = F.transform(typed_fields(album), lambda e: _field(F.concat(F.lit(ALBUM_PREFIX), e["key"]), _album_value(e["value"], e["kind"])))
    return F.coalesce(named, F.array().cast("array<struct<field:string,value:string>>"))


def all_fields(pages: DataFrame) -> DataFrame:
    """One row per item with a track and field: the track's own keys, its album's keys, and the fields of ``ALWAYS``.

    Of fields with one name, the album's counts; of a key repeated in one object, the last.
    """
    bodies = walked_bodies(pages).withColumn("j", parse_valid_body(hold_numbers(F.col("body")), PLAYLIST_BODY))
    items = bodies.select("playlist_id", "page", F.posexplode("j.items").alias("pos0", "item")).select(
        "playlist_id", "page", (F.col("pos0") + 1).cast("int").alias("pos"), "item",
        parse_valid_body(F.col("item"), PLAYLIST_ITEM).getField("track").alias("track"))
    own = parse_valid_body(F.col("item"), "track map<string,string>").getField("track")
    flat = flatten_tracks(items, "item").withColumn("own", own)
    albums = flat.withColumn("album", album_fields(last_value(F.col("own"), "album")))
    names = F.transform("album", lambda f: f["field"])
    free = F.filter(last_entries(F.col("own")), lambda e: ~e["key"].isin(*DROPPED, *ALWAYS) & ~F.array_contains(names, e["key"]))
    fields = F.concat(F.transform(free, lambda e: _field(e["key"], e["value"])), F.col("album"),
                      F.array(*[_field(F.lit(name), F.col(name)) for name in ALWAYS]))
    return albums.select(*KEY, F.explode(fields).alias("f")).select(*KEY, "f.field", release_numbers(F.col("f.value")).alias("value"))


def playlist_all_fields(spark: SparkSession, root: str) -> DataFrame:
    """Playlist tracks with every field they carry, one row per item and field."""
    return all_fields(playlist_pages_table(spark, root))
