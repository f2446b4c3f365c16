"""Landed API responses: JSON validity, declared body schemas and latest-response selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared body schemas. Numbers the services quote are read as text and cast later, because a
# quoted number read as a long silently becomes NULL. Lists of records are read as JSON texts and each
# record with its own schema afterwards, so a record of another shape costs only its own fields.
TAG_TRACKS_BODY = ("tracks struct<track:array<string>,"
                   "`@attr`:struct<tag:string,page:string,perPage:string,totalPages:string,total:string>>")
TAG_TRACK = ("name string, mbid string, url string, artist struct<name:string,mbid:string,url:string>, "
             "`@attr` struct<rank:string>")
TOP_TAGS_BODY = "toptags struct<tag:array<string>>"
TOP_TAG = "name string, count string, reach string"
PLAYLIST_BODY = "href string, limit bigint, offset bigint, total bigint, next string, items array<string>"
PLAYLIST_ITEM = (
    "added_at string, track struct<id:string,name:string,duration_ms:string,preview_url:string,explicit:boolean,"
    "popularity:string,artists:array<struct<name:string,id:string,type:string>>,available_markets:array<string>,"
    "album:struct<name:string,release_date:string,album_type:string,images:array<string>,"
    "external_urls:map<string,string>>,external_ids:struct<isrc:string>,external_urls:struct<spotify:string>>")
TRACK_INFO_BODY = (
    "track struct<name:string,mbid:string,url:string,duration:string,listeners:string,playcount:string,"
    "artist:struct<name:string,mbid:string>,album:struct<artist:string,title:string>,"
    "toptags:struct<tag:array<struct<name:string,url:string>>>>")
RECORDINGS_BODY = "recordings array<string>"
RECORDING = "id string, title string, length string, isrcs array<string>, video boolean"
SEARCH_BODY = "tracks struct<items:array<string>,total:bigint>"
SEARCH_HIT = ("id string, name string, duration_ms string, popularity string, explicit boolean, "
              "artists array<struct<name:string>>, album struct<name:string,release_date:string>, "
              "external_ids struct<isrc:string>")
FEATURES_BODY = "map<string,string>"


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parses_json(body: Column) -> Column:
    """True when the text is exactly one valid JSON value (repeated keys allowed); False for NULL.

    Spark's parser ignores what follows a value, so the text is read as the only element of a list, followed by a
    field named by the text's own checksum. Text that closes the list early can't name that field.
    """
    end = F.md5(body)
    whole = F.from_json(F.concat(F.lit('{"w":['), body, F.lit('],"'), end, F.lit('":[]}')), "map<string,array<string>>", STRICT_JSON)
    valid = (F.map_keys(whole) == F.array(F.lit("w"), end)) & (F.size(F.get(F.map_values(whole), F.lit(0))) == 1)
    return F.coalesce(valid, F.lit(False))


def parse_body(body: Column, schema: str) -> Column:
    """Parse a body with a declared schema. Invalid JSON, or a value of the wrong shape, gives NULL."""
    return F.when(parses_json(body), parse_valid_body(body, schema))


def parse_valid_body(body: Column, schema: str) -> Column:
    """:func:`parse_body` for a body already known to be valid JSON."""
    return F.from_json(body, schema)


#: Begins a string that holds a number as written.
_NUMBER = "\x01#"
_STRING_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*+)'


def hold_numbers(body: Column) -> Column:
    """Valid JSON text with every number as a marked string, so that parsing doesn't rewrite 1.50 as 1.5.

    :func:`release_numbers` restores them in whatever text is taken from it.
    """
    # Control characters can't stand in valid JSON as they are, so they safely separate what was found.
    found = F.regexp_replace(body, _STRING_OR_NUMBER, "$1\x01$2\x02")
    only_numbers = F.replace(found, F.lit("\x01\x02"), F.lit(""))
    return F.replace(F.replace(only_numbers, F.lit("\x01"), F.lit('"\\u0001#')), F.lit("\x02"), F.lit('"'))


def release_numbers(text: Column) -> Column:
    """Text from :func:`hold_numbers` with its numbers as they were written, alone or inside JSON."""
    return F.regexp_replace(text, r'"\\u0001#([^"]*)"|' + _NUMBER, "$1")


def last_entries(fields: Column) -> Column:
    """(key, value) of each field of a map in stored order; of a repeated key, the last."""
    later = F.reverse(F.map_keys(fields))
    return F.filter(F.map_entries(fields), lambda e, i: F.array_position(later, e["key"]) == F.size(later) - i)


def last_value(fields: Column, key: str) -> Column:
    """The value of a map's last field of this name; NULL without one."""
    return F.try_element_at(F.filter(F.map_entries(fields), lambda e: e["key"] == key), F.lit(-1))["value"]


def typed_fields(text: Column) -> Column:
    """(key, value, kind) for each field of a JSON object in stored order: its value as text and its type as
    a variant's schema, such as ``ARRAY<STRING>``. NULL if the text isn't an object."""
    kinds = parse_valid_body(text, "map<string,variant>")
    return F.transform(last_entries(parse_valid_body(text, "map<string,string>")), lambda e: F.struct(
        e["key"].alias("key"), e["value"].alias("value"), F.schema_of_variant(F.try_element_at(
            F.filter(F.map_entries(kinds), lambda k: k["key"] == e["key"]), F.lit(-1))["value"]).alias("kind")))


def object_fields(df: DataFrame, keep: Sequence[str], body: str = "body") -> DataFrame:
    """(kept columns, place, key, value) for each field of the JSON object in ``body``, with values as JSON text.

    Parsing to text drops the quotes of strings, so a second parse tells which values are strings, and these
    are quoted again. Bodies that aren't a JSON object give no row.
    """
    kinds = F.from_json(F.col(body), "map<string,variant>")
    parsed = df.select(*keep, parse_body(F.col(body), "map<string,string>").alias("__texts"), F.transform(
        F.map_values(kinds), lambda v: F.schema_of_variant(v) == "STRING").alias("__quoted"))
    rows = parsed.select(*keep, "__quoted", F.posexplode("__texts").alias("place", "key", "__text"))
    text = F.col("__text")
    quoted = F.regexp_replace(F.to_json(F.array(text)), r"^\[|\]$", "")
    value = F.when(text.isNull(), "null").when(F.get("__quoted", F.col("place")), quoted).otherwise(text)
    return rows.select(*keep, "place", "key", value.alias("value"))


def latest_by_seq(df: DataFrame, keys: Sequence[str], keep: Sequence[str], order: str = "seq") -> DataFrame:
    """For each key, the kept columns of the row with the highest ``order``.

    A ``max_by`` aggregate: each executor reduces its own retries before the shuffle.
    """
    packed = F.struct(*[F.col(c) for c in keep])
    return (df.groupBy(*keys).agg(F.max_by(packed, F.col(order)).alias("__latest"))
            .select(*keys, "__latest.*"))


def latest_flags(df: DataFrame, keys: Sequence[str], flags: dict[str, Column], order: str = "seq") -> DataFrame:
    """For each key, ``order`` and the fixed-width ``flags`` of the row with the highest ``order``.

    One ``max_by`` per flag (``order`` is unique, so all pick the same row). Unlike :func:`latest_by_seq`
    over a body, every aggregation buffer is a primitive value, so Spark uses a hash aggregate with a
    map-side partial step and never sorts response bodies. Fetch the chosen bodies afterwards with
    :func:`with_bodies`.
    """
    aggs = [F.max(order).alias(order)] + [F.max_by(c, F.col(order)).alias(n) for n, c in flags.items()]
    return df.groupBy(*keys).agg(*aggs)


def with_bodies(chosen: DataFrame, responses: DataFrame, order: str = "seq") -> DataFrame:
    """Attach each chosen response's body, joined on its unique ``order`` value."""
    return chosen.join(responses.select(order, "body"), order)
