"""Identifier lookups: landed track-detail, recording, search and audio-feature responses.

Each lookup keeps, per requested key, the usable response with the highest seq (a ``max_by`` aggregate
that every executor reduces before the shuffle), so retries never double rows. Enrichment is an
equi-join on the requested id; the smaller side is broadcast only when Spark's runtime statistics show
it is small (adaptive execution), and otherwise the join shuffles on the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklink.functions.nested import first_element
from tracklink.functions.parse import int_or_null, whole_number
from tracklink.functions.text import is_present
from tracklink.operators.ordering import dense_position
from tracklink.sources.responses import (FEATURES_BODY, RECORDING, RECORDINGS_BODY, SEARCH_BODY, SEARCH_HIT, TRACK_INFO_BODY,
                                         latest_by_seq, object_fields, parse_body, parse_valid_body, parses_json)
from tracklink.sources.tables import RESPONSE_TABLES, read_table

BATCH_SIZE = 25
ISRC_PREFIX = "isrc:"
MBID_PREFIX = "mbid:"


# Track details by recording id.

def track_calls_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "track_calls")


def with_track_info(calls: DataFrame) -> DataFrame:
    """Calls with the parsed ``track`` object (NULL unless the body parses and holds one)."""
    return calls.withColumn("info", parse_body(F.col("body"), TRACK_INFO_BODY).getField("track"))


def outcome(status: Column, info: Column) -> Column:
    return (F.when(status.isNull(), F.lit("error"))
            .when(status != 200, F.lit("http_error"))
            .when(info.isNull(), F.lit("no_data"))
            .otherwise(F.lit("ok")))


def lookup_outcomes_of(calls: DataFrame) -> DataFrame:
    parsed = with_track_info(calls)
    return parsed.select("seq", "mbid", outcome(F.col("status"), F.col("info")).alias("outcome"))


def lookup_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every track lookup response classified as ok, no_data, http_error or error."""
    return lookup_outcomes_of(track_calls_table(spark, root))


def lookup_stats_of(calls: DataFrame) -> DataFrame:
    """Requests, successes, successes with data, and both as percentages of all requests."""
    parsed = with_track_info(calls)
    ok = F.col("status") == 200
    stats = parsed.agg(F.count(F.lit(1)).alias("requests"), F.count_if(ok).alias("successes"),
                       F.count_if(ok & F.col("info").isNotNull()).alias("with_data"))
    return stats.select(F.col("requests").cast("bigint"), F.col("successes").cast("bigint"),
                        F.col("with_data").cast("bigint"), _percent("successes").alias("success_pct"),
                        _percent("with_data").alias("data_pct"))


def _percent(col: str) -> Column:
    """100 * count / requests, NULL when there were no requests."""
    return F.when(F.col("requests") > 0, F.col(col) * 100.0 / F.col("requests"))


def track_lookup_stats(spark: SparkSession, root: str) -> DataFrame:
    """Success report for track detail lookups."""
    return lookup_stats_of(track_calls_table(spark, root))


def retry_queue_of(calls: DataFrame) -> DataFrame:
    per = calls.groupBy("mbid").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("seq").alias("last_seq"),
        F.max_by(F.col("status"), F.col("seq")).alias("last_status"),
        F.count_if(F.col("status") == 200).alias("__ok"))
    return per.filter(F.col("__ok") == 0).select("mbid", F.col("attempts").cast("bigint"), "last_seq",
                                                  F.col("last_status").cast("int"))


def lookup_retry_queue(spark: SparkSession, root: str) -> DataFrame:
    """Track ids whose lookups never got a status-200 answer."""
    return retry_queue_of(track_calls_table(spark, root))


def track_details(calls: DataFrame) -> DataFrame:
    """Per mbid the details of its latest usable lookup (status 200 with a track object)."""
    ok = with_track_info(calls).filter((F.col("status") == 200) & F.col("info").isNotNull())
    latest = latest_by_seq(ok, ["mbid"], ["seq", "info"])
    i = F.col("info")
    return latest.select(
        "mbid", i.getField("name").alias("track"), i.getField("artist").getField("name").alias("artist"),
        i.getField("album").getField("title").alias("album_title"),
        int_or_null(i.getField("duration")).alias("duration"),
        first_element(i.getField("toptags").getField("tag")).getField("name").alias("toptag"),
        int_or_null(i.getField("listeners")).alias("listeners"),
        int_or_null(i.getField("playcount")).alias("playcount"))


ENRICHED_COLUMNS = ("mbid", "name", "artist_name", "tag_ranks", "track", "artist", "album_title", "duration",
                    "toptag", "listeners", "playcount")


def enrich(catalogue: DataFrame, calls: DataFrame) -> DataFrame:
    """Catalogue rows joined to their looked-up details; rows without a usable lookup are dropped."""
    return catalogue.join(track_details(calls), "mbid", "inner").select(*ENRICHED_COLUMNS)


def track_details_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue tracks joined to their looked-up details, failures dropped."""
    from tracklink.plans.tags import tag_catalogue
    return enrich(tag_catalogue(spark, root), track_calls_table(spark, root))


# Quarantine of unparsable success bodies across all landed responses.

def bad_payloads_of(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        bad = df.filter((F.col("status") == 200) & ~parses_json(F.col("body"))).select(
            F.lit(name).alias("source"), F.col("seq").cast("bigint"), F.length("body").cast("bigint").alias("body_length"))
        out = bad if out is None else out.unionByName(bad)
    return out


def bad_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Responses that claim success but whose body is NULL or not valid JSON."""
    return bad_payloads_of({name: read_table(spark, root, name) for name in RESPONSE_TABLES})


# Recordings by code or by batches of ids.

def recording_calls_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "recording_calls")


def latest_recordings(calls: DataFrame, non_empty: bool = False) -> DataFrame:
    """Per request_key the ok response with the highest seq: status 200 and a recordings list."""
    parsed = calls.select("seq", "request_key", "status", "body",
                          parse_body(F.col("body"), RECORDINGS_BODY).getField("recordings").alias("recordings"))
    ok = (F.col("status") == 200) & F.col("recordings").isNotNull()
    if non_empty:
        ok = ok & (F.size("recordings") > 0)
    return latest_by_seq(parsed.filter(ok), ["request_key"], ["seq", "recordings"])


def isrc_first_recording_of(calls: DataFrame) -> DataFrame:
    coded = calls.filter(F.col("request_key").startswith(ISRC_PREFIX))
    first = latest_recordings(coded, non_empty=True).select(
        "request_key", parse_valid_body(first_element(F.col("recordings")), RECORDING).alias("r"))
    return first.filter(F.col("r.id").isNotNull()).select(
        F.substring(F.col("request_key"), len(ISRC_PREFIX) + 1, 1 << 30).alias("isrc"),
        F.col("r.id").alias("recording_id"), F.col("r.title").alias("title"))


def isrc_first_recording(spark: SparkSession, root: str) -> DataFrame:
    """Each looked-up recording code mapped to its first recording's id and title."""
    return isrc_first_recording_of(recording_calls_table(spark, root))


ISRC_ENRICHED_COLUMNS = ("playlist_id", "page", "pos", "id", "name", "artists", "external_id_isrc", "recording_id",
                         "recording_title")


def enrich_by_isrc(flat: DataFrame, calls: DataFrame) -> DataFrame:
    """Every flattened playlist item with the first recording found for its code.

    Items without a code, or whose code found no recording, keep NULL recording fields. The lookup side
    has one row per code, so no item is repeated; a code shared by very many items is a skewed key on
    the item side only, which adaptive execution splits (or it broadcasts the lookup side when its
    runtime size is small).
    """
    found = isrc_first_recording_of(calls).select(
        F.col("isrc").alias("__isrc"), "recording_id", F.col("title").alias("recording_title"))
    code = F.col("external_id_isrc")
    cond = (code == F.col("__isrc")) & is_present(code)
    return flat.join(found, cond, "left").select(*ISRC_ENRICHED_COLUMNS)


def enrichment_by_isrc(spark: SparkSession, root: str) -> DataFrame:
    """Playlist items enriched with the first recording id and title of their recording code."""
    from tracklink.plans.playlists import playlist_flat
    return enrich_by_isrc(playlist_flat(spark, root), recording_calls_table(spark, root))


def isrc_all_recordings_of(calls: DataFrame) -> DataFrame:
    coded = calls.filter(F.col("request_key").startswith(ISRC_PREFIX))
    keys = coded.select("request_key").distinct()
    payloads = latest_by_seq(coded.filter(F.col("status") == 200), ["request_key"], ["seq", "body"])
    return keys.join(payloads, "request_key", "left").select(
        F.substring(F.col("request_key"), len(ISRC_PREFIX) + 1, 1 << 30).alias("isrc"), F.col("body").alias("payload"))


def isrc_all_recordings(spark: SparkSession, root: str) -> DataFrame:
    """The latest successful recordings payload of each looked-up code, NULL when none succeeded."""
    return isrc_all_recordings_of(recording_calls_table(spark, root))


def recording_rows(calls: DataFrame) -> DataFrame:
    """One row per returned recording of each key's latest ok response, pos from 1.

    ``has_isrcs`` tells whether it has codes that aren't null, of whatever type.
    """
    latest = latest_recordings(calls)
    return latest.select("request_key", F.posexplode("recordings").alias("pos0", "text")).select(
        "request_key", (F.col("pos0") + 1).cast("int").alias("pos"), parse_valid_body(F.col("text"), RECORDING).alias("r"),
        F.get_json_object("text", "$.isrcs").isNotNull().alias("has_isrcs"))


def recording_records_table(spark: SparkSession, root: str) -> DataFrame:
    """Uneven recording records as one table with the union of their fields, NULL where absent."""
    rows = recording_rows(recording_calls_table(spark, root))
    return rows.select("request_key", "pos", F.col("r.id").alias("id"), F.col("r.title").alias("title"),
                       whole_number(F.col("r.length")).alias("length"), F.col("r.isrcs").alias("isrcs"),
                       F.col("r.video").alias("video"))


def recordings_with_isrcs(spark: SparkSession, root: str) -> DataFrame:
    """Count of returned recordings and of those carrying a code list (an empty list counts)."""
    rows = recording_rows(recording_calls_table(spark, root))
    return rows.agg(F.count(F.lit(1)).cast("bigint").alias("recordings"),
                    F.count_if("has_isrcs").cast("bigint").alias("with_isrcs"))


def featured_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Recordings returned by batched id searches whose id has high-level audio features, with all their fields."""
    high = audio_features(spark, root).filter(F.col("level") == "high").select(F.col("mbid").alias("id"))
    table = recording_records_table(spark, root).filter(F.col("request_key").startswith(MBID_PREFIX))
    return table.join(high, "id", "left_semi").select("request_key", "pos", "id", "title", "length", "isrcs", "video")


def feature_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Recordings returned by batched id searches, concatenated without deduplication."""
    calls = recording_calls_table(spark, root).filter(F.col("request_key").startswith(MBID_PREFIX))
    rows = recording_rows(calls)
    return rows.select("request_key", "pos", F.col("r.id").alias("id"), F.col("r.title").alias("title"),
                       "has_isrcs")


# Track searches by artist and title.

def search_calls_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_calls")


def search_hits(calls: DataFrame) -> DataFrame:
    """Search responses with status 200, a parsable body and a non-empty items list; first item kept."""
    parsed = calls.select("seq", "artist", "track", "status",
                          parse_body(F.col("body"), SEARCH_BODY).getField("tracks").getField("items").alias("items"))
    ok = parsed.filter((F.col("status") == 200) & (F.size("items") > 0))
    return ok.select("seq", "artist", "track", parse_valid_body(first_element(F.col("items")), SEARCH_HIT).alias("hit"))


def hit_fields(hit: Column, **names: str) -> list[Column]:
    """Fields of a search hit (new name=field)."""
    fields = {
        "id": hit.getField("id"), "duration_ms": whole_number(hit.getField("duration_ms")),
        "popularity": whole_number(hit.getField("popularity")), "album_name": hit.getField("album").getField("name"),
        "release_date": hit.getField("album").getField("release_date"), "explicit": hit.getField("explicit"),
        "isrc": hit.getField("external_ids").getField("isrc")}
    return [fields[field].alias(name) for name, field in (names or dict(zip(fields, fields))).items()]


def search_top_hit_of(calls: DataFrame) -> DataFrame:
    latest = latest_by_seq(search_hits(calls), ["artist", "track"], ["seq", "hit"])
    return latest.select("artist", F.col("track").alias("song"), *hit_fields(F.col("hit")))


def search_top_hit(spark: SparkSession, root: str) -> DataFrame:
    """Each searched artist and song mapped to the first hit of its latest useful search."""
    return search_top_hit_of(search_calls_table(spark, root))


def request_keys(pairs: DataFrame, artist: str = "artist", track: str = "track") -> DataFrame:
    """Lookup keys 'track:<title> artist:<artist>' and their UTF-8 form encoding."""
    query = F.concat(F.lit("track:"), F.col(track), F.lit(" artist:"), F.col(artist))
    return pairs.select(artist, track, query.alias("query"), F.url_encode(query).alias("encoded"))


def search_request_keys(spark: SparkSession, root: str) -> DataFrame:
    """Search lookup keys for every distinct (artist, track) pair."""
    pairs = search_calls_table(spark, root).select("artist", "track").distinct()
    return request_keys(pairs)


def search_pairs(calls: DataFrame, kind: str) -> DataFrame:
    """Distinct (asked, found) string pairs: artists (first artist of the first hit) or titles."""
    hits = search_hits(calls)
    if kind == "artist":
        found = first_element(F.col("hit.artists")).getField("name")
        return hits.select(F.col("artist").alias("a"), found.alias("b")).distinct()
    return hits.select(F.col("track").alias("a"), F.col("hit.name").alias("b")).distinct()


# Audio features by batches of recording ids.

def feature_calls_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feature_calls")


def feature_payloads(calls: DataFrame) -> DataFrame:
    """(level, mbid, seq, place, document) for every id entry of a status-200 JSON object body."""
    fields = object_fields(calls.filter(F.col("status") == 200), ["seq", "level"])
    return fields.withColumnsRenamed({"key": "mbid", "value": "document"})


def audio_features_of(calls: DataFrame) -> DataFrame:
    """The last document of each (level, id) as JSON text; of an id repeated in one body, the last entry counts."""
    payloads = feature_payloads(calls)
    return payloads.groupBy("level", "mbid").agg(F.max_by("document", F.struct("seq", "place")).alias("features"))


def audio_features(spark: SparkSession, root: str) -> DataFrame:
    """Latest audio feature document per (level, recording id)."""
    return audio_features_of(feature_calls_table(spark, root))


def with_features(catalogue: DataFrame, calls: DataFrame) -> DataFrame:
    """Catalogue rows with their latest high- and low-level feature documents, NULL where there is none."""
    latest = audio_features_of(calls)
    per_id = latest.groupBy("mbid").agg(*[F.max(F.when(F.col("level") == level, F.col("features"))).alias(f"{level}_features")
                                          for level in ("high", "low")])
    return catalogue.select("mbid", "name", "artist_name", "tag_ranks").join(per_id, "mbid", "left")


def catalogue_audio_features(spark: SparkSession, root: str) -> DataFrame:
    """Every track of the tag catalogue with its audio feature documents."""
    from tracklink.plans.tags import tag_catalogue
    return with_features(tag_catalogue(spark, root), feature_calls_table(spark, root))


def _of_kind(document: Column, path: str, pattern: str) -> Column:
    """The value at ``path`` as a variant if its type matches ``pattern``, else NULL."""
    value = F.try_variant_get(document, path, "variant")
    return F.when(F.schema_of_variant(value).rlike(pattern), value)


def sound_of(calls: DataFrame) -> DataFrame:
    """(mbid, bpm, key_scale, danceability) from the latest feature documents; NULL where a value is of another type."""
    latest = audio_features_of(calls).select("level", "mbid", F.try_parse_json("features").alias("d"))
    paths = {"bpm": ("low", '$["0"].rhythm.bpm', "^(BIGINT|DECIMAL|DOUBLE)", "double"),
             "key_scale": ("low", '$["0"].tonal.key_scale', "^STRING$", "string"),
             "danceability": ("high", '$["0"].highlevel.danceability.value', "^STRING$", "string")}
    values = latest.select("level", "mbid", *[F.try_variant_get(_of_kind(F.col("d"), path, kind), "$", target).alias(name)
                                              for name, (_, path, kind, target) in paths.items()])
    return values.groupBy("mbid").agg(*[F.max(F.when(F.col("level") == level, F.col(name))).alias(name)
                                        for name, (level, *_) in paths.items()])


def tag_sound(tracks: DataFrame, calls: DataFrame) -> DataFrame:
    """Tempo, key and danceability of each tag's distinct recordings, from (tag, mbid) rows."""
    listed = tracks.select("tag", F.when(F.col("mbid") != "", F.col("mbid")).alias("mbid")).distinct()

    def percentage(name: str, value: str) -> Column:
        return 100.0 * F.avg(F.when(F.col(name).isNotNull(), (F.col(name) == value).cast("int"))).alias(name)

    return listed.join(sound_of(calls), "mbid", "left").groupBy("tag").agg(
        F.count("mbid").alias("tracks"), F.count("bpm").alias("with_bpm"), F.avg("bpm").alias("mean_bpm"),
        percentage("key_scale", "major").alias("major_pct"), percentage("danceability", "danceable").alias("danceable_pct"))


def tag_audio_profile(spark: SparkSession, root: str) -> DataFrame:
    """How the tracks of each harvested tag sound."""
    from tracklink.plans.tags import listed_tracks, tag_pages_table
    return tag_sound(listed_tracks(tag_pages_table(spark, root)), feature_calls_table(spark, root))


def feature_call_report(calls: DataFrame) -> DataFrame:
    """Requests, successes and empty ('{}') bodies per level."""
    m = parse_body(F.col("body"), FEATURES_BODY)
    return calls.groupBy("level").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == 200).alias("successes"),
        F.count_if((F.col("status") == 200) & (F.size(m) == 0)).alias("empty_bodies"))


def feature_last_write(spark: SparkSession, root: str) -> DataFrame:
    """First and last response carrying each (level, id) and how many did."""
    payloads = feature_payloads(feature_calls_table(spark, root))
    return payloads.groupBy("level", "mbid").agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                                                 F.count_distinct("seq").alias("payloads"))


def feature_batches_of(calls: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Distinct ids by first appearance, numbered from 0 and grouped into batches of ``size``."""
    ids = calls.filter(F.col("mbid") != "").groupBy("mbid").agg(F.min("seq").alias("first_seq"))
    numbered = dense_position(ids, [F.col("first_seq"), F.col("mbid")], "ordinal")
    batches = numbered.groupBy(F.floor(F.col("ordinal") / size).cast("bigint").alias("batch_no")).agg(
        F.sort_array(F.collect_list(F.struct("ordinal", "mbid"))).alias("__ids"))
    ids_col = F.transform("__ids", lambda x: x["mbid"])
    return batches.select("batch_no", F.size(ids_col).alias("n_ids"), F.array_join(ids_col, ";").alias("ids"),
                          F.array_join(F.transform(ids_col, lambda x: F.concat(F.lit(MBID_PREFIX), x)), " OR ")
                          .alias("query"))


def feature_batches(spark: SparkSession, root: str) -> DataFrame:
    """Looked-up recording ids grouped into ordered batches of 25 for bulk feature requests."""
    return feature_batches_of(track_calls_table(spark, root))


# Reference SQL (DuckDB, tables as views under their names).

_HAS_TRACK = "coalesce(CASE WHEN json_valid(body) THEN json_type(body, '$.track') = 'OBJECT' END, false)"

TRACK_LOOKUP_STATS_SQL = f"""
SELECT count(*) AS requests, count(*) FILTER (WHERE status = 200) AS successes,
       count(*) FILTER (WHERE status = 200 AND {_HAS_TRACK}) AS with_data,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE status = 200) / count(*) END AS success_pct,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE status = 200 AND {_HAS_TRACK}) / count(*) END
         AS data_pct
FROM track_calls
"""

LOOKUP_OUTCOMES_SQL = f"""
SELECT seq, mbid, CASE WHEN status IS NULL THEN 'error' WHEN status <> 200 THEN 'http_error'
                       WHEN NOT coalesce({_HAS_TRACK}, false) THEN 'no_data' ELSE 'ok' END AS outcome
FROM track_calls
"""

LOOKUP_RETRY_QUEUE_SQL = """
SELECT mbid, count(*) AS attempts, max(seq) AS last_seq, arg_max(status, seq) AS last_status
FROM track_calls GROUP BY mbid HAVING count(*) FILTER (WHERE status = 200) = 0
"""

BAD_PAYLOADS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, seq, CAST(length(body) AS BIGINT) AS body_length FROM {t} "
    f"WHERE status = 200 AND (body IS NULL OR NOT json_valid(body))" for t in RESPONSE_TABLES)

FEATURE_LAST_WRITE_SQL = """
WITH p AS (SELECT seq, level, unnest(json_keys(body)) AS mbid FROM feature_calls
           WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END)
SELECT level, mbid, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS payloads FROM p GROUP BY level, mbid
"""

FEATURE_BATCHES_SQL = """
WITH ids AS (SELECT mbid, min(seq) AS s FROM track_calls WHERE mbid <> '' GROUP BY mbid),
n AS (SELECT mbid, row_number() OVER (ORDER BY s, mbid) - 1 AS o FROM ids)
SELECT CAST(floor(o / 25) AS BIGINT) AS batch_no, CAST(count(*) AS INTEGER) AS n_ids,
       string_agg(mbid, ';' ORDER BY o) AS ids, string_agg('mbid:' || mbid, ' OR ' ORDER BY o) AS query
FROM n GROUP BY 1
"""

ISRC_FIRST_RECORDING_SQL = """
WITH ok AS (SELECT request_key, seq, body FROM recording_calls
            WHERE request_key LIKE 'isrc:%' AND status = 200
              AND CASE WHEN json_valid(body) AND json_type(body, '$.recordings') = 'ARRAY'
                       THEN json_array_length(body, '$.recordings') > 0 END),
l AS (SELECT request_key, arg_max(body, seq) AS body FROM ok GROUP BY request_key)
SELECT substr(request_key, 6) AS isrc, body->>'$.recordings[0].id' AS recording_id,
       body->>'$.recordings[0].title' AS title
FROM l WHERE body->>'$.recordings[0].id' IS NOT NULL
"""

SEARCH_TOP_HIT_SQL = """
WITH ok AS (SELECT artist, track, seq, body FROM search_calls
            WHERE status = 200
              AND CASE WHEN json_valid(body) AND json_type(body, '$.tracks.items') = 'ARRAY'
                       THEN json_array_length(body, '$.tracks.items') > 0 END),
l AS (SELECT artist, track, arg_max(body, seq) AS body FROM ok GROUP BY artist, track)
SELECT artist, track AS song, body->>'$.tracks.items[0].id' AS id,
       CAST(body->>'$.tracks.items[0].duration_ms' AS BIGINT) AS duration_ms,
       CAST(body->>'$.tracks.items[0].popularity' AS BIGINT) AS popularity,
       body->>'$.tracks.items[0].album.name' AS album_name,
       body->>'$.tracks.items[0].album.release_date' AS release_date,
       CAST(body->>'$.tracks.items[0].explicit' AS BOOLEAN) AS explicit,
       body->>'$.tracks.items[0].external_ids.isrc' AS isrc
FROM l
"""
