"""Tag harvest: landed "top tracks of a tag" pages to tracks, merged duplicates and reports.

The page walk of a (harvest_id, tag) reads pages 1, 2, ... using each page's usable response with the
highest seq (status 200, a parsable body with ``tracks.track`` as a list), stops before the first page
that is missing or unusable, and stops after the first page without tracks. The walk is computed
without a window over a tag's pages, so a tag holding a large share of all pages is still spread over
many tasks: the stop page comes from aggregates and an anti-join on ``page + 1``, and each track's
place within its tag from a running total over the pages' track counts. Jobs that don't need that place skip it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklink.functions.parse import int_or_null, whole_number
from tracklink.functions.text import is_present
from tracklink.operators.components import connected_components, star_edges
from tracklink.operators.dedup import blank, dedup_cascade_stages, folded_pair_key, merge_dedup
from tracklink.operators.ordering import dense_position, running_total
from tracklink.operators.overlap import overlap
from tracklink.operators.paging import walked
from tracklink.operators.stats import field_coverage, stage_counts
from tracklink.session import materialize
from tracklink.sources.responses import (TAG_TRACK, TAG_TRACKS_BODY, TOP_TAG, TOP_TAGS_BODY, latest_flags, parse_body,
                                         parse_valid_body, parses_json, with_bodies)
from tracklink.sources.tables import read_table

TRACK_ROW_COLUMNS = ("harvest_id", "tag", "page", "pos", "seq", "ord", "name", "mbid", "url", "artist_name",
                     "artist_mbid", "rank")
PAGE_SIZE = 50
TOP_N = 25
TOP_TAGS_KEPT = 50


def _attr(col: Column, field: str) -> Column:
    return col.getField("@attr").getField(field)


def readable_tag_pages(pages: DataFrame) -> DataFrame:
    """Responses with status 200 and a list of tracks."""
    j = parse_body(F.col("body"), TAG_TRACKS_BODY)
    return pages.filter((F.col("status") == 200) & (F.col("page") >= 1)).select(
        "seq", "harvest_id", "tag", "page", j.getField("tracks").alias("tracks")).filter(F.col("tracks.track").isNotNull())


def usable_tag_pages(pages: DataFrame) -> DataFrame:
    """Per (harvest_id, tag, page) the usable response with the highest seq: its seq, track count and
    advertised page count (fixed-width values, so the choice is a hash aggregate)."""
    return latest_flags(readable_tag_pages(pages), ["harvest_id", "tag", "page"], {
        "n_tracks": F.size("tracks.track"), "total_pages": whole_number(_attr(F.col("tracks"), "totalPages"))})


def walked_pages(chosen: DataFrame) -> DataFrame:
    """The pages each walk reads: consecutive from 1 up to a gap or the first empty page."""
    return walked(chosen, ["harvest_id", "tag"], "page", F.col("n_tracks") == 0)


def tracks_before(walked: DataFrame) -> DataFrame:
    """Walked pages with ``before``, the number of tracks on the walk's earlier pages."""
    keys = ["harvest_id", "tag"]
    totals = running_total(walked.select(*keys, "page", "seq", "n_tracks"), [F.col(c) for c in (*keys, "page")],
                           "n_tracks", "__total")
    starts = totals.filter(F.col("page") == 1).select(*keys, (F.col("__total") - F.col("n_tracks")).alias("__start"))
    return totals.join(starts, keys).select(
        *keys, "page", "seq", (F.col("__total") - F.col("n_tracks") - F.col("__start")).alias("before"))


def tracks_on(walked: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per listed track of the walked pages, with the columns of ``walked``."""
    tracks = parse_valid_body(F.col("body"), TAG_TRACKS_BODY).getField("tracks").getField("track")
    return track_rows(with_bodies(walked, pages).select(*walked.columns, tracks.alias("tracks")))


def track_rows(pages: DataFrame) -> DataFrame:
    """One row per element of ``tracks`` (a list of JSON texts), with the other columns."""
    columns = [c for c in pages.columns if c != "tracks"]
    rows = pages.select(*columns, F.posexplode("tracks").alias("pos0", "__text")).select(
        "*", parse_valid_body(F.col("__text"), TAG_TRACK).alias("t"))
    return rows.select(
        *columns, (F.col("pos0") + 1).cast("int").alias("pos"),
        F.col("t.name").alias("name"), F.col("t.mbid").alias("mbid"), F.col("t.url").alias("url"),
        F.col("t.artist.name").alias("artist_name"), F.col("t.artist.mbid").alias("artist_mbid"),
        _attr(F.col("t"), "rank").alias("rank"))


def listed_tracks(pages: DataFrame) -> DataFrame:
    """The rows of :func:`tag_track_rows` without ``ord``, so that no page is sorted."""
    return tracks_on(walked_pages(usable_tag_pages(pages)).select("harvest_id", "tag", "page", "seq"), pages)


def tag_track_rows_of(pages: DataFrame) -> DataFrame:
    """One row per listed track of the walked pages, with its 1-based place ``ord`` within the walk."""
    rows = tracks_on(tracks_before(walked_pages(usable_tag_pages(pages))), pages)
    return rows.withColumn("ord", F.col("before") + F.col("pos")).select(*TRACK_ROW_COLUMNS)


def tag_pages_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tag_pages")


def tag_track_rows(spark: SparkSession, root: str) -> DataFrame:
    """Tag top-track pages concatenated per harvest and tag, one row per listed track."""
    return tag_track_rows_of(tag_pages_table(spark, root))


def rank_label(rows: DataFrame) -> Column:
    return F.concat(F.col("tag"), F.lit(":"), F.coalesce(F.col("rank"), F.lit("unknown")))


def labelled_rows(rows: DataFrame) -> DataFrame:
    """Track rows reduced to the fields the merge keeps, each labelled 'tag:rank'."""
    return rows.select("seq", "pos", "name", "artist_name", "mbid", "url", rank_label(rows).alias("tag_ranks"))


def tag_rank_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each harvested track labelled 'tag:rank' ('unknown' for an absent rank)."""
    rows = listed_tracks(tag_pages_table(spark, root))
    return rows.select("seq", "pos", rank_label(rows).alias("tag_ranks"))


def labelled_tracks(spark: SparkSession, root: str) -> DataFrame:
    return labelled_rows(listed_tracks(tag_pages_table(spark, root)))


def dedup_by_url(spark: SparkSession, root: str) -> DataFrame:
    """Stage 1: merge harvested tracks sharing a url."""
    return dedup_cascade_stages(labelled_tracks(spark, root))["url"]


def dedup_by_mbid(spark: SparkSession, root: str) -> DataFrame:
    """Stages 1 and 2: merge by url, then by recording id."""
    return dedup_cascade_stages(labelled_tracks(spark, root))["mbid"]


def dedup_by_name_artist(spark: SparkSession, root: str) -> DataFrame:
    """Merge by case-insensitive (name, artist_name) directly, without the id stages."""
    return merge_dedup(labelled_tracks(spark, root), folded_pair_key("name", "artist_name"), None, ["seq", "pos"])


def cascade_result(stage3: DataFrame) -> DataFrame:
    """Stage-3 survivors with their 1-based place in stage-3 order."""
    positioned = dense_position(stage3, [F.col("__id_last"), F.col("seq"), F.col("pos")], base=1)
    return positioned.select("position", "name", "artist_name", "mbid", "url", "tag_ranks")


def dedup_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Merge duplicate harvested tracks by url, then mbid, then name and artist, keeping all labels."""
    stages = dedup_cascade_stages(labelled_tracks(spark, root))
    return cascade_result(stages["name_artist"])


def identified(cascade: DataFrame) -> DataFrame:
    return cascade.filter(is_present(F.col("mbid"))).select("name", "artist_name", "mbid", "url", "tag_ranks")


def tag_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """Identified, deduplicated tracks with merged tag ranks."""
    return identified(dedup_cascade_stages(labelled_tracks(spark, root))["name_artist"])


def dedup_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after each stage of the tag catalogue."""
    rows = materialize(labelled_tracks(spark, root))
    stages = dedup_cascade_stages(rows, each=materialize)
    return stage_counts([("input", rows), *stages.items(), ("identified", identified(stages["name_artist"]))])


COVERAGE_FIELDS = ("url", "mbid", "name")


def tag_field_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of url, mbid and name before and after deduplication."""
    rows = materialize(labelled_tracks(spark, root))
    cascade = materialize(dedup_cascade_stages(rows)["name_artist"])
    return field_coverage(rows, COVERAGE_FIELDS, "raw").unionByName(
        field_coverage(cascade, COVERAGE_FIELDS, "deduplicated"))


def tag_field_coverage_approx(spark: SparkSession, root: str) -> DataFrame:
    """Fast coverage of harvested fields with HyperLogLog++ distinct counts (1% relative error)."""
    return field_coverage(listed_tracks(tag_pages_table(spark, root)), COVERAGE_FIELDS, "raw", approx_rsd=0.01)


def tracks_missing_mbid(spark: SparkSession, root: str) -> DataFrame:
    """Harvested tracks without a recording id ('' or NULL; white space counts as present)."""
    return tag_track_rows(spark, root).filter(blank(F.col("mbid")))


def top_n_per_tag(spark: SparkSession, root: str, n: int = TOP_N) -> DataFrame:
    """First ``n`` tracks of each harvested tag in arrival order."""
    rows = tag_track_rows(spark, root).filter(F.col("ord") <= n)
    return rows.select("harvest_id", "tag", F.col("ord").alias("n"), "name", "artist_name", "mbid")


def tracks_by_tag(spark: SparkSession, root: str) -> DataFrame:
    """Ordered list of track names for each harvested tag."""
    rows = tag_track_rows(spark, root)
    listed = rows.groupBy("harvest_id", "tag").agg(
        F.sort_array(F.collect_list(F.struct("ord", "name"))).alias("__l"))
    names = F.transform("__l", lambda x: x["name"])
    return listed.select("harvest_id", "tag", F.size(names).cast("bigint").alias("n"), names.alias("names"))


def tag_rank_table(spark: SparkSession, root: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Tracks per tag with a global rank (page - 1) * page_size + in-page rank."""
    rows = listed_tracks(tag_pages_table(spark, root))
    rank = (F.col("page").cast("bigint") - 1) * page_size + int_or_null(F.col("rank"))
    return rows.select("seq", "pos", F.col("name").alias("track_name"), F.col("mbid").alias("track_mbid"),
                       "artist_name", "artist_mbid", "tag", rank.alias("rank"))


def page_stats(pages: DataFrame) -> DataFrame:
    """Walked pages and tracks per (harvest_id, tag), per harvest and overall, with advertised pages."""
    keys = ["harvest_id", "tag"]
    chosen = usable_tag_pages(pages)
    walked = walked_pages(chosen)
    per_tag = walked.groupBy(*keys).agg(F.count(F.lit(1)).alias("pages"), F.sum("n_tracks").alias("tracks"))
    first = chosen.filter(F.col("page") == 1).select(*keys, "total_pages")
    all_tags = pages.select(*keys).distinct()
    tag_level = (all_tags.join(per_tag, keys, "left").join(first, keys, "left")
                 .select(F.lit("tag").alias("level"), *keys,
                         F.coalesce(F.col("pages"), F.lit(0)).cast("bigint").alias("pages"),
                         F.coalesce(F.col("tracks"), F.lit(0)).cast("bigint").alias("tracks"),
                         F.col("total_pages").cast("bigint")))
    harvest_level = tag_level.groupBy("harvest_id").agg(F.sum("pages").alias("pages"), F.sum("tracks").alias("tracks"))
    harvest_level = harvest_level.select(F.lit("harvest").alias("level"), "harvest_id",
                                         F.lit(None).cast("string").alias("tag"), "pages", "tracks",
                                         F.lit(None).cast("bigint").alias("total_pages"))
    overall = tag_level.agg(F.sum("pages").alias("pages"), F.sum("tracks").alias("tracks")).select(
        F.lit("all").alias("level"), F.lit(None).cast("string").alias("harvest_id"),
        F.lit(None).cast("string").alias("tag"),
        F.coalesce(F.col("pages"), F.lit(0)).cast("bigint").alias("pages"),
        F.coalesce(F.col("tracks"), F.lit(0)).cast("bigint").alias("tracks"),
        F.lit(None).cast("bigint").alias("total_pages"))
    return tag_level.unionByName(harvest_level).unionByName(overall)


def tag_page_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows per page walk, per harvest and overall, with the advertised page count."""
    return page_stats(tag_pages_table(spark, root))


def resume_plan(pages: DataFrame) -> DataFrame:
    """For each (harvest_id, tag): non-empty pages done, whether finished, the next page to fetch."""
    keys = ["harvest_id", "tag"]
    walked = walked_pages(usable_tag_pages(pages))
    last = walked.groupBy(*keys).agg(
        F.count(F.when(F.col("n_tracks") > 0, F.lit(1))).alias("pages_done"),
        F.max(F.when(F.col("n_tracks") == 0, F.lit(True))).alias("ended_empty"),
        F.max_by(F.col("total_pages"), F.col("page")).alias("last_total"))
    failures = pages.groupBy(*keys).agg(
        F.count(F.when(F.coalesce(F.col("status") != 200, F.lit(True)), F.lit(1))).alias("failed_attempts"))
    out = failures.join(last, keys, "left")
    done = F.coalesce(F.col("pages_done"), F.lit(0))
    finished = F.coalesce(F.col("ended_empty"), F.lit(False)) | F.coalesce(
        done >= F.col("last_total"), F.lit(False))
    return out.select(*keys, done.cast("int").alias("pages_done"), finished.alias("finished"),
                      F.when(~finished, done + 1).cast("int").alias("next_page"),
                      F.col("failed_attempts").cast("bigint"))


def harvest_resume_plan(spark: SparkSession, root: str) -> DataFrame:
    """Restart plan for tag harvests."""
    return resume_plan(tag_pages_table(spark, root))


def identity_components(rows: DataFrame) -> DataFrame:
    """Rows grouped into recordings by any shared url, mbid or folded (name, artist_name), transitively."""
    nodes = materialize(rows.select((F.col("seq") * 1000 + F.col("pos")).alias("row_id"), "url", "mbid", "name",
                                    "artist_name"))

    def key(*values: Column) -> Column:
        return F.when(reduce(and_, map(is_present, values)), F.array(*values))

    edges = star_edges(nodes, "row_id", key(F.col("url")), key(F.col("mbid")), key(F.lower("name"), F.lower("artist_name")))
    comp = connected_components(edges)
    labelled = nodes.select("row_id").join(comp, nodes.row_id == comp.node, "left").select(
        "row_id", F.coalesce(F.col("component"), F.col("row_id")).alias("component"))
    labelled = materialize(labelled)
    sizes = materialize(labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size")))
    return labelled.join(sizes, "component").select("row_id", "component", F.col("size").cast("bigint"))


def track_identity_components(spark: SparkSession, root: str) -> DataFrame:
    """Harvested track rows grouped into recordings by shared url, id or name-and-artist."""
    return identity_components(listed_tracks(tag_pages_table(spark, root)))


def tags_together(rows: DataFrame) -> DataFrame:
    """For each pair of tags with a common recording, the recordings of each, those of both, and their similarity.

    Recordings are those of :func:`identity_components`.
    """
    rows = materialize(rows.select("seq", "pos", "tag", "url", "mbid", "name", "artist_name"))
    recordings = identity_components(rows).select("row_id", "component")
    tagged = rows.select((F.col("seq") * 1000 + F.col("pos")).alias("row_id"), "tag").join(recordings, "row_id")
    return overlap(tagged, "tag", "component").select(
        F.col("a").alias("tag_a"), F.col("b").alias("tag_b"), F.col("size_a").alias("recordings_a"),
        F.col("size_b").alias("recordings_b"), "shared", "similarity")


def tag_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which tags go together: recordings that carry both tags of each pair, and how alike the tags are."""
    return tags_together(listed_tracks(tag_pages_table(spark, root)))


def tracks_of_tag(spark: SparkSession, root: str, tag: str | None = None) -> DataFrame:
    """All harvested tracks of one tag (exact name); by default the top tag of the latest tag list."""
    pages = tag_pages_table(spark, root)
    if tag is not None:
        return tag_track_rows_of(pages.filter(F.col("tag") == F.lit(tag)))
    first = top_tags(spark, root).filter(F.col("pos") == 1).select(F.col("name").alias("tag"))
    # At most one row.
    return tag_track_rows_of(pages.join(F.broadcast(first), "tag", "left_semi"))


def top_tags_of(responses: DataFrame, n: int = TOP_TAGS_KEPT) -> DataFrame:
    parsed = responses.select("seq", "status", parse_body(F.col("body"), TOP_TAGS_BODY).alias("j"))
    ok = parsed.filter((F.col("status") == 200) & F.col("j.toptags.tag").isNotNull())
    latest = ok.agg(F.max_by(F.col("j.toptags.tag"), F.col("seq")).alias("tags"))
    return latest.select(F.posexplode(F.slice("tags", 1, n)).alias("pos0", "text")).select(
        "pos0", parse_valid_body(F.col("text"), TOP_TAG).alias("t")).select(
        (F.col("pos0") + 1).cast("int").alias("pos"), F.col("t.name").alias("name"),
        int_or_null(F.col("t.count")).alias("count"), int_or_null(F.col("t.reach")).alias("reach"))


def top_tags(spark: SparkSession, root: str) -> DataFrame:
    """Ranked top tags with counts from the latest successful top-tags response."""
    return top_tags_of(read_table(spark, root, "top_tag_pages"))


def unusable_tag_pages(pages: DataFrame) -> DataFrame:
    """Tag page responses that cannot be used, with the reason."""
    parsed = pages.select("seq", "harvest_id", "tag", "page", "status", "body",
                          parse_body(F.col("body"), TAG_TRACKS_BODY).alias("j"))
    reason = (F.when(F.col("status").isNull(), F.lit("transport_error"))
              .when(F.col("status") != 200, F.lit("http_error"))
              .when(~parses_json(F.col("body")), F.lit("invalid_json"))
              .when(F.col("j.tracks.track").isNull(), F.lit("no_track_list")))
    return parsed.select("seq", "harvest_id", "tag", "page", "status", reason.alias("reason")).filter(
        F.col("reason").isNotNull())
