"""Tag catalogue kept current over landed tag pages read as a stream.

The stream keeps the listed tracks of all page walks. Merging duplicates needs all of them, so it is done when the catalogue
is read, not with every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklink.plans.tags import dedup_cascade_stages, identified, labelled_rows, readable_tag_pages, track_rows
from tracklink.streaming.page_streams import walked_rows


def page_flags(pages: DataFrame) -> DataFrame:
    """Readable pages; a page without tracks is the last."""
    return readable_tag_pages(pages).select("harvest_id", "tag", "page", "seq", F.lit(True).alias("usable"),
                                            (F.size("tracks.track") == 0).alias("last"))


def listed_rows(pages: DataFrame) -> DataFrame:
    """Tracks of every readable page, with the page's ``seq``."""
    return track_rows(readable_tag_pages(pages).select("harvest_id", "tag", "page", "seq", F.col("tracks.track").alias("tracks")))


def tag_catalogue_stream(spark: SparkSession, root: str) -> DataFrame:
    """The tag catalogue kept current while tag pages arrive."""
    rows = walked_rows(spark, root, "tag_pages", "tag_stream", ["harvest_id", "tag"], page_flags, listed_rows)
    catalogue = identified(dedup_cascade_stages(labelled_rows(rows))["name_artist"])
    return catalogue.select("name", "artist_name", "mbid", "url", "tag_ranks")
