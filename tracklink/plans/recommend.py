"""Tracks to add to a playlist, from the playlists that share tracks with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklink.functions.text import is_present
from tracklink.operators.ordering import dense_position
from tracklink.operators.overlap import shared_members
from tracklink.plans.playlists import playlist_flat
from tracklink.session import materialize

KEPT = 10


def recommended(items: DataFrame, kept: int = KEPT) -> DataFrame:
    """The ``kept`` best tracks for each playlist of ``items`` (playlist_id, id) that it doesn't hold.

    A track's score is the sum, over the other playlists that hold it, of the tracks they share with this one. Equal scores
    are ordered by track id. Repeated rows count once; rows without an id are left out.
    """
    # Scores are many more than rows, so playlists and tracks go by number there. Numbers follow the order of the ids.
    names = materialize(items.select("playlist_id", F.col("id").alias("track_id")).filter(is_present(F.col("track_id"))).distinct())
    playlists, tracks = (materialize(dense_position(names.select(c).distinct(), [c], n)) for c, n in (("playlist_id", "playlist"), ("track_id", "track")))
    held = materialize(names.join(playlists, names["playlist_id"].eqNullSafe(playlists["playlist_id"])).join(tracks, "track_id").select("playlist", "track"))
    shared = materialize(shared_members(held, "playlist", "track"))
    near = shared.select(F.col("a").alias("playlist"), F.col("b").alias("other"), "shared").unionByName(
        shared.select(F.col("b").alias("playlist"), F.col("a").alias("other"), "shared"))
    # Few small rows make very many scores, so they are dealt to all cores. Scores are summed within each task before they are shuffled.
    cores = items.sparkSession.sparkContext.defaultParallelism
    scores = near.repartition(cores, "other").join(held.select(F.col("playlist").alias("other"), "track"), "other").groupBy("playlist", "track").agg(
        F.sum("shared").alias("score"))
    new = scores.join(held, ["playlist", "track"], "left_anti")
    # Spark keeps only the first rows of each playlist in every task before it ranks them.
    best = Window.partitionBy("playlist").orderBy(F.desc("score"), "track")
    chosen = new.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= kept)
    return chosen.join(playlists, "playlist").join(tracks, "track").select("playlist_id", "position", "track_id", "score")


def playlist_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten tracks to add to each playlist."""
    return recommended(playlist_flat(spark, root))
