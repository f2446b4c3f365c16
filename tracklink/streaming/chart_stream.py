"""Chart cleaning run continuously over chart lines read as a stream.

The stream keeps one state row per normalized song (the winning raw line) in Spark's state store via
a streaming ``max_by`` aggregation; each micro-batch emits the songs it changed, and the output table
is the latest emitted row per song, typed like the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklink.plans.chart import latest_lines, normalized_lines, type_latest
from tracklink.session import ship_package, stream_folder
from tracklink.streaming.runner import batch_writer, latest_per_key, run_available, stream_table


def chart_latest_stream(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned chart maintained over a stream of chart lines."""
    ship_package(spark)
    folder = stream_folder(spark, "chart_stream")
    songs = latest_lines(normalized_lines(stream_table(spark, root, "chart_rows")))
    run_available(songs, batch_writer(f"{folder}/updates"), f"{folder}/checkpoint")
    updates = spark.read.parquet(f"{folder}/updates")
    return type_latest(latest_per_key(updates, ["title", "performer"]))
