"""Incremental chart cleaning: chart lines arrive in batches and are merged into a song table.

The song table keeps, per normalized song, the raw line that currently wins (its week text and line
number are all a later line needs to be compared with), so a merge is one ``max_by`` aggregate over
the stored songs and the new batch. ``max_by`` over a total order is idempotent: merging a batch
again after a failed run leaves the table unchanged.

Songs lie in buckets by the hash of their key. A merge reads and rewrites only the buckets that the batch has songs
in, and publishes them together, so a small batch costs little however long the table is, and a failed one changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklink.plans.chart import latest_lines, normalized_lines, raw_chart, type_latest
from tracklink.session import fresh_folder, materialize
from tracklink.sources.published import new_version, publish, published
from tracklink.sources.tables import CHART_ROWS

BATCHES = 4
#: Buckets of a new song table; an existing table keeps its own number.
BUCKETS = 32


def merge_into(folder: str, batch_raw: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """Merge raw chart lines into the song table at ``folder``; returns the buckets rewritten."""
    spark = batch_raw.sparkSession
    stored = published(spark, folder)
    if stored:
        buckets = int(next(iter(stored)).partition("/")[2])
    bucket = F.pmod(F.xxhash64("title", "performer"), F.lit(buckets)).cast("int")
    incoming = materialize(latest_lines(normalized_lines(batch_raw)))
    touched = sorted(r[0] for r in incoming.select(bucket).distinct().collect())
    if not touched:
        return touched
    names = {b: f"{b}/{buckets}" for b in touched}
    merged = incoming
    if old := [stored[n] for n in names.values() if n in stored]:
        merged = latest_lines(spark.read.schema(incoming.schema).parquet(*old).unionByName(incoming))
    version = new_version(folder)
    # Rows of a bucket meet in one task, which writes one file.
    merged.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(version)
    own = version.rpartition("/")[2]
    kept = {n: path[len(folder) + 1:] for n, path in stored.items()}
    publish(spark, folder, kept | {n: f"{own}/bucket={b}" for b, n in names.items()})
    return touched


def songs(spark: SparkSession, folder: str) -> DataFrame:
    """The song table at ``folder``: the winning raw line of each song."""
    schema = latest_lines(normalized_lines(spark.createDataFrame([], CHART_ROWS))).schema
    parts = published(spark, folder)
    return spark.read.schema(schema).parquet(*parts.values()) if parts else spark.createDataFrame([], schema)


def line_batches(raw: DataFrame, batches: int = BATCHES) -> list[DataFrame]:
    """Split lines into ``batches`` ranges of ascending line_no (boundaries from approximate quantiles)."""
    cuts = raw.approxQuantile("line_no", [i / batches for i in range(1, batches)], 0.001)
    bounds = [None, *sorted(set(cuts)), None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("line_no") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("line_no") <= F.lit(hi))
        out.append(raw.filter(cond))
    return out


def chart_latest_upsert(spark: SparkSession, root: str, batches: int = BATCHES) -> DataFrame:
    """The cleaned chart maintained by merging chart lines batch by batch."""
    folder = fresh_folder(spark, "chart_songs")
    for batch in line_batches(raw_chart(spark, root), batches):
        merge_into(folder, batch)
    return type_latest(songs(spark, folder))
