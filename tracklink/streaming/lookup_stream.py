"""Daily lookup success counts over track lookup responses read as a stream.

A streaming aggregation keyed by the calendar day of each row's own ``fetched_at``. No watermark drops
anything, so a row landing late still counts in its own day, and that day is emitted again with its
new totals; state holds one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklink.plans.lookups import with_track_info
from tracklink.session import ship_package, stream_folder
from tracklink.streaming.runner import batch_writer, latest_per_key, run_available, stream_table


def daily_counts(calls: DataFrame) -> DataFrame:
    parsed = with_track_info(calls)
    ok = F.col("status") == 200
    return parsed.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(ok).alias("successes"),
        F.count_if(ok & F.col("info").isNotNull()).alias("with_data"))


def track_lookup_daily_stream(spark: SparkSession, root: str) -> DataFrame:
    """Requests, successes and successes with data per day, maintained over a stream."""
    ship_package(spark)
    folder = stream_folder(spark, "lookup_stream")
    run_available(daily_counts(stream_table(spark, root, "track_calls")), batch_writer(f"{folder}/updates"),
                  f"{folder}/checkpoint")
    out = latest_per_key(spark.read.parquet(f"{folder}/updates"), ["day"])
    return out.select("day", F.col("requests").cast("bigint"), F.col("successes").cast("bigint"),
                      F.col("with_data").cast("bigint"))
