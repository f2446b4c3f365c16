"""Declared schemas of the landed tables and a reader that applies them.

Every landed table is read with its declared schema, so a file with extra columns or a different
column order still yields the same DataFrame, and Parquet scans prune to the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw weekly chart export: every value as text, as the export holds it.
CHART_ROWS = ("line_no bigint, chart_week string, current_week string, title string, performer string, "
              "last_week string, peak_pos string, wks_on_chart string")

# Landed API responses: one row per request, JSON body as text.
TAG_PAGES = "seq bigint, harvest_id string, tag string, page int, status int, fetched_at timestamp_ntz, body string"
TOP_TAG_PAGES = "seq bigint, status int, fetched_at timestamp_ntz, body string"
PLAYLIST_PAGES = "seq bigint, playlist_id string, page int, status int, fetched_at timestamp_ntz, body string"
TRACK_CALLS = "seq bigint, mbid string, status int, fetched_at timestamp_ntz, body string"
RECORDING_CALLS = "seq bigint, request_key string, status int, fetched_at timestamp_ntz, body string"
SEARCH_CALLS = "seq bigint, artist string, track string, status int, fetched_at timestamp_ntz, body string"
FEATURE_CALLS = "seq bigint, level string, batch_key string, status int, fetched_at timestamp_ntz, body string"

SCHEMAS = {
    "chart_rows": CHART_ROWS,
    "tag_pages": TAG_PAGES,
    "top_tag_pages": TOP_TAG_PAGES,
    "playlist_pages": PLAYLIST_PAGES,
    "track_calls": TRACK_CALLS,
    "recording_calls": RECORDING_CALLS,
    "search_calls": SEARCH_CALLS,
    "feature_calls": FEATURE_CALLS,
}

RESPONSE_TABLES = ("tag_pages", "playlist_pages", "track_calls", "recording_calls", "search_calls",
                   "feature_calls")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
