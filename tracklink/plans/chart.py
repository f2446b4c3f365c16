"""Chart cleaning: raw weekly chart lines to one typed row per song, and the chart reports.

A song is one (title, performer) after stripping Unicode white space and lower-casing. The line kept
for a song is its first by ``chart_week`` descending as text (so 'unknown' beats any date), NULLs last,
then ``line_no``. The choice is a ``max_by`` aggregate keyed by the song, which runs partially on every
executor before the single shuffle, so a performer with many lines never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklink.functions.parse import parse_date, whole_number, zero_to_null
from tracklink.functions.text import blank_to_null, has_invalid_text, normalize
from tracklink.operators.ordering import dense_position, first_position
from tracklink.operators.profile import column_profile, infer_ddl
from tracklink.operators.stats import stage_counts
from tracklink.plans import sql_text as Q
from tracklink.sources.tables import read_table

COUNT_COLUMNS = ("current_week", "last_week", "peak_pos", "wks_on_chart")
CLEAN_SCHEMA = ("most_recent_chart_wk date, current_week bigint, title string, performer string, "
                "last_week bigint, peak_pos bigint, wks_on_chart bigint")
CLEAN_COLUMNS = ("most_recent_chart_wk", "current_week", "title", "performer", "last_week", "peak_pos",
                 "wks_on_chart")


def raw_chart(spark: SparkSession, root: str) -> DataFrame:
    """Raw chart lines with the declared all-text schema."""
    return read_table(spark, root, "chart_rows")


def normalized_lines(raw: DataFrame) -> DataFrame:
    """Every line with title and performer normalized; the other columns keep their raw text."""
    return raw.withColumns({"title": normalize(F.col("title")), "performer": normalize(F.col("performer"))})


def _count(col: str) -> Column:
    return zero_to_null(whole_number(blank_to_null(F.col(col))))


def latest_lines(lines: DataFrame) -> DataFrame:
    """One raw line per normalized song: the latest by week text, NULL weeks last, then line_no."""
    order = F.struct(F.col("chart_week").isNotNull(), F.coalesce(F.col("chart_week"), F.lit("")),
                     -F.col("line_no"))
    kept = F.struct("line_no", "chart_week", *COUNT_COLUMNS)
    return (lines.groupBy("title", "performer").agg(F.max_by(kept, order).alias("l"))
            .select("title", "performer", "l.*"))


def type_latest(latest: DataFrame) -> DataFrame:
    """Typed, cleaned song rows: dates parsed, '' as NULL, whole counts with 0 as NULL."""
    return latest.select(
        parse_date(blank_to_null(F.col("chart_week"))).alias("most_recent_chart_wk"),
        _count("current_week").alias("current_week"),
        blank_to_null(F.col("title")).alias("title"),
        blank_to_null(F.col("performer")).alias("performer"),
        _count("last_week").alias("last_week"),
        _count("peak_pos").alias("peak_pos"),
        _count("wks_on_chart").alias("wks_on_chart"))


def clean_chart(raw: DataFrame) -> DataFrame:
    """Whole chart cleaning on raw lines: normalize, keep each song's latest line, type it."""
    return type_latest(latest_lines(normalized_lines(raw)))


def chart_latest_clean(spark: SparkSession, root: str) -> DataFrame:
    """Each song's most recent chart line, typed and cleaned."""
    return clean_chart(raw_chart(spark, root))


def chart_typed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every chart line parsed to types, without deduplication."""
    lines = normalized_lines(raw_chart(spark, root))
    return lines.select(
        "line_no",
        parse_date(blank_to_null(F.col("chart_week"))).alias("chart_week"),
        _count("current_week").alias("current_week"),
        blank_to_null(F.col("title")).alias("title"),
        blank_to_null(F.col("performer")).alias("performer"),
        _count("last_week").alias("last_week"),
        _count("peak_pos").alias("peak_pos"),
        _count("wks_on_chart").alias("wks_on_chart"))


def performer_chart_records(spark: SparkSession, root: str) -> DataFrame:
    """Career record of every performer: songs, weeks charted, best position, weeks at number one, first and last week.

    Lines of one song and week are merged first, so lines sent again count once and the second step, over
    songs and weeks, needs no distinct weeks per performer.
    """
    known = chart_typed_rows(spark, root).dropna(subset=["performer", "title", "chart_week"])
    weeks = known.groupBy("performer", "title", "chart_week").agg(
        F.min("current_week").alias("best"), F.max(F.coalesce(F.col("current_week") == 1, F.lit(False))).alias("first"))
    songs = weeks.groupBy("performer", "title").agg(
        F.count(F.lit(1)).alias("weeks"), F.min("best").alias("best"), F.count_if("first").alias("firsts"),
        F.min("chart_week").alias("from"), F.max("chart_week").alias("to"))
    return songs.groupBy("performer").agg(
        F.count(F.lit(1)).alias("songs"), F.sum("weeks").alias("chart_weeks"), F.min("best").alias("best_position"),
        F.sum("firsts").alias("weeks_at_one"), F.min("from").alias("first_week"), F.max("to").alias("last_week"))


def chart_text_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Normalized title and performer of every chart line."""
    return normalized_lines(raw_chart(spark, root)).select("line_no", "title", "performer")


def quarantine(raw: DataFrame) -> DataFrame:
    """(line, column, raw value) for every non-blank value that fails its declared type."""
    checks = [F.struct(F.lit("chart_week").alias("column_name"), F.col("chart_week").alias("value"),
                       parse_date(F.col("chart_week")).isNull().alias("bad"))]
    for c in COUNT_COLUMNS:
        checks.append(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                               whole_number(F.col(c)).isNull().alias("bad")))
    return (raw.select("line_no", F.inline(F.array(*checks)))
            .filter(F.col("value").isNotNull() & (F.col("value") != "") & F.col("bad"))
            .select("line_no", "column_name", "value"))


def chart_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Each raw chart value that cannot be parsed to its declared type."""
    return quarantine(raw_chart(spark, root))


def utf8_audit(raw: DataFrame, cols=("title", "performer")) -> DataFrame:
    """(line, column, raw value) for text holding a replaced bad byte or invalid UTF-8; removes nothing."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]
    return (raw.select("line_no", F.inline(F.array(*entries)))
            .filter(F.col("value").isNotNull() & has_invalid_text(F.col("value"))))


def chart_utf8_audit(spark: SparkSession, root: str) -> DataFrame:
    """Chart title and performer values holding invalid characters."""
    return utf8_audit(raw_chart(spark, root))


def chart_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Column profile of the raw chart."""
    return column_profile(raw_chart(spark, root))


def chart_column_ddl(spark: SparkSession, root: str) -> DataFrame:
    """SQL column definitions for the cleaned chart."""
    return infer_ddl(chart_latest_clean(spark, root))


def chart_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the chart before and after keeping one line per song."""
    raw = raw_chart(spark, root)
    return stage_counts([("input", raw), ("deduplicated", clean_chart(raw))])


def canonical_order() -> list[Column]:
    """Order of the cleaned chart: performer, then title, by code point, NULLs last."""
    return [F.col("performer").asc_nulls_last(), F.col("title").asc_nulls_last()]


def _clean_tiebreak() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in ("most_recent_chart_wk", "current_week", "last_week",
                                                "peak_pos", "wks_on_chart")]


def positioned_clean(clean: DataFrame) -> DataFrame:
    """Cleaned chart with its 0-based position in canonical order."""
    return dense_position(clean, canonical_order() + _clean_tiebreak())


def performer_first_position(spark: SparkSession, root: str) -> DataFrame:
    """First 0-based position and song count of each performer in the ordered cleaned chart."""
    return first_position(positioned_clean(chart_latest_clean(spark, root)), "performer")


def chart_distinct_performers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw performer spellings with their first line and line count."""
    raw = raw_chart(spark, root)
    return raw.groupBy("performer").agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("lines"))


def chart_first_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Preview: the first ``n`` songs of the cleaned chart in canonical order, positions from 0."""
    order = canonical_order() + _clean_tiebreak()
    head = chart_latest_clean(spark, root).orderBy(*order).limit(n)
    # At most n rows: a single-partition window over them is bounded.
    pos = (F.row_number().over(Window.orderBy(*order)) - 1).cast("bigint")
    return head.select(pos.alias("position"), *CLEAN_COLUMNS)


def sorted_snapshot(raw: DataFrame) -> DataFrame:
    """All normalized lines in canonical order with a dense 0-based position."""
    order = [F.col("performer").asc_nulls_last(), F.col("title").asc_nulls_last(),
             F.col("chart_week").desc_nulls_last(), F.col("line_no").asc()]
    lines = normalized_lines(raw)
    return dense_position(lines, order).select(
        "position", "line_no", "chart_week", "current_week", "title", "performer", "last_week", "peak_pos",
        "wks_on_chart")


def chart_sorted_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """All chart lines, normalized, in canonical order with their 0-based position."""
    return sorted_snapshot(raw_chart(spark, root))


HISTORY_COLUMNS = ("title", "performer", "entry", "line_no", "chart_week", "current_week", "previous_position",
                   "position_change")


def song_history(raw: DataFrame) -> DataFrame:
    """Every line of each song in week order (dated weeks first, then ``line_no``), numbered from 1,
    with the song's position on its previous line and the change (positive when the song climbed).

    A song is the normalized (title, performer), '' and NULL apart, as in the cleaning. No window is
    partitioned by song: lines get a global dense position in (performer, title, week, line_no) order,
    which is range-partitioned, so a song holding a large share of all lines is spread over many tasks.
    A line's predecessor is the line one position earlier when it belongs to the same song (a join on
    the unique position), and its number within the song comes from the song's first position (a
    partial aggregate joined back; adaptive execution splits a hot song's rows in that join).
    """
    lines = normalized_lines(raw).select(
        "line_no", "title", "performer", parse_date(blank_to_null(F.col("chart_week"))).alias("chart_week"),
        _count("current_week").alias("current_week"))
    order = [F.col("performer").asc_nulls_last(), F.col("title").asc_nulls_last(),
             F.col("chart_week").asc_nulls_last(), F.col("line_no").asc()]
    ranked = dense_position(lines, order, "__pos")
    firsts = ranked.groupBy("title", "performer").agg(F.min("__pos").alias("__first")).select(
        F.col("title").alias("__ft"), F.col("performer").alias("__fp"), "__first")
    same_song = F.col("title").eqNullSafe(F.col("__ft")) & F.col("performer").eqNullSafe(F.col("__fp"))
    numbered = ranked.join(firsts, same_song).withColumn("entry", F.col("__pos") - F.col("__first") + 1)
    prev = ranked.select((F.col("__pos") + 1).alias("__pos"), F.col("title").alias("__pt"),
                         F.col("performer").alias("__pp"), F.col("current_week").alias("__pw"))
    joined = numbered.join(prev, "__pos", "left")
    same = F.col("__pt").eqNullSafe(F.col("title")) & F.col("__pp").eqNullSafe(F.col("performer"))
    previous = F.when(same, F.col("__pw"))
    return joined.select("title", "performer", F.col("entry").cast("bigint"), "line_no", "chart_week",
                         "current_week", previous.alias("previous_position"),
                         (previous - F.col("current_week")).alias("position_change"))


def chart_song_history(spark: SparkSession, root: str) -> DataFrame:
    """Each song's chart lines in week order with the week-over-week position change."""
    return song_history(raw_chart(spark, root))


# Reference SQL (DuckDB, tables as views under their names).

_NORM_LINES = f"""SELECT line_no, chart_week, current_week, {Q.norm('title')} AS title,
       {Q.norm('performer')} AS performer, last_week, peak_pos, wks_on_chart FROM chart_rows"""


def _count_sql(c: str) -> str:
    return f"NULLIF({Q.whole(f'NULLIF({c}, {chr(39)}{chr(39)})')}, 0)"


CHART_LATEST_CLEAN_SQL = f"""
WITH n AS ({_NORM_LINES}),
r AS (SELECT *, row_number() OVER (PARTITION BY title, performer
                                   ORDER BY chart_week DESC NULLS LAST, line_no) AS rn FROM n)
SELECT {Q.ymd("NULLIF(chart_week, '')")} AS most_recent_chart_wk,
       {_count_sql('current_week')} AS current_week,
       NULLIF(title, '') AS title, NULLIF(performer, '') AS performer,
       {_count_sql('last_week')} AS last_week, {_count_sql('peak_pos')} AS peak_pos,
       {_count_sql('wks_on_chart')} AS wks_on_chart
FROM r WHERE rn = 1
"""

CHART_TYPED_ROWS_SQL = f"""
WITH n AS ({_NORM_LINES})
SELECT line_no, {Q.ymd("NULLIF(chart_week, '')")} AS chart_week, {_count_sql('current_week')} AS current_week,
       NULLIF(title, '') AS title, NULLIF(performer, '') AS performer,
       {_count_sql('last_week')} AS last_week, {_count_sql('peak_pos')} AS peak_pos,
       {_count_sql('wks_on_chart')} AS wks_on_chart
FROM n
"""

CHART_TEXT_NORMALIZE_SQL = f"SELECT line_no, title, performer FROM ({_NORM_LINES})"

CHART_QUARANTINE_SQL = f"""
WITH u AS (
  SELECT line_no, 'chart_week' AS column_name, chart_week AS value, {Q.ymd('chart_week')} IS NULL AS bad FROM chart_rows
  UNION ALL SELECT line_no, 'current_week', current_week, {Q.whole('current_week')} IS NULL FROM chart_rows
  UNION ALL SELECT line_no, 'last_week', last_week, {Q.whole('last_week')} IS NULL FROM chart_rows
  UNION ALL SELECT line_no, 'peak_pos', peak_pos, {Q.whole('peak_pos')} IS NULL FROM chart_rows
  UNION ALL SELECT line_no, 'wks_on_chart', wks_on_chart, {Q.whole('wks_on_chart')} IS NULL FROM chart_rows)
SELECT line_no, column_name, value FROM u WHERE value IS NOT NULL AND value <> '' AND bad
"""

CHART_UTF8_AUDIT_SQL = """
SELECT line_no, column_name, value FROM (
  SELECT line_no, 'title' AS column_name, title AS value FROM chart_rows
  UNION ALL SELECT line_no, 'performer', performer FROM chart_rows)
WHERE value IS NOT NULL AND contains(value, chr(65533))
"""

CHART_STAGE_COUNTS_SQL = f"""
WITH c AS (SELECT (SELECT count(*) FROM chart_rows) AS a, (SELECT count(*) FROM ({CHART_LATEST_CLEAN_SQL})) AS b)
SELECT 1 AS stage_no, 'input' AS stage, a AS rows, CAST(NULL AS BIGINT) AS removed FROM c
UNION ALL SELECT 2, 'deduplicated', b, a - b FROM c
"""

CHART_DISTINCT_PERFORMERS_SQL = """
SELECT performer, min(line_no) AS first_line, count(*) AS lines FROM chart_rows GROUP BY performer
"""

CHART_SORTED_SNAPSHOT_SQL = f"""
SELECT row_number() OVER (ORDER BY performer ASC NULLS LAST, title ASC NULLS LAST,
                          chart_week DESC NULLS LAST, line_no) - 1 AS position,
       line_no, chart_week, current_week, title, performer, last_week, peak_pos, wks_on_chart
FROM ({_NORM_LINES})
"""

PERFORMER_FIRST_POSITION_SQL = f"""
WITH c AS ({CHART_LATEST_CLEAN_SQL}),
p AS (SELECT performer, row_number() OVER (ORDER BY performer ASC NULLS LAST, title ASC NULLS LAST) - 1 AS pos FROM c)
SELECT performer, min(pos) AS first_pos, count(*) AS songs FROM p GROUP BY performer
"""

CHART_FIRST_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY performer ASC NULLS LAST, title ASC NULLS LAST) - 1 AS position, *
FROM ({CHART_LATEST_CLEAN_SQL}) ORDER BY performer ASC NULLS LAST, title ASC NULLS LAST LIMIT 10
"""

CHART_COLUMN_PROFILE_SQL = """
WITH s AS (SELECT count(*) AS n,
  count(line_no) AS c0, count(chart_week) AS c1, count(current_week) AS c2, count(title) AS c3,
  count(performer) AS c4, count(last_week) AS c5, count(peak_pos) AS c6, count(wks_on_chart) AS c7,
  max(length(chart_week)) AS m1, max(length(current_week)) AS m2, max(length(title)) AS m3,
  max(length(performer)) AS m4, max(length(last_week)) AS m5, max(length(peak_pos)) AS m6,
  max(length(wks_on_chart)) AS m7 FROM chart_rows)
SELECT 'line_no' AS column_name, 1 AS position, c0 AS non_null, 'bigint' AS data_type, CAST(NULL AS BIGINT) AS max_length, n AS row_count FROM s
UNION ALL SELECT 'chart_week', 2, c1, 'string', m1, n FROM s
UNION ALL SELECT 'current_week', 3, c2, 'string', m2, n FROM s
UNION ALL SELECT 'title', 4, c3, 'string', m3, n FROM s
UNION ALL SELECT 'performer', 5, c4, 'string', m4, n FROM s
UNION ALL SELECT 'last_week', 6, c5, 'string', m5, n FROM s
UNION ALL SELECT 'peak_pos', 7, c6, 'string', m6, n FROM s
UNION ALL SELECT 'wks_on_chart', 8, c7, 'string', m7, n FROM s
"""

CHART_SONG_HISTORY_SQL = f"""
WITH n AS ({_NORM_LINES}),
t AS (SELECT line_no, title, performer, {Q.ymd("NULLIF(chart_week, '')")} AS chart_week,
             {_count_sql('current_week')} AS current_week FROM n)
SELECT title, performer, row_number() OVER w AS entry, line_no, chart_week, current_week,
       lag(current_week) OVER w AS previous_position, lag(current_week) OVER w - current_week AS position_change
FROM t
WINDOW w AS (PARTITION BY title, performer ORDER BY chart_week ASC NULLS LAST, line_no)
"""
