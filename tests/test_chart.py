import datetime as dt

import pytest

from tracklink.plans import chart
from tests.oracle import assert_matches

ORACLES = [
    (chart.chart_latest_clean, chart.CHART_LATEST_CLEAN_SQL),
    (chart.chart_typed_rows, chart.CHART_TYPED_ROWS_SQL),
    (chart.chart_text_normalize, chart.CHART_TEXT_NORMALIZE_SQL),
    (chart.chart_quarantine, chart.CHART_QUARANTINE_SQL),
    (chart.chart_utf8_audit, chart.CHART_UTF8_AUDIT_SQL),
    (chart.chart_stage_counts, chart.CHART_STAGE_COUNTS_SQL),
    (chart.chart_distinct_performers, chart.CHART_DISTINCT_PERFORMERS_SQL),
    (chart.chart_sorted_snapshot, chart.CHART_SORTED_SNAPSHOT_SQL),
    (chart.performer_first_position, chart.PERFORMER_FIRST_POSITION_SQL),
    (chart.chart_column_profile, chart.CHART_COLUMN_PROFILE_SQL),
    (chart.chart_song_history, chart.CHART_SONG_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_chart_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_matches(job(spark, root), root, sql)


def test_first_rows_follow_canonical_order(spark, small):
    rows = chart.chart_first_rows(spark, small).collect()
    assert [r.position for r in rows] == list(range(len(rows)))
    keys = [(r.performer is None, r.performer or "", r.title is None, r.title or "") for r in rows]
    assert keys == sorted(keys)


def _golden_chart(spark):
    # Invented chart lines.
    rows = [
        (1, "2020-01-04", "10", " Glow ", "AMBER", "0", "10", "1"),
        (2, "2020-01-11", "7", "glow", "Amber", "10", "7", "2"),
        (3, "2020-01-04", "50", "River", "North", "0", "50", "1"),
        (4, "2020-02-01", "5", "Moon", "Owls", "6", "5", "9"),
        (5, "unknown", "x", "Moon", "Owls", "3.0", "4", None),
        (6, "2020-02-01", "5", "\tMoon ", "OWLS", "6", "5", "9"),
    ]
    from tracklink.sources.tables import CHART_ROWS
    return spark.createDataFrame(rows, CHART_ROWS)


def test_clean_chart_golden(spark):
    got = sorted(chart.clean_chart(_golden_chart(spark)).collect(), key=lambda r: r.title)
    assert [tuple(r) for r in got] == [
        (dt.date(2020, 1, 11), 7, "glow", "amber", 10, 7, 2),
        (None, None, "moon", "owls", 3, 4, None),
        (dt.date(2020, 1, 4), 50, "river", "north", None, 50, 1),
    ]


def test_clean_chart_ignores_repeated_lines_and_partitioning(spark):
    raw = _golden_chart(spark)
    once = sorted(map(tuple, chart.clean_chart(raw).collect()), key=repr)
    again = raw.unionByName(raw.withColumn("line_no", raw.line_no + 100)).repartition(7)
    assert sorted(map(tuple, chart.clean_chart(again).collect()), key=repr) == once


def test_column_ddl_rules(spark):
    from tracklink.operators.profile import infer_ddl
    df = spark.createDataFrame(
        [(1, 5, "a" * 99, "b" * 100, None, True), (2, None, "c", None, None, False)],
        "`row id` bigint, age bigint, city string, bio string, blank string, flag boolean")
    got = {r.column_name: (r.position, r.definition) for r in infer_ddl(df).collect()}
    assert got == {
        "row_id": (1, "row_id int not null"), "age": (2, "age numeric"),
        "city": (3, "city varchar(255) not null"), "bio": (4, "bio text"),
        "blank": (5, "blank text"), "flag": (6, "flag not null"),
    }
