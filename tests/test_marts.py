"""Staging choice, scores, tiers, alert windows, durations, flags and growth."""

from __future__ import annotations

import datetime as dt

import pytest

from grantscope.operators import marts as M
from grantscope.operators import staging as S

D = dt.date
T = lambda day, h=6: dt.datetime(2026, 1, day, h, tzinfo=dt.timezone.utc)
TAG_SCHEMA = (
    "row_seq long, project_id string, title string, status string, lead_funder string, grant_category string, "
    "start_date date, end_date date, category string, keyword string, found_in string, project_url string, "
    "ingested_at timestamp"
)
PROJECT_SCHEMA = (
    "row_seq long, project_id string, title string, status string, lead_funder string, grant_category string, "
    "department string, start_date date, end_date date, project_url string, ingested_at timestamp"
)
F1 = "Applied Innovation Fund"


def tag(seq, pid, kw, cat, status="Active", funder=F1, at=T(1), start=D(2025, 1, 1), found="abstractText"):
    return (seq, pid, "t", status, funder, "Grant", start, D(2027, 1, 1), cat, kw, found, "u", at)


def test_newest_row_per_keyword_and_max_mixes_versions(spark):
    rows = [tag(1, "p", "cuda", "HPC_Simulation", "Closed", at=T(1)), tag(2, "p", "aws", "Cloud_Infrastructure", "Closed", at=T(1)),
            tag(3, "p", "cuda", "HPC_Simulation", "Active", at=T(2))]
    loads = spark.createDataFrame(rows, TAG_SCHEMA)
    signal = M.project_signal(M.keyword_tags(S.latest_funder_tags(loads, F1)), "2026-01-10").first()
    assert signal["compute_score"] == 2 and signal["keyword_count"] == 2
    assert signal["status"] == "Closed"
    assert signal["categories_flagged"] == "Cloud_Infrastructure, HPC_Simulation"
    assert signal["priority"] == "Medium"


def test_filter_before_choice_and_ties_by_row_seq(spark):
    rows = [tag(1, "p", "cuda", "HPC_Simulation", "Old", at=T(1)), tag(2, "p", "cuda", "HPC_Simulation", "Other", funder="X", at=T(2)),
            tag(3, "q", "aws", "Cloud_Infrastructure", "first", at=T(3)), tag(4, "q", "aws", "Cloud_Infrastructure", "second", at=T(3))]
    latest = S.latest_funder_tags(spark.createDataFrame(rows, TAG_SCHEMA), F1).orderBy("project_id").collect()
    assert [(r["project_id"], r["status"]) for r in latest] == [("p", "Old"), ("q", "second")]


def test_latest_projects_skips_rows_without_funder(spark):
    rows = [(1, "p", "t", "Active", "F", "G", "d", D(2024, 1, 1), None, "u", T(1)),
            (2, "p", "t", "Closed", None, "G", "d", D(2024, 1, 1), None, "u", T(2)),
            (3, "q", "t", "Closed", None, "G", "d", None, None, "u", T(2))]
    got = S.latest_projects(spark.createDataFrame(rows, PROJECT_SCHEMA)).collect()
    assert [(r["project_id"], r["status"]) for r in got] == [("p", "Active")]


@pytest.mark.parametrize("offset,expected", [(-366, False), (-365, True), (90, True), (91, False), (None, False)])
def test_signal_alert_window(spark, offset, expected):
    as_of = D(2026, 6, 15)
    start = None if offset is None else as_of + dt.timedelta(days=offset)
    loads = spark.createDataFrame([tag(1, "p", "cuda", "HPC_Simulation", start=start)], TAG_SCHEMA)
    row = M.project_signal(M.keyword_tags(S.latest_funder_tags(loads, F1)), as_of).first()
    assert row["starting_soon"] is expected
    assert row["days_to_start"] == offset


def test_tiers(spark):
    df = spark.createDataFrame([(n,) for n in range(0, 6)], "s long")
    got = [r[0] for r in df.select(M.priority_tier(df["s"])).collect()]
    assert got == ["None", "Low", "Medium", "High", "Critical", "None"]


def _landscape(spark, start, end, as_of):
    rows = [(1, "p", "t", "Active", "F", "G", "d", start, end, "u", T(1))]
    return M.funding_landscape(spark.createDataFrame(rows, PROJECT_SCHEMA), as_of).first()


def test_duration_counts_month_boundaries(spark):
    assert _landscape(spark, D(2024, 1, 31), D(2024, 2, 1), D(2024, 6, 1))["duration_months"] == 1
    assert _landscape(spark, D(2024, 1, 1), D(2024, 12, 31), D(2024, 6, 1))["duration_months"] == 11
    assert _landscape(spark, D(2024, 5, 1), D(2024, 1, 1), D(2024, 6, 1))["duration_months"] == -4


def test_flags_on_the_day_and_without_dates(spark):
    row = _landscape(spark, D(2024, 6, 1), D(2024, 6, 1), D(2024, 6, 1))
    assert row["started_last_2_years"] and row["currently_active"] and row["starting_soon"]
    row = _landscape(spark, None, None, D(2024, 6, 1))
    assert row["started_last_2_years"] is False and row["currently_active"] is False and row["starting_soon"] is False


def test_growth_uses_previous_rows_not_quarters(spark):
    counts = [(D(2020, 1, 1), 4), (D(2020, 4, 1), 4), (D(2020, 7, 1), 5), (D(2021, 1, 1), 8), (D(2021, 4, 1), 3), (D(2021, 7, 1), 10)]
    rows = []
    seq = 0
    for quarter, n in counts:
        for i in range(n):
            seq += 1
            rows.append(tag(seq, f"{quarter}-{i}", "cuda", "HPC_Simulation", start=quarter))
    tags = M.keyword_tags(S.latest_all_tags(spark.createDataFrame(rows, TAG_SCHEMA)))
    got = M.growth_trends(tags).orderBy("quarter").collect()
    assert [r["trailing_baseline"] for r in got][:2] == [None, 4.0]
    assert [r["baseline_quarters_available"] for r in got] == [0, 1, 2, 3, 4, 4]
    assert [r["growth_rate_pct"] for r in got] == [None, None, 25.0, 84.6, -42.9, 100.0]
    assert [r["is_accelerating"] for r in got] == [False, False, False, True, False, True]
