"""Comparisons of dates, loads and branches."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import SQL_DIR, duckdb_rows, normalised
from grantscope.operators.changes import active_timeline, branch_differences, tag_drift
from grantscope.plans import changes, marts, records, streams
from grantscope.sinks.manifest import read_loads

SIDE = "project_id string, title string, status string, grant_category string, start_date date, end_date date"
TAGS = "project_id string, keyword string, category string, lead_funder string, row_seq long, ingested_at timestamp"


@pytest.mark.parametrize("as_of", ["2026-11-30", "2026-10-13", "2026-07-06"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_signal_changes_on_a_date(spark, data_dir, scale, as_of):
    root = f"{data_dir}/{scale}"
    sql = (SQL_DIR / "signal_changes.sql").read_text().replace("current_date", f"DATE '{as_of}'")
    found = changes.signal_changes(spark, root, as_of=as_of)
    assert normalised([tuple(r) for r in found.collect()]) == normalised(duckdb_rows(root, sql)[1])
    assert changes.signal_changes(spark, root, as_of=as_of, previous_as_of=as_of).isEmpty()


def test_long_projects_fill_every_month(spark):
    day = dt.date
    signal = spark.createDataFrame(
        [("a", day(1990, 1, 31), day(2040, 2, 1)), ("b", day(2000, 5, 1), day(2000, 5, 2)), ("c", day(2000, 5, 1), day(1999, 1, 1)), ("d", None, day(2001, 1, 1))],
        "project_id string, start_date date, end_date date",
    )
    tags = spark.createDataFrame([(p, "X") for p in "aabcd"], "project_id string, category string")
    rows = {r["month"]: tuple(r)[2:] for r in active_timeline(signal, tags).collect()}
    assert len(rows) == 602
    assert rows[day(1990, 1, 1)] == (1, 1, 0) and rows[day(2000, 5, 1)] == (2, 1, 1) and rows[day(2040, 2, 1)] == (1, 0, 1)
    assert rows[day(2000, 6, 1)] == (1, 0, 0)


def test_tags_that_vanish_and_return(spark):
    def at(d):
        return dt.datetime(2026, 1, d, 6, tzinfo=dt.timezone.utc)

    rows = [("p", "k", "C", "F", 1, at(1)), ("p", "k", "D", "G", 4, at(3)), ("p", "k", "C", None, 3, at(3)), ("q", "k", "C", "F", 2, at(2))]
    projects = spark.createDataFrame([("p", at(1)), ("p", at(2))], "project_id string, ingested_at timestamp")
    found = {tuple(r) for r in tag_drift(spark.createDataFrame(rows, TAGS), projects).collect()}
    second, third = dt.date(2026, 1, 2), dt.date(2026, 1, 3)
    assert found == {
        (second, "F", "p", "k", "C", "disappeared", True),
        (second, "F", "q", "k", "C", "appeared", False),
        (third, "G", "p", "k", "D", "appeared", False),
        (third, "F", "q", "k", "C", "disappeared", False),
    }


def test_every_kind_of_disagreement(spark):
    start = dt.date(2025, 1, 1)
    base = ("T", "Active", None, start, None)
    landed = [("same", *base), ("gone", *base), ("both", *base), ("null", *base)]
    streamed = [("same", *base), ("new", *base), ("both", "t", "Active", "G", start, start), ("null", "T", None, None, start, None)]
    found = branch_differences(spark.createDataFrame(landed, SIDE), spark.createDataFrame(streamed, SIDE)).collect()
    assert {r["project_id"]: (r["issue"], r["differing_columns"]) for r in found} == {
        "gone": ("not streamed", []),
        "new": ("not landed", []),
        "both": ("differs", ["title", "grant_category", "end_date"]),
        "null": ("differs", ["status"]),
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_check_matches_a_plain_comparison(spark, data_dir, scale):
    root, funder = f"{data_dir}/{scale}", "Applied Innovation Fund"
    landed_at = {r["file_path"]: r["landed_at"] for r in spark.read.parquet(f"{root}/grant_pages.parquet").collect()}
    places = records.validate_projects(spark, root).select("file_path", "position", "project_id", "title", "status", "lead_funder", "grant_category")
    dates = {(r["file_path"], r["position"]): (r["start_date"], r["end_date"]) for r in records.fund_dates(spark, root).collect()}
    titles = {(r["file_path"], r["position"]): r["title"] for r in records.decode_entities(spark, root).collect()}
    pages = {}
    for r in sorted(places.collect(), key=lambda r: (landed_at[r["file_path"]], r["file_path"], r["position"])):
        at = (r["file_path"], r["position"])
        pages[r["project_id"]] = (r["lead_funder"], titles[at], r["status"], r["grant_category"], *dates[at])
    columns = ["title", "status", "grant_category", "start_date", "end_date"]
    stream = {r["project_id"]: (r["lead_funder"], *[r[c] for c in columns]) for r in streams.stream_project_state(spark, root).collect()}
    pages, stream = ({p: v[1:] for p, v in side.items() if v[0] == funder} for side in (pages, stream))
    expected = {p: ("not streamed", []) for p in pages.keys() - stream} | {p: ("not landed", []) for p in stream.keys() - pages}
    for p in pages.keys() & stream:
        differing = [c for c, a, b in zip(columns, pages[p], stream[p], strict=True) if a != b]
        if differing:
            expected[p] = ("differs", differing)
    found = changes.stream_batch_check(spark, root).collect()
    assert {r["project_id"]: (r["issue"], r["differing_columns"]) for r in found} == expected


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_retagging_equals_plain_python(spark, data_dir, scratch, scale):
    root = f"{data_dir}/{scale}"
    got = changes.retag_projects(spark, root, target=f"{scratch}/tags")
    taxonomy = {r["keyword"]: r["category"] for r in records.taxonomy_load(spark, root).collect()}
    landed = {r["file_path"]: r["landed_at"] for r in spark.read.parquet(f"{root}/grant_pages.parquet").collect()}
    newest = {}
    for r in records.validate_projects(spark, root).select("file_path", "position", "project_id").collect():
        place = (landed[r["file_path"]], r["file_path"], r["position"])
        newest[r["project_id"]] = max(place, newest.get(r["project_id"], place))
    right = {
        (r["project_id"], r["keyword"]): r["category"]
        for r in records.tag_projects(spark, root).collect()
        if newest[r["project_id"]][1:] == (r["file_path"], r["position"])
    }
    stored = {(r["project_id"], r["keyword"]): r["category"] for r in marts.latest_all_tags(spark, root).collect()}
    right |= {(p, k): taxonomy[k] for p, k in stored if p not in newest and k in taxonomy}
    expected = {(*key, stored.get(key), right.get(key)) for key in stored.keys() | right.keys() if stored.get(key) != right.get(key)}
    rows = [tuple(r) for r in got.select("project_id", "keyword", "old_category", "new_category").collect()]
    assert len(rows) == len(expected) > 0 and set(rows) == expected
    table = {(r["project_id"], r["keyword"]): r["category"] for r in read_loads(spark, f"{scratch}/tags").collect()}
    assert table == right
