"""Raw-table loads and CSV exports."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from grantscope.sinks import csv as csv_sink
from grantscope.sinks.manifest import ConcurrentLoadError, Commit, commit, newest_commit, read_loads
from grantscope.sinks.tables import TAG_COLUMNS, EmptyLoadError, load_rows, read_stored
from grantscope.session import local_path
from grantscope.plans.runs import TAG_SCHEMA

RUN = dt.datetime(2026, 12, 7, 6, 5, tzinfo=dt.timezone.utc)


def _rows(spark, titles):
    data = [(f"p{i}", t, "Active", "F", None, dt.date(2024, 1, i + 1), None, "ML_AI", f"k{i}", "", "u", RUN)
            for i, t in enumerate(titles)]
    return spark.createDataFrame(data, TAG_SCHEMA)


def test_csv_round_trip_with_awkward_text(spark, scratch):
    titles = ['comma, here', 'a "quoted" word', "two\nlines", "", None, " lead trail ", "   "]
    rows = _rows(spark, titles)
    path = csv_sink.write_csv(rows, scratch, "funder_tags", RUN, [F.col("project_id")])
    assert os.path.basename(path) == "funder_tags_20261207_0605.csv"
    with open(local_path(path)) as fh:
        assert fh.readline().strip() == ",".join(TAG_COLUMNS)
    back = csv_sink.read_csv(spark, path, TAG_SCHEMA).orderBy("rank").collect()
    assert [r["rank"] for r in back] == [1, 2, 3, 4, 5, 6, 7]
    assert [r["title"] for r in back] == ['comma, here', 'a "quoted" word', "two\nlines", None, None, " lead trail ", "   "]
    assert back[0]["ingested_at"].replace(tzinfo=dt.timezone.utc) == RUN
    assert back[0]["start_date"] == dt.date(2024, 1, 1)


def test_append_then_overwrite(spark, scratch):
    table = f"{scratch}/tags"
    load_rows(_rows(spark, ["a", "b"]), table, TAG_COLUMNS, ["project_id"])
    load_rows(_rows(spark, ["c"]), table, TAG_COLUMNS, ["project_id"])
    stored = read_loads(spark, table)
    assert stored.count() == 3
    seqs = [r["row_seq"] for r in stored.orderBy("row_seq").collect()]
    assert len(set(seqs)) == 3
    last = stored.orderBy(F.col("row_seq").desc()).first()
    assert last["title"] == "c"
    load_rows(_rows(spark, ["d"]), table, TAG_COLUMNS, ["project_id"], overwrite=True)
    assert [r["title"] for r in read_stored(spark, table, TAG_COLUMNS).collect()] == ["d"]


def test_empty_run_is_refused_unless_allowed(spark, scratch):
    table = f"{scratch}/tags"
    load_rows(_rows(spark, ["a"]), table, TAG_COLUMNS, ["project_id"])
    empty = _rows(spark, []).limit(0)
    with pytest.raises(EmptyLoadError):
        load_rows(empty, table, TAG_COLUMNS)
    load_rows(empty, table, TAG_COLUMNS, overwrite=True, allow_empty=True)
    assert read_loads(spark, table).count() == 0


def test_failed_overwrite_leaves_the_old_rows(spark, scratch):
    table = f"{scratch}/tags"
    load_rows(_rows(spark, ["a", "b"]), table, TAG_COLUMNS)
    broken = _rows(spark, ["c"]).withColumn("title", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        load_rows(broken, table, TAG_COLUMNS, overwrite=True)
    assert sorted(r["title"] for r in read_stored(spark, table, TAG_COLUMNS).collect()) == ["a", "b"]


def test_plain_parquet_table_takes_further_loads(spark, scratch):
    table = f"{scratch}/tags"
    _rows(spark, ["a"]).select(F.lit(7).cast("long").alias("row_seq"), "*").write.parquet(table)
    load_rows(_rows(spark, ["b"]), table, TAG_COLUMNS)
    rows = read_loads(spark, table).orderBy("row_seq").collect()
    assert [r["title"] for r in rows] == ["a", "b"] and rows[1]["row_seq"] > rows[0]["row_seq"] == 7


def test_second_writer_is_stopped(spark, scratch):
    table = f"{scratch}/tags"
    load_rows(_rows(spark, ["a"]), table, TAG_COLUMNS)
    seen = newest_commit(spark, table)
    load_rows(_rows(spark, ["b"]), table, TAG_COLUMNS)
    with pytest.raises(ConcurrentLoadError):
        commit(spark, table, seen, Commit())
    assert read_loads(spark, table).count() == 2
