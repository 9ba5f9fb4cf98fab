"""The ingest jobs against a plain-Python statement of the same rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import bruteforce
from grantscope.operators import records as R
from grantscope.plans import ingest, records, runs
from grantscope.sinks.manifest import read_loads
from grantscope.sinks.tables import PROJECT_COLUMNS, TAG_COLUMNS
from pages import TEST_TAXONOMY, page_body, pages_df, record, taxonomy_df

STAMP = dt.datetime(2026, 12, 20, 6, 0, tzinfo=dt.timezone.utc)
PREFIX = "https://grants.example.org/project/"


def _expected(spark, root, funder, cache="full", max_pages=None):
    pages = spark.read.parquet(f"{root}/grant_pages.parquet").where(F.col("cache") == cache)
    if max_pages:
        pages = pages.where(F.col("page_num") <= max_pages)
    bodies = [(r["cache"], r["page_num"], r["body"]) for r in pages.collect()]
    tax_rows = records.taxonomy_load(spark, root).collect()
    taxonomy = [(r["keyword"], r["category"]) for r in tax_rows]
    return sorted(bruteforce.tag_rows(bodies, taxonomy, funder, PREFIX), key=str)


def _got(df):
    cols = TAG_COLUMNS[:-1]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_funder_tag_rows_match_plain_python(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    got = ingest.funder_tag_rows(spark, root, ingested_at=STAMP)
    assert _got(got) == _expected(spark, root, "Applied Innovation Fund")


def test_all_funder_tags_match_plain_python(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = ingest.ingest_all_projects(spark, root, ingested_at=STAMP, return_tags=True)
    assert _got(got) == _expected(spark, root, None)


def test_one_parse_gives_rows_rejects_and_counts(spark, scratch):
    good = [record(id="a"), record(id="b", leadFunder="Another Fund"), record(id="c", abstractText=None, techAbstractText=None, potentialImpact=None)]
    pages = pages_df(spark, [page_body([*good, record(id=7), 5]), "{cut", page_body([])])
    landing = ingest.read_landing(pages, taxonomy_df(spark, TEST_TAXONOMY)).checkpoint()
    assert ingest.quarantine(landing, scratch) == {"records": 5, "skipped": 2, "pages": 1}
    assert [r["page_num"] for r in spark.read.parquet(f"{scratch}/rejected_pages").collect()] == [2]
    bad = spark.read.parquet(f"{scratch}/rejected_records").orderBy("position").collect()
    assert [(r["position"], r["reason"]) for r in bad] == [(3, "id is not a string"), (4, "record is not a JSON object")]
    assert bad[1]["record"] == "5"
    assert sorted(r[0] for r in landing.where("wanted").select("project_id").collect()) == ["a", "b", "c"]
    tagged = {f: {r["project_id"] for r in ingest.landing_tags(landing, STAMP, funder=f).collect()} for f in (None, "Another Fund")}
    assert tagged == {None: {"a", "b"}, "Another Fund": {"b"}}
    one = ingest.read_landing(pages, taxonomy_df(spark, TEST_TAXONOMY), "Another Fund")
    assert _got(ingest.landing_tags(one, STAMP)) == _got(ingest.landing_tags(landing, STAMP, funder="Another Fund"))


def test_all_projects_are_loaded_exported_and_equal_their_records(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    got = ingest.ingest_all_projects(spark, root, ingested_at=STAMP, project_target=f"{scratch}/p", export_dir=f"{scratch}/x")
    rows = sorted(map(str, got.collect()))
    assert rows == sorted(map(str, records.project_rows(spark, root, STAMP).select(*PROJECT_COLUMNS).collect()))
    assert rows == sorted(map(str, read_loads(spark, f"{scratch}/p").select(*PROJECT_COLUMNS).collect()))
    export = spark.read.option("header", True).option("escape", '"').csv(f"{scratch}/x/all_projects_20261220_0600.csv")
    assert export.columns == PROJECT_COLUMNS and export.count() == len(rows)


def test_recent_ingest_matches_its_pages(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    expected = ingest.funder_tag_rows(spark, root, ingest.recent_pages(spark, root), ingested_at=STAMP)
    assert _got(ingest.recent_ingest(spark, root, ingested_at=STAMP)) == _got(expected)


def test_rejects_go_to_quarantine(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    for query, columns in ((records.rejected_pages, ["file_path", "reason"]), (records.rejected_records, R.REJECTED_COLUMNS)):
        rows = query(spark, root, quarantine=scratch).select(*columns)
        kept = spark.read.parquet(f"{scratch}/{query.__name__}").select(*columns)
        assert sorted(map(str, rows.collect())) == sorted(map(str, kept.collect())) != []


def test_page_limit_counts_pages(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = ingest.page_limit(spark, root, max_pages=5, ingested_at=STAMP)
    assert _got(got) == _expected(spark, root, "Applied Innovation Fund", max_pages=5)


def test_ingest_stamps_one_run_time_and_loads(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    rows = ingest.ingest_funder_tags(spark, root, ingested_at=STAMP, target=f"{scratch}/t", export_dir=f"{scratch}/x")
    assert rows.select("ingested_at").distinct().count() == 1
    stored = read_loads(spark, f"{scratch}/t")
    assert stored.count() == rows.count()
    assert stored.select("row_seq").distinct().count() == stored.count()


def test_run_summary_total_row(spark, data_dir):
    rows = runs.tag_run_summary(spark, f"{data_dir}/sf0.001", ingested_at=STAMP).collect()
    total = [r for r in rows if r["category"] is None][0]
    per = [r for r in rows if r["category"] is not None]
    assert total["tag_rows"] == sum(r["tag_rows"] for r in per)


def test_counters_add_up(spark, data_dir):
    rows = runs.ingest_counters(spark, f"{data_dir}/sf0.01").orderBy("page_num", "file_path").collect()
    run = 0
    for r in rows:
        assert r["records"] == r["valid"] + r["skipped"]
        run += r["tag_rows"]
        assert r["cum_tag_rows"] == run
    assert run == ingest.funder_tag_rows(spark, f"{data_dir}/sf0.01").count()


def test_validation_partitions_the_elements(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    n = records.explode_projects(spark, root).count()
    assert records.validate_projects(spark, root).count() + records.rejected_records(spark, root).count() == n
    scan = records.page_json_scan(spark, root)
    assert scan.where("is_valid").count() + records.rejected_pages(spark, root).count() == scan.count()
