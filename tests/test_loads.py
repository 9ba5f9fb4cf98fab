"""Chunked backfill restarts, crawl resume with a fake API, history operators."""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from grantscope.operators import history as H
from grantscope.plans import ingest, loads, records
from grantscope.sinks.manifest import read_loads
from grantscope.sinks.tables import TAG_COLUMNS
from grantscope.sources import api
from pages import LANDED, PAGE_SCHEMA, TEST_TAXONOMY, page_body, pages_df, record, taxonomy_df


def _cmp(df):
    return sorted((tuple(r) for r in df.select(*TAG_COLUMNS[:-1]).collect()), key=str)


def test_backfill_survives_a_stop_and_takes_late_pages(spark, data_dir, scratch):
    landed = spark.read.parquet(f"{data_dir}/sf0.01/grant_pages.parquet")
    taxonomy = spark.read.parquet(f"{data_dir}/sf0.01/keyword_taxonomy.parquet")
    early, whole, target = f"{scratch}/early", f"{scratch}/whole", f"{scratch}/tags"
    for root, pages in ((early, landed.where("page_num <> 5")), (whole, landed)):
        pages.write.parquet(f"{root}/grant_pages.parquet")
        taxonomy.write.parquet(f"{root}/keyword_taxonomy.parquet")
    first = loads.chunked_backfill(spark, early, target=target, pages_per_commit=10, max_commits=1)
    assert 0 < first.count() < ingest.funder_tag_rows(spark, early).count()
    done = loads.chunked_backfill(spark, early, target=target, pages_per_commit=10, restart=True)
    assert _cmp(done) == _cmp(ingest.funder_tag_rows(spark, early))
    late = loads.chunked_backfill(spark, whole, target=target, pages_per_commit=10, restart=True)
    assert _cmp(late) == _cmp(ingest.funder_tag_rows(spark, whole))
    assert late.count() > done.count()


def _counted(spark, pages):
    """``pages`` and a counter of how often one of their bodies was read."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def body(text):
        read.add(1)
        return text

    return pages.withColumn("body", body.asNondeterministic()("body")), read


def test_backfill_reads_each_page_once(spark, scratch, monkeypatch):
    taxonomy_df(spark, TEST_TAXONOMY).write.parquet(f"{scratch}/keyword_taxonomy.parquet")
    pages, read = _counted(spark, pages_df(spark, [page_body([record()], n, 6) for n in range(1, 7)]))
    monkeypatch.setattr(loads.ingest, "landed_pages", lambda *_: pages)
    loads.chunked_backfill(spark, scratch, pages_per_commit=2)
    assert read.value == 6


def test_crawl_of_an_archive_reads_each_page_once(spark, scratch):
    pages, read = _counted(spark, pages_df(spark, [page_body([record()], n, 7) for n in range(1, 8)]))
    landed = api.crawl(spark, api.archived_pages(pages), f"{scratch}/landing", wave=2)
    assert sorted(r["page_num"] for r in landed.collect()) == list(range(1, 8))
    assert read.value == 7


def test_weekly_refresh_starts_a_new_warehouse(spark, data_dir, scratch):
    root, warehouse = f"{data_dir}/sf0.001", f"{scratch}/warehouse"
    run = loads.refresh_warehouse(spark, root, warehouse=warehouse)
    assert {r["passed"] for r in run.unique.collect()} == {True}
    assert run.not_null.count() > 0 and "bad_value" in run.accepted_values.columns
    assert run.signal.count() == read_loads(spark, f"{warehouse}/marts/project_signal").count() > 0
    rejected = [r[0] for r in spark.read.parquet(f"{warehouse}/rejected_pages").select("file_path").collect()]
    assert len(rejected) == len(set(rejected))


def test_weekly_refresh_takes_an_empty_history(spark, data_dir, scratch):
    root = f"{scratch}/root"
    for name in ("grant_pages", "keyword_taxonomy", "funder_tag_loads", "all_tag_loads", "project_loads"):
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        (table.limit(0) if name == "project_loads" else table).write.parquet(f"{root}/{name}.parquet")
    assert loads.refresh_all(spark, root, warehouse=f"{scratch}/warehouse").count() > 0


def test_missing_pages_and_fetch_with_retries(spark):
    landed = pages_df(spark, [page_body([record()], page=1, total_pages=5)])
    landed = landed.unionByName(pages_df(spark, ["{cut"], start=3))
    missing = sorted(r["page_num"] for r in api.missing_pages(landed).collect())
    assert missing == [2, 4, 5]
    assert sorted(r["page_num"] for r in api.missing_pages(landed, max_pages=3).collect()) == [2]

    calls = {}

    def fake(url, params):
        # A made-up API answer: the first request of each page is throttled.
        n = params["p"]
        calls[n] = calls.get(n, 0) + 1
        if calls[n] == 1:
            return 503, ""
        return 200, json.dumps({"page": n, "size": 20, "totalPages": 5, "totalSize": 1, "project": []})

    fetched = api.fetch_pages(api.missing_pages(landed).coalesce(1), "https://api.test", transport=fake, delay=0, backoff=0).collect()
    assert sorted(r["file_path"] for r in fetched) == ["full/page_0002.json", "full/page_0004.json", "full/page_0005.json"]
    assert all(json.loads(r["body"])["page"] == r["page_num"] for r in fetched)


def api_of(bodies: dict, asked: list):
    """A made-up paged API: one JSON text, status or exception for each page; records what is asked for."""

    def fetch(page_nums):
        numbers = [r[0] for r in page_nums.collect()]

        def answer(url, params):
            asked.append(params["p"])
            got = bodies.get(params["p"], 404)
            if isinstance(got, Exception):
                raise got
            return (200, got) if isinstance(got, str) else (got, "")

        rows = [(f"x/page_{n:04d}.json", "x", n, LANDED, api.fetch_with_retry(answer, "https://api.test", {"p": n}, backoff=0)) for n in numbers]
        return page_nums.sparkSession.createDataFrame(rows, PAGE_SCHEMA)

    return fetch


def test_crawl_starts_from_nothing_and_goes_on_where_it_stopped(spark, scratch):
    pages = {n: page_body([record(id=str(n))], page=n, total_pages=6) for n in range(1, 7)}
    table, asked = f"{scratch}/pages", []
    broken = pages | {3: 503, 4: TimeoutError("made-up timeout"), 5: "{cut", 6: 404}
    landed = api.crawl(spark, api_of(broken, asked), table, "x", wave=2)
    assert sorted(r["page_num"] for r in landed.collect()) == [1, 2]
    assert sorted(asked) == [1, 2, 3, 3, 3, 4, 4, 4, 5, 6]
    asked.clear()
    landed = api.crawl(spark, api_of(pages, asked), table, "x", wave=2)
    assert sorted(r["page_num"] for r in landed.collect()) == [1, 2, 3, 4, 5, 6]
    assert sorted(asked) == [3, 4, 5, 6]


def test_crawl_keeps_landed_waves_when_it_is_killed(spark, scratch):
    pages = {n: page_body([], page=n, total_pages=5) for n in range(1, 6)}
    with pytest.raises(RuntimeError, match="made-up crash"):
        api.crawl(spark, api_of(pages | {4: RuntimeError("made-up crash")}, []), f"{scratch}/pages", "x", wave=1)
    assert sorted(r["page_num"] for r in api.landed_pages(spark, f"{scratch}/pages", "x").collect()) == [1, 2, 3]


def test_recent_crawl_lands_nothing_after_the_page_that_reaches_back(spark, scratch):
    def links(day):
        return {"link": [{"rel": "FUND", "href": "h", "start": day * 86_400_000, "end": None}]}

    days = {1: 20_300, 2: 20_200, 3: 20_000, 4: 20_250, 5: 19_000}  # 2025-01-01 is day 20,089
    pages = {n: page_body([record(links=links(d))], page=n, total_pages=5) for n, d in days.items()}
    asked = []
    fetch = api_of(pages | {2: 500}, asked)
    landed = api.crawl(spark, fetch, f"{scratch}/pages", "x", since=dt.date(2025, 1, 1), wave=4)
    assert sorted(r["page_num"] for r in landed.collect()) == [1, 3]
    assert 4 in asked
    asked.clear()
    landed = api.crawl(spark, api_of(pages, asked), f"{scratch}/pages", "x", since=dt.date(2025, 1, 1), wave=4)
    assert sorted(r["page_num"] for r in landed.collect()) == [1, 2, 3] and asked == [2]


def test_crawls_of_the_archive(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = spark.read.parquet(f"{root}/grant_pages.parquet").collect()

    def valid(body):
        try:
            return json.loads(body) is not None
        except ValueError:
            return False

    served = {(r["cache"], r["page_num"]): r["body"] for r in rows if valid(r["body"])}
    count = json.loads(served["full", 1])["totalPages"]
    expected = sorted((f"full/page_{n:04d}.json", n, b) for (c, n), b in served.items() if c == "full" and n <= count)
    assert sorted(map(tuple, loads.full_crawl(spark, root).collect())) == expected
    scanned = records.recent_pages_scan(spark, root).collect()
    assert sorted(r["page_num"] for r in loads.recent_crawl(spark, root).collect()) == sorted(
        r["page_num"] for r in scanned if ("recent", r["page_num"]) in served
    )


def test_run_time_ignores_the_time_zone_of_the_process(spark, monkeypatch):
    pages = pages_df(spark, ["{}"])
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert ingest.run_timestamp(pages) == LANDED
    finally:
        monkeypatch.undo()
        time.tzset()


PROJECT_SCHEMA = (
    "row_seq long, project_id string, title string, status string, lead_funder string, grant_category string, "
    "department string, start_date date, end_date date, project_url string, ingested_at timestamp"
)


def _p(seq, pid, status, day, funder="F", title="t"):
    return (seq, pid, title, status, funder, "G", "d", None, None, "u", dt.datetime(2026, 11, day, 6, tzinfo=dt.timezone.utc))


def test_status_transitions_and_diff(spark):
    rows = [_p(1, "a", "Active", 2), _p(2, "b", "Active", 2), _p(3, "a", None, 9), _p(4, "a", "Closed", 16),
            _p(5, "c", "Active", 16), _p(6, "b", "Active", 16, title="T"), _p(7, "b", "Active", 9)]
    df = spark.createDataFrame(rows, PROJECT_SCHEMA)
    moves = [(r["project_id"], r["from_status"], r["to_status"]) for r in H.status_transitions(df).collect()]
    assert moves == [("a", "Active", "Closed")]
    diff = {r["project_id"]: (r["change_type"], list(r["changed_columns"])) for r in H.load_diff(df).collect()}
    assert diff == {"a": ("changed", ["status"]), "b": ("changed", ["title"]), "c": ("added", [])}


def test_merge_is_idempotent_and_keeps_newer_nulls(spark):
    current = spark.createDataFrame([_p(1, "a", "Active", 2)], PROJECT_SCHEMA)
    run = spark.createDataFrame([_p(2, "a", "Closed", 9, funder=None)], PROJECT_SCHEMA)
    once = H.merge_projects(current, run)
    twice = H.merge_projects(once, run)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.first()["lead_funder"] is None
