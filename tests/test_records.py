"""Envelope checks, record validation, decoding, fund dates and searchable text."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from grantscope.operators import records as R
from grantscope.operators.tagging import with_search_text
from grantscope.sources import pages as P
from pages import DROP, page_body, pages_df, record


def checked(spark, records_list):
    pages = pages_df(spark, [page_body(records_list)])
    return R.check_records(P.explode_records(P.parse_pages(pages))).orderBy("position")


def valid_of(spark, records_list):
    return R.valid_records(checked(spark, records_list))


def test_base_record_is_valid_and_keeps_id_and_funder(spark):
    row = valid_of(spark, [record()]).first()
    assert row["project_id"] == "7B-HEDGEROW"
    assert row["lead_funder"] == "Meadow Fund"


def test_invalid_records_are_rejected_without_losing_the_page(spark):
    bad = [record(id=5), record(title=None), record(start=1.5), 7, record(id=DROP)]
    good = [record(id="a"), record(id="", start="1669852800000")]
    rows = checked(spark, bad + good).collect()
    assert [r["is_valid"] for r in rows] == [False] * 5 + [True, True]
    assert all(r["reason"] for r in rows[:5])
    assert rows[6]["start_ms"] == 1669852800000


def test_page_counts_valid_plus_rejected_equal_elements(spark):
    for recs, n_valid in [([record(), record(id="b")], 2), ([record(), record(title=None)], 1), ([7, [1]], 0), ([], 0)]:
        ch = checked(spark, recs)
        assert ch.count() == len(recs)
        assert ch.where("is_valid").count() == n_valid


def test_envelope_rules(spark):
    bodies = [
        page_body([record()]),
        page_body([record()], totalPages=DROP),
        '{"page": 1, "size": 2',
        "[1, 2]",
        page_body([record()], page="3"),
        page_body([record()], size=2.0),
        page_body([record()], totalSize=2.5),
        page_body([record()], project="x"),
        page_body([record()], project=DROP),
    ]
    rows = P.page_json_scan(pages_df(spark, bodies)).orderBy("page_num").collect()
    assert [r["is_valid"] for r in rows] == [True, False, False, False, True, True, False, False, True]
    assert rows[4]["page"] == 3 and rows[5]["size"] == 2
    assert rows[8]["record_count"] == 0
    assert all(r["error"] is None for r in rows if r["is_valid"])
    assert all(r["error"] for r in rows if not r["is_valid"])


def test_links_rules_when_a_date_is_missing(spark):
    recs = [
        record(start=DROP, links="x"),
        record(start=DROP, links=""),
        record(start=DROP, links={"link": "x"}),
        record(start=DROP, links={"link": [1]}),
        record(links="x"),
        record(start=DROP, links={}),
    ]
    assert [r["is_valid"] for r in checked(spark, recs).collect()] == [False, True, False, False, True, True]


def test_fund_dates_from_first_fund_link(spark):
    links = {"link": [{"rel": "PI"}, {"rel": "FUND", "start": 1669852800000}, {"rel": "FUND", "start": 1, "end": 2}]}
    recs = [record(start=DROP, end=DROP, links=links)]
    row = R.with_fund_dates(valid_of(spark, recs)).first()
    assert row["fund_start_ms"] == 1669852800000 and row["fund_end_ms"] is None
    assert row["start_date"] == dt.date(2022, 12, 1) and row["end_date"] is None


def test_epoch_edges(spark):
    recs = [record(id="a", start=0), record(id="b", start=-1), record(id="c", start=253402300800000), record(id="d", start=None)]
    rows = R.with_fund_dates(valid_of(spark, recs)).orderBy("project_id").collect()
    assert [r["start_date"] for r in rows] == [dt.date(1970, 1, 1), dt.date(1969, 12, 31), None, None]


def test_start_year_and_null_dates(spark):
    rows = R.with_fund_dates(valid_of(spark, [record(), record(id="x", end=None)])).orderBy("project_id").collect()
    assert rows[0]["start_date"].year == 2024
    assert rows[1]["end_date"] is None


def test_entities_are_decoded_once(spark):
    title = "R&amp;D &amp;lt; &copy 2020 &#150; &apos;x&apos; <p>kept</p>"
    row = R.decode_text(valid_of(spark, [record(title=title)])).first()
    assert row["title"] == "R&D &lt; © 2020 – 'x' <p>kept</p>"


def test_unknown_fields_are_ignored(spark):
    assert valid_of(spark, [record(extra={"a": 1})]).count() == 1


def test_combined_text_lower_case_and_fields(spark):
    recs = [record(id="a", abstractText="Alpha", techAbstractText="", potentialImpact="GAMMA"),
            record(id="b", abstractText=None, techAbstractText=None, potentialImpact=None)]
    rows = with_search_text(R.decode_text(valid_of(spark, recs))).orderBy("project_id").collect()
    assert rows[0]["combined_text"] == "alpha gamma"
    assert rows[1]["combined_text"] == ""


def test_funder_filter_is_exact(spark):
    recs = [record(id="a", leadFunder="Meadow Fund"), record(id="b", leadFunder="Harbour Trust"),
            record(id="c", leadFunder="meadow fund"), record(id="d", leadFunder="Meadow Fund "), record(id="e", leadFunder=None)]
    kept = R.funder_filter(valid_of(spark, recs), "Meadow Fund")
    assert [r["project_id"] for r in kept.collect()] == ["a"]


def test_project_url_uses_prefix_and_id(spark):
    rows = R.project_rows(R.with_fund_dates(R.decode_text(valid_of(spark, [record(id="p-9")]))), "2026-12-01T00:00:00", "https://x/")
    assert rows.first()["project_url"] == "https://x/p-9"


def test_page_earliest_date_uses_every_fund_link(spark):
    link = lambda s: {"rel": "FUND", "start": s}
    recs = [
        record(links={"link": [link(1735689600000), link(0), link(None)]}),
        record(id="b", links={"link": [{"rel": "PI", "start": 1}, link("1704067200000")]}),
        7,
    ]
    row = P.page_earliest_date(pages_df(spark, [page_body(recs)])).first()
    assert row["earliest_date"] == dt.date(2024, 1, 1)


def test_recent_scan_stops_at_first_older_page(spark):
    day_ms = lambda d: int(dt.datetime.combine(d, dt.time(), dt.timezone.utc).timestamp() * 1000)
    def page(d):
        links = {"link": [{"rel": "FUND", "start": day_ms(d)}]} if d else {}
        return page_body([record(links=links)])
    bodies = [page(dt.date(2025, 6, 1)), page(None), page(dt.date(2024, 12, 31)), page(dt.date(2024, 1, 1))]
    chosen = P.recent_pages_scan(pages_df(spark, bodies, cache="recent"), "2025-01-01")
    assert sorted(r["page_num"] for r in chosen.collect()) == [1, 2, 3]


def test_explode_keeps_elements_as_json(spark):
    recs = [record(), 7, [1]]
    rows = P.explode_projects(pages_df(spark, [page_body(recs)])).orderBy("position").collect()
    assert [json.loads(r["record"]) for r in rows][1:] == [7, [1]]
    assert [r["position"] for r in rows] == [0, 1, 2]


def test_text_after_the_object_is_no_json_page(spark):
    body = page_body([record()])
    bodies = [body, body + " \n", body + " trailing", body + body, body + "," + body, body + "] junk"]
    rows = P.page_json_scan(pages_df(spark, bodies)).orderBy("page_num").collect()
    assert [r["is_valid"] for r in rows] == [True, True, False, False, False, False]


def test_tiny_fraction_is_no_integer(spark):
    rows = checked(spark, [record(start=1.0000000001), record(id="b", start=1.0)]).collect()
    assert [r["is_valid"] for r in rows] == [False, True]


def test_boolean_is_no_fund_start(spark):
    links = {"link": [{"rel": "FUND", "start": True}, {"rel": "FUND", "start": 1704067200000}]}
    row = P.page_earliest_date(pages_df(spark, [page_body([record(links=links)])])).first()
    assert row["earliest_date"] == dt.date(2024, 1, 1)
