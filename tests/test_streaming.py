"""Stream decoding, dead letters, replayed batches and restarts."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from grantscope.operators.tagging import keyword_matcher
from grantscope.sources.taxonomy import taxonomy_load
from grantscope.streaming import jobs as J
from grantscope.streaming.decode import dead_letters, decode_messages, message_tag_rows
from grantscope.streaming.source import EVENT_SCHEMA, file_stream
from grantscope.plans.streams import LETTER_SCHEMA, STATE_SCHEMA
from grantscope.sinks.keyed import BucketCountError, read_keyed, upsert
from grantscope.sinks.manifest import newest_commit, read_loads
from grantscope.sinks.tables import TAG_COLUMNS, load_rows, read_stored
from pages import TEST_TAXONOMY, taxonomy_df

AT = dt.datetime(2026, 10, 12, 13, 0, tzinfo=dt.timezone.utc)


def message(pid, text="machine learning on aws", status="Active", funder="Applied Innovation Fund"):
    # A made-up project message for the tests.
    return json.dumps({"id": pid, "title": f"Project {pid}", "status": status, "leadFunder": funder, "grantCategory": "G",
                       "abstractText": text, "techAbstractText": None, "potentialImpact": None,
                       "start": 1669852800000, "end": None})


def events(spark, values, partition=0, first_offset=0):
    rows = [(first_offset + i, partition, key, value, AT) for i, (key, value) in enumerate(values)]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def keywords(spark):
    return keyword_matcher(taxonomy_load(taxonomy_df(spark, TEST_TAXONOMY)))


def test_dead_letters_and_keys(spark):
    df = events(spark, [(None, "{bad"), (None, "[1]"), ("x", '{"id": "x"}'), ("v", message("v", text="nothing")),
                        ("n", '{"id": 17, "title": "t"}'), ("z", None)])
    letters = dead_letters(decode_messages(df)).orderBy("event_offset").collect()
    assert [r["dl_key"] for r in letters] == ["unknown", "unknown", "x", "17", "unknown"]
    assert all(r["error_type"] for r in letters)
    assert letters[0]["original"] == "{bad" and letters[-1]["original"] is None


def test_valid_message_without_keyword_gives_nothing(spark):
    decoded = decode_messages(events(spark, [("v", message("v", text="nothing"))]))
    assert decoded.first()["is_valid"]
    assert message_tag_rows(decoded, keywords(spark)).count() == 0


def _write_events(spark, folder, batches):
    offset = 0
    for i, batch in enumerate(batches):
        events(spark, batch, first_offset=offset).coalesce(1).write.parquet(f"{folder}/events/part={i:03d}")
        offset += len(batch)


def test_tag_stream_resumes_after_restart_without_duplicates(spark, scratch):
    first = [("a", message("a")), ("b", message("b", text="kubernetes")), (None, "{bad")]
    second = [("a", message("a", status="Closed")), ("c", message("c", text="slurm"))]
    _write_events(spark, scratch, [first])
    src = f"{scratch}/events"
    table, letters, ck = f"{scratch}/tags", f"{scratch}/letters", f"{scratch}/ck"
    J.start_tag_stream(file_stream(spark, src, 1), keywords(spark), table, letters, ck).awaitTermination()
    events(spark, second, first_offset=3).coalesce(1).write.parquet(f"{src}/part=001")
    J.start_tag_stream(file_stream(spark, src, 1), keywords(spark), table, letters, ck).awaitTermination()
    got = read_stored(spark, table, TAG_COLUMNS)
    pairs = sorted((r["project_id"], r["keyword"], r["status"]) for r in got.collect())
    assert pairs == [("a", "aws", "Active"), ("a", "aws", "Closed"), ("a", "machine learning", "Active"),
                     ("a", "machine learning", "Closed"), ("b", "kubernetes", "Active"), ("c", "slurm", "Active")]
    written = J.read_batches(spark, letters, LETTER_SCHEMA, ["key", "value"]).collect()
    assert [(r["key"], json.loads(r["value"])["original"]) for r in written] == [("unknown", "{bad")]


def test_stream_adds_each_batch_to_the_raw_table_once(spark, scratch):
    """A stream that lost its record of the last batch delivers it again."""
    table = f"{scratch}/tags"
    stored = message_tag_rows(decode_messages(events(spark, [("old", message("old", text="slurm"))])), keywords(spark))
    load_rows(stored, table, TAG_COLUMNS)
    _write_events(spark, scratch, [[("a", message("a"))]])
    run = lambda: J.start_tag_stream(file_stream(spark, f"{scratch}/events"), keywords(spark), table, f"{scratch}/dl", f"{scratch}/ck")
    run().awaitTermination()
    for name in ("0", ".0.crc"):  # the mark that batch 0 is done
        os.remove(f"{scratch}/ck/commits/{name}")
    run().awaitTermination()
    rows = read_loads(spark, table).orderBy("row_seq").collect()
    assert [(r["project_id"], r["keyword"]) for r in rows] == [("old", "slurm"), ("a", "aws"), ("a", "machine learning")]


def test_large_numeric_ids_key_dead_letters_in_digits(spark):
    df = events(spark, [(None, '{"id": 1e20}'), (None, '{"id": 1.5}')])
    assert [r["dl_key"] for r in dead_letters(decode_messages(df)).orderBy("event_offset").collect()] == ["100000000000000000000", "1.5"]


def test_state_keeps_newest_valid_and_applies_deletes(spark, scratch):
    batch = [("a", message("a")), ("a", message("a", status="Closed")), ("a", "{bad"), ("b", message("b")), ("b", None),
             ("c", message("c"))]
    _write_events(spark, scratch, [batch])
    table = f"{scratch}/state"
    run = lambda: J.start_state_stream(file_stream(spark, f"{scratch}/events", 1), table, f"{scratch}/ck").awaitTermination()
    states = lambda: [(r["project_id"], r["status"], r["last_offset"]) for r in read_keyed(spark, table, STATE_SCHEMA).orderBy("project_id").collect()]
    run()
    assert states() == [("a", "Closed", 1), ("c", "Active", 5)]
    before = set(newest_commit(spark, table).loads)
    events(spark, [("c", message("c", status="Closed"))], first_offset=6).coalesce(1).write.parquet(f"{scratch}/events/part=001")
    run()
    assert states() == [("a", "Closed", 1), ("c", "Closed", 6)]
    assert len(before & set(newest_commit(spark, table).loads)) == len(before) - 1


def test_upserts_equal_a_dict(spark, scratch):
    schema, held = "k string, v int, gone boolean", {}
    assert read_keyed(spark, scratch, schema).count() == 0
    batches = [[("a", 1, False), ("b", 2, False), ("é", None, False), ("", 4, False)], [("a", 5, False), ("b", None, True), ("x", 6, True)],
               [], [("a", 0, True), ("é", 0, True), ("", 0, True)], [("b", 7, False)]]
    for n, batch in enumerate(batches):
        for _ in range(2):  # the second time, the batch comes again
            upsert(spark.createDataFrame(batch, schema), scratch, "k", F.col("gone"), ("stream", n), buckets=3)
        for k, v, gone in batch:
            held.pop(k, None) if gone else held.update({k: v})
        assert {r["k"]: r["v"] for r in read_keyed(spark, scratch, schema).collect()} == held
    with pytest.raises(BucketCountError):
        upsert(spark.createDataFrame([], schema), scratch, "k", F.col("gone"), ("stream", 9), buckets=4)


def test_category_counts_ignore_repeats(spark, scratch):
    batch = [("a", message("a")), ("a", message("a")), ("b", message("b", text="machine learning"))]
    _write_events(spark, scratch, [batch])
    J.start_category_count_stream(file_stream(spark, f"{scratch}/events"), keywords(spark), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = {r["category"]: r["projects"] for r in J.read_latest_batch(spark, f"{scratch}/out/counts", "category string, projects long", ["category", "projects"]).collect()}
    assert got == {"ML_AI": 2, "Cloud_Infrastructure": 1}
