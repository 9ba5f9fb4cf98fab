"""Stream jobs over a warehouse root, drained once and read back.

Each job reads the stored message table as a stream from the start, runs until it
has consumed everything (``availableNow``) and returns what its sink holds. The
checkpoint and outputs live in a fresh run folder unless ``out`` is given; with the
same ``out`` a rerun resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantscope.config import DEFAULT_FUNDER, DEFAULT_URL_PREFIX
from grantscope.operators.marts import SIGNAL_COLUMNS
from grantscope.operators.tagging import keyword_matcher
from grantscope.plans.ingest import taxonomy
from grantscope.session import run_dir
from grantscope.sinks.keyed import read_keyed
from grantscope.sinks.tables import TAG_COLUMNS, read_stored
from grantscope.streaming import jobs as J
from grantscope.streaming.decode import DECODED_COLUMNS, read_letters
from grantscope.streaming.source import warehouse_stream

TAG_SCHEMA = (
    "project_id string, title string, status string, lead_funder string, grant_category string, "
    "start_date date, end_date date, category string, keyword string, found_in string, "
    "project_url string, ingested_at timestamp"
)
LETTER_SCHEMA = "event_partition int, event_offset long, key string, value string"
STATE_SCHEMA = (
    "project_id string, title string, status string, lead_funder string, grant_category string, "
    "start_date date, end_date date, last_offset long"
)
SIGNAL_SCHEMA = (
    "project_id string, title string, status string, lead_funder string, grant_category string, start_date date, "
    "end_date date, compute_score long, keyword_count long, categories_flagged string, keywords_matched string, "
    "project_url string, ingested_at timestamp, priority string, starting_soon boolean, days_to_start long"
)


def _folder(spark, name, out):
    return out or run_dir(spark, name)


def stream_tag_events(spark: SparkSession, root: str, url_prefix: str = DEFAULT_URL_PREFIX, out: str | None = None,
                      tag_table: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Tag the streamed projects into the raw tag table ``tag_table``, by default a new one; returns that table."""
    folder = _folder(spark, "stream_tags", out)
    table = tag_table or f"{folder}/funder_tag_loads"
    events = warehouse_stream(spark, root, max_files_per_trigger)
    J.start_tag_stream(
        events, keyword_matcher(taxonomy(spark, root)), table, f"{folder}/dead_letters", f"{folder}/_checkpoint", url_prefix
    ).awaitTermination()
    return read_stored(spark, table, TAG_COLUMNS)


def stream_dead_letters(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The streamed messages that can't be read as projects, from the JSON messages written for them."""
    folder = _folder(spark, "stream_dead_letters", out)
    J.start_dead_letter_stream(warehouse_stream(spark, root), f"{folder}/dead_letters", f"{folder}/_checkpoint").awaitTermination()
    return read_letters(J.read_batches(spark, f"{folder}/dead_letters", LETTER_SCHEMA, ["event_partition", "event_offset", "key", "value"]))


def stream_decode(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    folder = _folder(spark, "stream_decode", out)
    J.start_decode_stream(warehouse_stream(spark, root), f"{folder}/decoded", f"{folder}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{folder}/decoded").select(*DECODED_COLUMNS)


def stream_project_state(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    folder = _folder(spark, "stream_state", out)
    J.start_state_stream(warehouse_stream(spark, root), f"{folder}/state", f"{folder}/_checkpoint").awaitTermination()
    return read_keyed(spark, f"{folder}/state", STATE_SCHEMA)


def stream_category_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    folder = _folder(spark, "stream_counts", out)
    events = warehouse_stream(spark, root)
    J.start_category_count_stream(events, keyword_matcher(taxonomy(spark, root)), folder, f"{folder}/_checkpoint").awaitTermination()
    return J.read_latest_batch(spark, f"{folder}/counts", "category string, projects long", ["category", "projects"])


def stream_signal(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER, as_of=None,
                  url_prefix: str = DEFAULT_URL_PREFIX, out: str | None = None) -> DataFrame:
    folder = _folder(spark, "stream_signal", out)
    events = warehouse_stream(spark, root)
    J.start_signal_stream(
        events, keyword_matcher(taxonomy(spark, root)), folder, f"{folder}/_checkpoint", funder, as_of, url_prefix
    ).awaitTermination()
    return J.read_latest_batch(spark, f"{folder}/signal", SIGNAL_SCHEMA, SIGNAL_COLUMNS)
