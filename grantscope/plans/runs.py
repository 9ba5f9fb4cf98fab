"""Run-level jobs: summaries and counters of one ingest run, sinks and exports.

Summaries are computed from the run's rows without loading them; the sink jobs add a run
to the stored raw table, in a table of their own that begins with its files, and return the
whole as it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.config import DEFAULT_FUNDER, DEFAULT_URL_PREFIX
from grantscope.operators import records as R
from grantscope.operators.marts import sorted_tag_order
from grantscope.operators.ranking import top_k, with_running_totals
from grantscope.plans import ingest
from grantscope.plans.streams import TAG_SCHEMA
from grantscope.session import run_dir
from grantscope.sinks import csv as csv_sink
from grantscope.sinks.tables import PROJECT_COLUMNS, TAG_COLUMNS, continue_table, load_rows, read_stored
from grantscope.sources.tables import FUNDER_TAG_LOADS, PROJECT_LOADS


def _run_projects(spark, root, ingested_at=None, url_prefix=DEFAULT_URL_PREFIX):
    pages = ingest.landed_pages(spark, root)
    stamp = ingested_at or ingest.run_timestamp(pages)
    return R.project_rows(ingest.prepared_records(pages), stamp, url_prefix, keep=ingest.SOURCE_ORDER)


def tag_run_summary(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER, **params) -> DataFrame:
    """Distinct projects and tag rows of one run, per category and in total (NULL)."""
    rows = ingest.funder_tag_rows(spark, root, funder=funder, **params)
    return rows.rollup("category").agg(
        F.count_distinct("project_id").cast("long").alias("projects"), F.count(F.lit(1)).cast("long").alias("tag_rows")
    )


def project_run_summary(spark: SparkSession, root: str, **params) -> DataFrame:
    rows = _run_projects(spark, root, **params)
    return rows.agg(
        F.count(F.lit(1)).cast("long").alias("project_rows"), F.count_distinct("lead_funder").cast("long").alias("funders")
    )


def top_funders(spark: SparkSession, root: str, k: int = 10, **params) -> DataFrame:
    rows = _run_projects(spark, root, **params).where(F.col("lead_funder").isNotNull())
    counts = rows.groupBy("lead_funder").agg(F.count(F.lit(1)).cast("long").alias("projects"))
    return top_k(counts, [F.col("projects").desc(), F.col("lead_funder").asc()], k).select("rank", "lead_funder", "projects")


def ingest_counters(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER, url_prefix: str = DEFAULT_URL_PREFIX) -> DataFrame:
    """Per-page counters of a one-funder run with running totals in page order.

    One pass and one aggregate; every valid page keeps a row even without records. Only the
    funder's records are decoded and tagged.
    """
    landing = ingest.read_landing(ingest.landed_pages(spark, root), ingest.taxonomy(spark, root), funder)
    per_page = landing.where("page_error is null").groupBy("file_path", "page_num").agg(
        F.count("position").alias("records"),
        F.count_if("is_valid").alias("valid"),
        F.count_if("wanted").alias("funder_matches"),
        F.sum(F.size("tags")).alias("tag_rows"),
    )
    counters = per_page.select(
        "file_path", "page_num", "records", "valid", (F.col("records") - F.col("valid")).alias("skipped"),
        "funder_matches", "tag_rows",
    )
    return with_running_totals(
        counters, [F.col("page_num").asc(), F.col("file_path").asc()],
        {"cum_valid": "valid", "cum_funder_matches": "funder_matches", "cum_tag_rows": "tag_rows"},
    )


def csv_export(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER, export_dir: str | None = None, **params) -> DataFrame:
    """Export a run's one-funder tag rows as one CSV and read the file back."""
    pages = ingest.landed_pages(spark, root)
    stamp = params.pop("ingested_at", None) or ingest.run_timestamp(pages)
    rows = ingest.funder_tag_rows(spark, root, pages=pages, funder=funder, ingested_at=stamp, **params)
    folder = export_dir or f"{run_dir(spark, 'csv_export')}/exports"
    path = csv_sink.write_csv(rows.select(*TAG_COLUMNS), folder, "funder_tags", stamp, sorted_tag_order())
    return csv_sink.read_csv(spark, path, TAG_SCHEMA)


def _continued_table(spark: SparkSession, root: str, name: str, job: str) -> str:
    """A new table in a fresh run folder that goes on from the stored raw table, which stays as it is."""
    target = f"{run_dir(spark, job)}/{name}"
    continue_table(spark, root, name, target)
    return target


def tag_table_sink(
    spark: SparkSession, root: str, overwrite: bool = False, allow_empty: bool = False, target: str | None = None, **params
) -> DataFrame:
    """Load a run's one-funder tag rows into the raw tag table; returns the table."""
    table = target or _continued_table(spark, root, FUNDER_TAG_LOADS, "tag_table_sink")
    rows = ingest.funder_tag_rows(spark, root, **params).checkpoint()
    load_rows(rows, table, TAG_COLUMNS, ingest.SOURCE_ORDER + ["keyword"], overwrite, allow_empty)
    return read_stored(spark, table, TAG_COLUMNS)


def project_table_sink(
    spark: SparkSession, root: str, overwrite: bool = False, allow_empty: bool = False, target: str | None = None, **params
) -> DataFrame:
    """Load a run's wide project rows into the raw project table; returns the table."""
    table = target or _continued_table(spark, root, PROJECT_LOADS, "project_table_sink")
    rows = _run_projects(spark, root, **params).checkpoint()
    load_rows(rows, table, PROJECT_COLUMNS, ingest.SOURCE_ORDER, overwrite, allow_empty)
    return read_stored(spark, table, PROJECT_COLUMNS)
