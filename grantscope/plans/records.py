"""Record-level views of the landed pages: each step of ingest on its own.

These expose the intermediate results of the ingest chain (envelope check, explode,
validation, decoding, fund dates, searchable text, tagging) for inspection and
quality work over a warehouse root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.config import DEFAULT_FUNDER, DEFAULT_URL_PREFIX
from grantscope.operators import records as R
from grantscope.operators.tagging import keyword_matcher, tag_records, with_search_text
from grantscope.plans.ingest import checked_elements, landed_pages, run_timestamp, taxonomy
from grantscope.session import run_dir, shared_dir
from grantscope.sources import pages as P
from grantscope.sources.tables import GRANT_PAGES, read_table


def page_json_scan(spark: SparkSession, root: str) -> DataFrame:
    return P.page_json_scan(read_table(spark, root, GRANT_PAGES))


def _quarantined(rows: DataFrame, name: str, folder: str | None) -> DataFrame:
    """Add ``rows`` to the quarantine ``folder``, by default a new one, and return them."""
    shared_dir(rows.sparkSession)
    folder = folder or run_dir(rows.sparkSession, "quarantine")
    rows = rows.checkpoint()
    rows.write.mode("append").parquet(f"{folder}/{name}")
    return rows


def rejected_pages(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Landed pages with a bad envelope, which also go to the ``quarantine`` folder."""
    return _quarantined(P.rejected_pages(read_table(spark, root, GRANT_PAGES)), "rejected_pages", quarantine)


def explode_projects(spark: SparkSession, root: str, cache: str = "full") -> DataFrame:
    return P.explode_projects(landed_pages(spark, root, cache))


def validate_projects(spark: SparkSession, root: str, cache: str = "full") -> DataFrame:
    return R.valid_records(checked_elements(landed_pages(spark, root, cache))).select(*R.VALIDATED_COLUMNS)


def rejected_records(spark: SparkSession, root: str, cache: str = "full", quarantine: str | None = None) -> DataFrame:
    """Records that break the schema, which also go to the ``quarantine`` folder."""
    rows = R.rejected_records(checked_elements(landed_pages(spark, root, cache)))
    return _quarantined(rows, "rejected_records", quarantine)


def _valid(spark, root, cache="full"):
    return R.valid_records(checked_elements(landed_pages(spark, root, cache)))


def decode_entities(spark: SparkSession, root: str, cache: str = "full") -> DataFrame:
    return R.decode_text(_valid(spark, root, cache)).select("file_path", "position", "project_id", *R.DECODED_COLUMNS)


def fund_dates(spark: SparkSession, root: str, cache: str = "full") -> DataFrame:
    dated = R.with_fund_dates(_valid(spark, root, cache))
    return dated.select(
        "file_path", "position", "project_id",
        F.col("fund_start_ms").alias("start_ms"), F.col("fund_end_ms").alias("end_ms"), "start_date", "end_date",
    )


def combined_text(spark: SparkSession, root: str, cache: str = "full") -> DataFrame:
    decoded = R.decode_text(_valid(spark, root, cache))
    return with_search_text(decoded).select("file_path", "position", "project_id", "combined_text")


def project_rows(spark: SparkSession, root: str, ingested_at=None, url_prefix: str = DEFAULT_URL_PREFIX) -> DataFrame:
    pages = landed_pages(spark, root)
    stamp = ingested_at or run_timestamp(pages)
    return R.project_rows(R.with_fund_dates(R.decode_text(_valid(spark, root))), stamp, url_prefix)


def funder_filter(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER) -> DataFrame:
    return R.funder_filter(_valid(spark, root), funder).select("file_path", "position", "project_id", "lead_funder")


def tag_projects(spark: SparkSession, root: str, cache: str = "full") -> DataFrame:
    decoded = R.decode_text(_valid(spark, root, cache))
    return tag_records(decoded, keyword_matcher(taxonomy(spark, root)), ["file_path", "position", "project_id"])


def taxonomy_load(spark: SparkSession, root: str) -> DataFrame:
    return taxonomy(spark, root)


def page_earliest_date(spark: SparkSession, root: str, cache: str = "recent") -> DataFrame:
    return P.page_earliest_date(landed_pages(spark, root, cache))


def recent_pages_scan(spark: SparkSession, root: str, since=None, max_pages: int | None = None) -> DataFrame:
    pages = read_table(spark, root, GRANT_PAGES)
    return P.recent_pages_scan(pages, since, max_pages) if since else P.recent_pages_scan(pages, max_pages=max_pages)
