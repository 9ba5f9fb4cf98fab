"""Batch ingest of landed pages into the raw tag and project tables.

Page scan -> envelope check -> explode -> record check -> (funder) -> entity decoding
-> fund dates -> tagging, all narrow transformations: the first shuffle is the sort
of the export. A job parses each page once (:func:`read_landing`); project rows, tag rows,
rejects and counts all come from what that parse left, which no longer holds the texts.
Each job returns its run's rows; sinks are side outputs.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.config import DEFAULT_FUNDER, DEFAULT_RECENT_SINCE, DEFAULT_URL_PREFIX
from grantscope.functions.dates import newest_instant, timestamp_lit
from grantscope.operators import records as R
from grantscope.operators.marts import sorted_tag_order
from grantscope.operators.tagging import keyword_matcher, tag_records, with_tags
from grantscope.session import run_dir, shared_dir
from grantscope.sinks import csv as csv_sink
from grantscope.sinks.tables import PROJECT_COLUMNS, TAG_COLUMNS, load_rows
from grantscope.sources import pages as P
from grantscope.sources.tables import GRANT_PAGES, KEYWORD_TAXONOMY, read_table, spread
from grantscope.sources.taxonomy import taxonomy_load

log = logging.getLogger(__name__)

SOURCE_ORDER = ["page_num", "file_path", "position"]
TAGGED_COLUMNS = ["project_id", "title", "status", "lead_funder", "grant_category", "start_date", "end_date"]


def landed_pages(spark: SparkSession, root: str, cache: str = "full", max_pages: int | None = None) -> DataFrame:
    """Landed page rows of one cache, optionally only the first ``max_pages`` pages."""
    pages = read_table(spark, root, GRANT_PAGES)
    if cache:
        pages = pages.where(F.col("cache") == F.lit(cache))
    return P.select_pages(pages, max_pages)


def run_timestamp(pages: DataFrame) -> dt.datetime:
    """Default run time: the landing time of the newest page read.

    Re-running an unchanged landing zone then reproduces its rows exactly; pass an
    explicit ``ingested_at`` to stamp a run with the clock instead.
    """
    return newest_instant(pages, "landed_at") or dt.datetime.now(dt.timezone.utc)


def checked_elements(pages: DataFrame) -> DataFrame:
    """Every exploded record of the valid pages, typed and marked valid or not."""
    return R.check_records(P.explode_records(P.parse_pages(spread(pages))))


def prepared_records(pages: DataFrame, funder: str | None = None) -> DataFrame:
    """Valid records (of ``funder`` when given), entity-decoded and dated."""
    valid = R.valid_records(checked_elements(pages))
    if funder is not None:
        valid = R.funder_filter(valid, funder)
    return R.with_fund_dates(R.decode_text(valid))


def taxonomy(spark: SparkSession, root: str) -> DataFrame:
    return taxonomy_load(read_table(spark, root, KEYWORD_TAXONOMY))


def _raw_tags(tagged: DataFrame, ingested_at, url_prefix: str) -> DataFrame:
    """The 12 raw tag columns, after the source position columns."""
    return tagged.select(
        *SOURCE_ORDER,
        *TAG_COLUMNS[:9],
        "found_in",
        R.project_url(F.col("project_id"), url_prefix).alias("project_url"),
        timestamp_lit(ingested_at).alias("ingested_at"),
    )


def tag_rows(
    records: DataFrame,
    taxonomy_pairs: DataFrame,
    ingested_at,
    url_prefix: str = DEFAULT_URL_PREFIX,
) -> DataFrame:
    """Raw tag rows (the 12 tag columns) of decoded records plus the source position columns."""
    tagged = tag_records(records, keyword_matcher(taxonomy_pairs), SOURCE_ORDER + TAGGED_COLUMNS)
    return _raw_tags(tagged, ingested_at, url_prefix)


def read_landing(pages: DataFrame, taxonomy_pairs: DataFrame, funder: str | None = None) -> DataFrame:
    """All that an ingest takes from landed pages, from one parse, without the long texts.

    One row per record, and one without a ``position`` for a page that has none:
    ``file_path, cache, page_num, page_error`` (NULL for a valid page), ``position, is_valid,
    reason, record`` (the JSON text of an invalid record), the fields of a project row and
    ``tags``. With ``funder``, only its records are ``wanted``, decoded and tagged.
    """
    parsed = P.parse_pages(spread(pages)).withColumnRenamed("error", "page_error")
    page = ["file_path", "cache", "page_num", "page_error"]
    checked = R.check_records(parsed.select(*page, F.posexplode_outer("records").alias("position", "record")), [*page, "position"])
    wanted = F.col("is_valid") if funder is None else F.col("is_valid") & F.col("lead_funder").eqNullSafe(F.lit(funder))
    checked = checked.withColumn("wanted", wanted)
    records = checked.withColumns({c: F.when(F.col("wanted"), F.col(c)) for c in R.DECODED_COLUMNS})
    tagged = with_tags(R.with_fund_dates(R.decode_text(records)), keyword_matcher(taxonomy_pairs))
    rejected = F.col("position").isNotNull() & ~F.col("is_valid")
    return tagged.select(
        *page, "position", "is_valid", "wanted",
        F.when(rejected, F.col("reason")).alias("reason"),
        F.when(rejected, F.to_json("record")).alias("record"),
        *TAGGED_COLUMNS, "department", "tags",
    )


def landing_tags(landing: DataFrame, ingested_at, url_prefix: str = DEFAULT_URL_PREFIX, funder: str | None = None) -> DataFrame:
    """Raw tag rows of :func:`read_landing`, of one funder when given."""
    wanted = landing.where("wanted")
    if funder is not None:
        wanted = R.funder_filter(wanted, funder)
    return _raw_tags(wanted.select(*SOURCE_ORDER, *TAGGED_COLUMNS, F.inline("tags")), ingested_at, url_prefix)


def quarantine(landing: DataFrame, folder: str) -> dict[str, int]:
    """Add the rejected pages and records of :func:`read_landing` to ``folder``, each with its reason.

    Returns the numbers of ``records``, ``skipped`` records and rejected ``pages``, which are also logged.
    """
    pages = landing.where("page_error is not null")
    pages.select("file_path", "cache", "page_num", F.col("page_error").alias("reason")).write.mode("append").parquet(f"{folder}/rejected_pages")
    records = landing.where("reason is not null")
    records.select(*R.REJECTED_COLUMNS).write.mode("append").parquet(f"{folder}/rejected_records")
    counts = landing.agg(
        F.count("position").alias("records"), F.count("reason").alias("skipped"), F.count("page_error").alias("pages")
    ).first().asDict()
    log.info("read %(records)d records; skipped %(skipped)d invalid records and %(pages)d pages", counts)
    return counts


def funder_tag_rows(spark, root, pages=None, funder=DEFAULT_FUNDER, ingested_at=None, url_prefix=DEFAULT_URL_PREFIX):
    pages = landed_pages(spark, root) if pages is None else pages
    stamp = ingested_at or run_timestamp(pages)
    return tag_rows(prepared_records(pages, funder), taxonomy(spark, root), stamp, url_prefix)


def export_tags(rows: DataFrame, folder: str, run_time: dt.datetime, stem: str = "funder_tags") -> str:
    """Write tag rows as one CSV in export order (newest start first)."""
    return csv_sink.write_csv(rows.select(*TAG_COLUMNS), folder, stem, run_time, sorted_tag_order())


def store_landing(spark: SparkSession, root: str, pages: DataFrame, funder: str | None, rejects_dir: str) -> DataFrame:
    """:func:`read_landing`, stored so that it can be read many times, with its rejects in ``rejects_dir``."""
    shared_dir(spark)
    landing = read_landing(pages, taxonomy(spark, root), funder).checkpoint()
    quarantine(landing, rejects_dir)
    return landing


def ingest_funder_tags(
    spark: SparkSession,
    root: str,
    funder: str = DEFAULT_FUNDER,
    ingested_at=None,
    url_prefix: str = DEFAULT_URL_PREFIX,
    overwrite: bool = False,
    allow_empty: bool = False,
    target: str | None = None,
    export_dir: str | None = None,
    rejects_dir: str | None = None,
    landing: DataFrame | None = None,
) -> DataFrame:
    """Landed full-cache pages -> one-funder tag rows, loaded and exported.

    Appends the rows to the one-funder raw tag table ``target`` (emptied first only
    with ``overwrite``), writes the run as one CSV in ``export_dir`` and the pages and
    records that can't be read to ``rejects_dir``. Folders default to a fresh run folder.
    A stored ``landing`` (:func:`store_landing`) saves the parse; its rejects are left to
    whoever made it. Returns the run's rows.
    """
    folder = run_dir(spark, "ingest_funder_tags")
    pages = landed_pages(spark, root)
    stamp = ingested_at or run_timestamp(pages)
    if landing is None:
        landing = store_landing(spark, root, pages, funder, rejects_dir or folder)
    rows = landing_tags(landing, stamp, url_prefix, funder)
    loaded = load_rows(rows, target or f"{folder}/funder_tag_loads", TAG_COLUMNS, SOURCE_ORDER + ["keyword"], overwrite, allow_empty)
    if loaded:
        export_tags(rows, export_dir or f"{folder}/exports", stamp)
    return rows.select(*TAG_COLUMNS)


def ingest_all_projects(
    spark: SparkSession,
    root: str,
    ingested_at=None,
    url_prefix: str = DEFAULT_URL_PREFIX,
    overwrite: bool = False,
    allow_empty: bool = False,
    project_target: str | None = None,
    tag_target: str | None = None,
    export_dir: str | None = None,
    rejects_dir: str | None = None,
    landing: DataFrame | None = None,
    return_tags: bool = False,
) -> DataFrame:
    """One pass over the full-cache pages -> wide project rows and all-funder tags.

    Both outputs are loaded and exported, as CSV in parts, since they grow with all funders.
    ``landing`` and ``rejects_dir`` are those of :func:`ingest_funder_tags`. Returns the run's
    project rows (or, with ``return_tags``, its tag rows).
    """
    folder = run_dir(spark, "ingest_all_projects")
    pages = landed_pages(spark, root)
    stamp = ingested_at or run_timestamp(pages)
    if landing is None:
        landing = store_landing(spark, root, pages, None, rejects_dir or folder)
    projects = R.project_rows(landing.where("wanted"), stamp, url_prefix, keep=SOURCE_ORDER)
    tags = landing_tags(landing, stamp, url_prefix)
    exports = export_dir or f"{folder}/exports"
    if load_rows(projects, project_target or f"{folder}/project_loads", PROJECT_COLUMNS, SOURCE_ORDER, overwrite, allow_empty):
        csv_sink.write_csv_parts(projects.select(*PROJECT_COLUMNS), exports, "all_projects", stamp, ["project_id"])
    if load_rows(tags, tag_target or f"{folder}/all_tag_loads", TAG_COLUMNS, SOURCE_ORDER + ["keyword"], overwrite, True):
        csv_sink.write_csv_parts(tags.select(*TAG_COLUMNS), exports, "all_tags", stamp, sorted_tag_order())
    return tags.select(*TAG_COLUMNS) if return_tags else projects.select(*PROJECT_COLUMNS)


def recent_pages(spark: SparkSession, root: str, since=DEFAULT_RECENT_SINCE, max_pages: int | None = None) -> DataFrame:
    """Landed recent-mode pages, up to the first that reaches back before ``since``."""
    return P.recent_pages(read_table(spark, root, GRANT_PAGES), since, max_pages)


def recent_ingest(
    spark: SparkSession,
    root: str,
    since=DEFAULT_RECENT_SINCE,
    funder: str = DEFAULT_FUNDER,
    ingested_at=None,
    url_prefix: str = DEFAULT_URL_PREFIX,
    max_pages: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Recent-mode ingest: the recent cache, newest starts first, up to the first page
    that reaches back before ``since``; rows are appended, never overwriting."""
    folder = run_dir(spark, "recent_ingest")
    recent = recent_pages(spark, root, since, max_pages)
    stamp = ingested_at or run_timestamp(recent)
    rows = landing_tags(store_landing(spark, root, recent, funder, folder), stamp, url_prefix)
    load_rows(rows, target or f"{folder}/funder_tag_loads", TAG_COLUMNS, SOURCE_ORDER + ["keyword"], False, True)
    return rows.select(*TAG_COLUMNS)


def page_limit(spark: SparkSession, root: str, max_pages: int | None = 10, **params) -> DataFrame:
    """Development run: the one-funder ingest over full-cache pages numbered up to N."""
    pages = landed_pages(spark, root, max_pages=max_pages)
    return funder_tag_rows(spark, root, pages=pages, **params).select(*TAG_COLUMNS)
