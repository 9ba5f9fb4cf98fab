"""Landed API pages: envelope checks, record lists and page selection.

A landing zone holds one JSON file per API page (``full/page_NNNN.json`` for the
paged crawl, ``recent/page_NNNN.json`` for the newest-first crawl). As a table it has
the columns ``file_path, cache, page_num, landed_at, body``; :func:`read_page_files`
builds the same rows from raw files. Bodies are parsed once into VARIANT and checked
in the JVM, so a cut-short or odd page is routed to the rejects instead of aborting
the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.config import DEFAULT_RECENT_SINCE
from grantscope.functions import variant as V
from grantscope.functions.dates import date_lit, epoch_ms_to_date

PAGE_COUNTERS = [("page", "page"), ("size", "size"), ("totalPages", "total_pages"), ("totalSize", "total_size")]


def read_page_files(spark: SparkSession, landing: str, cache: str | None = None) -> DataFrame:
    """Read landed ``page_NNNN.json`` files into page rows.

    Each file is one indented JSON document, so it is read whole
    (``wholetext``); the cache is the parent folder and the page number comes from
    the file name.
    """
    pattern = f"{landing.rstrip('/')}/{cache or '*'}/page_*.json"
    raw = spark.read.option("wholetext", "true").text(pattern)
    path = F.col("_metadata.file_path")
    return raw.select(
        F.regexp_extract(path, r"([^/]+/page_[0-9]+\.json)$", 1).alias("file_path"),
        F.regexp_extract(path, r"([^/]+)/page_[0-9]+\.json$", 1).alias("cache"),
        F.regexp_extract(path, r"page_([0-9]+)\.json$", 1).cast("long").alias("page_num"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def _counter_error(doc: Column, name: str) -> Column:
    member = V.field(doc, name)
    return F.when(
        V.is_absent_or_null(member),
        F.when(~V.is_object(doc), F.lit("envelope is not a JSON object")).otherwise(F.lit(f"{name} is missing")),
    ).when(~V.is_integer_like(member, allow_bool=False), F.lit(f"{name} is not an integer"))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse and check each page envelope.

    Adds ``is_valid``, the four counters, ``record_count``, ``records``
    (``array<variant>``, NULL for invalid pages) and ``error`` (NULL exactly when
    valid). A page is valid when its body is one JSON object whose ``page``, ``size``,
    ``totalPages`` and ``totalSize`` are integer-valued and whose ``project`` is a list
    or absent (an empty list).
    """
    parsed = V.with_parsed_json(pages, "body", "_doc")
    d = F.col("_doc")
    project = V.field(d, "project")
    project_list = V.as_array(project)
    error = F.coalesce(
        F.when(d.isNull(), F.lit("body is not valid JSON")),
        *[_counter_error(d, name) for name, _ in PAGE_COUNTERS],
        F.when(project.isNotNull() & project_list.isNull(), F.lit("project is not a list")),
    )
    checked = parsed.withColumn("error", error).withColumn("is_valid", F.col("error").isNull())
    valid = F.col("is_valid")
    return checked.select(
        *[c for c in pages.columns if c != "body"],
        "is_valid",
        *[F.when(valid, V.integer_value(V.field(d, name), allow_bool=False)).alias(col) for name, col in PAGE_COUNTERS],
        F.when(valid, F.coalesce(F.size(project_list), F.lit(0)).cast("long")).alias("record_count"),
        F.when(valid, F.coalesce(project_list, F.array().cast("array<variant>"))).alias("records"),
        "error",
    )


def page_json_scan(pages: DataFrame) -> DataFrame:
    """One row per landed file with its envelope check."""
    return parse_pages(pages).select(
        "file_path", "cache", "page_num", "is_valid", "page", "size", "total_pages", "total_size",
        "record_count", "error",
    )


def rejected_pages(pages: DataFrame) -> DataFrame:
    """Files whose envelope is unreadable or incomplete, with the reason."""
    return (
        parse_pages(pages)
        .where(~F.col("is_valid"))
        .select("file_path", "cache", "page_num", F.col("error").alias("reason"))
    )


def explode_records(parsed_pages: DataFrame) -> DataFrame:
    """One row per element of each valid page's record list, as VARIANT.

    Columns: ``file_path, page_num, position`` (0-based) and ``record``.
    """
    exploded = parsed_pages.select("file_path", "page_num", F.posexplode_outer("records").alias("position", "record"))
    return exploded.where(F.col("position").isNotNull())


def explode_projects(pages: DataFrame) -> DataFrame:
    """The exploded records with each element written back as JSON text."""
    return explode_records(parse_pages(pages)).select(
        "file_path", "page_num", "position", F.to_json("record").alias("record")
    )


def fund_link_starts(record: Column) -> Column:
    """Integer-valued ``start`` of every FUND link of a record (NULLs kept)."""
    links = F.try_variant_get(record, "$.links.link", "array<variant>")
    fund = F.filter(links, lambda link: V.string_value(V.field(link, "rel")) == "FUND")
    return F.transform(fund, lambda link: V.integer_value(V.field(link, "start"), allow_bool=False))


def _with_earliest_date(pages: DataFrame) -> DataFrame:
    parsed = parse_pages(pages)
    starts = F.flatten(F.transform("records", lambda r: F.coalesce(fund_link_starts(r), F.array().cast("array<bigint>"))))
    earliest = F.array_min(F.filter(starts, lambda s: s.isNotNull() & (s != 0)))
    return parsed.select("file_path", "page_num", "is_valid", epoch_ms_to_date(earliest).alias("earliest_date"))


def page_earliest_date(pages: DataFrame) -> DataFrame:
    """Earliest FUND-link start date of each page with a valid envelope.

    Every record that is an object with a ``links.link`` list counts, valid or not;
    NULL and 0 starts are skipped and the top-level ``start`` is ignored.
    """
    return _with_earliest_date(pages).where(F.col("is_valid")).drop("is_valid")


def recent_stop_page(pages: DataFrame, since=DEFAULT_RECENT_SINCE) -> int | None:
    """The first page (by number) whose earliest FUND date is before ``since``.

    One small aggregate; the returned number becomes a literal filter, so the scan
    that follows reads only the selected pages.
    """
    stop = (
        page_earliest_date(pages)
        .where(F.col("earliest_date") < date_lit(since))
        .agg(F.min("page_num").alias("stop"))
        .first()
    )
    return None if stop is None else stop["stop"]


def select_pages(pages: DataFrame, max_pages: int | None = None, stop: int | None = None) -> DataFrame:
    """Pages numbered up to ``max_pages`` (0 or None: all) and up to ``stop``.

    Both bounds are literals, so the filter reaches the Parquet scan.
    """
    if max_pages:
        pages = pages.where(F.col("page_num") <= F.lit(int(max_pages)))
    if stop is not None:
        pages = pages.where(F.col("page_num") <= F.lit(int(stop)))
    return pages


def recent_pages(pages: DataFrame, since=DEFAULT_RECENT_SINCE, max_pages: int | None = None) -> DataFrame:
    """The recent-cache page rows a recent-mode run reads."""
    recent = pages.where(F.col("cache") == "recent")
    return select_pages(recent, max_pages, recent_stop_page(recent, since))


def recent_pages_scan(pages: DataFrame, since=DEFAULT_RECENT_SINCE, max_pages: int | None = None) -> DataFrame:
    """Recent-mode pages to read: in page order up to the first one reaching back
    before ``since`` (that page included whole), or all pages if none does.

    Pages with an invalid envelope are kept when in range and never stop the scan.
    """
    return _with_earliest_date(recent_pages(pages, since, max_pages)).drop("is_valid")
