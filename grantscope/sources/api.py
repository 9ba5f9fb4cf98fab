"""The paged grants API: crawls that land pages in a table and can be stopped at any time.

A crawl fetches page 1, learns the page count from it, then fetches the other pages in waves
of bounded size. Every wave is a load of the landing table, so what has landed stays, and a
restart fetches only what is missing. A page that fails is given up after some attempts and
keeps no other from landing.

How a page is fetched is a function from page numbers to page rows, so the same crawl reads the
live API (``fetch_pages``) or a stored archive of its answers (``archived_pages``). Live
requests run in Spark tasks: the number of partitions bounds the request rate, and each task
waits between requests.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.functions.variant import with_parsed_json
from grantscope.session import run_dir
from grantscope.sinks import manifest
from grantscope.sources.pages import parse_pages, recent_stop_page

log = logging.getLogger(__name__)

PAGE_SCHEMA = "file_path string, cache string, page_num long, landed_at timestamp, body string"
WAVE_PAGES = 500
ACCEPT = "application/json"
Transport = Callable[[str, dict], tuple[int, str]]
Fetch = Callable[[DataFrame], DataFrame]  # page numbers to page rows, without a body where a page failed


def http_get(url: str, params: dict, timeout: float = 30.0) -> tuple[int, str]:
    """GET ``url`` with query ``params``; returns (status, body)."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    request = urllib.request.Request(full, headers={"Accept": ACCEPT})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, ""


def fetch_with_retry(transport: Transport, url: str, params: dict, attempts: int = 3, backoff: float = 2.0) -> str | None:
    """One page's JSON text, or None if it is given up.

    Timeouts, lost connections and the answers 429 and 5xx are tried again after 2 s, then 4 s.
    """
    for attempt in range(attempts):
        try:
            status, body = transport(url, params)
        except OSError as err:  # urllib's errors and timeouts among them
            status, body = str(err) or type(err).__name__, ""
        if status == 200:
            return body if _is_json(body) else None
        if isinstance(status, int) and status != 429 and status < 500:
            break
        if attempt < attempts - 1:
            time.sleep(backoff * (2**attempt))
    log.warning("page request %s given up: %s", params, status)
    return None


def _is_json(body: str) -> bool:
    try:
        json.loads(body)
    except ValueError:
        return False
    return True


def missing_pages(landed_full: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Page numbers 2..count of the full crawl that have no landed file.

    The count is ``totalPages`` of a valid page 1; without one nothing is listed.
    A landed page counts even when its body is invalid.
    """
    spark = landed_full.sparkSession
    first = parse_pages(landed_full.where(F.col("page_num") == 1)).where(F.col("is_valid"))
    total = first.agg(F.max("total_pages")).first()[0]
    if total is None:
        return spark.createDataFrame([], "page_num long")
    count = min(total, max_pages) if max_pages else total
    wanted = spark.range(2, count + 1).select(F.col("id").alias("page_num"))
    landed = landed_full.select("page_num").distinct()
    return wanted.join(landed, "page_num", "left_anti")


def file_path(cache: str, page_num: Column) -> Column:
    """The name of a landed page, its number padded to at least four digits."""
    return F.concat(F.lit(f"{cache}/"), F.format_string("page_%04d.json", page_num))


def fetch_pages(
    page_nums: DataFrame,
    base_url: str,
    cache: str = "full",
    page_size: int = 20,
    extra_params: dict | None = None,
    transport: Transport = http_get,
    delay: float = 0.25,
    backoff: float = 2.0,
) -> DataFrame:
    """Fetch the listed pages in Spark tasks, as page rows; a page that was given up has no body.

    ``delay`` is the pause between requests of a task, ``backoff`` the first retry wait.
    """
    params = dict(extra_params or {})
    url = f"{base_url.rstrip('/')}/projects"

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n in batch["page_num"].tolist():
                body = fetch_with_retry(transport, url, {"p": n, "s": page_size, **params}, backoff=backoff)
                yield pd.DataFrame({"page_num": [n], "landed_at": [dt.datetime.now(dt.timezone.utc)], "body": [body]})
                time.sleep(delay)

    fetched = page_nums.mapInPandas(fetch, "page_num long, landed_at timestamp, body string")
    return fetched.select(file_path(cache, F.col("page_num")).alias("file_path"), F.lit(cache).alias("cache"), "page_num", "landed_at", "body")


def archived_pages(archive: DataFrame, group: int = WAVE_PAGES) -> Fetch:
    """Answers from stored pages of one cache instead of the live API; cut-short bodies count as failures.

    The archive is parsed once and kept in folders of ``group`` page numbers, so a wave reads only
    the folders of its own pages, however large the archive is.
    """
    spark = archive.sparkSession
    folder = F.floor((F.col("page_num") - 2) / group)  # as the waves, which begin with page 2
    served = with_parsed_json(archive.select("file_path", "cache", "page_num", "body"), "body", "_doc").where("_doc is not null")
    served = served.select("file_path", "cache", "page_num", "body", folder.alias("page_group"))
    path = f"{run_dir(spark, 'archived_pages')}/answers"
    served.repartition("page_group").write.partitionBy("page_group").parquet(path)
    answers = spark.read.schema("file_path string, cache string, page_num long, body string, page_group long").parquet(path)

    def fetch(page_nums: DataFrame) -> DataFrame:
        groups = [r[0] for r in page_nums.select(folder).distinct().collect()]  # one or two for a wave
        found = answers.where(F.col("page_group").isin(groups)).withColumn("landed_at", F.current_timestamp())
        return page_nums.join(found, "page_num", "left").select("file_path", "cache", "page_num", "landed_at", "body")

    return fetch


def landed_pages(spark: SparkSession, landing: str, cache: str) -> DataFrame:
    """The pages of one cache in the landing table; none if there is no table yet."""
    if not manifest.has_rows(spark, landing):
        return spark.createDataFrame([], PAGE_SCHEMA)
    return manifest.read_loads(spark, landing).where(F.col("cache") == cache)


def _land(asked: DataFrame, fetch: Fetch, landing: str, since: dt.date | None) -> int | None:
    """Fetch pages and land those that were served; returns the page that ends the crawl, if any.

    With ``since``, the first page that reaches back before it is the last to land.
    """
    spark = asked.sparkSession
    answers = fetch(asked).checkpoint()
    served = answers.where(F.col("body").isNotNull())
    stop = recent_stop_page(served, since) if since else None
    if stop is not None:
        served = served.where(F.col("page_num") <= stop)
    landed, given_up = answers.agg(F.count("body"), F.count_if(F.col("body").isNull())).first()
    log.info("%d pages given up in this wave", given_up)
    if landed:
        manifest.append_rows(served, landing)
    return stop


def crawl(
    spark: SparkSession, fetch: Fetch, landing: str, cache: str = "full", max_pages: int | None = None,
    since: dt.date | None = None, wave: int = WAVE_PAGES, partitions: int = 4,
) -> DataFrame:
    """Land every page of the listing that is not in the table ``landing`` yet; returns the landed pages.

    The count comes from page 1, capped by ``max_pages`` (0 or None: all). With ``since``, the
    listing is sorted by start, newest first, and the crawl ends with the first page that reaches
    back before that date; no later page lands, even if it was fetched in the same wave.
    """
    landed = landed_pages(spark, landing, cache)
    stop = recent_stop_page(landed, since) if since else None
    if landed.where("page_num = 1").isEmpty():
        stop = _land(spark.range(1, 2).select(F.col("id").alias("page_num")), fetch, landing, since) or stop
    todo = missing_pages(landed_pages(spark, landing, cache), max_pages)
    if stop is not None:
        todo = todo.where(F.col("page_num") < stop)
    todo = todo.checkpoint()
    for number in sorted(r[0] for r in todo.select(F.floor((F.col("page_num") - 2) / wave)).distinct().collect()):
        first = 2 + number * wave
        asked = todo.where(F.col("page_num").between(first, first + wave - 1))
        if _land(asked.repartition(partitions), fetch, landing, since) is not None:
            break
    return landed_pages(spark, landing, cache)
