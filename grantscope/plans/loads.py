"""Multi-step load jobs: crawl resume, chunked backfill, stream publish, history
accumulation and the weekly refresh of every table."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope import config as C
from grantscope.functions.dates import newest_instant
from grantscope.operators import marts as M
from grantscope.operators import staging as S
from grantscope.plans import checks, ingest
from grantscope.plans.streams import TAG_SCHEMA, stream_tag_events
from grantscope.session import hadoop_fs, run_dir
from grantscope.sinks import manifest
from grantscope.sinks.tables import TAG_COLUMNS, continue_table, read_stored, replace_mart
from grantscope.sources import api
from grantscope.sources.tables import (
    ALL_TAG_LOADS, FUNDER_TAG_LOADS, GRANT_PAGES, PROJECT_LOADS, read_table,
)

log = logging.getLogger(__name__)

COMMITS_AT_ONCE = 4


def resume_missing_pages(spark: SparkSession, root: str, max_pages: int | None = None) -> DataFrame:
    """Full-crawl page numbers a restart still has to fetch."""
    landed = read_table(spark, root, GRANT_PAGES).where(F.col("cache") == "full")
    return api.missing_pages(landed, max_pages)


def full_crawl(spark: SparkSession, root: str, max_pages: int | None = None, landing: str | None = None, wave: int = api.WAVE_PAGES) -> DataFrame:
    """Crawl the archived answers of the full listing into ``landing``, by default a new landing table."""
    archive = read_table(spark, root, GRANT_PAGES).where(F.col("cache") == "full")
    landed = api.crawl(spark, api.archived_pages(archive, wave), landing or f"{run_dir(spark, 'full_crawl')}/grant_pages", "full", max_pages, wave=wave)
    return landed.select("file_path", "page_num", "body")


def recent_crawl(
    spark: SparkSession, root: str, since=C.DEFAULT_RECENT_SINCE, max_pages: int | None = None, landing: str | None = None,
    wave: int = 10,
) -> DataFrame:
    """Crawl the archived answers of the newest-first listing, up to the first page that reaches back before ``since``.

    Waves are small, since what is fetched after that page is thrown away.
    """
    archive = read_table(spark, root, GRANT_PAGES).where(F.col("cache") == "recent")
    landing = landing or f"{run_dir(spark, 'recent_crawl')}/grant_pages"
    landed = api.crawl(spark, api.archived_pages(archive, wave), landing, "recent", max_pages, since, wave)
    return landed.select("file_path", "page_num", "body")


def _finished(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write completed, in name order."""
    fs, jpattern = hadoop_fs(spark, f"{pattern}/_SUCCESS")
    return sorted(str(s.getPath().getParent()) for s in fs.globStatus(jpattern) or [])


def _backfilled_files(spark: SparkSession, run: str) -> DataFrame:
    """The landed files that the commits of a backfill cover."""
    ledgers = _finished(spark, f"{run}/commit-*/files")
    return spark.read.schema("file_path string").parquet(*ledgers) if ledgers else spark.createDataFrame([], "file_path string")


def chunked_backfill(
    spark: SparkSession,
    root: str,
    funder: str = C.DEFAULT_FUNDER,
    url_prefix: str = C.DEFAULT_URL_PREFIX,
    target: str | None = None,
    pages_per_commit: int = C.BACKFILL_PAGES_PER_COMMIT,
    restart: bool = False,
    max_commits: int | None = None,
) -> DataFrame:
    """Backfill one-funder tag rows in commits of at most ``pages_per_commit`` page numbers.

    Each backfill has a folder ``run-N`` in ``target``, and each commit one in there: first
    the tag ``rows``, then the landed ``files`` they came from, which makes the commit
    count. A ``restart`` continues the newest backfill with all files that no commit covers,
    among them pages that landed late; otherwise a new backfill begins, and the rows of the
    one before stay readable where they are. The open pages are first laid out in one folder for each
    commit, so that a commit reads only its own; some commits run at once. ``max_commits`` stops early, as an interrupted
    run would. Returns the rows of all commits.
    """
    table = target or f"{run_dir(spark, 'chunked_backfill')}/funder_tag_loads"
    runs = sorted({path.rsplit("/", 3)[1] for path in _finished(spark, f"{table}/run-*/commit-*/files")})
    number = int(runs[-1].removeprefix("run-")) if runs else 0
    run = f"{table}/run-{number if restart and runs else number + 1:06d}"
    pages = ingest.landed_pages(spark, root)
    open_pages = pages.join(_backfilled_files(spark, run), "file_path", "left_anti")
    part = F.floor((F.col("page_num") - 1) / pages_per_commit)
    parts = sorted(r[0] for r in open_pages.select(part).distinct().collect())[:max_commits]
    taxonomy_pairs = ingest.taxonomy(spark, root)
    batches = f"{run_dir(spark, 'backfill_batches')}/pages"
    laid_out = open_pages.select(*pages.columns, part.alias("commit_part")).where(F.col("commit_part").isin(parts))
    laid_out.repartition("commit_part").write.partitionBy("commit_part").parquet(batches)

    def commit_part(k: int) -> None:
        batch = spark.read.schema(pages.schema).parquet(f"{batches}/commit_part={k}")
        commit = f"{run}/commit-{uuid.uuid4().hex}"
        stamp = dt.datetime.now(dt.timezone.utc)
        rows = ingest.tag_rows(ingest.prepared_records(batch, funder), taxonomy_pairs, stamp, url_prefix)
        rows.select(*TAG_COLUMNS).write.parquet(f"{commit}/rows")
        batch.select("file_path").write.parquet(f"{commit}/files")

    with ThreadPoolExecutor(COMMITS_AT_ONCE) as pool:
        list(pool.map(inheritable_thread_target(spark)(commit_part), parts))
    written = [path.removesuffix("files") + "rows" for path in _finished(spark, f"{run}/commit-*/files")]
    return spark.read.schema(TAG_SCHEMA).parquet(*written) if written else spark.createDataFrame([], TAG_SCHEMA)


def publish_messages(records: DataFrame) -> DataFrame:
    """Keyed JSON messages of decoded, dated records; every NULL is written out."""
    value = F.struct(
        F.col("project_id").alias("id"), "title", "status",
        F.col("lead_funder").alias("leadFunder"), F.col("grant_category").alias("grantCategory"),
        F.col("abstract_text").alias("abstractText"), F.col("tech_abstract_text").alias("techAbstractText"),
        F.col("potential_impact").alias("potentialImpact"),
        F.col("fund_start_ms").alias("start"), F.col("fund_end_ms").alias("end"),
    )
    return records.select(
        F.col("project_id").alias("event_key"), F.to_json(value, {"ignoreNullFields": "false"}).alias("event_value")
    )


def publish_projects(
    spark: SparkSession, root: str, funder: str = C.DEFAULT_FUNDER, kafka_servers: str | None = None,
    topic: str = "grant-projects", out: str | None = None,
) -> DataFrame:
    """Publish each valid one-funder project of the landed pages as a keyed message.

    With ``kafka_servers`` the messages go to ``topic`` with acknowledgement from all
    replicas and 5 retries; otherwise they are written to a message folder. The
    messages sent are counted with an observation on the write.
    """
    from pyspark.sql import Observation

    messages = publish_messages(ingest.prepared_records(ingest.landed_pages(spark, root), funder))
    sent = Observation("published")
    observed = messages.observe(sent, F.count(F.lit(1)).alias("sent"))
    folder = out or f"{run_dir(spark, 'publish_projects')}/messages"
    try:
        if kafka_servers:
            (observed.select(F.col("event_key").alias("key"), F.col("event_value").alias("value"))
             .write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("topic", topic)
             .option("kafka.acks", "all").option("kafka.retries", "5").save())
        else:
            observed.write.mode("overwrite").parquet(folder)
    except Exception:
        log.error("publishing to %s failed after Spark's task retries", topic if kafka_servers else folder)
        raise
    log.info("published %d messages, 0 failed", sent.get.get("sent", 0))
    return messages if kafka_servers else spark.read.parquet(folder)


def accumulate_ingestions(
    spark: SparkSession, root: str, funder: str = C.DEFAULT_FUNDER, url_prefix: str = C.DEFAULT_URL_PREFIX,
    full_ingested_at=None, recent_ingested_at=None,
) -> DataFrame:
    """Stored one-funder history plus a full run, a recent run and the streamed rows,
    every row kept with its source."""
    history = read_stored(spark, f"{root.rstrip('/')}/{FUNDER_TAG_LOADS}.parquet", TAG_COLUMNS)
    full_pages = ingest.landed_pages(spark, root)
    full_at = full_ingested_at or ingest.run_timestamp(full_pages)
    recent_at = recent_ingested_at or (full_at + dt.timedelta(seconds=1))
    full = ingest.funder_tag_rows(spark, root, pages=full_pages, funder=funder, ingested_at=full_at, url_prefix=url_prefix)
    recent = ingest.funder_tag_rows(spark, root, ingest.recent_pages(spark, root), funder, recent_at, url_prefix)
    recent = recent.select(*TAG_COLUMNS)
    streamed = stream_tag_events(spark, root, url_prefix)
    return S.accumulate({"history": history, "full": full, "recent": recent, "stream": streamed})


class Refresh(NamedTuple):
    """What a weekly run gives back: the rebuilt signal mart and the results of the three checks."""

    signal: DataFrame
    not_null: DataFrame
    unique: DataFrame
    accepted_values: DataFrame


def refresh_warehouse(
    spark: SparkSession, root: str, funder: str = C.DEFAULT_FUNDER, ingested_at=None, as_of=None,
    url_prefix: str = C.DEFAULT_URL_PREFIX, warehouse: str | None = None,
) -> Refresh:
    """The weekly run: ingest both branches, rebuild staging and the five marts, check.

    Each landed page is parsed once for both branches. Raw tables are appended in ``warehouse``
    (by default a fresh run folder), where a missing one goes on from the stored table. Marts are
    published only after both ingests succeeded; the check results are kept beside them.
    ``ingested_at`` defaults to a time after every stored load.
    """
    folder = warehouse or run_dir(spark, "refresh_all")
    for name in (FUNDER_TAG_LOADS, ALL_TAG_LOADS, PROJECT_LOADS):
        if not manifest.has_rows(spark, f"{folder}/{name}"):
            continue_table(spark, root, name, f"{folder}/{name}")
    tables = {n: f"{folder}/{n}" for n in (FUNDER_TAG_LOADS, ALL_TAG_LOADS, PROJECT_LOADS)}
    pages = ingest.landed_pages(spark, root)
    if ingested_at is None:
        stored = [newest_instant(manifest.read_loads(spark, t), "ingested_at") for t in tables.values()]
        ingested_at = max([ingest.run_timestamp(pages), *(t + dt.timedelta(seconds=1) for t in stored if t)])
    landing = ingest.store_landing(spark, root, pages, None, folder)
    exports = f"{folder}/exports"
    ingest.ingest_funder_tags(
        spark, root, funder, ingested_at, url_prefix, target=tables[FUNDER_TAG_LOADS], export_dir=exports, landing=landing
    )
    ingest.ingest_all_projects(
        spark, root, ingested_at, url_prefix, project_target=tables[PROJECT_LOADS], tag_target=tables[ALL_TAG_LOADS],
        export_dir=exports, landing=landing,
    )
    raw = {n: manifest.read_loads(spark, p) for n, p in tables.items()}
    marts_dir = f"{folder}/marts"
    latest_funder = S.latest_funder_tags(raw[FUNDER_TAG_LOADS], funder)
    latest_all = S.latest_all_tags(raw[ALL_TAG_LOADS])
    latest_proj = S.latest_projects(raw[PROJECT_LOADS])
    built = {}
    built["keyword_tags"] = replace_mart(M.keyword_tags(latest_funder), f"{marts_dir}/keyword_tags", M.sorted_tag_order())
    built["project_signal"] = replace_mart(M.project_signal(built["keyword_tags"], as_of), f"{marts_dir}/project_signal", M.signal_order())
    built["all_keyword_tags"] = replace_mart(M.keyword_tags(latest_all), f"{marts_dir}/all_keyword_tags", M.sorted_tag_order())
    built["funding_landscape"] = replace_mart(M.funding_landscape(latest_proj, as_of), f"{marts_dir}/funding_landscape", M.landscape_order())
    built["growth_trends"] = replace_mart(M.growth_trends(built["all_keyword_tags"]), f"{marts_dir}/growth_trends", ["category", "quarter"])
    tested = {**raw, "latest_funder_tags": latest_funder, "latest_all_tags": latest_all, "latest_projects": latest_proj, **built}
    results = {
        "not_null": checks.not_null_results(tested),
        "unique": checks.unique_results(tested),
        "accepted_values": checks.accepted_results(tested),
    }
    return Refresh(built["project_signal"], **{n: manifest.replace_rows(r, f"{folder}/checks/{n}") for n, r in results.items()})


def refresh_all(spark: SparkSession, root: str, **params) -> DataFrame:
    """The rebuilt signal mart of a weekly run (:func:`refresh_warehouse`)."""
    return refresh_warehouse(spark, root, **params).signal
