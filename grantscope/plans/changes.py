"""Jobs that compare loads, dates and branches of the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.config import DEFAULT_FUNDER
from grantscope.functions.dates import date_lit, utc_date
from grantscope.operators import changes as X
from grantscope.operators import marts as M
from grantscope.operators.staging import latest_all_tags, latest_funder_tags
from grantscope.plans import marts, streams
from grantscope.plans.ingest import landed_pages, prepared_records, read_landing, taxonomy
from grantscope.session import run_dir, shared_dir
from grantscope.sinks.manifest import replace_rows
from grantscope.sources.tables import ALL_TAG_LOADS, FUNDER_TAG_LOADS, PROJECT_LOADS, read_table


def signal_changes(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER, as_of=None, previous_as_of=None) -> DataFrame:
    """The early warning since the last weekly run: new projects, and those whose priority or alert changed.

    ``as_of`` is today by default, ``previous_as_of`` the same day of the week before.
    """
    day = date_lit(as_of)
    loads = read_table(spark, root, FUNDER_TAG_LOADS)

    def signal(on) -> DataFrame:
        return M.project_signal(M.keyword_tags(latest_funder_tags(loads.where(utc_date(F.col("ingested_at")) <= on), funder)), on)

    return X.signal_changes(signal(day), signal(date_lit(previous_as_of) if previous_as_of else F.date_sub(day, 7)))


def active_project_timeline(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER) -> DataFrame:
    """Tagged projects that run in each month, per technology category."""
    tags = marts.keyword_tags(spark, root, funder)
    return X.active_timeline(M.project_signal(tags), tags)


def funder_tag_drift(spark: SparkSession, root: str) -> DataFrame:
    """Tags that appeared or disappeared from one load of all funders to the next."""
    return X.tag_drift(read_table(spark, root, ALL_TAG_LOADS), read_table(spark, root, PROJECT_LOADS))


def stream_batch_check(spark: SparkSession, root: str, funder: str = DEFAULT_FUNDER) -> DataFrame:
    """Projects on which the message stream and the landed pages disagree."""
    pages = landed_pages(spark, root)
    records = prepared_records(pages).select("file_path", "position", "project_id", "lead_funder", *X.COMPARED)
    order = F.struct("landed_at", "file_path", "position")
    rows = records.join(pages.select("file_path", "landed_at"), "file_path").groupBy("project_id")
    landed = rows.agg(F.max_by(F.struct("lead_funder", *X.COMPARED), order).alias("r")).select("project_id", "r.*")
    state = streams.stream_project_state(spark, root).groupBy("project_id")
    streamed = state.agg(F.max_by(F.struct("lead_funder", *X.COMPARED), "last_offset").alias("r")).select("project_id", "r.*")
    mine = F.col("lead_funder") == funder
    return X.branch_differences(landed.where(mine), streamed.where(mine))


def retag_projects(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """What is wrong in the stored all-funder tags since the taxonomy or the abstracts were edited.

    The right tags of all projects go to the table ``target``, by default a new one; the load
    history stays as it is. A project's newest record decides, by landing time.
    """
    target = target or f"{run_dir(spark, 'retag_projects')}/project_tags"
    pages, pairs = landed_pages(spark, root), taxonomy(spark, root)
    records = read_landing(pages, pairs).where("wanted").select("file_path", "position", "project_id", "tags")
    records = records.join(pages.select("file_path", "landed_at"), "file_path")
    newest = records.groupBy("project_id").agg(F.max_by("tags", F.struct("landed_at", "file_path", "position")).alias("tags"))
    stored = latest_all_tags(read_table(spark, root, ALL_TAG_LOADS))
    shared_dir(spark)
    return X.tag_corrections(stored, replace_rows(X.right_tags(newest.checkpoint(), stored, pairs), target))
