"""Load history of the wide project table: current state, status changes, diffs.

Every operator shuffles once on ``project_id``; a project's history is a handful of
load runs, so the per-project windows and aggregates stay small however large the
table grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.functions.dates import utc_date
from grantscope.sinks.tables import PROJECT_COLUMNS

COMPARED_COLUMNS = ["title", "status", "lead_funder", "grant_category", "department", "start_date", "end_date"]


def _load_order():
    return F.struct(F.col("ingested_at"), F.col("row_seq"))


def merge_projects(current: DataFrame, run_rows: DataFrame) -> DataFrame:
    """Upsert ``run_rows`` into the current table by ``project_id``.

    Both inputs carry ``row_seq``. The newest row per project (by ingested_at, then
    row_seq) wins, NULL funders included; merging the same run twice changes nothing.
    """
    both = current.select("row_seq", *PROJECT_COLUMNS).unionByName(run_rows.select("row_seq", *PROJECT_COLUMNS))
    newest = both.groupBy("project_id").agg(F.max_by(F.struct("row_seq", *PROJECT_COLUMNS), _load_order()).alias("r"))
    return newest.select("r.*")


def current_projects(project_loads: DataFrame) -> DataFrame:
    """The merged current table plus ``in_latest_load``: the project has a row on
    the latest UTC load day of the table."""
    latest_day = project_loads.select(F.max(utc_date(F.col("ingested_at")))).scalar()
    per_project = project_loads.groupBy("project_id").agg(
        F.max_by(F.struct(*PROJECT_COLUMNS), _load_order()).alias("r"),
        F.max(utc_date(F.col("ingested_at"))).alias("_last_day"),
    )
    return per_project.select("r.*", F.coalesce(F.col("_last_day") == latest_day, F.lit(False)).alias("in_latest_load"))


def status_transitions(project_loads: DataFrame) -> DataFrame:
    """Each change of status between a project's successive loads (NULLs ignored)."""
    with_status = project_loads.where(F.col("status").isNotNull())
    order = Window.partitionBy("project_id").orderBy("ingested_at", "row_seq")
    prior = with_status.withColumn("from_status", F.lag("status").over(order))
    return prior.where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("status"))).select(
        "project_id", "row_seq", F.col("ingested_at").alias("changed_at"), "from_status",
        F.col("status").alias("to_status"),
    )


def latest_load_days(project_loads: DataFrame, n: int = 2) -> list:
    """The ``n`` latest distinct UTC load days, newest first (a tiny result)."""
    days = project_loads.select(utc_date(F.col("ingested_at")).alias("d")).distinct().orderBy(F.col("d").desc()).limit(n)
    return [r["d"] for r in days.collect()]


def load_diff(project_loads: DataFrame) -> DataFrame:
    """Projects added, removed or changed between the two latest load days."""
    days = latest_load_days(project_loads)
    spark = project_loads.sparkSession
    if len(days) < 2:
        return spark.createDataFrame([], "project_id string, change_type string, changed_columns array<string>")
    d1, d0 = days
    day = utc_date(F.col("ingested_at"))
    row = F.struct(*COMPARED_COLUMNS)
    both = project_loads.where(day.isin(d0, d1)).groupBy("project_id").agg(
        F.max_by(row, F.when(day == F.lit(d1), _load_order())).alias("new"),
        F.max_by(row, F.when(day == F.lit(d0), _load_order())).alias("old"),
        F.max(F.when(day == F.lit(d1), True)).alias("_on_new"),
        F.max(F.when(day == F.lit(d0), True)).alias("_on_old"),
    )
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in COMPARED_COLUMNS])
    )
    typed = both.select(
        "project_id",
        F.when(F.col("_on_new") & F.col("_on_old").isNull(), F.lit("added"))
        .when(F.col("_on_old") & F.col("_on_new").isNull(), F.lit("removed"))
        .when(F.size(changed) > 0, F.lit("changed"))
        .alias("change_type"),
        changed.alias("_changed"),
    )
    return typed.where(F.col("change_type").isNotNull()).select(
        "project_id", "change_type",
        F.when(F.col("change_type") == "changed", F.col("_changed")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
