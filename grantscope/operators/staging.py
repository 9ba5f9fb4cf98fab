"""Staging: the newest row per key of the append-only raw tables.

Raw tables keep every load run. Staging keeps, per key, the row with the greatest
``ingested_at``, ties broken by the greatest ``row_seq`` (the later append). The
one-funder view filters to the funder *before* choosing, so a newer row of another
funder never hides an older matching one; the project view drops rows without a
funder first.

All three views are repartitioned once on ``project_id``: that single shuffle serves
both the per-key choice and the per-project aggregates of the marts built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantscope.config import DEFAULT_FUNDER
from grantscope.sinks.tables import PROJECT_COLUMNS, TAG_COLUMNS


def newest_per_key(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Keep the newest row per ``keys`` by (ingested_at, row_seq), dropping row_seq."""
    clustered = rows.repartition("project_id")
    order = Window.partitionBy(*keys).orderBy(F.col("ingested_at").desc_nulls_last(), F.col("row_seq").desc_nulls_last())
    return clustered.withColumn("_n", F.row_number().over(order)).where(F.col("_n") == 1).select(*columns)


def latest_funder_tags(tag_loads: DataFrame, funder: str = DEFAULT_FUNDER) -> DataFrame:
    """Newest one-funder tag row per (project_id, keyword)."""
    mine = tag_loads.where(F.col("lead_funder") == F.lit(funder))
    return newest_per_key(mine, ["project_id", "keyword"], TAG_COLUMNS)


def latest_all_tags(tag_loads: DataFrame) -> DataFrame:
    """Newest all-funder tag row per (project_id, keyword); NULL funders stay."""
    return newest_per_key(tag_loads, ["project_id", "keyword"], TAG_COLUMNS)


def latest_projects(project_loads: DataFrame) -> DataFrame:
    """Newest wide row per project among rows that name a funder."""
    named = project_loads.where(F.col("lead_funder").isNotNull())
    return newest_per_key(named, ["project_id"], PROJECT_COLUMNS)


def accumulate(sources: dict[str, DataFrame]) -> DataFrame:
    """Union tag loads by column name, tagging each row with its source name.

    Nothing is deduplicated: staging resolves repeats later.
    """
    parts = [df.select(F.lit(name).alias("source"), *TAG_COLUMNS) for name, df in sources.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
