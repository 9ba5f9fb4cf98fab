"""Marts: keyword tags, the project signal, the funding landscape and growth trends.

Every mart is a pure function of staged rows and an ``as_of`` date that replaces the
wall clock (None means today, UTC).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope import config as C
from grantscope.functions.dates import date_lit, month_boundaries
from grantscope.operators.ranking import with_rank

TECH_SIGNAL_FIELD = "techAbstractText"
SIGNAL_COLUMNS = [
    "project_id", "title", "status", "lead_funder", "grant_category", "start_date", "end_date",
    "compute_score", "keyword_count", "categories_flagged", "keywords_matched", "project_url",
    "ingested_at", "priority", "starting_soon", "days_to_start",
]


def signal_order() -> list[Column]:
    """Report order of the signal: score descending, newest start first, then id."""
    return [F.col("compute_score").desc(), F.col("start_date").desc_nulls_last(), F.col("project_id").asc()]


def sorted_tag_order() -> list[Column]:
    """Export order of tags: newest start first, then project, category, keyword."""
    return [F.col("start_date").desc_nulls_last(), F.col("project_id").asc(), F.col("category").asc(), F.col("keyword").asc()]


def landscape_order() -> list[Column]:
    """Report order of the landscape: newest start first, then id."""
    return [F.col("start_date").desc_nulls_last(), F.col("project_id").asc()]


def keyword_tags(latest_tags: DataFrame) -> DataFrame:
    """Staged tags plus ``is_tech_abstract_signal`` (the technical abstract holds the keyword)."""
    flag = F.coalesce(F.col("found_in").contains(TECH_SIGNAL_FIELD), F.lit(False))
    return latest_tags.withColumn("is_tech_abstract_signal", flag)


def priority_tier(score: Column) -> Column:
    tier = None
    for points, name in C.SCORE_TO_TIER.items():
        tier = (F.when(score == points, F.lit(name)) if tier is None else tier.when(score == points, F.lit(name)))
    return tier.otherwise(F.lit(C.UNTIERED))


def _between(day: Column, lo: Column, hi: Column) -> Column:
    return F.coalesce(day.between(lo, hi), F.lit(False))


def project_signal(tags: DataFrame, as_of=None) -> DataFrame:
    """One scored, tiered and alert-flagged row per tagged project.

    Each descriptive column is its own maximum over the project's rows; the score
    counts distinct categories and the keyword count distinct keywords. The distinct
    sets are bounded by the taxonomy, so ``collect_set`` keeps the aggregate a single
    hash/sort aggregate without an ``Expand``.
    """
    day = date_lit(as_of)
    maxed = ["title", "status", "lead_funder", "grant_category", "start_date", "end_date", "project_url", "ingested_at"]
    agg = tags.groupBy("project_id").agg(
        *[F.max(c).alias(c) for c in maxed],
        F.array_sort(F.collect_set("category")).alias("_cats"),
        F.array_sort(F.collect_set("keyword")).alias("_kws"),
    )
    score = F.size("_cats").cast("long")
    start = F.col("start_date")
    return agg.select(
        "project_id", "title", "status", "lead_funder", "grant_category", "start_date", "end_date",
        score.alias("compute_score"),
        F.size("_kws").cast("long").alias("keyword_count"),
        F.array_join("_cats", ", ").alias("categories_flagged"),
        F.array_join("_kws", ", ").alias("keywords_matched"),
        "project_url",
        "ingested_at",
        priority_tier(score).alias("priority"),
        _between(start, F.date_sub(day, C.SIGNAL_SOON_DAYS_BACK), F.date_add(day, C.SIGNAL_SOON_DAYS_AHEAD)).alias("starting_soon"),
        F.datediff(start, day).cast("long").alias("days_to_start"),
    )


def funding_landscape(latest_projects: DataFrame, as_of=None) -> DataFrame:
    """Staged projects plus start/end years, duration in months and activity flags."""
    day = date_lit(as_of)
    start, end = F.col("start_date"), F.col("end_date")
    return latest_projects.select(
        "*",
        F.year(start).cast("long").alias("start_year"),
        F.year(end).cast("long").alias("end_year"),
        month_boundaries(start, end).alias("duration_months"),
        _between(start, F.date_sub(day, C.LANDSCAPE_RECENT_DAYS), day).alias("started_last_2_years"),
        F.coalesce((start <= day) & (day <= end), F.lit(False)).alias("currently_active"),
        _between(start, day, F.date_add(day, C.LANDSCAPE_SOON_DAYS)).alias("starting_soon"),
    )


def growth_trends(all_tags: DataFrame, by: tuple[str, ...] = ("category",)) -> DataFrame:
    """Distinct funded projects per category (or other ``by`` groups) and start quarter
    against the mean of the group's previous four quarterly rows (rows, not calendar
    quarters)."""
    quarterly = (
        all_tags.where(F.col("start_date").isNotNull())
        .groupBy(*by, F.trunc("start_date", "quarter").alias("quarter"))
        .agg(F.count_distinct("project_id").cast("long").alias("projects_funded"))
    )
    trailing = Window.partitionBy(*by).orderBy("quarter").rowsBetween(-C.GROWTH_BASELINE_ROWS, -1)
    with_base = quarterly.withColumn("trailing_baseline", F.avg("projects_funded").over(trailing)).withColumn(
        "baseline_quarters_available", F.count(F.lit(1)).over(trailing).cast("long")
    )
    n, b, rows = F.col("projects_funded"), F.col("trailing_baseline"), F.col("baseline_quarters_available")
    usable = (rows >= C.GROWTH_MIN_BASELINE_ROWS) & b.isNotNull() & (b != 0)
    ratio = (n - b) / b
    return with_base.select(
        *by, "quarter", "projects_funded", "trailing_baseline", "baseline_quarters_available",
        F.when(usable, F.round(ratio * 100, 1)).alias("growth_rate_pct"),
        F.coalesce(usable & (b > 0) & (ratio > C.ACCELERATION_RATIO), F.lit(False)).alias("is_accelerating"),
    )


def sorted_tags(tags: DataFrame) -> DataFrame:
    """Keyword tags in export order with their 1-based rank."""
    cols = ["project_id", "keyword", "category", "start_date", "title", "status", "found_in", "ingested_at"]
    return with_rank(tags.select(*cols), sorted_tag_order())


def funder_growth_trends(all_tags: DataFrame) -> DataFrame:
    """Growth trends per lead funder and category (rows without a funder are left out).

    The window groups are (funder, category) pairs, so a dominant funder's quarters
    spread over as many groups as it has categories; each group holds one row per
    quarter with projects, which is small.
    """
    named = all_tags.where(F.col("lead_funder").isNotNull())
    return growth_trends(named, by=("lead_funder", "category"))


def tag_lifetimes(tag_loads: DataFrame) -> DataFrame:
    """When each (project_id, keyword) tag was first and last loaded, and in how many
    distinct load times, over the raw tag history."""
    return tag_loads.groupBy("project_id", "keyword").agg(
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
        F.count_distinct("ingested_at").cast("long").alias("loads"),
    )
